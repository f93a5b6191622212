"""Benchmark decontamination by a prefix-filtered join of word windows."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import small_batches

BLOCK_BYTES = 16 << 20

#: Lower-cases A-Z and turns every ASCII byte that is neither a letter nor a digit into a space.
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())


def words_of(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, A-Z in lower case; a null text has none."""
    return text.translate(_WORD_BYTES).split() if text else []


class WindowIndex:
    """Word windows of benchmark items, found by the rarest word of each.

    A text that holds a whole window holds its rarest word too, so this one
    word is all of the window's prefix that a search must look up.
    """

    def __init__(self, items: list[tuple[str | None, list[bytes]]], counts: dict[bytes, int], window_words: int):
        self.owners: dict[tuple[bytes, ...], set] = defaultdict(set)
        self.places: dict[bytes, set[tuple[int, int]]] = defaultdict(set)
        for item, words in items:
            width = min(window_words, len(words))
            for start in range(len(words) - width + 1 if width else 0):
                window = tuple(words[start:start + width])
                if window not in self.owners:
                    place = min(range(width), key=lambda i: (counts.get(window[i], 0), window[i], i))
                    self.places[window[place]].add((place, width))
                self.owners[window].add(item)
        self.owners, self.places = dict(self.owners), dict(self.places)

    def search(self, words: list[bytes]) -> tuple[list[int], list]:
        """The hit stretches of a text as start, end, start, end, ..., and the items found in it."""
        spans, items = [], set()
        for at, word in enumerate(words):
            for place, width in self.places.get(word, ()):
                start = at - place
                if start >= 0 and start + width <= len(words):
                    found = self.owners.get(tuple(words[start:start + width]))
                    if found:
                        items |= found
                        spans.append((start, start + width))
        merged: list[int] = []
        for start, end in sorted(spans):
            if merged and start <= merged[-1]:
                merged[-1] = max(merged[-1], end)
            else:
                merged += [start, end]
        return merged, sorted(items - {None})


def contamination(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  item_id: str = "item_id", item_text: str = "text", window_words: int = 10,
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Per document ``doc_id``, ``n_words``, ``n_hit`` and ``items`` (sorted ids, as strings).

    A window is ``window_words`` consecutive words of an item, or the whole
    item if that is shorter.  ``n_hit`` counts the document's words that lie
    inside any occurrence of a window.  Null and empty texts have no words;
    items without an id count for hits, not in ``items``.  Rows that share a
    ``doc_id`` are reported once, with the hits of all.

    Benchmark items go to the executors in blocks of at most about
    ``block_bytes`` of text, each searched for in all documents; document
    texts are never shuffled.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).cast("binary").alias("text"))
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = total // block_bytes + 1
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    found = None
    for block in range(n_blocks):
        mine = items.where(F.pmod(F.xxhash64("text"), F.lit(n_blocks)) == block).distinct().collect()
        part = _search(texts, [(r["item"], words_of(r["text"])) for r in mine], window_words)
        found = part if found is None else found.union(part)
    merged = found.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"), F.flatten(F.collect_list("spans")).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    reach = F.aggregate(
        F.array_sort("spans"), F.struct(F.lit(0).alias("end"), F.lit(0).alias("hit")),
        lambda done, s: F.struct(F.greatest(done["end"], s["end"]).alias("end"),
                                 (done["hit"] + F.greatest(F.lit(0), s["end"] - F.greatest(done["end"], s["start"])))
                                 .alias("hit")))
    return merged.select("doc_id", "n_words", reach["hit"].cast("long").alias("n_hit"), "items")


def _search(texts: DataFrame, items: list, window_words: int) -> DataFrame:
    spark = texts.sparkSession
    vocabulary = spark.sparkContext.broadcast(frozenset(w for _, words in items for w in words))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in small_batches(batches):
            for text in batch.column(0).to_pylist():
                counts.update(filter(vocabulary.value.__contains__, words_of(text)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    counts = {bytes(r["word"]): r["n"] for r in texts.select("text").mapInArrow(count, "word binary, n long")
              .groupBy("word").agg(F.sum("n").alias("n")).collect()}
    index = spark.sparkContext.broadcast(WindowIndex(items, counts, window_words))
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            n_words, spans, found = [], [], []
            for text in batch.column(1).to_pylist():
                words = words_of(text)
                hit, items_hit = index.value.search(words)
                n_words.append(len(words))
                spans.append([{"start": s, "end": e} for s, e in zip(hit[::2], hit[1::2])])
                found.append(items_hit)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(spans, pa.list_(span)),
                 pa.array(found, pa.list_(pa.string()))], ["doc_id", "n_words", "spans", "items"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(
        search, f"doc_id {kind}, n_words long, spans array<struct<start: int, end: int>>, items array<string>")
