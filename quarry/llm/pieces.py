"""SentencePiece encoding over a relational lattice of word parts, and decoding."""

from __future__ import annotations

import re
from array import array
from collections import Counter
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import settled, small_batches

BLANK = "▁"
#: Latin letters, or anything else but a line end, with the blanks before them. No piece reaches across two units.
UNIT = re.compile(f"{BLANK}*[A-Za-zÀ-ɏ]+|\n|{BLANK}*[^A-Za-zÀ-ɏ{BLANK}\n]+|{BLANK}+")
LONGEST_UNIT = 48
DICTIONARY_UNITS = 150_000
NO_PIECE = float("inf")
CACHED_UNITS = 100_000
COUNTED_UNITS = 200_000


class PieceModel:
    """Pieces of a merge-ranked SentencePiece model file: ``ids`` and ``ranks`` by piece, ``spelled`` by id."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.ids: dict[str, int] = {}
        self.ranks: dict[str, float] = {}
        self.bytes: dict[int, int] = {}
        self.spelled: list[bytes] = []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[int(piece[1:-1], 16)] = i
                self.spelled.append(bytes([int(piece[1:-1], 16)]))
            elif model.is_control(i) or model.is_unknown(i):
                self.spelled.append(b"")
            else:
                if len(UNIT.findall(piece)) != 1:
                    raise ValueError(f"piece {piece!r} reaches across two units of text")
                self.ids[piece], self.ranks[piece] = i, -model.get_score(i)
                self.spelled.append(piece.replace(BLANK, " ").encode())

    def encode_unit(self, unit: str) -> bytes:
        """The unit's ids as 32-bit numbers: neighbours are joined in order of rank, the leftmost first."""
        parts = self._joined(unit) if len(unit) <= LONGEST_UNIT else self._joined_long(unit)
        ids = []
        for piece in parts:
            ids += [self.ids[piece]] if piece in self.ids else [self.bytes[b] for b in piece.encode()]
        return array("i", ids).tobytes()

    def _joined(self, unit: str) -> list[str]:
        parts, rank = list(unit), self.ranks.get
        ranks = [rank(a + b, NO_PIECE) for a, b in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) < NO_PIECE:
            i = ranks.index(best)
            parts[i] += parts.pop(i + 1)
            del ranks[i]
            if i:
                ranks[i - 1] = rank(parts[i - 1] + parts[i], NO_PIECE)
            if i < len(ranks):
                ranks[i] = rank(parts[i] + parts[i + 1], NO_PIECE)
        return parts

    def _joined_long(self, unit: str) -> list[str]:
        """The same with a queue, for text without blanks, where looking at all pairs each time takes too long."""
        size = len(unit)
        ends, before = list(range(1, size + 1)), list(range(-1, size - 1))
        queue = [(self.ranks[p], i, i + 2) for i in range(size - 1) if (p := unit[i:i + 2]) in self.ranks]
        heapify(queue)
        while queue:
            _, start, end = heappop(queue)
            middle = ends[start]
            if not start < middle < end or ends[middle] != end:
                continue  # one of the two has been joined to something else
            ends[start], ends[middle] = end, 0
            if end < size:
                before[end] = start
                if (p := unit[start:ends[end]]) in self.ranks:
                    heappush(queue, (self.ranks[p], start, ends[end]))
            if start and (p := unit[before[start]:end]) in self.ranks:
                heappush(queue, (self.ranks[p], before[start], end))
        return [unit[i:end] for i, end in enumerate(ends) if end]


def units_of(text: str) -> list[str]:
    return UNIT.findall(BLANK + text.replace(" ", BLANK)) if text else []


def frequent_units(texts: DataFrame, most: int) -> DataFrame:
    """``unit`` for the most frequent units of all texts, at most ``most`` of them, each seen twice at least."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["unit", "n"])

        counts: Counter = Counter()
        for batch in small_batches(batches):
            for text in batch.column(0).to_pylist():
                counts.update(units_of(text or ""))
                if len(counts) > COUNTED_UNITS:
                    yield counted()
                    counts.clear()
        yield counted()

    counts = settled(texts.select("text").mapInArrow(count, "unit string, n long")
                     .groupBy("unit").agg(F.sum("n").alias("n"))
                     .where((F.col("n") > 1) & (F.length("unit") <= LONGEST_UNIT)))
    # How many units are seen n times: few rows, since n is at most the corpus over the number of units so frequent.
    steps = sorted(((r["n"], r["units"]) for r in counts.groupBy("n").agg(F.count("*").alias("units")).collect()), reverse=True)
    kept = [n for (n, _), units in zip(steps, accumulate(u for _, u in steps)) if units <= most]
    return counts.where(F.col("n") >= (kept[-1] if kept else steps[0][0] + 1 if steps else 0)).select("unit")


def encode_units(units: DataFrame, pieces: DataFrame) -> DataFrame:
    """``unit`` and ``ids`` for all ``units`` whose every character is a piece.

    The lattice is relational: all parts of a unit up to the longest piece's
    length are joined to ``pieces`` (``piece``, ``id``, ``rank``), and the
    matches are grouped by unit again, on the machine that they arose on.  The
    piece table is a model's vocabulary, small enough for every task.  A fold then walks the lattice.  Its
    state is the set of borders between pieces, as the bits of a long; each
    step removes the border inside the best-ranked, then leftmost, part that
    consists of two pieces.
    """
    longest = pieces.agg(F.max(F.length("piece"))).first()[0] or 0
    size = F.length("unit")
    parts = (units.repartition("unit").select("unit", F.explode(F.sequence(F.lit(0), size - 1)).alias("start"))
             .select("unit", "start", F.explode(F.sequence(F.lit(1), F.least(F.lit(longest), size - F.col("start")))).alias("width"))
             .withColumn("piece", F.substring("unit", F.col("start") + 1, F.col("width"))))
    edge = F.struct(
        "rank", "start", "id", "width", F.expr("shiftleft(1L, start) | shiftleft(1L, start + width)").alias("ends"),
        F.expr("shiftleft(shiftleft(1L, width - 1) - 1, start + 1)").alias("inner"))
    lattice = parts.join(F.broadcast(pieces), "piece").groupBy("unit").agg(F.sort_array(F.collect_list(edge)).alias("edges"))

    def joined(borders, _):
        pairs = F.filter("edges", lambda e: (borders.bitwiseAND(e["ends"]) == e["ends"])
                         & (F.bit_count(borders.bitwiseAND(e["inner"])) == 1))
        return borders.bitwiseAND(F.bitwise_not(F.coalesce(F.get(pairs, F.lit(0))["inner"], F.lit(0).cast("long"))))

    def path(borders):
        pieces_left = F.filter("edges", lambda e: borders.bitwiseAND(e["ends"].bitwiseOR(e["inner"])) == e["ends"])
        return F.sort_array(F.transform(pieces_left, lambda e: F.struct(e["start"], e["width"], e["id"])))

    borders = F.aggregate(F.sequence(F.lit(1), F.greatest(F.lit(1), size - 1)),
                          F.expr("shiftleft(1L, length(unit) + 1) - 1"), joined)
    # The fold's result passes through an array of one, so that it is computed once a unit and not once an edge.
    found = lattice.select("unit", F.explode(F.transform(F.array(borders), path)).alias("path"))
    whole = F.aggregate("path", F.lit(0), lambda n, e: n + e["width"]) == size
    return found.where(whole).select("unit", F.col("path.id").alias("ids"))


Batches = Iterator[pa.RecordBatch]


def encoder(texts: DataFrame, model: PieceModel, dictionary_units: int = DICTIONARY_UNITS) -> Callable[[Batches], Batches]:
    """What turns batches of ``doc_id`` and ``text`` into ``doc_id`` and ``ids``, for ``mapInArrow``.

    Texts fall into units that no piece reaches across, mostly a word with the
    blank before it or a run of punctuation.  The most frequent units of the corpus are encoded once
    each over the relational lattice and sent to all tasks, at most
    ``dictionary_units`` of them.  The rest, which are rare or long, are joined
    by the same rule where they occur, so neither texts nor words are shuffled
    back to their documents.
    """
    spark = texts.sparkSession
    pieces = spark.createDataFrame([(p, i, model.ranks[p]) for p, i in model.ids.items()],
                                   "piece string, id int, rank double")
    found = encode_units(frequent_units(texts, dictionary_units), pieces).toArrow()
    known = {u: np.array(i, dtype="<i4").tobytes() for u, i in zip(found.column(0).to_pylist(), found.column(1).to_pylist())}
    shared = spark.sparkContext.broadcast((known, model))

    def encode(batches: Batches) -> Batches:
        dictionary, rules = shared.value
        cache: dict[str, bytes] = {}

        def encoded(text: str) -> bytes:
            units = units_of(text)
            ids = list(map(dictionary.get, units))
            for i in [i for i, found in enumerate(ids) if found is None]:
                ids[i] = cache.get(units[i])
                if ids[i] is None:
                    if len(cache) >= CACHED_UNITS:
                        cache.clear()
                    ids[i] = cache[units[i]] = rules.encode_unit(units[i])
            return b"".join(ids)

        for batch in small_batches(batches):
            ids = [None if t is None else encoded(t) for t in batch.column(1).to_pylist()]
            ends = np.cumsum([0] + [len(i or b"") // 4 for i in ids], dtype=np.int32)
            flat = pa.array(np.frombuffer(b"".join(i or b"" for i in ids), dtype="<i4"))
            lists = pa.ListArray.from_arrays(pa.array(ends), flat, mask=pa.array([i is None for i in ids]))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["doc_id", "ids"])

    return encode


def decoder(spark: SparkSession, model: PieceModel) -> Callable[[Batches], Batches]:
    """What adds ``text`` to batches of ``doc_id`` and ``ids``, for ``mapInArrow``."""
    shared = spark.sparkContext.broadcast(model.spelled)

    def decode(batches: Batches) -> Batches:
        spelled = shared.value
        for batch in small_batches(batches):
            lists = batch.column(1)
            flat, ends = lists.values.to_numpy(), lists.offsets.to_pylist()
            texts = [b"".join(map(spelled.__getitem__, flat[a:b].tolist()))[1:].decode("utf-8", "replace") if known else None
                     for a, b, known in zip(ends, ends[1:], lists.is_valid().to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return decode


def texts_of(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))


def encode_pieces(docs: DataFrame, model: PieceModel, doc_id: str = "doc_id", text: str = "text",
                  dictionary_units: int = DICTIONARY_UNITS) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) for every document; null for a null text, empty for an empty one."""
    texts = texts_of(docs, doc_id, text)
    return texts.mapInArrow(encoder(texts, model, dictionary_units), f"{id_field(texts)}, ids array<int>")


def decode_pieces(encoded: DataFrame, model: PieceModel, doc_id: str = "doc_id", ids: str = "ids") -> DataFrame:
    """``doc_id``, ``ids`` and the ``text`` they stand for; the reverse of ``encode_pieces``.

    A text comes back exactly, but for the sign U+2581, which the format uses
    for blanks and which comes back as one.
    """
    lists = encoded.select(F.col(doc_id).alias("doc_id"), F.col(ids).alias("ids"))
    return lists.mapInArrow(decoder(encoded.sparkSession, model), f"{id_field(lists)}, ids array<int>, text string")


def round_trip(docs: DataFrame, model: PieceModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``decode_pieces`` of ``encode_pieces``, with both steps in one Python worker per task instead of two."""
    texts = texts_of(docs, doc_id, text)
    encode, decode = encoder(texts, model), decoder(docs.sparkSession, model)
    return texts.mapInArrow(lambda batches: decode(encode(batches)), f"{id_field(texts)}, ids array<int>, text string")


def id_field(df: DataFrame) -> str:
    return f"doc_id {df.schema['doc_id'].dataType.simpleString()}"
