"""Language identification by prediction by partial matching (PPM) on bytes."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import settled, small_batches

UNDETERMINED = "und"
#: A byte is predicted from up to four bytes before it, so the longest grams have five.
LONGEST_GRAM = 5
#: A gram is kept if it makes up this part of the bytes of any language, which bounds the trees whatever the corpus.
LEAST_SHARE = 1 / 100_000
STEP = 1 << 20


def _joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one row of bytes, A-Z in lower case and blanks before each; and where each text starts."""
    gap = b" " * LONGEST_GRAM
    starts = np.cumsum([LONGEST_GRAM] + [len(t) + LONGEST_GRAM for t in texts[:-1]])
    return np.frombuffer(gap + gap.join(texts).lower() + gap, dtype=np.uint8), starts


def _grams(raw: np.ndarray) -> np.ndarray:
    """The gram that ends at each byte from the fifth on, as a number with the last byte lowest."""
    grams = np.zeros(len(raw) - LONGEST_GRAM + 1, dtype=np.int64)
    for i in range(LONGEST_GRAM):
        grams = grams << 8 | raw[i:i + len(grams)]
    return grams


class ContextTrees:
    """Per language the code length of each byte after the longest known context, of up to four bytes.

    The node of a context holds how often each byte followed it.  Such a byte
    is coded by its share there; otherwise an escape is coded, and the context
    without its first byte decides among the rest.  An escape is as likely as
    the context has distinct successors, plus the occurrences of successors too
    rare to be kept.  The statistics are frozen, so all code lengths are known
    beforehand: ``own`` is what a gram's last byte takes, less the escapes of
    its context, and ``escapes`` is what it takes to give up a gram as context.
    """

    def __init__(self, languages: list[str], lengths: np.ndarray, grams: np.ndarray, counts: np.ndarray):
        """``counts`` has a row per gram and a column per language; shorter parts of each gram must be there too."""
        self.languages = languages
        every_byte = np.arange(256)
        lengths, grams = np.concatenate([np.ones(256, int), lengths]), np.concatenate([every_byte, grams])
        counts = np.concatenate([np.zeros((256, len(languages))), counts])
        self.nodes = [pd.Index([0])]
        own, escapes = [np.zeros((1, len(languages)))], []
        seen, shorter = counts[lengths == 1].sum(axis=0, keepdims=True), np.full((256, len(languages)), 1 / 256)
        for length in range(1, LONGEST_GRAM + 1):
            here = pd.DataFrame(counts[lengths == length]).groupby(grams[lengths == length]).sum()
            nodes, found = here.index.to_numpy(), here.to_numpy()
            context = self.nodes[-1].get_indexer(nodes >> 8)
            if length > 1:
                shorter = shares[self.nodes[-1].get_indexer(nodes & ((1 << 8 * (length - 1)) - 1))]
            known = found > 0
            kept, distinct, covered = (self._sums(context, part, len(seen)) for part in (found, known, shorter * known))
            escape = np.where(covered < 1 - 1e-9, distinct + np.maximum(seen - kept, 0), 0)
            whole = np.maximum(kept + escape, 1)
            factor = np.where((seen > 0) & (escape > 0), escape / whole / np.maximum(1 - covered, 1e-9), 1)
            shares = np.where(known, found / whole[context], shorter * factor[context])
            escapes.append(-np.log2(factor) + (escapes[-1][self._suffixes(length - 1)] if length > 1 else 0))
            own.append(-np.log2(shares) - escapes[-1][context])
            self.nodes.append(pd.Index(nodes))
            seen = found
        escapes.append(escapes[-1][self._suffixes(LONGEST_GRAM)])
        self.first = np.cumsum([0] + [len(n) for n in self.nodes])
        self.own, self.escapes = (np.concatenate(part).astype(np.float32) for part in (own, escapes))

    @staticmethod
    def _sums(context: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
        sums = np.zeros((size, values.shape[1]))
        np.add.at(sums, context, values)
        return sums

    def _suffixes(self, length: int) -> np.ndarray:
        """Where the grams of a length stand among the shorter ones when they lose their first byte."""
        return self.nodes[length - 1].get_indexer(self.nodes[length].to_numpy() & ((1 << 8 * (length - 1)) - 1))

    def longest(self, raw: np.ndarray) -> np.ndarray:
        """The node of the longest known gram that ends at each byte from the fifth on."""
        grams = _grams(raw)
        found, rest = self.first[1] + (grams & 0xFF), np.arange(len(grams))
        for length in range(2, LONGEST_GRAM + 1):
            place = self.nodes[length].get_indexer(grams[rest] & ((1 << 8 * length) - 1))
            rest, place = rest[place >= 0], place[place >= 0]
            found[rest] = self.first[length] + place
        return found

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits that each text and a blank after it take in each language."""
        raw, starts = _joined(texts)
        ends = starts + [len(t) + 1 for t in texts]
        totals = np.zeros((len(texts), len(self.languages)))
        for low in range(LONGEST_GRAM, len(raw), STEP):
            high = min(len(raw), low + STEP)
            nodes = self.longest(raw[low - LONGEST_GRAM:high])
            bits = np.zeros((high - low + 1, len(self.languages)))
            np.cumsum(self.own[nodes[1:]] + self.escapes[nodes[:-1]], axis=0, dtype=float, out=bits[1:])
            totals += bits[np.clip(ends, low, high) - low] - bits[np.clip(starts, low, high) - low]
        return totals


def learn_languages(examples: DataFrame, text: str = "text", language: str = "lang") -> ContextTrees:
    """Context trees from all ``examples`` whose text and language are known.

    Tasks count grams of five bytes and Spark adds them up, also for the
    shorter grams that they end in.  What reaches the driver is bounded by
    ``LEAST_SHARE`` and the number of languages, not by the examples.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            names, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for name in set(names):
                raw, _ = _joined([t for n, t in zip(names, texts) if n == name])
                for low in range(0, len(raw) - LONGEST_GRAM + 1, 4 * STEP):
                    grams, n = np.unique(_grams(raw[low:low + 4 * STEP + LONGEST_GRAM - 1]), return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(grams), pa.string()), pa.array(grams), pa.array(n)], ["lang", "gram", "n"])

    known = examples.select(F.col(language).alias("lang"), F.col(text).cast("binary").alias("text")).dropna()
    longest = settled(known.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    totals = {r["lang"]: r["n"] for r in longest.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    languages = sorted(totals)
    ends = F.explode(F.array(*[F.struct(F.lit(k).alias("length"), F.col("gram").bitwiseAND((1 << 8 * k) - 1).alias("gram"))
                               for k in range(1, LONGEST_GRAM + 1)])).alias("end")
    per_language = [F.sum(F.when(F.col("lang") == name, F.col("n")).otherwise(0)).alias(f"n{i}") for i, name in enumerate(languages)]
    sums = longest.select("lang", "n", ends).groupBy("end.length", "end.gram").agg(F.count("*"), *per_language)
    often = F.lit(False)
    for i, name in enumerate(languages):
        often |= F.col(f"n{i}") >= max(1, totals[name] * LEAST_SHARE)
    kept = sums.where(often).toArrow()
    counts = np.array([kept.column(f"n{i}").to_numpy() for i in range(len(languages))], dtype=float)
    return ContextTrees(languages, kept.column("length").to_numpy(), kept.column("gram").to_numpy(),
                        counts.reshape(len(languages), kept.num_rows).T)


def has_letter(text: bytes | None) -> bool:
    if not text:
        return False
    return re.search(rb"[A-Za-z]", text) is not None or any(map(str.isalpha, text.decode("utf-8", "replace")))


def identify_language(docs: DataFrame, trees: ContextTrees, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every document, from its whole text.

    The language whose trees code the text in the fewest bits wins (the first
    by name of equals); ``score`` is its probability if all languages are
    equally likely beforehand.  A text that is null or has no letter, or any
    text if nothing was learned, is ``und`` with score 0.
    """
    model = docs.sparkSession.sparkContext.broadcast(trees)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = model.value.languages
        for batch in batches:
            texts = batch.column(1).to_pylist()
            names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            known = [i for i, t in enumerate(texts) if languages and has_letter(t)]
            if known:
                bits = model.value.code_lengths([texts[i] for i in known])
                best = bits.argmin(axis=1)
                scores[known] = 1 / np.exp2(np.maximum(bits.min(axis=1)[:, None] - bits, -1000)).sum(axis=1)
                for i, b in zip(known, best):
                    names[i] = languages[b]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text")).mapInArrow(
        run, f"doc_id {docs.schema[doc_id].dataType.simpleString()}, lang_pred string, score double")
