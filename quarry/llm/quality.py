"""Quality scores: ridge regression on random Fourier features of document statistics, then calibrated."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import small_batches

N_FEATURES = 192
KERNEL_WIDTH = 4.0
RIDGE = 0.3
BINS = 400
SEED = 7

_CLASSES = {
    "letters": b"abcdefghijklmnopqrstuvwxyz", "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789",
    "blanks": b" \t\r", "line_ends": b"\n", "stops": b".,;:?", "brackets": b"()[]{}<>", "quotes": b"'\"`",
    "symbols": b"!#$%&*+-/=@\\^_|~",
}
_MEMBER = np.array([[b in members for b in range(256)] for members in _CLASSES.values()], dtype=float).T
STATISTICS = ("length", *_CLASSES, "words", "word_length", "distinct_words", "top_word", "plain_ends", "distinct_lines",
              "line_length", "packed")


def statistics(text: bytes | None) -> list[float]:
    """Numbers that describe a text's form, in the order of ``STATISTICS``; a null text is empty."""
    text = text or b""
    size = max(1, len(text))
    shares = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256) @ _MEMBER / size
    words, lines = text.split(), text.split(b"\n")
    n = max(1, len(words))
    counts = Counter(words)
    plain = sum(w[-1:].isalnum() or w[-1] >= 0x80 or w[-1] in b".,;:?" for w in words)
    return [math.log1p(len(text)), *shares, math.log1p(len(words)), len(text) / n if words else 0.0,
            math.log(max(1, len(counts))) / math.log(n) if n > 1 else 1.0, max(counts.values(), default=0) / n, plain / n,
            len(set(lines)) / len(lines), math.log1p(size / len(lines)), len(zlib.compress(text, 1)) / (size + 11)]


def document_statistics(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``stats`` (array of double) for every document, from its whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [statistics(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.float64()))], ["doc_id", "stats"])

    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text")).mapInArrow(
        run, f"doc_id {docs.schema[doc_id].dataType.simpleString()}, stats array<double>")


@dataclass
class QualityModel:
    """Everything a task needs to score statistics; ``steps`` maps raw scores to shares of good documents."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    steps: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        """Random cosines whose products approximate a Gaussian kernel, and a constant."""
        rng = np.random.default_rng(SEED)
        turn = rng.normal(size=(len(self.mean), N_FEATURES)) / KERNEL_WIDTH
        waves = np.cos(((stats - self.mean) / self.scale) @ turn + rng.uniform(0, 2 * np.pi, N_FEATURES))
        return np.hstack([waves * math.sqrt(2 / N_FEATURES), np.ones((len(stats), 1))])

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.features(stats) @ self.weights, self.raw, self.steps)


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), dtype=float).reshape(-1, len(STATISTICS))


def learn_quality(examples: DataFrame) -> QualityModel:
    """A model from all rows of ``examples`` (``stats``, ``label`` 0 or 1).

    Each task sums the normal equations of its rows and Spark adds the tasks'
    sums up.  Calibration uses what the model would give each row had it not
    learned from it, which ridge regression yields without fitting again; the
    driver sees ``BINS`` sums.  Without examples every document scores one half.
    """
    n = len(STATISTICS)
    moments = examples.select(F.posexplode("stats").alias("i", "v")).groupBy("i").agg(
        F.avg("v").alias("mean"), F.stddev_pop("v").alias("scale")).collect()
    model = QualityModel(np.zeros(n), np.ones(n), np.zeros(N_FEATURES + 1), np.array([0.0]), np.array([0.5]))
    if not moments:
        return model
    for row in moments:
        model.mean[row["i"]], model.scale[row["i"]] = row["mean"], row["scale"] or 1.0
    width = N_FEATURES + 2

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in small_batches(batches):
            x = np.hstack([model.features(_matrix(batch.column(0))), np.array(batch.column(1).to_pylist(), float)[:, None]])
            total += x.T @ x
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(width**2, dtype=np.int32)), pa.array(total.ravel())], ["cell", "v"])

    sums = np.zeros(width**2)
    rows = examples.select("stats", "label")
    for row in rows.mapInArrow(products, "cell int, v double").groupBy("cell").agg(F.sum("v").alias("v")).collect():
        sums[row["cell"]] = row["v"]
    sums = sums.reshape(width, width)
    inverse = np.linalg.inv(sums[:-1, :-1] + RIDGE * np.diag([1.0] * N_FEATURES + [1e-6]))
    model.weights = inverse @ sums[:-1, -1]

    def unseen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            x, y = model.features(_matrix(batch.column(0))), np.array(batch.column(1).to_pylist(), float)
            own = np.minimum(np.einsum("ij,jk,ik->i", x, inverse, x, optimize=True), 0.999)
            raw = (x @ model.weights - own * y) / (1 - own)
            bins = np.clip((raw + 0.5) / 2 * BINS, 0, BINS - 1).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(bins), pa.array(y)], ["bin", "y"])

    bins = rows.mapInArrow(unseen, "bin int, y double").groupBy("bin").agg(
        F.sum("y").alias("good"), F.count("*").alias("n")).orderBy("bin").collect()
    model.raw = np.array([(b["bin"] + 0.5) * 2 / BINS - 0.5 for b in bins])
    model.steps = isotonic([b["good"] for b in bins], [b["n"] for b in bins])
    return model


def isotonic(good: list[float], n: list[float]) -> np.ndarray:
    """The non-decreasing shares nearest to ``good / n``, by pooling neighbours that are out of order."""
    pools: list[list[float]] = []
    for g, m in zip(good, n):
        pools.append([g, m, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return np.concatenate([np.full(int(k), g / m) for g, m, k in pools])


def score_quality(stats: DataFrame, model: QualityModel) -> DataFrame:
    """``stats`` rows (``doc_id``, ``stats``) as ``doc_id`` and ``score``, from 0 (poor) to 1 (good)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(model.score(_matrix(batch.column(1))))], ["doc_id", "score"])

    return stats.select("doc_id", "stats").mapInArrow(
        run, f"doc_id {stats.schema['doc_id'].dataType.simpleString()}, score double")
