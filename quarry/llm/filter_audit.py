"""How document filters interact: what each removes, repeats or alone catches, in every order."""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import settled

WORD = r"[^\x20\x09-\x0D]+"
#: The filters that judge a document by its own text, as bits of its failure pattern; ``E``, for copies, follows them.
TEXT_FILTERS = "ABCD"
FILTERS = TEXT_FILTERS + "E"
MEASURES = ("documents", "good", "toxic")


def text_failures(text: Column, words: Column) -> dict[str, Column]:
    """Whether a text fails each filter: too few words, repetitive, too many capitals, or symbols of code and tables."""
    n_words, capitals = F.size(words), F.char_length(text) - F.char_length(F.regexp_replace(text, "[A-Z]+", ""))
    return {
        "A": n_words < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * n_words,
        "C": 100 * capitals > 3 * F.char_length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failure_counts(docs: DataFrame, labels: DataFrame, part: str = "lang", doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Documents per ``part`` and ``pattern`` of failed filters, with those labelled good and toxic among them.

    Bit i of the pattern is set if the document fails filter i of ``FILTERS``.
    A null text is empty, a null part is ''.  Of documents with the same text
    the one with the smallest id passes ``E`` and all others fail; a row repeated
    with its id is a copy too.  A document is good or toxic if any of its labels says so.

    Copies share a text and so every other outcome.  They are therefore counted
    as if all failed ``E``, and the first of each text is then moved over:
    two aggregations that start before the shuffle, without a join on the text.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    marks = labels.groupBy(F.col("doc_id").alias("id")).agg(
        *[F.max(F.coalesce((F.col(c) == 1).cast("long"), F.lit(0))).alias(m) for c, m in (("quality", "good"), ("toxic", "toxic"))])
    read = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                       whole.alias("text"), F.regexp_extract_all(whole, F.lit(WORD), F.lit(0)).alias("words"))
    failed = text_failures(F.col("text"), F.col("words"))
    judged = read.select("id", "part", F.unhex(F.sha2("text", 256)).alias("digest"),
                         sum(failed[f].cast("int") * (1 << i) for i, f in enumerate(TEXT_FILTERS)).alias("pattern"))
    marked = settled(judged.join(marks, "id", "left").fillna(0, ["good", "toxic"]).withColumn("documents", F.lit(1).cast("long")))
    first = (marked.groupBy("digest").agg(F.min(F.struct("id", "part", "pattern", *MEASURES)).alias("row")).select("row.*"))
    copy = 1 << len(TEXT_FILTERS)
    moved = first.select("*", F.explode(F.array(F.lit(-1), F.lit(1))).alias("sign"))

    def counted(rows: DataFrame, pattern: Column, sign: Column) -> DataFrame:
        return rows.groupBy("part", pattern.alias("pattern")).agg(*[F.sum(sign * F.col(m)).alias(m) for m in MEASURES])

    as_copies = counted(marked, F.col("pattern") + copy, F.lit(1))
    moves = counted(moved, F.col("pattern") + F.when(F.col("sign") < 0, copy).otherwise(0), F.col("sign"))
    return as_copies.unionByName(moves).groupBy("part", "pattern").agg(*[F.sum(m).alias(m) for m in MEASURES])


def filter_interactions(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Per ``part``, order of the filters and step: what the step's filter does after those before it.

    ``counts`` has the columns of ``failure_counts``.  The result has ``kept``
    and ``removed`` documents, ``redundant`` ones that fail the filter but were
    gone already, ``unique_fails`` that no other filter catches, the good and
    toxic documents lost, and ``shapley``: what the filter removes, summed over all orders.

    A part's counts form a tensor with an axis per filter (0 passes, 1 fails).
    Every figure is a contraction of it that takes pass, fail or both along
    each axis.
    """
    n = len(filters)
    orders = list(permutations(range(n)))
    passes, fails, both = np.eye(2, dtype=np.int64)[0], np.eye(2, dtype=np.int64)[1], np.ones(2, np.int64)
    kept, removed, failing, alone = (np.empty((len(orders) * n, n, 2), np.int64) for _ in range(4))
    kept[:], removed[:], failing[:], alone[:] = both, both, both, passes
    for row, (order, step) in enumerate((order, step) for order in orders for step in range(n)):
        kept[row, list(order[:step + 1])] = passes
        removed[row, list(order[:step])] = passes
        for picked in (removed, failing, alone):
            picked[row, order[step]] = fails
    steps = {"filter_order": ["".join(filters[i] for i in order) for order in orders for _ in order],
             "step": np.tile(np.arange(1, n + 1, dtype=np.int32), len(orders))}
    at_step = np.array(orders).ravel()

    def contract(tensor: np.ndarray, picked: np.ndarray) -> np.ndarray:
        """The counts that each row of ``picked`` selects, for each measure."""
        operands = [x for axis in range(n) for x in (picked[:, axis], [n + 1, axis])]
        return np.einsum(tensor, [*range(n), n], *operands, [n + 1, n], optimize=True)

    def interactions(part: pd.DataFrame) -> pd.DataFrame:
        by_pattern = np.zeros((1 << n, len(MEASURES)), np.int64)
        by_pattern[part["pattern"].to_numpy()] = part[list(MEASURES)].to_numpy()
        # The lowest bit varies fastest, so the first filter is the last axis until they are turned round.
        tensor = by_pattern.reshape((2,) * n + (-1,)).transpose([*reversed(range(n)), n])
        lost = contract(tensor, removed)
        return pd.DataFrame({
            "part": part["part"].iloc[0], **steps, "kept": contract(tensor, kept)[:, 0], "removed": lost[:, 0],
            "redundant": contract(tensor, failing)[:, 0] - lost[:, 0], "unique_fails": contract(tensor, alone)[:, 0],
            "good_lost": lost[:, 1], "toxic_lost": lost[:, 2],
            "shapley": np.array([lost[at_step == f, 0].sum() for f in range(n)])[at_step]})

    return counts.groupBy("part").applyInPandas(
        interactions, "part string, filter_order string, step int, kept long, removed long, redundant long, "
                      "unique_fails long, good_lost long, toxic_lost long, shapley long")
