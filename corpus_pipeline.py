"""Prepares a document corpus for training: poor text, copies and benchmark passages go, the rest is encoded.

``STAGES`` lists the steps in order.  Each takes the documents that the step
before kept, and decides about all of them.  Rows that share an id count as one
document and stay or go together; rows without an id always stay.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import read_table
from quarry.llm.decontaminate import contamination
from quarry.llm.exact_dedup import exact_duplicates
from quarry.llm.pieces import PieceModel
from quarry.llm.queries import MAX_DISTANCE, SHINGLE_WORDS, WINDOW_WORDS, pieces_of, quality_of, tokenizer_path
from quarry.llm.simhash import near_duplicates
from quarry.session import shared_dir


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs``, all columns as they are, less the ids in ``dropped``; rows without an id stay."""
    return docs.join(dropped.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_poor_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier rejects go."""
    return without(docs, quality_of(docs, read_table(spark, folder, "labels")).where("predicted = 0"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents with the same text one stays, with all rows of its id."""
    ids = exact_duplicates(docs).groupBy("doc_id").agg(F.max("kept").alias("kept"))
    return without(docs, ids.where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-duplicates the document with the smallest id stays."""
    groups = near_duplicates(docs, shingle_words=SHINGLE_WORDS, max_distance=MAX_DISTANCE)
    return without(docs, groups.where("doc_id <> component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item go."""
    found = contamination(docs, read_table(spark, folder, "benchmark"), window_words=WINDOW_WORDS)
    return without(docs, found.where("n_hit > 0"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The remaining documents as piece ids."""
    return pieces_of(docs, PieceModel(tokenizer_path()))


STAGES = [
    ("quality classifier", drop_poor_text),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("piece encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; each stage's result is written to the shared folder and read from there."""
    docs = read_table(spark, folder, "documents")
    home = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{home}/{number}")
        docs = spark.read.parquet(f"{home}/{number}")
    return docs
