"""Exact deduplication by recipes of content-defined chunks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import join_groups, settled

#: A chunk ends after one of these letter pairs, at 1024 characters or later, and at 8192 at the latest.
CHUNK = r"(?s).{1022,8190}?(?:er|en|on|re)|.{1,8192}"
WHITE_SPACE = " \t\n\x0b\f\r"

#: The same result in SQL, straight from the normalised texts; ``documents`` is the input.
EXACT_DUPLICATES_SQL = r"""
WITH t AS (
  SELECT doc_id, length(coalesce(text, '')) AS n,
         regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS norm
  FROM documents)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY norm ORDER BY n DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY norm) AS group_size,
       doc_id = first_value(doc_id) OVER (PARTITION BY norm ORDER BY n DESC, doc_id) AS kept,
       sha256(norm) AS text_sha256
FROM t
"""


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when they are identical without white space; a null text
    counts as empty.  Of equal texts the longest original stays, then the one
    with the smallest id (``keep_id``).  Exactly one row per text is ``kept``,
    also where rows are repeated with their id or have none.

    A text is cut into chunks where its own letters say so, so equal texts are
    cut alike wherever they lie.  Its recipe is the list of its chunks' 64-bit
    identifiers: only identifiers are shuffled and compared, never texts.
    Identifiers are verified against the chunks' SHA-256 digests; a document
    with an identifier that stands for two different chunks is compared by its
    digests instead.  Groups are counted before the shuffle, so a text that a
    third of all rows share costs no more than others.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    bare = whole
    for character in WHITE_SPACE:
        bare = F.replace(bare, F.lit(character), F.lit(""))
    recipes = settled(
        docs.select(F.col(doc_id).alias("doc_id"), F.char_length(whole).alias("length"), bare.alias("bare"))
        .select("doc_id", "length", F.sha2("bare", 256).alias("text_sha256"),
                F.regexp_extract_all("bare", F.lit(CHUNK), F.lit(0)).alias("chunks"))
        .select("doc_id", "length", "text_sha256",
                F.transform("chunks", lambda c: F.xxhash64(c)).alias("ids"),
                F.transform("chunks", lambda c: F.unhex(F.sha2(c, 256))).alias("digests"),
                F.monotonically_increasing_id().alias("row")))
    return _groups(_verified(recipes))


def _verified(recipes: DataFrame) -> DataFrame:
    """Adds ``recipe``: the chunk identifiers, or the digests where an identifier is ambiguous."""
    chunk = F.explode(F.arrays_zip("ids", "digests")).alias("chunk")
    ambiguous = settled(recipes.select(chunk).select("chunk.ids", "chunk.digests").distinct()
                        .groupBy("ids").count().where("count > 1").select(F.col("ids").alias("id")))
    by_digest = F.transform("digests", lambda d: F.hex(d))
    by_id = F.transform("ids", lambda i: F.hex(i))
    if ambiguous.isEmpty():
        # The usual case: no chunk needs to be sent to the list of ambiguous identifiers.
        return recipes.select("row", "doc_id", "length", "text_sha256", F.array_join(by_id, ",").alias("recipe"))
    doubtful = (recipes.select("row", F.explode("ids").alias("id")).join(ambiguous, "id")
                .select("row").distinct().withColumn("doubtful", F.lit(True)))
    return recipes.join(doubtful, "row", "left").select(
        "row", "doc_id", "length", "text_sha256",
        F.array_join(F.when(F.col("doubtful"), by_digest).otherwise(by_id), ",").alias("recipe"))


def _groups(recipes: DataFrame) -> DataFrame:
    groups = settled(recipes.groupBy("recipe").agg(
        F.count("*").alias("group_size"),
        F.min(F.struct(-F.col("length"), F.col("doc_id").isNull(), F.col("doc_id"), F.col("row"))).alias("best")))
    # The row spreads the documents of a text that a large part of all share.
    return join_groups(recipes, groups, "recipe", "group_size", "row").select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"), "text_sha256")
