"""The corpus operators with production parameters, each over its whole tables.

Every function takes the session and the folder that holds the tables.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.centroids import cluster
from quarry.llm.common import held_out, read_table, settled
from quarry.llm.decontaminate import contamination
from quarry.llm.exact_dedup import exact_duplicates
from quarry.llm.filter_audit import failure_counts, filter_interactions
from quarry.llm.html_text import extract_text
from quarry.llm.language import identify_language, learn_languages
from quarry.llm.pieces import PieceModel, round_trip
from quarry.llm.quality import document_statistics, learn_quality, score_quality
from quarry.llm.secrets import find_secrets
from quarry.llm.sharding import kd_shards
from quarry.llm.simhash import near_duplicates
from quarry.llm.url_filter import Rule, judge_urls
from quarry.llm.warc import read_chunks, write_archives
from quarry.session import shared_dir

SHARDS = 40
ROW_OVERHEAD_BYTES = 16
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
WINDOW_WORDS = 10
URL_RULES = [
    Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/"),
]


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and place in it, with shards of nearly equal size."""
    whole = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    metadata = read_table(spark, folder, "documents").select(
        "doc_id", (F.length(whole) + ROW_OVERHEAD_BYTES).cast("long").alias("size"), F.crc32(whole).alias("text_crc32"),
        F.log("n_chars").alias("log_chars"), F.crc32("lang").alias("lang_code"), F.crc32("source").alias("source_code"))
    placed = kd_shards(metadata, "doc_id", "size", ["log_chars", "lang_code", "source_code", "doc_id"], SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int"),
                         F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and in how many items."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"),
                          window_words=WINDOW_WORDS)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a third of the documents is kept out of the learning."""
    docs = read_table(spark, folder, "documents")
    trees = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    return identify_language(docs, trees).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed, by rule or by the path templates of its host."""
    return judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one that stays of all with the same text."""
    return exact_duplicates(read_table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near-duplicates it belongs to."""
    found = near_duplicates(read_table(spark, folder, "documents"), shingle_words=SHINGLE_WORDS, max_distance=MAX_DISTANCE)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds passwords, tokens, keys and parts of credentials."""
    return find_secrets(read_table(spark, folder, "documents")).select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def scored_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality, learned from the labelled documents that are not held out."""
    return quality_of(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def quality_of(docs: DataFrame, labels: DataFrame) -> DataFrame:
    stats = settled(document_statistics(docs))
    examples = stats.join(labels.select("doc_id", F.col("quality").alias("label")).dropna(), "doc_id")
    scores = score_quality(stats, learn_quality(examples.where(~held_out(F.col("doc_id")))))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page, laid out as a reader sees it."""
    return extract_text(read_table(spark, folder, "pages"))


def tokenizer_path() -> str:
    """The piece model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as piece ids, with the checksum of the text that they decode to."""
    return pieces_of(read_table(spark, folder, "documents"), PieceModel(tokenizer_path()))


def pieces_of(docs: DataFrame, model: PieceModel) -> DataFrame:
    return round_trip(docs, model).select("doc_id", "ids", F.size("ids").alias("n_pieces"),
                                          F.crc32(F.col("text").cast("binary")).alias("decoded_crc32"))


def audited_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What each document filter removes, repeats and alone catches, per language and in every order."""
    return filter_interactions(failure_counts(read_table(spark, folder, "documents"), read_table(spark, folder, "labels")))


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every usable embedding, with exact distances."""
    return cluster(read_table(spark, folder, "embeddings")).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages into WARC archives in the shared folder and returns what is read back from them."""
    pages, archives = read_table(spark, folder, "pages"), f"{shared_dir(spark)}/archives-{uuid.uuid4().hex}"
    write_archives(pages, archives)
    id_type = pages.schema["page_id"].dataType
    return read_chunks(spark, archives, with_payload=False).select(
        F.col("record_id").cast(id_type).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(id_type).alias("refers_to"))
