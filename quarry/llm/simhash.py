"""Near-duplicate detection by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import settled, small_batches
from quarry.llm.components import connected_components

HASH_SEED = 42
SEGMENTS = 2
SEGMENT_BITS = 64 // SEGMENTS


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The 64-bit SimHash of a UTF-8 text; zero for a text without words.

    A bit is one if it is set in more than half of the hashes of the text's
    word shingles (ASCII letters in lower case, repeats included).  A text
    with fewer words than a shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=HASH_SEED), shingles),
                         dtype="<u8", count=len(words) - width + 1)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[start:start + (1 << 16)].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, doc_id: str, text: str, shingle_words: int) -> DataFrame:
    """``(doc_id, fingerprint)`` with the fingerprint as a signed long; a null text has no words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [fingerprint(t or b"", shingle_words) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text")).mapInArrow(
        run, "doc_id long, fingerprint long")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3,
                    max_distance: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (signed long) and ``component_id`` for every document.

    Fingerprints that differ in at most ``max_distance`` bits are linked;
    ``component_id`` is the smallest id that links lead to, the document's own
    included.  Links are sought between distinct fingerprints, so copies cost
    nothing, and a group of copies of any size is one node.
    """
    marked = settled(fingerprints(docs, doc_id, text, shingle_words))
    classes = settled(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    merged = connected_components(close_pairs(classes, max_distance))
    named = classes.join(merged, classes["first_id"] == merged["node"], "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component_id"))
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def close_pairs(classes: DataFrame, max_distance: int) -> DataFrame:
    """Pairs ``(a, b)`` of ``first_id`` whose distinct fingerprints differ in at most ``max_distance`` bits.

    Each fingerprint is indexed under both of its halves.  Two fingerprints
    within the distance have a half that differs in at most half as many bits,
    so looking up all halves within that radius finds every pair.  Of two
    halves that differ in an odd number of bits exactly one has an even number
    of ones, and only that one looks up the other.
    """
    radius = max_distance // SEGMENTS
    balls = [sum(1 << bit for bit in bits) for n in range(radius + 1) for bits in combinations(range(SEGMENT_BITS), n)]
    even = [m for m in balls if m.bit_count() % 2 == 0]
    segment = F.explode(F.array(*[
        F.struct(F.lit(i).alias("part"),
                 F.shiftrightunsigned("fingerprint", i * SEGMENT_BITS).bitwiseAND((1 << SEGMENT_BITS) - 1).alias("key"))
        for i in range(SEGMENTS)])).alias("s")
    table = classes.select("fingerprint", "first_id", segment).select("fingerprint", "first_id", "s.part", "s.key")
    masks = F.when(F.bit_count("key") % 2 == 0, F.array(*map(F.lit, balls))).otherwise(F.array(*map(F.lit, even)))
    probes = (table.select("part", F.col("fingerprint").alias("other"), F.col("first_id").alias("other_id"), "key",
                           F.explode(masks).alias("mask"))
              .withColumn("key", F.col("key").bitwiseXOR(F.col("mask"))))
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= max_distance
    once = (F.bit_count("mask") % 2 == 1) | (F.col("fingerprint") < F.col("other"))
    return (probes.join(table, ["part", "key"]).where(near & once)
            .select(F.col("first_id").alias("a"), F.col("other_id").alias("b")))
