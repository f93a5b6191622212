"""Every stage of the corpus pipeline against a plain reading of what it should keep."""

from __future__ import annotations

import os
import re

import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from quarry.llm.queries import near_duplicates, quality_of, tokenizer_path

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.fixture(scope="module")
def stages(spark, data_dir, tmp_path_factory) -> list:
    """The table that goes into each stage and the one that comes out of the last; some rows are repeated,
    one has no id, and some differ from others only by case.
    """
    folder, home = os.path.join(data_dir, "odd"), tmp_path_factory.mktemp("stages")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    unnamed = docs.where("doc_id = 7").withColumn("doc_id", F.lit(None).cast("long"))
    near = docs.where("doc_id % 20 = 1").withColumns({"doc_id": F.col("doc_id") + 1_000_000, "text": F.lower("text")})
    tables = [docs.unionByName(docs.where("doc_id % 50 = 0")).unionByName(unnamed).unionByName(near)]
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, tables[-1], folder).write.parquet(f"{home}/{number}")
        tables.append(spark.read.parquet(f"{home}/{number}"))
    return tables


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def bare(text: str | None) -> str:
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def test_each_stage_keeps_what_it_should(spark, data_dir, stages):
    folder = os.path.join(data_dir, "odd")
    given, good, distinct, apart, clean, encoded = [rows(t) for t in stages]
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    poor = {r.doc_id for r in quality_of(stages[0], labels).collect() if r.predicted == 0}
    assert poor and good == [r for r in given if r[0] is None or r[0] not in poor]

    best: dict[str, tuple] = {}
    for doc_id, text, *_ in good:
        if doc_id is not None:
            best[bare(text)] = min(best.get(bare(text), (1,)), (-len(text or ""), doc_id))
    kept = {doc_id for _, doc_id in best.values()}
    assert distinct == [r for r in good if r[0] is None or r[0] in kept]

    groups = {r.doc_id: r.component_id for r in near_duplicates(stages[2], shingle_words=3, max_distance=3).collect()}
    assert apart == [r for r in distinct if r[0] is None or groups[r[0]] == r[0]] and len(apart) < len(distinct)

    windows = set()
    for item in spark.read.parquet(f"{folder}/benchmark.parquet").collect():
        words = WORD.findall((item.text or "").lower())
        windows |= {tuple(words[i:i + 10]) for i in range(max(1, len(words) - 9) if words else 0)}

    def leaks(text: str | None) -> bool:
        words = WORD.findall((text or "").lower())
        return any(tuple(words[i:i + n]) in windows for n in {len(w) for w in windows} for i in range(len(words) - n + 1))

    assert clean == [r for r in apart if r[0] is None or not leaks(r[1])] and len(clean) < len(apart)
    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path())
    texts = {r[0]: r[1] for r in clean}
    assert len(encoded) == len(clean)
    assert all(ids == (None if texts[doc_id] is None else model.encode(texts[doc_id])) for doc_id, ids, *_ in encoded)


def test_run_gives_the_last_stage(spark, data_dir):
    result = corpus_pipeline.run(spark, os.path.join(data_dir, "sf0.001"))
    assert result.columns == ["doc_id", "ids", "n_pieces", "decoded_crc32"] and result.count() > 0
