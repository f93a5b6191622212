"""The corpus operators on small made-up rows, held against plain computations of the same results."""

from __future__ import annotations

import os
import random
import time

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.decontaminate import contamination, words_of
from quarry.llm.exact_dedup import EXACT_DUPLICATES_SQL, exact_duplicates
from quarry.llm.html_text import extract_text, visible_text
from quarry.llm.language import identify_language, learn_languages
from quarry.llm.pieces import PieceModel, decode_pieces, encode_pieces, round_trip
from quarry.llm.quality import document_statistics, isotonic, learn_quality, score_quality
from quarry.llm.secrets import find_secrets
from quarry.llm.sharding import kd_shards
from quarry.llm.simhash import close_pairs, fingerprint, near_duplicates
from quarry.llm.url_filter import Rule, judge_urls

#: Made up for the tests; extra columns bear names that the operators use themselves.
DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, fingerprint string"
WORDS = "the cat sat on a mat while rain fell over old stone walls near quiet green hills and rivers".split()


def texts() -> list[str | None]:
    rng = random.Random(3)
    plain = [" ".join(rng.choices(WORDS, k=rng.randint(1, 80))) for _ in range(30)]
    odd = [None, "", "   \n", "x", "é ß 漢字 ١٢", "word " * 30_000, "solid" * 20_000]
    return plain + odd + plain[:5] + [plain[0].replace(" ", "\n")] * 3


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 else "s", None, 1, "f") for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, DOC_SCHEMA).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOC_SCHEMA)


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_exact_duplicates_equal_the_sql(docs):
    con = duckdb.connect()
    documents = docs.select("doc_id", "text").toArrow()
    con.register("documents", documents)
    want = {r[0]: r[1:] for r in con.sql(EXACT_DUPLICATES_SQL).fetchall()}
    assert {k: tuple(r)[1:] for k, r in by_id(exact_duplicates(docs)).items()} == want


def test_near_duplicates_equal_all_pairs(docs):
    prints = [fingerprint((t or "").encode(), 3) for t in texts()]
    group = list(range(len(prints)))
    for _ in prints:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if ((a ^ b) & (2**64 - 1)).bit_count() <= 3:
                    group[i] = group[j] = min(group[i], group[j])
    found = by_id(near_duplicates(docs))
    assert [found[i]["fingerprint"] for i in range(len(prints))] == prints
    assert [found[i]["component_id"] for i in range(len(prints))] == group


def test_close_pairs_finds_every_distance(spark):
    rng = random.Random(5)
    base = [rng.getrandbits(64) for _ in range(20)]
    near = [b ^ sum(1 << i for i in rng.sample(range(64), n)) for b in base for n in (1, 2, 3, 4)]
    values = sorted({v - (v >> 63 << 64) for v in base + near})
    classes = spark.createDataFrame(list(zip(values, range(len(values)))), "fingerprint long, first_id long")
    want = {(i, j) for i, a in enumerate(values) for j, b in enumerate(values)
            if i < j and ((a ^ b) & (2**64 - 1)).bit_count() <= 3}
    assert {tuple(sorted(r)) for r in close_pairs(classes, 3).collect()} == want


def test_components_of_a_long_chain(spark):
    chain = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    found = {r["node"]: r["component"] for r in connected_components(chain.union(spark.createDataFrame([(900, 901)]))).collect()}
    assert found == dict.fromkeys(range(200), 0) | {900: 900, 901: 900}


def test_contamination_equals_scanning(spark, docs):
    passage = " ".join(texts()[3].split()[:12]) if len(texts()[3].split()) > 12 else texts()[3]
    items = [(1, passage), (2, "Quiet, green"), (2, "Quiet, green"), (3, None), (4, "..."), (None, "old stone")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for item, text in items:
        words = words_of((text or "").encode())
        width = min(10, len(words))
        for i in range(len(words) - width + 1 if width else 0):
            windows.setdefault(tuple(words[i:i + width]), set()).add(item)
    for block_bytes in (1 << 20, 20):
        found = by_id(contamination(docs, benchmark, block_bytes=block_bytes))
        for i, text in enumerate(texts()):
            words, hit, seen = words_of((text or "").encode()), set(), set()
            for window, owners in windows.items():
                for at in range(len(words) - len(window) + 1):
                    if tuple(words[at:at + len(window)]) == window:
                        hit |= set(range(at, at + len(window)))
                        seen |= owners
            row = found[i]
            assert (row["n_words"], row["n_hit"]) == (len(words), len(hit))
            assert row["items"] == sorted(map(str, seen - {None}))


def test_shards_are_even_and_gapless(docs):
    rows = docs.where("length(text) < 1000 or text is null").select(
        "doc_id", F.coalesce(F.length("text"), F.lit(0)).alias("size"), "n_chars", F.crc32("lang").alias("code"))
    placed = kd_shards(rows, "doc_id", "size", ["n_chars", "code", "doc_id"], 3).collect()
    sizes = [sum(r["size"] for r in placed if r["shard"] == s) for s in range(3)]
    assert len(placed) == rows.count() and max(sizes) - min(sizes) <= 2 * max(r["size"] for r in placed)
    for s in range(3):
        slots = sorted(r["slot"] for r in placed if r["shard"] == s)
        assert slots == list(range(len(slots)))


def test_languages_are_told_apart(spark):
    rng = random.Random(1)
    german = "der hund schläft unter dem großen baum während wolken über die stadt ziehen".split()
    rows = [(i, " ".join(rng.choices(w, k=40)), lang) for i in range(40) for w, lang in ((WORDS, "en"), (german, "de"))]
    trees = learn_languages(spark.createDataFrame(rows[:60], "doc_id long, text string, lang string"))
    asked = [(0, "Rain fell over the quiet hills", "en"), (1, "Der Baum über dem Hund", "de"), (2, None, "und"),
             (3, "", "und"), (4, "12 ... 34", "und"), (5, "hund baum " * 300_000, "de")]
    found = by_id(identify_language(spark.createDataFrame(asked, "doc_id long, text string, lang string"), trees))
    assert [found[i]["lang_pred"] for i in range(6)] == [a[2] for a in asked]
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_code_lengths_are_those_of_a_distribution(spark):
    trees = learn_languages(spark.createDataFrame([("abcabd", "x"), ("aab", "x"), ("abz", "y")], "text string, lang string"))
    for before in (b"    a", b"  zab", b"caabc", b"qqqqq", b"bcabc"):
        shares = np.zeros(2)
        for byte in range(256):
            nodes = trees.longest(np.frombuffer(b" " + before + bytes([byte]), dtype=np.uint8))
            shares += np.exp2(-(trees.own[nodes[-1]] + trees.escapes[nodes[-2]]))
        assert np.allclose(shares, 1, atol=1e-5)


def test_code_lengths_follow_the_longest_context(spark):
    trees = learn_languages(spark.createDataFrame([("thin thick " * 50, "x")], "text string, lang string"))
    thin, both, thik = trees.code_lengths([b"thin", b"thin thick", b"thik"])[:, 0]
    # "n" follows "thi" half of the time, "k" never does, although it is as frequent as "n".
    assert thin < both < thik and thik > thin + 4


def test_urls_follow_the_longest_rule(spark):
    rules = [Rule("allow", "org", "/"), Rule("block", "example.org", "/es/")]
    pages = [(1, "https://WWW.Example.org/es/1?q=/"), (2, "http://example.org/en"), (3, "http://forg/es/"), (4, None),
             (5, "no scheme"), (6, "http://a.org#x"), (7, "x://a.org?u=://b")]
    found = by_id(judge_urls(spark.createDataFrame(pages, "page_id long, url string"), rules), "page_id")
    assert {k: (r["host"], r["path"], r["rule"]) for k, r in found.items()} == {
        1: ("www.example.org", "/es/1", "example.org/es/"), 2: ("example.org", "/en", "org/"), 3: ("forg", "/es/", None),
        4: ("", "", None), 5: ("", "", None), 6: ("a.org", "", None), 7: ("a.org", "", None)}
    assert found[1]["verdict"] == "block" and found[2]["verdict"] == "allow"


def test_url_templates_learn_from_labelled_branches(spark):
    rules = [Rule("block", "h.net", "/ads/1"), Rule("allow", "h.net", "/news/1")]
    pages = [(i, f"http://h.net/{'ads' if i % 2 else 'news'}/{i % 3}{i}") for i in range(600)]
    found = by_id(judge_urls(spark.createDataFrame(pages, "page_id long, url string"), rules), "page_id")
    assert {r["verdict"] for r in found.values() if r["path"].startswith("/ads/")} == {"block"}
    assert {r["verdict"] for r in found.values() if r["path"].startswith("/news/")} == {"allow"}


def test_url_templates_reach_deep_branches(spark):
    rules = [Rule("block", "h.net", "/a/b/c/d/e/ads/1"), Rule("allow", "h.net", "/a/b/c/d/e/news/1")]
    pages = [(i, f"http://h.net/a/b/c/d/e/{'ads' if i % 2 else 'news'}/{i % 3}{i}") for i in range(300)]
    found = by_id(judge_urls(spark.createDataFrame(pages, "page_id long, url string"), rules), "page_id")
    assert {(r["template"], r["verdict"]) for r in found.values()} == {
        ("/a/b/c/d/e/ads/*", "block"), ("/a/b/c/d/e/news/*", "allow")}


def test_long_paths_take_no_more_jobs(spark):
    def jobs(depth: int) -> int:
        rules = [Rule("block", "h.net", "/ads/"), Rule("allow", "h.net", "/news/")]
        pages = [(i, f"http://h.net/{'ads' if i % 2 else 'news'}" + "".join(f"/{i % 30 + d}" for d in range(depth)))
                 for i in range(60)]
        spark.sparkContext.setJobGroup(f"paths-{depth}", "")
        found = by_id(judge_urls(spark.createDataFrame(pages, "page_id long, url string"), rules), "page_id")
        assert all(r["verdict"] == ("block" if i % 2 else "allow") for i, r in found.items())
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"paths-{depth}"))

    assert 0 < jobs(300) <= jobs(2) + 5


def test_urls_without_labels_follow_their_kind_on_other_hosts(spark):
    rules = [Rule("block", "a.com", "/de/"), Rule("allow", "a.com", "/fr/"), Rule("allow", "a.com", "/it/")]
    pages = [(i, f"http://{'ab'[i // 4 % 2]}.com/{('de', 'en', 'fr', 'it')[i % 4]}/{i}") for i in range(480)]
    found = by_id(judge_urls(spark.createDataFrame(pages, "page_id long, url string"), rules), "page_id").values()
    on_b = {(r["path"][:4], r["template"], r["verdict"]) for r in found if r["host"] == "b.com"}
    assert on_b == {("/de/", "/de/*", "block"), ("/en/", "/en/*", "allow"), ("/fr/", "/fr/*", "allow"), ("/it/", "/it/*", "allow")}
    assert {r["template"] for r in found if r["host"] == "a.com"} == {"/de/*", "/en/*", "/fr|it/*"}


def test_secrets_and_linked_parts(spark):
    # All credentials here are made up for the test.
    linked = "login: anna.b at https://db.example.com:99 with Qw3rTy9uIoPaS5dFgHjK1z"
    rows = [(1, 'é api_key = "abcdef" Password:short token=12'), (2, "AKIA" + "Z" * 16 + " " + "0f" * 12), (3, None),
            (4, linked), (5, linked.replace("https://db.example.com:99", "home")), (6, "ſecret=abcdefgh")]
    found = by_id(find_secrets(spark.createDataFrame(rows, "doc_id long, text string")))
    assert found[1]["base_spans"] == "assign:2:19" and found[2]["base_spans"] == "access:0:20,hex:21:45"
    assert [s.split(":")[0] for s in found[4]["spans"].split(",")] == ["identifier", "endpoint", "secret"]
    assert found[3]["spans"] == found[5]["spans"] == found[6]["spans"] == ""


def test_keys_need_no_endpoint(spark):
    # All credentials here are made up for the test.
    access, secret = "AKIA" + "Q7" * 8, "mAd3Up/F0r+tHiS" + "tEsT5" * 5
    texts = [f"{access} {secret}", f"[default]\naws_access_key_id={access}\naws_secret_access_key={secret}",
             f"aws_access_key_id = ASIAX1 {secret}", f"client_id: {secret}", secret, f"{access}{' far' * 100} {secret}"]
    found = by_id(find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    kinds = [[s.split(":")[0] for s in found[i]["spans"].split(",") if s] for i in range(len(texts))]
    assert kinds == [["access", "secret"], ["access", "secret"], ["identifier", "secret"], [], [], ["access"]]
    start, end = map(int, found[1]["spans"].split(":")[-2:])
    assert texts[1][start:end] == secret


def test_quality_separates_held_out_rows(spark):
    rng = random.Random(2)
    good = [" ".join(rng.choices(WORDS, k=60)) + "." for _ in range(120)]
    rows = [(i, g if i % 2 else " ".join(w.upper() + "!!#" for w in g.split()), i % 2) for i, g in enumerate(good)]
    stats = document_statistics(spark.createDataFrame([*rows, (500, None, 1), (501, "", 1)], "doc_id long, text string, label int"))
    labels = spark.createDataFrame([(i, y) for i, _, y in rows[:80]], "doc_id long, label int")
    scores = by_id(score_quality(stats, learn_quality(stats.join(labels, "doc_id"))))
    assert all((scores[i]["score"] >= 0.5) == bool(y) for i, _, y in rows[80:])
    assert all(0 <= r["score"] <= 1 for r in scores.values()) and len(scores) == 122


def test_isotonic_pools_neighbours():
    assert isotonic([0, 2, 1, 4], [1, 2, 2, 4]).tolist() == [0, 0.75, 0.75, 1]


def test_page_text_is_laid_out():
    page = ("<head><title>t</title></head><p>One<p hidden>no<p style='display: none'>no<p>a <b>b</b>&amp;c"
            "<ul><li>x<li>y<ol><li>z</ol></ul><table><tr><th>k<th>value<tr><td>long key<td>1</table>end<script>'</p>'</script>")
    assert visible_text(page) == ("One\n\na b&c\n\n- x\n- y\n  1. z\n\nk         value\nlong key  1\n\nend")


def test_head_without_end_tag():
    for rest in ("<p>text", "text", "<b>text</b>", "<body>text", "&#116;ext", "</head>text"):
        assert visible_text(f"<html><head> <meta name=a><title>t</title>\n<style>s</style><script>s</script>{rest}") == "text"
    assert visible_text("<head><title>t</title><noscript>no</noscript> </head>") == ""


def test_preformatted_text_keeps_its_lines():
    assert visible_text("<pre>a = 1\n<span>b</span> = 2</pre>") == "a = 1\nb = 2"
    assert visible_text("<p>x<pre>\n\n  <b>if</b> a:\n\n    <i>b</i>\n</pre> <p>y") == "x\n\n\n  if a:\n\n    b\n\ny"


def test_pages_that_are_null_broken_or_deep(spark):
    pages = spark.createDataFrame([(1, None), (2, ""), (3, "<![x <p a='"), (4, "<b>" * 50_000 + "in")], "page_id long, html string")
    found = by_id(extract_text(pages), "page_id")
    assert [found[i]["text"] for i in (1, 2, 4)] == ["", "", "in"]


def test_pieces_equal_the_tokenizer_library(docs):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, library = PieceModel(path), sentencepiece.SentencePieceProcessor(model_file=path)
    for most in (1000, 3):
        decoded = by_id(decode_pieces(encode_pieces(docs, model, dictionary_units=most), model))
        for i, text in enumerate(texts()):
            assert decoded[i]["ids"] == (None if text is None else library.encode(text))
            assert decoded[i]["text"] == text
    assert by_id(round_trip(docs, model)) == decoded


def test_empty_tables(spark, no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    none = [exact_duplicates(no_docs), near_duplicates(no_docs), find_secrets(no_docs),
            identify_language(no_docs, learn_languages(no_docs)), encode_pieces(no_docs, PieceModel(path)),
            contamination(no_docs, no_docs.withColumnRenamed("id", "item_id")),
            kd_shards(no_docs.select("doc_id", "n_chars"), "doc_id", "n_chars", ["doc_id"], 4),
            judge_urls(spark.createDataFrame([], "page_id long, url string"), [])]
    assert [df.count() for df in none] == [0] * len(none)


def test_without_examples_scores_are_even(docs):
    stats = document_statistics(docs)
    model = learn_quality(stats.withColumn("label", F.lit(1)).where("false"))
    assert {r["score"] for r in score_quality(stats, model).collect()} == {0.5}


def test_no_part_of_a_base_span_is_reported_again(spark):
    # Made-up credentials: the assigned value holds five runs of hexadecimal digits.
    runs = "/".join("0123456789abcdef01234567" for _ in range(5))
    text = f"AKIA{'Q7' * 8} secret={runs}/Mad3UpForTheTest{'Q7x' * 5} end"
    found = find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert found["n_hex"] == 5 and found["spans"] == found["base_spans"]


def test_cells_that_span_columns_and_rows_keep_the_others_in_place():
    page = """<table><tr><th>name<th colspan=2>size in metres<th>note
      <tr><td rowspan="2">plank<td>1<td>2<td>a<tr><td>3<td>4<td>b<tr><td colspan=3>all<td>c</table>"""
    assert visible_text(page).split("\n") == [
        
        "name   size in metres  note", "plank  1  2            a", "       3  4            b", "all                    c"]
    assert visible_text("<table><tr><td colspan=x rowspan=-1>a<td colspan=99999999>b<tr><td>c<td>d</table>") == "a  b\nc  d"


def test_closed_details_show_their_summary_only():
    assert visible_text("<details>no<summary>Yes</summary><p>no</details><details open>x</details>after") == "Yes\nx\nafter"


def test_many_unclosed_tags_take_time_in_proportion():
    started = time.perf_counter()
    text = visible_text("<p><button>" + "<b>x<div>" * 110_000)
    assert text.count("x") == 110_000 and time.perf_counter() - started < 20
