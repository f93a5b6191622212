from __future__ import annotations

import glob
import gzip
import hashlib

import pytest

from quarry.llm.warc import CHUNK_BYTES, ByteStream, chunk_rows, read_chunks, write_archives

#: Made-up pages: payloads that look like archive headers, that end in line breaks, and that need several segments.
PAGES = [
    (1, "http://a.example/ü x\r\nWARC-Type: warcinfo", "<p>\r\n\r\nWARC/1.1\r\nContent-Length: 9\r\n\r\n" * 40_000),
    (2, None, None), (3, "http://a.example/", ""), (4, "u", "é" * 1_500_001 + "\r\n"), (5, "u", "é" * 1_500_001 + "\r\n"),
    (6, "u", "x" * 99), (7, "u", "x" * 99), (8, "u", "x" * 100), (9, "u", "x" * 100), (9, "v", "x" * 100), (None, "u", "x" * 100),
    (10, "u", "\n"), (11, "u", "\r\n\r\n" * 3), (12, "u", "a" * CHUNK_BYTES), (13, "u", "b" * 2 * CHUNK_BYTES), (14, "u", "\x00\r"),
]


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("warc") / "archives")
    write_archives(spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(3), folder)
    return folder


def test_pages_come_back_whole_and_copies_refer_to_the_first(spark, archives):
    payloads: dict = {}
    last = {}
    for row in sorted(read_chunks(spark, archives).collect(), key=lambda r: r["chunk_no"]):
        key = row["record_id"], row["url"]
        payloads[key] = payloads.get(key, b"") + row["chunk"]
        assert len(row["chunk"]) <= CHUNK_BYTES
        if row["record_type"] == "response":
            assert (row["payload_bytes"], row["payload_digest"]) == (len(payloads[key]), hashlib.sha256(payloads[key]).hexdigest())
        if row["last"]:
            last[key] = row
    assert len(last) == len(PAGES)
    revisits = {("5", "u"): "4", ("9", "u"): "8", ("9", "v"): "8", (None, "u"): "8"}
    assert {k: r["refers_to"] for k, r in last.items() if r["record_type"] == "revisit"} == revisits
    for page_id, url, html in PAGES:
        whole = (html or "").encode()
        key = next(k for k in last if k[0] == (str(page_id) if page_id else None) and (k[0] != "9" or k[1] == url))
        assert payloads[key] == (b"" if key in revisits else whole)
        assert (last[key]["payload_bytes"], last[key]["payload_digest"]) == (len(whole), hashlib.sha256(whole).hexdigest())


def test_without_payload_one_row_per_page_remains(spark, archives):
    rows = read_chunks(spark, archives, with_payload=False).collect()
    assert len(rows) == len(PAGES) and all(r["last"] and r["chunk"] is None for r in rows)


def test_damage_is_noticed(archives):
    whole = b"".join(gzip.open(f).read() for f in sorted(glob.glob(f"{archives}/*.gz")))
    cut = [whole[i:i + 777] for i in range(0, len(whole), 777)]
    assert sum(row[5] for row in chunk_rows(ByteStream(iter(cut)))) == len(PAGES)
    for damaged in (whole[:-100], whole.replace(b"aaaa", b"aaab", 1), whole[50:]):
        with pytest.raises(ValueError):
            list(chunk_rows(ByteStream(iter([damaged]))))


def test_an_empty_table_gives_archives_without_records(spark, tmp_path):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "none"))
    assert read_chunks(spark, str(tmp_path / "none")).count() == 0
