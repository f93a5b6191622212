"""The named corpus queries on a small folder: every column against a plain computation from its definition."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import duckdb
import pytest
import sentencepiece
import xxhash

from quarry.llm import queries

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.fixture(scope="module")
def folder(data_dir) -> str:
    return os.path.join(data_dir, "odd")


def table(folder: str, name: str, columns: str) -> list[tuple]:
    return duckdb.sql(f"SELECT {columns} FROM '{folder}/{name}.parquet' ORDER BY 1").fetchall()


@pytest.fixture(scope="module")
def texts(folder) -> dict[int, str | None]:
    return dict(table(folder, "documents", "doc_id, text"))


def by_id(df) -> dict:
    return {row[0]: tuple(row)[1:] for row in df.collect()}


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_shards(spark, folder, texts):
    rows = by_id(queries.sharded_documents(spark, folder))
    load, slots = dict.fromkeys(range(40), 0), {}
    for doc_id, (size, crc, law, shard, slot, grown) in rows.items():
        whole = (texts[doc_id] or "").encode()
        assert (size, crc, law, grown) == (len(whole) + 16, zlib.crc32(whole), "bytes", None)
        load[shard] += size
        slots.setdefault(shard, []).append(slot)
    assert rows.keys() == texts.keys() and all(sorted(s) == list(range(len(s))) for s in slots.values())
    largest = max(r[0] for r in rows.values())
    assert max(load.values()) - min(load.values()) <= 2 * largest


def test_contamination(spark, folder, texts):
    windows: dict[tuple, set] = {}
    for item, text in table(folder, "benchmark", "item_id, text"):
        words = WORD.findall(lowered(text))
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i:i + 10]), set()).add(str(item))
    expected = {}
    for doc_id, text in texts.items():
        words, hit, items = WORD.findall(lowered(text)), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if found := windows.get(tuple(words[i:i + size])):
                    hit |= set(range(i, i + size))
                    items |= found
        expected[doc_id] = (len(words), len(hit), len(items), sha256(",".join(sorted(items))), bool(hit))
    assert by_id(queries.contaminated_documents(spark, folder)) == expected


def test_languages(spark, folder, texts):
    known = dict(table(folder, "documents", "doc_id, lang"))
    rows = by_id(queries.document_languages(spark, folder))
    assert rows.keys() == texts.keys()
    judged = [d for d in rows if is_held_out(d) and known[d] and rows[d][1] != "und"]
    assert sum(rows[d][1] == known[d] for d in judged) >= 0.97 * len(judged)
    for doc_id, (held, language, score) in rows.items():
        assert held == is_held_out(doc_id) and 0 <= score <= 1
        assert (language == "und") == (not any(map(str.isalpha, texts[doc_id] or "")))


def test_urls(spark, folder):
    rules = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
             ("allow", "com", "/fr/"), ("block", "com", "/de/")]
    rows = by_id(queries.judged_urls(spark, folder))
    pages = table(folder, "pages", "page_id, url")
    assert len(rows) == len(pages)
    for page_id, url in pages:
        rest = (url or "").partition("://")[2]
        host = re.match("[^/?#]*", rest)[0]
        path = re.match("[^?#]*", rest[len(host):])[0]
        host = lowered(host)
        fitting = [(len(h + p), h + p, v) for v, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        assert rows[page_id][:2] == (host, path)
        if fitting:
            assert rows[page_id][2:4] == max(fitting)[1:]
        else:
            assert rows[page_id][2] is None and rows[page_id][3] in ("allow", "block")


def test_exact_duplicates(spark, folder, texts):
    groups: dict[str, list] = {}
    for doc_id, text in texts.items():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append(doc_id)
    expected = {}
    for bare, ids in groups.items():
        best = min(ids, key=lambda d: (-len(texts[d] or ""), d))
        expected |= {d: (best, len(ids), d == best, sha256(bare)) for d in ids}
    assert by_id(queries.exact_duplicate_documents(spark, folder)) == expected


def test_near_duplicates(spark, folder, texts):
    prints = {}
    for doc_id, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2) if words else 0)]
        prints[doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    parent = {d: d for d in prints}

    def root(d: int) -> int:
        while parent[d] != d:
            d = parent[d]
        return d

    ids = sorted(prints)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    assert by_id(queries.near_duplicate_documents(spark, folder)) == {d: (f"{prints[d]:016x}", root(d)) for d in ids}


def test_secrets(spark, folder, texts):
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    rows = by_id(queries.document_secrets(spark, folder))
    for doc_id, text in texts.items():
        spans = [(m.start(), 0, "assign", m.end()) for m in assign.finditer(text or "") if len(m[2]) >= 6]
        spans += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 20]
        spans += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 24]
        base = [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)]
        *counts, digest, found = rows[doc_id]
        assert counts == [sum(s[2] == kind for s in spans) for kind in ("assign", "access", "hex")]
        assert digest == sha256(",".join(base)) and set(base) <= set(found.split(","))


def test_quality(spark, folder, texts):
    labels = dict(table(folder, "labels", "doc_id, quality"))
    rows = by_id(queries.scored_quality(spark, folder))
    assert rows.keys() == texts.keys()
    for doc_id, (held, score, predicted) in rows.items():
        assert held == is_held_out(doc_id) and 0 <= score <= 1 and predicted == (score >= 0.5)
    judged = [d for d in rows if is_held_out(d) and labels.get(d) is not None]
    assert sum(rows[d][2] == labels[d] for d in judged) >= 0.9 * len(judged)


def test_pieces(spark, folder, texts):
    model = sentencepiece.SentencePieceProcessor(model_file=queries.tokenizer_path())
    for doc_id, (ids, n_pieces, crc) in by_id(queries.encoded_documents(spark, folder)).items():
        text = texts[doc_id]
        if text is not None:
            assert ids == model.encode(text) and n_pieces == len(ids) and crc == zlib.crc32(text.encode())
