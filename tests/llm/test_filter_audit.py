from __future__ import annotations

import random
import re
from itertools import permutations

from quarry.llm.filter_audit import failure_counts, filter_interactions


def plain_audit(docs: list[tuple], good: set, toxic: set) -> dict:
    """Applies the filters one after the other, for every part and order."""
    first: dict[str, int] = {}
    for doc_id, text, _ in sorted(docs, key=lambda d: d[0]):
        first.setdefault(text or "", doc_id)
    failed: dict[str, dict[int, set]] = {}
    for doc_id, text, lang in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        outcome = {"A": len(words) < 200, "B": 2 * len(set(words)) < len(words),
                   "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                   "D": bool(re.search("[#$%&*|]", text)), "E": first[text] < doc_id}
        failed.setdefault(lang or "", {})[doc_id] = {f for f, bad in outcome.items() if bad}
    rows, total = {}, {}
    for part, of in failed.items():
        for order in permutations("ABCDE"):
            left = set(of)
            for step, f in enumerate(order, 1):
                gone = {d for d in left if f in of[d]}
                left -= gone
                total[part, f] = total.get((part, f), 0) + len(gone)
                rows[part, "".join(order), step] = (
                    len(left), len(gone), sum(f in x for x in of.values()) - len(gone), sum(x == {f} for x in of.values()),
                    len(gone & good), len(gone & toxic))
    return {key: (*row, total[key[0], key[1][key[2] - 1]]) for key, row in rows.items()}


def test_every_order_equals_filtering_step_by_step(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choice(words) for _ in range(n)) + end
             for words in (["a", "b"], [f"w{i}" for i in range(900)], ["Ab", "C", "d", *map(str, range(300))])
             for n in (0, 1, 199, 200, 400) for end in ("", " 5%")]
    docs = [(i, rng.choice([*texts, None]), rng.choice(["en", "de", "", None])) for i in range(300)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 300, 2)]
    counts = failure_counts(spark.createDataFrame(docs, "doc_id long, text string, lang string"),
                            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    found = {tuple(r)[:3]: tuple(r)[3:] for r in filter_interactions(counts).collect()}
    assert found == plain_audit(docs, {i for i, q, _ in labels if q}, {i for i, _, t in labels if t})


def test_repeated_rows_are_copies_and_empty_tables_give_nothing(spark):
    labels = spark.createDataFrame([(1, 1, 0), (1, None, 1)], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame([(1, "same", "x"), (1, "same", "x"), (None, None, None)], "doc_id long, text string, lang string")
    step = {r["part"]: r for r in filter_interactions(failure_counts(docs, labels)).where("filter_order = 'EABCD' and step = 1").collect()}
    assert (step["x"]["kept"], step["x"]["removed"], step["x"]["good_lost"], step["x"]["toxic_lost"]) == (1, 1, 1, 1)
    assert (step[""]["kept"], step[""]["removed"]) == (1, 0)
    assert filter_interactions(failure_counts(docs.limit(0), labels)).count() == 0
