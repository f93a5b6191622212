"""The fits against dense least squares, and what an expected price may and may not depend on."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from quarry.operators.regression import normal_equations
from quarry.plans.price_models import implausible_prices, price_index

CLEANED = ("month string, town string, flat_type string, flat_model string, storey_range string, "
           "floor_area_sqm double, lease_commence_year long, resale_price double")


def sales(n: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        month, town, kind = rng.randrange(12), rng.choice("ABCD"), rng.choice(["3 ROOM", "4 ROOM"])
        area, lease = rng.uniform(40, 150), rng.randrange(1970, 2010)
        price = 5000 * math.exp(0.03 * month + 0.2 * "ABCD".index(town) + 0.01 * (lease - 1990) + rng.gauss(0, 0.05)) * area ** 0.9
        # The model follows from the type, so that some effects are redundant.
        rows.append((f"2015-{month + 1:02d}", town, kind, "Big" if kind == "4 ROOM" else "Small",
                     rng.choice(["01 TO 03", "04 TO 06"]), area, lease, price))
    return rows


def dense_index(rows: list[tuple]) -> dict[str, float]:
    columns, months = [], sorted({r[0] for r in rows})
    for i in range(5):
        columns += [[float(r[i] == v) for r in rows] for v in (months if i == 0 else sorted({r[i] for r in rows}))]
    columns += [[math.log(r[5]) for r in rows], [r[6] - 1990.0 for r in rows]]
    fit = np.linalg.lstsq(np.array(columns).T, np.log([r[7] for r in rows]), rcond=None)[0]
    return {m: 100 * math.exp(fit[i] - fit[0]) for i, m in enumerate(months)}


def test_index_equals_dense_least_squares_and_ignores_the_price_level(spark):
    rows = sales(600, 1)
    odd = [(*rows[0][:5], 0.0, 1990, 5e5), (*rows[0][:5], 80.0, None, 5e5), (*rows[0][:5], 80.0, 1990, None),
           (*rows[0][:5], 80.0, 1990, float("nan")), (*rows[0][:5], 80.0, 1990, -1.0)]
    want = dense_index(rows)
    for factor in (1, 1000):
        table = spark.createDataFrame([(*r[:7], r[7] and r[7] * factor) for r in rows + odd], CLEANED)
        found = {r["month"]: (r["n"], r["price_index"]) for r in price_index(table).collect()}
        assert {m: n for m, (n, _) in found.items()} == {m: sum(r[0] == m for r in rows) for m in want}
        assert {m: i for m, (_, i) in found.items()} == pytest.approx(want, rel=1e-9)
        assert found["2015-01"][1] == 100
    assert price_index(spark.createDataFrame([], CLEANED)).count() == 0


def test_leaving_a_fold_out_equals_a_fit_without_its_rows(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["a", "b", None]), rng.choice(["x", "y", "z"]), rng.random(), rng.random(), i % 3) for i in range(90)]
    schema = "c string, d string, x double, y double, fold int"
    whole = normal_equations(spark.createDataFrame(rows, schema), "y", ["c", "d"], ["x"], "fold", 3).solve(leave_out=1, penalty=0.5)
    rest = normal_equations(spark.createDataFrame([r for r in rows if r[4] != 1], schema), "y", ["c", "d"], ["x"]).solve(penalty=0.5)
    assert whole.constant == pytest.approx(rest.constant) and whole.slopes == pytest.approx(rest.slopes)
    assert all(whole.levels[c] == pytest.approx(rest.levels[c]) for c in ("c", "d"))


RAW = CLEANED.replace("lease_commence_year", "lease_commence_date") + ", record_id string"


def test_an_implausible_price_is_found_and_does_not_vouch_for_itself(spark):
    rows = [(*r, f"{i:04d}") for i, r in enumerate(sales(800, 2))]
    odd = [(None, None, None, None, None, None, None, 3e5, "n0"), ("2015-13", " a ", "3  room", "?", "x", float("nan"), 1900, 3e5, "n1"),
           ("2015-01", "Z", "9 ROOM", "Rare", "01 TO 03", 1e6, 2005, 3e5, "n2"), (*rows[0][:7], None, "n3"), (*rows[0][:7], float("nan"), "n4"),
           (*rows[0][:7], 0.0, "n5"), (*rows[0][:7], -5.0, "n6")]

    def judge(price: float) -> dict:
        changed = (*rows[5][:7], price, rows[5][8])
        table = spark.createDataFrame([*rows[:5], changed, *rows[6:], *odd], RAW)
        return {r["record_id"]: r for r in implausible_prices(table).collect()}

    usual, tenfold = judge(rows[5][7]), judge(rows[5][7] * 10)
    assert usual["0005"]["expected_price"] == pytest.approx(tenfold["0005"]["expected_price"], rel=1e-12)
    assert not usual["0005"]["is_implausible"] and tenfold["0005"]["is_implausible"]
    assert usual.keys() == {r[8] for r in rows + odd} - {"n3", "n4"}
    assert all(math.isfinite(r["expected_price"]) and r["expected_price"] > 0 for r in usual.values())
    assert usual["n5"]["is_implausible"] and usual["n6"]["is_implausible"]
    assert np.median([abs(r["resale_price"] / r["expected_price"] - 1) for r in usual.values()]) < 0.06
