"""What a flat should cost: a price index free of the mix of flats, and prices that can't be right."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions import spaced_form, usable_number, well_formed_month
from quarry.operators.regression import frequent_levels, level, normal_equations
from quarry.plans.resale import PRICE, RECORD_ID

EFFECTS = ["month", "town", "flat_type", "flat_model", "storey_range"]
#: Values of an attribute with an effect of their own.  Rarer ones are pooled, so the model stays small however many
#: misspellings there are.
MOST_VALUES = 500
FOLDS = 5
#: A value that few rows have tells little: it counts as if so many more rows had shown no effect.
HELD_BACK = 5.0
#: The middle part of all areas and lease years that is taken at face value.
TRUSTED = [0.005, 0.5, 0.995]


def price_index(cleaned: DataFrame) -> DataFrame:
    """``month``, ``n`` sales and ``price_index`` (first month 100), as if the same flats were sold every month.

    Fits ln(price) by ordinary least squares with an effect per month, town,
    flat type, flat model and storey range, and slopes for ln(area) and the
    lease year.  Sales without a positive price and area or without a lease
    year are left out.
    """
    def positive(c: str) -> Column:
        return usable_number(c) & (F.col(c) > 0)

    # Shifted near 0, which the constant of the fit takes up.
    sales = cleaned.where(positive(PRICE) & positive("floor_area_sqm") & F.col("lease_commence_year").isNotNull()).select(
        *EFFECTS, (F.log(PRICE) - 13).alias("log_price"), (F.log("floor_area_sqm") - 4.5).alias("log_area"),
        ((F.col("lease_commence_year") - 1990) / 10).alias("lease_decade"))
    fit = normal_equations(sales, "log_price", EFFECTS, ["log_area", "lease_decade"]).solve()
    effects = fit.levels["month"]
    first = effects[min(effects)] if effects else 0.0
    index = cleaned.sparkSession.createDataFrame(
        [(month, 100 * math.exp(effect - first)) for month, effect in effects.items()], "month string, price_index double")
    return sales.groupBy("month").agg(F.count(F.lit(1)).alias("n")).join(F.broadcast(index), "month").select(
        "month", "n", "price_index")


def implausible_prices(raw: DataFrame) -> DataFrame:
    """Every priced row with the price expected for such a flat; ``is_implausible`` below half or above twice of it.

    The expected price comes from a log-linear model of the same attributes as
    the index.  Rows are dealt into five parts by their id, and each is judged
    by a fit over the other four, so a price never vouches for itself.

    Spellings count as one if they differ by case or white space.  A missing,
    malformed or rare value has no effect of its own; a missing area or lease
    year counts as the median, and one far from all others as the edge of the usual range.
    Every row thus gets a finite price above 0.
    """
    words = {c: spaced_form(c) for c in EFFECTS if c != "month"} | {"month": F.when(well_formed_month("month"), F.col("month"))}
    area = F.when(usable_number("floor_area_sqm") & (F.col("floor_area_sqm") > 0), F.log("floor_area_sqm"))
    flats = raw.select(
        RECORD_ID, PRICE, *[words[c].alias(c) for c in EFFECTS], area.alias("log_area"),
        F.col("lease_commence_date").cast("double").alias("lease_year"),
        F.pmod(F.xxhash64(RECORD_ID), F.lit(FOLDS)).cast("int").alias("fold"),
    ).where(usable_number(PRICE))

    known = frequent_levels(flats, EFFECTS, MOST_VALUES)
    numbers = ["log_area", "lease_year"]
    usual = flats.agg(*[F.percentile_approx(c, TRUSTED).alias(c) for c in numbers]).first()

    def trusted(c: str) -> Column:
        low, middle, high = usual[c] or (0.0, 0.0, 0.0)
        spread = (high - low) or 1.0
        return ((F.greatest(F.lit(low), F.least(F.lit(high), F.coalesce(F.col(c), F.lit(middle)))) - middle) / spread).alias(c)

    described = flats.select(RECORD_ID, PRICE, "fold", *[trusted(c) for c in numbers],
                             *[level(F.when(F.col(c).isin(known[c]), F.col(c))).alias(c) for c in EFFECTS])
    priced = described.where(F.col(PRICE) > 0).withColumn("log_price", F.log(PRICE))
    equations = normal_equations(priced, "log_price", EFFECTS, numbers, "fold", FOLDS)
    fits = [equations.solve(leave_out=fold, penalty=HELD_BACK) for fold in range(FOLDS)]

    def of_fold(values: list[float]) -> Column:
        return F.element_at(F.array(*map(F.lit, values)), F.col("fold") + 1)

    expected = of_fold([f.constant for f in fits])
    for c in numbers:
        expected += F.col(c) * of_fold([f.slopes[c] for f in fits])
    judged = described
    for c in EFFECTS:
        # At most MOST_VALUES and the pooled one.
        effects = raw.sparkSession.createDataFrame(
            [(v, [f.levels[c].get(v, 0.0) for f in fits]) for v in equations.positions[c]], f"{c} string, _{c} array<double>")
        judged = judged.join(F.broadcast(effects), c, "left")
        expected += F.coalesce(F.element_at(f"_{c}", F.col("fold") + 1), F.lit(0.0))
    return judged.select(RECORD_ID, PRICE, F.exp(expected).alias("expected_price")).withColumn(
        "is_implausible", (F.col(PRICE) < F.col("expected_price") / 2) | (F.col(PRICE) > F.col("expected_price") * 2))
