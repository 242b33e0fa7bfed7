import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfcast.operators.cross_effects import cross_promo_effects
from shelfcast.operators.drift import input_drift
from shelfcast.operators.payback import promo_payback

ROWS = "week_end_date date, store_num int, upc bigint, units bigint, is_promo int, category string"
WEEKS = [dt.date(2021, 1, 2) + dt.timedelta(7 * i) for i in range(5)]


def effects(spark, rows):
    return {(r["promo_upc"], r["other_upc"]): r for r in cross_promo_effects(spark.createDataFrame(rows, ROWS)).collect()}


def test_units_against_the_mean_of_weeks_without_the_promotion(spark):
    """One store: 8 and 6 units in promoted weeks, 10 and 10 otherwise."""
    promoted = [1, 1, 0, 0]
    rows = [(w, 1, 1, 5, p, "Bars") for w, p in zip(WEEKS, promoted)]
    rows += [(w, 1, 2, u, 0, " BARS ") for w, u in zip(WEEKS, (8, 6, 10, 10))]
    rows += [(WEEKS[0], 1, 3, 7, 0, None), (WEEKS[0], 1, 4, 7, 0, "Soap")]
    got = effects(spark, rows)
    assert set(got) == {(1, 2)}  # product 2 is never promoted
    r = got[1, 2]
    assert (r["category"], r["stores"], r["promo_weeks"], r["units"]) == ("BARS", 1, 2, 14)
    assert (r["expected_units"], r["effect"]) == (20.0, pytest.approx(-0.3))


def test_stores_without_both_kinds_of_week_and_weeks_of_own_promotion_are_left_out(spark):
    rows = [(WEEKS[0], 1, 1, 5, 1, "a"), (WEEKS[1], 1, 1, 5, 0, "a"), (WEEKS[2], 1, 1, 5, 1, "a"),
            (WEEKS[0], 1, 2, 3, 0, "a"), (WEEKS[1], 1, 2, 0, 0, "a"), (WEEKS[2], 1, 2, 90, 1, "a"),
            (WEEKS[0], 2, 1, 5, 1, "a"), (WEEKS[0], 2, 2, 50, 0, "a")]
    got = effects(spark, rows)
    r = got[1, 2]
    assert (r["stores"], r["promo_weeks"], r["units"], r["expected_units"], r["effect"]) == (1, 1, 3, 0.0, None)


def payback(spark, units, promoted, days=None, category=" Bars"):
    days = days or [7 * k for k in range(len(units))]
    rows = [(WEEKS[0] + dt.timedelta(d), 1, 1, u, p, category) for d, u, p in zip(days, units, promoted)]
    return [tuple(r) for r in promo_payback(spark.createDataFrame(rows, ROWS)).collect()]


def test_sales_after_a_promotion_count_against_it(spark):
    assert payback(spark, [10, 10, 20, 6, 10], [0, 0, 1, 0, 0]) == [("BARS", 1, 20, 10.0, 16, 20.0, 6.0)]
    assert payback(spark, [9, 10, 10], [1, 1, 0], category=None) == []  # nothing sold at normal terms before
    # The last four plain rows before count, across a gap; a gap also ends a promotion, and the next one the weeks after it.
    assert payback(spark, [99, 1, 2, 3, 6, 8, 9, 5, 7, 50], [0, 0, 0, 0, 0, 1, 1, 0, 1, 0], [0, 7, 14, 21, 35, 42, 56, 63, 70, 105]) == [
        ("BARS", 3, 24, 3.0 + 3.0 + 4.0, 5, 3.0, 16.0)]


def drift_of(spark, rows, schema="part string, x double, c string"):
    frame = spark.createDataFrame(rows, schema)
    return {r["input"]: r for r in input_drift(frame, F.col("part") == "history", ["x"], ["c"]).collect()}


def test_drift_by_hand(spark):
    got = drift_of(spark, [("history", 1.0, "A"), ("history", 2.0, "A"), ("holdout", 2.0, "A"), ("holdout", 3.0, "B")])
    assert tuple(got["x"])[1:] == (0.0, 0.0, 0.5, None)
    assert tuple(got["c"])[1:] == (0.0, 0.0, 0.5, 0.5)


def test_nulls_are_missing_numbers_but_a_category(spark):
    got = drift_of(spark, [("history", None, None), ("history", 5.0, "A"), ("holdout", None, "A"), ("holdout", None, "A")])
    assert tuple(got["x"])[1:] == (0.5, 1.0, None, None)  # the holdout has no number to compare
    assert tuple(got["c"])[1:] == (0.5, 0.0, 0.5, 0.0)


def test_shares_of_nothing_are_null(spark):
    got = drift_of(spark, [("history", 1.0, "A")])
    assert tuple(got["x"])[1:] == (0.0, None, None, None) and tuple(got["c"])[1:] == (0.0, None, None, None)
    assert {tuple(r)[1:] for r in drift_of(spark, []).values()} == {(None, None, None, None)}


def test_many_values_over_many_ranges(spark):
    """Numbers 0 to 9999 in history and 2500 to 12499 in the holdout are a quarter apart."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbers = spark.range(10_000)
        frame = numbers.selectExpr("'history' AS part", "double(id) AS x", "'A' AS c").unionByName(
            numbers.selectExpr("'holdout' AS part", "double(id + 2500) AS x", "'A' AS c"))
        got = {r["input"]: r["drift"] for r in input_drift(frame, F.col("part") == "history", ["x"], ["c"]).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got == {"x": pytest.approx(0.25), "c": 0.0}
