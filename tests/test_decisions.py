"""Hand-worked cases of the steps behind next week's recommendations, promotion slots, policy gains and backtests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows
from shelfcast.operators import policy as pol
from shelfcast.operators.features import add_lag_features, last_rows
from shelfcast.operators.split import growing_histories
from shelfcast.schemas import LAG_COLUMNS

WEEK = dt.date(2021, 6, 5)
CANDIDATE = ("store_num int, upc long, mult_rank int, combo_rank int, price_mult double, promo_feature int, promo_display int, "
             "promo_tpr_only int, is_promo int, revenue_pred double")


def candidates(spark, rows):
    """(store, upc, multiplier rank, combination rank, revenue); combination 1 is plain, 2 a feature, 3 a display."""
    flags = {1: (0, 0, 0, 0), 2: (1, 0, 0, 1), 3: (0, 1, 0, 1)}
    full = [(s, u, m, c, (1.0, 0.9)[m - 1], *flags[c], r) for s, u, m, c, r in rows]
    return spark.createDataFrame(full, CANDIDATE).withColumn("week_end_date", F.lit(WEEK))


def test_promotion_slots_by_gain(spark):
    got = pol.promo_slots(candidates(spark, [
        (1, 10, 1, 1, 8.0), (1, 10, 2, 1, 9.0), (1, 10, 1, 2, 12.0), (1, 10, 2, 2, 12.0), (1, 10, 1, 3, 12.0),  # gain 3, ties
        (1, 11, 1, 1, 1.0), (1, 11, 1, 2, 6.0), (1, 11, 2, 2, None),  # gain 5
        (1, 12, 1, 1, None), (1, 12, 1, 2, 90.0),  # no plain revenue
        (1, 13, 1, 1, 5.0),  # no promotion
        (1, 9, 1, 1, 1.0), (1, 9, 1, 3, 4.0),  # gain 3 again, smaller upc
        (2, 10, 1, 1, 3.0), (2, 10, 1, 2, 1.0),
    ])).collect()
    assert {(r["store_num"], r["upc"]): tuple(r)[3:] for r in got} == {
        (1, 11): (1, 5.0, 6.0, 1.0, 1.0, 1, 0, 0),
        (1, 9): (2, 3.0, 4.0, 1.0, 1.0, 0, 1, 0),
        (1, 10): (3, 3.0, 12.0, 9.0, 1.0, 1, 0, 0),
        (1, 12): (4, None, 90.0, None, 1.0, 1, 0, 0),
        (1, 13): (5, None, None, 5.0, None, None, None, None),
        (2, 10): (1, -2.0, 1.0, 3.0, 1.0, 1, 0, 0),
    }


def test_gain_over_what_stores_really_did(spark):
    """Two compared contexts, one without a price, one without a candidate, and a category with nothing to compare."""
    schema = ("upc long, observed boolean, category string, units long, price double, base_price double, is_promo int, mult_rank int, "
              "combo_rank int, revenue_pred double, score_penalised double")
    rows = [
        (1, True, "a", 5, 2.0, 2.0, 0, 0, 0, 9.0, 9.0), (1, False, "a", 5, 1.8, 2.0, 1, 1, 2, 12.0, -13.0), (1, False, "a", 5, 2.0, 2.0, 0, 1, 1, 10.0, 10.0),
        (2, True, "a", 1, 4.0, 4.0, 1, 0, 0, 6.0, -19.0), (2, False, "a", 1, 4.0, 4.0, 0, 1, 1, 8.0, 8.0),
        (3, True, "a", 7, None, 4.0, 1, 0, 0, None, None), (3, False, "a", 7, 4.0, 4.0, 0, 1, 1, 8.0, 8.0),
        (4, True, "a", 7, 4.0, 4.0, 1, 0, 0, 99.0, 99.0),
        (5, True, None, 7, 4.0, 0.0, 1, 0, 0, 3.0, 3.0), (5, False, None, 7, 0.0, 0.0, 0, 1, 1, 0.0, 0.0),
    ]
    scored = spark.createDataFrame(rows, schema).withColumns({"week_end_date": F.lit(WEEK), "store_num": F.lit(1)})
    got = {(r["policy"], r["category"]): tuple(r)[2:] for r in pol.gain_over_actual(scored).collect()}
    assert got == {
        ("revenue_only", "a"): (2, 2, 14.0, 0.5, 15.0, 20.0, 0.5, pytest.approx(1 / 3)),
        ("penalised", "a"): (2, 2, 14.0, 0.5, 15.0, 18.0, 0.0, pytest.approx(0.2)),
        ("revenue_only", None): (0, 1, 0.0, None, 0.0, 0.0, None, None),
        ("penalised", None): (0, 1, 0.0, None, 0.0, 0.0, None, None),
    }


def sales(spark, weeks):
    rows = [(WEEK + dt.timedelta(7 * w), 1, upc, 10 * w + upc, 5 + w, 4, 2.0 + w, 8.0) for upc, last in weeks for w in range(last)]
    return spark.createDataFrame(rows, "week_end_date date, store_num int, upc long, units long, visits long, hhs long, price double, base_price double")


def test_the_next_row_has_the_lags_that_the_frame_would_give_it(spark):
    current = sales(spark, [(1, 9), (2, 3), (3, 1)])
    new = current.groupBy("store_num", "upc").agg(F.date_add(F.max("week_end_date"), 70).alias("week_end_date"))
    frame = add_lag_features(current.unionByName(new, allowMissingColumns=True).withColumn("discount_pct", (F.col("base_price") - F.col("price")) / 8))
    expected = frame.where("units is null").select("upc", *LAG_COLUMNS)
    got = last_rows(current)
    assert_same_rows(got.select("upc", *LAG_COLUMNS).collect(), expected.collect())
    assert {r["upc"]: r["last_week"] for r in got.collect()} == {1: WEEK + dt.timedelta(56), 2: WEEK + dt.timedelta(14), 3: WEEK}


def test_histories_grow_and_tests_follow_them(spark):
    frame = sales(spark, [(upc, 10) for upc in range(4)])
    folds = growing_histories(frame, (0.5, 0.6, 0.61, 0.8))
    # Weeks 0 to 9 have four rows each; 0.6 and 0.61 of them cut behind the same week, so the first of the two has no test rows.
    assert [(f.percent, f.history_rows, f.history.count(), f.test.count()) for f in folds] == [
        (50, 20, 20, 4), (61, 24, 24, 8), (80, 32, 32, 8)]
    assert folds[0].last_history_week == WEEK + dt.timedelta(28)
    assert growing_histories(frame.limit(0), (0.5, 0.8)) == []
    assert [f.percent for f in growing_histories(frame.where("week_end_date = '2021-06-05'"), (0.5,))] == []
