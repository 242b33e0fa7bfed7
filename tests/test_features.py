import datetime as dt

from pyspark.sql import functions as F

from shelfcast.operators.features import ROWS_A_TASK, add_lag_features, add_price_promo, deal_series, series_gaps
from shelfcast.plans import inputs

BASE = dt.date(2020, 1, 4)


def series(spark, weeks, units, store=1, upc=5):
    rows = [(BASE + dt.timedelta(weeks=w - 1), store, upc, u, u + 1, None, 2.0 + w, 4.0, 0, 0, 0)
            for w, u in zip(weeks, units)]
    return spark.createDataFrame(
        rows, "week_end_date date, store_num int, upc bigint, units bigint, visits bigint, hhs bigint, price double, "
              "base_price double, feature int, display int, tpr_only int")


def lagged(df):
    return [r.asDict() for r in add_lag_features(add_price_promo(df)).orderBy("store_num", "upc", "week_end_date").collect()]


def test_lags_count_rows_across_gaps(spark):
    got = lagged(series(spark, [1, 2, 3, 6, 7, 8], [10, 20, 30, 40, 50, 60]))
    assert [r["units_lag_1"] for r in got] == [0, 10, 20, 30, 40, 50]
    assert [r["units_lag_4"] for r in got] == [0, 0, 0, 0, 10, 20]
    assert [r["units_roll_4"] for r in got] == [0, 10, 15, 20, 25, 35]
    assert [r["price_lag_1"] for r in got] == [0.0, 3.0, 4.0, 5.0, 8.0, 9.0]
    assert [r["hhs_lag_1"] for r in got] == [0.0] * 6  # missing earlier values are 0.0
    assert all(isinstance(r["units_lag_1"], float) for r in got)


def test_changing_a_later_row_never_changes_earlier_lags(spark):
    a = lagged(series(spark, [1, 2, 3, 4, 5], [1, 2, 3, 4, 5]))
    b = lagged(series(spark, [1, 2, 3, 4, 5], [1, 2, 3, 4, 500]))
    assert a[:4] == b[:4]


def test_series_are_independent(spark):
    both = series(spark, [1, 2], [1, 2]).unionByName(series(spark, [1, 2], [7, 8], store=2))
    got = {(r["store_num"], r["week_end_date"]): r["units_lag_1"] for r in lagged(both)}
    assert got[(2, BASE)] == 0.0 and got[(2, BASE + dt.timedelta(weeks=1))] == 7.0


def test_gap_report(spark):
    got = series_gaps(series(spark, [1, 2, 5, 6, 9], [1, 1, 1, 1, 1])).first()
    assert (got["weeks"], got["missing_weeks"], got["longest_gap"]) == (5, 4, 2)


def test_series_are_dealt_over_as_many_tasks_as_their_rows_need(spark):
    rows = spark.range(100).selectExpr("cast(id % 10 as int) store_num", "id % 5 upc", "id")
    dealt = deal_series(rows, 40 * ROWS_A_TASK + 1)
    assert dealt.rdd.getNumPartitions() == 41
    places = dealt.withColumn("task", F.spark_partition_id()).groupBy("store_num", "upc").agg(F.countDistinct("task").alias("tasks"))
    assert {r["tasks"] for r in places.collect()} == {1}


def test_the_frame_of_large_tables_keeps_all_cores_busy(spark, sf0001, monkeypatch):
    cores, loads = spark.sparkContext.defaultParallelism, inputs.movement(spark, sf0001).count()
    monkeypatch.setattr("shelfcast.operators.features.ROWS_A_TASK", loads // (2 * cores))
    tasks = inputs.frame(spark, sf0001).rdd.getNumPartitions()
    assert tasks > cores and tasks % cores == 0
