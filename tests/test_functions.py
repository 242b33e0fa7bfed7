import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfcast.functions import columns as C


def test_discount_guards_missing_and_zero_base(spark):
    rows = [(4.0, 3.0), (4.0, 10.0), (4.0, -1.0), (0.0, 3.0), (None, 3.0), (4.0, None), (-2.0, 1.0)]
    df = spark.createDataFrame(rows, "base double, price double")
    got = [r[0] for r in df.select(C.discount_pct("price", "base")).collect()]
    assert got == [0.25, -1.0, 1.0, 0.0, 0.0, None, 0.0]


def test_nan_price_becomes_null(spark):
    df = spark.createDataFrame([(float("nan"),), (None,), (2.5,)], "p double")
    assert [r[0] for r in df.select(C.nan_to_null("p")).collect()] == [None, None, 2.5]


def test_qc_ratios_zero_unless_positive_divisor(spark):
    df = spark.createDataFrame([(6, 3, 2), (6, 0, 0), (6, None, 2)], "units bigint, visits bigint, hhs bigint")
    got = df.select(C.ratio_or_zero("units", "visits"), C.ratio_or_zero("visits", "hhs")).collect()
    assert [tuple(r) for r in got] == [(2.0, 1.5), (0.0, 0.0), (0.0, 0.0)]


def test_calendar_year_is_not_paired_with_iso_week(spark):
    df = spark.createDataFrame(
        [(dt.date(2011, 1, 1),), (dt.date(2008, 12, 31),), (dt.date(2021, 1, 2),), (dt.date(2019, 12, 28),)], "d date"
    )
    got = df.select(C.calendar_year("d"), C.calendar_month("d"), C.iso_week("d")).collect()
    assert [tuple(r) for r in got] == [(2011, 1, 52), (2008, 12, 1), (2021, 1, 53), (2019, 12, 52)]


def test_promo_indicator(spark):
    df = spark.createDataFrame([(0, 0, 0), (1, 0, 0), (0, 0, 1), (0, 1, 1)], "f int, d int, t int")
    assert [r[0] for r in df.select(C.any_promo("f", "d", "t")).collect()] == [0, 1, 1, 1]


@pytest.mark.parametrize(
    "x, text",
    [(0.0, "0.0"), (0.1, "0.1"), (0.05, "0.05"), (0.125, "0.12"), (0.545, "0.55"), (0.575, "0.57"), (-0.05, "-0.05"),
     (-0.0001, "0.0"), (0.15000000000000002, "0.15"), (-1.0, "-1.0")],
)
def test_discount_bucket_rounds_scaled_value_half_even(spark, x, text):
    df = spark.createDataFrame([(x,)], "x double")
    assert df.select(C.discount_bucket("x")).first()[0] == text


def test_every_bucket_text_is_shortest_decimal(spark):
    df = spark.range(-100, 101).select((F.col("id") / 100.0).alias("x"))
    got = {r[0] for r in df.select(C.discount_bucket("x")).collect()}
    expected = {repr(round(k / 100, 2) + 0.0) for k in range(-100, 101)}
    assert got == expected


def test_error_terms(spark):
    df = spark.createDataFrame([(10.0, 12.0), (0.0, 0.0), (0.0, 3.0), (5.0, 4.0)], "a double, p double")
    mae, smape = df.agg(F.avg(C.abs_error("a", "p")), F.avg(C.smape_term("a", "p"))).first()
    assert mae == pytest.approx(1.5)
    assert smape == pytest.approx(0.601010, abs=1e-6)


def test_units_floor_at_zero(spark):
    df = spark.createDataFrame([(-3.0,), (0.0,), (1.0,)], "x double")
    got = [r[0] for r in df.select(C.to_units("x")).collect()]
    assert got[0] == 0.0 and got[1] == 0.0 and got[2] == pytest.approx(1.718281828)


def test_utc_date_ignores_session_zone(spark):
    ts = dt.datetime(2020, 1, 1, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    assert df.select(C.utc_date("t")).first()[0] == dt.date(2020, 1, 1)
