"""Data-quality profiles of the sales loads and current rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.columns import share, utc_date


def quality_checks() -> tuple:
    """Checks counted over current rows, in report order: (name, condition)."""
    return (
        ("null_price", F.col("price").isNull()),
        ("null_base_price", F.col("base_price").isNull()),
        ("zero_base_price", F.col("base_price") == 0),
        ("price_above_base", F.col("price").isNotNull() & F.col("base_price").isNotNull()
         & (F.col("price") > F.col("base_price"))),
        ("zero_visits", F.col("visits") == 0),
        ("null_visits", F.col("visits").isNull()),
        ("null_hhs", F.col("hhs").isNull()),
        ("zero_units", F.col("units") == 0),
        ("visits_above_units", F.col("visits") > F.col("units")),
    )


def quality_counts(current: DataFrame) -> DataFrame:
    """One row per check: rows meeting it (zero included) and their share of all rows.

    All checks are counted in one aggregate pass and then unpivoted.
    """
    checks = quality_checks()
    counts = current.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count(F.when(cond, 1)).alias(name) for name, cond in checks],
    )
    names = [n for n, _ in checks]
    long = counts.unpivot(["_total"], names, "check", "rows")
    return long.select("check", F.col("rows").cast("bigint"), share("rows", "_total").alias("share"))


def load_lag_profile(movement: DataFrame) -> DataFrame:
    """Per sales week: rows, load delay range in days, distinct loads and restated rows.

    Exact repeats (equal source_file and source_row) count once.
    """
    distinct_rows = movement.groupBy("week_end_date", "source_file", "source_row").agg(
        F.first("loaded_at").alias("loaded_at")
    )
    lag = F.datediff(utc_date("loaded_at"), F.col("week_end_date"))
    return distinct_rows.groupBy("week_end_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(lag).cast("int").alias("min_lag_days"),
        F.max(lag).cast("int").alias("max_lag_days"),
        F.count_distinct("loaded_at").alias("loads"),
        F.count(F.when(F.col("source_file").startswith("restated/"), 1)).alias("restated_rows"),
    )


def approx_distinct_counts(current: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct stores, products, series and weeks.

    A relative standard deviation of 1% keeps estimates within 5% in far more
    than 99% of runs; the sketches merge map-side, so one pass and a one-row
    shuffle suffice.
    """
    return current.agg(
        F.approx_count_distinct("store_num", rsd).alias("stores"),
        F.approx_count_distinct("upc", rsd).alias("products"),
        F.approx_count_distinct(F.struct("store_num", "upc"), rsd).alias("series"),
        F.approx_count_distinct("week_end_date", rsd).alias("weeks"),
    )
