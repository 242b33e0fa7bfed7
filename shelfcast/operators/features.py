"""Model-frame features: calendar, price and promotion columns, lags and rolling demand.

Lags count rows, not weeks: series have gaps and a lag reaches across them. All
lag and rolling columns share one window specification, so they are computed by
one sort within one exchange on (store_num, upc).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions import columns as C
from shelfcast.schemas import FLAGS, LAG_COLUMNS, PROMO_FLAGS, SERIES


# Rows of whole series that one task sorts, on average.
ROWS_A_TASK = 500_000


def deal_series(rows: DataFrame, count: int) -> DataFrame:
    """The rows dealt by series over as many tasks as ``count`` rows need.

    Well-compressed rows take far more memory in a sort than in the shuffle, so the size of the shuffle does not tell.
    """
    tasks = max(-(-count // ROWS_A_TASK), rows.sparkSession.sparkContext.defaultParallelism)
    return rows.repartition(tasks, *SERIES)


def deal_series_evenly(rows: DataFrame, count: int) -> DataFrame:
    """As ``deal_series``, over a multiple of the cores, so that no task runs last on its own. Few rows stay where they are.

    Written rows then have files of one size, and every later pass over them keeps all cores busy to its end.
    """
    if count <= ROWS_A_TASK:
        return rows
    at_once = rows.sparkSession.sparkContext.defaultParallelism * ROWS_A_TASK
    return deal_series(rows, -(-count // at_once) * at_once)


def series_window(order_col: str = "week_end_date"):
    return Window.partitionBy(*SERIES).orderBy(order_col)


def add_calendar(df: DataFrame, date_col: str = "week_end_date") -> DataFrame:
    """Calendar year and month with the ISO week (year and ISO week are not paired)."""
    return df.withColumns(
        {"year": C.calendar_year(date_col), "weekofyear": C.iso_week(date_col), "month": C.calendar_month(date_col)}
    )


def add_price_promo(df: DataFrame) -> DataFrame:
    """discount_pct, is_promo and the three promo_* copies of the flags."""
    cols = {"discount_pct": C.discount_pct("price", "base_price"), "is_promo": C.any_promo(*FLAGS)}
    for src, dst in zip(FLAGS, PROMO_FLAGS):
        cols[dst] = F.col(src).cast("tinyint")
    return df.withColumns(cols)


def lag_columns(order_col: str = "week_end_date") -> dict:
    """The seven lag and rolling columns; 0.0 where the earlier row or its value is missing."""
    w = series_window(order_col)
    trailing = w.rowsBetween(-4, -1)
    raw = {
        "units_lag_1": F.lag("units", 1).over(w),
        "units_lag_4": F.lag("units", 4).over(w),
        "units_roll_4": F.avg("units").over(trailing),
        "price_lag_1": F.lag("price", 1).over(w),
        "discount_lag_1": F.lag("discount_pct", 1).over(w),
        "visits_lag_1": F.lag("visits", 1).over(w),
        "hhs_lag_1": F.lag("hhs", 1).over(w),
    }
    return {name: F.coalesce(raw[name].cast("double"), F.lit(0.0)) for name in LAG_COLUMNS}


def add_lag_features(df: DataFrame) -> DataFrame:
    """Demand lags (1 and 4 rows), the trailing 4-row mean and the context lags."""
    return df.withColumns(lag_columns())


def add_qc_ratios(df: DataFrame) -> DataFrame:
    """units_per_visit and visits_per_hh, 0.0 unless the divisor is positive."""
    return df.withColumns(
        {"units_per_visit": C.ratio_or_zero("units", "visits"), "visits_per_hh": C.ratio_or_zero("visits", "hhs")}
    )


def last_rows(current: DataFrame) -> DataFrame:
    """One row per series: its last week and regular price, and the lag columns that a new row after it would have.

    ``recent_units`` are the units of up to four last rows, the latest first. Only the last four rows of a series matter. Each task keeps its own last four before rows move.
    """
    back = F.row_number().over(Window.partitionBy(*SERIES).orderBy(F.desc("week_end_date")))
    rows = current.withColumn("discount_pct", C.discount_pct("price", "base_price")).withColumn("back", back)
    values = F.struct("week_end_date", "units", "price", "base_price", "discount_pct", "visits", "hhs")
    last = rows.where("back <= 4").groupBy(*SERIES).agg(
        F.max(F.when(F.col("back") == 1, values)).alias("last"),
        F.max(F.when(F.col("back") == 4, F.col("units"))).alias("units_lag_4"),
        F.avg("units").alias("units_roll_4"),
        F.sort_array(F.collect_list(F.struct("back", F.col("units").cast("double").alias("units")))).alias("recent"),
    )
    lags = {
        "units_lag_1": F.col("last.units"),
        "units_lag_4": F.col("units_lag_4"),
        "units_roll_4": F.col("units_roll_4"),
        "price_lag_1": F.col("last.price"),
        "discount_lag_1": F.col("last.discount_pct"),
        "visits_lag_1": F.col("last.visits"),
        "hhs_lag_1": F.col("last.hhs"),
    }
    return last.select(*SERIES, F.col("last.week_end_date").alias("last_week"), F.col("last.base_price").alias("base_price"),
                       F.col("recent.units").alias("recent_units"), *[F.coalesce(lags[c].cast("double"), F.lit(0.0)).alias(c) for c in LAG_COLUMNS])


def following_week(planned: DataFrame) -> DataFrame:
    """The rows one week after these, with lag columns that take ``units_pred`` for what these sell.

    Visits and households stay as they are.
    """
    recent = F.slice(F.concat(F.array("units_pred"), "recent_units"), 1, 4)
    known = F.filter("recent_units", lambda u: u.isNotNull())
    lags = {
        "units_lag_1": F.get("recent_units", F.lit(0)),
        "units_lag_4": F.get("recent_units", F.lit(3)),
        "units_roll_4": F.aggregate(known, F.lit(0.0), lambda a, u: a + u) / F.nullif(F.size(known), F.lit(0)),
        "price_lag_1": F.col("price"),
        "discount_lag_1": F.col("discount_pct"),
    }
    moved = planned.withColumns({"recent_units": recent, "week_end_date": F.date_add("week_end_date", 7)}).drop("units_pred")
    return add_calendar(moved.withColumns({c: F.coalesce(v.cast("double"), F.lit(0.0)) for c, v in lags.items()}))


def series_gaps(current: DataFrame) -> DataFrame:
    """Per series: span, row count, missing weeks inside the span and the longest run of them."""
    w = series_window()
    stepped = current.select(
        *SERIES,
        "week_end_date",
        (F.datediff("week_end_date", F.lag("week_end_date", 1).over(w)) / 7 - 1).cast("bigint").alias("_gap"),
    )
    return stepped.groupBy(*SERIES).agg(
        F.min("week_end_date").alias("first_week"),
        F.max("week_end_date").alias("last_week"),
        F.count(F.lit(1)).alias("weeks"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("bigint").alias("longest_gap"),
    ).select(
        *SERIES,
        "first_week",
        "last_week",
        "weeks",
        ((F.datediff("last_week", "first_week") / 7).cast("bigint") + 1 - F.col("weeks")).alias("missing_weeks"),
        "longest_gap",
    )
