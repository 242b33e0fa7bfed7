"""Lag features as they were known when each week began.

A week begins six days before its last day, at 00:00 UTC. A decision for it can use only earlier weeks, and of those
only the versions loaded before that moment. Both conditions become one: a version counts from the first week that
may see it, the later of its own week and its load day plus six, exclusive. So each series is one line of events,
versions becoming known and weeks asking for their lags, and running maxima over that line answer every week in one
sort. No week is joined with the weeks or versions before it.

The four latest known weeks are four running maxima in a row: what a maximum displaces, or fails to displace it, is
passed on to the next. A restatement replaces its own week's older version wherever that stands and passes nothing on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import discount_pct, utc_date
from shelfcast.operators.current import candidates, latest_per_key
from shelfcast.operators.features import deal_series
from shelfcast.schemas import KEY, LAG_COLUMNS, SERIES

DAYS_BEFORE_WEEK_END = 6
LAST_WEEKS = 4
_VALUES = ("units", "price", "discount_pct", "visits", "hhs")


def daily_versions(movement: DataFrame, workbook_movement: DataFrame | None = None) -> DataFrame:
    """The winning version of each key and load day, with ``load_day`` as a day number.

    Weeks begin at midnight, so of several loads on one day only the last can ever be seen. The aggregate combines
    map-side, so neither copies nor repeated restatements gather in one task. A version without a load time never
    becomes known.
    """
    never = F.lit(1 << 30)
    rows = candidates(movement, workbook_movement).withColumn(
        "load_day", F.coalesce(F.unix_date(utc_date("loaded_at")), never))
    rows = rows.withColumn("discount_pct", discount_pct("price", "base_price"))
    return latest_per_key(rows.select(*KEY, "load_day", "loaded_at", "source_file", "source_row", *_VALUES), (*KEY, "load_day"))


def _events(versions: DataFrame, count: int) -> DataFrame:
    """Each version at the day from which weeks see it, and each key once more, asking at its own week's day."""
    first = F.row_number().over(Window.partitionBy(*SERIES, "week_end_date").orderBy("load_day")) == 1
    day = F.unix_date("week_end_date")
    shown = F.struct(
        F.greatest(day, F.col("load_day") + DAYS_BEFORE_WEEK_END).alias("day"),
        F.lit(False).alias("asks"),
        F.struct("week_end_date", "load_day", *_VALUES).alias("version"),
    )
    asked = F.struct(day.alias("day"), F.lit(True).alias("asks"), F.lit(None).alias("version"))
    rows = deal_series(versions, count).select("*", first.alias("first"))
    return rows.select(*SERIES, "week_end_date", "load_day", "first",
                       F.inline(F.when(F.col("first"), F.array(shown, asked)).otherwise(F.array(shown))))


def _passed_on(version: Column, held: Column) -> Column:
    """What the next maximum gets: the smaller of two weeks; nothing when a week replaces itself or a free place."""
    return F.when(version.isNotNull() & (version.week_end_date != held.week_end_date), F.least(version, held))


def known_lags(movement: DataFrame, workbook_movement: DataFrame | None = None) -> DataFrame:
    """One row per current key: the seven lag columns over the rows known when its week began, 0.0 where missing.

    ``known_rows`` counts these rows and ``last_known_week`` is the latest of them. Rows that load after a week began
    never change that week's values.
    """
    # Weeks ask before the versions of their own day, which they must not see.
    line = Window.partitionBy(*SERIES).orderBy("day", F.col("asks").desc(), "week_end_date", "load_day")
    before = line.rowsBetween(Window.unboundedPreceding, -1)
    loaded = movement.count() + (0 if workbook_movement is None else workbook_movement.count())
    rows = _events(daily_versions(movement, workbook_movement), 2 * loaded)  # a version and a question for each row at most
    rows = rows.withColumn("known_rows", F.count(F.when(F.col("first") & ~F.col("asks"), 1)).over(before))
    for place in range(1, LAST_WEEKS + 1):
        rows = rows.withColumn(f"last_{place}", F.max("version").over(before))
        if place < LAST_WEEKS:
            rows = rows.withColumn("version", _passed_on(F.col("version"), F.col(f"last_{place}")))
    places = [F.col(f"last_{place}") for place in range(1, LAST_WEEKS + 1)]
    units = F.filter(F.array(*[p.units for p in places]), lambda u: u.isNotNull())
    total = F.aggregate(units, F.lit(0).cast("bigint"), lambda a, b: a + b)
    last = places[0]
    lags = {
        "units_lag_1": last.units,
        "units_lag_4": places[3].units,
        "units_roll_4": F.when(F.size(units) > 0, total / F.size(units)),
        "price_lag_1": last.price,
        "discount_lag_1": last.discount_pct,
        "visits_lag_1": last.visits,
        "hhs_lag_1": last.hhs,
    }
    return rows.filter("asks").select(
        *KEY, "known_rows", last.week_end_date.alias("last_known_week"),
        *[F.coalesce(lags[c].cast("double"), F.lit(0.0)).alias(c) for c in LAG_COLUMNS],
    )
