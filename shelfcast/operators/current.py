"""Validation of loaded sales rows and the merge into one current row per key.

A key (week, store, product) may be loaded several times: exact repeats of a
load, restatements by later files and late deliveries. The current row of a key
is its valid candidate with the latest ``loaded_at``, then the greatest
``source_file``, then the greatest ``source_row``. The rule is a maximum, so the
result does not depend on row order or on how the input is split into loads:
merging loads one at a time gives the same table as merging them all at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.columns import nan_to_null
from shelfcast.operators import features
from shelfcast.operators.joins import checked_join
from shelfcast.schemas import FLAGS, KEY, LOAD_ORDER, MOVEMENT_COLUMNS, SERIES
from shelfcast.session import materialize


def normalize_movement(df: DataFrame) -> DataFrame:
    """Movement columns in schema order, with NaN prices as NULL."""
    return df.select(*MOVEMENT_COLUMNS).withColumns(
        {"price": nan_to_null("price"), "base_price": nan_to_null("base_price")}
    )


def rejection_reason(df: DataFrame | None = None) -> Column:
    """First failing validation test of a movement row, NULL when valid.

    Order: ``missing_key`` (week, store or UPC NULL), ``missing_units``,
    ``negative_units``, ``bad_flag`` (a flag NULL or not 0 or 1). NaN or NULL
    prices are not a reason.
    """
    bad_flag = None
    for f in FLAGS:
        c = F.col(f).isNull() | ~F.col(f).isin(0, 1)
        bad_flag = c if bad_flag is None else (bad_flag | c)
    missing_key = F.col(KEY[0]).isNull() | F.col(KEY[1]).isNull() | F.col(KEY[2]).isNull()
    return (
        F.when(missing_key, F.lit("missing_key"))
        .when(F.col("units").isNull(), F.lit("missing_units"))
        .when(F.col("units") < 0, F.lit("negative_units"))
        .when(bad_flag, F.lit("bad_flag"))
    )


def valid_rows(df: DataFrame) -> DataFrame:
    return df.filter(rejection_reason().isNull())


def movement_quarantine(movement: DataFrame) -> DataFrame:
    """One row per distinct (source_file, source_row) that fails validation, with the reason."""
    rejected = movement.select("source_file", "source_row", rejection_reason().alias("reason")).filter(
        F.col("reason").isNotNull()
    )
    # Rows equal in (source_file, source_row) are copies, so they share a reason.
    return rejected.dropDuplicates(["source_file", "source_row"])


def candidates(movement: DataFrame, workbook_movement: DataFrame | None = None) -> DataFrame:
    """Valid, normalized candidates from movement loads and ingested workbooks."""
    df = normalize_movement(movement)
    if workbook_movement is not None:
        df = df.unionByName(normalize_movement(workbook_movement))
    return valid_rows(df)


def latest_per_key(df: DataFrame, key: Sequence[str] = KEY, order: Sequence[str] = LOAD_ORDER) -> DataFrame:
    """The winning row of each key: greatest ``order``, values unchanged.

    The winner is the maximum of a struct led by the order columns, an
    aggregate whose partial step runs before the shuffle: exact repeats of a
    load collapse in the task that read them, so a key repeated millions of
    times never lands whole in one task.
    """
    key = list(key)
    rest = [c for c in df.columns if c not in key and c not in order]
    winners = df.groupBy(*key).agg(F.max(F.struct(*order, *rest)).alias("_w"))
    return winners.select(*[F.col(c) if c in key else F.col(f"_w.{c}").alias(c) for c in df.columns])


def latest_by_series(df: DataFrame, count: int) -> DataFrame:
    """``latest_per_key`` of about ``count`` rows, with all current rows of a series in one task, sorted by week.

    Merging where the rows are read means sorting them there, and one well-compressed file can hold many millions. The
    rows of a large table are therefore dealt by series first, so that a task sorts a bounded number of them and a window
    over the series needs neither a shuffle nor a sort of its own. Series with more rows than any number of weeks
    explains are mostly copies, and are merged once before that, so that they don't gather in one task. A table that
    one task can sort is merged where it is read.
    """
    if count <= features.ROWS_A_TASK:
        return latest_per_key(df)
    sizes = df.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("rows"))
    copied = materialize(sizes.where(F.col("rows") > features.ROWS_A_TASK // 10).select(*SERIES), "copied-series")
    if not copied.isEmpty():
        merged = latest_per_key(checked_join(df, copied, list(SERIES), "left_semi"))
        df = checked_join(df, copied, list(SERIES), "left_anti").select(*df.columns).unionByName(merged.select(*df.columns))
    return latest_per_key(features.deal_series_evenly(df, count), (*SERIES, *[k for k in KEY if k not in SERIES]))


def current_movement(movement: DataFrame, workbook_movement: DataFrame | None = None,
                     columns: Sequence[str] | None = None, count: int = 0) -> DataFrame:
    """One current row per (week_end_date, store_num, upc): the latest valid load.

    With ``columns``, only these are read and shuffled, beside the key and the load order. ``count`` is about the number
    of loaded rows, by which large tables are dealt over the tasks.
    """
    rows = candidates(movement, workbook_movement)
    if columns is None:
        return latest_by_series(rows, count)
    needed = list(dict.fromkeys([*KEY, *columns]))
    return latest_by_series(rows.select(*dict.fromkeys([*needed, *LOAD_ORDER])), count).select(*needed)


def restated_keys(movement: DataFrame, workbook_movement: DataFrame | None = None) -> DataFrame:
    """Keys with at least two distinct valid versions, with first and current units.

    Versions differ in any column other than source_file, source_row and
    loaded_at. first_units is the earliest candidate's, current_units and
    last_loaded_at the winner's.
    """
    # Both aggregates combine map-side before their shuffles, so repeated
    # copies of one row never gather in one task.
    cands = candidates(movement, workbook_movement)
    value_cols = [c for c in MOVEMENT_COLUMNS if c not in LOAD_ORDER]
    per_version = cands.groupBy(*value_cols).agg(
        F.min(F.struct(*LOAD_ORDER)).alias("_first"),
        F.max(F.struct(*LOAD_ORDER)).alias("_last"),
    )
    keyed = per_version.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min(F.struct(F.col("_first"), F.col("units"))).alias("_f"),
        F.max(F.struct(F.col("_last"), F.col("units"))).alias("_l"),
    )
    return keyed.filter(F.col("versions") >= 2).select(
        *KEY,
        "versions",
        F.col("_f.units").alias("first_units"),
        F.col("_l.units").alias("current_units"),
        F.col("_l._last.loaded_at").alias("last_loaded_at"),
    )
