"""Ingest of delivered transaction workbooks, given as raw sheet rows of text cells.

Each workbook has a title row (row 0), a header row (row 1) and data rows. Header
names are matched after trimming blanks and upper-casing, so column order and
spelling may vary between files and extra columns are ignored. Dates are
spreadsheet serial day numbers (days after 1899-12-30) or ISO ``yyyy-mm-dd``
text; numbers arrive as text.

The parse is a pure DataFrame plan: header positions are looked up per file and
every cell is parsed with guarded native casts, so no Python runs on executors
and files are processed in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.joins import checked_join

# Workbook column names and the typed movement column each one fills.
WORKBOOK_FIELDS = (
    ("WEEK_END_DATE", "week_end_date", "date"),
    ("STORE_NUM", "store_num", "int"),
    ("UPC", "upc", "bigint"),
    ("UNITS", "units", "bigint"),
    ("VISITS", "visits", "bigint"),
    ("HHS", "hhs", "bigint"),
    ("SPEND", "spend", "money"),
    ("PRICE", "price", "money"),
    ("BASE_PRICE", "base_price", "money"),
    ("FEATURE", "feature", "int"),
    ("DISPLAY", "display", "int"),
    ("TPR_ONLY", "tpr_only", "int"),
)

# Text patterns of the accepted cell formats.
WHOLE_NUMBER = r"^[+-]?[0-9]+$"
DECIMAL_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
SERIAL_DAY = r"^[0-9]+$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Day 0 of spreadsheet serial dates.
SERIAL_EPOCH = "1899-12-30"

HEADER_ROW = 1


def _blank(cell: Column) -> Column:
    """Null or empty text; a cell of spaces is not blank, but no field can be read from it."""
    return cell.isNull() | (cell == "")


def parse_cell(text: Column, kind: str) -> Column:
    """Parse trimmed cell text; blank or unparsable text gives NULL."""
    if kind == "date":
        serial = F.date_add(F.lit(SERIAL_EPOCH).cast("date"), text.try_cast("int"))
        return (
            F.when(text.rlike(SERIAL_DAY), serial)
            .when(text.rlike(ISO_DATE), text.try_cast("date"))
            .otherwise(F.lit(None).cast("date"))
        )
    if kind == "money":
        return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))
    return F.when(text.rlike(WHOLE_NUMBER), text.try_cast(kind))


def header_positions(rows: DataFrame, header_row: int = HEADER_ROW) -> DataFrame:
    """One row per file: the 1-based position of each known column, 0 if absent."""
    names = F.transform("cells", lambda c: F.upper(F.trim(c)))
    return rows.filter(F.col("row_number") == header_row).select(
        "file_name",
        *[F.array_position(names, F.lit(name)).cast("int").alias(f"_pos_{name}") for name, _, _ in WORKBOOK_FIELDS],
    )


def parsed_workbook_rows(rows: DataFrame, header_row: int = HEADER_ROW) -> DataFrame:
    """Data rows that are not all blank, typed, with their cells and the rejection reason (NULL when valid).

    reason is the first failing test: ``bad_key`` (date, store or UPC blank or
    unparsable), ``bad_units`` (units blank, unparsable or negative), ``bad_flag``
    (a flag blank or not 0 or 1). A workbook without a header row has no readable key.
    """
    data = rows.filter(F.col("row_number") > header_row).filter(
        ~F.forall(F.coalesce("cells", F.array()), _blank)
    )
    joined = checked_join(data, header_positions(rows, header_row), "file_name", "left")
    typed = []
    for name, out, kind in WORKBOOK_FIELDS:
        text = F.trim(F.get("cells", F.col(f"_pos_{name}") - 1))
        typed.append(parse_cell(text, kind).alias(out))
    parsed = joined.select(
        "file_name",
        "row_number",
        "cells",
        *typed,
        F.col("file_name").alias("source_file"),
        F.col("row_number").cast("bigint").alias("source_row"),
        F.col("received_at").alias("loaded_at"),
    )
    bad_flag = None
    for f in ("feature", "display", "tpr_only"):
        c = F.col(f).isNull() | ~F.col(f).isin(0, 1)
        bad_flag = c if bad_flag is None else (bad_flag | c)
    reason = (
        F.when(F.col("week_end_date").isNull() | F.col("store_num").isNull() | F.col("upc").isNull(), "bad_key")
        .when(F.col("units").isNull() | (F.col("units") < 0), "bad_units")
        .when(bad_flag, "bad_flag")
    )
    return parsed.withColumn("reason", reason)


def ingest_workbooks(rows: DataFrame, header_row: int = HEADER_ROW) -> DataFrame:
    """Valid workbook data rows as typed movement rows.

    source_file, source_row and loaded_at are the file name, sheet row number
    and arrival time. A line repeated in a file gives two rows.
    """
    from shelfcast.schemas import MOVEMENT_COLUMNS

    return parsed_workbook_rows(rows, header_row).filter(F.col("reason").isNull()).select(*MOVEMENT_COLUMNS)


def workbook_quarantine(rows: DataFrame, header_row: int = HEADER_ROW) -> DataFrame:
    """Data rows that are not all blank and cannot be read, with the reason."""
    return parsed_workbook_rows(rows, header_row).filter(F.col("reason").isNotNull()).select(
        "file_name", "row_number", "reason"
    )


def reconcile_totals(rows: DataFrame, header_row: int = HEADER_ROW) -> DataFrame:
    """Each workbook's ingested units next to those that its own TOTAL line states.

    A total line starts with the cell TOTAL; the last one of a file counts, and its next cell that is not blank is the
    stated number of units, in whatever column it stands. Files without one, or without a readable number, are
    ``no_total``. Rejected rows leave total lines out. Every file gets a row, also one without a header or data.
    """
    is_total = F.upper(F.trim(F.get("cells", F.lit(0)))) == "TOTAL"
    after_first = F.filter("cells", lambda cell, i: (i > 0) & ~_blank(cell))
    stated = parse_cell(F.trim(F.get(after_first, F.lit(0))), "bigint")
    valid = F.col("reason").isNull()
    rejected = ~valid & ~F.coalesce(is_total, F.lit(False))
    counted = parsed_workbook_rows(rows, header_row).groupBy("file_name").agg(
        F.count_if(valid).alias("ingested_rows"),
        F.sum(F.when(valid, F.col("units"))).alias("ingested_units"),
        F.count_if(rejected).alias("rejected_rows"),
        F.sum(F.when(rejected, F.col("units"))).alias("rejected_units"),
        F.max(F.when(is_total, F.struct("row_number", stated.alias("units")))).alias("total_line"),
    )
    counts = ("ingested_rows", "ingested_units", "rejected_rows", "rejected_units")
    difference = F.col("ingested_units") - F.col("stated_units")
    return (
        rows.select("file_name").distinct().join(counted, "file_name", "left")
        .select("file_name", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
                F.col("total_line.units").alias("stated_units"))
        .withColumn("difference", difference)
        .withColumn("status", F.when(F.col("stated_units").isNull(), "no_total").when(difference == 0, "match").otherwise("mismatch"))
    )
