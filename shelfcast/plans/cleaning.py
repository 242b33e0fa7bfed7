"""Extract jobs: workbook ingest, validation, the current sales table and clean lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import current as cur
from shelfcast.operators import dimensions as dims
from shelfcast.plans import inputs
from shelfcast.plans.sql import (
    CLEAN_STORES_CTE,
    CURRENT_CTE,
    VALID_CANDIDATES_CTE,
    WORKBOOK_PARSED_CTE,
    Cte,
    with_ctes,
)
from shelfcast.schemas import LOAD_ORDER, MOVEMENT_COLUMNS
from shelfcast.session import materialize, scratch_path
from shelfcast.sources import workbooks as wb
from shelfcast.sources.tables import read_table, read_written, write_table


def ingest_workbooks(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Delivered workbook rows read into typed movement rows (valid data rows only).

    They are written as a table to ``path``, or to a new folder under the checkpoint folder, and read back.
    """
    path = path or scratch_path(spark, "workbook-movement")
    rows = wb.ingest_workbooks(read_table(spark, tables_dir, "workbook_rows"))
    write_table(rows, path)
    return read_written(spark, path, rows.schema)


def workbook_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workbook data rows that cannot be read as movement rows, with the reason."""
    return wb.workbook_quarantine(read_table(spark, tables_dir, "workbook_rows"))


def reconcile_workbook_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered workbook checked against its own TOTAL line, to catch short, doubled or misread deliveries."""
    return wb.reconcile_totals(read_table(spark, tables_dir, "workbook_rows"))


def movement_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded movement rows rejected by validation, one per (source_file, source_row)."""
    return cur.movement_quarantine(read_table(spark, tables_dir, "movement"))


def current_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per week, store and product: the latest valid load of movement and workbooks."""
    return inputs.current_rows(spark, tables_dir)


def restated_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys with two or more distinct valid versions, with their first and current units."""
    return cur.restated_keys(inputs.movement(spark, tables_dir), inputs.workbook_movement(spark, tables_dir))


def clean_store_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per store, segment AMBIGUOUS where the store's rows disagree."""
    return inputs.clean_stores(spark, tables_dir)


def conflicting_store_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores whose lookup rows carry more than one distinct non-null segment."""
    return dims.conflicting_keys(read_table(spark, tables_dir, "store_lookup"))


def conflicting_product_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products listed more than once with different attributes."""
    return dims.conflicting_product_rows(read_table(spark, tables_dir, "product_lookup"))


def first_rows(movement: DataFrame, n: int, order: tuple[str, ...] = LOAD_ORDER,
               identity: tuple[str, ...] = ("source_file", "source_row")) -> DataFrame:
    """The first ``n`` distinct rows in load order.

    Each pass keeps the first rows behind those found so far, so that no task holds or sorts more than it returns.
    Copies of the last row found are passed over; where repeats fill a pass, the next one takes more rows.
    """
    place, found, rest, take = F.struct(*order), None, movement, n
    while True:
        top = materialize(rest.orderBy(*order).limit(take), "first-rows")
        found = top if found is None else found.unionByName(top)
        distinct = found.dropDuplicates(list(identity))
        if top.count() < take or distinct.count() >= n:
            return distinct.orderBy(*order).limit(n)
        last = F.broadcast(top.agg(F.max(place).alias("_last")))
        rest = movement.join(last, place > F.col("_last")).drop("_last")
        take = min(2 * take, 64 * n)


def first_movement_rows(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    """The first n loaded movement rows in source order, for quick runs of the extract job."""
    return first_rows(read_table(spark, tables_dir, "movement"), n).select(
        "week_end_date", "store_num", "upc", "units", "source_file", "source_row", "loaded_at"
    )


def prepare_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean transactions, stores and products tables and report their counts.

    Writes ``transactions``, ``stores``, ``products``, ``movement_quarantine`` and
    ``workbook_quarantine`` under ``out_dir`` (a new folder under the checkpoint
    folder when not given). A later run into the same folder replaces what readers
    see, table by table; ``read_written`` reads them. Returns one row:
    transactions, stores (distinct store_id in the sheet) and products
    (distinct upc in the sheet).
    """
    out = (out_dir or scratch_path(spark, "prepared")).rstrip("/")
    raw_wb = read_table(spark, tables_dir, "workbook_rows")
    write_table(wb.workbook_quarantine(raw_wb), f"{out}/workbook_quarantine")
    write_table(cur.movement_quarantine(inputs.movement(spark, tables_dir)), f"{out}/movement_quarantine")
    write_table(inputs.current_rows(spark, tables_dir), f"{out}/transactions",
                sort_within=("store_num", "upc", "week_end_date"))
    write_table(inputs.clean_stores(spark, tables_dir), f"{out}/stores")
    write_table(read_table(spark, tables_dir, "product_lookup"), f"{out}/products")
    tx = read_written(spark, f"{out}/transactions").agg(F.count(F.lit(1)).alias("transactions"))
    stores = read_table(spark, tables_dir, "store_lookup").agg(F.count_distinct("store_id").alias("stores"))
    prods = read_table(spark, tables_dir, "product_lookup").agg(F.count_distinct("upc").alias("products"))
    counts = tx.unionByName(stores, allowMissingColumns=True).unionByName(prods, allowMissingColumns=True)
    return counts.agg(
        F.max("transactions").cast("bigint").alias("transactions"),
        F.max("stores").cast("bigint").alias("stores"),
        F.max("products").cast("bigint").alias("products"),
    )


def ingest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions, distinct lookup stores and products, and distinct fact stores and products."""
    current = inputs.current_rows(spark, tables_dir)
    facts = current.groupBy("store_num", "upc").agg(F.count(F.lit(1)).alias("n"))
    fact_counts = facts.agg(
        F.sum("n").alias("transactions"),
        F.count_distinct("store_num").alias("fact_stores"),
        F.count_distinct("upc").alias("fact_products"),
    )
    stores = read_table(spark, tables_dir, "store_lookup").agg(F.count_distinct("store_id").alias("stores"))
    prods = read_table(spark, tables_dir, "product_lookup").agg(F.count_distinct("upc").alias("products"))
    u = fact_counts.unionByName(stores, allowMissingColumns=True).unionByName(prods, allowMissingColumns=True)
    return u.agg(
        F.coalesce(F.max("transactions"), F.lit(0)).cast("bigint").alias("transactions"),
        F.max("stores").cast("bigint").alias("stores"),
        F.max("products").cast("bigint").alias("products"),
        F.coalesce(F.max("fact_stores"), F.lit(0)).cast("bigint").alias("fact_stores"),
        F.coalesce(F.max("fact_products"), F.lit(0)).cast("bigint").alias("fact_products"),
    )


# Reference SQL (DuckDB) stating what each query returns, over the raw tables.

INGEST_WORKBOOKS_SQL = with_ctes(
    [WORKBOOK_PARSED_CTE],
    f"SELECT {', '.join(MOVEMENT_COLUMNS)} FROM wb_parsed WHERE reason IS NULL",
)

WORKBOOK_QUARANTINE_SQL = with_ctes(
    [WORKBOOK_PARSED_CTE],
    "SELECT file_name, row_number, reason FROM wb_parsed WHERE reason IS NOT NULL",
)

TOTAL_LINES_CTE = Cte(
    """
total_lines AS (SELECT * FROM workbook_rows WHERE row_number > 1 AND upper(trim(cells[1])) = 'TOTAL'),
rejects AS (
  SELECT p.* FROM wb_parsed p ANTI JOIN total_lines t ON p.file_name = t.file_name AND p.row_number = t.row_number
  WHERE reason IS NOT NULL
)""",
    WORKBOOK_PARSED_CTE,
)

RECONCILE_WORKBOOK_TOTALS_SQL = with_ctes(
    [TOTAL_LINES_CTE],
    """
SELECT *, ingested_units - stated_units AS difference,
       CASE WHEN stated_units IS NULL THEN 'no_total' WHEN ingested_units = stated_units THEN 'match'
            ELSE 'mismatch' END AS status
FROM (
  SELECT f.file_name,
         (SELECT count(*) FROM wb_parsed p WHERE p.file_name = f.file_name AND reason IS NULL) AS ingested_rows,
         (SELECT CAST(coalesce(sum(units), 0) AS BIGINT) FROM wb_parsed p WHERE p.file_name = f.file_name AND reason IS NULL)
           AS ingested_units,
         (SELECT count(*) FROM rejects r WHERE r.file_name = f.file_name) AS rejected_rows,
         (SELECT CAST(coalesce(sum(units), 0) AS BIGINT) FROM rejects r WHERE r.file_name = f.file_name) AS rejected_units,
         t.stated_units
  FROM (SELECT DISTINCT file_name FROM workbook_rows) f
  LEFT JOIN (
    SELECT file_name, CASE WHEN regexp_full_match(stated, '[+-]?[0-9]+') THEN TRY_CAST(stated AS BIGINT) END AS stated_units
    FROM (SELECT file_name, row_number,
                 trim(list_filter(cells[2:], lambda c: c IS NOT NULL AND c <> '')[1]) AS stated FROM total_lines)
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY row_number DESC) = 1
  ) t ON t.file_name = f.file_name
)
""",
)

MOVEMENT_QUARANTINE_SQL = """
SELECT DISTINCT source_file, source_row,
  CASE WHEN week_end_date IS NULL OR store_num IS NULL OR upc IS NULL THEN 'missing_key'
       WHEN units IS NULL THEN 'missing_units'
       WHEN units < 0 THEN 'negative_units'
       WHEN feature IS NULL OR display IS NULL OR tpr_only IS NULL
            OR feature NOT IN (0, 1) OR display NOT IN (0, 1) OR tpr_only NOT IN (0, 1) THEN 'bad_flag'
  END AS reason
FROM movement
WHERE week_end_date IS NULL OR store_num IS NULL OR upc IS NULL OR units IS NULL OR units < 0
   OR feature IS NULL OR display IS NULL OR tpr_only IS NULL
   OR feature NOT IN (0, 1) OR display NOT IN (0, 1) OR tpr_only NOT IN (0, 1)
"""

CURRENT_MOVEMENT_SQL = with_ctes([CURRENT_CTE], f"SELECT {', '.join(MOVEMENT_COLUMNS)} FROM current_rows")

RESTATED_KEYS_SQL = with_ctes(
    [VALID_CANDIDATES_CTE],
    """
SELECT week_end_date, store_num, upc, versions, first_units, current_units, last_loaded_at FROM (
  SELECT week_end_date, store_num, upc,
    count(DISTINCT (units, visits, hhs, spend, price, base_price, feature, display, tpr_only)) AS versions,
    arg_min(units, (loaded_at, source_file, source_row)) AS first_units,
    arg_max(units, (loaded_at, source_file, source_row)) AS current_units,
    max(loaded_at) AS last_loaded_at
  FROM candidates GROUP BY week_end_date, store_num, upc
) WHERE versions >= 2
""",
)

CLEAN_STORE_LOOKUP_SQL = with_ctes([CLEAN_STORES_CTE], "SELECT * FROM clean_stores")

CONFLICTING_STORE_SEGMENTS_SQL = """
SELECT store_id, count(DISTINCT seg_value_name) AS segments, count(*) AS store_rows
FROM store_lookup GROUP BY store_id HAVING count(DISTINCT seg_value_name) >= 2
"""

CONFLICTING_PRODUCT_ROWS_SQL = """
SELECT upc, count(*) AS variants, sum(n) AS rows FROM (
  SELECT upc, description, manufacturer, category, sub_category, product_size, count(*) AS n
  FROM product_lookup GROUP BY ALL
) GROUP BY upc HAVING count(*) >= 2
"""

FIRST_MOVEMENT_ROWS_SQL = """
SELECT week_end_date, store_num, upc, units, source_file, source_row, loaded_at FROM (
  SELECT DISTINCT ON (source_file, source_row) * FROM movement
) ORDER BY loaded_at, source_file, source_row LIMIT 1000
"""

INGEST_COUNTS_SQL = with_ctes(
    [CURRENT_CTE],
    """
SELECT (SELECT count(*) FROM current_rows) AS transactions,
       (SELECT count(DISTINCT store_id) FROM store_lookup) AS stores,
       (SELECT count(DISTINCT upc) FROM product_lookup) AS products,
       (SELECT count(DISTINCT store_num) FROM current_rows) AS fact_stores,
       (SELECT count(DISTINCT upc) FROM current_rows) AS fact_products
""",
)

PREPARE_TABLES_SQL = with_ctes(
    [CURRENT_CTE],
    """
SELECT (SELECT count(*) FROM current_rows) AS transactions,
       (SELECT count(DISTINCT store_id) FROM store_lookup) AS stores,
       (SELECT count(DISTINCT upc) FROM product_lookup) AS products
""",
)
