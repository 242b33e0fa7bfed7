"""Data-quality jobs over the loads and the current sales rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import quality as q
from shelfcast.operators.frame import unmatched_keys
from shelfcast.plans import inputs
from shelfcast.plans.sql import CURRENT_CTE, with_ctes
from shelfcast.sources.tables import read_table


def unmatched_dimension_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current rows whose store or product has no lookup row, per missing key."""
    return unmatched_keys(
        inputs.current_rows(spark, tables_dir),
        read_table(spark, tables_dir, "store_lookup"),
        read_table(spark, tables_dir, "product_lookup"),
    )


def movement_quality_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of the data problems in current rows that features and model must tolerate."""
    return q.quality_counts(inputs.current_rows(spark, tables_dir))


def load_lag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sales week, how long its rows took to load."""
    return q.load_lag_profile(inputs.movement(spark, tables_dir))


def approx_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch estimates of distinct stores, products, series and weeks among current rows."""
    return q.approx_distinct_counts(inputs.current_rows(spark, tables_dir))


# Reference SQL (DuckDB) stating what each query returns, over the raw tables.

UNMATCHED_DIMENSION_KEYS_SQL = with_ctes(
    [CURRENT_CTE],
    """
SELECT 'store' AS kind, CAST(store_num AS BIGINT) AS key_value, count(*) AS fact_rows,
       min(week_end_date) AS first_week, max(week_end_date) AS last_week
FROM current_rows WHERE store_num NOT IN (SELECT store_id FROM store_lookup) GROUP BY store_num
UNION ALL
SELECT 'product', upc, count(*), min(week_end_date), max(week_end_date)
FROM current_rows WHERE upc NOT IN (SELECT upc FROM product_lookup) GROUP BY upc
""",
)

MOVEMENT_QUALITY_COUNTS_SQL = with_ctes(
    [CURRENT_CTE],
    """
SELECT "check", rows, CASE WHEN total > 0 THEN rows / total END AS share FROM (
  SELECT total, unnest(checks, recursive := true) FROM (
    SELECT count(*) AS total, [
      {'check': 'null_price', 'rows': count(*) FILTER (WHERE price IS NULL)},
      {'check': 'null_base_price', 'rows': count(*) FILTER (WHERE base_price IS NULL)},
      {'check': 'zero_base_price', 'rows': count(*) FILTER (WHERE base_price = 0)},
      {'check': 'price_above_base', 'rows': count(*) FILTER (WHERE price > base_price)},
      {'check': 'zero_visits', 'rows': count(*) FILTER (WHERE visits = 0)},
      {'check': 'null_visits', 'rows': count(*) FILTER (WHERE visits IS NULL)},
      {'check': 'null_hhs', 'rows': count(*) FILTER (WHERE hhs IS NULL)},
      {'check': 'zero_units', 'rows': count(*) FILTER (WHERE units = 0)},
      {'check': 'visits_above_units', 'rows': count(*) FILTER (WHERE visits > units)}
    ] AS checks FROM current_rows
  )
)
""",
)

LOAD_LAG_PROFILE_SQL = """
SELECT week_end_date, count(*) AS rows,
       CAST(min(CAST(timezone('UTC', loaded_at) AS DATE) - week_end_date) AS INTEGER) AS min_lag_days,
       CAST(max(CAST(timezone('UTC', loaded_at) AS DATE) - week_end_date) AS INTEGER) AS max_lag_days,
       count(DISTINCT loaded_at) AS loads,
       count(*) FILTER (WHERE starts_with(source_file, 'restated/')) AS restated_rows
FROM (SELECT DISTINCT ON (source_file, source_row) * FROM movement)
GROUP BY week_end_date
"""
