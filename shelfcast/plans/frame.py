"""Feature jobs: the model frame and its parts, and the out-of-time split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions import columns as C
from shelfcast.operators import features as feat
from shelfcast.operators import split
from shelfcast.operators.frame import frame_sort_order
from shelfcast.operators.metrics import evaluate_forecast
from shelfcast.operators.point_in_time import known_lags
from shelfcast.plans import inputs
from shelfcast.plans.sql import CURRENT_CTE, CURRENT_FEATURES_CTE, CUT_CTE, MODEL_FRAME_CTE, VALID_CANDIDATES_CTE, Cte, with_ctes
from shelfcast.schemas import KEY, MODEL_FRAME_COLUMNS
from shelfcast.session import scratch_path
from shelfcast.sources.tables import read_written, write_table


def build_model_frame(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """The weekly model frame: current rows, store and product attributes, calendar, price,
    promotion, lag and rolling-demand columns, and the two quality ratios.

    It is written to ``path`` as the current version there, or to a new folder under the checkpoint folder, and read back.
    """
    path = path or scratch_path(spark, "model-frame")
    frame = inputs.frame(spark, tables_dir)
    write_model_frame(frame, path)
    return read_written(spark, path, frame.schema)


def write_model_frame(frame: DataFrame, path: str) -> None:
    """Write the model frame ordered by store, product and week within files.

    The frame comes out of the series window already sorted that way within
    each partition, so the write adds no sort of its own.
    """
    write_table(frame, path, sort_within=frame_sort_order())


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar year, month and ISO week of each sales week, with its current rows."""
    weeks = inputs.current_rows(spark, tables_dir).groupBy("week_end_date").agg(F.count(F.lit(1)).alias("rows"))
    return feat.add_calendar(weeks).select("week_end_date", "year", "month", "weekofyear", "rows")


def discount_pct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current row's discount from the regular price, clipped to [-1, 1]."""
    return feat.add_price_promo(inputs.current_rows(spark, tables_dir)).select(
        *KEY, "price", "base_price", "discount_pct"
    )


def promo_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current row's promotion indicator and its three promotion flags."""
    return feat.add_price_promo(inputs.current_rows(spark, tables_dir)).select(
        *KEY, "is_promo", "promo_feature", "promo_display", "promo_tpr_only"
    )


def qc_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units per visit and visits per household of each current row."""
    return feat.add_qc_ratios(inputs.current_rows(spark, tables_dir)).select(*KEY, "units_per_visit", "visits_per_hh")


def _lagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = inputs.current_rows(spark, tables_dir, columns=("units", "price", "base_price", "visits", "hhs"))
    return feat.add_lag_features(rows.withColumn("discount_pct", C.discount_pct("price", "base_price")))


def demand_lags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units one and four rows earlier in each store-product series."""
    return _lagged(spark, tables_dir).select(*KEY, "units_lag_1", "units_lag_4")


def trailing_units_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean units of up to four earlier rows in the series: the naive forecast."""
    return _lagged(spark, tables_dir).select(*KEY, "units_roll_4")


def context_lags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The previous row's price, discount, visits and households in the series."""
    return _lagged(spark, tables_dir).select(*KEY, "price_lag_1", "discount_lag_1", "visits_lag_1", "hhs_lag_1")


def point_in_time_lags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current row's lag features from only the loads that had arrived when its week began.

    A model trained on these sees what a decision for the week could have seen; the frame's own lags also hold
    restatements and late rows that came in afterwards.
    """
    return known_lags(inputs.movement(spark, tables_dir), inputs.workbook_movement(spark, tables_dir))


def series_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Span, rows and missing weeks of every store-product series."""
    return feat.series_gaps(inputs.current_rows(spark, tables_dir))


def time_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 0.8 row quantile of the sales week: cut day, cut week and the two part sizes."""
    return split.cutoff_summary(inputs.frame(spark, tables_dir))


def approx_time_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A sketch estimate of the 0.8 row quantile of the sales week, rank error within 1%."""
    return split.approx_cutoff(inputs.frame(spark, tables_dir), accuracy=10_000)


def split_by_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sales week labelled history or holdout by the time cut."""
    return split.split_weeks(inputs.frame(spark, tables_dir))


def naive_forecast_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout error of the trailing four-row mean: the bar the demand model must beat."""
    frame = inputs.materialized_frame(spark, tables_dir, columns=("week_end_date", "units", "units_roll_4"))
    holdout = split.time_cutoff(frame).holdout(frame)
    return evaluate_forecast(holdout, "units", "units_roll_4")


# Reference SQL (DuckDB) stating what each query returns, over the raw tables.

BUILD_MODEL_FRAME_SQL = with_ctes([MODEL_FRAME_CTE], f"SELECT {', '.join(MODEL_FRAME_COLUMNS)} FROM frame")

CALENDAR_FEATURES_SQL = with_ctes(
    [CURRENT_CTE],
    """
SELECT week_end_date, CAST(year(week_end_date) AS SMALLINT) AS year, CAST(month(week_end_date) AS TINYINT) AS month,
       CAST(weekofyear(week_end_date) AS SMALLINT) AS weekofyear, count(*) AS rows
FROM current_rows GROUP BY week_end_date
""",
)

DISCOUNT_PCT_SQL = with_ctes(
    [CURRENT_FEATURES_CTE],
    "SELECT week_end_date, store_num, upc, price, base_price, discount_pct FROM current_features",
)

PROMO_FLAGS_SQL = with_ctes(
    [CURRENT_FEATURES_CTE],
    "SELECT week_end_date, store_num, upc, is_promo, promo_feature, promo_display, promo_tpr_only "
    "FROM current_features",
)

QC_RATIOS_SQL = with_ctes(
    [CURRENT_FEATURES_CTE], "SELECT week_end_date, store_num, upc, units_per_visit, visits_per_hh FROM current_features"
)

DEMAND_LAGS_SQL = with_ctes(
    [CURRENT_FEATURES_CTE], "SELECT week_end_date, store_num, upc, units_lag_1, units_lag_4 FROM current_features"
)

TRAILING_UNITS_MEAN_SQL = with_ctes(
    [CURRENT_FEATURES_CTE], "SELECT week_end_date, store_num, upc, units_roll_4 FROM current_features"
)

CONTEXT_LAGS_SQL = with_ctes(
    [CURRENT_FEATURES_CTE],
    "SELECT week_end_date, store_num, upc, price_lag_1, discount_lag_1, visits_lag_1, hhs_lag_1 FROM current_features",
)

KNOWN_LAGS_CTE = Cte(
    """
asked AS (SELECT DISTINCT week_end_date, store_num, upc FROM candidates),
known AS (
  SELECT a.week_end_date AS asked_week, c.*,
         CASE WHEN c.base_price > 0 THEN greatest(-1.0, least(1.0, (c.base_price - c.price) / c.base_price))
              ELSE 0.0 END AS discount
  FROM asked a JOIN candidates c
    ON a.store_num = c.store_num AND a.upc = c.upc AND c.week_end_date < a.week_end_date
   AND c.loaded_at < CAST(a.week_end_date - 6 AS TIMESTAMP)
  QUALIFY row_number() OVER (PARTITION BY a.week_end_date, c.store_num, c.upc, c.week_end_date
                             ORDER BY c.loaded_at DESC, c.source_file DESC, c.source_row DESC) = 1
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY asked_week, store_num, upc ORDER BY week_end_date DESC) AS n FROM known
),
lags AS (
  SELECT asked_week, store_num, upc, count(*) AS known_rows, max(week_end_date) AS last_known_week,
         max(units) FILTER (n = 1) AS units_1, max(units) FILTER (n = 4) AS units_4, avg(units) FILTER (n <= 4) AS mean_4,
         max(price) FILTER (n = 1) AS price_1,
         max(CASE WHEN price IS NULL AND base_price > 0 THEN NULL ELSE discount END) FILTER (n = 1) AS discount_1,
         max(visits) FILTER (n = 1) AS visits_1, max(hhs) FILTER (n = 1) AS hhs_1
  FROM numbered GROUP BY ALL
)""",
    VALID_CANDIDATES_CTE,
)

POINT_IN_TIME_LAGS_SQL = with_ctes(
    [KNOWN_LAGS_CTE],
    """
SELECT a.week_end_date, a.store_num, a.upc, coalesce(known_rows, 0) AS known_rows, last_known_week,
       CAST(coalesce(units_1, 0) AS DOUBLE) AS units_lag_1, CAST(coalesce(units_4, 0) AS DOUBLE) AS units_lag_4,
       coalesce(mean_4, 0.0) AS units_roll_4, coalesce(price_1, 0.0) AS price_lag_1,
       coalesce(discount_1, 0.0) AS discount_lag_1, CAST(coalesce(visits_1, 0) AS DOUBLE) AS visits_lag_1,
       CAST(coalesce(hhs_1, 0) AS DOUBLE) AS hhs_lag_1
FROM asked a LEFT JOIN lags l ON a.week_end_date = l.asked_week AND a.store_num = l.store_num AND a.upc = l.upc
""",
)

SERIES_GAP_REPORT_SQL = with_ctes(
    [CURRENT_CTE],
    """
SELECT store_num, upc, min(week_end_date) AS first_week, max(week_end_date) AS last_week, count(*) AS weeks,
       CAST((max(week_end_date) - min(week_end_date)) / 7 + 1 - count(*) AS BIGINT) AS missing_weeks,
       CAST(coalesce(max(gap), 0) AS BIGINT) AS longest_gap
FROM (
  SELECT store_num, upc, week_end_date,
         (week_end_date - lag(week_end_date) OVER (PARTITION BY store_num, upc ORDER BY week_end_date)) / 7 - 1 AS gap
  FROM current_rows
) GROUP BY store_num, upc
""",
)

TIME_CUTOFF_SQL = with_ctes(
    [CUT_CTE],
    """
SELECT cut.cut_day,
       (SELECT max(week_end_date) FROM frame
        WHERE CAST(week_end_date - DATE '1970-01-01' AS DOUBLE) <= cut.cut_day) AS cut_week,
       (SELECT count(*) FROM history) AS history_rows,
       (SELECT count(*) FROM holdout) AS holdout_rows
FROM cut
""",
)

SPLIT_BY_TIME_SQL = with_ctes(
    [CUT_CTE],
    """
SELECT week_end_date,
       CASE WHEN CAST(week_end_date - DATE '1970-01-01' AS DOUBLE) <= (SELECT cut_day FROM cut) THEN 'history'
            ELSE 'holdout' END AS part,
       count(*) AS rows
FROM frame GROUP BY week_end_date
""",
)

NAIVE_FORECAST_ERROR_SQL = with_ctes(
    [CUT_CTE],
    """
SELECT avg(abs(units_roll_4 - units)) AS mae,
       avg(2 * abs(units_roll_4 - units) / (abs(units) + abs(units_roll_4) + 1e-6)) AS smape,
       count(*) AS test_rows
FROM holdout
""",
)
