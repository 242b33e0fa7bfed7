"""Model jobs: category layout, features, training, holdout evaluation and model-scored recommendations.

A fit is shared by every job of a session that asks for the same table files and
settings, so evaluation, scoring and the recommendation run use one model. New or
rewritten files lead to a new fit.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import model as mdl
from shelfcast.operators import policy as pol
from shelfcast.operators import split
from shelfcast.operators.dimensions import join_products, join_stores
from shelfcast.operators.features import add_calendar, add_price_promo, following_week, last_rows
from shelfcast.operators.frame import PRODUCT_ATTRIBUTES, STORE_ATTRIBUTES
from shelfcast.operators.metrics import error_aggregates, evaluate_forecast
from shelfcast.operators.metrics import metrics_long as long_metrics
from shelfcast.plans import inputs
from shelfcast.plans.recommend import RunInputs, run_inputs, write_recommendations
from shelfcast.plans.reports import METRICS_REPORT_SCHEMA
from shelfcast.plans.sql import CUT_CTE, with_ctes
from shelfcast.schemas import CATEGORICAL_INPUTS, FLAGS, KEY, NUMERIC_INPUTS, SERIES
from shelfcast.session import materialize, scratch_path
from shelfcast.sources.tables import read_report, read_table, write_report

BACKTEST_SCHEMA = ("cut_pct int, cut_week date, train_rows bigint, test_rows bigint, mae double, smape double, "
                   "naive_mae double, naive_smape double")
# Columns a model job carries: key, the 26 model inputs and the target.
MODEL_INPUTS = (*KEY, *NUMERIC_INPUTS, *[c for c in CATEGORICAL_INPUTS if c not in KEY], "units")


@dataclass
class FittedRun:
    run: RunInputs
    labels: dict[str, list[str]]
    model: PipelineModel
    params: mdl.DemandModelParams


_FITS: dict[tuple, FittedRun] = {}


def _file_versions(spark: SparkSession, tables_dir: str) -> frozenset:
    """Path, size and modification time of every file that a fit reads."""
    versions = F.col("_metadata.file_path"), F.col("_metadata.file_size"), F.col("_metadata.file_modification_time")
    return frozenset(tuple(r) for t in ("movement", "workbook_rows", "store_lookup", "product_lookup", "policy_configs")
                     for r in read_table(spark, tables_dir, t).select(*versions).distinct().collect())


def fitted_run(spark: SparkSession, tables_dir: str,
               params: mdl.DemandModelParams = mdl.DemandModelParams()) -> FittedRun:
    """Fit (once per session, table files and settings) the demand model on the history rows."""
    key = (spark.sparkContext.applicationId, _file_versions(spark, tables_dir), params)
    if key not in _FITS:
        run = run_inputs(spark, tables_dir)
        history = run.history.select(*MODEL_INPUTS)
        labels = mdl.category_labels(mdl.category_slots(history))
        model = mdl.train_demand_model(history, params, labels)
        _FITS[key] = FittedRun(run, labels, model, params)
    return _FITS[key]


def holdout_predictions(fit: FittedRun, model: PipelineModel | None = None) -> DataFrame:
    holdout = fit.run.holdout.select(*MODEL_INPUTS)
    return mdl.predict_units(fit.model if model is None else model, holdout)


def encode_categoricals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one-hot slot of every category value seen in history."""
    frame = inputs.materialized_frame(spark, tables_dir, columns=tuple(dict.fromkeys(("week_end_date", *CATEGORICAL_INPUTS))))
    return mdl.category_slots(split.time_cutoff(frame).history(frame))


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One feature vector per model-frame row: encoded categories, then the 17 numerics."""
    frame = inputs.materialized_frame(spark, tables_dir)
    history = split.time_cutoff(frame).history(frame)
    labels = mdl.category_labels(mdl.category_slots(history))
    features = mdl.feature_pipeline(labels).fit(frame)
    return features.transform(frame).select(*KEY, "features")


def train_demand_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the demand model and report the importance of each input column."""
    fit = fitted_run(spark, tables_dir)
    rows = mdl.feature_importances(fit.model)
    return spark.createDataFrame(rows, "input_column string, importance double")


def predict_holdout_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model prediction of units for every holdout row, floored at zero."""
    return holdout_predictions(fitted_run(spark, tables_dir)).select(*KEY, "units", "units_pred")


def train_and_evaluate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout error of the demand model: mae, smape and test_rows. Model and report get new folders under the checkpoint folder."""
    return train_and_evaluate_job(spark, tables_dir, scratch_path(spark, "demand-model"), scratch_path(spark, "metrics"))


def train_and_evaluate_job(spark: SparkSession, tables_dir: str, model_path: str, metrics_path: str,
                           params: mdl.DemandModelParams = mdl.DemandModelParams()) -> DataFrame:
    """Fit, save encoder and model together, write the metrics report with a header and read it back."""
    fit = fitted_run(spark, tables_dir, params)
    fit.model.write().save(model_path)
    write_report(evaluate_forecast(holdout_predictions(fit)).coalesce(1), metrics_path)
    return read_report(spark, metrics_path, METRICS_REPORT_SCHEMA)


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load a saved demand model with the given session."""
    return PipelineModel.read().session(spark).load(path)


def save_load_model_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions of the fitted model next to those of its saved and reloaded copy."""
    fit = fitted_run(spark, tables_dir)
    path = scratch_path(spark, "demand-model")
    fit.model.write().save(path)
    reloaded = load_model(spark.newSession(), path)
    holdout = fit.run.holdout.select(*MODEL_INPUTS)
    first = mdl.predict_units(fit.model, holdout).withColumnRenamed("units_pred", "_first")
    both = mdl.predict_units(reloaded, first, keep=[*KEY, "_first"])
    return both.select(*KEY, F.col("_first").alias("units_pred"), F.col("units_pred").alias("units_pred_reloaded"))


def forecast_error_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model and naive-forecast holdout error per product category."""
    preds = holdout_predictions(fitted_run(spark, tables_dir))
    return preds.groupBy("category").agg(
        F.count(F.lit(1)).alias("test_rows"),
        *error_aggregates("units", "units_pred"),
        *error_aggregates("units", "units_roll_4", prefix="naive_"),
    )


def metrics_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The holdout metrics as (metric, value) pairs, read back from the written report."""
    fit = fitted_run(spark, tables_dir)
    path = scratch_path(spark, "metrics")
    write_report(evaluate_forecast(holdout_predictions(fit)).coalesce(1), path)
    report = read_report(spark, path, METRICS_REPORT_SCHEMA)
    if report is None:
        return spark.createDataFrame([], "metric string, value double")
    return long_metrics(report)


def scored_candidates(fit: FittedRun, model: PipelineModel, contexts: DataFrame, carry: Sequence[str] = (),
                      deal_by: Sequence[str] = ()) -> DataFrame:
    """Every candidate action of the contexts, scored once. What does not depend on the action is encoded once per context.

    With ``deal_by``, candidates that are equal in these columns of the key are in one task, ready to be compared.
    """
    combos = fit.run.combos()
    if deal_by:
        contexts = pol.deal_contexts(contexts, len(fit.run.config.price_multipliers) * len(combos), deal_by)
    named = contexts.withColumns({"seg": F.col("seg_value_name"), "state": F.col("address_state_prov_code")})
    keep = dict.fromkeys((*KEY, "seg", "state", "base_price", *carry))
    candidates = pol.candidate_actions(mdl.encode_contexts(model, named, list(keep)), fit.run.config, combos)
    return pol.score_candidates(candidates, mdl.model_scorer(model), fit.run.config)


def score_candidates_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every candidate action scored with the trained demand model."""
    fit = fitted_run(spark, tables_dir)
    scored = scored_candidates(fit, fit.model, fit.run.holdout.select(*MODEL_INPUTS))
    return scored.select(*KEY, "mult_rank", "combo_rank", "units_pred", "revenue_pred", "score_penalised")


def recommend_with_model(fit: FittedRun, model: PipelineModel, contexts: DataFrame | None = None,
                         carry: Sequence[str] = ("seg", "state")) -> DataFrame:
    """Model-scored best actions under both policies, for the holdout rows or other contexts; each candidate is scored once."""
    contexts = fit.run.holdout.select(*MODEL_INPUTS) if contexts is None else contexts
    wide = pol.best_actions_wide(scored_candidates(fit, model, contexts, carry, KEY), carry=carry)
    return pol.recommendations_from_wide(wide, carry=carry)


def saved_model(spark: SparkSession, fit: FittedRun) -> PipelineModel:
    """The fitted model, saved to a new folder under the checkpoint folder and loaded from there."""
    path = scratch_path(spark, "demand-model")
    fit.model.write().save(path)
    return load_model(spark, path)


def recommend_actions(spark: SparkSession, tables_dir: str, report_path: str | None = None) -> DataFrame:
    """Best price and promotion per holdout row under both policies, scored by the saved demand model and written as a report."""
    fit = fitted_run(spark, tables_dir)
    return write_recommendations(recommend_with_model(fit, saved_model(spark, fit)), report_path)


def next_week_contexts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A row for every series in the week after the last one of all sales, with the inputs that are known before it.

    Series that ended earlier are included; their last rows then lie further back (``last_week``).
    """
    sales = inputs.current_rows(spark, tables_dir, columns=("units", "visits", "hhs", "price", "base_price"))
    series = materialize(last_rows(sales), "last-rows")
    last = series.agg(F.max("last_week")).first()[0]
    rows = series.withColumn("week_end_date", F.date_add(F.lit(last).cast("date"), 7))
    stores = inputs.clean_stores(spark, tables_dir).select(*STORE_ATTRIBUTES)
    products = inputs.products(spark, tables_dir).select(*PRODUCT_ATTRIBUTES)
    return add_calendar(join_products(join_stores(rows, stores), products))


def recommend_next_week(spark: SparkSession, tables_dir: str, report_path: str | None = None) -> DataFrame:
    """Next week's price and promotion for every store and product under both policies, by the saved demand model.

    The recommendations are written as a report with a header and read back.
    """
    fit = fitted_run(spark, tables_dir)
    carry = ("last_week", "seg", "state", "base_price", "units_roll_4")
    recs = recommend_with_model(fit, saved_model(spark, fit), next_week_contexts(spark, tables_dir), carry)
    return write_recommendations(recs, report_path, recs.columns)


def forecast_next_weeks(spark: SparkSession, tables_dir: str, weeks: int = 8) -> DataFrame:
    """Demand of every store and product in each of the coming weeks at regular price, by the saved demand model.

    A week's forecast counts as sales in the lags of the weeks after it, so each week is written before the next one.
    """
    model, rows, done = saved_model(spark, fitted_run(spark, tables_dir)), next_week_contexts(spark, tables_dir), []
    for horizon in range(1, weeks + 1):
        planned = add_price_promo(rows.withColumns({"price": F.col("base_price"), **{f: F.lit(0) for f in FLAGS}}))
        done.append(materialize(mdl.predict_units(model, planned).withColumn("horizon", F.lit(horizon)), "forecast"))
        rows = following_week(done[-1])
    return reduce(DataFrame.unionByName, done).select(
        *SERIES, "horizon", "week_end_date", "base_price", "units_lag_1", "units_lag_4", "units_roll_4", "units_pred")


def rank_promo_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each store's products per holdout week, ranked by the revenue that a promotion is predicted to add."""
    fit = fitted_run(spark, tables_dir)
    holdout = fit.run.holdout.select(*MODEL_INPUTS)
    return pol.promo_slots(scored_candidates(fit, fit.model, holdout, deal_by=("week_end_date", "store_num")))


def policy_gain_over_actual(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether following a policy would pay: its predicted revenue against that of the prices and promotions really run.

    The observed action of each holdout row goes through the model in one pass with the row's candidates.
    """
    fit = fitted_run(spark, tables_dir)
    facts, config = ("category", "units"), fit.run.config
    combos = fit.run.combos()
    holdout = pol.deal_contexts(fit.run.holdout.select(*MODEL_INPUTS), len(config.price_multipliers) * len(combos) + 1)
    contexts = mdl.encode_contexts(fit.model, holdout, [*KEY, "base_price", *facts, *mdl.ACTION_INPUTS])
    observed = contexts.withColumns({"observed": F.lit(True), "mult_rank": F.lit(0), "combo_rank": F.lit(0)})
    tried = pol.candidate_actions(contexts, config, combos).withColumn("observed", F.lit(False))
    both = tried.select(*observed.columns).unionByName(observed)
    return pol.gain_over_actual(pol.score_candidates(both, mdl.model_scorer(fit.model), config))


def backtest_demand_model(spark: SparkSession, tables_dir: str, shares: Sequence[float] = (0.5, 0.6, 0.7, 0.8),
                          params: mdl.DemandModelParams = mdl.DemandModelParams()) -> DataFrame:
    """Error of new fits at several past cuts, each on the weeks up to the next cut, next to the naive forecast's.

    The cuts and the categories known at each of them come from one pass over the frame each.
    """
    frame = inputs.materialized_frame(spark, tables_dir, columns=MODEL_INPUTS)
    first_weeks = materialize(mdl.category_first_weeks(frame), "category-weeks")
    tested = []
    for fold in split.growing_histories(frame, shares):
        labels = mdl.category_labels(mdl.category_slots_until(first_weeks, fold.last_history_week))
        model = mdl.train_demand_model(fold.history, params, labels)
        tested.append(mdl.predict_units(model, fold.test, ("units", "units_roll_4")).select(
            F.lit(fold.percent).alias("cut_pct"), F.lit(fold.last_history_week).alias("cut_week"),
            F.lit(fold.history_rows).cast("bigint").alias("train_rows"), "*"))
    if not tested:
        return spark.createDataFrame([], BACKTEST_SCHEMA)
    return reduce(DataFrame.unionByName, tested).groupBy("cut_pct", "cut_week", "train_rows").agg(
        F.count("*").alias("test_rows"), *error_aggregates("units", "units_pred"), *error_aggregates("units", "units_roll_4", "naive_"))


# Reference SQL (DuckDB) stating what a query returns, over the raw tables.

def _slot_source(c: str) -> str:
    num = f"CAST({c} AS DECIMAL(38,0))" if c in ("store_num", "upc", "msa_code") else "CAST(NULL AS DECIMAL(38,0))"
    return f"SELECT DISTINCT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, {num} AS num FROM history"


ENCODE_CATEGORICALS_SQL = with_ctes(
    [CUT_CTE],
    "SELECT column_name, value,\n"
    "       CAST(row_number() OVER (PARTITION BY column_name ORDER BY value IS NULL, num, value) - 1 AS INTEGER) AS slot,\n"
    "       CAST(count(*) OVER (PARTITION BY column_name) AS INTEGER) AS slots\n"
    "FROM (\n" + "\n  UNION ALL\n".join(_slot_source(c) for c in CATEGORICAL_INPUTS) + "\n)",
)
