"""Recommendation jobs: candidates, scoring, best action under both policies, and sweeps.

A recommendation run computes two small parameters first, the time cut and the
promotion combinations (each one aggregate whose result is bounded by the
number of weeks and flag combinations), then plans the expansion, scoring and
winner selection as one lazy DataFrame over the holdout rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import policy as pol
from shelfcast.operators import split
from shelfcast.plans import inputs
from shelfcast.plans.sql import (
    CANDIDATES_CTE,
    COMBOS_CTE,
    RECOMMENDATIONS_CTE,
    SCORED_CTE,
    TOP_COMBOS_CTE,
    with_ctes,
)
from shelfcast.schemas import KEY, RECOMMENDATION_COLUMNS
from shelfcast.session import scratch_path
from shelfcast.sources.tables import read_report, read_table, write_report


@dataclass
class RunInputs:
    """The frame of one run with its cut, history, holdout and chosen combinations."""

    frame: DataFrame
    cut: split.TimeCut
    history: DataFrame
    holdout: DataFrame
    counts: DataFrame
    config: pol.PolicyConfig

    def combos_frame(self, cap: int | None = None) -> DataFrame:
        return pol.top_promo_combos(self.counts, self.config.promo_combo_cap if cap is None else cap)

    def combos(self, cap: int | None = None) -> list[tuple[int, int, int, int]]:
        return pol.collect_combos(self.combos_frame(cap))


def run_inputs(spark: SparkSession, tables_dir: str, config_id: int = 1, with_workbooks: bool = True,
               frame: DataFrame | None = None) -> RunInputs:
    """Materialize the frame once and derive the cut and the combination counts from it."""
    frame = inputs.materialized_frame(spark, tables_dir, with_workbooks) if frame is None else frame
    cut = split.time_cutoff(frame)
    history, holdout = cut.history(frame), cut.holdout(frame)
    config = pol.policy_config(read_table(spark, tables_dir, "policy_configs"), config_id)
    return RunInputs(frame, cut, history, holdout, pol.promo_combo_counts(history), config)


def promo_combo_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each feature, display and price-cut combination in history."""
    frame = inputs.materialized_frame(spark, tables_dir, columns=("week_end_date", *pol.PROMO_FLAGS))
    return pol.promo_combo_counts(split.time_cutoff(frame).history(frame))


def top_promo_combos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The promotion combinations to try under config 1."""
    return run_inputs(spark, tables_dir).combos_frame()


def sample_contexts(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """A repeatable fixed-size random sample of holdout rows (config 1's sample size)."""
    run = run_inputs(spark, tables_dir)
    return pol.sample_contexts(run.holdout, run.config.sample_rows, seed).select(*KEY, "units")


def _candidates(run: RunInputs, dealt: bool = False) -> DataFrame:
    """The candidates of every holdout row; ``dealt`` where they are compared within each row."""
    ctx, combos = run.holdout.select(*pol.CONTEXT_COLUMNS), run.combos()
    if dealt:
        ctx = pol.deal_contexts(ctx, len(run.config.price_multipliers) * len(combos))
    return pol.candidate_actions(ctx, run.config, combos)


def candidate_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every holdout row expanded into its price and promotion candidates under config 1."""
    return _candidates(run_inputs(spark, tables_dir)).select(
        *KEY, "mult_rank", "combo_rank", "price_mult", "price", "discount_pct", "promo_feature", "promo_display",
        "promo_tpr_only", "is_promo", "units_roll_4",
    )


def _scored(run: RunInputs, scorer: pol.Scorer = pol.formula_scorer, dealt: bool = False) -> DataFrame:
    return pol.score_candidates(_candidates(run, dealt), scorer, run.config)


def score_candidates_formula(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidates scored with the stand-in demand formula."""
    return _scored(run_inputs(spark, tables_dir)).select(
        *KEY, "mult_rank", "combo_rank", "units_pred", "revenue_pred", "score_penalised"
    )


def _wide(run: RunInputs) -> DataFrame:
    """Both policies' winners per context, from one aggregate over the scored candidates."""
    return pol.best_actions_wide(_scored(run, dealt=True))


def best_action_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per holdout row, the candidate with the highest predicted revenue."""
    w = _wide(run_inputs(spark, tables_dir))
    return w.select(*KEY, "revenue_only.mult_rank", "revenue_only.combo_rank", "revenue_only.revenue_pred")


def best_action_penalised(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per holdout row, the candidate with the highest revenue net of penalties."""
    w = _wide(run_inputs(spark, tables_dir))
    return w.select(*KEY, "penalised.mult_rank", "penalised.combo_rank", "penalised.score_penalised")


def recommend_formula(run: RunInputs, contexts: DataFrame | None = None) -> DataFrame:
    ctx = run.holdout if contexts is None else contexts
    return pol.recommend(ctx, run.config, run.combos())


def write_recommendations(recs: DataFrame, path: str | None = None, columns: Sequence[str] = RECOMMENDATION_COLUMNS) -> DataFrame:
    """Write recommendations as a CSV report with a header, and read them back.

    Without ``path`` the report gets a new folder under the checkpoint folder.
    """
    path = path or scratch_path(recs.sparkSession, "recommendations")
    recs = recs.select(*columns)
    write_report(recs, path)
    return read_report(recs.sparkSession, path, recs.schema)


def recommend_actions_formula(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Best price and promotion per holdout row under both policies, formula-scored and written as a report."""
    return write_recommendations(recommend_formula(run_inputs(spark, tables_dir)), path)


def policy_revenue_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per holdout row, revenue, discount and promotion given up by the penalised policy."""
    return pol.revenue_gap(_wide(run_inputs(spark, tables_dir)))


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and settings of one recommendation run under config 1."""
    run = run_inputs(spark, tables_dir)
    combos = run.combos()
    # Each context with a kept candidate gives one row per policy; the same
    # aggregate counts the candidates, so they are scored once.
    recs = _wide(run).agg((F.count(F.lit(1)) * 2).alias("recommendations"), F.sum("candidates").alias("candidates"))
    contexts = run.holdout.agg(F.count(F.lit(1)).alias("contexts"))
    u = recs.unionByName(contexts, allowMissingColumns=True)
    c = run.config
    return u.agg(
        F.coalesce(F.max("recommendations"), F.lit(0)).cast("bigint").alias("recommendations"),
        F.coalesce(F.max("candidates"), F.lit(0)).cast("bigint").alias("candidates"),
        F.max("contexts").cast("bigint").alias("contexts"),
        F.lit(len(c.price_multipliers)).cast("int").alias("multipliers"),
        F.lit(len(combos)).cast("int").alias("combos"),
        F.lit(float(c.lambda_discount)).alias("lambda_discount"),
        F.lit(float(c.lambda_promo)).alias("lambda_promo"),
    )


def sweep(run: RunInputs, spark: SparkSession, tables_dir: str) -> DataFrame:
    configs = pol.policy_configs(read_table(spark, tables_dir, "policy_configs"))
    combos_by_cap = {cap: run.combos(cap) for cap in {c.promo_combo_cap for c in configs}}
    return pol.recommend_sweep(run.holdout, configs, combos_by_cap)


def recommend_policy_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Formula-scored recommendations for every policy setting, tagged with config_id."""
    return sweep(run_inputs(spark, tables_dir), spark, tables_dir)


def policy_sweep_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per setting and policy: decisions, promotion rate, full-price share, mean revenue and discount."""
    from shelfcast.operators.reports import sweep_summary

    return sweep_summary(recommend_policy_sweep(spark, tables_dir))


def recommend_sampled_contexts(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Recommendations for a fixed-size random sample of holdout rows under config 1."""
    run = run_inputs(spark, tables_dir)
    sampled = pol.sample_contexts(run.holdout, run.config.sample_rows, seed)
    return recommend_formula(run, sampled).select(
        "policy", *KEY, "price_rec", "discount_rec", "price_mult", "is_promo", "units_pred", "revenue_pred",
        "score_penalised",
    )


# Reference SQL (DuckDB) stating what each query returns, over the raw tables.

PROMO_COMBO_COUNTS_SQL = with_ctes([COMBOS_CTE], "SELECT promo_feature, promo_display, promo_tpr_only, n FROM combo_counts")

TOP_PROMO_COMBOS_SQL = with_ctes([TOP_COMBOS_CTE], "SELECT * FROM combos")

CANDIDATE_ACTIONS_SQL = with_ctes(
    [CANDIDATES_CTE],
    """
SELECT week_end_date, store_num, upc, mult_rank, combo_rank, price_mult, price, discount_pct,
       promo_feature, promo_display, promo_tpr_only, is_promo, units_roll_4
FROM cands
""",
)

SCORE_CANDIDATES_FORMULA_SQL = with_ctes(
    [SCORED_CTE],
    "SELECT week_end_date, store_num, upc, mult_rank, combo_rank, units_pred, revenue_pred, score_penalised FROM scored",
)


def _best_sql(score: str) -> str:
    return with_ctes(
        [SCORED_CTE],
        f"""
SELECT week_end_date, store_num, upc, mult_rank, combo_rank, {score} FROM scored
QUALIFY row_number() OVER (PARTITION BY week_end_date, store_num, upc
                           ORDER BY {score} DESC NULLS LAST, mult_rank, combo_rank) = 1
""",
    )


BEST_ACTION_REVENUE_SQL = _best_sql("revenue_pred")
BEST_ACTION_PENALISED_SQL = _best_sql("score_penalised")

RECOMMEND_ACTIONS_FORMULA_SQL = with_ctes([RECOMMENDATIONS_CTE], "SELECT * FROM recs")

POLICY_REVENUE_GAP_SQL = with_ctes(
    [RECOMMENDATIONS_CTE],
    """
SELECT r.week_end_date, r.store_num, r.upc,
       r.revenue_pred - p.revenue_pred AS revenue_gap,
       r.discount_rec - p.discount_rec AS discount_gap,
       CAST(r.is_promo - p.is_promo AS INTEGER) AS promo_gap
FROM recs r JOIN recs p
  ON r.week_end_date = p.week_end_date AND r.store_num = p.store_num AND r.upc = p.upc
WHERE r.policy = 'revenue_only' AND p.policy = 'penalised'
""",
)

RUN_SUMMARY_SQL = with_ctes(
    [RECOMMENDATIONS_CTE],
    """
SELECT (SELECT count(*) FROM recs) AS recommendations,
       (SELECT count(*) FROM cands) AS candidates,
       (SELECT count(*) FROM holdout) AS contexts,
       (SELECT CAST(len(price_multipliers) AS INTEGER) FROM config) AS multipliers,
       (SELECT CAST(count(*) AS INTEGER) FROM combos) AS combos,
       (SELECT lambda_discount FROM config) AS lambda_discount,
       (SELECT lambda_promo FROM config) AS lambda_promo
""",
)

_SWEEP_CTES = """
configs AS (SELECT * FROM policy_configs),
sweep_mults AS (
  SELECT c.config_id, CAST(m.i AS INTEGER) AS mult_rank, CAST(c.price_multipliers[m.i] AS DOUBLE) AS price_mult
  FROM configs c, range(1, 1 + len(c.price_multipliers)) m(i)
),
sweep_combos AS (
  SELECT c.config_id, CAST(r AS INTEGER) AS combo_rank, promo_feature, promo_display, promo_tpr_only
  FROM configs c, combo_ranked WHERE r <= c.promo_combo_cap
  UNION ALL
  SELECT c.config_id, CAST(least(c.promo_combo_cap, (SELECT count(*) FROM combo_ranked)) + 1 AS INTEGER),
         promo_feature, promo_display, promo_tpr_only
  FROM configs c, combo_ranked
  WHERE r = (SELECT min(r) FROM combo_ranked WHERE is_on)
    AND NOT EXISTS (SELECT 1 FROM combo_ranked k WHERE k.is_on AND k.r <= c.promo_combo_cap)
),
sweep_priced AS (
  SELECT m.config_id, h.week_end_date, h.store_num, h.upc, h.seg_value_name AS seg,
         h.address_state_prov_code AS state, h.base_price, h.units_roll_4, m.mult_rank, m.price_mult,
         h.base_price * m.price_mult AS price,
         CASE WHEN h.base_price > 0 THEN (h.base_price - h.base_price * m.price_mult) / h.base_price
              ELSE 0.0 END AS discount_pct
  FROM holdout h, sweep_mults m
),
sweep_scored AS (
  SELECT *, units_pred * price AS revenue_pred,
         units_pred * price - ld * discount_pct - lp * is_promo AS score_penalised
  FROM (
    SELECT p.*, k.combo_rank, k.promo_feature, k.promo_display, k.promo_tpr_only,
           CAST(CASE WHEN k.promo_feature = 1 OR k.promo_display = 1 OR k.promo_tpr_only = 1 THEN 1 ELSE 0 END
                AS TINYINT) AS is_promo,
           p.units_roll_4 * (1 + 2 * p.discount_pct) * (100 + 15 * k.promo_feature + 10 * k.promo_display) / 100
             AS units_pred,
           c.lambda_discount AS ld, c.lambda_promo AS lp
    FROM sweep_priced p
    JOIN configs c ON c.config_id = p.config_id
    JOIN sweep_combos k ON k.config_id = p.config_id
    WHERE p.discount_pct <= c.max_discount_pct
  )
),
sweep_recs AS (
  SELECT config_id, policy, week_end_date, store_num, upc, seg, state, price AS price_rec,
         discount_pct AS discount_rec, price_mult, promo_feature, promo_display, promo_tpr_only, is_promo,
         units_pred, revenue_pred, score_penalised
  FROM (
    SELECT 'revenue_only' AS policy, * FROM sweep_scored
    QUALIFY row_number() OVER (PARTITION BY config_id, week_end_date, store_num, upc
                               ORDER BY revenue_pred DESC NULLS LAST, mult_rank, combo_rank) = 1
    UNION ALL
    SELECT 'penalised' AS policy, * FROM sweep_scored
    QUALIFY row_number() OVER (PARTITION BY config_id, week_end_date, store_num, upc
                               ORDER BY score_penalised DESC NULLS LAST, mult_rank, combo_rank) = 1
  )
)"""

RECOMMEND_POLICY_SWEEP_SQL = with_ctes([COMBOS_CTE, _SWEEP_CTES], "SELECT * FROM sweep_recs")

POLICY_SWEEP_SUMMARY_SQL = with_ctes(
    [COMBOS_CTE, _SWEEP_CTES],
    """
SELECT config_id, policy, count(*) AS decisions,
       avg(CASE WHEN is_promo > 0 THEN 1.0 ELSE 0.0 END) AS promo_rate,
       avg(CASE WHEN round_even(discount_rec * 100, 0) / 100 + 0.0 = 0.0 THEN 1.0 ELSE 0.0 END) AS full_price_share,
       avg(revenue_pred) AS mean_revenue,
       avg(discount_rec) AS mean_discount
FROM sweep_recs GROUP BY config_id, policy
""",
)

