"""Price and promotion recommendation: candidate grid, scoring and best action per policy.

For every context (a holdout store-product-week) the candidates are each price
multiplier crossed with each chosen promotion combination. The grid is produced
by exploding literal arrays inside the scan stage, so no join is planned; the
discount cap is applied before the promotion expansion. Each candidate is scored
once and both policies take their winner from the same scored rows in one
aggregate. Contexts are dealt over the tasks by their key before they are
expanded, so a context's candidates are compared in the task that produced them,
only the narrow contexts cross the shuffle, and a task holds a bounded number
of candidates however large the table is.

Tie order: a higher score wins, a NULL score ranks last, then the earlier
multiplier, then the earlier combination.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import any_promo, raw_discount
from shelfcast.schemas import KEY, POLICIES, PROMO_FLAGS

Scorer = Callable[[DataFrame], DataFrame]

# Default policy settings: price grid, discount cap, sample size, combination cap, penalties.
DEFAULT_MULTIPLIERS = (1.0, 0.95, 0.90, 0.85)
DEFAULT_MAX_DISCOUNT = 0.30
DEFAULT_SAMPLE_ROWS = 200
DEFAULT_COMBO_CAP = 25
DEFAULT_LAMBDA_DISCOUNT = 75.0
DEFAULT_LAMBDA_PROMO = 25.0

# Policy settings that one pass over the contexts expands; a longer settings table takes more passes.
CONFIGS_A_PASS = 200

# Candidates that one task expands and compares, on average.
CANDIDATES_A_TASK = 500_000


@dataclass(frozen=True)
class PolicyConfig:
    """One policy setting. ``sample_rows=None`` means every holdout row."""

    price_multipliers: tuple[float, ...] = DEFAULT_MULTIPLIERS
    max_discount_pct: float = DEFAULT_MAX_DISCOUNT
    sample_rows: int | None = DEFAULT_SAMPLE_ROWS
    promo_combo_cap: int = DEFAULT_COMBO_CAP
    lambda_discount: float = DEFAULT_LAMBDA_DISCOUNT
    lambda_promo: float = DEFAULT_LAMBDA_PROMO
    config_id: int = 1
    config_name: str = "standard"
    tolerance: float = field(default=0.0)

    def __post_init__(self):
        if not self.price_multipliers:
            raise ValueError("the price grid is empty: no candidates can be built")

    @classmethod
    def from_row(cls, row) -> PolicyConfig:
        d = row.asDict()
        return cls(
            price_multipliers=tuple(float(m) for m in d["price_multipliers"]),
            max_discount_pct=float(d["max_discount_pct"]),
            sample_rows=d.get("sample_rows"),
            promo_combo_cap=int(d["promo_combo_cap"]),
            lambda_discount=float(d["lambda_discount"]),
            lambda_promo=float(d["lambda_promo"]),
            config_id=int(d["config_id"]),
            config_name=str(d.get("config_name")),
        )


def policy_configs(configs: DataFrame) -> list[PolicyConfig]:
    """All settings of a policy table, by config_id; the table is small by nature."""
    return [PolicyConfig.from_row(r) for r in configs.orderBy("config_id").collect()]


def policy_config(configs: DataFrame, config_id: int = 1) -> PolicyConfig:
    rows = configs.filter(F.col("config_id") == config_id).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"policy setting {config_id} not found exactly once")
    return PolicyConfig.from_row(rows[0])


# ---------------------------------------------------------------- combinations

def promo_combo_counts(history: DataFrame) -> DataFrame:
    """Rows per (promo_feature, promo_display, promo_tpr_only) in history, chain-wide."""
    return history.groupBy(*PROMO_FLAGS).agg(F.count(F.lit(1)).alias("n"))


def top_promo_combos(counts: DataFrame, cap: int = DEFAULT_COMBO_CAP) -> DataFrame:
    """The ``cap`` most frequent combinations, plus the top promotion-on one if none is kept.

    Order: n descending, then the flags ascending. combo_rank runs 1.. in that
    order; a forced promotion-on combination takes the next rank. No all-zero
    combination is forced in. ``counts`` has one row per flag combination, so
    the global windows below see at most a handful of rows.
    """
    order = Window.orderBy(F.desc("n"), *[F.asc(c) for c in PROMO_FLAGS])
    whole = Window.partitionBy(F.lit(0))
    on = F.greatest(*[F.col(c) for c in PROMO_FLAGS]) > 0
    ranked = counts.withColumn("_r", F.row_number().over(order))
    ranked = ranked.withColumns(
        {
            "_first_on": F.min(F.when(on, F.col("_r"))).over(whole),
            "_kept_on": F.max(F.when(on & (F.col("_r") <= cap), 1).otherwise(0)).over(whole),
            "_total": F.count(F.lit(1)).over(whole),
        }
    )
    kept = F.col("_r") <= cap
    forced = (F.col("_r") == F.col("_first_on")) & (F.col("_kept_on") == 0)
    return ranked.filter(kept | forced).select(
        F.when(kept, F.col("_r")).otherwise(F.least(F.lit(cap), F.col("_total")) + 1).cast("int").alias("combo_rank"),
        *[F.col(c).cast("tinyint").alias(c) for c in PROMO_FLAGS],
        F.col("n").cast("bigint"),
    )


def collect_combos(combos: DataFrame) -> list[tuple[int, int, int, int]]:
    """(combo_rank, feature, display, tpr_only) of the chosen combinations, at most cap + 1 rows."""
    return [
        (int(r["combo_rank"]), int(r["promo_feature"]), int(r["promo_display"]), int(r["promo_tpr_only"]))
        for r in combos.orderBy("combo_rank").collect()
    ]


# ---------------------------------------------------------------- candidates

def deal_contexts(contexts: DataFrame, candidates_each: int, key: Sequence[str] = KEY) -> DataFrame:
    """The contexts dealt by ``key`` over as many tasks as their candidates need.

    Aggregates and windows by ``key`` and further columns then work where the candidates are.
    """
    tasks = -(-contexts.count() * candidates_each // CANDIDATES_A_TASK)
    return contexts.repartition(max(tasks, contexts.sparkSession.sparkContext.defaultParallelism), *key)


def _multiplier_array(multipliers: Sequence[float]) -> Column:
    return F.array(*[F.lit(float(m)) for m in multipliers])


def _combo_array(combos: Sequence[tuple[int, int, int, int]]) -> Column:
    return F.array(
        *[
            F.struct(
                F.lit(rank).cast("int").alias("combo_rank"),
                F.lit(f).cast("tinyint").alias("promo_feature"),
                F.lit(d).cast("tinyint").alias("promo_display"),
                F.lit(t).cast("tinyint").alias("promo_tpr_only"),
            )
            for rank, f, d, t in combos
        ]
    )


def expand_price_grid(contexts: DataFrame, multipliers: Sequence[float] | Column, max_discount_pct: float | Column,
                      tolerance: float = 0.0) -> DataFrame:
    """One copy of each context per multiplier, repriced and capped.

    price = base_price * multiplier; discount_pct is recomputed unclipped and
    the copy is kept when discount_pct <= max_discount_pct + tolerance in exact
    doubles (a NULL base price keeps discount 0 and is kept). mult_rank is the
    1-based position in the grid.
    """
    grid = multipliers if isinstance(multipliers, Column) else _multiplier_array(multipliers)
    cap = max_discount_pct if isinstance(max_discount_pct, Column) else F.lit(float(max_discount_pct))
    exploded = contexts.select("*", F.posexplode(grid).alias("_pos", "price_mult"))
    repriced = exploded.withColumns(
        {
            "mult_rank": (F.col("_pos") + 1).cast("int"),
            "price": F.col("base_price") * F.col("price_mult"),
        }
    ).withColumn("discount_pct", raw_discount("price", "base_price"))
    if tolerance:
        cap = cap + F.lit(float(tolerance))
    return repriced.filter(F.col("discount_pct") <= cap).drop("_pos")


def expand_promo_grid(cands: DataFrame, combos: Sequence[tuple[int, int, int, int]] | Column) -> DataFrame:
    """One copy of each candidate per promotion combination; flags replaced, is_promo recomputed.

    Lags and other observed columns keep their values.
    """
    arr = combos if isinstance(combos, Column) else _combo_array(combos)
    exploded = cands.select("*", F.explode(arr).alias("_combo"))
    cols = {"combo_rank": F.col("_combo.combo_rank")}
    for c in PROMO_FLAGS:
        cols[c] = F.col(f"_combo.{c}")
    out = exploded.withColumns(cols)
    return out.withColumn("is_promo", any_promo(*PROMO_FLAGS)).drop("_combo")


def candidate_actions(contexts: DataFrame, config: PolicyConfig,
                      combos: Sequence[tuple[int, int, int, int]]) -> DataFrame:
    """Every kept (context, multiplier, combination) candidate of one policy setting."""
    priced = expand_price_grid(contexts, config.price_multipliers, config.max_discount_pct, config.tolerance)
    return expand_promo_grid(priced, combos)


# ---------------------------------------------------------------- scoring

def formula_units(units_roll_4: Column, discount: Column, promo_feature: Column, promo_display: Column) -> Column:
    """Stand-in demand formula, in doubles, left to right.

    units_pred = units_roll_4 * (1 + 2 * discount_pct)
                 * (100 + 15 * promo_feature + 10 * promo_display) / 100
    """
    return (
        units_roll_4
        * (F.lit(1) + F.lit(2) * discount)
        * (F.lit(100) + F.lit(15) * promo_feature + F.lit(10) * promo_display)
        / F.lit(100)
    )


def formula_scorer(cands: DataFrame) -> DataFrame:
    """Score candidate rows with ``formula_units``."""
    units = formula_units(F.col("units_roll_4"), F.col("discount_pct"), F.col("promo_feature"), F.col("promo_display"))
    return cands.withColumn("units_pred", units)


def add_objectives(scored: DataFrame, lambda_discount: float | Column, lambda_promo: float | Column) -> DataFrame:
    """revenue_pred = units_pred * price; score_penalised subtracts per-decision penalties."""
    ld = lambda_discount if isinstance(lambda_discount, Column) else F.lit(float(lambda_discount))
    lp = lambda_promo if isinstance(lambda_promo, Column) else F.lit(float(lambda_promo))
    revenue = F.col("units_pred") * F.col("price")
    return scored.withColumn("revenue_pred", revenue).withColumn(
        "score_penalised", F.col("revenue_pred") - ld * F.col("discount_pct") - lp * F.col("is_promo")
    )


def score_candidates(cands: DataFrame, scorer: Scorer, config: PolicyConfig) -> DataFrame:
    return add_objectives(scorer(cands), config.lambda_discount, config.lambda_promo)


# ---------------------------------------------------------------- best action

WINNER_FIELDS = (
    "price",
    "discount_pct",
    "price_mult",
    "mult_rank",
    "combo_rank",
    "promo_feature",
    "promo_display",
    "promo_tpr_only",
    "is_promo",
    "units_pred",
    "revenue_pred",
    "score_penalised",
)


def _ranked(score: str, fields: Sequence[str], where: Column | None = None) -> Column:
    # max() of this struct: highest score first (NULL is lowest), then the
    # smaller mult_rank, then the smaller combo_rank.
    candidate = F.struct(
        F.col(score).alias("_score"),
        (-F.col("mult_rank")).alias("_m"),
        (-F.col("combo_rank")).alias("_c"),
        *[F.col(f) for f in fields],
    )
    return F.max(candidate if where is None else F.when(where, candidate))


def best_actions_wide(scored: DataFrame, key: Sequence[str] = KEY, carry: Sequence[str] = (),
                      fields: Sequence[str] = WINNER_FIELDS) -> DataFrame:
    """One row per context with both policies' winners as structs ``revenue_only`` and ``penalised``.

    ``candidates`` counts the context's scored candidates. ``carry`` columns are constant per context (for example the store segment)
    and are taken once per context.
    """
    aggs = [_ranked("revenue_pred", fields).alias("revenue_only"), _ranked("score_penalised", fields).alias("penalised"),
            F.count(F.lit(1)).alias("candidates")]
    aggs += [F.first(c).alias(c) for c in carry]
    return scored.groupBy(*key).agg(*aggs)


def best_action(scored: DataFrame, score: str, key: Sequence[str] = KEY,
                fields: Sequence[str] = ("mult_rank", "combo_rank")) -> DataFrame:
    """The winning candidate of one policy per context: key, mult_rank, combo_rank and the score."""
    agg = scored.groupBy(*key).agg(_ranked(score, [f for f in fields if f != score]).alias("_w"))
    return agg.select(*key, *[F.col(f"_w.{f}").alias(f) for f in fields if f != score],
                      F.col("_w._score").alias(score))


def recommendations_from_wide(wide: DataFrame, key: Sequence[str] = KEY, extra_key: Sequence[str] = (),
                              carry: Sequence[str] = ("seg", "state")) -> DataFrame:
    """Explode the two winners into one row per policy in the output layout, ``carry`` columns behind the key."""
    policies = F.array(
        F.struct(F.lit("revenue_only").alias("policy"), F.col("revenue_only").alias("w")),
        F.struct(F.lit("penalised").alias("policy"), F.col("penalised").alias("w")),
    )
    rows = wide.select(*extra_key, *key, *carry, F.inline(policies))
    return rows.select(
        *extra_key,
        "policy",
        *key,
        *carry,
        F.col("w.price").alias("price_rec"),
        F.col("w.discount_pct").alias("discount_rec"),
        F.col("w.price_mult").alias("price_mult"),
        F.col("w.promo_feature").alias("promo_feature"),
        F.col("w.promo_display").alias("promo_display"),
        F.col("w.promo_tpr_only").alias("promo_tpr_only"),
        F.col("w.is_promo").alias("is_promo"),
        F.col("w.units_pred").alias("units_pred"),
        F.col("w.revenue_pred").alias("revenue_pred"),
        F.col("w.score_penalised").alias("score_penalised"),
    )


CONTEXT_COLUMNS = (*KEY, "seg_value_name", "address_state_prov_code", "base_price", "units_roll_4")


def recommend(contexts: DataFrame, config: PolicyConfig, combos: Sequence[tuple[int, int, int, int]],
              scorer: Scorer = formula_scorer, context_columns: Sequence[str] | None = CONTEXT_COLUMNS) -> DataFrame:
    """Best price and promotion per context under both policies, one row per context and policy.

    Contexts left with no candidate after the discount cap get no row.
    """
    if context_columns is not None:
        contexts = contexts.select(*context_columns)
    ctx = contexts.withColumnsRenamed({"seg_value_name": "seg", "address_state_prov_code": "state"})
    ctx = deal_contexts(ctx, len(config.price_multipliers) * len(combos))
    scored = score_candidates(candidate_actions(ctx, config, combos), scorer, config)
    wide = best_actions_wide(scored, carry=("seg", "state"))
    return recommendations_from_wide(wide)


def revenue_gap(wide: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Per context: revenue, discount and promotion given up by the penalised policy."""
    return wide.select(
        *key,
        (F.col("revenue_only.revenue_pred") - F.col("penalised.revenue_pred")).alias("revenue_gap"),
        (F.col("revenue_only.discount_pct") - F.col("penalised.discount_pct")).alias("discount_gap"),
        (F.col("revenue_only.is_promo") - F.col("penalised.is_promo")).cast("int").alias("promo_gap"),
    )


def promo_slots(scored: DataFrame) -> DataFrame:
    """Per context, what the best promotion is predicted to add to the best plain price, ranked within store and week.

    ``scored`` holds candidates with ``revenue_pred``; missing revenues are ignored. The price multiplier and flags are
    those of the best promoted candidate, ties to the earlier multiplier, then the earlier combination. Ranks run
    1, 2, 3 ... by falling gain, missing gains last, ties by upc.
    """
    known, on = F.col("revenue_pred").isNotNull(), F.col("is_promo") == 1
    best = scored.groupBy(*KEY).agg(
        _ranked("revenue_pred", ("price_mult", *PROMO_FLAGS), known & on).alias("promo"),
        F.max(F.when(~on, F.col("revenue_pred"))).alias("plain_revenue"),
    )
    gain = best.withColumn("promo_gain", F.col("promo._score") - F.col("plain_revenue"))
    order = Window.partitionBy("week_end_date", "store_num").orderBy(F.desc_nulls_last("promo_gain"), "upc")
    return gain.select(
        *KEY, F.row_number().over(order).alias("slot_rank"), "promo_gain", F.col("promo._score").alias("promo_revenue"),
        "plain_revenue", *[F.col(f"promo.{c}").alias(c) for c in ("price_mult", *PROMO_FLAGS)],
    )


def gain_over_actual(scored: DataFrame) -> DataFrame:
    """Per policy and category, predicted revenue of the policy's choices next to that of what stores really did.

    ``scored`` holds the candidates of every context and, marked ``observed``, its own price and flags, all scored by
    one model. Compared are contexts with a price, a positive regular price and a candidate; the others are only
    counted as ``skipped``. Sums over nothing are 0 and rates null.
    """
    observed, fields = F.col("observed"), ("revenue_pred", "is_promo")
    contexts = scored.groupBy(*KEY).agg(
        F.max(F.when(observed, F.struct("category", "units", "price", "base_price", "is_promo", "revenue_pred"))).alias("actual"),
        _ranked("revenue_pred", fields, ~observed).alias("revenue_only"),
        _ranked("score_penalised", fields, ~observed).alias("penalised"),
    )
    choices = F.array(*[F.struct(F.lit(p).alias("policy"), F.col(p).alias("choice")) for p in POLICIES])
    compared = F.col("actual.price").isNotNull() & (F.col("actual.base_price") > 0) & F.col("choice").isNotNull()
    compared = F.coalesce(compared, F.lit(False))

    def total(value: str | Column) -> Column:
        return F.coalesce(F.sum(F.when(compared, value if isinstance(value, Column) else F.col(value))), F.lit(0.0))

    def rate(flag: str) -> Column:
        return F.avg(F.when(compared, F.col(flag).cast("double")))

    rows = contexts.select("actual", F.inline(choices)).groupBy("policy", F.col("actual.category").alias("category")).agg(
        F.count_if(compared).alias("contexts"), F.count_if(~compared).alias("skipped"),
        total(F.col("actual.units") * F.col("actual.price")).alias("actual_revenue"),
        rate("actual.is_promo").alias("actual_promo_rate"),
        total("actual.revenue_pred").alias("pred_revenue_actual"),
        total("choice.revenue_pred").alias("pred_revenue_policy"),
        rate("choice.is_promo").alias("policy_promo_rate"),
    )
    divisor = F.col("pred_revenue_actual")
    return rows.withColumn("gain", F.when(divisor != 0, F.col("pred_revenue_policy") / divisor - 1))


# ---------------------------------------------------------------- many settings at once

def sweep_array(configs: Sequence[PolicyConfig], combos_by_cap: dict[int, list]) -> Column:
    """Literal array of settings, each with its grid and combinations, for one explode."""
    return F.array(
        *[
            F.struct(
                F.lit(c.config_id).cast("bigint").alias("config_id"),
                _multiplier_array(c.price_multipliers).alias("mults"),
                F.lit(float(c.max_discount_pct)).alias("cap"),
                _combo_array(combos_by_cap[c.promo_combo_cap]).alias("combos"),
                F.lit(float(c.lambda_discount)).alias("ld"),
                F.lit(float(c.lambda_promo)).alias("lp"),
            )
            for c in configs
        ]
    )


def recommend_sweep(contexts: DataFrame, configs: Sequence[PolicyConfig], combos_by_cap: dict[int, list],
                    scorer: Scorer = formula_scorer) -> DataFrame:
    """Winners of every policy setting, tagged with config_id; up to ``CONFIGS_A_PASS`` settings share a pass."""
    if len(configs) > CONFIGS_A_PASS:
        rest = recommend_sweep(contexts, configs[CONFIGS_A_PASS:], combos_by_cap, scorer)
        return recommend_sweep(contexts, configs[:CONFIGS_A_PASS], combos_by_cap, scorer).unionByName(rest)
    ctx = contexts.select(*CONTEXT_COLUMNS).withColumnsRenamed(
        {"seg_value_name": "seg", "address_state_prov_code": "state"}
    )
    ctx = deal_contexts(ctx, sum(len(c.price_multipliers) * len(combos_by_cap[c.promo_combo_cap]) for c in configs))
    per_config = ctx.select("*", F.explode(sweep_array(configs, combos_by_cap)).alias("_cfg"))
    priced = expand_price_grid(per_config, F.col("_cfg.mults"), F.col("_cfg.cap"))
    cands = expand_promo_grid(priced, F.col("_cfg.combos"))
    scored = add_objectives(scorer(cands), F.col("_cfg.ld"), F.col("_cfg.lp"))
    wide = best_actions_wide(scored.withColumn("config_id", F.col("_cfg.config_id")),
                             key=("config_id", *KEY), carry=("seg", "state"))
    return recommendations_from_wide(wide, extra_key=("config_id",))


# ---------------------------------------------------------------- sampling

def sample_contexts(holdout: DataFrame, n: int | None, seed: int = 42, key: Sequence[str] = KEY) -> DataFrame:
    """Exactly min(n, rows) distinct contexts, drawn without replacement.

    Rows are ranked by a seeded 64-bit hash of their key, a pseudo-random
    permutation that gives every row the same chance and the same draw however
    the input is partitioned; each task keeps only its ``n`` smallest before the
    final merge. ``n=None`` keeps every row.
    """
    if n is None:
        return holdout
    order = F.xxhash64(F.lit(int(seed)), *[F.col(k) for k in key])
    return holdout.orderBy(order, *key).limit(int(n))
