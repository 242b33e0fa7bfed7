import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import policy as pol
from shelfcast.operators.reports import discount_counts, discount_distribution, pivot_discount_shares, promo_rate_by_policy

W = dt.date(2020, 6, 6)
CTX = "week_end_date date, store_num int, upc bigint, seg_value_name string, address_state_prov_code string, " \
      "base_price double, units_roll_4 double"


def counts(spark, rows):
    return spark.createDataFrame(rows, "promo_feature tinyint, promo_display tinyint, promo_tpr_only tinyint, n bigint")


def test_top_combos_force_a_promotion_on_combination(spark):
    c = counts(spark, [(0, 0, 0, 5), (0, 0, 1, 3), (1, 0, 0, 2)])
    assert pol.collect_combos(pol.top_promo_combos(c, 1)) == [(1, 0, 0, 0), (2, 0, 0, 1)]
    assert pol.collect_combos(pol.top_promo_combos(c, 25)) == [(1, 0, 0, 0), (2, 0, 0, 1), (3, 1, 0, 0)]


def test_top_combos_ties_break_on_flags_and_no_all_zero_is_forced(spark):
    c = counts(spark, [(1, 0, 0, 4), (0, 1, 0, 4), (0, 0, 0, 1)])
    assert pol.collect_combos(pol.top_promo_combos(c, 1)) == [(1, 0, 1, 0)]


def contexts(spark, rows):
    return spark.createDataFrame(rows, CTX)


def test_cap_is_an_exact_double_test(spark):
    ctx = contexts(spark, [(W, 1, 1, "V", "TX", 2.5, 1.0), (W, 1, 2, "V", "TX", 4.0, 1.0)])
    cfg = pol.PolicyConfig(price_multipliers=(0.7,), max_discount_pct=0.3)
    kept = {r["upc"] for r in pol.expand_price_grid(ctx, cfg.price_multipliers, cfg.max_discount_pct).collect()}
    assert kept == {1}
    tolerant = pol.expand_price_grid(ctx, cfg.price_multipliers, cfg.max_discount_pct, tolerance=1e-9)
    assert tolerant.count() == 2


def scorer_from_table(table):
    def score(cands):
        expr = F.lit(None).cast("double")
        for (m, promo), units in table.items():
            expr = F.when((F.col("mult_rank") == m) & (F.col("is_promo") == promo), F.lit(float(units))).otherwise(expr)
        return cands.withColumn("units_pred", expr)
    return score


def test_policies_differ_as_worked_by_hand(spark):
    ctx = contexts(spark, [(W, 1, 1, "V", "TX", 4.0, 0.0)])
    cfg = pol.PolicyConfig(price_multipliers=(1.0, 0.9), max_discount_pct=0.3, lambda_discount=75, lambda_promo=25)
    combos = [(1, 0, 0, 0), (2, 1, 0, 0)]
    scorer = scorer_from_table({(1, 0): 20, (1, 1): 25, (2, 0): 23, (2, 1): 30})
    recs = {r["policy"]: r for r in pol.recommend(ctx, cfg, combos, scorer).collect()}
    assert recs["revenue_only"]["revenue_pred"] == pytest.approx(108.0)
    assert (recs["revenue_only"]["price_mult"], recs["revenue_only"]["is_promo"]) == (0.9, 1)
    assert recs["penalised"]["score_penalised"] == pytest.approx(80.0)
    assert (recs["penalised"]["price_mult"], recs["penalised"]["is_promo"]) == (1.0, 0)


def test_missing_base_price_takes_first_candidate(spark):
    ctx = contexts(spark, [(W, 1, 1, None, None, None, 5.0), (W, 1, 2, "V", "TX", 0.0, 5.0)])
    combos = [(1, 0, 0, 0), (2, 0, 0, 1)]
    recs = pol.recommend(ctx, pol.PolicyConfig(), combos).collect()
    assert len(recs) == 4
    for r in recs:
        assert r["price_mult"] == 1.0 and r["promo_tpr_only"] == 0
    assert {r["revenue_pred"] for r in recs if r["upc"] == 1} == {None}


def formula_contexts(spark, n=60):
    rows = [(W + dt.timedelta(weeks=i % 3), i % 5, i, "V" if i % 2 else None, "TX", [None, 0.0, 1.99, 3.49, 9.99][i % 5],
             float(i % 7) * 3.5) for i in range(n)]
    return contexts(spark, rows)


def test_zero_penalties_make_the_policies_agree(spark):
    ctx = formula_contexts(spark)
    cfg = pol.PolicyConfig(lambda_discount=0.0, lambda_promo=0.0)
    combos = [(1, 0, 0, 0), (2, 0, 0, 1), (3, 1, 0, 0), (4, 0, 1, 0)]
    recs = pol.recommend(ctx, cfg, combos)
    rev = {(r["upc"]): (r["price_mult"], r["is_promo"], r["promo_feature"]) for r in recs.filter("policy = 'revenue_only'").collect()}
    pen = {(r["upc"]): (r["price_mult"], r["is_promo"], r["promo_feature"]) for r in recs.filter("policy = 'penalised'").collect()}
    assert rev == pen and len(rev) == 60


def test_penalised_never_has_higher_revenue_and_shares_sum_to_one(spark):
    ctx = formula_contexts(spark)
    combos = [(1, 0, 0, 0), (2, 0, 0, 1), (3, 1, 0, 0)]
    wide = pol.best_actions_wide(pol.score_candidates(
        pol.candidate_actions(ctx.withColumnsRenamed({"seg_value_name": "seg", "address_state_prov_code": "state"}),
                              pol.PolicyConfig(), combos), pol.formula_scorer, pol.PolicyConfig()))
    for r in pol.revenue_gap(wide).collect():
        if r["revenue_gap"] is not None:
            assert r["revenue_gap"] >= -1e-9
    recs = pol.recommend(ctx, pol.PolicyConfig(), combos)
    dist = discount_distribution(discount_counts(recs))
    sums = {r["policy"]: r["s"] for r in dist.groupBy("policy").agg(F.sum("share").alias("s")).collect()}
    assert sums == {"revenue_only": pytest.approx(1.0), "penalised": pytest.approx(1.0)}
    pivot = pivot_discount_shares(dist).collect()
    assert [r["discount_bucket"] for r in pivot] == sorted(r["discount_bucket"] for r in pivot)
    assert {r["policy"] for r in promo_rate_by_policy(recs).collect()} == {"revenue_only", "penalised"}


def test_sweep_matches_single_runs(spark):
    ctx = formula_contexts(spark).withColumnsRenamed({})
    counts_df = counts(spark, [(0, 0, 0, 9), (0, 0, 1, 4), (1, 0, 0, 2)])
    configs = [pol.PolicyConfig(config_id=1), pol.PolicyConfig(config_id=4, price_multipliers=(1.0, 0.9, 0.8, 0.7)),
               pol.PolicyConfig(config_id=6, promo_combo_cap=1)]
    combos_by_cap = {cap: pol.collect_combos(pol.top_promo_combos(counts_df, cap)) for cap in (25, 1)}
    sweep = pol.recommend_sweep(ctx, configs, combos_by_cap)
    for c in configs:
        single = pol.recommend(ctx, c, combos_by_cap[c.promo_combo_cap]).collect()
        got = sweep.filter(F.col("config_id") == c.config_id).drop("config_id").collect()
        assert sorted(map(tuple, got), key=str) == sorted(map(tuple, single), key=str)


def test_sample_is_exact_size_and_independent_of_partitioning(spark):
    ctx = formula_contexts(spark, 300)
    a = {r["upc"] for r in pol.sample_contexts(ctx, 25, seed=42).collect()}
    b = {r["upc"] for r in pol.sample_contexts(ctx.repartition(7), 25, seed=42).collect()}
    c = {r["upc"] for r in pol.sample_contexts(ctx, 25, seed=7).collect()}
    assert len(a) == 25 and a == b and a != c
    assert pol.sample_contexts(ctx, 1000).count() == 300


def test_empty_grid_is_rejected():
    with pytest.raises(ValueError):
        pol.PolicyConfig(price_multipliers=())


def test_a_long_settings_table_returns_every_setting(spark, monkeypatch):
    monkeypatch.setattr(pol, "CONFIGS_A_PASS", 3)
    contexts = spark.createDataFrame(
        [("2021-01-02", 1, 2, "VALUE", "OH", 3.0, 5.0)],
        "week_end_date string, store_num int, upc long, seg_value_name string, address_state_prov_code string, base_price double, units_roll_4 double")
    configs = [pol.PolicyConfig(config_id=k) for k in range(8)]
    found = pol.recommend_sweep(contexts, configs, {pol.DEFAULT_COMBO_CAP: [(0, 0, 0, 0)]})
    assert {r.config_id for r in found.select("config_id").collect()} == set(range(8))


def test_candidates_are_compared_in_the_task_that_made_them(spark, monkeypatch):
    monkeypatch.setattr(pol, "CANDIDATES_A_TASK", 10)
    contexts = spark.createDataFrame([(W, s, 1, "VALUE", "OH", 2.0, 3.0) for s in range(100)], CTX)
    combos = [(1, 0, 0, 0), (2, 1, 0, 0)]
    for recs in (pol.recommend(contexts, pol.PolicyConfig(), combos),
                 pol.recommend_sweep(contexts, [pol.PolicyConfig(promo_combo_cap=2)], {2: combos})):
        plan = recs._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1 and plan.index("Generate") < plan.index("Exchange")
        assert recs.rdd.getNumPartitions() == 80  # 100 contexts with 8 candidates each
        assert recs.count() == 200
