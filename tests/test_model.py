import dataclasses
import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import model as mdl
from shelfcast.plans import frame as frame_jobs
from shelfcast.plans import inputs
from shelfcast.plans import model as model_jobs
from shelfcast.schemas import CATEGORICAL_INPUTS, KEY, NUMERIC_INPUTS, POLICIES


def tiny_history(spark, values):
    cols = {c: F.lit(None).cast("string") for c in CATEGORICAL_INPUTS if c != "store_num"}
    cols.update({c: F.lit(1.0) for c in NUMERIC_INPUTS})
    return spark.createDataFrame([(v,) for v in values], "store_num int").withColumns(cols)


def test_unseen_categories_encode_as_zeros_and_null_is_a_value(spark):
    history = tiny_history(spark, [7, 30, None])
    slots = mdl.category_slots(history)
    got = {r["value"]: (r["slot"], r["slots"]) for r in slots.filter("column_name = 'store_num'").collect()}
    assert got == {"7": (0, 3), "30": (1, 3), None: (2, 3)}  # numbers sort as numbers, NULL last
    labels = mdl.category_labels(slots)
    fitted = mdl.feature_pipeline(labels).fit(history)
    out = {r["store_num"]: r["store_num__vec"].toArray().tolist()
           for r in fitted.transform(tiny_history(spark, [7, 30, 99, None])).collect()}
    assert out == {7: [1.0, 0.0, 0.0], 30: [0.0, 1.0, 0.0], 99: [0.0, 0.0, 0.0], None: [0.0, 0.0, 1.0]}


@pytest.fixture(scope="module")
def fit(spark, sf001):
    return model_jobs.fitted_run(spark, sf001)


def test_model_beats_the_naive_forecast(spark, sf001, fit):
    preds = model_jobs.holdout_predictions(fit)
    n_holdout = fit.run.holdout.count()
    rows = preds.select("units", "units_pred", "price").collect()
    assert len(rows) == n_holdout  # null prices and unseen categories still score
    assert any(r["price"] is None for r in rows)
    assert all(math.isfinite(r["units_pred"]) and r["units_pred"] >= 0 for r in rows)
    metrics = model_jobs.train_and_evaluate(spark, sf001).first()
    naive = frame_jobs.naive_forecast_error(spark, sf001).first()
    assert metrics["test_rows"] == naive["test_rows"] == n_holdout
    assert metrics["mae"] < naive["mae"]
    assert metrics["mae"] == pytest.approx(sum(abs(r["units_pred"] - r["units"]) for r in rows) / len(rows))


def test_identical_inputs_get_identical_predictions(spark, fit):
    one = fit.run.holdout.limit(1).select(*model_jobs.MODEL_INPUTS)
    preds = mdl.predict_units(fit.model, one.unionByName(one)).collect()
    assert preds[0]["units_pred"] == preds[1]["units_pred"]


def test_saved_model_predicts_the_same(spark, sf001, fit):
    rows = model_jobs.save_load_model_roundtrip(spark, sf001).collect()
    assert len(rows) == fit.run.holdout.count()
    assert all(r["units_pred"] == r["units_pred_reloaded"] for r in rows)


def test_model_recommendations_obey_the_laws(spark, sf001, fit):
    recs = model_jobs.recommend_actions(spark, sf001)
    rows = recs.collect()
    assert len(rows) == 2 * fit.run.holdout.count()
    by_key = {}
    for r in rows:
        assert r["discount_rec"] <= 0.3 and r["price_mult"] in (1.0, 0.95, 0.9, 0.85)
        if r["revenue_pred"] is not None:
            assert r["revenue_pred"] == pytest.approx(r["units_pred"] * r["price_rec"])
            assert r["score_penalised"] == pytest.approx(r["revenue_pred"] - 75 * r["discount_rec"] - 25 * r["is_promo"])
        by_key.setdefault((r["week_end_date"], r["store_num"], r["upc"]), {})[r["policy"]] = r
    for pair in by_key.values():
        rev, pen = pair["revenue_only"], pair["penalised"]
        if rev["revenue_pred"] is not None:
            assert rev["revenue_pred"] >= pen["revenue_pred"] - 1e-9
            assert pen["score_penalised"] >= rev["score_penalised"] - 1e-9


def test_new_loads_in_the_same_folder_are_fitted(spark, sf0001, scratch):
    for table in ("movement", "workbook_rows", "store_lookup", "product_lookup", "policy_configs"):
        spark.read.parquet(f"{sf0001}/{table}.parquet").write.parquet(f"{scratch}/{table}.parquet")
    quick = mdl.DemandModelParams(max_iter=1, max_depth=2)
    before = model_jobs.fitted_run(spark, scratch, quick)
    assert model_jobs.fitted_run(spark, scratch, quick) is before
    rows = before.run.holdout.count()
    late = spark.read.parquet(f"{sf0001}/movement.parquet").where("week_end_date >= '2021-11-01'")
    late = late.withColumn("week_end_date", F.date_add("week_end_date", 70))
    late.write.mode("append").parquet(f"{scratch}/movement.parquet")
    assert model_jobs.fitted_run(spark, scratch, quick).run.holdout.count() != rows


def test_training_saves_the_model_and_writes_its_metrics(spark, sf0001, scratch):
    quick = mdl.DemandModelParams(max_iter=1, max_depth=2)
    metrics = model_jobs.train_and_evaluate_job(spark, sf0001, f"{scratch}/model", f"{scratch}/metrics", quick).first()
    written = spark.read.option("header", True).csv(f"{scratch}/metrics").first()
    assert float(written["mae"]) == pytest.approx(metrics["mae"]) and int(written["test_rows"]) == metrics["test_rows"]
    again = mdl.predict_units(model_jobs.load_model(spark, f"{scratch}/model"), model_jobs.fitted_run(spark, sf0001, quick).run.holdout)
    assert again.where("units_pred >= 0").count() == metrics["test_rows"]


def test_categories_are_encoded_before_candidates_are_expanded(spark, fit):
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    scored = model_jobs.scored_candidates(fit, fit.model, fit.run.holdout.select(*model_jobs.MODEL_INPUTS))
    plan = scored._jdf.queryExecution().optimizedPlan().toString().splitlines()
    spark.conf.unset("spark.sql.debug.maxToStringFields")
    grids = [k for k, line in enumerate(plan) if "Generate" in line]
    # Lines further down run earlier: nine indexers before the grids, then only the vector and the trees.
    assert sum("UDF(" in line for line in plan[grids[-1]:]) == len(CATEGORICAL_INPUTS)
    assert sum("UDF(" in line for line in plan[:grids[0]]) == 2


def test_next_week_for_every_series(spark, sf001, fit):
    recs = model_jobs.recommend_next_week(spark, sf001).collect()
    series = fit.run.frame.groupBy("store_num", "upc").agg(F.max("week_end_date").alias("last")).collect()
    last = {(r["store_num"], r["upc"]): r["last"] for r in series}
    by_series = {}
    for r in recs:
        assert r["last_week"] == last[r["store_num"], r["upc"]] and (r["week_end_date"] - max(last.values())).days == 7
        if r["base_price"] is not None:
            assert r["price_rec"] == pytest.approx(r["base_price"] * r["price_mult"])
            assert r["revenue_pred"] == pytest.approx(r["units_pred"] * r["price_rec"])
        by_series.setdefault((r["store_num"], r["upc"]), {})[r["policy"]] = r
    assert set(by_series) == set(last) and len(recs) == 2 * len(last)
    for pair in by_series.values():
        if pair["penalised"]["revenue_pred"] is not None:
            assert pair["revenue_only"]["revenue_pred"] >= pair["penalised"]["revenue_pred"]
            assert pair["penalised"]["score_penalised"] >= pair["revenue_only"]["score_penalised"]


def test_forecasts_count_as_sales_in_later_weeks(spark, sf001, fit):
    rows = {(r.store_num, r.upc, r.horizon): r for r in model_jobs.forecast_next_weeks(spark, sf001, weeks=5).collect()}
    sales = inputs.current_rows(spark, sf001, columns=("units",)).orderBy("week_end_date").toPandas()
    assert len(rows) == 5 * sales[["store_num", "upc"]].drop_duplicates().shape[0]
    for (store, upc), series in list(sales.groupby(["store_num", "upc"]))[:50]:
        units = series.units.tolist()
        for horizon in range(1, 6):
            r = rows[store, upc, horizon]
            assert r.units_lag_1 == units[-1] and r.units_lag_4 == (units[-4] if len(units) > 3 else 0)
            assert r.units_roll_4 == pytest.approx(sum(units[-4:]) / len(units[-4:])) and 0 <= r.units_pred < float("inf")
            assert r.week_end_date == sales.week_end_date.max() + dt.timedelta(7 * horizon)
            units.append(r.units_pred)


def test_slots_rank_every_holdout_row(spark, sf001, fit):
    ranks = {}
    for r in model_jobs.rank_promo_slots(spark, sf001).collect():
        ranks.setdefault((r["week_end_date"], r["store_num"]), []).append((r["slot_rank"], r["promo_gain"]))
    assert sum(map(len, ranks.values())) == fit.run.holdout.count()
    for slots in ranks.values():
        slots.sort(key=lambda s: s[0])
        assert [rank for rank, _ in slots] == list(range(1, len(slots) + 1))
        gains = [g for _, g in slots if g is not None]
        assert gains == sorted(gains, reverse=True)


def test_policy_gains_add_up_to_the_parts_they_compare(spark, sf001, fit):
    rows = model_jobs.policy_gain_over_actual(spark, sf001).collect()
    recs = {(r["policy"], *[r[c] for c in KEY]): r for r in model_jobs.recommend_actions(spark, sf001).collect()}
    expected = {}
    for r in model_jobs.holdout_predictions(fit).collect():
        for policy in POLICIES:
            rec = recs.get((policy, *[r[c] for c in KEY]))
            sums = expected.setdefault((policy, r["category"]), [0, 0, 0.0, 0.0, 0.0])
            if rec is None or r["price"] is None or not (r["base_price"] or 0) > 0:
                sums[1] += 1
                continue
            for k, x in ((0, 1), (2, r["units"] * r["price"]), (3, r["units_pred"] * r["price"]), (4, rec["revenue_pred"])):
                sums[k] += x
    got = {(r["policy"], r["category"]): [r[c] for c in ("contexts", "skipped", "actual_revenue", "pred_revenue_actual", "pred_revenue_policy")] for r in rows}
    assert got == {k: pytest.approx(v) for k, v in expected.items()}
    assert all(got["revenue_only", c][4] >= got["penalised", c][4] for _, c in got)


def test_backtest_ends_with_the_usual_holdout(spark, sf0001):
    quick = mdl.DemandModelParams(max_iter=1, max_depth=2)
    rows = sorted(model_jobs.backtest_demand_model(spark, sf0001, params=quick).collect())
    naive = frame_jobs.naive_forecast_error(spark, sf0001).first()
    assert [r["cut_pct"] for r in rows] == [50, 60, 70, 80]
    assert (rows[3]["test_rows"], rows[3]["naive_mae"], rows[3]["naive_smape"]) == (
        naive["test_rows"], pytest.approx(naive["mae"]), pytest.approx(naive["smape"]))
    assert all(a["train_rows"] + a["test_rows"] == b["train_rows"] for a, b in zip(rows, rows[1:]))
    assert all(math.isfinite(r["mae"]) and math.isfinite(r["smape"]) for r in rows)


def test_category_errors_average_to_the_whole_error(spark, sf001, fit):
    rows = model_jobs.forecast_error_by_category(spark, sf001).collect()
    whole = model_jobs.holdout_predictions(fit).selectExpr("count(*) n", "sum(abs(units_pred - units)) e", "sum(abs(units_roll_4 - units)) naive").first()
    assert sum(r["test_rows"] for r in rows) == whole["n"] and len({r["category"] for r in rows}) == len(rows) > 1
    assert sum(r["test_rows"] * r["mae"] for r in rows) == pytest.approx(whole["e"])
    assert sum(r["test_rows"] * r["naive_mae"] for r in rows) == pytest.approx(whole["naive"])


def test_values_of_a_wide_category_stay_apart_in_two_small_inputs(spark):
    stores = list(range(1, 12))
    history = tiny_history(spark, stores).withColumn("units", F.lit(20) - F.col("store_num"))
    labels = mdl.labels_by_sales(history, mdl.category_labels(mdl.category_slots(history)), most=4)
    assert labels["store_num"] == [str(s) for s in reversed(stores)]  # by rising sales
    stages = mdl.tree_input_stages(labels, bins=4, most=4, groups=3)
    rows = tiny_history(spark, [*stores, 99])
    encoded = mdl.Pipeline(stages=stages).fit(history).transform(rows).select("store_num", "features").collect()
    inputs_of = {r["store_num"]: tuple(r["features"].toArray()[:2]) for r in encoded}
    assert len(set(inputs_of.values())) == len(stores) + 1  # the unseen store has inputs of its own
    assert {g for g, _ in inputs_of.values()} == {0, 1, 2, 3} and max(p for _, p in inputs_of.values()) == 4
    many = {"store_num": [str(k) for k in range(200_000)]}
    assert mdl.regressor(mdl.DemandModelParams(), many).getMaxBins() <= mdl.MOST_BINS


def test_a_model_with_a_wide_category_scores_candidates(spark, sf0001, monkeypatch):
    monkeypatch.setattr(mdl, "wide_categories", lambda labels, most=0: ["store_num"])
    fit = model_jobs.fitted_run(spark, sf0001, mdl.DemandModelParams(max_iter=2, max_depth=2, seed=7))
    assert [c for c, _ in mdl.feature_importances(fit.model)] == [*CATEGORICAL_INPUTS, *NUMERIC_INPUTS]
    recs = model_jobs.recommend_with_model(fit, fit.model)
    assert recs.where("units_pred >= 0").count() == 2 * fit.run.holdout.count()


def test_the_tree_learner_keeps_no_node_of_every_row_for_shallow_trees(spark):
    params = mdl.DemandModelParams()
    assert not mdl.regressor(params, {}).getCacheNodeIds()
    assert mdl.regressor(dataclasses.replace(params, max_depth=12), {}).getCacheNodeIds()
