"""Physical-plan checks: shuffles, sorts and pushed filters of the main jobs."""

import re

from shelfcast.plans import frame, inputs, recommend


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_model_frame_merges_map_side_then_shuffles_once_for_the_window(spark, sf001, capsys):
    plan = plan_of(inputs.frame(spark, sf001), capsys)
    series_exchanges = re.findall(r"Exchange hashpartitioning\(store_num#\d+, upc#\d+L, \d+\)", plan)
    assert len(series_exchanges) == 1
    assert plan.count("partial_max(struct(loaded_at") == 1  # copies collapse before the merge's shuffle
    assert plan.count("+- Window") == 1  # all lag and rolling columns in one window
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_recommendation_reads_only_holdout_columns_and_shuffles_once(spark, sf001, capsys):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    recs = recommend.recommend_formula(recommend.run_inputs(spark, sf001))
    plan = plan_of(recs, capsys)
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Join" not in plan  # the candidate grid is generated, not joined
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert len(scan) == 1
    assert "PushedFilters: [IsNotNull(week_end_date), GreaterThan(week_end_date," in scan[0]
    read_schema = re.search(r"ReadSchema: struct<([^>]*)>", scan[0]).group(1)
    assert len(read_schema.split(",")) == 7


def test_lags_read_only_what_they_need(spark, sf001, capsys):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = plan_of(frame.demand_lags(spark, sf001), capsys)
    assert "spend" not in re.search(r"movement.parquet.*ReadSchema: struct<([^>]*)>", plan).group(1)


def test_written_frame_is_in_series_order_within_files(spark, sf0001, scratch):
    written = frame.build_model_frame(spark, sf0001, f"{scratch}/frame")
    files = {}
    for r in spark.read.parquet(f"{scratch}/frame").select("_metadata.file_name", "store_num", "upc", "week_end_date").collect():
        files.setdefault(r[0], []).append(r[1:])
    assert sum(map(len, files.values())) == written.count() > 0
    assert all(rows == sorted(rows) for rows in files.values())
