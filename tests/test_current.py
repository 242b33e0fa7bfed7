import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from shelfcast.operators.current import current_movement, movement_quarantine, restated_keys
from shelfcast.schemas import MOVEMENT_SCHEMA

W = dt.date(2020, 1, 4)


def ts(day, hour=0):
    return dt.datetime(2020, 1, day, hour, tzinfo=dt.timezone.utc)


def row(units, file, src_row, loaded, week=W, store=1, upc=10, price=2.0, base=2.0, flags=(0, 0, 0)):
    return (week, store, upc, units, 5, 4, None, price, base, *flags, file, src_row, loaded)


def rows_df(spark, rows):
    return spark.createDataFrame(rows, MOVEMENT_SCHEMA)


def test_latest_load_wins_then_file_then_row(spark):
    rows = [
        row(1, "a", 1, ts(5)),
        row(2, "restated/b", 1, ts(9)),
        row(3, "restated/a", 7, ts(9)),  # same loaded_at, smaller file name
        row(4, "restated/b", 0, ts(9)),  # same file, smaller row
    ]
    cur = current_movement(rows_df(spark, rows)).collect()
    assert len(cur) == 1 and cur[0]["units"] == 2


def test_invalid_rows_never_win_and_nan_is_null(spark):
    rows = [
        row(5, "a", 1, ts(5), price=float("nan")),
        row(-1, "b", 1, ts(9)),                 # negative units
        row(None, "c", 1, ts(9)),               # missing units
        row(7, "d", 1, ts(9), flags=(2, 0, 0)),  # bad flag
    ]
    cur = current_movement(rows_df(spark, rows)).collect()
    assert len(cur) == 1 and cur[0]["units"] == 5 and cur[0]["price"] is None


def test_quarantine_reasons_in_order_and_repeats_once(spark):
    rows = [
        row(1, "f", 1, ts(5), store=None, flags=(None, 0, 0)),
        row(None, "f", 2, ts(5)),
        row(-3, "f", 3, ts(5)),
        row(1, "f", 4, ts(5), flags=(0, None, 0)),
        row(1, "f", 4, ts(5), flags=(0, None, 0)),  # the same load written twice
        row(1, "f", 5, ts(5), price=float("nan")),  # valid: NaN prices are not a reason
    ]
    got = sorted((r["source_row"], r["reason"]) for r in movement_quarantine(rows_df(spark, rows)).collect())
    assert got == [(1, "missing_key"), (2, "missing_units"), (3, "negative_units"), (4, "bad_flag")]


def test_restated_keys_counts_versions(spark):
    rows = [
        row(1, "a", 1, ts(5)),
        row(1, "a", 1, ts(5)),          # exact repeat
        row(2, "restated/a", 1, ts(7)),
        row(1, "restated/b", 1, ts(8)),  # back to the first values: still two versions
        row(9, "x", 1, ts(5), store=2),  # single version key
    ]
    got = restated_keys(rows_df(spark, rows)).collect()
    assert len(got) == 1
    r = got[0]
    assert (r["versions"], r["first_units"], r["current_units"]) == (2, 1, 1)
    assert r["last_loaded_at"].replace(tzinfo=None) == ts(8).replace(tzinfo=None)


loads = st.lists(
    st.tuples(st.integers(0, 2), st.integers(0, 3), st.integers(-1, 9), st.sampled_from(["a", "b", "restated/c"]),
              st.integers(0, 3)),
    min_size=1, max_size=25,
)


@settings(max_examples=10, deadline=None)
@given(loads, st.integers(1, 4))
def test_merging_loads_one_at_a_time_equals_all_at_once(spark, items, parts):
    rows = [row(u, f, r, ts(1 + d), store=s) for s, d, u, f, r in items]
    once = {tuple(r) for r in current_movement(rows_df(spark, rows)).collect()}
    table = None
    for k in range(parts):
        chunk = rows[k::parts]
        if not chunk:
            continue
        merged = rows_df(spark, chunk) if table is None else table.unionByName(rows_df(spark, chunk))
        table = current_movement(merged)
        table = spark.createDataFrame(table.collect(), MOVEMENT_SCHEMA)
    assert {tuple(r) for r in table.collect()} == once


def test_first_rows_skip_repeats_near_the_top(spark):
    from shelfcast.plans.cleaning import first_rows

    rows = [row(1, "a", 1, ts(1))] * 4 + [row(2, "a", 2, ts(1)), row(3, "b", 1, ts(2)), row(4, "c", 1, ts(3))]
    got = [(r["source_file"], r["source_row"]) for r in first_rows(rows_df(spark, rows), 3).collect()]
    assert got == [("a", 1), ("a", 2), ("b", 1)]
    assert first_rows(rows_df(spark, rows), 10).count() == 4


def test_repartitioning_changes_no_current_row(spark):
    rows = [row(u % 7, f, u, ts(1 + u % 3), store=u % 4, upc=u % 5) for u in range(60) for f in ("a", "restated/a")]
    df = rows_df(spark, rows)
    a = sorted(tuple(r) for r in current_movement(df).collect())
    b = sorted(tuple(r) for r in current_movement(df.repartition(13)).collect())
    assert a == b


def test_first_rows_need_no_pass_that_removes_all_repeats(spark, scratch):
    from shelfcast.plans.cleaning import first_rows

    path = f"{scratch}/loads"
    loads = spark.range(400).selectExpr("timestamp_seconds(id div 40) AS loaded_at", "'f' AS source_file", "id div 40 AS source_row")
    loads.write.parquet(path)
    found = first_rows(spark.read.parquet(path), 5)
    assert [r["source_row"] for r in found.collect()] == [0, 1, 2, 3, 4]
    assert not any(path in f for f in found.inputFiles())  # the loads were not sorted or grouped as a whole


def test_large_tables_are_merged_in_tasks_of_bounded_size(spark, monkeypatch):
    rows = [row(u, f, u, ts(d), W + dt.timedelta(weeks=w), store) for store in range(60) for w in range(4)
            for u, f, d in ((1, "a", 5), (2, "b", 6))]
    loads = rows_df(spark, rows + [row(7, "c", 1, ts(7), store=99)] * 400)  # one row, loaded again and again
    expected = sorted(tuple(r) for r in current_movement(loads).collect())
    monkeypatch.setattr("shelfcast.operators.features.ROWS_A_TASK", 100)
    merged = current_movement(loads, count=loads.count())
    assert sorted(tuple(r) for r in merged.collect()) == expected and len(expected) == 241
    assert merged.rdd.getNumPartitions() >= 880 / 100
    tasks = merged.groupBy("store_num", F.spark_partition_id()).count().groupBy("store_num").count()
    assert {r["count"] for r in tasks.collect()} == {1}
