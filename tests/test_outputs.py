import pytest

from helpers import assert_same_rows
from shelfcast.plans import cleaning
from shelfcast.sources.tables import current_version, read_report, read_written, write_report, write_table


def test_a_later_output_replaces_the_earlier_one_even_when_made_from_it(spark, scratch):
    path = f"{scratch}/numbers"
    assert current_version(spark, path) is None
    with pytest.raises(FileNotFoundError):
        read_written(spark, path)
    write_table(spark.range(5), path)
    earlier = read_written(spark, path)
    write_table(earlier.where("id > 2"), path)
    assert sorted(r["id"] for r in read_written(spark, path).collect()) == [3, 4]
    assert earlier.count() == 5  # a reader of the earlier version is not disturbed


def test_a_stopped_write_leaves_the_current_version(spark, scratch):
    path = f"{scratch}/numbers"
    write_table(spark.range(5), path)
    with pytest.raises(Exception):
        write_table(spark.range(3).selectExpr("assert_true(id < 2) AS ok", "id"), path)
    assert read_written(spark, path).count() == 5


def test_reports_are_replaced(spark, scratch):
    path = f"{scratch}/report"
    for n in (3, 2):
        write_report(spark.range(n), path)
    assert read_report(spark, path, spark.range(1).schema).count() == 2


def test_prepare_tables_runs_twice_into_one_folder(spark, sf0001, scratch):
    first = cleaning.prepare_tables(spark, sf0001, scratch).first()
    assert cleaning.prepare_tables(spark, sf0001, scratch).first() == first
    expected = {
        "transactions": cleaning.current_movement(spark, sf0001),
        "stores": cleaning.clean_store_lookup(spark, sf0001),
        "products": spark.read.parquet(f"{sf0001}/product_lookup.parquet"),
        "movement_quarantine": cleaning.movement_quarantine(spark, sf0001),
        "workbook_quarantine": cleaning.workbook_quarantine(spark, sf0001),
    }
    for table, rows in expected.items():
        assert_same_rows(read_written(spark, f"{scratch}/{table}").select(*rows.columns).collect(), rows.collect())
