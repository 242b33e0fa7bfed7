import pytest

from shelfcast.operators.dimensions import (
    ConflictingProductsError,
    clean_store_lookup,
    conflicting_keys,
    conflicting_product_rows,
    distinct_products,
)

STORE = ("store_id int, store_name string, address_city_name string, address_state_prov_code string, msa_code bigint, "
         "seg_value_name string, parking_space_qty int, sales_area_size_num int, avg_weekly_baskets double, "
         "source_file string, source_row bigint")


def store(spark, rows):
    full = [(sid, f"S{sid}", "C", "TX", None, seg, None, None, 1.0, f, r) for sid, seg, f, r in rows]
    return spark.createDataFrame(full, STORE)


def test_store_dedupe_marks_conflicts_and_keeps_first_row(spark):
    df = store(spark, [
        (1, "VALUE", "s.xlsx", 4), (1, "UPSCALE", "s.xlsx", 9),
        (2, "VALUE", "s.xlsx", 5), (2, "VALUE", "t.xlsx", 1),
        (3, None, "s.xlsx", 6), (3, "VALUE", "s.xlsx", 8),
        (4, "Value ", "s.xlsx", 3), (4, "VALUE", "s.xlsx", 2),
    ])
    got = {r["store_id"]: (r["seg_value_name"], r["source_row"]) for r in clean_store_lookup(df).collect()}
    assert got == {1: ("AMBIGUOUS", 4), 2: ("VALUE", 5), 3: (None, 6), 4: ("AMBIGUOUS", 2)}
    conflicts = {r["store_id"]: (r["segments"], r["store_rows"]) for r in conflicting_keys(df).collect()}
    assert conflicts == {1: (2, 2), 4: (2, 2)}


PRODUCT = "upc bigint, description string, manufacturer string, category string, sub_category string, product_size string"


def test_product_conflicts(spark):
    df = spark.createDataFrame([
        (1, "A", "M", "C", "S", None), (1, "A", "M", "C", "S", None),
        (2, "B", "M", "C", "S", "1 OZ"), (2, "B", "M", "c", "S", "1 OZ"),
    ], PRODUCT)
    got = [(r["upc"], r["variants"], r["rows"]) for r in conflicting_product_rows(df).collect()]
    assert got == [(2, 2, 2)]
    with pytest.raises(ConflictingProductsError):
        distinct_products(df)
    assert distinct_products(df.filter("upc = 1")).count() == 1
