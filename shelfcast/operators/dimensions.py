"""Store and product lookups: cleaning, conflict checks and joins to the facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.joins import MAX_BROADCAST_ROWS, checked_join

AMBIGUOUS = "AMBIGUOUS"
SHEET_ORDER = ("source_file", "source_row")


def conflicting_keys(df: DataFrame, key: str = "store_id", label: str = "seg_value_name") -> DataFrame:
    """Keys whose rows carry two or more distinct non-NULL labels, compared exactly.

    ``segments`` is that number and ``store_rows`` the key's row count.
    """
    return (
        df.groupBy(key)
        .agg(F.count_distinct(label).alias("segments"), F.count(F.lit(1)).alias("store_rows"))
        .filter(F.col("segments") >= 2)
    )


def dedupe_dimension(df: DataFrame, key: str = "store_id", label: str = "seg_value_name",
                     order_by: tuple[str, ...] = SHEET_ORDER, marker: str = AMBIGUOUS) -> DataFrame:
    """One whole row per key: its first row in ``order_by`` order.

    The label becomes ``marker`` when the key's rows hold more than one distinct
    non-NULL label (``min != max`` ignores NULLs); otherwise the kept row keeps
    its own label, which may be NULL. Other columns are never merged across rows.
    """
    rest = [c for c in df.columns if c != key and c not in order_by]
    agg = df.groupBy(key).agg(
        F.min(F.struct(*order_by, *rest)).alias("_first"),
        F.min(label).alias("_lo"),
        F.max(label).alias("_hi"),
    )
    out = []
    for c in df.columns:
        if c == key:
            out.append(F.col(key))
        elif c == label:
            out.append(F.when(F.col("_lo") != F.col("_hi"), F.lit(marker)).otherwise(F.col(f"_first.{c}")).alias(c))
        else:
            out.append(F.col(f"_first.{c}").alias(c))
    return agg.select(*out)


def clean_store_lookup(stores: DataFrame) -> DataFrame:
    """The store sheet reduced to one row per store_id, conflicting segments marked AMBIGUOUS."""
    return dedupe_dimension(stores)


def conflicting_product_rows(products: DataFrame, key: str = "upc") -> DataFrame:
    """Products with two or more distinct rows: ``variants`` distinct rows, ``rows`` rows in all.

    All columns are compared exactly and NULLs equal each other.
    """
    distinct_rows = products.groupBy(*products.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        distinct_rows.groupBy(key)
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("_n").alias("rows"))
        .filter(F.col("variants") >= 2)
    )


class ConflictingProductsError(ValueError):
    """A product has two different lookup rows, which would multiply sales rows when joined."""


def distinct_products(products: DataFrame, key: str = "upc", check: bool = True) -> DataFrame:
    """Product rows without exact repeats; with ``check``, fail on a key with two different rows."""
    if check:
        bad = conflicting_product_rows(products, key).limit(5).collect()
        if bad:
            keys = ", ".join(str(r[key]) for r in bad)
            raise ConflictingProductsError(f"{key} values with conflicting product rows: {keys}")
    return products.dropDuplicates()


def join_stores(facts: DataFrame, stores: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Left join on store_num = store_id; unmatched facts stay, both keys are kept."""
    return checked_join(facts, stores, facts["store_num"] == stores["store_id"], "left", max_rows)


def join_products(facts: DataFrame, products: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Left join on upc; products must be unique per upc (see ``distinct_products``)."""
    return checked_join(facts, products, "upc", "left", max_rows)
