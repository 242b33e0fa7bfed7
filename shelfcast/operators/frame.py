"""The weekly model frame: current sales rows with store and product attributes and features.

Physical plan: loads are merged per key by an aggregate that combines
map-side (so repeated copies never gather in one task), the lookups are joined
by size-checked broadcasts that keep the fact side in place, and one exchange on
(store_num, upc) feeds a single sort and a single window for all lag and
rolling columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.dimensions import join_products, join_stores
from shelfcast.operators.features import add_calendar, add_lag_features, add_price_promo, add_qc_ratios
from shelfcast.operators.joins import checked_join
from shelfcast.schemas import MODEL_FRAME_COLUMNS

STORE_ATTRIBUTES = ("store_id", "seg_value_name", "address_state_prov_code", "msa_code")
PRODUCT_ATTRIBUTES = ("upc", "category", "sub_category", "manufacturer", "product_size")


def model_frame(current: DataFrame, stores: DataFrame, products: DataFrame,
                columns: tuple[str, ...] = MODEL_FRAME_COLUMNS) -> DataFrame:
    """Build the model frame from current rows, clean stores and distinct products.

    ``stores`` must be one row per store_id and ``products`` one row per upc.
    Rows are left-joined, so facts without a lookup row stay with NULL attributes.
    """
    store_cols = [c for c in STORE_ATTRIBUTES if c in stores.columns]
    product_cols = [c for c in PRODUCT_ATTRIBUTES if c in products.columns]
    df = join_stores(current, stores.select(*store_cols))
    df = join_products(df, products.select(*product_cols))
    df = add_calendar(df)
    df = add_price_promo(df)
    df = add_lag_features(df)
    df = add_qc_ratios(df)
    return df.select(*[c for c in columns if c in df.columns])


def frame_sort_order() -> tuple[str, ...]:
    """Order of rows within model-frame files: store, product, week."""
    return ("store_num", "upc", "week_end_date")


def unmatched_keys(current: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Per store or product key missing from its lookup: fact rows and first and last week.

    Facts are aggregated per key before the anti joins, so the joins only see
    one row per distinct key.
    """
    def per_key(kind: str, key: str, dim: DataFrame, dim_key: str) -> DataFrame:
        agg = current.groupBy(key).agg(
            F.count(F.lit(1)).alias("fact_rows"),
            F.min("week_end_date").alias("first_week"),
            F.max("week_end_date").alias("last_week"),
        )
        known = dim.select(F.col(dim_key).alias(key)).distinct()
        return checked_join(agg, known, key, "left_anti").select(
            F.lit(kind).alias("kind"), F.col(key).cast("bigint").alias("key_value"), "fact_rows", "first_week",
            "last_week",
        )

    return per_key("store", "store_num", stores, "store_id").unionByName(
        per_key("product", "upc", products, "upc")
    )
