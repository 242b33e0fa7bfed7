"""Column names and schemas of the retail tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Grain of the sales fact table and of every frame derived from it.
KEY = ("week_end_date", "store_num", "upc")
# One time series per store and product.
SERIES = ("store_num", "upc")
# Load order: the later load wins a key.
LOAD_ORDER = ("loaded_at", "source_file", "source_row")
FLAGS = ("feature", "display", "tpr_only")
PROMO_FLAGS = ("promo_feature", "promo_display", "promo_tpr_only")

MOVEMENT_SCHEMA = T.StructType(
    [
        T.StructField("week_end_date", T.DateType()),
        T.StructField("store_num", T.IntegerType()),
        T.StructField("upc", T.LongType()),
        T.StructField("units", T.LongType()),
        T.StructField("visits", T.LongType()),
        T.StructField("hhs", T.LongType()),
        T.StructField("spend", T.DoubleType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("base_price", T.DoubleType()),
        T.StructField("feature", T.IntegerType()),
        T.StructField("display", T.IntegerType()),
        T.StructField("tpr_only", T.IntegerType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("source_row", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)
MOVEMENT_COLUMNS = tuple(f.name for f in MOVEMENT_SCHEMA.fields)

WORKBOOK_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("sheet_name", T.StringType()),
        T.StructField("row_number", T.IntegerType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
        T.StructField("received_at", T.TimestampType()),
    ]
)

STORE_COLUMNS = (
    "store_id",
    "store_name",
    "address_city_name",
    "address_state_prov_code",
    "msa_code",
    "seg_value_name",
    "parking_space_qty",
    "sales_area_size_num",
    "avg_weekly_baskets",
    "source_file",
    "source_row",
)

PRODUCT_COLUMNS = ("upc", "description", "manufacturer", "category", "sub_category", "product_size")

# Demand model inputs: 17 numeric columns, then 9 categorical ones.
NUMERIC_INPUTS = (
    "price",
    "base_price",
    "discount_pct",
    "is_promo",
    "promo_feature",
    "promo_display",
    "promo_tpr_only",
    "units_lag_1",
    "units_lag_4",
    "units_roll_4",
    "price_lag_1",
    "discount_lag_1",
    "visits_lag_1",
    "hhs_lag_1",
    "year",
    "weekofyear",
    "month",
)
CATEGORICAL_INPUTS = (
    "store_num",
    "upc",
    "seg_value_name",
    "address_state_prov_code",
    "msa_code",
    "category",
    "sub_category",
    "manufacturer",
    "product_size",
)
# Categorical inputs whose values sort as numbers.
NUMERIC_CATEGORIES = ("store_num", "upc", "msa_code")

LAG_COLUMNS = (
    "units_lag_1",
    "units_lag_4",
    "units_roll_4",
    "price_lag_1",
    "discount_lag_1",
    "visits_lag_1",
    "hhs_lag_1",
)

MODEL_FRAME_COLUMNS = (
    "week_end_date",
    "store_num",
    "upc",
    "units",
    "visits",
    "hhs",
    "price",
    "base_price",
    "feature",
    "display",
    "tpr_only",
    "store_id",
    "seg_value_name",
    "address_state_prov_code",
    "msa_code",
    "category",
    "sub_category",
    "manufacturer",
    "product_size",
    "year",
    "weekofyear",
    "month",
    "discount_pct",
    "is_promo",
    "promo_feature",
    "promo_display",
    "promo_tpr_only",
    *LAG_COLUMNS,
    "units_per_visit",
    "visits_per_hh",
)

RECOMMENDATION_COLUMNS = (
    "policy",
    "week_end_date",
    "store_num",
    "upc",
    "seg",
    "state",
    "price_rec",
    "discount_rec",
    "price_mult",
    "promo_feature",
    "promo_display",
    "promo_tpr_only",
    "is_promo",
    "units_pred",
    "revenue_pred",
    "score_penalised",
)

POLICIES = ("revenue_only", "penalised")
