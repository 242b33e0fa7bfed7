"""Each query against its reference SQL, run by DuckDB over the same tables."""

import os

import pytest

from helpers import duckdb_views
from shelfcast.operators.dimensions import ConflictingProductsError
from shelfcast.plans import frame, model, quality, recommend

# Queries that read only the raw tables and the cleaning steps, which must also
# hold on the copy with nulls, repeated rows and repeated keys.
CLEANING = ("ingest_workbooks", "workbook_quarantine", "movement_quarantine", "current_movement", "restated_keys",
            "clean_store_lookup", "conflicting_store_segments", "conflicting_product_rows", "first_movement_rows",
            "ingest_counts", "calendar_features", "discount_pct", "promo_flags", "qc_ratios", "demand_lags",
            "trailing_units_mean", "context_lags", "point_in_time_lags", "reconcile_workbook_totals", "series_gap_report", "unmatched_dimension_keys",
            "movement_quality_counts", "load_lag_profile")


@pytest.fixture(scope="module")
def duck(sf001):
    return duckdb_views(sf001)


@pytest.fixture(scope="module")
def odd_dir(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows copy of the tables")
    return path


def test_model_frame_stops_on_conflicting_products(spark, odd_dir):
    with pytest.raises(ConflictingProductsError):
        frame.build_model_frame(spark, odd_dir)
