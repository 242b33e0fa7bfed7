"""Shared inputs of the jobs: clean current rows, clean lookups and the model frame.

Every job reads the raw tables of one folder and derives what it needs with
Spark; nothing here collects data to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.current import current_movement
from shelfcast.operators.dimensions import clean_store_lookup, distinct_products
from shelfcast.operators.frame import model_frame
from shelfcast.session import materialize
from shelfcast.sources.tables import read_table
from shelfcast.sources.workbooks import ingest_workbooks


def movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "movement")


def workbook_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, valid rows of the delivered workbooks."""
    return ingest_workbooks(read_table(spark, tables_dir, "workbook_rows"))


def current_rows(spark: SparkSession, tables_dir: str, with_workbooks: bool = True,
                 columns: Sequence[str] | None = None) -> DataFrame:
    """Current sales rows from movement loads and, optionally, workbook deliveries; with ``columns``, only these and the key."""
    wb = workbook_movement(spark, tables_dir) if with_workbooks else None
    loads = movement(spark, tables_dir)
    return current_movement(loads, wb, columns=columns, count=loads.count())


def clean_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_store_lookup(read_table(spark, tables_dir, "store_lookup"))


def products(spark: SparkSession, tables_dir: str, check: bool = True) -> DataFrame:
    return distinct_products(read_table(spark, tables_dir, "product_lookup"), check=check)


def frame(spark: SparkSession, tables_dir: str, with_workbooks: bool = True) -> DataFrame:
    """The model frame over all loads of a folder (lazy).

    The rows are dealt evenly over the cores, since a model fit makes more than a hundred passes over the written frame.
    """
    return model_frame(current_rows(spark, tables_dir, with_workbooks), clean_stores(spark, tables_dir), products(spark, tables_dir))


def materialized_frame(spark: SparkSession, tables_dir: str, with_workbooks: bool = True,
                       columns: Sequence[str] | None = None) -> DataFrame:
    """The model frame, or some of its columns, computed once and written under the checkpoint folder for jobs that read it several times."""
    whole = frame(spark, tables_dir, with_workbooks)
    return materialize(whole.select(*columns) if columns else whole, "model-frame")
