"""Parquet tables and CSV reports.

Outputs are kept as versions. Each write makes a new folder ``version=<number>-<id>`` below the given path and then
names it in the log ``_versions``, which makes it the current one. So a job can run again into the same folder, also
while its earlier output is read or is one of its inputs, and a run that stops halfway changes nothing for readers.
Earlier versions are never removed; their owner may delete them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSION_LOG = "_versions"
VERSION_LOG_SCHEMA = "number long, version string"

TABLES = ("movement", "store_lookup", "product_lookup", "policy_configs", "workbook_rows")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one Parquet table of a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_tables(spark: SparkSession, tables_dir: str, names: Iterable[str] = TABLES) -> dict[str, DataFrame]:
    return {n: read_table(spark, tables_dir, n) for n in names}


def _version_log(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.schema(VERSION_LOG_SCHEMA).parquet(f"{path}/{VERSION_LOG}")
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e):
            return None
        raise


def current_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the last whole output written to ``path``; ``None`` before the first."""
    path = path.rstrip("/")
    log = _version_log(spark, path)
    last = None if log is None else log.agg(F.max(F.struct("number", "version")).alias("last")).first()["last"]
    return None if last is None else f"{path}/version={last['version']}"


def write_version(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Let ``write`` fill a new version folder of ``path``, then make it the current one."""
    path = path.rstrip("/")
    log = _version_log(spark, path)
    number = 1 + (0 if log is None else log.agg(F.coalesce(F.max("number"), F.lit(0))).first()[0])
    version = f"{number}-{uuid.uuid4().hex}"
    write(f"{path}/version={version}")
    entry = spark.createDataFrame([(number, version)], VERSION_LOG_SCHEMA)
    entry.coalesce(1).write.mode("append").parquet(f"{path}/{VERSION_LOG}")


def write_table(df: DataFrame, path: str, partition_by: Iterable[str] = (),
                sort_within: Iterable[str] = ()) -> None:
    """Write a Parquet table as the current version of ``path``, optionally partitioned and sorted within files."""
    sort_within = list(sort_within)
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    writer = df.write
    partition_by = list(partition_by)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    write_version(df.sparkSession, path, writer.parquet)


def read_written(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Scan the current version of a table that ``write_table`` wrote."""
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no table has been written to {path}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(version)


def write_report(df: DataFrame, path: str) -> None:
    """Write a CSV report with a header as the current version of ``path``, a folder of part files."""
    write_version(df.sparkSession, path, df.write.option("header", True).csv)


def read_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """Scan the current version of a CSV report; ``None`` when the report is missing."""
    version = current_version(spark, path)
    return None if version is None else spark.read.option("header", True).schema(schema).csv(version)
