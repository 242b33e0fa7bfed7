"""Sharding by extendible hashing: shards of bounded size without moving what already fits.

A directory is indexed by the first bits of each document's hash. All documents start in one bucket; only a
bucket over the byte limit splits, on one more bit, until every bucket fits. Buckets become shards.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.session import materialize, scratch_path
from shelfcast.sources.tables import read_table

SHARD_BYTES = 64 << 20
#: Bits that one round of splitting looks ahead.
_BITS_A_ROUND = 8
_HASH_BITS = 62


def _hash(key: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(key), 64 - _HASH_BITS)


def _prefix(bits: int) -> Column:
    return F.shiftright("hash", _HASH_BITS - bits)


def split_buckets(sizes: DataFrame, limit: int) -> DataFrame:
    """The directory (depth, prefix, documents, bytes) for rows of (hash, bytes).

    ``sizes`` is read once per eight bits of depth, and only summed sizes leave its tasks. A bucket splits while it
    exceeds the limit and still holds different hashes, so one document larger than the limit ends alone.
    """
    done, open_, depth = None, sizes.select("hash", "bytes"), 0
    while True:
        deepest = min(depth + _BITS_A_ROUND, _HASH_BITS)
        summed = open_.groupBy(_prefix(deepest).alias("cell")).agg(
            F.count("*").alias("documents"), F.sum("bytes").alias("bytes"), F.min("hash").alias("low"), F.max("hash").alias("high"))
        levels = F.explode(F.sequence(F.lit(depth), F.lit(deepest)))
        nodes = (summed.withColumn("depth", levels)
                 .groupBy("depth", F.expr(f"shiftright(cell, {deepest} - depth)").alias("prefix"))
                 .agg(F.sum("documents").alias("documents"), F.sum("bytes").alias("bytes"), F.min("low").alias("low"), F.max("high").alias("high")))
        fits = (F.col("bytes") <= limit) | (F.col("low") == F.col("high"))
        nodes = materialize(nodes.withColumn("fits", fits), "shard-buckets")
        parent = nodes.where(~F.col("fits")).select((F.col("depth") + 1).alias("depth"), F.col("prefix").alias("above"))
        reached = nodes.withColumn("above", F.expr("shiftright(prefix, 1)")).join(parent, ["depth", "above"], "left_semi")
        leaves = reached.unionByName(nodes.where(F.col("depth") == depth).withColumn("above", F.lit(0).cast("long")))
        leaves = leaves.where("fits").select("depth", "prefix", "documents", "bytes")
        done = leaves if done is None else done.unionByName(leaves)
        rest = nodes.where(~F.col("fits") & (F.col("depth") == deepest)).select(F.col("prefix").alias("cell"))
        if deepest == _HASH_BITS or rest.isEmpty():
            return done
        open_ = open_.withColumn("cell", _prefix(deepest)).join(rest, "cell", "left_semi").select("hash", "bytes")
        depth = deepest


def _deal(docs: DataFrame, key: str, size: Column, path: str, limit: int, first: int, columns: list[str]) -> list[tuple]:
    """Write ``columns`` of the documents into shards numbered from ``first`` on; returns the directory.

    Rows that share a key but exceed the limit together are dealt once more, each by a number of its own.
    """
    sizes = materialize(docs.select(_hash(key).alias("hash"), size.alias("bytes")), "shard-sizes")
    leaves = sorted(split_buckets(sizes, limit).collect(), key=lambda r: r.prefix << (_HASH_BITS - r.depth))
    starts = np.array([r.prefix << (_HASH_BITS - r.depth) for r in leaves], np.int64)
    whole = np.array([r.bytes <= limit or r.documents == 1 for r in leaves], bool)
    numbers = np.where(whole, first - 1 + np.cumsum(whole), -1)

    @F.pandas_udf("int")
    def shard(hashes: pd.Series) -> pd.Series:
        return pd.Series(numbers[np.searchsorted(starts, hashes.to_numpy(), side="right") - 1])

    dealt = docs.withColumn("shard", shard(_hash(key)))
    written = dealt.select(*columns, "shard").where("shard >= 0").repartition("shard").write
    written.mode("append" if first else "errorifexists").partitionBy("shard").parquet(path)
    directory = [(int(n), r.depth, r.documents, r.bytes) for n, r in zip(numbers, leaves) if n >= 0]
    if whole.all():
        return directory
    row = "row".ljust(1 + max(map(len, columns)), "_")  # longer than any other name
    rest = materialize(dealt.where("shard < 0").select(*columns, F.monotonically_increasing_id().alias(row)), "rows-of-large-keys")
    return directory + _deal(rest, row, size, path, limit, first + len(directory), columns)


def write_shards(docs: DataFrame, path: str, limit: int = SHARD_BYTES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write ``docs`` as one Parquet folder per shard and return the directory (shard, depth, documents, bytes).

    A shard holds at most ``limit`` bytes of UTF-8 text, except where one document alone is larger. Null or empty texts
    take no bytes; rows with equal or null keys stay together while they fit a shard. All columns are kept; one named
    ``shard`` is replaced. An empty table gives no shards. The directory that tasks search holds one number per shard.
    """
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    directory = _deal(docs.drop("shard"), key, size, path, limit, 0, [c for c in docs.columns if c != "shard"])
    return docs.sparkSession.createDataFrame(directory, "shard int, depth int, documents long, bytes long")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents into shards under the checkpoint folder and list which shard holds which document."""
    path, docs = scratch_path(spark, "shards"), read_table(spark, tables_dir, "documents")
    write_shards(docs, path)
    written = spark.read.schema(docs.drop("shard").withColumn("shard", F.lit(0)).schema).parquet(path)
    return written.select("doc_id", "shard", F.octet_length("text").alias("bytes"))
