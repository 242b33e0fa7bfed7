"""From raw documents to training input, in five stages over the whole table.

Documents of no known language go, then those of low quality; one document of each group of near duplicates stays;
documents that hold benchmark items go; what is left is encoded into pieces. Every stage works on what the
stage before has written, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import decontaminate, language, near_duplicates, pieces, quality
from shelfcast.operators.joins import checked_join
from shelfcast.session import materialize, scratch_path
from shelfcast.sources.tables import read_table

#: Row keys, of eight bytes each, that may be broadcast.
BROADCAST_KEYS = 2_000_000


def _apart(docs: DataFrame) -> tuple[DataFrame, list[Column]]:
    """What the operators read, with all other columns in one, so that they cannot clash; and how to select the documents again."""
    read = [c for c in docs.columns if c in ("doc_id", "text", "lang")]
    other = [c for c in docs.columns if c not in read]
    packed = docs.select(*read, F.struct(F.lit(0).alias(""), *other).alias("other columns"))
    return packed, [F.col(c) if c in read else F.col("other columns")[c].alias(c) for c in docs.columns]


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a learned language: not those without letters, nor text unlike any language seen."""
    packed, columns = _apart(docs)
    found = language.identify_languages(packed, language.fit_languages(docs))
    keeps = (F.col("lang_pred") != language.UNKNOWN) & (F.col("excess_bits") < language.FOREIGN_BITS)
    return found.where(keeps).select(columns)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are more likely good than bad."""
    model = quality.fit_quality(docs, read_table(spark, sf_dir, "labels"))
    packed, columns = _apart(docs)
    return quality.score_quality(packed, model).where("score >= 0.5").select(columns)


def _without(keyed: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose ``row_key`` is not among these. Texts stay where they are while the keys fit a broadcast."""
    return checked_join(keyed, materialize(dropped, "dropped-documents"), "row_key", "left_anti", max_rows=BROADCAST_KEYS)


def _with_row_keys(docs: DataFrame) -> tuple[DataFrame, list[Column]]:
    """Documents as of ``_apart`` with ``row_key``, which no two rows share; doc_id can repeat or be null.

    Written once, so that every job reads the same keys.
    """
    packed, columns = _apart(docs)
    return materialize(packed.withColumn("row_key", F.monotonically_increasing_id()), "keyed-documents"), columns


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: that with the smallest doc_id, and of several the first."""
    keyed, columns = _with_row_keys(docs)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    linked = near_duplicates.link_documents(keyed.select(order.alias("doc_id"), "text"))
    return _without(keyed, linked.where("doc_id.row_key != component_id.row_key").select("doc_id.row_key")).select(columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item. Equal texts hold the same items, so a hash of the text tells them."""
    packed, columns = _apart(docs)
    keyed = packed.withColumn("row_key", F.xxhash64("text"))
    leaks = decontaminate.find_leaks(keyed.select(F.col("row_key").alias("doc_id"), "text"), decontaminate.benchmark_items(spark, sf_dir))
    return _without(keyed, leaks.select(F.col("doc_id").alias("row_key")).distinct()).select(columns)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the piece ids of each text, and whether they decode to it."""
    return pieces.encode_pieces(docs, pieces.piece_model(os.environ["TOKENIZER_DIR"]))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near duplicates", one_of_each_group),
    ("decontamination", without_benchmark),
    ("pieces", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written under the checkpoint folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
