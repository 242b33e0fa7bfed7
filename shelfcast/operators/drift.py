"""How far the inputs of the demand model have moved between history and holdout."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.schemas import CATEGORICAL_INPUTS, NUMERIC_INPUTS
from shelfcast.session import materialize


def value_counts(rows: DataFrame, is_history: Column, numeric: Sequence[str], categorical: Sequence[str]) -> DataFrame:
    """Rows of each part per input and distinct value: ``number`` for numeric inputs, ``text`` for categories.

    One pass covers all inputs, and values are counted in the task that reads them before they move.
    """
    values = [F.struct(F.lit(c).alias("input"), F.lit(True).alias("is_number"), F.col(c).cast("double").alias("number"),
                       F.lit(None).cast("string").alias("text")) for c in numeric]
    values += [F.struct(F.lit(c).alias("input"), F.lit(False).alias("is_number"), F.lit(None).cast("double").alias("number"),
                        F.col(c).cast("string").alias("text")) for c in categorical]
    return (
        rows.select(is_history.alias("is_history"), F.inline(F.array(*values)))
        .groupBy("input", "is_number", "number", "text")
        .agg(F.count_if("is_history").alias("history"), F.count_if(~F.col("is_history")).alias("holdout"))
    )


def _share(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole)


def _largest_gaps(counts: DataFrame) -> DataFrame:
    """Per numeric input, the largest distance between the two parts' cumulative shares.

    Values are dealt out in ranges. The sums of the ranges, a few per task, give each range what lies below it; within
    a range a running sum does the rest. So no task sorts a whole input.
    """
    ranges = materialize(
        counts.where("number is not null").repartitionByRange("input", "number").withColumn("slice", F.spark_partition_id()),
        "value-ranges")
    whole, below = Window.partitionBy("input"), Window.partitionBy("input").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranges.groupBy("input", "slice").agg(F.sum("history").alias("in_history"), F.sum("holdout").alias("in_holdout"))
    sums = sums.select(
        "input", "slice",
        F.sum("in_history").over(whole).alias("all_history"), F.sum("in_holdout").over(whole).alias("all_holdout"),
        F.coalesce(F.sum("in_history").over(below), F.lit(0)).alias("below_history"),
        F.coalesce(F.sum("in_holdout").over(below), F.lit(0)).alias("below_holdout"),
    )
    upto = Window.partitionBy("input", "slice").orderBy("number")
    # One row per input and range: at most a range per task, and one more per input.
    placed = ranges.withColumns({"history": F.sum("history").over(upto), "holdout": F.sum("holdout").over(upto)}).join(
        F.broadcast(sums), ["input", "slice"])
    gap = F.abs(_share(F.col("below_history") + F.col("history"), F.col("all_history"))
                - _share(F.col("below_holdout") + F.col("holdout"), F.col("all_holdout")))
    return placed.groupBy("input").agg(F.max(gap).alias("largest_gap"))


def input_drift(rows: DataFrame, is_history: Column, numeric: Sequence[str] = NUMERIC_INPUTS,
                categorical: Sequence[str] = CATEGORICAL_INPUTS) -> DataFrame:
    """One row per input: shares of missing values in both parts, ``drift`` from 0 to 1, and ``unseen_share``.

    ``drift`` of a numeric input is the largest distance between the cumulative shares of its non-null values in
    history and holdout; of a category it is half the summed distances between the shares of each value, null being a
    value. ``unseen_share``, of categories only, is the share of holdout rows whose value never occurs in history.
    Shares of nothing are null, and so is what follows from them.
    """
    counts = materialize(value_counts(rows, is_history, numeric, categorical), "value-counts")
    missing = F.col("number").isNull() & F.col("text").isNull()
    whole = counts.groupBy("input", "is_number").agg(
        F.sum("history").alias("all_history"), F.sum("holdout").alias("all_holdout"),
        F.sum(F.when(missing, F.col("history")).otherwise(0)).alias("no_history"),
        F.sum(F.when(missing, F.col("holdout")).otherwise(0)).alias("no_holdout"),
        F.sum(F.when(F.col("history") == 0, F.col("holdout")).otherwise(0)).alias("unseen"),
    )
    # One row per input.
    moved = counts.where("not is_number").join(F.broadcast(whole.select("input", "all_history", "all_holdout")), "input")
    distance = F.abs(_share(F.col("history"), F.col("all_history")) - _share(F.col("holdout"), F.col("all_holdout")))
    moved = moved.groupBy("input").agg((F.sum(distance) / 2).alias("half_distance"))
    names = rows.sparkSession.createDataFrame([(c,) for c in (*numeric, *categorical)], "input string")
    joined = names.join(whole, "input", "left").join(_largest_gaps(counts), "input", "left").join(moved, "input", "left")
    return joined.select(
        "input",
        _share(F.col("no_history"), F.col("all_history")).alias("history_missing"),
        _share(F.col("no_holdout"), F.col("all_holdout")).alias("holdout_missing"),
        F.when(F.col("is_number"), F.col("largest_gap")).otherwise(F.col("half_distance")).alias("drift"),
        F.when(~F.col("is_number"), _share(F.col("unseen"), F.col("all_holdout"))).alias("unseen_share"),
    )
