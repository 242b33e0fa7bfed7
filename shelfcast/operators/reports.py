"""Summaries of recommendations: promotion rates and discount distributions per policy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import discount_bucket
from shelfcast.schemas import POLICIES, PROMO_FLAGS, SERIES

ZERO_BUCKET = "0.0"


def _promo_on():
    return F.when(F.col("is_promo") > 0, F.lit(1.0)).otherwise(F.lit(0.0))


def promo_rate_by_policy(recs: DataFrame) -> DataFrame:
    """Per policy: decisions and the share of them with any promotion."""
    return recs.groupBy("policy").agg(F.count(F.lit(1)).alias("decisions"), F.avg(_promo_on()).alias("promo_rate"))


def with_discount_bucket(recs: DataFrame) -> DataFrame:
    return recs.withColumn("discount_bucket", discount_bucket("discount_rec"))


def discount_counts(recs: DataFrame) -> DataFrame:
    """Decisions per policy and rounded discount level."""
    return with_discount_bucket(recs).groupBy("policy", "discount_bucket").agg(F.count(F.lit(1)).alias("n"))


def discount_distribution(counts: DataFrame) -> DataFrame:
    """share = a bucket's decisions over its policy's decisions; the input is already aggregated."""
    total = F.sum("n").over(Window.partitionBy("policy"))
    return counts.withColumn("share", F.col("n") / total)


def pivot_discount_shares(dist: DataFrame, policies: Sequence[str] = POLICIES) -> DataFrame:
    """One row per bucket and one share column per policy, 0.0 where a policy has no rows."""
    wide = dist.groupBy("discount_bucket").pivot("policy", list(policies)).agg(F.first("share"))
    return wide.fillna(0.0, subset=list(policies)).select("discount_bucket", *policies).orderBy("discount_bucket")


def full_price_share(recs: DataFrame) -> DataFrame:
    """Per policy: decisions, decisions at a zero rounded discount and their share."""
    zero = F.when(discount_bucket("discount_rec") == ZERO_BUCKET, 1).otherwise(0)
    return recs.groupBy("policy").agg(
        F.count(F.lit(1)).alias("decisions"), F.sum(zero).cast("bigint").alias("full_price")
    ).withColumn("full_price_share", F.col("full_price") / F.col("decisions"))


def policy_report(recs: DataFrame) -> DataFrame:
    """Long report: promo_rate per policy and discount_share per policy and bucket.

    Both measures come from one aggregate per (policy, bucket); the two
    branches of the union share its exchange, so the recommendations are read
    once.
    """
    counts = with_discount_bucket(recs).groupBy("policy", "discount_bucket").agg(
        F.count(F.lit(1)).alias("n"), F.sum(_promo_on()).alias("promo_n")
    )
    rates = counts.groupBy("policy").agg((F.sum("promo_n") / F.sum("n")).alias("value")).select(
        F.lit("promo_rate").alias("measure"), "policy", F.lit(None).cast("string").alias("discount_bucket"), "value"
    )
    shares = discount_distribution(counts.select("policy", "discount_bucket", "n")).select(
        F.lit("discount_share").alias("measure"), "policy", "discount_bucket", F.col("share").alias("value")
    )
    return rates.unionByName(shares)


def sweep_summary(recs: DataFrame) -> DataFrame:
    """Per setting and policy: decisions, promotion rate, full-price share, mean revenue and discount."""
    zero = F.when(discount_bucket("discount_rec") == ZERO_BUCKET, F.lit(1.0)).otherwise(F.lit(0.0))
    return recs.groupBy("config_id", "policy").agg(
        F.count(F.lit(1)).alias("decisions"),
        F.avg(_promo_on()).alias("promo_rate"),
        F.avg(zero).alias("full_price_share"),
        F.avg("revenue_pred").alias("mean_revenue"),
        F.avg("discount_rec").alias("mean_discount"),
    )


def promo_lift(frame: DataFrame) -> DataFrame:
    """Observed promotion lift per category and flag combination.

    Each row's baseline is the mean units of its own series' unpromoted rows, so
    the lift compares like with like; it is observational, not causal. One row
    per (category, promo_feature, promo_display, promo_tpr_only): rows, rows
    with a positive baseline, mean units and mean baseline over those rows, and
    lift = mean units / mean baseline. The series window reuses the frame's
    partitioning by (store_num, upc).
    """
    series = Window.partitionBy(*SERIES)
    based = frame.withColumn("_base", F.avg(F.when(F.col("is_promo") == 0, F.col("units"))).over(series))
    usable = F.col("_base") > 0
    return based.groupBy("category", *PROMO_FLAGS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(usable, 1)).alias("based_rows"),
        F.avg(F.when(usable, F.col("units"))).alias("mean_units"),
        F.avg(F.when(usable, F.col("_base"))).alias("mean_baseline"),
    ).withColumn("lift", F.when(F.col("mean_baseline") > 0, F.col("mean_units") / F.col("mean_baseline")))


def price_elasticity(frame: DataFrame) -> DataFrame:
    """Within-series price elasticity of demand per category (observational).

    Over rows with a positive price, x = ln(price) and y = ln(1 + units) are
    centred on their own series' means, so store and product levels drop out;
    the slope is sum(x * y) / sum(x * x) per category. One row per category:
    rows used, series with any price variation, and the slope (NULL when no
    series in the category varies its price). The series means come from one
    window on the frame's (store_num, upc) partitioning.
    """
    priced = frame.filter(F.col("price") > 0).select(
        "category", *SERIES, "price", F.log("price").alias("_x"), F.log1p(F.col("units").cast("double")).alias("_y")
    )
    series = Window.partitionBy(*SERIES)
    varies = F.max("price").over(series) > F.min("price").over(series)
    centred = priced.select(
        "category", *SERIES,
        varies.alias("_varies"),
        F.when(varies, F.col("_x") - F.avg("_x").over(series)).otherwise(F.lit(0.0)).alias("_dx"),
        (F.col("_y") - F.avg("_y").over(series)).alias("_dy"),
    )
    per_category = centred.groupBy("category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.when(F.col("_varies"), F.struct(*SERIES))).alias("varying_series"),
        F.sum(F.col("_dx") * F.col("_dy")).alias("_sxy"),
        F.sum(F.col("_dx") * F.col("_dx")).alias("_sxx"),
    )
    return per_category.select(
        "category", "rows", "varying_series",
        F.when(F.col("varying_series") > 0, F.col("_sxy") / F.col("_sxx")).alias("elasticity"),
    )
