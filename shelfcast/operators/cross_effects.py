"""How a promotion of one product goes with the sales of other products of its category in the same store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cross_promo_effects(rows: DataFrame) -> DataFrame:
    """One row per ordered pair of products: units of ``other_upc`` when ``promo_upc`` was promoted, and those expected.

    ``rows`` has one row per week_end_date, store_num and upc with units, is_promo and category. Only weeks in which
    ``other_upc`` itself was not promoted count. What is expected in a store is its mean in the weeks in which
    ``promo_upc`` sold without promotion; stores that lack either kind of week are left out. ``effect`` is an observed
    association, not a cause.

    Rows move once, to the task that holds their store and category. There pairs are formed week by week and summed
    at once, so only one row per store and pair goes on. A task holds a category of one store at most, never a whole
    category.
    """
    named = rows.withColumn("category", F.upper(F.trim("category"))).where("category is not null")
    sold = F.struct("upc", "units", F.col("is_promo").cast("boolean").alias("promoted"))
    weeks = (named.repartition("store_num", "category").groupBy("store_num", "category", "week_end_date")
             .agg(F.collect_list(sold).alias("sold")))
    pairs = (
        weeks.select("store_num", "category", "sold", F.explode("sold").alias("other")).where("not other.promoted")
        .select("store_num", "category", "other", F.explode("sold").alias("promo")).where("promo.upc != other.upc")
        .groupBy("store_num", "category", F.col("promo.upc").alias("promo_upc"), F.col("other.upc").alias("other_upc"))
        .agg(
            F.count_if("promo.promoted").alias("promo_weeks"),
            F.count_if(~F.col("promo.promoted")).alias("plain_weeks"),
            F.sum(F.when(F.col("promo.promoted"), F.col("other.units"))).alias("units"),
            F.sum(F.when(~F.col("promo.promoted"), F.col("other.units"))).alias("plain_units"),
        )
        .where("promo_weeks > 0 and plain_weeks > 0")
    )
    expected = F.col("promo_weeks") * (F.col("plain_units") / F.col("plain_weeks"))
    return (
        pairs.groupBy("promo_upc", "other_upc", "category")
        .agg(F.count("*").alias("stores"), F.sum("promo_weeks").alias("promo_weeks"), F.sum("units").alias("units"),
             F.sum(expected).alias("expected_units"))
        .withColumn("effect", F.when(F.col("expected_units") != 0, F.col("units") / F.col("expected_units") - 1))
    )
