"""How much of a promotion's extra sales is borrowed from the weeks after it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.features import series_window
from shelfcast.schemas import SERIES

#: Days after the last week of a promotion in which customers may still live on what they stocked up.
AFTER_DAYS = 28


def promotions(rows: DataFrame) -> DataFrame:
    """One row per promotion: a longest run of promoted weeks of a series, each 7 days after the one before.

    ``rows`` has one row per week_end_date, store_num and upc with units, is_promo and category. ``normal`` is the mean
    of the last up to four rows without promotion before it; promotions without such rows are left out. The rows after
    a promotion are those up to ``AFTER_DAYS`` days after it and before the next promoted row of the series.
    """
    series, promoted = series_window(), F.col("is_promo") == 1
    so_far = series.rowsBetween(Window.unboundedPreceding, 0)
    last_plain = F.avg("units").over(Window.partitionBy(*SERIES, "is_promo").orderBy("week_end_date").rowsBetween(-3, 0))
    goes_on = (F.lag("is_promo").over(series) == 1) & (F.datediff("week_end_date", F.lag("week_end_date").over(series)) == 7)
    marked = rows.withColumns({"plain": F.when(~promoted, F.struct(last_plain.alias("units"))),
                               "starts": promoted & ~F.coalesce(goes_on, F.lit(False))})
    runs = marked.withColumns({"run": F.count_if("starts").over(so_far),
                               "before": F.last("plain", ignorenulls=True).over(so_far),
                               "last_promoted": F.max(F.when(promoted, F.col("week_end_date"))).over(so_far)})
    return (
        runs.where(F.datediff("week_end_date", "last_promoted") <= AFTER_DAYS)
        .groupBy(*SERIES, "category", "run")
        .agg(
            F.max(F.when(F.col("starts"), F.col("before.units"))).alias("normal"),
            F.count_if(promoted).alias("promo_rows"),
            F.count_if(~promoted).alias("after_rows"),
            F.coalesce(F.sum(F.when(promoted, F.col("units"))), F.lit(0)).alias("promo_units"),
            F.coalesce(F.sum(F.when(~promoted, F.col("units"))), F.lit(0)).alias("after_units"),
        )
        .where("normal is not null")
    )


def promo_payback(rows: DataFrame) -> DataFrame:
    """Per category, units in promotions and in the weeks after them, next to what normal weeks would have sold.

    ``net_gain`` is what is left of the extra sales after the weeks that follow. It is an observed association, not a cause.
    Null categories form a group of their own.
    """
    of_category = promotions(rows).groupBy(F.upper(F.trim("category")).alias("category")).agg(
        F.count("*").alias("promotions"),
        F.sum("promo_units").alias("promo_units"),
        F.sum(F.col("normal") * F.col("promo_rows")).alias("expected_promo_units"),
        F.sum("after_units").alias("after_units"),
        F.sum(F.col("normal") * F.col("after_rows")).alias("expected_after_units"),
    )
    gain = F.col("promo_units") - F.col("expected_promo_units") + F.col("after_units") - F.col("expected_after_units")
    return of_category.withColumn("net_gain", gain)
