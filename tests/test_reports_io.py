import datetime as dt

import pytest

from pyspark.sql import types as T
from shelfcast.sources.tables import  write_table

REC = ("policy string, week_end_date date, store_num int, upc bigint, seg string, state string, price_rec double, "
       "discount_rec double, price_mult double, promo_feature tinyint, promo_display tinyint, promo_tpr_only tinyint, "
       "is_promo tinyint, units_pred double, revenue_pred double, score_penalised double")


def recs(spark):
    d = dt.date(2021, 6, 5)
    return spark.createDataFrame([
        ("revenue_only", d, 1, 10, "V", "TX", 1.7, 0.15, 0.85, 1, 0, 0, 1, 5.0, 8.5, -11.0),
        ("penalised", d, 1, 10, "V", "TX", 2.0, 0.0, 1.0, 0, 0, 0, 0, 4.0, 8.0, 8.0),
        ("revenue_only", d, 2, 10, None, None, 1.8, 0.1, 0.9, 0, 0, 1, 1, 3.0, 5.4, -27.1),
        ("penalised", d, 2, 10, None, None, 2.0, -0.0, 1.0, 0, 0, 0, 0, 3.0, 6.0, 6.0),
    ], REC)


def test_table_round_trip(spark, scratch):
    df = recs(spark)
    write_table(df, f"{scratch}/t", partition_by=("policy",), sort_within=("store_num",))
    back = spark.read.parquet(f"{scratch}/t").select(*df.columns)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
