import datetime as dt

import pytest

from shelfcast.operators.split import approx_cutoff, cutoff_summary, time_cutoff

EPOCH = dt.date(1970, 1, 1)


def frame(spark, days):
    return spark.createDataFrame([(EPOCH + dt.timedelta(days=d),) for d in days], "week_end_date date")


@pytest.mark.parametrize("days, cut, holdout", [([0, 7, 14, 21, 28], 22.4, 1), ([0] * 9 + [7, 14], 0.0, 2),
                                                ([0, 7, 7, 7, 7], 7.0, 0)])
def test_row_weighted_interpolated_cut(spark, days, cut, holdout):
    df = frame(spark, days)
    c = time_cutoff(df)
    assert c.cut_day == pytest.approx(cut)
    assert c.holdout(df).count() == holdout
    assert c.history(df).count() == len(days) - holdout
    row = cutoff_summary(df).first()
    assert (row["history_rows"], row["holdout_rows"]) == (len(days) - holdout, holdout)


def test_empty_frame_has_no_cut(spark):
    df = frame(spark, []).limit(0)
    assert time_cutoff(df).cut_day is None


def test_approx_cut_rank_error(spark):
    days = [7 * (i % 150) for i in range(5000)]
    df = frame(spark, days)
    row = approx_cutoff(df).first()
    n = len(days)
    below = sum(d < row["cut_day"] for d in days)
    at_or_below = sum(d <= row["cut_day"] for d in days)
    assert below <= 0.81 * n and at_or_below >= 0.79 * n
    assert row["holdout_rows"] == sum(d > row["cut_day"] for d in days)
