import datetime as dt

from shelfcast.operators.point_in_time import known_lags
from shelfcast.schemas import MOVEMENT_SCHEMA

UTC = dt.timezone.utc


def load(week, units, loaded, row=1, price=2.0, upc=5, file="a", flag=0):
    """One made-up sales row; ``loaded`` is (month, day, hour) of 2019."""
    month, day, hour = loaded
    return (week, 1, upc, units, 10, 8, None, price, 4.0, flag, 0, 0, file, row, dt.datetime(2019, month, day, hour, tzinfo=UTC))


W1, W2, W3, W4, W5, W6 = (dt.date(2019, 1, 12) + dt.timedelta(7 * i) for i in range(6))


def lags(spark, rows):
    return {r["week_end_date"]: r for r in known_lags(spark.createDataFrame(rows, MOVEMENT_SCHEMA)).collect()}


def test_only_loads_before_the_week_began_count(spark):
    """The week ending 2019-02-09 begins on 2019-02-03, so the row loaded on 2019-02-04 is unknown to it."""
    got = lags(spark, [
        load(W1, 10, (1, 13, 9)), load(W2, 20, (1, 20, 9)), load(W3, 30, (1, 27, 9)), load(W4, 40, (2, 4, 0)),
        load(W5, 50, (2, 10, 9)),
    ])
    assert W5 == dt.date(2019, 2, 9)
    w5 = got[W5]
    assert (w5["known_rows"], w5["last_known_week"], w5["units_lag_1"], w5["units_lag_4"], w5["units_roll_4"]) == (
        3, W3, 30.0, 0.0, 20.0)
    assert (w5["price_lag_1"], w5["discount_lag_1"], w5["visits_lag_1"], w5["hhs_lag_1"]) == (2.0, 0.5, 10.0, 8.0)
    assert (got[W1]["known_rows"], got[W1]["last_known_week"], got[W1]["units_roll_4"]) == (0, None, 0.0)


def test_a_load_at_the_first_moment_of_the_week_is_unknown(spark):
    assert lags(spark, [load(W1, 10, (1, 13, 0)), load(W2, 1, (3, 1, 0))])[W2]["known_rows"] == 0
    assert lags(spark, [load(W1, 10, (1, 12, 23)), load(W2, 1, (3, 1, 0))])[W2]["known_rows"] == 1


def test_a_restatement_counts_only_for_weeks_that_begin_after_it(spark):
    rows = [load(w, 10 * i, (1, 12, 1 + i)) for i, w in enumerate((W1, W2, W3, W4), 1)]
    rows += [load(W1, 99, (1, 28, 0), file="b"), load(W1, 99, (1, 28, 0), file="b"), load(W5, 5, (1, 12, 9)), load(W6, 6, (3, 1, 0))]
    got = lags(spark, rows)
    # Week 4 begins on 27 January: the first version of week 1 still counts, and loaded later weeks do not.
    assert (got[W4]["known_rows"], got[W4]["units_roll_4"], got[W4]["last_known_week"]) == (3, 20.0, W3)
    assert (got[W5]["known_rows"], got[W5]["units_lag_4"], got[W5]["units_roll_4"]) == (4, 99.0, (99 + 20 + 30 + 40) / 4)
    assert (got[W6]["known_rows"], got[W6]["units_lag_1"], got[W6]["units_lag_4"]) == (5, 5.0, 20.0)


def test_late_weeks_arriving_out_of_order(spark):
    """Week 1 arrives last of all, weeks 2 to 4 in reverse."""
    rows = [load(W4, 4, (2, 3, 0)), load(W3, 3, (2, 4, 0)), load(W2, 2, (2, 5, 0)), load(W1, 1, (2, 6, 0)),
            load(W5, 5, (2, 7, 0)), load(W6, 6, (3, 1, 0))]
    w6 = lags(spark, rows)[W6]
    assert (w6["known_rows"], w6["units_lag_1"], w6["units_lag_4"], w6["units_roll_4"]) == (5, 5.0, 2.0, 3.5)


def test_no_rows(spark):
    assert known_lags(spark.createDataFrame([], MOVEMENT_SCHEMA)).count() == 0


def test_the_plan_joins_nothing(spark):
    plan = known_lags(spark.createDataFrame([], MOVEMENT_SCHEMA))._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan
