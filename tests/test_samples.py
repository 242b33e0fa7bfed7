"""Estimates and samples against the exact and whole results they stand for."""

from shelfcast.plans import cleaning, quality, recommend
from shelfcast.schemas import KEY


def test_sampled_recommendations_are_those_of_the_full_run(spark, sf0001):
    columns = ["policy", *KEY, "price_rec", "is_promo", "revenue_pred"]
    whole = {tuple(r) for r in recommend.recommend_actions_formula(spark, sf0001).select(*columns).collect()}
    sampled = [tuple(r) for r in recommend.recommend_sampled_contexts(spark, sf0001).select(*columns).collect()]
    assert set(sampled) <= whole and len(sampled) == len(set(sampled)) == min(400, len(whole))


def test_distinct_counts_are_near_the_exact_ones(spark, sf0001):
    found = quality.approx_distinct_counts(spark, sf0001)
    rows = cleaning.current_movement(spark, sf0001)
    exact = {
        "stores": rows.select("store_num").distinct().count(),
        "products": rows.select("upc").distinct().count(),
        "series": rows.select("store_num", "upc").distinct().count(),
        "weeks": rows.select("week_end_date").distinct().count(),
    }
    values = found.first().asDict()
    assert set(values) == set(exact)
    assert all(abs(values[k] - n) <= max(1, 0.06 * n) for k, n in exact.items())
