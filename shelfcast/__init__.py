"""shelfcast: weekly retail demand forecasting and price/promotion recommendation on Spark.

The library turns raw weekly store-product sales loads into a clean current table,
builds a model frame of calendar, price, promotion and lagged-demand features,
trains a boosted-tree demand model on an out-of-time split, and recommends a price
and promotion action for every store-product-week under a revenue-only and a
penalised policy. Every step is a DataFrame-in, DataFrame-out function.

Recommendations are predictions from observational data, not causal estimates.
"""

__all__ = ["schemas"]
