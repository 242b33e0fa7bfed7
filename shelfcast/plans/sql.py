"""Reference SQL (DuckDB dialect) for the shared steps of the jobs.

Each constant is one named common table expression over the raw tables
(``movement``, ``workbook_rows``, ``store_lookup``, ``product_lookup``,
``policy_configs``). The query modules compose them into statements that say
what a query returns, and the tests compare the Spark results with them.
"""

from __future__ import annotations

from collections.abc import Sequence


class Cte(str):
    """Text of one or more common table expressions, with the ones it reads."""

    deps: tuple = ()

    def __new__(cls, text: str, *deps: str):
        obj = super().__new__(cls, text)
        obj.deps = deps
        return obj


def with_ctes(ctes: Sequence[str], body: str) -> str:
    """A statement ``WITH <ctes> <body>``; shared dependencies are listed once, in order."""
    seen: list[str] = []
    for c in ctes:
        for dep in _expand(c):
            if dep not in seen:
                seen.append(dep)
    return "WITH " + ",\n".join(s.strip() for s in seen) + "\n" + body.strip() + "\n"


def _cte(text: str, *depends: str) -> Cte:
    return Cte(text, *depends)


def _expand(c: str) -> list[str]:
    out: list[str] = []
    for d in getattr(c, "deps", ()):
        for x in _expand(d):
            if x not in out:
                out.append(x)
    out.append(c)
    return out


def _cell(name: str) -> str:
    return (
        f"trim(CASE WHEN coalesce(list_position(h.names, '{name}'), 0) > 0 "
        f"THEN w.cells[list_position(h.names, '{name}')] END) AS c_{name.lower()}"
    )


_WHOLE = "'[+-]?[0-9]+'"
_DECIMAL = "'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'"

WORKBOOK_CELLS_CTE = _cte(
    f"""
wb_header AS (
  SELECT file_name, list_transform(cells, lambda c: upper(trim(c))) AS names
  FROM workbook_rows WHERE row_number = 1
),
wb_cells AS (
  SELECT w.file_name, w.row_number, w.received_at,
    {', '.join(_cell(n) for n in ('WEEK_END_DATE', 'STORE_NUM', 'UPC', 'UNITS', 'VISITS', 'HHS', 'SPEND', 'PRICE', 'BASE_PRICE', 'FEATURE', 'DISPLAY', 'TPR_ONLY'))}
  FROM workbook_rows w JOIN wb_header h ON w.file_name = h.file_name
  WHERE w.row_number > 1
    AND len(list_filter(coalesce(w.cells, []), lambda c: c IS NOT NULL AND c <> '')) > 0
)"""
)


def _whole(c: str, t: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, {_WHOLE}) THEN TRY_CAST({c} AS {t}) END"


def _money(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, {_DECIMAL}) THEN TRY_CAST({c} AS DOUBLE) END"


WORKBOOK_PARSED_CTE = _cte(
    f"""
wb_typed AS (
  SELECT file_name, row_number,
    CASE WHEN regexp_full_match(c_week_end_date, '[0-9]+')
           THEN DATE '1899-12-30' + TRY_CAST(c_week_end_date AS INTEGER)
         WHEN regexp_full_match(c_week_end_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
           THEN TRY_CAST(c_week_end_date AS DATE) END AS week_end_date,
    {_whole('c_store_num', 'INTEGER')} AS store_num,
    {_whole('c_upc', 'BIGINT')} AS upc,
    {_whole('c_units', 'BIGINT')} AS units,
    {_whole('c_visits', 'BIGINT')} AS visits,
    {_whole('c_hhs', 'BIGINT')} AS hhs,
    {_money('c_spend')} AS spend,
    {_money('c_price')} AS price,
    {_money('c_base_price')} AS base_price,
    {_whole('c_feature', 'INTEGER')} AS feature,
    {_whole('c_display', 'INTEGER')} AS display,
    {_whole('c_tpr_only', 'INTEGER')} AS tpr_only,
    file_name AS source_file, CAST(row_number AS BIGINT) AS source_row, received_at AS loaded_at
  FROM wb_cells
),
wb_parsed AS (
  SELECT *,
    CASE WHEN week_end_date IS NULL OR store_num IS NULL OR upc IS NULL THEN 'bad_key'
         WHEN units IS NULL OR units < 0 THEN 'bad_units'
         WHEN feature IS NULL OR display IS NULL OR tpr_only IS NULL
              OR feature NOT IN (0, 1) OR display NOT IN (0, 1) OR tpr_only NOT IN (0, 1) THEN 'bad_flag'
    END AS reason
  FROM wb_typed
)""",
    WORKBOOK_CELLS_CTE,
)

_MOVEMENT_SELECT = (
    "week_end_date, store_num, upc, units, visits, hhs, spend, "
    "CASE WHEN isnan(price) THEN NULL ELSE price END AS price, "
    "CASE WHEN isnan(base_price) THEN NULL ELSE base_price END AS base_price, "
    "feature, display, tpr_only, source_file, source_row, loaded_at"
)

VALID_CANDIDATES_CTE = _cte(
    f"""
candidates AS (
  SELECT * FROM (
    SELECT {_MOVEMENT_SELECT} FROM movement
    UNION ALL
    SELECT {_MOVEMENT_SELECT} FROM wb_parsed WHERE reason IS NULL
  )
  WHERE week_end_date IS NOT NULL AND store_num IS NOT NULL AND upc IS NOT NULL
    AND units IS NOT NULL AND units >= 0
    AND feature IN (0, 1) AND display IN (0, 1) AND tpr_only IN (0, 1)
)""",
    WORKBOOK_PARSED_CTE,
)

CURRENT_CTE = _cte(
    """
current_rows AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY week_end_date, store_num, upc
                                 ORDER BY loaded_at DESC, source_file DESC, source_row DESC) AS rn
    FROM candidates
  ) WHERE rn = 1
)""",
    VALID_CANDIDATES_CTE,
)

CLEAN_STORES_CTE = _cte(
    """
clean_stores AS (
  SELECT store_id, store_name, address_city_name, address_state_prov_code, msa_code,
         CASE WHEN seg_lo <> seg_hi THEN 'AMBIGUOUS' ELSE seg_value_name END AS seg_value_name,
         parking_space_qty, sales_area_size_num, avg_weekly_baskets, source_file, source_row
  FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY source_file, source_row) AS rn,
           min(seg_value_name) OVER (PARTITION BY store_id) AS seg_lo,
           max(seg_value_name) OVER (PARTITION BY store_id) AS seg_hi
    FROM store_lookup
  ) WHERE rn = 1
)"""
)

CURRENT_FEATURES_CTE = _cte(
    """
current_base AS (
  SELECT c.*,
         CAST(year(c.week_end_date) AS SMALLINT) AS year,
         CAST(weekofyear(c.week_end_date) AS SMALLINT) AS weekofyear,
         CAST(month(c.week_end_date) AS TINYINT) AS month,
         CASE WHEN c.base_price > 0 THEN
              CASE WHEN (c.base_price - c.price) / c.base_price > 1 THEN 1.0
                   WHEN (c.base_price - c.price) / c.base_price < -1 THEN -1.0
                   ELSE (c.base_price - c.price) / c.base_price END
              ELSE 0.0 END AS discount_pct,
         CAST(CASE WHEN c.feature = 1 OR c.display = 1 OR c.tpr_only = 1 THEN 1 ELSE 0 END AS TINYINT) AS is_promo,
         CAST(c.feature AS TINYINT) AS promo_feature,
         CAST(c.display AS TINYINT) AS promo_display,
         CAST(c.tpr_only AS TINYINT) AS promo_tpr_only
  FROM current_rows c
),
current_features AS (
  SELECT *,
    coalesce(CAST(lag(units, 1) OVER w AS DOUBLE), 0.0) AS units_lag_1,
    coalesce(CAST(lag(units, 4) OVER w AS DOUBLE), 0.0) AS units_lag_4,
    coalesce(CAST(avg(units) OVER (w ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS DOUBLE), 0.0) AS units_roll_4,
    coalesce(CAST(lag(price, 1) OVER w AS DOUBLE), 0.0) AS price_lag_1,
    coalesce(CAST(lag(discount_pct, 1) OVER w AS DOUBLE), 0.0) AS discount_lag_1,
    coalesce(CAST(lag(visits, 1) OVER w AS DOUBLE), 0.0) AS visits_lag_1,
    coalesce(CAST(lag(hhs, 1) OVER w AS DOUBLE), 0.0) AS hhs_lag_1,
    CASE WHEN visits > 0 THEN coalesce(units / visits, 0.0) ELSE 0.0 END AS units_per_visit,
    CASE WHEN hhs > 0 THEN coalesce(visits / hhs, 0.0) ELSE 0.0 END AS visits_per_hh
  FROM current_base
  WINDOW w AS (PARTITION BY store_num, upc ORDER BY week_end_date)
)""",
    CURRENT_CTE,
)

MODEL_FRAME_CTE = _cte(
    """
frame AS (
  SELECT f.week_end_date, f.store_num, f.upc, f.units, f.visits, f.hhs, f.price, f.base_price,
         f.feature, f.display, f.tpr_only,
         s.store_id, s.seg_value_name, s.address_state_prov_code, s.msa_code,
         p.category, p.sub_category, p.manufacturer, p.product_size,
         f.year, f.weekofyear, f.month, f.discount_pct, f.is_promo, f.promo_feature, f.promo_display,
         f.promo_tpr_only, f.units_lag_1, f.units_lag_4, f.units_roll_4, f.price_lag_1, f.discount_lag_1,
         f.visits_lag_1, f.hhs_lag_1, f.units_per_visit, f.visits_per_hh
  FROM current_features f
  LEFT JOIN clean_stores s ON f.store_num = s.store_id
  LEFT JOIN (SELECT DISTINCT upc, category, sub_category, manufacturer, product_size FROM product_lookup) p
    ON f.upc = p.upc
)""",
    CURRENT_FEATURES_CTE,
    CLEAN_STORES_CTE,
)

CUT_CTE = _cte(
    """
cut AS (
  SELECT quantile_cont(CAST(week_end_date - DATE '1970-01-01' AS DOUBLE), 0.8) AS cut_day FROM frame
),
history AS (
  SELECT f.* FROM frame f, cut WHERE CAST(f.week_end_date - DATE '1970-01-01' AS DOUBLE) <= cut.cut_day
),
holdout AS (
  SELECT f.* FROM frame f, cut WHERE CAST(f.week_end_date - DATE '1970-01-01' AS DOUBLE) > cut.cut_day
)""",
    MODEL_FRAME_CTE,
)

COMBOS_CTE = _cte(
    """
combo_counts AS (
  SELECT promo_feature, promo_display, promo_tpr_only, count(*) AS n FROM history GROUP BY ALL
),
combo_ranked AS (
  SELECT *, row_number() OVER (ORDER BY n DESC, promo_feature, promo_display, promo_tpr_only) AS r,
         (promo_feature + promo_display + promo_tpr_only) > 0 AS is_on
  FROM combo_counts
)""",
    CUT_CTE,
)


def top_combos_cte(cap_sql: str, name: str = "combos") -> str:
    """Chosen combinations for a combination cap given as SQL (a literal or a column)."""
    return f"""
{name} AS (
  SELECT CAST(r AS INTEGER) AS combo_rank, promo_feature, promo_display, promo_tpr_only, n
  FROM combo_ranked WHERE r <= {cap_sql}
  UNION ALL
  SELECT CAST(least({cap_sql}, (SELECT count(*) FROM combo_ranked)) + 1 AS INTEGER),
         promo_feature, promo_display, promo_tpr_only, n
  FROM combo_ranked
  WHERE r = (SELECT min(r) FROM combo_ranked WHERE is_on)
    AND NOT EXISTS (SELECT 1 FROM combo_ranked WHERE is_on AND r <= {cap_sql})
)"""


CONFIG1_CTE = _cte(
    """
config AS (SELECT * FROM policy_configs WHERE config_id = 1),
mults AS (
  SELECT CAST(m.i AS INTEGER) AS mult_rank, CAST(config.price_multipliers[m.i] AS DOUBLE) AS price_mult
  FROM config, range(1, 1 + len(config.price_multipliers)) m(i)
)"""
)

TOP_COMBOS_CTE = _cte(
    top_combos_cte("(SELECT promo_combo_cap FROM config)"),
    COMBOS_CTE,
    CONFIG1_CTE,
)

CANDIDATES_CTE = _cte(
    """
priced AS (
  SELECT h.week_end_date, h.store_num, h.upc, h.seg_value_name AS seg, h.address_state_prov_code AS state,
         h.base_price, h.units_roll_4, m.mult_rank, m.price_mult,
         h.base_price * m.price_mult AS price,
         CASE WHEN h.base_price > 0 THEN (h.base_price - h.base_price * m.price_mult) / h.base_price
              ELSE 0.0 END AS discount_pct
  FROM holdout h, mults m
),
cands AS (
  SELECT p.*, c.combo_rank, c.promo_feature, c.promo_display, c.promo_tpr_only,
         CAST(CASE WHEN c.promo_feature = 1 OR c.promo_display = 1 OR c.promo_tpr_only = 1 THEN 1 ELSE 0 END
              AS TINYINT) AS is_promo
  FROM priced p, combos c
  WHERE p.discount_pct <= (SELECT max_discount_pct FROM config)
)""",
    TOP_COMBOS_CTE,
)

SCORED_CTE = _cte(
    """
scored AS (
  SELECT *, units_pred * price AS revenue_pred,
         units_pred * price - (SELECT lambda_discount FROM config) * discount_pct
           - (SELECT lambda_promo FROM config) * is_promo AS score_penalised
  FROM (
    SELECT *, units_roll_4 * (1 + 2 * discount_pct) * (100 + 15 * promo_feature + 10 * promo_display) / 100
              AS units_pred
    FROM cands
  )
)""",
    CANDIDATES_CTE,
)

RECOMMENDATIONS_CTE = _cte(
    """
winners AS (
  SELECT 'revenue_only' AS policy, * FROM scored
  QUALIFY row_number() OVER (PARTITION BY week_end_date, store_num, upc
                             ORDER BY revenue_pred DESC NULLS LAST, mult_rank, combo_rank) = 1
  UNION ALL
  SELECT 'penalised' AS policy, * FROM scored
  QUALIFY row_number() OVER (PARTITION BY week_end_date, store_num, upc
                             ORDER BY score_penalised DESC NULLS LAST, mult_rank, combo_rank) = 1
),
recs AS (
  SELECT policy, week_end_date, store_num, upc, seg, state, price AS price_rec, discount_pct AS discount_rec,
         price_mult, promo_feature, promo_display, promo_tpr_only, is_promo, units_pred, revenue_pred,
         score_penalised
  FROM winners
)""",
    SCORED_CTE,
)

BUCKETS_CTE = _cte(
    """
bucketed AS (
  SELECT *, CAST(round_even(discount_rec * 100, 0) / 100 + 0.0 AS VARCHAR) AS discount_bucket FROM recs
)""",
    RECOMMENDATIONS_CTE,
)

VALID_MOVEMENT_CANDIDATES_CTE = _cte(
    f"""
candidates AS (
  SELECT * FROM (SELECT {_MOVEMENT_SELECT} FROM movement)
  WHERE week_end_date IS NOT NULL AND store_num IS NOT NULL AND upc IS NOT NULL
    AND units IS NOT NULL AND units >= 0
    AND feature IN (0, 1) AND display IN (0, 1) AND tpr_only IN (0, 1)
)"""
)


def movement_only(cte: str) -> Cte:
    """The same expression over movement loads alone, without workbook deliveries."""
    if cte is VALID_CANDIDATES_CTE:
        return VALID_MOVEMENT_CANDIDATES_CTE
    return Cte(str(cte), *[movement_only(d) for d in getattr(cte, "deps", ())])
