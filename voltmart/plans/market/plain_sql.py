"""DuckDB reference queries that define the expected output of the market analyses in tests."""

from voltmart.functions.plain_sql import (
    FACTS,
    PLAUSIBLE_OFFER_FILTER,
    RAW_OFFERS,
    normalize_sql,
    mean_sql,
    price_stats_sql,
)
from voltmart.plans.warehouse.plain_sql import GOLD_FACTS

_OFFERS = f"(SELECT * FROM ({GOLD_FACTS}) WHERE class IS NOT NULL AND {PLAUSIBLE_OFFER_FILTER})"

TOP_VALUE_PER_CLASS = f"""
WITH models AS (
    SELECT * FROM {_OFFERS} WHERE model_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY class, manufacturer_name, model_name ORDER BY value_score DESC, spec_id) = 1
)
SELECT class,
    row_number() OVER (PARTITION BY class ORDER BY value_score DESC, manufacturer_name, model_name)::int AS place,
    spec_id, manufacturer_name, model_name, price_gbp, range_miles, value_score
FROM models QUALIFY place <= 20
"""

RANGE_PRICE_FRONTIER = f"""
WITH offers AS MATERIALIZED {_OFFERS}
SELECT spec_id, class, manufacturer_name, model_name, price_gbp, range_miles FROM offers car
WHERE NOT EXISTS (
    SELECT 1 FROM offers rival
    WHERE rival.class = car.class AND rival.price_gbp <= car.price_gbp AND rival.range_miles >= car.range_miles
        AND (rival.price_gbp < car.price_gbp OR rival.range_miles > car.range_miles)
)
"""

_RANKS = ", ".join(
    f"""if({aspect}_score IS NULL, NULL,
        rank() OVER (PARTITION BY class ORDER BY {aspect}_score DESC NULLS LAST)) AS {aspect}_rank"""
    for aspect in ("value", "performance", "efficiency", "charging")
)

VEHICLE_CLASS_SCORECARD = f"""
SELECT spec_id, class, manufacturer_name, model_name, count(*) OVER (PARTITION BY class) AS class_rows, {_RANKS}
FROM ({GOLD_FACTS}) WHERE class IS NOT NULL
"""

MARKET_CUBE = f"""
SELECT grouping(manufacturer_name, class, drivetrain)::int AS rolled_up, manufacturer_name, class, drivetrain,
    count(*) AS row_count, count(DISTINCT model_name) AS distinct_models,
    {mean_sql("price_gbp")} AS avg_price_gbp, {mean_sql("range_miles")} AS avg_range_miles,
    min(price_gbp) AS min_price_gbp, max(price_gbp) AS max_price_gbp
FROM {FACTS} GROUP BY CUBE (manufacturer_name, class, drivetrain) HAVING count(*) > 0
"""

RANGE_PRICE_DENSITY = f"""
WITH brands AS (
    SELECT floor(range_miles / 25)::bigint * 25 AS range_from, floor(price_gbp / 2500)::bigint * 2500 AS price_from,
        manufacturer_name, count(*) AS brand_rows
    FROM {FACTS} WHERE range_miles IS NOT NULL AND price_gbp IS NOT NULL GROUP BY ALL
)
SELECT range_from, price_from, sum(brand_rows)::bigint AS row_count, count(*) AS brand_count,
    first(manufacturer_name ORDER BY brand_rows DESC, manufacturer_name) AS top_manufacturer,
    max(brand_rows) AS top_rows
FROM brands GROUP BY range_from, price_from
"""

RANGE_PRICE_TREND = f"""
SELECT class, count(*) AS row_count,
    if(count(DISTINCT range_miles) > 1, regr_slope(price_gbp, range_miles), NULL) AS gbp_per_extra_mile,
    if(count(DISTINCT range_miles) > 1, regr_intercept(price_gbp, range_miles), NULL) AS base_price_gbp,
    if(count(DISTINCT range_miles) > 1 AND count(DISTINCT price_gbp) > 1, corr(price_gbp, range_miles), NULL)
        AS correlation
FROM {_OFFERS} GROUP BY class
"""

BRAND_SUMMARY_FOLDED_NAMES = f"""
SELECT first(company ORDER BY uses DESC, company) AS manufacturer_name, count(DISTINCT company) AS spellings,
    count(*) AS listing_count, count(price_gbp) AS priced_count, {price_stats_sql()}
FROM (SELECT *, count(*) OVER (PARTITION BY company) AS uses FROM {RAW_OFFERS} WHERE company IS NOT NULL)
GROUP BY {normalize_sql("company")}
"""
