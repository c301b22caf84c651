"""DuckDB reference queries used by the tests to verify the silver and gold loads and the views."""

from voltmart.functions.plain_sql import (
    FACTS,
    RAW_OFFERS,
    VALUE_SCORE,
    digit_price,
    parse_number_sql,
    normalize_sql,
    mean_sql,
    parse_price_sql,
    positive_ratio_sql,
    parse_seats_sql,
    trim_sql,
)
from voltmart.schemas import LISTING_COLUMNS

CSV_EXPORT_ROUNDTRIP = f"""
SELECT record_id, {", ".join(f"nullif({name}, '') AS {name}" for name in LISTING_COLUMNS)} FROM scraped_listings
"""

_FIGURES = f"""
    {parse_number_sql("s.range_raw")} AS range_miles,
    {parse_number_sql("s.efficiency")} AS efficiency_whpm,
    {parse_number_sql("s.weight")} AS weight_kg,
    {parse_number_sql("s.zero_to_sixty", "decimal(4,2)")} AS zero_to_sixty_sec,
    {parse_number_sql("s.one_stop_range")} AS one_stop_range_miles,
    {parse_number_sql("s.battery", "decimal(5,2)")} AS battery_kwh,
    {parse_number_sql("s.rapidcharge")} AS rapidcharge_kw,
    {parse_number_sql("s.towing")} AS towing_kg,
    {parse_number_sql("s.boot_space")} AS boot_space_liters,
    {parse_number_sql("s.price_range")} AS price_per_mile
"""


def _specs_by_model_sql(price_gbp: str) -> str:
    return f"""
    SELECT v.id AS vehicle_row, s.id AS spec_row, {trim_sql("v.company")} AS manufacturer_name, v.model AS model_name,
        {_FIGURES}, {price_gbp} AS price_gbp
    FROM bronze_listings v JOIN bronze_listings s ON {trim_sql("v.model")} = {trim_sql("s.model")}
    WHERE manufacturer_name IS NOT NULL
    """


SILVER_LOAD = _specs_by_model_sql(parse_price_sql("s.price_raw"))
SILVER_LOAD_DIGIT_PRICE = _specs_by_model_sql(digit_price("s.price_raw"))

SILVER_LOAD_FOLDED_NAMES = f"""
WITH named AS (
    SELECT *, first_value({trim_sql("company")}) OVER same_name AS manufacturer_name
    FROM bronze_listings WINDOW same_name AS (PARTITION BY {normalize_sql(trim_sql("company"))} ORDER BY id)
)
SELECT v.id AS vehicle_row, s.id AS spec_row, manufacturer_name, v.model AS model_name,
    {_FIGURES}, {parse_price_sql("s.price_raw")} AS price_gbp
FROM named v JOIN bronze_listings s ON {normalize_sql(trim_sql("v.model"))} = {normalize_sql(trim_sql("s.model"))}
WHERE manufacturer_name IS NOT NULL
"""

SILVER_SPECS_BY_ROW = f"""
SELECT id AS vehicle_row, {trim_sql("company")} AS manufacturer_name, model AS model_name,
    {_FIGURES}, {parse_price_sql()} AS price_gbp
FROM bronze_listings s WHERE manufacturer_name IS NOT NULL
"""

MANUFACTURERS_WITHOUT_IDS = f"""
SELECT DISTINCT {trim_sql("company")} AS manufacturer_name FROM bronze_listings WHERE manufacturer_name IS NOT NULL
"""

VEHICLES_WITHOUT_IDS = f"""
SELECT id AS vehicle_row, {trim_sql("company")} AS manufacturer_name, model AS model_name,
    CASE trim(drivetrain, ' ')
        WHEN 'All Wheel Drive' THEN 'AWD' WHEN 'Rear Wheel Drive' THEN 'RWD'
        WHEN 'Rare Wheel Drive' THEN 'RWD' WHEN 'Front Wheel Drive' THEN 'FWD' ELSE trim(drivetrain, ' ')
    END AS drivetrain,
    CASE lower(trim(class, ' '))
        WHEN 'a' THEN 'mini' WHEN 'b' THEN 'compact' WHEN 'c' THEN 'medium' WHEN 'd' THEN 'large'
        WHEN 'e' THEN 'executive' WHEN 'f' THEN 'luxury' WHEN 'n' THEN 'passenger van' WHEN 's' THEN 'sports'
        ELSE trim(class, ' ')
    END AS class,
    {parse_seats_sql()} AS seat
FROM bronze_listings WHERE manufacturer_name IS NOT NULL
"""

GOLD_FACTS = f"""
SELECT spec_id, manufacturer_name, model_name, drivetrain, class, seat, range_miles, battery_kwh, efficiency_whpm,
    zero_to_sixty_sec, weight_kg, rapidcharge_kw, towing_kg, boot_space_liters, price_gbp,
    {positive_ratio_sql("price_gbp", "battery_kwh", 2)} AS price_per_kwh,
    {positive_ratio_sql("price_gbp", "range_miles", 2)} AS price_per_mile,
    {VALUE_SCORE} AS value_score,
    {positive_ratio_sql("1", "zero_to_sixty_sec", 4)} AS performance_score,
    {positive_ratio_sql("1", "efficiency_whpm", 4)} AS efficiency_score,
    {positive_ratio_sql("rapidcharge_kw", "battery_kwh", 4)} AS charging_score,
    {positive_ratio_sql("price_gbp", "weight_kg", 4)} AS price_per_weight
FROM {FACTS}
"""

GOLD_LOAD = f"SELECT spec_id AS ev_id, * FROM ({GOLD_FACTS})"


def _ranking_sql(
    columns: str, rank_by: str, direction: str, predicate: str = "IS NOT NULL"
) -> str:
    return f"""
    SELECT manufacturer_name, model_name, {columns} FROM ({GOLD_FACTS}) WHERE {rank_by} {predicate}
    ORDER BY {rank_by} {direction}, manufacturer_name, model_name NULLS LAST, spec_id LIMIT 20
    """


VW_TOP_VALUE_EVS = _ranking_sql(
    "price_gbp, range_miles, value_score", "value_score", "DESC"
)
VW_BEST_PRICE_PER_KWH = _ranking_sql(
    "battery_kwh, price_gbp, price_per_kwh", "price_per_kwh", "ASC"
)
VW_TOP_PERFORMANCE = _ranking_sql(
    "zero_to_sixty_sec, performance_score", "zero_to_sixty_sec", "ASC"
)
VW_BEST_EFFICIENCY = _ranking_sql(
    "efficiency_whpm, efficiency_score", "efficiency_whpm", "ASC"
)
VW_TOP_CHARGING_VEHICLES = _ranking_sql(
    "rapidcharge_kw, battery_kwh, charging_score", "charging_score", "DESC"
)
VW_CHEAPEST_EVS = _ranking_sql(
    "price_gbp, battery_kwh, range_miles", "price_gbp", "ASC", "> 0"
)
VW_PREMIUM_EVS = _ranking_sql(
    "price_gbp, battery_kwh, range_miles", "price_gbp", "DESC"
)
VW_BEST_PRICE_PER_WEIGHT = _ranking_sql(
    "price_gbp, weight_kg, price_per_weight", "price_per_weight", "ASC"
)
VW_EV_ANALYTICS = f"SELECT * EXCLUDE (spec_id) FROM ({GOLD_FACTS})"

VW_RANGE_VS_PRICE = f"""
SELECT manufacturer_name, model_name, range_miles, price_gbp, price_per_mile, value_score
FROM ({GOLD_FACTS}) WHERE range_miles IS NOT NULL AND price_gbp IS NOT NULL
"""

_BRAND_COLUMNS = f"""
    manufacturer_name, count(*) AS model_count,
    {mean_sql("price_gbp", 10)} AS avg_price_gbp,
    {mean_sql("range_miles", 10)} AS avg_range_miles,
    {mean_sql("battery_kwh", 10)} AS avg_battery_kwh,
    {mean_sql("efficiency_whpm", 10)} AS avg_efficiency_whpm,
    {mean_sql("zero_to_sixty_sec", 10)} AS avg_zero_to_sixty_sec,
    min(price_gbp) AS min_price_gbp, max(price_gbp) AS max_price_gbp
"""

VW_BRAND_AVERAGES = f"SELECT {_BRAND_COLUMNS} FROM {FACTS} WHERE price_gbp IS NOT NULL GROUP BY manufacturer_name"

WAREHOUSE_REBUILD_BY_ROW = f"""
SELECT {_BRAND_COLUMNS} FROM ({SILVER_SPECS_BY_ROW}) WHERE price_gbp IS NOT NULL GROUP BY manufacturer_name
"""

PUBLISH_GOLD_VIEWS = f"""
SELECT 'vw_top_value_evs' AS view_name, count(*) AS row_count FROM ({VW_TOP_VALUE_EVS})
UNION ALL SELECT 'vw_best_price_per_kwh', count(*) FROM ({VW_BEST_PRICE_PER_KWH})
UNION ALL SELECT 'vw_top_performance', count(*) FROM ({VW_TOP_PERFORMANCE})
UNION ALL SELECT 'vw_best_efficiency', count(*) FROM ({VW_BEST_EFFICIENCY})
UNION ALL SELECT 'vw_range_vs_price', count(*) FROM ({VW_RANGE_VS_PRICE})
UNION ALL SELECT 'vw_top_charging_vehicles', count(*) FROM ({VW_TOP_CHARGING_VEHICLES})
UNION ALL SELECT 'vw_cheapest_evs', count(*) FROM ({VW_CHEAPEST_EVS})
UNION ALL SELECT 'vw_premium_evs', count(*) FROM ({VW_PREMIUM_EVS})
UNION ALL SELECT 'vw_brand_averages', count(*) FROM ({VW_BRAND_AVERAGES})
UNION ALL SELECT 'vw_best_price_per_weight', count(*) FROM ({VW_BEST_PRICE_PER_WEIGHT})
UNION ALL SELECT 'vw_ev_analytics', count(*) FROM ({VW_EV_ANALYTICS})
"""

WAREHOUSE_RESTART_AFTER_STOP = f"""
SELECT v.company AS manufacturer_name, count(*) AS model_count,
    {mean_sql("s.price_gbp", 10)} AS avg_price_gbp, {mean_sql("s.range_miles", 10)} AS avg_range_miles,
    min(s.price_gbp) AS min_price_gbp, max(s.price_gbp) AS max_price_gbp
FROM {RAW_OFFERS} v JOIN {RAW_OFFERS} s USING (model)
WHERE v.company IS NOT NULL AND s.price_gbp IS NOT NULL GROUP BY v.company
"""


def _any_too_long(widths: dict[str, int]) -> str:
    return (
        "("
        + " OR ".join(
            f"length({trim_sql(name)}) > {width}" for name, width in widths.items()
        )
        + ") IS TRUE"
    )


STAR_CHECKED_APPEND = f"""
WITH makers AS (
    SELECT manufacturer_id AS id, trim(manufacturer_name, ' ') AS name, {normalize_sql("name")} AS name_key,
        if(length(name) > 100, 'too_long', NULL) AS fault
    FROM manufacturers
), listings AS (
    SELECT id, {trim_sql("company")} AS name, {normalize_sql("name")} AS name_key,
        CASE
            WHEN {_any_too_long({"company": 100, "model": 200, "drivetrain": 50, "class": 50})} THEN 'too_long'
            WHEN name IS NULL THEN 'no_parent'
        END AS fault
    FROM bronze_listings
), named AS (
    SELECT *, first(id) OVER spellings AS first_id, if(fault IS NULL, first(name) OVER spellings, NULL) AS maker
    FROM (SELECT *, 'manufacturers' AS source_table FROM makers UNION ALL SELECT *, 'bronze_listings' FROM listings)
    WINDOW spellings AS (PARTITION BY name_key, fault ORDER BY source_table DESC, id)
), cars AS (
    SELECT vehicle_id, if(car_fault IS NULL, maker, NULL) AS maker, coalesce(car_fault, 'loaded') AS outcome
    FROM vehicles LEFT JOIN (FROM named WHERE source_table = 'manufacturers') ON id = manufacturer_id,
        LATERAL (SELECT CASE
            WHEN {_any_too_long({"model_name": 200, "drivetrain": 50, "class": 50})} THEN 'too_long'
            WHEN manufacturer_id IS NOT NULL AND maker IS NULL THEN 'no_parent'
        END AS car_fault)
)
SELECT source_table, id AS row_id,
    coalesce(fault, if(source_table = 'manufacturers' AND id != first_id, 'merged', 'loaded')) AS outcome,
    maker AS manufacturer_name
FROM named
UNION ALL
SELECT 'vehicles', vehicle_id, outcome, maker FROM cars
UNION ALL
SELECT 'vehicle_specs', spec_id, if(vehicle_id IS NULL OR outcome = 'loaded', 'loaded', 'no_parent'), maker
FROM vehicle_specs LEFT JOIN cars USING (vehicle_id)
"""
