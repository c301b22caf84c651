"""DuckDB reference queries that give the expected results of the quality checks in tests."""

from voltmart.functions.metrics import SEARCH_RANGES
from voltmart.functions.plain_sql import (
    FACTS,
    RAW_OFFERS,
    digit_price,
    parse_number_sql,
    normalize_sql,
    mean_sql,
    parse_spec_sql,
    parse_price_sql,
    positive_ratio_sql,
    parse_seats_sql,
    strip_sql,
    trim_sql,
)
from voltmart.schemas import SPEC_MEASURES, LISTING_COLUMNS

_COLUMNS = ", ".join(LISTING_COLUMNS)
_TRIMMED = f"(SELECT id, {', '.join(f'{trim_sql(name)} AS {name}' for name in LISTING_COLUMNS)} FROM bronze_listings)"
_JOINED_OFFERS = f"""(
    SELECT v.company, model, s.company AS spec_company, s.price_gbp
    FROM {RAW_OFFERS} v JOIN {RAW_OFFERS} s USING (model) WHERE v.company IS NOT NULL
)"""

DQ_MODEL_FANOUT = f"""
WITH models AS (
    SELECT model, count(*) AS bronze_rows, count(company) AS vehicle_rows, count(DISTINCT company) AS companies
    FROM {RAW_OFFERS} WHERE model IS NOT NULL GROUP BY model HAVING count(*) > 1
), matched AS (
    SELECT model, count(*) AS specs, count(*) FILTER (company IS DISTINCT FROM spec_company) AS foreign_specs
    FROM {_JOINED_OFFERS} GROUP BY model
)
SELECT model AS model_name, bronze_rows, vehicle_rows, companies,
    coalesce(specs, 0) AS spec_rows, coalesce(foreign_specs, 0) AS foreign_spec_rows
FROM models LEFT JOIN matched USING (model)
"""

LAYER_ROW_RECONCILIATION = f"""
WITH own AS (
    SELECT company, count(*) AS bronze_rows, count(company) AS vehicle_rows,
        count(company) FILTER (model IS NULL) AS vehicles_without_specs
    FROM {RAW_OFFERS} GROUP BY company
), matched AS (SELECT company, count(*) AS specs, count(price_gbp) AS priced FROM {_JOINED_OFFERS} GROUP BY company)
SELECT coalesce(company, '') AS company, bronze_rows, vehicle_rows, vehicles_without_specs,
    coalesce(specs, 0) AS spec_rows, coalesce(priced, 0) AS priced_spec_rows
FROM own LEFT JOIN matched USING (company)
"""

BRAND_SUMMARY_FANOUT_BIAS = f"""
WITH own AS (
    SELECT company, count(price_gbp) AS own_count, {mean_sql("price_gbp")} AS own_avg_price
    FROM {RAW_OFFERS} WHERE company IS NOT NULL GROUP BY company
), matched AS (
    SELECT company, count(price_gbp) AS priced, {mean_sql("price_gbp")} AS joined_avg_price FROM {_JOINED_OFFERS} GROUP BY company
)
SELECT company AS manufacturer_name, own_count, own_avg_price, coalesce(priced, 0) AS joined_count, joined_avg_price,
    joined_avg_price - own_avg_price AS price_bias
FROM own LEFT JOIN matched USING (company)
"""

_NUMERIC_COLUMNS = LISTING_COLUMNS[LISTING_COLUMNS.index("seat") :]

DQ_PARSE_FAILURES = f"""
WITH cells AS (
    SELECT column_name, cell, CASE column_name
        WHEN 'seat' THEN {parse_seats_sql("cell")} IS NOT NULL
        WHEN 'price_raw' THEN {parse_price_sql("cell")} IS NOT NULL
        WHEN 'zero_to_sixty' THEN {parse_number_sql("cell", "decimal(4,2)")} IS NOT NULL
        WHEN 'battery' THEN {parse_number_sql("cell", "decimal(5,2)")} IS NOT NULL
        ELSE {parse_number_sql("cell")} IS NOT NULL
    END AS parsed, count(*) OVER (PARTITION BY column_name, cell) AS uses
    FROM {_TRIMMED} UNPIVOT (cell FOR column_name IN ({", ".join(_NUMERIC_COLUMNS)}))
)
SELECT column_name, (SELECT count(*) FROM bronze_listings) - count(cell) AS missing_rows,
    count(*) FILTER (parsed) AS parsed_rows, count(*) FILTER (NOT parsed) AS failed_rows,
    first(cell ORDER BY uses DESC, cell) FILTER (NOT parsed) AS top_failed_value
FROM unnest({list(_NUMERIC_COLUMNS)}) AS every (column_name) LEFT JOIN cells USING (column_name) GROUP BY column_name
"""

DQ_VALUE_SHAPES = f"""
SELECT column_name, regexp_replace(cell, '[0-9]+([.,][0-9]+)*', '9', 'g') AS shape, count(*) AS row_count,
    min(id) AS first_id
FROM {_TRIMMED} UNPIVOT (cell FOR column_name IN ({", ".join(_NUMERIC_COLUMNS)})) GROUP BY column_name, shape
"""

DQ_RESENT_FILES = """
SELECT file_id, file_name, written_at, min(file_id) OVER same AS first_file_id, count(*) OVER same AS copies
FROM scrape_files WHERE csv_text != '' WINDOW same AS (PARTITION BY csv_text) QUALIFY file_id != first_file_id
"""

DQ_DUPLICATE_LISTINGS = f"""
SELECT id, min(id) OVER same AS kept_id, count(*) OVER same AS copies, company, model
FROM {_TRIMMED} WINDOW same AS (PARTITION BY {_COLUMNS}) QUALIFY id != kept_id
"""

DQ_PRICE_RULE_DISAGREEMENTS = f"""
SELECT id, price_raw, {digit_price()} AS price_digits, {parse_price_sql()} AS price_stripped
FROM bronze_listings WHERE price_digits IS DISTINCT FROM price_stripped
"""

DQ_UNMAPPED_CATEGORIES = f"""
SELECT column_name, raw_value, count(*) AS row_count, count(DISTINCT company) AS company_count, min(id) AS first_id
FROM {_TRIMMED} UNPIVOT (raw_value FOR column_name IN (drivetrain, class))
WHERE NOT regexp_full_match(raw_value, if(column_name = 'class', '[A-FNSa-fns]', '(All|Rear|Rare|Front) Wheel Drive'))
GROUP BY column_name, raw_value
"""

DQ_LENGTH_LIMITS = f"""
WITH cells AS (
    SELECT DISTINCT record_id, column_name, length({strip_sql("cell")})::int AS text_length, CASE
        WHEN column_name = 'model' THEN 200 WHEN column_name IN ('company', 'drivetrain', 'class') THEN 100
        WHEN column_name = 'seat' THEN 20 ELSE 50
    END AS width
    FROM scraped_listings UNPIVOT (cell FOR column_name IN ({_COLUMNS}))
)
SELECT record_id, column_name, if(text_length > width, 'bronze', 'silver') AS layer,
    if(text_length > width, width, 50) AS max_length, text_length
FROM cells WHERE text_length > if(column_name IN ('drivetrain', 'class'), 50, width)
"""

POST_LOAD_VALIDATION = f"""
WITH facts AS (
    SELECT * EXCLUDE (spec_id, vehicle_id, manufacturer_id, one_stop_range_miles, price_per_mile),
        range_miles > 0 AND battery_kwh > 0 AND efficiency_whpm > 0 AND zero_to_sixty_sec > 0 AND weight_kg > 0 AS clean
    FROM {FACTS}
), passing (check_name, good_rows) AS (
    SELECT 'clean_numeric_fields', count(*) FROM facts WHERE clean
    UNION ALL SELECT 'price_extracted', count(*) FROM facts WHERE price_gbp > 0
    UNION ALL SELECT 'metrics_populated', count(*) FROM facts WHERE clean AND price_gbp > 0 AND rapidcharge_kw > 0
    UNION ALL SELECT 'no_duplicates', count(*) FROM (SELECT DISTINCT * FROM facts)
)
SELECT check_name, (SELECT count(*) FROM facts) AS checked_rows,
    (SELECT count(*) FROM facts) - good_rows AS failing_rows, (SELECT count(*) FROM facts) = good_rows AS passed
FROM passing
"""

DQ_ORPHANS = """
SELECT 'vehicle_without_manufacturer' AS check_name, vehicle_id AS row_id, manufacturer_id AS missing_id
FROM vehicles ANTI JOIN manufacturers USING (manufacturer_id)
UNION ALL SELECT 'spec_without_vehicle', spec_id, vehicle_id FROM vehicle_specs ANTI JOIN vehicles USING (vehicle_id)
UNION ALL SELECT 'vehicle_without_specs', vehicle_id, NULL FROM vehicles ANTI JOIN vehicle_specs USING (vehicle_id)
UNION ALL SELECT 'manufacturer_without_vehicles', manufacturer_id, NULL
FROM manufacturers ANTI JOIN vehicles USING (manufacturer_id)
"""

DQ_UNIQUE_MANUFACTURERS = f"""
SELECT manufacturer_id, manufacturer_name, min(manufacturer_id) OVER same AS kept_id, count(*) OVER same AS group_size,
    count(*) OVER (PARTITION BY manufacturer_name) > 1 AS exact_repeat,
    (SELECT count(*) FROM vehicles v WHERE v.manufacturer_id = m.manufacturer_id) AS vehicle_count
FROM manufacturers m WINDOW same AS (PARTITION BY {normalize_sql("trim(manufacturer_name, ' ')")}) QUALIFY group_size > 1
"""

DQ_PRICE_PER_MILE_MISMATCH = f"""
SELECT spec_id, vehicle_id, price_gbp, range_miles, price_per_mile AS listed_per_mile,
    {positive_ratio_sql("price_gbp", "range_miles", 2, 12)} AS computed_per_mile, listed_per_mile - computed_per_mile AS gap
FROM vehicle_specs WHERE abs(gap) > 1
"""

DQ_SPEC_BOUNDS = " UNION ALL ".join(f"""
    SELECT spec_id, '{name}' AS column_name, vehicle_id, {name}::decimal(12,2) AS spec_value,
        if({name} < {low}, 'low', 'high') AS side
    FROM vehicle_specs WHERE {name} NOT BETWEEN {low} AND {high}
    """ for name, (low, high) in SEARCH_RANGES.items())

LAYER_PREVIEW = f"""
(SELECT 'bronze' AS layer, id AS row_id, company AS manufacturer_name, model AS model_name, price_raw AS price_text,
    range_raw AS range_text FROM bronze_listings ORDER BY id LIMIT 5)
UNION ALL (SELECT 'silver', spec_id, NULL, NULL, price_gbp::text, range_miles::text
    FROM vehicle_specs ORDER BY spec_id LIMIT 5)
UNION ALL (SELECT 'gold', spec_id, manufacturer_name, model_name, price_gbp::text, range_miles::text
    FROM {FACTS} ORDER BY spec_id LIMIT 5)
"""


def _drift_sql(name: str) -> str:
    return f"""(
        WITH stored AS (SELECT {name} AS x FROM vehicle_specs),
            fresh AS (SELECT {parse_spec_sql(name)} AS x FROM bronze_listings)
        SELECT '{name}' AS column_name, *
        FROM (SELECT count(x), count(*) - count(x), quantile_disc(x, 0.5)::decimal(12,2) FROM stored)
                AS a(old_values, old_nulls, old_median),
            (SELECT count(x), count(*) - count(x), quantile_disc(x, 0.5)::decimal(12,2) FROM fresh)
                AS b(new_values, new_nulls, new_median),
            (
                SELECT max(abs((SELECT avg((x <= cut)::int) FROM stored) - (SELECT avg((x <= cut)::int) FROM fresh)))
                FROM (FROM stored UNION FROM fresh) AS thresholds(cut)
            ) AS c(drift)
    )"""


LOAD_DRIFT_CHECK = " UNION ALL ".join(map(_drift_sql, SPEC_MEASURES))
