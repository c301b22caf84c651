"""DuckDB reference queries for tests, giving each stream's expected output once all records have arrived."""

from voltmart.functions.plain_sql import (
    LATEST_FIRST,
    LATEST_OBSERVATIONS,
    PLAUSIBLE_OFFER_FILTER,
    RECORDS,
    OBSERVATIONS,
    VALUE_SCORE,
    price_stats_sql,
    divide_sql,
    strip_sql,
)

STREAM_SILVER_LISTINGS = f"""
SELECT record_id, scraped_at,
    (SELECT min(manufacturer_id) FROM manufacturers WHERE {strip_sql("manufacturer_name")} = company) AS manufacturer_id,
    company, model, price_gbp, range_miles, {VALUE_SCORE} AS value_score
FROM {RECORDS} WHERE company IS NOT NULL
"""

STREAM_DAILY_BRAND_PRICES = f"""
SELECT company, scraped_at::date AS scrape_date, count(*) AS records, count(price_gbp) AS priced_records,
    {price_stats_sql()}
FROM {RECORDS} WHERE company IS NOT NULL GROUP BY company, scrape_date
"""

STREAM_PRICE_DROPS = f"""
WITH cars AS (
    SELECT company, model, scraped_at, price_gbp, max(price_gbp) OVER (PARTITION BY company, model) AS peak_price_gbp
    FROM {OBSERVATIONS} WHERE price_gbp > 0 QUALIFY row_number() OVER (PARTITION BY company, model {LATEST_FIRST}) = 1
)
SELECT *, {divide_sql("100 * (peak_price_gbp - price_gbp)::bigint", "peak_price_gbp", 2, 5)} AS drop_percent
FROM cars WHERE price_gbp <= peak_price_gbp * 0.95
"""

STREAM_CURRENT_TOP_VALUE = f"""
SELECT row_number() OVER (ORDER BY value_score DESC, company, model)::int AS place, *
FROM (
    SELECT company, model, price_gbp, range_miles, {VALUE_SCORE} AS value_score
    FROM {LATEST_OBSERVATIONS} WHERE {PLAUSIBLE_OFFER_FILTER}
)
QUALIFY place <= 20
"""

STREAM_LISTING_SPELLS = f"""
WITH compared AS (
    SELECT *, scraped_at > lag(scraped_at) OVER timeline + INTERVAL 336 HOUR AS after_gap
    FROM {OBSERVATIONS} WINDOW timeline AS (PARTITION BY company, model ORDER BY scraped_at)
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY company, model ORDER BY scraped_at) AS spell FROM compared
)
SELECT company, model, min(scraped_at) AS first_seen, max(scraped_at) AS last_seen, count(*) AS sightings
FROM numbered GROUP BY company, model, spell
"""
