"""DuckDB reference queries that define the expected output of the history jobs in tests."""

from voltmart.functions.plain_sql import (
    LATEST_FIRST,
    LATEST_OBSERVATIONS,
    RAW_OFFERS,
    OBSERVATIONS,
    parse_spec_sql,
    parse_price_sql,
    price_stats_sql,
    strip_sql,
)
from voltmart.schemas import SPEC_MEASURES, LISTING_COLUMNS

_STRIPPED_COLUMNS = ", ".join(
    f"{strip_sql(name)} AS {name}" for name in LISTING_COLUMNS
)
_NON_KEY_COLUMNS = LISTING_COLUMNS[2:]

LISTINGS_UPSERT = f"""
WITH stored AS (
    SELECT * FROM (SELECT id, {_STRIPPED_COLUMNS} FROM bronze_listings) WHERE company IS NOT NULL AND model IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY company, model ORDER BY id DESC) = 1
), scraped AS (
    SELECT * FROM (SELECT record_id, scraped_at, {_STRIPPED_COLUMNS} FROM scraped_listings)
    WHERE company IS NOT NULL AND model IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY company, model {LATEST_FIRST}) = 1
)
SELECT company, model,
    {", ".join(f"if(record_id IS NULL, stored.{name}, scraped.{name}) AS {name}" for name in _NON_KEY_COLUMNS)},
    CASE
        WHEN id IS NULL THEN 'inserted'
        WHEN record_id IS NULL THEN 'untouched'
        WHEN {" OR ".join(f"stored.{name} IS DISTINCT FROM scraped.{name}" for name in _NON_KEY_COLUMNS)} THEN 'updated'
        ELSE 'unchanged'
    END AS change_kind
FROM stored FULL JOIN scraped USING (company, model)
"""

MANUFACTURER_DIMENSION_MERGE = f"""
SELECT manufacturer_id, manufacturer_name, false AS is_new FROM manufacturers
UNION ALL
SELECT (SELECT coalesce(max(manufacturer_id), 0) FROM manufacturers) + row_number() OVER (ORDER BY company),
    company, true
FROM (
    SELECT company FROM {RAW_OFFERS} WHERE company IS NOT NULL
    EXCEPT SELECT trim(manufacturer_name, ' ') FROM manufacturers
)
"""

PRICE_HISTORY_VERSIONS = f"""
WITH counted AS (
    SELECT * FROM {OBSERVATIONS} WHERE price_gbp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY company, model, scraped_at {LATEST_FIRST}) = 1
), compared AS (
    SELECT *, price_gbp IS DISTINCT FROM lag(price_gbp) OVER (PARTITION BY company, model ORDER BY scraped_at) AS starts
    FROM counted
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY company, model ORDER BY scraped_at)::int AS version_no
    FROM compared
)
SELECT company, model, version_no, price_gbp, min(scraped_at) AS valid_from,
    lead(min(scraped_at)) OVER (PARTITION BY company, model ORDER BY version_no) AS valid_to, count(*) AS sightings
FROM numbered GROUP BY company, model, version_no, price_gbp
"""

WEEKLY_LISTING_CHANGES = f"""
WITH weekly AS (
    SELECT company, model, date_trunc('week', scraped_at)::date AS week_start, price_gbp, true AS seen FROM {OBSERVATIONS}
    QUALIFY row_number() OVER (PARTITION BY company, model, week_start {LATEST_FIRST}) = 1
), earlier AS (
    SELECT company, model, week_start + 7 AS week_start, price_gbp AS old_price, seen AS was_seen FROM weekly
)
SELECT company, week_start, count(seen) AS present, count(*) FILTER (was_seen IS NULL) AS added,
    count(*) FILTER (seen IS NULL) AS removed, count(*) FILTER (price_gbp != old_price) AS repriced
FROM weekly FULL JOIN earlier USING (company, model, week_start)
WHERE week_start <= (SELECT max(scraped_at) FROM scraped_listings) GROUP BY company, week_start
"""

BRAND_PRICE_INDEX = f"""
WITH monthly AS (
    SELECT company, model, date_trunc('month', scraped_at)::date AS month_start, price_gbp
    FROM {OBSERVATIONS} WHERE price_gbp BETWEEN 10000 AND 100000
    QUALIFY row_number() OVER (PARTITION BY company, model, month_start {LATEST_FIRST}) = 1
), ratios AS (
    SELECT company, later.month_start, count(*) AS matched_models,
        geomean(later.price_gbp / earlier.price_gbp) AS price_ratio
    FROM monthly later JOIN monthly earlier USING (company, model)
    WHERE later.month_start = earlier.month_start + INTERVAL 1 MONTH GROUP BY company, later.month_start
)
SELECT *, 100 * product(price_ratio) OVER (PARTITION BY company ORDER BY month_start) AS price_index FROM ratios
"""

BRAND_SUMMARY_INCREMENTAL = f"""
SELECT company, count(*) AS model_count, {price_stats_sql()}
FROM {LATEST_OBSERVATIONS} WHERE price_gbp IS NOT NULL GROUP BY company
"""

BRONZE_DAILY_BACKFILL = """
SELECT scraped_at::date AS scrape_date, count(*) FILTER (NOT late) AS on_time_rows, count(*) FILTER (late) AS late_rows,
    count(*) AS total_rows, max(received_at) AS last_received_at
FROM (
    SELECT DISTINCT record_id, scraped_at, received_at, received_at > scraped_at + INTERVAL 24 HOUR AS late
    FROM scraped_listings
)
GROUP BY scrape_date
"""

_VOTED_COLUMNS = list(SPEC_MEASURES)[:9]
_VOTE_COUNT_EXPRS = (
    f"count({name}) OVER (PARTITION BY company, model, {name}) AS {name}_votes"
    for name in _VOTED_COLUMNS
)
_MODE_EXPRS = (
    f"first({name} ORDER BY {name}_votes DESC, scraped_at DESC, record_id DESC) AS {name}"
    for name in _VOTED_COLUMNS
)

VEHICLE_MASTER_RECORDS = f"""
WITH seen AS (
    SELECT record_id, scraped_at, company, model, {parse_price_sql()} AS price_gbp,
        {", ".join(f"{parse_spec_sql(name)} AS {name}" for name in _VOTED_COLUMNS)}
    FROM (SELECT DISTINCT record_id, scraped_at, {_STRIPPED_COLUMNS} FROM scraped_listings)
    WHERE company IS NOT NULL AND model IS NOT NULL
)
SELECT company, model, count(*) AS sightings, {", ".join(_MODE_EXPRS)},
    first(price_gbp {LATEST_FIRST}) FILTER (price_gbp IS NOT NULL) AS price_gbp,
    {" + ".join(f"(count(DISTINCT {name}) > 1)::int" for name in _VOTED_COLUMNS)} AS disputed_figures
FROM (SELECT *, {", ".join(_VOTE_COUNT_EXPRS)} FROM seen)
GROUP BY company, model
"""
