"""DuckDB SQL equivalents of the shared transformations.

Each job package has a ``plain_sql`` module of reference queries built from these fragments. The queries
favor simplicity over scalability, and the tests compare the Spark jobs' output against them.
"""

from voltmart.functions.parsing import SPEC_SOURCE_COLUMNS
from voltmart.functions.text import WHITE_SPACE
from voltmart.schemas import SPEC_MEASURES

_NUMBER = r"([0-9]+\.?[0-9]*|\.[0-9]+)"
_WHITE_SPACE = (
    "[" + "".join(rf"\x{{{ord(character):x}}}" for character in WHITE_SPACE) + "]+"
)


def trim_sql(text: str) -> str:
    return f"nullif(trim({text}, ' '), '')"


def strip_sql(text: str) -> str:
    return f"nullif(regexp_replace({text}, '^{_WHITE_SPACE}|{_WHITE_SPACE}$', '', 'g'), '')"


def normalize_sql(text: str) -> str:
    return f"lower(strip_accents({text}))"


def _integer_part_sql(text: str) -> str:
    return f"if(regexp_full_match({text}, '{_NUMBER}'), try_cast('0' || split_part({text}, '.', 1) AS int), NULL)"


def parse_number_sql(text: str, data_type: str = "int") -> str:
    cleaned = f"regexp_replace({text}, '[^0-9.]', '', 'g')"
    if data_type == "int":
        return _integer_part_sql(cleaned)
    # Truncate to three decimal places, since rounding to two depends only on the third.
    truncated = rf"try_cast(regexp_extract('0' || {cleaned}, '^[0-9]+(\.[0-9]{{1,3}})?') AS decimal(38,3))"
    return f"if(regexp_full_match({cleaned}, '{_NUMBER}'), try_cast(round({truncated}, 2) AS {data_type}), NULL)"


def parse_spec_sql(name: str) -> str:
    """Build SQL that parses a typed spec column from its raw source column."""
    return (
        parse_price_sql()
        if name == "price_gbp"
        else parse_number_sql(SPEC_SOURCE_COLUMNS[name], SPEC_MEASURES[name])
    )


def parse_price_sql(text: str = "price_raw") -> str:
    return _integer_part_sql(f"regexp_replace({text}, '[£, *]', '', 'g')")


def digit_price(text: str = "price_raw") -> str:
    return f"try_cast(regexp_replace({text}, '[^0-9]', '', 'g') AS int)"


def parse_seats_sql(text: str = "seat") -> str:
    rounded = f"try_cast(round(try_cast({trim_sql(text)} AS decimal(38,20))) AS int)"
    return f"if(regexp_full_match({trim_sql(text)}, '[+-]?{_NUMBER}'), {rounded}, NULL)"


def divide_sql(numerator: str, denominator: str, scale: int, precision: int) -> str:
    """Rounded half up in whole numbers, since DuckDB divides decimals as doubles."""
    numerator, denominator = (
        f"(({operand})::decimal(30,2) * 100)::hugeint"
        for operand in (numerator, denominator)
    )
    unscaled = f"sign({numerator}) * ((abs({numerator}) * {2 * 10**scale} + {denominator}) // nullif(2 * {denominator}, 0))"
    return f"try_cast(({unscaled})::decimal(30,0) * {10**-scale:.{scale}f} AS decimal({precision},{scale}))"


def positive_ratio_sql(
    numerator: str, denominator: str, scale: int, precision: int = 10
) -> str:
    return f"if({numerator} > 0 AND {denominator} > 0, {divide_sql(numerator, denominator, scale, precision)}, NULL)"


def mean_sql(value: str, precision: int = 12) -> str:
    return divide_sql(f"sum({value})", f"count({value})", 2, precision)


def price_stats_sql(value: str = "price_gbp") -> str:
    return f"{mean_sql(value)} AS avg_price_gbp, min({value}) AS min_price_gbp, max({value}) AS max_price_gbp"


VALUE_SCORE = positive_ratio_sql("range_miles", "price_gbp", 4)
PLAUSIBLE_OFFER_FILTER = (
    "price_gbp BETWEEN 10000 AND 100000 AND range_miles BETWEEN 1 AND 500"
)
LATEST_FIRST = "ORDER BY scraped_at DESC, record_id DESC"

FACTS = "(SELECT * FROM vehicle_specs JOIN vehicles USING (vehicle_id) JOIN manufacturers USING (manufacturer_id))"
RAW_OFFERS = f"""(
    SELECT id, {trim_sql("company")} AS company, {trim_sql("model")} AS model, {parse_price_sql()} AS price_gbp,
        {parse_number_sql("range_raw")} AS range_miles
    FROM bronze_listings
)"""
RECORDS = f"""(
    SELECT DISTINCT record_id, scraped_at, {strip_sql("company")} AS company, {strip_sql("model")} AS model,
        {parse_price_sql(strip_sql("price_raw"))} AS price_gbp, {parse_number_sql("range_raw")} AS range_miles
    FROM scraped_listings
)"""
OBSERVATIONS = (
    f"(SELECT * FROM {RECORDS} WHERE company IS NOT NULL AND model IS NOT NULL)"
)
LATEST_OBSERVATIONS = f"(FROM {OBSERVATIONS} QUALIFY row_number() OVER (PARTITION BY company, model {LATEST_FIRST}) = 1)"
