"""Expressions that parse numbers from scraped text.

Values that are malformed or overflow the target type become null, regardless of ANSI mode.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from voltmart.functions.text import ColumnOrName
from voltmart.schemas import SPEC_MEASURES

PriceParser = Callable[[ColumnOrName], Column]

# Maps each typed spec column, except the price, to its raw source column.
SPEC_SOURCE_COLUMNS = {
    "range_miles": "range_raw",
    "efficiency_whpm": "efficiency",
    "weight_kg": "weight",
    "zero_to_sixty_sec": "zero_to_sixty",
    "one_stop_range_miles": "one_stop_range",
    "battery_kwh": "battery",
    "rapidcharge_kw": "rapidcharge",
    "towing_kg": "towing",
    "boot_space_liters": "boot_space",
    "price_per_mile": "price_range",
}


def _integer_part(text: ColumnOrName) -> Column:
    """Parse the integer part by truncating the string, since a decimal cast would round 7.9999999 up.

    If there are multiple decimal points, only the last is removed, so the cast returns null.
    """
    return F.concat(
        F.lit("0"), F.regexp_replace(text, r"[^0-9.]++|\.[^.]*+\z", "")
    ).try_cast("int")


def _if_matches(text: ColumnOrName, pattern: str, parsed: Column) -> Column:
    # Besides validating the input, this skips the cast for common malformed values, as failed casts are slow.
    return F.when(F.rlike(text, F.lit(pattern)), parsed)


def figure(text: ColumnOrName, data_type: str = "int") -> Column:
    """Parse a number after removing everything except digits and dots: ``'1,850.6 kg'`` becomes 1850.

    ``int`` truncates the fraction; a decimal type rounds it half up.
    """
    parsed = (
        _integer_part(text)
        if data_type == "int"
        else F.regexp_replace(text, "[^0-9.]+", "").try_cast(data_type)
    )
    return _if_matches(text, "[0-9]", parsed)


def price(text: ColumnOrName = "price_raw") -> Column:
    """Parse a plain price as whole pounds: ``'£45,995.50*'`` becomes 45995 and ``'£489/mo'`` becomes null."""
    return _if_matches(text, r"^[£, *.]*+[0-9][£, *.0-9]*+\z", _integer_part(text))


def digit_price(text: ColumnOrName = "price_raw") -> Column:
    """Parse all digits as one integer: ``'£45,995.50'`` becomes 4599550 and ``'£489/mo'`` becomes 489."""
    return _if_matches(
        text, "[0-9]", F.regexp_replace(text, "[^0-9]+", "").try_cast("int")
    )


def seats(text: ColumnOrName = "seat") -> Column:
    """Parse a numeric seat count, rounding half up: ``'4.5'`` becomes 5 and ``'5 seats'`` becomes null."""
    rounded = F.trim(text).try_cast("decimal(10,0)").try_cast("int")
    return _if_matches(
        text, r"^ *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++) *+\z", rounded
    )


def parse_spec_columns(price_parser: PriceParser = price) -> list[Column]:
    """Parse the eleven typed spec columns of a raw listing, in specs table order."""
    spec_columns = [
        figure(source, SPEC_MEASURES[name]).alias(name)
        for name, source in SPEC_SOURCE_COLUMNS.items()
    ]
    return [*spec_columns, price_parser("price_raw").alias("price_gbp")]
