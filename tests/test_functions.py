"""Test the column expressions against known examples and exact arithmetic."""

import re
import sys
from datetime import date
from decimal import Decimal
from fractions import Fraction
from itertools import product
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import Column

from tests import brute_force
from tests.awkward import COMBINING_ACUTE, INT_MAX
from tests.support import settings
from voltmart.functions.arithmetic import mean_from_sum, positive_ratio
from voltmart.functions.calendar import month_start, week_start
from voltmart.functions.categories import standard_class, standard_drivetrain
from voltmart.functions.metrics import metric
from voltmart.functions.parsing import digit_price, figure, price, seats
from voltmart.functions.text import (
    WHITE_SPACE,
    clean_cell,
    hash_columns,
    folded,
    stripped,
    trimmed,
)
from voltmart.schemas import conform_to_schema


@pytest.fixture(params=[True, False], ids=["ansi", "lenient"])
def evaluate(request, spark):
    """Yield a function that evaluates an expression over the given columns, with and without ANSI mode."""

    def evaluate_expression(expression: Column, **columns) -> list:
        df = spark.createDataFrame(
            pa.table({name: list(values) for name, values in columns.items()})
        )
        return [value for (value,) in df.coalesce(1).select(expression).collect()]

    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield evaluate_expression


def round_half_up(value: Fraction, scale: int, precision: int) -> Decimal | None:
    unscaled = int(abs(value) * 10**scale + Fraction(1, 2))
    return (
        Decimal(unscaled if value >= 0 else -unscaled).scaleb(-scale)
        if unscaled < 10**precision
        else None
    )


EXAMPLES = {
    figure: {
        "1,850.6 kg": 1850,
        "12 - 15 mi": 1215,
        "-5 kg": 5,
        "10. kg": 10,
        "approx. 245 mi": 0,
        "5e3": 53,
        "7.99999999999": 7,
        "1.2.3": None,
        ".": None,
        "": None,
        f"{INT_MAX}.9": INT_MAX,
        f"{INT_MAX + 1}": None,
    },
    price: {
        "£45,995.50": 45995,
        "£ 45 995*": 45995,
        "£0": 0,
        "£489/mo": None,
        "-£5": None,
        "£5\n": None,
        None: None,
    },
    digit_price: {
        "£45,995.50": 4599550,
        "£489/mo": 489,
        "TBA": None,
        "£45,995 - £50,000": None,
    },
    seats: {
        "5.0": 5,
        " 4.5 ": 5,
        "4.49": 4,
        "-2.5": -3,
        "5 seats": None,
        "1e1": None,
        f"{INT_MAX}.5": None,
    },
    standard_drivetrain: {
        " All Wheel Drive": "AWD",
        "Rare Wheel Drive": "RWD",
        "4x4 ": "4x4",
        " ": "",
        None: None,
    },
    standard_class: {
        "b": "compact",
        " N": "passenger van",
        "JC ": "JC",
        "": "",
        None: None,
    },
    trimmed: {" a b ": "a b", "\ta": "\ta", "  ": None},
    stripped: {f"{WHITE_SPACE}a b{WHITE_SPACE}": "a b", "£5 à": "£5 à", "\xa0": None},
    clean_cell: {
        "N/A": None,
        " N/A ": "N/A",
        "#N/A N/A": None,
        "none": "none",
        "\t007\n": "007",
        "": None,
    },
    folded: {
        "ÉCLAIR": "eclair",
        f"E{COMBINING_ACUTE}clair": "eclair",
        "ΟΔΌΣ": "οδος",
        "Łaß ﬁ": "łaß ﬁ",
        None: None,
    },
}


@pytest.mark.parametrize("function", EXAMPLES)
def test_function_matches_known_examples(evaluate, function):
    examples = EXAMPLES[function]
    assert dict(zip(examples, evaluate(function("text"), text=examples))) == examples


def test_numeric_parsing_matches_reference_on_all_short_strings(evaluate):
    texts = [
        "".join(characters)
        for length in range(6)
        for characters in product("095.,£ x", repeat=length)
    ]

    def parse_seconds(text: str) -> Decimal | None:
        is_parsable = brute_force.range_of(text) is not None
        return (
            round_half_up(Fraction(re.sub("[^0-9.]", "", text)), 2, 4)
            if is_parsable
            else None
        )

    assert evaluate(figure("text"), text=texts) == list(
        map(brute_force.range_of, texts)
    )
    assert evaluate(price("text"), text=texts) == list(map(brute_force.price_of, texts))
    assert evaluate(figure("text", "decimal(4,2)"), text=texts) == list(
        map(parse_seconds, texts)
    )


def test_metric_avoids_double_rounding(evaluate):
    operands = {
        "price_gbp": [29471, 26573],
        "battery_kwh": [Decimal("100.09"), Decimal("100.13")],
    }
    assert evaluate(metric("price_per_kwh"), **operands) == [
        Decimal("294.44"),
        Decimal("265.38"),
    ]


def test_ratios_and_means_are_exact(evaluate):
    rng = Random(3)
    numbers = [
        -200,
        -1,
        0,
        1,
        3,
        8,
        32,
        200,
        20_000,
        999_999,
        10**6,
        INT_MAX,
        *rng.sample(range(10**5), 60),
    ]
    pairs = list(product(numbers, numbers))
    numerators, denominators = zip(*pairs)

    ratios = [
        round_half_up(Fraction(num, denom), 4, 10) if min(num, denom) > 0 else None
        for num, denom in pairs
    ]
    assert (
        evaluate(
            positive_ratio("top", "bottom", 4), top=numerators, bottom=denominators
        )
        == ratios
    )
    means = [
        round_half_up(Fraction(num, denom), 2, 10) if denom > 0 else None
        for num, denom in pairs
    ]
    assert (
        evaluate(
            mean_from_sum("top", "bottom", 10), top=numerators, bottom=denominators
        )
        == means
    )


def test_mean_of_trillion_rows_does_not_overflow(evaluate):
    assert evaluate(
        mean_from_sum("total", "n"), total=[9 * 10**18 + 5 * 10**9], n=[10**12]
    ) == [Decimal("9000000.01")]


def test_whitespace_matches_unicode_definition():
    information_separators = set("\x1c\x1d\x1e\x1f")
    assert (
        set(WHITE_SPACE)
        == set(filter(str.isspace, map(chr, range(sys.maxunicode))))
        - information_separators
    )


def test_hash_columns_distinguishes_column_boundaries_and_nulls(evaluate):
    a, b = zip(
        ("ab", ""),
        ("a", "b"),
        ("ab", None),
        (None, "ab"),
        ('a","b', None),
        ("ab", "null"),
    )
    assert len(set(map(bytes, evaluate(hash_columns("a", "b"), a=a, b=b)))) == len(a)


def test_week_and_month_start_ignore_session_time_zone(spark):
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        sunday_night_df = spark.sql(
            "SELECT TIMESTAMP_NTZ '2025-08-31 23:59:59' AS time"
        )
        assert tuple(
            sunday_night_df.select(week_start("time"), month_start("time")).first()
        ) == (
            date(2025, 8, 25),
            date(2025, 8, 1),
        )


def test_conform_to_schema_reorders_casts_fills_and_drops_columns(spark):
    conformed_df = conform_to_schema(
        spark.sql("SELECT 'x' AS extra, 5 AS seat"),
        {"company": "string", "seat": "bigint"},
    )
    assert conformed_df.dtypes == [("company", "string"), ("seat", "bigint")]
    assert tuple(conformed_df.first()) == (None, 5)
