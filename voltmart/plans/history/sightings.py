"""Convert scraped records to sightings, the timestamped vehicle observations used by the history jobs."""

from pyspark.sql import Column, DataFrame

from voltmart.functions.parsing import price
from voltmart.functions.text import ColumnOrName, stripped
from voltmart.operators.projection import with_pushdown_barrier
from voltmart.operators.ranking import latest_rows
from voltmart.schemas import LISTING_KEY, RECENCY


def select_with_listing_key(df: DataFrame, *extra_columns: ColumnOrName) -> DataFrame:
    """Select the stripped company and model plus ``extra_columns``, dropping rows with an incomplete key."""
    key_columns = (stripped(name).alias(name) for name in LISTING_KEY)
    return with_pushdown_barrier(df.select(*key_columns, *extra_columns)).dropna(
        subset=LISTING_KEY
    )


def extract_sightings(records: DataFrame, *extra_columns: ColumnOrName) -> DataFrame:
    """Select the listing key, recency columns, ``price_gbp`` (null if unparseable) and ``extra_columns``."""
    return select_with_listing_key(records, *RECENCY, scraped_price(), *extra_columns)


def scraped_price() -> Column:
    return price(stripped("price_raw")).alias("price_gbp")


def latest_sightings(seen: DataFrame, *periods: str, **totals: Column) -> DataFrame:
    """Return each vehicle's latest sighting, overall or within ``periods``, by event time rather than arrival time."""
    return latest_rows(seen, [*LISTING_KEY, *periods], list(RECENCY), **totals)
