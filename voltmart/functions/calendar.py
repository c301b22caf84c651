"""Expressions that truncate wall-clock timestamps to calendar periods.

Timestamps are cast to dates first, because ``date_trunc`` depends on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from voltmart.functions.text import ColumnOrName, as_column


def day_of(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday that starts the week."""
    return F.trunc(day_of(timestamp), "week")


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the month."""
    return F.trunc(day_of(timestamp), "month")
