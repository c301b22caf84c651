"""Collapse each key's observations into SCD Type 2 versions or intervals of presence (spells)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltmart.functions.calendar import day_of
from voltmart.operators.numbering import partition_by_range
from voltmart.operators.ranking import latest_rows
from voltmart.operators.skew import HotKeys


def build_scd2_versions(
    df: DataFrame, keys: Sequence[str], time: str, tie_break: str, value: str
) -> DataFrame:
    """Build one SCD Type 2 row for each run of consecutive rows with the same ``value`` per key.

    Each row has ``version_no``, ``valid_from``, ``valid_to`` and ``sightings``. Input rows with the same key
    and time are deduplicated, keeping the greatest ``tie_break``. A regular key is sorted in one task.
    Hot keys are range-partitioned by time, and their runs are then merged across ranges.
    """
    df = df.select(*keys, time, tie_break, value)
    hot_keys = HotKeys.find(df, keys)
    if hot_keys is None:
        return _find_value_runs(df, keys, time, tie_break, value)
    tagged = hot_keys.with_slices(df)
    regular_rows = tagged.filter("slices = 1")
    hot_rows = tagged.filter("slices > 1").drop("slices")
    partitioned = partition_by_range(
        latest_rows(hot_rows, [*keys, time], [tie_break]), [*keys, time]
    )
    hot_versions = _merge_runs_across_ranges(
        _find_value_runs(partitioned, [*keys, "range_no"], time, tie_break, value),
        keys,
        value,
    )
    return _find_value_runs(regular_rows, keys, time, tie_break, value).unionByName(
        hot_versions
    )


def _find_value_runs(
    df: DataFrame, keys: Sequence[str], time: str, tie_break: str, value: str
) -> DataFrame:
    """Collapse consecutive equal values per key into versions. All windows share one shuffle and one sort."""
    window = Window.partitionBy(*keys).orderBy(time, tie_break)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    deduped = df.withColumn(
        "superseded", F.lead(time).over(window).eqNullSafe(F.col(time))
    ).filter("NOT superseded")
    run_starts = deduped.withColumns(
        {
            "repeats": F.lag(value).over(window).eqNullSafe(F.col(value)),
            "position": F.row_number().over(window),
            "end_position": F.count("*").over(unbounded_window) + 1,
        }
    ).filter("position = 1 OR NOT repeats")
    return run_starts.select(
        *keys,
        F.row_number().over(window).alias("version_no"),
        value,
        F.col(time).alias("valid_from"),
        F.lead(time).over(window).alias("valid_to"),
        (
            F.coalesce(F.lead("position").over(window), "end_position")
            - F.col("position")
        ).alias("sightings"),
    )


def _merge_runs_across_ranges(
    runs: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Renumber runs across ranges, merging a range's first run into the previous run if their values match."""
    ranges = runs.groupBy(*keys, "range_no").agg(
        F.count("*").alias("runs"),
        F.min("valid_from").alias("start"),
        F.min_by(value, "valid_from").alias("opening"),
        F.max_by(value, "valid_from").alias("closing"),
    )
    range_window = Window.partitionBy(*keys).orderBy("range_no")
    same_value = F.lag("closing").over(range_window).eqNullSafe(F.col("opening"))
    ranges = ranges.withColumn(
        "continued", (same_value & (F.row_number().over(range_window) > 1)).cast("int")
    )
    range_offsets = ranges.select(
        *keys,
        "range_no",
        (
            F.sum(F.col("runs") - F.col("continued")).over(range_window) - F.col("runs")
        ).alias("shift"),
        F.lead("start").over(range_window).alias("next_start"),
    )
    version_no = (F.col("version_no") + F.col("shift")).cast("int").alias("version_no")
    versions = runs.join(range_offsets, [*keys, "range_no"]).groupBy(
        *keys, version_no, value
    )
    return versions.agg(
        F.min("valid_from").alias("valid_from"),
        F.max_by(F.coalesce("valid_to", "next_start"), "valid_from").alias("valid_to"),
        F.sum("sightings").alias("sightings"),
    )


def merge_spells(spells: DataFrame, keys: Sequence[str], gap_days: int) -> DataFrame:
    """Merge each key's intervals (``first_seen``, ``last_seen``, ``sightings``) at most ``gap_days`` apart.

    Intervals that start in the same period of ``gap_days`` calendar days always merge. They are
    pre-aggregated, so the window processes one row per period regardless of how often the key was seen.
    """
    interval_aggs = (
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("sightings").alias("sightings"),
    )
    period = F.floor(F.unix_date(day_of("first_seen")) / gap_days).alias("period")
    periods = spells.groupBy(*keys, period).agg(*interval_aggs)

    window = Window.partitionBy(*keys).orderBy("period")
    prev_end = F.max("last_seen").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = periods.withColumn(
        "after_gap",
        F.col("first_seen") > prev_end + F.expr(f"INTERVAL {gap_days} DAYS"),
    )
    numbered = flagged.withColumn("spell_no", F.count_if("after_gap").over(window))
    return numbered.groupBy(*keys, "spell_no").agg(*interval_aggs).drop("spell_no")
