"""Build the revision history (SCD Type 2) of figures that are published repeatedly."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from caretally.functions.periods import truncate_to_minute
from caretally.operators.revisions import MEASURE_KEY, extract_reported_values
from caretally.operators.scaling import join_null_safe, route_hot_keys, sum_before
from caretally.schemas import TOTAL


def revision_history(half_rows: DataFrame) -> DataFrame:
    """Return every version of each revised figure, with its validity interval.

    A new version starts whenever a load's value differs from the previous one. Rows with the same
    key and load timestamp are deduplicated, keeping the one with the lowest ``half_id``.
    """
    figures = extract_reported_values(half_rows)
    return route_hot_keys(
        figures, MEASURE_KEY, ordinary=_build_versions, hot=_build_versions_by_minute
    )


def _build_versions(figures: DataFrame) -> DataFrame:
    measure_window = Window.partitionBy(*MEASURE_KEY).orderBy("loaded_at", "half_id")
    return (
        figures.withColumn("previous_time", F.lag("loaded_at").over(measure_window))
        .filter(~F.col("loaded_at").eqNullSafe(F.col("previous_time")))
        .withColumn("previous", F.lag("value").over(measure_window))
        .filter(~F.col("value").eqNullSafe(F.col("previous")))
        .select(
            *MEASURE_KEY,
            F.row_number().over(measure_window).alias("version"),
            "value",
            (F.col("value") - F.col("previous")).cast(TOTAL).alias("delta"),
            F.col("loaded_at").alias("valid_from"),
            F.lead("loaded_at").over(measure_window).alias("valid_to"),
        )
        .filter((F.col("version") > 1) | F.col("valid_to").isNotNull())
    )


def _build_versions_by_minute(figures: DataFrame) -> DataFrame:
    """Build the same versions for hot keys, avoiding a window over all of a figure's loads.

    Loads are sorted within one-minute buckets, then linked through one summary row per bucket.
    """
    runs = _collapse_runs_within_minutes(figures)
    previous_value = F.coalesce("previous", "value_before")
    version = F.col("versions_before") + F.row_number().over(_minute_window())
    next_change_in_minute = F.lead("valid_from").over(_minute_window())
    return (
        join_null_safe(runs, _link_minutes(runs), (*MEASURE_KEY, "minute"))
        .filter(~F.col("value").eqNullSafe(previous_value))
        .select(
            *MEASURE_KEY,
            version.cast("int").alias("version"),
            "value",
            (F.col("value") - previous_value).cast(TOTAL).alias("delta"),
            "valid_from",
            F.coalesce(next_change_in_minute, "next_change").alias("valid_to"),
        )
    )


def _minute_window() -> WindowSpec:
    return Window.partitionBy(*MEASURE_KEY, "minute").orderBy("valid_from")


def _collapse_runs_within_minutes(figures: DataFrame) -> DataFrame:
    """Deduplicate consecutive equal values per figure and minute, keeping the earliest load."""
    return (
        figures.groupBy(*MEASURE_KEY, F.col("loaded_at").alias("valid_from"))
        .agg(F.min_by("value", "half_id").alias("value"))
        .withColumn("minute", truncate_to_minute(F.col("valid_from")))
        .withColumn("previous", F.lag("value").over(_minute_window()))
        .filter(~F.col("value").eqNullSafe(F.col("previous")))
    )


def _link_minutes(runs: DataFrame) -> DataFrame:
    """Return the previous value, prior version count and next change time per minute bucket.

    Only buckets in which a revised figure starts a version are included.
    """
    later_run_start = F.when(F.col("previous").isNotNull(), F.col("valid_from"))
    minute_stats = runs.groupBy(*MEASURE_KEY, "minute").agg(
        F.min_by("value", "valid_from").alias("first_value"),
        F.max_by("value", "valid_from").alias("last_value"),
        F.min("valid_from").alias("first_run"),
        F.min(later_run_start).alias("second_run"),
        F.count(later_run_start).alias("later_runs"),
    )
    measure_window = Window.partitionBy(*MEASURE_KEY).orderBy("minute")
    first_value_changed = ~F.col("first_value").eqNullSafe(F.col("value_before"))
    n_versions = F.col("later_runs") + first_value_changed.cast("int")
    first_change = F.when(first_value_changed, F.col("first_run")).otherwise(
        F.col("second_run")
    )
    return (
        minute_stats.withColumn(
            "value_before", F.lag("last_value").over(measure_window)
        )
        .filter(n_versions > 0)
        .withColumns(
            {
                "versions_before": sum_before(n_versions, measure_window),
                "next_change": F.lead(first_change).over(measure_window),
            }
        )
        .filter(
            (F.col("versions_before") + n_versions > 1)
            | F.col("next_change").isNotNull()
        )
        .select(
            *MEASURE_KEY, "minute", "value_before", "versions_before", "next_change"
        )
    )
