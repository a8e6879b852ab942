"""Deduplicate and merge rows by key, giving precedence to the earliest row.

Quantities and amounts are loaded from separate reports, and a report may be loaded twice. Summing
would double-count duplicates, so a merge selects values instead. A window would send all rows of a
hot key to one task, so hot keys are always aggregated first to benefit from map-side aggregation.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from caretally.functions.measures import or_zero
from caretally.operators.dealing import TASK_ROWS, repartition_by_month
from caretally.operators.scaling import (
    find_hot_buckets,
    join_null_safe,
    key_bucket,
    route_hot_buckets,
    route_hot_keys,
)
from caretally.schemas import FACT_KEY, MEASURES

BACKFILL_COLUMNS = {measure: f"{measure}_donor" for measure in MEASURES}

MUNICIPALITY_MONTH_KEY = tuple(name for name in FACT_KEY if name != "subgroup")

# Number of salt buckets for a hot key when all of its rows must be kept.
_SALT_BUCKETS = 4096

# Keys with more rows than this are pre-aggregated before repartitioning by month.
MAX_KEY_ROWS = TASK_ROWS // 2


def _first_row(rows: DataFrame, order: Sequence[str], exclude: Sequence[str]) -> Column:
    other_cols = [name for name in rows.columns if name not in (*order, *exclude)]
    return F.min(F.struct(*order, *other_cols)).alias("first")


def dedup_keep_first(
    rows: DataFrame, order: Sequence[str], key: Sequence[str] = FACT_KEY
) -> DataFrame:
    """Deduplicate by ``key``, keeping the first row by the ``order`` columns unchanged."""
    first_rows = rows.groupBy(*key).agg(_first_row(rows, order, exclude=key))
    return first_rows.select(*key, "first.*").select(rows.columns)


def with_backfill_candidates(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add a backfill candidate per positive measure: a struct of ``order`` columns and value."""
    return rows.withColumns(
        {
            candidate_col: F.when(F.col(measure) > 0, F.struct(*order, measure))
            for measure, candidate_col in BACKFILL_COLUMNS.items()
        }
    )


def merge_with_backfill_candidates(
    rows: DataFrame, order: Sequence[str], key: Sequence[str] = FACT_KEY
) -> DataFrame:
    """Merge ``with_backfill_candidates`` output, keeping the candidates for incremental merges.

    A positive value in the first row is already the key's earliest candidate. Only negative values
    therefore need to come from the first row, and late-arriving rows still merge correctly.
    """
    merged = rows.groupBy(*key).agg(
        _first_row(rows, order, exclude=(*key, *BACKFILL_COLUMNS.values())),
        *[
            F.min(candidate_col).alias(candidate_col)
            for candidate_col in BACKFILL_COLUMNS.values()
        ],
    )
    measure_exprs = {
        measure: F.when(F.col(measure) < 0, F.col(measure)).otherwise(
            or_zero(f"{candidate_col}.{measure}")
        )
        for measure, candidate_col in BACKFILL_COLUMNS.items()
    }
    return merged.select("*", "first.*").withColumns(measure_exprs).select(rows.columns)


def consolidate(
    rows: DataFrame, order: Sequence[str], key: Sequence[str] = FACT_KEY
) -> DataFrame:
    """Keep each key's first row, backfilling zeros and nulls with the earliest positive value.

    Equivalent to ``backfill_measures`` followed by ``dedup_keep_first``, in a single shuffle.
    """
    return merge_with_backfill_candidates(
        with_backfill_candidates(rows, order), order, key
    ).select(rows.columns)


def consolidate_by_month(
    rows: DataFrame, order: Sequence[str], slices: Mapping[str, int]
) -> DataFrame:
    """Merge rows as in ``consolidate``, with the output partitioned by month, ready for writing.

    A single shuffle splits each month by municipality into ``slices[period]`` partitions. Rows are
    counted first, and skewed municipalities are also partitioned by subgroup. Only keys exceeding
    ``MAX_KEY_ROWS`` are merged before that shuffle, which costs a second scan of all columns.
    """
    skewed_bucket_counts = find_hot_buckets(rows, MUNICIPALITY_MONTH_KEY)
    hot_key_buckets = []
    is_skewed = key_bucket(MUNICIPALITY_MONTH_KEY).isin(list(skewed_bucket_counts))
    if max(skewed_bucket_counts.values(), default=0) > MAX_KEY_ROWS:
        key_bucket_counts = find_hot_buckets(rows.filter(is_skewed), FACT_KEY)
        hot_key_buckets = [
            bucket
            for bucket, n_rows in key_bucket_counts.items()
            if n_rows > MAX_KEY_ROWS
        ]
    pre_aggregated = route_hot_buckets(
        rows,
        FACT_KEY,
        hot_key_buckets,
        lambda df: df,
        lambda df: consolidate(df, order),
    )
    partitioned = repartition_by_month(
        pre_aggregated,
        slices,
        *MUNICIPALITY_MONTH_KEY,
        F.when(is_skewed, F.col("subgroup")),
    )
    key_window = slice_key_window().orderBy(*order)
    unbounded_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def backfill(measure: str) -> Column:
        first_positive = F.first(F.when(F.col(measure) > 0, F.col(measure)), True).over(
            unbounded_window
        )
        return F.coalesce(F.nullif(measure, F.lit(0)), first_positive, F.lit(0))

    measure_exprs = {measure: backfill(measure) for measure in MEASURES}
    ranked = partitioned.withColumns(
        measure_exprs | {"arrival": F.row_number().over(key_window)}
    )
    return ranked.filter("arrival = 1").select(rows.columns)


def slice_key_window() -> WindowSpec:
    """Return a per-key window for rows partitioned by month and ``MUNICIPALITY_MONTH_KEY``."""
    # A leading hash makes the sort compare numbers, and clusters rows by municipality for the write.
    sort_prefix = F.shiftleft(F.xxhash64(*MUNICIPALITY_MONTH_KEY), 16).bitwiseOR(
        F.hash("subgroup").bitwiseAND(0xFFFF)
    )
    return Window.partitionBy(sort_prefix, "slice", *FACT_KEY)


def consolidate_measure(measure: str, row_id: str) -> Column:
    """Aggregate a measure as in ``consolidate``, ordering rows by the unique ``row_id`` column.

    The aggregation buffer is fixed-width, so a merge that aggregates no strings avoids a sort.
    """
    first_positive = F.min_by(measure, F.when(F.col(measure) > 0, F.col(row_id)))
    return F.coalesce(
        F.nullif(F.min_by(measure, row_id), F.lit(0)), first_positive, F.lit(0)
    ).alias(measure)


def backfill_measures(
    rows: DataFrame, order: Sequence[str], key: Sequence[str] = FACT_KEY
) -> DataFrame:
    """Replace zeros and nulls with the key's earliest positive value, keeping every row."""

    def with_earliest_candidates(candidates: DataFrame) -> DataFrame:
        key_window = Window.partitionBy(*key)
        return candidates.withColumns(
            {name: F.min(name).over(key_window) for name in BACKFILL_COLUMNS.values()}
        )

    def with_earliest_candidates_salted(candidates: DataFrame) -> DataFrame:
        # Run the window over one row per key and salt bucket, then join the results back.
        salted = candidates.withColumn(
            "salt", F.pmod(F.xxhash64(*order), F.lit(_SALT_BUCKETS))
        )
        candidate_aggs = [F.min(name).alias(name) for name in BACKFILL_COLUMNS.values()]
        earliest = with_earliest_candidates(
            salted.groupBy(*key, "salt").agg(*candidate_aggs)
        )
        return join_null_safe(
            salted.drop(*BACKFILL_COLUMNS.values()), earliest, (*key, "salt")
        ).drop("salt")

    measure_exprs = {
        measure: F.coalesce(
            F.nullif(measure, F.lit(0)), f"{candidate_col}.{measure}", F.lit(0)
        )
        for measure, candidate_col in BACKFILL_COLUMNS.items()
    }
    candidates = with_backfill_candidates(rows, order)
    matched = route_hot_keys(
        candidates,
        key,
        ordinary=with_earliest_candidates,
        hot=with_earliest_candidates_salted,
    )
    return matched.withColumns(measure_exprs).select(rows.columns)
