"""Building blocks that keep joins, windows and reused results safe on large, skewed tables."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from caretally.session import get_checkpoint_dir

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
_FIXED_FIELD_BYTES = 24

# A key with fewer rows is never worth splitting, however small the table.
MIN_HOT_ROWS = 20_000
_KEY_BUCKETS = 65_536


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def fits_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Return whether a materialized DataFrame's estimated size is within the broadcast limit."""
    row_bytes = F.lit(_FIXED_FIELD_BYTES * len(df.columns))
    for field in df.schema:
        if not isinstance(field.dataType, NumericType):
            row_bytes += F.coalesce(
                F.octet_length(F.col(field.name).cast("string")), F.lit(0)
            )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize a DataFrame and add a broadcast hint if it is small enough.

    Spark does not know the size of an aggregate at planning time, so it would shuffle the large
    side of a join before finding out. Above ``max_bytes`` the join remains a shuffle join and
    relies on Spark to split skewed partitions.
    """
    materialized_df = materialize(df)
    return (
        F.broadcast(materialized_df)
        if fits_broadcast(materialized_df, max_bytes)
        else materialized_df
    )


def null_safe_key_condition(left: Column, right: Column) -> Column:
    """Build a null-safe join condition for two structs of key columns.

    Spark's null-safe equality expands each column into two join keys. This condition shuffles,
    sorts and probes on a single hash, and compares the full keys only when the hashes match.
    """
    return (F.xxhash64(left) == F.xxhash64(right)) & left.between(right, right)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the left side's key columns."""
    join_key = F.struct(*keys)
    keyed_right = right.withColumn("right_key", join_key).drop(*keys)
    return left.join(
        keyed_right, null_safe_key_condition(join_key, F.col("right_key")), how
    ).drop("right_key")


def shuffle_join_null_safe(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    num_partitions: int,
    how: str = "inner",
) -> DataFrame:
    """Run a null-safe sort-merge join of two large inputs in ``num_partitions`` or more partitions.

    Neither side is broadcast, because Spark can underestimate the size of stored facts and run an
    executor out of memory.
    """
    repartitioned_left = left.repartition(num_partitions, F.xxhash64(F.struct(*keys)))
    return join_null_safe(repartitioned_left.hint("merge"), right, keys, how)


def route_hot_keys(
    df: DataFrame,
    key: Sequence[str],
    ordinary: Callable[[DataFrame], DataFrame],
    hot: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``hot`` to skewed keys and ``ordinary`` to the rest, and union the results.

    The two transformations must be equivalent. ``ordinary`` may process all rows of a key in one
    task, while ``hot`` splits keys across tasks at the cost of extra shuffles.
    """
    return route_hot_buckets(df, key, find_hot_buckets(df, key), ordinary, hot)


def key_bucket(key: Sequence[str]) -> Column:
    """Hash each key into one of a fixed number of buckets."""
    return F.pmod(F.xxhash64(*key), F.lit(_KEY_BUCKETS))


def find_hot_buckets(df: DataFrame, key: Sequence[str]) -> dict[int, int]:
    """Return the row count of each skewed ``key_bucket``.

    A bucket is skewed if it exceeds twice the mean bucket size by more than ``MIN_HOT_ROWS``.
    """
    mean_bucket_size = F.sum("count").over(Window.partitionBy()) / _KEY_BUCKETS
    hot_buckets = (
        df.groupBy(key_bucket(key).alias("bucket"))
        .count()
        .withColumn("is_hot", F.col("count") > 2 * mean_bucket_size + MIN_HOT_ROWS)
        .filter("is_hot")
        .collect()
    )
    return {row["bucket"]: row["count"] for row in hot_buckets}


def route_hot_buckets(
    df: DataFrame,
    key: Sequence[str],
    hot_buckets: Collection[int],
    ordinary: Callable[[DataFrame], DataFrame],
    hot: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Route rows like ``route_hot_keys``, treating the keys in ``hot_buckets`` as skewed."""
    if not hot_buckets:
        return ordinary(df)
    is_hot = key_bucket(key).isin(list(hot_buckets))
    return ordinary(df.filter(~is_hot)).unionByName(hot(df.filter(is_hot)))


def sum_before(value: Column | str, window: WindowSpec) -> Column:
    """Return the running sum of ``value`` over an ordered window, excluding the current row."""
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(preceding_window), F.lit(0))


def with_position(
    summary_df: DataFrame, order_by: Sequence[Column | str], within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number to a summary as ``position``.

    Each ``within`` group is processed by a single task, so use this for small aggregates (such as
    one row per month or state), not for fact tables.
    """
    window = Window.partitionBy(*within).orderBy(*order_by)
    return summary_df.withColumn("position", F.row_number().over(window))


def numbered(df: DataFrame, order_by: Sequence[str], within: str) -> DataFrame:
    """Add a 1-based row number per group as ``position``, for groups of any size.

    Rows are range-partitioned and sorted, then offset by the group's row count in the preceding
    partitions.
    """
    partitioned_df = df.repartitionByRange(within, *order_by).sortWithinPartitions(
        within, *order_by
    )
    # Range boundaries are sampled, so materialize the partitions before reading them twice.
    position_columns = {
        "range": F.spark_partition_id(),
        "position": F.monotonically_increasing_id(),
    }
    partitioned_df = materialize(partitioned_df.withColumns(position_columns))
    preceding_count = sum_before("size", Window.partitionBy(within).orderBy("range"))
    offsets_df = (
        partitioned_df.groupBy(within, "range")
        .agg(F.count("*").alias("size"), F.min("position").alias("first"))
        .select(within, "range", (preceding_count + 1 - F.col("first")).alias("shift"))
    )
    joined_df = join_null_safe(
        partitioned_df, broadcast_if_small(offsets_df), [within, "range"]
    )
    return joined_df.withColumn("position", F.col("position") + F.col("shift")).drop(
        "range", "shift"
    )


def top(
    df: DataFrame, n: int, order_by: Sequence[Column | str], within: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` rows, overall or per group, with their row number as ``position``.

    In both cases Spark applies the limit to each input partition before the shuffle.
    """
    if within:
        return with_position(df, order_by, within).filter(F.col("position") <= n)
    return with_position(df.orderBy(*order_by).limit(n), order_by)
