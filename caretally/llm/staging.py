"""Helpers for multi-stage operators that materialize intermediate results."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretally.session import new_scratch_dir


@contextmanager
def changed_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark session config, restoring it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def shuffle_file_cleanup(spark: SparkSession):
    """Enable shuffle file cleanup after each step. Materialized results never need those files."""
    return changed_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def stage_as_parquet(df: DataFrame, label: str) -> DataFrame:
    """Stage a DataFrame in shared scratch storage as Parquet, far smaller than a checkpoint."""
    staging_dir = new_scratch_dir(df.sparkSession, label)
    df.write.parquet(staging_dir)
    return df.sparkSession.read.schema(df.schema).parquet(staging_dir)


def get_hot_keys(
    counts_df: DataFrame, count_col: str, limit: int
) -> tuple[DataFrame, bool]:
    """Return up to ``limit`` rows with the highest positive counts, and whether all rows fit.

    Broadcasting these rows removes the hot keys from the join with the remaining rows. The cutoff
    comes from a histogram of the counts, which avoids sorting the data.
    """
    bucket = F.floor(8 * F.log2(count_col))
    for value, n_rows in sorted(
        counts_df.groupBy(bucket).count().collect(), reverse=True
    ):
        if (limit := limit - n_rows) < 0:
            return counts_df.filter(bucket > value), False
    return counts_df, True
