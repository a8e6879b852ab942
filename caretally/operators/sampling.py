"""Deterministic uniform sampling with an exact sample size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caretally.operators.scaling import sum_before

SEED = 42

_TIERS_PER_DOUBLING = 4


def sample_rows(
    df: DataFrame, size: int, seed: int = SEED, identity: Sequence[str] = ("fact_id",)
) -> DataFrame:
    """Sample ``size`` rows without replacement, or return all rows if there are fewer.

    The rows with the lowest seeded hashes of their ``identity`` columns are selected, so the sample
    does not depend on row order, partitioning or task retries.

    A plain top-k would send ``size`` rows from every partition to one task. Instead, the hashes are
    first counted in about 250 log-scale buckets to find a threshold that keeps enough rows with
    little excess.
    """
    row_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *identity), 1)
    bucket = F.floor(F.log2(row_hash + F.lit(1.0)) * _TIERS_PER_DOUBLING)
    max_bucket = (
        df.groupBy(bucket.alias("tier"))
        .count()
        .withColumn("drawn_before", sum_before("count", Window.orderBy("tier")))
        .filter(F.col("drawn_before") < size)
        .agg(F.max("tier"))
    )
    return (
        df.filter(bucket <= max_bucket.scalar())
        .orderBy(row_hash, *identity)
        .limit(size)
    )
