"""Pairs each row with the next row by id, without a single-partition window."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caretally.llm.batches import named


def with_successors(
    df: DataFrame, columns: Sequence[str], key: str = "doc_id"
) -> DataFrame:
    """Return each row's ``key`` and ``columns``, plus its successor's ``columns`` as ``next``.

    Rows are ordered by their integer key, wrapping around from last to first. Null keys sort last,
    and ties are broken by ``columns``. A single row is its own successor, and empty input gives
    empty output. Other columns are dropped.

    The rows are shuffled once, by key range. Each range starts at an existing key, and that
    boundary row is replicated to the end of the previous range, flagged as ``guest``.
    """
    position = F.coalesce(named(key).cast("long"), F.lit(2**63 - 1)).alias("position")
    values = F.struct(*map(named, columns)).alias("own")
    df = df.select(named(key).alias("key"), position, values)

    n_ranges = 8 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    probabilities = F.expr(
        f"array({', '.join(f'{n / n_ranges}D' for n in range(n_ranges))})"
    )
    quantiles = F.percentile_approx("position", probabilities, 10 * n_ranges)
    min_position, split_points = df.agg(F.min("position"), quantiles).first()
    starts = sorted({min_position or 0, *(split_points or ())})

    range_id = F.expr(_build_range_search_sql(starts, 0))
    is_boundary = F.expr(f"position IN ({', '.join(map(str, starts))})")
    replicated_df = df.withColumn(
        "guest", F.explode(F.sequence(F.lit(0), is_boundary.cast("int")))
    )
    replicated_df = replicated_df.withColumn(
        "range", F.pmod(range_id - F.col("guest"), F.lit(len(starts)))
    )
    window = Window.partitionBy("range").orderBy("guest", "position", "own")
    paired_df = replicated_df.withColumn("next", F.lead("own").over(window)).filter(
        "guest = 0"
    )
    return paired_df.select(F.col("key").alias(key), "own.*", "next")


def _build_range_search_sql(starts: list[int], offset: int) -> str:
    """Build a SQL binary search for the index of the last start at or before ``position``."""
    if len(starts) == 1:
        return str(offset)
    mid = len(starts) // 2
    lower = _build_range_search_sql(starts[:mid], offset)
    upper = _build_range_search_sql(starts[mid:], offset + mid)
    return f"if(position < {starts[mid]}, {lower}, {upper})"
