"""Streaming jobs over the download log: hourly health metrics and months with both reports fetched.

Response bodies are classified and dropped before any shuffle, so the state holds only a few values
per response.
"""

from datetime import timedelta
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caretally.functions.periods import hour_start
from caretally.operators.responses import OK, VERDICTS, with_verdicts
from caretally.schemas import AMOUNT, QUANTITY
from caretally.sources.table import Table
from caretally.streaming.runner import (
    increment_counters,
    deduplicate_stream,
    start,
    without_copies,
)

MAX_PAIR_GAP = timedelta(hours=24)
PAIR_BUCKETS = 4

_FETCH_HEALTH_SCHEMA = (
    "hour_start timestamp_ntz, n_attempts long, n_retries long, "
    + ", ".join(f"n_{verdict} long" for verdict in VERDICTS)
)
_REPORT_PAIRS_SCHEMA = (
    "feed_id long, period string, quantity_response_id long, amount_response_id long, "
    "ready_at timestamp_ntz"
)


def open_fetch_health_table(spark: SparkSession, location: str) -> Table:
    """Open the fetch health table, which has one row of counts per hour."""
    return Table(spark, location, _FETCH_HEALTH_SCHEMA)


def stream_fetch_health(
    responses: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain hourly counts of attempts, retries and verdicts over deduplicated responses."""
    table = open_fetch_health_table(responses.sparkSession, location)
    classified_df = with_verdicts(responses).withColumn(
        "hour_start", hour_start(F.col("fetched_at"))
    )
    deduplicated_df = deduplicate_stream(
        classified_df, ["response_id", "hour_start", "attempt", "verdict"]
    )

    def update_counts(batch_df: DataFrame, label: str) -> None:
        increments = batch_df.groupBy("hour_start").agg(
            F.count("*").alias("n_attempts"),
            F.count_if(F.col("attempt") > 1).alias("n_retries"),
            *[
                F.count_if(F.col("verdict") == name).alias(f"n_{name}")
                for name in VERDICTS
            ],
        )
        increment_counters(table, increments, "hour_start", label)

    return start(deduplicated_df, table, update_counts, interval, output_mode="update")


def open_report_pairs_table(spark: SparkSession, location: str) -> Table:
    """Open the report pairs table, which has one row per pair of downloads."""
    return Table(spark, location, _REPORT_PAIRS_SCHEMA)


def pair_downloads(
    valid_responses: DataFrame,
    max_gap: timedelta = MAX_PAIR_GAP,
    lots: int = PAIR_BUCKETS,
) -> DataFrame:
    """Join the quantity and amount downloads for a feed and month fetched within ``max_gap``.

    ``valid_responses`` is a batch or streaming DataFrame, and is deduplicated before the join. The
    day is part of the join key, so a response is compared only with those fetched around the same
    time. Each side is also salted into ``lots`` buckets, with a separate join key for every pair of
    buckets. This spreads a skewed day over ``lots * lots`` keys, using ``lots`` times the state.
    """

    def build_join_side(measure: str, other_measure: str) -> DataFrame:
        return (
            valid_responses.filter(F.col("measure") == measure)
            .select("feed_id", "period", "response_id", "fetched_at")
            .transform(without_copies, ["response_id"])
            .withColumn("day", F.col("fetched_at").cast("date"))
            .withColumn(
                f"{measure}_lot", F.pmod(F.xxhash64("response_id"), lots).cast("int")
            )
            .withColumn(f"{other_measure}_lot", F.explode(F.lit(list(range(lots)))))
            .withColumnsRenamed(
                {"response_id": f"{measure}_response_id", "fetched_at": measure}
            )
        )

    max_gap_days = ceil(max_gap / timedelta(days=1))
    candidate_days = F.explode(
        F.sequence(F.date_sub("day", max_gap_days), F.date_add("day", max_gap_days))
    )
    join_keys = ["feed_id", "period", "day", f"{QUANTITY}_lot", f"{AMOUNT}_lot"]
    return (
        build_join_side(QUANTITY, AMOUNT)
        .withColumn("day", candidate_days)
        .join(build_join_side(AMOUNT, QUANTITY), join_keys)
        .filter(F.abs(F.col(QUANTITY) - F.col(AMOUNT)) <= max_gap)
        .withColumn("ready_at", F.greatest(QUANTITY, AMOUNT))
        .select(
            "feed_id",
            "period",
            "quantity_response_id",
            "amount_response_id",
            "ready_at",
        )
    )


def stream_report_pairs(
    responses: DataFrame,
    location: str,
    interval: str | None = None,
    max_gap: timedelta = MAX_PAIR_GAP,
    lots: int = PAIR_BUCKETS,
) -> StreamingQuery:
    """Record each month's pairs of valid quantity and amount downloads fetched within ``max_gap``.

    The checkpointed state depends on ``max_gap`` and ``lots``, so they must not change on restart.
    """
    table = open_report_pairs_table(responses.sparkSession, location)
    valid_responses = with_verdicts(responses).filter(F.col("verdict") == OK)

    def append_batch(batch_df: DataFrame, label: str) -> None:
        table.append(batch_df, label)
        table.compact()

    return start(
        pair_downloads(valid_responses, max_gap, lots), table, append_batch, interval
    )
