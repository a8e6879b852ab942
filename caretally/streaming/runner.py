"""Shared helpers for starting streaming queries with exactly-once writes.

Reports and log rows can arrive weeks late and must still be processed, so no job sets a watermark.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caretally.sources import paths
from caretally.sources.table import Table

_STATE_BUCKETS = 4096


def start(
    stream: DataFrame,
    target: Table,
    write_batch: Callable[[DataFrame, str], object],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Pass each micro-batch to ``write_batch``, checkpointing under the target table's location.

    ``write_batch`` must end with a single write to ``target`` using the given label. Spark replays
    the last batch after a restart, and the label shows whether that batch was already committed.

    With an ``interval`` such as '10 minutes', the query runs until stopped. Without one, it
    processes the available data and terminates, and the next run resumes from the checkpoint.
    """
    checkpoint_dir = f"{target.location}/_progress"
    has_batches = target.current().last_number("batch") >= 0
    if has_batches and not paths.glob(target.spark, checkpoint_dir, "offsets/*"):
        # Batch IDs would restart at 0, and new rows would be skipped as already written.
        raise FileNotFoundError(
            f"A stream has written to this table, but {checkpoint_dir} is gone."
        )

    def write_once(batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch{batch_id}"
        if target.has_write(label):
            # Stateful operators only commit their state when the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_df, label)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(write_once)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Emit each distinct key once, in its first batch, with ``agg_exprs`` computed over that batch.

    ``dropDuplicates`` would send every duplicate of a hot key to one task, whereas partial
    aggregation reduces them before the shuffle. Requires the 'update' output mode, which emits the
    keys in the current batch: a key is new if it has only been seen at one batch timestamp.
    """
    batch_time = F.col("batch_time")
    return (
        stream.withColumn("batch_time", F.current_timestamp())
        .groupBy(*keys)
        .agg((F.min(batch_time) == F.max(batch_time)).alias("is_new"), *agg_exprs)
        .filter("is_new")
        .drop("is_new")
    )


def without_copies(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by key in 'append' mode, as required for stream-stream joins.

    A first pass deduplicates within buckets of input partitions, so at most one row per key and
    bucket reaches the task that performs the final deduplication.
    """
    salted_df = stream.withColumn("slice", F.spark_partition_id() % _STATE_BUCKETS)
    return (
        salted_df.dropDuplicates([*keys, "slice"])
        .drop("slice")
        .dropDuplicates(list(keys))
    )


def increment_counters(
    table: Table, increments_df: DataFrame, key: str, label: str
) -> None:
    """Add increments to a small counter table with one row per ``key``."""
    counters = [F.sum(name).alias(name) for name in table.schema.names if name != key]
    table.replace(
        table.read().unionByName(increments_df).groupBy(key).agg(*counters), label
    )
