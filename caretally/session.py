"""Spark session defaults and the shared checkpoint directory for intermediate results."""

import re
import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# These must be set before the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Let Spark delete a DataFrame's checkpoint once the DataFrame is no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Large enough to cache the generated code of all dashboard queries in a long-lived session.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# These apply unless overridden by the cluster or the caller.
DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Reports are small and facts compress well, so the cost per byte is higher than Spark assumes.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Writes are clustered by month, so a task needs few open files and no sort.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Streaming state never expires, so keep it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# About 500,000 facts per task, as Parquet or as shuffle data. Small files still share a task.
TASK_SIZE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": 4 * 1024 * 1024,
    "spark.sql.files.openCostInBytes": 256 * 1024,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 * 1024 * 1024,
}

# The initial number of shuffle partitions, before AQE coalesces the small ones.
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Per session: the number of jobs currently inside ``small_tasks``, and the original settings.
_ACTIVE_OVERRIDES: dict[SparkSession, tuple[int, dict[str, str | None]]] = {}
_ACTIVE_OVERRIDES_LOCK = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session tuned for this library. If ``master`` is omitted, the launcher sets it.

    The tuning does not affect results, so any other session works too.
    """
    builder = SparkSession.builder.appName("caretally")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for name, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@contextmanager
def small_tasks(spark: SparkSession, n_partitions: int = 1) -> Iterator[None]:
    """Temporarily cap task sizes at ``TASK_SIZE_SETTINGS``, keeping any lower session limits.

    Facts expand to 30 times their stored size or more when sorted or grouped. Spark never splits
    the partitions of an aggregation, so shuffles start with at least ``n_partitions``. Threads may
    share the session: its original settings are restored when the last one exits the context.
    """
    with _ACTIVE_OVERRIDES_LOCK:
        n_jobs, original_settings = _ACTIVE_OVERRIDES.get(spark, (0, {}))
        for name, value in _get_small_task_settings(spark, n_partitions).items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)
        _ACTIVE_OVERRIDES[spark] = (n_jobs + 1, original_settings)
    try:
        yield
    finally:
        with _ACTIVE_OVERRIDES_LOCK:
            n_jobs, original_settings = _ACTIVE_OVERRIDES.pop(spark)
            if n_jobs > 1:
                _ACTIVE_OVERRIDES[spark] = (n_jobs - 1, original_settings)
            else:
                _restore_settings(spark, original_settings)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's own folder under ``spark.checkpoint.dir``.

    A local session without that setting is given a temporary folder. A cluster has to name one,
    because every executor must reach it and it has to outlive any of them.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        shared_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not shared_dir and context.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        context.setCheckpointDir(shared_dir or tempfile.mkdtemp(prefix="caretally-"))
    return context.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def _get_small_task_settings(spark: SparkSession, n_partitions: int) -> dict[str, str]:
    def is_within_limit(name: str, limit: int) -> bool:
        size = re.fullmatch(
            r"(\d+)([kmg]?)b?", (spark.conf.get(name, None) or "").strip().lower()
        )
        return (
            bool(size)
            and int(size[1]) * 1024 ** ("", "k", "m", "g").index(size[2]) <= limit
        )

    sizes = {
        name: str(limit)
        for name, limit in TASK_SIZE_SETTINGS.items()
        if not is_within_limit(name, limit)
    }
    n_configured = spark.conf.get(
        _INITIAL_PARTITIONS_KEY, spark.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        sizes | {_INITIAL_PARTITIONS_KEY: str(n_partitions)}
        if n_partitions > int(n_configured)
        else sizes
    )


def _restore_settings(spark: SparkSession, settings: Mapping[str, str | None]) -> None:
    for name, value in settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
