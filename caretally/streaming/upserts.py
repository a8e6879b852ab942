"""Parquet upserts whose cost scales with the batch size rather than the table size."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretally.operators.scaling import broadcast_if_small, join_null_safe
from caretally.sources.table import Part, Table

# Compact partitions once their deltas reach this fraction of their size, or this many writes each.
REWRITE_SHARE = 0.1
_MAX_PENDING_WRITES = 100

# Approximate size of a stored row. Only affects when compaction is triggered.
_ROW_BYTES = 16


@dataclass(frozen=True)
class UpsertTable:
    """A period-partitioned table with one row per ``key``. ``merge`` reduces rows to one per key.

    Parquet files are immutable, and a monthly partition is far too large to rewrite for every
    small batch. Small changes are therefore appended as deltas and merged on read, until enough
    accumulate to justify compaction.
    """

    table: Table
    key: Sequence[str]
    merge: Callable[[DataFrame], DataFrame]

    def upsert(self, df: DataFrame, label: str = "") -> None:
        """Merge rows into the table in a single write."""
        version = self.table.version()
        period_counts = dict(df.groupBy("period").count().collect())
        base_parts, delta_parts = self._parts(period_counts)
        delta_bytes = (
            _total_bytes(delta_parts) + sum(period_counts.values()) * _ROW_BYTES
        )
        is_large_delta = delta_bytes >= REWRITE_SHARE * _total_bytes(base_parts)
        if is_large_delta or len(delta_parts) >= _MAX_PENDING_WRITES * len(base_parts):
            existing_df = self.table.read_parts(base_parts + delta_parts)
            self.table.replace_periods(
                self.merge(existing_df.unionByName(df)), label, version
            )
        else:
            self.table.append(self.merge(df), label, based_on=version)

    def lookup(self, df: DataFrame) -> DataFrame:
        """Return the current row for each key in ``df``, using a single scan.

        Files are sorted by municipality, so a batch with few of them skips most of each partition.
        """
        name_col = F.col("municipality")
        periods, min_name, max_name = df.agg(
            F.collect_set("period"), F.min(name_col), F.max(name_col)
        ).first()
        pruned_df = self.table.read(periods).filter(
            name_col.between(min_name, max_name)
        )
        keys_df = broadcast_if_small(df.select(*self.key).distinct())
        return self.merge(join_null_safe(pruned_df, keys_df, self.key, "semi"))

    def read(self, periods: Collection[str] | None = None) -> DataFrame:
        """Return the current row for each key, merging only the keys with pending deltas."""
        base_parts, delta_parts = self._parts(periods)
        base_df = self.table.read_parts(base_parts)
        if not delta_parts:
            return base_df
        delta_df = self.table.read_parts(delta_parts)
        keys_df = broadcast_if_small(delta_df.select(*self.key).distinct())
        changed_df = join_null_safe(base_df, keys_df, self.key, "semi").union(delta_df)
        return join_null_safe(base_df, keys_df, self.key, "anti").union(
            self.merge(changed_df)
        )

    def _parts(self, periods: Collection[str] | None) -> tuple[list[Part], list[Part]]:
        """Return the base parts (the oldest per period) and the delta parts appended since."""
        newest_first = self.table.parts(periods)
        oldest = {part.period: part for part in newest_first}
        return list(oldest.values()), [
            part for part in newest_first if part != oldest[part.period]
        ]


def _total_bytes(parts: list[Part]) -> int:
    return sum(part.n_bytes for part in parts)
