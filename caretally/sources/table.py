"""Versioned Parquet tables with atomic commits.

Overwriting Parquet in place loses the table if the job fails midway, and is impossible when the job
also reads the table. Each change therefore writes to its own directory, and is committed by creating
the next numbered version file, which lists the directories that make up the table::

    facts/write=000002-5f1c0e9a/period=2024-01/part-....parquet
    facts/_versions/000002.json

Committed files are never modified or deleted, so a DataFrame read earlier keeps its snapshot. If two
writers start from the same version, exactly one commits the next. The other fails with
``TableChanged``, unless it is an append that can safely commit on top of the new version.
"""

import json
import time
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Collection
from contextlib import suppress
from string import digits
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from caretally.session import small_tasks
from caretally.sources import paths

APPEND = "append"
REPLACE = "replace"
REPLACE_PERIODS = "periods"
REARRANGE = "rearrange"

# A period's small parts are compacted into one once there are this many.
MAX_SMALL_PARTS = 16
_SMALL_PART_BYTES = 32 * 1024 * 1024

# The placeholder Spark uses in directory names for an empty partition value.
_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# An append retries its commit for at most this long. After that its directory is considered orphaned.
PATIENCE_SECONDS = 24 * 60 * 60


class Layout(NamedTuple):
    """The sort order and writer options for a table partitioned by period.

    Rows are clustered by the first two columns of ``order``, which produces a few large files.
    Spark splits any group that is too large for one task.
    """

    order: tuple[str, ...] = ("period", "region", "state", "municipality")
    options: dict[str, str] = {}


class TableChanged(RuntimeError):
    """Another writer committed first. This write was not committed, and the job can be retried."""


class Part(NamedTuple):
    """A data directory in a table, with its period and its write's label and version number."""

    folder: str
    period: str | None
    label: str
    n_bytes: int
    number: int | None = None

    @property
    def write(self) -> str:
        """The directory shared by all parts of the same write."""
        return self.folder.partition("/")[0]


class Version(NamedTuple):
    """A commit's added and kept parts. ``labels`` has the latest label per prefix, e.g. 'batch7'."""

    number: int
    mode: str
    label: str
    added: list[Part]
    kept: list[Part]
    labels: dict[str, str]

    @property
    def parts(self) -> list[Part]:
        """The parts that make up the table at this version, newest first."""
        return self.added + self.kept

    def last_number(self, kind: str) -> int:
        """Return the number in the latest label with prefix ``kind`` (7 for 'batch7'), or -1."""
        return int(self.labels.get(kind, "-1").removeprefix(kind))


class Table:
    """A versioned Parquet table, optionally partitioned by ``period``.

    Rows are cast to ``schema`` on write. Nullable columns may be omitted. A null in a non-nullable
    column fails the write and leaves the table unchanged. Without a schema, rows are written
    as is.

    A write derived from the table's own rows passes the version it read as ``based_on``. Every
    write returns the version it committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | str | None = None,
        by_period: bool = False,
    ):
        self.spark = spark
        self.location = location
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.by_period = by_period
        self.after_write: Callable[[], None] | None = None

    def layout(self) -> Layout:
        """Return the file layout for new rows."""
        return Layout()

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return paths.exists(self.spark, self._version_file(0))

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._commit(Version(0, REARRANGE, "", [], [], {}))

    def read(self, periods: Collection[str] | None = None) -> DataFrame:
        """Read the current rows of all or the given periods. A missing table reads as empty."""
        return self.read_parts(self.parts(periods))

    def read_parts(self, parts: list[Part]) -> DataFrame:
        """Return the rows in the given ``parts``."""
        return self._scan(parts).drop("write")

    def read_write(self, write_dir: str) -> DataFrame:
        """Return all rows added by one write, including any that have since been replaced."""
        return self.read_parts([Part(write_dir, None, "", 0)])

    def append(
        self,
        df: DataFrame,
        label: str = "",
        clustered: bool = False,
        based_on: int | None = None,
        may_follow: Callable[[Version], bool] | None = None,
    ) -> Version:
        """Append rows. An empty append to a partitioned table skips the commit, avoiding conflicts.

        ``label`` is a prefix with an optional number that identifies this write later.
        ``clustered`` indicates that the caller has already clustered the rows by period.
        If ``may_follow`` accepts every concurrent commit, this write commits on top of them
        without rewriting its data.
        """
        return self._write(
            df, APPEND, label, based_on, lambda *_: False, clustered, may_follow
        )

    def replace(
        self,
        df: DataFrame,
        label: str = "",
        clustered: bool = False,
        based_on: int | None = None,
    ) -> Version:
        """Overwrite the entire table with ``df``."""
        return self._write(df, REPLACE, label, based_on, lambda *_: True, clustered)

    def exchange(
        self,
        df: DataFrame,
        periods: Collection[str],
        label: str = "",
        based_on: int | None = None,
    ) -> Version:
        """Drop the given periods and append rows for any period in a single commit."""
        return self._write(
            df, REPLACE_PERIODS, label, based_on, lambda p, _: p.period in periods
        )

    def replace_periods(
        self,
        df: DataFrame,
        label: str = "",
        based_on: int | None = None,
        periods: Collection[str] = (),
        clustered: bool = False,
    ) -> Version:
        """Overwrite only the period partitions present in ``df`` or listed in ``periods``."""
        if not self.by_period:
            raise ValueError(f"The table at {self.location} is not stored by period.")

        def is_replaced(part: Part, new_periods: set[str]) -> bool:
            return part.period in new_periods or part.period in periods

        return self._write(df, REPLACE_PERIODS, label, based_on, is_replaced, clustered)

    def compact(self) -> None:
        """Compact the small parts of each period that has accumulated many from frequent appends."""
        version = self.version()
        small_parts = [
            part for part in self.parts() if part.n_bytes < _SMALL_PART_BYTES
        ]
        counts = Counter(part.period for part in small_parts)
        if parts_to_compact := {
            part for part in small_parts if counts[part.period] >= MAX_SMALL_PARTS
        }:
            self._rearrange(parts_to_compact, version)

    def has_write(self, label: str) -> bool:
        """Return whether ``label`` is the latest committed label for its prefix."""
        return label in self.current().labels.values()

    def current(self) -> Version:
        """Return the latest committed version."""
        return self._version(self.version())

    def version(self) -> int:
        """Return the latest committed version number, or -1, without listing the version files."""

        def is_uncommitted(number: int) -> bool:
            return not paths.exists(self.spark, self._version_file(number))

        upper_bound = 1
        while not is_uncommitted(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2, key=is_uncommitted)
            - 1
        )

    def versions(self, first: int, last: int) -> list[Version]:
        """Return the committed versions from ``first`` to ``last``, inclusive."""
        return [self._version(number) for number in range(first, last + 1)]

    def parts(self, periods: Collection[str] | None = None) -> list[Part]:
        """List the current parts of all or the given periods, newest first."""
        return [
            part
            for part in self.current().parts
            if periods is None or part.period in periods
        ]

    def superseded(self) -> list[str]:
        """List replaced and orphaned data directories that a retention policy can delete."""
        checked_at = time.time()
        current_version = self.current()
        active_folders = {part.folder for part in current_version.parts}

        def may_still_commit(folder: str) -> bool:
            number, _, *suffixes = (
                folder.removeprefix("write=").partition("/")[0].split("-")
            )
            deadline = int(suffixes[0]) if suffixes and suffixes[0].isdigit() else 0
            return int(number) > current_version.number or deadline > checked_at

        return [
            f"{self.location}/{folder}"
            for folder in self._folders("write=*")
            if folder not in active_folders and not may_still_commit(folder)
        ]

    def _rearrange(self, parts: set[Part], based_on: int) -> None:
        df = self.read_parts(sorted(parts))
        df = df if self.by_period else df.hint("rebalance")
        self._write(df, REARRANGE, "", based_on, lambda part, _: part in parts)

    def _version_file(self, number: int) -> str:
        return f"{self.location}/_versions/{number:06d}.json"

    def _version(self, number: int) -> Version:
        if number < 0:
            return Version(number, REARRANGE, "", [], [], {})
        manifest = json.loads(paths.read_text(self.spark, self._version_file(number)))
        parts = {
            name: [Part(*part) for part in manifest[name]] for name in ("added", "kept")
        }
        return Version(**manifest | parts)

    def _folders(self, write_pattern: str) -> list[str]:
        matches = paths.glob(
            self.spark, self.location, write_pattern + "/period=*" * self.by_period
        )
        return [folder[folder.rindex("/write=") + 1 :] for folder in matches]

    def _part(self, folder: str, label: str) -> Part:
        period = unquote(folder.rpartition("/period=")[2]) if self.by_period else None
        n_bytes = paths.size_in_bytes(self.spark, f"{self.location}/{folder}")
        return Part(
            folder, "" if period == _DEFAULT_PARTITION else period, label, n_bytes
        )

    def _scan(self, parts: list[Part]) -> DataFrame:
        """Read the given parts, with a ``write`` column identifying each row's write directory."""
        schema = self.schema and StructType(
            [*self.schema, StructField("write", StringType())]
        )
        if not parts:
            if schema is None:
                raise FileNotFoundError(f"There is no table at {self.location}.")
            null_exprs = [
                f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
                for field in schema
            ]
            return self.spark.range(0).limit(0).selectExpr(*null_exprs)
        part_paths = [f"{self.location}/{part.folder}" for part in parts]
        df = self.spark.read.load(part_paths, "parquet", schema, basePath=self.location)
        df = df.selectExpr(*schema.names) if schema else df
        return df.fillna("", "period") if self.by_period else df

    def _write(
        self,
        df: DataFrame,
        mode: str,
        label: str,
        based_on: int | None,
        is_replaced: Callable[[Part, set], bool],
        clustered: bool = False,
        may_follow: Callable[[Version], bool] | None = None,
    ) -> Version:
        base_version = self._version(self.version() if based_on is None else based_on)
        if self.schema:
            input_cols = set(df.columns)
            df = df.selectExpr(
                *(
                    _build_cast_expr(field, field.name in input_cols)
                    for field in self.schema
                )
            )
        layout = self.layout()
        if self.by_period:
            df = _apply_layout(df, layout.order, clustered)
        deadline = int(time.time()) + PATIENCE_SECONDS if may_follow else 0
        write_dir = f"write={base_version.number + 1:06d}-{uuid.uuid4().hex[:8]}-{deadline}".removesuffix(
            "-0"
        )
        output_path = f"{self.location}/{write_dir}"
        writer = df.write.options(**layout.options)
        if self.by_period:
            with small_tasks(df.sparkSession):
                writer.parquet(output_path, partitionBy="period")
        else:
            writer.parquet(output_path)

        added = [self._part(folder, label) for folder in self._folders(write_dir)]
        if mode == APPEND and not added:
            paths.remove_empty_output(self.spark, output_path)
            return base_version._replace(added=[], kept=base_version.parts)
        new_periods = {part.period for part in added}
        while True:
            added = [part._replace(number=base_version.number + 1) for part in added]
            retained = [
                part
                for part in base_version.parts
                if not is_replaced(part, new_periods)
            ]
            labels = base_version.labels | {label.rstrip(digits): label}
            if self._commit(
                version := Version(
                    base_version.number + 1, mode, label, added, retained, labels
                )
            ):
                return version
            base_version = self._version(base_version.number + 1)
            if not (may_follow and may_follow(base_version) and time.time() < deadline):
                raise TableChanged(
                    f"Another job changed {self.location} first. Run it again."
                )

    def _commit(self, version: Version) -> bool:
        manifest_json = json.dumps(version._asdict())
        committed = paths.create_file_if_absent(
            self.spark, self._version_file(version.number), manifest_json
        )
        if committed and self.after_write:
            self.after_write()
        return committed


def retry_on_conflict[T](job: Callable[[], T]) -> T:
    """Retry a job on write conflicts, without limit. Each conflict means another writer committed."""
    while True:
        with suppress(TableChanged):
            return job()


def collect_periods(df: DataFrame) -> set[str]:
    """Collect the distinct periods in ``df``. The result is bounded by a table's partition count."""
    return {row["period"] for row in df.select("period").distinct().collect()}


def _apply_layout(
    df: DataFrame, sort_order: tuple[str, ...], clustered: bool
) -> DataFrame:
    sort_cols = [name for name in sort_order if name in df.columns]
    if not clustered:
        df = df.hint(
            "rebalance", *[name for name in sort_order[:2] if name in sort_cols]
        )
    return df.sortWithinPartitions(*sort_cols)


def _build_cast_expr(field: StructField, is_present: bool) -> str:
    expr = field.name if is_present or not field.nullable else "NULL"
    expr = f"CAST({expr} AS {field.dataType.simpleString()})"
    if not field.nullable:
        expr = f"coalesce({expr}, raise_error('{field.name} must not be null'))"
    return f"{expr} AS {field.name}"
