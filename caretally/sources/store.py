"""A store: the fact table, its audit trail and its summary views, under one location."""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretally.operators.summaries import region_period_summary, state_period_summary
from caretally.schemas import (
    ARRIVAL_ORDER,
    REPORT_VERSIONS_SCHEMA,
    FACTS_SCHEMA,
    LOAD_AUDIT_SCHEMA,
    REJECTED_FILES_SCHEMA,
    STORED_FACTS_SCHEMA,
    SUPERSEDED_FILES_SCHEMA,
)
from caretally.sources import paths
from caretally.sources.audit import apply_load_to_audit, get_pending_loads
from caretally.sources.inputs import read_input
from caretally.sources.table import Layout, Part, Table

# Within a state, each subgroup's rows are contiguous and sorted by municipality. Pages are far smaller
# than Parquet's default of 20,000 rows, so lookups can use the page index to skip irrelevant ranges.
LOOKUP_LAYOUT = Layout(
    ("period", "region", "state", "subgroup", "municipality"),
    {"parquet.page.row.count.limit": "1024"},
)

TABLES = ("facts", "load_audit")
VIEWS = {
    "state_period_summary": state_period_summary,
    "region_period_summary": region_period_summary,
}

SqlParameters = Mapping[str, Any] | Sequence[Any] | None

# Maps each session in this process to the location of the store whose views it has registered.
_REGISTERED_VIEWS: WeakKeyDictionary[SparkSession, str] = WeakKeyDictionary()


class FactTable(Table):
    """The fact table, where ``load_id`` is the version number of the write that loaded the row."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location, STORED_FACTS_SCHEMA, by_period=True)
        self._lookup_mark = f"{location}/_for_lookups"

    def layout(self) -> Layout:
        """Return the file layout for new rows, which all writers share."""
        return (
            LOOKUP_LAYOUT if paths.exists(self.spark, self._lookup_mark) else Layout()
        )

    def prepare_for_lookups(self) -> None:
        """Rewrite the table in a data-skipping layout for lookups, and use it for future writes.

        The files are then up to about 50% larger and slower to write.
        """
        paths.create_file_if_absent(self.spark, self._lookup_mark, "")
        if (current_version := self.current()).parts:
            self._rearrange(set(current_version.parts), current_version.number)

    def read_parts(self, parts: list[Part]) -> DataFrame:
        """Read the given parts, using the committed version as ``load_id`` for retried commits."""
        versions_by_write = {
            part.write.removeprefix("write="): part.number
            for part in parts
            if part.number
        }
        load_id_overrides = [
            F.when(F.col("write") == write_id, committed_version)
            for write_id, committed_version in versions_by_write.items()
            if int(write_id.partition("-")[0]) != committed_version
        ]
        df = self._scan(parts)
        if load_id_overrides:
            df = df.withColumn("load_id", F.coalesce(*load_id_overrides, "load_id"))
        return df.drop("write")


class Store:
    """The tables written by load jobs and read by analyses."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self.facts = FactTable(spark, f"{location}/facts")
        self.audit = Table(spark, f"{location}/load_audit", LOAD_AUDIT_SCHEMA)
        self.half_rows = Table(
            spark, f"{location}/half_rows", STORED_FACTS_SCHEMA, by_period=True
        )
        self.rejected = Table(
            spark, f"{location}/rejected_files", REJECTED_FILES_SCHEMA
        )
        self.quarantine = Table(spark, f"{location}/quarantine", REJECTED_FILES_SCHEMA)
        self.editions = Table(spark, f"{location}/editions", REPORT_VERSIONS_SCHEMA)
        self.superseded_files = Table(
            spark, f"{location}/superseded_files", SUPERSEDED_FILES_SCHEMA
        )
        self.facts.after_write = self.audit.after_write = self._renew_views

    def create(self) -> None:
        """Create the fact and audit tables if they do not exist."""
        self.facts.create()
        self.audit.create()

    def keep_half_rows(self) -> None:
        """Make an empty store retain a copy of its rows as loaded, so loads can be rolled back."""
        if not self.half_rows.exists() and self.facts.parts():
            raise ValueError(
                "A store can only begin to keep half rows while it is empty."
            )
        self.half_rows.create()

    def read_facts(self, parts: list[Part] | None = None) -> DataFrame:
        """Return the facts for analysis, optionally limited to the given parts.

        A parsed row's ``fact_id`` is a hash of its position in its report. It is suitable for
        tie-breaking and sampling, but does not reflect arrival order.
        """
        fact_id = F.coalesce("fact_id", F.xxhash64(*ARRIVAL_ORDER))
        df = self.facts.read() if parts is None else self.facts.read_parts(parts)
        return df.withColumn("fact_id", fact_id).select(FACTS_SCHEMA.names)

    def read_audit(self) -> DataFrame:
        """Return audit entries for all committed loads, even if their job was interrupted."""
        return self.read_both()[1]

    def read_both(self) -> tuple[DataFrame, DataFrame]:
        """Return the facts and the audit as of the same commit."""
        # Read the audit version first, so it cannot be ahead of the facts.
        audit_version = self.audit.current()
        facts_version = self.facts.current()
        audit = self.audit.read_parts(audit_version.parts)
        if audit_version.number >= 0:
            for load in get_pending_loads(
                audit_version, self.facts, facts_version.number
            ):
                audit = apply_load_to_audit(audit, self.facts, load)
        return self.read_facts(facts_version.parts), audit

    def define_views(self) -> None:
        """Register the tables and summary views as temporary views in this session.

        They are refreshed after every write this process makes to the location, through any
        ``Store``. ``sql`` also picks up writes from other processes.
        """
        register_views(*self.read_both())
        _REGISTERED_VIEWS[self.spark] = paths.qualify_path(self.spark, self.location)

    def sql(self, query: str, parameters: SqlParameters = None) -> DataFrame:
        """Run a SQL query against the current state of the store. See ``run_sql``."""
        self.define_views()
        return _run_parameterized_sql(self.spark, query, parameters)

    def describe(self) -> DataFrame:
        """List the tables and views as ``(name, kind, n_rows)``, as registered in this session."""
        if self.spark not in self._viewers():
            self.define_views()
        kinds = {**dict.fromkeys(TABLES, "table"), **dict.fromkeys(VIEWS, "view")}
        counts = [
            self.spark.table(name).agg(
                F.lit(name).alias("name"),
                F.lit(kind).alias("kind"),
                F.count("*").alias("n_rows"),
            )
            for name, kind in kinds.items()
        ]
        return reduce(DataFrame.union, counts)

    def _viewers(self) -> list[SparkSession]:
        store_path = paths.qualify_path(self.spark, self.location)
        return [
            session
            for session, location in list(_REGISTERED_VIEWS.items())
            if location == store_path
        ]

    def _renew_views(self) -> None:
        for session in self._viewers():
            Store(session, self.location).define_views()


def register_views(facts: DataFrame, audit: DataFrame) -> None:
    """Register both tables and both summaries as temporary views in the session of ``facts``."""
    _REGISTERED_VIEWS.pop(facts.sparkSession, None)
    for name, df in zip(TABLES, (facts, audit)):
        df.createOrReplaceTempView(name)
    for name, summarise in VIEWS.items():
        summarise(facts).createOrReplaceTempView(name)


def run_sql(
    facts: DataFrame, audit: DataFrame, query: str, parameters: SqlParameters = None
) -> DataFrame:
    """Run SQL over ``facts``, ``load_audit`` and the two summary views.

    A mapping binds ``:name`` markers and a sequence binds ``?`` markers, always as literal values.
    """
    register_views(facts, audit)
    return _run_parameterized_sql(facts.sparkSession, query, parameters)


def find_facts(spark: SparkSession, location: str) -> DataFrame | None:
    """Read facts from a store or a plain Parquet table, or return None if neither exists."""
    store = Store(spark, location)
    if store.facts.exists():
        return store.read_facts()
    return (
        read_input(spark, location, "facts")
        if paths.contains_parquet(spark, location)
        else None
    )


def _run_parameterized_sql(
    spark: SparkSession, query: str, parameters: SqlParameters
) -> DataFrame:
    values = (
        dict(parameters) if isinstance(parameters, Mapping) else list(parameters or ())
    )
    return spark.sql(query, args=values)
