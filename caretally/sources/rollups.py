"""Pre-aggregated rollups that let audits, dashboards and searches avoid scanning the fact table.

Written rows are immutable, so each write is aggregated once, from only its own rows. The first job or
reader that needs a rollup materializes it next to those rows. The rollups of the writes in the current
table version are therefore never stale, regardless of which writer committed last.
"""

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretally.operators.dealing import size_tasks_by_rows
from caretally.schemas import AUDIT_KEY, MEASURES, QUANTITY
from caretally.sources.table import Part, Table, retry_on_conflict

CELLS, PLACES, FILES = "cells", "places", "files"

# The cells grain groups positive quantities separately, since rankings count only those.
_GRAINS = {
    CELLS: ("period", "region", "state", "subgroup", "is_positive"),
    PLACES: ("period", "region", "state", "municipality"),
    FILES: AUDIT_KEY,
}
_SCHEMA = (
    "part string, grain string, period string, region string, state string, subgroup string, "
    "municipality string, load_id long, source_file string, measure string, n_rows long, "
    "n_parsed long, quantity long, amount decimal(28,2), loaded_at timestamp_ntz"
)


def read_rollup(
    facts: Table, grain: str, parts: Iterable[Part] | None = None
) -> DataFrame:
    """Return ``n_rows`` at one grain for the current or given parts, plus measure sums for cells.

    A group appears once for each write that contains rows for it.
    """
    parts = list(facts.parts() if parts is None else parts)
    rollup_paths = [
        _ensure_rollup(facts, write_dir)
        for write_dir in sorted({part.write for part in parts})
    ]
    if not rollup_paths:
        return facts.spark.createDataFrame([], _SCHEMA).limit(0)
    rollup_df = (
        facts.spark.read.schema(_SCHEMA)
        .parquet(*rollup_paths)
        .filter(F.col("grain") == grain)
    )
    return rollup_df.filter(
        F.col("part").isin([f"{part.write}/{part.period}" for part in parts])
    )


def read_condensed_facts(facts: Table) -> DataFrame:
    """Return aggregated facts that preserve totals and distinct values per month, region and state.

    Rows with a subgroup hold the measures and ``n_facts``. The other rows hold only a municipality.
    """
    parts = facts.parts()
    key_cols = ["period", "region", "state"]
    metric_cols = [F.col("n_rows").alias("n_facts"), *MEASURES]
    cells = read_rollup(facts, CELLS, parts).select(*key_cols, "subgroup", *metric_cols)
    municipalities = read_rollup(facts, PLACES, parts).select(*key_cols, "municipality")
    return cells.unionByName(municipalities, allowMissingColumns=True)


def _ensure_rollup(facts: Table, write_dir: str) -> str:
    """Return the path of a write's rollup, materializing it first if it does not exist."""
    rollup = Table(facts.spark, f"{facts.location}/{write_dir}/_rollup")

    def get_or_create_rollup() -> str:
        parts = rollup.parts()
        if not parts:
            df = facts.read_write(write_dir)
            with size_tasks_by_rows(df):
                parts = rollup.replace(_rolled_up(df, write_dir), based_on=-1).added
        return f"{rollup.location}/{parts[0].folder}"

    return retry_on_conflict(get_or_create_rollup)


def _rolled_up(df: DataFrame, write_dir: str) -> DataFrame:
    """Aggregate each grain separately, to prune columns and let readers skip other grains' files."""
    agg_exprs = {
        CELLS: [F.sum(measure).alias(measure) for measure in MEASURES],
        PLACES: [],
        FILES: [
            F.count("line_no").alias("n_parsed"),
            F.max("loaded_at").alias("loaded_at"),
        ],
    }
    keyed_df = df.withColumns(
        {
            "load_id": F.coalesce("imported_load", "load_id"),
            "is_positive": F.col(QUANTITY) > 0,
        }
    )
    grain_dfs = [
        keyed_df.groupBy(*group_cols)
        .agg(F.count("*").alias("n_rows"), *agg_exprs[grain])
        .withColumns(
            {"grain": F.lit(grain), "part": F.concat(F.lit(f"{write_dir}/"), "period")}
        )
        for grain, group_cols in _GRAINS.items()
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), grain_dfs)
