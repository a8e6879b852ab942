"""Derive the load audit from the fact table's commits.

A load takes effect in a single commit, from which its audit entries are derived. The audit table
records the last commit it was synced to. Readers add the entries for later commits and the next job
persists them, so a load's rows and its audit entries become visible atomically.
"""

from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretally.functions.measures import or_zero
from caretally.schemas import AUDIT_KEY, LOAD_AUDIT_SCHEMA
from caretally.sources.rollups import FILES, read_rollup
from caretally.sources.table import APPEND, REARRANGE, REPLACE, Table, Version

# Fact table commit labels. MERGED and REGROUPED only rewrite existing rows, by the default key or
# another key respectively. RELOADED replaces existing rows with externally merged ones. AUDITED
# appends externally parsed half rows that must be audited like parsed reports.
MERGED = "merged"
REGROUPED = "regrouped"
RELOADED = "reloaded"
AUDITED = "audited"

# Label prefix for commits to a derived table, followed by the last fact table version synced.
SYNCED_THROUGH_LABEL = "through"


def get_pending_loads(derived: Version, facts: Table, version: int) -> list[Version]:
    """Return a derived table's unsynced loads up to ``version``, combining consecutive appends."""
    commits = facts.versions(derived.last_number(SYNCED_THROUGH_LABEL) + 1, version)
    data_changes = [commit for commit in commits if commit.mode != REARRANGE]
    loads = [
        commit for commit in data_changes if commit.label not in (MERGED, REGROUPED)
    ]
    groups = [
        list(group)
        for _, group in groupby(loads, lambda load: load.mode == APPEND or load)
    ]
    return [
        group[-1]._replace(added=[part for load in group for part in load.added])
        for group in groups
    ]


def get_replaced_periods(load: Version) -> list[str]:
    """Return the periods that contain only data written by this load."""
    return sorted(
        {part.period for part in load.added} - {part.period for part in load.kept}
    )


def apply_load_to_audit(audit: DataFrame, facts: Table, load: Version) -> DataFrame:
    """Return the audit with the load's new files added and the files it replaced removed."""
    new_entries = build_new_audit_entries(audit, facts, load)
    if load.mode == REPLACE:
        return new_entries
    if load.mode != APPEND:
        audit = audit.join(
            find_replaced_audit_entries(audit, facts, load), list(AUDIT_KEY), "anti"
        )
    return new_entries.unionByName(audit)


def build_new_audit_entries(audit: DataFrame, facts: Table, load: Version) -> DataFrame:
    """Build an audit entry for each of the load's source files that does not have one yet."""
    audited_parts = [
        f"{part.write}/{part.period}" for part in load.added if part.label == AUDITED
    ]
    file_counts = read_rollup(facts, FILES, load.added).withColumnRenamed(
        "n_rows", "rows_loaded"
    )
    return assign_audit_ids(
        file_counts.filter((F.col("n_parsed") > 0) | F.col("part").isin(audited_parts)),
        audit,
    )


def find_replaced_audit_entries(
    audit: DataFrame, facts: Table, load: Version
) -> DataFrame:
    """Return the audit entries of files with no rows left in the periods the load replaced."""
    period_entries = audit.filter(F.col("period").isin(get_replaced_periods(load)))
    return period_entries.join(
        read_rollup(facts, FILES, load.added), list(AUDIT_KEY), "anti"
    )


def assign_audit_ids(file_counts: DataFrame, audit: DataFrame) -> DataFrame:
    """Return the per-file row counts missing from the audit, each with a new ``audit_id``."""
    max_id = audit.agg(or_zero(F.max("audit_id"))).scalar()
    # IDs only need to be unique and greater than all existing ones, which holds across task retries.
    audit_id = max_id + 1 + F.monotonically_increasing_id()
    unaudited = file_counts.join(audit, list(AUDIT_KEY), "anti")
    return unaudited.withColumn("audit_id", audit_id).select(LOAD_AUDIT_SCHEMA.names)
