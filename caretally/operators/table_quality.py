"""Data quality checks on loaded rows: audit reconciliation, table grain and data loss on merge."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretally.functions.measures import or_zero, total_amount, total_quantity
from caretally.operators.merge import consolidate
from caretally.operators.scaling import fits_broadcast, materialize
from caretally.schemas import (
    AMOUNT,
    FACT_KEY,
    FILE_LOAD_KEY,
    MEASURES,
    NAME_KEY,
    QUANTITY,
)


def load_audit(half_rows: DataFrame) -> DataFrame:
    """Build audit entries for unmerged half rows: one per load and file, with its row count."""
    return half_rows.groupBy(*FILE_LOAD_KEY, "measure", "period").agg(
        F.count("*").alias("rows_loaded"), F.max("loaded_at").alias("loaded_at")
    )


def reconcile_load_audit(half_rows: DataFrame, audit_df: DataFrame) -> DataFrame:
    """Return the loaded files whose audit entries do not match the stored rows."""
    stored_counts_df = half_rows.groupBy(*FILE_LOAD_KEY).agg(
        F.count("*").alias("rows_stored")
    )
    audit_counts_df = audit_df.groupBy(*FILE_LOAD_KEY).agg(
        F.count("*").alias("n_entries"),
        F.max_by("rows_loaded", "audit_id").alias("rows_claimed"),
    )
    problem = (
        F.when(F.col("n_entries") == 0, "not_audited")
        .when(F.col("rows_stored") == 0, "no_rows")
        .when(F.col("n_entries") > 1, "audited_twice")
        .when(F.col("rows_claimed").isNull(), "no_count")
        .when(F.col("rows_claimed") != F.col("rows_stored"), "count_differs")
    )
    return (
        stored_counts_df.join(audit_counts_df, list(FILE_LOAD_KEY), "full")
        .fillna(0, ["rows_stored", "n_entries"])
        .withColumn("problem", problem)
        .dropna(subset="problem")
    )


def fact_quality_profile(facts: DataFrame) -> DataFrame:
    """Per month, count duplicate and conflicting keys, and rows with suspect values or no state."""
    quantity = or_zero(QUANTITY)
    amount = or_zero(AMOUNT)
    quality_checks = {
        "n_null": F.col(QUANTITY).isNull() | F.col(AMOUNT).isNull(),
        "n_negative": (quantity < 0) | (amount < 0),
        "n_empty": (quantity == 0) & (amount == 0),
        "n_one_sided": ((quantity > 0) & (amount == 0))
        | ((quantity == 0) & (amount > 0)),
        "n_unplaced": F.col("state").isNull() | (F.col("state") == ""),
    }

    def has_conflict(measure: str) -> Column:
        positive_value = F.when(F.col(measure) > 0, F.col(measure))
        return F.min(positive_value) < F.max(positive_value)

    key_stats_df = facts.groupBy(*FACT_KEY).agg(
        F.count("*").alias("copies"),
        (has_conflict(QUANTITY) | has_conflict(AMOUNT)).alias("conflicts"),
        *[
            F.count_if(condition).alias(name)
            for name, condition in quality_checks.items()
        ],
    )
    return key_stats_df.groupBy("period").agg(
        F.sum("copies").alias("n_rows"),
        F.count("*").alias("n_keys"),
        F.count_if(F.col("copies") > 1).alias("n_repeated_keys"),
        F.count_if("conflicts").alias("n_conflicting_keys"),
        *[F.sum(name).alias(name) for name in quality_checks],
    )


def find_name_key_collisions(half_rows: DataFrame) -> DataFrame:
    """Compare merging by code with merging by name, for municipality names with multiple codes."""
    ambiguous_names_df = materialize(
        half_rows.select("municipality", "municipality_code")
        .distinct()
        .groupBy("municipality")
        .agg(F.count("*").alias("n_codes"))
        .filter(F.col("n_codes") > 1)
    )
    # Prefiltering to ambiguous names saves most of the work, but is not worth a shuffle by name.
    if fits_broadcast(ambiguous_names_df):
        half_rows = half_rows.join(
            F.broadcast(ambiguous_names_df), "municipality", "semi"
        )

    def summarize_merge(merge_key: Sequence[str], suffix: str) -> DataFrame:
        merged_df = consolidate(
            half_rows.select("half_id", *merge_key, *MEASURES), ["half_id"], merge_key
        )
        return merged_df.groupBy("municipality").agg(
            F.count("*").alias(f"rows_by_{suffix}"),
            total_quantity().alias(f"quantity_by_{suffix}"),
            total_amount().alias(f"amount_by_{suffix}"),
        )

    metric_columns = [
        f"{metric}_by_{suffix}"
        for metric in ("rows", *MEASURES)
        for suffix in ("code", "name")
    ]
    return (
        ambiguous_names_df.join(summarize_merge(FACT_KEY, "code"), "municipality")
        .join(summarize_merge(NAME_KEY, "name"), "municipality")
        .select("municipality", "n_codes", *metric_columns)
    )


def find_unpaired_half_rows(half_rows: DataFrame) -> DataFrame:
    """Return the keys that have rows for only one of the two measures, regardless of value."""
    n_quantities = F.col("n_quantities")
    return (
        half_rows.filter(F.col("measure").isin(*MEASURES))
        .groupBy(*FACT_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("measure") == QUANTITY).alias("n_quantities"),
            F.min("half_id").alias("first_half_id"),
            F.min_by("source_file", "half_id").alias("source_file"),
        )
        .filter((n_quantities == 0) | (n_quantities == F.col("n_rows")))
        .select(
            *FACT_KEY,
            F.when(n_quantities == 0, QUANTITY)
            .otherwise(AMOUNT)
            .alias("missing_measure"),
            "n_rows",
            "first_half_id",
            "source_file",
        )
    )
