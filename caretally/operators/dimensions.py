"""Data quality checks on the dimension columns of the facts.

Strings are compared exactly, so a changed spelling or heading splits a series in two. In a total, a
missing month is indistinguishable from one with little activity.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caretally.functions.measures import count_and_sum_measures
from caretally.functions.periods import month_index
from caretally.operators.filters import filter_active, filter_dated


def get_canonical_names(name_counts: DataFrame) -> DataFrame:
    """Return each code's ``usual_name``: the one with most ``n_rows``, with ties broken by name."""
    canonical_name = F.min(F.struct(-F.col("n_rows"), "municipality"))["municipality"]
    return name_counts.groupBy("municipality_code").agg(
        canonical_name.alias("usual_name")
    )


def name_variants(facts: DataFrame) -> DataFrame:
    """Return the spellings that differ from their code's ``usual_name``, with counts and totals.

    Rankings group by name, so these totals do not count towards their municipality's rank.
    """
    name_totals = (
        filter_active(facts, known=["municipality_code"])
        .groupBy("municipality_code", "municipality")
        .agg(*count_and_sum_measures())
    )
    return (
        get_canonical_names(name_totals)
        .join(name_totals, "municipality_code")
        .filter(F.col("municipality") != F.col("usual_name"))
    )


def subgroup_lineage(facts: DataFrame) -> DataFrame:
    """Return each subgroup heading's period range and its successor, ``renamed_to``.

    The successor is the next heading to appear with the same numeric prefix. A heading without a
    numeric prefix has no successor.
    """
    numeric_prefix = F.regexp_substr("subgroup", F.lit(r"\A[0-9]+"))
    lineage_window = Window.partitionBy(F.coalesce(numeric_prefix, "subgroup")).orderBy(
        "first_period", "last_period", "subgroup"
    )
    return (
        filter_dated(facts)
        .select("subgroup", "period")
        .distinct()
        .groupBy("subgroup")
        .agg(
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"),
            F.count("*").alias("n_periods"),
        )
        .withColumn("renamed_to", F.lead("subgroup").over(lineage_window))
    )


def reporting_gaps(facts: DataFrame) -> DataFrame:
    """Return each municipality's runs of missing months between two reported months."""
    period_window = Window.partitionBy("municipality_code").orderBy("seen_again")
    n_missing = month_index(F.col("seen_again")) - month_index(F.col("last_seen")) - 1
    return (
        filter_active(filter_dated(facts), known=["municipality_code"])
        .select("municipality_code", F.col("period").alias("seen_again"))
        .distinct()
        .withColumn("last_seen", F.lag("seen_again").over(period_window))
        .select(
            "municipality_code", "last_seen", "seen_again", n_missing.alias("n_missing")
        )
        .filter(F.col("n_missing") > 0)
    )
