"""Curate facts to their target grain: one valid row per municipality code, subgroup and month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretally.functions.periods import is_month
from caretally.operators.dealing import repartition_by_month, estimate_slices_by_rows
from caretally.operators.dimensions import get_canonical_names
from caretally.operators.geography import enrich_geography
from caretally.operators.merge import consolidate_measure
from caretally.operators.scaling import broadcast_if_small, route_hot_keys
from caretally.schemas import BUSINESS_COLUMNS, MEASURES

CLEAN = "clean"


def with_status(facts: DataFrame, geo: DataFrame) -> DataFrame:
    """Add ``status``: the first failed check ('undated', 'uncoded', 'unplaced'), or 'clean'."""
    code = F.coalesce("municipality_code", F.lit(""))
    status = (
        F.when(~is_month(F.col("period")), "undated")
        .when(~code.rlike(r"\A[0-9]{6,7}\z"), "uncoded")
        .when(F.col("prefix").isNull(), "unplaced")
        .otherwise(CLEAN)
    )
    joined = facts.join(
        geo.select("prefix"), F.substring(code, 1, 2) == F.col("prefix"), "left"
    )
    return joined.withColumn("status", status).drop("prefix")


def merge_by_code(clean_facts: DataFrame, geo: DataFrame) -> DataFrame:
    """Merge clean rows by code, subgroup and period, using the code's canonical name and geography.

    Measures are merged as in ``consolidate``, and ``n_rows`` counts the source rows. A single
    shuffle partitions the output by month, ready for writing. Only hot keys are aggregated before
    that shuffle.
    """
    code_col = "municipality_code"
    name_counts = clean_facts.groupBy(code_col, "municipality").agg(
        F.count("*").alias("n_rows")
    )
    measure_aggs = [consolidate_measure(measure, "fact_id") for measure in MEASURES]
    slices = estimate_slices_by_rows(clean_facts)

    def merge_rows(df: DataFrame, *extra_keys: str) -> DataFrame:
        grouped = df.groupBy(code_col, "subgroup", "period", *extra_keys)
        return grouped.agg(
            F.min("fact_id").alias("fact_id"),
            *measure_aggs,
            F.count("*").alias("n_rows")
        )

    return (
        route_hot_keys(
            clean_facts,
            [code_col, "period"],
            ordinary=lambda df: merge_rows(
                repartition_by_month(df, slices, code_col), "slice"
            ),
            hot=lambda df: repartition_by_month(merge_rows(df), slices, code_col),
        )
        .join(broadcast_if_small(get_canonical_names(name_counts)), code_col)
        .withColumnRenamed("usual_name", "municipality")
        .transform(enrich_geography, geo)
        .select("fact_id", *BUSINESS_COLUMNS, "n_rows")
    )
