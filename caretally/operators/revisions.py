"""Apply revisions from republished recent months, using last-write-wins semantics.

A *figure* is one measure of one fact. Its current value is the one with the latest ``loaded_at``,
with ties broken by the lowest ``half_id``.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretally.functions.measures import reported_value
from caretally.operators.dealing import repartition_by_month
from caretally.operators.merge import MUNICIPALITY_MONTH_KEY, slice_key_window
from caretally.schemas import AMOUNT, FACT_KEY, MEASURES, QUANTITY

MEASURE_KEY = (*FACT_KEY, "measure")


def _precedence_key() -> Column:
    return F.struct("loaded_at", F.bitwise_not("half_id"))


def extract_reported_values(half_rows: DataFrame) -> DataFrame:
    """Add each half row's reported ``value``, dropping rows where it is null."""
    return half_rows.withColumn("value", reported_value()).filter(
        F.col("value").isNotNull()
    )


def current_figures(figures: DataFrame) -> DataFrame:
    """Return the latest row for each fact key and measure."""
    value_cols = [name for name in figures.columns if name not in MEASURE_KEY]
    latest = figures.groupBy(*MEASURE_KEY).agg(
        F.max_by(F.struct(*value_cols), _precedence_key()).alias("row")
    )
    return latest.select(*MEASURE_KEY, "row.*").select(figures.columns)


def get_latest_changes(half_rows: DataFrame) -> DataFrame:
    """Return one ``change`` per fact key with each measure's latest value, or null if absent."""
    latest_values = [
        F.max_by(measure, F.when(F.col("measure") == measure, _precedence_key())).alias(
            measure
        )
        for measure in MEASURES
    ]
    first_row = F.min(
        F.struct("half_id", "state", "region", "source_file", "loaded_at")
    )
    change = F.struct(*latest_values, first_row.alias("first")).alias("change")
    return extract_reported_values(half_rows).groupBy(*FACT_KEY).agg(change)


def apply_revisions(
    existing: DataFrame, half_rows: DataFrame, load_id: int, slices: Mapping[str, int]
) -> DataFrame:
    """Upsert the latest measure values into the existing merged facts.

    The given ``load_id`` is set as ``load_id`` on inserted rows and ``revised_in`` on changed rows.
    Facts and changes each have one row per key, so matching them cannot produce hot keys. They are
    matched within their month's ``slices``, which leaves the result partitioned for writing.
    """
    combined = existing.unionByName(
        get_latest_changes(half_rows), allowMissingColumns=True
    )
    existing_first = slice_key_window().orderBy(F.col("load_id").asc_nulls_last())
    change = F.coalesce("change", F.lead("change").over(existing_first))
    matched = (
        repartition_by_month(combined, slices, *MUNICIPALITY_MONTH_KEY)
        .withColumns(
            {"change": change, "position": F.row_number().over(existing_first)}
        )
        .filter("position = 1")
    )
    is_new = F.col("load_id").isNull()
    is_changed = (F.col("change.quantity") != F.col(QUANTITY)) | (
        F.col("change.amount") != F.col(AMOUNT)
    )
    insert_cols = {
        **{
            name: F.col(f"change.first.{name}")
            for name in ("state", "region", "source_file", "loaded_at")
        },
        "fact_id": F.col("change.first.half_id"),
        "load_id": F.lit(load_id),
    }
    columns = {
        **{
            name: F.when(is_new, value).otherwise(F.col(name))
            for name, value in insert_cols.items()
        },
        **{name: F.coalesce(f"change.{name}", name, F.lit(0)) for name in MEASURES},
        "revised_in": F.when(is_changed, load_id).otherwise(F.col("revised_in")),
    }
    return matched.withColumns(columns).select(existing.columns)
