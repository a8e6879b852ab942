"""KPIs: row counts, totals and distinct counts of municipalities, states, months and subgroups."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caretally.functions.measures import (
    merge_partial_totals,
    count_and_sum_measures,
    sum_measures,
)
from caretally.functions.numbers import format_currency, percentage, format_scaled
from caretally.operators.dealing import size_tasks_by_rows
from caretally.operators.filters import SELECT_ALL, Selection, filter_active, filter_in
from caretally.operators.scaling import materialize
from caretally.schemas import TOTAL

DISTINCT_COUNTS = {
    "n_municipalities": "municipality",
    "n_states": "state",
    "n_periods": "period",
    "n_subgroups": "subgroup",
}
KPI_COLUMNS = ("n_rows", "total_quantity", "total_amount", *DISTINCT_COUNTS)

# An HLL sketch with 2^14 buckets takes at most 16 KB, and has a standard error of 0.8 percent.
SKETCH_BITS = 14


def _distinct_counts(*names: str) -> list[Column]:
    return [F.count_distinct(DISTINCT_COUNTS[name]).alias(name) for name in names]


def _pre_aggregate(facts: DataFrame, *dimensions: str) -> DataFrame:
    """Union the distinct locations with the totals by period, subgroup and ``dimensions``.

    Four distinct counts in one aggregate would make Spark expand every fact into five rows.
    Instead, two column-pruned scans reduce the data before the distinct counts run. If the input
    has an ``n_facts`` column, each row represents that many facts.
    """
    locations = facts.select("municipality", "state").distinct()
    n_rows = (F.sum("n_facts") if "n_facts" in facts.columns else F.count("*")).alias(
        "n_rows"
    )
    totals = facts.groupBy("period", "subgroup", *dimensions).agg(
        n_rows, *sum_measures()
    )
    return locations.unionByName(totals, allowMissingColumns=True)


def _aggregate_kpis(pre_aggregated: DataFrame) -> DataFrame:
    return pre_aggregated.agg(
        *merge_partial_totals(), *_distinct_counts(*DISTINCT_COUNTS)
    )


def kpi_summary(facts: DataFrame) -> DataFrame:
    """Return a single row of KPIs. Municipalities are counted by name, and '' counts as a state."""
    return _aggregate_kpis(_pre_aggregate(facts))


def with_kpi_labels(kpis: DataFrame) -> DataFrame:
    """Add formatted labels for the totals: quantity in millions and amount in billions."""
    return kpis.withColumns(
        {
            "quantity_label": format_scaled(F.col("total_quantity"), 10**6, 1, " Mi"),
            "amount_label": format_currency(
                format_scaled(F.col("total_amount"), 10**9, 2, " Bi")
            ),
        }
    )


def summarize_load(facts: DataFrame) -> DataFrame:
    """Return a single row for validating a load: all KPIs except the subgroup count."""
    return kpi_summary(facts.withColumn("subgroup", F.lit(""))).drop("n_subgroups")


def summarize_load_by_period(loaded_rows: DataFrame) -> DataFrame:
    """Summarize loaded rows by month, always including a grand total row with period 'all'."""
    partial_totals = loaded_rows.groupBy(
        "period", "source_file", "municipality", "state"
    ).agg(*count_and_sum_measures())
    n_rows, *sums = merge_partial_totals()
    summary_aggs = [
        F.count_distinct("source_file").alias("n_files"),
        n_rows,
        *_distinct_counts("n_municipalities", "n_states", "n_periods"),
        *sums,
    ]
    grand_total = partial_totals.agg(*summary_aggs).withColumn("period", F.lit("all"))
    with size_tasks_by_rows(loaded_rows):
        return materialize(
            partial_totals.groupBy("period").agg(*summary_aggs).unionByName(grand_total)
        )


def home_dashboard(facts: DataFrame, selection: Selection = SELECT_ALL) -> DataFrame:
    """Return the home page data for a selection as ``(panel, item, value, share_pct)``.

    The panels are the KPIs ('kpi'), quantity by month ('trend') and quantity by non-empty
    region ('region').
    """
    pre_aggregated = materialize(_pre_aggregate(filter_in(facts, selection), "region"))
    kpis = _aggregate_kpis(pre_aggregated).unpivot(
        [], list(KPI_COLUMNS), "item", "value"
    )

    def sum_quantity_by(dimension: str) -> DataFrame:
        grouped = pre_aggregated.dropna(subset=dimension).groupBy(
            F.col(dimension).alias("item")
        )
        return grouped.agg(F.sum("total_quantity").alias("value"))

    def build_panel(
        name: str, items: DataFrame, share: Column | None = None
    ) -> DataFrame:
        return items.select(
            F.lit(name).alias("panel"),
            "item",
            F.col("value").cast(TOTAL),
            F.lit(share).cast("double").alias("share_pct"),
        )

    share = percentage(F.col("value"), F.sum("value").over(Window.partitionBy()))
    return (
        build_panel("kpi", kpis)
        .union(build_panel("trend", sum_quantity_by("period")))
        .union(
            build_panel(
                "region",
                filter_active(sum_quantity_by("region"), known=["item"]),
                share,
            )
        )
    )


def approx_kpi_rollup(facts: DataFrame, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Return exact totals and approximate distinct municipality counts, cubed by state and month.

    HLL sketches of the names are built once per state and month, then merged for the coarser
    levels. Rolled-up columns are set to '*'.
    """
    # HLL sketches ignore empty strings, so hash the name first.
    name_hash = F.xxhash64("municipality").alias("name_hash")
    sketches = (
        facts.fillna("", "state")
        .groupBy("state", "period", name_hash)
        .agg(*count_and_sum_measures())
        .groupBy("state", "period")
        .agg(
            *merge_partial_totals(),
            F.hll_sketch_agg("name_hash", sketch_bits).alias("names")
        )
    )
    levels = F.lit(["state_period", "state", "period", "all"])
    estimate = F.hll_sketch_estimate(F.hll_union_agg("names")).alias(
        "approx_municipalities"
    )
    rolled_up = sketches.cube("state", "period").agg(
        F.get(levels, F.grouping_id().cast("int")).alias("level"),
        *merge_partial_totals(),
        estimate
    )
    columns = ["level", *rolled_up.drop("level").columns]
    return rolled_up.fillna("*", ["state", "period"]).select(columns)
