"""Publish precomputed tables for the nine charts, so dashboards never scan the fact table."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretally.operators import distributions, rankings, summaries
from caretally.operators.scaling import materialize
from caretally.schemas import MEASURES
from caretally.sources.table import Table

# Charts that need row-level or municipality-level data.
_FACT_CHARTS = {
    "top_municipalities": rankings.top_municipalities,
    "box_stats": distributions.box_stats,
}
# Charts that only need sums by geography, period or subgroup.
_CUBE_CHARTS = {
    "period_totals": summaries.period_totals,
    "region_share": summaries.region_share,
    "top_cross_section": rankings.top_cross_section,
    "geo_hierarchy": summaries.geo_hierarchy,
    "state_quantity_vs_amount": summaries.state_quantity_vs_amount,
    "stacked_region_series": summaries.stacked_region_series,
    "top_subgroups": rankings.top_subgroups,
}
CHARTS = _FACT_CHARTS | _CUBE_CHARTS


def build_chart_cube(facts: DataFrame) -> DataFrame:
    """Pre-aggregate facts across municipalities, grouping positive values separately.

    An aggregate is positive if and only if its source values are, so chart filters and sums give
    the same result on the cube as on the fact table.
    """
    positive_flags = [
        (F.col(measure) > 0).alias(f"has_{measure}") for measure in MEASURES
    ]
    return facts.groupBy("region", "state", "period", "subgroup", *positive_flags).agg(
        *[F.sum(measure).alias(measure) for measure in MEASURES]
    )


def publish_chart_tables(facts: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Overwrite all chart tables and return the published data, keyed by chart name.

    ``facts`` references a fixed set of files, so every chart reflects the same table snapshot.
    Most chart jobs are too small to saturate a cluster, so they run concurrently.
    """
    spark = facts.sparkSession

    @inheritable_thread_target(spark)
    def publish_chart(name: str, source_df: DataFrame) -> DataFrame:
        table = open_chart_table(spark, folder, name)
        return table.read_parts(table.replace(CHARTS[name](source_df)).added)

    with ThreadPoolExecutor(len(CHARTS)) as pool:
        futures = {
            name: pool.submit(publish_chart, name, facts) for name in _FACT_CHARTS
        }
        cube = materialize(build_chart_cube(facts))
        futures |= {
            name: pool.submit(publish_chart, name, cube) for name in _CUBE_CHARTS
        }
        return {name: future.result() for name, future in futures.items()}


def open_chart_table(spark: SparkSession, folder: str, name: str) -> Table:
    """Open the published table for a chart."""
    return Table(spark, f"{folder}/{name}")
