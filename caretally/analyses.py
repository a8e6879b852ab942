"""Registry of analyses that only require the fact table, keyed by name for the CLI and dashboards."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from caretally.models import costs, peer_groups
from caretally.operators import (
    browsing,
    concentration,
    dimensions,
    distributions,
    kpis,
    outliers,
    rankings,
    spending,
    statistics,
    summaries,
    table_quality,
    trends,
)

ANALYSES: dict[str, Callable[[DataFrame], DataFrame]] = {
    analysis.__name__: analysis
    for analysis in (
        browsing.dimension_values,
        concentration.regional_concentration,
        costs.impute_missing_amounts,
        dimensions.name_variants,
        dimensions.reporting_gaps,
        dimensions.subgroup_lineage,
        distributions.box_stats,
        distributions.histogram,
        distributions.sampled_box_stats,
        distributions.sampled_histogram,
        kpis.approx_kpi_rollup,
        kpis.home_dashboard,
        outliers.extreme_outliers,
        outliers.hub_municipalities,
        outliers.peel_outliers,
        outliers.unit_cost_outliers,
        peer_groups.municipality_clusters,
        rankings.heat_map,
        rankings.leading_subgroups_by_region,
        rankings.top_cross_section,
        rankings.top_municipalities,
        rankings.top_state_stats,
        rankings.top_states,
        rankings.top_subgroup_stats,
        rankings.top_subgroups,
        spending.spending_change_breakdown,
        statistics.approx_quantiles,
        statistics.normality_test,
        statistics.quantity_amount_correlation,
        statistics.summary_table,
        summaries.geo_hierarchy,
        summaries.label_totals,
        summaries.period_region_totals,
        summaries.period_stats,
        summaries.period_totals,
        summaries.region_period_summary,
        summaries.region_share,
        summaries.region_stats,
        summaries.stacked_region_series,
        summaries.state_period_summary,
        summaries.state_quantity_vs_amount,
        table_quality.fact_quality_profile,
        trends.monthly_change_alerts,
        trends.seasonal_index,
        trends.year_over_year,
    )
}
