"""Test each named query against its reference SQL on realistic, edge-case and empty tables."""

from itertools import accumulate

import pytest

from caretally.operators import scaling
from caretally.plans import (
    browsing,
    charts,
    dashboard,
    distributions,
    downloads,
    loading,
    maintenance,
    operations,
    parsing,
    publishing,
    quality,
    rankings,
    statistics,
    summaries,
    trends,
)
from caretally.plans.catalog import discover_queries
from tests.comparing import assert_matches_sql, rows_of

SQL_BY_FUNCTION = {
    downloads.classify_responses: downloads.VERDICTS_SQL,
    downloads.report_manifest: downloads.MANIFEST_SQL,
    downloads.report_coverage: downloads.COVERAGE_SQL,
    downloads.save_accepted_responses: downloads.ACCEPTED_REPORTS_SQL,
    downloads.responses_to_facts: downloads.DOWNLOADED_FACTS_SUMMARY_SQL,
    parsing.tag_report_files: parsing.FILE_TAGS_SQL,
    parsing.tag_periods: parsing.FILES_BY_PERIOD_SQL,
    parsing.tag_measures: parsing.FILES_BY_MEASURE_SQL,
    parsing.flatten_html_tables: parsing.TABLE_LINES_SQL,
    parsing.extract_payloads: parsing.PAYLOADS_SQL,
    parsing.split_report_rows: parsing.LENIENT_ROWS_SQL,
    parsing.split_report_block: parsing.STRICT_ROWS_SQL,
    parsing.parse_row_labels: parsing.ROW_LABELS_SQL,
    parsing.keep_leaf_rows: parsing.LEAF_ROWS_SQL,
    parsing.unpivot_cells: parsing.LEAF_CELLS_SQL,
    parsing.parse_locale_numbers: parsing.CELL_VALUES_SQL,
    parsing.route_measures: parsing.ROUTED_CELLS_SQL,
    parsing.ingest_reports: parsing.HALF_ROWS_SQL,
    parsing.reports_to_top_municipalities: parsing.TOP_REPORTED_MUNICIPALITIES_SQL,
    loading.full_refresh_load: loading.REFRESHED_FACTS_SQL,
    loading.load_and_consolidate: loading.CONSOLIDATED_FACTS_SQL,
    maintenance.setup_store: maintenance.STORE_CONTENTS_SQL,
    maintenance.append_facts: maintenance.APPENDED_TOTALS_SQL,
    maintenance.consolidate: maintenance.MERGED_HALF_ROWS_SQL,
    maintenance.append_and_merge: maintenance.APPENDED_AND_MERGED_SQL,
    maintenance.upsert_revisions: maintenance.REVISED_FACTS_SQL,
    maintenance.reload_periods: maintenance.RELOADED_PERIODS_SQL,
    maintenance.backfill_measures: maintenance.BACKFILLED_SQL,
    maintenance.dedup_keep_first: maintenance.DEDUPLICATED_FACTS_SQL,
    maintenance.enrich_geography: maintenance.GEOGRAPHY_REPAIRS_SQL,
    maintenance.revision_history: maintenance.REVISION_HISTORY_SQL,
    quality.report_outcomes: quality.FILE_OUTCOMES_SQL,
    quality.reconcile_report_totals: quality.MISMATCHED_TOTALS_SQL,
    quality.header_drift: quality.HEADING_CHANGES_SQL,
    quality.repeated_downloads: quality.DUPLICATE_REPORTS_SQL,
    quality.load_audit: quality.EXPECTED_AUDIT_ENTRIES_SQL,
    quality.reconcile_load_audit: quality.AUDIT_PROBLEMS_SQL,
    quality.fact_quality_profile: quality.QUALITY_PROFILE_SQL,
    quality.name_key_collisions: quality.NAME_COLLISIONS_SQL,
    quality.unpaired_halves: quality.UNPAIRED_SQL,
    quality.name_variants: quality.NONCANONICAL_SPELLINGS_SQL,
    quality.subgroup_lineage: quality.HEADING_LIFETIMES_SQL,
    quality.reporting_gaps: quality.MISSING_MONTHS_SQL,
    dashboard.kpi_summary: dashboard.LABELLED_KPIS_SQL,
    dashboard.load_summary: dashboard.LOAD_SUMMARY_SQL,
    dashboard.home_dashboard: dashboard.HOME_PAGE_SQL,
    dashboard.read_facts: dashboard.AVAILABLE_FACTS_SQL,
    dashboard.kpi_snapshot: dashboard.SERVED_KPIS_SQL,
    dashboard.adhoc_sql: dashboard.STATES_OF_A_REGION_SQL,
    browsing.filter_in: browsing.SELECTED_FACTS_SQL,
    browsing.filter_facts: browsing.ACTIVE_SELECTED_FACTS_SQL,
    browsing.filter_equals: browsing.STATE_MONTH_FACTS_SQL,
    browsing.filter_active: browsing.ACTIVE_FACTS_SQL,
    browsing.search_municipality: browsing.SEARCH_MATCHES_SQL,
    browsing.dimension_values: browsing.FILTER_CHOICES_SQL,
    browsing.states_in_regions: browsing.STATE_CHOICES_SQL,
    browsing.page_count: browsing.PAGE_COUNT_SQL,
    browsing.browse_page: browsing.THIRD_PAGE_SQL,
    browsing.browse_projection: browsing.DISPLAYED_FACTS_SQL,
    browsing.export_csv: browsing.CSV_RECORDS_SQL,
    summaries.state_period_summary: summaries.STATE_MONTHS_SQL,
    summaries.region_period_summary: summaries.REGION_MONTHS_SQL,
    summaries.period_totals: summaries.MONTHLY_TOTALS_SQL,
    summaries.region_totals: summaries.REGION_TOTALS_SQL,
    summaries.region_share: summaries.REGION_SHARES_SQL,
    summaries.region_stats: summaries.REGION_STATS_SQL,
    summaries.period_stats: summaries.MONTHLY_STATS_SQL,
    summaries.geo_hierarchy: summaries.GEO_HIERARCHY_SQL,
    summaries.state_quantity_vs_amount: summaries.STATE_SCATTER_SQL,
    summaries.period_region_totals: summaries.MONTHLY_REGION_TOTALS_SQL,
    summaries.stacked_region_series: summaries.STACKED_BANDS_SQL,
    summaries.label_totals: summaries.LABELLED_TOTALS_SQL,
    rankings.top_municipalities: rankings.TOP_MUNICIPALITIES_SQL,
    rankings.top_states: rankings.TOP_STATES_SQL,
    rankings.top_subgroups: rankings.TOP_SUBGROUPS_SQL,
    rankings.top_state_stats: rankings.TOP_STATE_STATS_SQL,
    rankings.top_subgroup_stats: rankings.TOP_SUBGROUP_STATS_SQL,
    rankings.leading_subgroups_by_region: rankings.LEADING_SUBGROUPS_SQL,
    rankings.top_cross_section: rankings.CROSS_SECTION_SQL,
    rankings.cross_section_matrix: rankings.CROSS_SECTION_MATRIX_SQL,
    statistics.basic_stats: statistics.BASIC_STATS_SQL,
    statistics.quantile_stats: statistics.QUANTILES_SQL,
    statistics.mode_stat: statistics.MODES_SQL,
    statistics.dispersion_stats: statistics.DISPERSION_SQL,
    statistics.shape_stats: statistics.SHAPE_SQL,
    statistics.statistics_report: statistics.PROFILE_LINES_SQL,
    statistics.summary_table: statistics.MONTHLY_PROFILE_LINES_SQL,
    statistics.subgroup_distribution_profile: statistics.SUBGROUP_PROFILES_SQL,
    statistics.normality_test: statistics.NORMALITY_SQL,
    statistics.quantity_amount_correlation: statistics.CORRELATIONS_SQL,
    distributions.histogram: distributions.HISTOGRAM_SQL,
    distributions.box_stats: distributions.BOX_PLOTS_SQL,
    distributions.extreme_outliers: distributions.EXTREME_OUTLIERS_SQL,
    distributions.unit_cost_outliers: distributions.EXTREME_UNIT_COSTS_SQL,
    distributions.hub_municipalities: distributions.HUBS_SQL,
    distributions.regional_concentration: distributions.CONCENTRATION_SQL,
    charts.publish_chart_tables: charts.CHART_CHECKS_SQL,
    trends.seasonal_index: trends.SEASONS_SQL,
    trends.year_over_year: trends.YEARLY_CHANGES_SQL,
    trends.weighted_moving_average: trends.MOVING_AVERAGES_SQL,
    trends.monthly_change_alerts: trends.CHANGE_ALERTS_SQL,
    trends.care_gaps: trends.EXPECTED_VOLUMES_SQL,
    trends.spending_change_breakdown: trends.SPENDING_EFFECTS_SQL,
    maintenance.withdraw_faulty_loads: maintenance.WITHDRAWN_FACTS_SQL,
    publishing.curate_facts: publishing.CURATED_FACTS_SQL,
    publishing.publish_crosstabs: publishing.CROSSTAB_LINES_SQL,
    operations.sync_latest_reports: operations.SYNCED_EDITIONS_SQL,
    operations.store_lookups: operations.LOOKED_UP_FACTS_SQL,
}

# Sampling, approximate, iterative and model queries are tested separately against brute force.
FUNCTIONS_WITHOUT_SQL = [
    "sample_rows",
    "sampled_histogram",
    "sampled_box_stats",
    "approx_kpi_rollup",
    "approx_quantiles",
    "peel_outliers",
    "municipality_clusters",
    "demand_forecast",
    "impute_missing_amounts",
]


@pytest.mark.parametrize("query", SQL_BY_FUNCTION, ids=lambda query: query.__name__)
def test_query_matches_sql(spark, any_dir, query):
    assert_matches_sql(query(spark, any_dir), SQL_BY_FUNCTION[query], any_dir)


@pytest.mark.parametrize(
    "query",
    [
        browsing.export_csv,
        distributions.box_stats,
        distributions.hub_municipalities,
        quality.name_key_collisions,
        statistics.subgroup_distribution_profile,
    ],
    ids=lambda query: query.__name__,
)
def test_query_matches_sql_without_broadcasts(
    spark, awkward_dir, monkeypatch, setting, query
):
    monkeypatch.setattr(scaling, "_FIXED_FIELD_BYTES", scaling.MAX_BROADCAST_BYTES + 1)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_matches_sql(query(spark, awkward_dir), SQL_BY_FUNCTION[query], awkward_dir)


@pytest.mark.parametrize("min_hot_rows", [0, 100], ids=["all keys", "the largest keys"])
@pytest.mark.parametrize(
    "query", [maintenance.backfill_measures, maintenance.revision_history]
)
def test_query_matches_sql_with_hot_keys(
    spark, awkward_dir, monkeypatch, query, min_hot_rows
):
    monkeypatch.setattr(scaling, "MIN_HOT_ROWS", min_hot_rows)
    assert_matches_sql(query(spark, awkward_dir), SQL_BY_FUNCTION[query], awkward_dir)


def test_audited_load_matches_sql_excluding_load_timestamp(spark, any_dir):
    entries = loading.audited_csv_load(spark, any_dir)
    assert_matches_sql(entries.drop("loaded_at"), loading.AUDITED_FILES_SQL, any_dir)
    assert entries.filter("loaded_at IS NULL").isEmpty()


def test_concurrent_loads_match_sql_and_commit_serially(spark, any_dir):
    loads = operations.concurrent_loads(spark, any_dir)
    unordered = loads.drop("change_no", "rows_after")
    assert_matches_sql(unordered, operations.CONCURRENT_FILE_LOADS_SQL, any_dir)
    commits = rows_of(
        loads.groupBy("change_no", "rows_after", "writer").sum("rows_stored")
    )
    cumulative_counts = accumulate(commit[-1] for commit in commits)
    assert [commit[:2] for commit in commits] == list(
        enumerate(cumulative_counts, start=1)
    )


@pytest.mark.parametrize("name", FUNCTIONS_WITHOUT_SQL)
def test_query_without_sql_returns_no_rows_for_empty_input(spark, empty_dir, name):
    assert discover_queries()[name](spark, empty_dir).collect() == []


def test_all_queries_are_tested():
    tested = {query.__name__ for query in SQL_BY_FUNCTION} | set(FUNCTIONS_WITHOUT_SQL)
    assert tested | {"audited_csv_load", "concurrent_loads"} == set(discover_queries())
