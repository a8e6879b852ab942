"""Data quality checks on the report files, audit trail and loaded rows."""

from pyspark.sql import DataFrame, SparkSession

from caretally.jobs.loading import quarantine_reports
from caretally.operators import dimensions, report_quality, table_quality
from caretally.plans.parsing import (
    PARSED_CELLS_SQL,
    FILE_TAGS_SQL,
    HALF_ROWS_SQL,
    LENIENT_ROWS_SQL,
    PAYLOADS_SQL,
)
from caretally.plans.sql_parts import ALL_MONTHS, KEY_COLUMNS_SQL, TOTALS, merged_sql
from caretally.session import new_scratch_dir
from caretally.sources.inputs import read_reports_to_parse, read_table
from caretally.sources.store import Store


def report_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report file's load outcome and quarantine the files that cannot be loaded."""
    store = Store(spark, new_scratch_dir(spark, "store"))
    return quarantine_reports(read_reports_to_parse(spark, data_dir), store)


FILE_OUTCOMES_SQL = f"""
WITH lines AS (
    SELECT source_file, count(*) FILTER (len(cells) <> len(header)) AS ragged
    FROM ({LENIENT_ROWS_SQL}) GROUP BY ALL),
cells AS (
    SELECT source_file, count(*) AS figures, count(*) FILTER (unparsable) AS unreadable
    FROM ({PARSED_CELLS_SQL}) WHERE is_leaf GROUP BY ALL)
SELECT source_file,
       CASE WHEN NOT loadable THEN 'wrong_extension' WHEN measure = 'unknown' THEN 'unknown_measure'
            WHEN form IS NULL THEN 'no_payload' WHEN ragged IS NULL THEN 'no_rows'
            WHEN figures IS NULL THEN 'no_cells' ELSE 'loaded' END AS outcome,
       period = 'unknown' AS undated,
       if(outcome = 'loaded', figures, 0) AS n_cells,
       if(outcome = 'loaded', unreadable, 0) AS n_unparsable,
       if(outcome = 'loaded', ragged, 0) AS n_ragged
FROM ({FILE_TAGS_SQL}) LEFT JOIN ({PAYLOADS_SQL}) USING (source_file)
LEFT JOIN lines USING (source_file) LEFT JOIN cells USING (source_file)
"""


def reconcile_report_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find totals that differ from their leaf row sums, a sign of missing or duplicate rows."""
    return report_quality.reconcile_report_totals(
        read_table(spark, data_dir, "reports")
    )


MISMATCHED_TOTALS_SQL = f"""
WITH figures AS MATERIALIZED ({PARSED_CELLS_SQL})
SELECT printed.source_file, printed.line_no, printed.col_no, printed.level, printed.subgroup,
       printed.value::DECIMAL(34,6) AS stated,
       coalesce(sum(leaf.value), 0)::DECIMAL(34,6) AS computed,
       (stated - computed)::DECIMAL(34,6) AS difference
FROM figures AS printed
LEFT JOIN (FROM figures WHERE is_leaf) AS leaf
    ON leaf.source_file = printed.source_file AND leaf.col_no = printed.col_no
   AND starts_with(leaf.municipality_code, printed.municipality_code)
WHERE printed.level IN ('total', 'region', 'state')
GROUP BY 1, 2, 3, 4, 5, 6 HAVING difference <> 0
"""


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect subgroup columns added to or removed from a feed's reports between months."""
    return report_quality.detect_header_drift(read_reports_to_parse(spark, data_dir))


HEADING_CHANGES_SQL = f"""
WITH months AS (
    SELECT feed_id, measure, period, lag(period) OVER feed AS previous_period,
           list(DISTINCT subgroup) AS now, lag(list(DISTINCT subgroup)) OVER feed AS before
    FROM ({HALF_ROWS_SQL}) JOIN reports USING (source_file) WHERE period <> 'unknown'
    GROUP BY feed_id, measure, period
    WINDOW feed AS (PARTITION BY feed_id, measure ORDER BY period))
SELECT feed_id, measure, period, previous_period, subgroup,
       if(subgroup IN now, 'added', 'removed') AS change
FROM (SELECT *, unnest(now || before) AS subgroup FROM months WHERE previous_period IS NOT NULL)
WHERE (subgroup IN now) <> (subgroup IN before)
"""


def repeated_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports downloaded more than once, distinguishing exact duplicates from revisions."""
    return report_quality.find_duplicate_downloads(
        read_reports_to_parse(spark, data_dir)
    )


DUPLICATE_REPORTS_SQL = f"""
SELECT feed_id, measure, period, count(*) AS n_files, count(DISTINCT payload) AS n_versions,
       last(source_file ORDER BY saved_at, source_file) AS latest_file
FROM reports JOIN ({FILE_TAGS_SQL}) USING (source_file) JOIN ({PAYLOADS_SQL}) USING (source_file)
WHERE loadable AND measure <> 'unknown' AND period <> 'unknown'
GROUP BY ALL HAVING n_files > 1
"""


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the expected audit entries from the stored half rows."""
    return table_quality.load_audit(read_table(spark, data_dir, "half_rows"))


EXPECTED_AUDIT_ENTRIES_SQL = """
SELECT load_id, source_file, measure, period, count(*) AS rows_loaded, max(loaded_at) AS loaded_at
FROM half_rows GROUP BY ALL
"""


def reconcile_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find partial loads and loads with incorrect audit entries."""
    half_rows = read_table(spark, data_dir, "half_rows")
    return table_quality.reconcile_load_audit(
        half_rows, read_table(spark, data_dir, "load_audit")
    )


AUDIT_PROBLEMS_SQL = """
SELECT load_id, source_file, count(half_id) AS rows_stored, count(audit_id) AS n_entries,
       first(rows_loaded ORDER BY audit_id DESC NULLS LAST) AS rows_claimed,
       CASE WHEN n_entries = 0 THEN 'not_audited' WHEN rows_stored = 0 THEN 'no_rows'
            WHEN n_entries > 1 THEN 'audited_twice' WHEN rows_claimed IS NULL THEN 'no_count'
            WHEN rows_claimed <> rows_stored THEN 'count_differs' END AS problem
FROM (FROM half_rows UNION ALL BY NAME FROM load_audit)
GROUP BY load_id, source_file HAVING problem IS NOT NULL
"""


def fact_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate keys and suspect values in the fact table by month."""
    return table_quality.fact_quality_profile(read_table(spark, data_dir, "facts"))


QUALITY_PROFILE_SQL = f"""
WITH keys AS (
    SELECT period, count(*) > 1 AS repeated,
           count(DISTINCT quantity) FILTER (quantity > 0) > 1
               OR count(DISTINCT amount) FILTER (amount > 0) > 1 AS conflicting
    FROM facts GROUP BY {KEY_COLUMNS_SQL}),
grain AS (
    SELECT period, count(*) AS n_keys, count(*) FILTER (repeated) AS n_repeated_keys,
           count(*) FILTER (conflicting) AS n_conflicting_keys
    FROM keys GROUP BY period)
SELECT period, count(*) AS n_rows, n_keys, n_repeated_keys, n_conflicting_keys,
       count(*) FILTER (quantity IS NULL OR amount IS NULL) AS n_null,
       count(*) FILTER (low < 0) AS n_negative, count(*) FILTER (low = 0 AND high = 0) AS n_empty,
       count(*) FILTER (low = 0 AND high > 0) AS n_one_sided,
       count(*) FILTER (coalesce(state, '') = '') AS n_unplaced
FROM (SELECT *, least(coalesce(quantity, 0), coalesce(amount, 0)) AS low,
             greatest(coalesce(quantity, 0), coalesce(amount, 0)) AS high FROM facts)
JOIN grain USING (period) GROUP BY ALL
"""


def name_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantify the data loss from merging on name alone, for each name shared by several codes."""
    return table_quality.find_name_key_collisions(
        read_table(spark, data_dir, "half_rows")
    )


def _merged_totals_sql(merge_key: str) -> str:
    return f"""
    SELECT municipality, count(DISTINCT [municipality_code]) AS codes, count(*) AS n,
           sum(quantity)::BIGINT AS quantity, sum(amount)::DECIMAL(28,2) AS amount
    FROM ({merged_sql("half_rows", "half_id", merge_key)}) GROUP BY municipality
    """


NAME_COLLISIONS_SQL = f"""
SELECT municipality, by_code.codes AS n_codes, by_code.n AS rows_by_code, by_name.n AS rows_by_name,
       by_code.quantity AS quantity_by_code, by_name.quantity AS quantity_by_name,
       by_code.amount AS amount_by_code, by_name.amount AS amount_by_name
FROM ({_merged_totals_sql(KEY_COLUMNS_SQL)}) AS by_code
JOIN ({_merged_totals_sql("municipality, subgroup, period")}) AS by_name USING (municipality)
WHERE by_code.codes > 1
"""


def unpaired_halves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that have half rows for only one of the two measures."""
    return table_quality.find_unpaired_half_rows(
        read_table(spark, data_dir, "half_rows")
    )


UNPAIRED_SQL = f"""
SELECT {KEY_COLUMNS_SQL}, if(min(measure) = 'amount', 'quantity', 'amount') AS missing_measure,
       count(*) AS n_rows, min(half_id) AS first_half_id,
       arg_min(source_file, half_id) AS source_file
FROM half_rows WHERE measure IN ('quantity', 'amount')
GROUP BY {KEY_COLUMNS_SQL} HAVING count(DISTINCT measure) = 1
"""


def name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find non-canonical spellings of a municipality's name, which split its totals in rankings."""
    return dimensions.name_variants(read_table(spark, data_dir, "facts"))


NONCANONICAL_SPELLINGS_SQL = f"""
SELECT municipality_code,
       first(municipality) OVER (PARTITION BY municipality_code
                                 ORDER BY count(*) DESC, municipality) AS usual_name,
       municipality, count(*) AS n_rows, {TOTALS}
FROM facts WHERE municipality_code <> ''
GROUP BY municipality_code, municipality QUALIFY municipality <> usual_name
"""


def subgroup_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subgroup header's first and last period, and its new name if renamed."""
    return dimensions.subgroup_lineage(read_table(spark, data_dir, "facts"))


HEADING_LIFETIMES_SQL = f"""
SELECT *, CASE WHEN subgroup SIMILAR TO '(?s)[0-9].*' THEN lead(subgroup) OVER (
              PARTITION BY regexp_extract(subgroup, '^[0-9]*')
              ORDER BY first_period, last_period, subgroup) END AS renamed_to
FROM (SELECT subgroup, min(period) AS first_period, max(period) AS last_period,
             count(DISTINCT period) AS n_periods
      FROM facts JOIN {ALL_MONTHS} USING (period) GROUP BY subgroup)
"""


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps between reported months in each municipality's time series."""
    return dimensions.reporting_gaps(read_table(spark, data_dir, "facts"))


MISSING_MONTHS_SQL = f"""
WITH seen AS (
    SELECT DISTINCT municipality_code, period, month
    FROM facts JOIN {ALL_MONTHS} USING (period) WHERE municipality_code <> '')
SELECT earlier.municipality_code, earlier.period AS last_seen, later.period AS seen_again,
       (date_diff('month', earlier.month, later.month) - 1)::INT AS n_missing
FROM seen AS later ASOF JOIN seen AS earlier
    ON later.municipality_code = earlier.municipality_code AND later.month > earlier.month
WHERE n_missing > 0
"""
