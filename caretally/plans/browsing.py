"""Queries for the data page: filters, filter options, search, pagination, sampling and export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretally.operators import browsing, filters, sampling
from caretally.operators.scaling import materialize
from caretally.plans.sql_parts import BUSINESS_COLUMNS_SQL
from caretally.schemas import BUSINESS_COLUMNS, FACTS_SCHEMA, MEASURES
from caretally.session import new_scratch_dir
from caretally.sources import csv_export
from caretally.sources.inputs import read_table

SELECTION = filters.Selection(
    regions=("Brejal", "Costa Áurea"),
    states=("BL", "CD", "CT", "SQ"),
    subgroups=("1101 Acolhimento de rotina", "1301 Exames de alta frequência"),
)
PAGE_FILTER = browsing.PageFilter(region="Costa Áurea", search_text="são")
SEARCH_TEXTS = ("são", "s_o t", "NOVA%e", "d'aq")
CHOSEN_REGIONS = ("Altamar", "Costa Áurea")

_ORDER_BY_SQL = "municipality, period, subgroup, municipality_code NULLS FIRST, fact_id"


def _read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "facts").select("fact_id", *BUSINESS_COLUMNS)


def _ascii_lower_sql(expr: str) -> str:
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def filter_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the facts that match the regions, states and subgroups in ``SELECTION``."""
    return filters.filter_in(_read_facts(spark, data_dir), SELECTION)


SELECTED_FACTS_SQL = f"""
SELECT fact_id, {BUSINESS_COLUMNS_SQL} FROM facts
WHERE region IN {SELECTION.regions} AND state IN {SELECTION.states}
  AND subgroup IN {SELECTION.subgroups}
"""


def filter_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the facts that match ``SELECTION`` and have a positive quantity and amount."""
    return filters.filter_facts(
        _read_facts(spark, data_dir), SELECTION, positive=MEASURES
    )


ACTIVE_SELECTED_FACTS_SQL = f"{SELECTED_FACTS_SQL} AND quantity > 0 AND amount > 0"


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the facts for one state and month."""
    return filters.filter_equals(
        _read_facts(spark, data_dir), state="CT", period="2025-06"
    )


STATE_MONTH_FACTS_SQL = f"""
SELECT fact_id, {BUSINESS_COLUMNS_SQL} FROM facts WHERE state = 'CT' AND period = '2025-06'
"""


def filter_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the facts with a positive quantity and amount and a known state and region."""
    return filters.filter_active(
        _read_facts(spark, data_dir), MEASURES, known=["state", "region"]
    )


ACTIVE_FACTS_SQL = f"""
SELECT fact_id, {BUSINESS_COLUMNS_SQL} FROM facts
WHERE quantity > 0 AND amount > 0 AND state <> '' AND region <> ''
"""


def search_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run four partial-name searches and count the facts for each matching municipality."""
    return browsing.count_search_matches(_read_facts(spark, data_dir), SEARCH_TEXTS)


SEARCH_MATCHES_SQL = f"""
SELECT search_text, municipality, state, count(*) AS n_rows
FROM (SELECT *, unnest(['são', 's_o t', 'NOVA%e', 'd''aq']) AS search_text FROM facts)
WHERE {_ascii_lower_sql("municipality")} LIKE '%' || {_ascii_lower_sql("search_text")} || '%'
GROUP BY ALL
"""


def dimension_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sorted distinct values of the four filter dimensions."""
    return browsing.dimension_values(_read_facts(spark, data_dir))


FILTER_CHOICES_SQL = """
SELECT *, (row_number() OVER (PARTITION BY dimension ORDER BY value))::INT AS position
FROM (SELECT 'region' AS dimension, region AS value FROM facts WHERE region <> ''
      UNION SELECT 'state', state FROM facts WHERE state <> ''
      UNION SELECT 'period', period FROM facts
      UNION SELECT 'subgroup', subgroup FROM facts)
"""


def states_in_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the state filter options for two selected regions ('chosen') and for none ('none')."""
    facts = _read_facts(spark, data_dir)

    def get_state_options(label: str, regions: tuple[str, ...]) -> DataFrame:
        states_df = browsing.states_in_regions(facts, regions)
        return states_df.select(F.lit(label).alias("selection"), "*")

    return get_state_options("chosen", CHOSEN_REGIONS).union(
        get_state_options("none", ())
    )


STATE_CHOICES_SQL = f"""
SELECT *, (row_number() OVER (PARTITION BY selection ORDER BY state))::INT AS position
FROM (SELECT 'chosen' AS selection, state FROM facts
      WHERE region IN {CHOSEN_REGIONS} AND state IS NOT NULL
      UNION SELECT 'none', state FROM facts WHERE state <> '')
"""


def page_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matching rows and result pages for a search within a region."""
    return browsing.count_pages(PAGE_FILTER.apply(_read_facts(spark, data_dir)))


_MATCHING_FACTS_SQL = f"facts WHERE region = 'Costa Áurea' AND {_ascii_lower_sql('municipality')} LIKE '%são%'"

PAGE_COUNT_SQL = f"""
SELECT count(*) AS total_rows, greatest(ceil(total_rows / 50), 1)::BIGINT AS total_pages
FROM {_MATCHING_FACTS_SQL}
"""


def browse_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the third page of facts matching ``PAGE_FILTER`` and export it as CSV."""
    page_df = materialize(
        browsing.get_page(_read_facts(spark, data_dir), PAGE_FILTER, page=3)
    )
    csv_export.export_page(page_df, new_scratch_dir(spark, "page"))
    return page_df


THIRD_PAGE_SQL = f"""
SELECT row_number() OVER (ORDER BY {_ORDER_BY_SQL}) AS position, {BUSINESS_COLUMNS_SQL},
       count(*) OVER () AS total_rows, ceil(count(*) OVER () / 50)::BIGINT AS total_pages
FROM {_MATCHING_FACTS_SQL} QUALIFY position BETWEEN 101 AND 150
"""


def browse_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all facts matching ``PAGE_FILTER``, with columns aliased to their display names."""
    return browsing.select_display_columns(
        PAGE_FILTER.apply(_read_facts(spark, data_dir))
    )


DISPLAYED_FACTS_SQL = f"""
SELECT {", ".join(f'{name} AS "{display_name}"' for name, display_name in browsing.DISPLAY_NAMES.items())}
FROM {_MATCHING_FACTS_SQL}
"""


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic sample of 10,000 facts with a positive quantity."""
    eligible_df = filters.filter_active(_read_facts(spark, data_dir), ["quantity"])
    return sampling.sample_rows(eligible_df, size=10_000)


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all facts as sorted CSV, and return the numbered records as they were written."""
    output_dir = new_scratch_dir(spark, "export")
    csv_export.export_csv(read_table(spark, data_dir, "facts"), output_dir)
    return csv_export.read_csv_records(spark, output_dir)


CSV_RECORDS_SQL = rf"""
SELECT 0::BIGINT AS record_no, '{";".join(FACTS_SCHEMA.names)}' AS record
UNION ALL
SELECT row_number() OVER (ORDER BY {_ORDER_BY_SQL}),
       array_to_string(
           [CASE WHEN regexp_matches(field, '[;"\r\n]') THEN '"' || replace(field, '"', '""') || '"'
                 ELSE coalesce(field, '') END
            FOR field IN [fact_id::VARCHAR, municipality, municipality_code, state, region,
                          subgroup, period, quantity::VARCHAR, replace(amount::VARCHAR, '.', ','),
                          strftime(loaded_at, '%Y-%m-%dT%H:%M:%S.%f')]], ';')
FROM facts
"""
