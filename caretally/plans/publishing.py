"""Plans that publish the facts as a curated table or crosstab reports and read the output back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretally.jobs import crosstabs, curation
from caretally.operators.curation import CLEAN
from caretally.plans.sql_parts import BUSINESS_COLUMNS_SQL, merged_sql
from caretally.schemas import BUSINESS_COLUMNS
from caretally.session import new_scratch_dir
from caretally.sources.inputs import read_table


def curate_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the facts at their intended grain and return the clean and quarantined rows."""
    facts = read_table(spark, data_dir, "facts")
    output_dir = new_scratch_dir(spark, "curated")
    curation.curate_facts(facts, read_table(spark, data_dir, "geo"), output_dir)
    clean = (
        curation.open_clean_table(spark, output_dir)
        .read()
        .withColumn("status", F.lit(CLEAN))
    )
    rejected = (
        curation.open_quarantine_table(spark, output_dir)
        .read()
        .withColumn("n_rows", F.lit(1))
    )
    return clean.unionByName(rejected).select(
        "fact_id", "status", *BUSINESS_COLUMNS, "n_rows"
    )


CURATED_FACTS_SQL = f"""
WITH judged AS (
    SELECT *,
           CASE WHEN NOT regexp_full_match(period, '[0-9]{{4}}-(0[1-9]|1[0-2])') THEN 'undated'
                WHEN regexp_full_match(municipality_code, '[0-9]{{6,7}}') IS NOT TRUE THEN 'uncoded'
                WHEN municipality_code[1:2] NOT IN (SELECT prefix FROM geo) THEN 'unplaced'
                ELSE 'clean' END AS status
    FROM facts),
accepted AS (
    SELECT * EXCLUDE (state, region),
           count(*) OVER (PARTITION BY municipality_code, subgroup, period) AS n_rows,
           count(*) OVER (PARTITION BY municipality_code, municipality) AS n_spelled
    FROM judged WHERE status = 'clean'),
places AS (
    SELECT municipality_code, state, region,
           first(municipality ORDER BY n_spelled DESC, municipality) AS municipality
    FROM accepted JOIN geo ON prefix = municipality_code[1:2] GROUP BY ALL),
merged AS (
    SELECT * EXCLUDE (municipality)
    FROM ({merged_sql("accepted", "fact_id", "municipality_code, subgroup, period")}))
SELECT fact_id, status, {BUSINESS_COLUMNS_SQL}, n_rows FROM merged JOIN places USING (municipality_code)
UNION ALL SELECT fact_id, status, {BUSINESS_COLUMNS_SQL}, 1 FROM judged WHERE status <> 'clean'
"""


def publish_crosstabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one crosstab report per month and measure, and return the written lines."""
    output_dir = new_scratch_dir(spark, "crosstabs")
    crosstabs.publish_crosstabs(read_table(spark, data_dir, "facts"), output_dir)
    return crosstabs.read_crosstabs(spark, output_dir)


CROSSTAB_LINES_SQL = """
WITH figures AS (
    SELECT period, coalesce(municipality_code, '') AS code, municipality, subgroup,
           unnest(['quantity', 'amount']) AS measure,
           unnest([quantity::HUGEINT * 100, (amount::DECIMAL(28,2) * 100)::HUGEINT]) AS cents
    FROM facts),
sums AS (
    SELECT measure, period, code, municipality, subgroup, sum(cents) AS cents FROM figures
    GROUP BY measure, period, ROLLUP ((code, municipality)), ROLLUP (subgroup)),
columns AS (SELECT measure, period, subgroup FROM sums WHERE code IS NULL),
cells AS (
    SELECT measure, period, code, municipality, subgroup, sum(cents) AS cents
    FROM (FROM sums UNION ALL BY NAME
          FROM (SELECT measure, period, code, municipality FROM sums WHERE subgroup IS NULL)
          JOIN columns USING (measure, period))
    GROUP BY ALL),
lines AS (
    SELECT measure, period, 1 + row_number() OVER (
               PARTITION BY measure, period ORDER BY code NULLS LAST, municipality) AS line_no,
           [coalesce(if(code = '', '', code || ' ') || municipality, 'Total')] AS labels,
           list(CASE WHEN cents <> 0 THEN if(cents < 0, '-', '')
                         || replace(format('{:,}', (abs(cents) // 100)::BIGINT), ',', '.')
                         || if(measure = 'amount', printf(',%02d', (abs(cents) % 100)::INT), '')
                     ELSE '-' END ORDER BY subgroup NULLS LAST) AS numbers
    FROM cells GROUP BY measure, period, code, municipality
    UNION ALL
    SELECT measure, period, 1,
           ['Município'] || list(coalesce(subgroup, 'Total') ORDER BY subgroup NULLS LAST), []
    FROM columns GROUP BY measure, period)
SELECT measure, period, line_no,
       array_to_string(['"' || translate(label, ';' || chr(13) || chr(10), ',  ') || '"'
                        FOR label IN labels] || numbers, ';') AS line
FROM lines
"""
