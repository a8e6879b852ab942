"""Parsing steps from report files to half rows, each run over the full ``reports`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretally.operators import cells, framing, ingest, payloads
from caretally.operators.dealing import repartition_by_feed_month
from caretally.operators.filters import filter_active
from caretally.operators.geography import enrich_geography
from caretally.operators.merge import consolidate
from caretally.operators.rankings import top_by_quantity
from caretally.plans.sql_parts import BUSINESS_COLUMNS_SQL, TOTALS, merged_sql
from caretally.schemas import MEASURES, QUANTITY
from caretally.sources.inputs import read_reports_to_parse, read_table

_LABEL_COLUMNS = ("level", "municipality_code", "municipality")
_SPACE = r"\s\x0B\x85\pZ"


def _plain_text_sql(html: str) -> str:
    without_tags = f"regexp_replace({html}, '<[^>]+>', '', 'g')"
    return f"replace(replace(replace({without_tags}, '&nbsp;', ' '), '&amp;', '&'), '&lt;', '<')"


def _trimmed_sql(text: str, also: str = "") -> str:
    return f"regexp_replace({text}, '^[{_SPACE}{also}]+|[{_SPACE}{also}]+$', '', 'g')"


def tag_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the loadable flag, measure and period from each file name."""
    return ingest.tag_report_files(
        read_table(spark, data_dir, "reports").select("source_file")
    )


FILE_TAGS_SQL = r"""
SELECT source_file,
       regexp_matches(source_file, '\.(csv|htm|html)$') AS loadable,
       CASE WHEN name LIKE '%quantidade%' OR name LIKE '%qtd%' THEN 'quantity'
            WHEN name LIKE '%valor%' THEN 'amount' ELSE 'unknown' END AS measure,
       CASE WHEN named.year <> ''
                THEN printf('%s-%02d', named.year, strpos(months, named.month) // 4 + 1)
            WHEN numbered <> '' THEN replace(numbered, '_', '-')
            WHEN short <> '' THEN '20' || short[1:2] || '-' || short[3:4]
            ELSE 'unknown' END AS period
FROM (SELECT source_file,
             lower(split(source_file, '/')[-1]) AS name,
             'jan fev mar abr mai jun jul ago set out nov dez' AS months,
             regexp_extract(
                 name, '(?:^|[^a-z])(jan|fev|mar|abr|mai|jun|jul|ago|set|out|nov|dez)[-_]?(\d{4})',
                 ['month', 'year']) AS named,
             regexp_extract(name, '\d{4}_(0[1-9]|1[0-2])') AS numbered,
             regexp_extract(name, '\d\d(0[1-9]|1[0-2])\.csv$') AS short
      FROM reports)
"""


def tag_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files by feed and file name period to detect gaps and duplicate downloads."""
    tagged = ingest.tag_periods(read_table(spark, data_dir, "reports"))
    return tagged.groupBy("feed_id", "period").agg(F.count("*").alias("n_files"))


FILES_BY_PERIOD_SQL = f"""
SELECT feed_id, period, count(*) AS n_files
FROM ({FILE_TAGS_SQL}) JOIN reports USING (source_file) GROUP BY ALL
"""


def tag_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files by feed and file name measure to detect feeds that are missing a measure."""
    tagged = ingest.tag_measures(read_table(spark, data_dir, "reports"))
    return tagged.groupBy("feed_id", "measure").agg(F.count("*").alias("n_files"))


FILES_BY_MEASURE_SQL = f"""
SELECT feed_id, measure, count(*) AS n_files
FROM ({FILE_TAGS_SQL}) JOIN reports USING (source_file) GROUP BY ALL
"""


def flatten_html_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert HTML table reports to semicolon-delimited lines."""
    return payloads.flatten_html_tables(read_reports_to_parse(spark, data_dir))


_TABLE_LINES = rf"""
[coalesce(array_to_string(
     [replace({_trimmed_sql(_plain_text_sql("cell"))}, ';', ',')
      FOR cell IN regexp_extract_all(tr, '(?is)<th(?:[\s/][^>]*)?>(.*?)</th>', 1)
               || regexp_extract_all(tr, '(?is)<td(?:[\s/][^>]*)?>(.*?)</td>', 1)], ';'), '')
 FOR tr IN regexp_extract_all(
     regexp_extract(content, '(?is)<table(?:[\s/][^>]*)?>(.*?)</table>', 1),
     '(?is)<tr(?:[\s/][^>]*)?>(.*?)</tr>', 1)]
"""

TABLE_LINES_SQL = f"""
SELECT source_file, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line
FROM (SELECT source_file, {_TABLE_LINES} AS lines FROM reports)
"""


def extract_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the report text from each file and identify its source format."""
    extracted = payloads.extract_payloads(read_reports_to_parse(spark, data_dir))
    return extracted.select("source_file", "form", "payload")


_PRE_BLOCK = r"'(?is)<pre(?:[\s/][^>]*)?>(.*?)</pre>'"

PAYLOADS_SQL = rf"""
SELECT source_file,
       CASE WHEN NOT regexp_matches(content, '(?i)<html|<pre') THEN 'plain'
            WHEN regexp_matches(content, {_PRE_BLOCK}) THEN 'pre'
            WHEN regexp_matches(content, '(?is)<table([\s/][^>]*)?>.*</table>') THEN 'table'
            WHEN content LIKE '%;%' AND (content LIKE '%Município%' OR content ILIKE '%municipio%')
                THEN 'page' END AS form,
       CASE form WHEN 'plain' THEN content
                 WHEN 'pre' THEN {_plain_text_sql(f"regexp_extract(content, {_PRE_BLOCK}, 1)")}
                 WHEN 'table' THEN array_to_string({_TABLE_LINES}, chr(10))
                 WHEN 'page' THEN {_plain_text_sql("content")} END AS payload
FROM reports WHERE length(payload) >= 100
"""

_LINES_SQL = f"""
SELECT source_file, line_no, {_trimmed_sql("raw")} AS line, raw LIKE '%;%' AS separated,
       [{_trimmed_sql("field", also='"')} FOR field IN split(raw, ';')] AS fields
FROM (SELECT source_file, generate_subscripts(split(payload, chr(10)), 1)::INT AS line_no,
             unnest(split(payload, chr(10))) AS raw
      FROM ({PAYLOADS_SQL}))
"""


def _framed_sql(header_condition: str, end_condition: str) -> str:
    return f"""
    WITH lines AS ({_LINES_SQL}),
    headed AS (
        SELECT * FROM lines JOIN (
            SELECT source_file, min(line_no) AS header_no, arg_min(fields, line_no) AS header
            FROM lines WHERE {header_condition} GROUP BY ALL) USING (source_file)
        QUALIFY NOT bool_or({end_condition}) OVER (PARTITION BY source_file ORDER BY line_no))
    SELECT source_file, line_no, header, fields AS cells
    FROM headed WHERE line_no > header_no AND separated AND fields[1] <> ''
    """


def split_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach the report header to each data row before the footer, skipping non-data lines."""
    rows = framing.split_report_rows(extract_payloads(spark, data_dir))
    return rows.select("source_file", "line_no", "header", "cells")


LENIENT_ROWS_SQL = _framed_sql(
    "separated", "regexp_matches(line, '(?i)^(fonte|nota|obs|sele)')"
)


def split_report_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach the report header to each data row, reading only the contiguous block below it."""
    rows = framing.split_report_block(extract_payloads(spark, data_dir))
    return rows.select("source_file", "line_no", "header", "cells")


STRICT_ROWS_SQL = _framed_sql(
    """separated AND NOT regexp_matches(line, '^"(Fonte|Nota)')""",
    """line_no > header_no AND (NOT separated OR regexp_matches(line, '^"(Fonte|Nota|Total)'))""",
)


def parse_row_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each row label into code and name, add geography, and flag leaf rows versus totals."""
    lines = ingest.parse_labelled_lines(read_reports_to_parse(spark, data_dir))
    return enrich_geography(lines, read_table(spark, data_dir, "geo")).select(
        "source_file", "line_no", *_LABEL_COLUMNS, "state", "region", "is_leaf"
    )


def _labelled_sql(rows_sql: str) -> str:
    return rf"""
    SELECT * EXCLUDE (state, region), coalesce(state, '') AS state, coalesce(region, '') AS region,
           level = 'municipality'
               OR (level = 'uncoded' AND municipality NOT IN ('', '-')) AS is_leaf
    FROM (SELECT *, ltrim(cells[1], '.') AS undotted,
                 regexp_extract(undotted, '(?s)^(\d{{1,7}})[{_SPACE}]+.', 1) AS municipality_code,
                 {_trimmed_sql("undotted[length(municipality_code) + 1:]")} AS municipality,
                 CASE WHEN undotted ILIKE 'total%' THEN 'total'
                      ELSE ['uncoded', 'region', 'state', 'subtotal', 'subtotal', 'subtotal',
                            'municipality', 'municipality'][length(municipality_code) + 1]
                 END AS level
          FROM ({rows_sql}))
    LEFT JOIN geo ON prefix = municipality_code[1:2]
    """


ROW_LABELS_SQL = f"""
SELECT source_file, line_no, level, municipality_code, municipality, state, region, is_leaf
FROM ({_labelled_sql(LENIENT_ROWS_SQL)})
"""


def keep_leaf_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leaf (municipality-level) report rows with their raw cell values."""
    leaf_rows = cells.keep_leaf_rows(
        ingest.parse_labelled_lines(read_reports_to_parse(spark, data_dir))
    )
    return leaf_rows.select("source_file", "line_no", *_LABEL_COLUMNS, "cells")


LEAF_ROWS_SQL = f"""
SELECT source_file, line_no, level, municipality_code, municipality, cells
FROM ({_labelled_sql(LENIENT_ROWS_SQL)}) WHERE is_leaf
"""


def unpivot_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot all crosstabs to one row per municipality line and subgroup."""
    return ingest.extract_leaf_cells(read_reports_to_parse(spark, data_dir)).select(
        "source_file", "line_no", "col_no", "label", "subgroup", "cell"
    )


def _parsed_cells_sql(rows_sql: str) -> str:
    return rf"""
    SELECT *, replace(cell, '.', '') AS digits,
           regexp_full_match(digits, '[+-]?\d{{0,15}}(,\d*)?') AND regexp_matches(digits, '\d')
               AS is_number,
           if(is_number, replace(digits, ',', '.'), '0')::DECIMAL(24,6) AS value,
           NOT is_number AND cell NOT IN ('', '-', '...', '....') AS unparsable
    FROM (SELECT * EXCLUDE (header, cells), cells[1] AS label, unnest(header) AS subgroup,
                 unnest(cells) AS cell, generate_subscripts(cells, 1)::INT AS col_no
          FROM ({_labelled_sql(rows_sql)}))
    WHERE col_no > 1 AND lower(subgroup) NOT IN ('', 'total')
    """


PARSED_CELLS_SQL = _parsed_cells_sql(LENIENT_ROWS_SQL)

LEAF_CELLS_SQL = f"""
SELECT source_file, line_no, col_no, label, subgroup, cell FROM ({PARSED_CELLS_SQL}) WHERE is_leaf
"""


def parse_locale_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct cell string with its parsed numeric value and frequency."""
    cell_counts = (
        unpivot_cells(spark, data_dir)
        .groupBy("cell")
        .agg(F.count("*").alias("n_cells"))
    )
    return cells.parse_locale_numbers(cell_counts).select(
        "cell", "value", "unparsable", "n_cells"
    )


CELL_VALUES_SQL = f"""
SELECT cell, value, unparsable, count(*) AS n_cells FROM ({PARSED_CELLS_SQL}) WHERE is_leaf GROUP BY ALL
"""


def route_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loadable cell's raw text with the quantity and amount derived from it."""
    reports = ingest.filter_loadable_reports(read_reports_to_parse(spark, data_dir))
    routed = cells.route_measures(
        cells.parse_locale_numbers(ingest.extract_leaf_cells(reports))
    )
    return routed.select(
        "source_file", "line_no", "col_no", "measure", "cell", *MEASURES
    )


def _routed_sql(rows_sql: str) -> str:
    return f"""
    SELECT *, (CASE WHEN measure = 'quantity' THEN trunc(value) ELSE 0 END)::BIGINT AS quantity,
           (CASE WHEN measure = 'amount' THEN round(value, 2) ELSE 0 END)::DECIMAL(18,2) AS amount
    FROM ({_parsed_cells_sql(rows_sql)}) JOIN ({FILE_TAGS_SQL}) USING (source_file)
    WHERE is_leaf AND loadable AND measure <> 'unknown'
    """


ROUTED_CELLS_SQL = f"""
SELECT source_file, line_no, col_no, measure, cell, quantity, amount
FROM ({_routed_sql(LENIENT_ROWS_SQL)})
"""


def ingest_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all reports into half rows without storing them, as a dry run of a load."""
    geo = read_table(spark, data_dir, "geo")
    return ingest.ingest_reports(read_reports_to_parse(spark, data_dir), geo)


_HALF_ROW_COLUMNS = ", ".join(ingest.HALF_ROW_COLUMNS)
HALF_ROWS_SQL = f"SELECT {_HALF_ROW_COLUMNS} FROM ({_routed_sql(LENIENT_ROWS_SQL)})"
STRICT_HALF_ROWS_SQL = (
    f"SELECT {_HALF_ROW_COLUMNS} FROM ({_routed_sql(STRICT_ROWS_SQL)})"
)


def reports_to_top_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and deduplicate the raw reports, then return the top 20 municipalities by quantity."""
    reports = repartition_by_feed_month(
        ingest.tag_periods(read_table(spark, data_dir, "reports"))
    )
    half_rows = ingest.ingest_reports(reports, read_table(spark, data_dir, "geo"))
    merged = consolidate(half_rows, ["source_file", "line_no", "col_no"])
    return top_by_quantity(
        filter_active(merged, [QUANTITY]), ["municipality", "state"], n=20
    )


MERGED_REPORTS_SQL = f"""
SELECT {BUSINESS_COLUMNS_SQL}, source_file
FROM ({merged_sql(f"({HALF_ROWS_SQL})", "source_file, line_no, col_no")})
"""

TOP_REPORTED_MUNICIPALITIES_SQL = f"""
SELECT (row_number() OVER (ORDER BY total_quantity DESC, municipality, state))::INT AS position, *
FROM (SELECT municipality, state, {TOTALS}
      FROM ({MERGED_REPORTS_SQL}) WHERE quantity > 0 GROUP BY ALL)
QUALIFY position <= 20
"""
