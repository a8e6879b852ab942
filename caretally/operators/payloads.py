"""The first parsing step: extract the report text from raw file content."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretally.functions import markup

MIN_PAYLOAD_CHARS = 100

# A non-null value in this column marks a chunk of a large report whose text is already extracted.
# The value is the offset that maps the chunk's line numbers to the report's.
LINE_SHIFT = "line_shift"

# The label column's header, used to distinguish a page of raw report lines from an error page.
LABEL_HEADING = "Município|(?i:municipio)"


def extract_payload(content: Column, min_chars: int = MIN_PAYLOAD_CHARS) -> Column:
    """Return an array of one ``(form, payload)`` struct, or an empty array if no text is usable.

    The formats are tried in order: 'plain' text, the first 'pre' block, the first 'table', and a
    whole 'page' that looks like a report.
    """

    def build_payload(form: str, text: Column) -> Column:
        return F.struct(F.lit(form).alias("form"), text.alias("payload"))

    pre_text = markup.plain_text(markup.extract_first_element(content, "pre"))
    table_text = F.array_join(markup.table_lines(content), "\n")
    is_report_page = content.contains(";") & content.rlike(LABEL_HEADING)
    payload = (
        F.when(~markup.is_html(content), build_payload("plain", content))
        .when(markup.has_element(content, "pre"), build_payload("pre", pre_text))
        .when(markup.has_element(content, "table"), build_payload("table", table_text))
        .when(is_report_page, build_payload("page", markup.plain_text(content)))
    )
    # Filter the array rather than the rows so that Spark does not extract each payload twice.
    return F.filter(F.array(payload), lambda x: F.length(x["payload"]) >= min_chars)


def extract_payloads(
    reports: DataFrame, min_chars: int = MIN_PAYLOAD_CHARS
) -> DataFrame:
    """Replace ``content`` with ``form`` and ``payload``, dropping files without usable text."""
    payloads = extract_payload(F.col("content"), min_chars)
    if LINE_SHIFT in reports.columns:
        chunk = F.struct(
            F.lit("piece").alias("form"), F.col("content").alias("payload")
        )
        payloads = F.when(F.col(LINE_SHIFT).isNull(), payloads).otherwise(
            F.array(chunk)
        )
    return reports.select("*", F.inline(payloads)).drop("content")


def flatten_html_tables(reports: DataFrame) -> DataFrame:
    """Explode each report's first HTML table into ``(source_file, line_no, line)`` rows."""
    lines = F.posexplode(markup.table_lines(F.col("content"))).alias("offset", "line")
    return reports.select("source_file", lines).select(
        "source_file", (F.col("offset") + 1).alias("line_no"), "line"
    )
