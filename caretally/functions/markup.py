"""Minimal HTML parsing for report pages. Tags are case-insensitive, and nesting is not supported.

All patterns run in linear time, even on truncated pages or unclosed tags.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from caretally.functions.text import strip

# HTML entities used in report pages, in replacement order.
HTML_ENTITIES = (("&nbsp;", " "), ("&amp;", "&"), ("&lt;", "<"))


def _opening_tag_pattern(tag: str) -> str:
    return rf"<{tag}(?=[\s/>])[^>]*+"


def _inner_html_pattern(tag: str) -> str:
    return rf"[^<]*+(?:<(?!/{tag}>)[^<]*+)*+"


def _first_element_pattern(tag: str) -> str:
    return rf"(?is)\A(?>.*?{_opening_tag_pattern(tag)})>({_inner_html_pattern(tag)})</{tag}>"


def is_html(content: Column) -> Column:
    """Check whether the content is HTML rather than plain text. File extensions are unreliable."""
    return content.contains("<") & content.rlike("(?i)<(?:html|pre)")


def has_element(html: Column, tag: str) -> Column:
    """Check whether ``tag`` is opened and later closed."""
    return html.rlike(_first_element_pattern(tag))


def extract_first_element(html: Column, tag: str) -> Column:
    """Return the inner HTML of the first ``tag`` element, or '' if none is closed."""
    return F.regexp_extract(html, _first_element_pattern(tag), 1)


def after_opening(html: Column, tag: str) -> Column:
    """Return everything after the first opening ``tag``, or null if there is none."""
    pattern = rf"(?is)\A(?>.*?{_opening_tag_pattern(tag)})>"
    return F.when(html.rlike(pattern), F.regexp_replace(html, pattern, ""))


def has_closing(html: Column, tag: str) -> Column:
    """Check for a closing ``tag``, with or without a matching opening tag."""
    return html.rlike(f"(?i)</{tag}>")


def extract_before_closing_tag(html: Column, tag: str) -> Column:
    """Return everything before the first closing ``tag``, or the entire input if there is none."""
    return F.regexp_extract(html, rf"(?i)\A{_inner_html_pattern(tag)}", 0)


def extract_elements(html: Column, tag: str) -> Column:
    """Return the inner HTML of every closed ``tag`` element, in document order."""
    # An unclosed element consumes the remaining text. Only closed elements capture a trailing '<'.
    pattern = rf"(?i){_opening_tag_pattern(tag)}(?:>({_inner_html_pattern(tag)}<)/{tag}>|(?s:.*+))"
    closed_elements = F.array_remove(F.regexp_extract_all(html, F.lit(pattern), 1), "")
    return F.transform(
        closed_elements, lambda inner_html: F.left(inner_html, F.length(inner_html) - 1)
    )


def plain_text(html: Column) -> Column:
    """Strip all tags, then decode the supported HTML entities."""
    text = F.regexp_replace(html, r"<[^>]++>|(<[^>]++)", "$1")
    for entity, character in HTML_ENTITIES:
        text = F.replace(text, F.lit(entity), F.lit(character))
    return text


def table_lines(html: Column) -> Column:
    """Apply ``rows_to_csv_lines`` to the first table. Return an empty array if there is no table."""
    return rows_to_csv_lines(extract_first_element(html, "table"))


def rows_to_csv_lines(rows_html: Column) -> Column:
    """Convert HTML table rows to an array of ';'-delimited lines.

    Each line lists the row's header cells, then its data cells. A ';' inside a cell becomes ','.
    """

    def to_csv_field(cell: Column) -> Column:
        return F.replace(strip(plain_text(cell)), F.lit(";"), F.lit(","))

    def to_csv_line(row: Column) -> Column:
        cells = F.concat(extract_elements(row, "th"), extract_elements(row, "td"))
        return F.array_join(F.transform(cells, to_csv_field), ";")

    return F.transform(extract_elements(rows_html, "tr"), to_csv_line)
