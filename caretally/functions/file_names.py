"""Parse and build report file names, the only source of a report's measure and period."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from caretally.functions.periods import MONTH_NAMES, is_month, period_label
from caretally.schemas import AMOUNT, QUANTITY, UNKNOWN

REPORT_EXTENSIONS = ("csv", "htm", "html")

# Patterns that identify the measure in a file name, and the labels used in output file names.
QUANTITY_PATTERN = "quantidade|qtd"
AMOUNT_PATTERN = "valor"
MEASURE_FILE_LABELS = {QUANTITY: "quantidade_aprovada", AMOUNT: "valor_aprovado"}

# Supported period formats in file names: Fev-2025, 2025_02 and 2502.csv.
_MONTH_NAME_PATTERN = rf"(?i)(?<![a-z])({'|'.join(MONTH_NAMES)})[-_]?([0-9]{{4}})"
_YEAR_MONTH_PATTERN = r"[0-9]{4}_(?:0[1-9]|1[0-2])"
_YYMM_PATTERN = r"(?i)[0-9]{2}(?:0[1-9]|1[0-2])(?=\.csv\z)"


def _base_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def _measure_file_label(measure: Column) -> Column:
    return F.when(measure == QUANTITY, MEASURE_FILE_LABELS[QUANTITY]).otherwise(
        MEASURE_FILE_LABELS[AMOUNT]
    )


def has_extension(
    path: Column, extensions: tuple[str, ...] = REPORT_EXTENSIONS
) -> Column:
    """Check whether a path ends in one of the extensions (case-sensitive)."""
    return path.rlike(rf"\.(?:{'|'.join(extensions)})\z")


def measure_in_name(path: Column) -> Column:
    """Parse the measure from a path's base name, or return 'unknown'. Quantity takes precedence."""
    file_name = _base_name(path)
    return (
        F.when(file_name.rlike(f"(?i){QUANTITY_PATTERN}"), QUANTITY)
        .when(file_name.rlike(f"(?i){AMOUNT_PATTERN}"), AMOUNT)
        .otherwise(UNKNOWN)
    )


def period_in_name(path: Column) -> Column:
    """Parse the period from a path's base name with the first matching format, or return 'unknown'."""
    file_name = _base_name(path)

    month_name_match = F.regexp_substr(file_name, F.lit(_MONTH_NAME_PATTERN))
    month = F.array_position(
        F.array([month_name_match.rlike(f"(?i){name}") for name in MONTH_NAMES]), True
    )
    from_month_name = F.concat(
        F.substring(month_name_match, -4, 4), F.lit("-"), F.lpad(month, 2, "0")
    )

    from_year_month = F.translate(
        F.regexp_substr(file_name, F.lit(_YEAR_MONTH_PATTERN)), "_", "-"
    )

    yymm_match = F.regexp_substr(file_name, F.lit(_YYMM_PATTERN))
    from_yymm = F.regexp_replace(yymm_match, "(..)(..)", "20$1-$2")

    return F.coalesce(from_month_name, from_year_month, from_yymm, F.lit(UNKNOWN))


def saved_report_path(feed_id: Column, measure: Column, period: Column) -> Column:
    """Build the path of a downloaded report, e.g. 'feed_7/rel_valor_aprovado_Jun_2024.html'."""
    month_label = period_label(period, "_")
    return F.format_string(
        "feed_%s/rel_%s_%s.html", feed_id, _measure_file_label(measure), month_label
    )


def published_report_name(measure: Column, period: Column, page: Column) -> Column:
    """Build the file name of a published report page, e.g. 'rel_1_valor_aprovado_Jun_2024.csv'.

    An invalid period is labelled 'unknown', prefixed with its MD5 hash unless it is 'unknown' itself.
    """
    month_label = (
        F.when(is_month(period), period_label(period, "_"))
        .when(period == UNKNOWN, period)
        .otherwise(F.concat(F.md5(period), F.lit(f"_{UNKNOWN}")))
    )
    return F.format_string(
        "rel_%s_%s_%s.csv", page, _measure_file_label(measure), month_label
    )


def source_code(period: Column) -> Column:
    """Build the publisher's data file name for a period, e.g. 'qabr2406.dbf'."""
    return F.format_string(
        "qabr%s%s.dbf", F.substring(period, 3, 2), F.substring(period, 6, 2)
    )
