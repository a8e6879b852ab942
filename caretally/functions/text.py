"""Column expressions for trimming, checking and searching strings."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property. By default, Spark's trim only removes spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def unquote(text: Column) -> Column:
    """Trim any mix of whitespace and double quotes from both ends."""
    return F.btrim(text, F.lit('"' + WHITE_SPACE))


def is_non_empty(column_name: str) -> Column:
    """Check whether a string column has a value. Both null and '' mean "unknown"."""
    return F.col(column_name) != ""


def matches_search(name: Column, search_text: str) -> Column:
    """Check whether any substring of ``name`` matches ``search_text``.

    ``_`` matches one character and ``%`` matches zero or more. Neither wildcard can be escaped.
    Only ASCII letters are case-insensitive, which rules out ``ilike``: accented letters must match case.
    """
    segments = (
        ".".join(re.escape(literal) for literal in segment.split("_"))
        for segment in search_text.split("%")
    )
    # Atomic groups commit each segment to its first match, avoiding catastrophic backtracking.
    return name.rlike(r"(?is)\A" + "".join(f"(?>.*?{segment})" for segment in segments))
