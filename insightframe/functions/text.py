"""Text column expressions: normalisation, pattern flags and number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any run of white space: ASCII controls (\s) and every Unicode space separator (\p{Z}),
# which covers no-break and typographic spaces that \s alone misses.
WHITESPACE_RUN = r"[\s\p{Z}]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c) -> Column:
    """Removes leading and trailing white space of any kind; NULL stays NULL."""
    return F.regexp_replace(_col(c), rf"^{WHITESPACE_RUN}|{WHITESPACE_RUN}$", "")


def normalize_text(c, collapse: bool = True) -> Column:
    """Lower-cases (Unicode), strips, and optionally collapses inner white space to one space."""
    out = strip_text(_col(c))
    if collapse:
        out = F.regexp_replace(out, WHITESPACE_RUN, " ")
    return F.lower(out)


def regex_flag(c, pattern: str) -> Column:
    """Case-insensitive (Unicode-aware) regex search; a NULL input gives false."""
    return F.coalesce(_col(c).rlike("(?iu)" + pattern), F.lit(False))


def contains_all(c, *patterns: str) -> Column:
    """True when every pattern occurs somewhere in the text, in any order and case."""
    out = F.lit(True)
    for p in patterns:
        out = out & regex_flag(c, p)
    return out


def parse_number(c) -> Column:
    """Parses text such as ' 1,250,000 ' to double; junk, '-' and 'nan' give NULL."""
    cleaned = F.regexp_replace(_col(c), r"[,\s\p{Z}]", "")
    parsed = cleaned.try_cast("double")
    return F.when(F.isnan(parsed), F.lit(None).cast("double")).otherwise(parsed)


def nan_to_null(c) -> Column:
    """NaN means missing in the source data; Spark keeps NaN as a value, so map it to NULL."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)
