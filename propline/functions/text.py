"""Text rendering and cleaning expressions.

Extract text is rendered the way the published CSV files print it: scrubbed of
characters that would break a line, cut to a layout width, and wrapped in
double quotes without escaping.  All expressions are built-in Column functions
so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space in the Unicode sense (no-break spaces included).
_WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def quote_text(c: Column) -> Column:
    """Wrap in double quotes without escaping; NULL stays NULL, '' becomes ""."""
    return F.concat(F.lit('"'), c, F.lit('"'))


def scrub_text(c: Column) -> Column:
    """Each double quote becomes two apostrophes; each LF, CR and tab one space."""
    return F.translate(F.replace(c, F.lit('"'), F.lit("''")), "\n\r\t", "   ")


# Free text of the extracts is cleaned with the same rule as ``scrub_text``.
clean_text = scrub_text


def flatten_whitespace(c: Column) -> Column:
    """Tab, LF and CR become spaces; quotes are left alone."""
    return F.translate(c, "\t\n\r", "   ")


def truncate_text(c: Column, n: int = 250) -> Column:
    """First ``n`` characters (Unicode code points)."""
    return F.substring(c, 1, n)


def blank_apostrophes(c: Column) -> Column:
    """Each apostrophe becomes a space: O'Neil -> O Neil."""
    return F.replace(c, F.lit("'"), F.lit(" "))


def trim_trailing_whitespace(c: Column) -> Column:
    """Remove trailing white space, Unicode spaces such as U+00A0 included."""
    return F.rtrim(c, F.lit(_WHITE_SPACE))


def fold_key(c: Column) -> Column:
    """Comparison key that ignores case and trailing spaces."""
    return F.upper(F.rtrim(c))


def max_folded(c: Column) -> Column:
    """Greatest value compared ignoring case and trailing spaces; ties go to
    the greatest exact text.  The value itself is returned unchanged."""
    return F.max(F.struct(fold_key(c).alias("k"), c.alias("v")))["v"]
