"""Column expressions shared by the pipelines and reports.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 characters Python's str.isspace() accepts, which str.strip() removes:
# tab, line feed, vertical tab, form feed, carriage return, the separators
# 0x1C-0x1F, space, next line, no-break space, ogham space mark, the spaces
# U+2000-U+200A, line and paragraph separators, narrow no-break space,
# medium mathematical space and ideographic space.
EDGE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: str | Column) -> Column:
    """Remove surrounding Unicode whitespace; NULL stays NULL.

    A character-set trim, not a regular expression: it runs on every cell of
    every sheet row, so it has to be cheap.
    """
    return F.btrim(_col(c), F.lit(EDGE_SPACE_CHARS))


def strip_blank_to_null(c: str | Column) -> Column:
    """Strip surrounding whitespace and turn an empty result into NULL."""
    return F.nullif(strip_text(c), F.lit(""))


def parse_double(c: str | Column) -> Column:
    """Parse a text cell as a double when it is a plain decimal number, else NULL.

    ``'12.0'``, ``' 123 '`` and ``'2.45E5'`` parse; ``'-'``, ``'n/a'``, ``'NaN'``,
    ``'inf'``, ``'245 000'`` and ``'1,5'`` give NULL.
    """
    s = strip_text(c)
    # The cast runs only on text that passed the pattern: a failed cast is far
    # more expensive than the pattern test.
    return F.when(s.rlike(PLAIN_NUMBER), s.try_cast("double"))


def parse_long(c: str | Column) -> Column:
    """Parse a text cell as a whole number (``12.0`` is 12); unparsable gives NULL."""
    return parse_double(c).try_cast("bigint")


def round_half_away(c: str | Column, scale: int) -> Column:
    """Round half away from zero after taking the value to 15 significant digits.

    The 15-digit step matches how a double is converted to an exact decimal
    before rounding, so values such as 40.005 (stored as 40.00499999...)
    round the way a reader of the printed number expects.
    """
    x = _col(c)
    fifteen = F.when(x.isNotNull() & ~F.isnan(x), F.format_string("%.14e", x))
    # From 1e26 on a double has no fraction to round and no place in the decimal.
    return F.coalesce(F.round(fifteen.try_cast("decimal(38,12)"), scale).cast("double"), F.when(~F.isnan(x), x.cast("double")))


def percentage(part: str | Column, whole: str | Column) -> Column:
    """100 * part / whole as a double; NULL when either is NULL or whole is 0."""
    return F.try_divide(F.lit(100.0) * _col(part), _col(whole).cast("double"))


def label_with_context(name: str, context: str) -> Column:
    """``name (context)``, NULL when either side is NULL."""
    return F.concat(F.col(name), F.lit(" ("), F.col(context), F.lit(")"))
