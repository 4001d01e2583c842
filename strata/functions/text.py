"""Text cleanup: Unicode white space, outer quotes and column-name normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property.  A byte-order mark is not one of them.
UNICODE_WHITE_SPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (so also a trailing CR or a no-break space)."""
    return F.btrim(_col(c), F.lit(UNICODE_WHITE_SPACE))


def strip_outer_quotes(c: Column | str) -> Column:
    """Remove every leading and trailing double quote; inner text, spaces included, is kept."""
    return F.btrim(_col(c), F.lit('"'))


def clean_field(c: Column | str) -> Column:
    """A CSV field or header name as the plain dialect keeps it: white space trimmed, then outer quotes."""
    return strip_outer_quotes(strip_ws(c))


def normalize_name(c: Column | str) -> Column:
    """Column-name normalisation: lower-cased, trimmed of white space, each space turned into '_'."""
    return F.replace(strip_ws(F.lower(_col(c))), F.lit(" "), F.lit("_"))
