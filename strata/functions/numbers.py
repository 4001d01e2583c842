"""Number parsing with one strict grammar, so junk never becomes a value by accident.

Spark's own cast is too lenient for source text (it takes '1d' or hexadecimal floats) and too strict
for years written as '2001.0', so text is first checked against NUMBER_PATTERN.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import strip_ws
from strata.presets import NUMBER_PATTERN

_LONG_LIMIT = 9.2e18


def parse_number(text: Column) -> Column:
    """Text to double: trimmed and lower-cased text matching NUMBER_PATTERN, else null.

    'NaN', '..', 'n/a', empty text and null all give null; 'inf' and '-infinity' stay infinite.
    """
    t = F.lower(strip_ws(text))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def is_whole(v: Column) -> Column:
    """True for a finite double without a fractional part that fits a 64-bit integer."""
    return (F.abs(v) < F.lit(_LONG_LIMIT)) & ((v % F.lit(1.0)) == F.lit(0.0))


def parse_year(text: Column, on_fraction: Column | None = None) -> Column:
    """Text to a 64-bit year: '2001.0' is 2001, junk is null.

    A fractional or infinite year is null when ``on_fraction`` is None; otherwise the value of
    ``on_fraction`` is returned, which callers set to ``F.raise_error(...)`` to fail the job.
    """
    v = parse_number(text)
    whole = F.when(is_whole(v), v.cast("long"))
    if on_fraction is None:
        return whole
    return F.when(v.isNull(), F.lit(None).cast("long")).when(is_whole(v), v.cast("long")).otherwise(on_fraction)
