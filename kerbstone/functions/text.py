"""Column expressions for cleaning and parsing manually entered text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_CLOCK_TIME_PATTERN = r"\A([01]?[0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9])?\z"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace. ``trim`` alone would leave tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def fields(text: Column | str) -> Column:
    """Split a line into whitespace-delimited fields."""
    return F.split(strip(text), f"[{WHITE_SPACE}]+")


def hour_of_day(text: Column | str) -> Column:
    """Extract the hour from ``H:MM`` or ``HH:MM`` with optional ``:SS``. Return null for anything else."""
    return F.regexp_extract(text, _CLOCK_TIME_PATTERN, 1).try_cast("int")
