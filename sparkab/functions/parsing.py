"""Parsing of the text values that raw events carry.

Everything here is a Column expression evaluated inside whole-stage codegen;
nothing calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time: date, 'T', time, an optional 1-6 digit fraction and an
# optional zone (Z or +-HH:MM).  No zone means UTC.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"

# Decimal text: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?\d+(\.\d+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_instant(c: Column | str) -> Column:
    """Parse ISO-8601 text to a UTC instant; anything else gives NULL.

    The shape is checked first so that forms Spark would otherwise accept
    (a space instead of 'T', a bare date) do not sneak through; impossible
    dates such as Feb 30 fail the cast and give NULL.  Strings without a zone
    are read in the session time zone, which the jobs pin to UTC.
    """
    c = _col(c)
    return F.when(c.rlike(ISO_INSTANT_PATTERN), c.try_cast("timestamp"))


def decimal_number(c: Column | str) -> Column:
    """Parse decimal text to a double; empty, N/A and other text give NULL."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def text_flag(c: Column | str) -> Column:
    """'true'/'false' in any case to a boolean; anything else gives NULL."""
    lowered = F.lower(_col(c))
    return F.when(lowered == "true", F.lit(True)).when(lowered == "false", F.lit(False))


def is_true_text(c: Column | str) -> Column:
    """True only for the text 'true' in any case; NULL and other text are False."""
    return F.coalesce(F.lower(_col(c)) == "true", F.lit(False))
