"""Display formats for report tables: percentages and dollar amounts as text.

``format_number`` rounds the exact binary value half to even, so 2.675 reads
2.67 and 0.125 reads 0.12, as a printf-style formatter would show them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(c: Column, digits: int = 2) -> Column:
    """0.149739 -> '14.97%'; NULL stays NULL."""
    return F.when(
        c.isNotNull(),
        F.concat(F.regexp_replace(F.format_number(c * F.lit(100.0), digits), ",", ""), F.lit("%")),
    )


def dollars(c: Column, digits: int = 2, grouping: bool = True) -> Column:
    """12345.6 -> '$12,345.60' (or '$12345.60' without grouping); NULL stays NULL."""
    text = F.format_number(c, digits)
    if not grouping:
        text = F.regexp_replace(text, ",", "")
    return F.when(c.isNotNull(), F.concat(F.lit("$"), text))


def fixed(c: Column, digits: int = 6) -> Column:
    """A number with exactly ``digits`` decimals and no grouping."""
    return F.regexp_replace(F.format_number(c, digits), ",", "")
