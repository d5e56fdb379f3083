"""Display formatting for the dashboard's cards and shares.

``format_number`` rounds exact halves to the even neighbour, as the
dashboard's own number formatting does, and groups thousands with ','.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CURRENCY_SIGN = "€"


def euro_text(c: Column | str) -> Column:
    """Money as '€1,234': whole units, thousands grouped, halves to even."""
    col = F.col(c) if isinstance(c, str) else c
    return F.concat(F.lit(CURRENCY_SIGN), F.format_number(col, 0))


def percent_text(c: Column | str) -> Column:
    """A share as '66.7%': one decimal, halves to even; null stays null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.isNotNull(), F.concat(F.format_number(col, 1), F.lit("%")))
