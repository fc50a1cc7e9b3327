"""Exact decimal rounding of ratios and means.

Spark's ``/`` on integers is floating point and its decimal division rounds at
an intermediate scale, so a two-place result could be rounded twice.  These
helpers round ``multiplier * numer / denom`` half away from zero with one exact
integer division instead, for non-negative numerators and positive denominators.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RATIO_TYPE = "decimal(18,2)"


def rounded_ratio(numer: str, denom: str, multiplier: int = 1) -> Column:
    """``round(multiplier * numer / denom, 2)`` in exact arithmetic; NULL when denom is 0 or NULL.

    ``numer`` and ``denom`` are SQL expressions over columns (integers or decimals).
    """
    hundredths = f"(({numer}) * {200 * multiplier} + ({denom})) div (({denom}) * 2)"
    return F.expr(
        f"CASE WHEN ({denom}) > 0 THEN "
        f"CAST(CAST({hundredths} AS DECIMAL(20,0)) * 0.01 AS {RATIO_TYPE}) END"
    )


def utc_date(c: str) -> Column:
    """Calendar date of a timestamp column in UTC, whatever the session time zone."""
    day = 86400 * 1000000
    micros = f"unix_micros({c})"
    return F.expr(f"date_from_unix_date(CAST(({micros} - pmod({micros}, {day})) div {day} AS INT))")
