"""Parsing of raw text into dates, bounded integers and bounded decimals.

Shape checks look at the untrimmed text and are anchored with ``\\z`` so a
trailing newline never passes.  Well-shaped but impossible values give NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from acctpulse.functions import rules

# Accepted date layouts: (shape of the raw text, Spark datetime pattern).
DATE_LAYOUTS = (
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z", "yyyy-MM-dd"),
    (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z", "MM/dd/yyyy"),
    (r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z", "dd-MM-yyyy"),
    (r"^[0-9]{4}/[0-9]{2}/[0-9]{2}\z", "yyyy/MM/dd"),
)

_INTEGER_SHAPE = r"^-?[0-9]+\z"
_DECIMAL_SHAPE = r"^-?[0-9]+(\.[0-9]*)?\z"
_INT32_MAX = 2147483647


def parse_date(c: Column, layouts=DATE_LAYOUTS) -> Column:
    """Parse one of the accepted layouts, chosen by shape, into a date; else NULL.

    Year 0000 does not exist in the calendar the exports use, so it is NULL too.
    """
    expr = None
    for shape, pattern in layouts:
        parsed = F.try_to_date(c, pattern)
        expr = F.when(c.rlike(shape), parsed) if expr is None else expr.when(c.rlike(shape), parsed)
    parsed = expr.otherwise(F.lit(None).cast("date"))
    return F.when(F.year(parsed) != 0, parsed)


def _magnitude_digits(c: Column) -> Column:
    """Digits of an integer text without sign and leading zeros ('' for zero)."""
    return F.regexp_replace(F.regexp_replace(c, r"^-", ""), r"^0+", "")


def bounded_int(c: Column, upper: int) -> Column:
    """Integer in 1..upper when the untrimmed text is an optional '-' and digits; else NULL.

    Works for numbers of any length: the digit count is checked before casting.
    """
    digits = _magnitude_digits(c)
    fits = (
        c.rlike(_INTEGER_SHAPE)
        & ~c.startswith("-")
        & (F.length(digits) >= 1)
        & (F.length(digits) <= len(str(upper)))
    )
    value = F.when(fits, digits.try_cast("int"))
    return F.when((value >= 1) & (value <= upper), value)


def positive_int_rank(c: Column) -> Column:
    """Ranking value of a size text: its value when a positive 32-bit integer, else 0."""
    digits = _magnitude_digits(c)
    fits = (
        c.rlike(_INTEGER_SHAPE)
        & ~c.startswith("-")
        & (F.length(digits) >= 1)
        & (F.length(digits) <= 10)
    )
    value = F.when(fits, digits.try_cast("long"))
    return F.when(value <= _INT32_MAX, value.cast("int")).otherwise(F.lit(0))


def bounded_decimal(c: Column, upper: int = rules.MAX_DECIMAL) -> Column:
    """Exact decimal(18,6) in (0, upper] when the untrimmed text is a plain decimal; else NULL.

    The text is rounded half away from zero to 6 places before the range check,
    so '12.' is 12 while '.5', '1e3' and '$9' are NULL.
    """
    value = F.when(c.rlike(_DECIMAL_SHAPE), c.try_cast(rules.DECIMAL_TYPE))
    return F.when((value > 0) & (value <= upper), value)
