"""Which accounts to contact in limited hours, so that the most revenue at risk is protected.

Accounts are taken in order of revenue per hour until the next one no longer fits, which is at most that
one account's revenue below the best possible choice; smaller accounts then fill what is left.  The
portfolio is never sorted: sums of hours over ranges of the order show in which range the hours run out,
and that range is divided again until one account is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctpulse.sources.sinks import stored

USERS_PER_HOUR = 10  # active users who can be trained in one more hour
RANGES = 1024


def _quotient(a: Column, b: Column) -> Column:
    """Whole part of a / b for large whole decimals (``div`` gives 64 bits only)."""
    return ((a - a % b).cast("decimal(38,0)") / b).cast("decimal(38,0)")


def candidates(card: DataFrame, hours: int) -> DataFrame:
    """Accounts worth contacting, with the hours that each needs."""
    needed = (1 + F.floor(F.coalesce("active_users", F.lit(0)) / USERS_PER_HOUR)).cast("bigint")
    rows = card.where("recommended_action <> 'Monitor' and revenue_at_risk > 0").select(
        "account_id", "recommended_action", "revenue_at_risk", needed.alias("hours_needed")
    )
    # Revenue per hour as a whole number, fine enough to keep different ratios apart.
    revenue = F.expr("cast(cast(revenue_at_risk * 10000000 as decimal(22,0)) * 1000000000 as decimal(38,0))")
    rows = rows.where(F.col("hours_needed") <= hours).withColumn("value", _quotient(revenue, F.col("hours_needed").cast("decimal(19,0)")))
    return rows.withColumn("draw", F.xxhash64("account_id").cast("decimal(38,0)"))


def _last_range(rows: DataFrame, key: str, hours: int) -> tuple[int | None, int]:
    """The greatest value of ``key`` whose rows don't all fit, and the hours left above it (None if all fit)."""
    low, high, total = rows.agg(F.min(key), F.max(key), F.sum("hours_needed")).first()
    if total is None or total <= hours:
        return None, hours - (total or 0)
    low, high = int(low), int(high)
    while low < high:
        width = (high - low) // RANGES + 1
        top, step = (F.lit(str(n)).cast("decimal(38,0)") for n in (high, width))
        inside = rows.where(F.col(key).between(F.lit(str(low)).cast("decimal(38,0)"), top))
        offset = (top - F.col(key)).cast("decimal(38,0)")
        sums = inside.groupBy(_quotient(offset, step).cast("int").alias("i")).agg(F.sum("hours_needed").alias("n"))
        for i, n in sorted(sums.collect()):  # at most RANGES rows
            if n > hours:
                break
            hours -= n
        high, low = high - i * width, max(low, high - (i + 1) * width + 1)
    return high, hours


def _take(rows: DataFrame, hours: int) -> tuple[Column, int]:
    """A test for the rows to take, best first, and the hours that remain."""
    value, hours = _last_range(rows, "value", hours)
    if value is None:
        return F.lit(True), hours
    value = F.lit(str(value)).cast("decimal(38,0)")
    # Accounts with equal value are drawn by a hash of their ids.
    draw, hours = _last_range(rows.where(F.col("value") == value), "draw", hours)
    draw = F.lit(str(draw)).cast("decimal(38,0)")
    return (F.col("value") > value) | ((F.col("value") == value) & (F.col("draw") > draw)), hours


def outreach_plan(card: DataFrame, hours: int = 40) -> DataFrame:
    """The accounts to contact within ``hours``; no account left out would still fit."""
    rows = stored(candidates(card, hours), "outreach-candidates")
    taken = F.lit(False)
    while True:
        fits = ~taken & (F.col("hours_needed") <= hours)
        left = rows.where(fits)
        if hours <= 0 or left.isEmpty():
            break
        more, hours = _take(left, hours)
        taken = taken | (fits & more)
    return rows.where(taken).select("account_id", "recommended_action", "revenue_at_risk", "hours_needed")
