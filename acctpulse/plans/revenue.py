"""Monthly recurring revenue and what moved it, from the log of recorded subscription versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acctpulse.operators.keys import drop_invalid_keys
from acctpulse.operators.rollups import active_subscriptions
from acctpulse.plans import staging
from acctpulse.plans.history import month_of, with_months

MONEY = "decimal(38,6)"
MONTHS_PER_TASK = 1_000_000
MOVES = ("new_revenue", "returned_revenue", "expansion_revenue", "contraction_revenue", "lost_revenue", "closing_revenue")


def monthly_revenue(accounts: DataFrame, subscriptions_log: DataFrame, last_month, tasks: int) -> DataFrame:
    """(account_id, month, revenue) for every month at whose end a known account paid.

    An account pays the greatest monthly cost among its active subscriptions, as in its summary.  Accounts are
    dealt over ``tasks`` before their periods become months, which are many more rows.
    """
    valid = drop_invalid_keys(subscriptions_log, "subscription_id").select(*staging.clean_subscription_columns(), "recorded_at")
    held = active_subscriptions(with_months(valid, "subscription_id")).where("monthly_cost > 0")
    end = F.coalesce(F.add_months("until", -1), F.lit(last_month).cast("date"))
    periods = held.groupBy("account_id", "since", end.alias("end")).agg(F.max("monthly_cost").alias("monthly_cost"))
    known = periods.join(accounts.select("account_id"), "account_id", "left_semi").repartition(tasks, "account_id")
    months = known.select("account_id", "monthly_cost", F.explode(F.sequence("since", "end", F.expr("interval 1 month"))).alias("month"))
    return months.groupBy("account_id", "month").agg(F.max("monthly_cost").cast(MONEY).alias("revenue"))


def recurring_revenue_movements(accounts: DataFrame, subscriptions_log: DataFrame) -> DataFrame:
    """Per month: revenue of new, returned, growing, shrinking and lost accounts, and what it closes at.

    An account's paying months are compared with the ones before and after, so a month in which it paid
    nothing needs no row of its own.
    """
    span = subscriptions_log.agg(F.min("recorded_at").alias("a"), F.max("recorded_at").alias("b"), F.count(F.lit(1)).alias("versions"))
    months = F.coalesce(F.months_between(month_of("b"), month_of("a")), F.lit(0)).cast("long") + 1
    first, last, most = span.select(month_of("a"), month_of("b"), F.col("versions") * months).first()
    of_account = Window.partitionBy("account_id").orderBy("month")
    paid = monthly_revenue(accounts, subscriptions_log, last, most // MONTHS_PER_TASK + 1).select(
        "month", "revenue", F.lag("month").over(of_account).alias("month_before"), F.lag("revenue").over(of_account).alias("before"),
        F.lead("month").over(of_account).alias("month_after"),
    )
    following = F.add_months("month", 1)
    stayed = F.add_months("month_before", 1) == F.col("month")
    change = F.col("revenue") - F.col("before")
    now = paid.select(
        "month", F.when(F.col("before").isNull(), F.col("revenue")).alias("new_revenue"),
        F.when(~stayed, F.col("revenue")).alias("returned_revenue"),
        F.when(stayed & (change > 0), change).alias("expansion_revenue"),
        F.when(stayed & (change < 0), -change).alias("contraction_revenue"),
        F.col("revenue").alias("closing_revenue"), F.lit(1).alias("paying_accounts"),
    )
    lost = paid.where((F.col("month_after").isNull() | (F.col("month_after") > following)) & (following <= F.lit(last).cast("date")))
    lost = lost.select(following.alias("month"), F.col("revenue").alias("lost_revenue"), F.lit(1).alias("lost_accounts"))
    calendar = subscriptions_log.sparkSession.range(0 if first is None else 1).select(
        F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("interval 1 month"))).alias("month"))
    rows = calendar.unionByName(now, allowMissingColumns=True).unionByName(lost, allowMissingColumns=True)
    counts = ("paying_accounts", "lost_accounts")
    return rows.groupBy("month").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast(MONEY).alias(c) for c in MOVES],
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
    ).select(F.last_day("month").alias("month_end"), *MOVES, *counts)
