"""Portfolio and operational reports over the scorecard and the cleaned tables.

Reports aggregate per-account rows, so they are small; those that read
meeting events aggregate before joining to accounts, so a very large account
is reduced map-side instead of being shuffled row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acctpulse.functions.arith import rounded_ratio, utc_date
from acctpulse.operators import rollups
from acctpulse.operators.keys import with_known_key
from acctpulse.operators.scoring import unused_addon_conditions

POOR_HEALTH = ("Critical", "At Risk")


def action_plan(card: DataFrame) -> DataFrame:
    """Accounts per recommended action."""
    return card.groupBy("recommended_action").agg(F.count(F.lit(1)).alias("accounts"))


def portfolio_risk(card: DataFrame) -> DataFrame:
    """Annual revenue at risk and the number and share of accounts at risk under two readings."""
    agg = card.agg(
        (F.sum("revenue_at_risk") * F.lit(12).cast("decimal(2,0)")).cast("decimal(38,7)").alias("annual_revenue_at_risk"),
        F.count(F.lit(1)).alias("total_accounts"),
        F.count_if(F.col("revenue_at_risk") > 0).alias("accounts_with_revenue_at_risk"),
        F.count_if(F.col("account_health_status").isin(*POOR_HEALTH)).alias("accounts_in_poor_health"),
    )
    return agg.select(
        "annual_revenue_at_risk",
        "total_accounts",
        "accounts_with_revenue_at_risk",
        rounded_ratio("accounts_with_revenue_at_risk", "total_accounts", 100).alias("revenue_at_risk_share_pct"),
        "accounts_in_poor_health",
        rounded_ratio("accounts_in_poor_health", "total_accounts", 100).alias("poor_health_share_pct"),
    )


CUBE_DIMENSIONS = ("industry", "plan_type", "account_health_status", "recommended_action")


def portfolio_cube(card: DataFrame) -> DataFrame:
    """Accounts, cost, revenue at risk and mean seat use for every mix of four dimensions, with all subtotals.

    ``dimensions`` names those that a row is broken down by; the others are NULL in it.
    """
    named = [F.when(F.grouping(d) == 0, F.lit(d)) for d in CUBE_DIMENSIONS]
    cells = card.cube(*CUBE_DIMENSIONS).agg(
        F.concat_ws(",", *named).alias("dimensions"),
        F.count(F.lit(1)).alias("accounts"),
        F.sum("monthly_cost").cast("decimal(38,6)").alias("monthly_cost_total"),
        F.sum("revenue_at_risk").cast("decimal(38,7)").alias("monthly_revenue_at_risk"),
        F.sum("seat_utilization_pct").alias("_sum"),
        F.count("seat_utilization_pct").alias("_measured"),
    )
    return cells.select(
        "dimensions", *CUBE_DIMENSIONS, "accounts", "monthly_cost_total", "monthly_revenue_at_risk",
        rounded_ratio("_sum", "_measured").alias("avg_seat_utilization_pct"),
    )


def success_outreach_list(card: DataFrame, users: DataFrame, events: DataFrame) -> DataFrame:
    """Accounts that need action, with the active user to contact who hosted most of their meetings.

    Meetings are counted per host first, and contacts compared map-side, so a very large account is
    never gathered in one task.
    """
    hosted = rollups.dated_events(events).groupBy("account_id", "user_id").agg(F.count(F.lit(1)).alias("events"))
    candidates = users.where(F.col("email").isNotNull() & ~F.col("is_ghost_user")).select("account_id", "user_id", "email")
    # The smallest entry has the most meetings, then the smaller id and address.
    entry = F.struct((-F.coalesce("events", F.lit(0))).alias("rank"), "user_id", "email")
    best = candidates.join(hosted, ["account_id", "user_id"], "left").groupBy("account_id").agg(F.min(entry).alias("best"))
    return card.where("recommended_action != 'Monitor'").join(best, "account_id", "left").select(
        "account_id", "account_name", "recommended_action", "account_health_status", "revenue_at_risk",
        F.col("best.user_id").alias("contact_user_id"),
        F.col("best.email").alias("contact_email"),
        (-F.col("best.rank")).alias("contact_events"),
    )


def portfolio_seat_utilization(user_summary: DataFrame) -> DataFrame:
    """Unweighted mean of the non-NULL seat utilization, with measured and unmeasured counts."""
    agg = user_summary.agg(
        F.sum("seat_utilization_pct").alias("_sum"),
        F.count("seat_utilization_pct").alias("accounts_measured"),
        F.count_if(F.col("seat_utilization_pct").isNull()).alias("accounts_without_seats"),
    )
    return agg.select(
        rounded_ratio("_sum", "accounts_measured").alias("avg_seat_utilization_pct"),
        "accounts_measured",
        "accounts_without_seats",
    )


def underutilized_accounts(user_summary: DataFrame) -> DataFrame:
    """Accounts with fewer than half of their seats active."""
    return user_summary.where("is_underutilized_seats").select(
        "account_id",
        "account_name",
        "licensed_seats",
        "active_users",
        "ghost_users",
        "seat_utilization_pct",
        (F.col("licensed_seats") - F.col("active_users")).cast("bigint").alias("unused_seats"),
    )


def revenue_at_risk_by_industry(card: DataFrame) -> DataFrame:
    """Monthly revenue at risk, cost and accounts per industry and health status."""
    return card.groupBy("industry", "account_health_status").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum("revenue_at_risk").cast("decimal(38,7)").alias("monthly_revenue_at_risk"),
        F.sum("monthly_cost").cast("decimal(38,6)").alias("monthly_cost_total"),
    )


def health_by_plan(card: DataFrame) -> DataFrame:
    """Accounts and mean seat utilization per plan and health status."""
    agg = card.groupBy("plan_type", "account_health_status").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum("seat_utilization_pct").alias("_sum"),
        F.count("seat_utilization_pct").alias("_n"),
    )
    return agg.select(
        "plan_type", "account_health_status", "accounts",
        rounded_ratio("_sum", "_n").alias("avg_seat_utilization_pct"),
    )


def engagement_distribution(card: DataFrame) -> DataFrame:
    """Accounts per engagement level and recommended action."""
    return card.groupBy("engagement_level", "recommended_action").agg(F.count(F.lit(1)).alias("accounts"))


def unused_paid_addons(card: DataFrame) -> DataFrame:
    """One row per paid add-on an account does not use enough, in one pass over the scorecard."""
    flagged = F.array(*[F.when(cond, F.lit(name)) for name, cond in unused_addon_conditions().items()])
    return (
        card.select("account_id", "monthly_cost", F.explode(flagged).alias("addon"))
        .where(F.col("addon").isNotNull())
        .select("account_id", "addon", "monthly_cost")
    )


def _ranked_top(df: DataFrame, ordering, limit: int, columns) -> DataFrame:
    """First ``limit`` rows under ``ordering`` with their position as rank_no.

    ``orderBy().limit()`` keeps a top-``limit`` per partition before merging,
    so only ``limit`` rows per partition cross the network.
    """
    top = df.orderBy(*ordering).limit(limit)
    w = Window.orderBy(*ordering)
    return top.select(F.row_number().over(w).alias("rank_no"), *columns)


def top_expansion_accounts(card: DataFrame, limit: int = 50) -> DataFrame:
    """Accounts with the highest expansion opportunity score."""
    ordering = [
        F.col("expansion_opportunity_score").desc(),
        F.col("monthly_cost").desc_nulls_last(),
        F.col("account_id").asc(),
    ]
    eligible = card.where(F.col("expansion_opportunity_score") > 0)
    return _ranked_top(
        eligible, ordering, limit,
        ["account_id", "expansion_opportunity_score", "plan_type", "monthly_cost", "licensed_seats"],
    )


def top_revenue_at_risk_accounts(card: DataFrame, limit: int = 100) -> DataFrame:
    """Accounts with the most monthly revenue at risk."""
    ordering = [F.col("revenue_at_risk").desc(), F.col("account_id").asc()]
    eligible = card.where(F.col("revenue_at_risk") > 0)
    return _ranked_top(
        eligible, ordering, limit,
        ["account_id", "revenue_at_risk", "account_health_status", "recommended_action"],
    )


def industry_benchmarks(card: DataFrame) -> DataFrame:
    """Accounts, mean seat utilization, mean feature adoption and premium accounts per industry."""
    agg = card.groupBy("industry").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum("seat_utilization_pct").alias("_util_sum"),
        F.count("seat_utilization_pct").alias("_util_n"),
        F.sum("feature_adoption_score").alias("_adopt_sum"),
        F.count("feature_adoption_score").alias("_adopt_n"),
        F.count_if("has_premium_features").alias("premium_accounts"),
    )
    return agg.select(
        "industry",
        "accounts",
        rounded_ratio("_util_sum", "_util_n").alias("avg_seat_utilization_pct"),
        rounded_ratio("_adopt_sum", "_adopt_n").alias("avg_feature_adoption_score"),
        "premium_accounts",
    )


def _month(c: str):
    return F.trunc(F.col(c), "month")


def monthly_account_usage(accounts: DataFrame, events: DataFrame) -> DataFrame:
    """Meetings, hosts, minutes and basic share per clean account and calendar month."""
    dated = rollups.dated_events(events).withColumn("month", _month("event_date"))
    per_host = dated.groupBy("account_id", "month", "user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("duration_mins").alias("minutes"),
        F.count_if("is_basic_meeting").alias("basic"),
    )
    per_month = per_host.groupBy("account_id", "month").agg(
        F.sum("n").alias("total_events"),
        F.count("user_id").alias("unique_hosts"),
        F.sum("minutes").cast("decimal(28,6)").alias("total_duration_mins"),
        F.sum("basic").alias("_basic"),
    )
    known = with_known_key(per_month, accounts, "account_id")
    return known.select(
        "account_id", "month", "total_events", "unique_hosts", "total_duration_mins",
        rounded_ratio("_basic", "total_events", 100).alias("basic_meeting_pct"),
    )


def subscription_starts_by_month(subscriptions: DataFrame) -> DataFrame:
    """Subscriptions and distinct accounts per start month, plan and status."""
    dated = subscriptions.where(F.col("start_date").isNotNull())
    return dated.groupBy(_month("start_date").alias("month"), "plan_type", "status").agg(
        F.count(F.lit(1)).alias("subscriptions"),
        F.count_distinct("account_id").alias("distinct_accounts"),
    )


def top_hosts_per_account(accounts: DataFrame, events: DataFrame, per_account: int = 3) -> DataFrame:
    """Each clean account's busiest hosts by dated meetings (ties broken by user id)."""
    hosted = rollups.dated_events(events).where(F.col("user_id").isNotNull())
    counts = hosted.groupBy("account_id", "user_id").agg(F.count(F.lit(1)).alias("events"))
    w = Window.partitionBy("account_id").orderBy(F.col("events").desc(), F.col("user_id").asc())
    ranked = counts.withColumn("rank_no", F.row_number().over(w)).where(F.col("rank_no") <= per_account)
    # An inner join (account ids are unique): Spark would move a semi-join below the ranking, and all
    # hosts of a large account would be shuffled to one task before the cut to its busiest ones.
    known = ranked.join(accounts.select("account_id"), "account_id")
    return known.select("account_id", "rank_no", "user_id", "events")


def late_event_arrivals(accounts: DataFrame, events_with_arrival: DataFrame, late_after_days: int = 1) -> DataFrame:
    """Per clean account: meetings that arrived more than a day late, and the worst delay."""
    dated = rollups.dated_events(events_with_arrival)
    delays = dated.select(
        "account_id", F.datediff(utc_date("arrived_at"), F.col("event_date")).alias("delay_days")
    )
    per_account = delays.groupBy("account_id").agg(
        F.count_if(F.col("delay_days") > late_after_days).alias("late_events"),
        F.max("delay_days").alias("max_delay_days"),
        F.count(F.lit(1)).alias("dated_events"),
    )
    known = with_known_key(per_account, accounts, "account_id")
    return known.where(F.col("late_events") > 0).select(
        "account_id", "late_events", "max_delay_days", "dated_events"
    )


def undated_events(accounts: DataFrame, events: DataFrame) -> DataFrame:
    """Per clean account: cleaned meetings left out of usage metrics for lack of a date."""
    per_account = events.groupBy("account_id").agg(
        F.count_if(F.col("event_date").isNull()).alias("undated_events"),
        F.count(F.lit(1)).alias("total_clean_events"),
    )
    known = with_known_key(per_account, accounts, "account_id")
    return known.where(F.col("undated_events") > 0)


def approx_unique_hosts(events: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct hosts per account id from a mergeable HLL sketch.

    The sketch counts exactly while small and stays within a few percent
    beyond; partial sketches merge map-side, so a huge account costs one
    sketch per partition.
    """
    dated = rollups.dated_events(events)
    # The sketch skips empty strings, but '' is a host id like any other:
    # a fixed prefix keeps ids distinct and makes every non-NULL id countable.
    host = F.concat(F.lit("#"), F.col("user_id"))
    sketches = dated.groupBy("account_id").agg(F.hll_sketch_agg(host, lg_k).alias("_sketch"))
    return sketches.select("account_id", F.hll_sketch_estimate("_sketch").alias("approx_unique_hosts"))


def approx_duration_quantiles(accounts: DataFrame, events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile meeting length per clean account."""
    timed = rollups.dated_events(events).where(F.col("duration_mins").isNotNull())
    per_account = timed.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col("duration_mins").cast("double"), [0.5, 0.9], accuracy).alias("_q"),
    )
    known = with_known_key(per_account, accounts, "account_id")
    return known.select(
        "account_id", "n",
        F.col("_q")[0].alias("p50_duration_mins"),
        F.col("_q")[1].alias("p90_duration_mins"),
    )


def approx_utilization_quantiles(user_summary: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 90th percentile of seat utilization over the portfolio."""
    q = user_summary.agg(
        F.count("seat_utilization_pct").alias("accounts_measured"),
        F.percentile_approx("seat_utilization_pct", [0.25, 0.5, 0.75, 0.9], accuracy).alias("_q"),
    )
    return q.select(
        "accounts_measured",
        *[F.col("_q")[i].cast("decimal(18,2)").alias(n) for i, n in enumerate(("p25", "p50", "p75", "p90"))],
    )


def daily_usage(events_with_arrival: DataFrame, close_after_days: int = 8) -> DataFrame:
    """Daily meeting counts by type over meetings that arrived before their day closed.

    A meeting is on time when its first arrival is before 00:00 UTC of
    event_date + ``close_after_days``.  The batch counterpart of the
    streaming job, for backfills and checks.
    """
    dated = rollups.dated_events(events_with_arrival)
    timely = dated.where(utc_date("arrived_at") < F.date_add(F.col("event_date"), close_after_days))
    per_account = timely.groupBy("event_date", "event_type", "account_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("duration_mins").alias("_minutes")
    )
    return per_account.groupBy("event_date", "event_type").agg(
        F.sum("_n").alias("events"),
        F.sum("_minutes").cast("decimal(28,6)").alias("total_duration_mins"),
        F.count("account_id").alias("accounts"),
    )


def seat_rightsizing(card: DataFrame) -> DataFrame:
    """Seats an account could release and what that saves per month.

    For accounts with more seats than active users: keep one seat per active
    user (at least one), release the rest, and save the plan cost per seat
    times the released seats, rounded to cents half away from zero (NULL
    when the cost is unknown).
    """
    kept = F.greatest(F.col("active_users"), F.lit(1))
    eligible = card.where((F.col("licensed_seats") > 0) & (F.col("licensed_seats") > kept))
    sized = eligible.select(
        "account_id", "licensed_seats", "active_users", "monthly_cost", "recommended_action",
        kept.cast("bigint").alias("recommended_seats"),
        (F.col("licensed_seats") - kept).cast("bigint").alias("releasable_seats"),
    )
    return sized.select(
        "account_id", "licensed_seats", "active_users", "recommended_seats", "releasable_seats",
        rounded_ratio("monthly_cost * releasable_seats", "licensed_seats").alias("monthly_saving"),
        "recommended_action",
    )


def host_concentration(accounts: DataFrame, events: DataFrame) -> DataFrame:
    """Share of each clean account's dated meetings held by its busiest host.

    Ties for the busiest host go to the smallest user id.  Accounts that rely
    on one champion show a high share.
    """
    hosted = rollups.dated_events(events).where(F.col("user_id").isNotNull())
    per_host = hosted.groupBy("account_id", "user_id").agg(F.count(F.lit(1)).alias("events"))
    per_account = per_host.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("hosts"),
        F.sum("events").alias("hosted_events"),
        F.max("events").alias("top_host_events"),
        F.min_by("user_id", F.struct((-F.col("events")).alias("e"), F.col("user_id").alias("u"))).alias(
            "top_host"),
    )
    known = with_known_key(per_account, accounts, "account_id")
    return known.select(
        "account_id", "hosts", "hosted_events", "top_host", "top_host_events",
        rounded_ratio("top_host_events", "hosted_events", 100).alias("top_host_share_pct"),
    )


def _addon_use() -> dict:
    """The feature each paid add-on pays for, as a count over one month's dated meetings."""
    return {
        "webinar": F.count_if(F.col("event_type") == "Webinar"),
        "large_meeting": F.count_if(F.col("participants_count") >= 50),
        "cloud_recording": F.count_if("used_recording"),
    }


def addon_usage_trend(accounts: DataFrame, active: DataFrame, events: DataFrame) -> DataFrame:
    """Monthly use of each paid add-on's feature by the clean accounts that own it.

    An account owns an add-on when an active subscription includes it.  For
    every month with dated meetings, each owned add-on gets the meetings that
    used its feature (webinars; meetings of 50 or more participants; recorded
    meetings), their share of the month's meetings, and whether the month
    falls below the scorecard's bar for that add-on (no webinars; mean
    participants under 50; under 10% recorded), so adoption can be followed
    month by month after purchase.
    """
    owned = rollups.subscription_rollup(active)
    flags = {"webinar": "has_webinar_addon", "large_meeting": "has_large_meeting_addon",
             "cloud_recording": "has_cloud_recording_addon"}
    addons = owned.select(
        "account_id",
        F.explode(F.array_compact(F.array(*[F.when(F.col(f), F.lit(a)) for a, f in flags.items()]))).alias("addon"),
    )
    dated = rollups.dated_events(events).withColumn("month", _month("event_date"))
    per_month = dated.groupBy("account_id", "month").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("participants_count").alias("_participants"),
        F.count("participants_count").alias("_participants_n"),
        *[use.alias(f"_{a}") for a, use in _addon_use().items()],
    )
    known = with_known_key(per_month, accounts, "account_id")
    joined = known.join(addons, "account_id")
    uses = F.coalesce(*[F.when(F.col("addon") == a, F.col(f"_{a}")) for a in flags])
    measured = joined.select(
        "account_id", "addon", "month", "events", uses.alias("addon_events"),
        rounded_ratio("_participants", "_participants_n").alias("avg_participants_per_event"),
    ).withColumn("addon_event_pct", rounded_ratio("addon_events", "events", 100))
    below = (
        F.when(F.col("addon") == "webinar", F.col("addon_events") == 0)
        .when(F.col("addon") == "large_meeting", F.col("avg_participants_per_event") < 50)
        .otherwise(F.col("addon_event_pct") < 10)
    )
    return measured.select(
        "account_id", "addon", "month", "events", "addon_events", "addon_event_pct",
        "avg_participants_per_event", F.coalesce(below, F.lit(True)).alias("below_bar"),
    )


def user_activation_cohorts(accounts: DataFrame, users: DataFrame, events: DataFrame) -> DataFrame:
    """Activation of the clean accounts' user rows by signup month.

    Per month of the user's cleaned creation date (NULL when it could not be
    parsed): user rows, those active and ghost, and those that hosted at least
    one dated meeting of their own account, with both shares in percent.
    Hosts are reduced to one row per (account, user) map-side before the join,
    so a very busy host or account costs no more than any other.
    """
    hosts = (
        rollups.dated_events(events).where(F.col("user_id").isNotNull())
        .groupBy("account_id", "user_id").agg(F.lit(True).alias("hosted"))
    )
    known = users.join(accounts.select("account_id"), "account_id", "left_semi")
    flagged = known.join(hosts, ["account_id", "user_id"], "left")
    cohorts = flagged.groupBy(F.trunc("created_at", "month").alias("signup_month")).agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(~F.col("is_ghost_user")).alias("active_users"),
        F.count_if(F.col("is_ghost_user")).alias("ghost_users"),
        F.count_if(F.col("hosted").isNotNull()).alias("hosting_users"),
    )
    return cohorts.select(
        "signup_month", "users", "active_users", "ghost_users", "hosting_users",
        rounded_ratio("active_users", "users", 100).alias("active_pct"),
        rounded_ratio("hosting_users", "users", 100).alias("hosting_pct"),
    )


def silent_paying_accounts(card: DataFrame, events: DataFrame, quiet_days: int = 30) -> DataFrame:
    """Paying accounts that have gone quiet: an early warning before renewal.

    The as-of date is the latest dated meeting of the delivery, so the report
    reads the same whenever it is run.  An account with a positive monthly
    cost is listed when its last dated meeting is more than ``quiet_days``
    before that date, or when it has no dated meeting at all (``days_silent``
    NULL).  The as-of date is one scalar subquery, evaluated once and handed
    to every task; no join.
    """
    as_of = rollups.dated_events(events).select(F.max("event_date")).scalar()
    silent = F.datediff(as_of, F.col("last_event_date"))
    return card.where(
        (F.col("monthly_cost") > 0) & (F.col("last_event_date").isNull() | (silent > quiet_days))
    ).select(
        "account_id", "plan_type", "monthly_cost", "licensed_seats", "last_event_date",
        as_of.alias("as_of_date"), silent.alias("days_silent"), "recommended_action",
    )


def role_usage(accounts: DataFrame, users: DataFrame, events: DataFrame) -> DataFrame:
    """Meeting use per canonical user role, to aim training and adoption work by role.

    Per cleaned role of the clean accounts' user rows (NULL where it was missing):
    users, those that hosted a dated meeting of their own account, the
    meetings and minutes they hosted, and the shares of those meetings that
    were recorded or shared a screen.  A user on several rows of a role counts
    once in it.  Meetings are reduced to one row per (account,
    host) map-side before the join, so a very busy host costs one row.
    """
    hosts = rollups.host_partials(rollups.dated_events(events)).where(F.col("user_id").isNotNull())
    known = users.join(accounts.select("account_id"), "account_id", "left_semi").select(
        "account_id", "user_id", "role").distinct()
    rows = known.join(
        hosts.select("account_id", "user_id", "total_events", "total_duration_mins",
                     "recording_usage_count", "screen_share_usage_count"),
        ["account_id", "user_id"], "left",
    )
    per_role = rows.groupBy("role").agg(
        F.count(F.lit(1)).alias("users"),
        F.count("total_events").alias("hosting_users"),
        F.coalesce(F.sum("total_events"), F.lit(0)).alias("hosted_events"),
        F.sum("total_duration_mins").alias("hosted_minutes"),
        F.coalesce(F.sum("recording_usage_count"), F.lit(0)).alias("recorded_events"),
        F.coalesce(F.sum("screen_share_usage_count"), F.lit(0)).alias("screen_share_events"),
    )
    return per_role.select(
        "role", "users", "hosting_users",
        rounded_ratio("hosting_users", "users", 100).alias("hosting_pct"),
        "hosted_events", "hosted_minutes",
        rounded_ratio("recorded_events", "hosted_events", 100).alias("recording_pct"),
        rounded_ratio("screen_share_events", "hosted_events", 100).alias("screen_share_pct"),
    )


def host_retention(accounts: DataFrame, events: DataFrame) -> DataFrame:
    """Hosts who keep hosting, per clean account and calendar month.

    For every month in which an account has dated meetings with a host:
    its hosts, the hosts of the month before, how many of this month's hosts
    also hosted the month before, and that number as a percentage of the
    month before's hosts (NULL when there were none).  Meetings collapse to
    one row per (account, host, month) map-side first; "the month before" is
    a look-back over those few rows per host and then per account, so the
    meetings are read once and no group holds more rows than there are months.
    """
    host_months = (
        rollups.dated_events(events).where(F.col("user_id").isNotNull())
        .select("account_id", "user_id", F.trunc("event_date", "month").alias("month")).distinct()
    )
    by_host = Window.partitionBy("account_id", "user_id").orderBy("month")
    flagged = host_months.withColumn(
        "hosted_before", F.lag("month").over(by_host) == F.add_months("month", -1))
    per_month = flagged.groupBy("account_id", "month").agg(
        F.count(F.lit(1)).alias("hosts"),
        F.count_if("hosted_before").alias("retained_hosts"),
    )
    by_account = Window.partitionBy("account_id").orderBy("month")
    prev = F.when(F.lag("month").over(by_account) == F.add_months("month", -1),
                  F.lag("hosts").over(by_account)).otherwise(F.lit(0).cast("bigint"))
    known = with_known_key(per_month, accounts, "account_id")
    return known.withColumn("prev_month_hosts", prev).select(
        "account_id", "month", "hosts", "prev_month_hosts", "retained_hosts",
        rounded_ratio("retained_hosts", "prev_month_hosts", 100).alias("retention_pct"),
    )