"""How use develops: lasting changes of an account's meetings, how long users stay, what is used together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acctpulse.functions.arith import rounded_ratio
from acctpulse.operators.keys import with_known_key
from acctpulse.operators.rollups import dated_events
from acctpulse.sources.sinks import stored

LEAST_WEEKS = 4  # on each side of a change
LEAST_SCORE = 15
DORMANT_DAYS = MONTH_DAYS = 30
LEAST_SHARE_PCT = 1
MEETINGS_PER_TASK = 500_000
MEETINGS_PER_ROW = 10_000


# ---------------------------------------------------------------- lasting changes

def usage_level_changes(accounts: DataFrame, events: DataFrame) -> DataFrame:
    """The split of each account's full weeks into an earlier and a later level that fits its meetings best.

    The score is the chi-squared statistic of the two levels against an even spread.  It is split into an
    integer and a fraction, both exact, so equal scores are equal and the earliest split wins.  Meetings are
    counted per account and week before anything else, so each account is at most one row per week.
    """
    held = dated_events(events).groupBy("account_id", "event_date").agg(F.count(F.lit(1)).alias("n"))
    daily = stored(with_known_key(held, accounts, "account_id"), "daily-meetings")
    span = daily.agg(F.min("event_date").alias("a"), F.max("event_date").alias("b"))
    # Full weeks: from the first Monday on or after the first day to the last Sunday on or before the last.
    first, weeks = span.select(
        F.next_day(F.date_sub("a", 1), "Mon").alias("first"),
        F.floor(F.datediff(F.next_day(F.date_sub("b", 7), "Sun"), F.next_day(F.date_sub("a", 1), "Mon")) / 7 + 1).cast("int"),
    ).first()
    weeks = max(weeks or 0, 0)
    week = F.floor(F.datediff("event_date", F.lit(first).cast("date")) / 7).cast("int")
    counts = daily.withColumn("week", week).where((F.col("week") >= 0) & (F.col("week") < weeks) & F.lit(weeks >= 2 * LEAST_WEEKS))
    counts = counts.groupBy("account_id", "week").agg(F.sum("n").alias("n"))
    per_account = counts.groupBy("account_id").agg(
        F.sum("n").alias("total"), F.map_from_entries(F.collect_list(F.struct("week", "n"))).alias("by_week")
    )
    filled = per_account.select(
        "account_id", "total", F.explode(F.sequence(F.lit(0), F.lit(max(weeks - 1, 0)))).alias("week"), "by_week"
    ).select("account_id", "total", "week", F.coalesce(F.col("by_week")[F.col("week")], F.lit(0)).alias("n"))
    so_far = Window.partitionBy("account_id").orderBy("week").rowsBetween(Window.unboundedPreceding, 0)
    splits = filled.select("account_id", "total", (F.col("week") + 1).alias("a"), F.sum("n").over(so_far).alias("before")).withColumns({
        "b": F.lit(weeks) - F.col("a"), "after": F.col("total") - F.col("before"),
    }).where(F.col("a").between(LEAST_WEEKS, weeks - LEAST_WEEKS))
    whole = lambda c: c.cast("decimal(19,0)")
    apart = whole(F.col("before") * F.col("b") - F.col("after") * F.col("a"))
    size = (F.col("a") * F.col("b")).cast("decimal(10,0)")
    square = (apart * apart).cast("decimal(38,0)")
    rest = square % size
    fit = F.struct(((square - rest) / size).cast("decimal(38,0)").alias("full"), (rest.cast("double") / size.cast("double")).alias("rest"), (-F.col("a")).alias("early"))
    best = splits.groupBy("account_id").agg(F.max_by(F.struct("a", "b", "before", "after", "total", fit.alias("fit")), fit).alias("s")).select("account_id", "s.*")
    score = (F.col("fit.full").cast("double") + F.col("fit.rest")) / F.col("total")
    earlier, later = F.col("before") * F.col("b"), F.col("after") * F.col("a")
    change = (
        F.when(F.col("score") < LEAST_SCORE, "Steady").when(later >= 2 * earlier, "Rose").when(2 * later <= earlier, "Fell").otherwise("Steady")
    )
    return best.withColumn("score", score).select(
        "account_id", change.alias("change"), F.date_add(F.lit(first).cast("date"), F.col("a") * 7).alias("change_week"),
        rounded_ratio("before", "a").alias("weekly_before"), rounded_ratio("after", "b").alias("weekly_after"), "score",
    )


# ---------------------------------------------------------------- how long users stay

def user_dormancy_curve(users: DataFrame) -> DataFrame:
    """Share of users still active by months since signup (Kaplan and Meier's estimate).

    Users active until shortly before the data ends have an unknown future: they count as at risk for as
    long as they were seen, and then leave without lowering the share.
    """
    seen = users.groupBy("user_id").agg(F.min("created_at").alias("signup"), F.max("last_active_date").alias("last"))
    seen = seen.where("last >= signup").groupBy("signup", "last").agg(F.count(F.lit(1)).alias("users"))
    end = seen.agg(F.max("last").alias("end"))
    dormant = F.datediff("end", "last") > DORMANT_DAYS
    months = seen.join(F.broadcast(end)).groupBy(  # one row
        F.floor(F.datediff("last", "signup") / MONTH_DAYS).cast("int").alias("month")
    ).agg(*[F.coalesce(F.sum(F.when(c, F.col("users"))), F.lit(0)).alias(name) for name, c in (("became_dormant", dormant), ("still_active", ~dormant))])
    every = months.agg(F.max("month").alias("most")).where("most is not null").select(
        F.explode(F.sequence(F.lit(0), "most")).alias("month"))
    months = every.join(months, "month", "left").fillna(0)
    # From here on there is one row per month of the calendar.
    later = Window.orderBy(F.col("month").desc()).rowsBetween(Window.unboundedPreceding, 0)
    at_risk = months.withColumn("users_at_risk", F.sum(F.col("became_dormant") + F.col("still_active")).over(later))
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    stay = 1 - F.col("became_dormant") / F.col("users_at_risk")
    return at_risk.select("month", "users_at_risk", "became_dormant", "still_active", F.product(stay).over(so_far).alias("share_active"))


# ---------------------------------------------------------------- what is used together

ADDON_ITEMS = {
    "has_webinar_addon": "add-on webinar",
    "has_large_meeting_addon": "add-on large meeting",
    "has_cloud_recording_addon": "add-on cloud recording",
}


def feature_items(features: str):
    """The entries of a feature list, in one spelling each."""
    entries = F.transform(F.split(F.col(features), "[,;|]"), lambda x: F.trim(F.regexp_replace(x, "[ _-]+", "_"), F.lit("_")))
    return F.filter(F.coalesce(entries, F.array()), lambda x: ~x.isin("", "n/a", "null"))


def _one_row_each(counted: DataFrame, total: int) -> DataFrame:
    """Repeat every item list of ``counted`` ``n`` times, dealt evenly over as many tasks as ``total`` rows need."""
    begun = F.explode(F.sequence(F.lit(0), F.col("n") - 1, F.lit(MEETINGS_PER_ROW))).alias("begun")
    parts = counted.select("items", "n", begun).repartition(total // MEETINGS_PER_TASK + 1)
    left = F.least(F.col("n") - F.col("begun"), F.lit(MEETINGS_PER_ROW))
    return parts.select("items", F.explode(F.sequence(F.lit(1), left))).select("items")


def feature_combinations(subscription_features: DataFrame, events: DataFrame) -> DataFrame:
    """Sets of features and paid add-ons that occur together in at least 1% of meetings, by FP-growth.

    ``subscription_features`` is one row per known account with its add-on flags.  Equal meetings are counted
    before accounts are looked up, so an account with very many is a few rows there.
    """
    paid = F.filter(F.array(*[F.when(F.col(c), item) for c, item in ADDON_ITEMS.items()]), lambda x: x.isNotNull())
    accounts = subscription_features.select("account_id", paid.alias("paid"))
    held = dated_events(events).groupBy("account_id", "features_used").agg(F.count(F.lit(1)).alias("n")).join(accounts, "account_id")
    items = F.array_sort(F.array_distinct(F.concat(feature_items("features_used"), "paid")))
    counted = stored(held.groupBy(items.alias("items")).agg(F.sum("n").alias("n")), "meeting-items")
    total = counted.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    # Slightly under the bar, which is then applied exactly.
    growth = FPGrowth(itemsCol="items", minSupport=LEAST_SHARE_PCT / 100 * (1 - 1e-9))
    sets = growth.fit(_one_row_each(counted, total)).freqItemsets.where((F.size("items") >= 2) & (100 * F.col("freq") >= LEAST_SHARE_PCT * total))
    return sets.withColumn("total", F.lit(total).cast("long")).select(
        F.array_join(F.array_sort("items"), ",").alias("items"), F.size("items").alias("item_count"), F.col("freq").alias("events"),
        rounded_ratio("freq", "total", 100).alias("events_pct"),
    )
