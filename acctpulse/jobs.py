"""Runnable jobs: each takes a SparkSession and the folder of a raw delivery.

A delivery folder holds ``raw_accounts``, ``raw_users``, ``raw_subscriptions``
and ``raw_events`` as Parquet.  Every job returns a lazy DataFrame; only
``build_account_scorecard`` and the stateful jobs write to storage.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctpulse.functions import rules
from acctpulse.functions.lists import addon_columns, feature_columns
from acctpulse.functions.parse import bounded_decimal, bounded_int, parse_date
from acctpulse.functions.text import canonical_label, clean_email, clean_name, ghost_flag, is_valid_key, trim_spaces
from acctpulse.operators import rollups, scoring
from acctpulse.plans import (
    audits,
    cancellations,
    history,
    host_sketches,
    late_arrivals,
    links,
    models,
    name_matches,
    outreach,
    reports,
    revenue,
    staging,
    summaries,
    trends,
)
from acctpulse.plans import scorecard as sc
from acctpulse.sources import sinks
from acctpulse.sources.raw import read_all_raw, read_raw, read_typed_csv, write_typed_csv

SCORECARD_TABLE = "fct_account_utilization"

# ---------------------------------------------------------------- staging

def _published(spark: SparkSession, source_dir: str, view: str, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Clean one raw table, publish it as a view with one load time, and return it without that time."""
    raw_name, clean = staging.STAGING_VIEWS[view]
    table = staging.stamp_load_time(clean(read_raw(spark, source_dir, raw_name)), loaded_at or dt.datetime.now(dt.timezone.utc))
    return sinks.publish_view(table, view).drop(staging.LOAD_TIME_COLUMN)


def clean_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """One typed row per valid account id, keeping the best raw record; published as ``stg_accounts``."""
    return _published(spark, source_dir, "stg_accounts")


def clean_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed user rows with the ghost flag, identical rows collapsed; published as ``stg_users``."""
    return _published(spark, source_dir, "stg_users")


def clean_subscriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed subscription rows with add-on flags, identical rows collapsed; published as ``stg_subscriptions``."""
    return _published(spark, source_dir, "stg_subscriptions")


def clean_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed meeting rows with feature flags, identical rows (and resends) collapsed; published as ``stg_events``."""
    return _published(spark, source_dir, "stg_events")


# The other jobs clean what they need for themselves: a report leaves the published views alone.

def _accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.clean_accounts(read_raw(spark, source_dir, "raw_accounts"))


def _users(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.clean_users(read_raw(spark, source_dir, "raw_users"))


def _subscriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.clean_subscriptions(read_raw(spark, source_dir, "raw_subscriptions"))


def _events(spark: SparkSession, source_dir: str, gather: bool = True) -> DataFrame:
    return staging.clean_events(read_raw(spark, source_dir, "raw_events"), gather)


def active_subscriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned subscriptions whose status is Active."""
    return rollups.active_subscriptions(_subscriptions(spark, source_dir))


# ---------------------------------------------------------------- rollups by account id

def user_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """User counts and latest activity per account id found on users."""
    return rollups.user_rollup(_users(spark, source_dir))


def subscription_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plan, cost, start and add-ons per account id of active subscriptions."""
    return rollups.subscription_rollup(active_subscriptions(spark, source_dir))


def _event_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollups.event_totals(rollups.dated_events(_events(spark, source_dir)))


def event_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dated meetings in total and per main type, per account id."""
    return _event_totals(spark, source_dir).select(
        "account_id", "total_events", "meeting_count", "webinar_count"
    )


def unique_hosts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact number of distinct hosts of dated meetings, per account id."""
    dated = rollups.dated_events(_events(spark, source_dir))
    return rollups.event_rollup(dated).select("account_id", "unique_hosts")


def usage_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total and mean minutes and participants of dated meetings, per account id."""
    return _event_totals(spark, source_dir).select(
        "account_id", "total_duration_mins", "avg_duration_mins", "total_participants",
        "avg_participants_per_event",
    )


def feature_usage_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dated meetings per feature and basic meetings, per account id."""
    return _event_totals(spark, source_dir).select(
        "account_id", "screen_share_usage_count", "recording_usage_count",
        "breakout_rooms_usage_count", "polling_usage_count", "basic_meeting_count",
    )


def feature_usage_pcts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of dated meetings per feature and of basic meetings, per account id."""
    return _event_totals(spark, source_dir).select("account_id", *rollups.PCT_COLUMNS)


def activity_span(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last dated meeting per account id."""
    return _event_totals(spark, source_dir).select("account_id", "first_event_date", "last_event_date")


# ---------------------------------------------------------------- per-account summaries

def account_user_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users, seats and seat utilization per clean account."""
    return summaries.account_user_summary(_accounts(spark, source_dir), _users(spark, source_dir))


def account_subscription_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plan, cost and add-ons of active subscriptions per clean account."""
    return summaries.account_subscription_features(
        _accounts(spark, source_dir), _subscriptions(spark, source_dir)
    )


def account_event_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Meeting usage metrics per clean account."""
    return summaries.account_event_usage(_accounts(spark, source_dir), _events(spark, source_dir))


def seat_utilization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seat utilization and the underuse flag per clean account."""
    return account_user_summary(spark, source_dir).select(
        "account_id", "licensed_seats", "active_users", "seat_utilization_pct", "is_underutilized_seats"
    )


def premium_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts with an Enterprise plan or any active add-on."""
    return (
        account_subscription_features(spark, source_dir)
        .where("has_premium_features")
        .select("account_id", "plan_type", "total_addons")
    )


def basic_usage_only(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts whose dated meetings are at least 90% basic."""
    return (
        account_event_usage(spark, source_dir)
        .where("is_basic_usage_only")
        .select("account_id", "total_events", "basic_meeting_pct")
    )


# ---------------------------------------------------------------- scorecard

def scorecard(spark: SparkSession, source_dir: str, hosts: bool = True) -> DataFrame:
    """The 40-column scorecard as one lazy plan over the raw delivery (39 columns without ``hosts``)."""
    return sc.scorecard_from_clean(
        _accounts(spark, source_dir),
        _users(spark, source_dir),
        _subscriptions(spark, source_dir),
        _events(spark, source_dir),
        hosts,
    )


def stored_scorecard(spark: SparkSession, scorecard_dir: str) -> DataFrame:
    """The scorecard that ``build_account_scorecard`` stored under its ``output_dir``."""
    return spark.read.parquet(os.path.join(scorecard_dir, SCORECARD_TABLE))


def _report_card(spark: SparkSession, source_dir: str, scorecard_dir: str | None) -> DataFrame:
    """What scorecard reports read: the stored scorecard if its folder is given, else a fresh one without hosts."""
    if scorecard_dir is not None:
        return stored_scorecard(spark, scorecard_dir)
    return scorecard(spark, source_dir, hosts=False)


def build_account_scorecard(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    loaded_at: dt.datetime | None = None,
) -> DataFrame:
    """Full rebuild: raw tables -> staging views -> stored rollups -> stored scorecard.

    The four cleaned tables are published as temporary views ``stg_*``, each
    row stamped with the same load time.  The raw tables are cleaned and
    rolled up once into a wide per-account profile, stored under
    ``output_dir`` (by default a folder of the shared workspace for this
    delivery); the three per-account summaries and the scorecard are
    projections of it, each stored by full overwrite, so a rerun replaces
    every output.  Returns the stored scorecard.
    """
    out = output_dir or sinks.workspace(spark, "scorecard", source_dir)
    at = loaded_at or dt.datetime.now(dt.timezone.utc)
    staged = {view: _published(spark, source_dir, view, at) for view in staging.STAGING_VIEWS}
    profile = summaries.account_profile(
        staged["stg_accounts"], staged["stg_users"], staged["stg_subscriptions"], staged["stg_events"]
    )
    profile = sinks.publish_table(spark, profile, os.path.join(out, "account_profile"))
    for name, columns in (
        ("int_account_user_summary", summaries.USER_SUMMARY_COLUMNS),
        ("int_account_subscription_features", summaries.SUBSCRIPTION_FEATURE_COLUMNS),
        ("int_account_event_usage", summaries.EVENT_USAGE_COLUMNS),
    ):
        sinks.publish_table(spark, profile.select(*columns), os.path.join(out, name))
    card = sc.scorecard_from_profile(profile)
    return sinks.publish_table(spark, card, os.path.join(out, SCORECARD_TABLE))


def _published_scorecard(spark: SparkSession, source_dir: str, scorecard_dir: str | None) -> DataFrame:
    """The stored scorecard of a delivery; it is built only if there is none yet."""
    if scorecard_dir is not None:
        return stored_scorecard(spark, scorecard_dir)
    stored = sinks.stored_table(spark, os.path.join(sinks.workspace(spark, "scorecard", source_dir), SCORECARD_TABLE))
    return build_account_scorecard(spark, source_dir) if stored is None else stored


def _score(column: str):
    def job(spark: SparkSession, source_dir: str, scorecard_dir: str | None = None) -> DataFrame:
        return sc.select_score(_report_card(spark, source_dir, scorecard_dir), column)

    job.__name__ = column
    job.__doc__ = f"account_id and {column} of every clean account."
    return job


feature_adoption_score = _score("feature_adoption_score")
severity_score = _score("underutilization_severity_score")
revenue_at_risk = _score("revenue_at_risk")
expansion_score = _score("expansion_opportunity_score")
health_status = _score("account_health_status")
recommended_action = _score("recommended_action")


def engagement_level(spark: SparkSession, source_dir: str) -> DataFrame:
    """Engagement class of each clean account from its dated meetings."""
    usage = account_event_usage(spark, source_dir)
    return usage.select("account_id", scoring.engagement_level().alias("engagement_level"))


# ---------------------------------------------------------------- reports
# Reports on the scorecard rebuild it from the delivery, or read the stored one under ``scorecard_dir``.

def action_plan(spark: SparkSession, source_dir: str, scorecard_dir: str | None = None) -> DataFrame:
    """Accounts per recommended action."""
    return reports.action_plan(_report_card(spark, source_dir, scorecard_dir))


def portfolio_risk(spark: SparkSession, source_dir: str, scorecard_dir: str | None = None) -> DataFrame:
    """Annual revenue at risk and at-risk account counts over the portfolio."""
    return reports.portfolio_risk(_report_card(spark, source_dir, scorecard_dir))


def portfolio_cube(
    spark: SparkSession, source_dir: str, scorecard_dir: str | None = None, output_dir: str | None = None
) -> DataFrame:
    """Dashboard feed with all subtotals, computed from the stored scorecard and stored itself."""
    cube = reports.portfolio_cube(_published_scorecard(spark, source_dir, scorecard_dir))
    return sinks.publish_table(spark, cube, output_dir or sinks.workspace(spark, "portfolio_cube", source_dir))


def success_outreach_list(spark: SparkSession, source_dir: str, scorecard_dir: str | None = None) -> DataFrame:
    """Accounts of the stored scorecard that need action, with the person to contact."""
    card = _published_scorecard(spark, source_dir, scorecard_dir)
    return reports.success_outreach_list(card, _users(spark, source_dir), _events(spark, source_dir))


def scorecard_csv_export(
    spark: SparkSession, source_dir: str, scorecard_dir: str | None = None, output_dir: str | None = None
) -> DataFrame:
    """Write the stored scorecard as CSV files for spreadsheets and return what they hold."""
    card = _published_scorecard(spark, source_dir, scorecard_dir)
    out = output_dir or sinks.workspace(spark, "scorecard_csv", source_dir)
    write_typed_csv(card, out)
    return read_typed_csv(spark, out, card.schema)


def outreach_plan(
    spark: SparkSession, source_dir: str, scorecard_dir: str | None = None, hours: int = 40
) -> DataFrame:
    """Accounts of the stored scorecard to contact within ``hours``, to protect the most revenue."""
    return outreach.outreach_plan(_published_scorecard(spark, source_dir, scorecard_dir), hours)


def portfolio_seat_utilization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean seat utilization over the portfolio."""
    return reports.portfolio_seat_utilization(account_user_summary(spark, source_dir))


def underutilized_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts using fewer than half of their seats."""
    return reports.underutilized_accounts(account_user_summary(spark, source_dir))


def revenue_at_risk_by_industry(spark: SparkSession, source_dir: str, scorecard_dir: str | None = None) -> DataFrame:
    """Revenue at risk per industry and health status."""
    return reports.revenue_at_risk_by_industry(_report_card(spark, source_dir, scorecard_dir))


def health_by_plan(spark: SparkSession, source_dir: str, scorecard_dir: str | None = None) -> DataFrame:
    """Accounts and mean utilization per plan and health status."""
    return reports.health_by_plan(_report_card(spark, source_dir, scorecard_dir))


def engagement_distribution(spark: SparkSession, source_dir: str, scorecard_dir: str | None = None) -> DataFrame:
    """Accounts per engagement level and recommended action."""
    return reports.engagement_distribution(_report_card(spark, source_dir, scorecard_dir))


def unused_paid_addons(spark: SparkSession, source_dir: str, scorecard_dir: str | None = None) -> DataFrame:
    """Paid add-ons that accounts do not use enough."""
    return reports.unused_paid_addons(_report_card(spark, source_dir, scorecard_dir))


def top_expansion_accounts(spark: SparkSession, source_dir: str, scorecard_dir: str | None = None) -> DataFrame:
    """The 50 accounts with the highest expansion opportunity."""
    return reports.top_expansion_accounts(_report_card(spark, source_dir, scorecard_dir))


def top_revenue_at_risk_accounts(spark: SparkSession, source_dir: str, scorecard_dir: str | None = None) -> DataFrame:
    """The 100 accounts with the most monthly revenue at risk."""
    return reports.top_revenue_at_risk_accounts(_report_card(spark, source_dir, scorecard_dir))


def industry_benchmarks(spark: SparkSession, source_dir: str, scorecard_dir: str | None = None) -> DataFrame:
    """Utilization, adoption and premium share per industry."""
    return reports.industry_benchmarks(_report_card(spark, source_dir, scorecard_dir))


def monthly_account_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Meetings, hosts, minutes and basic share per account and month."""
    return reports.monthly_account_usage(_accounts(spark, source_dir), _events(spark, source_dir))


def subscription_starts_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """New subscriptions per start month, plan and status."""
    return reports.subscription_starts_by_month(_subscriptions(spark, source_dir))


def top_hosts_per_account(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three busiest hosts of every account."""
    return reports.top_hosts_per_account(_accounts(spark, source_dir), _events(spark, source_dir))


def late_event_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Meetings that reached the platform more than a day late, per account."""
    events = staging.clean_events_with_arrival(read_raw(spark, source_dir, "raw_events"))
    return reports.late_event_arrivals(_accounts(spark, source_dir), events)


def daily_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily meeting counts by type over meetings that arrived within a week of their day."""
    events = staging.clean_events_with_arrival(read_raw(spark, source_dir, "raw_events"))
    return reports.daily_usage(events)


def seat_rightsizing(spark: SparkSession, source_dir: str, scorecard_dir: str | None = None) -> DataFrame:
    """Seats each account could release and the monthly saving."""
    return reports.seat_rightsizing(_report_card(spark, source_dir, scorecard_dir))


def silent_paying_accounts(spark: SparkSession, source_dir: str, scorecard_dir: str | None = None) -> DataFrame:
    """Paying accounts with no dated meeting in the 30 days before the delivery's latest meeting."""
    return reports.silent_paying_accounts(
        _report_card(spark, source_dir, scorecard_dir), _events(spark, source_dir, gather=False))


def host_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each account's meetings held by its busiest host."""
    return reports.host_concentration(_accounts(spark, source_dir), _events(spark, source_dir))


def host_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per account and month: hosts, hosts of the month before, and how many of them kept hosting."""
    return reports.host_retention(_accounts(spark, source_dir), _events(spark, source_dir, gather=False))


def user_activation_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per signup month: users of clean accounts, how many became active and how many hosted a meeting."""
    return reports.user_activation_cohorts(
        _accounts(spark, source_dir), _users(spark, source_dir), _events(spark, source_dir, gather=False))


def role_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user role: users, hosts, hosted meetings and minutes, recording and screen-share shares."""
    return reports.role_usage(
        _accounts(spark, source_dir), _users(spark, source_dir), _events(spark, source_dir))


def addon_usage_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly use of each owned add-on's feature, per account."""
    return reports.addon_usage_trend(
        _accounts(spark, source_dir), active_subscriptions(spark, source_dir), _events(spark, source_dir)
    )


def usage_level_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The week from which each account held more or fewer meetings for good."""
    return trends.usage_level_changes(_accounts(spark, source_dir), _events(spark, source_dir))


def user_dormancy_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of users still active by months since signup."""
    return trends.user_dormancy_curve(_users(spark, source_dir))


def feature_combinations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Meeting features and paid add-ons that are used together."""
    return trends.feature_combinations(account_subscription_features(spark, source_dir), _events(spark, source_dir))


EARLIER_MONTHS = (dt.date(2024, 7, 1), dt.date(2024, 8, 31))
LATER_MONTHS = (dt.date(2024, 9, 1), dt.date(2024, 10, 31))


def hosts_between_dates(
    spark: SparkSession,
    source_dir: str,
    earlier: tuple[dt.date, dt.date] = EARLIER_MONTHS,
    later: tuple[dt.date, dt.date] = LATER_MONTHS,
    sketch_dir: str | None = None,
) -> DataFrame:
    """Hosts of two periods and those gained and lost, per meeting type, from stored daily sketches.

    The delivery's meetings are read only if ``sketch_dir`` (by default a folder of the workspace) holds none yet.
    """
    path = sketch_dir or sinks.workspace(spark, "host_sketches", source_dir)
    sketches = sinks.stored_table(spark, path)
    if sketches is None:
        sketches = sinks.publish_table(spark, host_sketches.daily_host_sketches(_events(spark, source_dir)), path)
    return host_sketches.hosts_between_dates(sketches, earlier, later)


def undated_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned meetings without a usable date, per account."""
    return reports.undated_events(_accounts(spark, source_dir), _events(spark, source_dir))


def approx_unique_hosts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch-based distinct hosts per account id."""
    return reports.approx_unique_hosts(_events(spark, source_dir))


def approx_duration_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile meeting length per account."""
    return reports.approx_duration_quantiles(_accounts(spark, source_dir), _events(spark, source_dir))


def approx_utilization_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quantiles of seat utilization over the portfolio."""
    return reports.approx_utilization_quantiles(account_user_summary(spark, source_dir))


# ---------------------------------------------------------------- audits

def sentinel_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Placeholder texts per raw table, column and value."""
    return audits.sentinel_nulls(read_all_raw(spark, source_dir))


def cleaned_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows collapsing after cleaning and ids left on several rows, per child table."""
    raw = read_all_raw(spark, source_dir)
    parts = [
        audits.cleaned_duplicate_rows(
            raw["raw_users"], staging.clean_user_columns(), staging.CLEAN_USER_COLUMNS, "user_id", "raw_users"
        ),
        audits.cleaned_duplicate_rows(
            raw["raw_subscriptions"], staging.clean_subscription_columns(), staging.CLEAN_SUBSCRIPTION_COLUMNS,
            "subscription_id", "raw_subscriptions",
        ),
        audits.cleaned_duplicate_rows(
            raw["raw_events"], staging.clean_event_columns(), staging.CLEAN_EVENT_COLUMNS, "event_id", "raw_events"
        ),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def padded_key_repairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Padded reference keys and how many match only after trimming."""
    raw = read_all_raw(spark, source_dir)
    account_ids = staging.clean_accounts(raw["raw_accounts"]).select(F.col("account_id").alias("_ref"))
    user_ids = staging.clean_users(raw["raw_users"]).select(F.col("user_id").alias("_ref")).distinct()
    return audits.padded_key_repairs(raw, account_ids, user_ids)


def ghost_user_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ghost users of known accounts, for an activation campaign."""
    return audits.ghost_user_list(_accounts(spark, source_dir), _users(spark, source_dir))


def event_resend_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact copies and resends among raw meeting rows."""
    return audits.event_resend_audit(read_raw(spark, source_dir, "raw_events"))


def account_duplicate_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account ids on several raw records and the record that won."""
    return audits.account_duplicate_resolution(read_raw(spark, source_dir, "raw_accounts"))


def quarantine_invalid_keys(spark: SparkSession, source_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Write raw rows with unusable ids to a quarantine folder and count them per table and id text."""
    out = quarantine_dir or sinks.workspace(spark, "quarantine", source_dir)
    stored = {}
    for table, rows in audits.quarantined_rows(read_all_raw(spark, source_dir)).items():
        stored[table] = sinks.publish_table(spark, rows, os.path.join(out, table))
    return audits.quarantine_counts(stored)


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Child rows whose account matches no clean account."""
    children = {
        "clean_users": _users(spark, source_dir),
        "clean_subscriptions": _subscriptions(spark, source_dir),
        "clean_events": _events(spark, source_dir),
    }
    return audits.orphan_references(_accounts(spark, source_dir).select("account_id"), children)


def raw_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nulls, blanks, placeholders, padding and distinct values of every raw column."""
    return audits.raw_column_profile(read_all_raw(spark, source_dir))


def staging_row_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows read, rejected, deduplicated and kept per raw table."""
    raw = read_all_raw(spark, source_dir)
    return audits.staging_row_audit(raw, {
        "raw_accounts": [trim_spaces(F.col("account_id"))],
        "raw_users": staging.clean_user_columns(),
        "raw_subscriptions": staging.clean_subscription_columns(),
        "raw_events": staging.clean_event_columns(),
    })


def dedup_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account records through deduplication: raw rows, valid ids, distinct accounts."""
    raw = read_raw(spark, source_dir, "raw_accounts")
    valid = is_valid_key(F.col("account_id"))
    return raw.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(valid).alias("valid_id_rows"),
        F.count_distinct(F.when(valid, F.trim(F.col("account_id")))).alias("distinct_accounts"),
    )


# ---------------------------------------------------------------- rule tables

def clean_account_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw account name and its title-cased form."""
    raw = read_raw(spark, source_dir, "raw_accounts")
    return audits.value_mapping(
        raw, "account_name", "raw_account_name", {"account_name": clean_name(F.col("account_name"))}, False
    )


def _label_job(table: str, column: str, synonyms, placeholders=rules.LABEL_PLACEHOLDERS):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        raw = read_raw(spark, source_dir, table)
        label = canonical_label(F.col(column), synonyms, placeholders)
        return audits.value_mapping(raw, column, f"raw_{column}", {column: label}, True)

    job.__name__ = f"canonical_{column}"
    job.__doc__ = f"Each distinct raw {column} of {table}, its canonical value and its row count."
    return job


canonical_industry = _label_job("raw_accounts", "industry", rules.INDUSTRY_SYNONYMS, rules.INDUSTRY_PLACEHOLDERS)
canonical_role = _label_job("raw_users", "role", rules.ROLE_SYNONYMS)
canonical_plan = _label_job("raw_subscriptions", "plan_type", rules.PLAN_SYNONYMS)
canonical_status = _label_job("raw_subscriptions", "status", rules.STATUS_SYNONYMS)
canonical_event_type = _label_job("raw_events", "event_type", rules.EVENT_TYPE_SYNONYMS)

DATE_COLUMNS = (
    ("raw_accounts", "created_at"),
    ("raw_users", "created_at"),
    ("raw_users", "last_active_date"),
    ("raw_subscriptions", "start_date"),
    ("raw_events", "event_date"),
)


def _values(spark, source_dir, columns):
    return audits.multi_column_values(
        [(table, read_raw(spark, source_dir, table), column) for table, column in columns]
    )


def normalize_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw date text per column and the date it parses to."""
    values = _values(spark, source_dir, DATE_COLUMNS)
    return values.select("source_column", "raw_value", parse_date(F.col("raw_value")).alias("parsed_date"))


INTEGER_COLUMNS = {
    "raw_accounts.account_size": rules.MAX_ACCOUNT_SEATS,
    "raw_events.participants_count": rules.MAX_PARTICIPANTS,
}


def bounded_integers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw seat or participant count and its bounded integer value."""
    values = _values(spark, source_dir, [tuple(k.split(".")) for k in INTEGER_COLUMNS])
    value = None
    for column, upper in INTEGER_COLUMNS.items():
        parsed = bounded_int(F.col("raw_value"), upper)
        cond = F.col("source_column") == column
        value = F.when(cond, parsed) if value is None else value.when(cond, parsed)
    return values.select("source_column", "raw_value", value.alias("value"))


def bounded_decimals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw cost or duration and its bounded decimal value."""
    values = _values(spark, source_dir, [("raw_subscriptions", "monthly_cost"), ("raw_events", "duration_mins")])
    return values.select("source_column", "raw_value", bounded_decimal(F.col("raw_value")).alias("value"))


def clean_emails(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw email and its validated form."""
    raw = read_raw(spark, source_dir, "raw_users")
    return audits.value_mapping(raw, "email", "raw_email", {"email": clean_email(F.col("email"))}, False)


def flag_ghost_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw last-active text and whether it marks a ghost user."""
    raw = read_raw(spark, source_dir, "raw_users")
    return audits.value_mapping(
        raw, "last_active_date", "raw_last_active_date",
        {"is_ghost_user": ghost_flag(F.col("last_active_date"))}, False,
    )


def normalize_addons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw add-on list, its normalized text and the three add-on flags."""
    raw = read_raw(spark, source_dir, "raw_subscriptions")
    return audits.value_mapping(raw, "add_ons", "raw_add_ons", addon_columns(F.col("add_ons")), False)


def normalize_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw feature list, its normalized text, feature flags and the basic flag."""
    raw = read_raw(spark, source_dir, "raw_events")
    return audits.value_mapping(
        raw, "features_used", "raw_features_used", feature_columns(F.col("features_used")), False
    )


# ---------------------------------------------------------------- history

def account_record_history(spark: SparkSession, source_dir: str, history_dir: str | None = None) -> DataFrame:
    """Add the delivery's newly recorded account versions to the stored history and return all periods."""
    out = history_dir or sinks.workspace(spark, "account_history", source_dir)
    return history.update_record_history(spark, out, read_raw(spark, source_dir, "raw_account_versions"))


def account_health_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Health of every account at each month end, from the rows known then."""
    logs = (read_raw(spark, source_dir, name) for name in ("raw_account_versions", "raw_user_versions", "raw_events"))
    return history.account_health_history(*logs)


def recurring_revenue_movements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly recurring revenue and what new, returned, growing, shrinking and lost accounts did to it."""
    return revenue.recurring_revenue_movements(_accounts(spark, source_dir), read_raw(spark, source_dir, "raw_subscription_versions"))


def usage_before_cancelling(spark: SparkSession, source_dir: str) -> DataFrame:
    """Usage of paying accounts at each month end, and whether they cancelled within 30 days."""
    logs = (read_raw(spark, source_dir, name) for name in ("raw_subscription_versions", "raw_events"))
    return cancellations.usage_before_cancelling(account_health_history(spark, source_dir), *logs)


def seats_when_held(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every dated meeting with the seats its account had on that day."""
    return history.seats_when_held(read_raw(spark, source_dir, "raw_account_versions"), _events(spark, source_dir))


# ---------------------------------------------------------------- late arrivals

def health_status_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts whose health changed after the meetings that arrived past the default cutoff."""
    return late_arrivals.health_status_transitions(spark, source_dir)


def monthly_late_arrival_rebuild(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly usage rows changed by meetings that arrived past the default cutoff."""
    return late_arrivals.monthly_late_arrival_rebuild(spark, source_dir)


# ---------------------------------------------------------------- account links

def email_domain_account_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of accounts connected by users sharing an email domain."""
    accounts = _accounts(spark, source_dir)
    return links.email_domain_account_links(accounts, _users(spark, source_dir))


def similar_account_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every account, the other one with the most similar name."""
    return name_matches.similar_account_names(_accounts(spark, source_dir))


# ---------------------------------------------------------------- learned views

def account_usage_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts clustered by usage, seats and spend."""
    return models.usage_segments(scorecard(spark, source_dir))


def cancellation_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cancellation risk of every account from a model trained on usage and seat figures."""
    accounts = _accounts(spark, source_dir)
    labels = models.cancellation_labels(accounts, _subscriptions(spark, source_dir))
    return models.cancellation_risk(scorecard(spark, source_dir), labels)
