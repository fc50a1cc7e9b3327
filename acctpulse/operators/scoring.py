"""Per-account scores and classes of the scorecard.

Shorthand in the docstrings: util = seat_utilization_pct, basic =
basic_meeting_pct, basic_only = is_basic_usage_only, events = total_events,
seats = licensed_seats.  In every rule list the first match wins and a
condition on a NULL value does not match.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

SCORE_TYPE = "decimal(18,2)"
RISK_TYPE = "decimal(20,7)"


def _util() -> Column:
    return F.col("seat_utilization_pct")


def _basic() -> Column:
    return F.col("basic_meeting_pct")


def _basic_only() -> Column:
    return F.col("is_basic_usage_only")


def _events() -> Column:
    return F.col("total_events")


def _seats() -> Column:
    return F.col("licensed_seats")


def _plan() -> Column:
    return F.col("plan_type")


def _is_true(c: Column) -> Column:
    """A condition that treats NULL as not matching."""
    return F.coalesce(c, F.lit(False))


def feature_adoption_score() -> Column:
    """Premium accounts: 25 per advanced feature in use (screen share, recording,
    breakout rooms, webinars); NULL for everyone else."""
    used = [
        F.col("screen_share_usage_pct") > 0,
        F.col("recording_usage_pct") > 0,
        F.col("breakout_rooms_usage_pct") > 0,
        F.col("webinar_count") > 0,
    ]
    points = sum((F.when(_is_true(u), 25).otherwise(0) for u in used), F.lit(0))
    return F.when(_is_true(F.col("has_premium_features")), points).cast(SCORE_TYPE)


def unused_addon_conditions() -> dict[str, Column]:
    """Paid add-ons that are not used enough, keyed by add-on name."""
    return {
        "webinar": _is_true(F.col("has_webinar_addon") & (F.col("webinar_count") == 0)),
        "large_meeting": _is_true(
            F.col("has_large_meeting_addon") & (F.col("avg_participants_per_event") < 50)
        ),
        "cloud_recording": _is_true(
            F.col("has_cloud_recording_addon") & (F.col("recording_usage_pct") < 10)
        ),
    }


def severity_score() -> Column:
    """40 if util < 50, plus 30 if basic_only, plus 10 once for any unused paid add-on (0..80)."""
    any_unused = None
    for cond in unused_addon_conditions().values():
        any_unused = cond if any_unused is None else any_unused | cond
    total = (
        F.when(_is_true(_util() < 50), 40).otherwise(0)
        + F.when(_is_true(_basic_only()), 30).otherwise(0)
        + F.when(any_unused, 10).otherwise(0)
    )
    return total.cast(SCORE_TYPE)


def revenue_at_risk() -> Column:
    """Monthly cost when util < 25 or basic_only; half of it when util < 50; else 0."""
    cost = F.col("monthly_cost")
    return (
        F.when(_is_true(_util() < 25) | _is_true(_basic_only()), cost)
        .when(_is_true(_util() < 50), cost * F.lit(Decimal("0.5")))
        .otherwise(F.lit(0))
        .cast(RISK_TYPE)
    )


def expansion_score() -> Column:
    """Pro or Enterprise accounts with add-ons: seat, event, basic and util points.

    Seats and events divide toward zero; NULL seats make the sum NULL.
    """
    eligible = _is_true(_plan().isin("Enterprise", "Pro") & (F.col("total_addons") > 0))
    seat_pts = F.when(_seats() > 200, 20).otherwise(F.expr("licensed_seats div 10"))
    event_pts = F.when(_events() > 100, 20).otherwise(F.expr("total_events div 5"))
    basic_pts = F.when(_is_true(_basic() > 80), 30).when(_is_true(_basic() > 50), 20).otherwise(10)
    util_pts = F.when(_is_true(_util() < 25), 30).when(_is_true(_util() < 50), 20).otherwise(10)
    total = seat_pts + event_pts + basic_pts + util_pts
    return F.when(eligible, total).otherwise(F.lit(0)).cast(SCORE_TYPE)


def engagement_level() -> Column:
    """Inactive at 0 events, Low below 10, Medium below 50, else High."""
    return (
        F.when(_events() == 0, "Inactive")
        .when(_events() < 10, "Low")
        .when(_events() < 50, "Medium")
        .otherwise("High")
    )


def health_status() -> Column:
    """Critical, At Risk, Healthy or Moderate."""
    return (
        F.when(_is_true((_util() < 25) & _basic_only()), "Critical")
        .when(_is_true(F.col("is_underutilized_seats")) | _is_true(_basic() > 80), "At Risk")
        .when(_is_true((_util() > 70) & ~_basic_only()), "Healthy")
        .otherwise("Moderate")
    )


def recommended_action() -> Column:
    """Re-engage, consolidate seats, train, upgrade, or monitor."""
    return (
        F.when(_is_true(_events() == 0), "Re-engage - No Usage")
        .when(_is_true(_util() < 30), "Consolidate Seats")
        .when(_is_true(F.col("has_premium_features") & _basic_only()), "Feature Training")
        .when(_is_true((_plan() == "Basic") & (_events() > 50)), "Upgrade to Pro")
        .when(_is_true((_plan() == "Pro") & (_seats() > 200)), "Upgrade to Enterprise")
        .otherwise("Monitor")
    )


SCORE_COLUMNS = {
    "feature_adoption_score": feature_adoption_score,
    "underutilization_severity_score": severity_score,
    "revenue_at_risk": revenue_at_risk,
    "expansion_opportunity_score": expansion_score,
    "engagement_level": engagement_level,
    "account_health_status": health_status,
    "recommended_action": recommended_action,
}
