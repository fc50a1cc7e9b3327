"""Distinct hosts of any period, and who came or left between two, from stored daily sketches.

A theta sketch keeps the smallest hashes of a set.  Sketches of days add up to those of periods, and the
difference of two periods' sketches estimates the hosts that only one of them has.  Meetings are read
once, when the sketches are stored; every question after that reads one small row per day and type.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctpulse.operators.rollups import dated_events

#: Log2 of the hashes kept: exact up to 16384 hosts, beyond that about 0.8% off.
SKETCH_SIZE = 14


def daily_host_sketches(events: DataFrame) -> DataFrame:
    """(event_type, event_date, hosts): one sketch of host ids per meeting type and day."""
    hosts = dated_events(events).where("user_id is not null")
    # Sketches ignore empty texts, but an empty id is a host like any other.
    return hosts.groupBy("event_type", "event_date").agg(
        F.theta_sketch_agg(F.concat(F.lit("#"), "user_id"), SKETCH_SIZE).alias("hosts")
    )


def hosts_between_dates(
    sketches: DataFrame, earlier: tuple[dt.date, dt.date], later: tuple[dt.date, dt.date]
) -> DataFrame:
    """Hosts per meeting type in two periods (first and last day included), and those in only one of them."""
    inside = lambda period: F.col("event_date").between(*(F.lit(day) for day in period))
    union = lambda period: F.theta_union_agg(F.when(inside(period), F.col("hosts")), SKETCH_SIZE)
    both = sketches.where(inside(earlier) | inside(later)).groupBy("event_type").agg(
        union(earlier).alias("earlier"), union(later).alias("later")
    )
    count = lambda sketch: F.theta_sketch_estimate(sketch).cast("bigint")
    only = lambda a, b: count(F.theta_difference(a, b))
    return both.select(
        "event_type", count("earlier").alias("earlier_hosts"), count("later").alias("later_hosts"),
        only("later", "earlier").alias("new_hosts"), only("earlier", "later").alias("lost_hosts"),
    )
