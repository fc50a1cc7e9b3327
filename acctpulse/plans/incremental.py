"""Incremental upkeep of the stored scorecard as raw rows arrive in batches.

State kept under one folder, every table written per batch id and, but for the ledger, per bucket of
account ids:

    accounts/    raw account records with a usable id (the dedup needs them all)
    users/       cleaned user rows
    subscriptions/ cleaned subscription rows
    ledger/      cleaned meeting rows first seen in the batch (see streaming.ledger)
    partials/    per (account, host) meeting metric partials of those rows
    scorecard/   scorecard rows that changed in the batch (a keyed change log)
    snapshots/   every few batches, all of these tables so far, but for the ledger
    batches/     one marker per finished batch, written last

A batch reads the buckets of the accounts it touches, from the last snapshot and the batches after it,
recomputes those accounts and appends only scorecard rows that differ from the stored ones.
Reads of state look at earlier batches only, so a batch interrupted half
way is simply redone; finished batches are skipped on restart.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from acctpulse.functions.text import trim_spaces
from acctpulse.operators import rollups
from acctpulse.operators.keys import drop_invalid_keys
from acctpulse.plans import scorecard as sc
from acctpulse.plans import staging, summaries
from acctpulse.sources import sinks
from acctpulse.sources.schemas import raw_schema
from acctpulse.streaming.ledger import new_clean_rows

STATE_TABLES = ("accounts", "users", "subscriptions", "partials")


def account_bucket(column: str, buckets: int) -> Column:
    """Bucket of an account id; NULL has one too."""
    return F.pmod(F.xxhash64(column), F.lit(buckets)).cast("int")


def _marker(spark: SparkSession, state_dir: str, batch_id: int) -> int | None:
    """The last snapshot as of a finished batch (0: none yet); None if the batch hasn't finished."""
    done = sinks.read_batches(
        spark, os.path.join(state_dir, "batches"), "snapshot int, batch_id int", batch_id, batch_id + 1).first()
    return None if done is None else done.snapshot


def is_finished(spark: SparkSession, state_dir: str, batch_id: int) -> bool:
    """Whether a batch was processed to its end."""
    return _marker(spark, state_dir, batch_id) is not None


def _schemas(spark: SparkSession) -> dict:
    empty = {n: spark.createDataFrame([], raw_schema(n)) for n in
             ("raw_accounts", "raw_users", "raw_subscriptions", "raw_events")}
    events = staging.clean_events(empty["raw_events"])
    tables = {
        "accounts": empty["raw_accounts"].withColumn("_key", F.lit("")).schema,
        "users": staging.clean_users(empty["raw_users"]).schema,
        "subscriptions": staging.clean_subscriptions(empty["raw_subscriptions"]).schema,
        "partials": rollups.host_partials(events).schema,
        "scorecard": sc.scorecard_from_clean(
            staging.clean_accounts(empty["raw_accounts"]), staging.clean_users(empty["raw_users"]),
            staging.clean_subscriptions(empty["raw_subscriptions"]), events,
        ).schema,
    }
    keys = [StructField("batch_id", IntegerType()), StructField("bucket", IntegerType())]
    return {name: StructType(schema.fields + keys) for name, schema in tables.items()}


def _touching(df: DataFrame, touched: DataFrame, column: str = "account_id") -> DataFrame:
    return df.join(touched, df[column] == touched["_touched"], "left_semi")


def _state(spark: SparkSession, state_dir: str, table: str, schema: StructType, snapshot: int, end: int) -> DataFrame:
    """Rows of a table from all batches before ``end``: the snapshot and the batches after it."""
    rows = sinks.read_batches(spark, os.path.join(state_dir, table), schema, snapshot, end)
    if not snapshot:
        return rows
    # A snapshot is filed under the last batch it holds.
    folder = os.path.join(state_dir, "snapshots", table)
    return rows.unionByName(sinks.read_batches(spark, folder, schema, snapshot - 1, snapshot))


def _write_snapshots(spark: SparkSession, state_dir: str, schemas: dict, snapshot: int, end: int, buckets: int) -> None:
    """Fold the state of all batches before ``end`` into one snapshot per table."""
    cards = sinks.latest_per_key(_state(spark, state_dir, "scorecard", schemas["scorecard"], snapshot, end), ["account_id"])
    sinks.write_batch_partition(cards, os.path.join(state_dir, "snapshots", "scorecard"), end - 1, ("bucket",))
    for table in STATE_TABLES:
        rows = _state(spark, state_dir, table, schemas[table], snapshot, end).drop("batch_id")
        folded = rows.distinct()
        if table == "partials":
            folded = rollups.fold_host_partials(rows).withColumn("bucket", account_bucket("account_id", buckets))
        sinks.write_batch_partition(folded, os.path.join(state_dir, "snapshots", table), end - 1, ("bucket",))


def refresh_scorecard(
    spark: SparkSession, state_dir: str, batch_id: int, raw: dict[str, DataFrame], snapshot_every: int = 8,
    buckets: int = 16,
) -> bool:
    """Fold one batch of raw rows into the stored scorecard; False when it was done before.

    Batches are numbered from 0 and come in order.  ``raw`` maps raw table names to the batch's rows
    (any table may be empty).  After every ``snapshot_every`` batches the state is folded into snapshots.
    Account ids are hashed into ``buckets``, whose number must stay the same for the life of a state
    folder; take more for large tables with small batches.
    """
    if is_finished(spark, state_dir, batch_id):
        return False
    snapshot = _marker(spark, state_dir, batch_id - 1) if batch_id else 0
    if snapshot is None:
        raise ValueError(f"batch {batch_id - 1} has to finish before batch {batch_id}")
    schemas = _schemas(spark)

    accounts_b = drop_invalid_keys(raw["raw_accounts"], "account_id").withColumn(
        "_key", trim_spaces(F.col("account_id")))
    fresh = new_clean_rows(spark, os.path.join(state_dir, "ledger"), raw["raw_events"], batch_id)
    arrived = {
        "accounts": accounts_b,
        "users": staging.clean_users(raw["raw_users"]),
        "subscriptions": staging.clean_subscriptions(raw["raw_subscriptions"]),
        "partials": rollups.host_partials(rollups.dated_events(fresh)),
    }
    end, touched = batch_id + 1, []
    for table, rows in arrived.items():
        path, key = os.path.join(state_dir, table), "_key" if table == "accounts" else "account_id"
        sinks.write_batch_partition(rows.withColumn("bucket", account_bucket(key, buckets)), path, batch_id, ("bucket",))
        own = sinks.read_batches(spark, path, schemas[table], batch_id, end)
        touched.append(own.select(F.col(key).alias("_touched"), "bucket"))
    touched = reduce(DataFrame.unionByName, touched).where(F.col("_touched").isNotNull()).distinct()
    used = [r.bucket for r in touched.select("bucket").distinct().collect()]

    def of_touched(rows: DataFrame, key: str = "account_id") -> DataFrame:
        return _touching(rows.where(F.col("bucket").isin(used)), touched, key).drop("batch_id", "bucket")

    accounts, users, subs, partials = (
        of_touched(_state(spark, state_dir, t, schemas[t], snapshot, end), "_key" if t == "accounts" else "account_id")
        for t in STATE_TABLES
    )
    profile = summaries.account_profile_from_rollups(
        staging.clean_accounts(accounts.drop("_key")),
        rollups.user_rollup(users.distinct()),
        rollups.subscription_rollup(rollups.active_subscriptions(subs.distinct())),
        rollups.merge_host_partials(partials, regroup=True),
    )
    log = _state(spark, state_dir, "scorecard", schemas["scorecard"], snapshot, batch_id)
    stored = _touching(_latest_cards(log.where(F.col("bucket").isin(used))), touched)
    changed = sc.scorecard_from_profile(profile).subtract(stored).withColumn("bucket", account_bucket("account_id", buckets))
    sinks.write_batch_partition(changed, os.path.join(state_dir, "scorecard"), batch_id, ("bucket",))
    if snapshot_every and end % snapshot_every == 0:
        _write_snapshots(spark, state_dir, schemas, snapshot, end, buckets)
        snapshot = end
    marker = spark.createDataFrame([(snapshot,)], "snapshot int")
    sinks.write_batch_partition(marker, os.path.join(state_dir, "batches"), batch_id)
    return True


def _latest_cards(log: DataFrame) -> DataFrame:
    return sinks.latest_per_key(log, ["account_id"]).select(*sc.SCORECARD_COLUMNS)


def current_scorecard(spark: SparkSession, state_dir: str) -> DataFrame:
    """The stored scorecard: the latest row of every account."""
    return _latest_cards(sinks.read_batches_before(
        spark, os.path.join(state_dir, "scorecard"), _schemas(spark)["scorecard"], None))
