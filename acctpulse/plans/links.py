"""Accounts linked through users who share an email domain (connected components).

Accounts and domains form a bipartite graph.  Every account starts labelled
with its own id; each round a domain takes the smallest label of its
accounts, an account the smallest label of its domains, and then the label
of its label (a shortcut that roughly halves chains).  Labels only decrease,
and when no label changes each account carries the smallest account id of
its component.  Each round's labels are checkpointed to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def account_domains(accounts: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct (account_id, domain) of users with an email, for known accounts only."""
    domain = F.element_at(F.split(F.col("email"), "@"), -1)
    edges = users.where(F.col("email").isNotNull()).select("account_id", domain.alias("domain")).distinct()
    return edges.join(accounts.select("account_id"), "account_id", "left_semi")


def _min_label(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.min("label").alias("label"))


def link_components(accounts: DataFrame, edges: DataFrame) -> DataFrame:
    """Component of every account: (account_id, component_id, component_size)."""
    from acctpulse.sources.sinks import shared_dir

    shared_dir(accounts.sparkSession)
    edges = edges.checkpoint()  # else every round would clean users and accounts again
    labels = accounts.select("account_id", F.col("account_id").alias("label")).checkpoint()
    while True:  # labels only decrease, so this ends
        by_domain = _min_label(edges.join(labels, "account_id"), "domain")
        from_domains = edges.join(by_domain, "domain").select("account_id", "label")
        merged = _min_label(labels.unionByName(from_domains), "account_id")
        hop = merged.join(
            merged.select(F.col("account_id").alias("label"), F.col("label").alias("label_of_label")), "label"
        ).select("account_id", F.least("label", "label_of_label").alias("label"))
        updated = hop.checkpoint()
        changed = updated.join(labels.withColumnRenamed("label", "old"), "account_id").where(
            F.col("label") != F.col("old")
        )
        labels = updated
        if changed.isEmpty():
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        "account_id", F.col("label").alias("component_id"), "component_size"
    )


def email_domain_account_links(accounts: DataFrame, users: DataFrame) -> DataFrame:
    """Groups of accounts connected through shared user email domains."""
    return link_components(accounts, account_domains(accounts, users))
