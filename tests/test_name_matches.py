"""Similar names against a comparison of all pairs."""

from __future__ import annotations

import os
import random
import re

import pytest

from acctpulse import jobs
from acctpulse.plans import name_matches
from tests.conftest import data_root


def pieces(name):
    if name is None or name.lower() in ("n/a", "null", "unknown") or not any(c.isalnum() for c in name):
        return None
    plain = f" {re.sub(r'[^\w]+|_+', ' ', name.lower()).strip()} "
    return {plain[i : i + 3] for i in range(len(plain) - 2)}


def all_pairs(accounts):
    cut = {a: p for a, name in accounts.items() if (p := pieces(name))}
    found = set()
    for a, p in cut.items():
        others = [(-len(p & q) / len(p | q), b) for b, q in cut.items() if b != a]
        if others and -min(others)[0] >= 0.7:
            s, b = min(others)
            found.add((a, accounts[a], b, accounts[b], -s))
    return found


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_matches_equal_all_pairs_of_a_delivery(spark, folder):
    folder = os.path.join(data_root(), folder)
    accounts = {r.account_id: r.account_name for r in jobs.clean_accounts(spark, folder).collect()}
    assert {tuple(r) for r in jobs.similar_account_names(spark, folder).collect()} == all_pairs(accounts)


def test_close_spellings_equal_all_pairs(spark):
    pick = random.Random(11)
    stems = ["Northwind Traders", "Blue Harbor Software", "Acme", "aaaa", "Société Lumière"]
    accounts = {}
    for i in range(150):
        name = list(pick.choice(stems) + pick.choice(["", " Inc", " Inc.", " GmbH", "-group", " 2"]))
        for _ in range(pick.randint(0, 2)):
            name[pick.randrange(len(name))] = pick.choice("aeiou ")
        accounts[f"A{i:03}"] = "".join(name)
    accounts |= {"B1": None, "B2": "???", "B3": "Unknown", "B4": "UNKNOWN", "B5": "", "B6": "aaaaaaa"}
    table = spark.createDataFrame(list(accounts.items()), "account_id string, account_name string")
    assert {tuple(r) for r in name_matches.similar_account_names(table).collect()} == all_pairs(accounts)
    assert name_matches.similar_account_names(table.limit(0)).collect() == []


def test_pairs_of_names_are_not_gathered_to_be_made_unique(spark):
    names = [("A1", "Northwind Traders"), ("A2", "Northwind Trader"), ("A3", "Blue Harbor")]
    matches = name_matches.similar_account_names(spark.createDataFrame(names, "account_id string, account_name string"))
    plan = matches._jdf.queryExecution().optimizedPlan().toString()
    assert not re.search(r"Aggregate \[([^\]]+)\], \[\1\]", plan)
    assert {(r.account_id, r.match_account_id) for r in matches.collect()} == {("A1", "A2"), ("A2", "A1")}
