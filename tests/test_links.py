"""Account groups from shared email domains: SQL restatement and a hand-built chain."""

from __future__ import annotations

import os

import pytest

from acctpulse import jobs
from acctpulse.plans import links
from acctpulse.plans.links_sql import EMAIL_DOMAIN_ACCOUNT_LINKS_SQL
from tests.conftest import data_root
from tests.sqlcheck import assert_same_rows


@pytest.mark.parametrize("folder", ("sf0.01", "odd"))
def test_links_match_sql(spark, folder):
    src = os.path.join(data_root(), folder)
    assert_same_rows(jobs.email_domain_account_links(spark, src), src, EMAIL_DOMAIN_ACCOUNT_LINKS_SQL)


def test_long_chain_settles(spark):
    # Made-up accounts and addresses: a chain A00 - A01 - ... - A19 where neighbours
    # share one domain, plus a loner without email.
    n = 20
    accounts = spark.createDataFrame([(f"A{i:02d}",) for i in range(n)] + [("Z",)], "account_id string")
    users = spark.createDataFrame(
        [(f"A{i:02d}", f"u@d{i}.example") for i in range(n)]
        + [(f"A{i:02d}", f"v@d{i - 1}.example") for i in range(1, n)]
        + [("Z", None)],
        "account_id string, email string",
    )
    got = {r.account_id: (r.component_id, r.component_size)
           for r in links.email_domain_account_links(accounts, users).collect()}
    assert got["Z"] == ("Z", 1)
    assert all(got[f"A{i:02d}"] == ("A00", n) for i in range(n))
