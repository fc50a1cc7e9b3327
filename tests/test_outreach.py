"""The outreach plan against the best choice that exists, on small made-up portfolios."""

from __future__ import annotations

import random
from decimal import Decimal

from acctpulse.plans import outreach

CARD = "account_id string, recommended_action string, revenue_at_risk decimal(20,7), active_users long"


def best_total(rows, hours):
    """Highest revenue of any choice within the hours."""
    best = [0] * (hours + 1)
    for revenue, needed in rows:
        for h in range(hours, needed - 1, -1):
            best[h] = max(best[h], best[h - needed] + revenue)
    return best[hours]


def test_plans_are_near_the_best_choice_and_leave_no_room(spark):
    pick = random.Random(5)
    for hours in (0, 1, 7, 40, 10_000):
        rows = [
            (f"A{i}", pick.choice(["Feature Training", "Consolidate Seats", "Monitor"]), Decimal(pick.choice([0, 50, 50, 120, 999])), pick.choice([None, 0, 9, 10, 35, 200]))
            for i in range(120)
        ]
        card = spark.createDataFrame(rows, CARD)
        usable = {a: (r, 1 + (u or 0) // 10) for a, action, r, u in rows if action != "Monitor" and r > 0 and 1 + (u or 0) // 10 <= hours}
        chosen = [tuple(r) for r in outreach.outreach_plan(card, hours).collect()]
        assert all(usable[a] == (r, h) for a, _, r, h in chosen) and len({c[0] for c in chosen}) == len(chosen)
        spent = sum(c[3] for c in chosen)
        left = [h for a, (_, h) in usable.items() if a not in {c[0] for c in chosen}]
        assert spent <= hours and all(h > hours - spent for h in left)
        most = max((r for r, _ in usable.values()), default=0)
        assert sum(c[2] for c in chosen) >= best_total(usable.values(), hours) - most
        assert sorted(chosen) == sorted(tuple(r) for r in outreach.outreach_plan(card, hours).collect())


def test_large_revenues_and_equal_accounts(spark):
    rows = [(f"A{i}", "Feature Training", Decimal("9999999999999.9999999"), 0) for i in range(50)]
    assert outreach.outreach_plan(spark.createDataFrame(rows, CARD), 20).count() == 20
