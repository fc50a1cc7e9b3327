"""Conversation repair against a search through every edit script.  All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

from acctpulse.llm import turn_repair


def cheapest_script(rows):
    """Cost and audit of the best repair, by trying all edits and checking the roles with a pattern."""
    best = None

    def extend(i, cost, audit, roles):
        nonlocal best
        if best and cost > best[0]:
            return
        for inserted in ("", "u", "a", "ua", "au", "uu", "aa"):
            c, a, r = cost + 2 * len(inserted), audit + "I" * len(inserted), roles + inserted
            if i == len(rows):
                if re.fullmatch("(s?(ua)+)?", r) and (best is None or (c, a) < best):
                    best = c, a
                continue
            initial, fault = rows[i]
            extend(i + 1, c + 3, a + "D", r)
            if fault not in (turn_repair.BLANK, turn_repair.DUPLICATE):
                cut = int(fault == turn_repair.TRUNCATED)
                extend(i + 1, c + cut, a + "K", r + (initial or "?"))
                for role in "ua":
                    extend(i + 1, c + 2 + cut, a + "R", r + role)

    extend(0, 0, "", "")
    return best


def repaired(rows, letters=64):
    repair = turn_repair.Repair(letters)
    for row in rows:
        repair.read(*row)
    return repair.result()


def test_repairs_equal_a_search_through_all_edits():
    pick = random.Random(7)
    for _ in range(300):
        rows = [(pick.choice(["s", "u", "u", "a", "a", "x", ""]), pick.choice([0, 0, 0, 0, 1, 2, 3])) for _ in range(pick.randint(0, 4))]
        assert repaired(rows) == cheapest_script(rows), rows


def test_settling_letters_early_changes_nothing():
    pick = random.Random(8)
    for _ in range(100):
        rows = [(pick.choice("suuaax"), pick.choice([0, 0, 0, 1, 2, 3])) for _ in range(60)]
        assert repaired(rows, 6) == repaired(rows, 1000)


def test_conversations_are_counted_repaired_and_hashed(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 1, "user", "Hello."), (1, 4, "assistant", "Good day"),
        (2, None, None, None), (2, 5, "tool", "x!"),
        (3, 0, "user", " \t"), (None, 0, "user", "Anyone?"),
    ]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    table = table.selectExpr("*", "'x' as audit", "1 as report", "'y' as digest")
    got = {r.conv_id: r for r in turn_repair.repair_conversations(table).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(got[1])[1:] == (2, 0, 1, 1, 1, 4, "KKDK", sha("system:Be kind.\nuser:Hello.\nassistant:Good day"))
    assert tuple(got[2])[1:] == (0, 1, 0, 0, 1, 6, "DD", sha(""))
    assert tuple(got[3])[1:] == (0, 1, 0, 0, 0, 3, "D", turn_repair.EMPTY_HASH)
    assert tuple(got[None])[1:] == (0, 0, 0, 0, 0, 2, "KI", sha("user:Anyone?\nassistant:"))
    assert turn_repair.repair_conversations(table.limit(0)).collect() == []


def test_a_long_conversation_with_long_texts(spark):
    turns = spark.range(3000).selectExpr(
        "7 as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat(repeat('word ', 2000), id, '.') as text"
    )
    (row,) = turn_repair.repair_conversations(turns).collect()
    assert (row.cost, row.audit, row.illegal) == (0, "K" * 3000, 0)
