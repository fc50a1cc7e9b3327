"""Cheapest repair of conversations whose turns are lost, empty, repeated, cut off or in the wrong role.

A good conversation is an optional system turn followed by one or more pairs of a user and an assistant
turn, or nothing.  A turn is kept (free), given another role (2) or deleted (3); an empty turn is
inserted anywhere (2).  Blank and repeated turns have to go, and a turn that ends without ``.``, ``!`` or
``?`` adds 1 if it stays.  The edits' initials D, I, K and R, in order, are the conversation's audit.

The best repair is a shortest path: nodes are (turns read, last role written).  A path's weight is one
integer.  Its high digits are the cost; below, a fixed number of octal digits holds the audit letters
from the left, with zeros behind the last.  So the smaller of two integers is the cheaper repair or,
at equal cost, the one with the alphabetically first audit, and taking minima settles everything.  Two
ways to the same node with equal cost have read the same turns, so neither audit begins with the other
and later letters cannot change their order.

Turns of a conversation are ordered by ``turn`` (null first), then by role and by the text's SHA-256.
Null roles and texts are empty; rows with a null ``conv_id`` are one conversation; other columns are
ignored; an empty table gives an empty result.  Texts are shuffled once and read in order, so even a
conversation that holds much of the table needs memory for its audit only.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SPACES = " \t\n\v\f\r"
FAULTS = BLANK, DUPLICATE, TRUNCATED = 1, 2, 3
#: Octal digits of the edits: alphabetical, and above the zeros that pad an audit.
LETTERS = "DIKR"
DELETE, INSERT, KEEP, REROLE = 1, 2, 3, 4
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
#: What was written last: nothing, or a turn of the role with this initial.
NOTHING = ""
FOLLOWS = {NOTHING: "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
#: Any repair can be continued like any other for this much more: delete a system turn and insert one turn.
CATCH_UP = 5
REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
EMPTY_HASH = hashlib.sha256().hexdigest()


class Repair:
    """The best repairs of the turns read so far, one for each role that may have been written last."""

    def __init__(self, letters: int = 64):
        self.letters = letters  # octal digits below the cost
        self.settled: list[str] = []  # letters that all remaining repairs share
        self.best = {NOTHING: (0, 0)}  # weight, and letters in it

    def _edit(self, path: tuple[int, int], letter: int, extra: int = 0) -> tuple[int, int]:
        weight, used = path
        cost = COSTS[letter] + extra
        return weight + (cost << 3 * self.letters) + (letter << 3 * (self.letters - used - 1)), used + 1

    def _with_inserts(self) -> dict[str, tuple[int, int]]:
        """The best repairs when turns may be inserted now; more than two never pay."""
        best = dict(self.best)
        for role in ("u", "a"):
            ways = [self._edit(path, INSERT) for last, path in best.items() if role in FOLLOWS[last]]
            best[role] = min([*ways, *([best[role]] if role in best else [])], default=None)
            if best[role] is None:
                del best[role]
        return best

    def read(self, initial: str, fault: int) -> None:
        """Take the next turn, of a role with this initial."""
        if max(used for _, used in self.best.values()) + 3 > self.letters:
            self._settle()
        ways: dict[str, list] = {}
        for last, path in self._with_inserts().items():
            ways.setdefault(last, []).append(self._edit(path, DELETE))
            if fault in (BLANK, DUPLICATE):
                continue
            extra = int(fault == TRUNCATED)
            if initial and initial in FOLLOWS[last]:
                ways.setdefault(initial, []).append(self._edit(path, KEEP, extra))
            role = "a" if last == "u" else "u"
            ways.setdefault(role, []).append(self._edit(path, REROLE, extra))
        self.best = {last: min(paths) for last, paths in ways.items()}

    def _audit(self, path: tuple[int, int]) -> str:
        digits = path[0] & ((1 << 3 * self.letters) - 1)
        return f"{digits:0{self.letters}o}"[: path[1]]

    def _settle(self) -> None:
        """Put the letters that all repairs share aside, and make room for more."""
        least = min(self.best.values())[0] >> 3 * self.letters
        self.best = {last: path for last, path in self.best.items() if path[0] >> 3 * self.letters <= least + CATCH_UP}
        audits = {last: self._audit(path) for last, path in self.best.items()}
        shared = os.path.commonprefix(list(audits.values()))
        self.settled.append(shared)
        costs = {last: path[0] >> 3 * self.letters for last, path in self.best.items()}
        left = {last: audit[len(shared) :] for last, audit in audits.items()}
        self.letters = max(64, 2 * max(map(len, left.values())))
        self.best = {
            last: ((costs[last] << 3 * self.letters) + int(f"{audit:0<{self.letters}}", 8), len(audit))
            for last, audit in left.items()
        }

    def result(self) -> tuple[int, str]:
        """Cost and audit of the best repair that ends well."""
        if max(used for _, used in self.best.values()) + 2 > self.letters:
            self._settle()
        ends = self._with_inserts()
        path = min(ends[last] for last in (NOTHING, "a") if last in ends)
        digits = "".join(self.settled) + self._audit(path)
        return path[0] >> 3 * self.letters, digits.translate({48 + i: c for i, c in enumerate(LETTERS, 1)})


def repaired_turns(audit: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """Role and text of each turn that the audit's edits leave."""
    last = NOTHING
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(turns)
        if letter == "D":
            continue
        if letter in "IR":
            role = ROLES["a" if last == "u" else "u"]
        last = role[:1]
        yield role, text


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _emit(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == 1000:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in held], schema)
            held = []
    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in held], schema)


def _report(rows: Iterator[tuple]) -> tuple:
    """Faults and best repair of one conversation, from (turn, role's initial, fault) in order."""
    repair, faults = Repair(), [0, 0, 0, 0]
    before, first, last, distinct, illegal = None, None, None, 0, 0
    for turn, initial, fault in rows:
        repair.read(initial, fault)
        faults[fault] += 1
        illegal += before is not None and before + initial not in ("su", "ua", "au")
        before = initial
        if turn is not None and turn != last:
            first = turn if first is None else first
            last, distinct = turn, distinct + 1
    gaps = last - first + 1 - distinct if distinct else 0
    return gaps, *faults[1:], illegal, *repair.result()


def _own_fault(text: Column) -> Column:
    """The fault that a turn shows without the others."""
    trimmed = F.rtrim(text, F.lit(SPACES))
    return F.when(trimmed == "", BLANK).when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), TRUNCATED).otherwise(0)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Per conversation: counts of faults, cost and audit of the best repair, and the repaired text's hash.

    ``gaps`` counts missing turn numbers and ``illegal`` neighbouring turns whose roles don't follow each
    other.  ``repaired_sha256`` is taken over ``role:text`` of each repaired turn, joined by line feeds.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turns = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), F.sha2(text, 256).alias("digest"))
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "digest"]
    narrow = turns.select(
        "conv_id", "turn", "role", "digest", _own_fault(F.col("text")).alias("own")
    ).repartition("conv_id")
    # The texts stay behind: whether a turn was seen before shows in its digest.
    same = Window.partitionBy("conv_id", "role", "digest").orderBy(F.col("turn").asc_nulls_first())
    seen = (F.row_number().over(same) > 1) & (F.col("own") != BLANK)
    narrow = narrow.withColumn("fault", F.when(seen, DUPLICATE).otherwise(F.col("own"))).sortWithinPartitions(*order)
    reported = StructType.fromDDL(f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {REPORT}")
    result = StructType([*reported.fields]).add("repaired_sha256", "string")
    reported_arrow, result_arrow = to_arrow_schema(reported), to_arrow_schema(result)

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(_rows(batches), key=lambda r: r[0])
        return _emit(((conv, *_report(r[1:] for r in rows)) for conv, rows in groups), reported_arrow)

    audits = narrow.select("conv_id", "turn", F.left("role", F.lit(1)), "fault").mapInArrow(report, reported)
    heads = audits.select("conv_id", F.struct(*reported.names[1:]).alias("report"))
    # Each conversation's report comes before its turns.
    both = heads.unionByName(turns, allowMissingColumns=True).repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("report").isNull(), *order[1:]
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def repaired() -> Iterator[tuple]:
            for conv, rows in groupby(_rows(batches), key=lambda r: r[0]):
                report = next(rows)[1]
                hashed, joint = hashlib.sha256(), ""
                for role, text in repaired_turns(report["audit"], (r[2:] for r in rows)):
                    hashed.update(f"{joint}{role}:{text}".encode())
                    joint = "\n"
                yield conv, *report.values(), hashed.hexdigest()

        return _emit(repaired(), result_arrow)

    return both.select("conv_id", "report", "role", "text").mapInArrow(digest, result)
