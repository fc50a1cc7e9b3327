"""Finds secrets in texts by reading source code and configuration as assignments of literals to names.

Plain patterns find the usual cases: a telling name before a value, access ids and long hexadecimal
strings.  They miss a value whose own name says nothing, as in ``K = "..."; db.password = K``.  So each
text is also read as assignments, in the common syntaxes (``name = "x"``, ``"name": 'x'``, ``name := x``,
``name: Type = "x"``, ``table["name"] = "x"``, ``NAME=x`` on a line of its own).  What a name holds is its
literals and what the names in its expression hold (also written ``${NAME}`` or ``{{ name }}``).  Starting
from sensitive targets, literals are scored by the target's name and their own randomness.

Spans count characters (code points) and exclude their end.  Null and empty texts have none; null ids,
repeated rows and other columns change nothing, as each text is read alone, and always whole.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans with equal starts are listed; the last is found through assignments.
KINDS = ("assign", "access", "hex", "literal")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ASSIGN_HINTS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")

#: An assignment's operator: =, :=, => or a single colon, but no comparison, scope or address.
OPERATOR = re.compile(r"(?<![:=!<>+*/%&|^~-])(?::=|=>|=(?!=)|:(?![:/]))")
ANNOTATED = re.compile(r"[ \t]*[A-Za-z_][\w.\[\]|, ]*+=(?!=)")
STRINGS = {
    '"""': re.compile(r'(?:\\.|[^\\])*?(?=""")', re.DOTALL),
    "'''": re.compile(r"(?:\\.|[^\\])*?(?=''')", re.DOTALL),
    '"': re.compile(r'(?:\\.|[^\\"\n])*+(?=")'),
    "'": re.compile(r"(?:\\.|[^\\'\n])*+(?=')"),
    "`": re.compile(r"[^`]*+(?=`)"),
}
TERM = re.compile(r"""[ \t]*(?:[rbfuRBFU]{0,2}(?P<quote>\"\"\"|'''|["'`])|(?P<name>[A-Za-z_$][\w.$]*))""")
JOIN = re.compile(r"[ \t]*(?:\+|\.\.)?[ \t]*(?:\\?\n[ \t]*)?(?=[\"'`\w$])")
BARE = re.compile(r"[ \t]*(\$\{[\w.]+\}|\{\{[ \w.]+\}\}|[^\s\"'`#;,(){}\[\]]++)[ \t]*+(?:[#;].*)?$", re.MULTILINE)
LINE_START = re.compile(r"[ \t]*(?:(?:export|set|-)[ \t]+)?$")
REFERENCE = re.compile(r"\$\{?([A-Za-z_][\w.]*)\}?|\{\{\s*([A-Za-z_][\w.]*)\s*\}\}|%\(?([A-Za-z_][\w.]*)\)?[s%]")

WORDS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|[0-9]+")
#: How telling a name is, by any of its words or pairs of neighbouring words.
SENSITIVE = {
    "password": 1, "passwd": 1, "passphrase": 1, "pwd": 1, "secret": 1, "token": 1, "credential": 1, "credentials": 1, "apikey": 1,
    "api key": 1, "access key": 1, "private key": 1, "signing key": 1, "encryption key": 1, "account key": 1,
    "key": 0.5, "auth": 0.5, "pass": 0.5, "salt": 0.5, "signature": 0.5,
}
#: Names that end so describe a secret instead of holding it.
DESCRIBING = {"count", "name", "hint", "length", "type", "id", "url", "uri", "file", "path", "field", "limit", "expiry", "ttl", "label"}
PLACEHOLDER = re.compile(r"(?i)change.?me|example|placeholder|your.|dummy|redacted|(.)\1{5}|^[<\[{(*]")
LEAST_LENGTH = 8
#: Bits of randomness at which a literal counts fully, and the score from which it is a secret.
FULL_BITS = 32
LEAST_SCORE = 0.5
SPANS = "array<struct<kind: string, start: int, end: int>>"
SPANS_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def pattern_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """What the plain patterns find, kind by kind."""
    folded = text.lower()
    if any(hint in folded for hint in ASSIGN_HINTS):
        # Too short a value still uses up its text, so the length is no part of the pattern.
        yield from (("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_LENGTH)
    yield from (("access", *m.span()) for m in ACCESS.finditer(text))
    yield from (("hex", *m.span()) for m in HEX.finditer(text))


def sensitivity(name: str) -> float:
    """How strongly a name says that it holds a secret, from 0 to 1."""
    words = [w.lower() for w in WORDS.findall(name)]
    if not words or words[-1] in DESCRIBING:
        return 0
    pairs = [f"{a} {b}" for a, b in zip(words, words[1:])]
    return max(SENSITIVE.get(w, 0) for w in [*words, *pairs])


def randomness(literal: str) -> float:
    """Bits in a literal by the frequencies of its own characters; none in words, phrases and placeholders."""
    if len(literal) < LEAST_LENGTH or any(c.isspace() for c in literal) or literal.isalpha() or PLACEHOLDER.search(literal):
        return 0
    return -sum(n * math.log2(n / len(literal)) for n in Counter(literal).values())


@dataclass
class Held:
    """What the assignments to a name hold: places of literals, and other names."""

    literals: list[tuple[int, int]] = field(default_factory=list)
    names: list[str] = field(default_factory=list)


def target(text: str, operator: int) -> tuple[str, int]:
    """The name to the left of an operator, and where it starts."""
    end = operator
    while end and text[end - 1] in " \t\"'`])":
        end -= 1
    start = end
    while start and (text[start - 1].isalnum() or text[start - 1] in "_.$-"):
        start -= 1
    return text[start:end], start


def expression(text: str, at: int) -> Held:
    """The literals and names that an expression joins."""
    held = Held()
    while term := TERM.match(text, at):
        if quote := term["quote"]:
            body = STRINGS[quote].match(text, term.end())
            if not body:
                break
            if reference := REFERENCE.fullmatch(body[0]):
                held.names.append(next(filter(None, reference.groups())))
            else:
                held.literals.append(body.span())
            at = body.end() + len(quote)
        else:
            held.names.append(term["name"])
            at = term.end()
        if not (more := JOIN.match(text, at)) or "+" not in more[0] and ".." not in more[0]:
            break
        at = more.end()
    return held


def assignments(text: str) -> dict[str, Held]:
    """What each name of a text is assigned."""
    found: dict[str, Held] = defaultdict(Held)
    past = line = seen = 0
    for operator in OPERATOR.finditer(text):
        if operator.start() < past:
            continue  # inside a literal, or the rest of an annotation
        name, start = target(text, operator.start())
        if not name:
            continue
        at = operator.end()
        if operator[0] == ":" and (annotated := ANNOTATED.match(text, at)):
            at = past = annotated.end()
        held = expression(text, at)
        line, seen = max(line, text.rfind("\n", seen, start) + 1), max(seen, start)
        if not held.literals and LINE_START.fullmatch(text, line, start) and (bare := BARE.match(text, at)):
            if reference := REFERENCE.fullmatch(bare[1]):
                held.names.append(next(filter(None, reference.groups())))
            else:
                held.literals.append(bare.span(1))
        if held.literals:
            past = max(past, held.literals[-1][1])
        found[name].literals += held.literals
        found[name].names += held.names
    return found


def assigned_secrets(text: str) -> set[tuple[int, int]]:
    """Places of literals that sensitive names hold, directly or through other names."""
    if "=" not in text and ":" not in text:
        return set()
    held = assignments(text)
    secrets, reached = set(), {}
    # The most telling targets go first, so each name is followed once.
    for weight, name in sorted(((w, n) for n in held if (w := sensitivity(n))), reverse=True):
        waiting = [name]
        while waiting:
            name = waiting.pop()
            if name in reached or name not in held:
                continue
            reached[name] = weight
            waiting += held[name].names
            for start, end in held[name].literals:
                if weight * min(1, randomness(text[start:end]) / FULL_BITS) >= LEAST_SCORE:
                    secrets.add((start, end))
    return secrets


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """All secrets of a text by start and kind; a literal is listed only if no pattern's span holds it."""
    spans = list(pattern_spans(text))
    taken = bytearray()
    if more := assigned_secrets(text):
        taken = bytearray(len(text))
        for _, start, end in spans:
            taken[start:end] = b"\1" * (end - start)
        spans += [("literal", start, end) for start, end in more if not all(taken[start:end])]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def _spans(text: Column) -> Column:
    @F.arrow_udf(SPANS)
    def find(texts: pa.Array) -> pa.Array:
        rows = [[dict(zip(("kind", "start", "end"), s)) for s in secret_spans(t.as_py() or "")] for t in texts]
        return pa.array(rows, SPANS_ARROW)

    return find(text)


def find_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) of every document; a span has its kind, start and end."""
    return docs.select("doc_id", _spans(F.col("text")).alias("spans"))
