"""Text cleaning expressions: trimming, placeholders, title case, canonical labels."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from acctpulse.functions import rules

# A word is a maximal run of letters and digits of any script; splitting after
# every other character leaves pieces that each start one word.  The last letter
# is one of two UTF-16 units; only with such a one does Java look back by whole characters.
_WORD_START_SPLIT = "(?<=[^\\p{L}\\p{N}\U00010400])"


def trim_spaces(c: Column) -> Column:
    """Remove leading and trailing spaces only (tabs and inner spaces stay)."""
    return F.trim(c)


def is_placeholder(c: Column, texts: Iterable[str], folded: bool) -> Column:
    """True when the trimmed (and, if ``folded``, lower-cased) text is in ``texts``.

    NULL input gives NULL; callers decide how NULL counts.
    """
    probe = F.lower(F.trim(c)) if folded else F.trim(c)
    return probe.isin(list(texts))


def is_valid_key(c: Column, invalid: Iterable[str] = rules.INVALID_KEY_TEXTS) -> Column:
    """A usable own id: not NULL and its trimmed text is not a placeholder (case-sensitive)."""
    return c.isNotNull() & ~F.trim(c).isin(list(invalid))


def title_case(c: Column) -> Column:
    """Upper-case the first character of each letter/digit run and lower-case the rest.

    Every other character is kept, so " o'neil-SMITH" becomes " O'Neil-Smith".  So are characters
    whose other case takes more than one character, such as the German sharp s.
    """
    pieces = F.split(c, _WORD_START_SPLIT, -1)
    return F.array_join(F.transform(pieces, _capitalized), "")


def _capitalized(piece: Column) -> Column:
    first, rest = F.substring(piece, 1, 1), F.substring(piece, F.lit(2), F.length(piece))
    one_by_one = F.array_join(F.transform(F.split(rest, ""), lambda x: _recased(x, F.lower)), "")
    lowered = F.when(F.length(F.lower(rest)) == F.length(rest), F.lower(rest)).otherwise(one_by_one)
    return F.concat(_recased(first, F.upper), lowered)


def _recased(text: Column, recase: Callable[[Column], Column]) -> Column:
    """One character in another case, if that is one character too."""
    return F.when(F.length(recase(text)) == F.length(text), recase(text)).otherwise(text)


def clean_name(c: Column) -> Column:
    """Trimmed, title-cased name; placeholders are not nulled."""
    return title_case(trim_spaces(c))


def canonical_label(
    c: Column,
    synonyms: Mapping[str, str],
    placeholders: Iterable[str] = rules.LABEL_PLACEHOLDERS,
) -> Column:
    """Map a free-text label onto its canonical value.

    The trimmed, lower-cased text is looked up in ``synonyms``; placeholders
    and NULL give NULL, and any other value keeps its trimmed text in title case.
    """
    probe = F.lower(F.trim(c))
    by_label: dict[str, list[str]] = {}
    for spelling, label in synonyms.items():
        by_label.setdefault(label, []).append(spelling)
    expr = F.when(c.isNull() | probe.isin(list(placeholders)), F.lit(None).cast("string"))
    for label, spellings in by_label.items():
        expr = expr.when(probe.isin(spellings), F.lit(label))
    return expr.otherwise(clean_name(c))


def clean_email(c: Column, placeholders: Iterable[str] = rules.EMAIL_PLACEHOLDERS) -> Column:
    """Trimmed, lower-cased address; NULL for placeholders or text without '@' then '.'."""
    probe = F.lower(F.trim(c))
    return F.when(
        c.isNotNull() & ~probe.isin(list(placeholders)) & c.like("%@%.%"), probe
    )


def ghost_flag(c: Column, texts: Iterable[str] = rules.GHOST_TEXTS) -> Column:
    """True only when the raw last-active text is a ghost placeholder; NULL gives false."""
    return F.coalesce(is_placeholder(c, texts, folded=True), F.lit(False))
