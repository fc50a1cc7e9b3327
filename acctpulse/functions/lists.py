"""Delimited add-on and feature lists: normalization and LIKE-based flags."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from acctpulse.functions import rules


def is_list_placeholder(c: Column, texts: Iterable[str] = rules.LIST_PLACEHOLDERS) -> Column:
    """True when the raw list is NULL or its trimmed text is a placeholder (case-sensitive)."""
    return c.isNull() | F.trim(c).isin(list(texts))


def normalize_list(c: Column, spaces_to_underscores: bool) -> Column:
    """Trimmed, lower-cased list with one delimiter rewrite, chosen on the raw text.

    ';' wins over '|'; with neither and ``spaces_to_underscores`` every space
    becomes '_'.  Only the first applicable rewrite runs, so 'a;b|c' gives 'a,b|c'.
    """
    text = F.lower(F.trim(c))
    expr = F.when(is_list_placeholder(c), F.lit(None).cast("string"))
    expr = expr.when(c.contains(";"), F.replace(text, F.lit(";"), F.lit(",")))
    expr = expr.when(
        c.contains("|"),
        F.replace(F.replace(text, F.lit(" | "), F.lit(",")), F.lit("|"), F.lit(",")),
    )
    if spaces_to_underscores:
        expr = expr.when(c.contains(" "), F.replace(text, F.lit(" "), F.lit("_")))
    return expr.otherwise(text)


def like_flags(c: Column, patterns: Mapping[str, str]) -> dict[str, Column]:
    """One never-NULL flag per LIKE pattern on the lower-cased raw text."""
    lowered = F.lower(c)
    return {name: F.coalesce(lowered.like(p), F.lit(False)) for name, p in patterns.items()}


def addon_columns(c: Column) -> dict[str, Column]:
    """add_ons text and the three add-on flags from a raw add-on list."""
    cols = {"add_ons": normalize_list(c, spaces_to_underscores=False)}
    cols.update(like_flags(c, rules.ADDON_PATTERNS))
    return cols


def feature_columns(c: Column) -> dict[str, Column]:
    """features_used text, the four feature flags and the basic-meeting flag."""
    cols = {"features_used": normalize_list(c, spaces_to_underscores=True)}
    cols.update(like_flags(c, rules.FEATURE_PATTERNS))
    cols["is_basic_meeting"] = is_list_placeholder(c)
    return cols
