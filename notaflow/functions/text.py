"""Column helpers for text: stripping, first matches, sections and analysis."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from notaflow.functions.patterns import NON_WS, TERM, WS

# Leading whitespace, and a trailing run that starts after a non-space
# character (the look-behind keeps long inner runs linear to scan).
_LEADING_WS = rf"^{WS}+"
_TRAILING_WS = rf"(?<!{WS}){WS}+\z"


def let(value: Column, body) -> Column:
    """``body`` applied to ``value`` bound once as a lambda variable.

    A rule that tests its input many times would otherwise copy the input's
    whole expression into every test, so the expression, the generated code
    and the work grow with each reference.
    """
    return F.get(F.transform(F.array(value), body), 0)


def strip(c: Column) -> Column:
    """Remove whitespace at both ends, as Python's ``str.strip()`` does."""
    return F.regexp_replace(F.regexp_replace(c, _TRAILING_WS, ""), _LEADING_WS, "")


def has_text(c: Column) -> Column:
    """True when a string holds a non-whitespace character; null stays null."""
    return c.rlike(NON_WS)


def first_match(c: Column, pattern: str, group: int = 1) -> Column:
    """Group of the first match, or null when nothing (or only '') matches."""
    return F.nullif(F.regexp_extract(c, pattern, group), F.lit(""))


def section(c: Column, pattern: str, group: int = 1) -> Column:
    """Group of the first match, keeping '' apart from no match (null).

    ``pattern`` must not match the empty string. The text is scanned once,
    up to the first match only; the group is then read from that match,
    which the pattern matches the same way on its own.
    """
    return let(F.regexp_extract(c, pattern, 0), lambda m: F.when(m != "", F.regexp_extract(m, pattern, group)))


def last_match(c: Column, pattern: str, group: int) -> Column:
    """Group of the last match, or null."""
    return F.try_element_at(F.regexp_extract_all(c, F.lit(pattern), group), F.lit(-1))


def nfc(c: Column) -> Column:
    """Unicode NFC normalisation, evaluated in the JVM through ICU."""
    composed = F.reflect(F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), c, F.lit(False))
    return F.when(c.isNotNull(), composed)


def analyze(c: Column) -> Column:
    """Search analysis: NFC, lower case, maximal runs of letters and digits."""
    return F.regexp_extract_all(F.lower(nfc(c)), F.lit(TERM), 0)


def split_whitespace(c: Column) -> Column:
    """Tokens between whitespace runs, as Python's ``str.split()`` gives them."""
    stripped = strip(c)
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(F.split(stripped, f"{WS}+"))
