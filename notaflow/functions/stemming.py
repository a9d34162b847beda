"""Portuguese light stemming as Column expressions.

The rules follow J. Savoy, "Light stemming approaches for the French,
Portuguese, German and Hungarian languages" (ACM SAC 2006): plural endings are
reduced to the singular, feminine endings to the masculine, a final vowel is
dropped from longer words and accents are folded. Search servers apply the same
light stemmer in their Portuguese analysers, so a search for "insulinas" finds
"insulina". Every step is a ``when`` over suffix tests, so stemming a whole
postings table stays inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from notaflow.functions.text import let

# Accented letters and the plain letters they fold to, position by position.
ACCENTED = "àáâäãòóôöõèéêëùúûüìíîïç"
PLAIN = "aaaaaoooooeeeeuuuuiiiic"


def _cut(w: Column, n: int) -> Column:
    return F.left(w, F.length(w) - n)


def _swap(w: Column, n: int, tail: str) -> Column:
    """Replace the last ``n`` characters by ``tail``."""
    return F.concat(_cut(w, n), F.lit(tail))


def _before_last(w: Column, n: int) -> Column:
    """The character ``n`` places before the end (1 is the last one)."""
    return F.substring(w, -n, 1)


def remove_plural(w: Column) -> Column:
    n = F.length(w)
    ends = w.endswith
    return (
        F.when((n > 4) & ends("es") & _before_last(w, 3).isin("r", "s", "l", "z"), _cut(w, 2))
        .when((n > 3) & ends("ns"), _swap(w, 2, "m"))
        .when((n > 4) & (ends("eis") | ends("éis")), _swap(w, 3, "el"))
        .when((n > 4) & ends("ais"), _swap(w, 3, "al"))
        .when((n > 4) & ends("óis"), _swap(w, 3, "ol"))
        .when((n > 4) & ends("is"), _swap(w, 1, "l"))
        .when((n > 3) & (ends("ões") | ends("ães")), _swap(w, 3, "ão"))
        .when((n > 6) & ends("mente"), _cut(w, 5))
        .when((n > 3) & ends("s"), _cut(w, 1))
        .otherwise(w)
    )


def masculine(w: Column) -> Column:
    n = F.length(w)
    ends = w.endswith
    return (
        F.when((n > 7) & (ends("inha") | ends("iaca") | ends("eira")), _swap(w, 1, "o"))
        .when((n > 6) & (ends("osa") | ends("ica") | ends("ida") | ends("ada") | ends("iva") | ends("ama")), _swap(w, 1, "o"))
        .when((n > 6) & ends("ona"), _swap(w, 3, "ão"))
        .when((n > 6) & ends("ora"), _cut(w, 1))
        .when((n > 6) & ends("esa"), _swap(w, 3, "ês"))
        .when((n > 6) & ends("na"), _swap(w, 1, "o"))
        .otherwise(w)
    )


def _feminine_step(w: Column) -> Column:
    return F.when((F.length(w) > 3) & w.endswith("a"), masculine(w)).otherwise(w)


def _vowel_step(w: Column) -> Column:
    return F.when((F.length(w) > 4) & _before_last(w, 1).isin("a", "e", "o"), _cut(w, 1)).otherwise(w)


def light_stem(term: Column, min_length: int = 4) -> Column:
    """Stem of a lower-case Portuguese word; words shorter than ``min_length`` stay as they are."""

    def stem(t: Column) -> Column:
        reduced = let(let(let(t, remove_plural), _feminine_step), _vowel_step)
        return F.when(F.length(t) < min_length, t).otherwise(F.translate(reduced, ACCENTED, PLAIN))

    return let(term, stem)


def portuguese_stop_words() -> list[str]:
    """Spark ML's default Portuguese stop-word list."""
    from pyspark.ml.feature import StopWordsRemover

    return StopWordsRemover.loadDefaultStopWords("portuguese")
