"""Find and take out secrets (keys, tokens, passwords) in texts, with column expressions only.

Three kinds of span are found by their form: assignments such as
``password = ...``, access key ids and long hexadecimal numbers. Others are
found by how random they look. Every long string of key characters that has
both letters and digits is a candidate. A window slides over it while counts
of its characters are kept up to date, one entering and one leaving, and with
them the window's Shannon entropy. A candidate with windows whose entropy
reaches the threshold of their characters is a secret, from the first such
window to the last, unless an allow-list names it as harmless.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]+"
KINDS = ("assign", "access", "hex", "entropy")
#: A quick test for each kind of form; only texts that pass are searched for positions.
HINTS = (ASSIGN, r"AKIA[A-Z0-9]{12}", r"[0-9a-f]{32}")

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
CANDIDATE = r"(?=[A-Za-z+/_=-]*+[0-9])(?=[0-9+/_=-]*+[A-Za-z])[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
#: Bits per character that a window must reach, by the characters it has: what 99 % of random windows of such characters reach.
CLASS_BITS = (
    (r"^(?=.*[0-9])(?=.*[A-Fa-f])[0-9A-Fa-f]+$", 2.9),
    (r"^(?=.*[0-9])(?=.*[A-Za-z])([0-9a-z]+|[0-9A-Z]+)$", 3.4),
    (r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])", 3.64),
)
#: The same for all other windows; long names and paths of ordinary words are among them.
OTHER_BITS = 3.9
#: Strings that look random but are harmless as a whole: UUIDs and checksums named as such.
ALLOWED = r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$|^(sha|md)[0-9]+[-=]"
#: Placeholders and alphabets that make the random part they are in harmless; in the name of a folder they say nothing about what follows.
ALLOWED_PART = r"(?i)(?:example|sample|placeholder|changeme|abcdefgh|01234567)(?![a-z0-9+_=-]*/)"
MARK = "[secret]"


def _found(text: Column, pattern: str, hint: str, rank: int, group: int = 0, least: int = 1) -> Column:
    """Spans (start, rank, end, word) of a pattern's matches whose ``group`` has at least ``least`` characters.

    What ``split`` leaves between the matches tells where they are.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("word"), F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
    empty = "array<struct<start:int,rank:int,end:int,word:string>>"

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.char_length(part["gap"])
        end = start + F.coalesce(F.char_length(part["word"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), part["word"].alias("word"))
        kept = F.when(F.char_length(part["value"]) >= least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), kept.alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(empty).alias("spans"))
    return F.when(text.rlike(hint), F.aggregate(parts, start, add, lambda state: state["spans"])).otherwise(F.array().cast(empty))


def _weight(count: Column) -> Column:
    return F.when(count > 0, count * F.log2(count.cast("double"))).otherwise(F.lit(0.0))


def _least_bits(part: Column) -> Column:
    found = F.lit(OTHER_BITS)
    for pattern, bits in reversed(CLASS_BITS):
        found = F.when(part.rlike(pattern), F.lit(bits)).otherwise(found)
    return found


def random_part(word: Column, window: int = WINDOW) -> Column:
    """(start, end) of the part of a candidate that windows of high entropy cover; ``end`` is 0 if there is none.

    With n characters in the window, of which ``c`` are the same, entropy is
    ``log2(n) - sum(c * log2(c)) / n``; a character that enters or leaves
    changes one count and one term of the sum.
    """
    most = window * (math.log2(window) - min(bits for _, bits in CLASS_BITS)) + 1e-9
    codes = F.transform(F.split(word, ""), lambda c: F.instr(F.lit(ALPHABET), c))
    start = F.struct(
        F.array_repeat(F.lit(0), len(ALPHABET)).alias("counts"), F.lit(0.0).alias("sum"), F.lit(-1).alias("start"), F.lit(0).alias("end")
    )

    def slide(codes: Column) -> Column:
        def step(state: Column, at: Column) -> Column:
            new = F.element_at(codes, at)
            old = F.when(at > window, F.element_at(codes, F.greatest(at - window, F.lit(1)))).otherwise(F.lit(0))
            n_new, n_old = F.element_at(state["counts"], new), F.when(old > 0, F.element_at(state["counts"], F.greatest(old, F.lit(1)))).otherwise(F.lit(1))
            change = _weight(n_new + 1) - _weight(n_new) - _weight(n_old) + _weight(n_old - 1)
            total = state["sum"] + F.when(new == old, F.lit(0.0)).otherwise(change)
            counts = F.transform(state["counts"], lambda n, i: n + (i + 1 == new).cast("int") - (i + 1 == old).cast("int"))
            least = _least_bits(F.substring(word, at - window + 1, F.lit(window)))
            high = (at >= window) & (total <= most) & (total <= window * (math.log2(window) - least) + 1e-9)
            first = F.when(high & (state["start"] < 0), at - window).otherwise(state["start"])
            return F.struct(counts.alias("counts"), total.alias("sum"), first.alias("start"), F.when(high, at).otherwise(state["end"]).alias("end"))

        return F.aggregate(F.sequence(F.lit(1), F.size(codes)), start, step, lambda state: F.struct(state["start"].alias("start"), state["end"].alias("end")))

    return F.element_at(F.transform(F.array(codes), slide), 1)


def spans_by_form(text: Column) -> Column:
    """Spans (start, rank, end, word) of assignments, access key ids and long hexadecimal numbers."""
    return F.concat(_found(text, ASSIGN, HINTS[0], 0, group=2, least=8), _found(text, ACCESS, HINTS[1], 1, least=16), _found(text, HEX, HINTS[2], 2, least=32))


def _blanked(text: Column, spans: Column) -> Column:
    """``text`` with spaces in place of ``spans``, so that what stands beside them can be judged on its own."""
    return F.aggregate(spans, text, lambda now, s: F.overlay(now, F.repeat(F.lit(" "), s["end"] - s["start"]), s["start"] + 1, s["end"] - s["start"]))


def with_spans(docs: DataFrame, text_col: str = "text", allowed: str = ALLOWED, allowed_part: str = ALLOWED_PART) -> DataFrame:
    """``docs`` with ``secret_spans``: an array of (start, rank, end) in characters, ``end`` exclusive, in order.

    ``rank`` is the kind's place in ``KINDS``. Spans by form may overlap each
    other; one by entropy never overlaps another span. A null text has none;
    an empty table gives an empty one. A column ``secret_spans`` of ``docs`` is
    replaced.
    """
    columns = [name for name in docs.columns if name != "secret_spans"]
    # the row travels whole, so that no column of its own can clash with those made here
    rows = docs.select(F.struct(*[F.col(f"`{name}`") for name in columns]).alias("row"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    found = rows.withColumn("by_form", spans_by_form(F.col("text")))
    rest = _found(_blanked(F.col("text"), F.col("by_form")), CANDIDATE, CANDIDATE, 3)
    judged = F.transform(F.filter(rest, lambda c: ~c["word"].rlike(allowed)), lambda c: F.struct(c["start"].alias("start"), c["word"].alias("word"), random_part(c["word"]).alias("part")))
    harmless = lambda c: F.substring(c["word"], c["part"]["start"] + 1, c["part"]["end"] - c["part"]["start"]).rlike(allowed_part)
    random = F.transform(
        F.filter("judged", lambda c: (c["part"]["end"] > 0) & ~harmless(c)),
        lambda c: F.struct((c["start"] + c["part"]["start"]).alias("start"), F.lit(3).alias("rank"), (c["start"] + c["part"]["end"]).alias("end")),
    )
    plain = F.transform("by_form", lambda s: F.struct(s["start"].alias("start"), s["rank"].alias("rank"), s["end"].alias("end")))
    return found.withColumn("judged", judged).select("row.*", F.sort_array(F.concat(plain, random)).alias("secret_spans"))


def described(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["rank"] + 1), s["start"], s["end"])), ",")


def redact(docs: DataFrame, text_col: str = "text", allowed: str = ALLOWED, mark: str = MARK) -> DataFrame:
    """``docs`` with every secret in its text replaced by ``mark``; a column ``n_chars`` follows the new text.

    Texts without secrets, null and empty ones stay as they are, and so do all other columns.
    """
    plain = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])
    name = plain.columns[docs.columns.index(text_col)]
    found, text = with_spans(plain, name, allowed), F.col(name)
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def cut(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        new = span["start"] >= state["at"]
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(new, F.concat(state["out"], gap, F.lit(mark))).otherwise(state["out"]).alias("out"))

    clean = F.aggregate("secret_spans", start, cut, lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.char_length(text))))
    redacted = found.withColumn(name, F.when(F.size("secret_spans") > 0, clean).otherwise(text))
    if "n_chars" in docs.columns:
        size = plain.columns[docs.columns.index("n_chars")]
        redacted = redacted.withColumn(size, F.when(F.size("secret_spans") > 0, F.char_length(text).cast(docs.schema["n_chars"].dataType)).otherwise(F.col(size)))
    return redacted.select(*plain.columns).toDF(*docs.columns)
