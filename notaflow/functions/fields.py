"""Column builders for each metadata field of a note.

Every builder takes the note text and/or the file's base name as Columns and
returns one Column, so a whole table is extracted in a single narrow
projection that stays inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from notaflow.functions import patterns as P
from notaflow.functions.text import first_match, last_match, let, section, split_whitespace, strip

NOTE_LABEL = "Nota Técnica"
OPINION_LABEL = "Parecer"
NOT_IDENTIFIED = "Não identificado"

# Outcome labels, in the order of the decision rules.
UNFAVOURABLE = "Desfavorável"
FAVOURABLE = "Favorável"
PARTIAL = "Parcialmente Favorável"
INCONCLUSIVE = "Inconclusivo / Não Identificado Explicitamente"
INFERRED = "Favorável (Inferido)"

HEAD_WINDOW = 2000  # characters searched for the note number
TAIL_WINDOW = 2000  # characters searched for an inferred outcome
SUBJECT_MAX = 500  # characters kept of the subject


def document_type(name: Column) -> Column:
    """Technical note when the name holds 'N.T' (exact) or 'NOTA' (any case)."""
    return F.when(name.contains("N.T") | F.upper(name).contains("NOTA"), F.lit(NOTE_LABEL)).otherwise(
        F.lit(OPINION_LABEL)
    )


def normalize_text(text: Column) -> Column:
    """Lines stripped, blank lines dropped, the rest joined by single spaces."""
    lines = F.transform(F.split(text, "\n", -1), strip)
    return F.array_join(F.filter(lines, lambda x: x != ""), " ")


def case_number(text: Column, name: Column) -> Column:
    """First case number in the text, else in the file name."""
    return F.coalesce(first_match(text, P.CASE), first_match(name, P.CASE))


def note_number(text: Column, name: Column) -> Column:
    """Note number from the heading near the top, else the name's leading digits."""
    return F.coalesce(first_match(F.left(text, F.lit(HEAD_WINDOW)), P.NOTE), first_match(name, P.NOTE_FILE))


def diagnosed_code(text: Column) -> Column:
    """The last code after the first 'diagnóstico', as ``CID_DIAGNOSIS`` captures it.

    The greedy pattern runs to the end of the text and backs up one
    character at a time; cutting the text after the first anchor and taking
    the last code match in it gives the same capture in two forward scans.
    """
    return last_match(F.regexp_extract(text, P.AFTER_DIAGNOSIS, 1), P.ICD_CODE, 1)


def diagnosis_code(text: Column) -> Column:
    """ICD-10 code; internal spaces removed, case kept."""
    code = F.coalesce(
        first_match(text, P.CID_PLAIN),
        first_match(text, P.CID_SPACED),
        diagnosed_code(text),
    )
    return F.replace(code, F.lit(" "), F.lit(""))


def subject(text: Column) -> Column:
    """Subject line: stripped, newlines as spaces, at most 500 characters."""
    raw = section(text, P.SUBJECT)
    return F.left(F.replace(strip(raw), F.lit("\n"), F.lit(" ")), F.lit(SUBJECT_MAX))


def requested_items(text: Column, terms: tuple[str, ...] = P.OBJECT_TERMS) -> Column:
    """Requested items, one per trigger word, joined by ' | '.

    A candidate needs more than 3 characters; a later candidate that is a
    substring of the items joined so far is skipped.
    """
    candidates = F.array(*[strip(first_match(text, P.object_pattern(t))) for t in terms])
    kept = F.filter(candidates, lambda x: F.length(x) > 3)

    def step(acc: Column, x: Column) -> Column:
        return F.when(acc.isNull(), x).when(F.instr(acc, x) > 0, acc).otherwise(F.concat(acc, F.lit(" | "), x))

    return F.aggregate(kept, F.lit(None).cast("string"), step)


def conclusion_section(text: Column) -> Column:
    """Text after the first conclusion marker up to the sign-off; null without a marker."""
    return section(text, P.CONCLUSION)


def outcome(text: Column) -> Column:
    """Outcome label from the conclusion, or inferred from the end of the text.

    The conclusion is cut out once and bound to a variable for the tests.
    """
    tail = F.lower(F.right(text, F.lit(TAIL_WINDOW)))

    def label(concl: Column) -> Column:
        return (
            F.when(concl.isNotNull() & concl.contains("desfavorável"), F.lit(UNFAVOURABLE))
            .when(concl.isNotNull() & concl.contains("favorável"), F.lit(FAVOURABLE))
            .when(concl.isNotNull() & concl.contains("parcialmente"), F.lit(PARTIAL))
            .when(concl.isNotNull(), F.lit(INCONCLUSIVE))
            .when(F.coalesce(tail.contains("favorável"), F.lit(False)), F.lit(INFERRED))
            .otherwise(F.lit(NOT_IDENTIFIED))
        )

    return let(F.lower(conclusion_section(text)), label)


def dispatch_date(text: Column) -> Column:
    """Last place-and-date line as '<day> de <month> de <year>', original spelling.

    The text is scanned once for the last whole match; its day, month and
    year are then read from that short match, which the pattern matches the
    same way on its own.
    """

    def rebuild(line: Column) -> Column:
        day, month, year = (F.regexp_extract(line, P.DATE, g) for g in (1, 2, 3))
        return F.concat(day, F.lit(" de "), month, F.lit(" de "), year)

    return let(last_match(text, P.DATE, 0), lambda line: F.when(line.isNotNull(), rebuild(line)))


def _month_map() -> Column:
    return F.create_map(*[F.lit(x) for kv in P.MONTHS.items() for x in kv])


def iso_date_string(words: Column) -> Column:
    """'2 de dezembro de 2024' -> '2024-12-02'; no calendar check.

    Needs at least five whitespace-separated tokens and a known month name as
    the third; the first token is zero-padded only when it is one character.
    """
    tokens = split_whitespace(F.lower(words))
    day = F.get(tokens, 0)
    month = F.try_element_at(_month_map(), F.get(tokens, 2))
    year = F.get(tokens, 4)
    padded_day = F.when(F.length(day) == 1, F.concat(F.lit("0"), day)).otherwise(day)
    return F.when(F.size(tokens) >= 5, F.concat(year, F.lit("-"), month, F.lit("-"), padded_day))


def iso_date(words: Column) -> Column:
    """The ISO string of ``iso_date_string`` as a DATE; null when not a real date."""
    return parse_iso_date(iso_date_string(words))


def parse_iso_date(iso: Column) -> Column:
    """A 'yyyy-mm-dd' string with a 4-digit year as a DATE, else null."""
    return F.when(iso.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(iso, "yyyy-MM-dd"))


def object_url(name: Column, endpoint: str, bucket: str, secure: bool = False) -> Column:
    """Public URL of an archived file: scheme, endpoint, bucket, then the raw name."""
    scheme = "https" if secure else "http"
    return F.concat(F.lit(f"{scheme}://{endpoint}/{bucket}/"), name)
