"""Extraction output files (JSON Lines) read back as typed record rows.

Each line is parsed once into a struct whose 14 fields are VARIANTs, so both
the value (as text) and its JSON type (for the filled test) are available
without parsing again. Keys match exactly; missing keys give null and extra
keys are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notaflow.functions.text import has_text, let
from notaflow.schema import RECORD_COLUMNS, RECORD_KEYS

#: Spark's JSON readers otherwise refuse strings over 20,000,000 characters.
ANY_LENGTH = {"maxStringLen": str(2**31 - 1)}

_JSON_WS = "[ \\t\\n\\r]*"


# A value that isn't a string: inside strings, the quote before the colon would be escaped.
_NOT_STRING = rf'(?<!\\)"{_JSON_WS}:{_JSON_WS}[-0-9\[{{tf]'
_NUMBER = "-?[0-9][0-9.eE+-]*"


def _one_record(line: Column, kind: str) -> Column:
    """The line in brackets, parsed as an array of records whose values have type ``kind``."""
    fields = ", ".join(f"`{k}`: {kind}" for k in RECORD_KEYS)
    options = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", **ANY_LENGTH}
    return F.from_json(F.concat(F.lit("["), line, F.lit("]")), f"ARRAY<STRUCT<{fields}>>", options)


def parse_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``blank``, ``valid``, the parsed struct ``rec`` and ``written`` to each line.

    A line is valid when it holds exactly one JSON object: it starts with '{'
    and ends with '}', and wrapped in brackets it parses as an array of
    exactly one element (so truncated text and two objects in a row are
    refused). That single parse also yields the 14 values, as VARIANTs.

    The parsed struct comes out of a generator, so a later filter on
    ``valid`` stays above it instead of being pushed into the scan with the
    parse copied into it: every line is parsed once. Only a line with a value
    other than a string is parsed again, into ``written``, since a VARIANT
    doesn't keep the order of keys, repeated keys and the spelling of numbers.
    """
    line = F.col(line_col)
    blank = F.coalesce(~has_text(line), F.lit(True))
    shaped = line.rlike(f"^{_JSON_WS}\\{{") & line.rlike(f"\\}}{_JSON_WS}\\z")
    rec = let(_one_record(line, "VARIANT"), lambda w: F.when(~blank & shaped & F.coalesce(F.size(w) == 1, F.lit(False)), F.get(w, 0)))
    written = F.struct(line.alias("line"), F.get(_one_record(line, "STRING"), 0).alias("values"))
    parsed = F.struct(blank.alias("blank"), rec.alias("rec"), F.when(line.rlike(_NOT_STRING), written).alias("written"))
    out = lines.select("*", F.inline(F.array(parsed)))
    return out.withColumn("valid", F.col("rec").isNotNull())


def field(key: str) -> Column:
    """The parsed value of a record key (VARIANT)."""
    return F.col("rec").getField(key)


def _string(v: Column) -> Column:
    return F.variant_get(v, "$", "string")


def text(key: str) -> Column:
    """String value of a key; a non-string as its JSON text, keys and numbers as written; null when null or missing."""
    value = F.col("written.values").getField(key)
    spellings = F.regexp_extract_all(F.col("written.line"), F.lit(rf'(?<!\\)"{key}"{_JSON_WS}:{_JSON_WS}({_NUMBER})'), 1)
    # a nested object may hold the same key with another number
    same = F.filter(spellings, lambda number: number.try_cast("double") == value.try_cast("double"))
    as_written = F.when(value.rlike(rf"^{_NUMBER}\z"), F.coalesce(F.try_element_at(same, F.lit(-1)), value)).otherwise(value)
    return F.when(F.col("written").isNull() | is_string(field(key)), _string(field(key))).otherwise(as_written)


def is_string(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v) == "STRING", F.lit(False))


def is_filled(v: Column) -> Column:
    """Counts as extracted: a string with a non-space character, a non-empty list,
    a number or a boolean. Null, missing, blank, empty lists and objects do not."""
    kind = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(False))
        .when(kind == "VOID", F.lit(False))
        .when(kind == "STRING", F.coalesce(has_text(_string(v)), F.lit(False)))
        .when(kind.startswith("ARRAY"), F.size(F.variant_get(v, "$", "array<variant>")) > 0)
        .when(kind.startswith("OBJECT"), F.lit(False))
        .otherwise(F.lit(True))
    )


def record_values(keep: tuple[str, ...] = ("batch_file", "line_no")) -> list[Column]:
    """``keep`` columns then the 14 record columns as strings."""
    values = [text(k).alias(c) for k, c in zip(RECORD_KEYS, RECORD_COLUMNS)]
    return [F.col(c) for c in keep] + values


def valid_lines(record_lines: DataFrame) -> DataFrame:
    """Parsed lines that hold a valid record."""
    return parse_lines(record_lines).filter(F.col("valid"))


def read_records(record_lines: DataFrame, keep: tuple[str, ...] = ("batch_file", "line_no")) -> DataFrame:
    """The record table: one row per valid line, repeats kept."""
    return valid_lines(record_lines).select(*record_values(keep))


def bad_lines(record_lines: DataFrame) -> DataFrame:
    """Lines that are neither blank nor one JSON object, as given."""
    parsed = parse_lines(record_lines)
    return parsed.filter(~F.col("blank") & ~F.col("valid")).select("batch_file", "line_no", "line")

