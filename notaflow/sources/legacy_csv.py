"""Legacy CSV exports in mixed encodings, decoded and parsed inside the JVM.

Each file is one row of (path, content). Its encoding is decided from its
bytes, the text is decoded with Spark's ``decode``, and the CSV grammar
(comma separator, double-quote quoting with doubled quotes, quoted cells may
hold commas and line breaks, CRLF or LF line ends) is applied with regular
expressions written without nested backtracking. One file is parsed by one
task, and the files of a folder are spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notaflow.functions.text import has_text
from notaflow.schema import CSV_COLUMNS, CSV_KEYS

UTF16 = "utf-16"
UTF8_BOM = "utf-8-bom"
UTF8 = "utf-8"
LATIN1 = "latin-1"

_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
# A quote opens a quoted cell only where the cell starts; elsewhere it is a character like any other.
_VALUE = rf'(?:{_QUOTED}(?=,|\r?\n|\z)|[^,\r\n]*+)'
# One logical CSV row: values between commas, up to a line end.
_ROW = rf'({_VALUE}(?:,{_VALUE})*+)(?:\r?\n|\z)'
# One cell of a row that has a comma put in front.
_CELL = rf',({_VALUE})'


def encoding(content: Column) -> Column:
    """'utf-16' (either byte-order mark), 'utf-8-bom', 'utf-8' (valid UTF-8) or 'latin-1'."""
    head = F.hex(F.substring(content, 1, 3))
    return (
        F.when(head.startswith("FFFE") | head.startswith("FEFF"), F.lit(UTF16))
        .when(head == "EFBBBF", F.lit(UTF8_BOM))
        .when(F.is_valid_utf8(content.cast("string")), F.lit(UTF8))
        .otherwise(F.lit(LATIN1))
    )


def decoded_text(content: Column, enc: Column) -> Column:
    """The file as text; a UTF-8 byte-order mark is dropped, UTF-16 follows its mark."""
    return (
        F.when(enc == UTF16, F.decode(content, "UTF-16"))
        .when(enc == UTF8_BOM, F.substring(F.decode(content, "UTF-8"), 2, 1 << 30))
        .when(enc == UTF8, F.decode(content, "UTF-8"))
        .otherwise(F.decode(content, "ISO-8859-1"))
    )


def rows(text: Column) -> Column:
    """Logical rows of the text (quoted line breaks stay inside); empty lines dropped."""
    return F.filter(F.regexp_extract_all(text, F.lit(_ROW), 1), lambda r: r != "")


def _unquote(cell: Column) -> Column:
    quoted = cell.startswith('"') & cell.endswith('"') & (F.length(cell) >= 2)
    inner = F.substring(cell, F.lit(2), F.length(cell) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(cell)


def cells(row: Column) -> Column:
    """Cell values of one row, unquoted; empty cells are ''."""
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), row), F.lit(_CELL), 1), _unquote)


def parsed_files(files: DataFrame) -> DataFrame:
    """Per file: path, encoding, header cells and the cells of each data row."""
    enc = encoding(F.col("content"))
    decoded = files.select("path", enc.alias("encoding"), "content").select(
        "path", "encoding", rows(decoded_text(F.col("content"), F.col("encoding"))).alias("rows")
    )
    return decoded.select(
        "path",
        "encoding",
        F.coalesce(cells(F.get(F.col("rows"), 0)), F.array().cast("array<string>")).alias("header"),
        F.transform(F.slice(F.col("rows"), 2, 1 << 30), cells).alias("data"),
    )


def _is_ghost(name: Column) -> Column:
    return ~F.coalesce(has_text(name), F.lit(False))


def file_profile(parsed: DataFrame) -> DataFrame:
    """Per file: encoding, header cells, ghost columns, data rows, rows with surplus cells, kept columns."""
    n_header = F.size("header")
    return parsed.select(
        "path",
        "encoding",
        n_header.cast("int").alias("header_cells"),
        F.size(F.filter("header", _is_ghost)).cast("int").alias("ghost_columns"),
        F.size("data").cast("long").alias("data_rows"),
        F.size(F.filter("data", lambda r: F.size(r) > n_header)).cast("long").alias("rows_with_surplus"),
        F.array_join(F.filter("header", lambda h: ~_is_ghost(h)), ",").alias("columns_kept"),
    )


def numbered_records(parsed: DataFrame) -> DataFrame:
    """One row per data row: path, its number in the file and the 13 CSV columns, looked up by header name.

    Blank header cells and their cells are dropped, cells beyond the header
    are ignored, and missing or empty cells are null. Of columns with the same
    name the first one counts.
    """
    data = parsed.select("path", "header", F.posexplode("data").alias("line", "cells"))
    place = {key: F.array_position("header", F.lit(key)).cast("int") - 1 for key in CSV_KEYS}
    return data.select("path", "line", *[F.nullif(F.get("cells", place[key]), F.lit("")).alias(col) for key, col in zip(CSV_KEYS, CSV_COLUMNS)])


def records(parsed: DataFrame) -> DataFrame:
    """``numbered_records`` without the numbers."""
    return numbered_records(parsed).drop("line")
