"""DuckDB SQL stating the rows of the record-file jobs of ``publishing.py``.

Each constant states the rows its job returns over views named like the input
tables (``record_lines``, ``upload_receipts``). A line is a valid record when
it is not blank and DuckDB's JSON reader sees exactly one object in it.
"""

from __future__ import annotations

from notaflow.functions import fields as X
from notaflow.functions import patterns as P
from notaflow.plans.extraction_sql import ISO_DATE, VALID_ISO, _re2
from notaflow.plans.publishing import DEFAULT_BUCKET, DEFAULT_ENDPOINT
from notaflow.schema import CSV_COLUMNS, PUBLISHED_COLUMNS, RECORD_COLUMNS, RECORD_KEYS, SERVING_COLUMNS

URL_PREFIX = f"http://{DEFAULT_ENDPOINT}/{DEFAULT_BUCKET}/"


def json_path(key: str) -> str:
    return f"'$.\"{key}\"'"


def json_text(key: str) -> str:
    """A key's string value, or the JSON text of any other value; null when null or missing."""
    return f"json_extract_string(line, {json_path(key)})"


def _quoted(column: str) -> str:
    return f'"{column}"'


_VALUES = ",\n    ".join(f"{json_text(k)} AS {_quoted(c)}" for k, c in zip(RECORD_KEYS, RECORD_COLUMNS))
_NAME_KEY = (
    f"CASE WHEN json_type(line, {json_path('source_filename')}) = 'VARCHAR' "
    f"AND {json_text('source_filename')} <> '' THEN {json_text('source_filename')} END"
)

# Valid lines, and their values as record columns.
RECORDS = f"""WITH
valid AS (
  SELECT batch_file, line_no, line FROM record_lines
  WHERE regexp_matches(line, '{_re2(P.NON_WS)}')
    AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
),
records AS (
  SELECT batch_file, line_no,
    {_VALUES},
    {_NAME_KEY} AS name_key
  FROM valid
)"""

_ALL = ", ".join(_quoted(c) for c in RECORD_COLUMNS)

READ_RECORDS_SQL = f"{RECORDS}\nSELECT batch_file, line_no, {_ALL} FROM records"

QUARANTINE_BAD_LINES_SQL = f"""{RECORDS}
SELECT batch_file, line_no, line FROM record_lines
WHERE regexp_matches(line, '{_re2(P.NON_WS)}') AND (batch_file, line_no) NOT IN (SELECT (batch_file, line_no) FROM valid)"""

DEDUPE_RECORDS_SQL = f"""{RECORDS}
SELECT DISTINCT ON (name_key) {_ALL} FROM records WHERE name_key IS NOT NULL
ORDER BY name_key, batch_file DESC, line_no DESC"""

_CONFORMED = ", ".join(_quoted(c) for c in CSV_COLUMNS) + ", coalesce(inteiro_teor, '') AS inteiro_teor"

CONFORM_RECORDS_SQL = f"{RECORDS}\nSELECT batch_file, line_no, {_CONFORMED} FROM records"

TAG_LEGACY_SQL = f"{RECORDS}\nSELECT batch_file, line_no, source_filename, true AS is_legado FROM records"

# The latest attempt per name; among attempts at the same time a success wins.
LATEST = """
SELECT DISTINCT ON (source_filename) source_filename, ok, CASE WHEN NOT ok THEN error END AS error, attempted_at
FROM upload_receipts ORDER BY source_filename, attempted_at DESC, ok DESC, error DESC NULLS LAST"""

LATEST_RECEIPTS_SQL = LATEST

PUBLISHED = f"""{RECORDS},
latest AS ({LATEST}),
published AS (
  SELECT batch_file, line_no, {_CONFORMED}, true AS is_legado,
         CASE WHEN receipt.ok THEN '{URL_PREFIX}' || name_key END AS url_pdf,
         CASE WHEN receipt.ok THEN '{URL_PREFIX}' || name_key END AS caminho_arquivo
  FROM records LEFT JOIN (SELECT source_filename AS receipt_name, ok FROM latest) AS receipt
    ON records.name_key = receipt.receipt_name
)"""

ATTACH_URLS_SQL = f"""{PUBLISHED}
SELECT batch_file, line_no, source_filename, url_pdf, caminho_arquivo FROM published"""

ARCHIVE_TOTALS_SQL = f"{PUBLISHED}\nSELECT count(*) AS records, count(url_pdf) AS archived FROM published"

ARCHIVE_RETRY_LIST_SQL = f"""{RECORDS},
latest AS ({LATEST}),
names AS (SELECT DISTINCT name_key FROM records WHERE name_key IS NOT NULL)
SELECT name_key AS source_filename, CASE WHEN latest.ok IS NULL THEN 'missing' ELSE 'failed' END AS reason,
       latest.error
FROM names LEFT JOIN latest ON names.name_key = latest.source_filename
WHERE latest.ok IS NULL OR NOT latest.ok"""

_PUBLISHED_COLUMNS = ", ".join(_quoted(c) for c in PUBLISHED_COLUMNS)

PUBLISH_RECORDS_SQL = f"{PUBLISHED}\nSELECT {_PUBLISHED_COLUMNS} FROM published"

# A stream over the record lines ends with the same rows as one batch publish.
STREAM_PUBLISH_SQL = PUBLISH_RECORDS_SQL

ISO_DISPATCH_DATE_SQL = f"{RECORDS}\nSELECT batch_file, line_no, data_do_envio, {ISO_DATE} AS iso FROM records"

STAGED = f"""{PUBLISHED},
staged AS (
  SELECT *, iso IS NOT NULL AND NOT {VALID_ISO} AS rejected
  FROM (SELECT *, {ISO_DATE} AS iso FROM published)
)"""

DATE_REJECTS_SQL = f"""{STAGED}
SELECT batch_file, line_no, source_filename, data_do_envio, iso FROM staged WHERE rejected"""

_SERVING_VALUES = ", ".join(
    "CAST(iso AS DATE) AS data_do_envio"
    if c == "data_do_envio"
    else '"Assunto" AS assunto'
    if c == "assunto"
    else _quoted(c)
    for c in SERVING_COLUMNS
)

SERVING = f"""{STAGED},
serving AS (SELECT {_SERVING_VALUES} FROM staged WHERE NOT rejected)"""

LOAD_SERVING_TABLE_SQL = f"{SERVING}\nSELECT * FROM serving"

LOAD_TOTALS_SQL = f"""{STAGED}
SELECT count(*) FILTER (WHERE NOT rejected) AS loaded, count(*) FILTER (WHERE rejected) AS rejected FROM staged"""

FILTER_SERVING_SQL = f"""{SERVING}
SELECT * FROM serving
WHERE tipo_arquivo = '{X.NOTE_LABEL}' AND data_do_envio BETWEEN DATE '2020-01-01' AND DATE '2022-12-31'"""

WRITE_RECORDS_JSON_SQL = f"{RECORDS}\nSELECT {_ALL} FROM records"

# CSV keeps no difference between an empty value and a missing one: both read back as null.
WRITE_RECORDS_CSV_SQL = (
    f"{RECORDS}\nSELECT "
    + ", ".join(f"nullif({_quoted(c)}, '') AS {_quoted(c)}" for c in CSV_COLUMNS)
    + " FROM records"
)
