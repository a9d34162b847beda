"""DuckDB SQL stating the rows of the extraction jobs of ``extraction.py`` and ``analytics.py``.

Each constant states, over views named like the input tables, the rows its
job must return. The tests run both and compare them. The field rules use the
same patterns as the Spark jobs, adapted to RE2 (which folds case over all of
Unicode with plain ``(?i)`` and needs no look-behind), so the SQL checks the
page handling, the folding of requested items and the defaults rather than
the patterns themselves.
"""

from __future__ import annotations

from notaflow.functions import fields as X
from notaflow.functions import patterns as P


def _re2(pattern: str) -> str:
    """A ``java.util.regex`` pattern of ``patterns.py`` as RE2 text inside a SQL literal."""
    return pattern.replace("(?iu)", "(?i)").replace("(?ius)", "(?is)").replace("'", "''")


def _strip(expr: str) -> str:
    ws = _re2(P.WS)
    return f"regexp_replace(regexp_replace({expr}, '^{ws}+', ''), '{ws}+\\z', '')"


def _first(expr: str, pattern: str) -> str:
    return f"nullif(regexp_extract({expr}, '{_re2(pattern)}', 1), '')"


def _section(expr: str, pattern: str) -> str:
    p = _re2(pattern)
    return f"CASE WHEN regexp_matches({expr}, '{p}') THEN regexp_extract({expr}, '{p}', 1) END"


def _last(expr: str, pattern: str, group: int) -> str:
    return f"regexp_extract_all({expr}, '{_re2(pattern)}', {group})[-1]"


# Files an extraction run considers, and their base names.
CONSIDERED_FILES = """
considered AS (
  SELECT path, regexp_extract(path, '[^/]*$') AS source_filename, length, modification_time, content
  FROM note_files
  WHERE suffix(regexp_extract(path, '[^/]*$'), '.pdf') AND NOT starts_with(regexp_extract(path, '[^/]*$'), '.')
),
paged AS (
  SELECT path, source_filename, length, modification_time, octet_length(content) = 0 AS empty,
         body IS NULL AS failed, string_split(body, chr(12)) AS pages
  FROM (SELECT *, CASE WHEN octet_length(content) > 0 THEN try(decode(content)) END AS body FROM considered)
)"""

# Readable files with the text the field rules read.
NOTES = (
    "WITH"
    + CONSIDERED_FILES
    + """,
notes AS (
  SELECT path, source_filename, pages,
         array_to_string(list_transform(list_filter(
           list_filter(pages, lambda p, i: len(pages) <= 20 OR i <= 10 OR i > len(pages) - 10),
           lambda p: p <> ''), lambda p: p || chr(10)), '') AS inteiro_teor
  FROM paged WHERE NOT failed
)"""
)

_T, _N = "inteiro_teor", "source_filename"

DOCUMENT_TYPE = (
    f"CASE WHEN contains({_N}, 'N.T') OR contains(upper({_N}), 'NOTA') "
    f"THEN '{X.NOTE_LABEL}' ELSE '{X.OPINION_LABEL}' END"
)
CASE_NUMBER = f"coalesce({_first(_T, P.CASE)}, {_first(_N, P.CASE)})"
NOTE_NUMBER = f"coalesce({_first(f'left({_T}, {X.HEAD_WINDOW})', P.NOTE)}, {_first(_N, P.NOTE_FILE)})"
DIAGNOSIS_CODE = (
    f"replace(coalesce({_first(_T, P.CID_PLAIN)}, {_first(_T, P.CID_SPACED)}, "
    f"{_first(_T, P.CID_DIAGNOSIS)}), ' ', '')"
)
SUBJECT = f"left(replace({_strip(_section(_T, P.SUBJECT))}, chr(10), ' '), {X.SUBJECT_MAX})"
_ITEM_CANDIDATES = ", ".join(_strip(_first(_T, P.object_pattern(t))) for t in P.OBJECT_TERMS)
REQUESTED_ITEMS = (
    f"nullif(list_reduce(list_filter([{_ITEM_CANDIDATES}], lambda c: length(c) > 3), "
    "lambda acc, c: CASE WHEN acc = '' THEN c WHEN contains(acc, c) THEN acc ELSE acc || ' | ' || c END, ''), '')"
)
CONCLUSION = _section(_T, P.CONCLUSION)
OUTCOME = f"""CASE
  WHEN {CONCLUSION} IS NOT NULL THEN CASE
    WHEN contains(lower({CONCLUSION}), 'desfavorável') THEN '{X.UNFAVOURABLE}'
    WHEN contains(lower({CONCLUSION}), 'favorável') THEN '{X.FAVOURABLE}'
    WHEN contains(lower({CONCLUSION}), 'parcialmente') THEN '{X.PARTIAL}'
    ELSE '{X.INCONCLUSIVE}' END
  WHEN contains(lower(right({_T}, {X.TAIL_WINDOW})), 'favorável') THEN '{X.INFERRED}'
  ELSE '{X.NOT_IDENTIFIED}' END"""
DISPATCH_DATE = (
    f"{_last(_T, P.DATE, 1)} || ' de ' || {_last(_T, P.DATE, 2)} || ' de ' || {_last(_T, P.DATE, 3)}"
)
NORMALIZED = (
    f"array_to_string(list_filter(list_transform(string_split({_T}, chr(10)), "
    f"lambda l: {_strip('l')}), lambda l: l <> ''), ' ')"
)

RECORD_SELECT = f"""source_filename,
  {DOCUMENT_TYPE} AS tipo_arquivo,
  {CASE_NUMBER} AS processo,
  '{X.NOT_IDENTIFIED}' AS classificacao,
  {SUBJECT} AS "Assunto",
  {DIAGNOSIS_CODE} AS cid,
  {NOTE_NUMBER} AS n_nota_tecnica,
  {OUTCOME} AS desfecho,
  inteiro_teor,
  {REQUESTED_ITEMS} AS objeto,
  NULL::VARCHAR AS classificador_do_objeto,
  NULL::VARCHAR AS informacao_complementar,
  {DISPATCH_DATE} AS data_do_envio,
  NULL::VARCHAR AS medicamento_e_insumo"""

EXTRACT_RECORDS_SQL = f"{NOTES}\nSELECT path, {RECORD_SELECT} FROM notes"


def _one_field(expr: str, alias: str) -> str:
    return f'{NOTES}\nSELECT path, source_filename, {expr} AS "{alias}" FROM notes'


DOCUMENT_TYPE_SQL = _one_field(DOCUMENT_TYPE, "tipo_arquivo")
CASE_NUMBER_SQL = _one_field(CASE_NUMBER, "processo")
NOTE_NUMBER_SQL = _one_field(NOTE_NUMBER, "n_nota_tecnica")
DIAGNOSIS_CODE_SQL = _one_field(DIAGNOSIS_CODE, "cid")
SUBJECT_LINE_SQL = _one_field(SUBJECT, "Assunto")
REQUESTED_ITEMS_SQL = _one_field(REQUESTED_ITEMS, "objeto")
CONCLUSION_SECTION_SQL = _one_field(CONCLUSION, "conclusao")
OUTCOME_LABEL_SQL = _one_field(OUTCOME, "desfecho")
DISPATCH_DATE_SQL = _one_field(DISPATCH_DATE, "data_do_envio")
NORMALIZE_TEXT_SQL = _one_field(NORMALIZED, "normalized")
ASSEMBLE_TEXT_SQL = f"{NOTES}\nSELECT path, source_filename, inteiro_teor FROM notes"

SCAN_PDF_FILES_SQL = f"WITH{CONSIDERED_FILES}\nSELECT path, source_filename, length, modification_time FROM considered"

SPLIT_FAILURES_SQL = f"WITH{CONSIDERED_FILES}\nSELECT path, source_filename, failed FROM paged"

DECODE_PAGES_SQL = f"""WITH{CONSIDERED_FILES}
SELECT path, source_filename, CAST(generate_subscripts(pages, 1) AS INTEGER) AS page_no,
       CAST(len(pages) AS INTEGER) AS n_pages, unnest(pages) AS text, NULL::VARCHAR AS error
FROM paged WHERE NOT failed
UNION ALL
SELECT path, source_filename, NULL::INTEGER, NULL::INTEGER, NULL::VARCHAR,
       CASE WHEN empty THEN 'empty file' ELSE 'content is not valid UTF-8' END
FROM paged WHERE failed"""

HEAD_TAIL_PAGES_SQL = f"""WITH{CONSIDERED_FILES},
pages AS (
  SELECT path, CAST(generate_subscripts(pages, 1) AS INTEGER) AS page_no,
         CAST(len(pages) AS INTEGER) AS n_pages, unnest(pages) AS text
  FROM paged WHERE NOT failed
)
SELECT path, page_no, n_pages, text FROM pages
WHERE n_pages <= 20 OR page_no <= 10 OR page_no > n_pages - 10"""

PAGE_PROFILE_SQL = f"""{NOTES}
SELECT path, CAST(len(pages) AS INTEGER) AS n_pages,
       CAST(len(list_filter(pages, lambda p: p = '')) AS INTEGER) AS empty_pages,
       CAST(least(len(pages), 20) AS INTEGER) AS kept_pages,
       CAST(length(inteiro_teor) AS BIGINT) AS chars
FROM notes"""

TEXTLESS_FILES_SQL = f"""{NOTES}
SELECT path, source_filename, CAST(len(pages) AS INTEGER) AS n_pages FROM notes
WHERE NOT regexp_matches(inteiro_teor, '{_re2(P.NON_WS)}')"""

RESENT_NAMES_SQL = """
SELECT regexp_extract(path, '[^/]*$') AS source_filename, count(*) AS copies,
       count(DISTINCT content) AS distinct_contents,
       min(modification_time) AS first_modified, max(modification_time) AS last_modified
FROM note_files GROUP BY 1 HAVING count(*) >= 2"""

OBJECT_URL_SQL = f"""
SELECT path, regexp_extract(path, '[^/]*$') AS source_filename,
       'http://localhost:9000/notas-tecnicas/' || regexp_extract(path, '[^/]*$') AS url
FROM note_files"""

ARCHIVE_NOTE_FILES_SQL = f"""WITH{CONSIDERED_FILES}
SELECT path, source_filename, true AS ok, NULL::VARCHAR AS error FROM considered"""

# Reports over the extracted records.
_RECORDS = f"{NOTES},\nrecords AS (SELECT path, {RECORD_SELECT} FROM notes)"

_MONTHS = ", ".join(f"'{name}': '{number}'" for name, number in P.MONTHS.items())
# Tokens of a date in words, split on whitespace as Python's str.split() does.
_TOKENS = (
    f"list_filter(regexp_split_to_array(lower(data_do_envio), '{_re2(P.WS)}+'), lambda t: t <> '')"
)
ISO_DATE = f"""CASE WHEN len({_TOKENS}) >= 5 THEN
  {_TOKENS}[5] || '-' || MAP {{{_MONTHS}}}[{_TOKENS}[3]] || '-' ||
  CASE WHEN length({_TOKENS}[1]) = 1 THEN '0' || {_TOKENS}[1] ELSE {_TOKENS}[1] END END"""
VALID_ISO = "(regexp_matches(iso, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND try_strptime(iso, '%Y-%m-%d') IS NOT NULL)"

OUTCOMES_BY_YEAR_SQL = f"""{_RECORDS},
dated AS (SELECT desfecho, {ISO_DATE} AS iso FROM records)
SELECT CASE WHEN {VALID_ISO} THEN left(iso, 4) END AS year, desfecho, count(*) AS notes
FROM dated GROUP BY ALL"""

NOTES_PER_CASE_SQL = f"""{_RECORDS}
SELECT processo, count(*) AS notes, count(DISTINCT source_filename) AS files,
       array_to_string(list_sort(list_distinct(list(desfecho))), ' ; ') AS outcomes,
       array_to_string(list_sort(list_distinct(list(tipo_arquivo))), ' ; ') AS types
FROM records WHERE processo IS NOT NULL GROUP BY processo"""

NOTES_PER_DIAGNOSIS_SQL = f"""{_RECORDS}
SELECT replace(upper(cid), '.', '') AS code, desfecho, count(*) AS notes,
       count(DISTINCT source_filename) AS files
FROM records WHERE cid IS NOT NULL GROUP BY ALL"""

REQUESTED_ITEM_COUNTS_SQL = f"""{_RECORDS},
items AS (
  SELECT DISTINCT path, source_filename, unnest(list_filter(
    list_transform(string_split(objeto, ' | '), lambda i: {_strip('lower(i)')}), lambda i: i <> '')) AS item
  FROM records WHERE objeto IS NOT NULL
)
SELECT item, count(*) AS notes, count(DISTINCT source_filename) AS files FROM items GROUP BY item"""
