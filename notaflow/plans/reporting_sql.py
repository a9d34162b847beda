"""DuckDB SQL stating the rows of the coverage jobs of ``reporting.py``.

Each constant states the rows its job returns over views named like the input
tables. The filled test reads the JSON type of each value: a string with a
non-whitespace character, a non-empty list, a number or a boolean counts.
"""

from __future__ import annotations

from notaflow.functions import patterns as P
from notaflow.operators.coverage import NONE_LABEL, SUMMARY_WIDTH, TIER_WIDTH
from notaflow.plans.extraction_sql import RECORD_SELECT, _re2
from notaflow.plans.extraction_sql import NOTES as _NOTES
from notaflow.plans.publishing_sql import json_path, json_text
from notaflow.schema import COVERAGE_FIELDS, KEY_TO_COLUMN

_NON_WS = _re2(P.NON_WS)

# The 12 fields with their report order, as a table and as a list of structs.
_FIELD_LIST = ", ".join(f"{{'ord': {i}, 'field': '{k}'}}" for i, k in enumerate(COVERAGE_FIELDS, 1))
FIELDS = "(VALUES " + ", ".join(f"({i}, '{k}')" for i, k in enumerate(COVERAGE_FIELDS, 1)) + ") AS fields(ord, field)"


def _filled(key: str) -> str:
    return f"""CASE json_type(line, {json_path(key)})
      WHEN 'VARCHAR' THEN regexp_matches({json_text(key)}, '{_NON_WS}')
      WHEN 'ARRAY' THEN json_array_length(line, {json_path(key)}) > 0
      WHEN 'OBJECT' THEN false WHEN 'NULL' THEN false
      ELSE json_type(line, {json_path(key)}) IS NOT NULL END"""


_FLAGS = ", ".join(
    f"{{'ord': {i}, 'field': '{k}', 'filled': {_filled(k)}}}" for i, k in enumerate(COVERAGE_FIELDS, 1)
)

# Per line of record_lines: whether it is blank, whether it is a valid record, and the 12 flags.
LINES = f"""WITH
lines AS (
  SELECT batch_file, line_no, line, NOT regexp_matches(line, '{_NON_WS}') AS blank,
         regexp_matches(line, '{_NON_WS}')
           AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS valid
  FROM record_lines
),
flags AS (
  SELECT batch_file, line_no, unnest([{_FLAGS}], max_depth := 2) FROM lines WHERE valid
)"""

IS_FILLED_SQL = f"{LINES}\nSELECT batch_file, line_no, field, filled FROM flags"


def _coverage(where: str = "true") -> str:
    return f"""{LINES},
total AS (SELECT count(*) AS n FROM lines WHERE valid AND {where}),
counts AS (SELECT ord, count(*) FILTER (WHERE filled) AS extracted FROM flags WHERE {where} GROUP BY ord),
coverage AS (
  SELECT CAST(fields.ord AS INTEGER) AS ord, fields.field, coalesce(extracted, 0) AS extracted,
         (SELECT n FROM total) - coalesce(extracted, 0) AS missing,
         CASE WHEN (SELECT n FROM total) = 0 THEN 0.0
              ELSE coalesce(extracted, 0)::DOUBLE / (SELECT n FROM total)::DOUBLE * 100 END AS rate
  FROM {FIELDS} LEFT JOIN counts USING (ord)
)"""


COVERAGE = _coverage()

FIELD_COVERAGE_SQL = f"{COVERAGE}\nSELECT * FROM coverage"

# A stream over the record lines ends with the coverage of the whole table.
STREAM_COVERAGE_SQL = FIELD_COVERAGE_SQL

COVERAGE_REPORT_JOB_SQL = (
    _coverage("batch_file NOT IN (SELECT batch_file FROM lines WHERE NOT blank AND NOT valid)")
    + "\nSELECT * FROM coverage"
)

SUMMARY = f"""{COVERAGE},
summary AS (
  SELECT coalesce(max(extracted + missing), 0) AS documents, CAST(count(*) AS INTEGER) AS fields,
         coalesce(max(extracted + missing), 0) * count(*) AS possible, sum(extracted) AS filled
  FROM coverage
)"""

COVERAGE_SUMMARY_SQL = f"""{SUMMARY}
SELECT documents, fields, possible, filled,
       CASE WHEN possible = 0 THEN 0.0 ELSE filled::DOUBLE / possible::DOUBLE * 100 END AS rate
FROM summary"""


def _tier(condition: str) -> str:
    return (
        f"coalesce(string_agg(field, ', ' ORDER BY ord) FILTER (WHERE {condition}), '{NONE_LABEL}')"
    )


TIERS = f"""tiers AS (
  SELECT {_tier('rate = 100')} AS full_tier, {_tier('rate > 0 AND rate < 100')} AS partial_tier,
         {_tier('rate = 0')} AS empty_tier
  FROM coverage
)"""

COVERAGE_TIERS_SQL = f"""{COVERAGE},
{TIERS}
SELECT 'full' AS tier, full_tier AS fields FROM tiers
UNION ALL SELECT 'partial', partial_tier FROM tiers
UNION ALL SELECT 'empty', empty_tier FROM tiers"""


def _label(text: str, width: int) -> str:
    return f"rpad('{text}', {width}, ' ')"


COVERAGE_MARKDOWN_SQL = f"""{SUMMARY},
{TIERS},
rated AS (
  SELECT *, CASE WHEN possible = 0 THEN 0.0 ELSE filled::DOUBLE / possible::DOUBLE * 100 END AS rate FROM summary
),
head AS (
  SELECT unnest([
    '# Relatório de Extração de Metadados', '', '## RESUMO GERAL', '',
    {_label('Total de PDFs processados:', SUMMARY_WIDTH)} || documents,
    {_label('Total de campos de metadados:', SUMMARY_WIDTH)} || fields,
    {_label('Total de extrações possíveis:', SUMMARY_WIDTH)} || possible,
    {_label('Total de extrações bem-sucedidas:', SUMMARY_WIDTH)} || filled,
    {_label('Taxa de sucesso geral:', SUMMARY_WIDTH)} || printf('%.2f', rate) || '%',
    '',
    {_label('Campos com 100% de extração:', TIER_WIDTH)} || full_tier,
    {_label('Campos com extração parcial:', TIER_WIDTH)} || partial_tier,
    {_label('Campos com 0% de extração:', TIER_WIDTH)} || empty_tier,
    '', '## DETALHAMENTO POR CAMPO', '',
    '| Campo | Extraídos | Faltantes | Taxa (%) |', '| :--- | :---: | :---: | :---: |'
  ]) AS line, generate_subscripts([0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0], 1) AS line_no
  FROM rated, tiers
)
SELECT CAST(line_no AS INTEGER) AS line_no, line FROM head
UNION ALL
SELECT CAST(18 + ord AS INTEGER), '| ' || field || ' | ' || extracted || ' | ' || missing || ' | '
       || printf('%.2f', rate) || '% |'
FROM coverage"""

COVERAGE_BY_BATCH_FILE_SQL = f"""{LINES},
files AS (
  SELECT batch_file, count(*) FILTER (WHERE valid) AS records, bool_or(NOT blank AND NOT valid) AS has_invalid
  FROM lines GROUP BY batch_file
),
counts AS (SELECT batch_file, ord, count(*) FILTER (WHERE filled) AS extracted FROM flags GROUP BY ALL),
file_fields AS (SELECT batch_file, records, has_invalid, unnest([{_FIELD_LIST}], max_depth := 2) FROM files)
SELECT batch_file, CAST(ord AS INTEGER) AS ord, field, records,
       coalesce(extracted, 0) AS extracted, records - coalesce(extracted, 0) AS missing,
       CASE WHEN records = 0 THEN 0.0 ELSE coalesce(extracted, 0)::DOUBLE / records::DOUBLE * 100 END AS rate,
       has_invalid
FROM file_fields LEFT JOIN counts USING (batch_file, ord)"""

_TEXT_FLAGS = ", ".join(
    f"{{'ord': {i}, 'field': '{k}', 'filled': coalesce(regexp_matches(\"{KEY_TO_COLUMN.get(k, k)}\", '{_NON_WS}'), false)}}"
    for i, k in enumerate(COVERAGE_FIELDS, 1)
)

COVERAGE_BY_TYPE_SQL = f"""{_NOTES},
records AS (SELECT path, {RECORD_SELECT} FROM notes),
flags AS (SELECT tipo_arquivo, unnest([{_TEXT_FLAGS}], max_depth := 2) FROM records),
counts AS (
  SELECT tipo_arquivo, ord, field, count(*) AS records, count(*) FILTER (WHERE filled) AS extracted
  FROM flags GROUP BY ALL
)
SELECT tipo_arquivo, CAST(ord AS INTEGER) AS ord, field, extracted, records - extracted AS missing,
       extracted::DOUBLE / records::DOUBLE * 100 AS rate
FROM counts"""
