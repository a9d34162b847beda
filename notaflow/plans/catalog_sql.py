"""DuckDB SQL stating the rows of the reconciliation job of ``catalog.py``."""

from __future__ import annotations

from notaflow.functions import patterns as P
from notaflow.plans.extraction_sql import CONSIDERED_FILES, NOTES, _re2
from notaflow.plans.publishing_sql import LATEST, RECORDS
from notaflow.schema import COVERAGE_FIELDS, KEY_TO_COLUMN

_COLUMNS = [KEY_TO_COLUMN.get(k, k) for k in COVERAGE_FIELDS]
_FIELD_ROWS = "\n  UNION ALL ".join(
    f"""SELECT source_filename, records, {i} AS ord, '{k}' AS field, first_batch_file, latest_batch_file,
         first_row."{c}" AS first_value, latest_row."{c}" AS latest_value FROM ends"""
    for i, (k, c) in enumerate(zip(COVERAGE_FIELDS, _COLUMNS), 1)
)

CORPUS_RECONCILIATION_SQL = f"""{RECORDS},
{CONSIDERED_FILES},
latest AS ({LATEST}),
files AS (SELECT source_filename, count(*) AS files FROM considered GROUP BY ALL),
named AS (SELECT name_key AS source_filename, count(*) AS records FROM records WHERE name_key IS NOT NULL GROUP BY ALL),
both_sides AS (
  SELECT coalesce(files.source_filename, named.source_filename) AS source_filename,
         coalesce(files, 0) AS files, coalesce(records, 0) AS records
  FROM files FULL OUTER JOIN named ON files.source_filename = named.source_filename
)
SELECT both_sides.source_filename, files, records, latest.ok AS archived,
       CASE WHEN files > 0 AND records > 0 THEN 'matched' WHEN files > 0 THEN 'unextracted' ELSE 'orphan_record' END
         AS status
FROM both_sides LEFT JOIN latest ON both_sides.source_filename = latest.source_filename"""

REEXTRACTION_CHANGES_SQL = f"""{RECORDS},
ranked AS (
  SELECT name_key AS source_filename, batch_file, records.*,
         count(*) OVER (PARTITION BY name_key) AS records,
         row_number() OVER (PARTITION BY name_key ORDER BY batch_file, line_no) AS from_first,
         row_number() OVER (PARTITION BY name_key ORDER BY batch_file DESC, line_no DESC) AS from_latest
  FROM records WHERE name_key IS NOT NULL
),
ends AS (
  SELECT f.source_filename, f.records, f.batch_file AS first_batch_file, l.batch_file AS latest_batch_file,
         f AS first_row, l AS latest_row
  FROM (SELECT * FROM ranked WHERE from_first = 1) AS f
  JOIN (SELECT * FROM ranked WHERE from_latest = 1) AS l USING (source_filename)
  WHERE f.records >= 2
),
changes AS (
  {_FIELD_ROWS}
)
SELECT source_filename, records, CAST(ord AS INTEGER) AS ord, field, first_batch_file, latest_batch_file,
       first_value, latest_value
FROM changes WHERE first_value IS DISTINCT FROM latest_value"""

FOLDER_HEALTH_SQL = f"""{NOTES}
SELECT regexp_extract(paged.path, '^(.*)/[^/]*$', 1) AS drop_folder, count(*) AS files,
       count(*) FILTER (WHERE empty) AS empty_files,
       count(*) FILTER (WHERE failed AND NOT empty) AS invalid_files,
       count(*) FILTER (WHERE NOT failed AND NOT regexp_matches(notes.inteiro_teor, '{_re2(P.NON_WS)}')) AS textless_files,
       coalesce(sum(len(paged.pages)) FILTER (WHERE NOT failed), 0) AS pages
FROM paged LEFT JOIN notes USING (path)
GROUP BY 1"""
