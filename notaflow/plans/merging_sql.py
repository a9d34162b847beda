"""DuckDB SQL stating the rows of the record-table merge of ``merging.py``."""

from __future__ import annotations

from notaflow.plans.extraction_sql import RECORD_SELECT
from notaflow.plans.extraction_sql import NOTES as _NOTES
from notaflow.plans.publishing_sql import DEDUPE_RECORDS_SQL
from notaflow.schema import RECORD_COLUMNS

_ALL = ", ".join(f'"{c}"' for c in RECORD_COLUMNS)
_PROCESSED = "(SELECT DISTINCT source_filename FROM extract_ledger WHERE status = 'processed')"

# Old rows: the current record per name of the record files. New rows: one unlimited
# extraction run over the files the ledger doesn't mark processed, the latest file
# winning per name. New rows replace old ones of the same name.
UPSERT_RECORDS_SQL = f"""WITH
old AS ({DEDUPE_RECORDS_SQL}),
new AS (
  {_NOTES},
  extracted AS (
    SELECT modification_time, path, {RECORD_SELECT}
    FROM notes JOIN (SELECT path, modification_time FROM paged) USING (path)
    WHERE source_filename NOT IN {_PROCESSED}
  )
  SELECT DISTINCT ON (source_filename) {_ALL} FROM extracted
  ORDER BY source_filename, modification_time DESC, path DESC
)
SELECT {_ALL} FROM new
UNION ALL
SELECT {_ALL} FROM old WHERE source_filename NOT IN (SELECT source_filename FROM new)"""
