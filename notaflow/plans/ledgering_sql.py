"""DuckDB SQL stating the rows of the ledger jobs of ``ledgering.py``.

Each constant states the rows its job returns over views named like the input
tables. The stateful jobs are stated by their result: the records one run
writes and the ledger it leaves behind.
"""

from __future__ import annotations

from notaflow.plans.extraction_sql import CONSIDERED_FILES, NOTES, RECORD_SELECT

_PROCESSED = "(SELECT DISTINCT source_filename FROM extract_ledger WHERE status = 'processed')"

PENDING_FILES_SQL = f"""WITH{CONSIDERED_FILES}
SELECT path, source_filename FROM considered
WHERE source_filename NOT IN {_PROCESSED}"""

# With no limit, the batch is every pending file, numbered in name order.
NEXT_BATCH_SQL = f"""WITH{CONSIDERED_FILES}
SELECT path, source_filename, row_number() OVER (ORDER BY source_filename, path) AS pos
FROM considered WHERE source_filename NOT IN {_PROCESSED}"""

READ_LEDGER_SQL = "SELECT source_filename, status, run_id FROM extract_ledger"

LEDGER_TOTALS_SQL = f"""WITH{CONSIDERED_FILES}
SELECT (SELECT count(*) FROM considered WHERE source_filename NOT IN {_PROCESSED}) AS pending,
       (SELECT count(*) FROM extract_ledger WHERE status = 'processed') AS processed,
       (SELECT count(*) FROM extract_ledger WHERE status = 'failed') AS failed"""

RUN_TOTALS_SQL = """
SELECT run_id,
       count(DISTINCT CASE WHEN status = 'processed' THEN source_filename END) AS processed_names,
       count(DISTINCT CASE WHEN status = 'failed' THEN source_filename END) AS failed_names,
       count(*) AS entries
FROM extract_ledger GROUP BY run_id"""

FAILING_FILES_SQL = """
SELECT source_filename, count(*) FILTER (WHERE status = 'failed') AS failures,
       min(run_id) FILTER (WHERE status = 'failed') AS first_failed_run,
       max(run_id) FILTER (WHERE status = 'failed') AS last_failed_run,
       coalesce(max(run_id) FILTER (WHERE status = 'processed') > max(run_id) FILTER (WHERE status = 'failed'), false)
         AS cleared
FROM extract_ledger GROUP BY source_filename HAVING count(*) FILTER (WHERE status = 'failed') > 0"""

LEDGER_CURRENT_STATUS_SQL = """
SELECT source_filename, CASE WHEN bool_or(status = 'processed') THEN 'processed' ELSE 'failed' END AS status,
       count(*) AS attempts, max(run_id) AS last_run, max(logged_at) AS last_logged_at
FROM extract_ledger GROUP BY source_filename"""

STALE_PROCESSED_FILES_SQL = f"""WITH{CONSIDERED_FILES},
last_ok AS (
  SELECT source_filename, max(logged_at) AS processed_at FROM extract_ledger
  WHERE status = 'processed' GROUP BY source_filename
)
SELECT path, source_filename, modification_time, processed_at
FROM considered JOIN last_ok USING (source_filename) WHERE modification_time > processed_at"""

LEDGER_AFTER_RUN_SQL = f"""WITH{CONSIDERED_FILES}
SELECT source_filename, status, run_id FROM extract_ledger
UNION ALL
SELECT source_filename, CASE WHEN failed THEN 'failed' ELSE 'processed' END,
       (SELECT coalesce(max(run_id), 0) + 1 FROM extract_ledger)
FROM paged WHERE source_filename NOT IN {_PROCESSED}"""

INCREMENTAL_EXTRACT_SQL = f"""{NOTES}
SELECT {RECORD_SELECT} FROM notes WHERE source_filename NOT IN {_PROCESSED}"""

# A stream over the same files ends with the same records as one unlimited run.
STREAM_EXTRACT_SQL = INCREMENTAL_EXTRACT_SQL

RETRY_FAILED_FILES_SQL = f"""{NOTES}
SELECT path, {RECORD_SELECT} FROM notes
WHERE source_filename IN (SELECT source_filename FROM extract_ledger WHERE status = 'failed')
  AND source_filename NOT IN {_PROCESSED}"""
