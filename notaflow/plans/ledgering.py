"""Ledger jobs: what is pending, the next batch, run counts and incremental extraction.

Each public function takes (spark, folder) where ``folder`` holds the
``note_files`` and ``extract_ledger`` tables, and returns a DataFrame. The
stateful jobs (``incremental_extract``, ``retry_failed_files``,
``ledger_after_run``) write to a fresh folder under the session's work
folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notaflow.operators import ledger as L
from notaflow.operators.incremental import extract_run, failed_only_candidates, pending_candidates, read_run_records
from notaflow.plans.tables import read_table, table_path
from notaflow.schema import RECORD_COLUMNS
from notaflow.session import new_work_dir
from notaflow.sources.note_files import scan_listing

# No limit: a run takes every pending file unless asked for fewer.
DEFAULT_LIMIT = None


def _ledger(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "extract_ledger")


def _listing(spark: SparkSession, folder: str) -> DataFrame:
    return scan_listing(read_table(spark, folder, "note_files"))


def pending_files(spark: SparkSession, folder: str) -> DataFrame:
    """Considered files whose base name the ledger doesn't mark processed."""
    return L.pending_files(_listing(spark, folder), _ledger(spark, folder)).select("path", "source_filename")


def next_batch(spark: SparkSession, folder: str, limit: int | None = DEFAULT_LIMIT) -> DataFrame:
    """The next ``limit`` pending files in name order, with their 1-based position."""
    pending = L.pending_files(_listing(spark, folder), _ledger(spark, folder)).select("path", "source_filename")
    return L.next_batch(pending, limit).select("path", "source_filename", "pos")


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Every ledger entry as (source_filename, status, run_id); no rows when the table is absent."""
    return L.read_ledger(spark, table_path(folder, "extract_ledger")).select("source_filename", "status", "run_id")


def ledger_totals(spark: SparkSession, folder: str, limit: int | None = DEFAULT_LIMIT) -> DataFrame:
    """Pending files of the next run and the cumulative processed and failed entries."""
    ledger = _ledger(spark, folder)
    pending = L.pending_files(_listing(spark, folder), ledger)
    return L.ledger_totals(pending.count(), ledger, limit)


def run_totals(spark: SparkSession, folder: str) -> DataFrame:
    return L.run_totals(_ledger(spark, folder))


def failing_files(spark: SparkSession, folder: str) -> DataFrame:
    return L.failing_files(_ledger(spark, folder))


def ledger_current_status(spark: SparkSession, folder: str) -> DataFrame:
    return L.current_status(_ledger(spark, folder))


def stale_processed_files(spark: SparkSession, folder: str) -> DataFrame:
    return L.stale_processed(_listing(spark, folder), _ledger(spark, folder))


def continue_extraction(spark: SparkSession, folder: str, state: str, limit: int | None = None, select=pending_candidates) -> dict:
    """One extraction run that continues from what earlier runs stored in ``state``.

    A new ``state`` folder starts with the folder's ``extract_ledger`` and no
    records. Returns the paths of the stored ledger and records, and the run id.
    """
    if not L.path_exists(spark, f"{state}/batches"):  # no run has begun, so the ledger may be absent or half written
        L.seed_ledger(_ledger(spark, folder), f"{state}/ledger")
    return extract_run(spark, read_table(spark, folder, "note_files"), state, limit=limit, select=select)


def _run(spark: SparkSession, folder: str, limit: int | None, select) -> dict:
    return continue_extraction(spark, folder, new_work_dir(spark, "extract-state"), limit, select)


def incremental_extract(spark: SparkSession, folder: str, limit: int | None = None) -> DataFrame:
    """Records of one extraction run over the files the ledger doesn't mark processed.

    The run appends its records, then one ledger entry per attempt, to a
    state folder seeded with the given ledger; the records it wrote are
    returned.
    """
    run = _run(spark, folder, limit, pending_candidates)
    return read_run_records(spark, run["records"]).filter(F.col("run_id") == run["run_id"]).select(*RECORD_COLUMNS)


def resume_extraction(spark: SparkSession, folder: str, limit: int = 10, state: str | None = None) -> DataFrame:
    """All records after an extraction of ``limit`` files and a second run that finishes it.

    The second run reads the ledger that the first one stored, so it skips
    every name processed there and tries failed files again. ``run`` tells
    which of the two runs extracted a record.
    """
    state = state or new_work_dir(spark, "extract-state")
    first = continue_extraction(spark, folder, state, limit)
    last = continue_extraction(spark, folder, state)
    run = (F.when(F.col("run_id") == first["run_id"], 1).otherwise(2)).cast("int").alias("run")
    return read_run_records(spark, last["records"]).select(run, *RECORD_COLUMNS)


def ledger_after_run(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger after one unlimited run: earlier entries plus one per attempted file."""
    run = _run(spark, folder, None, pending_candidates)
    return L.read_ledger(spark, run["ledger"]).select("source_filename", "status", "run_id")


def retry_failed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Re-extract files whose names only ever failed; returns their records with paths."""
    run = _run(spark, folder, None, failed_only_candidates)
    records = read_run_records(spark, run["records"]).filter(F.col("run_id") == run["run_id"])
    return records.select("path", *RECORD_COLUMNS)
