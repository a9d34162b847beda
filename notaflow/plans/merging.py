"""Upserting a new extraction run into the current record table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notaflow.operators import ledger as L
from notaflow.operators import merge as M
from notaflow.operators.incremental import extract_run, read_run_records
from notaflow.plans.publishing import dedupe_records
from notaflow.plans.tables import read_table
from notaflow.session import new_work_dir


def new_run(spark: SparkSession, folder: str, state: str) -> tuple[DataFrame, int]:
    """One extraction run with ``state``: its records, the newest file of a name winning, then the greatest path; and its id.

    The run appends its ledger entries as usual.
    """
    L.seed_ledger(read_table(spark, folder, "extract_ledger"), f"{state}/ledger")
    run = extract_run(spark, read_table(spark, folder, "note_files"), state)
    new = read_run_records(spark, run["records"]).filter(F.col("run_id") == run["run_id"])
    return M.latest_per_name(new, ["modification_time", "path"]), run["run_id"]


def upsert_job(spark: SparkSession, folder: str, state: str) -> DataFrame:
    """Store the deduplicated record files as the current table, run one extraction, merge it in.

    Names extracted in the run replace their old rows; other new names are added.
    """
    current = f"{state}/current"
    M.store_current(dedupe_records(spark, folder), current)
    latest, _ = new_run(spark, folder, state)
    M.merge_into(spark, latest, current)
    return M.read_current(spark, current)


def upsert_records(spark: SparkSession, folder: str) -> DataFrame:
    """The current record table after merging one unlimited extraction run."""
    return upsert_job(spark, folder, new_work_dir(spark, "upsert"))
