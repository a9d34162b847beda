"""Streaming jobs over a folder of tables, run until every available file is processed.

Each job reads its input table as a file stream, processes it in
checkpointed micro-batches and returns the final result read from its sink
folder. Called again with the same ``state`` folder, a job resumes where it
stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from notaflow.plans.publishing import DEFAULT_BUCKET, DEFAULT_ENDPOINT
from notaflow.plans.tables import read_table, table_path
from notaflow.session import new_work_dir
from notaflow.streaming import notes as SN
from notaflow.streaming import records as SR
from notaflow.streaming.runner import file_stream


def _state(spark: SparkSession, label: str, state: str | None) -> str:
    return state or new_work_dir(spark, label)


def _stream(spark: SparkSession, folder: str, name: str, max_files: int | None) -> DataFrame:
    schema = read_table(spark, folder, name).schema
    return file_stream(spark, table_path(folder, name), schema, max_files)


def stream_coverage(
    spark: SparkSession, folder: str, state: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Field coverage kept up to date over record-line files arriving as a stream."""
    state = _state(spark, "stream-coverage", state)
    lines = _stream(spark, folder, "record_lines", max_files)
    SR.coverage_stream(spark, lines, state, f"{state}/checkpoint")
    return SR.coverage_from_state(spark, state)


def stream_publish(
    spark: SparkSession,
    folder: str,
    state: str | None = None,
    max_files: int | None = None,
    endpoint: str = DEFAULT_ENDPOINT,
    bucket: str = DEFAULT_BUCKET,
    secure: bool = False,
) -> DataFrame:
    """Published rows of record-line files arriving as a stream, URLs from the receipt table."""
    state = _state(spark, "stream-publish", state)
    lines = _stream(spark, folder, "record_lines", max_files)
    receipts = read_table(spark, folder, "upload_receipts")
    SR.publish_stream(spark, lines, receipts, state, f"{state}/checkpoint", endpoint, bucket, secure)
    return SR.published_from_state(spark, state)


def stream_extract(
    spark: SparkSession, folder: str, state: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Records of note files arriving as a stream, skipping names already processed."""
    state = _state(spark, "stream-extract", state)
    files = _stream(spark, folder, "note_files", max_files)
    ledger = read_table(spark, folder, "extract_ledger")
    SN.extract_stream(spark, files, ledger, state, f"{state}/checkpoint")
    return SN.records_from_state(spark, state)
