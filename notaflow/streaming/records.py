"""Streaming jobs over arriving record lines: live coverage and continuous publishing.

Both read record-line files as a stream and, per micro-batch, set invalid
lines aside in a quarantine folder. Coverage keeps one row of counts per
micro-batch (a few numbers, however large the batch); the coverage rows are
the sum of those counts. Publishing appends each micro-batch's published
rows, with archive URLs from the receipt history, which is reduced to one
current receipt per name once, when the stream starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notaflow.operators import coverage as C
from notaflow.operators import publish as PB
from notaflow.schema import COVERAGE_FIELDS, PUBLISHED_COLUMNS
from notaflow.sources import records as R
from notaflow.streaming.runner import BATCH_COL, path_exists, read_state, run_until_drained, write_batch_partition


def _quarantine(parsed: DataFrame, batch_id: int, path: str) -> None:
    bad = parsed.filter(~F.col("blank") & ~F.col("valid")).select("batch_file", "line_no", "line")
    write_batch_partition(bad.withColumn(BATCH_COL, F.lit(batch_id)), path)


def coverage_stream(spark: SparkSession, lines: DataFrame, state: str, checkpoint: str) -> None:
    """Keep per-micro-batch field counts and quarantined lines under ``state``."""

    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = R.parse_lines(batch).persist()
        try:
            _quarantine(parsed, batch_id, f"{state}/quarantine")
            flagged = parsed.filter("valid").select(*C.filled_flags(parsed))
            counts = C.field_counts(flagged, len(COVERAGE_FIELDS))
            write_batch_partition(counts.withColumn(BATCH_COL, F.lit(batch_id)), f"{state}/counts")
        finally:
            parsed.unpersist()

    run_until_drained(lines, process, checkpoint)


def coverage_from_state(spark: SparkSession, state: str) -> DataFrame:
    """Field coverage over every micro-batch counted so far (12 zero rows before the first)."""
    n = len(COVERAGE_FIELDS)
    if path_exists(spark, f"{state}/counts"):
        counts = spark.read.parquet(f"{state}/counts")
    else:
        counts = spark.createDataFrame([], ", ".join(["records long"] + [f"_n{i} long" for i in range(1, n + 1)]))
    return C.coverage_from_counts(counts, COVERAGE_FIELDS)


def publish_stream(
    spark: SparkSession,
    lines: DataFrame,
    receipts: DataFrame,
    state: str,
    checkpoint: str,
    endpoint: str,
    bucket: str,
    secure: bool = False,
) -> None:
    """Append each micro-batch's published rows under ``state/published``."""
    latest_path = f"{state}/latest_receipts"
    PB.latest_receipts(receipts).write.mode("overwrite").parquet(latest_path)
    latest = spark.read.parquet(latest_path)
    few = PB.few_archived(latest)

    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = R.parse_lines(batch).persist()
        try:
            _quarantine(parsed, batch_id, f"{state}/quarantine")
            published = PB.publish_with_latest(parsed.filter("valid"), latest, endpoint, bucket, secure, few=few)
            write_batch_partition(published.withColumn(BATCH_COL, F.lit(batch_id)), f"{state}/published")
        finally:
            parsed.unpersist()

    run_until_drained(lines, process, checkpoint)


def published_from_state(spark: SparkSession, state: str) -> DataFrame:
    """Published rows the stream has written so far; no rows before its first micro-batch."""
    schema = ", ".join(f"`{c}` {'BOOLEAN' if c == 'is_legado' else 'STRING'}" for c in PUBLISHED_COLUMNS)
    return read_state(spark, f"{state}/published", schema).select(*PUBLISHED_COLUMNS)
