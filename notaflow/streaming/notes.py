"""Extraction as a stream over arriving note files.

Names the ledger marked processed before the stream started are skipped;
every other arriving file is attempted once. Per micro-batch the records are
appended first, then one ledger entry per attempt, both in the micro-batch's
own partition, so a replayed micro-batch replaces what it wrote before.
Ledger entries of the stream carry run ids after the largest existing one,
one run per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from notaflow.operators import ledger as L
from notaflow.operators.extract import notes, record_columns
from notaflow.operators.incremental import chosen_files
from notaflow.operators.skew import hot_key_join
from notaflow.schema import FAILED, LEDGER_SCHEMA, PROCESSED, RECORD_COLUMNS
from notaflow.sources.note_files import scan_files
from notaflow.streaming.runner import BATCH_COL, path_exists, read_state, run_until_drained, write_batch_partition


#: Ledger entries for each part of the processed names; a micro-batch reads only the parts that its names fall into.
ENTRIES_PER_PART = 100_000


def _part(parts: int) -> Column:
    return F.pmod(F.xxhash64("source_filename"), F.lit(parts)).cast("int")


def known_names(names: DataFrame, processed: DataFrame, parts: int) -> DataFrame:
    """The parts of the stored ``processed`` names that can hold one of ``names``."""
    if parts > 1:
        hit = [row["part"] for row in names.select(_part(parts).alias("part")).distinct().collect()]
        processed = processed.filter(F.col("part").isin(hit))
    return processed.select("source_filename")


def extract_stream(spark: SparkSession, files: DataFrame, ledger: DataFrame, state: str, checkpoint: str) -> None:
    """Extract arriving ``files`` (a streaming note_files DataFrame) into ``state``.

    ``state/records`` receives the records with their path, ``state/ledger``
    the attempts; the processed names of ``ledger`` are fixed once, when the
    stream first starts, in ``state/processed``, in parts by their hash.
    """
    processed_path = f"{state}/processed"
    if not path_exists(spark, f"{processed_path}/_SUCCESS"):  # written last, so a start that stopped halfway is repeated
        parts = F.ceil((F.count(F.lit(1)) + 1) / ENTRIES_PER_PART).alias("parts")
        start = ledger.agg(F.coalesce(F.max("run_id"), F.lit(0)).alias("base_run"), parts)
        start.write.mode("overwrite").parquet(f"{state}/base_run")
        names = L.processed_names(ledger).withColumn("part", _part(spark.read.parquet(f"{state}/base_run").first().parts))
        names.repartition("part").write.mode("overwrite").partitionBy("part").parquet(processed_path)
    processed = spark.read.schema("source_filename STRING, part INT").parquet(processed_path)
    base_run, parts = spark.read.parquet(f"{state}/base_run").select("base_run", "parts").first()

    def process(batch: DataFrame, batch_id: int) -> None:
        # names are compared on the listing; contents are then picked by path
        listing = scan_files(batch).select("path", "source_filename")
        candidates = hot_key_join(listing, known_names(listing, processed, parts), ["source_filename"], "left_anti", ["path"])
        noted = notes(chosen_files(batch, candidates)).persist()
        try:
            records = noted.filter(~F.col("failed")).select("path", *record_columns())
            write_batch_partition(
                records.select("path", *RECORD_COLUMNS).withColumn(BATCH_COL, F.lit(batch_id)), f"{state}/records"
            )
            entries = noted.select(
                "source_filename",
                F.when(F.col("failed"), F.lit(FAILED)).otherwise(F.lit(PROCESSED)).alias("status"),
                F.lit(base_run + batch_id + 1).cast("long").alias("run_id"),
                F.current_timestamp().alias("logged_at"),
            )
            write_batch_partition(
                entries.select(*LEDGER_SCHEMA.fieldNames()).withColumn(BATCH_COL, F.lit(batch_id)), f"{state}/ledger"
            )
        finally:
            noted.unpersist()

    run_until_drained(files, process, checkpoint)


def records_from_state(spark: SparkSession, state: str) -> DataFrame:
    """Records the stream has written so far; no rows before its first non-empty micro-batch."""
    schema = ", ".join(["path STRING"] + [f"`{c}` STRING" for c in RECORD_COLUMNS])
    return read_state(spark, f"{state}/records", schema).select(*RECORD_COLUMNS)
