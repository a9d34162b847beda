"""One extraction run over a state folder: select candidates, extract, then log.

State layout under ``state``:

- ``ledger/``   the append-only ledger, partitioned by ``run_id``
- ``records/``  extracted records with their ``path``, partitioned by ``run_id`` and ``slice``
- ``batches/``  the candidate listing of each run, fixed before extraction
- ``slices/``   for runs over many files: the slice that each path belongs to

A run first writes its candidate listing, then its records, then its ledger
entries. Each write replaces only its own ``run_id`` partition, and the run
id comes from the ledger. A run that stopped before logging is finished first:
the next one has the same id, takes the candidate listing stored for it
whatever its own limit, and replaces its records, so none is doubled.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notaflow.operators import ledger as L
from notaflow.operators.extract import notes, record_columns
from notaflow.operators.skew import hot_key_join
from notaflow.schema import FAILED, PROCESSED, RECORD_COLUMNS

# Stored layouts of the run state; explicit so an empty run reads back as no rows.
BATCH_SCHEMA = "path STRING, source_filename STRING, run_id BIGINT"
RECORDS_SCHEMA = (
    "path STRING, modification_time TIMESTAMP, "
    + ", ".join(f"`{c}` STRING" for c in RECORD_COLUMNS)
    + ", run_id BIGINT, slice INT"
)
SLICES_SCHEMA = "path STRING, slice INT, run_id BIGINT"
from notaflow.session import spread
from notaflow.sources.note_files import scan_files, scan_listing
from notaflow.streaming.runner import path_exists


def pending_candidates(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Files whose names are not marked processed (failed names are retried)."""
    return L.pending_files(listing, ledger)


def failed_only_candidates(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Files whose names have failed and were never processed."""
    return hot_key_join(listing, L.failed_only_names(ledger), ["source_filename"], "left_semi", ["path"])


def _write_partition(df: DataFrame, path: str, *more: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id", *more)
        .parquet(path)
    )


# Largest candidate listing (paths) broadcast to pick the chosen files' contents;
# about 100 bytes per path keeps it near 50 MB.
BROADCAST_PATHS = 500_000


def files_at(files: DataFrame, batch: DataFrame, broadcast_limit: int = BROADCAST_PATHS) -> DataFrame:
    """The rows of ``files`` whose paths are in ``batch``, with their content.

    A listing of at most ``broadcast_limit`` paths (counted first) is
    broadcast, so the scan keeps only the chosen files and their contents are
    never shuffled; a larger listing is joined with a shuffle, which then
    moves a share of the corpus that the run reads anyway.
    """
    paths = batch.select("path")
    if paths.count() <= broadcast_limit:
        paths = F.broadcast(paths)
    return files.join(paths, "path", "left_semi")


def chosen_files(files: DataFrame, batch: DataFrame, broadcast_limit: int = BROADCAST_PATHS) -> DataFrame:
    """The files an extraction run considers whose paths are in ``batch``, with their content."""
    return files_at(scan_files(files), batch, broadcast_limit)


def read_run_records(spark: SparkSession, path: str) -> DataFrame:
    """Records of every run stored under ``path``, with ``path``, ``modification_time`` and ``run_id``."""
    return spark.read.schema(RECORDS_SCHEMA).parquet(path).drop("slice")


def _stored(spark: SparkSession, path: str, schema: str, run: int) -> DataFrame | None:
    """What ``run`` stored at ``path``, or None before any run has stored something there."""
    if not path_exists(spark, path):
        return None
    return spark.read.schema(schema).parquet(path).filter(F.col("run_id") == run).drop("run_id")


def _stored_batch(spark: SparkSession, state: str, run: int) -> DataFrame | None:
    return _stored(spark, f"{state}/batches", BATCH_SCHEMA, run)


def sliced_files(
    spark: SparkSession, files: DataFrame, batch: DataFrame, state: str, run: int, most: int
) -> Iterator[tuple[int, DataFrame]]:
    """(slice, files with content) for all files of ``batch``, at most ``most`` paths at a time.

    A slice holds neighbouring paths, so its range reaches the scan, which
    skips row groups of other paths, and its paths are broadcast: contents are
    never shuffled, however long the listing is. Slices are stored before the
    first is read, so a run that is finished later uses the same ones.
    """
    slices = _stored(spark, f"{state}/slices", SLICES_SCHEMA, run)
    if slices is None or slices.isEmpty():
        if batch.count() <= most:
            yield 0, chosen_files(files, batch, most)
            return
        numbered = L.number_rows(batch.select("path").distinct(), ["path"])
        number = F.floor((F.col("pos") - 1) / most).cast("int").alias("slice")
        _write_partition(numbered.select("path", number, F.lit(run).cast("long").alias("run_id")), f"{state}/slices")
        slices = _stored(spark, f"{state}/slices", SLICES_SCHEMA, run)
    # one row per slice
    for row in slices.groupBy("slice").agg(F.min("path").alias("first"), F.max("path").alias("last")).orderBy("slice").collect():
        near = files.filter(F.col("path").between(row["first"], row["last"]))
        paths = F.broadcast(slices.filter(F.col("slice") == row["slice"]).select("path"))
        yield row["slice"], scan_files(near).join(paths, "path", "left_semi")


def extract_run(
    spark: SparkSession,
    files: DataFrame,
    state: str,
    limit: int | None = None,
    select=pending_candidates,
    paths_at_once: int = BROADCAST_PATHS,
) -> dict:
    """Run one extraction over ``files`` (a note_files table) against the ledger in ``state``.

    More than ``paths_at_once`` files are extracted in slices, one after another.
    Returns the paths written and the run id.
    """
    ledger_path, records_path = f"{state}/ledger", f"{state}/records"
    ledger = L.read_ledger(spark, ledger_path)
    run = L.next_run_id(ledger)

    batch = _stored_batch(spark, state, run)
    if batch is None or batch.isEmpty():
        candidates = select(scan_listing(files), ledger).select("path", "source_filename")
        batch = L.next_batch(candidates, limit).select("path", "source_filename") if limit else candidates
        _write_partition(batch.withColumn("run_id", F.lit(run).cast("long")), f"{state}/batches")
        batch = _stored_batch(spark, state, run)

    for number, chosen in sliced_files(spark, files, batch, state, run, paths_at_once):
        noted = notes(spread(chosen, key="path", source=files))
        keys = (F.lit(run).cast("long").alias("run_id"), F.lit(number).alias("slice"))
        records = noted.filter(~F.col("failed")).select("path", "modification_time", *record_columns(), *keys)
        columns = ("path", "modification_time", *RECORD_COLUMNS, "run_id", "slice")
        _write_partition(records.select(*columns), records_path, "slice")

    written = read_run_records(spark, records_path).filter(F.col("run_id") == run).select("path").distinct()
    entries = batch.join(written.withColumn("_ok", F.lit(True)), "path", "left").select(
        "source_filename",
        F.when(F.col("_ok"), F.lit(PROCESSED)).otherwise(F.lit(FAILED)).alias("status"),
        F.lit(run).cast("long").alias("run_id"),
        F.current_timestamp().alias("logged_at"),
    )
    L.append_entries(entries, ledger_path)
    return {"ledger": ledger_path, "records": records_path, "run_id": run}
