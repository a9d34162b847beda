"""The searchable collection, built from every source in one run.

Layout under the collection's root folder:

- ``ledger/``, ``records/``, ``batches/``  extraction runs, appended run by run
- ``objects/``                             archived files
- ``version-*/``                           what one build wrote: parsed record lines, receipts and typed rows

A build writes all of that first and then commits one manifest, which names
the version of each table and the last extraction run that counts. Until then
readers see the collection as it was. A build that stopped early has done no
harm: the next one takes over the files it extracted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notaflow.functions import fields as X
from notaflow.operators import publish as PB
from notaflow.operators.archive import archive_files
from notaflow.operators.incremental import files_at, read_run_records
from notaflow.operators.ledger import read_ledger
from notaflow.plans.ledgering import continue_extraction
from notaflow.plans.publishing import DEFAULT_BUCKET, DEFAULT_ENDPOINT
from notaflow.plans.tables import read_table
from notaflow.schema import CSV_COLUMNS, LOADED_SCHEMA, RECORD_COLUMNS, SERVING_COLUMNS
from notaflow.session import new_work_dir, spread
from notaflow.sources import legacy_csv as LC
from notaflow.sources import manifest
from notaflow.sources import records as R
from notaflow.sources.note_files import base_name

#: Where a record comes from, the strongest source last.
ORIGINS = ("csv", "record", "note")
LINES_SCHEMA = "batch_file STRING, line_no BIGINT, bad_line STRING, name STRING, " + ", ".join(f"`{c}` STRING" for c in RECORD_COLUMNS)
RECEIPTS_SCHEMA = "path STRING, source_filename STRING, ok BOOLEAN, error STRING, modification_time TIMESTAMP"


def _parsed_lines(lines: DataFrame) -> DataFrame:
    """Every line that isn't blank, parsed once: its name and values, or the line itself in ``bad_line``."""
    parsed = R.parse_lines(lines).filter("NOT blank")
    bad = F.when(~F.col("valid"), F.col("line")).alias("bad_line")
    return parsed.select("batch_file", "line_no", bad, PB.name_key().alias("name"), *R.record_values(()))


def _candidates(rows: DataFrame, origin: str, *order: str) -> DataFrame:
    """Record columns and their place among the records of a name: by source, then by the columns of ``order`` (time, file, line)."""
    place = F.struct(F.lit(ORIGINS.index(origin)).alias("source"), *[F.expr(by).alias(name) for by, name in zip(order, ("time", "file", "line"))])
    return rows.select(*RECORD_COLUMNS, F.lit(origin).alias("origin"), place.alias("place"))


def one_per_name(notes: DataFrame, lines: DataFrame, exports: DataFrame) -> DataFrame:
    """One record per name with its ``origin``: from the newest extracted file, else the last record line, else the last line of the last CSV export.

    All sources meet in one aggregation by name, which keeps one candidate per
    name and task before anything is shuffled.
    """
    no_time = "CAST(NULL AS TIMESTAMP)"
    every = (
        _candidates(notes, "note", "modification_time", "path", "0L")
        .unionByName(_candidates(lines.filter("name IS NOT NULL"), "record", no_time, "batch_file", "line_no"))
        .unionByName(_candidates(exports.filter("source_filename IS NOT NULL").withColumn("inteiro_teor", F.lit("")), "csv", no_time, "path", "CAST(line AS BIGINT)"))
    )
    best = every.groupBy("source_filename").agg(F.max_by(F.struct(*[c for c in RECORD_COLUMNS if c != "source_filename"], "origin"), "place").alias("r"))
    return best.select("source_filename", "r.*").withColumn("inteiro_teor", F.coalesce("inteiro_teor", F.lit("")))


def _archived(spark: SparkSession, files: DataFrame, names: DataFrame, objects: str, before: DataFrame | None) -> DataFrame:
    """One receipt per name that a stored file has: the newest file, copied unless an earlier build did so."""
    listed = files.select("path", "modification_time", base_name(F.col("path")).alias("source_filename"))
    newest = listed.groupBy("source_filename").agg(F.max_by(F.struct("path", "modification_time"), F.struct("modification_time", "path")).alias("f"))
    wanted = newest.join(names, "source_filename", "left_semi").select("source_filename", "f.*")
    kept = None
    if before is not None:
        kept = before.filter("ok").join(wanted, ["path", "modification_time", "source_filename"], "left_semi").select(*before.columns)
        wanted = wanted.join(kept, "source_filename", "left_anti")
    named = files.withColumn("source_filename", base_name(F.col("path")))
    receipts = archive_files(spread(files_at(named, wanted), key="path", source=files), objects).join(wanted.select("path", "modification_time"), "path")
    receipts = receipts.select("path", "source_filename", "ok", "error", "modification_time")
    return receipts if kept is None else receipts.unionByName(kept)


def build(spark: SparkSession, folder: str, root: str, endpoint: str = DEFAULT_ENDPOINT, bucket: str = DEFAULT_BUCKET, secure: bool = False) -> None:
    """Build or rebuild the collection under ``root`` from the tables in ``folder``, extracting only files not yet processed.

    Invalid record lines, receipts and records with an impossible date are
    kept beside the serving rows.
    """
    before = manifest.committed(spark, root)
    version = f"{root}/version-{uuid.uuid4().hex[:12]}"
    files = read_table(spark, folder, "note_files")
    run = continue_extraction(spark, folder, root)
    notes = read_run_records(spark, run["records"])
    _parsed_lines(read_table(spark, folder, "record_lines")).write.parquet(f"{version}/lines")
    lines = spark.read.schema(LINES_SCHEMA).parquet(f"{version}/lines")
    exports = LC.numbered_records(LC.parsed_files(spread(read_table(spark, folder, "legacy_csv"), key="path")))

    names = notes.select("source_filename").unionAll(lines.select("name")).unionAll(exports.select("source_filename")).distinct()
    earlier = spark.read.schema(RECEIPTS_SCHEMA).parquet(before["receipts"]) if before else None
    _archived(spark, files, names, f"{root}/objects", earlier).write.parquet(f"{version}/receipts")

    archived = spark.read.schema(RECEIPTS_SCHEMA).parquet(f"{version}/receipts").filter("ok").select("source_filename", "ok")
    # grouped and joined by the same name, so the texts are shuffled once
    found = one_per_name(notes, lines, exports).join(archived, "source_filename", "left")
    url = F.when(F.col("ok"), X.object_url(F.nullif("source_filename", F.lit("")), endpoint, bucket, secure))
    published = PB.tag_legacy(found.withColumns({"url_pdf": url, "caminho_arquivo": url}))
    PB.typed_rows(PB.with_iso(published), ("origin",)).write.partitionBy("rejected").parquet(f"{version}/rows")
    manifest.commit(spark, root, {
        "rows": f"{version}/rows", "lines": f"{version}/lines", "receipts": f"{version}/receipts",
        "ledger": run["ledger"], "records": run["records"], "last_run": run["run_id"],
    })


def _rows(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(f"origin STRING, {LOADED_SCHEMA}").parquet(manifest.committed(spark, root)["rows"])


def serving(spark: SparkSession, root: str) -> DataFrame:
    """The rows of the last complete build."""
    return _rows(spark, root).filter("NOT rejected").select(*SERVING_COLUMNS, "origin")


def rejects(spark: SparkSession, root: str) -> DataFrame:
    """Records of the last complete build that an impossible date keeps out, with that date."""
    return _rows(spark, root).filter("rejected").select("source_filename", "iso", "origin")


def invalid_lines(spark: SparkSession, root: str) -> DataFrame:
    """Record lines that the last complete build set aside."""
    lines = spark.read.schema(LINES_SCHEMA).parquet(manifest.committed(spark, root)["lines"])
    return lines.filter("bad_line IS NOT NULL").select("batch_file", "line_no", F.col("bad_line").alias("line"))


def ledger(spark: SparkSession, root: str) -> DataFrame:
    """Ledger entries up to the last complete build."""
    now = manifest.committed(spark, root)
    return read_ledger(spark, now["ledger"]).filter(F.col("run_id") <= now["last_run"])


def build_collection(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The serving rows of a collection built from note files, record files and CSV exports; ``root`` names its folder."""
    root = root or new_work_dir(spark, "collection")
    build(spark, folder, root)
    return serving(spark, root)
