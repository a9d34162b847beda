"""Record-file jobs: parse, conform, archive URLs, publish and load the serving table.

Each public function takes (spark, folder) where ``folder`` holds the
``record_lines`` and ``upload_receipts`` tables, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notaflow.functions import fields as X
from notaflow.operators import publish as PB
from notaflow.operators.archive import archive_files
from notaflow.operators.incremental import files_at
from notaflow.operators.search import filter_serving as _filter_serving
from notaflow.plans.tables import read_table
from notaflow.schema import CSV_COLUMNS, LOADED_SCHEMA, PUBLISHED_COLUMNS, RECORD_COLUMNS, SERVING_COLUMNS
from notaflow.session import new_work_dir, spread
from notaflow.sources import sinks as SK
from notaflow.sources import legacy_csv as LC
from notaflow.sources import records as R
from notaflow.sources.note_files import base_name

DEFAULT_ENDPOINT = "localhost:9000"
DEFAULT_BUCKET = "notas-tecnicas"
DEFAULT_INDEX = "notas_tecnicas"
LINE_KEYS = ("batch_file", "line_no")


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "record_lines")


def _valid(spark: SparkSession, folder: str) -> DataFrame:
    return R.valid_lines(_lines(spark, folder))


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid record line as the 14 record columns, repeats kept."""
    return R.read_records(_lines(spark, folder))


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Record lines that are neither blank nor exactly one JSON object."""
    return R.bad_lines(_lines(spark, folder))


def dedupe_records(spark: SparkSession, folder: str) -> DataFrame:
    """One current record per file name: the one in the greatest batch file, then line.

    ``max_by`` is a partial aggregate, so a name repeated across many files is
    reduced on the map side before the shuffle.
    """
    valid = _valid(spark, folder).filter(PB.name_key().isNotNull())
    values = valid.select(*R.record_values(LINE_KEYS))
    latest = values.groupBy("source_filename").agg(
        F.max_by(F.struct(*RECORD_COLUMNS), F.struct(*LINE_KEYS)).alias("r")
    )
    return latest.select(*[F.col(f"r.{c}").alias(c) for c in RECORD_COLUMNS])


def conform_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records in published column order, extras dropped, null text as ''."""
    return _valid(spark, folder).select(*PB.conformed_values(LINE_KEYS))


def tag_legacy(spark: SparkSession, folder: str) -> DataFrame:
    valid = _valid(spark, folder).select(*LINE_KEYS, R.text("source_filename").alias("source_filename"))
    return PB.tag_legacy(valid)


def latest_receipts(spark: SparkSession, folder: str) -> DataFrame:
    return PB.latest_receipts(read_table(spark, folder, "upload_receipts"))


def _published(
    spark: SparkSession,
    folder: str,
    endpoint: str = DEFAULT_ENDPOINT,
    bucket: str = DEFAULT_BUCKET,
    secure: bool = False,
    keep: tuple[str, ...] = LINE_KEYS,
) -> DataFrame:
    receipts = read_table(spark, folder, "upload_receipts")
    return PB.publish(_valid(spark, folder), receipts, endpoint, bucket, secure, keep)


def attach_urls(
    spark: SparkSession, folder: str, endpoint: str = DEFAULT_ENDPOINT, bucket: str = DEFAULT_BUCKET, secure: bool = False
) -> DataFrame:
    published = _published(spark, folder, endpoint, bucket, secure)
    return published.select(*LINE_KEYS, "source_filename", "url_pdf", "caminho_arquivo")


def archive_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Records seen by the publish step and how many received an archive URL."""
    published = _published(spark, folder)
    return published.agg(F.count(F.lit(1)).alias("records"), F.count("url_pdf").alias("archived"))


def archive_retry_list(spark: SparkSession, folder: str) -> DataFrame:
    return PB.archive_retry_list(_valid(spark, folder), read_table(spark, folder, "upload_receipts"))


def publish_records_job(
    spark: SparkSession,
    record_lines: DataFrame,
    receipts: DataFrame,
    out_dir: str,
    endpoint: str = DEFAULT_ENDPOINT,
    bucket: str = DEFAULT_BUCKET,
    secure: bool = False,
) -> dict:
    """Write the published table, the quarantined lines and the run's counts under ``out_dir``.

    Lines are parsed once: published and invalid ones are two partitions of
    one write. ``published_rows`` and ``quarantined_lines`` read them.
    """
    lines = R.parse_lines(record_lines).filter("NOT blank")
    lines = lines.withColumns({"invalid": ~F.col("valid"), "bad_line": F.when(~F.col("valid"), F.col("line"))})
    published = PB.publish(lines, receipts, endpoint, bucket, secure, (*LINE_KEYS, "bad_line", "invalid"))
    published.write.mode("overwrite").partitionBy("invalid").parquet(f"{out_dir}/lines")
    totals = published_rows(spark, out_dir).agg(F.count(F.lit(1)).alias("records"), F.count("url_pdf").alias("archived"))
    totals.write.mode("overwrite").json(f"{out_dir}/totals")
    return {"lines": f"{out_dir}/lines", "totals": f"{out_dir}/totals"}


def _stored_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """What ``publish_records_job`` wrote; the schema is given, since a run without lines has no files."""
    columns = ", ".join(f"`{c}` {'BOOLEAN' if c == PB.LEGACY_FLAG else 'STRING'}" for c in PUBLISHED_COLUMNS)
    schema = f"batch_file STRING, line_no BIGINT, bad_line STRING, {columns}, invalid BOOLEAN"
    return spark.read.schema(schema).parquet(f"{out_dir}/lines")


def published_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The published table (17 columns) of a run that wrote to ``out_dir``."""
    return _stored_lines(spark, out_dir).filter("NOT invalid").select(*PUBLISHED_COLUMNS)


def quarantined_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """The lines that a run set aside since they hold no record, as given."""
    return _stored_lines(spark, out_dir).filter("invalid").select(*LINE_KEYS, F.col("bad_line").alias("line"))


def publish_records(spark: SparkSession, folder: str) -> DataFrame:
    """The published table (17 columns), written once and read back."""
    out = new_work_dir(spark, "publish")
    publish_records_job(spark, _lines(spark, folder), read_table(spark, folder, "upload_receipts"), out)
    return published_rows(spark, out)


def archive_and_publish_job(
    spark: SparkSession,
    record_lines: DataFrame,
    files: DataFrame,
    out_dir: str,
    objects: str,
    endpoint: str = DEFAULT_ENDPOINT,
    bucket: str = DEFAULT_BUCKET,
    secure: bool = False,
) -> dict:
    """Copy the files that records name to ``objects``, then publish the records with the resulting URLs.

    One file is copied per name, whatever its extension; files that no record
    names stay where they are. The listing is joined without file contents.
    Receipts are written before publishing, so the copies run once.
    """
    name = PB.name_key()
    names = R.valid_lines(record_lines).select(name.alias("source_filename")).filter("source_filename IS NOT NULL").distinct()
    stored = files.select("path", base_name(F.col("path")).alias("source_filename"))
    one_each = stored.groupBy("source_filename").agg(F.min("path").alias("path")).join(names, "source_filename", "left_semi")
    one_each.write.mode("overwrite").parquet(f"{out_dir}/copies")
    chosen = files_at(files.withColumn("source_filename", base_name(F.col("path"))), spark.read.parquet(f"{out_dir}/copies"))
    receipts = archive_files(spread(chosen, key="path", source=files), objects).withColumn("attempted_at", F.current_timestamp())
    receipts.write.mode("overwrite").parquet(f"{out_dir}/receipts")
    paths = publish_records_job(spark, record_lines, spark.read.parquet(f"{out_dir}/receipts"), out_dir, endpoint, bucket, secure)
    return {**paths, "receipts": f"{out_dir}/receipts"}


def archive_and_publish(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The published table with URLs of files archived in the same run.

    Objects go to ``target``, or else to a fresh folder under the work folder.
    """
    out = new_work_dir(spark, "archive-publish")
    files = read_table(spark, folder, "note_files")
    archive_and_publish_job(spark, _lines(spark, folder), files, out, target or f"{out}/objects")
    return published_rows(spark, out)


def iso_dispatch_date(spark: SparkSession, folder: str) -> DataFrame:
    """Dispatch dates of valid records converted to ISO strings (no calendar check)."""
    valid = _valid(spark, folder).select(*LINE_KEYS, R.text("data_do_envio").alias("data_do_envio"))
    return valid.withColumn("iso", X.iso_date_string(F.col("data_do_envio")))


def date_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Published records whose converted date is not a real calendar date."""
    staged = PB.with_iso(_published(spark, folder))
    return staged.filter("rejected").select(*LINE_KEYS, "source_filename", "data_do_envio", "iso")


def load_serving_job(spark: SparkSession, published: DataFrame, serving_root: str) -> dict:
    """Write serving rows and rejects in one pass, as two partitions of a fresh version folder.

    The ``_CURRENT`` pointer is switched only after that write committed, so a
    failed load leaves the table that readers see as it was.
    """
    load = new_work_dir(spark, "load").rsplit("/", 1)[-1]
    version_dir = f"{serving_root}/{load}"
    PB.typed_rows(PB.with_iso(published)).write.mode("overwrite").partitionBy("rejected").parquet(f"{version_dir}/rows")
    totals = _loaded_rows(spark, version_dir).agg(
        F.count_if(~F.col("rejected")).alias("loaded"), F.count_if(F.col("rejected")).alias("rejected")
    )
    totals.write.mode("overwrite").json(f"{version_dir}/totals")
    SK.write_pointer(spark, serving_root, load)
    return {"rows": f"{version_dir}/rows", "totals": f"{version_dir}/totals"}


def _loaded_rows(spark: SparkSession, version_dir: str) -> DataFrame:
    """Serving rows and rejects of one version; the schema is given, since an empty load has no files."""
    return spark.read.schema(LOADED_SCHEMA).parquet(f"{version_dir}/rows")


def read_serving(spark: SparkSession, serving_root: str) -> DataFrame:
    """The serving table version the pointer names."""
    current = SK.read_pointer(spark, serving_root)
    return _loaded_rows(spark, f"{serving_root}/{current}").filter("NOT rejected").select(*SERVING_COLUMNS)


def _loaded(spark: SparkSession, folder: str) -> tuple[str, dict]:
    root = new_work_dir(spark, "serving")
    return root, load_serving_job(spark, _published(spark, folder, keep=()), root)


def load_serving_table(spark: SparkSession, folder: str) -> DataFrame:
    """Typed serving rows; rows whose date converts to an impossible date are left out."""
    root, _ = _loaded(spark, folder)
    return read_serving(spark, root)


def load_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Rows loaded into the serving table and rows rejected for their date."""
    _, paths = _loaded(spark, folder)
    return spark.read.schema("loaded long, rejected long").json(paths["totals"])


def bulk_export_actions(spark: SparkSession, folder: str, index: str = DEFAULT_INDEX) -> DataFrame:
    """Serving rows as search-index bulk actions, written in files of at most 500 lines."""
    serving = load_serving_table(spark, folder)
    out = new_work_dir(spark, "bulk")
    SK.write_bulk_actions(serving, out, index)
    return spark.read.text(out).select(F.col("value").alias("action"))


def write_records_json(spark: SparkSession, folder: str) -> DataFrame:
    """Records written as JSON Lines (nulls kept, record key order) and read back."""
    records = R.read_records(_lines(spark, folder), keep=())
    out = new_work_dir(spark, "records-json")
    SK.write_records_json(records, out)
    return SK.read_records_json(spark, out)


def write_records_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The 13 non-text columns written as spreadsheet-friendly CSV and read back."""
    records = R.read_records(_lines(spark, folder), keep=())
    out = new_work_dir(spark, "records-csv")
    if not SK.write_records_csv(records, out):
        return records.select(*CSV_COLUMNS)
    return SK.read_records_csv(spark, out)


def filter_serving(
    spark: SparkSession,
    folder: str,
    equals: dict | None = None,
    date_from: str | None = "2020-01-01",
    date_to: str | None = "2022-12-31",
    serving_root: str | None = None,
) -> DataFrame:
    """Serving rows matching exact keyword values and a dispatch-date range.

    ``serving_root`` names a table that ``load_serving_job`` has loaded;
    without it the records are loaded first.

    The serving table is read from Parquet, so the equality and range
    conditions reach the scan as pushed filters.
    """
    serving = read_serving(spark, serving_root or _loaded(spark, folder)[0])
    wanted = {"tipo_arquivo": "Nota Técnica"} if equals is None else equals
    return _filter_serving(serving, wanted, date_from, date_to).select(*SERVING_COLUMNS)



def _legacy(spark: SparkSession, folder: str) -> DataFrame:
    return LC.parsed_files(spread(read_table(spark, folder, "legacy_csv"), key="path"))


def legacy_csv_import(spark: SparkSession, folder: str) -> DataFrame:
    """All legacy CSV exports as one table of the 13 columns, with the file path."""
    return LC.records(_legacy(spark, folder))


def repair_legacy_csv(spark: SparkSession, folder: str, tag: str = "tipo", value: str = "legado") -> DataFrame:
    """Legacy CSV exports rewritten as clean CSV and JSON, each row tagged; returns the CSV read back."""
    rows = LC.records(_legacy(spark, folder)).select(*CSV_COLUMNS, F.lit(value).alias(tag))
    out = new_work_dir(spark, "legacy-repaired")
    SK.write_records_json(rows, f"{out}/json", (*CSV_COLUMNS, tag))
    if not SK.write_records_csv(rows, f"{out}/csv", (tag,)):
        return rows
    return SK.read_records_csv(spark, f"{out}/csv", (tag,))


def legacy_csv_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Per legacy file: detected encoding, ghost columns and data rows."""
    return LC.file_profile(_legacy(spark, folder)).select("path", "encoding", "ghost_columns", "data_rows")


def drop_ghost_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Per legacy file: header cells, ghost columns, rows with surplus cells and the columns kept."""
    return LC.file_profile(_legacy(spark, folder)).select(
        "path", "header_cells", "ghost_columns", "rows_with_surplus", "columns_kept"
    )
