"""Extraction jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notaflow.functions import fields as X
from notaflow.functions.text import has_text
from notaflow.operators import pages as PG
from notaflow.operators.extract import extract_records as _extract
from notaflow.plans.tables import read_table, scanned_files, scanned_notes
from notaflow.operators.archive import archive_files
from notaflow.session import new_work_dir, spread
from notaflow.sources.note_files import base_name, scan_files, scan_listing

DEFAULT_ENDPOINT = "localhost:9000"
DEFAULT_BUCKET = "notas-tecnicas"


def _readable_notes(spark: SparkSession, folder: str) -> DataFrame:
    return scanned_notes(spark, folder).filter(~F.col("failed"))


def extract_records(spark: SparkSession, folder: str, decoder: PG.PageDecoder | None = None) -> DataFrame:
    """The 14-column record of every readable note file, with its path.

    ``decoder`` reads page texts from file bytes in other formats; by default
    files are UTF-8 text with form-feed page breaks.
    """
    return _extract(scanned_notes(spark, folder, decoder))


def _one_field(spark: SparkSession, folder: str, column) -> DataFrame:
    text, name = F.col("inteiro_teor"), F.col("source_filename")
    return _readable_notes(spark, folder).select("path", "source_filename", column(text, name))


def document_type(spark: SparkSession, folder: str) -> DataFrame:
    """Technical note or opinion, from the base name alone."""
    return _one_field(spark, folder, lambda t, n: X.document_type(n).alias("tipo_arquivo"))


def case_number(spark: SparkSession, folder: str) -> DataFrame:
    return _one_field(spark, folder, lambda t, n: X.case_number(t, n).alias("processo"))


def note_number(spark: SparkSession, folder: str) -> DataFrame:
    return _one_field(spark, folder, lambda t, n: X.note_number(t, n).alias("n_nota_tecnica"))


def diagnosis_code(spark: SparkSession, folder: str) -> DataFrame:
    return _one_field(spark, folder, lambda t, n: X.diagnosis_code(t).alias("cid"))


def subject_line(spark: SparkSession, folder: str) -> DataFrame:
    return _one_field(spark, folder, lambda t, n: X.subject(t).alias("Assunto"))


def requested_items(spark: SparkSession, folder: str) -> DataFrame:
    return _one_field(spark, folder, lambda t, n: X.requested_items(t).alias("objeto"))


def conclusion_section(spark: SparkSession, folder: str) -> DataFrame:
    return _one_field(spark, folder, lambda t, n: X.conclusion_section(t).alias("conclusao"))


def outcome_label(spark: SparkSession, folder: str) -> DataFrame:
    return _one_field(spark, folder, lambda t, n: X.outcome(t).alias("desfecho"))


def dispatch_date(spark: SparkSession, folder: str) -> DataFrame:
    return _one_field(spark, folder, lambda t, n: X.dispatch_date(t).alias("data_do_envio"))


def normalize_text(spark: SparkSession, folder: str) -> DataFrame:
    return _one_field(spark, folder, lambda t, n: X.normalize_text(t).alias("normalized"))


def object_url(
    spark: SparkSession,
    folder: str,
    endpoint: str = DEFAULT_ENDPOINT,
    bucket: str = DEFAULT_BUCKET,
    secure: bool = False,
) -> DataFrame:
    """Archive URL of every stored file, whatever its name or content."""
    files = read_table(spark, folder, "note_files").select("path")
    name = base_name(F.col("path"))
    return files.select("path", name.alias("source_filename"), X.object_url(name, endpoint, bucket, secure).alias("url"))


def scan_pdf_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files an extraction run would consider, without reading their content."""
    files = read_table(spark, folder, "note_files")
    return scan_listing(files)


def decode_pages(spark: SparkSession, folder: str) -> DataFrame:
    return PG.decode_pages(scanned_files(spark, folder))


def head_tail_pages(spark: SparkSession, folder: str) -> DataFrame:
    return PG.head_tail_pages(scanned_files(spark, folder))


def assemble_text(spark: SparkSession, folder: str) -> DataFrame:
    return _readable_notes(spark, folder).select("path", "source_filename", "inteiro_teor")


def split_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Every considered file and whether it fails to decode."""
    files = scanned_files(spark, folder)
    return files.select("path", "source_filename", (~PG.is_readable(F.col("content"))).alias("failed"))


def page_profile(spark: SparkSession, folder: str) -> DataFrame:
    return PG.page_profile(scanned_files(spark, folder))


def textless_files(spark: SparkSession, folder: str) -> DataFrame:
    """Readable files whose note text is empty or only whitespace (scans needing OCR)."""
    paged = PG.with_pages(scanned_files(spark, folder)).filter(~F.col("failed"))
    text = PG.assemble(PG.kept_pages(F.col("pages")))
    return paged.filter(~has_text(text)).select("path", "source_filename", F.size("pages").cast("int").alias("n_pages"))


def resent_names(spark: SparkSession, folder: str) -> DataFrame:
    """Base names stored more than once, with how many distinct contents they carry.

    Contents are compared by SHA-256 digest, so only 32 bytes per file travel
    through the shuffle instead of the file itself.
    """
    files = read_table(spark, folder, "note_files")
    named = files.select(
        base_name(F.col("path")).alias("source_filename"),
        F.sha2(F.col("content"), 256).alias("digest"),
        "modification_time",
    )
    grouped = named.groupBy("source_filename").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("digest").alias("distinct_contents"),
        F.min("modification_time").alias("first_modified"),
        F.max("modification_time").alias("last_modified"),
    )
    return grouped.filter(F.col("copies") >= 2)


def archive_note_files(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Copy every considered note file to ``target`` under its base name; one receipt per file.

    Empty and unreadable files are copied too. Without a target the objects
    go to a fresh folder under the session's work folder. The receipts are
    written once and read back, so the copies are not repeated.
    """
    work = new_work_dir(spark, "archive")
    objects = target or f"{work}/objects"
    files = spread(scan_files(read_table(spark, folder, "note_files")), key="path")
    archive_files(files, objects).write.mode("overwrite").parquet(f"{work}/receipts")
    return spark.read.parquet(f"{work}/receipts")
