"""Reconciling the stored corpus with the published records and the archive.

Name-keyed steps (extraction ledger, publishing, archive URLs) meet only
through base names, so a file can be stored and never published, or a record
can outlive its file. This job lines the three sources up per name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notaflow.functions.text import has_text
from notaflow.operators import pages as PG
from notaflow.operators import publish as PB
from notaflow.plans.tables import read_table
from notaflow.schema import COVERAGE_FIELDS, KEY_TO_COLUMN
from notaflow.sources import records as R
from notaflow.sources.note_files import scan_files, scan_listing

UNEXTRACTED = "unextracted"
ORPHAN_RECORD = "orphan_record"
MATCHED = "matched"


def corpus_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """One row per name that is stored, published or both.

    files counts the stored files an extraction run considers under the name,
    records the valid record lines naming it (a non-empty string name), and
    archived is the outcome of its latest archive attempt (null when never
    attempted). status is 'matched' (stored and published), 'unextracted'
    (stored, never published) or 'orphan_record' (published, no stored file).

    Each side is reduced to one row per name by a partial aggregation before
    the joins, so a name shared by a third of the files reaches the shuffle as
    one row per task.
    """
    files = scan_listing(read_table(spark, folder, "note_files")).groupBy("source_filename").agg(
        F.count(F.lit(1)).alias("files")
    )
    valid = R.valid_lines(read_table(spark, folder, "record_lines"))
    names = valid.select(PB.name_key().alias("source_filename"))
    records = names.filter(F.col("source_filename").isNotNull()).groupBy("source_filename").agg(
        F.count(F.lit(1)).alias("records")
    )
    latest = PB.latest_receipts(read_table(spark, folder, "upload_receipts")).select(
        "source_filename", F.col("ok").alias("archived")
    )
    both = files.join(records, "source_filename", "full_outer")
    status = (
        F.when(F.col("files").isNotNull() & F.col("records").isNotNull(), F.lit(MATCHED))
        .when(F.col("files").isNotNull(), F.lit(UNEXTRACTED))
        .otherwise(F.lit(ORPHAN_RECORD))
    )
    return both.join(latest, "source_filename", "left").select(
        "source_filename",
        F.coalesce(F.col("files"), F.lit(0)).cast("long").alias("files"),
        F.coalesce(F.col("records"), F.lit(0)).cast("long").alias("records"),
        "archived",
        status.alias("status"),
    )


def reextraction_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Fields whose value changed between the first and the latest record of a re-extracted name.

    Over valid record lines with a non-empty string name, a name's first
    record is the one with the smallest (batch_file, line_no) and its latest
    the greatest, as in dedupe_records. For every name with two or more
    records, one row per metadata field (the 12 of the coverage report)
    whose text differs between the two, null and a value counting as
    different: source_filename, records, ord, field, first_batch_file,
    latest_batch_file, first_value and latest_value.

    ``min_by`` and ``max_by`` over the 12 values (never the full text) are
    partial aggregations, so a name written thousands of times reaches the
    shuffle as one small row per task.
    """
    valid = R.valid_lines(read_table(spark, folder, "record_lines"))
    columns = [KEY_TO_COLUMN.get(k, k) for k in COVERAGE_FIELDS]
    values = valid.select(
        PB.name_key().alias("source_filename"),
        F.struct("batch_file", "line_no").alias("at"),
        F.struct(F.col("batch_file"), *[R.text(k).alias(c) for k, c in zip(COVERAGE_FIELDS, columns)]).alias("v"),
    ).filter(F.col("source_filename").isNotNull())
    per_name = values.groupBy("source_filename").agg(
        F.count(F.lit(1)).alias("records"),
        F.min_by("v", "at").alias("first"),
        F.max_by("v", "at").alias("latest"),
    )
    pairs = F.array(
        *[
            F.struct(
                F.lit(i).alias("ord"),
                F.lit(k).alias("field"),
                F.col(f"first.{c}").alias("first_value"),
                F.col(f"latest.{c}").alias("latest_value"),
            )
            for i, (k, c) in enumerate(zip(COVERAGE_FIELDS, columns), 1)
        ]
    )
    changed = per_name.filter(F.col("records") >= 2).select(
        "source_filename",
        "records",
        F.col("first.batch_file").alias("first_batch_file"),
        F.col("latest.batch_file").alias("latest_batch_file"),
        F.explode(pairs).alias("p"),
    )
    return changed.filter(~F.col("p.first_value").eqNullSafe(F.col("p.latest_value"))).select(
        "source_filename",
        "records",
        F.col("p.ord").cast("int").alias("ord"),
        "p.field",
        "first_batch_file",
        "latest_batch_file",
        "p.first_value",
        "p.latest_value",
    )


def folder_health(spark: SparkSession, folder: str) -> DataFrame:
    """Per drop folder, what an extraction run would meet in it.

    Over the files a run considers, grouped by the path up to its last '/':
    files, empty_files (no bytes), invalid_files (bytes that are not UTF-8),
    textless_files (readable, but no character other than whitespace in the
    note text, such as scans awaiting character recognition) and pages (the
    pages of its readable files). A folder holding a large share of the files
    reaches the shuffle as one partial row per task.
    """
    files = scan_files(read_table(spark, folder, "note_files"))
    paged = PG.with_pages(files.withColumn("drop_folder", F.regexp_extract("path", r"^(.*)/[^/]*$", 1)))
    text = PG.assemble(PG.kept_pages(F.col("pages")))
    empty = F.length("content") == 0
    return paged.groupBy("drop_folder").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(empty).alias("empty_files"),
        F.count_if(~empty & F.col("failed")).alias("invalid_files"),
        F.count_if(~F.col("failed") & ~F.coalesce(has_text(text), F.lit(False))).alias("textless_files"),
        F.coalesce(F.sum(F.when(~F.col("failed"), F.size("pages"))), F.lit(0)).cast("long").alias("pages"),
    )
