"""Coverage report jobs over record files and freshly extracted notes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notaflow.operators import coverage as C
from notaflow.plans.extraction import extract_records
from notaflow.plans.tables import read_table
from notaflow.schema import COVERAGE_FIELDS, KEY_TO_COLUMN
from notaflow.session import new_work_dir
from notaflow.sources import records as R


def _flagged_valid(spark: SparkSession, folder: str, keep: tuple[str, ...] = ()) -> DataFrame:
    parsed = R.valid_lines(read_table(spark, folder, "record_lines"))
    return parsed.select(*keep, *C.filled_flags(parsed))


def is_filled(spark: SparkSession, folder: str) -> DataFrame:
    """One row per valid record and field: whether the value counts as extracted."""
    parsed = R.valid_lines(read_table(spark, folder, "record_lines"))
    pairs = F.array(*[F.struct(F.lit(k).alias("field"), R.is_filled(R.field(k)).alias("filled")) for k in COVERAGE_FIELDS])
    return parsed.select("batch_file", "line_no", F.explode(pairs).alias("p")).select(
        "batch_file", "line_no", "p.field", "p.filled"
    )


def field_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Extracted, missing and rate for each of the 12 fields over all valid records."""
    return C.field_coverage(_flagged_valid(spark, folder))


def coverage_summary(spark: SparkSession, folder: str) -> DataFrame:
    return C.coverage_summary(field_coverage(spark, folder))


def coverage_tiers(spark: SparkSession, folder: str) -> DataFrame:
    return C.coverage_tiers(field_coverage(spark, folder))


def coverage_markdown(spark: SparkSession, folder: str) -> DataFrame:
    return C.coverage_markdown(field_coverage(spark, folder))


def _per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch file: coverage counts over its valid records, and whether any line is invalid."""
    parsed = R.parse_lines(read_table(spark, folder, "record_lines"))
    invalid = ~F.col("blank") & ~F.col("valid")
    flags = [(F.col("valid") & f).alias(f"_f{i}") for i, f in enumerate([R.is_filled(R.field(k)) for k in COVERAGE_FIELDS], 1)]
    flagged = parsed.select("batch_file", F.col("valid"), invalid.alias("_invalid"), *flags)
    aggs = [F.count_if("valid").alias("records")]
    aggs += [F.count_if(F.col(f"_f{i}")).alias(f"_n{i}") for i in range(1, len(COVERAGE_FIELDS) + 1)]
    aggs.append(F.max("_invalid").alias("has_invalid"))
    return flagged.groupBy("batch_file").agg(*aggs)


def coverage_by_batch_file(spark: SparkSession, folder: str) -> DataFrame:
    """Coverage of each output file on its own, flagging files that hold an invalid line."""
    per_file = _per_file(spark, folder)
    return C._per_field(per_file, COVERAGE_FIELDS, ("batch_file",), ("has_invalid",))


def coverage_report(per_file: DataFrame) -> DataFrame:
    """Coverage over the files without invalid lines, from per-file counts."""
    return C.coverage_from_counts(per_file.filter(~F.col("has_invalid")), COVERAGE_FIELDS)


def coverage_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Coverage of the 12 fields over record files that parse cleanly, with its report.

    A file holding an invalid line is left out whole and listed as excluded.
    The job writes the per-file counts once, then the excluded list, the
    coverage rows and the Markdown lines next to each other.
    """
    out = new_work_dir(spark, "coverage")
    _per_file(spark, folder).write.mode("overwrite").parquet(f"{out}/per_file")
    per_file = spark.read.parquet(f"{out}/per_file")
    per_file.filter("has_invalid").select("batch_file").write.mode("overwrite").parquet(f"{out}/excluded")
    coverage_report(per_file).write.mode("overwrite").parquet(f"{out}/coverage")
    cov = spark.read.parquet(f"{out}/coverage")
    C.coverage_markdown(cov).write.mode("overwrite").parquet(f"{out}/report_lines")
    lines = spark.read.parquet(f"{out}/report_lines").orderBy("line_no").select("line")
    lines.coalesce(1).write.mode("overwrite").text(f"{out}/report_md")
    return cov


def coverage_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Coverage of freshly extracted note files, per document type."""
    records = extract_records(spark, folder)
    columns = tuple(KEY_TO_COLUMN.get(k, k) for k in COVERAGE_FIELDS)
    flagged = records.select("tipo_arquivo", *C.text_flags(records, columns))
    cov = C.grouped_coverage(flagged, ("tipo_arquivo",))
    return cov.select("tipo_arquivo", "ord", "field", "extracted", "missing", "rate")
