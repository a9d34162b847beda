"""Reports over freshly extracted records: outcomes by year, per case, per diagnosis, requested items.

All of them start from ``extract_records`` (one record per readable note
file) and end in a group-by, which Spark partially aggregates on every task
before the shuffle; a court case or diagnosis shared by a third of the
notes therefore still reaches the shuffle as one small row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notaflow.functions import fields as X
from notaflow.functions.text import strip
from notaflow.plans.extraction import extract_records

ITEM_SEPARATOR = " | "
LIST_SEPARATOR = " ; "


def dispatch_year(words) -> F.Column:
    """Year of a dispatch date in words when it converts to a real calendar date."""
    iso = X.iso_date_string(words)
    return F.when(X.parse_iso_date(iso).isNotNull(), F.left(iso, F.lit(4)))


def outcomes_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Notes per (dispatch year, outcome); a missing or impossible date is a null year."""
    records = extract_records(spark, folder)
    return records.groupBy(dispatch_year(F.col("data_do_envio")).alias("year"), "desfecho").agg(
        F.count(F.lit(1)).alias("notes")
    )


def _without_null_key(grouped: DataFrame, key: str) -> DataFrame:
    """Drop the group of null ``key`` after aggregating.

    A filter on the key alone would be pushed below the aggregation and the
    extraction, and the key's pattern would then run twice per note (once to
    filter, once to group). Tying the condition to the ``notes`` count keeps
    it above the aggregation, where it sees one row per key.
    """
    return grouped.filter(F.col(key).isNotNull() | (F.col("notes") < 0))


def _sorted_joined(values) -> F.Column:
    return F.array_join(F.array_sort(F.collect_set(values)), LIST_SEPARATOR)


def notes_per_case(spark: SparkSession, folder: str) -> DataFrame:
    """Per court case: notes, distinct files, and the distinct outcomes and types it received."""
    grouped = extract_records(spark, folder).groupBy("processo").agg(
        F.count(F.lit(1)).alias("notes"),
        F.count_distinct("source_filename").alias("files"),
        _sorted_joined(F.col("desfecho")).alias("outcomes"),
        _sorted_joined(F.col("tipo_arquivo")).alias("types"),
    )
    return _without_null_key(grouped, "processo")


def notes_per_diagnosis(spark: SparkSession, folder: str) -> DataFrame:
    """Per (ICD-10 code without dots, upper case; outcome): notes and distinct files."""
    code = F.replace(F.upper(F.col("cid")), F.lit("."), F.lit(""))
    grouped = extract_records(spark, folder).groupBy(code.alias("code"), "desfecho").agg(
        F.count(F.lit(1)).alias("notes"), F.count_distinct("source_filename").alias("files")
    )
    return _without_null_key(grouped, "code")


def requested_item_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per requested item (lower case, stripped): notes naming it and distinct files."""
    records = extract_records(spark, folder)
    items = F.array_distinct(
        F.filter(
            F.transform(F.split(F.col("objeto"), F.lit(rf"\Q{ITEM_SEPARATOR}\E"), -1), lambda i: strip(F.lower(i))),
            lambda i: i != "",
        )
    )
    # a null objeto explodes to no rows, so no filter is needed (or wanted: it would be
    # pushed below the extraction and run the item patterns twice)
    exploded = records.select("path", "source_filename", F.explode(items).alias("item"))
    return exploded.groupBy("item").agg(
        F.count(F.lit(1)).alias("notes"), F.count_distinct("source_filename").alias("files")
    )
