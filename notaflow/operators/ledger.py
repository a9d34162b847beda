"""The extraction ledger: one append-only entry per attempt, and what it implies.

Entries are (source_filename, status, run_id, logged_at) with status
'processed' or 'failed'. Names compare exactly. Aggregations here are all
partial-aggregated group-bys, so a name that failed thousands of times costs
one small row per task in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from notaflow.operators.skew import hot_key_join
from notaflow.schema import FAILED, LEDGER_SCHEMA, PROCESSED
from notaflow.session import materialize

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits
#: Rows whose keys are looked at to find where a batch ends.
SAMPLED_KEYS = 10_000


def empty_ledger(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], LEDGER_SCHEMA)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger stored at ``path`` (Parquet, partitioned by run_id); empty when absent."""
    if not path_exists(spark, path):
        return empty_ledger(spark)
    return spark.read.schema(LEDGER_SCHEMA).parquet(path).select(*LEDGER_SCHEMA.fieldNames())


def seed_ledger(entries: DataFrame, path: str) -> None:
    """Store an existing ledger table at ``path`` in the layout ``read_ledger`` expects."""
    append_entries(entries, path)


def append_entries(entries: DataFrame, path: str) -> None:
    """Add a run's entries; writing the same run again replaces only that run's partition."""
    (
        entries.select(*LEDGER_SCHEMA.fieldNames())
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .parquet(path)
    )


def processed_names(ledger: DataFrame) -> DataFrame:
    return ledger.filter(F.col("status") == PROCESSED).select("source_filename").distinct()


def failed_only_names(ledger: DataFrame) -> DataFrame:
    """Names with a failure and no success."""
    per = ledger.groupBy("source_filename").agg(
        F.count_if(F.col("status") == FAILED).alias("f"), F.count_if(F.col("status") == PROCESSED).alias("p")
    )
    return per.filter((F.col("f") > 0) & (F.col("p") == 0)).select("source_filename")


def pending_files(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Files whose base name the ledger doesn't mark processed; failed names stay pending.

    A name shared by a large share of the files is split over several tasks.
    """
    return hot_key_join(listing, processed_names(ledger), ["source_filename"], "left_anti", ["path"])


def number_rows(df: DataFrame, order: list[str], partitions: int | None = None) -> DataFrame:
    """Add ``pos``, the 1-based position of each row in ``order``, without a single-task sort.

    Rows are range-partitioned and sorted within partitions; the row number
    inside a partition comes from ``monotonically_increasing_id`` and the
    partition's offset from a table with one row per partition. The numbered
    rows are checkpointed so the ids stay fixed between the two passes.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    ided = materialize(ranged.withColumn("_id", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_id"), _ROW_BITS)
    row = F.col("_id").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    ided = ided.withColumn("_part", part).withColumn("_row", row)
    counts = ided.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).select("_part", "_offset")
    # one row per partition: a proven bound, so broadcasting it is safe
    numbered = ided.join(F.broadcast(offsets), "_part")
    return numbered.withColumn("pos", (F.col("_offset") + F.col("_row") + 1).cast("long")).drop(
        "_id", "_part", "_row", "_offset"
    )


def batch_bound(limit: int | None, total: int) -> int:
    """How many files a run with ``limit`` takes out of ``total`` pending ones."""
    if not limit:
        return total
    if limit > 0:
        return min(limit, total)
    return max(total + limit, 0)


def up_to(df: DataFrame, order: list[str], limit: int, sampled: int = SAMPLED_KEYS) -> DataFrame:
    """Rows of ``df`` from the first in ``order`` to some row at or after position ``limit``.

    Keys at doubling ranks of a fixed-size sample are tried as the end, and one
    pass counts the rows up to each. The nearest one that is far enough leaves
    about twice ``limit`` rows or a few sampled steps, whichever is more, so a
    short batch of a long listing sorts only a small part of it.
    """
    keys = df.select(*order).orderBy(F.xxhash64(*order)).limit(sampled).collect()
    ordered = sorted(tuple(key) for key in keys)
    ends = [ordered[(1 << i) - 1] for i in range(len(ordered).bit_length())]
    if not ends:
        return df
    key = F.struct(*order)
    within = [key <= F.struct(*[F.lit(value).alias(name) for name, value in zip(order, end)]) for end in ends]
    counts = df.agg(*[F.count_if(inside).alias(f"n{i}") for i, inside in enumerate(within)]).first()
    return next((df.filter(inside) for inside, n in zip(within, counts) if n >= limit), df)


def next_batch(pending: DataFrame, limit: int | None) -> DataFrame:
    """Pending files in (source_filename, path) order with ``pos``, cut by ``limit``.

    None or 0 takes all; N > 0 the first N; N < 0 all but the last |N|. Only
    files near the start of the order are sorted for a short batch.
    """
    order = ["source_filename", "path"]
    if not limit:
        return number_rows(pending, order)
    end = limit if limit > 0 else batch_bound(limit, pending.count())
    return number_rows(up_to(pending, order, end), order).filter(F.col("pos") <= end)


def ledger_totals(pending_count: int, ledger: DataFrame, limit: int | None) -> DataFrame:
    """Pending files of the next run and cumulative processed and failed entries."""
    agg = ledger.agg(
        F.count_if(F.col("status") == PROCESSED).alias("processed"),
        F.count_if(F.col("status") == FAILED).alias("failed"),
    )
    return agg.select(
        F.lit(batch_bound(limit, pending_count)).cast("long").alias("pending"),
        F.col("processed").cast("long"),
        F.col("failed").cast("long"),
    )


def run_totals(ledger: DataFrame) -> DataFrame:
    """Per run: distinct names processed, distinct names failed, and entries."""
    return ledger.groupBy("run_id").agg(
        F.count_distinct(F.when(F.col("status") == PROCESSED, F.col("source_filename"))).alias("processed_names"),
        F.count_distinct(F.when(F.col("status") == FAILED, F.col("source_filename"))).alias("failed_names"),
        F.count(F.lit(1)).alias("entries"),
    )


def failing_files(ledger: DataFrame) -> DataFrame:
    """Names that failed at least once, and whether a success in a later run cleared them."""
    failed = F.col("status") == FAILED
    per = ledger.groupBy("source_filename").agg(
        F.count_if(failed).alias("failures"),
        F.min(F.when(failed, F.col("run_id"))).alias("first_failed_run"),
        F.max(F.when(failed, F.col("run_id"))).alias("last_failed_run"),
        F.max(F.when(F.col("status") == PROCESSED, F.col("run_id"))).alias("_last_ok"),
    )
    cleared = F.coalesce(F.col("_last_ok") > F.col("last_failed_run"), F.lit(False))
    return per.filter(F.col("failures") > 0).select(
        "source_filename", "failures", "first_failed_run", "last_failed_run", cleared.alias("cleared")
    )


def current_status(ledger: DataFrame) -> DataFrame:
    """One row per name: processed if any entry is, attempts, last run and last log time."""
    return ledger.groupBy("source_filename").agg(
        F.when(F.max((F.col("status") == PROCESSED).cast("int")) == 1, F.lit(PROCESSED))
        .otherwise(F.lit(FAILED))
        .alias("status"),
        F.count(F.lit(1)).alias("attempts"),
        F.max("run_id").alias("last_run"),
        F.max("logged_at").alias("last_logged_at"),
    )


def stale_processed(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Files changed after their name was last marked processed."""
    last_ok = (
        ledger.filter(F.col("status") == PROCESSED)
        .groupBy("source_filename")
        .agg(F.max("logged_at").alias("processed_at"))
    )
    joined = hot_key_join(listing, last_ok, ["source_filename"], "inner", ["path"])
    return joined.filter(F.col("modification_time") > F.col("processed_at")).select(
        "path", "source_filename", "modification_time", "processed_at"
    )


def next_run_id(ledger: DataFrame) -> int:
    """One more than the largest run in the ledger, 1 for an empty ledger."""
    top = ledger.agg(F.max("run_id").alias("m")).first().m
    return (top or 0) + 1
