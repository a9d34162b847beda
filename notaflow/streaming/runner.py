"""Running a file stream through a per-micro-batch function, checkpointed.

Every sink here is a folder partitioned by ``batch_id`` and written with
dynamic partition overwrite. When a micro-batch is replayed after a stop, its
own partition is replaced, so restarts neither lose nor repeat rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BATCH_COL = "batch_id"


def file_stream(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """Parquet files arriving under the folder ``path`` as a stream.

    When ``path`` names a single file, the stream watches its folder for
    files of that name only.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if not is_directory(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def write_batch_partition(df: DataFrame, path: str) -> None:
    """Replace this micro-batch's partition of ``path`` (``df`` carries ``batch_id``)."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COL)
        .parquet(path)
    )


def run_until_drained(
    stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str, name: str | None = None
) -> None:
    """Process everything available now in micro-batches, then stop.

    Started again with the same checkpoint, the query resumes after the last
    committed micro-batch.
    """
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def read_state(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A sink folder written per micro-batch, read with ``schema``; no rows before the first one."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)
