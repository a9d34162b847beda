"""The stored note files: listing, base names and the extraction filter.

Files may come from a Parquet table of (path, modification_time, length,
content) or straight from a folder through Spark's ``binaryFile`` source; both
end up with the same columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FILE_SUFFIX = ".pdf"


def base_name(path: Column) -> Column:
    """Text after the last '/', not percent-decoded."""
    return F.substring_index(path, "/", -1)


def is_note_name(name: Column, suffix: str = FILE_SUFFIX) -> Column:
    """Names an extraction run considers: case-sensitive suffix, not hidden."""
    return name.endswith(F.lit(suffix)) & ~name.startswith(F.lit("."))


def read_note_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a note_files Parquet table."""
    return spark.read.parquet(path)


def read_binary_folder(spark: SparkSession, folder: str, glob: str = "*.pdf") -> DataFrame:
    """Read a folder of files with Spark's binaryFile source, as a note_files table.

    Spark's file listing skips names starting with '_' or '.', and zero-byte
    files; pass a table of paths when those must be seen.
    """
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "false")
        .load(folder)
        .select(
            "path",
            F.col("modificationTime").alias("modification_time"),
            "length",
            "content",
        )
    )


def scan_files(files: DataFrame) -> DataFrame:
    """The files an extraction run would consider, with base names."""
    named = files.withColumn("source_filename", base_name(F.col("path")))
    return named.filter(is_note_name(F.col("source_filename")))


def scan_listing(files: DataFrame) -> DataFrame:
    """``scan_files`` without the content column."""
    return scan_files(files).select("path", "source_filename", "length", "modification_time")
