"""Locating the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from notaflow.operators.extract import notes
from notaflow.session import spread
from notaflow.sources.note_files import read_note_files, scan_files


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def scanned_files(spark: SparkSession, folder: str) -> DataFrame:
    """Note files an extraction run considers, spread over the cores by path."""
    files = read_note_files(spark, table_path(folder, "note_files"))
    return spread(scan_files(files), key="path")


def scanned_notes(spark: SparkSession, folder: str, decoder=None) -> DataFrame:
    """Considered files with ``failed`` and the assembled note text (pages from ``decoder`` when given)."""
    return notes(scanned_files(spark, folder), decoder=decoder)
