"""Merging a run's records into the current record table, one row per file name.

The table is a base and the changes since. A run adds its records as one more
change and leaves everything else as it is; a reader takes the latest change of
a name before its row in the base. Once the changes come to ``REWRITE`` of the
base, both are written anew as one base, so in the long run a record is
rewritten at most ``1 / REWRITE`` times for each one that changes. A manifest
names the parts that count, and a run that stops halfway changes nothing.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notaflow.schema import RECORD_COLUMNS, RECORD_SCHEMA
from notaflow.sources import manifest

#: Share of the base that changes may reach before all is written anew.
REWRITE = 0.25
#: Changes of more runs than this are written anew as one change.
CHANGES = 32


def latest_per_name(records: DataFrame, order: list[str]) -> DataFrame:
    """One record per name: the one greatest in ``order`` (partial-aggregated ``max_by``)."""
    best = records.groupBy("source_filename").agg(
        F.max_by(F.struct(*RECORD_COLUMNS), F.struct(*order)).alias("r")
    )
    return best.select(*[F.col(f"r.{c}").alias(c) for c in RECORD_COLUMNS])


def _write(records: DataFrame, path: str) -> dict:
    """Store a part of the table; tells its folder and how many rows it has."""
    folder = f"{path}/part-{uuid.uuid4().hex[:12]}"
    records.select(*RECORD_COLUMNS).write.parquet(folder)
    return {"folder": folder, "rows": records.sparkSession.read.schema(RECORD_SCHEMA).parquet(folder).count()}


def _changes(spark: SparkSession, parts: list[dict]) -> DataFrame:
    """The latest change of every changed name."""
    layers = [spark.read.schema(RECORD_SCHEMA).parquet(part["folder"]).withColumn("_run", F.lit(run)) for run, part in enumerate(parts)]
    return layers[0].drop("_run") if len(layers) == 1 else latest_per_name(reduce(DataFrame.unionAll, layers), ["_run"])


def _read(spark: SparkSession, now: dict) -> DataFrame:
    base = spark.read.schema(RECORD_SCHEMA).parquet(now["base"]["folder"])
    if not now["changes"]:
        return base
    changed = _changes(spark, now["changes"])
    return base.join(changed.select("source_filename"), "source_filename", "left_anti").unionByName(changed)


def store_current(records: DataFrame, path: str) -> None:
    """Write a one-row-per-name record table as the current table."""
    manifest.commit(records.sparkSession, path, {"base": _write(records, path), "changes": []})


def read_current(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, manifest.committed(spark, path))


def merge_into(spark: SparkSession, new: DataFrame, path: str) -> None:
    """Replace the rows of ``new``'s names in the current table and add its new names.

    ``new`` must hold one row per name.
    """
    before = manifest.committed(spark, path)
    now = {"base": before["base"], "changes": [*before["changes"], _write(new, path)]}
    if sum(part["rows"] for part in now["changes"]) > now["base"]["rows"] * REWRITE:
        now = {"base": _write(_read(spark, now), path), "changes": []}
    elif len(now["changes"]) > CHANGES:
        now["changes"] = [_write(_changes(spark, now["changes"]), path)]
    manifest.commit(spark, path, now)
