"""Session-level helpers: where jobs keep their state, and input parallelism."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
WORK_KEY = "notaflow.work.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the session names none, a folder under the SQL warehouse is used and
    registered as the checkpoint folder, so ``DataFrame.checkpoint`` works.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if not spark.sparkContext.master.startswith("local") and warehouse.startswith(("file:", "/")):
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder that all executors share")
        root = warehouse.rstrip("/") + "/_checkpoints"
        spark.conf.set(CHECKPOINT_KEY, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_root(spark: SparkSession) -> str:
    """Folder for tables that jobs write: ``notaflow.work.dir``, else under the checkpoint folder."""
    root = spark.conf.get(WORK_KEY, None)
    if root:
        return root.rstrip("/")
    return checkpoint_root(spark).rstrip("/") + "/notaflow"


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder name for one run of a job."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the checkpoint folder, with its lineage cut.

    Used where a plan would otherwise recompute the same input for several
    branches; a lost executor re-reads the stored copy instead of replaying
    the plan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def spread(df: DataFrame, key: str | None = None, min_partitions: int | None = None, source: DataFrame | None = None) -> DataFrame:
    """Repartition (by ``key`` when given) if the input has fewer partitions than cores.

    Large inputs already arrive in many splits and pass through untouched; a
    small table stored as one row group would otherwise put all the regex
    work of a query on a single core. ``source`` is the table ``df`` was made
    from; asking that for its partitions runs no joins.
    """
    spark = df.sparkSession
    target = min_partitions or spark.sparkContext.defaultParallelism
    if (source or df).rdd.getNumPartitions() < target:
        return df.repartition(target, key) if key else df.repartition(target)
    return df
