"""Readers for the files an earlier, single-machine extraction tool left behind.

That tool kept its state as one JSON checkpoint, ``{"processed": [names],
"failed": [names]}``, and wrote its records as one indented JSON array per
file. These readers turn both into this library's tables, so a collection
can move over without extracting it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notaflow.operators.ledger import empty_ledger, path_exists
from notaflow.schema import FAILED, LEDGER_SCHEMA, PROCESSED, RECORD_COLUMNS, RECORD_KEYS
from notaflow.sources.records import ANY_LENGTH

# Run number given to entries carried over from a checkpoint, which records no runs.
CARRIED_RUN = 0


def read_checkpoint(spark: SparkSession, path: str, run_id: int = CARRIED_RUN) -> DataFrame:
    """Ledger entries from a checkpoint file: one per listed name, repeats kept.

    A missing checkpoint is an empty ledger, as it was for the tool itself.
    Failures were appended once per attempt, so a name may be listed often.
    """
    if not path_exists(spark, path):
        return empty_ledger(spark)
    state = spark.read.schema("processed ARRAY<STRING>, failed ARRAY<STRING>").option("multiLine", "true").option(
        "mode", "FAILFAST"
    ).options(**ANY_LENGTH).json(path)
    entries = state.select(F.explode("processed").alias("source_filename"), F.lit(PROCESSED).alias("status")).unionByName(
        state.select(F.explode("failed").alias("source_filename"), F.lit(FAILED).alias("status"))
    )
    return entries.select(
        "source_filename",
        "status",
        F.lit(run_id).cast("long").alias("run_id"),
        F.lit(None).cast("timestamp").alias("logged_at"),
    ).select(*LEDGER_SCHEMA.fieldNames())


def read_record_arrays(spark: SparkSession, path: str) -> DataFrame:
    """Records from files that each hold one JSON array of record objects.

    Spark's reader splits each array into rows. Keys match exactly, a
    missing key is null and extra keys are dropped; a value that is not a
    string (a list, say) is kept as its JSON text. A truncated file fails the
    read instead of turning into an empty row.
    """
    schema = ", ".join(f"`{k}` STRING" for k in RECORD_KEYS)
    records = spark.read.schema(schema).option("multiLine", "true").options(mode="FAILFAST", **ANY_LENGTH).json(path)
    return records.select(*[F.col(f"`{k}`").alias(c) for k, c in zip(RECORD_KEYS, RECORD_COLUMNS)])
