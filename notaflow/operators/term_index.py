"""A stored search index that takes in new records without being built again.

Every batch of records adds a layer of postings, with the length of the field
they are in and the count they replace. A term that a name has lost stays as a
posting with a count of 0. The statistics of a layer (names and occurrences
per term, occurrences per field) are what it changes in all, so those of the
index are sums over its layers. A search reads the postings of its own terms
and these statistics, nothing else.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notaflow.operators import search as S
from notaflow.sources import manifest

KEYS = ["field", "term", "source_filename"]
POSTINGS_SCHEMA = "term STRING, source_filename STRING, tf BIGINT, length BIGINT, was BIGINT, field STRING"
TERMS_SCHEMA = "field STRING, term STRING, names BIGINT, occurrences BIGINT"
FIELDS_SCHEMA = "field STRING, occurrences BIGINT"


def add_batch(spark: SparkSession, root: str, postings: DataFrame, names: int, replaced: DataFrame | None = None) -> None:
    """Take the ``postings`` of new records into the index under ``root``, creating it if there is none.

    ``replaced`` holds the postings that the index has for those names so far,
    and ``names`` says how many names are new to it. Postings are stored by
    field and sorted by term, so a search reads its field's files and in them
    few row groups; the order by name within a term spreads a common term over
    several files. Readers see the batch once all of it is written.
    """
    found = S.with_lengths(postings)
    if replaced is None:
        layer = found.withColumn("was", F.lit(0).cast("long"))
    else:
        layer = found.join(replaced.select(*KEYS, F.col("tf").alias("was")), KEYS, "full").fillna(0, ["tf", "length", "was"])
    folder = f"{root}/batch-{uuid.uuid4().hex[:12]}"
    layer.repartitionByRange(*KEYS).sortWithinPartitions(*KEYS).write.partitionBy("field").parquet(f"{folder}/postings")
    changes = spark.read.schema(POSTINGS_SCHEMA).parquet(f"{folder}/postings").groupBy("field", "term").agg(
        F.sum((F.col("tf") > 0).cast("long") - (F.col("was") > 0).cast("long")).alias("names"), F.sum(F.col("tf") - F.col("was")).alias("occurrences")
    )
    changes.repartitionByRange("field", "term").sortWithinPartitions("field", "term").write.parquet(f"{folder}/terms")
    terms = spark.read.schema(TERMS_SCHEMA).parquet(f"{folder}/terms")
    terms.groupBy("field").agg(F.sum("occurrences").alias("occurrences")).write.parquet(f"{folder}/fields")
    before = manifest.committed(spark, root)
    manifest.commit(spark, root, {"batches": [*before.get("batches", []), folder], "names": before.get("names", 0) + names})


def _layers(spark: SparkSession, folders: list[str], table: str, schema: str) -> DataFrame:
    parts = [spark.read.schema(schema).parquet(f"{folder}/{table}").withColumn("batch", F.lit(number)) for number, folder in enumerate(folders)]
    return reduce(DataFrame.unionAll, parts)


def read(spark: SparkSession, root: str) -> S.Index:
    """The index under ``root`` as its last complete batch left it."""
    now = manifest.committed(spark, root)
    folders = now["batches"]
    postings = _layers(spark, folders, "postings", POSTINGS_SCHEMA)
    terms = _layers(spark, folders, "terms", TERMS_SCHEMA)
    fields = _layers(spark, folders, "fields", FIELDS_SCHEMA).groupBy("field").agg(F.sum("occurrences").alias("occurrences"))
    if len(folders) > 1:
        latest = postings.groupBy(*KEYS).agg(F.max_by(F.struct("tf", "length"), "batch").alias("last"))
        postings = latest.select(*KEYS, "last.tf", "last.length").filter("tf > 0")
        terms = terms.groupBy("field", "term").agg(F.sum("names").alias("names"), F.sum("occurrences").alias("occurrences")).filter("names > 0")
    return S.Index(postings.select(*KEYS, "tf", "length"), terms.select("field", "term", "names", "occurrences"), fields, now["names"], len(folders) > 1)
