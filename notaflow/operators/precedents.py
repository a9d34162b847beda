"""Published records whose requested items are most like those of a note.

Every note asks a question of its own, so most postings must stay unread. Two
things see to that. Records that request exactly the same items always score
the same; they are stored as one text with its names. And postings are stored
by level, that is by how much they can add to a score, with the bounds of each
level in a small table. From these bounds alone follows a score that enough
names reach for certain, and hence which postings can still lead to one of the
best. The others are skipped when a task searches its block of texts.

A text below that score may be read in part only, but then it isn't among the
best anyway; those among the best are read in full.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from notaflow.functions.text import analyze
from notaflow.operators import search as S
from notaflow.operators.blocks import best_names
from notaflow.operators.skew import hot_key_join
from notaflow.session import materialize

FIELD = "objeto"
QUERY_TERMS = 3
#: Levels for each unit of what a term can add before its weight, which is below 2.2.
LEVELS = 32
DECIMALS = 6

POSTINGS_SCHEMA = "term STRING, level INT, text STRING, impact DOUBLE"
BOUNDS_SCHEMA = "term STRING, level INT, least DOUBLE, most DOUBLE, texts BIGINT, names BIGINT"
NAMES_SCHEMA = "text STRING, source_filename STRING, desfecho STRING"


class Precedents(NamedTuple):
    postings: DataFrame  # one row per term of each text; a text goes by the first of its names
    bounds: DataFrame  # one row per term and level
    names: DataFrame  # the names of each text, with their outcomes
    size: int  # published names, with or without requested items


def store(published: DataFrame, current: DataFrame, path: str) -> None:
    """Write the index of ``published`` (source_filename, objeto) under ``path``; ``current`` has one outcome per name."""
    spark = published.sparkSession
    size = published.filter("source_filename IS NOT NULL").agg(F.count_distinct("source_filename").alias("size"))
    size.write.parquet(f"{path}/size")
    total = spark.read.parquet(f"{path}/size").first()["size"]
    index = S.index_of(S.build_postings(published, (FIELD,)), total)
    postings = materialize(index.postings)
    # two independent hashes over the counted terms tell texts apart without gathering them
    counted = F.xxhash64("term", "tf")
    alike = postings.groupBy("source_filename").agg(F.sum(counted.cast("decimal(38,0)")).alias("a"), F.bit_xor(F.xxhash64("tf", "term")).alias("b"))
    first = alike.groupBy("a", "b").agg(F.min("source_filename").alias("text"), F.count(F.lit(1)).alias("names"))
    named = alike.join(first, ["a", "b"]).select("text", "source_filename", "names")
    named.drop("names").join(current, "source_filename", "left").repartitionByRange("text", "source_filename").write.parquet(f"{path}/names")
    texts = named.filter("text = source_filename").select("text", "names")
    average = postings.agg(F.sum("tf") / F.lit(float(max(total, 1)))).first()[0]
    impact = S.impact(F.col("tf"), F.col("length"), F.lit(average))
    levelled = postings.withColumnRenamed("source_filename", "text").join(texts, "text").withColumn("impact", impact).withColumn("level", F.floor(F.col("impact") * LEVELS).cast("int"))
    order = ["term", "level", "text"]
    levelled.select(*order, "impact", "names").repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(f"{path}/postings")
    bounds = spark.read.schema(POSTINGS_SCHEMA + ", names BIGINT").parquet(f"{path}/postings").groupBy("term", "level").agg(
        F.min("impact").alias("least"), F.max("impact").alias("most"), F.count(F.lit(1)).alias("texts"), F.sum("names").alias("names")
    )
    bounds.write.parquet(f"{path}/bounds")


def read(spark: SparkSession, path: str) -> Precedents:
    tables = [spark.read.schema(schema).parquet(f"{path}/{name}") for name, schema in (("postings", POSTINGS_SCHEMA), ("bounds", BOUNDS_SCHEMA), ("names", NAMES_SCHEMA))]
    return Precedents(*tables, spark.read.parquet(f"{path}/size").first()["size"])


def queries(notes: DataFrame, index: Precedents, k: int) -> DataFrame:
    """(items, term, idf, top, sure): the rarest published terms of each distinct ``objeto``.

    ``top`` is the most that the term adds before its weight, ``sure`` what it
    adds to more than ``k`` names at least (0 if fewer have it).
    """
    falling = Window.partitionBy("term").orderBy(F.desc("level"))
    reached = index.bounds.withColumn("reached", F.sum("names").over(falling))
    terms = reached.groupBy("term").agg(
        F.sum("names").alias("names"), F.max("most").alias("top"), F.coalesce(F.max(F.when(F.col("reached") > k, F.col("least"))), F.lit(0.0)).alias("sure")
    )
    items = notes.select(F.col(FIELD).alias("items")).filter("items IS NOT NULL").distinct()
    asked = items.select("items", F.explode(F.array_distinct(analyze(F.col("items")))).alias("term")).join(terms, "term")
    place = F.row_number().over(Window.partitionBy("items").orderBy("names", "term"))
    return asked.withColumn("place", place).filter(F.col("place") <= QUERY_TERMS).select("items", "term", S.idf(F.col("names"), index.size).alias("idf"), "top", "sure")


def needed_levels(asked: DataFrame, bounds: DataFrame) -> DataFrame:
    """(query, term, idf, level, texts, needed): whether a level can hold a name among the best of a query.

    A name found in a level adds at most the level's bound, and the other terms
    at most their tops. Scores that differ by less than half a unit of the last
    decimal may be equal once rounded.
    """
    whole = Window.partitionBy("query")
    weighed = asked.withColumns({"beat": F.max(F.col("idf") * F.col("sure")).over(whole), "all": F.sum(F.col("idf") * F.col("top")).over(whole)})
    within = F.col("all") - F.col("idf") * F.col("top") + F.col("idf") * F.col("most")
    return weighed.join(bounds, "term").select("query", "term", "idf", "level", "texts", (within >= F.col("beat") - 10.0**-DECIMALS).alias("needed"))


def _best(rows: DataFrame, by: list, order: list, k: int) -> DataFrame:
    return rows.withColumn("_place", F.row_number().over(Window.partitionBy(*by).orderBy(*order))).filter(F.col("_place") <= k).drop("_place")


def search(notes: DataFrame, index: Precedents, k: int) -> DataFrame:
    """(path, rank, precedent, score, desfecho): the ``k`` best names for each of ``notes``, which have path, source_filename and objeto.

    Notes that ask for the same three terms are answered together, with one
    name more than wanted, since a note's own name doesn't count.
    """
    asked = materialize(queries(notes, index, k))
    chosen = asked.groupBy("items").agg(F.sort_array(F.collect_list("term")).alias("terms"), F.max(F.col("idf") * F.col("sure")).alias("beat"))
    by_items = materialize(chosen.withColumn("query", F.array_join("terms", " ")))
    distinct = by_items.groupBy("query").agg(F.first("terms").alias("terms"), F.max("beat").alias("beat"))
    wanted = materialize(asked.select("term", "idf").distinct())
    postings = index.postings.join(wanted, "term").select(F.lit(FIELD).alias("field"), "term", F.col("text").alias("source_filename"), (F.col("idf") * F.col("impact")).alias("gain"))
    answers = distinct.agg((F.count(F.lit(1)) * (k + 1)).alias("answers"))
    sizes = index.bounds.join(wanted, "term").agg(F.sum("texts").alias("postings")).crossJoin(answers).withColumn("field", F.lit(FIELD))
    found = best_names(distinct.select(F.col("query").alias("qkey"), F.lit(FIELD).alias("field"), "terms", F.lit(k + 1).alias("k"), "beat"), postings, sizes, DECIMALS)
    scores = found.select(F.col("qkey").alias("query"), F.col("source_filename").alias("text"), "score")
    falling: list[Column] = [F.desc("score")]
    # the best k + 1 names belong to the best k + 1 texts, each ranked by its first name
    texts = materialize(_best(scores, ["query"], [*falling, F.col("text")], k + 1))
    names = _best(index.names.join(texts.select("text").distinct(), "text", "left_semi"), ["text"], [F.col("source_filename")], k + 1)
    found = _best(texts.join(names, "text"), ["query"], [*falling, F.col("source_filename")], k + 1)
    entry = F.struct((-F.col("score")).alias("order"), F.col("source_filename").alias("precedent"), "score", "desfecho")
    answers = found.groupBy("query").agg(F.sort_array(F.collect_list(entry)).alias("found"))  # at most k + 1 each
    by_items = by_items.join(answers, "query").select(F.col("items").alias(FIELD), "found")
    answered = hot_key_join(notes, by_items, [FIELD], "inner", ["path"])
    others = F.slice(F.filter("found", lambda name: ~name["precedent"].eqNullSafe(F.col("source_filename"))), 1, k)
    ranked = answered.select("path", F.posexplode(others).alias("place", "name"))
    return ranked.select("path", (F.col("place") + 1).alias("rank"), "name.precedent", "name.score", "name.desfecho")


def postings_read(notes: DataFrame, index: Precedents, k: int) -> DataFrame:
    """(query, postings, read): how many postings the terms of each query have, and how many of them a search reads at most."""
    asked = queries(notes, index, k)
    by_items = asked.groupBy("items").agg(F.array_join(F.sort_array(F.collect_list("term")), " ").alias("query"))
    levels = needed_levels(asked.join(by_items, "items").drop("items").distinct(), index.bounds)
    return levels.groupBy("query").agg(F.sum("texts").alias("postings"), F.sum(F.when(F.col("needed"), F.col("texts")).otherwise(0)).alias("read"))
