"""Corpus jobs over a folder of tables: each takes a session and the folder and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notaflow.llm import languages, mixing, neighbours, packing, pages, ranking, repeats, scoring, secrets, simhash
from notaflow.session import materialize, new_work_dir


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources takes of each document, and its source's size and target."""
    sizes = materialize(mixing.sized(_documents(spark, folder)))
    mixed = mixing.with_copies(sizes, mixing.plan_mix(sizes))
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest document id among its near duplicates."""
    found = simhash.near_duplicates(_documents(spark, folder))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def pack_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens, with a checksum of its ids."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(_documents(spark, folder), path)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's predicted language; a quarter of the documents, chosen by id, is held out from training."""
    documents = _documents(spark, folder)
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))
    model = languages.train_languages(documents.filter(~held_out))
    found = languages.with_language(documents.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of each document: counts by form, a checksum of their spans, and all spans with those found by entropy."""
    found = secrets.with_spans(_documents(spark, folder).select("doc_id", "text")).select("doc_id", "secret_spans")
    by_form = F.filter("secret_spans", lambda span: span["rank"] < 3)
    ranks = F.transform("secret_spans", lambda span: span["rank"])
    count = [(F.size(ranks) - F.size(F.array_remove(ranks, rank))).cast("long").alias(f"n_{secrets.KINDS[rank]}") for rank in range(3)]
    return found.select("doc_id", *count, F.sha2(secrets.described(by_form), 256).alias("base_sha256"), secrets.described(F.col("secret_spans")).alias("spans"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors by inner product of every twentieth vector (ids divisible by 20)."""
    return neighbours.nearest(spark.read.parquet(f"{folder}/embeddings.parquet"), "id % 20 = 0")


def cut_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes of each document lie in passages of 200 bytes that also occur elsewhere, and a checksum of the rest."""
    cut = repeats.remove_repeats(_documents(spark, folder).select("doc_id", "text"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, part: total + part["end"] - part["start"])
    return cut.select(
        "doc_id",
        (F.octet_length("kept") + removed).alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document's words are, given the words around them, under a model of all documents."""
    documents = _documents(spark, folder)
    return scoring.with_scores(documents, scoring.train_words(documents))


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page, without what its host's template and its markup put around it."""
    found = pages.with_main_text(spark.read.parquet(f"{folder}/pages.parquet"))
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.char_length("main_text").cast("long").alias("n_chars"))


def rank_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best, from an index of all documents that is stored first."""
    path = new_work_dir(spark, "ranking")
    ranking.index_documents(_documents(spark, folder)).write.parquet(path)
    index = spark.read.schema(ranking.INDEX_SCHEMA).parquet(path)
    return ranking.search(index, spark.read.parquet(f"{folder}/benchmark.parquet"), k=20)
