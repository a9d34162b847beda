"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept, and its result
is written as a table before the next one begins, so a lost executor costs at
most one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from notaflow.llm import languages, mixing, packing, secrets, simhash
from notaflow.session import new_work_dir

#: Bytes of text that packing tokenizes at once: little, since executors still hold memory from the earlier stages.
PACKED_AT_ONCE = 2 << 20
#: Words whose token ids each packing process remembers, for the same reason.
PACKED_WORDS = 150_000


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language: null texts and texts without a letter."""
    return languages.drop_undetermined(docs, languages.train_languages(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints are linked by at most 4 differing bits."""
    return simhash.one_of_each(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace keys, tokens and passwords in the texts by a mark; every document stays."""
    return secrets.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until every source has its share of the words."""
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents' token ids into training sequences of 2,048."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(docs, tokenizer, text_bytes=PACKED_AT_ONCE, kept_words=PACKED_WORDS)


STAGES = [
    ("language identification", identify_languages),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each one's result stored and read again; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
