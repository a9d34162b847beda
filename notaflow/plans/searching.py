"""Search jobs: the term index of published records, ranked search and request logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notaflow.functions.stemming import portuguese_stop_words
from notaflow.operators import outcomes, precedents
from notaflow.operators import search as S
from notaflow.operators import term_index as TI
from notaflow.plans.extraction import extract_records
from notaflow.plans.merging import new_run
from notaflow.plans.publishing import _published, dedupe_records, load_serving_job, read_serving
from notaflow.plans.tables import read_table
from notaflow.schema import RECORD_SCHEMA
from notaflow.session import materialize, new_work_dir

DEFAULT_FIELD = "inteiro_teor"
DEFAULT_QUERY = "insulina"


def build_postings(spark: SparkSession, folder: str) -> DataFrame:
    """(field, term, source_filename, tf) over the seven text fields of published records."""
    return S.build_postings(_published(spark, folder, keep=()))


def build_index(spark: SparkSession, folder: str, out: str, stop_words: list[str] | None = None) -> None:
    """Store the search index of the published records under ``out``, for any number of later searches.

    The record lines are parsed a single time: the postings and the number of
    names both come from a stored copy of the published records. With
    ``stop_words`` the index is over Portuguese light stems of the words that
    are not stop words.
    """
    _published(spark, folder, keep=()).write.mode("overwrite").parquet(f"{out}/published")
    published = spark.read.parquet(f"{out}/published")
    postings = S.build_postings(published)
    if stop_words is not None:
        postings = S.stemmed_postings(postings, stop_words)
    TI.add_batch(spark, out, postings, S.count_names(published))


def stored_index(spark: SparkSession, folder: str, index: str | None = None, stop_words: list[str] | None = None) -> S.Index:
    """The given stored index, or one that is built now."""
    if index is None:
        index = new_work_dir(spark, "index")
        build_index(spark, folder, index, stop_words)
    return TI.read(spark, index)


def search_text(
    spark: SparkSession,
    folder: str,
    field: str = DEFAULT_FIELD,
    query: str = DEFAULT_QUERY,
    k: int = S.DEFAULT_K,
    index: str | None = None,
) -> DataFrame:
    """Top-k published names for one query on one field, by BM25; ``index`` names an index stored by ``build_index``."""
    return S.search(stored_index(spark, folder, index), field, query, k)


def search_text_stemmed(
    spark: SparkSession,
    folder: str,
    field: str = DEFAULT_FIELD,
    query: str = DEFAULT_QUERY,
    k: int = S.DEFAULT_K,
    stop_words: list[str] | None = None,
) -> DataFrame:
    """Top-k published names for one query on one field, by BM25 over Portuguese stems.

    Records and query are analysed alike: NFC, lower case, letter-and-digit
    runs, stop words dropped (Spark ML's Portuguese list by default), then
    the light stem of each word, so singular and plural or feminine and
    masculine forms find each other. Field lengths count the kept words.
    """
    stop = portuguese_stop_words() if stop_words is None else list(stop_words)
    return S.search(stored_index(spark, folder, None, stop), field, query, k, lambda q: S.stemmed_query_terms(q, stop))


def answer_search_requests(spark: SparkSession, folder: str, index: str | None = None) -> DataFrame:
    """Ranked answers for every logged search request on a known text field."""
    return S.answer_requests(read_table(spark, folder, "search_requests"), stored_index(spark, folder, index))


def unanswered_requests(spark: SparkSession, folder: str, index: str | None = None) -> DataFrame:
    """Logged requests that got no result (unknown field, no terms, bad k or no match)."""
    requests = read_table(spark, folder, "search_requests")
    return S.unanswered(requests, S.answer_requests(S.for_best_only(requests), stored_index(spark, folder, index)))


def search_query_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How often each analysed query was asked per field."""
    return S.query_counts(read_table(spark, folder, "search_requests"))


def refresh_search_index(spark: SparkSession, folder: str, index: str | None = None) -> DataFrame:
    """Names and occurrences per field and term, after a stored index took in a new extraction run.

    The index first covers the current record of every name. Then one run
    extracts files; its records replace those of the same names. Only these
    two sets of records are analysed for the update. ``index`` names the
    folder to store the index in.
    """
    index = index or new_work_dir(spark, "index")
    state = f"{index}/run"
    dedupe_records(spark, folder).write.parquet(f"{state}/current")
    current = spark.read.schema(RECORD_SCHEMA).parquet(f"{state}/current")
    TI.add_batch(spark, index, S.build_postings(current), current.count())
    latest, _ = new_run(spark, folder, state)
    latest.write.parquet(f"{state}/new")
    new = spark.read.schema(RECORD_SCHEMA).parquet(f"{state}/new")
    replaced = current.join(new.select("source_filename"), "source_filename", "left_semi")
    TI.add_batch(spark, index, S.build_postings(new), new.count() - replaced.count(), S.build_postings(replaced))
    return TI.read(spark, index).terms


def request_outcomes(spark: SparkSession, folder: str, index: str | None = None) -> DataFrame:
    """How the records that match each logged request were decided: rows, first and last date per outcome.

    ``index`` names row sets stored by ``outcomes.store_row_sets``; without it
    the published records are loaded and indexed first.
    """
    if index is None:
        root = new_work_dir(spark, "outcomes")
        load_serving_job(spark, _published(spark, folder, keep=()), f"{root}/serving")
        index = f"{root}/rows"
        outcomes.store_row_sets(read_serving(spark, f"{root}/serving"), index)
    return outcomes.outcomes_per_request(read_table(spark, folder, "search_requests"), outcomes.read_row_sets(spark, index))


def find_precedents(spark: SparkSession, folder: str, k: int = 5, index: str | None = None) -> DataFrame:
    """The ``k`` published names whose requested items are most like those of each extracted note, with their outcomes.

    ``index`` names an index stored by ``precedents.store``; without it one is
    stored first.
    """
    if index is None:
        index = new_work_dir(spark, "precedents")
        published = _published(spark, folder, keep=()).select("source_filename", "objeto")
        precedents.store(published, dedupe_records(spark, folder).select("source_filename", "desfecho"), index)
    notes = materialize(extract_records(spark, folder).select("path", "source_filename", "objeto"))
    return precedents.search(notes, precedents.read(spark, index), k)
