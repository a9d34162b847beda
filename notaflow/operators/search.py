"""Exact lookups and ranked text search over published records.

Text is analysed the same way for records and queries: NFC normalisation,
lower case, then maximal runs of letters and digits. The inverted index is a
``postings`` table of (field, term, source_filename, tf) and ranking is BM25
with k1 = 1.2 and b = 0.75.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from notaflow.functions.stemming import light_stem
from notaflow.functions.text import analyze
from notaflow.schema import SEARCH_FIELDS
from notaflow.operators.blocks import best_names
from notaflow.operators.skew import hot_keys, join_split
from notaflow.session import materialize

K1 = 1.2
B = 0.75
DEFAULT_K = 10
# A query asked more often than this is spread over several join tasks,
# one more per this many requests.
REQUESTS_PER_SALT = 100_000
# A query term with more postings than this has them spread over several join
# keys when scored, one more per this many postings.
POSTINGS_PER_TASK = 1_000_000

# Serving field name -> published column holding its text.
_SOURCE_COLUMN = {"assunto": "Assunto"}


def filter_serving(
    serving: DataFrame,
    equals: dict | None = None,
    date_from: str | None = None,
    date_to: str | None = None,
) -> DataFrame:
    """Rows whose given columns equal one of the given values and whose date is in range.

    Comparisons are exact; a null never matches. A given bound excludes rows
    without a date.
    """
    out = serving
    for column, wanted in (equals or {}).items():
        values = list(wanted) if isinstance(wanted, (list, tuple, set)) else [wanted]
        out = out.filter(F.col(column).isin(values))
    if date_from is not None:
        out = out.filter(F.col("data_do_envio") >= F.to_date(F.lit(date_from)))
    if date_to is not None:
        out = out.filter(F.col("data_do_envio") <= F.to_date(F.lit(date_to)))
    return out


def build_postings(published: DataFrame, fields: tuple[str, ...] = SEARCH_FIELDS) -> DataFrame:
    """Term counts per (field, term, file name), summed over all records of a name."""
    docs = published.filter(F.col("source_filename").isNotNull()).select(
        "source_filename", *[F.col(_SOURCE_COLUMN.get(f, f)).alias(f) for f in fields]
    )
    long = docs.unpivot("source_filename", list(fields), "field", "text")
    terms = long.select("field", "source_filename", F.explode(analyze(F.col("text"))).alias("term"))
    return terms.groupBy("field", "term", "source_filename").agg(F.count(F.lit(1)).alias("tf"))


def query_terms(query) -> "F.Column":
    """Distinct analysed terms of a query, sorted."""
    return F.array_sort(F.array_distinct(analyze(query)))


def stemmed_terms(terms, stop_words: list[str]) -> "F.Column":
    """Terms without stop words, each reduced to its Portuguese light stem."""
    kept = F.filter(terms, lambda t: ~t.isin(stop_words))
    return F.transform(kept, light_stem)


def stemmed_query_terms(query, stop_words: list[str]) -> "F.Column":
    """Distinct stems of a query's non-stop-word terms, sorted."""
    return F.array_sort(F.array_distinct(stemmed_terms(analyze(query), stop_words)))


def stemmed_postings(postings: DataFrame, stop_words: list[str]) -> DataFrame:
    """Postings over stems: stop words dropped, term counts of words sharing a stem summed.

    Stemming is a column expression over the postings rows; the sum is a
    partial aggregation, so no term's rows meet in one task before the shuffle.
    """
    kept = postings.filter(~F.col("term").isin(stop_words))
    stems = kept.select("field", light_stem(F.col("term")).alias("term"), "source_filename", "tf")
    return stems.groupBy("field", "term", "source_filename").agg(F.sum("tf").cast("long").alias("tf"))


class Index(NamedTuple):
    """A collection that can be searched: its postings, and the statistics that scores need."""

    postings: DataFrame  # (field, term, source_filename, tf, length), length being all terms of that name's field
    terms: DataFrame  # (field, term, names, occurrences)
    fields: DataFrame  # (field, occurrences), one row per text field
    names: int  # names in the collection, with or without text
    layered: bool = False  # postings come from several batches, of which the latest counts


def with_lengths(postings: DataFrame) -> DataFrame:
    """``postings`` with ``length``, the number of terms in that field of that name."""
    return postings.withColumn("length", F.sum("tf").over(Window.partitionBy("field", "source_filename")).cast("long"))


def index_of(postings: DataFrame, names: int) -> Index:
    """An index over bare postings, whose statistics are counted whenever they are needed."""
    terms = postings.groupBy("field", "term").agg(F.count(F.lit(1)).alias("names"), F.sum("tf").alias("occurrences"))
    return Index(with_lengths(postings), terms, postings.groupBy("field").agg(F.sum("tf").alias("occurrences")), names)


def idf(names: Column, total: int) -> Column:
    """Weight of a term that ``names`` of ``total`` names have."""
    return F.log(1 + (F.lit(float(total)) - names + 0.5) / (names + 0.5))


def impact(tf: Column, length: Column, average: Column) -> Column:
    """What a term adds to a score, before its weight."""
    return tf * (K1 + 1) / (tf + K1 * (1 - B + B * length / average))


def with_postings(wanted: DataFrame, index: Index) -> DataFrame:
    """The postings of each wanted (field, term), with ``gain``, what they add to a score.

    Only postings of these terms are read; how many names have a term and how
    long a field is on average come from the index's statistics.

    The postings of a common term (one in a third of the records, say) are
    spread over several join keys by record name, with the wanted terms copied
    to each, so no task holds all of that term's postings.
    """
    average = F.broadcast(index.fields.select("field", (F.col("occurrences") / F.lit(float(index.names))).alias("average")))  # one row per text field
    keys = ["field", "term"]
    known = materialize(wanted.join(index.terms.drop("occurrences"), keys).join(average, "field"))
    weighted = known.withColumn("idf", idf(F.col("names"), index.names)).drop("names")
    hits = index.postings
    if index.layered:  # merge the layers of the wanted terms only
        hits = hits.join(known.select(*keys).distinct(), keys, "left_semi")
    hot_terms = hot_keys(known.select(*keys, "names").distinct(), keys, "names", POSTINGS_PER_TASK)
    if hot_terms.isEmpty():
        found = hits.join(weighted, keys)
    else:
        found = join_split(hits, weighted, keys, "inner", hot_terms, ["source_filename"])
    gain = F.col("idf") * impact(F.col("tf"), F.col("length"), F.col("average"))
    return found.select(*wanted.columns, "source_filename", gain.alias("gain"))


def score_queries(queries: DataFrame, index: Index) -> DataFrame:
    """BM25 score of every name matching each query, for few queries.

    ``queries`` has (qkey, field, term), one row per distinct query term.
    """
    scores = with_postings(queries, index).groupBy("qkey", "field", "source_filename").agg(F.sum("gain").alias("score"))
    return scores.filter(F.col("score") > 0)


def best_answers(queries: DataFrame, index: Index) -> DataFrame:
    """The best ``k`` names of each query by BM25 score, then name, with their rank.

    ``queries`` has (qkey, field, terms, k). Their matches are counted block by
    block, so only the best of each block become rows.
    """
    terms = materialize(queries.select("field", F.explode("terms").alias("term")).distinct())
    names = terms.join(index.terms, ["field", "term"]).groupBy("field").agg(F.sum("names").alias("postings"))
    answers = queries.groupBy("field").agg(F.sum(F.least(F.col("k").cast("long"), F.lit(index.names))).alias("answers"))
    found = best_names(queries.withColumn("beat", F.lit(0.0)), with_postings(terms, index), answers.join(names, "field"))
    order = Window.partitionBy("qkey", "field").orderBy(F.desc("score"), F.asc("source_filename"))
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= F.col("k")).drop("k")


def count_names(published: DataFrame) -> int:
    """Number of distinct non-null file names, the N of BM25."""
    return published.filter(F.col("source_filename").isNotNull()).select("source_filename").distinct().count()


def search(index: Index, field: str, query: str, k: int = DEFAULT_K, terms_of=query_terms) -> DataFrame:
    """Top ``k`` names for one query on one field: (rank, source_filename, score).

    ``terms_of`` turns the query text into its array of distinct terms, with
    the same analysis that built the index.
    """
    spark = index.postings.sparkSession
    if k is None:
        k = DEFAULT_K
    terms = terms_of(F.lit(query))
    q = spark.range(1).select(F.lit("q").alias("qkey"), F.lit(field).alias("field"), F.explode(terms).alias("term"))
    if k <= 0:
        q = q.limit(0)
    scores = score_queries(q, index._replace(postings=index.postings.filter(F.col("field") == field)))
    top = scores.orderBy(F.desc("score"), F.asc("source_filename")).limit(max(k, 0))
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("score"), F.asc("source_filename"))))
    return ranked.select(F.col("rank").cast("int").alias("rank"), "source_filename", "score")


def answerable(requests: DataFrame, fields: tuple[str, ...] = SEARCH_FIELDS) -> DataFrame:
    """Requests with a known field, k null (10) or positive, and at least one term; adds qkey and k."""
    terms = query_terms(F.col("query"))
    ok = requests.select(
        "request_id",
        "field",
        terms.alias("terms"),
        F.coalesce(F.col("k"), F.lit(DEFAULT_K)).alias("k"),
    ).filter(F.col("field").isin(list(fields)) & (F.col("k") > 0) & (F.size("terms") > 0))
    return ok.withColumn("qkey", F.array_join("terms", " "))


def answer_requests(requests: DataFrame, index: Index) -> DataFrame:
    """Top-k answers of every answerable request: (request_id, rank, source_filename, score).

    Each distinct (field, terms) query is scored once and ranked up to the
    largest k asked for it; requests then take their own first k rows.
    """
    # requests are re-read rather than stored: analysing short queries costs less than writing the log
    ok = answerable(requests)
    distinct_q = materialize(
        ok.groupBy("qkey", "field").agg(
            F.max("k").alias("k"), F.first("terms").alias("terms"), F.count(F.lit(1)).alias("asked")
        )
    )
    ranked = best_answers(distinct_q.drop("asked"), index)
    return join_answers(ok, ranked, hot_queries(distinct_q)).select(
        "request_id", F.col("rank").cast("int").alias("rank"), "source_filename", "score"
    )


def hot_queries(distinct_q: DataFrame, per_salt: int = REQUESTS_PER_SALT, max_salts: int | None = None) -> DataFrame:
    """Queries asked more than ``per_salt`` times, with the number of join keys to split their requests over.

    At most (all requests / ``per_salt``) queries can qualify, which bounds
    this table however large the log grows.
    """
    return hot_keys(distinct_q, ["qkey", "field"], "asked", per_salt, max_salts)


def join_answers(ok: DataFrame, ranked: DataFrame, hot: DataFrame) -> DataFrame:
    """Each request's own first k ranked rows.

    A hot query's requests are split over several join keys by request id,
    and its ranked rows (at most k) are copied to each of them, so no task
    receives all requests of a query asked by a large share of users.
    """
    reqs = ok.select("request_id", "qkey", "field", F.col("k").alias("want"))
    answers = join_split(reqs, ranked, ["qkey", "field"], "inner", hot, ["request_id"])
    return answers.filter(F.col("rank") <= F.col("want"))


def query_counts(requests: DataFrame) -> DataFrame:
    """Requests per field (null kept) and analysed query text."""
    terms = F.array_join(analyze(F.col("query")), " ")
    return requests.groupBy("field", terms.alias("terms")).agg(F.count(F.lit(1)).alias("requests"))


def for_best_only(requests: DataFrame) -> DataFrame:
    """``requests`` that want one name at most, which is enough to tell whether they have an answer."""
    return requests.withColumn("k", F.least(F.coalesce(F.col("k"), F.lit(DEFAULT_K)), F.lit(1)))


def unanswered(requests: DataFrame, answers: DataFrame) -> DataFrame:
    """Requests without any answer row, as given."""
    answered = answers.select("request_id").distinct()
    return requests.join(answered, "request_id", "left_anti").select("request_id", "field", "query", "k")
