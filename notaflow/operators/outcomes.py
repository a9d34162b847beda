"""How the records that match a search were decided, from stored sets of rows.

Rows of the collection are numbered in buckets of 32,768. For every term the
index keeps, per bucket and outcome, which rows have it (two bytes each) and
their first and last date. A search unites the sets of its terms: rows that
have several of them count once, and no row is looked up.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notaflow.functions.text import analyze
from notaflow.operators.blocks import dealt, numbered, term_numbers
from notaflow.operators.search import answerable, hot_queries
from notaflow.operators.skew import join_split
from notaflow.schema import SEARCH_FIELDS
from notaflow.session import materialize

ROW_SETS_SCHEMA = "term STRING, desfecho STRING, bucket BIGINT, rows ARRAY<SMALLINT>, first_date DATE, last_date DATE, field STRING"
UNITED_SCHEMA = "qkey STRING, field STRING, desfecho STRING, records BIGINT, first_date DATE, last_date DATE"
BUCKET_ROWS = 32_768
#: About how many outcomes a query finds.
ANSWERS_PER_QUERY = 10
#: Days that stand for no date: later or earlier than any.
LATEST, EARLIEST = 2**31 - 1, -(2**31)


def row_sets(serving: DataFrame) -> DataFrame:
    """(field, term, desfecho, bucket, rows, first_date, last_date) over the text fields of a loaded table."""
    number = F.monotonically_increasing_id()
    rows = serving.select("desfecho", "data_do_envio", *SEARCH_FIELDS, F.bitmap_bucket_number(number).alias("bucket"), F.bitmap_bit_position(number).cast("smallint").alias("row"))
    long = rows.unpivot(["desfecho", "data_do_envio", "bucket", "row"], list(SEARCH_FIELDS), "field", "text")
    terms = long.withColumn("term", F.explode(F.array_distinct(analyze(F.col("text"))))).drop("text")
    return terms.groupBy("field", "term", "desfecho", "bucket").agg(
        F.sort_array(F.collect_list("row")).alias("rows"), F.min("data_do_envio").alias("first_date"), F.max("data_do_envio").alias("last_date")
    )


def store_row_sets(serving: DataFrame, path: str) -> None:
    """Write the row sets by field and sorted by term, so that a search reads few row groups."""
    order = ["field", "term", "bucket"]
    row_sets(serving).repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy("field").parquet(path)


def read_row_sets(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ROW_SETS_SCHEMA).parquet(path)


def _united(queries: pa.Table, sets: pa.Table) -> pa.Table:
    """(qkey, field, desfecho, records, first_date, last_date): the rows that each query finds in a block of row sets."""
    terms, term = numbered(sets["term"])
    order = np.argsort(term, kind="stable")
    sets, term = sets.take(pa.array(order)), term[order]
    decided = pc.fill_null(pc.index_in(sets["desfecho"], value_set=(outcomes := pc.unique(sets["desfecho"]))), -1).to_numpy()
    days = lambda name, none: pc.fill_null(sets[name].cast(pa.int32()), none).to_numpy()
    first, last = days("first_date", LATEST), days("last_date", EARLIEST)
    sizes = pc.list_value_length(sets["rows"]).to_numpy()
    bucket = np.repeat(sets["bucket"].to_numpy(), sizes)
    numbers, row = np.unique(bucket * BUCKET_ROWS + pc.list_flatten(sets["rows"]).to_numpy(), return_inverse=True)
    outcome = np.zeros(len(numbers), np.int64)
    outcome[row] = np.repeat(decided, sizes)
    starts = np.searchsorted(term, np.arange(len(terms) + 1))
    ends = np.append(0, np.cumsum(sizes))
    found = []
    for query, wanted in enumerate(term_numbers(queries["terms"], terms) if len(queries) and len(terms) else []):
        if not len(wanted):
            continue
        match = np.zeros(len(numbers), bool)
        for t in wanted:
            match[row[ends[starts[t]] : ends[starts[t + 1]]]] = True
        records = np.bincount(outcome[match], minlength=len(outcomes))
        dates = np.array([[LATEST], [EARLIEST]]).repeat(len(outcomes), axis=1)
        held = np.concatenate([np.arange(starts[t], starts[t + 1]) for t in wanted])
        np.minimum.at(dates[0], decided[held], first[held])
        np.maximum.at(dates[1], decided[held], last[held])
        some = np.flatnonzero(records)
        found.append(np.stack([np.full(len(some), query), some, records[some], *dates[:, some]]))
    query, some, records, first, last = np.concatenate([np.zeros((5, 0), np.int64), *found], axis=1)
    date = lambda values, none: pa.array(values.astype(np.int32), pa.int32(), mask=values == none).cast(pa.date32())
    answers = queries.select(["qkey", "field"]).take(pa.array(query)).append_column("desfecho", outcomes.take(pa.array(some)))
    return answers.append_column("records", pa.array(records)).append_column("first_date", date(first, LATEST)).append_column("last_date", date(last, EARLIEST))


def outcomes_per_request(requests: DataFrame, sets: DataFrame) -> DataFrame:
    """(request_id, desfecho, records, first_date, last_date) for every request with a known field and a match.

    Each distinct query is answered once, block by block, so matching rows are
    counted without being listed. The requests of a query that very many users
    ask are spread over several tasks when they get its answer.
    """
    asked = answerable(requests.withColumn("k", F.lit(1)))  # all matches count, whatever number was wanted
    distinct = materialize(asked.groupBy("qkey", "field").agg(F.first("terms").alias("terms"), F.count(F.lit(1)).alias("asked")))
    terms = distinct.select("field", F.explode("terms").alias("term")).distinct()
    found = materialize(sets.join(terms, ["field", "term"], "left_semi"))
    sizes = found.groupBy("field").agg(F.sum(F.size("rows")).alias("postings"))
    answers = distinct.groupBy("field").agg((F.count(F.lit(1)) * ANSWERS_PER_QUERY).alias("answers"))
    united = dealt(distinct.select("qkey", "field", "terms"), found, answers.join(sizes, "field"), "bucket", _united, UNITED_SCHEMA)
    totals = united.groupBy("qkey", "field", "desfecho").agg(
        F.sum("records").alias("records"), F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date")
    )
    joined = join_split(asked.select("request_id", "qkey", "field"), totals, ["qkey", "field"], "inner", hot_queries(distinct), ["request_id"])
    return joined.select("request_id", "desfecho", "records", "first_date", "last_date")
