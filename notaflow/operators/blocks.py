"""Many searches at once, without a row for every match.

With many different searches of a large collection, the matches of all of them
are far more than both together. So they are never made into rows: the
postings of a field are dealt into blocks of names and its queries into parts.
Each task gets one part and one block, counts the matches in arrays, and
returns only what is asked for, such as each query's best names.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Postings in a block and answers of a part, which bound the memory of a task.
POSTINGS_PER_BLOCK = 1_000_000
ANSWERS_PER_PART = 200_000

BEST_SCHEMA = "qkey STRING, field STRING, k INT, source_filename STRING, score DOUBLE"


def dealt(queries: DataFrame, postings: DataFrame, sizes: DataFrame, spread: str, answer: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``answer`` of every part of a field's queries and every block of its postings.

    ``queries`` have qkey and field, ``postings`` a field. ``sizes`` has one
    row per field: how many ``postings`` and ``answers`` it has. Postings with
    the same ``spread`` are in one block.
    """
    count = lambda name, most: F.ceil(F.greatest(F.col(name), F.lit(1)) / F.lit(most))
    plan = F.broadcast(sizes.select("field", count("postings", POSTINGS_PER_BLOCK).alias("_blocks"), count("answers", ANSWERS_PER_PART).alias("_parts")))
    each = lambda name: F.explode(F.sequence(F.lit(0).cast("long"), F.col(name) - 1))
    asked = queries.join(plan, "field").withColumn("_part", F.pmod(F.xxhash64("qkey"), F.col("_parts"))).withColumn("_block", each("_blocks"))
    held = postings.join(plan, "field").withColumn("_block", F.pmod(F.xxhash64(spread), F.col("_blocks"))).withColumn("_part", each("_parts"))
    keys = ["field", "_block", "_part"]
    return asked.drop("_blocks", "_parts").groupBy(*keys).cogroup(held.drop("_blocks", "_parts").groupBy(*keys)).applyInArrow(answer, schema)


def numbered(column: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """The distinct values of a column in order, and each row's place among them."""
    values = pc.unique(column)
    values = values.take(pc.sort_indices(values))
    return values, pc.index_in(column, value_set=values).to_numpy().astype(np.int64)


def term_numbers(terms: pa.ChunkedArray, known: pa.Array) -> list[np.ndarray]:
    """For each query's list of terms, the places of those that are ``known``."""
    found = pc.fill_null(pc.index_in(pc.list_flatten(terms), value_set=known), -1).to_numpy()
    return [part[part >= 0] for part in np.split(found, np.cumsum(pc.list_value_length(terms).to_numpy())[:-1])]


def _best(decimals: int | None) -> Callable[[pa.Table, pa.Table], pa.Table]:
    slack = 10.0 ** -(decimals or 9)

    def best(queries: pa.Table, postings: pa.Table) -> pa.Table:
        names, name = numbered(postings["source_filename"])
        terms, term = numbered(postings["term"])
        gain = postings["gain"].to_numpy()
        order = np.lexsort((-gain, term))
        name, gain = name[order], gain[order]
        starts = np.searchsorted(term[order], np.arange(len(terms) + 1))
        rows, places, scores = [], [], []
        asked = term_numbers(queries["terms"], terms) if len(queries) and len(names) else []
        for row, (wanted, k, beat) in enumerate(zip(asked, queries["k"].to_pylist(), queries["beat"].to_pylist())):
            if not len(wanted):
                continue
            # a name needs this much from a term to reach ``beat``, even if it gets the most from all others
            tops = gain[starts[wanted]]
            needed = beat - slack - (tops.sum() - tops)
            lists = [slice(starts[t], starts[t] + np.searchsorted(-gain[starts[t] : starts[t + 1]], -least, "right")) for t, least in zip(wanted, needed)]
            total = np.bincount(np.concatenate([name[part] for part in lists]), np.concatenate([gain[part] for part in lists]), len(names))
            if decimals is not None:
                total = np.floor(total * 10**decimals + 0.5) / 10**decimals
            found = np.flatnonzero(total)
            score = total[found]
            if len(found) > k:
                kept = score >= np.partition(score, len(score) - k)[len(score) - k]
                found, score = found[kept], score[kept]
            first = np.lexsort((found, -score))[:k]
            rows.append(np.full(len(first), row))
            places.append(found[first])
            scores.append(score[first])
        joined = lambda parts, kind: np.concatenate([np.zeros(0, kind), *parts]).astype(kind)
        chosen = queries.select(["qkey", "field", "k"]).take(pa.array(joined(rows, np.int64)))
        return chosen.append_column("source_filename", names.take(pa.array(joined(places, np.int64)))).append_column("score", pa.array(joined(scores, np.float64)))

    return best


def best_names(queries: DataFrame, postings: DataFrame, sizes: DataFrame, decimals: int | None = None) -> DataFrame:
    """(qkey, field, k, source_filename, score): the ``k`` best names of each query in each block, equal scores by name.

    ``queries`` has (qkey, field, terms, k, beat), ``postings`` (field, term,
    source_filename, gain), where a name's score is the sum of its gains.
    ``beat`` is a score that at least ``k`` names are known to reach, or 0:
    postings that can't lead to it stay unread. With ``decimals``, scores are
    rounded before they are compared.
    """
    wanted = queries.select("qkey", "field", "terms", F.col("k").cast("int").alias("k"), F.col("beat").cast("double").alias("beat"))
    return dealt(wanted, postings.select("field", "term", "source_filename", "gain"), sizes, "source_filename", _best(decimals), BEST_SCHEMA)
