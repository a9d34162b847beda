"""Nearest neighbours by inner product, with multiprobe p-stable hashing.

Vectors are scaled to the longest one and given one more component that makes
them all equally long; then the largest inner product with a query belongs to
the smallest Euclidean distance. Random projections of those vectors, cut into
cells of a fixed width, are the hash: near vectors often share all cells.

Besides its own bucket a query visits neighbouring ones, in the order of their
estimated success: the closer a query's projection is to a cell's border, the
likelier its neighbours lie beyond it. All vectors found are ranked by their
exact inner product.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from notaflow.session import materialize

TABLES = 2
PROJECTIONS = 4
WIDTH = 1.6
PROBES = 54
SIDE = 20_000
_SEED = 71


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) of the vectors that can be compared: no null, no infinite or missing component, not all zero."""
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.filter(F.col("id").isNotNull() & F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


class Hashes:
    """The projections of all tables, for vectors of one dimension whose longest has norm ``longest``."""

    def __init__(self, dimension: int, longest: float, tables: int, projections: int, width: float):
        random = np.random.default_rng(_SEED)
        self.longest, self.width = longest, width
        self.directions = random.standard_normal((tables, dimension + 1, projections))
        self.shifts = random.random((tables, 1, projections)) * width
        self.steps = np.array(list(itertools.product((0, -1, 1), repeat=projections)), np.int64).reshape(3**projections, projections)

    def _places(self, rows: np.ndarray) -> np.ndarray:
        return (rows @ self.directions + self.shifts) / self.width

    def _buckets(self, cells: np.ndarray) -> np.ndarray:
        """One number for each table and combination of cells."""
        tables = np.arange(len(self.directions), dtype=np.int64).reshape(-1, *[1] * (cells.ndim - 2))
        number = tables + np.zeros(cells.shape[:-1], np.int64)
        for i in range(cells.shape[-1]):
            number = number * 1_000_003 + cells[..., i]
        return number

    def of_vectors(self, rows: np.ndarray) -> np.ndarray:
        """The bucket of each vector in each table."""
        scaled = rows / self.longest
        last = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1, keepdims=True)))
        return self._buckets(np.floor(self._places(np.hstack([scaled, last]))).astype(np.int64)).T

    def of_queries(self, rows: np.ndarray, probes: int) -> np.ndarray:
        """The ``probes`` buckets of each table in which a query's neighbours most likely are."""
        scaled = rows / np.linalg.norm(rows, axis=1, keepdims=True)
        places = self._places(np.hstack([scaled, np.zeros((len(rows), 1))]))
        cells = np.floor(places)
        within = (places - cells)[:, :, None, :]
        border = np.where(self.steps == 0, 0, np.where(self.steps > 0, 1 - within, within))
        order = np.argsort((border**2).sum(axis=-1), axis=-1, kind="stable")[:, :, :probes]
        buckets = self._buckets(cells[:, :, None, :].astype(np.int64) + self.steps[order])
        return buckets.transpose(1, 0, 2).reshape(len(rows), -1)


def _best(query: np.ndarray, item: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Indexes of each query's ``k`` best items, each item once; ties go to the smaller item."""
    order = np.lexsort((item, -score, query))
    query, item = query[order], item[order]
    new = np.ones(len(order), bool)
    new[1:] = (query[1:] != query[:-1]) | (item[1:] != item[:-1])
    order, query = order[new], query[new]
    first = np.searchsorted(query, query)
    return order[np.arange(len(order)) - first < k]


def _search(index: DataFrame, queries: DataFrame, hashes: Hashes, probes: int, k: int, side: int) -> DataFrame:
    """(query_id, vec_id, score): each query's ``k`` best vectors of every group of buckets.

    Groups hold about ``side`` vectors and ``side`` queries. A bucket with more
    of either is cut into cells; every query meets every vector of its buckets
    in one of them.
    """

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            buckets = hashes.of_vectors(np.stack(frame["vector"].to_numpy()))
            for table in range(buckets.shape[1]):
                yield frame.assign(bucket=buckets[:, table])

    def visit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.assign(buckets=list(hashes.of_queries(np.stack(frame["vector"].to_numpy()), probes)))

    entries = index.mapInPandas(place, "id long, vector array<double>, bucket long")
    sizes = entries.groupBy("bucket").count().agg(F.sum("count"), F.max("count")).first()
    packs, across = -(-sizes[0] // side), -(-sizes[1] // side)
    down = -(-queries.count() // side)
    pack = lambda bucket: F.pmod(F.xxhash64(bucket), F.lit(packs))
    placed = entries.withColumns({"pack": pack(F.col("bucket")), "col": F.pmod(F.xxhash64("id"), F.lit(across)), "row": F.explode(F.sequence(F.lit(0).cast("long"), F.lit(down - 1).cast("long")))})
    asked = queries.mapInPandas(visit, "id long, vector array<double>, buckets array<long>")
    packed = F.array_distinct(F.transform("buckets", pack))
    visiting = asked.withColumn("pack", F.explode(packed)).withColumn("buckets", F.filter("buckets", lambda b: pack(b) == F.col("pack")))
    visiting = visiting.withColumns({"row": F.pmod(F.xxhash64("id"), F.lit(down)), "col": F.explode(F.sequence(F.lit(0).cast("long"), F.lit(across - 1).cast("long")))})

    def compare(vectors: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(vectors) and len(asking):
            vectors = vectors.sort_values("bucket")
            names, rows, wanted = vectors["id"].to_numpy(), np.stack(vectors["vector"].to_numpy()), np.stack(asking["vector"].to_numpy())
            who = asking["id"].to_numpy()
            visits = asking["buckets"].to_numpy()
            bucket, asker = np.concatenate(visits), np.repeat(np.arange(len(asking)), [len(v) for v in visits])
            starts = np.flatnonzero(np.diff(vectors["bucket"].to_numpy(), prepend=np.iinfo(np.int64).min))
            known = vectors["bucket"].to_numpy()[starts]
            order = np.argsort(bucket, kind="stable")
            bucket, asker = bucket[order], asker[order]
            for begin, end, number in zip(starts, [*starts[1:], len(vectors)], known):
                at = asker[np.searchsorted(bucket, number) : np.searchsorted(bucket, number, side="right")]
                for part in (at[i : i + 512] for i in range(0, len(at), 512)):
                    scores = wanted[part] @ rows[begin:end].T
                    scores[who[part][:, None] == names[None, begin:end]] = -np.inf
                    near = np.argpartition(-scores, k - 1, axis=1)[:, :k] if end - begin > k else np.broadcast_to(np.arange(end - begin), (len(part), end - begin))
                    least = np.take_along_axis(scores, near, 1).min(axis=1, keepdims=True)
                    i, j = np.nonzero((scores >= least) & (scores > -np.inf))  # with all that tie for the last place
                    kept = _best(part[i], names[begin:end][j], scores[i, j], k)
                    found.append((part[i][kept], begin + j[kept], scores[i, j][kept]))
            query, item, score = (np.concatenate(column) for column in zip(*found))
            kept = _best(query, names[item], score, k)
            query, item = query[kept], item[kept]
            return pd.DataFrame({"query_id": who[query], "vec_id": names[item], "score": (wanted[query] * rows[item]).sum(axis=1)})
        return pd.DataFrame({"query_id": found[0][0], "vec_id": found[0][1], "score": found[0][2]})

    keys = ["pack", "row", "col"]
    return placed.groupBy(*keys).cogroup(visiting.groupBy(*keys)).applyInPandas(compare, "query_id long, vec_id long, score double")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return once.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest(
    vectors: DataFrame,
    is_query: str,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    probes: int = PROBES,
    side: int = SIDE,
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors with the largest inner product for each query, itself left out.

    ``is_query`` is a condition on ``id``. Vectors that are null, zero or have
    null or non-finite components take no part, nor do those of another
    dimension than most. Equal scores go to the smaller id. A query that finds
    fewer than ``k`` vectors in its buckets is compared with all vectors. Of
    equal vectors only the ``k + 1`` smallest ids are indexed: no other can be
    among the nearest.
    """
    spark = vectors.sparkSession
    rows = usable(vectors, id_col, vector_col)
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    shape = rows.groupBy(F.size("vector").alias("dimension")).agg(F.count(F.lit(1)).alias("rows"), F.max(norm).alias("longest")).orderBy(F.desc("rows"), "dimension").first()
    if shape is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.filter(F.size("vector") == shape["dimension"]).withColumn("id", F.col("id").cast("long"))
    copies = Window.partitionBy("vector").orderBy("id")
    index = materialize(rows.distinct().withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= k + 1).drop("copy"))
    queries = materialize(rows.filter(is_query))
    if queries.isEmpty():
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    hashes = Hashes(shape["dimension"], shape["longest"], TABLES, PROJECTIONS, WIDTH)
    found = materialize(_ranked(_search(index, queries, hashes, probes, k, side), k))
    enough = found.filter(F.col("rank") == k).select(F.col("query_id").alias("id"))
    short = materialize(queries.join(enough, "id", "left_anti"))
    if short.isEmpty():
        return found
    everything = Hashes(shape["dimension"], shape["longest"], 1, 0, WIDTH)  # no projection: one bucket with all vectors
    more = _ranked(_search(index, short, everything, 1, k, side), k)
    return found.join(short.select(F.col("id").alias("query_id")), "query_id", "left_anti").unionByName(more)
