"""The best documents for each of a set of queries, by weighted word counts, without unpacking most postings.

The index holds one row per shard, a stretch of documents with at most
``SHARD_BYTES`` of text (or one longer document). A shard numbers its
documents by length and keeps, for every word, the documents that hold it in
blocks of ``BLOCK``. A block is packed on its own, and two numbers beside it
bound the score of all its documents: the greatest count of the word, and the
length of the first document, which is the block's shortest.

A search takes a query's words by falling bound. While the bounds of the words
left could still lift a new document among the best, their lists are read
whole. After that only documents already found matter, and the bounds of the
very blocks these lie in reject most of them before a block is unpacked.
Each task carries its best documents, and with them the score to beat, from
shard to shard; those of all tasks are merged at the end.

With N documents that have words, L words in them, and df documents that hold
a word, the word weighs ``floor(1000 * ln((2N + 2) / (2df + 1)))`` and adds
``weight * (10**9 * tf // (1000 * tf + 12 * m))`` to a document of n words,
where ``m = 75 + 25 * n * N // L``.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from notaflow.llm.batches import bounded, text_bytes

SHARD_BYTES = 16 << 20
BLOCK = 64
#: Bytes of query text that are searched for at once; also bounds what is sent to the tasks.
QUERY_BYTES = 16 << 20
INDEX_SCHEMA = (
    "documents long, words long, ids binary, lengths binary, terms array<binary>, counts array<int>, "
    "firsts binary, most binary, starts binary, packed binary"
)
FOUND_SCHEMA = "query long, doc_id long, score long"

# Words are runs of ASCII letters and digits and of all characters beyond ASCII; only A-Z are lower-cased.
_WORD_BYTES = bytes(byte if byte >= 128 or chr(byte).isalnum() else 32 for byte in range(256)).lower()


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whole numbers from 0 as bytes, seven bits each with the top bit set where more follow; and where each begins."""
    sizes = np.ones(len(values), np.int64)
    for bits in (7, 14, 21, 28):
        sizes += values >= 1 << bits
    ends = np.cumsum(sizes)
    starts = ends - sizes
    out = np.zeros(ends[-1] if len(ends) else 0, np.uint8)
    for place in range(5):
        long = np.flatnonzero(sizes > place)
        more = (sizes[long] > place + 1).astype(np.uint8) << 7
        out[starts[long] + place] = (values[long] >> 7 * place & 127).astype(np.uint8) | more
    return out, starts


def unpack(data: np.ndarray) -> np.ndarray:
    ends = np.flatnonzero(data < 128)
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(ends)]
    values = np.zeros(len(ends), np.int64)
    for place in range(5):
        long = np.flatnonzero(ends - starts >= place)
        if not len(long):
            break
        values[long] |= (data[starts[long] + place] & 127).astype(np.int64) << 7 * place
    return values


class _Builder:
    """Collects the documents of one shard."""

    def __init__(self):
        self.numbers: dict[bytes, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.ids: list[int] = []
        self.texts: list[np.ndarray] = []
        self.size = 0

    def add(self, doc_id: int, text: bytes) -> None:
        self.size += len(text)
        words = words_of(text)
        if words:
            self.ids.append(doc_id)
            self.texts.append(np.fromiter(map(self.numbers.__getitem__, words), np.int32, len(words)))

    def row(self) -> dict:
        lengths = np.array([len(text) for text in self.texts], np.int64)
        ids = np.array(self.ids, np.int64)
        order = np.lexsort((ids, lengths))
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        held, tf = np.unique(np.concatenate(self.texts).astype(np.int64) * len(ids) + np.repeat(place, lengths), return_counts=True)
        term, document = held // len(ids), held % len(ids)
        counts = np.bincount(term)
        within = np.arange(len(term)) - np.repeat(np.cumsum(counts) - counts, counts)
        begins = np.flatnonzero(within % BLOCK == 0)
        gaps = np.diff(document, prepend=0)
        gaps[begins] = document[begins]
        packed, starts = pack(np.column_stack([gaps, tf]).ravel())
        return {
            "documents": len(ids),
            "words": int(lengths.sum()),
            "ids": ids[order].tobytes(),
            "lengths": lengths[order].tobytes(),
            "terms": list(self.numbers),
            "counts": counts.astype(np.int32),
            "firsts": document[begins].astype(np.int32).tobytes(),
            "most": np.maximum.reduceat(tf, begins).astype(np.int32).tobytes(),
            "starts": starts[2 * begins].astype(np.int64).tobytes(),
            "packed": packed.tobytes(),
        }


def _indexer(shard_bytes: int):
    def batch(row: dict) -> pa.RecordBatch:
        types = {"documents": pa.int64(), "words": pa.int64(), "terms": pa.list_(pa.binary()), "counts": pa.list_(pa.int32())}
        return pa.RecordBatch.from_arrays([pa.array([value], types.get(name, pa.binary())) for name, value in row.items()], names=list(row))

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = _Builder()
        for part in bounded(batches):
            for doc_id, text in zip(part.column("doc_id").to_pylist(), text_bytes(part)):
                if shard.size and shard.size + len(text) > shard_bytes:
                    if shard.ids:
                        yield batch(shard.row())
                    shard = _Builder()
                shard.add(doc_id, text)
        if shard.ids:
            yield batch(shard.row())

    return index


def index_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """The index of all ``docs``: one row per shard, to be stored and searched any number of times.

    Rows without an id are left out. A null text, like one without words, is
    never found. Rows that share an id are documents of their own. An empty
    table gives an empty index. Other columns don't matter.
    """
    chosen = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    return chosen.filter("doc_id IS NOT NULL AND text <> ''").mapInArrow(_indexer(shard_bytes), INDEX_SCHEMA)


class Shard:
    """One shard during a search; ``unpacked`` counts the postings read so far."""

    def __init__(self, row: dict, terms: pa.Array, wanted: pa.Array, documents: int, words: int):
        self.ids = np.frombuffer(row["ids"], np.int64)
        self.damping = 12 * (75 + 25 * np.frombuffer(row["lengths"], np.int64) * documents // words)
        self.firsts = np.frombuffer(row["firsts"], np.int32)
        self.starts = np.append(np.frombuffer(row["starts"], np.int64), len(row["packed"]))
        self.packed = np.frombuffer(row["packed"], np.uint8)
        blocks = -(-np.asarray(row["counts"], np.int64) // BLOCK)
        ends = np.cumsum(blocks)
        self.range = {}
        for query_term, place in enumerate(pc.index_in(wanted, value_set=terms).to_pylist()):
            if place is not None:
                self.range[query_term] = (int(ends[place] - blocks[place]), int(ends[place]))
        self.bounds = self._share(np.frombuffer(row["most"], np.int32).astype(np.int64), self.firsts)
        self.read: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.unpacked = 0

    def _share(self, tf: np.ndarray, document: np.ndarray) -> np.ndarray:
        return 10**9 * tf // (1000 * tf + self.damping[document])

    def _blocks(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(documents, shares of the weight) of the postings in the given blocks of one list."""
        data = np.concatenate([self.packed[self.starts[b] : self.starts[b + 1]] for b in blocks])
        gaps, tf = unpack(data).reshape(-1, 2).T
        begins = np.arange(0, len(gaps), BLOCK)
        # only the last block of a list can be shorter; each begins with a whole number, not a gap
        sums = np.cumsum(gaps)
        documents = sums - np.repeat(sums[begins] - gaps[begins], np.diff(np.append(begins, len(gaps))))
        self.unpacked += len(gaps)
        return documents, self._share(tf, documents)

    def _list(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        if term not in self.read:
            self.read[term] = self._blocks(np.arange(*self.range[term]))
        return self.read[term]

    def best(self, query: list[tuple[int, int]], k: int, beat: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """(scores, ids) of documents that may be among the ``k`` best, given that ``k`` others reach ``beat``.

        ``query`` lists (term, weight times its occurrences in the query).
        """
        lists = [(weight * int(self.bounds[slice(*self.range[term])].max()), term, weight) for term, weight in query if term in self.range and weight]
        lists.sort(reverse=True)
        left = np.append(np.cumsum([bound for bound, _, _ in lists][::-1])[::-1], 0).astype(np.int64)
        total = np.zeros(len(self.ids), np.int64)
        done = 0
        while done < len(lists) and left[done] >= max(beat, 1):
            _, term, weight = lists[done]
            documents, share = self._list(term)
            total[documents] += weight * share
            done += 1
            beat = _raised(beat, total, k)
        found = np.flatnonzero((total > 0) & (total + left[done] >= beat))
        score, rest = total[found], lists[done:]
        block = np.array([self._block_of(term, found) for _, term, _ in rest], np.int64).reshape(len(rest), len(found))
        hope = np.where(block >= 0, self.bounds[block] * np.array([[weight] for _, _, weight in rest], np.int64).reshape(-1, 1), 0)
        most = score + hope.sum(axis=0)
        for i, (_, term, weight) in enumerate(rest):
            keep = most >= beat
            found, score, most, block, hope = found[keep], score[keep], most[keep], block[:, keep], hope[:, keep]
            needed = np.unique(block[i][block[i] >= 0])
            if len(needed):
                documents, share = self.read[term] if term in self.read else self._blocks(needed)
                at = np.minimum(np.searchsorted(documents, found), len(documents) - 1)
                gain = np.where(documents[at] == found, weight * share[at], 0)
                score = score + gain
                most = most - hope[i] + gain
                beat = _raised(beat, score, k)
            else:
                most = most - hope[i]
        return score[score >= beat], self.ids[found[score >= beat]]

    def _block_of(self, term: int, documents: np.ndarray) -> np.ndarray:
        """The block of a word's list that would hold each document; -1 where none can."""
        begin, end = self.range[term]
        place = np.searchsorted(self.firsts[begin:end], documents, side="right") - 1
        return np.where(place >= 0, place + begin, -1)


def _raised(beat: int, scores: np.ndarray, k: int) -> int:
    """The score to beat, given scores that can only rise."""
    return max(beat, int(np.partition(scores, len(scores) - k)[len(scores) - k])) if len(scores) >= k else beat


class _Best:
    """The ``k`` best (score, id) of one query so far."""

    def __init__(self, k: int):
        self.k = k
        self.scores = self.ids = np.zeros(0, np.int64)

    def beat(self) -> int:
        return int(self.scores[-1]) if len(self.scores) == self.k else 0

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        order = np.lexsort((ids, -scores))[: self.k]
        self.scores, self.ids = scores[order], ids[order]


def _searcher(wanted: list[bytes], queries: list[list[tuple[int, int]]], documents: int, words: int, k: int):
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [_Best(k) for _ in queries]
        known = pa.array(wanted, pa.binary())
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in ("ids", "lengths", "firsts", "most", "starts", "packed")}
                row["counts"] = batch.column("counts")[i].values.to_numpy()
                shard = Shard(row, batch.column("terms")[i].values, known, documents, words)
                for query, so_far in zip(queries, best):
                    so_far.add(*shard.best(query, k, so_far.beat()))
        numbers = np.repeat(np.arange(len(queries)), [len(found.ids) for found in best])
        columns = [numbers, np.concatenate([found.ids for found in best]), np.concatenate([found.scores for found in best])]
        yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], names=["query", "doc_id", "score"])

    return search


def _document_frequencies(index: DataFrame, terms: list[bytes]) -> dict[bytes, int]:
    """In how many documents each term occurs, for the terms that any holds."""
    wanted = index.sparkSession.createDataFrame([(bytearray(term),) for term in terms], "term binary")
    held = index.select(F.explode(F.arrays_zip("terms", "counts")).alias("t")).select(F.col("t.terms").alias("term"), F.col("t.counts").alias("df"))
    found = held.join(F.broadcast(wanted), "term", "left_semi").groupBy("term").agg(F.sum("df").alias("df"))
    return {bytes(row["term"]): row["df"] for row in found.collect()}  # a part of ``terms``


def search(index: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """(id, rank, doc_id, score): each query's ``k`` best documents with a score above 0, equal ones by id.

    All shards are searched for ``QUERY_BYTES`` of queries at a time. Equal
    query rows count once. A query without words, such as a null text, and
    any query of an empty index have no rows.
    """
    spark = index.sparkSession
    asked = queries.select(F.col(f"`{id_col}`").alias(id_col), F.col(f"`{text_col}`").alias("_text")).filter("_text <> ''").distinct()
    parts = 1 + int(asked.agg(F.coalesce(F.sum(F.octet_length("_text")), F.lit(0))).first()[0]) // QUERY_BYTES
    size = index.agg(F.sum("documents").alias("documents"), F.sum("words").alias("words")).first()
    id_type = asked.schema[id_col].dataType.simpleString()
    result = spark.createDataFrame([], f"`{id_col}` {id_type}, rank int, doc_id long, score long")
    for part in range(parts if size["documents"] else 0):
        rows = asked.filter(F.pmod(F.xxhash64("_text"), F.lit(parts)) == part).collect()
        counted = [Counter(words_of(row["_text"].encode())) for row in rows]
        df = _document_frequencies(index, sorted(set().union(*counted)))
        wanted = sorted(df)
        number = {term: i for i, term in enumerate(wanted)}
        weight = {term: math.floor(1000 * math.log((2 * size["documents"] + 2) / (2 * df[term] + 1))) for term in wanted}
        terms = [[(number[term], times * weight[term]) for term, times in words.items() if term in df] for words in counted]
        found = index.drop("documents", "words").mapInArrow(_searcher(wanted, terms, size["documents"], size["words"], k), FOUND_SCHEMA)
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        names = spark.createDataFrame([(i, row[id_col]) for i, row in enumerate(rows)], f"query long, `{id_col}` {id_type}")
        result = result.unionAll(ranked.join(F.broadcast(names), "query").select(id_col, "rank", "doc_id", "score"))
    return result
