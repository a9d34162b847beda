"""Score documents by masked pseudo-likelihood under a small network that sees both sides of every word.

The network predicts a word from the two words before it and the two after it.
Their embeddings, weighed by place, are added up and pass through tanh; the
result decides every turn on the way through a binary tree whose leaves are
the words. The probability of a word is the product of its turns, so one word
costs as many decisions as the tree has levels, however many words there are.
A document's score is the sum of the log probabilities of all its words, each
predicted while it is masked.

Word counts cover all documents. The commonest words have a leaf each; their
number grows with the cube root of the corpus, so the model still fits one
process when the corpus is a million times larger. All rarer words share
further leaves, evenly within each. Every partition trains the network on all
its documents, one word in eight being masked as a target, and the vectors are
averaged by how often each was trained.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from notaflow.llm.batches import bounded
from notaflow.session import materialize

#: Words with a leaf of their own, for a corpus of one word; for n words it is this times the cube root of n.
OWN_LEAVES = 256
#: Leaves of their own for each leaf that rarer words share.
OWN_PER_SHARED = 8
WIDTH = 16
PLACES = (-2, -1, 1, 2)
MASKED = 8
BATCH = 512
RATE = 0.1


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes of the lower-cased words, each word's index among them, and how many words each text has."""
    split = pc.utf8_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    offsets = split.offsets.to_numpy()
    coded = split.values[offsets[0] : offsets[-1]].dictionary_encode()
    words = coded.dictionary.to_pylist()
    hashes = np.fromiter((xxhash.xxh64_intdigest(word) for word in words), np.uint64, len(words)).view(np.int64)
    real = np.fromiter(map(bool, words), bool, len(words))
    at = coded.indices.to_numpy()
    kept = real[at]
    ends = np.concatenate(([0], np.cumsum(kept)))
    return hashes, at[kept], np.diff(ends[offsets - offsets[0]])


@dataclass
class Vocabulary:
    """The leaf of every word: the commonest words first, then the leaves that all others share."""

    hashes: np.ndarray
    leaves: np.ndarray
    counts: np.ndarray
    sharing: np.ndarray

    @property
    def levels(self) -> int:
        return max(1, int(len(self.counts) - 1).bit_length())

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's leaf, and the log of its share of that leaf."""
        own = len(self.hashes)
        leaves = own + hashes % len(self.sharing)
        if own:
            at = np.minimum(np.searchsorted(self.hashes, hashes), own - 1)
            leaves = np.where(self.hashes[at] == hashes, self.leaves[at], leaves)
        shares = np.concatenate((np.zeros(own), -np.log(self.sharing)))
        return leaves, shares[leaves]


def count_words(texts: DataFrame) -> Vocabulary:
    """The vocabulary of a table with a ``text`` column. Only the words with leaves of their own reach the driver."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            hashes, at, _ = word_hashes(batch.column("text"))
            n = np.bincount(at, minlength=len(hashes))
            yield pa.RecordBatch.from_arrays([pa.array(hashes[n > 0]), pa.array(n[n > 0])], ["hash", "n"])

    words = materialize(texts.mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n")))
    # words of about equal count form a step, so finding the commonest needs no sort of all words
    stepped = words.withColumn("step", F.floor(16 * F.log2("n")))
    steps = sorted(stepped.groupBy("step").agg(F.count("n"), F.sum("n")).collect(), reverse=True)
    room = int(OWN_LEAVES * np.cbrt(sum(row[2] for row in steps)))
    last, part = -1, 0
    for step, size, _ in steps:
        if size > room:
            last, part = step, room / size
            break
        room -= size
    own = (F.col("step") > last) | ((F.col("step") == last) & (F.pmod("hash", F.lit(1 << 20)) < int(part * (1 << 20))))
    common = stepped.filter(own).select("hash", "n").toArrow()
    hashes, counts = common["hash"].to_numpy(), common["n"].to_numpy()
    by_count = np.lexsort((hashes, -counts))
    by_hash = np.argsort(hashes[by_count])
    shared = len(hashes) // OWN_PER_SHARED + 1 if last >= 0 else 1  # without rarer words, one leaf for unseen ones
    rest = stepped.filter(~own).groupBy(F.pmod("hash", F.lit(shared)).alias("leaf")).agg(F.count("n").alias("words"), F.sum("n").alias("n")).toArrow()
    sharing, rare = np.ones(shared, np.int64), np.ones(shared, np.int64)
    sharing[rest["leaf"].to_numpy()], rare[rest["leaf"].to_numpy()] = rest["words"].to_numpy(), rest["n"].to_numpy()
    return Vocabulary(hashes[by_count][by_hash], by_hash, np.concatenate((counts[by_count], rare)), sharing)


class Network:
    """Embeddings of all leaves (the last one stands for the text's edge) and a vector for each fork of the tree.

    Fork ``i`` leads to forks ``2 * i`` and ``2 * i + 1``. The last component of
    the hidden layer is always 1, so that of a fork is its bias; it starts at
    what the counts say, and an untrained network gives each word its frequency.
    """

    def __init__(self, vocabulary: Vocabulary):
        random = np.random.default_rng(7)
        self.levels, self.edge = vocabulary.levels, len(vocabulary.counts)
        self.factors = random.normal(0, 1, (len(PLACES), WIDTH)).astype(np.float32)
        self.embeddings = random.normal(0, 0.3, (self.edge + 1, WIDTH)).astype(np.float32)
        below = np.zeros(2 << self.levels)
        below[1 << self.levels :][: self.edge] = vocabulary.counts
        for level in range(self.levels - 1, -1, -1):
            below[1 << level : 2 << level] = below[2 << level : 4 << level].reshape(-1, 2).sum(axis=1)
        left, right = below.reshape(-1, 2)[1:].T
        self.forks = np.zeros((1 << self.levels, WIDTH), np.float32)
        self.forks[1:, -1] = np.log(np.maximum(right, 1e-6)) - np.log(np.maximum(left, 1e-6))

    def hidden(self, around: np.ndarray) -> np.ndarray:
        """The hidden layer, from the leaves at ``PLACES``."""
        total = np.tanh(sum(self.embeddings[column] * factor for column, factor in zip(around.T, self.factors)))
        total[:, -1] = 1
        return total

    def path(self, leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The forks on the way to each leaf, and whether the way turns right there."""
        steps = (leaves[:, None] + (1 << self.levels)) >> np.arange(self.levels, -1, -1)
        return steps[:, :-1], steps[:, 1:] & 1

    def log_probabilities(self, around: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        forks, right = self.path(leaves)
        scores = (self.forks[forks] @ self.hidden(around)[:, :, None])[:, :, 0]
        against = np.exp(np.clip(np.where(right, -scores, scores), -30, 20))
        return -np.log((1 + against).prod(axis=1, dtype=np.float64))


def surroundings(leaves: np.ndarray, sizes: np.ndarray, edge: int) -> np.ndarray:
    """The leaves at ``PLACES`` around every word; beyond its text there is ``edge``."""
    reach = max(PLACES)
    spaced = np.full(len(leaves) + reach * (len(sizes) + 1), edge, np.int64)
    at = np.arange(len(leaves)) + reach * (np.repeat(np.arange(len(sizes)), sizes) + 1)
    spaced[at] = leaves
    return np.stack([spaced[at + place] for place in PLACES], axis=1)


class Trainer:
    """Gradient steps on the cross entropy of masked words; each vector's steps shrink as its gradients add up."""

    def __init__(self, network: Network):
        self.network = network
        self.tables = (network.embeddings, network.forks)
        self.squares = [np.full(len(table), 1e-6, np.float32) for table in self.tables]
        self.trained = [np.zeros(len(table), np.int64) for table in self.tables]

    def step(self, around: np.ndarray, leaves: np.ndarray) -> None:
        network = self.network
        hidden = network.hidden(around)
        forks, right = network.path(leaves)
        vectors = network.forks[forks]
        error = 1 / (1 + np.exp(-np.clip((vectors @ hidden[:, :, None])[:, :, 0], -30, 30))) - right.astype(np.float32)
        back = (error[:, None, :] @ vectors)[:, 0] * (1 - hidden**2)
        self._move(0, around.ravel(), (back[:, None, :] * network.factors).reshape(-1, WIDTH))
        self._move(1, forks.ravel(), (error[:, :, None] * hidden[:, None, :]).reshape(-1, WIDTH))

    def _move(self, number: int, rows: np.ndarray, gradients: np.ndarray) -> None:
        order = np.argsort(rows, kind="stable")
        starts = np.flatnonzero(np.diff(rows[order], prepend=-1))
        changed = rows[order[starts]]
        total = np.add.reduceat(gradients[order], starts)
        self.squares[number][changed] += (total**2).mean(axis=1)
        self.tables[number][changed] -= RATE * total / np.sqrt(self.squares[number][changed])[:, None]
        self.trained[number][changed] += np.diff(starts, append=len(rows))


@dataclass
class WordModel:
    vocabulary: Vocabulary
    network: Network

    def log_probabilities(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The log probability of every word, given those around it, and how many words each text has."""
        hashes, at, sizes = word_hashes(texts)
        leaves, shares = self.vocabulary.find(hashes)
        leaves, logs = leaves[at], shares[at]
        around = surroundings(leaves, sizes, self.network.edge)
        for begin in range(0, len(leaves), 2048):
            part = slice(begin, begin + 2048)
            logs[part] += self.network.log_probabilities(around[part], leaves[part])
        return logs, sizes


def train_words(docs: DataFrame, text_col: str = "text") -> WordModel:
    """A model of all texts of ``docs``. What reaches the driver grows with the vocabulary, not with the texts.

    An empty table gives a model in which all words share one leaf.
    """
    texts = docs.select(F.col(text_col).alias("text"))
    vocabulary = count_words(texts)
    parts = [f"v{i}" for i in range(WIDTH)]

    def train(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer, random = Trainer(Network(vocabulary)), np.random.default_rng(11)
        for batch in bounded(batches):
            hashes, at, sizes = word_hashes(batch.column("text"))
            leaves = vocabulary.find(hashes)[0][at]
            around = surroundings(leaves, sizes, trainer.network.edge)
            chosen = random.permutation(np.flatnonzero(random.integers(0, MASKED, len(leaves)) == 0))
            for part in (chosen[i : i + BATCH] for i in range(0, len(chosen), BATCH)):
                trainer.step(around[part], leaves[part])
        for number, (table, trained) in enumerate(zip(trainer.tables, trainer.trained)):
            rows = np.flatnonzero(trained)
            for some in (rows[i : i + 10_000] for i in range(0, len(rows), 10_000)):
                sums = table[some] * trained[some, None].astype(np.float64)
                yield pa.RecordBatch.from_arrays([pa.array(2 * some + number), pa.array(trained[some]), *map(pa.array, sums.T.copy())], ["row", "n", *parts])

    sums = texts.mapInArrow(train, f"row long, n long, {', '.join(f'{part} double' for part in parts)}").groupBy("row")
    means = sums.agg(*((F.sum(part) / F.sum("n")).cast("float").alias(part) for part in parts)).toArrow()
    rows, vectors = means["row"].to_numpy(), np.stack([means[part].to_numpy() for part in parts], axis=1)
    network = Network(vocabulary)
    for number, table in enumerate((network.embeddings, network.forks)):
        table[rows[rows % 2 == number] // 2] = vectors[rows % 2 == number]
    return WordModel(vocabulary, network)


def with_scores(docs: DataFrame, model: WordModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, log_likelihood, mean_log_likelihood) of every document.

    A text without words (null, empty or blank) has the sum 0 and no mean. An
    empty table gives no rows.
    """
    schema = T.StructType(
        [docs.schema[id_col], T.StructField("n_words", T.LongType()), T.StructField("log_likelihood", T.DoubleType()), T.StructField("mean_log_likelihood", T.DoubleType())]
    )

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            logs, sizes = model.log_probabilities(batch.column("text"))
            sums = np.concatenate(([0.0], np.cumsum(logs)))
            ends = np.concatenate(([0], np.cumsum(sizes)))
            total = sums[ends[1:]] - sums[ends[:-1]]
            mean = pa.array(total / np.maximum(sizes, 1), mask=sizes == 0)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes.astype(np.int64)), pa.array(total), mean], [id_col, "n_words", "log_likelihood", "mean_log_likelihood"])

    return docs.selectExpr(f"`{id_col}` AS id", f"`{text_col}` AS text").mapInArrow(score, schema)
