"""Pack documents into fixed-length training sequences, in order and with little padding.

All token ids of a partition form one stream. Sequences are consecutive
stretches of it, so the only choice is where to cut. A cut between documents
costs nothing, one after a sentence a little, one inside a sentence more, and
every padding token counts one. Dynamic programming over the possible cuts
finds the cheapest set: with ``position[j] - position[i]`` tokens in the
sequence from cut i to cut j,

    cost[j] = penalty[j] + length - position[j] + min(cost[i] + position[i]),

where i runs over the cuts at most ``length`` back: a sliding minimum, kept in
a monotone queue. A sequence whose size is a power of two needs no padding;
those few candidates are looked up directly.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from notaflow.llm.batches import TEXT_BYTES, bounded
from notaflow.llm.tokens import KEPT_WORDS, word_tokenizer

LENGTH = 2048
END_ID = 1
SENTENCE_CUT = 8
INNER_CUT = 64
INNER_STEP = 64
STREAM = 1 << 19
_PARTITION_BITS = 36


def choose_cuts(positions: np.ndarray, penalties: np.ndarray, length: int = LENGTH, shortest: int = LENGTH // 4) -> list[int]:
    """Indexes of the cheapest cuts, the first and last position included.

    Sequences that a power of two spares from padding are tried from
    ``shortest`` ids on.

    ``positions`` increase, at most ``length`` apart; ``penalties`` says what
    a cut there costs (the first and last are always cut).
    """
    places = positions.tolist()
    extra = penalties.tolist()
    index = {place: i for i, place in enumerate(places)}
    powers = [1 << k for k in range(length.bit_length()) if shortest <= 1 << k < length]
    cost, previous = [0] * len(places), [0] * len(places)
    queue = deque([0])
    for j in range(1, len(places)):
        here = places[j]
        while places[queue[0]] < here - length:
            queue.popleft()
        best = queue[0]
        least = cost[best] + length - (here - places[best])
        for power in powers:
            i = index.get(here - power)
            if i is not None and cost[i] < least:
                best, least = i, cost[i]
        cost[j], previous[j] = least + extra[j], best
        worth = cost[j] + here
        while queue and cost[queue[-1]] + places[queue[-1]] >= worth:
            queue.pop()
        queue.append(j)
    chosen = [len(places) - 1]
    while chosen[-1]:
        chosen.append(previous[chosen[-1]])
    return chosen[::-1]


def possible_cuts(size: int, document_ends: np.ndarray, sentence_ends: np.ndarray, last: bool, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Positions where a stream of ``size`` ids may be cut, and their penalties.

    Places inside sentences are offered only where boundaries are more than a
    sequence apart and, so that the end of the stream needs no padding, in its
    last two sequences.
    """
    penalty = {int(p): SENTENCE_CUT for p in sentence_ends}
    penalty.update(dict.fromkeys(document_ends.tolist(), 0))
    penalty.update({0: 0, size: 0})
    places = np.array(sorted(penalty))
    gaps = np.flatnonzero(np.diff(places) > length)
    inner = [np.arange(places[g] + INNER_STEP, places[g + 1], INNER_STEP) for g in gaps]
    if last:
        inner.append(np.arange(size - INNER_STEP, max(0, size - 2 * length), -INNER_STEP))
    for steps in inner:
        for place in steps.tolist():
            penalty.setdefault(place, INNER_CUT)
    places = np.array(sorted(penalty))
    return places, np.array([penalty[p] for p in places.tolist()])


class _Stream:
    """The ids of one partition that aren't yet in a sequence, with the documents they belong to."""

    def __init__(self, ends_sentence: np.ndarray, length: int, first_sequence: int):
        self.ends_sentence, self.length, self.sequence = ends_sentence, length, first_sequence
        self.parts: list[np.ndarray] = []
        self.held = 0
        self.base = 0  # position in the partition's stream of the first id held
        self.names: list[object] = []
        self.begins: list[int] = []  # positions in the partition's stream
        self.sizes: list[int] = []
        self.end = 0

    def add(self, ids: np.ndarray, names: list[object], sizes: list[int]) -> None:
        self.parts.append(ids)
        self.held += len(ids)
        self.names += names
        self.sizes += sizes
        for size in sizes:
            self.begins.append(self.end)
            self.end += size

    def cut(self, last: bool) -> dict[str, list]:
        """Pieces of all finished sequences; unless ``last``, the newest few sequences stay open for what follows."""
        ids = np.concatenate(self.parts)
        begins, sizes = np.array(self.begins), np.array(self.sizes)
        document_ends = begins + sizes - self.base
        sentence_ends = np.flatnonzero(self.ends_sentence[ids]) + 1
        places, penalties = possible_cuts(len(ids), document_ends, sentence_ends, last, self.length)
        cuts = places[choose_cuts(places, penalties, self.length, INNER_STEP if last else self.length // 4)]
        if not last:
            cuts = cuts[: max(2, len(cuts) - 4)]
        # a piece begins where a sequence or a document does
        stop = int(cuts[-1])
        marks = np.union1d(cuts, document_ends[document_ends < stop])
        starts, ends = marks[:-1], marks[1:]
        owner = np.searchsorted(document_ends, starts, side="right")
        window = np.searchsorted(cuts, starts, side="right") - 1
        data = ids.astype("<u4").tobytes()
        out = {
            "name": [self.names[i] for i in owner.tolist()],
            "start": (starts + self.base - begins[owner]).tolist(),
            "length": (ends - starts).tolist(),
            "doc_tokens": sizes[owner].tolist(),
            "sequence_id": (window + self.sequence).tolist(),
            "offset": (starts - cuts[window]).tolist(),
            "ids": [data[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist())],
        }
        self.sequence += len(cuts) - 1
        gone = int(np.searchsorted(document_ends, stop, side="right"))
        self.names, self.begins, self.sizes = self.names[gone:], self.begins[gone:], self.sizes[gone:]
        self.parts, self.held, self.base = [ids[stop:]], len(ids) - stop, self.base + stop
        return out


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    length: int = LENGTH,
    id_col: str = "doc_id",
    text_col: str = "text",
    text_bytes: int = TEXT_BYTES,
    kept_words: int = KEPT_WORDS,
) -> DataFrame:
    """Every document's token ids, then ``END_ID``, cut into pieces of sequences of at most ``length`` ids.

    ``tokenizer`` is the path of a tokenizer file that all executors can read.
    ``text_bytes`` of text are tokenized at once: less takes less memory and
    more time, and may move cuts. ``kept_words`` words are remembered with
    their ids; fewer take less memory and more time, and change no result.
    Returns one row per piece: the document's id, ``start`` (its ids before
    the piece), ``length``, ``doc_tokens`` (all its ids), ``sequence_id``,
    ``offset`` (in the sequence) and ``ids`` (little-endian 32-bit numbers).
    Documents keep the order of ``docs`` within a partition, and nothing is
    shuffled. A null or empty text has the end id alone; repeated rows are
    packed as often as they come; an empty table gives no pieces.
    """
    id_type = docs.schema[id_col].dataType
    schema = T.StructType(
        [T.StructField(id_col, id_type)]
        + [T.StructField(c, T.LongType()) for c in ("start", "length", "doc_tokens", "sequence_id", "offset")]
        + [T.StructField("ids", T.BinaryType())]
    )

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(tokenizer, kept_words)
        stream = _Stream(words.ends_sentence, length, TaskContext.get().partitionId() << _PARTITION_BITS)
        name_type = None

        def rows(last: bool) -> pa.RecordBatch:
            out = stream.cut(last)
            arrays = [pa.array(out.pop("name"), name_type)] + [pa.array(v, pa.binary() if c == "ids" else pa.int64()) for c, v in out.items()]
            return pa.RecordBatch.from_arrays(arrays, [id_col, *out])

        for batch in bounded(batches, most=text_bytes):
            name_type = batch.column("name").type
            ids, counts = words.ids(batch.column("text"))
            stream.add(np.insert(ids, np.cumsum(counts), END_ID), batch.column("name").to_pylist(), (counts + 1).tolist())
            if stream.held >= STREAM:
                yield rows(last=False)
        if stream.held:
            yield rows(last=True)

    return docs.selectExpr(f"`{id_col}` AS name", f"`{text_col}` AS text").mapInArrow(pack, schema)
