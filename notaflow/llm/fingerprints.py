"""Document fingerprints that don't depend on the order of paragraphs and can be updated in place.

A homomorphic multiset hash: each paragraph (line) is hashed to a wide vector,
and a document's fingerprint is the sum of its paragraphs' vectors, each
component modulo a power of two. Equal multisets of paragraphs have equal
fingerprints; adding or taking out a paragraph adds or subtracts its vector.

The vector has two parts:

- ``EXACT`` components modulo 2**64, random for every distinct paragraph. They
  decide whether two documents hold the same paragraphs.
- ``SKETCH`` components modulo 2**32. Every string of ``GRAM`` bytes in the
  paragraph adds 1 or -1 to one of them, chosen by its hash. Products of two
  such sums estimate how many strings the documents share, which gives a
  likeness between 0 and 1 (within about 0.06).
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from notaflow.llm.batches import TEXT_BYTES, bounded, text_bytes
from notaflow.llm.hashing import WindowHashes

EXACT = 8
SKETCH = 256
GRAM = 24


class Fingerprint:
    """Sums over the paragraphs of a document."""

    __slots__ = ("exact", "sketch")

    def __init__(self, exact: np.ndarray, sketch: np.ndarray):
        self.exact, self.sketch = exact, sketch

    @classmethod
    def of(cls, text: bytes) -> Fingerprint:
        """The fingerprint of a UTF-8 text, whose paragraphs are what line feeds separate (an empty text has one, empty)."""
        paragraphs = text.split(b"\n")
        digests = b"".join([hashlib.blake2b(paragraph).digest() for paragraph in paragraphs])
        exact = np.frombuffer(digests, "<u8").reshape(-1, EXACT).sum(axis=0, dtype=np.uint64)
        hashes = WindowHashes(text).of_width(GRAM)
        if len(paragraphs) > 1 and len(hashes):  # no string spans two paragraphs
            breaks = np.concatenate(([0], np.cumsum(np.frombuffer(text, np.uint8) == 10, dtype=np.int32)))
            hashes = hashes[breaks[GRAM:] == breaks[: len(hashes)]]
        short = [WindowHashes(paragraph).between(np.array([0]), np.array([len(paragraph)])) for paragraph in paragraphs if 0 < len(paragraph) < GRAM]
        if short:
            hashes = np.concatenate([hashes, *short])
        slots = (hashes & np.uint64(2 * SKETCH - 1)).astype(np.int64)
        counts = np.bincount(slots, minlength=2 * SKETCH).reshape(SKETCH, 2)
        return cls(exact, (counts[:, 0] - counts[:, 1]).astype(np.int32))

    def __add__(self, other: Fingerprint) -> Fingerprint:
        return Fingerprint(self.exact + other.exact, self.sketch + other.sketch)

    def __sub__(self, other: Fingerprint) -> Fingerprint:
        return Fingerprint(self.exact - other.exact, self.sketch - other.sketch)

    def __eq__(self, other: object) -> bool:
        return isinstance(other, Fingerprint) and self.to_bytes() == other.to_bytes()

    __hash__ = None

    def likeness(self, other: Fingerprint) -> float:
        """1 for equal fingerprints, else the estimated share of strings in common (0 to 1)."""
        if np.array_equal(self.exact, other.exact):
            return 1.0
        a, b = self.sketch.astype(np.float64), other.sketch.astype(np.float64)
        size = a @ a + b @ b
        return float(min(1.0, max(0.0, 2 * (a @ b) / size))) if size else 0.0

    def to_bytes(self) -> bytes:
        return self.exact.astype("<u8").tobytes() + self.sketch.astype("<i4").tobytes()

    def to_text(self) -> str:
        return base64.b64encode(self.to_bytes()).decode()

    @classmethod
    def from_text(cls, value: str) -> Fingerprint:
        data = base64.b64decode(value)
        return cls(np.frombuffer(data[: 8 * EXACT], "<u8"), np.frombuffer(data[8 * EXACT :], "<i4"))


def with_fingerprints(docs: DataFrame, texts: dict[str, str], likenesses: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """``docs`` with fingerprints of text columns, and likenesses between them, in place of the texts.

    ``texts`` names a new column for each text column (null counts as empty);
    ``likenesses`` names a new column for each pair of text columns.
    """
    pairs = likenesses or {}
    used = list(dict.fromkeys([*texts, *(column for pair in pairs.values() for column in pair)]))
    kept = [field for field in docs.schema if field.name not in used]
    names = [*(field.name for field in kept), *texts.values(), *pairs]
    schema = T.StructType([*kept, *(T.StructField(c, T.StringType()) for c in texts.values()), *(T.StructField(c, T.DoubleType()) for c in pairs)])

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, used[0], TEXT_BYTES // 2):
            prints = {column: [Fingerprint.of(text) for text in text_bytes(batch, column)] for column in used}
            made = [pa.array([p.to_text() for p in prints[column]], pa.string()) for column in texts]
            like = [pa.array([a.likeness(b) for a, b in zip(prints[x], prints[y])], pa.float64()) for x, y in pairs.values()]
            yield pa.RecordBatch.from_arrays([*(batch.column(field.name) for field in kept), *made, *like], names)

    return docs.select([F.col(f"`{c}`") for c in [*(field.name for field in kept), *used]]).mapInArrow(add, schema)
