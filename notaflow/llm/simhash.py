"""Near-duplicate documents by SimHash fingerprints and anchor-point covering.

A document's 64-bit fingerprint has a bit set where more than half of its
word shingles' hashes have it. Fingerprints that differ in few bits are
linked, and linked documents form groups.

Links are found without comparing all fingerprints. The 64 bits are three
blocks, so two fingerprints that differ in at most 4 bits differ in at most 1
bit of some block. The anchors of a block are the 4,096 code words of the
binary Golay code of length 23, which covers every block within 3 bits: each
fingerprint has exactly one home anchor. It is also sent to every anchor
within the covering radius plus the bits that may differ, so it meets all
partners at their homes and is compared there.

With many fingerprints these 12,288 anchors fill up. Then anchors are pairs of
code words, of two blocks together: the two closest blocks differ in at most 2
bits in all. Each fingerprint visits about eleven times as many anchors, but
there are 4,096 times as many, and both ways find the same links.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from notaflow.llm.batches import bounded, text_bytes
from notaflow.operators.components import connected_components
from notaflow.session import materialize

SHINGLE_WORDS = 4
MOST_BITS = 4
HASH_SEED = 42
BLOCKS = ((0, 22), (22, 21), (43, 21))
RADIUS = 3
#: Generator polynomial of the binary Golay code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101
SIDE = 20_000
#: Anchors that a fingerprint visits on average, by the number of blocks in an anchor.
VISITS = {1: 16, 2: 184}
#: From this many fingerprints on, comparing them at anchors of one block costs more than visiting those of two.
JOINED_FROM = 20_000_000
#: Crowded anchors (24 bytes each) that are sent to all tasks; more are joined by a shuffle.
MOST_BROADCAST = 1_000_000


@functools.cache
def golay_words() -> np.ndarray:
    """The code words: sums (without carry) of shifted generators."""
    words = np.zeros(1, np.uint32)
    for shift in range(12):
        words = np.concatenate((words, words ^ np.uint32(GENERATOR << shift)))
    return words


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text: ASCII letters count as lower case, words are split at ASCII white space.

    A text of fewer words is one shingle; one without words has fingerprint 0.
    """
    parts = text.lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[min(words, len(parts)) - 1 :].tolist())]
    total = np.zeros(64, np.int64)
    for begin in range(0, len(hashes), 1 << 16):
        part = np.array(hashes[begin : begin + (1 << 16)], "<u8")
        total += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * total > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, fingerprint) of every document; the 64 bits are kept in a signed long."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            found = np.array([fingerprint(text, words) for text in text_bytes(batch)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found.view(np.int64))], ["id", "fingerprint"])

    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("fingerprint", T.LongType())])
    return docs.selectExpr(f"`{id_col}` AS id", f"`{text_col}` AS text").mapInArrow(add, schema)


def _pairs_by_row(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray], rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, left word, right word) of all combinations of words within a row; both sides are sorted by row."""
    many = np.bincount(right[0], minlength=rows)
    times = many[left[0]]
    row = np.repeat(left[0], times)
    within = np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times)
    return row, np.repeat(left[1], times), right[1][(np.cumsum(many) - many)[row] + within]


def anchored(prints: DataFrame, most_bits: int = MOST_BITS, joined: int = 1) -> DataFrame:
    """(anchor, fingerprint, home) for each anchor that a fingerprint belongs to (``home``) or visits.

    An anchor takes in one block, or two where ``joined`` is 2.
    """
    slack = joined * most_bits // len(BLOCKS)

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = golay_words()
        for batch in batches:
            values = batch.column("fingerprint").to_numpy()
            for begin in range(0, len(values), 2048):
                part = values[begin : begin + 2048]
                near = []  # by block: the rows and code words at each number of bits beyond the covering radius
                for shift, width in BLOCKS:
                    block = ((part.view(np.uint64) >> np.uint64(shift)) & np.uint64((1 << width) - 1)).astype(np.uint32)
                    distance = np.bitwise_count(block[:, None] ^ code[None, :])
                    row, word = np.nonzero(distance <= RADIUS + slack)
                    beyond = np.maximum(distance[row, word].astype(np.int64) - RADIUS, 0)
                    near.append([(row[beyond == bits], word[beyond == bits]) for bits in range(slack + 1)])
                for number, block in enumerate(near):
                    other = near[(number + 1) % len(near)]
                    for bits in range(slack + 1):
                        if joined == 1:
                            found = [(*block[bits], bits == 0)]
                        else:
                            pairs = [(_pairs_by_row(block[bits], other[more], len(part)), bits + more == 0) for more in range(slack + 1 - bits)]
                            found = [(row, first * len(code) + second, home) for (row, first, second), home in pairs]
                        for row, word, home in found:
                            anchors = word + number * len(code) ** joined
                            yield pa.RecordBatch.from_arrays([pa.array(anchors), pa.array(part[row]), pa.array(np.full(len(row), home))], ["anchor", "fingerprint", "home"])

    return prints.select("fingerprint").mapInArrow(assign, "anchor long, fingerprint long, home boolean")


def linked(homes: np.ndarray, visitors: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that connect all fingerprints linked here: at most one pair per fingerprint, however many links there are."""
    values, where = np.unique(np.concatenate((homes, visitors)), return_inverse=True)
    group = np.arange(len(values))
    home_at, visitor_at = where[: len(homes)], where[len(homes) :]
    pairs: list[tuple[int, int]] = []
    rows = max(1, (1 << 22) // max(1, len(visitors)))
    for begin in range(0, len(homes), rows):
        apart = np.bitwise_count(homes[begin : begin + rows, None] ^ visitors[None, :])
        close = (apart > 0) & (apart <= most_bits)  # a fingerprint that visits its own home is no partner
        for i in np.flatnonzero(close.any(axis=1)):
            at = home_at[begin + i]
            others = visitor_at[close[i]]
            groups, first = np.unique(group[others], return_index=True)
            new = groups != group[at]
            if new.any():
                pairs += [(at, other) for other in others[first[new]]]
                group[np.isin(group, groups)] = group[at]
    left, right = np.array(pairs, np.int64).reshape(-1, 2).T
    return values[left], values[right]


def links(prints: DataFrame, most_bits: int = MOST_BITS, side: int = SIDE, joined: int | None = None) -> DataFrame:
    """(a, b): pairs of distinct fingerprints at most ``most_bits`` apart that connect all such fingerprints.

    An anchor with more than ``side`` fingerprints is compared in cells of
    about ``side`` homes by ``side`` visitors, each a group of its own, so no
    task holds all of them; anchors with few fingerprints share a group.
    ``joined`` is the number of blocks in an anchor; without it, the number of
    fingerprints decides.
    """
    if most_bits // len(BLOCKS) > 1:
        raise ValueError(f"anchors cover at most {2 * len(BLOCKS) - 1} differing bits")
    size = prints.count()
    joined = joined or (2 if size >= JOINED_FROM else 1)
    rows = anchored(prints, most_bits, joined)
    counts = rows.groupBy("anchor").agg(F.count(F.lit(1)).alias("rows"), F.count_if("home").alias("homes")).filter(F.col("rows") > side)
    crowded = materialize(counts.select("anchor", F.ceil(F.col("homes") / side).alias("down"), F.ceil(F.col("rows") / side).alias("across")))
    if crowded.count() <= MOST_BROADCAST:
        crowded = F.broadcast(crowded)
    packs = 1 + size * VISITS[joined] // side
    spread = F.xxhash64("fingerprint")
    one = F.lit(1).cast("long")
    placed = rows.join(crowded, "anchor", "left").withColumns({"down": F.coalesce("down", one), "across": F.coalesce("across", one), "pack": F.pmod(F.xxhash64("anchor"), F.lit(packs))})
    own = placed.filter("home").withColumns({"row": F.pmod(spread, "down"), "col": F.explode(F.sequence(F.lit(0).cast("long"), F.col("across") - 1))})
    visiting = placed.filter("down > 0").withColumns({"home": F.lit(False), "row": F.explode(F.sequence(F.lit(0).cast("long"), F.col("down") - 1)), "col": F.pmod(spread, "across")})

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values("anchor")
        values, home = cell["fingerprint"].to_numpy().view(np.uint64), cell["home"].to_numpy()
        ends = np.flatnonzero(np.diff(cell["anchor"].to_numpy(), append=-1)) + 1
        found = [(values[:0], values[:0])]
        for begin, end in zip([0, *ends[:-1]], ends):
            part, at_home = values[begin:end], home[begin:end]
            if at_home.any() and not at_home.all():
                found.append(linked(part[at_home], part[~at_home], most_bits))
        a, b = (np.concatenate(side) for side in zip(*found))
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    columns = ["anchor", "pack", "row", "col", "fingerprint", "home"]
    return own.select(columns).unionAll(visiting.select(columns)).groupBy("pack", "row", "col").applyInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """(id, fingerprint, component_id) per row of ``docs``.

    ``component_id`` is the smallest id among the documents linked directly
    or through others, the document itself included; nulls count only where a
    group has no other id. Null texts count as empty, and all texts without
    words share fingerprint 0. An empty table gives no rows.
    """
    prints = materialize(with_fingerprints(docs, id_col, text_col, words))
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("id").alias("least")))
    groups = connected_components(links(distinct, most_bits), "a", "b").withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    known = grouped.join(least, "component").select("fingerprint", "component_id")
    return prints.join(known, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def one_of_each(docs: DataFrame, words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one whose id names the group.

    Rows with the same id count as one document, of which one row stays.
    """
    kept = near_duplicates(docs, words=words, most_bits=most_bits).select(F.col("component_id").alias("_kept")).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept"))).drop("_kept").dropDuplicates(["doc_id"])
