"""Take out passages that occur more than once anywhere in a corpus, byte for byte.

Every window of ``LENGTH`` bytes is compared with all others by hashes, in
groups that get smaller; no suffixes are sorted:

1. Windows are grouped by an anchor of ``ANCHOR`` bytes: of all anchors inside
   a window, the one with the least hash. Equal windows have equal anchors, and
   consecutive windows mostly share theirs, so a run of about 85 windows is
   one row.
2. Runs with one anchor are grouped by the hash of their whole content. Runs
   that are equal in full are repeated in full.
3. Only where runs share an anchor but differ are single windows compared, by
   their hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from notaflow.llm.batches import bounded, text_bytes
from notaflow.llm.hashing import WindowHashes, mixed, sliding_minimum
from notaflow.operators.skew import hot_keys, join_split
from notaflow.session import materialize, new_work_dir

LENGTH = 200
ANCHOR = 32
#: Runs with one anchor that a task compares at most; more are dealt to tasks by their windows' hashes.
SIDE = 20_000
#: An anchor or content is dealt to several tasks when it has over 100,000 runs and over a 10,000th of all runs, so at
#: most 10,000 are, and the table of them can be broadcast.
HOT_RUNS = 100_000
HOT_SHARE = 10_000
_INDEX = np.uint64((1 << 31) - 1)


def runs(text: bytes, length: int = LENGTH, anchor: int = ANCHOR) -> tuple[np.ndarray, ...]:
    """(anchor hash, content hash, start, windows) of each run of windows that share an anchor."""
    if len(text) < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes = WindowHashes(text)
    anchors = hashes.of_width(anchor)
    ranked = (anchors & ~_INDEX) | np.arange(len(anchors), dtype=np.uint64)  # the first of equal anchors is the least
    least = (sliding_minimum(ranked, length - anchor + 1) & _INDEX).astype(np.int64)
    starts = np.concatenate(([0], np.flatnonzero(np.diff(least)) + 1))
    ends = np.concatenate((starts[1:], [len(least)]))
    at = least[starts]
    content = mixed(hashes.between(starts, ends - 1 + length) + (at - starts).astype(np.uint64))
    return anchors[at], content, starts, ends - starts


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _all_runs(texts: DataFrame, length: int, anchor: int) -> DataFrame:
    """(text_key, anchor, content, start, windows) of all runs; ``texts`` has (text_key, text)."""

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            found = [runs(text, length, anchor) for text in text_bytes(batch)]
            keys = np.repeat(batch.column("text_key").to_numpy(), [len(f[0]) for f in found])
            anchors, contents, starts, counts = (np.concatenate(column) for column in zip(*found))
            columns = [pa.array(keys), _signed(anchors), _signed(contents), pa.array(starts.astype(np.int32)), pa.array(counts.astype(np.int16))]
            yield pa.RecordBatch.from_arrays(columns, ["text_key", "anchor", "content", "start", "windows"])

    return texts.mapInArrow(split, "text_key long, anchor long, content long, start int, windows short")


def _passages(texts: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The bytes of wanted runs: (anchor, content, alone, parts, passage)."""
    per_text = wanted.groupBy("text_key").agg(F.collect_list(F.struct("anchor", "content", "start", "windows", "alone", "parts")).alias("runs"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            each = batch.column("runs")
            counts = np.diff(each.offsets.to_numpy())
            rows = each.flatten()
            owner = np.repeat(np.arange(batch.num_rows), counts).tolist()
            texts = text_bytes(batch)
            starts, windows = rows.field("start").to_pylist(), rows.field("windows").to_pylist()
            passages = [texts[i][a : a + n - 1 + length] for i, a, n in zip(owner, starts, windows)]
            yield pa.RecordBatch.from_arrays([*(rows.field(c) for c in ("anchor", "content", "alone", "parts")), pa.array(passages, pa.binary())], ["anchor", "content", "alone", "parts", "passage"])

    return texts.join(per_text, "text_key").mapInArrow(cut, "anchor long, content long, alone boolean, parts int, passage binary")


def _repeated_windows(passages: DataFrame, length: int) -> DataFrame:
    """(anchor, content, begin, windows): parts of runs without a full copy whose windows occur in other runs.

    Rows come sorted by anchor; only the window hashes of the anchor at hand are held.
    """

    def hashed(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        anchor, content = (batch.column(c).to_numpy() for c in ("anchor", "content"))
        parts, part, alone = batch.column("parts").to_numpy(), batch.column("part").to_numpy(), batch.column("alone").to_numpy(zero_copy_only=False)
        first = np.ones(len(anchor), bool)  # a run that several equal rows of a table brought along counts once
        first[1:] = (anchor[1:] != anchor[:-1]) | (content[1:] != content[:-1]) | (part[1:] != part[:-1])
        values = [value if new else b"" for value, new in zip(batch.column("passage").to_pylist(), first)]
        sizes = np.fromiter(map(len, values), np.int64, len(values))
        counts = np.maximum(0, sizes - length + 1)
        owner = np.repeat(np.arange(len(values)), counts)
        offset = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        hashes = WindowHashes(b"".join(values)).of_width(length)
        hashes = hashes[np.repeat(np.cumsum(sizes) - sizes, counts) + offset] if len(owner) else np.zeros(0, np.uint64)
        mine = hashes % parts[owner].astype(np.uint64) == part[owner].astype(np.uint64)
        owner = owner[mine]
        return anchor[owner], content[owner], alone[owner], offset[mine], mixed(hashes[mine] ^ anchor[owner].view(np.uint64))

    def repeated(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        anchor, content, alone, offset, window = (np.concatenate(column) for column in zip(*held))
        # the same window twice in one run isn't possible to miss: both are counted
        _, at, count = np.unique(window, return_inverse=True, return_counts=True)
        chosen = np.flatnonzero((count[at] > 1) & alone)
        anchor, content, offset = anchor[chosen], content[chosen], offset[chosen]
        new = np.ones(len(chosen), bool)
        new[1:] = (content[1:] != content[:-1]) | (anchor[1:] != anchor[:-1]) | (offset[1:] != offset[:-1] + 1)
        first = np.flatnonzero(new)
        columns = [pa.array(anchor[first]), pa.array(content[first]), pa.array(offset[first].astype(np.int32)), pa.array(np.diff(first, append=len(chosen)).astype(np.int32))]
        return pa.RecordBatch.from_arrays(columns, ["anchor", "content", "begin", "windows"])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        size = 0
        for batch in bounded(batches, "passage", 1 << 20):
            now = hashed(batch)
            if size > 1 << 20 and len(now[0]):
                last = held[-1][0][-1] if len(held[-1][0]) else None
                same = int(np.argmax(now[0] != last)) if (now[0] != last).any() else len(now[0])
                if same < len(now[0]):  # everything up to the next anchor is complete
                    held.append(tuple(column[:same] for column in now))
                    yield repeated(held)
                    held, size, now = [], 0, tuple(column[same:] for column in now)
            if len(now[0]):
                held.append(now)
                size += len(now[0])
        if held:
            yield repeated(held)

    dealt = passages.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    placed = dealt.repartition("anchor", "part").sortWithinPartitions("anchor", "part", "content")
    return placed.mapInArrow(compare, "anchor long, content long, begin int, windows int")


def remove_repeats(docs: DataFrame, text_col: str = "text", length: int = LENGTH, anchor: int = ANCHOR, side: int = SIDE, hot_runs: int = HOT_RUNS) -> DataFrame:
    """``docs`` with ``removed`` and ``kept`` in place of the text.

    ``removed`` lists the stretches (start, end) of the text's UTF-8 bytes that
    windows of ``length`` bytes cover which also start elsewhere, in the same
    text or another; ``kept`` holds the other bytes. Repeated rows are copies
    of each other. Null texts count as empty, and texts shorter than
    ``length`` stay whole.
    """
    spark = docs.sparkSession
    others = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    keyed = docs.select(F.xxhash64(*[c.cast("string") for c in others], text).alias("text_key"), text.alias("text"), F.struct(*others, F.lit(0).alias("_")).alias("row"))
    rows = _all_runs(keyed.select("text_key", "text"), length, anchor)
    shared = materialize(rows.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"))
    per_task = max(hot_runs, (shared.agg(F.sum("n")).first()[0] or 0) // HOT_SHARE)
    folder = new_work_dir(spark, "repeats")
    hot = hot_keys(shared, ["anchor"], "n", per_task)
    join_split(rows, shared.select("anchor"), ["anchor"], "left_semi", hot, ["text_key", "start"]).write.parquet(folder)
    shared_rows = spark.read.parquet(folder)

    first = F.min(F.struct("text_key", "start", "windows"))
    contents = shared_rows.groupBy("anchor", "content").agg(F.count(F.lit(1)).alias("n"), first.alias("first"))
    split = contents.groupBy("anchor").agg(F.count(F.lit(1)).alias("variants")).filter("variants > 1 ")
    wanted = contents.join(split, "anchor").select("anchor", "content", "first.*", (F.col("n") == 1).alias("alone"), F.ceil(F.col("variants") / side).cast("int").alias("parts"))
    texts = keyed.repartition("text_key")
    partly = _repeated_windows(_passages(texts, wanted, length), length)
    wholly = contents.filter("n > 1").select("anchor", "content", F.lit(0).alias("begin"), F.col("first.windows").cast("int").alias("windows"))
    both = ["anchor", "content"]
    places = shared_rows.select("text_key", *both, "start")
    covers = join_split(places, wholly.unionAll(partly), both, "inner", hot_keys(contents, both, "n", per_task), ["text_key", "start"])
    begin = F.col("start") + F.col("begin")
    stretches = covers.groupBy("text_key").agg(F.collect_set(F.struct(begin.alias("start"), (begin + F.col("windows") - 1 + length).alias("end"))).alias("stretches"))

    span = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))
    row = T.StructType([*(docs.schema[c] for c in docs.columns if c != text_col), T.StructField("_", T.IntegerType())])
    schema = T.StructType([T.StructField("row", row), T.StructField("removed", span), T.StructField("kept", T.BinaryType())])

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            removed, kept = [], []
            for text, found in zip(text_bytes(batch), batch.column("stretches")):
                merged: list[dict[str, int]] = []
                if found.is_valid:
                    starts, ends = (found.values.field(c).to_numpy() for c in ("start", "end"))
                    order = np.argsort(starts, kind="stable")
                    starts, reach = starts[order], np.maximum.accumulate(ends[order])
                    new = np.flatnonzero(np.concatenate(([True], starts[1:] > reach[:-1])))
                    merged = [{"start": a, "end": b} for a, b in zip(starts[new].tolist(), reach[np.append(new[1:] - 1, len(reach) - 1)].tolist())]
                edges = [0, *(edge for part in merged for edge in (part["start"], part["end"])), len(text)]
                removed.append(merged)
                kept.append(b"".join([text[a:b] for a, b in zip(edges[::2], edges[1::2])]))
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(removed, kind), pa.array(kept, pa.binary())], ["row", "removed", "kept"])

    return texts.join(stretches, "text_key", "left").select("row", "text", "stretches").mapInArrow(cut, schema).select(*[F.col(f"row.`{c}`") for c in docs.columns if c != text_col], "removed", "kept")
