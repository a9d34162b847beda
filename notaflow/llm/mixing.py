"""Mix sources of documents to target weights by entropy balancing.

Each source has a target number of words. Among all ways to repeat or leave
out its documents, entropy balancing takes the rates that stay closest to one
copy of everything (least relative entropy) while meeting the target. They
are exponentially tilted: ``rate = min(ceiling, exp(tilt * size / mean_size))``
with one tilt per source, the root of the convex dual's gradient, found by
Newton steps over a histogram of document sizes.

Rates are then rounded into whole copies. The k-th copy of a document has the
key ``k - rate - u``, with ``u`` a fixed pseudo-random number of the document;
taking every key up to 0 gives ``rate`` copies on average. A source instead
takes its keys up to the cut at which its words reach the target, found by
three passes that each look 1,024 times closer.

All of it is DataFrame operations: text is read once to count words, and the
passes run over a stored table of sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from notaflow.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
STEPS = 12
STEEPEST = 64.0
DIGITS = 3
DIGIT_BITS = 10
#: A plan of at most so many sources, one short row each, is sent to every executor.
SENT_SOURCES = 100_000
_KEY_SCALE = float(1 << (DIGITS * DIGIT_BITS - 2))


def word_count(text: Column) -> Column:
    """Words of a text (runs without ASCII white space); 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, ceiling: float) -> DataFrame:
    """(source, source_size, documents, target): each source's part of ``share`` times all words.

    Sources take ``weights`` in turn by code point order, null last. No target
    exceeds ``ceiling`` times its source's size; what is left over is shared
    again by weight. With ``level`` words per unit of weight a source gets
    ``min(ceiling * size, weight * level)``, and sorting sources by the level
    at which they fill up gives the level in closed form. One row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    full = totals.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(ceiling))
    by_level = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    after = by_level.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    wanted = F.sum("source_size").over(everything) * float(share)
    levels = full.withColumn("level", (wanted - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(after))
    # leaving out a full source raises the level of the rest, leaving out an open one lowers it: the true level is the peak
    level = F.max("level").over(everything)
    return levels.select("source", "source_size", "documents", F.least("most", F.col("weight") * level).alias("target"))


def _rate(tilt: Column, ceiling: float) -> Column:
    """Expected copies of a document: its size over the source's mean size, exponentially tilted."""
    scaled = F.when(F.col("source_size") > 0, F.col("size") * F.col("documents") / F.col("source_size")).otherwise(F.lit(0.0))
    return F.least(F.lit(float(ceiling)), F.exp(tilt * scaled))


def tilts(sizes: DataFrame, targets: DataFrame, ceiling: float, steps: int = STEPS) -> DataFrame:
    """``targets`` with the ``tilt`` at which a source's expected words meet its target.

    Every step is one partial aggregation over the histogram of sizes. A step
    that leaves the bracket known to hold the root halves the bracket instead.
    """
    histogram = sizes.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n"))
    state = targets.withColumns({"tilt": F.lit(0.0), "low": F.lit(-STEEPEST), "high": F.lit(STEEPEST)})
    columns = state.columns
    for _ in range(steps):
        rate = _rate(F.col("tilt"), ceiling)
        words = F.col("n") * F.col("size") * rate
        slope = F.when(rate < ceiling, words * F.col("size") * F.col("documents") / F.col("source_size")).otherwise(F.lit(0.0))
        joined = histogram.withColumnRenamed("source", "_source").join(state, F.col("_source").eqNullSafe(F.col("source")))
        sums = joined.groupBy(*columns).agg(F.sum(words).alias("words"), F.sum(slope).alias("slope"))
        missing = F.col("target") - F.col("words")
        low = F.when(missing > 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(missing > 0, F.col("high")).otherwise(F.col("tilt"))
        step = F.when(F.col("slope") > 0, F.col("tilt") + missing / F.col("slope"))
        inside = (step > low) & (step < high)
        state = sums.select(
            *[c for c in columns if c not in ("tilt", "low", "high")],
            F.when(missing == 0, F.col("tilt")).when(inside, step).otherwise((low + high) / 2).alias("tilt"),
            low.alias("low"),
            high.alias("high"),
        )
    return state.drop("low", "high")


def _keys(ceiling: float) -> Column:
    """The keys of a document's possible copies as whole numbers below 2**(DIGITS * DIGIT_BITS), in order."""
    chance = F.col("chance") / float(1 << 52)
    copies = F.sequence(F.lit(1), F.lit(int(ceiling)))
    return F.transform(copies, lambda k: F.floor((k - _rate(F.col("tilt"), ceiling) - chance + float(ceiling)) / (ceiling + 1) * 4 * _KEY_SCALE).cast("long"))


def cuts(sizes: DataFrame, tilted: DataFrame, ceiling: float) -> DataFrame:
    """``tilted`` with the ``cut`` up to which a source takes copy keys, so that their words come nearest its target."""
    joined = sizes.withColumnRenamed("source", "_source").join(tilted, F.col("_source").eqNullSafe(F.col("source")))
    keys = joined.filter(F.col("size") > 0).select("source", "size", F.explode(_keys(ceiling)).alias("key"))
    state = tilted.withColumns({"prefix": F.lit(0).cast("long"), "taken": F.lit(0).cast("long"), "width": F.lit(0).cast("long")})
    for digit in range(DIGITS):
        shift = (DIGITS - 1 - digit) * DIGIT_BITS
        at = keys.select(F.col("source").alias("_source"), F.col("size").alias("words"), F.shiftright("key", shift).alias("digit"))
        near = at.join(state, F.col("_source").eqNullSafe(F.col("source")) & (F.shiftright("digit", DIGIT_BITS) == F.col("prefix")))
        bins = near.groupBy(*state.columns, "digit").agg(F.sum("words").alias("words"))
        running = Window.partitionBy("source").orderBy("digit")
        upto = bins.withColumn("upto", F.col("taken") + F.sum("words").over(running))
        # the bin in which the target is reached, or the last one
        rank = F.row_number().over(Window.partitionBy("source").orderBy(F.col("upto") < F.col("target"), F.when(F.col("upto") < F.col("target"), -F.col("digit")).otherwise(F.col("digit"))))
        first = upto.withColumn("rank", rank).filter("rank = 1")
        state = first.select(
            *tilted.columns,
            F.col("digit").alias("prefix"),
            (F.col("upto") - F.col("words")).alias("taken"),
            F.col("words").alias("width"),
        )
    over, under = F.col("taken") + F.col("width") - F.col("target"), F.col("target") - F.col("taken")
    return state.select(*tilted.columns, F.when(over <= under, F.col("prefix")).otherwise(F.col("prefix") - 1).alias("cut"))


def plan_mix(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, ceiling: int = 2) -> DataFrame:
    """One row per source: (source, source_size, documents, target, tilt, cut).

    ``sizes`` has (source, size, chance), one row per document; see ``sized``.
    """
    targets = materialize(source_targets(sizes, weights, share, ceiling))
    tilted = materialize(tilts(sizes, targets, ceiling))
    found = cuts(sizes, tilted, ceiling).select(F.col("source").alias("_source"), "cut")
    joined = tilted.join(found, F.col("_source").eqNullSafe(F.col("source")), "left").drop("_source")
    return materialize(joined.withColumn("cut", F.coalesce("cut", F.lit(-1))))


def sized(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """(id, source, size, chance) of every document; ``chance`` is a fixed pseudo-random number of its id."""
    chance = F.xxhash64(F.lit("mix"), F.col(id_col)).bitwiseAND(F.lit((1 << 52) - 1))
    return docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"), chance.alias("chance"))


def with_copies(sizes: DataFrame, plan: DataFrame, ceiling: int = 2) -> DataFrame:
    """``sizes`` with its source's ``source_size`` and ``target``, and the ``copies`` the mix takes of each document.

    The plan is joined as Spark sees fit: a table of few sources is broadcast
    once its measured size allows.
    """
    joined = sizes.join(plan.withColumnRenamed("source", "_source"), F.col("_source").eqNullSafe(F.col("source")))
    copies = F.size(F.filter(_keys(ceiling), lambda key: key <= F.col("cut")))
    return joined.withColumn("copies", F.when(F.col("size") > 0, copies).otherwise(F.lit(1))).select(*sizes.columns, "source_size", "target", "copies")


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, ceiling: int = 2) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the mix takes it, with the columns of ``docs``.

    Documents without words (null or blank texts) have no weight in any
    target and stay once. Rows with equal ids share their number of copies.
    An empty table gives an empty table.
    """
    sizes = materialize(sized(docs))
    plan = plan_mix(sizes, weights, share, ceiling).select(*[F.col(c).alias(f"_mix_{c}") for c in ("source", "source_size", "documents", "tilt", "cut")])
    if plan.count() <= SENT_SOURCES:  # then no document has to move
        plan = F.broadcast(plan)
    own = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("source").alias("_source"), word_count(F.col("text")).alias("size"), F.xxhash64(F.lit("mix"), F.col("doc_id")).bitwiseAND(F.lit((1 << 52) - 1)).alias("chance"))
    joined = own.join(plan, F.col("_source").eqNullSafe(F.col("_mix_source")))
    named = joined.select("row", "size", "chance", *[F.col(f"_mix_{c}").alias(c) for c in ("source_size", "documents", "tilt", "cut")])
    copies = F.when(F.col("size") > 0, F.size(F.filter(_keys(ceiling), lambda key: key <= F.col("cut")))).otherwise(F.lit(1))
    return named.select("row", F.explode(F.array_repeat(F.lit(0), copies))).select("row.*")
