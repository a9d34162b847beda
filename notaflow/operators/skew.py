"""Joins that split hot keys over several tasks.

A key that holds a large share of one side (a scan file name repeated across
a tenth of a collection, a query asked by a tenth of users) would send all of
its rows to one task of a sort-merge join. Here only hot keys are split: rows
of a hot key on the large side get a salt from their own columns, and the
other side's rows of that key are copied once per salt. A key is hot when it
has more than ``per_task`` rows, so at most (rows / ``per_task``) keys can be
hot, and that table is broadcast with a proven bound. Other keys join as
usual, on salt 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 1_000_000
_SALTS = "_hot_salts"
_SALT = "_hot_salt"


def hot_keys(counts: DataFrame, keys: list[str], count_col: str, per_task: int = ROWS_PER_TASK, max_salts: int | None = None) -> DataFrame:
    """(keys..., salts) for keys counted above ``per_task``: one salt per ``per_task`` rows, at most ``max_salts`` if given."""
    salts = F.least(F.lit(max_salts), F.ceil(F.col(count_col) / F.lit(per_task))).cast("int")
    return counts.filter(F.col(count_col) > per_task).select(*keys, salts.alias(_SALTS))


def salted(df: DataFrame, hot: DataFrame, keys: list[str], spread: list[str]) -> DataFrame:
    """``df`` with a salt: a hash of ``spread`` over its key's salts (0 for keys that are not hot)."""
    with_salts = df.join(F.broadcast(hot), keys, "left")
    salt = F.pmod(F.xxhash64(*spread), F.coalesce(F.col(_SALTS), F.lit(1))).cast("int")
    return with_salts.withColumn(_SALT, salt).drop(_SALTS)


def copied(df: DataFrame, hot: DataFrame, keys: list[str]) -> DataFrame:
    """``df`` with each row of a hot key copied to every salt of that key (others on salt 0)."""
    with_salts = df.join(F.broadcast(hot), keys, "left")
    salts = F.sequence(F.lit(0), F.coalesce(F.col(_SALTS), F.lit(1)) - 1).cast("array<int>")
    return with_salts.withColumn(_SALT, F.explode(salts)).drop(_SALTS)


def join_split(left: DataFrame, right: DataFrame, keys: list[str], how: str, hot: DataFrame, spread: list[str]) -> DataFrame:
    """``left.join(right, keys, how)`` with the hot keys of ``hot`` split by a hash of ``spread`` (left columns)."""
    joined = salted(left, hot, keys, spread).join(copied(right, hot, keys), [*keys, _SALT], how)
    return joined.drop(_SALT)


def hot_key_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    how: str,
    spread: list[str],
    per_task: int = ROWS_PER_TASK,
    max_salts: int | None = None,
) -> DataFrame:
    """``left.join(right, keys, how)`` (inner, left, left_semi or left_anti), splitting keys hot on the left.

    The left side's keys are counted first (a partial aggregation over the
    key columns only); ``spread`` names left columns that tell a key's rows
    apart, such as a path.
    """
    counts = left.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    hot = hot_keys(counts, keys, "_rows", per_task, max_salts)
    return join_split(left, right, keys, how, hot, spread)
