"""Repair the structure of conversations at the least cost.

A conversation is well formed when an optional system turn is followed by user
and assistant turns in alternation, ending with the assistant, or when it is
empty. Four edits lead there: keep a turn (free), give it another role, delete
it, or insert a turn without text. Turns without text and repeated turns must
go; a truncated turn costs a little wherever it stays.

The search is iterative-deepening A*: depth first, trying edits in the order
of their initials, within a bound on the total cost that rises to the least
cost seen beyond it. The first path that ends well formed is therefore the
cheapest and, among equals, the first in alphabetical order. Every state that
failed keeps the least cost it was shown to need, so it is entered again only
with more to spend.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
TURN = "struct<role:string,text:string>"
_WHITE = " \t\n\v\f\r"
#: Which role may follow which; the empty one stands for both ends of a conversation.
_NEXT = {"": ("", "system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("", "user")}
_MADE = {"": "user", "system": "user", "user": "assistant", "assistant": "user"}
_BY_INITIAL = {"s": "system", "u": "user", "a": "assistant"}


def faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each (role, text): ``blank``, ``duplicate``, ``truncated`` or none."""
    seen, found = set(), []
    for turn in turns:
        text = turn[1].rstrip(_WHITE)
        found.append("blank" if not text else "duplicate" if turn in seen else "" if text[-1] in ".!?" else "truncated")
        seen.add(turn)
    return found


def _role(name: str) -> str:
    """The role that a name's initial stands for; other names are no role."""
    return _BY_INITIAL.get(name[:1], "?")


class _Search:
    """Cheapest edits of one conversation. A state is (turns done, role of the last one left standing)."""

    def __init__(self, roles: list[str], found: list[str]):
        self.roles, self.found, self.size = roles, found, len(roles)
        self.forced = [fault in ("blank", "duplicate") for fault in found]
        self.kept_cost = [TRUNCATED if fault == "truncated" else 0 for fault in found]
        self.least: dict[tuple[int, str], int] = {}
        # From each turn on: what its faults cost at least, its first role that can stay, and how many neighbours don't fit after it.
        self.rest = [(0, "", 0)]
        for i in reversed(range(self.size)):
            cost, follower, misfits = self.rest[-1]
            if self.forced[i]:
                self.rest.append((cost + DELETE, follower, misfits))
            else:
                self.rest.append((cost + self.kept_cost[i], roles[i], misfits + (follower not in _NEXT.get(roles[i], ()))))
        self.rest.reverse()

    def needed(self, state: tuple[int, str]) -> int:
        """A cost that no way from ``state`` to the end undercuts.

        An edit mends at most as many misfits between neighbours as it costs
        beyond what faults cost anyway.
        """
        if state in self.least:
            return self.least[state]
        cost, follower, misfits = self.rest[state[0]]
        return cost + misfits + (follower not in _NEXT[state[1]])

    def _steps(self, state: tuple[int, str]) -> list[tuple[str, int, tuple[int, str]]]:
        """(edit, cost, next state) in alphabetical order of edits."""
        i, last = state
        made = _MADE[last]
        insert = ("I", INSERT, (i, made))
        if i == self.size:
            return [insert]
        delete = ("D", DELETE, (i + 1, last))
        if self.forced[i]:
            return [delete, insert]
        keep = [("K", KEEP + self.kept_cost[i], (i + 1, self.roles[i]))] if self.roles[i] in _NEXT[last] else []
        return [delete, insert, *keep, ("R", REROLE + self.kept_cost[i], (i + 1, made))]

    def within(self, bound: int) -> str | None:
        """The first path in alphabetical order that costs at most ``bound``, if there is one."""
        start = (0, "")
        # each entry: state, cost so far, its steps still to try, least cost from here that was seen to fail
        path = [[start, 0, iter(self._steps(start)), None]]
        edits: list[str] = []
        while path:
            state, spent, steps, least = path[-1]
            if state[0] == self.size and "" in _NEXT[state[1]]:
                return "".join(edits)
            for edit, cost, after in steps:
                needed = cost + self.needed(after)
                if spent + needed <= bound:
                    edits.append(edit)
                    path.append([after, spent + cost, iter(self._steps(after)), None])
                    break
                path[-1][3] = least = needed if least is None else min(least, needed)
            else:
                self.least[state] = max(least, self.needed(state))
                path.pop()
                if path:
                    edits.pop()
                    before = path[-1]
                    needed = spent - before[1] + self.least[state]
                    before[3] = needed if before[3] is None else min(before[3], needed)
        return None

    def cheapest(self) -> tuple[int, str]:
        bound = self.needed((0, ""))
        while (edits := self.within(bound)) is None:
            bound = self.needed((0, ""))
        return bound, edits


def repair(turns: list[tuple[str, str]]) -> tuple[list[str], int, str, list[tuple[str, str]]]:
    """(faults, cost, edits, repaired turns) of one conversation; ``edits`` holds the initials of keep, rerole, delete and insert."""
    found = faults(turns)
    cost, edits = _Search([_role(role) for role, _ in turns], found).cheapest()
    repaired: list[tuple[str, str]] = []
    left = iter(turns)
    for edit in edits:
        made = _MADE[_role(repaired[-1][0]) if repaired else ""]
        if edit == "I":
            repaired.append((made, ""))
            continue
        role, text = next(left)
        if edit != "D":
            repaired.append((role if edit == "K" else made, text))
    return found, cost, edits, repaired


_RESULT = {
    "blank": pa.int64(), "duplicate": pa.int64(), "truncated": pa.int64(), "cost": pa.int64(), "edits": pa.string(),
    "repaired": pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])),
}


def _repaired(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns: list[list] = [[] for _ in _RESULT]
        for turns in batch.column("turns"):
            found, cost, edits, repaired = repair([(turn["role"], turn["text"]) for turn in turns.as_py()])
            counts = [found.count(fault) for fault in ("blank", "duplicate", "truncated")]
            for column, value in zip(columns, [*counts, cost, edits, [{"role": role, "text": text} for role, text in repaired]]):
                column.append(value)
        kept = ["conversation", "gaps", "illegal"]
        made = [pa.array(column, kind) for column, kind in zip(columns, _RESULT.values())]
        yield pa.RecordBatch.from_arrays([*map(batch.column, kept), *made], names=[*kept, *_RESULT])


def repair_conversations(rows: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation: its faults, the cheapest edits and the repaired turns.

    ``rows`` has ``turn``, ``role`` and ``text``, one row per turn. Turns stand
    by number, null first, and by role and text where numbers are equal. A
    null role or text counts as a space: no role and no text. ``gaps`` counts
    the numbers missing between the lowest and the highest, ``illegal`` the
    neighbours whose roles don't fit. Other columns don't matter; an empty
    table gives no rows. A conversation is read whole by one task.
    """
    turn = F.struct(F.col("turn"), F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    whole = rows.groupBy(F.col(f"`{id_col}`").alias("conversation")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    numbers = F.array_distinct(F.filter("turns.turn", lambda number: number.isNotNull()))
    gaps = F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers), F.lit(0)).cast("long")
    initials = F.transform("turns", lambda t: F.substring(t["role"], 1, 1))
    after = F.slice("initials", F.lit(2), F.size("initials"))
    pairs = F.zip_with("initials", after, lambda a, b: F.concat(a, b))
    # the last turn has no follower, so its pair is null
    misfits = F.size(F.filter(pairs, lambda pair: pair.isNotNull() & ~pair.isin("su", "ua", "au"))).cast("long")
    unnumbered = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    ready = whole.withColumn("initials", initials).select("conversation", gaps.alias("gaps"), misfits.alias("illegal"), unnumbered.alias("turns"))
    id_type = rows.schema[id_col].dataType.simpleString()
    schema = f"conversation {id_type}, gaps long, illegal long, blank long, duplicate long, truncated long, cost long, edits string, repaired array<{TURN}>"
    return ready.mapInArrow(_repaired, schema).withColumnRenamed("conversation", id_col)
