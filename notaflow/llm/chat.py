"""Format conversations as training text, with column expressions only.

The turns of a conversation are collected and sorted, neighbours of the same
role become one block, and blocks are joined:

    <|im_start|>role
    text<|im_part|>text of the next turn of that role<|im_end|>

Inside roles and texts, whatever looks like the beginning of a mark (``<``, any
number of backslashes, ``|``) gets one more backslash. No mark can therefore
come from a text, and taking one backslash away restores it.

The result comes in segments, each either trained on or not: the texts of the
trained role are, everything else isn't. A tokenizer can encode segment by
segment and mask the loss accordingly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, PART, END, LINE = "<|im_start|>", "<|im_part|>", "<|im_end|>\n", "<|im_line|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(rows: DataFrame, id_col: str = "conv_id", trained_role: str = "assistant") -> DataFrame:
    """(id, segments): each conversation as an array of (text, trained), whose texts joined are the training text.

    ``rows`` has ``turn``, ``role`` and ``text``, one row per turn. Turns stand
    by number, null first, and by role and text where numbers are equal. A
    null role or text counts as empty. Rows with a null id form one
    conversation. Other columns don't matter; an empty table gives no rows.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = rows.groupBy(F.col(f"`{id_col}`").alias("id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    # A block begins wherever the role differs from the one before; it ends where the next one begins.
    before = F.concat(F.array(F.lit(None).cast("string")), F.col("turns.role"))
    begins = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda i: ~F.get(F.col("turns.role"), i - 1).eqNullSafe(F.get(F.col("before"), i - 1)))
    ends = F.concat(F.slice("begins", F.lit(2), F.size("begins")), F.array(F.size("turns") + 1))
    blocks = F.transform(F.arrays_zip("begins", "ends"), lambda b: F.slice("turns", b["begins"], b["ends"] - b["begins"]))

    def segment(text: Column, trained: Column) -> Column:
        return F.struct(text.alias("text"), trained.alias("trained"))

    def block(turns: Column) -> Column:
        role = F.get(turns, 0)["role"]
        head = F.concat(F.lit(START), F.replace(escape(role), F.lit("\n"), F.lit(LINE)), F.lit("\n"))
        texts = F.transform(turns, lambda t, i: F.array(segment(F.when(i == 0, head).otherwise(F.lit(PART)), F.lit(False)), segment(escape(t["text"]), role == trained_role)))
        return F.concat(F.flatten(texts), F.array(segment(F.lit(END), F.lit(False))))

    found = turns.withColumn("before", before).withColumn("begins", begins).withColumn("ends", ends)
    return found.select(F.col("id").alias(id_col), F.flatten(F.transform(blocks, block)).alias("segments"))


def joined(segments: Column) -> Column:
    """The training text of a conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def trained_text(segments: Column) -> Column:
    """What a model is trained to say, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["trained"]), lambda s: unescape(s["text"])), "")


def turns_of(text: Column) -> Column:
    """The turns (role, text) that a training text was made from."""

    def turns(block: Column) -> Column:
        head = F.substring_index(block, "\n", 1)
        role = unescape(F.replace(F.substring(head, len(START) + 1, 1 << 30), F.lit(LINE), F.lit("\n")))
        body = F.substring(block, F.char_length(head) + 2, F.char_length(block))
        return F.transform(F.split(body, r"<\|im_part\|>", -1), lambda part: F.struct(role.alias("role"), unescape(part).alias("text")))

    blocks = F.split(text, r"<\|im_end\|>\n", -1)
    return F.flatten(F.transform(F.slice(blocks, F.lit(1), F.size(blocks) - 1), turns))
