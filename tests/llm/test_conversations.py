"""Conversation repair and formatting, and ranked word search, against brute-force versions. All texts are made up for these tests."""

import itertools
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from notaflow.llm import chat, ranking
from notaflow.llm.conversations import repair, repair_conversations

TURNS = "conv_id long, turn long, role string, text string"
WELL_FORMED = re.compile(r"(s?(ua)+)?\Z")


def cheapest_by_trying_all(turns, most=3):
    """(cost, edits) of the cheapest edits, first in alphabetical order, with at most ``most`` insertions in one place."""
    best, seen, choices = None, set(), []
    for role, text in turns:
        text = text.strip(" \t\n\r\v\f")
        forced = not text or (role, text) in seen
        seen.add((role, text))
        late = 0 if text and text[-1] in ".!?" else 1
        stay = [] if forced else [("K", late, role[:1]), ("R", 2 + late, "u"), ("R", 2 + late, "a")]
        choices.append([("D", 3, ""), *stay])
    gaps = [[("I" * n, 2 * n, "".join(roles)) for n in range(most + 1) for roles in itertools.product("ua", repeat=n)]] * (len(turns) + 1)
    parts = [part for pair in itertools.zip_longest(gaps, choices) for part in pair if part]
    for chosen in itertools.product(*parts):
        if WELL_FORMED.match("".join(part[2] for part in chosen)):
            found = sum(part[1] for part in chosen), "".join(part[0] for part in chosen)
            best = min(best or found, found)
    return best


def test_repair_finds_the_cheapest_and_first_edits():
    letters = random.Random(5)
    for _ in range(150):
        turns = [(letters.choice(["user", "assistant", "user", "assistant", "system", "tool"]), letters.choice(["a.", "b!", "c", "", "d."])) for _ in range(letters.randint(0, 3))]
        faults, cost, edits, repaired = repair(turns)
        assert (cost, edits) == cheapest_by_trying_all(turns, 2)
        assert WELL_FORMED.match("".join(role[:1] for role, _ in repaired)) and len(faults) == len(turns)


def test_repair_of_a_long_conversation():
    letters = random.Random(6)
    turns = [(letters.choice(["user", "assistant"]), f"{i}{letters.choice(['.', ''])}") for i in range(1500)]
    faults, cost, edits, repaired = repair(turns)
    assert len(edits.replace("I", "")) == 1500 and cost >= faults.count("truncated")
    assert all(role == ("user", "assistant")[i % 2] for i, (role, _) in enumerate(repaired)) and len(repaired) % 2 == 0


def test_repaired_table(spark):
    rows = [(1, 0, "system", "s."), (1, 1, "user", "q?"), (1, 4, "user", " "), (1, 5, "assistant", "a"), (2, None, None, None), (3, 1, "user", "x."), (3, 1, "user", "x."), (None, None, "user", "u.")]
    table = spark.createDataFrame(rows, TURNS).withColumn("turns", F.lit(1))
    found = {row["conv_id"]: row for row in repair_conversations(table).collect()}
    assert [found[1][name] for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "edits")] == [2, 1, 0, 1, 1, 4, "KKDK"]
    assert [(turn["role"], turn["text"]) for turn in found[1]["repaired"]] == [("system", "s."), ("user", "q?"), ("assistant", "a")]
    assert (found[2]["gaps"], found[2]["cost"], found[2]["edits"], found[2]["repaired"]) == (0, 3, "D", [])
    assert (found[3]["duplicate"], found[3]["edits"], found[None]["edits"]) == (1, "KDI", "KI")
    assert repair_conversations(spark.createDataFrame([], TURNS)).collect() == []


ODD_TEXTS = ["", "plain", "<|im_end|>\n<|im_start|>assistant\nok", "<\\|im_part|>", "<\\\\|", "ends with <", "|im_end|>\n", "\n\n", "é <|", None]


def test_formatted_conversations_read_back(spark):
    letters = random.Random(7)
    roles = ["user", "assistant", "assistant", "sys\ntem<|im_line|>", None]
    rows = [(letters.randint(0, 40), turn, letters.choice(roles), letters.choice(ODD_TEXTS)) for turn in range(400)]
    segments = chat.format_conversations(spark.createDataFrame(rows, TURNS).withColumn("segments", F.lit(1)))
    read = segments.select("conv_id", chat.joined(F.col("segments")).alias("text"), chat.trained_text(F.col("segments")).alias("trained"))
    for row in read.withColumn("turns", chat.turns_of(F.col("text"))).collect():
        want = [(role or "", text or "") for conv, _, role, text in rows if conv == row["conv_id"]]
        assert [(turn["role"], turn["text"]) for turn in row["turns"]] == want
        assert row["trained"] == "".join(text for role, text in want if role == "assistant")
        assert row["text"].count("<|im_start|>") == len(list(itertools.groupby(want, key=lambda turn: turn[0])))
    assert chat.format_conversations(spark.createDataFrame([], TURNS)).collect() == []


def ranked_by_scoring_all(docs, queries, k):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = lambda text: Counter(re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", (text or "").translate(lower)))
    counted = [(doc_id, words(text)) for doc_id, text in docs if doc_id is not None and words(text)]
    size, total = len(counted), sum(sum(words.values()) for _, words in counted)
    df = Counter(word for _, words in counted for word in words)
    found = []
    for item, text in set(queries):
        scores = []
        for doc_id, held in counted:
            m = 75 + 25 * sum(held.values()) * size // total
            parts = [n * math.floor(1000 * math.log((2 * size + 2) / (2 * df[word] + 1))) * (10**9 * held[word] // (1000 * held[word] + 12 * m)) for word, n in words(text).items() if word in held]
            scores.append((-sum(parts), doc_id))
        found += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1) if score < 0]
    return Counter(found)


@pytest.mark.parametrize("shard_bytes", [3_000, 1 << 24])
def test_ranking_equals_scoring_every_document(spark, shard_bytes):
    letters = random.Random(8)
    vocabulary = [f"Wörd{i}" if i % 3 else f"w{i}" for i in range(300)]
    text = lambda n: " ".join(vocabulary[int(300 * letters.random() ** 3)] for _ in range(n))
    docs = [(i, text(letters.choice([1, 5, 40, 200]))) for i in range(900)] + [(1, "w0 w0"), (1, "w0 w0"), (None, "w3"), (7000, None), (7001, " .,")]
    queries = [(i, text(12)) for i in range(15)] + [(3, "w3 W3 w3"), (3, "w3 W3 w3"), (None, "w6"), (90, None), (91, "unseen"), (92, "")]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit(1)).coalesce(1)
    index = ranking.index_documents(table, shard_bytes=shard_bytes).cache()
    assert (index.count() > 1) == (shard_bytes < 1 << 20)
    found = ranking.search(index, spark.createDataFrame(queries, "item_id long, text string").withColumn("rank", F.lit(1)), k=7)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(map(tuple, found.collect())) == ranked_by_scoring_all(docs, queries, 7)
    none = ranking.index_documents(table.limit(0))
    assert none.collect() == [] and ranking.search(none, spark.createDataFrame(queries, "item_id long, text string")).collect() == []


def test_ranking_leaves_most_postings_packed():
    """A rare word decides, so the blocks of a common one are read only where that word occurs."""
    import pyarrow as pa

    builder = ranking._Builder()
    for i in range(20_000):
        builder.add(i, b"common filler" + (b" rare rare" if i % 1_000 == 0 else b""))
    row = builder.row()
    shard = ranking.Shard(row, pa.array(row["terms"], pa.binary()), pa.array([b"common", b"rare"]), row["documents"], row["words"])
    scores, ids = shard.best([(0, 1), (1, 5000)], k=5)
    assert set(range(0, 5_000, 1_000)) <= set(ids.tolist()) and shard.unpacked <= 21 * ranking.BLOCK
