"""The corpus operators against plain versions, round trips and held-out rows. All texts and keys are made up for these tests."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from notaflow.llm import languages, mixing, neighbours, packing, pages, repeats, scoring, secrets, simhash
from notaflow.llm.fingerprints import Fingerprint, with_fingerprints

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = {"en": "the of and to in that is was for with house river", "de": "der die und das nicht ein ist mit auf haus fluss", "fr": "le la les et une est pour dans que maison", "es": "el los las y una es por con que casa"}


def prose(language, seed, count=60):
    return " ".join(random.Random(seed).choices(WORDS[language].split(), k=count))


@pytest.fixture(scope="module")
def docs(spark):
    """Prose in four languages, with copies, a null row, an empty, a blank and a long text."""
    names = list(WORDS)
    rows = [(i, prose(names[i % 4], i), names[i % 4], f"s{i % 3}", 0) for i in range(160)]
    rows += [(200, rows[5][1], "de", "s0", 0), (201, rows[5][1] + " x", "de", None, 0), (200, rows[5][1], "de", "s0", 0)]
    rows += [(None, None, None, None, None), (203, "", "en", "s1", 0), (204, " \n ", None, "s1", 0), (205, prose("en", 9, 30_000), "en", "s2", 0)]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_fingerprint_is_a_sum_over_paragraphs(docs):
    a, b, c = b"one paragraph of some length here", b"another paragraph, also long enough", "kürz".encode()
    whole = Fingerprint.of(b"\n".join([a, b, c]))
    assert whole == Fingerprint.of(b"\n".join([c, a, b])) == Fingerprint.of(a) + Fingerprint.of(b) + Fingerprint.of(c)
    assert whole - Fingerprint.of(b) == Fingerprint.of(b"\n".join([a, c])) != whole
    assert Fingerprint.from_text(whole.to_text()) == whole
    text = prose("en", 1, 900).encode()
    edited = text[: len(text) * 2 // 3] + prose("de", 2, 900).encode()[: len(text) // 3]
    assert 0.5 < Fingerprint.of(text).likeness(Fingerprint.of(edited)) < 0.85
    assert Fingerprint.of(text).likeness(Fingerprint.of(prose("fr", 3, 900).encode())) < 0.2
    rows = with_fingerprints(docs, {"text": "print"}, {"same": ("text", "text")}).collect()
    assert len(rows) == docs.count() and all(row["same"] == 1 for row in rows)


def test_secrets(spark):
    key = "k3yQ9zX7vB2nM5pL8wR4tYc1"
    rows = [
        (1, f'é token = "{"ab12" * 10}" end', "assign:2:51,hex:11:51"),
        (2, "AKIA" + "Z" * 12 + " Password:hunter2hunter2", "access:0:16,assign:17:40"),
        (3, f"see {key} there", f"entropy:4:{4 + len(key)}"),
        (4, "id 123e4567-e89b-12d3-a456-426614174000, token=short", ""),
        (5, None, ""),
        (6, "", ""),
    ]
    table = spark.createDataFrame([row[:2] for row in rows], "doc_id long, text string").withColumn("secret_spans", F.lit(1))
    found = {row[0]: row[1] for row in secrets.with_spans(table).select("doc_id", secrets.described(F.col("secret_spans"))).collect()}
    assert found == {row[0]: row[2] for row in rows}
    clean = {row["doc_id"]: row["text"] for row in secrets.redact(table.drop("secret_spans")).collect()}
    assert clean[1] == 'é [secret]" end' and clean[3] == "see [secret] there" and clean[4] == rows[3][1] and clean[5] is None


def test_random_keys_of_every_alphabet_are_found(spark):
    letters = random.Random(12)
    small, large, digits = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    alphabets = [digits + small[:6], digits + large[:6], digits + small[:6] + large[:6], digits + small, digits + large, digits + small + large]
    rows = [(kind, f"see {''.join(letters.choices(alphabet, k=19))}{letters.choice(digits)} there") for kind, alphabet in enumerate(alphabets) for _ in range(300)]  # made-up keys, with a digit as all candidates
    table = secrets.with_spans(spark.createDataFrame(rows, "kind int, text string"))
    found = {row["kind"]: row["n"] for row in table.filter(F.size("secret_spans") > 0).groupBy("kind").agg(F.count("kind").alias("n")).collect()}
    assert len(found) == len(alphabets) and min(found.values()) >= 0.96 * 300
    names = [(0, "see docs/getting-started/chapter-2 or order-20240101000000000000 there")]
    assert secrets.with_spans(spark.createDataFrame(names, "kind int, text string")).first()["secret_spans"] == []


def test_languages(docs, none):
    model = languages.train_languages(docs.filter("doc_id % 4 <> 2 OR doc_id < 40"))
    assert model.languages == {"germanic": ["de", "en"], "romance": ["es", "fr"]}
    rows = languages.with_language(docs, model).collect()
    assert len(rows) == docs.count()
    assert all(row["lang_pred"] == (row["lang"] if (row["text"] or "").strip() else "und") and 0 <= row["lang_score"] <= 1 for row in rows)
    assert languages.with_language(docs, languages.train_languages(none)).filter("lang_pred <> 'und'").count() == 0


def test_texts_stay_when_no_document_has_a_label(spark, docs):
    for label in (None, "und"):
        unlabelled = docs.withColumn("lang", F.lit(label).cast("string"))
        kept = corpus_pipeline.identify_languages(spark, unlabelled, "")
        assert kept.columns == docs.columns
        assert sorted(row["doc_id"] for row in kept.collect()) == sorted(row["doc_id"] for row in docs.collect() if (row["text"] or "").strip())


def test_mix_meets_targets(spark, docs, none):
    sizes = spark.range(6000).select("id", F.when(F.col("id") % 3 > 0, F.concat(F.lit("s"), F.col("id") % 3)).alias("source"), (F.col("id") % 97 + 1).alias("size"), F.xxhash64("id").bitwiseAND(F.lit((1 << 52) - 1)).alias("chance"))
    rows = mixing.with_copies(sizes, mixing.plan_mix(sizes)).groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.max("target").alias("target"), F.max("source_size").alias("size"), F.max("copies").alias("most")).collect()
    total = sum(row["size"] for row in rows)
    assert sum(row["target"] for row in rows) == pytest.approx(1.5 * total)
    for row in rows:
        assert abs(row["taken"] - row["target"]) <= 97 and row["most"] <= 2 and row["target"] <= 2 * row["size"]
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.filter("text IS NULL OR NOT text RLIKE '[a-z]'").count() == 3
    assert mixing.mix_documents(none).count() == 0


@pytest.mark.parametrize("side", [neighbours.SIDE, 50])
def test_nearest_vectors(spark, side):
    values = np.random.default_rng(3).normal(size=(600, 16)).round(3)
    values[300:400] = values[7]
    rows = [(i, value.tolist()) for i, value in enumerate(values)] + [(1000, None), (1020, [0.0] * 16), (1040, [float("nan")] * 16), (1060, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found: dict[int, list[int]] = {}
    for row in sorted(neighbours.nearest(table, "id % 20 = 0", side=side).collect()):
        assert row["score"] == pytest.approx(float(values[row["query_id"]] @ values[row["vec_id"]]))
        found.setdefault(row["query_id"], []).append(row["vec_id"])
    hits = 0
    for query in range(0, 600, 20):
        scores = (values * values[query]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(600), -scores)) if i != query][:20]
        assert len(found[query]) == 20 == len(set(found[query]))
        hits += len(set(best) & set(found[query]))
    assert len(found) == 30 and hits >= 0.9 * 600


def test_few_vectors_are_all_found(spark):
    table = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(5)], "vec_id long, embedding array<double>")
    assert [row["vec_id"] for row in sorted(neighbours.nearest(table, "id = 0").collect())] == [1, 2, 3, 4]
    assert neighbours.nearest(table.limit(0), "id = 0").count() == 0


def test_repeated_rows_hide_no_other_vectors(spark):
    rows = [(0, [1.0, 2.0])] * 30 + [(i, [1.0, 2.0]) for i in range(1, 6)] + [(i, [1.0, -i / 100]) for i in range(6, 40)]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "id = 0").collect()
    assert [row["vec_id"] for row in sorted(found)] == list(range(1, 21))


def test_simhash_links_all_close_fingerprints(spark, docs, none):
    random_bits = random.Random(5)
    values = [random_bits.getrandbits(64) for _ in range(300)]
    for value in values[:100]:
        values.append(value ^ sum(1 << bit for bit in random_bits.sample(range(64), random_bits.randint(1, 6))))
    table = spark.createDataFrame([(int(np.uint64(value).view(np.int64)),) for value in set(values)], "fingerprint long")
    want = {frozenset((a, b)) for i, a in enumerate(values) for b in values[:i] if a != b and (a ^ b).bit_count() <= 4}
    for side, joined in ((simhash.SIDE, None), (10, 1), (simhash.SIDE, 2), (10, 2)):
        found = {frozenset(value & (1 << 64) - 1 for value in row) for row in simhash.links(table, side=side, joined=joined).collect()}
        assert found == want
    rows = {row["doc_id"]: row["component_id"] for row in simhash.near_duplicates(docs).collect()}
    assert rows[200] == 5 and rows[None] == rows[203] == rows[204] == 203
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns and kept.filter("doc_id = 200").count() == 0
    assert simhash.near_duplicates(none).count() == 0


def test_fingerprints_follow_the_majority_of_shingles(spark):
    rows = [(0, "A b\tC d\n e  f a b c d"), (1, "one  Two"), (2, " \n"), (3, None), (4, "É é x y z É é x y"), (5, "a\u00a0b c d e f")]
    for row in simhash.with_fingerprints(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        lowered = "".join(c.lower() if c.isascii() else c for c in rows[row["id"]][1] or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
        assert row["fingerprint"] & (1 << 64) - 1 == sum(1 << bit for bit in range(64) if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes))


def test_simhash_links_pairs_of_a_crowded_anchor(spark):
    random_bits = random.Random(6)
    values = [random_bits.getrandbits(42) << 22 | 12345 for _ in range(150)]  # all at one anchor of the first block
    pairs = {frozenset((value, value ^ (0b11 << 30) ^ (0b11 << 50))) for value in values}  # which alone joins these
    table = spark.createDataFrame([(int(np.uint64(value).view(np.int64)),) for pair in pairs for value in pair], "fingerprint long")
    found = {frozenset(value & (1 << 64) - 1 for value in row) for row in simhash.links(table, side=100).collect()}
    assert found == pairs


def test_word_order_matters_to_the_model(spark, none):
    cycle = [f"w{i}" for i in range(40)]
    rows = [(i, " ".join(cycle[(i + j) % 40] for j in range(400))) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    model = scoring.train_words(table)
    mixed = random.Random(1).sample(rows[0][1].split(), 400)
    odd = spark.createDataFrame([(1, rows[3][1]), (2, " ".join(mixed)), (3, None), (4, "")], "doc_id long, text string")
    scores = {row["doc_id"]: row for row in scoring.with_scores(odd, model).collect()}
    assert scores[1]["mean_log_likelihood"] > scores[2]["mean_log_likelihood"] + 0.5
    assert scores[3]["n_words"] == 0 == scores[4]["log_likelihood"] and scores[3]["mean_log_likelihood"] is None
    assert scoring.with_scores(none, scoring.train_words(none)).count() == 0


def test_packing_round_trip(docs, none):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack_documents(docs.filter("doc_id <> 200"), path, length=256).collect()
    whole: dict[int, list] = {}
    sequences: dict[int, list] = {}
    for piece in pieces:
        whole.setdefault(piece["doc_id"], []).append(piece)
        sequences.setdefault(piece["sequence_id"], []).append(piece)
    for row in docs.filter("doc_id <> 200").collect():
        ids = b"".join(piece["ids"] for piece in sorted(whole[row["doc_id"]], key=lambda piece: piece["start"]))
        assert np.frombuffer(ids, "<u4").tolist() == [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 1]
    sizes = []
    for sequence in sequences.values():
        sequence.sort(key=lambda piece: piece["offset"])
        assert [piece["offset"] for piece in sequence] == np.cumsum([0, *(piece["length"] for piece in sequence)])[:-1].tolist()
        sizes.append(sum(piece["length"] for piece in sequence))
    assert max(sizes) <= 256 and sum(256 - size for size in sizes if size & (size - 1)) < 0.1 * sum(sizes)
    assert packing.pack_documents(none, path).count() == 0
    forgetful = packing.pack_documents(docs.filter("doc_id <> 200"), path, length=256, text_bytes=100, kept_words=3)
    assert {(row["doc_id"], row["doc_tokens"]) for row in forgetful.collect()} == {(row["doc_id"], row["doc_tokens"]) for row in pieces}


def test_cheapest_cuts():
    numbers = random.Random(8)
    for _ in range(30):
        places = np.cumsum([0] + [numbers.randint(1, 9) for _ in range(12)])
        extra = np.array([0] + [numbers.choice((0, 2, 5)) for _ in range(11)] + [0])

        def padding(size):
            return 0 if size & (size - 1) == 0 else 16 - size

        best = [0] + [10**9] * 12
        for j in range(1, 13):
            best[j] = min(best[i] + padding(int(places[j] - places[i])) + int(extra[j]) for i in range(j) if places[j] - places[i] <= 16)
        cuts = packing.choose_cuts(places, extra, 16, 1)
        assert sum(padding(int(places[b] - places[a])) + int(extra[b]) for a, b in zip(cuts, cuts[1:])) == best[12]


def test_main_text(spark):
    def page(body, more=""):
        return f'<html><body><header>Site</header><nav><a>Home</a></nav><div class="cookie-notice">Cookies</div><article><h1>A &amp; B</h1><p>{body}<br>two\n lines<p>Read our terms{more}</article><aside>x</aside><div id="comments"><p>nice</p></div><script>"<p>"</script><footer>f</footer>'

    rows = [(i, f"https://h.example/{i}", page(f"Body number {i} " * 9)) for i in range(8)] + [(8, "https://h.example/8", None), (9, None, ""), (10, "https://one.example/", page("Only"))]
    found = {row["page_id"]: row["main_text"] for row in pages.with_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == " ".join(["Body number 3"] * 9)  # all else is on every page of the host
    assert found[10] == "A & B\nOnly two lines\nRead our terms" and found[8] == found[9] == ""


def test_templates_are_decided_by_host(spark):
    notice = "All texts of this site may be copied if their source is named. " * 3
    rows = [(i, f"https://long.example/{i}", f"<article><p>{f'Story {i} ' * 80}</p><div>{notice}</div></article>") for i in range(8)]
    rows += [(8, "https://long.example/8", f"<article><p>Short news</p><div>{notice}</div></article>")]
    rows += [(10 + i, f"https://copies.example/{i}", f"<article><p>{'One story ' * 30}</p></article><footer>{i}</footer>") for i in range(6)]
    found = {row["page_id"]: row["main_text"] for row in pages.with_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[8] == "Short news" and found[3] == ("Story 3 " * 80).strip()
    assert all(found[10 + i] == ("One story " * 30).strip() for i in range(6))


def test_long_articles_match_their_template():
    def page(name, count):
        body = "\n".join(f"<p>{name} {i}{' <b>bold</b>' * (i % 3)}</p>" for i in range(count))
        return f"<article><h1>Site</h1>\n{body}\n<div><i>Share this</i></div>\n<p>All rights reserved</p>\n<ul><li>{name}</li></ul></article>"

    for count in (20, 90, 300):
        texts, _, nodes = pages.split_page(page("one", count), page("other", 130))
        assert [text for text, node in zip(texts, nodes) if node >= 0 and text != "bold"] == ["Site", "Share this", "All rights reserved"]


@pytest.mark.parametrize("side, hot_runs", [(repeats.SIDE, repeats.HOT_RUNS), (1, 1)])
def test_repeats_against_brute_force(spark, side, hot_runs):
    letters = random.Random(4)
    fresh = lambda n: "".join(letters.choices("abcdefghij é\n", k=n))
    shared, loop = fresh(150), "ab" * 80
    texts = [fresh(90) + shared + fresh(70), shared + fresh(20), fresh(30) + shared[20:110] + fresh(5), fresh(30) + shared[40:], fresh(300), loop, "", None, "short", fresh(60)]
    texts += [texts[4], texts[9]]
    rows = [(i, text) for i, text in enumerate(texts)]
    data = [(text or "").encode() for text in texts]
    count = Counter(text[i : i + 40] for text in data for i in range(len(text) - 39))
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), length=40, anchor=8, side=side, hot_runs=hot_runs)
    for row in found.collect():
        text = data[row["doc_id"]]
        gone = {j for i in range(len(text) - 39) if count[text[i : i + 40]] > 1 for j in range(i, i + 40)}
        assert hashlib.sha256(row["kept"]).digest() == hashlib.sha256(bytes(c for j, c in enumerate(text) if j not in gone)).digest()
        assert sum(part["end"] - part["start"] for part in row["removed"]) == len(gone)
