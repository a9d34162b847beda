"""The word model against exact sums and known word order. All texts are made up for these tests."""

import random

import numpy as np
import pyarrow as pa
import pytest

from notaflow.llm import scoring

CYCLE = [f"w{i}" for i in range(40)]


@pytest.fixture(scope="module")
def table(spark):
    rows = [(i, " ".join(CYCLE[(i + j) % 40] for j in range(400))) for i in range(200)]
    rows += [(1000 + i, f"rare{i} " * (1 + i % 2)) for i in range(3000)] + [(5000, None), (5001, ""), (5002, " \n")]
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(2)


@pytest.fixture(scope="module", params=[scoring.OWN_LEAVES, 20], ids=["own leaves", "shared leaves"])
def model(table, request):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(scoring, "OWN_LEAVES", request.param)
        return scoring.train_words(table)


def test_probabilities_of_all_words_add_up_to_one(model):
    words = CYCLE + [f"rare{i}" for i in range(3000)]
    for before, after in (("w3 w4", "w6 w7"), ("", ""), ("rare7", "w1")):
        texts = pa.array([f"{before} {word} {after}" for word in words])
        logs, sizes = model.log_probabilities(texts)
        at = np.concatenate(([0], np.cumsum(sizes)[:-1])) + len(before.split())
        assert np.exp(logs[at]).sum() == pytest.approx(1, abs=1e-3)


def test_every_word_depends_on_both_sides(model):
    def score(text):
        return model.log_probabilities(pa.array([text]))[0].sum()

    text = CYCLE[5:25]
    swapped = text.copy()
    swapped[8], swapped[11] = text[11], text[8]  # both equally frequent
    assert score(" ".join(text)) > score(" ".join(swapped)) + 1
    middle = [model.log_probabilities(pa.array([text]))[0][2] for text in ("w3 w4 w5 w6 w7", "w13 w14 w5 w6 w7", "w3 w4 w5 w16 w17")]
    assert middle[0] > max(middle[1:])


def test_the_vocabulary_grows_with_the_words(spark):
    numbers = random.Random(3)
    sizes = []
    for docs in (20, 200, 2000):
        texts = [(" ".join(f"x{int(numbers.paretovariate(0.3)) % 1_000_000}" for _ in range(100)),) for _ in range(docs)]
        vocabulary = scoring.count_words(spark.createDataFrame(texts, "text string"))
        different = len({word for text in texts for word in text[0].split()})
        assert len(vocabulary.hashes) + (vocabulary.sharing[vocabulary.sharing > 1].sum()) <= different
        assert vocabulary.counts.sum() >= 100 * docs
        sizes.append(len(vocabulary.hashes))
    assert sizes[0] < sizes[1] < sizes[2] <= scoring.OWN_LEAVES * 200_000 ** (1 / 3) * 1.1
