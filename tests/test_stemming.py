"""The Portuguese light stemmer against a plain-Python version of the same rules, and stemmed search.

Words below are ordinary Portuguese vocabulary or made up for the tests.
"""

import math
import os

import pytest
from pyspark.sql import functions as F

from notaflow.functions.stemming import ACCENTED, PLAIN, light_stem, portuguese_stop_words
from notaflow.operators import search as S
from notaflow.plans import searching


def plain_stem(word: str) -> str:
    """The stemming rules written as ordinary string code."""
    if len(word) < 4:
        return word
    w = word
    n = len(w)
    if n > 4 and w.endswith("es") and w[-3] in "rslz":
        w = w[:-2]
    elif n > 3 and w.endswith("ns"):
        w = w[:-2] + "m"
    elif n > 4 and (w.endswith("eis") or w.endswith("éis")):
        w = w[:-3] + "el"
    elif n > 4 and w.endswith("ais"):
        w = w[:-3] + "al"
    elif n > 4 and w.endswith("óis"):
        w = w[:-3] + "ol"
    elif n > 4 and w.endswith("is"):
        w = w[:-1] + "l"
    elif n > 3 and (w.endswith("ões") or w.endswith("ães")):
        w = w[:-3] + "ão"
    elif n > 6 and w.endswith("mente"):
        w = w[:-5]
    elif n > 3 and w.endswith("s"):
        w = w[:-1]
    n = len(w)
    if n > 3 and w.endswith("a"):
        if n > 7 and w.endswith(("inha", "iaca", "eira")):
            w = w[:-1] + "o"
        elif n > 6 and w.endswith(("osa", "ica", "ida", "ada", "iva", "ama")):
            w = w[:-1] + "o"
        elif n > 6 and w.endswith("ona"):
            w = w[:-3] + "ão"
        elif n > 6 and w.endswith("ora"):
            w = w[:-1]
        elif n > 6 and w.endswith("esa"):
            w = w[:-3] + "ês"
        elif n > 6 and w.endswith("na"):
            w = w[:-1] + "o"
    if len(w) > 4 and w[-1] in "aeo":
        w = w[:-1]
    return w.translate(str.maketrans(ACCENTED, PLAIN))


WORDS = [
    "insulina", "insulinas", "medicamentos", "ações", "papéis", "animais", "lençóis", "funis", "pães",
    "homens", "rapidamente", "professora", "portuguesa", "bonitinha", "famosa", "mulheres", "luzes",
    "casa", "lei", "cid", "óis", "es", "", "amostras", "tratamento",
]


def test_known_stems(spark):
    df = spark.createDataFrame([(w,) for w in WORDS], "w string")
    got = {r.w: r.s for r in df.select("w", light_stem(F.col("w")).alias("s")).collect()}
    assert got["insulinas"] == got["insulina"] == "insulin"
    assert got["ações"] == "acao"
    assert got["lençóis"] == "lencol"
    assert got["cid"] == "cid"
    assert got == {w: plain_stem(w) for w in WORDS}


def test_stems_of_all_indexed_terms(spark, data_root):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} is absent")
    terms = searching.build_postings(spark, folder).select("term").distinct()
    got = {r.term: r.stem for r in terms.select("term", light_stem(F.col("term")).alias("stem")).collect()}
    assert len(got) > 100
    assert got == {t: plain_stem(t) for t in got}


def test_stemmed_search_finds_other_forms(spark):
    published = spark.createDataFrame(
        [
            ("a.pdf", "uso de insulinas e medicamentos"),
            ("b.pdf", "insulina"),
            ("c.pdf", "outro assunto de um paciente"),
        ],
        "source_filename string, inteiro_teor string",
    )
    for f in ("n_nota_tecnica", "Assunto", "objeto", "medicamento_e_insumo", "informacao_complementar",
              "classificador_do_objeto"):
        published = published.withColumn(f, F.lit(None).cast("string"))
    stop = portuguese_stop_words()
    postings = S.stemmed_postings(S.build_postings(published), stop)
    rows = S.search(S.index_of(postings, 3), "inteiro_teor", "Insulina", 10, lambda q: S.stemmed_query_terms(q, stop)).collect()
    assert [r.source_filename for r in rows] == ["b.pdf", "a.pdf"]
    # the stop word "de" is not indexed, so field lengths count 3, 1 and 3 kept words
    avglen = 7 / 3
    idf = math.log(1 + (3 - 2 + 0.5) / (2 + 0.5))
    for r, length in zip(rows, (1, 3)):
        assert r.score == pytest.approx(idf * 2.2 / (1 + 1.2 * (0.25 + 0.75 * length / avglen)))
    assert not S.search(S.index_of(postings, 3), "inteiro_teor", "de", 10, lambda q: S.stemmed_query_terms(q, stop)).collect()
