"""Properties of the column rules against their plain-Python definitions, on generated inputs.

The generated texts are made up: runs of letters, digits, many kinds of
whitespace, form feeds and accented letters, including empty strings.
"""

import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from notaflow.functions import fields as X
from notaflow.functions.patterns import MONTHS
from notaflow.functions.text import strip
from notaflow.operators import pages as PG

# Whitespace as str.isspace() sees it, plus characters that look like it but are not.
SPACES = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0        　"
NOT_SPACES = "​﻿"
TEXT = st.text(alphabet=st.sampled_from(list(SPACES + NOT_SPACES + "ab1çÃé.")), max_size=12)
SETTINGS = settings(max_examples=15, deadline=None)


def _column(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=30))
def test_strip_is_python_strip(spark, values):
    got = {r.i: r.s for r in _column(spark, values).select("i", strip(F.col("v")).alias("s")).collect()}
    assert got == {i: v.strip() for i, v in enumerate(values)}


@SETTINGS
@given(st.lists(st.lists(st.sampled_from(["", " ", "p", "q r", " "]), min_size=1, max_size=45), min_size=1, max_size=8))
def test_kept_pages_and_text(spark, files):
    df = spark.createDataFrame([(i, "\x0c".join(p)) for i, p in enumerate(files)], "i int, content string")
    pages = PG.page_array(F.col("content").cast("binary"))
    out = df.select("i", F.size(PG.kept_pages(pages)).alias("kept"), PG.assemble(PG.kept_pages(pages)).alias("text"))
    got = {r.i: (r.kept, r.text) for r in out.collect()}

    def expected(p):
        if not "\x0c".join(p):
            return None, None  # zero bytes: the file fails
        kept = p if len(p) <= 20 else p[:10] + p[-10:]
        return len(kept), "".join(x + "\n" for x in kept if x != "")

    assert got == {i: expected(p) for i, p in enumerate(files)}


DATE_TOKENS = st.sampled_from(["1", "07", "31", "de", "De", "março", "MARÇO", "dezembro", "maio.", "2024", "24", "x"])
DATE_WORDS = st.lists(DATE_TOKENS, max_size=7).flatmap(
    lambda tokens: st.lists(st.sampled_from([" ", "  ", "\t", " "]), min_size=len(tokens), max_size=len(tokens)).map(
        lambda gaps: "".join(g + t for g, t in zip(gaps, tokens))
    )
)


def python_iso(words):
    tokens = words.lower().split()
    if len(tokens) < 5 or tokens[2] not in MONTHS:
        return None
    day = tokens[0] if len(tokens[0]) != 1 else "0" + tokens[0]
    return f"{tokens[4]}-{MONTHS[tokens[2]]}-{day}"


def python_date(iso):
    if iso is None or len(iso) != 10:
        return None
    try:
        return datetime.date.fromisoformat(iso)
    except ValueError:
        return None


@SETTINGS
@given(st.lists(DATE_WORDS, min_size=1, max_size=30))
def test_iso_date_is_python_rule(spark, values):
    out = _column(spark, values).select(
        "i", X.iso_date_string(F.col("v")).alias("iso"), X.iso_date(F.col("v")).alias("day")
    )
    got = {r.i: (r.iso, r.day) for r in out.collect()}
    want = {i: (python_iso(v), python_date(python_iso(v))) for i, v in enumerate(values)}
    assert got == want


@SETTINGS
@given(st.lists(st.text(alphabet=st.sampled_from(list(SPACES + "ab")), max_size=16), min_size=1, max_size=30))
def test_normalize_text_is_python_rule(spark, values):
    got = {r.i: r.n for r in _column(spark, values).select("i", X.normalize_text(F.col("v")).alias("n")).collect()}
    want = {i: " ".join(line.strip() for line in v.split("\n") if line.strip()) for i, v in enumerate(values)}
    assert got == want


def test_results_do_not_depend_on_partitioning(spark, data_root):
    import os

    import pytest

    from notaflow.operators.extract import extract_records, notes
    from notaflow.plans import reporting
    from notaflow.sources.note_files import scan_files

    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} is absent")
    files = scan_files(spark.read.parquet(os.path.join(folder, "note_files.parquet")))
    one = extract_records(notes(files.repartition(1)))
    many = extract_records(notes(files.repartition(13, "content")))
    assert sorted(one.collect()) == sorted(many.collect())
    total = reporting.coverage_summary(spark, folder).first().documents
    assert all(r.extracted + r.missing == total for r in reporting.field_coverage(spark, folder).collect())


CODE_TEXT = st.text(alphabet=st.sampled_from(list("aZk12.3 \nDdiagnósticoDIAGNÓSTICO")), max_size=40)


@SETTINGS
@given(st.lists(CODE_TEXT, min_size=1, max_size=40))
def test_diagnosed_code_is_the_greedy_pattern(spark, values):
    from notaflow.functions import patterns as P
    from notaflow.functions.text import first_match

    out = _column(spark, values).select(
        "i", X.diagnosed_code(F.col("v")).alias("fast"), first_match(F.col("v"), P.CID_DIAGNOSIS).alias("greedy")
    )
    assert all(r.fast == r.greedy for r in out.collect())
