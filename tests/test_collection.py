"""The collection built from every source, and the search indexes that are kept beside it. All notes and records are made up for these tests."""

import datetime
import json
import os

import pytest
from pyspark.sql import functions as F

from notaflow.operators import merge, outcomes, precedents
from notaflow.operators import search as S
from notaflow.operators import term_index as TI
from notaflow.plans import collection, searching
from notaflow.plans.extraction import extract_records
from notaflow.plans.publishing import _published, dedupe_records
from notaflow.schema import CSV_KEYS, RECORD_SCHEMA
from notaflow.sources import manifest

DAY = datetime.datetime(2024, 1, 1)
RUN = "source_filename string, status string, run_id long, logged_at timestamp"


def record(name, **values):
    return json.dumps({"source_filename": name, **values}, ensure_ascii=False)


def write(spark, folder, table, rows, schema):
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(os.path.join(folder, f"{table}.parquet"))


def write_files(spark, folder, files):
    rows = [(path, DAY + datetime.timedelta(days=day), len(data), bytearray(data)) for path, day, data in files]
    write(spark, folder, "note_files", rows, "path string, modification_time timestamp, length long, content binary")


FILES = [
    ("s3://in/a/1.pdf", 0, "NOTA TÉCNICA Nº 1 Medicamento: insulina".encode()),
    ("s3://in/b/1.pdf", 3, "NOTA TÉCNICA Nº 2 Medicamento: insulina nova".encode()),
    ("s3://in/a/bad.pdf", 0, b"\xff\xfe\x00"),
    ("s3://in/a/seen.pdf", 0, b"already processed"),
    ("s3://in/a/table.docx", 0, b"not a note"),
]


@pytest.fixture()
def sources(spark, scratch_dir):
    """Names in one, two or all sources, an invalid line, and dates that don't exist."""
    write_files(spark, scratch_dir, FILES)
    write(spark, scratch_dir, "extract_ledger", [("seen.pdf", "processed", 1, DAY)], RUN)
    lines = [
        record("1.pdf", desfecho="old"), record("seen.pdf", desfecho="first"), record("seen.pdf", desfecho="last", data_do_envio="3 de maio de 2024"),
        "{broken", "", record("gone.pdf", inteiro_teor=None), record("date.pdf", data_do_envio="31 de fevereiro de 2024"), record(None), record(""),
    ]
    write(spark, scratch_dir, "record_lines", [("f1", number, line) for number, line in enumerate(lines, 1)], "batch_file string, line_no long, line string")
    header = ",".join(CSV_KEYS)
    row = lambda name, kind: ",".join([name, kind] + [""] * (len(CSV_KEYS) - 2))
    exports = [("c1", [row("table.docx", "older export")]), ("c2", [row("table.docx", "first"), row("table.docx", "last"), row("seen.pdf", "x"), row("date.pdf", "x"), row("", "x")])]
    write(spark, scratch_dir, "legacy_csv", [(path, bytearray("\n".join([header, *rows]).encode())) for path, rows in exports], "path string, content binary")
    return scratch_dir


def test_collection_takes_the_strongest_source_of_every_name(spark, sources):
    root = f"{sources}/collection"
    rows = {row["source_filename"]: row for row in collection.build_collection(spark, sources, root).collect()}
    assert {name: row["origin"] for name, row in rows.items()} == {"1.pdf": "note", "seen.pdf": "record", "gone.pdf": "record", "table.docx": "csv"}
    assert rows["1.pdf"]["n_nota_tecnica"] == "2" and rows["seen.pdf"]["desfecho"] == "last" and rows["table.docx"]["tipo_arquivo"] == "last"
    assert rows["seen.pdf"]["data_do_envio"] == datetime.date(2024, 5, 3) and rows["gone.pdf"]["inteiro_teor"] == "" and rows["gone.pdf"]["is_legado"]
    assert [name for name, row in rows.items() if row["url_pdf"] is None] == ["gone.pdf"] and rows["1.pdf"]["caminho_arquivo"].endswith("/1.pdf")
    stored = {name: open(f"{root}/objects/{name}", "rb").read() for name in os.listdir(f"{root}/objects") if not name.startswith(".")}
    assert stored == {"1.pdf": FILES[1][2], "seen.pdf": FILES[3][2], "table.docx": FILES[4][2]}
    assert [tuple(row) for row in collection.rejects(spark, root).collect()] == [("date.pdf", "2024-02-31", "record")]
    assert [tuple(row) for row in collection.invalid_lines(spark, root).collect()] == [("f1", 4, "{broken")]
    entries = sorted((row["source_filename"], row["status"]) for row in collection.ledger(spark, root).collect())
    assert entries == [("1.pdf", "processed"), ("1.pdf", "processed"), ("bad.pdf", "failed"), ("seen.pdf", "processed")]


class Stopped(Exception):
    pass


def test_a_build_that_stops_leaves_the_old_collection(spark, sources, monkeypatch):
    root = f"{sources}/collection"
    collection.build(spark, sources, root)
    before = sorted(map(tuple, collection.serving(spark, root).collect()))
    entries = collection.ledger(spark, root).count()
    write_files(spark, sources, [*FILES, ("s3://in/c/new.pdf", 5, b"Parecer")])
    # what a build calls right after it wrote the ledger, the parsed lines, the receipts and the rows
    for module, function in [(collection, "read_run_records"), (collection, "_archived"), (collection.PB, "tag_legacy"), (manifest, "write_pointer")]:
        with monkeypatch.context() as patch:
            def stop(*args, **kwargs):
                raise Stopped

            patch.setattr(module, function, stop)
            with pytest.raises(Stopped):
                collection.build(spark, sources, root)
        assert sorted(map(tuple, collection.serving(spark, root).collect())) == before
        assert collection.ledger(spark, root).count() == entries
    collection.build(spark, sources, root)
    assert {row["source_filename"] for row in collection.serving(spark, root).collect()} == {row[0] for row in before} | {"new.pdf"}
    assert os.path.exists(f"{root}/objects/new.pdf")


TEXT = "source_filename string, " + ", ".join(f"{'Assunto' if f == 'assunto' else f} string" for f in S.SEARCH_FIELDS)


def test_a_refreshed_index_scores_like_a_new_one(spark, scratch_dir):
    text = lambda name, words: (name, words, None, None, "x", None, None, None)
    old = [text("a", "um dois dois"), text("b", "um tres"), text("c", None)]
    new = [text("b", "um quatro cinco"), text("d", "dois quatro")]
    table = lambda rows: spark.createDataFrame(rows, TEXT)
    TI.add_batch(spark, f"{scratch_dir}/grown", S.build_postings(table(old)), 3)
    TI.add_batch(spark, f"{scratch_dir}/grown", S.build_postings(table(new)), 1, S.build_postings(table(old[1:2])))
    TI.add_batch(spark, f"{scratch_dir}/built", S.build_postings(table([old[0], old[2], *new])), 4)
    grown, built = TI.read(spark, f"{scratch_dir}/grown"), TI.read(spark, f"{scratch_dir}/built")
    rows = lambda found: sorted(map(tuple, found.collect()))
    assert rows(grown.terms) == rows(built.terms) and rows(grown.postings) == rows(built.postings) and grown.names == built.names == 4
    for query in ("um", "tres", "dois quatro cinco"):
        assert rows(S.search(grown, "inteiro_teor", query)) == rows(S.search(built, "inteiro_teor", query))


def test_a_stored_index_is_read_for_its_terms_only(spark, scratch_dir):
    """A search scans the postings once; its statistics come from their own tables, read beforehand."""
    rows = [("a", *["um dois"] * 7), ("b", *["um"] * 7)]
    TI.add_batch(spark, scratch_dir, S.build_postings(spark.createDataFrame(rows, TEXT)), 2)
    found = S.search(TI.read(spark, scratch_dir), "objeto", "dois")
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert found.count() == 1 and plan.count("] parquet") == 1


@pytest.fixture()
def tables(data_root):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} is absent")
    return folder


def test_row_sets_answer_a_second_log(spark, tables, scratch_dir):
    first = searching.request_outcomes(spark, tables).count()
    loaded = spark.createDataFrame(
        [("yes", DAY.date(), "um dois"), ("yes", None, "dois"), (None, None, "dois dois tres"), ("no", DAY.date(), "quatro")], "desfecho string, data_do_envio date, objeto string"
    )
    for name in set(S.SEARCH_FIELDS) - {"objeto"}:
        loaded = loaded.withColumn(name, F.lit(None).cast("string"))
    outcomes.store_row_sets(loaded, f"{scratch_dir}/rows")
    requests = [(1, DAY, "objeto", "UM dois", 0), (2, DAY, "objeto", "quatro", None), (3, DAY, None, "um", 5), (4, DAY, "inteiro_teor", "um", 5)]
    write(spark, scratch_dir, "search_requests", requests, "request_id long, requested_at timestamp, field string, query string, k int")
    found = searching.request_outcomes(spark, scratch_dir, index=f"{scratch_dir}/rows")  # the folder has no records to load
    assert first and set(map(tuple, found.collect())) == {(1, "yes", 2, DAY.date(), DAY.date()), (1, None, 1, None, None), (2, "no", 1, DAY.date(), DAY.date())}


def test_precedents_equal_scoring_every_name_and_read_few_postings(spark, scratch_dir):
    """Of 3,000 records with a common item, only the levels that can hold one of the best are read."""
    items = [f"insulina {'caneta ' * (i % 40)}agulha{i % 7}" for i in range(3_000)]
    published = spark.createDataFrame([(f"{i:04}.pdf", item) for i, item in enumerate(items)], "source_filename string, objeto string")
    precedents.store(published, published.select("source_filename", F.lit("yes").alias("desfecho")), scratch_dir)
    index = precedents.read(spark, scratch_dir)
    asked = {"p": ("0000.pdf", "insulina"), "q": ("x", "Insulina"), "r": ("x", "agulha3 caneta"), "s": ("x", "nada"), "t": ("x", None)}
    notes = spark.createDataFrame([(path, *note) for path, note in asked.items()], "path string, source_filename string, objeto string")
    found = {(row["path"], row["rank"]): (row["precedent"], row["score"]) for row in precedents.search(notes, index, 3).collect()}
    plain = S.index_of(S.build_postings(published, ("objeto",)), 3_000)
    for path, (own, query) in asked.items():
        best = [(row["source_filename"], row["score"]) for row in S.search(plain, "objeto", query or "", 3_000).collect()]
        best = sorted(((name, round(score, 6)) for name, score in best if name != own), key=lambda row: (-row[1], row[0]))[:3]
        assert [found[path, rank] for rank in range(1, 4) if (path, rank) in found] == best and len(best) == (0 if path in "st" else 3)
    cost = {row["query"]: row for row in precedents.postings_read(notes, index, 3).collect()}
    assert set(cost) == {"insulina", "agulha3 caneta"} and cost["insulina"]["read"] * 5 < cost["insulina"]["postings"] <= 280


def test_small_runs_leave_a_large_record_table_alone(spark, scratch_dir, monkeypatch):
    row = lambda name, value: (name, *[value] * (len(RECORD_SCHEMA) - 1))
    table = lambda rows: spark.createDataFrame(rows, RECORD_SCHEMA)
    merge.store_current(table([row(f"{i}.pdf", "old") for i in range(1_000)]), scratch_dir)
    monkeypatch.setattr(merge, "CHANGES", 2)
    base = manifest.committed(spark, scratch_dir)["base"]
    want = {f"{i}.pdf": "old" for i in range(1_000)}
    for run in range(4):
        names = ["7.pdf", f"{run}.pdf", f"new{run}.pdf"]
        merge.merge_into(spark, table([row(name, f"run {run}") for name in dict.fromkeys(names)]), scratch_dir)
        want |= dict.fromkeys(names, f"run {run}")
        now = manifest.committed(spark, scratch_dir)
        assert now["base"] == base and len(now["changes"]) <= 2
    found = [(r["source_filename"], r["desfecho"]) for r in merge.read_current(spark, scratch_dir).collect()]
    assert len(found) == len(want) and dict(found) == want
    merge.merge_into(spark, table([row(f"{i}.pdf", "all") for i in range(500)]), scratch_dir)
    assert manifest.committed(spark, scratch_dir)["changes"] == [] and merge.read_current(spark, scratch_dir).filter("desfecho = 'all'").count() == 500
