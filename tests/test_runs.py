"""Jobs that run in several steps or link notes together, on small inputs made up for these tests."""

import glob
import json
import os

import pytest

from notaflow.plans import ledgering, publishing, review, searching
from notaflow.schema import CSV_KEYS

FILES = "path string, modification_time timestamp, length long, content binary"
LINES = "batch_file string, line_no long, line string"
LEDGER = "source_filename string, status string, run_id long, logged_at timestamp"
CASES = [f"000000{i}-11.2020.8.12.0001" for i in range(1, 8)]


@pytest.fixture()
def store(spark, scratch_dir):
    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/{name}.parquet")
        return scratch_dir

    return write


def files(texts):
    return [(f"/notes/{name}", None, len(text.encode()), bytearray(text.encode())) for name, text in texts.items()]


def test_archived_files_give_the_urls(spark, store, scratch_dir):
    store("note_files", files({"a.pdf": "one", "b.txt": "", "unnamed.pdf": "two"}) + [("/other/a.pdf", None, 3, bytearray(b"one"))], FILES)
    names = ["a.pdf", "a.pdf", "b.txt", "gone.pdf", "", None, 7]
    lines = [("f", i, json.dumps({"source_filename": name})) for i, name in enumerate(names)] + [("f", 99, "{broken")]
    store("record_lines", lines, LINES)
    rows = publishing.archive_and_publish(spark, scratch_dir, f"file://{scratch_dir}/objects").collect()
    urls = sorted((str(row["source_filename"]), (row["url_pdf"] or "").rsplit("/", 1)[-1]) for row in rows)
    assert urls == [("", ""), ("7", ""), ("None", ""), ("a.pdf", "a.pdf"), ("a.pdf", "a.pdf"), ("b.txt", "b.txt"), ("gone.pdf", "")]
    assert all(row["url_pdf"] == row["caminho_arquivo"] for row in rows)
    stored = {os.path.basename(path): open(path, "rb").read() for path in glob.glob(f"{scratch_dir}/objects/*")}
    assert stored == {"a.pdf": b"one", "b.txt": b""}


def test_repaired_csv_keeps_values_and_adds_the_tag(spark, store, scratch_dir):
    text = f'{CSV_KEYS[0]},{CSV_KEYS[3]},,{CSV_KEYS[4]}\r\n" ação, 1.pdf ","x ""y""\nz",ghost,\r\nb.pdf,?,,w,surplus\r\n'
    store("legacy_csv", [("one.csv", bytearray(text.encode("latin-1"))), ("empty.csv", bytearray(f"{CSV_KEYS[0]}\r\n".encode()))], "path string, content binary")
    got = publishing.repair_legacy_csv(spark, scratch_dir, tag="origem", value="antigo")
    assert got.columns[-1] == "origem" and len(got.columns) == 14
    rows = {tuple(row[c] for c in ("source_filename", "classificacao", "Assunto", "processo", "origem")) for row in got.collect()}
    assert rows == {(" ação, 1.pdf ", 'x "y"\nz', None, None, "antigo"), ("b.pdf", "?", "w", None, "antigo")}


def test_second_run_finishes_the_first(spark, store, scratch_dir):
    store("note_files", files({f"{i}.pdf": f"note {i}" for i in range(6)}), FILES)
    store("extract_ledger", [("0.pdf", "processed", 4, None), ("1.pdf", "failed", 4, None)], LEDGER)
    state = f"{scratch_dir}/state"
    rows = ledgering.resume_extraction(spark, scratch_dir, limit=2, state=state).collect()
    assert sorted((row["source_filename"], row["run"]) for row in rows) == [("1.pdf", 1), ("2.pdf", 1), ("3.pdf", 2), ("4.pdf", 2), ("5.pdf", 2)]
    again = ledgering.continue_extraction(spark, scratch_dir, state)
    assert spark.read.parquet(again["records"]).count() == 5
    assert spark.read.parquet(again["ledger"]).count() == 7


def test_disputes_follow_chains_of_notes(spark, store, scratch_dir):
    a, b, c, d, e, f, g = CASES
    texts = {"1.pdf": f"{c} e {d}", "2.pdf": f"{d}, {b}, {d}", f"{a} 3.pdf": b, "4.pdf": f"{f} {e}", "5.pdf": g, "6.pdf": "none"}
    store("note_files", files(texts), FILES)
    got = {row["processo"]: tuple(row)[1:] for row in review.linked_cases(spark, scratch_dir).collect()}
    assert got == {a: (a, 4, 1), b: (a, 4, 2), c: (a, 4, 1), d: (a, 4, 2), e: (e, 2, 1), f: (e, 2, 1), g: (g, 1, 1)}


def test_audit_names_contradicted_values(spark, store, scratch_dir):
    texts = {
        "partial.pdf": "CONCLUSÃO: parecer PARCIALMENTE favorável.\nCampo Grande",
        "negated.pdf": "CONCLUSÃO: parecer não\nfavorável ao pedido.\nCampo Grande",
        "inferred.pdf": "O parecer é desfavorável",
        "fine.pdf": "CONCLUSÃO: parecer favorável.\nCampo Grande",
        "person.pdf": "Requerente: Fulana de Tal\nO parecer é favorável",
    }
    store("note_files", files(texts), FILES)
    rows = review.audit_extracted_fields(spark, scratch_dir).collect()
    assert sorted((row["source_filename"], row["reason"], row["field"]) for row in rows) == [
        ("inferred.pdf", "inferred", "desfecho"),
        ("negated.pdf", "negated", "desfecho"),
        ("partial.pdf", "partial", "desfecho"),
        ("person.pdf", "person", "objeto"),
    ]


def test_stored_index_answers_without_the_records(spark, store, scratch_dir):
    texts = {"a.pdf": "insulina e insulina", "b.pdf": "outra insulina aqui", "c.pdf": "nada"}
    lines = [("f", i, json.dumps({"source_filename": name, "inteiro_teor": text})) for i, (name, text) in enumerate(texts.items())]
    store("record_lines", lines, LINES)
    store("upload_receipts", [], "source_filename string, ok boolean, error string, attempted_at timestamp")
    index = f"{scratch_dir}/index"
    searching.build_index(spark, scratch_dir, index)
    got = searching.search_text(spark, f"{scratch_dir}/absent", query="Insulina", index=index)
    assert [row["source_filename"] for row in got.collect()] == ["a.pdf", "b.pdf"]
    assert got.collect() == searching.search_text(spark, scratch_dir, query="insulina").collect()
    assert searching.search_text(spark, f"{scratch_dir}/absent", field="objeto", index=index).count() == 0
