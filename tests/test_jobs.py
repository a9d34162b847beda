"""Sinks, legacy CSV, incremental runs, streams, archive copies and search on small built inputs.

All names, texts and values below are made up for the tests.
"""

import glob
import json
import math
import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from notaflow.operators import coverage as C
from notaflow.operators import search as S
from notaflow.operators.archive import archive_files
from notaflow.plans import ledgering, merging, reporting, streams
from notaflow.schema import CSV_KEYS, RECORD_COLUMNS, RECORD_KEYS
from notaflow.sources import legacy_csv as LC
from notaflow.sources import sinks as SK
from notaflow.sources.note_files import scan_files

RECORD_DDL = ", ".join(f"{c} string" for c in RECORD_COLUMNS)


def record(name, **values):
    row = {c: None for c in RECORD_COLUMNS}
    row.update(source_filename=name, **values)
    return tuple(row[c] for c in RECORD_COLUMNS)


def part_files(folder, suffix):
    return sorted(glob.glob(os.path.join(folder, f"part-*{suffix}")))


def test_records_json_round_trip(spark, scratch_dir):
    rows = [
        record("ação 1.pdf", tipo_arquivo="Nota Técnica", inteiro_teor="linha\n\"aspas\""),
        record("b.pdf", classificacao="Não identificado"),
    ]
    df = spark.createDataFrame(rows, RECORD_DDL)
    out = os.path.join(scratch_dir, "json")
    SK.write_records_json(df, out)
    lines = [ln for f in part_files(out, ".json") for ln in open(f, encoding="utf-8").read().splitlines()]
    assert len(lines) == 2
    for ln in lines:
        assert list(json.loads(ln)) == list(RECORD_KEYS)
        assert "\\u00e7" not in ln
    assert any('"Classificação":"Não identificado"' in ln for ln in lines)
    assert any('"processo":null' in ln for ln in lines)
    back = SK.read_records_json(spark, out)
    assert sorted(back.collect()) == sorted(df.collect())


def test_records_csv_bytes(spark, scratch_dir):
    rows = [record("a, b.pdf", Assunto='diz "sim"\r\nfim', cid=" C50 "), record("c.pdf")]
    df = spark.createDataFrame(rows, RECORD_DDL).repartition(1)
    out = os.path.join(scratch_dir, "csv")
    assert SK.write_records_csv(df, out)
    data = b"".join(open(f, "rb").read() for f in part_files(out, ".csv"))
    assert data.startswith(b"\xef\xbb\xbf" + ",".join(CSV_KEYS).encode("utf-8") + b"\r\n")
    assert data.count(b"\xef\xbb\xbf") == 1
    assert b'"diz ""sim""\r\nfim"' in data
    assert b'" C50 "' in data or b", C50 ," in data
    back = SK.read_records_csv(spark, out)
    want = df.drop("inteiro_teor")
    assert sorted(back.collect()) == sorted(want.collect())
    empty = os.path.join(scratch_dir, "empty")
    assert not SK.write_records_csv(df.limit(0), empty)
    assert not os.path.exists(empty)


def test_bulk_action_chunks(spark, scratch_dir):
    serving = spark.range(7).select(F.col("id").cast("string").alias("source_filename"),
                                    F.lit(None).cast("string").alias("cid"),
                                    F.to_date(F.lit("2024-02-29")).alias("data_do_envio"),
                                    F.lit(True).alias("is_legado")).repartition(1)
    out = os.path.join(scratch_dir, "bulk")
    SK.write_bulk_actions(serving, out, "notas", chunk=3)
    sizes = [len(open(f, encoding="utf-8").read().splitlines()) for f in part_files(out, ".txt")]
    assert sorted(sizes) == [1, 3, 3]
    first = json.loads(open(part_files(out, ".txt")[0], encoding="utf-8").readline())
    assert first["_index"] == "notas"
    assert first["_source"]["cid"] is None
    assert first["_source"]["data_do_envio"] == "2024-02-29"
    assert first["_source"]["is_legado"] is True


HEADER = ",".join(CSV_KEYS)


def test_legacy_csv_mixed_encodings(spark):
    # made-up exports: BOM and ghost columns, Latin-1, UTF-16, a surplus cell, quoted line breaks
    utf8_bom = ("﻿" + HEADER + ",, \r\n" + 'a.pdf,Parecer,,"x, ""y""\r\nz"\r\n').encode("utf-8")
    latin1 = (HEADER + "\n" + "ç.pdf,Nota Técnica,1,2,3,4,5,6,7,8,9,10,11,surplus\n").encode("latin-1")
    utf16 = (HEADER + "\r\n" + "ã.pdf,Parecer\r\n").encode("utf-16")
    plain = (HEADER + "\n").encode("utf-8")
    files = spark.createDataFrame(
        [("u8", utf8_bom), ("l1", latin1), ("u16", utf16), ("hdr", plain)], "path string, content binary"
    )
    parsed = LC.parsed_files(files)
    profile = {r.path: r for r in LC.file_profile(parsed).collect()}
    assert {p: r.encoding for p, r in profile.items()} == {
        "u8": "utf-8-bom", "l1": "latin-1", "u16": "utf-16", "hdr": "utf-8"
    }
    assert profile["u8"].ghost_columns == 2 and profile["u8"].header_cells == 15
    assert profile["l1"].rows_with_surplus == 1
    assert profile["u8"].data_rows == 1 and profile["hdr"].data_rows == 0
    assert profile["u8"].columns_kept == HEADER
    rows = {r.source_filename: r for r in LC.records(parsed).collect()}
    assert set(rows) == {"a.pdf", "ç.pdf", "ã.pdf"}
    assert rows["a.pdf"].classificacao == 'x, "y"\r\nz'
    assert rows["a.pdf"].processo is None
    assert rows["ç.pdf"].medicamento_e_insumo == "11"
    assert rows["ã.pdf"].Assunto is None


def make_tables(folder, notes, ledger, record_lines=None, receipts=None):
    """Write small note_files / extract_ledger (and optional record tables) as Parquet."""
    os.makedirs(folder, exist_ok=True)
    ts = pa.timestamp("us", tz="UTC")
    pq.write_table(
        pa.table(
            {
                "path": [p for p, _, _ in notes],
                "modification_time": pa.array([m for _, m, _ in notes], ts),
                "length": [len(c) for _, _, c in notes],
                "content": pa.array([c for _, _, c in notes], pa.binary()),
            }
        ),
        os.path.join(folder, "note_files.parquet"),
    )
    pq.write_table(
        pa.table(
            {
                "source_filename": [n for n, _, _ in ledger],
                "status": [s for _, s, _ in ledger],
                "run_id": pa.array([r for _, _, r in ledger], pa.int64()),
                "logged_at": pa.array([0] * len(ledger), ts),
            }
        ),
        os.path.join(folder, "extract_ledger.parquet"),
    )


NOTE = "Parecer nº 7\fAssunto: insulina\nConclusão: favorável\nGoiânia, 2 de maio de 2024".encode("utf-8")


def corpus():
    notes = [(f"file:/d/r{i % 3}/{i:03d} Parecer.pdf", i * 1000, NOTE) for i in range(12)]
    notes += [("file:/d/x/bad.pdf", 0, b"\xff\xfe\x00"), ("file:/d/x/empty.pdf", 0, b""),
              ("file:/d/y/000 Parecer.pdf", 99_000, NOTE + b" nova")]
    ledger = [("001 Parecer.pdf", "processed", 1), ("002 Parecer.pdf", "failed", 1), ("002 Parecer.pdf", "failed", 2)]
    return notes, ledger


def test_limited_runs_equal_one_full_run(spark, scratch_dir):
    from notaflow.operators import ledger as L
    from notaflow.operators.incremental import extract_run

    notes, ledger = corpus()
    make_tables(scratch_dir, notes, ledger)
    files = spark.read.parquet(os.path.join(scratch_dir, "note_files.parquet"))
    seed = spark.read.parquet(os.path.join(scratch_dir, "extract_ledger.parquet"))

    full = os.path.join(scratch_dir, "full")
    L.seed_ledger(seed, f"{full}/ledger")
    extract_run(spark, files, full)

    stepped = os.path.join(scratch_dir, "stepped")
    L.seed_ledger(seed, f"{stepped}/ledger")
    for _ in range(4):
        extract_run(spark, files, stepped, limit=4)
    # a rerun with nothing pending adds nothing
    extract_run(spark, files, stepped, limit=4)

    def paths(state):
        return sorted(r.path for r in spark.read.parquet(f"{state}/records").collect())

    assert paths(full) == paths(stepped)
    assert len(paths(full)) == len(set(paths(full))) == 12  # 11 pending readable names, one name twice
    entries = spark.read.parquet(f"{full}/ledger").filter("run_id = 3").collect()
    assert sorted((r.source_filename, r.status) for r in entries if r.status == "failed") == [
        ("bad.pdf", "failed"), ("empty.pdf", "failed")
    ]


def test_rerun_after_stop_adds_no_record_twice(spark, scratch_dir):
    from notaflow.operators import ledger as L
    from notaflow.operators.incremental import extract_run

    notes, ledger = corpus()
    make_tables(scratch_dir, notes, ledger)
    files = spark.read.parquet(os.path.join(scratch_dir, "note_files.parquet"))
    state = os.path.join(scratch_dir, "state")
    L.seed_ledger(spark.read.parquet(os.path.join(scratch_dir, "extract_ledger.parquet")), f"{state}/ledger")
    run = extract_run(spark, files, state, limit=5)
    # simulate a stop after the records were written but before the ledger entries
    ledger_files = glob.glob(f"{state}/ledger/run_id={run['run_id']}")
    assert ledger_files
    for d in ledger_files:
        shutil.rmtree(d)
    again = extract_run(spark, files, state, limit=5)
    assert again["run_id"] == run["run_id"]
    got = [r.path for r in spark.read.parquet(f"{state}/records").collect()]
    assert len(got) == len(set(got)) == 5


def test_stream_extract_resumes(spark, scratch_dir):
    notes, ledger = corpus()
    make_tables(scratch_dir, notes, ledger)
    arriving = os.path.join(scratch_dir, "arriving")
    stream_dir = os.path.join(arriving, "note_files.parquet")
    os.makedirs(stream_dir)
    table = pq.read_table(os.path.join(scratch_dir, "note_files.parquet"))
    pq.write_table(table.slice(0, 8), os.path.join(stream_dir, "part-0.parquet"))
    shutil.copyfile(os.path.join(scratch_dir, "extract_ledger.parquet"), os.path.join(arriving, "extract_ledger.parquet"))
    state = os.path.join(scratch_dir, "stream-state")
    first = streams.stream_extract(spark, arriving, state=state).count()
    pq.write_table(table.slice(8), os.path.join(stream_dir, "part-1.parquet"))
    got = streams.stream_extract(spark, arriving, state=state)
    batch = ledgering.incremental_extract(spark, scratch_dir)
    assert 0 < first < got.count()
    assert sorted(got.collect()) == sorted(batch.collect())


def test_stream_coverage_resumes(spark, scratch_dir, data_root):
    source = os.path.join(data_root, "odd", "record_lines.parquet")
    if not os.path.exists(source):
        pytest.skip("odd tables are absent")
    table = pq.read_table(source)
    folder = os.path.join(scratch_dir, "lines")
    stream_dir = os.path.join(folder, "record_lines.parquet")
    os.makedirs(stream_dir)
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), os.path.join(stream_dir, "part-0.parquet"))
    state = os.path.join(scratch_dir, "cov-state")
    streams.stream_coverage(spark, folder, state=state).collect()
    pq.write_table(table.slice(half), os.path.join(stream_dir, "part-1.parquet"))
    got = streams.stream_coverage(spark, folder, state=state)
    want = reporting.field_coverage(spark, os.path.join(data_root, "odd"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_archive_copies_exact_bytes(spark, scratch_dir):
    notes, _ = corpus()
    files = spark.createDataFrame([(p, c) for p, _, c in notes], "path string, content binary")
    target = os.path.join(scratch_dir, "bucket")
    receipts = archive_files(scan_files(files), target).collect()
    assert len(receipts) == len(notes) and all(r.ok for r in receipts)
    stored = {os.path.basename(p): open(p, "rb").read() for p in glob.glob(os.path.join(target, "*"))}
    assert stored["empty.pdf"] == b"" and stored["bad.pdf"] == b"\xff\xfe\x00"
    assert stored["005 Parecer.pdf"] == NOTE
    assert stored["000 Parecer.pdf"] in (NOTE, NOTE + b" nova")
    assert not [n for n in os.listdir(target) if n.startswith(".")]


def test_upsert_keeps_one_row_per_name(spark, data_root):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("odd tables are absent")
    got = merging.upsert_records(spark, folder)
    names = [r.source_filename for r in got.select("source_filename").collect()]
    assert len(names) == len(set(names))
    new = {r.source_filename for r in ledgering.incremental_extract(spark, folder).collect()}
    assert new <= set(names)


def test_bm25_matches_formula(spark):
    docs = {"a": ["insulina", "dose", "insulina"], "b": ["dose"], "c": ["insulina", "x", "y", "z"]}
    postings = spark.createDataFrame(
        [("objeto", t, d, tf) for d, terms in docs.items() for t in set(terms) for tf in [terms.count(t)]],
        "field string, term string, source_filename string, tf long",
    )
    got = S.search(S.index_of(postings, 4), "objeto", "INSULINA Dose", 10).collect()
    n, avg = 4, sum(len(t) for t in docs.values()) / 4

    def score(d):
        total = 0.0
        for q in ("insulina", "dose"):
            tf = docs[d].count(q)
            if tf == 0:
                continue
            df = sum(q in t for t in docs.values())
            idf = math.log(1 + (n - df + 0.5) / (df + 0.5))
            total += idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(docs[d]) / avg))
        return total

    want = sorted(((score(d), d) for d in docs), key=lambda x: (-x[0], x[1]))
    assert [(r.rank, r.source_filename) for r in got] == [(i + 1, d) for i, (_, d) in enumerate(want)]
    for r, (s, _) in zip(got, want):
        assert r.score == pytest.approx(s)
    assert S.search(S.index_of(postings, 4), "objeto", "   ", 10).count() == 0
    assert S.search(S.index_of(postings, 4), "objeto", "dose", 0).count() == 0


def test_markdown_rates_round_half_even(spark):
    flags = [(i == 0,) + (False,) * 11 for i in range(32)]
    flagged = spark.createDataFrame(flags, ", ".join(f"_f{i} boolean" for i in range(1, 13)))
    lines = [r.line for r in C.coverage_markdown(C.field_coverage(flagged)).orderBy("line_no").collect()]
    assert "| tipo_arquivo | 1 | 31 | 3.12% |" in lines
    assert lines[0] == "# Relatório de Extração de Metadados"
    assert any(ln.startswith("Campos com 100% de extração:   Nenhum") for ln in lines)


def test_empty_coverage_is_twelve_zero_rows(spark):
    flagged = spark.createDataFrame([], ", ".join(f"_f{i} boolean" for i in range(1, 13)))
    rows = C.field_coverage(flagged).collect()
    assert len(rows) == 12 and all(r.extracted == 0 and r.missing == 0 and r.rate == 0.0 for r in rows)
    tiers = {r.tier: r.fields for r in C.coverage_tiers(C.field_coverage(flagged)).collect()}
    assert tiers["full"] == "Nenhum" and tiers["partial"] == "Nenhum"


def test_line_validity_matches_python_json(spark):
    import json as pyjson

    from notaflow.sources import records as R

    # made-up extraction output lines, valid and broken in the ways a writer can break them
    lines = [
        '{"source_filename": "a.pdf", "cid": "C50"}',
        '  {"source_filename": "b.pdf"}  ',
        "{}",
        '{"a": 1} {"b": 2}',
        '{"a": 1},{"b": 2}',
        '[{"a": 1}]',
        "5",
        '"texto"',
        '{"a": 1} x',
        '{"source_filename": "c.pdf", "desfecho": "Favo',
        "{'a': 1}",
        '{"a": 1}}',
        "",
        "   ",
        '{"Classificação": "x", "objeto": ["a", "b"], "cid": null, "n_nota_tecnica": 12}',
    ]
    df = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "batch_file string, line_no long, line string")
    got = {r.line_no: (r.blank, r.valid) for r in R.parse_lines(df).collect()}

    def expected(line):
        if not line.strip():
            return True, False
        try:
            return False, isinstance(pyjson.loads(line), dict)
        except ValueError:
            return False, False

    assert got == {i: expected(line) for i, line in enumerate(lines)}
    values = R.read_records(df).filter("line_no = 14").first()
    assert values.classificacao == "x" and values.objeto == '["a","b"]' and values.cid is None
    assert values.n_nota_tecnica == "12"


def test_python_decoder_gives_the_same_records(spark, data_root):
    from notaflow.plans import extraction

    def form_feed_decoder(content: bytes) -> list:
        """The built-in page rule written as a Python decoder."""
        if not content:
            raise ValueError("empty file")
        return content.decode("utf-8").split("\x0c")

    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} is absent")
    built_in = extraction.extract_records(spark, folder)
    decoded = extraction.extract_records(spark, folder, decoder=form_feed_decoder)
    assert decoded.columns == built_in.columns
    assert sorted(decoded.collect()) == sorted(built_in.collect())


def test_decoder_failures_stay_with_their_file(spark):
    from notaflow.operators import pages as PG

    def picky(content: bytes) -> list:
        if content.startswith(b"%bad"):
            raise RuntimeError("cannot open")
        return [None, content.decode("utf-8")]

    # made-up file contents
    files = spark.createDataFrame(
        [("x/a.pdf", bytearray(b"%bad")), ("x/b.pdf", bytearray(b"texto"))], "path string, content binary"
    )
    rows = {r.path: r for r in PG.with_pages(files, picky).collect()}
    assert rows["x/a.pdf"].failed and rows["x/a.pdf"].pages is None
    assert rows["x/a.pdf"].error == "RuntimeError: cannot open"
    assert not rows["x/b.pdf"].failed and rows["x/b.pdf"].pages == ["", "texto"]


def test_hot_query_salting_keeps_every_answer(spark):
    # made-up request log: one query asked 50 times, one asked twice
    reqs = spark.createDataFrame(
        [(i, "q-hot", "objeto", 2) for i in range(50)] + [(100, "q-cold", "objeto", 1), (101, "q-cold", "objeto", 3)],
        "request_id long, qkey string, field string, k int",
    )
    ranked = spark.createDataFrame(
        [("q-hot", "objeto", r, f"h{r}.pdf", 1.0 / r) for r in (1, 2, 3)]
        + [("q-cold", "objeto", r, f"c{r}.pdf", 1.0 / r) for r in (1, 2)],
        "qkey string, field string, rank int, source_filename string, score double",
    )
    asked = reqs.groupBy("qkey", "field").agg(F.count(F.lit(1)).alias("asked"))
    hot = S.hot_queries(asked, per_salt=10, max_salts=4)
    assert [(r.qkey, r[-1]) for r in hot.collect()] == [("q-hot", 4)]
    got = sorted((r.request_id, r.rank) for r in S.join_answers(reqs, ranked, hot).collect())
    want = sorted([(i, r) for i in range(50) for r in (1, 2)] + [(100, 1), (101, 1), (101, 2)])
    assert got == want


def test_stream_publish_resumes(spark, scratch_dir, data_root):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("odd tables are absent")
    table = pq.read_table(os.path.join(odd, "record_lines.parquet"))
    folder = os.path.join(scratch_dir, "lines")
    stream_dir = os.path.join(folder, "record_lines.parquet")
    os.makedirs(stream_dir)
    shutil.copyfile(os.path.join(odd, "upload_receipts.parquet"), os.path.join(folder, "upload_receipts.parquet"))
    third = table.num_rows // 3
    pq.write_table(table.slice(0, third), os.path.join(stream_dir, "part-0.parquet"))
    state = os.path.join(scratch_dir, "publish-state")
    first = streams.stream_publish(spark, folder, state=state).count()
    pq.write_table(table.slice(third), os.path.join(stream_dir, "part-1.parquet"))
    got = streams.stream_publish(spark, folder, state=state)
    again = streams.stream_publish(spark, folder, state=state)
    want = publishing_rows(spark, odd)
    assert 0 < first < got.count()
    assert sorted(got.collect()) == sorted(again.collect()) == sorted(want)


def publishing_rows(spark, folder):
    from notaflow.plans import publishing

    return publishing.publish_records(spark, folder).collect()


def test_earlier_checkpoint_and_record_arrays(spark, scratch_dir):
    from notaflow.schema import RECORD_COLUMNS
    from notaflow.sources import earlier_outputs as EO

    # a made-up checkpoint and a made-up indented record array
    checkpoint = os.path.join(scratch_dir, "checkpoint.json")
    with open(checkpoint, "w", encoding="utf-8") as f:
        json.dump({"processed": ["a.pdf", "b.pdf"], "failed": ["c.pdf", "c.pdf"]}, f, indent=4)
    got = sorted((r.source_filename, r.status, r.run_id) for r in EO.read_checkpoint(spark, checkpoint).collect())
    assert got == [("a.pdf", "processed", 0), ("b.pdf", "processed", 0), ("c.pdf", "failed", 0), ("c.pdf", "failed", 0)]
    assert EO.read_checkpoint(spark, os.path.join(scratch_dir, "absent.json")).count() == 0

    records = os.path.join(scratch_dir, "records.json")
    with open(records, "w", encoding="utf-8") as f:
        json.dump(
            [
                {"source_filename": "a.pdf", "Classificação": "Não identificado", "objeto": ["x", "y"], "extra": 1},
                {"source_filename": "b.pdf", "cid": None},
            ],
            f,
            ensure_ascii=False,
            indent=4,
        )
    rows = {r.source_filename: r for r in EO.read_record_arrays(spark, records).collect()}
    assert list(EO.read_record_arrays(spark, records).columns) == list(RECORD_COLUMNS)
    assert rows["a.pdf"].classificacao == "Não identificado"
    assert json.loads(rows["a.pdf"].objeto) == ["x", "y"]
    assert rows["b.pdf"].cid is None and rows["b.pdf"].tipo_arquivo is None


def test_decode_pages_with_a_decoder(spark):
    from notaflow.operators import pages as PG

    def two_pages(content: bytes) -> list:
        if not content:
            raise ValueError("empty file")
        return [content.decode("utf-8"), None]

    # made-up file contents
    files = spark.createDataFrame(
        [("x/a.pdf", "a.pdf", bytearray(b"um")), ("x/b.pdf", "b.pdf", bytearray(b""))],
        "path string, source_filename string, content binary",
    )
    rows = sorted(tuple(r) for r in PG.decode_pages(files, two_pages).collect())
    assert rows == [
        ("x/a.pdf", "a.pdf", 1, 2, "um", None),
        ("x/a.pdf", "a.pdf", 2, 2, "", None),
        ("x/b.pdf", "b.pdf", None, None, None, "ValueError: empty file"),
    ]


def test_pdf_decoder_fails_files_alone_without_its_library(spark):
    import importlib.util

    from notaflow.operators import pages as PG
    from notaflow.sources.pdf import pdf_pages

    if importlib.util.find_spec("pdfplumber") is not None:
        pytest.skip("pdfplumber is installed; this checks the behaviour without it")
    # made-up file contents
    files = spark.createDataFrame([("x/a.pdf", bytearray(b"%PDF-1.4"))], "path string, content binary")
    row = PG.with_pages(files, pdf_pages).first()
    assert row.failed and row.pages is None and row.error.startswith("ModuleNotFoundError")


def test_hot_key_join_equals_the_plain_join(spark):
    from notaflow.operators.skew import hot_key_join

    # made-up listing: one name on 40 paths, others once
    left = spark.createDataFrame(
        [(f"p{i}", "scan.pdf") for i in range(40)] + [(f"q{i}", f"n{i}.pdf") for i in range(10)],
        "path string, source_filename string",
    )
    right = spark.createDataFrame([("scan.pdf", 1), ("n1.pdf", 2), ("n2.pdf", 3), ("other.pdf", 4)], "source_filename string, v int")
    for how in ("inner", "left", "left_semi", "left_anti"):
        plain = sorted(tuple(r) for r in left.join(right, ["source_filename"], how).collect())
        split = hot_key_join(left, right, ["source_filename"], how, ["path"], per_task=5, max_salts=4)
        assert sorted(tuple(r) for r in split.select(*left.join(right, ["source_filename"], how).columns).collect()) == plain


def test_scores_equal_with_every_term_split(spark, data_root, monkeypatch):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} is absent")
    from notaflow.plans import searching

    index = searching.stored_index(spark, folder)
    queries = spark.createDataFrame(
        [("q1", "inteiro_teor", "insulina"), ("q1", "inteiro_teor", "de"), ("q2", "objeto", "medicamento")],
        "qkey string, field string, term string",
    )

    def scores():
        return {(r.qkey, r.source_filename): r.score for r in S.score_queries(queries, index).collect()}

    plain = scores()
    monkeypatch.setattr(S, "POSTINGS_PER_TASK", 1)
    split = scores()
    assert plain and split.keys() == plain.keys()
    assert all(math.isclose(split[k], plain[k], rel_tol=1e-12) for k in plain)


def test_binary_folder_reads_as_note_files(spark, scratch_dir):
    from notaflow.operators.extract import extract_records, notes
    from notaflow.sources.note_files import read_binary_folder, scan_files

    folder = os.path.join(scratch_dir, "drop")
    os.makedirs(folder)
    # made-up note files; Spark's listing skips zero-byte files and names starting with '_'
    files = {"12 N.T caso.pdf": "NOTA TÉCNICA Nº 12/2024\x0cCID-10: C50.9", "_oculto.pdf": "x", "vazio.pdf": "",
             "outro.PDF": "y"}
    for name, text in files.items():
        with open(os.path.join(folder, name), "wb") as f:
            f.write(text.encode("utf-8"))
    table = read_binary_folder(spark, folder)
    assert table.columns == ["path", "modification_time", "length", "content"]
    records = extract_records(notes(scan_files(table))).collect()
    assert [(r.source_filename, r.n_nota_tecnica, r.cid, r.tipo_arquivo) for r in records] == [
        ("12 N.T caso.pdf", "12/2024", "C50.9", "Nota Técnica")
    ]
