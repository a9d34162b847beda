"""Which receipt, record and date count when records are published; rows and expectations are written by hand."""

import datetime
import json

from notaflow.plans import analytics, publishing

NOON = datetime.datetime(2024, 5, 1, 12)
LATER = NOON + datetime.timedelta(hours=1)
LINES = "batch_file string, line_no long, line string"
RECEIPTS = "source_filename string, ok boolean, error string, attempted_at timestamp"


def write(spark, folder, records, receipts=()):
    lines = [(batch, number, json.dumps(record)) for batch, number, record in records]
    spark.createDataFrame(lines, LINES).write.parquet(f"{folder}/record_lines.parquet")
    spark.createDataFrame(list(receipts), RECEIPTS).write.parquet(f"{folder}/upload_receipts.parquet")


def test_latest_receipt_decides_about_the_url(spark, scratch_dir):
    names = ["kept.pdf", "lost.pdf", "tie.pdf", "never.pdf"]
    receipts = [
        ("kept.pdf", False, "timeout", NOON),
        ("kept.pdf", True, None, LATER),
        ("lost.pdf", True, None, NOON),
        ("lost.pdf", False, "denied", LATER),
        ("tie.pdf", False, "timeout", NOON),
        ("tie.pdf", True, None, NOON),
    ]
    write(spark, scratch_dir, [("f", i, {"source_filename": name}) for i, name in enumerate(names)], receipts)
    urls = {row["source_filename"]: row["url_pdf"] for row in publishing.attach_urls(spark, scratch_dir).collect()}
    assert {name for name, url in urls.items() if url} == {"kept.pdf", "tie.pdf"} and set(urls) == set(names)
    retry = {tuple(row) for row in publishing.archive_retry_list(spark, scratch_dir).collect()}
    assert retry == {("lost.pdf", "failed", "denied"), ("never.pdf", "missing", None)}


def test_last_line_of_the_last_file_is_current(spark, scratch_dir):
    records = [("b", 2, "second"), ("b", 10, "tenth"), ("a", 99, "older file")]
    write(spark, scratch_dir, [(batch, number, {"source_filename": "x.pdf", "cid": cid}) for batch, number, cid in records] + [("c", 1, {"cid": "nameless"})])
    assert [(row["source_filename"], row["cid"]) for row in publishing.dedupe_records(spark, scratch_dir).collect()] == [("x.pdf", "tenth")]


def test_impossible_dates_are_set_aside(spark, scratch_dir):
    dates = {"leap.pdf": "29 de fevereiro de 2024", "never.pdf": "29 de fevereiro de 2023", "june.pdf": "31 de junho de 2020", "none.pdf": None}
    write(spark, scratch_dir, [("f", i, {"source_filename": name, "data_do_envio": date}) for i, (name, date) in enumerate(dates.items())])
    rejected = {row["source_filename"]: row["iso"] for row in publishing.date_rejects(spark, scratch_dir).collect()}
    assert rejected == {"never.pdf": "2023-02-29", "june.pdf": "2020-06-31"}
    loaded = {row["source_filename"]: row["data_do_envio"] for row in publishing.load_serving_table(spark, scratch_dir).collect()}
    assert loaded == {"leap.pdf": datetime.date(2024, 2, 29), "none.pdf": None}
    assert tuple(publishing.load_totals(spark, scratch_dir).first()) == (2, 2)


def test_notes_are_counted_per_year_and_outcome(spark, scratch_dir):
    text = "CONCLUSÃO: parecer favorável.\nCampo Grande, 3 de maio de 2021."
    rows = [(f"/notes/{name}", None, len(text.encode()), bytearray(text.encode())) for name in ("a.pdf", "b.pdf", "skipped.txt")]
    spark.createDataFrame(rows, "path string, modification_time timestamp, length long, content binary").write.parquet(f"{scratch_dir}/note_files.parquet")
    counted = analytics.outcomes_by_year(spark, scratch_dir).collect()
    assert len(counted) == 1 and 2 in tuple(counted[0]) and "Favorável" in tuple(counted[0])
