"""Inputs and interruptions that once lost or doubled records. All values are made up for these tests."""

import os

from pyspark.sql import functions as F

from notaflow.operators import incremental
from notaflow.operators.components import connected_components
from notaflow.schema import CSV_COLUMNS, CSV_KEYS, RECORD_COLUMNS
from notaflow.sources import legacy_csv, records, sinks
from notaflow.streaming import notes as stream_notes


def test_record_with_a_very_long_text_is_valid(spark):
    line = F.concat(F.lit('{"source_filename": "a.pdf", "inteiro_teor": "'), F.repeat(F.lit("x"), 21_000_000), F.lit('"}'))
    lines = spark.range(1).select(F.lit("f").alias("batch_file"), F.lit(1).alias("line_no"), line.alias("line"))
    assert records.read_records(lines).select(F.length("inteiro_teor")).first()[0] == 21_000_000


def _csv(spark, text):
    return legacy_csv.records(legacy_csv.parsed_files(spark.createDataFrame([("f", bytearray(text.encode()))], "path string, content binary")))


def test_quote_inside_a_cell_is_a_character(spark):
    head = f"{CSV_KEYS[0]},{CSV_KEYS[1]},{CSV_KEYS[2]}"
    rows = _csv(spark, f'{head}\na.pdf,tubo 12" longo,9\n,"x, ""y""\nz",8\n').select(*CSV_COLUMNS[:3]).collect()
    assert [tuple(row) for row in rows] == [("a.pdf", 'tubo 12" longo', "9"), (None, 'x, "y"\nz', "8")]


def test_first_of_two_columns_with_one_name_counts(spark):
    rows = _csv(spark, f"{CSV_KEYS[0]},{CSV_KEYS[1]},{CSV_KEYS[1]}\na.pdf,1,2\n").select(*CSV_COLUMNS[:2]).collect()
    assert [tuple(row) for row in rows] == [("a.pdf", "1")]


def test_csv_keeps_null_and_empty_apart(spark, scratch_dir):
    values = [("a.pdf", "", None), ("b.pdf", None, "")]
    table = spark.createDataFrame(values, "a string, b string, c string")
    table = table.select(*[F.col(name).alias(column) for name, column in zip("abc", RECORD_COLUMNS)], *[F.lit(None).cast("string").alias(c) for c in RECORD_COLUMNS[3:]])
    folder = os.path.join(scratch_dir, "csv")
    assert sinks.write_records_csv(table, folder)
    assert sorted(sinks.read_records_csv(spark, folder).collect(), key=str) == sorted(table.select(*CSV_COLUMNS).collect(), key=str)


def _files(spark, names):
    rows = [(f"/notes/{name}", bytearray(text), len(text)) for name, text in names]
    return spark.createDataFrame(rows, "path string, content binary, length long").withColumn("modification_time", F.current_timestamp())


def test_run_that_stopped_before_logging_adds_nothing_twice(spark, scratch_dir, monkeypatch):
    files = _files(spark, [("a.pdf", b"\xff\xfe\xff"), ("b.pdf", b"text"), ("c.pdf", b"text")])
    with monkeypatch.context() as stop:
        stop.setattr(incremental.L, "append_entries", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        try:
            incremental.extract_run(spark, files, scratch_dir)
        except RuntimeError:
            pass
    incremental.extract_run(spark, files, scratch_dir, limit=1)
    incremental.extract_run(spark, files, scratch_dir)
    found = incremental.read_run_records(spark, f"{scratch_dir}/records").groupBy("path").count().collect()
    assert sorted((row["path"], row["count"]) for row in found) == [("/notes/b.pdf", 1), ("/notes/c.pdf", 1)]


def test_stream_starts_again_after_a_stop_between_its_first_writes(spark, scratch_dir):
    folder, state = os.path.join(scratch_dir, "files"), os.path.join(scratch_dir, "state")
    files = _files(spark, [("a.pdf", b"text")])
    files.write.parquet(folder)
    ledger = spark.createDataFrame([], "source_filename string, status string, run_id long, logged_at timestamp")
    ledger.agg(F.lit(0).cast("long").alias("base_run")).write.parquet(f"{state}/base_run")
    stream_notes.extract_stream(spark, spark.readStream.schema(files.schema).parquet(folder), ledger, state, f"{state}/checkpoint")
    assert stream_notes.records_from_state(spark, state).count() == 1


def test_connected_components(spark):
    pairs = [(5, 4), (4, 3), (3, 9), (7, 8), (8, 7), (6, 6), (None, 1)] + [(100 + i, 101 + i) for i in range(40)]
    found = {row["node"]: row["component"] for row in connected_components(spark.createDataFrame(pairs, "a long, b long"), "a", "b").collect()}
    assert found == {3: 3, 4: 3, 5: 3, 9: 3, 7: 7, 8: 7, 6: 6} | {100 + i: 100 for i in range(41)}


def test_values_other_than_strings_stay_as_written(spark):
    values = {"processo": '{"b":1,"a":2}', "Assunto": "12.50", "cid": "1e3", "objeto": '{"x":1,"x":2}', "desfecho": "true", "n_nota_tecnica": "[1,2]"}
    line = '{"source_filename": "a \\"cid\\": 5.pdf", "extra": {"Assunto": 7.10}, ' + ", ".join(f'"{key}": {value}' for key, value in values.items()) + ', "data_do_envio": null}'
    row = records.read_records(spark.createDataFrame([("f", 1, line)], "batch_file string, line_no long, line string")).first()
    assert {key: row[key] for key in values} == values
    assert row["source_filename"] == 'a "cid": 5.pdf' and row["data_do_envio"] is None and row["inteiro_teor"] is None
