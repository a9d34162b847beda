"""What keeps long listings and large texts cheap: short batches, slices of paths, parts of names and broadcast URLs."""

import json

import pytest
from pyspark.sql import functions as F

from notaflow.operators import incremental, ledger, publish
from notaflow.plans import publishing
from notaflow.sources import records
from notaflow.streaming import notes as stream_notes

LEDGER = "source_filename string, status string, run_id long, logged_at timestamp"


def _files(spark, count):
    rows = [(f"/notes/{i % 7}/n{i:03}.pdf", bytearray(f"nota {i}".encode() if i % 5 else b"\xff\xfe\xff"), 6) for i in range(count)]
    return spark.createDataFrame(rows, "path string, content binary, length long").withColumn("modification_time", F.current_timestamp())


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString(), df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("limit", [1, 10, 700, 4999, 5000, 9000, -4990, -1, -6000])
def test_next_batch_cuts_where_a_full_sort_would(spark, limit):
    pending = spark.range(5000).select(
        F.concat(F.lit("n"), (F.col("id") * 7919 % 1000).cast("string")).alias("source_filename"), F.format_string("/p/%05d", "id").alias("path")
    )
    want = sorted(tuple(row) for row in pending.collect())[: limit if limit > 0 else max(5000 + limit, 0)]
    got = sorted(ledger.next_batch(pending, limit).select("pos", "source_filename", "path").collect())
    assert [tuple(row) for row in got] == [(i + 1, *row) for i, row in enumerate(want)]


def test_short_batch_sorts_few_rows(spark):
    pending = spark.range(50_000).select(F.format_string("n%05d", "id").alias("source_filename"), F.lit("/p").alias("path"))
    kept = ledger.up_to(pending, ["source_filename", "path"], 10, sampled=5000)
    assert 10 <= kept.count() < 500


def test_next_batch_of_nothing(spark):
    nothing = spark.createDataFrame([], "source_filename string, path string")
    assert [ledger.next_batch(nothing, limit).count() for limit in (None, 5, -5)] == [0, 0, 0]


def test_run_in_slices_gives_the_rows_of_one_pass(spark, scratch_dir, monkeypatch):
    files = _files(spark, 12).repartition(8)
    files = files.unionAll(files.filter("path LIKE '%n003%'"))  # a repeated row must not fall into two slices
    whole = incremental.extract_run(spark, files, f"{scratch_dir}/whole")
    written = []
    write = incremental._write_partition

    def stop_in_third_slice(df, path, *more):
        written.append(path)
        if sum(p.endswith("/records") for p in written) == 3:
            raise RuntimeError("stopped")
        write(df, path, *more)

    with monkeypatch.context() as stop, pytest.raises(RuntimeError):
        stop.setattr(incremental, "_write_partition", stop_in_third_slice)
        incremental.extract_run(spark, files, f"{scratch_dir}/sliced", paths_at_once=5)
    sliced = incremental.extract_run(spark, files, f"{scratch_dir}/sliced", paths_at_once=100)
    rows = [sorted(tuple(row) for row in incremental.read_run_records(spark, run["records"]).drop("modification_time").collect()) for run in (whole, sliced)]
    assert rows[0] == rows[1] and len(rows[0]) == 10
    entries = [sorted((row["source_filename"], row["status"]) for row in ledger.read_ledger(spark, run["ledger"]).collect()) for run in (whole, sliced)]
    assert entries[0] == entries[1]


def test_no_content_is_shuffled_at_one_path_a_slice(spark, scratch_dir):
    _files(spark, 4).write.parquet(f"{scratch_dir}/files")
    files = spark.read.parquet(f"{scratch_dir}/files")
    batch = files.select("path", F.lit("n").alias("source_filename"))
    slices = list(incremental.sliced_files(spark, files, batch, scratch_dir, 1, most=1))
    assert [number for number, _ in slices] == [0, 1, 2, 3]
    for _, chosen in slices:
        physical = _plan(chosen)[1]
        assert chosen.count() == 1
        assert "Exchange hashpartitioning" not in physical and "GreaterThanOrEqual(path" in physical


def test_stream_reads_only_the_parts_of_its_names(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(stream_notes, "ENTRIES_PER_PART", 2)
    _files(spark, 12).write.parquet(f"{scratch_dir}/files")
    done = spark.createDataFrame([(f"n{i:03}.pdf", "processed", 1, None) for i in range(1, 40, 2)], LEDGER)
    state = f"{scratch_dir}/state"
    arriving = spark.readStream.schema(spark.read.parquet(f"{scratch_dir}/files").schema).parquet(f"{scratch_dir}/files")
    stream_notes.extract_stream(spark, arriving, done, state, f"{state}/checkpoint")
    found = {row["source_filename"] for row in stream_notes.records_from_state(spark, state).collect()}
    assert found == {f"n{i:03}.pdf" for i in (2, 4, 6, 8)}
    parts = spark.read.parquet(f"{state}/base_run").first()["parts"]
    processed = spark.read.parquet(f"{state}/processed")
    some = stream_notes.known_names(spark.createDataFrame([("n001.pdf",)], "source_filename string"), processed, parts)
    assert "n001.pdf" in {row[0] for row in some.collect()} and some.count() < processed.count() == 20


def test_publishing_moves_no_text_and_parses_once(spark, scratch_dir, monkeypatch):
    lines = [(f"f{i % 3}", i, json.dumps({"source_filename": f"{i % 4}.pdf", "inteiro_teor": "texto"})) for i in range(20)]
    lines += [("f0", 90, "{broken"), ("f1", 91, "  "), ("f2", 92, None)]
    spark.createDataFrame(lines, "batch_file string, line_no long, line string").write.parquet(f"{scratch_dir}/lines")
    given = spark.read.parquet(f"{scratch_dir}/lines")
    receipts = spark.createDataFrame([("1.pdf", True, None), ("2.pdf", False, "full")], "source_filename string, ok boolean, error string")
    receipts = receipts.withColumn("attempted_at", F.current_timestamp())
    assert "Exchange hashpartitioning" not in _plan(publish.publish(records.valid_lines(given), receipts, "e", "b"))[1]
    found = []
    for most in (publish.BROADCAST_NAMES, 0):
        monkeypatch.setattr(publish, "BROADCAST_NAMES", most)
        out = f"{scratch_dir}/out-{most}"
        publishing.publish_records_job(spark, given, receipts, out)
        found.append(sorted(str(row) for row in publishing.published_rows(spark, out).collect()))
        assert [tuple(row) for row in publishing.quarantined_lines(spark, out).collect()] == [("f0", 90, "{broken")]
        assert spark.read.json(f"{out}/totals").first().asDict() == {"records": 20, "archived": 5}
    assert found[0] == found[1]


def test_publishing_nothing(spark, scratch_dir):
    lines = spark.createDataFrame([], "batch_file string, line_no long, line string")
    receipts = spark.createDataFrame([], "source_filename string, ok boolean, error string, attempted_at timestamp")
    publishing.publish_records_job(spark, lines, receipts, f"{scratch_dir}/out")
    assert publishing.published_rows(spark, f"{scratch_dir}/out").count() == 0


def test_many_searches_make_no_row_for_every_match(spark, monkeypatch):
    """Blocks and parts of any size give the answers of one search at a time, equal scores by name."""
    from notaflow.operators import blocks
    from notaflow.operators import search as S

    texts = [f"dose {'de ' * (i % 5)}insulina{i % 3} {'agulha' if i % 2 else 'caneta'}" for i in range(120)]  # made up, many of them equal
    published = spark.createDataFrame([(f"{i * 37 % 120}.pdf", text) for i, text in enumerate(texts)], "source_filename string, objeto string")
    index = S.index_of(S.build_postings(published, ("objeto",)), 120)
    asked = {1: ("dose", 3), 2: ("Insulina1 agulha", 7), 3: ("de caneta nada", 1_000), 4: ("nada", 5), 5: ("agulha insulina1", None), 6: ("dose", 0)}
    requests = spark.createDataFrame([(i, "objeto", *query) for i, query in asked.items()], "request_id long, field string, query string, k int")
    monkeypatch.setattr(blocks, "POSTINGS_PER_BLOCK", 50)
    monkeypatch.setattr(blocks, "ANSWERS_PER_PART", 40)
    answers = S.answer_requests(requests, index)
    found = {(row["request_id"], row["rank"]): (row["source_filename"], round(row["score"], 9)) for row in answers.collect()}
    want = {}
    for i, (query, k) in asked.items():
        every = [(row["source_filename"], round(row["score"], 9)) for row in S.search(index, "objeto", query, 1_000).collect()]
        best = sorted(every, key=lambda row: (-row[1], row[0]))[: 10 if k is None else k]
        want |= {(i, rank): row for rank, row in enumerate(best, 1)}
    assert found == want and len(found) > 90
    assert "FlatMapCoGroupsInArrow" in answers._jdf.queryExecution().toString()
    one = S.answer_requests(S.for_best_only(requests), index).collect()  # a row for each answered request is enough to find the others
    assert sorted(row["request_id"] for row in one) == [1, 2, 3, 5]
    assert {row["request_id"] for row in S.unanswered(requests, answers).collect()} == {4, 6}


def test_precedents_of_many_notes_list_only_the_best(spark, scratch_dir, monkeypatch):
    from notaflow.operators import blocks, precedents

    items = [f"insulina caneta{i % 4} {'agulha ' * (i % 3)}dose{i % 25}" for i in range(150)]  # made up
    published = spark.createDataFrame([(f"{i:03}.pdf", item) for i, item in enumerate(items)], "source_filename string, objeto string")
    precedents.store(published, published.select("source_filename", F.lit("yes").alias("desfecho")), scratch_dir)
    notes = published.selectExpr("source_filename AS path", "source_filename", "objeto")
    listed = []

    def counted(queries, *others):
        found = blocks.best_names(queries, *others).cache()
        listed.append((found.count(), queries.count()))
        return found

    monkeypatch.setattr(precedents, "best_names", counted)
    index = precedents.read(spark, scratch_dir)
    search = lambda: sorted(map(tuple, precedents.search(notes, index, 2).collect()))
    whole = search()
    monkeypatch.setattr(blocks, "POSTINGS_PER_BLOCK", 200)
    monkeypatch.setattr(blocks, "ANSWERS_PER_PART", 50)
    assert search() == whole and len(whole) == 300
    assert listed[0][0] <= 3 * listed[0][1]  # one name more than wanted for each query
