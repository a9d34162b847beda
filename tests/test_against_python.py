"""Jobs compared with plain-Python versions computed row by row from the same tables.

Runs over the small scale and the copy with nulls, repeated rows and repeated
keys. Each expected result is a direct reading of the job's purpose, written
without Spark.
"""

import collections
import datetime
import json
import os
import unicodedata

import pyarrow.parquet as pq
import pytest
import regex

from notaflow.plans import extraction, ledgering, publishing, reporting, searching

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(params=FOLDERS)
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is absent")
    return path


def naive(value):
    """Timestamps as naive UTC, the form Spark returns with the session time zone at UTC."""
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return value


def table(folder, name):
    rows = pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()
    return [{k: naive(v) for k, v in r.items()} for r in rows]


def bag(rows):
    return collections.Counter(tuple(r) for r in rows)


def spark_bag(df, cols=None):
    cols = cols or df.columns
    return bag([tuple(r[c] for c in cols) for r in df.collect()])


def base(path):
    return path.rsplit("/", 1)[-1]


def considered(folder):
    for r in table(folder, "note_files"):
        name = base(r["path"])
        if name.endswith(".pdf") and not name.startswith("."):
            yield r, name


def decoded(content):
    if not content:
        return None
    try:
        return content.decode("utf-8")
    except UnicodeDecodeError:
        return None


def kept(pages):
    n = len(pages)
    return [p for i, p in enumerate(pages) if n <= 20 or i < 10 or i >= n - 10]


def note_text(pages):
    return "".join(p + "\n" for p in kept(pages) if p != "")


def test_scan_and_failures(spark, folder):
    want = bag((r["path"], name, r["length"]) for r, name in considered(folder))
    got = spark_bag(extraction.scan_pdf_files(spark, folder), ["path", "source_filename", "length"])
    assert got == want
    want = bag((r["path"], decoded(r["content"]) is None) for r, _ in considered(folder))
    assert spark_bag(extraction.split_failures(spark, folder), ["path", "failed"]) == want


def test_pages_and_text(spark, folder):
    pages, ht, texts, profile, textless = [], [], [], [], []
    for r, name in considered(folder):
        text = decoded(r["content"])
        if text is None:
            pages.append((r["path"], None, None, None))
            continue
        split = text.split("\x0c")
        n = len(split)
        pages += [(r["path"], i + 1, n, p) for i, p in enumerate(split)]
        ht += [(r["path"], i + 1, n, p) for i, p in enumerate(split) if n <= 20 or i < 10 or i >= n - 10]
        t = note_text(split)
        texts.append((r["path"], t))
        profile.append((r["path"], n, sum(p == "" for p in split), min(n, 20), len(t)))
        if t.strip() == "" and not any(not c.isspace() for c in t):
            textless.append((r["path"], n))
    got = spark_bag(extraction.decode_pages(spark, folder), ["path", "page_no", "n_pages", "text"])
    assert got == bag(pages)
    assert spark_bag(extraction.head_tail_pages(spark, folder), ["path", "page_no", "n_pages", "text"]) == bag(ht)
    assert spark_bag(extraction.assemble_text(spark, folder), ["path", "inteiro_teor"]) == bag(texts)
    cols = ["path", "n_pages", "empty_pages", "kept_pages", "chars"]
    assert spark_bag(extraction.page_profile(spark, folder), cols) == bag(profile)
    assert spark_bag(extraction.textless_files(spark, folder), ["path", "n_pages"]) == bag(textless)


def test_resent_names(spark, folder):
    groups = collections.defaultdict(list)
    for r in table(folder, "note_files"):
        groups[base(r["path"])].append(r)
    want = bag(
        (name, len(rs), len({r["content"] for r in rs}))
        for name, rs in groups.items()
        if len(rs) >= 2
    )
    got = spark_bag(extraction.resent_names(spark, folder), ["source_filename", "copies", "distinct_contents"])
    assert got == want


def ledger_rows(folder):
    return table(folder, "extract_ledger")


def processed_names(folder):
    return {r["source_filename"] for r in ledger_rows(folder) if r["status"] == "processed"}


def pending(folder):
    done = processed_names(folder)
    return sorted(((name, r["path"]) for r, name in considered(folder) if name not in done))


def test_pending_and_batches(spark, folder):
    want = pending(folder)
    assert spark_bag(ledgering.pending_files(spark, folder), ["source_filename", "path"]) == bag(want)
    for limit, cut in [(5, want[:5]), (-3, want[: max(len(want) - 3, 0)]), (None, want), (10**6, want)]:
        got = ledgering.next_batch(spark, folder, limit).collect()
        assert sorted((r.pos, r.source_filename, r.path) for r in got) == [
            (i + 1, n, p) for i, (n, p) in enumerate(cut)
        ]
    ledger = ledger_rows(folder)
    totals = ledgering.ledger_totals(spark, folder, 5).first()
    assert (totals.pending, totals.processed, totals.failed) == (
        min(5, len(want)),
        sum(r["status"] == "processed" for r in ledger),
        sum(r["status"] == "failed" for r in ledger),
    )


def test_ledger_reports(spark, folder):
    ledger = ledger_rows(folder)
    got = spark_bag(ledgering.read_ledger(spark, folder), ["source_filename", "status", "run_id"])
    assert got == bag((r["source_filename"], r["status"], r["run_id"]) for r in ledger)

    runs = collections.defaultdict(list)
    for r in ledger:
        runs[r["run_id"]].append(r)
    want = bag(
        (
            run,
            len({r["source_filename"] for r in rs if r["status"] == "processed"}),
            len({r["source_filename"] for r in rs if r["status"] == "failed"}),
            len(rs),
        )
        for run, rs in runs.items()
    )
    assert spark_bag(ledgering.run_totals(spark, folder)) == want

    names = collections.defaultdict(list)
    for r in ledger:
        names[r["source_filename"]].append(r)
    failing = []
    status = []
    for name, rs in names.items():
        failed = [r["run_id"] for r in rs if r["status"] == "failed"]
        ok = [r["run_id"] for r in rs if r["status"] == "processed"]
        if failed:
            failing.append((name, len(failed), min(failed), max(failed), any(o > max(failed) for o in ok)))
        status.append(
            (name, "processed" if ok else "failed", len(rs), max(r["run_id"] for r in rs),
             max(r["logged_at"] for r in rs))
        )
    assert spark_bag(ledgering.failing_files(spark, folder)) == bag(failing)
    assert spark_bag(ledgering.ledger_current_status(spark, folder)) == bag(status)


def test_stale_processed(spark, folder):
    last = {}
    for r in ledger_rows(folder):
        if r["status"] == "processed":
            last[r["source_filename"]] = max(last.get(r["source_filename"], r["logged_at"]), r["logged_at"])
    want = bag(
        (r["path"], last[name])
        for r, name in considered(folder)
        if name in last and r["modification_time"] > last[name]
    )
    assert spark_bag(ledgering.stale_processed_files(spark, folder), ["path", "processed_at"]) == want


def test_incremental_run_and_ledger(spark, folder):
    todo = pending(folder)
    readable = {r["path"]: decoded(r["content"]) is not None for r, _ in considered(folder)}
    want = bag((name,) for name, path in todo if readable[path])
    assert spark_bag(ledgering.incremental_extract(spark, folder), ["source_filename"]) == want

    ledger = ledger_rows(folder)
    run = max((r["run_id"] for r in ledger), default=0) + 1
    after = [(r["source_filename"], r["status"], r["run_id"]) for r in ledger]
    after += [(name, "processed" if readable[path] else "failed", run) for name, path in todo]
    assert spark_bag(ledgering.ledger_after_run(spark, folder)) == bag(after)


def test_latest_receipts(spark, folder):
    by_name = collections.defaultdict(list)
    for r in table(folder, "upload_receipts"):
        by_name[r["source_filename"]].append(r)
    want = []
    for name, rs in by_name.items():
        top = max(r["attempted_at"] for r in rs)
        last = [r for r in rs if r["attempted_at"] == top]
        ok = any(r["ok"] for r in last)
        want.append((name, ok, top))
    got = publishing.latest_receipts(spark, folder)
    assert spark_bag(got, ["source_filename", "ok", "attempted_at"]) == bag(want)
    for r in got.collect():
        assert (r.error is None) == r.ok or (r.error is None and not r.ok)


def parse_line(line):
    """The record object of a line, or None when the line is not exactly one JSON object."""
    try:
        value = json.loads(line)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


FIELDS = ["tipo_arquivo", "processo", "Classificação", "Assunto", "cid", "n_nota_tecnica", "desfecho", "objeto",
          "classificador_do_objeto", "informacao_complementar", "data_do_envio", "medicamento_e_insumo"]


def filled(v):
    if v is None or isinstance(v, dict):
        return False
    if isinstance(v, str):
        return v.strip() != ""
    if isinstance(v, list):
        return len(v) > 0
    return True


def test_record_lines(spark, folder):
    lines = table(folder, "record_lines")
    valid, bad = [], []
    for r in lines:
        if r["line"].strip() == "":
            continue
        obj = parse_line(r["line"])
        if obj is None:
            bad.append((r["batch_file"], r["line_no"]))
        else:
            valid.append(obj)
    assert spark_bag(publishing.quarantine_bad_lines(spark, folder), ["batch_file", "line_no"]) == bag(bad)
    cov = {r.field: (r.extracted, r.missing) for r in reporting.field_coverage(spark, folder).collect()}
    for f in FIELDS:
        n = sum(filled(o.get(f)) for o in valid)
        assert cov[f] == (n, len(valid) - n), f


def analysed(query):
    return " ".join(regex.findall(r"[\p{L}\p{N}]+", unicodedata.normalize("NFC", query).lower()))


def test_search_query_counts(spark, folder):
    want = collections.Counter((r["field"], analysed(r["query"])) for r in table(folder, "search_requests"))
    got = spark_bag(searching.search_query_counts(spark, folder), ["field", "terms", "requests"])
    assert got == bag((f, t, n) for (f, t), n in want.items())


def decode_legacy(content):
    if content[:2] in (b"\xff\xfe", b"\xfe\xff"):
        return "utf-16", content.decode("utf-16")
    if content[:3] == b"\xef\xbb\xbf":
        return "utf-8-bom", content[3:].decode("utf-8")
    try:
        return "utf-8", content.decode("utf-8")
    except UnicodeDecodeError:
        return "latin-1", content.decode("latin-1")


def test_legacy_csv(spark, folder):
    import csv
    import io

    from notaflow.schema import CSV_COLUMNS, CSV_KEYS

    rows, profiles, encodings = [], [], []
    for r in table(folder, "legacy_csv"):
        encoding, text = decode_legacy(r["content"])
        parsed = list(csv.reader(io.StringIO(text, newline="")))
        header, data = parsed[0], parsed[1:]
        keep = [i for i, h in enumerate(header) if h.strip()]
        ghosts = len(header) - len(keep)
        encodings.append((r["path"], encoding, ghosts, len(data)))
        surplus = sum(len(cells) > len(header) for cells in data)
        profiles.append((r["path"], len(header), ghosts, surplus, ",".join(header[i] for i in keep)))
        for cells in data:
            by_name = {header[i]: (cells[i] if i < len(cells) and cells[i] != "" else None) for i in keep}
            rows.append((r["path"], *[by_name.get(k) for k in CSV_KEYS]))
    assert spark_bag(publishing.legacy_csv_import(spark, folder), ["path", *CSV_COLUMNS]) == bag(rows)
    assert spark_bag(publishing.legacy_csv_encodings(spark, folder)) == bag(encodings)
    assert spark_bag(publishing.drop_ghost_columns(spark, folder)) == bag(profiles)


def test_bulk_actions_hold_the_serving_rows(spark, folder):
    from notaflow.schema import SERVING_COLUMNS

    serving = [
        tuple(v.isoformat() if isinstance(v, datetime.date) else v for v in r)
        for r in publishing.load_serving_table(spark, folder).select(*SERVING_COLUMNS).collect()
    ]
    actions = [json.loads(r.action) for r in publishing.bulk_export_actions(spark, folder).collect()]
    assert {a["_index"] for a in actions} <= {publishing.DEFAULT_INDEX}
    assert all(set(a["_source"]) == set(SERVING_COLUMNS) for a in actions)
    assert bag(tuple(a["_source"][c] for c in SERVING_COLUMNS) for a in actions) == bag(serving)
