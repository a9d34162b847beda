"""Jobs compared with the DuckDB SQL that states their rows, run over the same tables.

Every ``<NAME>_SQL`` constant of the ``*_sql`` modules states the rows of the
job ``<name>``; both run over the small scale and the copy with nulls,
repeated rows and repeated keys, and must return the same bag of rows with
the same column names.
"""

import collections
import datetime
import os

import duckdb
import pytest

from notaflow.plans import (
    analytics,
    catalog,
    catalog_sql,
    extraction,
    extraction_sql,
    ledgering,
    ledgering_sql,
    merging,
    merging_sql,
    publishing,
    publishing_sql,
    reporting,
    reporting_sql,
    searching,
    searching_sql,
    streams,
)

FOLDERS = ["sf0.001", "odd"]
JOB_MODULES = [catalog, extraction, analytics, ledgering, merging, publishing, reporting, searching, streams]
SQL_MODULES = [catalog_sql, extraction_sql, ledgering_sql, merging_sql, publishing_sql, reporting_sql, searching_sql]


def _cases():
    cases = []
    for module in SQL_MODULES:
        for constant in sorted(vars(module)):
            if not constant.endswith("_SQL"):
                continue
            name = constant[: -len("_SQL")].lower()
            jobs = [getattr(m, name) for m in JOB_MODULES if callable(getattr(m, name, None))]
            assert jobs, f"no job named {name}"
            cases.append(pytest.param(jobs[0], getattr(module, constant), id=name))
    return cases


def _value(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, bytearray):
        return bytes(v)
    return v


@pytest.fixture(params=FOLDERS)
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is absent")
    return path


def _duckdb_over(folder):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for entry in sorted(os.listdir(folder)):
        if entry.endswith(".parquet"):
            path = os.path.join(folder, entry).replace("'", "''")
            con.sql(f"CREATE VIEW {entry[: -len('.parquet')]} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("job, sql", _cases())
def test_job_equals_its_sql(spark, folder, job, sql):
    got = job(spark, folder)
    want = _duckdb_over(folder).sql(sql)
    assert got.columns == want.columns
    got_rows = collections.Counter(tuple(_value(r[c]) for c in got.columns) for r in got.collect())
    want_rows = collections.Counter(tuple(_value(v) for v in r) for r in want.fetchall())
    assert got_rows == want_rows
