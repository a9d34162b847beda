"""One commit over several tables: a manifest file that names the version of each.

Versions are folders that never change once a manifest names them. A reader
loads the manifest first and then only what it names, so it never sees tables
of different runs together. A new manifest is written beside the old one and a
pointer is switched to it last; a run that stops earlier leaves readers with
the old versions.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession

from notaflow.sources.sinks import POINTER, read_pointer, write_file, write_pointer
from notaflow.streaming.runner import path_exists


def commit(spark: SparkSession, root: str, versions: dict) -> None:
    """Make ``versions`` (any JSON value per table) what readers of ``root`` see from now on."""
    name = f"manifest-{uuid.uuid4().hex[:12]}.json"
    write_file(spark, f"{root}/{name}", json.dumps(versions, indent=1))
    write_pointer(spark, root, name)


def committed(spark: SparkSession, root: str) -> dict:
    """The versions that the last commit named; nothing before the first one."""
    if not path_exists(spark, f"{root}/{POINTER}"):
        return {}
    name = read_pointer(spark, root)
    return json.loads("\n".join(row.value for row in spark.read.text(f"{root}/{name}", wholetext=True).collect()))
