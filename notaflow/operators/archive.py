"""Copying note files to object storage under their base names.

Copies run on the executors, one Arrow batch at a time, through
``pyarrow.fs`` (local folders, HDFS, S3 and GCS alike). Each object is first
written under a name unique to the attempt and then moved onto its base name,
so a retried or speculative task overwrites the same object instead of adding
one, and readers never see a half-written file. The receipts are written to
a table once, so later reads of them do not repeat the copies.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

CONTENT_TYPE = "application/pdf"

RECEIPT_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), True),
        T.StructField("source_filename", T.StringType(), True),
        T.StructField("ok", T.BooleanType(), True),
        T.StructField("error", T.StringType(), True),
    ]
)


def _remove_own_staging(filesystem, staging: str) -> None:
    """Remove the attempt-unique staging object this task wrote, if it is still there."""
    from pyarrow import fs as pafs

    try:
        if filesystem.get_file_info(staging).type != pafs.FileType.NotFound:
            filesystem.delete_file(staging)
    except OSError:
        pass


def _copier(target: str):
    def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs as pafs

        filesystem, root = pafs.FileSystem.from_uri(target)
        root = root.rstrip("/")
        filesystem.create_dir(root, recursive=True)
        for batch in batches:
            paths = batch.column("path").to_pylist()
            names = batch.column("source_filename").to_pylist()
            contents = batch.column("content")
            oks, errors = [], []
            for i, name in enumerate(names):
                final = f"{root}/{name}"
                staging = f"{root}/.{uuid.uuid4().hex}.part"
                try:
                    data = contents[i].as_py() or b""
                    with filesystem.open_output_stream(staging, metadata={"Content-Type": CONTENT_TYPE}) as out:
                        out.write(data)
                    filesystem.move(staging, final)
                    oks.append(True)
                    errors.append(None)
                except Exception as exc:  # a failed copy is a receipt, not a failed job
                    oks.append(False)
                    errors.append(f"{type(exc).__name__}: {exc}")
                    _remove_own_staging(filesystem, staging)
            yield pa.RecordBatch.from_arrays(
                [pa.array(paths, pa.string()), pa.array(names, pa.string()), pa.array(oks, pa.bool_()),
                 pa.array(errors, pa.string())],
                names=RECEIPT_SCHEMA.fieldNames(),
            )

    return copy


def archive_files(files: DataFrame, target: str) -> DataFrame:
    """Copy each file's bytes to ``target/<source_filename>``; one receipt row per file (lazy)."""
    return files.select("path", "source_filename", "content").mapInArrow(_copier(target), RECEIPT_SCHEMA)

