"""Writers for record files, CSV exports, bulk index actions and table pointers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from notaflow.schema import COLUMN_TO_KEY, CSV_COLUMNS, CSV_KEYS, RECORD_COLUMNS, RECORD_KEYS
from notaflow.sources.records import ANY_LENGTH

BOM = "\ufeff"
BULK_CHUNK = 500
POINTER = "_CURRENT"
#: What the CSV reader puts in for a cell with nothing, not even quotes; it then makes it null.
_NO_VALUE = "\x00none\x00"


def _as_keys(df: DataFrame, columns) -> DataFrame:
    return df.select(*[F.col(c).alias(COLUMN_TO_KEY.get(c, c)) for c in columns])


def write_records_json(records: DataFrame, folder: str, columns: tuple[str, ...] = RECORD_COLUMNS) -> None:
    """Overwrite ``folder`` with JSON Lines: the keys of ``columns`` in that order, nulls kept, UTF-8 unescaped."""
    _as_keys(records, columns).write.mode("overwrite").option("ignoreNullFields", "false").json(folder)


def read_records_json(spark: SparkSession, folder: str) -> DataFrame:
    """Records written by ``write_records_json`` (or any JSON Lines with the record keys)."""
    schema = ", ".join(f"`{k}` STRING" for k in RECORD_KEYS)
    df = spark.read.schema(schema).options(mode="FAILFAST", **ANY_LENGTH).json(folder)
    return df.select(*[F.col(f"`{k}`").alias(c) for k, c in zip(RECORD_KEYS, RECORD_COLUMNS)])


def csv_cell(c: Column) -> Column:
    """One CSV cell: null as nothing, quoted (with doubled quotes) when empty or with a comma, quote or line break."""
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(c.isNull(), F.lit("")).when(c.rlike('[",\r\n]|^$'), quoted).otherwise(c)


def _csv_header(keys) -> str:
    return BOM + ",".join(keys)


def _is_first_in_file() -> Column:
    """Whether a row is its partition's first: the low 33 bits of Spark's row ids count within the partition."""
    return F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0


def write_records_csv(records: DataFrame, folder: str, extra: tuple[str, ...] = ()) -> bool:
    """Write the 13 non-text columns, then the ``extra`` ones, as CSV for spreadsheet tools; nothing for no rows.

    Every part file starts with a UTF-8 byte-order mark and the header, uses
    CRLF line ends and double-quote quoting with doubled quotes, keeps values
    exactly (line breaks inside values included), and writes null as nothing
    and an empty string as ``""``. Lines are built with column functions and
    written as text. Returns whether it wrote.
    """
    if records.isEmpty():
        return False
    line = F.concat_ws(",", *[csv_cell(F.col(c)) for c in (*CSV_COLUMNS, *extra)])
    header = F.lit(_csv_header((*CSV_KEYS, *extra)) + "\r\n")
    lines = records.select(F.when(_is_first_in_file(), F.concat(header, line)).otherwise(line).alias("value"))
    lines.write.mode("overwrite").option("lineSep", "\r\n").text(folder)
    _rename_parts(records.sparkSession, folder, ".txt", ".csv")
    return True


def _rename_parts(spark: SparkSession, folder: str, old: str, new: str) -> None:
    """Give the part files this job just wrote in ``folder`` the extension ``new``."""
    fs, path, jvm = _fs(spark, folder)
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("part-") and name.endswith(old):
            target = jvm.org.apache.hadoop.fs.Path(path, name[: -len(old)] + new)
            fs.rename(status.getPath(), target)


def read_records_csv(spark: SparkSession, folder: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Read CSV written by ``write_records_csv``: values exact, nulls and empty strings apart."""
    schema = ", ".join(f"`{c}` STRING" for c in (*CSV_COLUMNS, *extra))
    reader = spark.read.schema(schema).options(header="true", multiLine="true", lineSep="\r\n", escape='"', emptyValue="", nullValue=_NO_VALUE, mode="FAILFAST")
    return reader.option("pathGlobFilter", "*.csv").csv(folder)


def bulk_actions(serving: DataFrame, index: str) -> DataFrame:
    """One JSON index action per row: ``_index`` and the full row as ``_source`` (nulls kept)."""
    source = F.struct(*[F.col(c) for c in serving.columns])
    action = F.struct(F.lit(index).alias("_index"), source.alias("_source"))
    return serving.select(F.to_json(action, {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"}).alias("action"))


def write_bulk_actions(serving: DataFrame, folder: str, index: str, chunk: int = BULK_CHUNK) -> None:
    """Write bulk actions as text files of at most ``chunk`` lines each."""
    bulk_actions(serving, index).write.mode("overwrite").option("maxRecordsPerFile", chunk).text(folder)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def write_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    fs, target, _ = _fs(spark, path)
    stream = fs.create(target, True)
    stream.write(bytearray(text.encode("utf-8")))
    stream.close()


def write_pointer(spark: SparkSession, root: str, version: str) -> None:
    """Point ``root/_CURRENT`` at ``version``: write a side file, then rename it over the pointer."""
    _, _, jvm = _fs(spark, root)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{root}/{POINTER}.{version}")
    final = jvm.org.apache.hadoop.fs.Path(f"{root}/{POINTER}")
    write_file(spark, f"{root}/{POINTER}.{version}", version)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(spark.sparkContext._jsc.hadoopConfiguration())
    overwrite = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    overwrite[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context.rename(tmp, final, overwrite)


def read_pointer(spark: SparkSession, root: str) -> str:
    """The version ``root/_CURRENT`` names."""
    fs, _, jvm = _fs(spark, root)
    stream = fs.open(jvm.org.apache.hadoop.fs.Path(f"{root}/{POINTER}"))
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").strip()
    finally:
        stream.close()
