"""Publishing records: archive URLs, the legacy flag, column order and typed dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notaflow.functions import fields as X
from notaflow.schema import CSV_COLUMNS, PUBLISHED_COLUMNS, RECORD_COLUMNS, RECORD_KEYS, SERVING_COLUMNS
from notaflow.session import materialize
from notaflow.sources.records import field, is_string, text

LEGACY_FLAG = "is_legado"
# Join keys per archived name when attaching URLs: the records of one name (a
# scan name can be a tenth of a collection) are spread over this many tasks.
URL_SALTS = 8
#: Most archived names that are sent to every task, at about 100 bytes each, so that record texts stay where they are.
BROADCAST_NAMES = 1_000_000


def latest_receipts(receipts: DataFrame) -> DataFrame:
    """One current receipt per name: the latest attempt, where any success wins a tie.

    A single partial-aggregated ``max`` over (attempted_at, ok, error) keeps the
    shuffle at one small row per name and task, however many retries a name has.
    """
    latest = receipts.groupBy("source_filename").agg(
        F.max(F.struct("attempted_at", "ok", "error")).alias("last")
    )
    return latest.select(
        "source_filename",
        F.col("last.ok").alias("ok"),
        F.when(~F.col("last.ok"), F.col("last.error")).alias("error"),
        F.col("last.attempted_at").alias("attempted_at"),
    )


def name_key(key: str = "source_filename") -> Column:
    """The name used to look up archive receipts: only a non-empty JSON string."""
    return F.when(is_string(field(key)), F.nullif(text(key), F.lit("")))


def attach_urls(
    records: DataFrame,
    latest: DataFrame,
    endpoint: str,
    bucket: str,
    secure: bool = False,
    key_col: str = "_name_key",
    salt_col: str | None = None,
    salts: int = URL_SALTS,
    few: bool = False,
) -> DataFrame:
    """Add ``url_pdf`` and ``caminho_arquivo`` to every record.

    Both hold the archive URL when the record's name key has a latest receipt
    that succeeded, else null. No record is dropped or repeated, because
    ``latest`` has one row per name.

    With ``salt_col`` (a value in 0..salts-1 that spreads the records of a
    name, such as a hash of the line's position), each archived name is
    copied to every salt and the join runs on (name, salt), so a name shared
    by a large share of the records is split over ``salts`` tasks. The copied
    side is one short row per archived name and salt.

    With ``few`` (see ``few_archived``) the archived names are broadcast
    instead, and no record moves.
    """
    archived = latest.filter(F.col("ok")).select(F.col("source_filename").alias("_archived"))
    condition = records[key_col] == archived["_archived"]
    if few:
        archived, salt_col = F.broadcast(archived), None
    if salt_col is not None:
        archived = archived.select("_archived", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("_archived_salt"))
        condition = (records[key_col] == archived["_archived"]) & (records[salt_col] == archived["_archived_salt"])
    joined = records.join(archived, condition, "left")
    url = F.when(F.col("_archived").isNotNull(), X.object_url(F.col(key_col), endpoint, bucket, secure))
    out = joined.withColumn("url_pdf", url).withColumn("caminho_arquivo", url).drop("_archived")
    return out.drop("_archived_salt") if salt_col is not None else out


def few_archived(latest: DataFrame, most: int | None = None) -> bool:
    """Whether so few names are archived that every task can hold them; they are counted each time."""
    return latest.filter("ok").count() <= (BROADCAST_NAMES if most is None else most)


def line_salt(salts: int = URL_SALTS) -> Column:
    """A salt in 0..salts-1 from a record line's position (file and line number)."""
    return F.pmod(F.xxhash64("batch_file", "line_no"), F.lit(salts)).cast("int")


def conformed_values(keep: tuple[str, ...] = ()) -> list[Column]:
    """Published order of record values from parsed lines: text last, null text as ''."""
    by_column = {c: text(k) for k, c in zip(RECORD_KEYS, RECORD_COLUMNS)}
    cols = [by_column[c].alias(c) for c in CSV_COLUMNS]
    cols.append(F.coalesce(by_column["inteiro_teor"], F.lit("")).alias("inteiro_teor"))
    return [F.col(c) for c in keep] + cols


def tag_legacy(df: DataFrame, column: str = LEGACY_FLAG) -> DataFrame:
    """Flag every row as part of the legacy collection."""
    return df.withColumn(column, F.lit(True))


def publish(
    valid: DataFrame,
    receipts: DataFrame,
    endpoint: str,
    bucket: str,
    secure: bool = False,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Published table from parsed valid lines and the archive attempt history."""
    latest = materialize(latest_receipts(receipts))
    return publish_with_latest(valid, latest, endpoint, bucket, secure, keep, few_archived(latest))


def publish_with_latest(
    valid: DataFrame,
    latest: DataFrame,
    endpoint: str,
    bucket: str,
    secure: bool = False,
    keep: tuple[str, ...] = (),
    few: bool = False,
) -> DataFrame:
    """Published table from parsed valid lines and one current receipt per name."""
    conformed = valid.select(
        *conformed_values(keep), name_key().alias("_name_key"), line_salt().alias("_salt")
    )
    with_urls = attach_urls(tag_legacy(conformed), latest, endpoint, bucket, secure, salt_col="_salt", few=few)
    return with_urls.select(*keep, *PUBLISHED_COLUMNS)


def with_iso(published: DataFrame) -> DataFrame:
    """Add ``iso`` (converted date string) and ``rejected`` (converted but not a real date)."""
    iso = X.iso_date_string(F.col("data_do_envio"))
    return published.withColumn("iso", iso).withColumn(
        "rejected", F.col("iso").isNotNull() & X.parse_iso_date(F.col("iso")).isNull()
    )


def typed_rows(staged: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` columns and rows in serving form: renamed subject and a DATE dispatch date, null for ``rejected`` rows, whose ``iso`` tells why."""
    renamed = staged.withColumnRenamed("Assunto", "assunto").withColumn("data_do_envio", X.parse_iso_date(F.col("iso")))
    return renamed.select(*keep, *SERVING_COLUMNS, "iso", "rejected")


def archive_retry_list(valid: DataFrame, receipts: DataFrame) -> DataFrame:
    """Distinct record names whose latest archive attempt failed, or that were never archived."""
    names = valid.select(name_key().alias("source_filename")).filter(
        F.col("source_filename").isNotNull()
    ).distinct()
    latest = latest_receipts(receipts)
    joined = names.join(latest, "source_filename", "left")
    todo = joined.filter(F.col("ok").isNull() | ~F.col("ok"))
    return todo.select(
        "source_filename",
        F.when(F.col("ok").isNull(), F.lit("missing")).otherwise(F.lit("failed")).alias("reason"),
        F.when(F.col("ok").isNotNull(), F.col("error")).alias("error"),
    )
