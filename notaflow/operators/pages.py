"""From stored files to page rows and assembled note text.

A stored note is UTF-8 text whose pages are separated by form feeds, split
inside the JVM. Other formats (such as PDF) plug in a Python decoder that
turns a file's bytes into its page texts; it runs on the executors over
Arrow batches. Either way each file becomes one row with an array of pages,
so choosing the pages and assembling the text needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A decoder returns the page texts of one file's bytes, in order; None stands
# for an unreadable page, and an exception fails the whole file.
PageDecoder = Callable[[bytes], list]

PAGE_BREAK = "\x0c"
HEAD_PAGES = 10
TAIL_PAGES = 10


def is_readable(content: Column) -> Column:
    """A file can be decoded when it has bytes and they are valid UTF-8."""
    return (F.length(content) > 0) & F.is_valid_utf8(content.cast("string"))


def page_array(content: Column) -> Column:
    """All pages of a readable file, in order ('' pages kept); null otherwise."""
    return F.when(is_readable(content), F.split(content.cast("string"), PAGE_BREAK, -1))


def kept_pages(pages: Column, head: int = HEAD_PAGES, tail: int = TAIL_PAGES) -> Column:
    """All pages when there are at most head+tail, else the first head and the last tail."""
    n = F.size(pages)
    return F.filter(pages, lambda _p, i: (n <= head + tail) | (i < head) | (i >= n - tail))


def assemble(pages: Column) -> Column:
    """Non-empty pages, each followed by a newline; '' when none is left."""
    non_empty = F.filter(pages, lambda p: p != "")
    return F.array_join(F.transform(non_empty, lambda p: F.concat(p, F.lit("\n"))), "")


def note_text(content: Column, head: int = HEAD_PAGES, tail: int = TAIL_PAGES) -> Column:
    """The text the field rules read: kept pages of the file, assembled."""
    return assemble(kept_pages(page_array(content), head, tail))


def _decode_batches(decoder: PageDecoder, names: list[str]):
    """Arrow function: each file's pages from ``decoder``, with ``failed`` and ``error``."""

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            contents = batch.column(batch.schema.get_field_index("content")).to_pylist()
            pages, failed, errors = [], [], []
            for content in contents:
                try:
                    decoded = [None if p is None else str(p) for p in decoder(bytes(content or b""))]
                    pages.append(decoded)
                    failed.append(False)
                    errors.append(None)
                except Exception as exc:  # any failure to open a file fails that file alone
                    pages.append(None)
                    failed.append(True)
                    errors.append(f"{type(exc).__name__}: {exc}")
            kept = [batch.column(batch.schema.get_field_index(n)) for n in names]
            arrays = kept + [pa.array(failed, pa.bool_()), pa.array(pages, pa.list_(pa.string())), pa.array(errors, pa.string())]
            yield pa.RecordBatch.from_arrays(arrays, names=names + ["failed", "pages", "error"])

    return run


def with_pages(files: DataFrame, decoder: PageDecoder | None = None) -> DataFrame:
    """Add ``failed`` and the ``pages`` array (null for failed files).

    Without a decoder, content is UTF-8 text split on form feeds; empty or
    invalid content fails. With a decoder, its page texts are used (an
    unreadable page counts as empty) and its exception fails the file; the
    content column is dropped, and ``error`` holds the failure.
    """
    if decoder is None:
        return files.withColumn("failed", ~is_readable(F.col("content"))).withColumn(
            "pages", page_array(F.col("content"))
        )
    names = [c for c in files.columns if c != "content"]
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in files.schema.fields if f.name != "content")
    schema = f"{kept}, failed boolean, pages array<string>, error string"
    decoded = files.mapInArrow(_decode_batches(decoder, names), schema)
    return decoded.withColumn("pages", F.transform("pages", lambda p: F.coalesce(p, F.lit(""))))


def decode_pages(files: DataFrame, decoder: PageDecoder | None = None) -> DataFrame:
    """One row per page of each readable file; one error row for a failed file.

    With ``decoder``, pages and errors come from it (see ``with_pages``).
    """
    if decoder is None:
        paged = files.withColumn(
            "error",
            F.when(F.length("content") == 0, F.lit("empty file")).when(
                ~is_readable(F.col("content")), F.lit("content is not valid UTF-8")
            ),
        )
        paged = with_pages(paged)
    else:
        paged = with_pages(files, decoder)
    exploded = paged.select(
        "path",
        "source_filename",
        F.when(~F.col("failed"), F.size("pages")).cast("int").alias("n_pages"),
        F.when(F.col("failed"), F.array(F.lit(None).cast("string"))).otherwise(F.col("pages")).alias("pages"),
        "error",
    )
    return exploded.select(
        "path",
        "source_filename",
        F.posexplode("pages").alias("pos", "text"),
        "n_pages",
        "error",
    ).select(
        "path",
        "source_filename",
        F.when(F.col("error").isNull(), F.col("pos") + 1).cast("int").alias("page_no"),
        "n_pages",
        "text",
        "error",
    )


def head_tail_pages(files: DataFrame, head: int = HEAD_PAGES, tail: int = TAIL_PAGES) -> DataFrame:
    """Page rows kept by the head-and-tail rule, for readable files."""
    paged = with_pages(files).filter(~F.col("failed"))
    n = F.size("pages")
    return (
        paged.select("path", n.cast("int").alias("n_pages"), F.posexplode("pages").alias("pos", "text"))
        .filter((F.col("n_pages") <= head + tail) | (F.col("pos") < head) | (F.col("pos") >= F.col("n_pages") - tail))
        .select("path", (F.col("pos") + 1).cast("int").alias("page_no"), "n_pages", "text")
    )


def page_profile(files: DataFrame, head: int = HEAD_PAGES, tail: int = TAIL_PAGES) -> DataFrame:
    """Per readable file: pages, empty pages, pages kept and characters of the note text."""
    paged = with_pages(files).filter(~F.col("failed"))
    return paged.select(
        "path",
        F.size("pages").cast("int").alias("n_pages"),
        F.size(F.filter("pages", lambda p: p == "")).cast("int").alias("empty_pages"),
        F.least(F.size("pages"), F.lit(head + tail)).cast("int").alias("kept_pages"),
        F.length(assemble(kept_pages(F.col("pages"), head, tail))).cast("long").alias("chars"),
    )
