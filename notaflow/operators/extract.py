"""Extraction of the 14-column metadata record from note files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notaflow.functions import fields as X
from notaflow.operators.pages import HEAD_PAGES, TAIL_PAGES, PageDecoder, assemble, kept_pages, with_pages
from notaflow.schema import RECORD_COLUMNS


def notes(
    files: DataFrame, head: int = HEAD_PAGES, tail: int = TAIL_PAGES, decoder: PageDecoder | None = None
) -> DataFrame:
    """Scanned files with ``failed`` and their assembled ``inteiro_teor`` (null when failed).

    ``decoder`` turns a file's bytes into page texts for formats other than
    form-feed separated UTF-8 text (see ``pages.with_pages``).
    """
    paged = with_pages(files, decoder)
    return paged.withColumn("inteiro_teor", assemble(kept_pages(F.col("pages"), head, tail))).drop(
        "pages", "content", "error"
    )


def record_columns(text_col: str = "inteiro_teor", name_col: str = "source_filename") -> list:
    """The 14 record columns computed from the note text and the base name."""
    text, name = F.col(text_col), F.col(name_col)
    null = F.lit(None).cast("string")
    return [
        name.alias("source_filename"),
        X.document_type(name).alias("tipo_arquivo"),
        X.case_number(text, name).alias("processo"),
        F.lit(X.NOT_IDENTIFIED).alias("classificacao"),
        X.subject(text).alias("Assunto"),
        X.diagnosis_code(text).alias("cid"),
        X.note_number(text, name).alias("n_nota_tecnica"),
        X.outcome(text).alias("desfecho"),
        text.alias("inteiro_teor"),
        X.requested_items(text).alias("objeto"),
        null.alias("classificador_do_objeto"),
        null.alias("informacao_complementar"),
        X.dispatch_date(text).alias("data_do_envio"),
        null.alias("medicamento_e_insumo"),
    ]


def extract_records(noted: DataFrame, keep: tuple[str, ...] = ("path",)) -> DataFrame:
    """Records for the files that did not fail; ``keep`` columns go first."""
    ok = noted.filter(~F.col("failed"))
    out = ok.select(*[F.col(c) for c in keep], *record_columns())
    return out.select(*keep, *RECORD_COLUMNS)
