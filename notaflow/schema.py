"""Column names and orders of the record tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Keys of an extracted record, in record order (JSON keys as written).
RECORD_KEYS = (
    "source_filename",
    "tipo_arquivo",
    "processo",
    "Classificação",
    "Assunto",
    "cid",
    "n_nota_tecnica",
    "desfecho",
    "inteiro_teor",
    "objeto",
    "classificador_do_objeto",
    "informacao_complementar",
    "data_do_envio",
    "medicamento_e_insumo",
)

# Column names used in tables: the accented key gets a plain name.
KEY_TO_COLUMN = {"Classificação": "classificacao"}
COLUMN_TO_KEY = {v: k for k, v in KEY_TO_COLUMN.items()}
RECORD_COLUMNS = tuple(KEY_TO_COLUMN.get(k, k) for k in RECORD_KEYS)

# The 12 metadata fields measured by the coverage report, in report order.
COVERAGE_FIELDS = tuple(k for k in RECORD_KEYS if k not in ("source_filename", "inteiro_teor"))

# CSV exports carry every record column except the full text.
CSV_COLUMNS = tuple(c for c in RECORD_COLUMNS if c != "inteiro_teor")
CSV_KEYS = tuple(k for k in RECORD_KEYS if k != "inteiro_teor")

# Published order: CSV columns, the text, then the flag and the two URLs.
PUBLISHED_COLUMNS = CSV_COLUMNS + ("inteiro_teor", "is_legado", "url_pdf", "caminho_arquivo")

# Serving table: published columns with the subject renamed and a typed date.
SERVING_COLUMNS = tuple("assunto" if c == "Assunto" else c for c in PUBLISHED_COLUMNS)

# A stored load: serving rows and, apart from them, rows whose ``iso`` date is impossible.
_TYPES = {"data_do_envio": "DATE", "is_legado": "BOOLEAN"}
LOADED_SCHEMA = ", ".join(f"`{c}` {_TYPES.get(c, 'STRING')}" for c in (*SERVING_COLUMNS, "iso")) + ", rejected BOOLEAN"

# Text fields of the search index (serving names).
SEARCH_FIELDS = (
    "inteiro_teor",
    "n_nota_tecnica",
    "assunto",
    "objeto",
    "medicamento_e_insumo",
    "informacao_complementar",
    "classificador_do_objeto",
)

# Keyword and flag fields that support exact lookups.
KEYWORD_FIELDS = ("source_filename", "tipo_arquivo", "processo", "cid", "desfecho", "is_legado")

RECORD_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RECORD_COLUMNS])

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("source_filename", T.StringType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("run_id", T.LongType(), True),
        T.StructField("logged_at", T.TimestampType(), True),
    ]
)

PROCESSED = "processed"
FAILED = "failed"
