"""Reviews of extracted notes: linked court cases, and values to check before publishing.

Each public function takes (spark, folder) where ``folder`` holds the
``note_files`` table, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from notaflow.functions import fields as X
from notaflow.functions.patterns import CASE, WS
from notaflow.operators.components import connected_components
from notaflow.operators.skew import hot_key_join
from notaflow.plans.tables import scanned_notes
from notaflow.session import materialize

#: What is left of 'Requerente:' when the requested items begin inside that word.
NAME_LABEL = "ente:"


def linked_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Court cases grouped into disputes: cases that a note mentions together belong to one, however long the chain.

    Each note links its case numbers to its smallest one, so a note with many
    numbers adds one link per number. ``dispute`` is a group's smallest number.
    """
    notes = scanned_notes(spark, folder).filter(~F.col("failed"))
    found = [F.regexp_extract_all(F.coalesce(c, F.lit("")), F.lit(CASE), 1) for c in ("inteiro_teor", "source_filename")]
    numbers = notes.select(F.array_distinct(F.concat(*found)).alias("numbers"))
    named = materialize(numbers.select(F.array_min("numbers").alias("first"), F.explode("numbers").alias("processo")))
    disputes = materialize(connected_components(named, "processo", "first")).toDF("processo", "dispute")
    sizes = disputes.groupBy("dispute").agg(F.count(F.lit(1)).alias("cases"))
    mentions = named.groupBy("processo").agg(F.count(F.lit(1)).alias("notes"))
    sized = hot_key_join(disputes, sizes, ["dispute"], "inner", ["processo"])
    return sized.join(mentions, "processo").select("processo", "dispute", "cases", "notes")


def _reason(reason: str, field: str, value: Column, applies: Column) -> Column:
    """A finding, or null where it doesn't apply."""
    return F.when(applies, F.struct(F.lit(reason).alias("reason"), F.lit(field).alias("field"), value.alias("value")))


def audit_extracted_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Extracted values that the note's own wording contradicts, or that expose a person's name.

    ``partial`` and ``negated``: labelled favourable although the conclusion
    says 'parcialmente' or 'não favorável'. ``inferred``: taken as favourable
    although the text ends with 'desfavorável'. ``person``: a requested item
    is the rest of 'Requerente:' and the name after it.
    """
    text = F.col("inteiro_teor")
    notes = scanned_notes(spark, folder).filter(~F.col("failed")).select(
        "path",
        "source_filename",
        X.outcome(text).alias("desfecho"),
        X.requested_items(text).alias("objeto"),
        F.lower(X.conclusion_section(text)).alias("conclusion"),
        F.lower(F.right(text, F.lit(X.TAIL_WINDOW))).alias("tail"),
    )
    outcome, items, conclusion = F.col("desfecho"), F.col("objeto"), F.col("conclusion")
    favourable = outcome == X.FAVOURABLE
    findings = F.array(
        _reason("partial", "desfecho", outcome, favourable & conclusion.contains("parcialmente")),
        _reason("negated", "desfecho", outcome, favourable & conclusion.rlike(f"não{WS}+favorável")),
        _reason("inferred", "desfecho", outcome, (outcome == X.INFERRED) & F.col("tail").contains("desfavorável")),
        _reason("person", "objeto", items, F.exists(F.split(items, r" \| "), lambda item: F.lower(item).startswith(NAME_LABEL))),
    )
    found = notes.select("path", "source_filename", F.explode(F.array_compact(findings)).alias("found"))
    return found.select("path", "found.reason", "source_filename", "found.field", "found.value")
