"""Field coverage: how often each of the 12 metadata fields was extracted.

Counts are one aggregation with a conditional count per field (partial
aggregation on every task, a single tiny final row), then reshaped into one
row per field. The summary, tiers and Markdown report work on those 12 rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notaflow.functions.text import has_text
from notaflow.schema import COVERAGE_FIELDS
from notaflow.sources.records import field, is_filled

NONE_LABEL = "Nenhum"
SUMMARY_WIDTH = 34
TIER_WIDTH = 31


def _flag(i: int) -> str:
    return f"_f{i}"


def filled_flags(parsed: DataFrame, fields: tuple[str, ...] = COVERAGE_FIELDS) -> list[Column]:
    """One boolean per field from the parsed JSON values (typed filled test)."""
    return [is_filled(field(k)).alias(_flag(i)) for i, k in enumerate(fields, 1)]


def text_flags(records: DataFrame, columns: tuple[str, ...]) -> list[Column]:
    """One boolean per column of a string table: non-null with a non-space character."""
    return [F.coalesce(has_text(F.col(c)), F.lit(False)).alias(_flag(i)) for i, c in enumerate(columns, 1)]


def _counts(flagged: DataFrame, n: int, keys: tuple[str, ...] = ()) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("records")] + [F.count_if(F.col(_flag(i))).alias(f"_n{i}") for i in range(1, n + 1)]
    grouped = flagged.groupBy(*keys) if keys else flagged
    return grouped.agg(*aggs)


def _rate(extracted: Column, total: Column) -> Column:
    return F.coalesce(F.try_divide(extracted.cast("double"), total.cast("double")) * 100.0, F.lit(0.0))


def _per_field(counts: DataFrame, fields: tuple[str, ...], keys: tuple[str, ...] = (), extra: tuple[str, ...] = ()) -> DataFrame:
    rows = F.array(
        *[
            F.struct(F.lit(i).alias("ord"), F.lit(name).alias("field"), F.col(f"_n{i}").alias("extracted"))
            for i, name in enumerate(fields, 1)
        ]
    )
    long = counts.select(*keys, *extra, "records", F.explode(rows).alias("c"))
    return long.select(
        *keys,
        F.col("c.ord").cast("int").alias("ord"),
        F.col("c.field").alias("field"),
        "records",
        F.col("c.extracted").cast("long").alias("extracted"),
        (F.col("records") - F.col("c.extracted")).cast("long").alias("missing"),
        _rate(F.col("c.extracted"), F.col("records")).alias("rate"),
        *extra,
    )


def field_counts(flagged: DataFrame, n: int) -> DataFrame:
    """One row: ``records`` and ``_n1``..``_nN``, the filled count of each flag."""
    return _counts(flagged, n)


def coverage_from_counts(counts: DataFrame, fields: tuple[str, ...] = COVERAGE_FIELDS) -> DataFrame:
    """Field coverage from rows of partial counts (``records``, ``_n1``..): their sums, reshaped."""
    totals = counts.agg(
        F.coalesce(F.sum("records"), F.lit(0)).alias("records"),
        *[F.coalesce(F.sum(f"_n{i}"), F.lit(0)).alias(f"_n{i}") for i in range(1, len(fields) + 1)],
    )
    return _per_field(totals, fields).select("ord", "field", "extracted", "missing", "rate")


def field_coverage(flagged: DataFrame, fields: tuple[str, ...] = COVERAGE_FIELDS) -> DataFrame:
    """(ord, field, extracted, missing, rate) over all rows; 12 zero rows for no input."""
    cov = _per_field(_counts(flagged, len(fields)), fields)
    return cov.select("ord", "field", "extracted", "missing", "rate")


def grouped_coverage(flagged: DataFrame, keys: tuple[str, ...], fields: tuple[str, ...] = COVERAGE_FIELDS, extra_aggs=()) -> DataFrame:
    """Coverage rows per group of ``keys``: (keys..., ord, field, records, extracted, missing, rate)."""
    aggs = [F.count(F.lit(1)).alias("records")]
    aggs += [F.count_if(F.col(_flag(i))).alias(f"_n{i}") for i in range(1, len(fields) + 1)]
    counts = flagged.groupBy(*keys).agg(*aggs, *[a for a, _ in extra_aggs])
    return _per_field(counts, fields, keys, tuple(name for _, name in extra_aggs))


def coverage_summary(cov: DataFrame) -> DataFrame:
    """Documents, fields, possible and filled cells, and the overall rate."""
    agg = cov.agg(
        F.coalesce(F.max(F.col("extracted") + F.col("missing")), F.lit(0)).cast("long").alias("documents"),
        F.count(F.lit(1)).cast("int").alias("fields"),
        F.coalesce(F.sum("extracted"), F.lit(0)).cast("long").alias("filled"),
    )
    possible = (F.col("documents") * F.col("fields")).cast("long")
    return agg.select(
        "documents",
        "fields",
        possible.alias("possible"),
        "filled",
        _rate(F.col("filled"), possible).alias("rate"),
    )


def _tier_lists(cov: DataFrame) -> DataFrame:
    entries = F.array_sort(F.collect_list(F.struct("ord", "field", "rate")))

    def joined(pred) -> Column:
        names = F.transform(F.filter(entries, pred), lambda e: e["field"])
        return F.when(F.size(names) > 0, F.array_join(names, ", ")).otherwise(F.lit(NONE_LABEL))

    return cov.agg(
        joined(lambda e: e["rate"] == 100).alias("full"),
        joined(lambda e: (e["rate"] > 0) & (e["rate"] < 100)).alias("partial"),
        joined(lambda e: e["rate"] == 0).alias("empty"),
    )


def coverage_tiers(cov: DataFrame) -> DataFrame:
    """Three rows (full, partial, empty) with the tier's fields in declared order, or 'Nenhum'."""
    tiers = _tier_lists(cov)
    rows = F.array(*[F.struct(F.lit(t).alias("tier"), F.col(t).alias("fields")) for t in ("full", "partial", "empty")])
    return tiers.select(F.explode(rows).alias("t")).select("t.tier", "t.fields")


def _pct(rate: Column) -> Column:
    return F.concat(F.format_number(rate, 2), F.lit("%"))


def coverage_markdown(cov: DataFrame) -> DataFrame:
    """The report as (line_no, line): summary, tiers and the per-field table."""
    summary = coverage_summary(cov)
    tiers = _tier_lists(cov)
    table = cov.agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("ord", "field", "extracted", "missing", "rate"))),
            lambda e: F.concat(
                F.lit("| "), e["field"], F.lit(" | "), e["extracted"].cast("string"), F.lit(" | "),
                e["missing"].cast("string"), F.lit(" | "), _pct(e["rate"]), F.lit(" |"),
            ),
        ).alias("table")
    )

    def label(text: str, width: int) -> Column:
        return F.rpad(F.lit(text), width, " ")

    # Each of the three inputs is a single aggregate row; join them on a constant key.
    merged = summary.select(F.struct(*[F.col(c) for c in summary.columns]).alias("s"))
    lines = (
        merged.withColumn("k", F.lit(1))
        .join(tiers.withColumn("k", F.lit(1)), "k")
        .join(table.withColumn("k", F.lit(1)), "k")
        .select(
            F.concat(
                F.array(
                    F.lit("# Relatório de Extração de Metadados"),
                    F.lit(""),
                    F.lit("## RESUMO GERAL"),
                    F.lit(""),
                    F.concat(label("Total de PDFs processados:", SUMMARY_WIDTH), F.col("s.documents").cast("string")),
                    F.concat(label("Total de campos de metadados:", SUMMARY_WIDTH), F.col("s.fields").cast("string")),
                    F.concat(label("Total de extrações possíveis:", SUMMARY_WIDTH), F.col("s.possible").cast("string")),
                    F.concat(label("Total de extrações bem-sucedidas:", SUMMARY_WIDTH), F.col("s.filled").cast("string")),
                    F.concat(label("Taxa de sucesso geral:", SUMMARY_WIDTH), _pct(F.col("s.rate"))),
                    F.lit(""),
                    F.concat(label("Campos com 100% de extração:", TIER_WIDTH), F.col("full")),
                    F.concat(label("Campos com extração parcial:", TIER_WIDTH), F.col("partial")),
                    F.concat(label("Campos com 0% de extração:", TIER_WIDTH), F.col("empty")),
                    F.lit(""),
                    F.lit("## DETALHAMENTO POR CAMPO"),
                    F.lit(""),
                    F.lit("| Campo | Extraídos | Faltantes | Taxa (%) |"),
                    F.lit("| :--- | :---: | :---: | :---: |"),
                ),
                F.col("table"),
            ).alias("lines")
        )
    )
    return lines.select(F.posexplode("lines").alias("pos", "line")).select(
        (F.col("pos") + 1).cast("int").alias("line_no"), "line"
    )
