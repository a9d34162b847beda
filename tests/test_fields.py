"""Worked examples for each field rule, including the surprising ones the rules keep."""

import pytest
from pyspark.sql import functions as F

from notaflow.functions import fields as X

NULL = None
X2000 = "x" * 2000

# (rule, file name, text, expected); a blank name means 'a.pdf'.
CASES = [
    ("type", "12 N.T caso.pdf", "", "Nota Técnica"),
    ("type", "anotacao.pdf", "", "Nota Técnica"),
    ("type", "n.t 12.pdf", "", "Parecer"),
    ("type", "NT 12.pdf", "", "Parecer"),
    ("normalize", "", "\ta  b \n\n\u00a0c\n", "a  b c"),
    ("case", "0000001-11.2019.8.09.0002.pdf", "1234567-89.2023.8.09.0051 e 7654321-00.2020.8.09.0001", "1234567-89.2023.8.09.0051"),
    ("case", "0000001-11.2019.8.09.0002.pdf", "sem autos", "0000001-11.2019.8.09.0002"),
    ("case", "", "991234567-89.2023.8.09.00517", "1234567-89.2023.8.09.0051"),
    ("case", "", "12345678920238090051", NULL),
    ("note", "", "NOTA TÉCNICA Nº 123/2024", "123/2024"),
    ("note", "", "Parecer Técnico n. 45", "45"),
    ("note", "", "Parecer número 8-2021", "8-2021"),
    ("note", "", "Nota Técnica nº 1.234/2024", "1"),
    ("note", "", "Nota Tecnica 123/24", "123"),
    ("note", "", "Nota Técnica 7", "7"),
    ("note", "77 x.pdf", "Parecer n.º 9", "77"),
    ("note", "77_x.pdf", X2000 + "Parecer 5", NULL),
    ("note", "", "x" * 1990 + "Parecer 12345", "12"),
    ("cid", "", "CID-10: C50.9", "C50.9"),
    ("cid", "", "cid c509", "c509"),
    ("cid", "", "CID: E 04.8", "E04.8"),
    ("cid", "", "CID: E\n04", "E\n04"),
    ("cid", "", "CID 10: E04.8", NULL),
    ("cid", "", "CID-10: E 04.8", NULL),
    ("cid", "", "ácido 25 mg", "o25"),
    ("cid", "", "CID E 04 e CID F20", "F20"),
    ("cid", "", "DIAGNÓSTICO G35\nusa vitamina B12", "B12"),
    ("subject", "", "Assunto: Pedido de\ninsulina\nI - DA CONSULTA", "Pedido de insulina"),
    ("subject", "", "Assunto: terapia anti-VEGF", "terapia ant"),
    ("subject", "", "Assunto: exame\nII - DADOS", "exame I"),
    ("subject", "", "Assunto: dose de 1.000 mg", "dose de"),
    ("subject", "", "Assunto: DA CONSULTA", ""),
    ("subject", "", "Assunto exame", NULL),
    ("subject", "", "Assunto: " + "x" * 600 + "\n", "x" * 500),
    ("items", "", "Solicita: exame genético.", "exame genético"),
    ("items", "", "SOLICITAÇÃO: cirurgia; urgente", "cirurgia"),
    ("items", "", "Procedimento: biópsia.\nSolicita: insulina.", "insulina | biópsia"),
    ("items", "", "Solicita: medicamento insulina.", "medicamento insulina"),
    ("items", "", "Solicita: insulina. Medicamento: insulina basal.", "insulina | insulina basal"),
    ("items", "", "Requerente: Fulano de Tal", "ente: Fulano de Tal"),
    ("items", "", "Solicita: PET.\nSolicita: insulina.", NULL),
    ("items", "", "Fármaco:\n\nrituximabe 2.5 mg", "rituximabe 2"),
    ("conclusion", "", "IV) Sem dados.Este é o parecer", "Sem dados."),
    ("conclusion", "", "Conclusão: Goiânia", ""),
    ("conclusion", "", "sem seção", NULL),
    ("outcome", "", "CONCLUSÃO: parecer FAVORÁVEL.", "Favorável"),
    ("outcome", "", "Conclusão: favorável a A e desfavorável a B", "Desfavorável"),
    ("outcome", "", "Conclusão: parcialmente favorável", "Favorável"),
    ("outcome", "", "Conclusão: não favorável", "Favorável"),
    ("outcome", "", "Considerações Finais: atende parcialmente", "Parcialmente Favorável"),
    ("outcome", "", "Conclusão: Goiânia, favorável", "Inconclusivo / Não Identificado Explicitamente"),
    ("outcome", "", "Exame (HIV) em Goiânia.\nConclusão: favorável", "Inconclusivo / Não Identificado Explicitamente"),
    ("outcome", "", "parecer desfavorável", "Favorável (Inferido)"),
    ("outcome", "", "favorável" + X2000, "Não identificado"),
    ("outcome", "", "", "Não identificado"),
    ("date", "", "Goiânia, 1 de maio de 2020.\nGOIÂNIA-GO, 2 de MARÇO de 2024", "2 de MARÇO de 2024"),
    ("date", "", "Goiânia 05dejunhode2021", "05 de junho de 2021"),
    ("date", "", "Goiânia - GO, 2 de maio de 2024", NULL),
    ("date", "", "Goiânia, 1º de maio de 2024", NULL),
    ("iso", "", "2 de dezembro de 2024", "2024-12-02"),
    ("iso", "", "10 de Janeiro de 2024", "2024-01-10"),
    ("iso", "", "31 de fevereiro de 2024", "2024-02-31"),
    ("iso", "", "2 de marco de 2024", NULL),
    ("iso", "", "2024-12-02", NULL),
    ("iso", "", "123 x maio y 24 z", "24-05-123"),
    ("iso", "", NULL, NULL),
]

RULES = {
    "type": lambda t, n: X.document_type(n),
    "normalize": lambda t, n: X.normalize_text(t),
    "case": X.case_number,
    "note": X.note_number,
    "cid": lambda t, n: X.diagnosis_code(t),
    "subject": lambda t, n: X.subject(t),
    "items": lambda t, n: X.requested_items(t),
    "conclusion": lambda t, n: X.conclusion_section(t),
    "outcome": lambda t, n: X.outcome(t),
    "date": lambda t, n: X.dispatch_date(t),
    "iso": lambda t, n: X.iso_date_string(t),
}


def test_golden_cases(spark):
    rows = [(i, rule, name or "a.pdf", text) for i, (rule, name, text, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "i int, rule string, name string, text string")
    got = {}
    for rule, fn in RULES.items():
        sub = df.filter(F.col("rule") == rule).select("i", fn(F.col("text"), F.col("name")).alias("v"))
        got.update({r.i: r.v for r in sub.collect()})
    bad = [(CASES[i][0], CASES[i][2][:60], CASES[i][3], got[i]) for i in range(len(CASES)) if got[i] != CASES[i][3]]
    assert not bad, bad


@pytest.mark.parametrize(
    "iso,valid",
    [("2024-02-29", True), ("2023-02-29", False), ("2024-00-10", False), ("24-05-123", False), ("2024-12-02", True)],
)
def test_parse_iso_date(spark, iso, valid):
    got = spark.range(1).select(X.parse_iso_date(F.lit(iso)).alias("d")).first().d
    assert (got is not None) == valid


def test_object_url(spark):
    url = spark.range(1).select(X.object_url(F.lit("1 a.pdf"), "store:9000", "b").alias("u")).first().u
    assert url == "http://store:9000/b/1 a.pdf"
    secure = spark.range(1).select(X.object_url(F.lit("ç.pdf"), "s", "b", secure=True).alias("u")).first().u
    assert secure == "https://s/b/ç.pdf"
