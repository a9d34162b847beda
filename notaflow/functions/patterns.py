"""Regular expressions of the field rules.

The values below decide which text each metadata field receives, so they are
part of the output contract. They are written for ``java.util.regex`` (Spark).
``(?iu)`` is case-insensitive matching with Unicode case folding, ``(?s)`` lets
``.`` cross line breaks. ``\\z`` is the very end of the text.
"""

from __future__ import annotations

# Whitespace as Python's str.isspace() sees it: tab to carriage return,
# the four information separators, NEL and every Unicode separator.
WS = r"[\t-\r\x1c-\x1f\x85\p{Z}]"
# One character that is not whitespace.
NON_WS = r"[^\t-\r\x1c-\x1f\x85\p{Z}]"
# A decimal digit of any script.
DIGIT = r"\p{Nd}"
# Optional ':' or '-' between a heading and its value, with spaces around.
SEP = rf"{WS}*(?:[:-]{WS}*)?"

# Court case number in the national (CNJ) layout NNNNNNN-DD.AAAA.J.TR.OOOO.
CASE = rf"({DIGIT}{{7}}-{DIGIT}{{2}}\.{DIGIT}{{4}}\.{DIGIT}\.{DIGIT}{{2}}\.{DIGIT}{{4}})"

# Note or opinion heading followed by its number and an optional 4-digit year.
NOTE = (
    rf"(?iu)(?:nota{WS}+t[ée]cnica|parecer(?:{WS}+t[ée]cnico)?){WS}*"
    rf"(?:n[º°.]?|número)?{WS}*({DIGIT}+(?:[./-]{DIGIT}{{4}})?)"
)
# Leading digits of a file name, followed by whitespace.
NOTE_FILE = rf"^({DIGIT}+){WS}"

# ICD-10 codes: after 'CID' or 'CID-10'; after 'CID' with a space inside the
# code; and, last, the final code after the word 'diagnóstico'.
CID_PLAIN = rf"(?iu)cid(?:-10)?{SEP}([a-z]{DIGIT}{{2}}(?:\.?{DIGIT})?)"
CID_SPACED = rf"(?iu)cid{SEP}([a-z]{WS}?{DIGIT}{{2}}(?:\.?{DIGIT})?)"
CID_DIAGNOSIS = rf"(?ius)diagnóstico.*([a-z]{DIGIT}{{2}}(?:\.{DIGIT})?)"
# The same rule in two linear passes: the text after the first 'diagnóstico',
# then the last code in it (a code cannot start inside another code).
AFTER_DIAGNOSIS = r"(?ius)diagnóstico(.*)"
ICD_CODE = rf"(?iu)([a-z]{DIGIT}{{2}}(?:\.{DIGIT})?)"

# Subject heading up to the next section marker or the end of the text.
SUBJECT = (
    rf"(?ius)assunto{WS}*[:-]{WS}*(.*?)"
    rf"(?:i{WS}*[-)]|1\.|da identificação|da consulta|dados do processo|\z)"
)

# Trigger words for requested items, in the order they are tried.
OBJECT_TERMS = ("solicita", "requer", "prescrição", "medicamento", "fármaco", "procedimento")


def object_pattern(term: str) -> str:
    """The rest of the phrase after a trigger word, holding three letters in a row."""
    return rf"(?iu){term}(?:ção)?{SEP}([^.;\n]*?[a-z]{{3}}[^.;\n]*)"


# Conclusion section from its marker up to the sign-off or the end.
CONCLUSION = (
    rf"(?ius)(?:v\)|conclusão|considerações finais){SEP}(.*?)"
    rf"(?:goiânia|este é o parecer|\z)"
)

# Place-and-date line: day, month name and year after the city name.
DATE = (
    rf"(?iu)goiânia(?:-go)?{WS}*,?{WS}*({DIGIT}{{1,2}}){WS}*de{WS}*"
    rf"([a-zç]+){WS}*de{WS}*({DIGIT}{{4}})"
)

# Portuguese month names and their two-digit numbers.
MONTHS = {
    "janeiro": "01", "fevereiro": "02", "março": "03", "abril": "04",
    "maio": "05", "junho": "06", "julho": "07", "agosto": "08",
    "setembro": "09", "outubro": "10", "novembro": "11", "dezembro": "12",
}

# Search terms: maximal runs of letters and digits of any script.
TERM = r"[\p{L}\p{N}]+"
