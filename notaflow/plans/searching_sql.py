"""DuckDB SQL stating the rows of the search jobs of ``searching.py``.

Text is analysed as in the jobs: NFC normalisation, lower case, maximal runs
of letters and digits. Ranking is BM25 with k1 = 1.2 and b = 0.75 over the
postings of the published records.
"""

from __future__ import annotations

from notaflow.functions import patterns as P
from notaflow.operators.search import B, DEFAULT_K, K1
from notaflow.operators.precedents import DECIMALS, FIELD, QUERY_TERMS
from notaflow.plans.extraction_sql import REQUESTED_ITEMS_SQL
from notaflow.plans.merging_sql import UPSERT_RECORDS_SQL
from notaflow.plans.publishing_sql import DEDUPE_RECORDS_SQL, LOAD_SERVING_TABLE_SQL, PUBLISHED
from notaflow.plans.searching import DEFAULT_FIELD, DEFAULT_QUERY
from notaflow.schema import SEARCH_FIELDS


def analyzed(expr: str) -> str:
    """Terms of a text: NFC, lower case, maximal runs of letters and digits."""
    return f"regexp_extract_all(lower(nfc_normalize({expr})), '{P.TERM}')"


_SOURCE = {"assunto": '"Assunto"'}
_DOCS = "\n  UNION ALL ".join(
    f"SELECT '{f}' AS field, source_filename, {_SOURCE.get(f, f)} AS text FROM published WHERE source_filename IS NOT NULL"
    for f in SEARCH_FIELDS
)

POSTINGS = f"""{PUBLISHED},
docs AS (
  {_DOCS}
),
postings AS (
  SELECT field, term, source_filename, count(*) AS tf
  FROM (SELECT field, source_filename, unnest({analyzed('text')}) AS term FROM docs)
  GROUP BY ALL
),
n_docs AS (SELECT count(DISTINCT source_filename)::DOUBLE AS n FROM published WHERE source_filename IS NOT NULL),
lengths AS (SELECT field, source_filename, sum(tf) AS len FROM postings GROUP BY ALL),
avglen AS (SELECT field, sum(tf) / (SELECT n FROM n_docs) AS avglen FROM postings GROUP BY field),
dfs AS (SELECT field, term, count(*) AS df FROM postings GROUP BY ALL)"""

BUILD_POSTINGS_SQL = f"{POSTINGS}\nSELECT field, term, source_filename, tf FROM postings"

# Scores of every matching name for each query in ``queries(qkey, field, term)``.
_SCORES = f"""scores AS (
  SELECT qkey, queries.field, p.source_filename,
         sum(ln(1 + ((SELECT n FROM n_docs) - df + 0.5) / (df + 0.5)) * tf * {K1 + 1}
             / (tf + {K1} * ({1 - B} + {B} * len / avglen))) AS score
  FROM queries
  JOIN postings AS p ON p.field = queries.field AND p.term = queries.term
  JOIN dfs ON dfs.field = queries.field AND dfs.term = queries.term
  JOIN lengths AS l ON l.field = queries.field AND l.source_filename = p.source_filename
  JOIN avglen ON avglen.field = queries.field
  GROUP BY ALL
  HAVING score > 0
)"""

SEARCH_TEXT_SQL = f"""{POSTINGS},
queries AS (SELECT DISTINCT 'q' AS qkey, '{DEFAULT_FIELD}' AS field, unnest({analyzed(f"'{DEFAULT_QUERY}'")}) AS term),
{_SCORES}
SELECT CAST(row_number() OVER (ORDER BY score DESC, source_filename) AS INTEGER) AS rank, source_filename, score
FROM scores ORDER BY score DESC, source_filename LIMIT {DEFAULT_K}"""

_FIELD_LIST = ", ".join(f"'{f}'" for f in SEARCH_FIELDS)

ANSWERS = f"""{POSTINGS},
requests AS (
  SELECT request_id, field, list_distinct({analyzed('query')}) AS terms, coalesce(k, {DEFAULT_K}) AS k
  FROM search_requests
),
answerable AS (SELECT * FROM requests WHERE field IN ({_FIELD_LIST}) AND k > 0 AND len(terms) > 0),
queries AS (SELECT DISTINCT request_id AS qkey, field, unnest(terms) AS term FROM answerable),
{_SCORES},
answers AS (
  SELECT qkey AS request_id, source_filename, score,
         row_number() OVER (PARTITION BY qkey ORDER BY score DESC, source_filename) AS rank
  FROM scores
)"""

ANSWER_SEARCH_REQUESTS_SQL = f"""{ANSWERS}
SELECT request_id, CAST(rank AS INTEGER) AS rank, source_filename, score
FROM answers JOIN answerable USING (request_id) WHERE rank <= answerable.k"""

UNANSWERED_REQUESTS_SQL = f"""{ANSWERS}
SELECT request_id, field, query, k FROM search_requests
WHERE request_id NOT IN (SELECT request_id FROM answers)"""

SEARCH_QUERY_COUNTS_SQL = f"""
SELECT field, array_to_string({analyzed('query')}, ' ') AS terms, count(*) AS requests
FROM search_requests GROUP BY ALL"""


_FIELDS_OF = "\n  UNION ALL ".join("SELECT '{0}' AS field, {1} AS text, * FROM rows".format(f, f'"{f}"') for f in SEARCH_FIELDS)

# Statistics of an index over the current records after one extraction run.
REFRESH_SEARCH_INDEX_SQL = f"""WITH rows AS ({UPSERT_RECORDS_SQL}),
docs AS (
  {_FIELDS_OF}
)
SELECT field, term, count(DISTINCT source_filename) AS names, count(*) AS occurrences
FROM (SELECT field, source_filename, unnest({analyzed('text')}) AS term FROM docs) GROUP BY ALL"""

# Loaded rows that share a term with the request, however many, by outcome.
REQUEST_OUTCOMES_SQL = f"""WITH loaded AS ({LOAD_SERVING_TABLE_SQL}),
rows AS (SELECT row_number() OVER () AS id, * FROM loaded),
docs AS (
  {_FIELDS_OF}
),
terms AS (SELECT DISTINCT field, id, desfecho, data_do_envio, unnest({analyzed('text')}) AS term FROM docs),
asked AS (SELECT DISTINCT request_id, field, unnest({analyzed('query')}) AS term FROM search_requests),
matches AS (SELECT DISTINCT request_id, id, desfecho, data_do_envio FROM asked JOIN terms USING (field, term))
SELECT request_id, desfecho, count(*) AS records, min(data_do_envio) AS first_date, max(data_do_envio) AS last_date
FROM matches GROUP BY ALL"""

# For each note, names ranked by the rarest published terms of its requested items.
FIND_PRECEDENTS_SQL = f"""{POSTINGS},
notes AS (SELECT * FROM ({REQUESTED_ITEMS_SQL}) WHERE objeto IS NOT NULL),
decided AS ({DEDUPE_RECORDS_SQL}),
rarest AS (
  SELECT path, term, df, row_number() OVER (PARTITION BY path ORDER BY df, term) AS place
  FROM (SELECT DISTINCT path, unnest({analyzed('objeto')}) AS term FROM notes) JOIN dfs USING (term)
  WHERE field = '{FIELD}'
),
found AS (
  SELECT path, p.source_filename AS precedent,
         round(sum(ln(1 + ((SELECT n FROM n_docs) - df + 0.5) / (df + 0.5)) * tf * {K1 + 1}
               / (tf + {K1} * ({1 - B} + {B} * len / (SELECT avglen FROM avglen WHERE field = '{FIELD}')))), {DECIMALS}) AS score
  FROM rarest JOIN postings AS p ON p.field = '{FIELD}' AND p.term = rarest.term
  JOIN lengths AS l ON l.field = '{FIELD}' AND l.source_filename = p.source_filename
  WHERE place <= {QUERY_TERMS} GROUP BY ALL
),
ranked AS (
  SELECT path, precedent, score, row_number() OVER (PARTITION BY path ORDER BY score DESC, precedent) AS rank
  FROM found JOIN notes USING (path) WHERE score > 0 AND precedent <> notes.source_filename
)
SELECT path, CAST(rank AS INTEGER) AS rank, precedent, score, decided.desfecho
FROM ranked LEFT JOIN decided ON decided.source_filename = precedent WHERE rank <= 5"""
