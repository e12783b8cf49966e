"""Reference SQL (DuckDB dialect) for the concordance and speech jobs."""

from lexigroup.functions.text import ALL_TOKEN, STATS_TOKEN
from lexigroup.plans.corpus_sql import CORPUS_CTES
from lexigroup.plans.keywords_sql import TOKEN_CTES

_STATS = STATS_TOKEN.replace("'", "''")
_ALL = ALL_TOKEN.replace("'", "''")


def _lines(tokens_cte: str, hits_where: str, window: int, patterns: str) -> str:
    """Concordance lines of ``tokens_cte(doc_id, tokens)`` for hits of ``patterns(pattern, rx)``."""
    return f"""
positions AS (SELECT doc_id, tokens, generate_subscripts(tokens, 1) AS pos FROM {tokens_cte}),
pats AS ({patterns}),
hits AS (
  SELECT p.doc_id, CAST(p.pos AS INT) AS pos, pats.pattern, p.tokens FROM positions p CROSS JOIN pats
  WHERE {hits_where}
),
lines AS (
  SELECT doc_id, pos, pattern,
         array_to_string(list_slice(tokens, greatest(1, pos - {window}), pos - 1), ' ') AS pre,
         tokens[pos] AS keyword,
         array_to_string(list_slice(tokens, pos + 1, pos + {window}), ' ') AS post
  FROM hits
)
"""


DEFAULT_TOKENS = f"""
{CORPUS_CTES},
default_tokens AS (SELECT doc_id, regexp_extract_all(text, '{_ALL}') AS tokens FROM corpus)
"""

KWIC_LINES = f"""
WITH {DEFAULT_TOKENS},
{_lines('default_tokens', "regexp_matches(p.tokens[p.pos], pats.rx)", 25,
        "SELECT * FROM (VALUES ('fair*', '(?is)^(?:fair.*)$'), ('justice', '(?is)^(?:justice)$'), "
        "('equit*', '(?is)^(?:equit.*)$')) AS t(pattern, rx)")}
SELECT doc_id, pos, pattern, pre, keyword, post, pre || ' ' || keyword || ' ' || post AS merged FROM lines
"""

_WORD_TOKENS = rf"""
{CORPUS_CTES},
word_tokens AS (
  SELECT doc_id, list_filter(regexp_extract_all(text, '{_STATS}'), lambda x: NOT regexp_matches(x, '\p{{Nd}}')) AS tokens
  FROM corpus
)
"""

_REGEX_LINES = f"""
WITH {_WORD_TOKENS},
{_lines('word_tokens', "regexp_matches(p.tokens[p.pos], pats.rx) AND NOT regexp_matches(p.tokens[p.pos], pats.ex)", 30,
        "SELECT * FROM (VALUES ('just', '(?i)just', '(?i)(?:adjust|justif)'), "
        "('fair', '(?i)fair', '(?i)(?:affair)')) AS t(pattern, rx, ex)")}
"""

KWIC_REGEX_LINES = f"""
{_REGEX_LINES}
SELECT doc_id, pos, pattern, pre, keyword, post, pre || ' ' || keyword || ' ' || post AS merged FROM lines
"""

MATCH_STATISTICS = f"""
{_REGEX_LINES},
n_docs AS (SELECT count(*) AS D FROM corpus)
SELECT lower(keyword) AS form, CAST(count(*) AS BIGINT) AS n_hits, CAST(count(DISTINCT doc_id) AS BIGINT) AS n_docs,
       100.0 * count(DISTINCT doc_id) / any_value(D) AS pct_docs, count(*) / count(DISTINCT doc_id) AS hits_per_doc
FROM lines CROSS JOIN n_docs GROUP BY lower(keyword)
"""

KWIC_NEAR_LINES = f"""
WITH {DEFAULT_TOKENS},
positions AS (SELECT doc_id, tokens, generate_subscripts(tokens, 1) AS pos FROM default_tokens),
anchors AS (SELECT doc_id, pos FROM positions WHERE lower(tokens[pos]) IN ('water', 'river', 'rivers')),
near AS (SELECT doc_id, pos, tokens FROM positions WHERE lower(tokens[pos]) IN ('fair', 'fairness', 'equity', 'justice'))
SELECT n.doc_id, CAST(n.pos AS INT) AS pos,
       array_to_string(list_slice(n.tokens, greatest(1, n.pos - 25), n.pos - 1), ' ') AS pre,
       n.tokens[n.pos] AS keyword,
       array_to_string(list_slice(n.tokens, n.pos + 1, n.pos + 25), ' ') AS post
FROM near n
WHERE EXISTS (SELECT 1 FROM anchors a WHERE a.doc_id = n.doc_id AND abs(a.pos - n.pos) <= 25)
"""

KWIC_ANNOTATED_LINES = f"""
WITH {TOKEN_CTES},
default_tokens AS (SELECT doc_id, regexp_extract_all(text, '{_ALL}') AS tokens FROM corpus),
{_lines('default_tokens', "regexp_matches(p.tokens[p.pos], pats.rx)", 25,
        "SELECT * FROM (VALUES ('equity', '(?is)^(?:equity)$'), ('fairness', '(?is)^(?:fairness)$'), "
        "('justice', '(?is)^(?:justice)$')) AS t(pattern, rx)")},
probe AS (
  SELECT doc_id,
    CAST(len(list_filter(features, lambda x: x = 'equity')) AS BIGINT) AS n_equity,
    CAST(len(list_filter(features, lambda x: x = 'fairness')) AS BIGINT) AS n_fairness,
    CAST(len(list_filter(features, lambda x: x = 'justice')) AS BIGINT) AS n_justice
  FROM feats
)
SELECT l.doc_id, l.pos, l.pattern, l.keyword, l.pre || ' ' || l.keyword || ' ' || l.post AS merged,
       c.label, c.collection, c.author_normalised, p.n_equity, p.n_fairness, p.n_justice
FROM lines l JOIN corpus c USING (doc_id) JOIN probe p USING (doc_id)
"""

SELECTED_SPEECHES = r"""
WITH speakers AS (
  SELECT page_id, min(value) AS speaker FROM page_metadata WHERE key = 'speaker' GROUP BY page_id
),
titles AS (SELECT debate_id, regexp_replace(title, '\r\n|\r|\n', ' ', 'g') AS title FROM debate_titles)
SELECT p.page_id, CAST(p.page_id AS VARCHAR) AS id, p.date, t.title, s.speaker, p.url, 'txt' AS format
FROM hansard_pages p JOIN titles t USING (debate_id) JOIN speakers s USING (page_id)
WHERE p.date >= DATE '2008-01-01'
  AND t.title IN ('Water Amendment Bill Second Reading', 'Lower River Allocation Plan',
                  'MATTERS OF PUBLIC IMPORTANCE Basin Plan')
"""
