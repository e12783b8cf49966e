"""Reference SQL (DuckDB dialect) for the social-post jobs."""

from lexigroup.functions.text import STATS_TOKEN
from lexigroup.operators.posts import BASIN_PATTERNS

_ANY = "|".join(f"(?:{p})" for p in BASIN_PATTERNS)
_TOKEN_RX = STATS_TOKEN.replace("'", "''")

MATCHED_POSTS_CTES = f"""
first_delivery AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY received_at) AS rn FROM posts
  ) WHERE rn = 1
),
located AS (SELECT *, timezone('Australia/Sydney', ts) AS lt FROM first_delivery),
matched AS (
  SELECT post_id, user_id, ts, CAST(lt AS DATE) AS local_date, repost_of,
         repost_of IS NOT NULL AS is_repost, text
  FROM located
  WHERE lt >= TIMESTAMP '2018-11-01 00:00:00' AND lt < TIMESTAMP '2023-07-01 00:00:00'
    AND regexp_matches(lower(text), '{_ANY}')
)
"""

MATCHED_POSTS = f"WITH {MATCHED_POSTS_CTES} SELECT * FROM matched"

_MEASURES = """
CAST(count(*) AS BIGINT) AS total,
CAST(count_if(is_repost) AS BIGINT) AS num_rt,
CAST(count_if(NOT is_repost) AS BIGINT) AS num_not_rt,
CAST(count(DISTINCT coalesce(repost_of, post_id)) AS BIGINT) AS num_unique,
CAST(count(DISTINCT user_id) AS BIGINT) AS num_unique_users
"""


def _grains(source: str, extra: str = "") -> str:
    sel = f"{extra}, " if extra else ""
    grp = f"{extra}, " if extra else ""
    return f"""
SELECT 'all' AS grain, {sel}CAST(NULL AS INT) AS year, CAST(NULL AS INT) AS month, {_MEASURES}
FROM {source} {f'GROUP BY {extra}' if extra else ''}
UNION ALL
SELECT 'year', {sel}CAST(year(local_date) AS INT), CAST(NULL AS INT), {_MEASURES}
FROM {source} GROUP BY {grp}year(local_date)
UNION ALL
SELECT 'month', {sel}CAST(year(local_date) AS INT), CAST(month(local_date) AS INT), {_MEASURES}
FROM {source} GROUP BY {grp}year(local_date), month(local_date)
"""


POST_COUNTS = f"WITH {MATCHED_POSTS_CTES} {_grains('matched')}"

_KEYWORD_LISTS = ", ".join(f"regexp_extract_all(lower(text), '({p})', 1)" for p in BASIN_PATTERNS)

POST_KEYWORD_COUNTS = f"""
WITH {MATCHED_POSTS_CTES},
keyed AS (
  SELECT *, unnest(list_distinct(flatten([{_KEYWORD_LISTS}]))) AS keyword FROM matched
)
{_grains('keyed', 'keyword')}
"""

POST_TOKEN_COUNTS_CTES = f"""
{MATCHED_POSTS_CTES},
tokened AS (
  SELECT CAST(year(local_date) AS INT) AS year, CAST(month(local_date) AS INT) AS month, is_repost,
         unnest(list_distinct(list_transform(regexp_extract_all(text, '{_TOKEN_RX}'), lambda x: lower(x)))) AS t
  FROM matched
),
token_counts AS (
  SELECT year, month, t, CAST(count(*) AS BIGINT) AS n_tweets, CAST(count_if(NOT is_repost) AS BIGINT) AS num_not_rt
  FROM tokened GROUP BY year, month, t
),
calendar AS (
  SELECT CAST(unnest(generate_series(DATE '2018-11-01', DATE '2023-06-01', INTERVAL 1 MONTH)) AS DATE) AS month_start
)
"""

POST_TOKEN_COUNTS = f"WITH {POST_TOKEN_COUNTS_CTES} SELECT * FROM token_counts"

VOLUME_TREND = f"""
WITH {POST_TOKEN_COUNTS_CTES},
monthly AS (
  SELECT make_date(CAST(year(local_date) AS INT), CAST(month(local_date) AS INT), 1) AS month_start,
         count(*) AS total, count_if(NOT is_repost) AS originals
  FROM matched GROUP BY 1
),
grand AS (SELECT coalesce(sum(total), 0) AS g FROM monthly)
SELECT c.month_start, 'all' AS series, CAST(coalesce(m.total, 0) AS BIGINT) AS n, CAST(g AS BIGINT) AS grand_total
FROM calendar c LEFT JOIN monthly m USING (month_start) CROSS JOIN grand
UNION ALL
SELECT c.month_start, 'originals', CAST(coalesce(m.originals, 0) AS BIGINT), CAST(g AS BIGINT)
FROM calendar c LEFT JOIN monthly m USING (month_start) CROSS JOIN grand
"""

KEYWORD_TRENDS = f"""
WITH {POST_TOKEN_COUNTS_CTES},
words AS (SELECT unnest(['basin', 'plan', 'river', 'water', 'fair']) AS word),
tc AS (SELECT make_date(year, month, 1) AS month_start, t AS word, n_tweets, num_not_rt FROM token_counts)
SELECT c.month_start, w.word, 'all' AS series, CAST(coalesce(tc.n_tweets, 0) AS BIGINT) AS n
FROM calendar c CROSS JOIN words w LEFT JOIN tc ON tc.month_start = c.month_start AND tc.word = w.word
UNION ALL
SELECT c.month_start, w.word, 'originals', CAST(coalesce(tc.num_not_rt, 0) AS BIGINT)
FROM calendar c CROSS JOIN words w LEFT JOIN tc ON tc.month_start = c.month_start AND tc.word = w.word
"""

MONTHLY_POST_COUNTS = f"""
WITH {MATCHED_POSTS_CTES}
SELECT CAST(year(local_date) AS INT) AS year, CAST(month(local_date) AS INT) AS month, {_MEASURES}
FROM matched GROUP BY 1, 2
"""
