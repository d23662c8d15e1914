"""DuckDB reference queries for :mod:`tabrisk.plans.films`. These are brute force and only suit small datasets."""

from tabrisk.functions.text import STOP_WORDS
from tabrisk.plans.shared_sql import list_literal_sql

_WORD_PATTERN = r"'[^\pZ\t-\r\x85]+'"

_TFIDF_CTE = r"""counts AS (
    SELECT film_id, term, count(*) AS term_count, count(*) OVER (PARTITION BY term) AS df
    FROM (SELECT film_id, unnest(regexp_extract_all(lower(description), '[\pL\pN_]{2,}')) AS term FROM films)
    GROUP BY film_id, term),
weights AS (
    SELECT film_id, term, term_count, df, raw / sqrt(sum(raw * raw) OVER (PARTITION BY film_id)) AS weight
    FROM (SELECT *, term_count * (1 + ln((1 + (SELECT count(*) FROM films)) / (1 + df))) AS raw FROM counts)),
cosines AS (
    SELECT a.film_id AS film_a, b.film_id AS film_b, sum(a.weight * b.weight) AS similarity
    FROM weights a JOIN weights b USING (term) GROUP BY ALL)"""

CLEAN_TOKENS = f"""
SELECT film_id, [word FOR word IN words IF word NOT IN {list_literal_sql(STOP_WORDS)}] AS tokens, len(tokens)::INT AS token_count
FROM (SELECT film_id, regexp_extract_all(regexp_replace(lower(coalesce(description, '')), '[[:punct:]]', '', 'g'),
    {_WORD_PATTERN}) AS words
      FROM films)
"""

TFIDF_WEIGHTS = f"WITH {_TFIDF_CTE} SELECT * FROM weights"

COSINE_PAIRS = f"WITH {_TFIDF_CTE} SELECT * FROM cosines WHERE film_a < film_b AND round(similarity, 9) >= 0.5"

RECOMMENDATIONS = f"""
WITH {_TFIDF_CTE}
SELECT a.film_id,
       row_number() OVER (PARTITION BY a.film_id ORDER BY round(coalesce(cosines.similarity, 0), 9) DESC,
           b.film_id)::INT AS place,
       b.film_id AS recommended_id, b.title AS recommended_title, coalesce(cosines.similarity, 0) AS similarity
FROM films a JOIN films b ON a.film_id != b.film_id LEFT JOIN cosines ON film_a = a.film_id AND film_b = b.film_id
QUALIFY place <= 3
"""

JACCARD_PAIRS = f"""
WITH tokens AS (
    SELECT film_id, len(words) AS size, unnest(words) AS word
    FROM (SELECT film_id, list_distinct(regexp_extract_all(description, {_WORD_PATTERN})) AS words FROM films))
SELECT a.film_id AS film_a, b.film_id AS film_b, count(*)::INT AS shared_tokens,
       (a.size + b.size - count(*))::INT AS all_tokens, shared_tokens / all_tokens AS jaccard
FROM tokens a JOIN tokens b ON a.word = b.word AND a.film_id < b.film_id
GROUP BY a.film_id, b.film_id, a.size, b.size HAVING 5 * shared_tokens >= 3 * all_tokens
"""
