"""DuckDB SQL equivalents of the queries in ``search``."""

from matinee.queries.shared_sql import DISTINCT_TAGS, row_number_by_score, terms

_DOCUMENTS = f"""{DISTINCT_TAGS},
documents AS (
    SELECT m.*, tags FROM movies m
    LEFT JOIN (SELECT mid, string_agg(tag, '|' ORDER BY tag) AS tags FROM distinct_tags GROUP BY mid) USING (mid))"""

_POSTINGS = f"""{_DOCUMENTS},
texts AS (UNPIVOT documents ON title, descri, genres, actors, directors, tags INTO NAME field_name VALUE text),
postings AS (
    SELECT *, sum(tf) OVER (PARTITION BY field_name, mid)::INT AS field_len
    FROM (SELECT field_name, term, mid, count(*) AS tf
        FROM (SELECT *, unnest({terms("text")}) AS term FROM texts) GROUP BY ALL))"""


def _term_stats_ctes(postings: str) -> str:
    return f"""
fields AS (
    SELECT field_name, count(DISTINCT mid) AS n_movies, sum(tf) / count(DISTINCT mid) AS avg_len
    FROM {postings} GROUP BY ALL),
stats AS (
    SELECT *, ln(1 + (n_movies - df + 0.5::DOUBLE) / (df + 0.5)) AS idf
    FROM (SELECT field_name, term, count(*) AS df, sum(tf)::BIGINT AS total_tf FROM {postings} GROUP BY ALL)
    JOIN fields USING (field_name)),
gains AS (
    SELECT *, idf * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * field_len / avg_len)) AS gain
    FROM {postings} JOIN stats USING (field_name, term))"""


_TOP_TERMS = f"""{_POSTINGS},
pooled AS (
    SELECT *, sum(tf) OVER (PARTITION BY mid) AS field_len
    FROM (SELECT 'all' AS field_name, term, mid, sum(tf) AS tf FROM postings GROUP BY ALL)),
{_term_stats_ctes("pooled")},
describing AS (
    SELECT mid, {row_number_by_score("mid", "tf * idf", "term")} AS pos, term, tf * idf AS weight
    FROM gains WHERE tf >= 2 AND df >= 5 QUALIFY pos <= 25)"""

SEARCH_DOCUMENTS = f"WITH {_DOCUMENTS} SELECT * FROM documents"

SEARCH_INDEX_BUILD = f"WITH {_POSTINGS} SELECT * FROM postings"

SEARCH_TERM_STATS = f"""
WITH {_POSTINGS}, {_term_stats_ctes('postings')} SELECT * FROM stats WHERE field_name IN ('title', 'descri')"""

SEARCH_BM25 = f"""
WITH {_POSTINGS}, {_term_stats_ctes("postings")},
asked AS (SELECT request_id, unnest({terms("query_text")}) AS term FROM search_requests WHERE kind = 'search'),
sums AS (
    SELECT request_id, mid, field_name, sum(gain) AS score
    FROM asked JOIN gains USING (term) WHERE field_name IN ('title', 'descri') GROUP BY ALL)
SELECT request_id, {row_number_by_score("request_id")} AS pos, mid, score
FROM (SELECT request_id, mid, max(score) AS score FROM sums GROUP BY ALL) QUALIFY pos <= 100"""

MORE_LIKE_THIS_TERMS = f"WITH {_TOP_TERMS} SELECT * FROM describing"

MORE_LIKE_THIS = f"""
WITH {_TOP_TERMS},
asked AS (
    SELECT mid AS seed_mid, term, count(*) OVER (PARTITION BY mid) AS n_terms
    FROM describing WHERE mid IN (SELECT mid FROM search_requests WHERE kind = 'like')),
matches AS (
    SELECT seed_mid, mid, sum(gain) AS score FROM asked JOIN gains USING (term) WHERE mid <> seed_mid
    GROUP BY seed_mid, mid, n_terms HAVING count(*) >= n_terms * 3 // 10)
SELECT seed_mid, {row_number_by_score("seed_mid")} AS pos, mid, score FROM matches QUALIFY pos <= 100"""

# DuckDB measures edit distance in bytes, so each query/term pair is first re-encoded with one byte per character.
FUZZY_GENRE_SEARCH = f"""
WITH asked AS (SELECT request_id, lower(query_text) AS query FROM search_requests WHERE kind = 'genres'),
held AS (SELECT DISTINCT mid, unnest({terms("genres")}) AS term FROM movies),
pairs AS (
    SELECT query, term, list_distinct(string_split(query || term, '')) AS letters
    FROM (SELECT DISTINCT query FROM asked), (SELECT DISTINCT term FROM held)
    WHERE abs(length(query) - length(term)) <= 2),
spelled AS (
    SELECT *, array_to_string(letters, '') AS alphabet,
        array_to_string([chr(i::INT) FOR i IN range(1, len(letters) + 1)], '') AS codes
    FROM pairs),
distances AS (
    SELECT query, term, levenshtein(translate(query, alphabet, codes), translate(term, alphabet, codes)) AS edits
    FROM spelled),
matches AS (
    SELECT request_id, mid, min(edits) AS edits FROM asked JOIN distances USING (query) JOIN held USING (term)
    WHERE edits <= CASE WHEN length(query) <= 2 THEN 0 WHEN length(query) <= 5 THEN 1 ELSE 2 END GROUP BY ALL)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY edits, mid) AS pos, mid, edits
FROM matches QUALIFY pos <= 100"""
