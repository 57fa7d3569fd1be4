"""DuckDB reference SQL for the ``content`` queries."""

from matinee.queries.shared_sql import split_text, row_number_by_score

WEIGHTS = f"""
counts AS (
    SELECT mid, token, count(*) AS tf
    FROM (SELECT mid, unnest({split_text("genres", "|")}) AS token FROM movies) GROUP BY ALL),
weights AS (
    SELECT *, tf * ln(((SELECT count(*) FROM movies) + 1) / (df + 1)) AS weight
    FROM (SELECT *, count(*) OVER (PARTITION BY token) AS df FROM counts))"""

GENRE_PAIRS = f"""{WEIGHTS},
units AS (
    SELECT mid, token, weight / sqrt(sum(weight * weight) OVER (PARTITION BY mid)) AS unit
    FROM weights WHERE weight > 0),
genre_pairs AS (
    SELECT *, {row_number_by_score("mid", tie="similar_mid")} AS pos
    FROM (
        SELECT a.mid, b.mid AS similar_mid, sum(a.unit * b.unit) AS score
        FROM units a JOIN units b ON a.token = b.token AND a.mid <> b.mid GROUP BY ALL)
    WHERE round(score, 9) > 0.6)"""

GENRE_TFIDF = f"WITH {WEIGHTS} SELECT mid, token, tf, df, weight FROM weights"

CONTENT_SIMILARITY_JOB = (
    f"WITH {GENRE_PAIRS} SELECT mid, similar_mid, score, pos FROM genre_pairs"
)

CONTENT_TOP_NEIGHBORS = f"WITH {GENRE_PAIRS} SELECT mid, pos, similar_mid, score FROM genre_pairs WHERE pos <= 20"
