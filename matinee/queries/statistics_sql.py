"""DuckDB SQL equivalents of the queries in ``statistics``."""

from matinee.queries.shared_sql import (
    EVENTS,
    GENRE_RANKS,
    LATEST_EVENTS,
    MEANS,
    MONTHLY,
    RATINGS_AFTER_EVENTS,
)

STATISTICS_JOB = f"""
WITH {MEANS}, {MONTHLY}, {GENRE_RANKS}
SELECT 'count' AS stat, '' AS grp, mid, n_ratings::DOUBLE AS amount, NULL::INT AS pos FROM means
UNION ALL SELECT 'monthly', yyyymm, mid, n_ratings, NULL FROM monthly
UNION ALL SELECT 'mean', '', mid, mean_score, NULL FROM means
UNION ALL SELECT 'genre_top', genre, mid, mean_score, pos FROM genre_ranks WHERE pos <= 10"""

STATISTICS_REFRESH = f"""
WITH {EVENTS}, {LATEST_EVENTS}, {RATINGS_AFTER_EVENTS}, {MEANS}
SELECT mid, coalesce(n_ratings, 0) AS n_before, mean_score AS mean_before, n_after, mean_after
FROM (SELECT mid, count(*) AS n_after, avg(score) AS mean_after FROM after GROUP BY mid) LEFT JOIN means USING (mid)
WHERE mid IN (SELECT mid FROM events)"""

GENRE_TOP_LISTS = f"""
WITH {MEANS}, {GENRE_RANKS}
SELECT genre, list(mid ORDER BY pos) FILTER (pos <= 10) AS mids, arg_min(mean_score, pos) AS best_score,
    arg_max(mean_score, pos) FILTER (pos <= 10) AS last_score, count(*) AS n_movies
FROM genre_ranks GROUP BY genre"""

USER_SCORE_HISTOGRAM = """
WITH counts AS (SELECT uid, floor(score / 0.5 + 0.5) AS bin, count(*) AS n FROM ratings GROUP BY ALL),
bins AS (SELECT uid, unnest(range(1, 11)) AS bin FROM (SELECT DISTINCT uid FROM ratings))
SELECT uid, bins.bin::INT AS bin, bins.bin::DOUBLE * 0.5 AS stars, coalesce(n, 0) AS n_ratings
FROM bins LEFT JOIN counts USING (uid, bin)"""

BEST_RATED_MOVIES = f"""
WITH {MEANS} SELECT row_number() OVER (ORDER BY round(mean_score, 9) DESC, mid) AS pos, * FROM means"""
