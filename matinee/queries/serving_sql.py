"""DuckDB SQL equivalents of the queries in ``serving``."""

from matinee.queries.content_sql import GENRE_PAIRS
from matinee.queries.factors_sql import PREDICTIONS
from matinee.queries.online_sql import ONLINE_RECOMMENDER_JOB
from matinee.queries.shared_sql import (
    EVENTS,
    GENRE_RANKS,
    LATEST_RATINGS,
    MEANS,
    MONTHLY,
    SIMILARITIES,
    row_number_by_score,
    to_seconds,
)

_DETAILS = f"""{MEANS},
details AS (
    SELECT m.*, coalesce(n_ratings, 0) AS n_ratings, coalesce(mean_score, 0) AS mean_score
    FROM movies m LEFT JOIN means USING (mid))"""

_HOT = f"""
{MONTHLY}, hot AS (SELECT *, row_number() OVER (ORDER BY yyyymm DESC, n_ratings DESC, mid) AS pos FROM monthly)"""

_MOST_RATED = """most_rated AS (
    SELECT mid, n_ratings, row_number() OVER (ORDER BY n_ratings DESC, mid) AS pos FROM means)"""

_RANKED_NEIGHBORS = f"""{SIMILARITIES},
closest AS (SELECT *, row_number() OVER (PARTITION BY owner ORDER BY similarity DESC, mid) AS pos FROM similarities)"""

_CANDIDATE_LISTS = f"""{EVENTS}, {_RANKED_NEIGHBORS}, {GENRE_PAIRS},
seeds AS (
    SELECT uid, mid AS owner, score AS rating FROM events
    QUALIFY row_number() OVER (PARTITION BY uid ORDER BY ts DESC, event_id DESC) = 1),
seeded AS (
    SELECT uid, 'cf' AS source, 0.3::DOUBLE AS weight, mid, similarity, 1 AS rating
    FROM seeds JOIN closest USING (owner) WHERE pos <= 100
    UNION ALL
    SELECT uid, 'content', 0.3, similar_mid, score, 1 FROM seeds JOIN genre_pairs ON mid = owner WHERE pos <= 100
    UNION ALL (
        SELECT uid, 'online', 0.4, mid, similarity, rating
        FROM seeds JOIN closest USING (owner) ANTI JOIN ratings USING (uid, mid)
        QUALIFY row_number() OVER (PARTITION BY uid ORDER BY pos) <= 20))"""

HOT_MOVIES = f"""
WITH {_DETAILS}, {_HOT}
SELECT pos, mid, yyyymm, hot.n_ratings, title, mean_score FROM hot JOIN details USING (mid) WHERE pos <= 100"""

MOST_RATED_MOVIES = f"""
WITH {_DETAILS}, {_MOST_RATED}
SELECT pos, mid, details.n_ratings, title, mean_score FROM most_rated JOIN details USING (mid) WHERE pos <= 100"""

NEWEST_MOVIES = f"""
WITH {_DETAILS},
dated AS (
    SELECT *, CASE
        WHEN regexp_full_match(released, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast(released AS DATE)
        WHEN regexp_full_match(released, '[A-Z][a-z]+ [0-9]{{1,2}}, [0-9]{{4}}')
            THEN try_strptime(released, '%B %d, %Y')::DATE
        END AS release_date
    FROM details)
SELECT row_number() OVER (ORDER BY release_date DESC, mid) AS pos, mid, title, release_date, mean_score
FROM dated WHERE release_date IS NOT NULL QUALIFY pos <= 100"""

HOME_PAGE_SHELVES = f"""
WITH {_DETAILS}, {_HOT}, {_MOST_RATED},
shelves AS (
    SELECT 'hot' AS shelf, pos, mid FROM hot
    UNION ALL SELECT 'most_rated', pos, mid FROM most_rated
    UNION ALL SELECT 'new', row_number() OVER (ORDER BY released DESC NULLS LAST, mid), mid FROM movies)
SELECT shelf, pos, mid, title, mean_score FROM shelves JOIN details USING (mid) WHERE pos <= 6"""

MOVIE_DETAILS = f"WITH {_DETAILS} SELECT * FROM details"

MOVIE_PAGES = f"""
WITH {_DETAILS}, {_RANKED_NEIGHBORS},
shown AS (
    SELECT owner, list(mid ORDER BY pos) AS mids
    FROM closest SEMI JOIN movies USING (mid) WHERE pos <= 6 GROUP BY owner),
tagged AS (SELECT mid, list(tag ORDER BY {to_seconds()}, tag) AS tags FROM movie_tags WHERE tag IS NOT NULL GROUP BY mid)
SELECT mid, title, mean_score, coalesce(mids, []) AS similar_mids, coalesce(tags, []) AS tags
FROM details LEFT JOIN tagged USING (mid) LEFT JOIN shown ON owner = mid"""

SIMILAR_MOVIE_LISTS = f"""
WITH {_DETAILS}, {_RANKED_NEIGHBORS}
SELECT owner AS mid, pos, details.mid AS similar_mid, similarity AS score, title, mean_score
FROM closest JOIN details USING (mid) WHERE pos <= 6"""

USER_RATED_MOVIES = f"""
WITH {LATEST_RATINGS}
SELECT username, mid, title, score AS own_score FROM accounts JOIN latest USING (uid) JOIN movies USING (mid)"""

MOVIE_TAG_LISTS = f"""
SELECT mid, row_number() OVER (PARTITION BY mid ORDER BY {to_seconds("t.ts")}, uid, tag) AS pos, uid, tag,
    {to_seconds("t.ts")} AS ts
FROM movie_tags t WHERE tag IS NOT NULL"""

USER_MOVIE_TAGS = f"""
SELECT username, mid, list(tag ORDER BY {to_seconds("t.ts")}, tag) AS tags
FROM accounts JOIN movie_tags t USING (uid) WHERE tag IS NOT NULL GROUP BY username, mid"""

GENRE_TOP_LOOKUP = f"""
WITH {MEANS}, {GENRE_RANKS}
SELECT request_id, pos, g.mid, mean_score
FROM search_requests JOIN genre_ranks g ON genre = lower(query_text) WHERE kind = 'genres' AND pos <= 10"""

COLD_START_CHOICES = f"""
WITH {MEANS}, {GENRE_RANKS},
preferred AS (
    SELECT DISTINCT username, lower(split_part(preference, ' ', 1)) AS genre
    FROM (SELECT username, unnest(pref_genres) AS preference FROM accounts ANTI JOIN ratings USING (uid))
    WHERE preference IS NOT NULL)
SELECT username, pos, genre, mid, mean_score FROM preferred JOIN genre_ranks USING (genre) WHERE pos <= 10"""

WISH_LISTS = f"""
WITH {MEANS}, {GENRE_RANKS}, {_MOST_RATED}, {PREDICTIONS},
predicted AS (SELECT *, {row_number_by_score("uid")} AS pos FROM predictions WHERE score > 0 QUALIFY pos <= 6),
others AS (SELECT username, pref_genres[1] AS preference FROM accounts ANTI JOIN predicted USING (uid))
SELECT username, pos, 'model' AS source, mid, score FROM accounts JOIN predicted USING (uid)
UNION ALL
SELECT username, pos, 'genre', mid, mean_score
FROM others JOIN genre_ranks ON genre = lower(split_part(preference, ' ', 1))
WHERE preference IS NOT NULL AND pos <= 6
UNION ALL
SELECT username, pos, 'popular', mid, n_ratings FROM others, most_rated WHERE preference IS NULL AND pos <= 6"""

ONLINE_SHELVES = f"""
WITH {_DETAILS}, lists AS ({ONLINE_RECOMMENDER_JOB})
SELECT username, pos, mid, score, title, mean_score
FROM accounts JOIN lists USING (uid) JOIN details USING (mid) WHERE pos <= 6"""

HYBRID_BLEND = f"""
WITH {_CANDIDATE_LISTS}
SELECT uid, {row_number_by_score("uid", tie="mid, source")} AS pos, source, mid, score
FROM (SELECT *, similarity * rating * weight AS score FROM seeded) QUALIFY pos <= 100"""

HYBRID_BLEND_MERGED = f"""
WITH {_CANDIDATE_LISTS},
shares AS (SELECT *, similarity / max(similarity) OVER (PARTITION BY uid, source) * weight AS share FROM seeded)
SELECT uid, {row_number_by_score("uid")} AS pos, mid, score, n_sources
FROM (SELECT uid, mid, sum(share) AS score, count(*) AS n_sources FROM shares GROUP BY ALL) QUALIFY pos <= 100"""
