"""DuckDB reference SQL for the ``maintenance`` queries."""

from matinee.queries.shared_sql import (
    EVENTS,
    LATEST_EVENTS,
    LATEST_RATINGS,
    MEANS,
    NEW_TAGS,
    to_yyyymm,
    name_hash,
    split_text,
    to_seconds,
)

RATING_TIMES_NORMALIZE = f"""
SELECT uid, mid, score, {to_seconds("r.ts")} AS ts, {to_yyyymm(to_seconds("r.ts"))} AS yyyymm, r.ts > 100000000000 AS was_millis
FROM ratings r"""

RATING_LOOKUP = f"""
WITH {LATEST_RATINGS}
SELECT uid, mid, coalesce(n_stored, 0) AS n_stored, score, second AS ts
FROM (SELECT DISTINCT uid, mid FROM rating_events WHERE uid IS NOT NULL AND mid IS NOT NULL)
LEFT JOIN latest USING (uid, mid)"""

EVENT_LOG_LINES = f"""
WITH {EVENTS} SELECT event_id, 'MOVIE_RATING_PREFIX:' || concat_ws('|', uid, mid, score, ts) AS line FROM events"""

RATING_UPSERT = f"""
WITH {EVENTS}, {LATEST_EVENTS}, {LATEST_RATINGS},
first_stored AS (SELECT uid, mid, min({to_seconds()}) AS stored_ts FROM ratings GROUP BY ALL),
first_called AS (SELECT uid, mid, min(ts) AS called_ts FROM events GROUP BY ALL)
SELECT uid, mid, coalesce(c.score, l.score) AS score, coalesce(stored_ts, called_ts) AS ts
FROM first_stored FULL JOIN first_called USING (uid, mid)
LEFT JOIN last_calls c USING (uid, mid) LEFT JOIN latest l USING (uid, mid)"""

REMOVE_RATINGS = """
SELECT * FROM ratings r
WHERE NOT EXISTS (SELECT 1 FROM user_actions a WHERE a.kind = 'remove_rating' AND a.uid = r.uid AND a.mid = r.mid)"""

REMOVE_MOVIES_AND_ACCOUNTS = """
SELECT 'movies' AS table_name, mid::VARCHAR AS row_key,
    EXISTS (SELECT 1 FROM user_actions a WHERE a.kind = 'remove_movie' AND a.mid = m.mid) AS is_removed
FROM movies m
UNION ALL
SELECT 'accounts', username,
    EXISTS (SELECT 1 FROM user_actions a WHERE a.kind = 'remove_account' AND a.username = u.username)
FROM accounts u"""

TAG_APPEND = f"""
WITH {NEW_TAGS}
SELECT uid, mid, tag, {to_seconds()} AS ts, false AS is_new FROM movie_tags
UNION ALL
SELECT uid, mid, tag, {to_seconds()}, true FROM new_tags"""

REGISTER_ACCOUNTS = f"""
WITH judged AS (
    SELECT action_id, username, CASE
        WHEN username IS NULL THEN 'invalid'
        WHEN username IN (SELECT username FROM accounts)
            OR action_id > min(action_id) OVER (PARTITION BY username) THEN 'taken'
        ELSE 'created' END AS outcome
    FROM (SELECT DISTINCT action_id, username FROM user_actions WHERE kind = 'register'))
SELECT *, CASE WHEN outcome = 'created' THEN {name_hash("username")} END AS uid FROM judged"""

USERNAME_HASHES = f"""
SELECT *, count(*) OVER (PARTITION BY name_hash) AS n_sharing
FROM (SELECT username, {name_hash("username")}::INT AS name_hash FROM accounts)"""

PREFERENCE_UPDATE = f"""
WITH added AS (
    SELECT username, flatten(list({split_text("arg", ",")} ORDER BY action_id)) AS genres
    FROM (SELECT DISTINCT * FROM user_actions WHERE kind = 'pref' AND arg IS NOT NULL) GROUP BY username)
SELECT username, uid, is_first AND genres IS NULL AS is_first, ts,
    CASE WHEN genres IS NULL THEN pref_genres ELSE coalesce(pref_genres, []) || genres END AS pref_genres
FROM accounts LEFT JOIN added USING (username)"""

MOVIE_LOOKUP = f"""
WITH {MEANS},
tagged AS (
    SELECT mid, list(tag ORDER BY second, uid, tag) AS tags, list(uid ORDER BY second, uid, tag) AS tag_uids
    FROM (SELECT *, {to_seconds()} AS second FROM movie_tags WHERE tag IS NOT NULL) GROUP BY mid)
SELECT mid, m.mid IS NOT NULL AS in_catalog, title, coalesce(n_ratings, 0) AS n_ratings,
    coalesce(mean_score, 0) AS mean_score, coalesce(tags, []) AS tags, coalesce(tag_uids, []) AS tag_uids
FROM (SELECT DISTINCT mid FROM search_requests WHERE kind = 'like' AND mid IS NOT NULL)
LEFT JOIN movies m USING (mid) LEFT JOIN means USING (mid) LEFT JOIN tagged USING (mid)"""
