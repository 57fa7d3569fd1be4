"""DuckDB SQL that computes the final state of the jobs in ``streams``."""

from matinee.queries.shared_sql import (
    DISTINCT_TAGS,
    EVENTS,
    GENRE_RANKS,
    LATEST_EVENTS,
    NEW_TAGS,
    RATINGS_AFTER_EVENTS,
    parse_decimal,
    parse_integer,
    to_yyyymm,
    name_hash,
    split_text,
    to_seconds,
    terms,
    trim_padding,
)

_PAYLOADS = f"""payloads AS (
    SELECT log_id, {trim_padding("parts[2]")} AS payload
    FROM (SELECT log_id, string_split(line, 'MOVIE_RATING_PREFIX:') AS parts FROM server_log)
    WHERE len([part FOR part IN parts[2:] IF part <> '']) > 0)"""

PARSED_LOG = f"""{_PAYLOADS},
parsed AS (
    SELECT *, uid IS NOT NULL AND mid IS NOT NULL AND score IS NOT NULL AND ts IS NOT NULL AS is_valid FROM (
        SELECT log_id, payload, {parse_integer("f[1]")} AS uid, {parse_integer("f[2]")} AS mid, {parse_decimal("f[3]")} AS score,
            {parse_integer("f[4]")} AS ts
        FROM (SELECT *, string_split(payload, '|') AS f FROM payloads)))"""

_QUEUES = """queues AS (
    SELECT uid, row_number() OVER (PARTITION BY uid ORDER BY ts DESC, event_id DESC) AS pos, event_id, mid, score, ts
    FROM events)"""

LOG_FILTER_JOB = f"WITH {_PAYLOADS} SELECT * FROM payloads"

LOG_EVENT_PARSE = f"""
WITH {PARSED_LOG}
SELECT log_id, payload, is_valid, uid, mid, score, ts FROM parsed WHERE is_valid
UNION ALL
SELECT log_id, payload, is_valid, NULL, NULL, NULL, NULL FROM parsed WHERE NOT is_valid"""

RATING_INTAKE_JOB = f"""
WITH {EVENTS}, {_QUEUES}, stored AS (SELECT uid, mid, min({to_seconds()}) AS stored_ts FROM ratings GROUP BY ALL)
SELECT uid, mid, arg_min(score, pos) AS score, coalesce(stored_ts, min(ts)) AS ts,
    CASE WHEN stored_ts IS NULL THEN 'inserted' ELSE 'updated' END AS outcome, count(*) AS n_events,
        min(pos) <= 40 AS in_queue
FROM queues LEFT JOIN stored USING (uid, mid) GROUP BY uid, mid, stored_ts"""

RECENT_QUEUE_STREAM = f"WITH {EVENTS}, {_QUEUES} SELECT * FROM queues WHERE pos <= 40"

STREAM_MONTHLY_COUNTS = f"""
WITH {EVENTS},
counted AS (
    SELECT mid, {to_seconds()} AS second FROM ratings
    UNION ALL
    SELECT mid, min(ts) FROM events ANTI JOIN ratings USING (uid, mid) GROUP BY uid, mid)
SELECT mid, {to_yyyymm("second")} AS yyyymm, count(*) AS n_ratings FROM counted GROUP BY ALL"""

STREAM_GENRE_TOP_LISTS = f"""
WITH {EVENTS}, {LATEST_EVENTS}, {RATINGS_AFTER_EVENTS},
means AS (SELECT mid, avg(score) AS mean_score FROM after GROUP BY mid), {GENRE_RANKS}
SELECT genre, pos, mid, mean_score FROM genre_ranks WHERE pos <= 10"""

_DOCUMENT_TAGS = f"""{DISTINCT_TAGS}, {NEW_TAGS},
shown AS (SELECT mid, tag, NULL AS action_id FROM distinct_tags UNION ALL SELECT mid, tag, action_id FROM new_tags)"""

TAG_INTAKE_JOB = f"""
WITH {_DOCUMENT_TAGS}
SELECT mid, string_agg(tag, '|' ORDER BY action_id NULLS FIRST, tag) AS tags, count(action_id) AS n_added
FROM movies LEFT JOIN shown USING (mid) GROUP BY mid"""

SEARCH_INDEX_TAG_UPDATE = f"""
WITH {_DOCUMENT_TAGS}
SELECT mid, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY mid)::INT AS field_len
FROM (SELECT mid, unnest({terms("tag")}) AS term FROM shown SEMI JOIN movies USING (mid)) GROUP BY mid, term"""

ACCOUNT_INTAKE_JOB = f"""
WITH calls AS (SELECT DISTINCT * FROM user_actions WHERE username IS NOT NULL),
everyone AS (
    SELECT *, NULL AS since FROM accounts
    UNION ALL
    SELECT username, {name_hash("username")}, true, arg_min(ts, action_id), []::VARCHAR[], min(action_id)
    FROM calls ANTI JOIN accounts USING (username) WHERE kind = 'register' GROUP BY username),
added AS (
    SELECT username, flatten(list({split_text("arg", ",")} ORDER BY action_id)) AS genres
    FROM calls JOIN everyone USING (username)
    WHERE kind = 'pref' AND arg IS NOT NULL AND (since IS NULL OR action_id > since) GROUP BY username)
SELECT username, uid, is_first AND genres IS NULL AS is_first, ts,
    CASE WHEN genres IS NULL THEN pref_genres ELSE coalesce(pref_genres, []) || genres END AS pref_genres
FROM everyone LEFT JOIN added USING (username)"""
