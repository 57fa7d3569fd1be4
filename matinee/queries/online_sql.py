"""DuckDB SQL equivalents of the queries in ``online``."""

from matinee.queries.shared_sql import (
    EVENTS,
    SIMILARITIES,
    row_number_by_score,
    to_seconds,
)
from matinee.queries.streams_sql import PARSED_LOG

_STORED_RECENTS = f"""stored_recents AS (
    SELECT uid, row_number() OVER (PARTITION BY uid ORDER BY {to_seconds("r.ts")} DESC, mid, score DESC) AS pos,
        mid, score, {to_seconds("r.ts")} AS ts
    FROM ratings r QUALIFY pos <= 20)"""

# Requires two CTEs: `recents(list_id, uid, pos, mid, score)`, where pos 1 is the triggering rating, and
# `seen(list_id, mid)`, the movies to exclude in addition to those in the user's stored ratings.
_SCORED = f"""{SIMILARITIES},
candidates AS (
    SELECT t.list_id, t.uid, s.mid FROM recents t JOIN similarities s ON s.owner = t.mid
    WHERE t.pos = 1
        AND NOT EXISTS (SELECT 1 FROM ratings r WHERE r.uid = t.uid AND r.mid = s.mid)
        AND NOT EXISTS (SELECT 1 FROM seen e WHERE e.list_id = t.list_id AND e.mid = s.mid)
    QUALIFY row_number() OVER (PARTITION BY t.list_id ORDER BY similarity DESC, s.mid) <= 20),
scored AS (
    SELECT *, {row_number_by_score("list_id")} AS pos FROM (
        SELECT c.list_id, c.uid, c.mid, count(*) AS n_hits,
            avg(similarity * r.score) + ln(1 + count_if(r.score > 3)) - ln(1 + count_if(r.score <= 3)) AS score
        FROM candidates c JOIN recents r USING (list_id) JOIN similarities s ON s.owner = c.mid AND s.mid = r.mid
        WHERE similarity > 0.7 GROUP BY c.list_id, c.uid, c.mid))"""

_AFTER_EVENTS = f"""
recents AS (
    SELECT uid AS list_id, uid, row_number() OVER (PARTITION BY uid ORDER BY ts DESC, event_id DESC) AS pos, mid, score
    FROM events QUALIFY pos <= 20),
seen AS (SELECT uid AS list_id, mid FROM events),
{_SCORED}"""

ONLINE_RECOMMENDER_JOB = f"""
WITH {EVENTS}, {_AFTER_EVENTS}
SELECT uid, coalesce(pos, 0) AS pos, mid, score FROM (SELECT DISTINCT uid FROM events) LEFT JOIN scored USING (uid)"""

LOG_TO_ONLINE_LISTS = f"""
WITH {PARSED_LOG}, events AS (
    SELECT log_id AS event_id, uid, mid, score, ts FROM parsed WHERE is_valid), {_AFTER_EVENTS}
SELECT uid, mid, score FROM scored"""

RATING_TO_ONLINE_LISTS_JOB = f"""
WITH {EVENTS}, {_AFTER_EVENTS},
forwarded AS (SELECT uid, count(*) AS n_forwarded FROM events GROUP BY uid),
rated AS (
    SELECT uid, count(*) AS n_rated FROM (SELECT uid, mid FROM ratings UNION SELECT uid, mid FROM events) GROUP BY uid)
SELECT uid, pos, mid, score, n_forwarded, n_rated FROM scored JOIN forwarded USING (uid) JOIN rated USING (uid)"""

RECENT_RATINGS_BACKFILL = f"WITH {_STORED_RECENTS} SELECT * FROM stored_recents"

UNSEEN_CANDIDATES = f"""
WITH {EVENTS}, {SIMILARITIES}
SELECT uid, owner AS trigger_mid, row_number() OVER (PARTITION BY uid, owner ORDER BY similarity DESC, mid) AS pos,
    mid AS candidate_mid, similarity
FROM (SELECT DISTINCT uid, mid AS owner FROM events) JOIN similarities USING (owner) ANTI JOIN ratings USING (uid, mid)
QUALIFY pos <= 20"""

ONLINE_LISTS_BACKFILL = f"""
WITH {_STORED_RECENTS},
recents AS (SELECT uid AS list_id, * FROM stored_recents), seen AS (SELECT list_id, mid FROM recents), {_SCORED}
SELECT uid, pos, mid, score, n_hits FROM scored"""

ONLINE_EVENT_REPLAY = f"""
WITH {EVENTS},
seen AS (
    SELECT now.event_id AS list_id, past.*
    FROM events now JOIN events past ON past.uid = now.uid AND (past.ts, past.event_id) <= (now.ts, now.event_id)),
recents AS (
    SELECT *, row_number() OVER (PARTITION BY list_id ORDER BY ts DESC, event_id DESC) AS pos
    FROM seen QUALIFY pos <= 20),
{_SCORED}
SELECT list_id AS event_id, pos, uid, mid, score FROM scored"""
