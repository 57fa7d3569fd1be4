"""Explicit schemas for input tables and feeds. Schemas are never inferred from files.

``mid`` is the movie ID and ``uid`` is the user ID; both require 64-bit integers.
"""

MOVIE_TEXT_COLUMNS = (
    "title",
    "descri",
    "duration",
    "released",
    "shoot",
    "lang",
    "genres",
    "actors",
    "directors",
)
MOVIE_COLUMNS = ("mid", *MOVIE_TEXT_COLUMNS)

INPUT_SCHEMAS = {
    # Stored tables. In ratings and movie_tags, ts is epoch seconds or epoch milliseconds.
    "movies": "mid bigint, "
    + ", ".join(f"{name} string" for name in MOVIE_TEXT_COLUMNS),
    "ratings": "uid bigint, mid bigint, score double, ts bigint",
    "movie_tags": "uid bigint, mid bigint, tag string, ts bigint",
    "accounts": "username string, uid bigint, is_first boolean, ts bigint, pref_genres array<string>",
    # File imports and feeds. Rows with the same event_id or action_id are duplicates of one event.
    "import_lines": "line_id bigint, file_name string, kind string, line string",
    "server_log": "log_id bigint, line string",
    "rating_payloads": "log_id bigint, payload string",
    "rating_events": "event_id bigint, uid bigint, mid bigint, score double, ts bigint",
    "user_actions": "action_id bigint, kind string, username string, uid bigint, mid bigint, arg string, ts bigint",
    "search_requests": "request_id bigint, kind string, query_text string, mid bigint, requested_at timestamp",
    # Outputs of the latest model run.
    "similar_movies": "mid bigint, neighbors array<struct<mid: bigint, score: double>>",
    "movie_factors": "mid bigint, features array<float>",
    "user_factors": "uid bigint, features array<float>",
}

# Feeds that consist of a log_id and a single text column, mapped to that column's name.
TEXT_FEEDS = {"server_log": "line", "rating_payloads": "payload"}
