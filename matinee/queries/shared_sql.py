"""DuckDB SQL expressions and CTEs shared across the query modules."""

PADDING_PATTERN = r"'^[\x00-\x20]+|[\x00-\x20]+$'"


def to_seconds(ts: str = "ts") -> str:
    """Return SQL that normalizes an epoch timestamp in seconds or milliseconds to seconds."""
    return f"(CASE WHEN {ts} > 100000000000 THEN {ts} // 1000 ELSE {ts} END)"


def to_yyyymm(epoch_seconds: str) -> str:
    """Return SQL that formats epoch seconds as ``yyyyMM`` in UTC."""
    return f"strftime(make_timestamp({epoch_seconds} * 1000000), '%Y%m')"


def split_text(text: str, delimiter: str) -> str:
    """Return SQL that splits a string on a single-character delimiter, dropping trailing empty strings."""
    trimmed = f"rtrim({text}, '{delimiter}')"
    return f"(CASE WHEN {text} <> '' AND {trimmed} = '' THEN []::VARCHAR[] ELSE string_split({trimmed}, '{delimiter}') END)"


def trim_padding(text: str) -> str:
    """Return SQL that trims leading and trailing spaces and control characters."""
    return f"regexp_replace({text}, {PADDING_PATTERN}, '', 'g')"


def parse_integer(text: str) -> str:
    """Return SQL that strictly parses an integer, yielding null for invalid input."""
    return f"(CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN try_cast({text} AS BIGINT) END)"


def parse_decimal(text: str) -> str:
    """Return SQL that strictly parses a decimal number, yielding null for invalid input."""
    integer_part = parse_integer(f"split_part({text}, '.', 1)")
    is_decimal = rf"regexp_full_match({text}, '[+-]?[0-9]+(\.[0-9]+)?')"
    return f"(CASE WHEN {is_decimal} AND {integer_part} IS NOT NULL THEN {text}::DOUBLE END)"


def terms(text: str) -> str:
    """Return SQL that tokenizes a string into lowercase search terms."""
    return rf"regexp_extract_all(lower({text}), '[\p{{L}}\p{{N}}]+')"


def name_hash(name: str) -> str:
    """Return SQL that computes the base-31 hash of a name's UTF-16 code units."""
    code_units = f"""flatten([
        CASE WHEN c < 65536 THEN [c] ELSE [55296 + (c - 65536) // 1024, 56320 + (c - 65536) % 1024] END
        FOR c IN [unicode({name}[i])::BIGINT FOR i IN range(1, length({name}) + 1)]])"""
    unsigned_hash = f"list_reduce([0::BIGINT] || {code_units}, lambda h, unit: (h * 31 + unit) % 4294967296)"
    return f"(({unsigned_hash} + 2147483648) % 4294967296 - 2147483648)"


def row_number_by_score(
    partition_by: str, score: str = "score", tie: str = "mid"
) -> str:
    """Return SQL that numbers each partition's rows by descending score, with ``tie`` as the tiebreaker."""
    return f"row_number() OVER (PARTITION BY {partition_by} ORDER BY round({score}, 9) DESC, {tie})"


EVENTS = """events AS (
    SELECT DISTINCT * FROM rating_events WHERE uid IS NOT NULL AND mid IS NOT NULL AND score IS NOT NULL)"""

LATEST_EVENTS = """last_calls AS (
    SELECT * FROM events QUALIFY row_number() OVER (PARTITION BY uid, mid ORDER BY ts DESC, event_id DESC) = 1)"""

RATINGS_AFTER_EVENTS = """after AS (
    SELECT mid, score FROM ratings ANTI JOIN last_calls USING (uid, mid) UNION ALL SELECT mid, score FROM last_calls)"""

LATEST_RATINGS = f"""latest AS (
    SELECT uid, mid, score, {to_seconds()} AS second, count(*) OVER (PARTITION BY uid, mid) AS n_stored FROM ratings
    QUALIFY row_number() OVER (PARTITION BY uid, mid ORDER BY second DESC, score DESC) = 1)"""

MEANS = "means AS (SELECT mid, count(*) AS n_ratings, avg(score) AS mean_score FROM ratings GROUP BY mid)"

MONTHLY = f"monthly AS (SELECT mid, {to_yyyymm(to_seconds())} AS yyyymm, count(*) AS n_ratings FROM ratings GROUP BY ALL)"

GENRE_RANKS = f"""genre_ranks AS (
    SELECT genre, mid, mean_score, {row_number_by_score("genre", "mean_score")} AS pos
    FROM (SELECT DISTINCT mid, unnest({split_text("lower(genres)", "|")}) AS genre FROM movies) JOIN means USING (mid))"""

SIMILARITIES = """similarities AS (
    SELECT mid AS owner, entry.mid AS mid, entry.score AS similarity
    FROM (SELECT mid, unnest(neighbors) AS entry FROM similar_movies))"""

DISTINCT_TAGS = (
    "distinct_tags AS (SELECT DISTINCT mid, tag FROM movie_tags WHERE tag IS NOT NULL)"
)

NEW_TAGS = """new_tags AS (
    SELECT DISTINCT a.action_id, u.uid, a.mid, a.arg AS tag, a.ts
    FROM user_actions a JOIN accounts u USING (username) JOIN movies m ON m.mid = a.mid
    WHERE a.kind = 'newtag' AND a.arg IS NOT NULL)"""
