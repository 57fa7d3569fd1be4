"""DuckDB reference SQL for the ``loading`` queries."""

from matinee.queries.shared_sql import (
    parse_decimal,
    parse_integer,
    split_text,
    trim_padding,
)
from matinee.schemas import MOVIE_TEXT_COLUMNS

_VALIDATED_LINES = f"""
split AS (
    SELECT *, CASE WHEN kind = 'movies' THEN {split_text("line", "^")} ELSE {split_text("line", ",")} END AS f
    FROM import_lines),
checked AS (
    SELECT *, CASE
        WHEN len(f) < CASE WHEN kind = 'movies' THEN 10 ELSE 4 END THEN 'too_few_fields'
        WHEN {parse_integer("f[1]")} IS NULL
            OR (kind <> 'movies' AND ({parse_integer("f[2]")} IS NULL OR {parse_integer("f[4]")} IS NULL))
            OR (kind = 'ratings' AND {parse_decimal("f[3]")} IS NULL) THEN 'bad_number' END AS reason
    FROM split),
movie_rows AS (
    SELECT line_id, {parse_integer("f[1]")} AS mid,
        {", ".join(f"{trim_padding(f'f[{index}]')} AS {name}" for index, name in enumerate(MOVIE_TEXT_COLUMNS, start=2))}
    FROM checked WHERE kind = 'movies' AND reason IS NULL),
delivered AS (SELECT * FROM movie_rows QUALIFY line_id = max(line_id) OVER (PARTITION BY mid)),
rating_rows AS (
    SELECT line_id, {parse_integer("f[1]")} AS uid, {parse_integer("f[2]")} AS mid, {parse_decimal("f[3]")} AS score,
        {parse_integer("f[4]")} AS ts
    FROM checked WHERE kind = 'ratings' AND reason IS NULL),
tag_rows AS (
    SELECT line_id, {parse_integer("f[1]")} AS uid, {parse_integer("f[2]")} AS mid, {trim_padding("f[3]")} AS tag,
        {parse_integer("f[4]")} AS ts
    FROM checked WHERE kind = 'tags' AND reason IS NULL)"""

DELIVERED_MOVIES = f"WITH {_VALIDATED_LINES} SELECT * FROM movie_rows"
DELIVERED_RATINGS = f"WITH {_VALIDATED_LINES} SELECT * FROM rating_rows"
DELIVERED_TAGS = f"WITH {_VALIDATED_LINES} SELECT * FROM tag_rows"

LOADED_CATALOG = f"""
WITH {_VALIDATED_LINES}
SELECT mid, title, genres,
    (SELECT string_agg(DISTINCT tag, '|' ORDER BY tag) FROM tag_rows t WHERE t.mid = d.mid) AS tags,
    (SELECT count(*) FROM rating_rows r WHERE r.mid = d.mid) AS n_ratings
FROM delivered d"""

IMPORT_REJECTS = f"WITH {_VALIDATED_LINES} SELECT line_id, file_name, kind, reason, line FROM checked WHERE reason IS NOT NULL"

STRICT_IMPORT_GATE = f"""
WITH {_VALIDATED_LINES}
SELECT file_name, kind, count(*) AS n_lines, count(reason) AS n_bad,
    min(line_id) FILTER (reason IS NOT NULL) AS first_bad_line_id,
    CASE WHEN count(reason) = 0 THEN count(*) ELSE 0 END AS n_loaded
FROM checked GROUP BY file_name, kind"""

CATALOG_MERGE = f"""
WITH {_VALIDATED_LINES}
SELECT mid, title, released, genres,
    CASE WHEN mid IN (SELECT mid FROM movies) THEN 'replaced' ELSE 'inserted' END AS outcome
FROM delivered
UNION ALL
SELECT mid, title, released, genres, 'kept' FROM movies ANTI JOIN delivered USING (mid)"""
