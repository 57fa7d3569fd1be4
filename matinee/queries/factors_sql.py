"""DuckDB reference SQL for the ``factors`` queries. It scores every pair, so it only suits small tables."""

from matinee.queries.shared_sql import row_number_by_score

_DOT = "list_dot_product(a.features::DOUBLE[], b.features::DOUBLE[])"

PREDICTIONS = f"predictions AS (SELECT uid, mid, {_DOT} AS score FROM user_factors a, movie_factors b)"

_COSINES = f"""
lengths AS (SELECT *, sqrt(list_dot_product(features::DOUBLE[], features::DOUBLE[])) AS length FROM movie_factors),
cosines AS (
    SELECT a.mid, b.mid AS similar_mid, {_DOT} / (a.length * b.length) AS score
    FROM lengths a, lengths b WHERE a.mid <> b.mid AND a.length > 0 AND b.length > 0)"""

STORED_MODEL_RMSE = f"""
SELECT count(*) AS n_scored, (SELECT count(*) FROM ratings) - count(*) AS n_dropped,
    sqrt(avg(pow({_DOT} - score, 2))) AS rmse
FROM ratings JOIN user_factors a USING (uid) JOIN movie_factors b USING (mid)"""

FACTOR_USER_LISTS = f"""
WITH {PREDICTIONS}
SELECT uid, {row_number_by_score("uid")} AS pos, mid, score FROM predictions WHERE score > 0 QUALIFY pos <= 20"""

FACTOR_USER_LISTS_UNSEEN = f"""
WITH {PREDICTIONS}
SELECT uid, {row_number_by_score("uid")} AS pos, mid, score
FROM predictions ANTI JOIN ratings USING (uid, mid) WHERE score > 0 QUALIFY pos <= 20"""

FACTOR_SIMILARITY = f"""
WITH {_COSINES}
SELECT *, {row_number_by_score("mid", tie="similar_mid")} AS pos FROM cosines WHERE round(score, 9) > 0.6"""

FACTOR_TOP_NEIGHBORS = f"""
WITH {_COSINES}
SELECT mid, {row_number_by_score("mid", tie="similar_mid")} AS pos, similar_mid, score FROM cosines QUALIFY pos <= 20"""
