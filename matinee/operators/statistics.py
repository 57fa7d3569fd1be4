"""Popularity and score statistics over all stored rows, including duplicates and nonstandard scores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.numbers import quantize_score, half_star_bin
from matinee.functions.text import normalize_genres
from matinee.functions.times import in_seconds, to_year_month, format_year_month
from matinee.operators.ranking import collect_ranked_lists
from matinee.operators.skew import add_prefix_sum
from matinee.session import checkpoint

GENRE_LIST_LENGTH = 10
HALF_STAR_BINS = range(1, 11)


def movie_scores(ratings: DataFrame) -> DataFrame:
    """Compute ``n_ratings`` and ``mean_score`` for each rated movie."""
    return ratings.groupBy("mid").agg(
        F.count("*").alias("n_ratings"), F.avg("score").alias("mean_score")
    )


def monthly_counts(ratings: DataFrame) -> DataFrame:
    """Compute ``n_ratings`` per movie and UTC month."""
    counts = ratings.groupBy(
        "mid", to_year_month(in_seconds(F.col("ts"))).alias("month")
    ).count()
    return counts.select(
        "mid",
        format_year_month(F.col("month")).alias("yyyymm"),
        F.col("count").alias("n_ratings"),
    )


def counts_and_scores(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute ``monthly_counts`` and ``movie_scores`` in a single scan of the ratings."""
    aggregates = (
        F.count("*").alias("n_ratings"),
        F.count("score").alias("n_scores"),
        F.sum("score").alias("total"),
    )
    monthly_stats = checkpoint(
        ratings.groupBy(
            "mid", to_year_month(in_seconds(F.col("ts"))).alias("month")
        ).agg(*aggregates)
    )
    mean = F.try_divide(F.sum("total"), F.sum("n_scores")).alias("mean_score")
    counts = monthly_stats.select(
        "mid", format_year_month(F.col("month")).alias("yyyymm"), "n_ratings"
    )
    return counts, monthly_stats.groupBy("mid").agg(
        F.sum("n_ratings").alias("n_ratings"), mean
    )


def rank_by_mean(scores: DataFrame) -> DataFrame:
    """Rank all ``movie_scores`` rows by descending mean score, adding the rank as ``pos``."""
    with_sort_keys = scores.withColumns(
        {"_all": F.lit(0), "_loss": -quantize_score("mean_score")}
    )
    ranked = add_prefix_sum(
        with_sort_keys, "_all", ["_loss", "mid"], F.lit(1), "_ahead"
    )
    return ranked.select((F.col("_ahead") + 1).alias("pos"), *scores.columns)


def explode_genres(movies: DataFrame) -> DataFrame:
    """Return one row per movie and ``genre``."""
    return movies.select(
        "mid", F.explode(normalize_genres(F.col("genres"))).alias("genre")
    )


def genre_scores(movies: DataFrame, scores: DataFrame) -> DataFrame:
    """Return one row per ``genre`` and rated catalog movie, with the movie's mean as ``score``."""
    rated_movies = movies.join(scores, "mid")
    genre = F.explode(normalize_genres(F.col("genres"))).alias("genre")
    return rated_movies.select(genre, "mid", F.col("mean_score").alias("score"))


def genre_top(scores: DataFrame, limit: int = GENRE_LIST_LENGTH) -> DataFrame:
    """Aggregate ``genre_scores`` into one row per genre with its top-rated ``movies``."""
    return collect_ranked_lists(scores, "genre", "movies", limit)


def score_histogram(ratings: DataFrame) -> DataFrame:
    """Count ratings per half-star bin, returning ten rows per user. Scores that match no bin are ignored."""
    binned = ratings.select("uid", half_star_bin(F.col("score")).alias("bin"))
    bin_counts = F.array(
        *(F.count_if(F.col("bin") == bin_number) for bin_number in HALF_STAR_BINS)
    )
    counts = binned.groupBy("uid").agg(bin_counts.alias("counts"))
    exploded = counts.select("uid", F.posexplode("counts").alias("index", "n_ratings"))
    bin_number = F.col("index") + HALF_STAR_BINS.start
    return exploded.select(
        "uid", bin_number.alias("bin"), (bin_number * 0.5).alias("stars"), "n_ratings"
    )


def compute_score_deltas(pairs: DataFrame) -> DataFrame:
    """Compute each movie's ``n_ratings`` and ``score_sum`` deltas from the output of ``aggregate_pair_state``.

    The rating from a user-movie pair's latest event replaces all stored rows for that pair.
    """
    is_new = F.isnull("former_score")
    replaced_count = F.when(is_new, F.col("n_stored")).otherwise(1)
    replaced_sum = F.when(is_new, F.col("stored_sum")).otherwise(F.col("former_score"))
    return pairs.groupBy("mid").agg(
        F.sum(1 - replaced_count).alias("n_ratings"),
        F.sum(F.col("last.score") - replaced_sum).alias("score_sum"),
    )


def apply_score_deltas(scores: DataFrame, deltas: DataFrame) -> DataFrame:
    """Return updated ``movie_scores`` rows for changed movies, with previous values in ``n_before`` and ``mean_before``."""
    previous = scores.select(
        "mid",
        F.col("n_ratings").alias("n_before"),
        F.col("mean_score").alias("mean_before"),
    )
    joined = deltas.join(previous, "mid", "left").fillna({"n_before": 0})
    count = F.col("n_before") + F.col("n_ratings")
    total = F.coalesce(F.col("n_before") * F.col("mean_before"), F.lit(0.0)) + F.col(
        "score_sum"
    )
    return joined.select(
        "mid",
        "n_before",
        "mean_before",
        count.alias("n_ratings"),
        (total / count).alias("mean_score"),
    )


def compute_monthly_deltas(pairs: DataFrame) -> DataFrame:
    """Compute monthly count deltas from the output of ``aggregate_pair_state``.

    A pair with no stored rating is counted in the month of its earliest event, so a late-arriving
    event can move it out of the month assigned by an earlier batch.
    """
    adjustments = F.array(
        F.struct(F.col("first_ts").alias("ts"), F.lit(1).alias("change")),
        F.struct(F.col("former_ts").alias("ts"), F.lit(-1).alias("change")),
    )
    deltas = (
        pairs.filter(F.col("n_stored") == 0)
        .select("mid", F.inline(adjustments))
        .filter(F.isnotnull("ts"))
    )
    month = format_year_month(to_year_month(F.col("ts"))).alias("yyyymm")
    return (
        deltas.groupBy("mid", month)
        .agg(F.sum("change").alias("change"))
        .filter(F.col("change") != 0)
    )


def apply_monthly_deltas(counts: DataFrame, deltas: DataFrame) -> DataFrame:
    """Return only the updated monthly counts. A month with no remaining ratings has a count of 0."""
    joined = deltas.join(counts, ["mid", "yyyymm"], "left")
    return joined.select(
        "mid",
        "yyyymm",
        (F.coalesce("n_ratings", F.lit(0)) + F.col("change")).alias("n_ratings"),
    )
