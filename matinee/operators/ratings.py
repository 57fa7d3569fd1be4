"""Stored ratings and the rating events that update them.

Re-rating a movie overwrites the score but keeps the timestamp of the first rating. Events are
ordered by event time (``ts``), then by ``event_id``, regardless of arrival order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.functions.lists import collect_sorted
from matinee.functions.numbers import deterministic_uniform
from matinee.functions.times import (
    in_seconds,
    is_millis,
    to_year_month,
    format_year_month,
)
from matinee.operators.ranking import top_n_per_group
from matinee.operators.skew import replicate_rows

RATING_KEY = ["uid", "mid"]
QUEUE_LENGTH = 40

QUEUE_SCHEMA = "uid bigint, recents array<struct<event_id: bigint, mid: bigint, score: double, ts: bigint>>"


def is_complete() -> Column:
    """Check whether a rating event has a non-null user, movie and score."""
    return F.isnotnull("uid") & F.isnotnull("mid") & F.isnotnull("score")


def valid_events(events: DataFrame) -> DataFrame:
    """Return the complete rating events, deduplicated."""
    return (
        events.filter(is_complete())
        .select("event_id", "uid", "mid", "score", "ts")
        .distinct()
    )


def normalize_ts_to_seconds(df: DataFrame) -> DataFrame:
    """Convert the ``ts`` of stored ratings or tags to seconds."""
    return df.withColumn("ts", in_seconds(F.col("ts")))


def normalize_times(ratings: DataFrame) -> DataFrame:
    """Convert ``ts`` to seconds, add the UTC month, and flag ratings that were stored in milliseconds."""
    seconds = in_seconds(F.col("ts"))
    return ratings.select(
        *RATING_KEY,
        "score",
        seconds.alias("ts"),
        format_year_month(to_year_month(seconds)).alias("yyyymm"),
        is_millis(F.col("ts")).alias("was_millis"),
    )


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest ``score`` and ``ts`` per user and movie, with the row count as ``n_stored``.

    Ties within the same second go to the higher score.
    """
    latest = F.max(F.struct("ts", "score")).alias("latest")
    pairs = (
        normalize_ts_to_seconds(ratings)
        .groupBy(*RATING_KEY)
        .agg(F.count("*").alias("n_stored"), latest)
    )
    return pairs.select(*RATING_KEY, "n_stored", "latest.score", "latest.ts")


def aggregate_rating_pairs(ratings: DataFrame) -> DataFrame:
    """Aggregate scores per user and movie into a count (``n``), sum (``total``) and sum of squares (``squares``)."""
    score = F.col("score")
    return ratings.groupBy(*RATING_KEY).agg(
        F.count("*").alias("n"),
        F.sum(score).alias("total"),
        F.sum(score * score).alias("squares"),
    )


def upsert_ratings(ratings: DataFrame, events: DataFrame) -> DataFrame:
    """Upsert events into the ratings, leaving one row per user and movie with ``ts`` in seconds."""
    stored = normalize_ts_to_seconds(ratings).select(*RATING_KEY, "score", "ts")
    combined = stored.unionByName(
        events.filter(is_complete()), allowMissingColumns=True
    )
    is_event = F.isnotnull("event_id")
    return combined.groupBy(*RATING_KEY).agg(
        F.max(F.struct(is_event, "ts", "event_id", "score"))["score"].alias("score"),
        F.coalesce(F.min(F.when(~is_event, F.col("ts"))), F.min("ts")).alias("ts"),
    )


def aggregate_pair_state(
    events: DataFrame,
    ratings: DataFrame,
    previous_state: DataFrame | None = None,
    applied: bool = False,
) -> DataFrame:
    """Compute the state of each user-movie pair in ``events``. Duplicate events have no effect.

    ``n_stored``, ``stored_sum`` and ``stored_ts`` summarize the pair's stored rows. ``first_ts`` is the timestamp
    of its earliest event and ``last`` is its latest event.

    ``previous_state`` holds this state from earlier batches. The additional columns ``former_ts`` and
    ``former_score`` carry the values from those batches, or null for a new pair, so that totals can be
    updated incrementally instead of recomputed. The summary of ``ratings`` is used only for new pairs.

    If the earlier events were already ``applied`` to these ratings, a pair whose row has since been updated or
    deleted is treated as new.
    """
    latest_event = F.max(F.struct("ts", "event_id", "score")).alias("last")
    event_stats = (
        events.filter(is_complete())
        .groupBy(*RATING_KEY)
        .agg(F.min("ts").alias("first_ts"), latest_event)
    )
    stored_stats = ratings.groupBy(*RATING_KEY).agg(
        F.count("*").alias("n_stored"),
        F.sum("score").alias("stored_sum"),
        F.min(in_seconds(F.col("ts"))).alias("stored_ts"),
    )
    pairs = event_stats.join(stored_stats, RATING_KEY, "left").fillna(
        {"n_stored": 0, "stored_sum": 0.0}
    )
    if previous_state is None:
        previous_state = pairs.limit(0)
    pairs = pairs.join(
        previous_state.select(*RATING_KEY, F.struct("*").alias("known")),
        RATING_KEY,
        "left",
    )
    if applied:
        written_ts = in_seconds(F.coalesce("known.stored_ts", "known.first_ts"))
        is_score_unchanged = (F.col("n_stored") == 1) & (
            F.col("stored_sum") == F.col("known.last.score")
        )
        pairs = pairs.withColumn(
            "known",
            F.when(
                is_score_unchanged & F.col("stored_ts").eqNullSafe(written_ts),
                F.col("known"),
            ),
        )
    baseline_columns = [
        F.when(F.isnull("known"), F.col(name))
        .otherwise(F.col("known")[name])
        .alias(name)
        for name in ("n_stored", "stored_sum", "stored_ts")
    ]
    return pairs.select(
        *RATING_KEY,
        *baseline_columns,
        F.least("first_ts", "known.first_ts").alias("first_ts"),
        F.greatest("last", "known.last").alias("last"),
        F.col("known.first_ts").alias("former_ts"),
        F.col("known.last.score").alias("former_score"),
    )


def pair_state_to_events(pair_state: DataFrame) -> DataFrame:
    """Convert each row of ``aggregate_pair_state`` to two events that yield the same state as its full history."""
    earliest_event = F.col("last").withField("ts", F.col("first_ts"))
    return pair_state.select(*RATING_KEY, F.inline(F.array(earliest_event, "last")))


def pair_state_to_ratings(pair_state: DataFrame) -> DataFrame:
    """Convert each row of ``aggregate_pair_state`` to the pair's current rating."""
    return pair_state.select(
        *RATING_KEY, "last.score", F.coalesce("stored_ts", "first_ts").alias("ts")
    )


def get_recent_ratings(ratings: DataFrame, limit: int) -> DataFrame:
    """Return each user's ``limit`` most recent stored ratings, with ``pos`` 1 for the newest."""
    order_by = [F.desc("ts"), "mid", F.desc("score")]
    return top_n_per_group(
        normalize_ts_to_seconds(ratings), ["uid"], order_by, limit
    ).select("uid", "pos", "mid", "score", "ts")


def push_to_queues(
    events: DataFrame, queues: DataFrame | None = None, max_length: int = QUEUE_LENGTH
) -> DataFrame:
    """Merge ``events`` into ``queues``, keeping each user's ``max_length`` most recent events, newest first.

    Late events are inserted in event-time order. A duplicate is either deduplicated against the queued
    original or, like the original, is too old to be kept, so past event ids need not be tracked.
    """
    if queues is not None:
        events = events.unionByName(queues.select("uid", F.inline("recents")))
    latest_events = top_n_per_group(
        valid_events(events), ["uid"], [F.desc("ts"), F.desc("event_id")], max_length
    )
    recents = collect_sorted(["pos"], F.struct("event_id", "mid", "score", "ts"))
    return latest_events.groupBy("uid").agg(recents.alias("recents"))


def explode_queues(queues: DataFrame) -> DataFrame:
    """Return one row per queued event, with ``pos`` 1 for a user's newest."""
    entries = queues.select("uid", F.posexplode("recents").alias("index", "call"))
    return entries.select("uid", (F.col("index") + 1).alias("pos"), "call.*")


def random_split(df: DataFrame, test_fraction: float, seed: int) -> DataFrame:
    """Add a ``subset`` column that is 'test' with probability ``test_fraction`` and 'train' otherwise.

    The split is based on a hash of the row, so it is stable across partitionings and task retries.
    Duplicate rows are numbered first so that they are assigned independently.
    """
    columns = df.columns
    numbered = replicate_rows(
        df.groupBy(*columns).agg(F.count("*").alias("_copies")), "_copies", "_copy"
    )
    random_value = deterministic_uniform(seed, *columns, "_copy")
    return numbered.select(
        *columns,
        F.when(random_value < test_fraction, "test").otherwise("train").alias("subset"),
    )
