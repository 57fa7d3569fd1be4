"""Streaming jobs that apply rating events to the ratings, queues and statistics.

The statistics jobs apply events on top of a pinned snapshot of the ratings, so they are unaffected when the
rating intake applies the same events to that table. When a batch job overwrites the ratings or the statistic,
they recompute from the current ratings, where replaying an already applied event is a no-op.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matinee.operators import ratings, statistics
from matinee.operators.parsing import format_log_line
from matinee.operators.ratings import RATING_KEY, QUEUE_LENGTH, is_complete
from matinee.plans import layouts
from matinee.session import checkpoint
from matinee.sources.layout import KeyFilter
from matinee.sources.warehouse import Release, Warehouse
from matinee.streaming.relay import Relay
from matinee.streaming.runner import start_steps

QUEUES_TABLE = "rating_queues"
RATING_LOG = Relay("rating_intake", "rating_log", "server_log")


def start_rating_intake(
    warehouse: Warehouse, events: DataFrame, *, live: bool = False
) -> StreamingQuery:
    """Upsert each event into ``ratings``, push it onto ``rating_queues`` and log it in ``rating_log``.

    ``rating_calls`` records every ingested event, and incomplete ones also go to ``rating_rejects``.
    """

    def process_batch(release: Release, batch: DataFrame) -> None:
        new_events = release.append_new("rating_calls", batch.distinct(), "event_id")
        accepted = new_events.filter(is_complete())
        user_filter = KeyFilter(accepted, "uid")
        release.append("rating_rejects", new_events.filter(~is_complete()))
        RATING_LOG.append(
            release,
            accepted.select(
                F.col("event_id").alias("log_id"), format_log_line().alias("line")
            ),
        )
        _upsert_queues(release, accepted, user_filter, QUEUE_LENGTH)
        base_ratings = user_filter.rows_of(warehouse.read("ratings"))
        pair_state = _load_pair_state(warehouse, "rating_intake", user_filter)
        release.upsert(
            "rating_intake_pairs",
            ratings.aggregate_pair_state(
                accepted, base_ratings, pair_state, applied=True
            ),
            RATING_KEY,
        )
        layouts.upsert_rows(
            release,
            "ratings",
            ratings.pair_state_to_ratings(release.changed("rating_intake_pairs")),
        )

    return start_steps(
        warehouse,
        RATING_LOG.job,
        events,
        process_batch,
        live,
        committed=RATING_LOG.pass_on,
    )


def start_recent_queues(
    warehouse: Warehouse,
    events: DataFrame,
    *,
    live: bool = False,
    length: int = QUEUE_LENGTH,
) -> StreamingQuery:
    """Maintain each user's latest events in ``rating_queues``, for deployments without the rating intake."""

    def process_batch(release: Release, batch: DataFrame) -> None:
        _upsert_queues(
            release, batch, KeyFilter(batch.filter(is_complete()), "uid"), length
        )

    return start_steps(warehouse, "recent_queues", events, process_batch, live)


def start_monthly_counts(
    warehouse: Warehouse, events: DataFrame, *, live: bool = False
) -> StreamingQuery:
    """Incrementally update ``monthly_counts``, initialized from the existing ratings."""

    def update_counts(counts: DataFrame, pair_state: DataFrame) -> DataFrame:
        return statistics.apply_monthly_deltas(
            counts, statistics.compute_monthly_deltas(pair_state)
        )

    counts = _IncrementalStatistic(
        "monthly_counts",
        "monthly_counts",
        ["mid", "yyyymm"],
        statistics.monthly_counts,
        update_counts,
    )
    return start_steps(warehouse, counts.job, events, counts.step, live, counts.rebase)


def start_genre_top(
    warehouse: Warehouse, events: DataFrame, *, live: bool = False
) -> StreamingQuery:
    """Incrementally update ``mean_scores`` and ``genre_top``, initialized from the existing ratings.

    Each genre's top list is merged with its updated movies. Any other movie can enter the list only when
    a listed movie's mean decreases, in which case the genre is re-ranked from all mean scores.
    """

    def update_scores(scores: DataFrame, pair_state: DataFrame) -> DataFrame:
        return statistics.apply_score_deltas(
            scores, statistics.compute_score_deltas(pair_state)
        ).drop("n_before", "mean_before")

    means = _IncrementalStatistic(
        "genre_top", "mean_scores", ["mid"], statistics.movie_scores, update_scores
    )

    def read_genre_scores(release: Release) -> DataFrame:
        return statistics.genre_scores(
            warehouse.read("movies"), release.read("mean_scores")
        )

    def initialize(release: Release) -> None:
        means.rebase(release)
        release.replace("genre_top", statistics.genre_top(read_genre_scores(release)))

    def process_batch(release: Release, batch: DataFrame) -> None:
        if means.step(release, batch):
            release.replace(
                "genre_top", statistics.genre_top(read_genre_scores(release))
            )
            return
        movies = KeyFilter(batch, "mid").narrow(warehouse.read("movies"))
        updated_scores = checkpoint(
            statistics.genre_scores(movies, release.changed("mean_scores"))
        )
        current_top = (
            KeyFilter(updated_scores, "genre")
            .rows_of(warehouse.read("genre_top"))
            .select("genre", F.inline("movies"))
        )
        joined = current_top.join(
            updated_scores.toDF("genre", "mid", "now"), ["genre", "mid"], "full"
        )
        genres_to_rerank = checkpoint(
            joined.filter("now < score").select("genre").distinct()
        )
        merged = joined.select(
            "genre", "mid", F.coalesce("now", "score").alias("score")
        )
        candidates = merged.join(genres_to_rerank, "genre", "left_anti").union(
            KeyFilter(genres_to_rerank, "genre").rows_of(read_genre_scores(release))
        )
        release.upsert("genre_top", statistics.genre_top(candidates), ["genre"])

    return start_steps(warehouse, means.job, events, process_batch, live, initialize)


@dataclass(frozen=True)
class _IncrementalStatistic:
    """A ``table`` built from the ratings by ``computed`` and updated from ``aggregate_pair_state`` by ``changed``."""

    job: str
    table: str
    key: list[str]
    computed: Callable[[DataFrame], DataFrame]
    changed: Callable[[DataFrame, DataFrame], DataFrame]

    def step(self, release: Release, events: DataFrame) -> bool:
        """Process a micro-batch. Return whether the table had to be fully recomputed."""
        warehouse = release.warehouse
        state_table = f"{self.job}_pairs"
        if warehouse.mark(f"{self.job}/basis") != self._basis(warehouse):
            self.rebase(release, events)
            return True
        user_filter = KeyFilter(events, "uid")
        base_ratings = user_filter.rows_of(
            warehouse.read(f"{self.job}_starting_ratings")
        )
        release.upsert(
            state_table,
            ratings.aggregate_pair_state(
                events, base_ratings, _load_pair_state(warehouse, self.job, user_filter)
            ),
            RATING_KEY,
        )
        previous_stats = KeyFilter(events, "mid").narrow(warehouse.read(self.table))
        release.upsert(
            self.table,
            self.changed(previous_stats, release.changed(state_table)),
            self.key,
        )
        release.marks[f"{self.job}/basis"] = self._basis(warehouse, written=1)
        return False

    def rebase(self, release: Release, events: DataFrame | None = None) -> None:
        """Recompute the table from the current ratings, applying all earlier events and ``events`` on top."""
        warehouse = release.warehouse
        state_table = f"{self.job}_pairs"
        release.marks[f"{self.job}/basis"] = self._basis(warehouse, written=1)
        base_ratings = release.pin(f"{self.job}_starting_ratings", "ratings")
        stats = self.computed(base_ratings)
        if events is not None:
            if warehouse.find(state_table):
                events = events.unionByName(
                    ratings.pair_state_to_events(warehouse.read(state_table))
                )
            release.replace(
                state_table,
                ratings.aggregate_pair_state(events, base_ratings).sortWithinPartitions(
                    *RATING_KEY
                ),
            )
            stats = checkpoint(stats)
            updates = checkpoint(self.changed(stats, release.read(state_table)))
            stats = stats.join(updates, self.key, "left_anti").unionByName(updates)
        release.replace(self.table, stats.sortWithinPartitions(*self.key))

    def _basis(self, warehouse: Warehouse, written: int = 0) -> str:
        """Return a fingerprint of the ratings' base folder and this table's version after ``written`` more writes."""
        table = warehouse.find(self.table)
        return f"{warehouse.table('ratings').stored} {(table.version if table else 0) + written}"


def _load_pair_state(
    warehouse: Warehouse, job: str, user_filter: KeyFilter
) -> DataFrame | None:
    """Load a job's state per (user, movie) pair, prefiltered by ``user_filter``, or None if it has no state yet."""
    return (
        user_filter.narrow(warehouse.read(f"{job}_pairs"))
        if warehouse.find(f"{job}_pairs")
        else None
    )


def _upsert_queues(
    release: Release, events: DataFrame, user_filter: KeyFilter, length: int
) -> None:
    queues = user_filter.rows_of(
        release.warehouse.read(QUEUES_TABLE, or_empty=ratings.QUEUE_SCHEMA)
    )
    release.upsert(
        QUEUES_TABLE, ratings.push_to_queues(events, queues, length), ["uid"]
    )
