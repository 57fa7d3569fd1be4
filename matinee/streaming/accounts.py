"""Streaming job that applies registration and genre preference events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matinee.operators import accounts
from matinee.plans.calls import ACCOUNT_EVENTS_TABLE, apply_account_events
from matinee.sources.warehouse import Release, Warehouse
from matinee.streaming.runner import start_steps


def start_account_intake(
    warehouse: Warehouse, actions: DataFrame, *, live: bool = False
) -> StreamingQuery:
    """Upsert into ``accounts`` and record every event with its outcome in ``account_calls``.

    Events are applied to the current accounts in id order, together with those applied by batch jobs.
    """

    def process_batch(release: Release, batch: DataFrame) -> None:
        apply_account_events(release, accounts.get_account_calls(batch))

    return start_steps(warehouse, "account_intake", actions, process_batch, live)


def read_rejected_events(warehouse: Warehouse) -> DataFrame:
    """Read the rejected events: duplicate usernames, preferences for unknown users and missing values."""
    return warehouse.read(ACCOUNT_EVENTS_TABLE).filter(
        ~F.col("outcome").isin(*accounts.SUCCESS_OUTCOMES)
    )
