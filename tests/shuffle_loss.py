"""Simulate the shuffle output loss caused by executor failures, using a local session."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import SparkSession

POLL_INTERVAL_SECONDS = 0.01


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[list[int]]:
    """Unregister all map output once during every third job. Yield the list of affected job IDs."""
    sc = spark.sparkContext
    stop_event = Event()
    affected_job_ids = []
    map_output_tracker = sc._jsc.sc().env().mapOutputTracker()
    status_tracker = sc.statusTracker()

    def inject_shuffle_loss() -> None:
        while not stop_event.wait(POLL_INTERVAL_SECONDS):
            job_id = max(status_tracker.getActiveJobsIds(), default=None)
            if job_id is not None and (
                not affected_job_ids or job_id >= affected_job_ids[-1] + 3
            ):
                map_output_tracker.removeOutputsOnExecutor("driver")
                affected_job_ids.append(job_id)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_shuffle_loss)
        try:
            yield affected_job_ids
        finally:
            stop_event.set()
            future.result()
