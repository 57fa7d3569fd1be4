"""Nightly pipeline that ingests a delivery and publishes all recommendations."""

import logging
from collections.abc import Callable
from functools import partial

from matinee.plans import content, loading, offline, statistics
from matinee.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def full_refresh(
    warehouse: Warehouse,
    *,
    run: str,
    delivery: str | None = None,
    numbered: bool = False,
    seed: int = 0,
    neighbor_limit: int | None = None,
) -> list[str]:
    """Run the load, statistics, content and offline jobs in order and return the names of those executed.

    ``run`` is the run ID, such as a date. Rerunning with the same ID skips completed jobs and
    resumes from the first incomplete one.
    """
    jobs: dict[str, Callable[[Warehouse], None]] = {
        "load": partial(loading.load_catalog, delivery=delivery, numbered=numbered),
        "statistics": statistics.publish_statistics,
        "content": content.publish_content_similarity,
        "offline": partial(
            offline.recommend_offline, seed=seed, neighbor_limit=neighbor_limit
        ),
    }
    executed_jobs = []
    for name, job in jobs.items():
        completion_key = f"full_refresh/{name}"
        if warehouse.mark(completion_key) == run:
            log.info("%s: %s is already done", run, name)
            continue
        job(warehouse)
        with warehouse.release() as release:
            release.marks[completion_key] = run
        executed_jobs.append(name)
    return executed_jobs
