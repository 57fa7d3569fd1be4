"""Command-line interface: ``python -m matinee <job> --warehouse <folder> [--input <folder>] [options]``.

Options and help text are generated from each job's keyword-only parameters and docstring, so they stay in sync.
"""

import argparse
import inspect
import logging
import signal
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from threading import Event
from types import NoneType, UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from matinee.plans import (
    content,
    loading,
    maintenance,
    offline,
    refresh,
    search,
    serving,
    statistics,
    tables,
)
from matinee.plans.online import backfill_online_lists
from matinee.queries import all_queries
from matinee.session import build_session
from matinee.sources.feeds import read_feed
from matinee.sources.warehouse import Warehouse
from matinee.streaming import accounts, logs, online, ratings, tags
from matinee.streaming.runner import await_all

BATCH_JOBS = {
    "full-refresh": refresh.full_refresh,
    "load": loading.load_catalog,
    "read-files": loading.read_files,
    "validate-delivery": loading.validate_delivery,
    "import-strictly": loading.import_strictly,
    "merge-catalog": loading.merge_catalog,
    "statistics": statistics.publish_statistics,
    "refresh-statistics": statistics.refresh_statistics,
    "content-similarity": content.publish_content_similarity,
    "content-profiles": content.publish_content_profiles,
    "content-classes": content.publish_content_classes,
    "genre-features": content.publish_genre_features,
    "offline": offline.recommend_offline,
    "train": offline.train_model,
    "retrain": offline.retrain_model,
    "tune": offline.tune_model,
    "tune-and-publish": offline.tune_and_publish,
    "fold-in-users": offline.fold_in_users,
    "user-lists": offline.publish_user_lists,
    "similar-movies": offline.publish_similar_movies,
    "model-similarities": offline.use_model_similarities,
    "search-documents": search.publish_search_documents,
    "search-index": search.publish_search_index,
    "shelves": serving.publish_shelves,
    "movie-pages": serving.publish_movie_pages,
    "guess-lists": serving.publish_guess_lists,
    "backfill-online-lists": backfill_online_lists,
    "user-actions": maintenance.apply_user_actions,
    "upsert-ratings": maintenance.upsert_ratings,
    "remove-ratings": maintenance.remove_ratings,
    "remove-movies-and-accounts": maintenance.remove_movies_and_accounts,
    "append-tags": maintenance.append_tags,
    "register-accounts": maintenance.register_accounts,
    "update-preferences": maintenance.update_preferences,
    "normalize-rating-times": maintenance.normalize_rating_times,
    "arrange-ratings": maintenance.arrange_ratings,
    "arrange-by-movie": maintenance.arrange_by_movie,
    "split-ratings": maintenance.split_ratings,
    "export-event-log": maintenance.export_event_log,
    "export-table": tables.export_table,
    "import-table": tables.import_table,
    "compact-table": tables.compact_table,
    "list-folders": tables.list_folders,
}

# Maps each command to its streaming job and input feed.
STREAMING_JOBS = {
    "log-filter": (logs.start_log_filter, "server_log"),
    "event-parser": (logs.start_event_parser, "server_log"),
    "lists-from-ratings": (online.start_lists_from_ratings, "rating_events"),
    "lists-from-log": (online.start_lists_from_log, "server_log"),
    "lists-from-payloads": (online.start_lists_from_payloads, "rating_payloads"),
    "online-lists": (online.start_online_lists, "rating_events"),
    "rating-intake": (ratings.start_rating_intake, "rating_events"),
    "recent-queues": (ratings.start_recent_queues, "rating_events"),
    "monthly-counts": (ratings.start_monthly_counts, "rating_events"),
    "genre-top": (ratings.start_genre_top, "rating_events"),
    "tag-intake": (tags.start_tag_intake, "user_actions"),
    "tag-index": (tags.start_tag_index, "user_actions"),
    "account-intake": (accounts.start_account_intake, "user_actions"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the requested job or query."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("matinee").setLevel(logging.INFO)
    arguments.handler(
        build_session(f"matinee {arguments.command}", arguments.conf), arguments
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job, plus ``query`` and ``sql``."""
    parser = argparse.ArgumentParser(
        prog="matinee", description="The jobs behind a movie recommendation service."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_job_parser(name: str, job: Callable) -> argparse.ArgumentParser:
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--warehouse",
            required=True,
            help="the folder that the job publishes to and reads from",
        )
        subparser.add_argument(
            "--input",
            action="append",
            default=[],
            help="a read-only folder with further tables",
        )
        for param in _get_job_parameters(job):
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}", **_build_argument_options(param)
            )
        return subparser

    for name, job in BATCH_JOBS.items():
        add_job_parser(name, job).set_defaults(handler=partial(_run_batch, job))
    for name, (job, feed) in STREAMING_JOBS.items():
        subparser = add_job_parser(name, job)
        subparser.add_argument(
            "--feed",
            required=True,
            help=f"{feed}: a folder, a file or kafka://servers/topic",
        )
        subparser.add_argument(
            "--feed-format", default="parquet", help="the format of the feed's files"
        )
        subparser.add_argument(
            "--files-per-batch", type=int, help="the most files to take in at once"
        )
        subparser.set_defaults(handler=partial(_run_stream, job, feed))

    query_parser = subparsers.add_parser(
        "query", help="Show or write the rows of one query."
    )
    query_parser.add_argument(
        "name", choices=sorted(all_queries()), metavar="name", help="one of %(choices)s"
    )
    query_parser.set_defaults(handler=_run_query)
    sql_parser = subparsers.add_parser(
        "sql", help="Show or write the rows of a Spark SQL statement over the tables."
    )
    sql_parser.add_argument("statement")
    sql_parser.set_defaults(handler=_run_sql)
    for subparser in (query_parser, sql_parser):
        subparser.add_argument(
            "--input", required=True, help="a folder of tables, or a warehouse"
        )
        subparser.add_argument(
            "--output",
            help="a new folder for the rows; without one, the first rows are shown",
        )
    for subparser in subparsers.choices.values():
        subparser.add_argument(
            "--conf",
            nargs="+",
            action=_StoreDictAction,
            metavar="NAME=VALUE",
            help="Spark settings",
        )
    return parser


def _run_batch(
    job: Callable, spark: SparkSession, arguments: argparse.Namespace
) -> None:
    result = job(
        Warehouse(spark, arguments.warehouse, arguments.input),
        **_get_job_kwargs(job, arguments),
    )
    if result is not None:
        print(*(result if isinstance(result, list) else [result]), sep="\n")


def _run_stream(
    job: Callable, feed: str, spark: SparkSession, arguments: argparse.Namespace
) -> None:
    feed_df = read_feed(
        spark, arguments.feed, feed, arguments.feed_format, arguments.files_per_batch
    )
    queries = job(
        Warehouse(spark, arguments.warehouse, arguments.input),
        feed_df,
        **_get_job_kwargs(job, arguments),
    )
    with _shutdown_event() as stop_event:
        await_all(queries if isinstance(queries, list) else [queries], stop_event)


@contextmanager
def _shutdown_event() -> Iterator[Event]:
    """Yield an event that is set on SIGINT or SIGTERM, and restore the previous signal handlers on exit."""
    stop_event = Event()
    old_handlers = {
        sig: signal.signal(sig, lambda *_: stop_event.set())
        for sig in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield stop_event
    finally:
        for sig, handler in old_handlers.items():
            signal.signal(sig, handler)


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    _write_or_show(
        all_queries()[arguments.name](spark, arguments.input), arguments.output
    )


def _run_sql(spark: SparkSession, arguments: argparse.Namespace) -> None:
    Warehouse(spark, arguments.input).create_views()
    _write_or_show(spark.sql(arguments.statement), arguments.output)


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show()


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(job).parameters.values()
        if param.kind is param.KEYWORD_ONLY
    ]


def _get_job_kwargs(job: Callable, arguments: argparse.Namespace) -> dict[str, Any]:
    return {
        param.name: getattr(arguments, param.name) for param in _get_job_parameters(job)
    }


def _build_argument_options(param: inspect.Parameter) -> dict[str, Any]:
    """Build the ``add_argument`` keyword arguments from a parameter's type annotation and default."""
    param_type = param.annotation
    if isinstance(param_type, UnionType):
        (param_type,) = set(get_args(param_type)) - {NoneType}
    if param_type is bool:
        return {"action": "store_true"}
    if param.default is param.empty:
        options = {"required": True}
    else:
        options = {"default": param.default, "help": "default: %(default)s"}
    if get_origin(param_type) is Mapping:
        return options | {
            "nargs": "+",
            "action": _StoreDictAction,
            "metavar": "NAME=VALUE",
        }
    if get_origin(param_type) is Sequence:
        return options | {"nargs": "+", "type": get_args(param_type)[0]}
    return options | {
        "type": int_or_none if param.annotation == int | None else param_type
    }


def int_or_none(text: str) -> int | None:
    """Parse an integer limit, where ``none`` means unlimited."""
    return None if text == "none" else int(text)


class _StoreDictAction(argparse.Action):
    """Store ``NAME=VALUE`` arguments as a dictionary."""

    def __call__(self, parser, namespace, values, option_string=None):
        if not all("=" in pair for pair in values):
            parser.error(f"{option_string} takes NAME=VALUE pairs")
        pairs = dict(pair.split("=", 1) for pair in values)
        setattr(namespace, self.dest, (getattr(namespace, self.dest) or {}) | pairs)
