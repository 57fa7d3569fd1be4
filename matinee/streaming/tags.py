"""Streaming jobs that apply tag events to the tag table, search documents and index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matinee.operators import tags, text_index
from matinee.plans.calls import add_tags, judge_tag_calls
from matinee.plans.search import update_tag_postings
from matinee.sources.layout import KeyFilter
from matinee.sources.warehouse import Release, Warehouse
from matinee.streaming.runner import start_steps


def start_tag_intake(
    warehouse: Warehouse, actions: DataFrame, *, live: bool = False
) -> StreamingQuery:
    """Append each accepted tag to ``movie_tags`` and to the movie's row in ``search_documents``.

    Late tags are inserted into the text in event order. Rejected events go to ``tag_rejects`` with the reason.
    """

    def initialize(release: Release) -> None:
        documents = tags.build_search_documents(
            warehouse.read("movies"), warehouse.read("movie_tags")
        )
        release.replace("search_documents", documents.sortWithinPartitions("mid"))

    def process_batch(release: Release, batch: DataFrame) -> None:
        add_tags(release, judge_tag_calls(warehouse, batch))

    return start_steps(
        warehouse, "tag_intake", actions, process_batch, live, initialize
    )


def start_tag_index(
    warehouse: Warehouse, actions: DataFrame, *, live: bool = False
) -> StreamingQuery:
    """Incrementally update ``tag_postings``, the tags field's inverted index, initialized from the loaded tags.

    A new tag increases the field length, so all postings of a tagged movie are replaced. Terms are never
    removed, so an upsert leaves no stale postings. If the full search index has been published, its
    postings and statistics are updated in the same transaction.
    """

    def initialize(release: Release) -> None:
        loaded_tags = tags.document_tags(warehouse.read("movie_tags")).filter(
            F.isnull("action_id")
        )
        counts = text_index.stored_tag_counts(warehouse.read("movies"), loaded_tags)
        release.replace(
            "tag_postings", text_index.tag_postings(counts).sortWithinPartitions("mid")
        )

    def process_batch(release: Release, batch: DataFrame) -> None:
        validated = judge_tag_calls(warehouse, batch)
        accepted = tags.accepted_tags(
            release.append_new("indexed_tag_calls", validated, "action_id")
        )
        existing_postings = KeyFilter(accepted, "mid").rows_of(
            warehouse.read("tag_postings")
        )
        postings = text_index.tag_postings(
            existing_postings, text_index.tag_term_counts(accepted)
        )
        release.upsert("tag_postings", postings, ["mid", "term"])
        if warehouse.find("search_postings"):
            update_tag_postings(release, release.changed("tag_postings"))

    return start_steps(warehouse, "tag_index", actions, process_batch, live, initialize)
