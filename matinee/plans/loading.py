"""Jobs that ingest movie, rating and tag files.

Each job reads the text files in the ``delivery`` directory, or the ``import_lines`` table if none is given.
"""

from pyspark.sql import DataFrame

from matinee.operators import catalog, parsing, tags
from matinee.plans.layouts import write_for_keyed_reads
from matinee.session import checkpoint, stage_as_parquet
from matinee.sources.delivery import KINDS, read_delivery
from matinee.sources.layout import cluster_by
from matinee.sources.warehouse import Warehouse

QUARANTINE_TABLE = "import_rejects"


def load_catalog(
    warehouse: Warehouse,
    *,
    delivery: str | None = None,
    numbered: bool = False,
    strict: bool = False,
) -> None:
    """Overwrite movies, ratings, tags and search documents from a delivery, quarantining invalid lines.

    Ratings and tags are written twice, sorted by user and by movie, to support lookups on either key.
    If ``strict`` is set, any invalid line fails the job and leaves the existing tables unchanged.
    """
    parsed = stage_as_parquet(
        parsing.parse_lines(read_delivery_lines(warehouse, delivery, numbered))
    )
    with warehouse.release() as release:
        release.replace(QUARANTINE_TABLE, parsing.select_rejected_lines(parsed))
        if strict and (rejected := release.read(QUARANTINE_TABLE).first()):
            raise ValueError(
                f"cannot load {rejected['line']!r} in {rejected['file_name']}: {rejected['reason']}"
            )
        movies = catalog.delivered_movies(parsing.select_valid_rows(parsed, "movies"))
        ratings, movie_tags = (
            parsing.select_valid_rows(parsed, kind).drop("line_id")
            for kind in ("ratings", "tags")
        )
        release.replace("movies", cluster_by(movies, "mid"))
        write_for_keyed_reads(release, ratings=ratings, movie_tags=movie_tags)
        documents = tags.build_search_documents(movies, movie_tags)
        release.replace("search_documents", documents.sortWithinPartitions("mid"))


def read_files(
    warehouse: Warehouse,
    *,
    kind: str,
    delivery: str | None = None,
    numbered: bool = False,
) -> None:
    """Parse files of one kind into ``delivered_<kind>``, quarantining invalid lines in ``rejected_<kind>``."""
    lines = read_delivery_lines(warehouse, delivery, numbered, (kind,))
    with warehouse.release() as release:
        release.replace(f"delivered_{kind}", parsing.parse_valid_rows(lines, kind))
        release.replace(f"rejected_{kind}", parsing.find_rejected_lines(lines, (kind,)))


def validate_delivery(
    warehouse: Warehouse, *, delivery: str | None = None, numbered: bool = False
) -> None:
    """Write a delivery's invalid lines to the quarantine table without loading any data."""
    with warehouse.release() as release:
        release.replace(
            QUARANTINE_TABLE,
            parsing.find_rejected_lines(
                read_delivery_lines(warehouse, delivery, numbered)
            ),
        )


def import_strictly(
    warehouse: Warehouse, *, delivery: str | None = None, numbered: bool = False
) -> None:
    """Parse only files with no invalid lines, and write per-file validation results to ``import_files``."""
    lines = read_delivery_lines(warehouse, delivery, numbered)
    with warehouse.release() as release:
        release.replace("import_files", parsing.validate_files(lines))
        valid_file_lines = parsing.filter_valid_files(
            lines, release.read("import_files")
        )
        for kind in KINDS:
            release.replace(
                f"delivered_{kind}", parsing.parse_valid_rows(valid_file_lines, kind)
            )


def merge_catalog(
    warehouse: Warehouse, *, delivery: str | None = None, numbered: bool = False
) -> None:
    """Upsert incoming movies into the catalog and record each movie's outcome in ``catalog_outcomes``."""
    lines = read_delivery_lines(warehouse, delivery, numbered, ("movies",))
    incoming_movies = checkpoint(
        catalog.delivered_movies(parsing.parse_valid_rows(lines, "movies"))
    )
    merged = catalog.upsert_movies(warehouse.read("movies"), incoming_movies)
    warehouse.publish(
        movies=merged.drop("outcome").sortWithinPartitions("mid"),
        catalog_outcomes=merged.select("mid", "outcome"),
        rejected_movies=parsing.find_rejected_lines(lines, ("movies",)),
    )


def read_delivery_lines(
    warehouse: Warehouse,
    delivery: str | None,
    numbered: bool,
    kinds: tuple[str, ...] = KINDS,
) -> DataFrame:
    """Read raw lines from the ``delivery`` directory, or from ``import_lines`` if none is given."""
    if delivery is None:
        return warehouse.read("import_lines")
    return read_delivery(warehouse.spark, delivery, kinds, numbered)
