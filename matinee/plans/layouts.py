"""Maintain ratings and tags in two layouts: ``<name>``, clustered by user, and ``<name>_by_movie``.

All writes go through this module, so any existing by-movie copy is updated in the same release.
"""

from pyspark.sql import DataFrame

from matinee.sources.layout import cluster_by
from matinee.sources.warehouse import Release, Warehouse


def read_by_movie(warehouse: Warehouse, table: str) -> DataFrame:
    """Read the by-movie copy if it exists, falling back to the primary table."""
    return warehouse.read(_find_secondary_copy(warehouse, table) or table)


def write_for_keyed_reads(release: Release, **tables: DataFrame) -> None:
    """Overwrite each table in both layouts, reclustering the rows for each."""
    for table, df in tables.items():
        release.replace(table, cluster_by(df, "uid", "mid"))
        release.replace(f"{table}_by_movie", cluster_by(df, "mid", "uid"))


def replace_rows(release: Release, table: str, df: DataFrame) -> None:
    """Overwrite the table and any by-movie copy with ``df``."""
    release.replace(table, df)
    if secondary_table := _find_secondary_copy(release.warehouse, table):
        release.replace(secondary_table, cluster_by(release.read(table), "mid", "uid"))


def upsert_rows(release: Release, table: str, df: DataFrame) -> None:
    """Upsert rows into the table and any by-movie copy, keyed by user and movie."""
    release.upsert(table, df, ["uid", "mid"])
    if secondary_table := _find_secondary_copy(release.warehouse, table):
        release.upsert(secondary_table, df, ["mid", "uid"])


def append_rows(release: Release, table: str, df: DataFrame) -> None:
    """Append rows to the table and any by-movie copy."""
    release.append(table, df.sortWithinPartitions("uid", "mid"))
    if secondary_table := _find_secondary_copy(release.warehouse, table):
        release.append(secondary_table, df.sortWithinPartitions("mid", "uid"))


def _find_secondary_copy(warehouse: Warehouse, table: str) -> str | None:
    secondary_table = f"{table}_by_movie"
    return secondary_table if warehouse.find(secondary_table) else None
