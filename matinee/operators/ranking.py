"""Top-N selection, and conversion between ranked rows and one ranked list per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matinee.functions.lists import SortColumns, top_entries, collect_scored_movies
from matinee.functions.numbers import quantize_score
from matinee.functions.reuse import with_opaque_column


def ranking_order(score: str = "score", tiebreaker: str = "mid") -> list[Column]:
    """Return the sort order used by all rankings: ``score`` descending, then ``tiebreaker`` ascending."""
    return [quantize_score(score).desc(), F.col(tiebreaker)]


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortColumns, limit: int | None
) -> DataFrame:
    """Return the first ``limit`` rows per key, with a 1-based row number ``pos``.

    Spark also applies a row number limit before the shuffle, so a hot key shuffles at most ``limit``
    rows from each partition. Without a limit, every group must be small.
    """
    ranked = df.withColumn(
        "pos", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked if limit is None else ranked.filter(F.col("pos") <= limit)


def top_n(df: DataFrame, order_by: SortColumns, limit: int) -> DataFrame:
    """Return the first ``limit`` rows with a 1-based ``pos``. Only those rows are moved to a single partition."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .withColumn("pos", F.row_number().over(Window.orderBy(*order_by)))
    )


def collect_ranked_lists(
    df: DataFrame, key: str, list_column: str, limit: int | None = None
) -> DataFrame:
    """Collect the top ``limit`` scored movies per ``key`` into ``list_column``, or all if there is no limit."""
    if limit is not None:
        df = top_n_per_group(df, [key], ranking_order(), limit)
    return df.groupBy(key).agg(collect_scored_movies().alias(list_column))


def explode_ranked_lists(
    df: DataFrame, list_column: str | Column, *keys: str | Column, mid: str = "mid"
) -> DataFrame:
    """Explode an ordered list into one row per entry, with the ``keys`` columns, ``pos`` and the entry's fields."""
    entries = df.select(*keys, F.posexplode(list_column).alias("_index", "_entry"))
    field_names = entries.schema["_entry"].dataType.names
    fields = [
        F.col(f"_entry.{field}").alias(mid if field == "mid" else field)
        for field in field_names
    ]
    return entries.select(
        *entries.columns[: len(keys)], (F.col("_index") + 1).alias("pos"), *fields
    )


def sort_neighbors(df: DataFrame, limit: int | None = None) -> DataFrame:
    """Sort stored ``neighbors``, which may be unordered, best first and optionally truncate them to ``limit``."""
    return with_opaque_column(df, "neighbors", top_entries("neighbors", limit))


def explode_neighbors(df: DataFrame) -> DataFrame:
    """Explode each movie's ordered ``neighbors`` into rows of ``mid, pos, similar_mid, score``."""
    return explode_ranked_lists(df, "neighbors", "mid", mid="similar_mid")
