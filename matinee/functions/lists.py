"""Helpers for building and sorting array columns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from matinee.functions.numbers import quantize_score

SortColumns = Sequence[Column | str]


def collect_sorted(order_by: SortColumns, value: Column | str) -> Column:
    """Aggregate a group's values into an array, sorted ascending by ``order_by`` and then by value."""
    sort_keys = [
        _column(key).alias(f"key{index}") for index, key in enumerate(order_by)
    ]
    return F.sort_array(
        F.collect_list(F.struct(*sort_keys, _column(value).alias("value")))
    )["value"]


def collect_scored_movies(*extra_cols: str) -> Column:
    """Aggregate ``mid``, ``score`` and ``extra_cols`` into an array of structs, sorted by descending score."""
    return collect_sorted(
        [-quantize_score("score")], F.struct("mid", "score", *extra_cols)
    )


def top_entries(array_col: str, limit: int | None = None) -> Column:
    """Sort an unordered array by descending ``score``, then ascending ``mid``, keeping the top ``limit`` if given."""
    scores = F.col(array_col)["score"]
    tiebreakers = F.transform(F.col(array_col)["mid"], F.bitwise_not)
    sorted_entries = F.sort_array(
        F.arrays_zip(scores, tiebreakers, array_col), asc=False
    )[array_col]
    return sorted_entries if limit is None else F.slice(sorted_entries, 1, limit)


def _column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
