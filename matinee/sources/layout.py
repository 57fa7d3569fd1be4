"""Clustering and key-based data skipping, used in place of database indexes.

A table sorted by a key has tight min/max statistics in each Parquet file, row group and page.
A pushed-down IN filter therefore reads about one page per key, regardless of table size.
For large key sets, the table is filtered by key ranges and then joined with the keys.
"""

import operator
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.operators.skew import lookup_join

# Maximum number of keys in an IN filter; larger key sets use a join.
MOST_NAMED_KEYS = 2_048

# Parquet skips the pages between ids only for IN lists up to this size. Many short lists take seconds to
# plan, which only pays off for tables with at least this many files.
KEYS_PER_LIST = 10
FILES_OF_A_LARGE_TABLE = 256


def cluster_by(df: DataFrame, *columns: str) -> DataFrame:
    """Range-partition and sort rows for efficient lookups by the first column.

    The source partition id is a tiebreaker, so even rows with equal keys can spread over several files.
    """
    partitioned = df.withColumn("_source", F.spark_partition_id()).repartitionByRange(
        *columns, "_source"
    )
    return partitioned.drop("_source").sortWithinPartitions(*columns)


class KeyFilter:
    """The distinct values of a key column, used to filter much larger tables."""

    def __init__(self, df: DataFrame, column: str):
        self._column = column
        self._values = df.select(column).dropna().distinct()

    def rows_of(self, table: DataFrame) -> DataFrame:
        """Return the rows of ``table`` that match one of the keys."""
        prefiltered = self.narrow(table)
        if self._named is not None:
            return prefiltered
        return lookup_join(prefiltered, self._values, self._column, "left_semi").select(
            *table.columns
        )

    def narrow(self, table: DataFrame) -> DataFrame:
        """Prefilter ``table`` ahead of a join on the keys. The result may include non-matching rows."""
        keys = self._named
        if keys is None:
            return table.filter(self._ranges)
        if not keys or not isinstance(keys[0], int):
            return table.filter(F.col(self._column).isin(keys))
        # A SQL string needs one JVM call instead of one per key.
        condition = self._among(keys)
        if (
            len(keys) > KEYS_PER_LIST
            and len(table.inputFiles()) >= FILES_OF_A_LARGE_TABLE
        ):
            clauses = (
                self._among(keys[start : start + KEYS_PER_LIST])
                for start in range(0, len(keys), KEYS_PER_LIST)
            )
            condition += f" AND ({' OR '.join(clauses)})"
        return table.filter(condition)

    def _among(self, ids: list[int]) -> str:
        return f"{self._column} IN ({', '.join(map(str, ids))})"

    @cached_property
    def _named(self) -> list | None:
        keys = [
            key
            for (key,) in self._values.orderBy(self._column)
            .limit(MOST_NAMED_KEYS + 1)
            .collect()
        ]
        return keys if len(keys) <= MOST_NAMED_KEYS else None

    @cached_property
    def _ranges(self) -> Column:
        """Build a range filter: one range for strings, one per sign and byte length for ids to isolate outliers."""
        key = F.col(self._column)
        magnitude = F.signum(key) * F.ceil(F.log(256.0, F.abs(key.cast("double")) + 1))
        bucket = F.lit(True) if self._values.dtypes[0][1] == "string" else magnitude
        bounds = self._values.groupBy(bucket).agg(F.min(key), F.max(key)).collect()
        return reduce(
            operator.or_, (key.between(low, high) for _, low, high in sorted(bounds))
        )
