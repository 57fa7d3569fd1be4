"""Joins and row numbering that stay parallel when keys are skewed."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matinee.functions.reuse import with_opaque_column
from matinee.session import checkpoint, get_shuffle_partitions

ROWS_PER_SALT_BUCKET = 256
COPIES_PER_TASK = 100_000
BUFFERED_ROWS_PER_TASK = 500_000


def lookup_join(
    df: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup ``table`` with few rows per key.

    Adaptive query execution (AQE) broadcasts the table if it is small at runtime and otherwise splits skewed
    partitions. However, it does not split a join that shares its partitioning with an upstream or downstream
    step, such as a groupBy on the same key. Making the join key opaque before and after the join prevents that.
    """
    keys = [on] if isinstance(on, str) else list(on)
    first_key = F.col(keys[0])
    return with_opaque_column(
        df.join(with_opaque_column(table, keys[0], first_key), keys, how),
        keys[0],
        first_key,
    )


def repartition_evenly(df: DataFrame, *keys: str, held_rows: float = 0) -> DataFrame:
    """Repartition across all tasks by non-skewed ``keys``, ahead of a step with a high per-row cost.

    If that step sorts or groups ``held_rows`` rows in total, it gets enough partitions to bound the rows per task.
    """
    return df.repartition(
        max(
            get_shuffle_partitions(df.sparkSession),
            math.ceil(held_rows / BUFFERED_ROWS_PER_TASK),
        ),
        *keys,
    )


def salted_join(
    left: DataFrame, right: DataFrame, on: str, salt_column: str, key_size: Column
) -> DataFrame:
    """Inner join with salting, for keys whose output is far larger than their input, which AQE does not detect.

    Each key's ``left`` rows are hashed into salt buckets by ``salt_column``, and its ``right`` rows are replicated
    to every bucket. ``key_size`` is an upper bound on the number of rows that share each row's key.
    """
    salted_key = [on, "_piece"]
    salted = repartition_evenly(
        left.withColumn(
            "_piece",
            F.pmod(F.xxhash64(salt_column), F.ceil(key_size / ROWS_PER_SALT_BUCKET)),
        ),
        *salted_key,
    )
    replicated = right.join(salted.select(*salted_key).distinct(), on)
    return salted.join(repartition_evenly(replicated, *salted_key), salted_key).drop(
        "_piece"
    )


def add_prefix_sum(
    df: DataFrame, key: str, order_by: Sequence[str], weight: Column, name: str
) -> DataFrame:
    """Add the exclusive prefix sum of ``weight`` per ``key``, ordered by ``order_by``.

    A plain window would sort all rows of a key in one task. Instead, rows are range-partitioned evenly,
    summed within each partition, and offset by the key's totals from preceding partitions.
    """
    partitioned = df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), key, *order_by
    )
    # Range bounds are sampled, so checkpoint to ensure both branches below see the same partitions.
    partitioned = checkpoint(
        partitioned.withColumns({"_range": F.spark_partition_id(), "_weight": weight})
    )

    def sum_preceding_weights(
        partition_columns: list[str], sort_columns: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_columns)
            .orderBy(*sort_columns)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.sum("_weight").over(window)

    totals = partitioned.groupBy(key, "_range").agg(F.sum("_weight").alias("_weight"))
    # Only a partition's first key can continue from a previous partition, so there is at most one offset each.
    offsets = totals.select(
        key, "_range", sum_preceding_weights([key], ["_range"]).alias("_offset")
    ).dropna(subset="_offset")
    local_sum = sum_preceding_weights([key, "_range"], order_by)
    return (
        partitioned.join(F.broadcast(offsets), [key, "_range"], "left")
        .withColumn(
            name, F.coalesce("_offset", F.lit(0)) + F.coalesce(local_sum, F.lit(0))
        )
        .drop("_range", "_weight", "_offset")
    )


def replicate_rows(df: DataFrame, count: str, name: str) -> DataFrame:
    """Replicate each row by its ``count`` column, numbering the copies from 1 in the column ``name``.

    This is the inverse of grouping and counting duplicate rows. Very large counts are split across several tasks.
    """
    n_copies = F.col(count)
    low_count_rows = df.filter(n_copies <= COPIES_PER_TASK).withColumn(
        "_first", F.lit(1).cast("bigint")
    )
    high_count_chunks = (
        df.filter(n_copies > COPIES_PER_TASK)
        .withColumn(
            "_first",
            F.explode(
                F.sequence(F.lit(1).cast("bigint"), n_copies, F.lit(COPIES_PER_TASK))
            ),
        )
        .repartition(get_shuffle_partitions(df.sparkSession), "_first")
    )
    copy_numbers = F.sequence(
        "_first", F.least(F.col("_first") + (COPIES_PER_TASK - 1), n_copies)
    )
    return (
        low_count_rows.unionByName(high_count_chunks)
        .withColumn(name, F.explode(copy_numbers))
        .drop("_first", count)
    )
