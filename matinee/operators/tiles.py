"""Run NumPy kernels on tiles of bounded size."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from matinee.kernels.arrays import release_memory

MAX_TASKS = 100_000

Batches = Iterator[pa.RecordBatch]


def num_blocks(n_rows: float, block_size: int) -> int:
    """Return the number of blocks of ``block_size`` needed to hold ``n_rows``, with a minimum of one."""
    return max(1, math.ceil(n_rows / block_size))


def assign_block(key: str | Column, n_blocks: int) -> Column:
    """Hash keys uniformly to zero-based block IDs."""
    return F.pmod(F.xxhash64(key), F.lit(n_blocks)).cast("int")


def explode_block_ids(n_blocks: int) -> Column:
    """Generate one row per block ID."""
    return F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))


def element_at_index(values: Iterable[int], index_column: str) -> Column:
    """Return the value at the zero-based position in ``index_column``, or null if it is out of bounds."""
    return F.get(
        F.expr(f"array({', '.join(f'{value}L' for value in values)})"), index_column
    )


def map_tiles(
    df: DataFrame,
    n_tiles: int,
    kernel: Callable[[Batches], Batches],
    schema: str,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Group rows by ``tile`` and any ``extra_keys``, and run ``kernel`` on each group.

    Tile IDs are used as partition IDs. Hashing them would leave some tasks with several tiles and others
    idle, and adaptive query execution would coalesce partitions that are small but compute-intensive.
    """

    # Spark infers from these type hints that the function takes and yields batches.
    def run_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from kernel(batches)

    return (
        df.repartitionById(min(n_tiles, MAX_TASKS), "tile")
        .groupBy("tile", *extra_keys)
        .applyInArrow(run_kernel, schema)
    )


def map_tile_pairs(
    left: DataFrame,
    right: DataFrame,
    n_tiles: int,
    kernel: Callable[[pa.Table, pa.Table], Batches],
    schema: str,
) -> DataFrame:
    """Run ``kernel`` on the ``left`` and ``right`` rows of each tile that has both. Null arrays become empty arrays.

    Unlike a cogroup, this lets the kernel yield its result one batch at a time.
    """
    left_columns = left.columns
    right_columns = right.columns
    combined = left.withColumn("_is_left", F.lit(True)).unionByName(
        right, allowMissingColumns=True
    )
    # Spark takes quadratic time to convert consecutive null arrays to Arrow.
    array_columns = [
        field.name for field in combined.schema if isinstance(field.dataType, ArrayType)
    ]
    combined = combined.withColumns(
        {name: F.coalesce(name, F.array()) for name in array_columns}
    )

    def split_and_run_kernel(batches: Batches) -> Batches:
        left_batches, right_batches = [], []
        for batch in batches:
            left_batches.append(batch.select(left_columns).filter(batch["_is_left"]))
            right_batches.append(
                batch.select(right_columns).filter(batch["_is_left"].is_null())
            )
        if any(map(len, left_batches)) and any(map(len, right_batches)):
            yield from kernel(
                pa.Table.from_batches(left_batches),
                pa.Table.from_batches(right_batches),
            )
        del left_batches, right_batches
        release_memory()

    if n_tiles > MAX_TASKS:
        return map_tiles(combined, n_tiles, split_and_run_kernel, schema)
    # With one tile per task, skip the sort, which would spill a second copy to disk.
    return combined.repartitionById(n_tiles, "tile").mapInArrow(
        split_and_run_kernel, schema
    )
