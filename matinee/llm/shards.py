"""Sharded corpus storage for operators that make multiple passes over the texts.

The texts are written once to a table bucketed by shard and are never shuffled again. A shard queries the rest of
the corpus through *messages*: rows of ``shard, bucket`` plus arrays of the shard's distinct keys for that bucket.
One task processes all messages for a bucket, and the replies are cogrouped with the originating shard.

This avoids per-row overhead for each key, and a key is sent only once per shard regardless of its frequency.
"""

import math
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.kernels.arrays import ArrowColumn, flatten, run_offsets
from matinee.llm.buffers import enumerate_slices
from matinee.session import new_scratch_dir, get_shuffle_partitions, task_slots

MESSAGE_SCHEMA = "shard bigint, bucket bigint"
BUCKETS_PER_SLOT = 4


@dataclass(frozen=True)
class PartitionSizes:
    """Target sizes for the data a task holds in memory. These do not affect results.

    The defaults suit Python workers with about 300 MB. Increase both if more memory is available: fewer shards and
    buckets mean more keys per message, which matters at a few terabytes and above.
    """

    shard_bytes: int = 1 << 22
    bucket_keys: int = 1 << 20


@dataclass(frozen=True)
class Shards:
    """Materialized ``rows`` with ``shard`` and ``text`` columns, and their total text size in bytes."""

    rows: DataFrame
    n_bytes: int

    def buckets(self, keys_per_byte: float, sizes: PartitionSizes) -> int:
        """Return a bucket count high enough to use all task slots and keep each bucket small."""
        min_buckets = math.ceil(self.n_bytes * keys_per_byte / sizes.bucket_keys)
        return max(min_buckets, BUCKETS_PER_SLOT * task_slots(self.rows.sparkSession))

    def each(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to the rows of each shard. Row order is the same in every pass."""
        return self.rows.groupBy("shard").applyInArrow(
            lambda table: func(table.sort_by("place")), schema
        )

    def each_with(
        self, replies: DataFrame, func: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` as in ``each``, passing the shard's ``replies`` as a second argument."""
        cogrouped = self.rows.groupBy("shard").cogroup(replies.groupBy("shard"))
        return cogrouped.applyInArrow(
            lambda table, shard_replies: func(table.sort_by("place"), shard_replies),
            schema,
        )


def shard_texts(df: DataFrame, shard_bytes: int) -> Shards:
    """Shard and store rows with a ``text`` column. ``shard, place`` uniquely identifies each row, even duplicates."""
    schema = df.withColumns(
        {"shard": F.lit(0).cast("bigint"), "place": F.lit(0).cast("bigint")}
    ).schema

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in split_into_shards(shard_bytes, batches):
            yield from shard.to_batches()

    return store_shards(df.mapInArrow(assign_shards, schema.toNullable()))


def split_into_shards(
    shard_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.Table]:
    """Split a partition into shards, adding the ``shard`` id and the row index within the shard (``place``)."""
    base_shard_id = TaskContext.get().partitionId() << 32
    for shard_index, slices in groupby(
        enumerate_slices(batches, shard_bytes), key=itemgetter(0)
    ):
        table = pa.Table.from_batches([batch for _, batch in slices])
        table = table.append_column(
            "shard", pa.array(np.full(len(table), base_shard_id + shard_index))
        )
        yield table.append_column("place", pa.array(np.arange(len(table))))


def store_shards(df: DataFrame) -> Shards:
    """Store rows that already have ``shard, place, text`` columns."""
    stored = write_bucketed_by_shard(
        df.withColumn("text_bytes", F.octet_length("text"))
    )
    return Shards(
        stored.drop("text_bytes"), stored.agg(F.sum("text_bytes")).first()[0] or 0
    )


def write_bucketed_by_shard(df: DataFrame) -> DataFrame:
    """Write a bucketed table to shared scratch storage, so grouping and joining by ``shard`` need no shuffle."""
    spark = df.sparkSession
    name = f"matinee_shards_{uuid.uuid4().hex}"
    writer = df.write.format("parquet").bucketBy(get_shuffle_partitions(spark), "shard")
    writer.saveAsTable(name, path=new_scratch_dir(spark), compression="zstd")
    stored = spark.table(name).select("*")
    # Bucketing requires a table. The DataFrame has already resolved its files, so the catalog entry can be dropped.
    spark.sql(f"DROP TABLE {name}")
    return stored


def apply_per_bucket(
    messages: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to the messages of each bucket."""
    return messages.groupBy("bucket").applyInArrow(lambda table: func(table), schema)


def build_messages(
    shard: pa.Table, buckets: np.ndarray, **columns: np.ndarray | pa.Array
) -> pa.Table:
    """Build one message per distinct bucket. ``buckets`` must be sorted ascending and aligned with ``columns``."""
    offsets = run_offsets(buckets)
    bucket_ids = buckets[offsets[:-1]].astype(np.int64)
    routing_columns = {
        "shard": pa.repeat(shard["shard"][0], len(bucket_ids)),
        "bucket": bucket_ids,
    }
    return pa.table(
        routing_columns
        | {name: to_list_array(offsets, values) for name, values in columns.items()}
    )


def build_replies(
    requests: pa.Table, key_column: str, values: np.ndarray | pa.Array
) -> pa.Table:
    """Build messages with one ``reply`` per key in ``key_column``. Replies match by position, so keys are omitted."""
    return requests.select(["shard", "bucket"]).append_column(
        "reply", to_list_array(flatten(requests[key_column])[1], values)
    )


def flatten_replies(replies: pa.Table) -> np.ndarray:
    """Flatten a shard's replies into one array in request order."""
    return flatten_lists(replies.sort_by("bucket")["reply"])


def flatten_lists(lists: ArrowColumn) -> np.ndarray:
    """Concatenate the values of a list column into one NumPy array."""
    return flatten(lists)[0].to_numpy(zero_copy_only=False)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(np.asarray(offsets, np.int32), values)
