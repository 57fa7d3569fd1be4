"""Transactional outbox that streams the rows one job appends to a table to a downstream job.

Rows are copied to a feed folder only after their batch is committed, so consumers never see a row before its
effects. A failure in between makes the producer copy that batch again, and the stream deduplicates it.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee import schemas
from matinee.sources.warehouse import Release, Warehouse

# Number of batches to retain deduplication state for. Only the latest batch is ever copied twice.
RETAINED_BATCHES = 8


@dataclass(frozen=True)
class Relay:
    """An outbox ``table`` that ``job`` appends to, using the schema of ``feed``."""

    job: str
    table: str
    feed: str

    def append(self, release: Release, df: DataFrame) -> None:
        """Append a batch's rows to the table, with the batch id in the ``batch`` column."""
        release.append(
            self.table,
            df.withColumn("batch", F.lit(release.marks[self.job]).cast("bigint")),
        )

    def pass_on(self, warehouse: Warehouse, batch_id: int) -> None:
        """Copy a committed batch to the feed folder."""
        warehouse.read(self.table).filter(F.col("batch") == batch_id).write.mode(
            "append"
        ).parquet(self._folder(warehouse))

    def stream(self, warehouse: Warehouse) -> DataFrame:
        """Read the feed as a deduplicated stream, using batch ids as event time to expire the state."""
        schema = f"{schemas.INPUT_SCHEMAS[self.feed]}, batch bigint"
        folder = self._folder(warehouse)
        warehouse.spark.createDataFrame([], schema).limit(0).write.mode(
            "ignore"
        ).parquet(folder)
        df = warehouse.spark.readStream.schema(schema).parquet(folder)
        # Offset by 1: the watermark starts at 0, so rows with that timestamp would be dropped as late.
        df = df.withColumn("batch", F.timestamp_seconds(F.col("batch") + 1))
        watermarked = df.withWatermark("batch", f"{RETAINED_BATCHES} seconds")
        return watermarked.dropDuplicatesWithinWatermark(["log_id"]).drop("batch")

    def _folder(self, warehouse: Warehouse) -> str:
        return warehouse.folder / f"_feeds/{self.table}"
