"""Read delivered text files as one row per line.

Lines are read whole and parsed later, because a CSV reader would interpret quotes, convert empty
fields to nulls and lose the original text of a line that has to be quarantined.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

KINDS = ("movies", "ratings", "tags")


def read_delivery(
    spark: SparkSession,
    folder: str,
    kinds: Sequence[str] = KINDS,
    numbered: bool = False,
) -> DataFrame:
    """Read the lines of a delivery as ``line_id, file_name, kind, line``.

    A file belongs to a kind if its name or its folder's name has that prefix: ``movies.csv``,
    ``ratings-00007.csv``, ``tags/...``. ``line_id`` numbers each kind's lines across its files in name
    order. In a ``numbered`` delivery, each line already starts with its ``line_id`` and a tab.
    """
    add_line_id = _extract_line_numbers if numbered else count_lines
    kind_dfs = [
        add_line_id(_read_text_lines(spark, f"{folder}/{kind}*")).select(
            "line_id", "file_name", F.lit(kind).alias("kind"), "line"
        )
        for kind in kinds
    ]
    return reduce(DataFrame.unionByName, kind_dfs)


def _read_text_lines(spark: SparkSession, pattern: str) -> DataFrame:
    lines = spark.read.schema("line string").text(pattern, recursiveFileLookup=True)
    return lines.select(
        "line",
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
    )


def _extract_line_numbers(lines: DataFrame) -> DataFrame:
    parts = F.split("line", "\t", 2)
    return lines.withColumns({"line_id": parts[0].cast("bigint"), "line": parts[1]})


def count_lines(
    lines: DataFrame, file_order: Sequence[str] = ("file_name",)
) -> DataFrame:
    """Add a 1-based ``line_id`` to lines still in scan order, using per-split offsets to avoid a global sort."""
    split_key = [*file_order, "split_start"]
    lines = lines.withColumn("scan_id", F.monotonically_increasing_id())
    sizes = lines.groupBy(*split_key).agg(
        F.min("scan_id").alias("first_scan_id"), F.count("*").alias("size")
    )
    # The unpartitioned window is safe: it has one row per split, and the driver already lists those to plan the scan.
    running_total = F.sum("size").over(Window.orderBy(*split_key))
    offsets = sizes.select(
        *split_key,
        (running_total - F.col("size") - F.col("first_scan_id") + 1).alias("offset"),
    )
    # An outer join lets Spark prune both the join and the aggregation when line_id is unused.
    with_offsets = lines.join(offsets, split_key, "left")
    return with_offsets.withColumn("line_id", F.col("scan_id") + F.col("offset"))
