"""Sort-based exact deduplication using only DataFrame functions.

Normalised texts are range-partitioned on sampled bounds. Spark's external sort makes duplicates adjacent within
a range, and each text is compared in full with the previous one, so equality never relies on a hash.

To handle skew, a range boundary may fall inside a duplicate group: a text that makes up a third of the corpus is
sorted by a third of the tasks. Only runs that touch a boundary are merged afterwards, using one row per run.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matinee.llm.documents import WHITE_SPACE, select_texts
from matinee.llm.expressions import bind
from matinee.session import checkpoint, get_shuffle_partitions

RANGES_PER_TASK = 8
MIN_RANGE_ROWS = 64
SAMPLES_PER_RANGE = 8
KEY_PREFIX_BYTES = 16

# Matches any whitespace run except a single space, which is already normalised.
IRREGULAR_SPACE_PATTERN = rf"[{WHITE_SPACE}]{{2,}}|[\x09-\x0D]"


def find_copies(docs: DataFrame) -> DataFrame:
    """Find exact duplicates and return ``doc_id, keep_id, group_size, kept, text_sha256`` for each document.

    Texts are compared after collapsing each run of ASCII whitespace to one space; null is treated as empty.
    Exactly one row per duplicate group is ``kept``: the one with the smallest id, with ties broken arbitrarily.
    ``keep_id`` is its id, and is null only if all ids in the group are null. The digest is of the normalised text.
    """
    return _assign_duplicate_groups(select_texts(docs)).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the input rows that ``find_copies`` marks as ``kept``, unchanged."""
    return (
        _assign_duplicate_groups(select_texts(docs, whole_rows=True))
        .filter("kept")
        .select("document.*")
    )


def _assign_duplicate_groups(df: DataFrame) -> DataFrame:
    runs = checkpoint(_find_duplicate_runs(_assign_ranges(df)))
    content_window = Window.partitionBy("border_content")
    merged_runs = runs.filter(F.col("border_content").isNotNull()).select(
        "range",
        "run",
        F.min("doc_id").over(content_window).alias("merged_id"),
        F.sum("run_size").over(content_window).alias("merged_size"),
        (
            F.row_number().over(
                content_window.orderBy(F.asc_nulls_last("doc_id"), "range")
            )
            == 1
        ).alias("first_run"),
    )
    # Safe to broadcast: at most two small rows per range, and the range count scales with tasks, not data size.
    return runs.join(F.broadcast(merged_runs), ["range", "run"], "left").withColumns(
        {
            "keep_id": F.coalesce("merged_id", "run_id"),
            "group_size": F.coalesce("merged_size", "run_size"),
            "kept": F.col("leads") & F.coalesce("first_run", F.lit(True)),
        }
    )


def _with_sort_key(df: DataFrame) -> DataFrame:
    """Replace ``text`` with its normalised bytes and a compact sort key.

    The key starts with the leading bytes. A content hash then distributes texts with a common prefix, and a
    row hash salts the key to distribute duplicates of the same text.
    """

    def hex_hash(*columns: Column | str) -> Column:
        return F.lpad(F.hex(F.xxhash64(*columns)), 16, "0")

    prefix = F.rpad(
        F.hex(F.substring("content", 1, KEY_PREFIX_BYTES)), 2 * KEY_PREFIX_BYTES, "0"
    )
    return (
        df.withColumn(
            "content",
            F.regexp_replace("text", IRREGULAR_SPACE_PATTERN, " ").cast("binary"),
        )
        .withColumn("content_key", F.concat(prefix, hex_hash("content")))
        .withColumn(
            "key", F.concat("content_key", hex_hash("doc_id", F.spark_partition_id()))
        )
        .drop("text")
    )


def _sample_range_bounds(df: DataFrame) -> list[str]:
    """Estimate bounds that split the rows into roughly equal ranges, sampling a few keys per range."""
    n_rows = df.count()
    n_ranges = min(
        RANGES_PER_TASK * get_shuffle_partitions(df.sparkSession),
        n_rows // MIN_RANGE_ROWS,
    )
    if n_ranges < 2:
        return []
    sample = _with_sort_key(
        df.sample(SAMPLES_PER_RANGE * n_ranges / n_rows, seed=0)
    ).select("key")
    return sorted(
        {
            row.key
            for row in sorted(sample.collect())[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE]
        }
    )


def _assign_ranges(df: DataFrame) -> DataFrame:
    """Assign each row a ``range`` by binary search, and set ``border`` if its duplicates may span a range boundary."""
    lower_bounds = ["", *_sample_range_bounds(df)]
    bounds = F.split(F.lit(",".join(lower_bounds)), ",")
    steps = F.lit([1 << bit for bit in reversed(range(len(lower_bounds).bit_length()))])

    def find_range(key: Column) -> Column:
        return F.aggregate(
            steps,
            F.lit(0),
            lambda low, step: F.when(
                F.get(bounds, low + step) <= key, low + step
            ).otherwise(low),
        )

    def matches_bound(bound_index: Column) -> Column:
        return F.get(bounds, bound_index).startswith(F.col("content_key"))

    return (
        _with_sort_key(df)
        .withColumn("range", bind(F.col("key"), find_range))
        .withColumn(
            "border", matches_bound(F.col("range")) | matches_bound(F.col("range") + 1)
        )
        .drop("key", "content_key")
    )


def _find_duplicate_runs(df: DataFrame) -> DataFrame:
    """Sort each range and group equal texts into runs. Only the first row of a run retains the large columns."""
    range_window = Window.partitionBy("range").orderBy(
        "content", F.asc_nulls_last("doc_id")
    )
    passthrough_columns = (
        [F.when(F.col("leads"), F.col("document")).alias("document")]
        if "document" in df.columns
        else []
    )
    flagged_df = df.withColumns(
        {
            "place": F.row_number().over(range_window),
            "leads": ~F.lag("content").over(range_window).eqNullSafe(F.col("content")),
        }
    ).select(
        "range",
        "place",
        "leads",
        "doc_id",
        F.sha2("content", 256).alias("text_sha256"),
        F.when(F.col("leads") & F.col("border"), F.col("content")).alias(
            "border_content"
        ),
        *passthrough_columns,
    )
    run_start = F.max(F.when(F.col("leads"), F.col("place"))).over(
        Window.partitionBy("range").orderBy("place")
    )
    run_window = Window.partitionBy("range", "run")
    return flagged_df.withColumn("run", run_start).withColumns(
        {
            "run_id": F.min("doc_id").over(run_window),
            "run_size": F.count("*").over(run_window),
        }
    )
