"""Tests that a skewed key with a third of the rows is distributed across tasks without changing the results."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from matinee.operators import skew, statistics
from matinee.operators.ratings import get_recent_ratings
from matinee.sources.layout import cluster_by
from tests.support import (
    assert_same_rows,
    create_dataframe,
    get_physical_plan,
    spark_settings,
)

# Thresholds that make Spark plan a few thousand rows like a large table.
LARGE_DATASET_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
}


@pytest.fixture
def crowded(spark):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000)
    return spark.range(30_000, numPartitions=4).withColumn("key", key)


def test_lookup_join_with_aggregated_table_splits_skewed_partition(crowded):
    with spark_settings(LARGE_DATASET_CONF):
        joined_df = skew.lookup_join(crowded, crowded.groupBy("key").count(), "key")
        rows = joined_df.collect()

    assert "skew=true" in get_physical_plan(joined_df)
    key_counts = Counter(row["key"] for row in rows)
    assert len(rows) == 30_000 and all(
        row["count"] == key_counts[row["key"]] for row in rows
    )


def test_lookup_join_splits_skewed_partition_before_grouping_by_join_key(crowded):
    with spark_settings(LARGE_DATASET_CONF):
        totals_df = (
            skew.lookup_join(
                crowded, crowded.select("key").distinct(), "key", "left_semi"
            )
            .groupBy("key")
            .sum("id")
        )
        totals = dict(totals_df.collect())

    assert "skew=true" in get_physical_plan(totals_df) and sum(totals.values()) == sum(
        range(30_000)
    )


def test_cluster_by_distributes_identical_rows_across_partitions(crowded):
    with spark_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        clustered_df = cluster_by(
            crowded.select(F.least("key", F.lit(0)).alias("key")), "key"
        )
        assert clustered_df.select(F.spark_partition_id()).distinct().count() > 1


def test_salted_join_matches_unsalted_join_and_uses_all_partitions(crowded):
    right_df = create_dataframe(
        [(0, "a"), (0, "b"), (1, "c"), (5000, "d")], "key bigint, partner string"
    )
    joined_df = skew.salted_join(crowded, right_df, "key", "id", F.lit(10_000))

    assert_same_rows(joined_df, crowded.join(right_df, "key"))
    assert (
        joined_df.select("key", F.spark_partition_id())
        .filter("key = 0")
        .distinct()
        .count()
        == 4
    )


def test_prefix_sum_matches_window_sum(crowded):
    window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = crowded.withColumn(
        "before", F.coalesce(F.sum(F.col("id") % 7).over(window), F.lit(0))
    )

    actual = skew.add_prefix_sum(crowded, "key", ["id"], F.col("id") % 7, "before")
    assert_same_rows(actual.select(*expected.columns), expected)


def test_replicate_rows_expands_counts_to_numbered_copies(monkeypatch):
    monkeypatch.setattr(skew, "COPIES_PER_TASK", 4)
    counts = {"one": 1, "full": 4, "over": 5, "many": 12}

    actual = skew.replicate_rows(
        create_dataframe(counts.items(), "name string, n bigint"), "n", "copy"
    )
    assert_same_rows(
        actual, [(name, copy + 1) for name, n in counts.items() for copy in range(n)]
    )


def test_top_n_applies_partial_limit_before_shuffle(warehouse):
    plan = get_physical_plan(get_recent_ratings(warehouse.read("ratings"), 20))
    assert "20, Partial" in plan[plan.index("Exchange") :]


def test_statistics_use_column_pruning_and_partial_aggregation(warehouse):
    plan = get_physical_plan(statistics.movie_scores(warehouse.read("ratings")))
    assert (
        "ReadSchema: struct<mid:bigint,score:double>" in plan and "partial_avg" in plan
    )


def test_partition_count_scales_with_buffered_rows(spark):
    df = spark.range(100)
    partition_counts = [
        skew.repartition_evenly(
            df, "id", held_rows=n * skew.BUFFERED_ROWS_PER_TASK
        ).rdd.getNumPartitions()
        for n in (0, 9)
    ]
    assert partition_counts == [4, 9]
