"""Tests for text file ingestion and the nightly refresh pipeline that starts with it."""

from pathlib import Path
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from matinee.operators.parsing import parse_valid_rows
from matinee.plans import content, loading, refresh
from matinee.queries import loading_sql
from matinee.queries.loading import (
    full_refresh_job,
    loaded_catalog,
    summarize_refreshed_catalog,
)
from matinee.sources.delivery import read_delivery
from tests.support import (
    assert_same_rows,
    cosine,
    get_data_dir,
    get_physical_plan,
    read_rows,
    rows_of,
    run_sql,
    spark_settings,
    get_features_by_id,
)


@pytest.fixture
def delivery(odd_folder, tmp_path) -> str:
    """Write the edge-case import lines to their source files and return the directory."""
    folder = tmp_path / "delivery"
    folder.mkdir()
    for _, file_name, _, line in read_rows(odd_folder, "import_lines"):
        with open(folder / file_name, "a", encoding="utf-8") as file:
            print(line, file=file)
    return str(folder)


def test_line_ids_are_sequential_across_files_and_splits(spark, tmp_path):
    for file_index in (1, 0):
        lines = range(300 * file_index + 1, 300 * file_index + 301)
        Path(tmp_path, f"tags-{file_index}.csv").write_text(
            "\r\n".join(map(str, lines))
        )

    with spark_settings({"spark.sql.files.maxPartitionBytes": "300"}):
        actual = rows_of(
            read_delivery(spark, str(tmp_path), ["tags"]).select("line_id", "line")
        )
    assert sorted(actual) == [(line_id, str(line_id)) for line_id in range(1, 601)]


def test_files_are_scanned_once_when_line_ids_are_unused(spark, delivery):
    df = parse_valid_rows(read_delivery(spark, delivery), "ratings").drop("line_id")
    assert get_physical_plan(df).count("FileScan") == 1


@pytest.mark.parametrize(
    "kind, sql",
    [
        ("movies", loading_sql.DELIVERED_MOVIES),
        ("ratings", loading_sql.DELIVERED_RATINGS),
        ("tags", loading_sql.DELIVERED_TAGS),
    ],
    ids=["movies", "ratings", "tags"],
)
def test_every_line_is_accepted_or_rejected(warehouse, odd_folder, delivery, kind, sql):
    loading.read_files(warehouse, kind=kind, delivery=delivery)

    accepted = run_sql(odd_folder, sql).drop_columns("line_id")
    assert_same_rows(warehouse.read(f"delivered_{kind}").drop("line_id"), accepted)
    rejected = run_sql(
        odd_folder,
        f"SELECT reason, line FROM ({loading_sql.IMPORT_REJECTS}) WHERE kind = '{kind}'",
    )
    assert_same_rows(
        warehouse.read(f"rejected_{kind}").select("reason", "line"), rejected
    )


def test_load_catalog_is_idempotent(warehouse, odd_folder, delivery):
    for _ in range(2):
        loading.load_catalog(warehouse, delivery=delivery)

    assert_same_rows(
        loaded_catalog(warehouse), run_sql(odd_folder, loading_sql.LOADED_CATALOG)
    )
    assert (1, '"Again"', "Drama|Noir", "|Funny", 3) in rows_of(
        loaded_catalog(warehouse)
    )
    for name in ("ratings", "movie_tags"):
        assert_same_rows(warehouse.read(f"{name}_by_movie"), warehouse.read(name))
    quarantined = warehouse.read(loading.QUARANTINE_TABLE).withColumn(
        "file_name", F.substring_index("file_name", "/", -1)
    )
    expected = run_sql(odd_folder, loading_sql.IMPORT_REJECTS)
    assert_same_rows(quarantined.drop("line_id"), expected.drop_columns("line_id"))


@pytest.mark.parametrize(
    "table, key", [("ratings", "uid"), ("ratings_by_movie", "mid")]
)
def test_files_for_keyed_reads_are_range_partitioned(warehouse, table, key):
    with spark_settings(
        {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ), warehouse.release() as release:
        loading.write_for_keyed_reads(release, ratings=warehouse.read("ratings"))

    files = sorted(Path(urlsplit(warehouse.table(table).stored).path).glob("*.parquet"))
    keys = [value for file in files for value in pq.read_table(file)[key].to_pylist()]
    assert len(files) > 1 and keys == sorted(keys)


def test_strict_load_fails_on_malformed_line_and_publishes_nothing(warehouse, delivery):
    with pytest.raises(ValueError, match=r"\.csv: (bad_number|too_few_fields)"):
        loading.load_catalog(warehouse, delivery=delivery, strict=True)
    assert not warehouse.tables()


def test_strict_import_skips_files_with_malformed_lines(warehouse, delivery):
    loading.import_strictly(warehouse, delivery=delivery)

    valid_file_rows = [
        (1, 1, 4.5, 100),
        (1, 1, 4.5, 100),
        (-2, 2, 3.0, 100),
        (3, 77, 0.25, 7),
    ]
    assert_same_rows(
        warehouse.read("delivered_ratings").drop("line_id"), valid_file_rows
    )
    assert (
        warehouse.read("delivered_movies").isEmpty()
        and warehouse.read("delivered_tags").isEmpty()
    )


def test_merge_catalog_is_idempotent(warehouse, delivery):
    loading.merge_catalog(warehouse, delivery=delivery)
    merged = rows_of(warehouse.read("movies"))
    loading.merge_catalog(warehouse, delivery=delivery)

    assert rows_of(warehouse.read("movies")) == merged
    assert (1, '"Again"', "", "", "", "", "", "Drama|Noir", "", "b") in merged


def test_interrupted_refresh_resumes_from_unfinished_job(warehouse, monkeypatch):
    def interrupt(_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(content, "publish_content_similarity", interrupt)
        refresh.full_refresh(warehouse, run="monday")

    assert refresh.full_refresh(warehouse, run="monday") == ["content", "offline"]
    assert refresh.full_refresh(warehouse, run="monday") == []
    summary = summarize_refreshed_catalog(warehouse).drop(
        "title", "tags", "n_user_lists"
    )
    factors = get_features_by_id(warehouse.read("movie_factors"), "mid")
    n_similar = {
        mid: sum(cosine(vector, other) > 0.6 for other in factors.values()) - 1
        for mid, vector in factors.items()
    }
    assert_same_rows(
        summary,
        [
            (1, 3, 11 / 3, 1, n_similar[1]),
            (2, 1, 3.0, 0, n_similar[2]),
            (-(2**63), 0, 0.0, 1, 0),
        ],
    )
    assert_same_rows(
        warehouse.read("user_lists").select("uid"), [(1,), (-2,), (3,), (9,)]
    )


def test_full_refresh_does_not_cap_similar_movie_counts(spark):
    counts = [
        row["n_similar_by_taste"]
        for row in full_refresh_job(spark, get_data_dir("sf0.01")).collect()
    ]
    assert max(counts) > 200 and len(set(counts)) > 5
