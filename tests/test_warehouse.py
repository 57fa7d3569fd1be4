"""Tests for publishing, updating, importing and exporting warehouse tables."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import functions as F

from matinee.plans import tables
from matinee.sources import layout
from matinee.sources import warehouse as warehouse_module
from matinee.sources.layout import KeyFilter
from matinee.sources.warehouse import Warehouse, WriteConflict
from tests.support import (
    assert_same_rows,
    create_dataframe,
    get_physical_plan,
    read_rows,
    rows_of,
)


def make_notes_df(*rows):
    return create_dataframe(rows, "key bigint, note string")


def upsert(warehouse, *rows):
    with warehouse.release() as release:
        release.upsert("notes", make_notes_df(*rows), ["key"])


def test_published_table_shadows_input_without_modifying_it(
    spark, warehouse, odd_folder
):
    original_rows = read_rows(odd_folder, "ratings")
    warehouse.publish(ratings=warehouse.read("ratings").filter("score > 4"))

    reopened = Warehouse(spark, warehouse.folder.path)
    assert_same_rows(
        reopened.read("ratings"), [row for row in original_rows if row[2] > 4]
    )
    assert read_rows(odd_folder, "ratings") == original_rows


def test_missing_table_error_includes_table_name(warehouse):
    with pytest.raises(LookupError, match="notes"):
        warehouse.read("notes")


def test_publish_is_atomic_when_a_write_fails(warehouse):
    warehouse.publish(first=make_notes_df((1, "old")), second=make_notes_df((1, "old")))
    failing_df = make_notes_df((1, "new")).withColumn(
        "note", F.raise_error("stopped").cast("string")
    )

    with pytest.raises(SparkRuntimeException, match="stopped"):
        warehouse.publish(first=make_notes_df((1, "new")), second=failing_df)

    assert (
        rows_of(warehouse.read("first"))
        == rows_of(warehouse.read("second"))
        == [(1, "old")]
    )


def test_upsert_replaces_all_rows_with_matching_key(warehouse):
    warehouse.publish(notes=make_notes_df((1, "a"), (1, "a"), (2, "b"), (2, "b")))
    upsert(warehouse, (1, "c"), (3, "d"))
    upsert(warehouse, (3, None))

    assert rows_of(warehouse.read("notes")) == [(1, "c"), (2, "b"), (2, "b"), (3, None)]


def test_append_rejects_missing_columns(warehouse):
    with pytest.raises(ValueError, match="'ts'"), warehouse.release() as release:
        release.append("ratings", warehouse.read("ratings").drop("ts"))


def test_repeated_upserts_merge_folders_and_compact_to_one(warehouse, monkeypatch):
    monkeypatch.setattr(warehouse_module, "FOLDERS_PER_MERGE", 2)
    for i in range(5):
        upsert(warehouse, (i % 3, str(i)))
    expected = [(0, "3"), (1, "4"), (2, "2")]
    assert (len(tables.list_folders(warehouse)), rows_of(warehouse.read("notes"))) == (
        2,
        expected,
    )

    tables.compact_table(warehouse, table="notes")
    assert (len(tables.list_folders(warehouse)), rows_of(warehouse.read("notes"))) == (
        1,
        expected,
    )


def test_concurrent_writes_to_different_tables_both_commit(spark, warehouse):
    with warehouse.release() as release:
        release.replace("first", make_notes_df((1, "a")))
        Warehouse(spark, warehouse.folder.path).publish(second=make_notes_df((2, "b")))

    assert sorted(warehouse.tables()) == ["first", "second"]


def test_concurrent_writes_to_same_table_fail_on_second_commit(spark, warehouse):
    with pytest.raises(WriteConflict, match="notes"), warehouse.release() as release:
        release.replace("notes", make_notes_df((1, "late")))
        Warehouse(spark, warehouse.folder.path).publish(
            notes=make_notes_df((1, "early"))
        )

    assert rows_of(warehouse.read("notes")) == [(1, "early")]


@pytest.mark.parametrize(
    "most_named, in_plan", [(2, "PushedFilters: [In(uid"), (1, "LeftSemi")]
)
def test_key_filter_uses_pushdown_for_few_keys_and_semi_join_for_many(
    warehouse, odd_folder, monkeypatch, most_named, in_plan
):
    monkeypatch.setattr(layout, "MOST_NAMED_KEYS", most_named)
    uids = [3, 3, -(2**33), None]
    filtered_df = KeyFilter(
        create_dataframe([(uid,) for uid in uids], "uid bigint"), "uid"
    ).rows_of(warehouse.read("ratings"))

    assert_same_rows(
        filtered_df, [row for row in read_rows(odd_folder, "ratings") if row[0] in uids]
    )
    assert in_plan in get_physical_plan(filtered_df)


def test_key_predicate_is_pushed_down_to_every_scan_of_upserted_table(warehouse):
    warehouse.publish(notes=make_notes_df((1, "a"), (2, "b")))
    upsert(warehouse, (1, "c"))
    upsert(warehouse, (3, "d"))

    plan = get_physical_plan(warehouse.read("notes").filter("key = 2"))
    assert plan.count("EqualTo(key,2)") == plan.count("FileScan") == 3


@pytest.mark.parametrize(
    "table, store", [("movies", "json"), ("similar_movies", "orc")]
)
def test_export_import_round_trip_preserves_rows(
    warehouse, odd_folder, tmp_path, table, store
):
    options = {"path": str(tmp_path / "store")}
    tables.export_table(warehouse, table=table, store=store, options=options)
    tables.import_table(warehouse, table=table, store=store, options=options)

    assert table in warehouse.tables()
    assert_same_rows(warehouse.read(table), read_rows(odd_folder, table))


def test_export_does_not_overwrite_existing_files(warehouse, tmp_path):
    existing_file = tmp_path / "precious.txt"
    existing_file.write_text("keep me")

    with pytest.raises(AnalysisException, match="already exists"):
        tables.export_table(
            warehouse, table="ratings", store="json", options={"Path": str(tmp_path)}
        )
    assert existing_file.exists()


def test_import_applies_column_mapping(warehouse, tmp_path):
    source_path = Path(tmp_path, "ratings.json")
    source_path.write_text(
        '{"_id": "x", "user": 1, "mid": 2, "score": 4, "timestamp": 5}\n'
    )
    column_mapping = {"uid": "user", "ts": "timestamp"}
    tables.import_table(
        warehouse,
        table="ratings",
        store="json",
        options={"path": str(source_path)},
        columns=column_mapping,
    )

    assert rows_of(warehouse.read("ratings")) == [(1, 2, 4.0, 5)]
