"""Tests for the command-line interface."""

import pytest

from matinee import cli
from matinee.queries import statistics_sql, streams_sql
from matinee.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    create_dataframe,
    rows_of,
    run_sql,
    write_tables,
)


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name, settings: spark)


def parse(line):
    return cli.build_parser().parse_args(line.split())


@pytest.mark.parametrize(
    "command", [*cli.BATCH_JOBS, *cli.STREAMING_JOBS, "query", "sql"]
)
def test_every_command_prints_help(capsys, command):
    with pytest.raises(SystemExit, match="0"):
        parse(f"{command} --help")
    assert "--input" in capsys.readouterr().out


def test_options_use_job_types_and_defaults():
    tune_args = parse("tune --warehouse w --ranks 4 8 --regs 0.5 --random-split")
    assert (
        tune_args.ranks,
        tune_args.regs,
        tune_args.random_split,
        tune_args.iterations,
    ) == ([4, 8], [0.5], True, 5)
    assert parse("offline --warehouse w --neighbor-limit none").neighbor_limit is None
    export_args = parse(
        "export-table --warehouse w --table t --store json --options path=a=b compression=gzip"
    )
    assert export_args.options == {"path": "a=b", "compression": "gzip"}
    assert parse("train --warehouse w --conf a=1 --conf b=2").conf == {
        "a": "1",
        "b": "2",
    }


@pytest.mark.parametrize(
    "line",
    ["statistics", "full-refresh --warehouse w", "train --warehouse w --rank many"],
)
def test_rejects_missing_or_invalid_options(line):
    with pytest.raises(SystemExit, match="2"):
        parse(line)


def test_batch_job_applies_options_and_publishes_tables(warehouse, odd_folder):
    cli.main(
        [
            "statistics",
            "--warehouse",
            warehouse.folder.path,
            "--input",
            odd_folder,
            "--genre-list-length",
            "2",
        ]
    )

    assert sorted(warehouse.tables()) == [
        "genre_top",
        "mean_scores",
        "monthly_counts",
        "rating_counts",
    ]
    assert max(len(movies) for _, movies in rows_of(warehouse.read("genre_top"))) == 2


def test_streaming_job_processes_input_once_across_restarts(
    spark, odd_folder, tmp_path
):
    path_args = [
        "--warehouse",
        tmp_path / "w",
        "--feed",
        f"{odd_folder}/server_log.parquet",
        "--to",
        tmp_path / "out",
    ]
    for _ in range(2):
        cli.main(["log-filter", *map(str, path_args)])

    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")),
        run_sql(odd_folder, streams_sql.LOG_FILTER_JOB),
    )


def test_query_command_writes_results(spark, odd_folder, tmp_path):
    output = str(tmp_path / "out")
    cli.main(["query", "genre_top_lists", "--input", odd_folder, "--output", output])
    assert_same_rows(
        spark.read.parquet(output), run_sql(odd_folder, statistics_sql.GENRE_TOP_LISTS)
    )


def test_sql_command_reads_published_and_input_tables(spark, tmp_path, capsys):
    folder = write_tables(tmp_path, movies=[(1, "First"), (2, "Second")])
    Warehouse(spark, folder).publish(picks=create_dataframe([(2,)], "mid bigint"))
    cli.main(
        ["sql", "SELECT title FROM movies JOIN picks USING (mid)", "--input", folder]
    )

    stdout = capsys.readouterr().out
    assert "Second" in stdout and "First" not in stdout
