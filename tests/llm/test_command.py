"""Test the command-line interface for corpus reports."""

import pytest

from matinee.llm import queries, queries_sql
from matinee.llm.command import run_command
from tests.llm.corpus import run_sql
from tests.support import assert_same_rows, spark_settings


def test_writes_named_report_and_rejects_unknown_name(spark, sample_folder, tmp_path):
    arguments = ["--input", sample_folder, "--output", str(tmp_path / "rows")]
    with spark_settings({"spark.sql.session.timeZone": "UTC"}):
        run_command("", queries.REPORTS, ["exact_copies", *arguments])
    assert_same_rows(
        spark.read.parquet(arguments[-1]),
        run_sql(sample_folder, queries_sql.EXACT_DUPLICATES_SQL),
    )
    with pytest.raises(SystemExit):
        run_command("", queries.REPORTS, ["unknown", *arguments])
