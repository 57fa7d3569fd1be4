"""Shared test helpers for running DuckDB reference queries, comparing rows and building small inputs."""

import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matinee import schemas

Rows = DataFrame | pa.Table | Iterable[Sequence]


def get_data_dir(scale: str) -> str:
    """Return the test data directory for a scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def to_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    """Convert rows to an Arrow table. ``schema`` is a DDL string or the name of an input table."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schemas.INPUT_SCHEMAS.get(schema, schema))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_dataframe(rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame in the active session, padding short rows with nulls."""
    return SparkSession.active().createDataFrame(to_arrow_table(rows, schema))


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write input tables to ``folder`` as Parquet and return its path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(to_arrow_table(rows, name), folder / f"{name}.parquet")
    return str(folder)


def read_rows(folder: str, name: str) -> list[tuple]:
    """Read the rows of an input table in their stored order."""
    return [
        tuple(row.values())
        for row in pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    ]


def get_features_by_id(df: DataFrame, id_column: str) -> dict[int, np.ndarray]:
    """Collect the ``features`` vectors into a dict keyed by ID."""
    return {
        row[id_column]: np.array(row["features"])
        for row in df.select(id_column, "features").collect()
    }


def rank_by_score(
    scores: Mapping[int, float], limit: int | None = None
) -> list[tuple[int, int, float]]:
    """Return ``(pos, mid, score)`` tuples by descending score, breaking ties by lowest movie ID."""
    ranked_mids = sorted(scores, key=lambda mid: (-round(scores[mid], 9), mid))[:limit]
    return [
        (pos, mid, float(scores[mid])) for pos, mid in enumerate(ranked_mids, start=1)
    ]


def cosine(left: np.ndarray, right: np.ndarray) -> float:
    """Return the cosine similarity of two non-zero vectors."""
    return float(left @ right / np.linalg.norm(left) / np.linalg.norm(right))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action, this is the final adaptive plan."""
    with redirect_stdout(StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


@contextmanager
def spark_settings(settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the configuration of the active session."""
    conf = SparkSession.active().conf
    original_settings = {name: conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            conf.set(name, value)


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run a DuckDB query with the input tables in ``folder`` registered as views."""
    with duckdb.connect() as connection:
        for name in schemas.INPUT_SCHEMAS:
            path = Path(folder) / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def rows_of(table: Rows) -> list[tuple]:
    """Return the rows as tuples, sorted by their values."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*(column.to_pylist() for column in table.columns))
    return sorted(map(tuple, table), key=_sort_key)


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that the rows match in any order, including duplicates, with a float tolerance of 1e-9."""
    if isinstance(expected, pa.Table):
        assert list(actual.schema.names) == expected.schema.names
    actual_rows = rows_of(actual)
    expected_rows = rows_of(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            row, expected_row
        ), f"{row} != {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(left, tuple | list) and isinstance(right, tuple | list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, dict) and isinstance(right, dict):
        return _is_close(list(left.values()), list(right.values()))
    return left == right


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with exact values first, so floating-point error does not affect the order."""
    exact_values = [
        repr(value) for value in row if not isinstance(value, float | list | dict)
    ]
    return exact_values, [round(value, 6) for value in row if isinstance(value, float)]
