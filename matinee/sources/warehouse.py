"""A folder of named Parquet tables with atomic commits.

Jobs never overwrite existing files. Each write goes to a new folder, and a small commit file then
lists the folders that make up every table. As a result, a failed job leaves the previous versions
readable, multi-table commits are atomic, and a job can replace a table it is reading.

Appends and upserts write only the changed rows, which are merged with the base data on read. Any
number of jobs can share a warehouse. If two write the same table concurrently, the later commit fails.
"""

import json
import logging
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matinee import schemas
from matinee.session import new_scratch_dir
from matinee.sources.files import Folder

log = logging.getLogger(__name__)

# This many change folders at the same compaction level are compacted into one, which keeps streaming
# tables at a few dozen folders without ever rewriting the base data.
FOLDERS_PER_MERGE = 8

CONCURRENT_WRITES = 8

VERSION_COLUMN = "_version"

Mark = float | str | None


class WriteConflict(RuntimeError):
    """Another job committed a table while this one was writing it. Nothing was published."""


@dataclass(frozen=True)
class Table:
    """A table snapshot: the base folder ``stored``, followed by ``changes`` as (folder, compaction level)."""

    schema: str
    stored: str | None = None
    changes: list[tuple[str, int]] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    version: int = 0

    @property
    def folders(self) -> list[str]:
        """All data folders of the table."""
        return [
            path for path in (self.stored, *(path for path, _ in self.changes)) if path
        ]

    def rows(self, spark: SparkSession) -> DataFrame:
        """Read the current rows. In a keyed table, a changed row replaces all base rows with the same key."""
        base_df = (
            spark.read.schema(self.schema).parquet(self.stored) if self.stored else None
        )
        if not self.changes:
            return base_df
        changes_df = self.changed_rows(spark, self.changes).drop(VERSION_COLUMN)
        if base_df is None:
            return changes_df
        if self.key:
            base_df = base_df.join(
                self._all_versions(spark, self.changes), self.key, "left_anti"
            )
        return changes_df.unionByName(base_df)

    def changed_rows(
        self, spark: SparkSession, changes: Sequence[tuple[str, int]]
    ) -> DataFrame:
        """Read the given change folders. In a keyed table, keep only the latest row per key."""
        df = self._all_versions(spark, changes)
        if not self.key or len(changes) == 1:
            return df
        latest_first = Window.partitionBy(*self.key).orderBy(F.desc(VERSION_COLUMN))
        return (
            df.withColumn("_age", F.row_number().over(latest_first))
            .filter("_age = 1")
            .drop("_age")
        )

    def _all_versions(
        self, spark: SparkSession, changes: Sequence[tuple[str, int]]
    ) -> DataFrame:
        return spark.read.schema(f"{self.schema}, {VERSION_COLUMN} bigint").parquet(
            *(path for path, _ in changes)
        )


class Warehouse:
    """The tables in one folder, falling back to read-only ``inputs`` for missing tables.

    Any of the folders may also contain input tables as plain ``<name>.parquet`` files or folders.
    """

    def __init__(self, spark: SparkSession, folder: str, inputs: Sequence[str] = ()):
        self.spark = spark
        self.folder = Folder(spark, folder)
        self._inputs = [Warehouse(spark, path) for path in inputs]
        self._commit = {"number": 0, "tables": {}, "marks": {}}

    @classmethod
    def scratch(cls, spark: SparkSession, *inputs: str) -> "Warehouse":
        """Create an empty warehouse in the session's shared scratch folder."""
        return cls(spark, new_scratch_dir(spark), inputs)

    def tables(self) -> dict[str, Table]:
        """Return the latest version of every table committed to this warehouse."""
        return {
            name: Table(**entry)
            for name, entry in self._latest_commit()["tables"].items()
        }

    def find(self, name: str) -> Table | None:
        """Return the latest version of a table, or None if it is in neither this folder nor the inputs."""
        if table := self.tables().get(name):
            return table
        if name in schemas.INPUT_SCHEMAS and self.folder.holds(f"{name}.parquet"):
            return Table(
                schemas.INPUT_SCHEMAS[name], stored=self.folder / f"{name}.parquet"
            )
        return next(
            (table for source in self._inputs if (table := source.find(name))), None
        )

    def table(self, name: str) -> Table:
        """Return the latest version of a table, raising LookupError if it does not exist."""
        if table := self.find(name):
            return table
        raise LookupError(f"no table {name!r} in {self.folder.path} or its inputs")

    def read(self, name: str, or_empty: str | None = None) -> DataFrame:
        """Read a table. If it does not exist and ``or_empty`` gives a schema, return an empty DataFrame."""
        if or_empty is not None and self.find(name) is None:
            return self.spark.createDataFrame([], or_empty).limit(0)
        return self.table(name).rows(self.spark)

    def unrecorded(self, record: str, events: DataFrame, id_column: str) -> DataFrame:
        """Return the ``events`` whose id is not yet in the table ``record``."""
        if self.find(record) is None:
            return events
        # Ids increase over time, so a range filter skips all but the latest files.
        min_id, max_id = events.agg(F.min(id_column), F.max(id_column)).first()
        return events.join(
            self.read(record).filter(F.col(id_column).between(min_id, max_id)),
            id_column,
            "left_anti",
        )

    def create_views(self) -> None:
        """Register the current version of every table as a temporary view of the same name."""
        for source in reversed(self._inputs):
            source.create_views()
        for name in {*schemas.INPUT_SCHEMAS, *self.tables()}:
            if table := self.find(name):
                table.rows(self.spark).createOrReplaceTempView(name)

    def mark(self, name: str) -> Mark:
        """Return the last committed value of the named progress marker."""
        return self._latest_commit()["marks"].get(name)

    @contextmanager
    def release(self) -> Iterator["Release"]:
        """Open a transaction whose writes are committed atomically if the block exits without an error."""
        snapshot = self._latest_commit()["tables"]
        with ThreadPoolExecutor(CONCURRENT_WRITES) as thread_pool:
            release = Release(self, thread_pool)
            yield release
            tables = {
                name: asdict(self._merge_changes(name, write.result()))
                for name, write in release.writes.items()
            }
        while True:
            latest = self._latest_commit()
            if conflicts := [
                name
                for name in tables
                if latest["tables"].get(name) != snapshot.get(name)
            ]:
                raise WriteConflict(
                    f"another job has changed {conflicts} in the meantime"
                )
            commit = {
                "number": latest["number"] + 1,
                "tables": latest["tables"] | tables,
                "marks": latest["marks"] | release.marks,
            }
            if self.folder.create_text(
                _commit_file(commit["number"]), json.dumps(commit, indent=1)
            ):
                self._commit = commit
                log.info(
                    "commit %d in %s: %s",
                    commit["number"],
                    self.folder.path,
                    sorted(tables),
                )
                return

    def publish(self, **tables: DataFrame) -> None:
        """Atomically replace the named tables."""
        with self.release() as release:
            for name, df in tables.items():
                release.replace(name, df)

    def write_folder(self, name: str, df: DataFrame) -> str:
        """Write ``df`` to a new data folder of a table. It is invisible to readers until a commit references it."""
        path = self.folder / f"{name}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return path

    def _merge_changes(self, name: str, table: Table) -> Table:
        recent = table.changes[-FOLDERS_PER_MERGE:]
        if len(recent) < FOLDERS_PER_MERGE or recent[0][1] != recent[-1][1]:
            return table
        df = table.changed_rows(self.spark, recent)
        compacted_path = self.write_folder(
            name, df.sortWithinPartitions(*table.key) if table.key else df
        )
        changes = [
            *table.changes[:-FOLDERS_PER_MERGE],
            (compacted_path, recent[0][1] + 1),
        ]
        return self._merge_changes(name, replace(table, changes=changes))

    def _latest_commit(self) -> dict:
        # Commit numbers are contiguous, so an exponential search finds the latest without listing them all.
        commit = self._commit
        number, step = commit["number"], 1
        while step:
            if self.folder.holds(_commit_file(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        if number != commit["number"]:
            commit = self._commit = json.loads(
                self.folder.read_text(_commit_file(number))
            )
        return commit


class Release:
    """A transaction whose writes become visible together. Writes run concurrently, one per table."""

    def __init__(self, warehouse: Warehouse, thread_pool: ThreadPoolExecutor):
        self.warehouse = warehouse
        self.writes: dict[str, Future[Table]] = {}
        self.marks: dict[str, Mark] = {}
        self._writers = thread_pool

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        previous = self.warehouse.find(name)
        table = Table(
            df.schema.toDDL(), version=previous.version + 1 if previous else 1
        )
        self._start(
            name, lambda: replace(table, stored=self.warehouse.write_folder(name, df))
        )

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows. New columns read as null for existing rows."""
        self._change(name, df, key=[])

    def append_new(self, name: str, events: DataFrame, id_column: str) -> DataFrame:
        """Append and return the ``events`` whose id is not yet in the table, so each is applied only once."""
        self.append(
            name,
            self.warehouse.unrecorded(name, events, id_column).sortWithinPartitions(
                id_column
            ),
        )
        return self.changed(name)

    def upsert(self, name: str, df: DataFrame, key: Sequence[str]) -> None:
        """Insert or replace rows. ``df`` must be unique on ``key``."""
        self._change(name, df.sortWithinPartitions(*key), list(key))

    def pin(self, name: str, source: str) -> DataFrame:
        """Register a zero-copy snapshot of the current version of ``source`` as ``name`` and return its rows."""
        table = self.warehouse.table(source)
        self._start(name, lambda: table)
        return table.rows(self.warehouse.spark)

    def read(self, name: str) -> DataFrame:
        """Read all rows of a table written in this transaction, as they will be after the commit."""
        return self.writes[name].result().rows(self.warehouse.spark)

    def changed(self, name: str) -> DataFrame:
        """Read back only the rows that this transaction appended or upserted, without recomputing them."""
        table = self.writes[name].result()
        return table.changed_rows(self.warehouse.spark, table.changes[-1:]).drop(
            VERSION_COLUMN
        )

    def _change(self, name: str, df: DataFrame, key: list[str]) -> None:
        schema = df.schema.toDDL()
        table = self.warehouse.find(name) or Table(schema)
        if table.changes and table.key != key:
            raise ValueError(f"table {name!r} is changed by key {table.key}, not {key}")
        if missing := set(StructType.fromDDL(table.schema).names) - set(df.columns):
            raise ValueError(
                f"the rows for table {name!r} lack its columns {sorted(missing)}"
            )

        def write_changes() -> Table:
            version = table.version + 1
            path = self.warehouse.write_folder(
                name, df.withColumn(VERSION_COLUMN, F.lit(version).cast("bigint"))
            )
            return Table(
                schema, table.stored, [*table.changes, (path, 0)], key, version
            )

        self._start(name, write_changes)

    def _start(self, name: str, write_fn: Callable[[], Table]) -> None:
        if name in self.writes:
            raise ValueError(f"table {name!r} is already written in this release")
        self.writes[name] = self._writers.submit(
            inheritable_thread_target(self.warehouse.spark)(write_fn)
        )


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read the named tables from a warehouse folder, in the order given."""
    warehouse = Warehouse(spark, folder)
    return [warehouse.read(name) for name in names]


def _commit_file(number: int) -> str:
    return f"_commits/{number:012d}.json"
