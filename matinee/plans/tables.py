"""Jobs for table maintenance and for copying tables between the warehouse and external stores.

``store`` can be any data source with a Spark connector, such as a file format, a document
database or a search engine. ``options`` are passed to the connector unchanged.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql.types import StructField, StructType

from matinee import schemas
from matinee.plans.layouts import replace_rows
from matinee.plans.offline import MODEL_THRESHOLD
from matinee.sources.layout import cluster_by
from matinee.sources.warehouse import Warehouse


def export_table(
    warehouse: Warehouse, *, table: str, store: str, options: Mapping[str, str]
) -> None:
    """Export a table to an external store, such as the site's serving database.

    Database collections are overwritten. Files are written to the ``path`` option, which must not already exist.
    """
    mode = "errorifexists" if "path" in map(str.lower, options) else "overwrite"
    warehouse.read(table).write.format(store).options(**options).mode(mode).save()


def import_table(
    warehouse: Warehouse,
    *,
    table: str,
    store: str,
    options: Mapping[str, str],
    columns: Mapping[str, str] | None = None,
) -> None:
    """Overwrite an input table from an external store, reading with the table's predefined schema.

    ``columns`` maps warehouse column names to source column names where they differ, e.g. ``ts=timestamp``.
    """
    schema = StructType.fromDDL(schemas.INPUT_SCHEMAS[table])
    column_mapping = columns or {}
    if unknown_columns := sorted(set(column_mapping) - set(schema.names)):
        raise ValueError(f"table {table!r} has no columns {unknown_columns}")
    source_schema = StructType(
        [
            StructField(column_mapping.get(field.name, field.name), field.dataType)
            for field in schema
        ]
    )
    df = (
        warehouse.spark.read.format(store)
        .options(**options)
        .schema(source_schema)
        .load()
    )
    with warehouse.release() as release:
        replace_rows(release, table, df.toDF(*schema.names))
        if table == "similar_movies":
            release.marks[MODEL_THRESHOLD] = None


def compact_table(
    warehouse: Warehouse, *, table: str, sort_by: Sequence[str] | None = None
) -> None:
    """Compact a table by merging in its appends and upserts, sorting by ``sort_by`` or else the table's key."""
    current_table = warehouse.table(table)
    df = current_table.rows(warehouse.spark)
    sort_columns = sort_by or current_table.key
    warehouse.publish(**{table: cluster_by(df, *sort_columns) if sort_columns else df})


def list_folders(warehouse: Warehouse) -> list[str]:
    """List the directories referenced by the current tables. All others hold old versions and can be expired."""
    return sorted(
        {folder for table in warehouse.tables().values() for folder in table.folders}
    )
