"""Corpus table readers and the document projection shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITE_SPACE = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITE_SPACE}]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id, text`` and any additional columns."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``doc_id`` and the 0/1 labels ``toxic`` and ``quality``, which cover a subset of the documents."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def is_held_out(n_folds: int) -> Column:
    """Deterministically flag one in ``n_folds`` documents as holdout by ``doc_id``. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(1)


def select_texts(docs: DataFrame, whole_rows: bool = False) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string.

    With ``whole_rows``, also include the input row as the struct ``document``, so its column names cannot
    collide with those an operator adds.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    passthrough_columns = [F.struct("*").alias("document")] if whole_rows else []
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        text.alias("text"),
        *passthrough_columns,
    )


def restore_rows_with_text(df: DataFrame, text: Column) -> DataFrame:
    """Expand the ``document`` struct with new text, updating ``n_chars`` if present. Null texts stay null."""
    updated = F.col("document").withField("text", text)
    document_schema = df.schema["document"].dataType
    if "n_chars" in document_schema.names:
        updated = updated.withField(
            "n_chars", F.length(text).cast(document_schema["n_chars"].dataType)
        )
    document = F.when(text != F.col("document.text"), updated).otherwise(
        F.col("document")
    )
    return df.select(F.inline(F.array(document)))
