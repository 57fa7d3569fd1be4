"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full
output of the previous stage. All stages except the last preserve the columns of ``docs``. Null text is treated as
empty, so the two deduplication stages keep at most one such document. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from matinee.llm import exact_dedup, near_dedup, packing, secret_scan, toxicity
from matinee.llm.command import run_command
from matinee.llm.documents import read_documents, read_labels
from matinee.llm.queries import END_ID, PACKING_VOCABULARY
from matinee.llm.vocabulary import load_vocabulary
from matinee.session import new_scratch_dir

# Limit the Arrow batch size to bound memory usage: the JVM and the Python worker each hold several copies of a
# batch, and workers from different stages share an executor.
ARROW_BATCH_SIZE_CONFIG = ("spark.sql.execution.arrow.maxBytesPerBatch", "8m")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the ``labels`` table and drop the documents it flags."""
    spark.conf.set(*ARROW_BATCH_SIZE_CONFIG)
    return toxicity.drop_toxic(docs, toxicity.train(docs, read_labels(spark, sf_dir)))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences and keeping the smallest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    spark.conf.set(*ARROW_BATCH_SIZE_CONFIG)
    return near_dedup.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every credential with a placeholder."""
    return secret_scan.redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each document piece with its token ids and position.

    Use ``packing.assemble_sequences`` to concatenate the pieces into sequences.
    """
    spark.conf.set(*ARROW_BATCH_SIZE_CONFIG)
    return packing.pack_pieces(
        packing.encode_document_pieces(
            docs, load_vocabulary(PACKING_VOCABULARY), END_ID
        )
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared scratch directory for the next stage."""
    docs = read_documents(spark, sf_dir)
    scratch_dir = new_scratch_dir(spark)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


if __name__ == "__main__":
    run_command(__doc__, [run])
