"""Reports that run each operator over the ``documents`` table. Each takes ``(spark, data_dir)`` and returns flat rows.

Texts and token ids in an operator's output are replaced with digests so that runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.llm import (
    bpe,
    exact_dedup,
    lm_scoring,
    near_dedup,
    packing,
    quality,
    secret_scan,
    substring_dedup,
    suffix_dedup,
    toxicity,
)
from matinee.llm.documents import is_held_out, read_documents, read_labels
from matinee.llm.vocabulary import load_vocabulary

PACKING_VOCABULARY = "byte_bpe_50k.json"
END_ID = 2
MULTILINGUAL_VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the size of its exact-duplicate group and the document kept from that group."""
    return exact_dedup.find_copies(read_documents(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence and offset of each document piece after packing into 1,024-token sequences."""
    pieces = packing.encode_document_pieces(
        read_documents(spark, data_dir), load_vocabulary(PACKING_VOCABULARY), END_ID
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    return bpe.encode_and_decode(
        read_documents(spark, data_dir), load_vocabulary(MULTILINGUAL_VOCABULARY)
    ).select(
        "doc_id",
        F.size("id_list").cast("bigint").alias("n_tokens"),
        _sha256(F.array_join(F.col("id_list").cast("array<string>"), ",")).alias(
            "ids_sha256"
        ),
        _sha256("decoded").alias("decoded_sha256"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document removal statistics after keeping only the first occurrence of each 100-byte substring."""
    return suffix_dedup.remove_repeated_bytes(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("bigint").alias("n_spans"),
        _sha256("kept").alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under language models trained on four fifths of the corpus."""
    return lm_scoring.score_documents(
        read_documents(spark, data_dir), held_out=is_held_out(5)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class, using five-word shingles and a similarity threshold of 0.8."""
    return near_dedup.find_near_duplicates(read_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score from a model trained on labels for at most two thirds of the documents."""
    docs = read_documents(spark, data_dir)
    held_out = is_held_out(3)
    model = toxicity.train(docs, read_labels(spark, data_dir).filter(~held_out))
    return toxicity.score_documents(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document removal statistics after removing every 35-word passage that occurs more than once."""
    deduplicated = substring_dedup.remove_repeated_passages(
        read_documents(spark, data_dir)
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", _sha256("text").alias("kept_sha256")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, filter decision and counts of removed lines."""
    return quality.assess_quality(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        *(f"n_{violation}_lines" for violation in quality.LINE_VIOLATIONS),
        "lost_chars",
        _sha256("clean_text").alias("clean_sha256"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of the pattern-matched spans, and all spans as a string."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def count_spans(kind: str) -> Column:
        return F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return secret_scan.find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, secret_scan.PATTERN_KINDS),
        _sha256(format_spans(filter_spans(*secret_scan.PATTERN_KINDS))).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
        count_spans("random"),
    )


def _sha256(value: Column | str) -> Column:
    return F.sha2(value, 256)


REPORTS = (
    exact_copies,
    near_duplicates,
    repeated_bytes,
    repeated_passages,
    quality_verdicts,
    secret_findings,
    toxicity_scores,
    language_model_scores,
    token_round_trip,
    packed_pieces,
)
