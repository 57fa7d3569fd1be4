"""Score toxicity with a factorization machine over hashed terms.

Terms are lowercased words and their byte prefixes, so inflected forms share the features of their stem. Spark
counts terms in the labelled documents and selects the most informative ones. The model is trained on the resulting
sparse feature vectors and then scores full texts within their partitions, without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.kernels.arrays import flatten, offsets_to_row_indices, run_offsets
from matinee.llm.buffers import (
    Texts,
    nth_random,
    sliding_uint64,
    keep_leading_bytes,
    slice_batches,
)
from matinee.llm.documents import select_texts
from matinee.llm.factorization import (
    Examples,
    FactorizationMachine,
    TrainingConfig,
    fit,
)
from matinee.llm.shards import to_list_array, flatten_lists
from matinee.session import checkpoint

THRESHOLD = 0.7
STEM_BYTES = (4, 5, 6, 7, 8)
TERM_BITS = 40
SLICE_BYTES = 1 << 21
# Down-weight terms in long texts, where they occur by chance. Texts much shorter than this get about the same weight.
SHORT_TEXT_WORDS = 100
# Critical value of the G-test of independence at p = 0.001.
G_TEST_CRITICAL_VALUE = 10.83

# Non-ASCII punctuation, symbols and whitespace.
NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
IS_WORD_BYTE = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])


@dataclass(frozen=True)
class ToxicityModel:
    """The selected term hashes and the factorization machine that uses them as features."""

    terms: np.ndarray
    machine: FactorizationMachine

    def score(self, text: Column) -> Column:
        """Return the probability that the text is toxic. Null is scored as an empty string."""

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            slices = slice_batches(
                [pa.record_batch({"text": texts.fill_null("")})], SLICE_BYTES
            )
            scores = [
                self.machine.predict(_build_examples(batch["text"], self.terms))
                for batch in slices
            ]
            return pa.chunked_array(scores, pa.float64()).combine_chunks()

        return toxicity(text)


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 100_000,
    max_terms: int = 2048,
    fitting: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train on the documents whose ``toxic`` value in ``labels`` is 0 or 1; other labels are ignored.

    A document with multiple labels is toxic if any of them is 1, and rows with the same id yield one example. If
    more than ``max_examples`` documents are labelled, that many are sampled by id hash. Together with ``max_terms``,
    this bounds the size of the label broadcast and the memory used for training. Without labels, all texts score 0.5.
    """
    valid_labels = (
        labels.filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    hash_order = (F.xxhash64("doc_id"), "doc_id")
    matched_labels = valid_labels.join(
        select_texts(docs).select("doc_id").distinct(), "doc_id"
    )
    sampled_labels = checkpoint(matched_labels.orderBy(*hash_order).limit(max_examples))
    labelled = select_texts(docs).join(F.broadcast(sampled_labels), "doc_id")

    n_docs, n_toxic = labelled.agg(
        F.count("*"), F.count_if(F.col("toxic") == 1)
    ).first()
    term_counts = labelled.mapInArrow(
        _count_terms, "term bigint, docs bigint, toxic bigint"
    ).groupBy("term")
    term_scores = term_counts.agg(
        _g_statistic(F.sum("docs"), F.sum("toxic"), n_docs, n_toxic).alias("g")
    )
    term_scores = (
        term_scores.filter(F.col("g") >= G_TEST_CRITICAL_VALUE)
        .orderBy(F.desc("g"), "term")
        .limit(max_terms)
        .toArrow()
    )
    terms = term_scores["term"].to_numpy()

    schema = "doc_id bigint, toxic int, features array<int>, values array<float>"
    grouped = labelled.mapInArrow(
        partial(_build_example_batches, terms), schema
    ).groupBy("doc_id", "toxic")
    sample = grouped.agg(F.max(F.struct("features", "values")).alias("row")).select(
        "doc_id", "toxic", "row.*"
    )
    sample = sample.toArrow().sort_by("doc_id")
    examples = Examples(
        flatten(sample["features"])[1],
        flatten_lists(sample["features"]),
        flatten_lists(sample["values"]),
    )
    g_scores = term_scores["g"].to_numpy()
    return ToxicityModel(
        terms,
        fit(
            examples,
            sample["toxic"].to_numpy(),
            g_scores / g_scores.max(initial=1),
            fitting,
        ),
    )


def score_documents(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= threshold``, else 0) for each document."""
    scored = select_texts(docs).select(
        "doc_id", model.score(F.col("text")).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return docs.filter(model.score(F.col("text")) < threshold)


def _g_statistic(
    doc_freq: Column, toxic_freq: Column, n_docs: int, n_toxic: int
) -> Column:
    """Compute the G statistic (twice the log-likelihood ratio) for independence between a term and the label."""

    def sum_x_log_x(*counts: Column | int) -> Column:
        return sum(
            count * F.log(F.greatest(F.lit(count), F.lit(1))) for count in counts
        )

    cell_sum = sum_x_log_x(
        toxic_freq,
        doc_freq - toxic_freq,
        n_toxic - toxic_freq,
        n_docs - n_toxic - doc_freq + toxic_freq,
    )
    return 2 * (
        cell_sum
        - sum_x_log_x(doc_freq, n_docs - doc_freq, n_toxic, n_docs - n_toxic)
        + sum_x_log_x(n_docs)
    )


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and hash of each term occurrence, and the word count of each text."""
    content = Texts.of(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), NON_ASCII_SEPARATOR_PATTERN, " "
        )
    )
    words = content.words(IS_WORD_BYTE[content.data])
    row_indices = offsets_to_row_indices(words.offsets)
    lengths = words.ends - words.starts
    prefixes = sliding_uint64(content.data)[words.starts]
    occurrences = [(row_indices, words.fingerprints())]
    for length in STEM_BYTES:
        eligible = np.flatnonzero(lengths >= length)
        row_indices = row_indices[eligible]
        lengths = lengths[eligible]
        prefixes = prefixes[eligible]
        occurrences.append(
            (row_indices, nth_random(keep_leading_bytes(prefixes, length), length))
        )
    row_indices, hashes = map(np.concatenate, zip(*occurrences))
    return (
        row_indices,
        (hashes >> np.uint64(64 - TERM_BITS)).view(np.int64),
        np.diff(words.offsets),
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's total and toxic document frequency per batch slice."""
    for batch in slice_batches(batches, SLICE_BYTES):
        row_indices, terms, _ = _extract_terms(batch["text"])
        pairs = np.sort(terms * len(batch) + row_indices)
        terms, row_indices = np.divmod(pairs[run_offsets(pairs)[:-1]], len(batch))
        offsets = run_offsets(terms)
        toxic_freq = np.add.reduceat(
            batch["toxic"].to_numpy()[row_indices], offsets[:-1], dtype=np.int64
        )
        yield pa.record_batch(
            {"term": terms[offsets[:-1]], "docs": np.diff(offsets), "toxic": toxic_freq}
        )


def _build_examples(texts: pa.Array, selected_terms: np.ndarray) -> Examples:
    row_indices, terms, n_words = _extract_terms(texts)
    features = pc.index_in(terms, value_set=pa.array(selected_terms))
    is_selected = features.is_valid().to_numpy(zero_copy_only=False)
    pairs = np.sort(row_indices[is_selected] << 32 | features.drop_null().to_numpy())
    pair_offsets = run_offsets(pairs)
    row_indices, features = np.divmod(pairs[pair_offsets[:-1]], 1 << 32)
    values = (
        np.sqrt(np.diff(pair_offsets))
        * (1 + n_words[row_indices] / SHORT_TEXT_WORDS) ** -0.5
    )
    offsets = np.searchsorted(row_indices, np.arange(len(n_words) + 1))
    return Examples(offsets, features.astype(np.int32), values.astype(np.float32))


def _build_example_batches(
    terms: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, SLICE_BYTES):
        examples = _build_examples(batch["text"], terms)
        features, values = (
            to_list_array(examples.offsets, array)
            for array in (examples.features, examples.values)
        )
        yield batch.select(["doc_id", "toxic"]).append_column(
            "features", features
        ).append_column("values", values)
