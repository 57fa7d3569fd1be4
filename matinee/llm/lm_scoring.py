"""Score documents with a byte-level context-tree model trained on the same corpus, plus a unigram baseline.

Each shard counts its distinct n-grams and words and shuffles them to hash buckets. The model is trained on the
aggregated n-gram counts, each bucket replies with code lengths and word counts, and the shard sums them per
document. Both the model and the vocabulary stay distributed throughout.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.kernels.arrays import flatten
from matinee.llm.buffers import Texts, Words, sliding_uint64, segment_sums, window_fits
from matinee.llm.context_tree import compute_code_lengths
from matinee.llm.documents import select_texts
from matinee.llm.ordering import sort_records
from matinee.llm.shards import (
    MESSAGE_SCHEMA,
    Shards,
    PartitionSizes,
    flatten_lists,
    apply_per_bucket,
    build_messages,
    flatten_replies,
    build_replies,
    shard_texts,
)
from matinee.session import checkpoint

# Words never contain a newline, so it can serve as both the end-of-text marker and the initial context padding.
END_MARKER = b"\n"
SMOOTHING = 0.5
DISTINCT_KEYS_PER_BYTE = 0.1
# N-grams are bucketed by their value modulo this prime, which Spark and NumPy compute identically.
GRAM_PRIME = 2_147_483_629

DOC_TOTALS_SCHEMA = "doc_id bigint, held_out boolean, n_words bigint, n_known bigint, log_counts double, n_bytes bigint, bits double"


def score_documents(
    docs: DataFrame,
    held_out: Column | None = None,
    depth: int = 5,
    sizes: PartitionSizes = PartitionSizes(shard_bytes=1 << 23),
) -> DataFrame:
    """Return ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte`` per document.

    Both models are trained on the rows where ``held_out``, an expression over ``doc_id``, is false or null.
    Duplicate rows are counted every time. Each text is tokenised into ASCII-lowercased words followed by one end
    token, so a null or empty text consists of the end token only.

    ``score`` is the log10 probability of the space-joined words and the end marker under context-tree weighting
    with ``depth`` bytes of context. ``base_score`` is the log10 probability under a unigram model with add-0.5
    smoothing over the vocabulary and one unknown token. ``n_known`` counts the document's tokens that were seen in
    training, and ``train_tokens`` counts all training tokens. With no training data, each byte costs eight bits.
    """
    is_held_out = (
        F.lit(False) if held_out is None else F.coalesce(held_out, F.lit(False))
    )
    corpus = shard_texts(
        select_texts(docs).withColumn("held_out", is_held_out), sizes.shard_bytes
    )
    reader = _Reader(depth, corpus.buckets(DISTINCT_KEYS_PER_BYTE, sizes))

    word_requests = corpus.each(
        reader.count_words, f"{MESSAGE_SCHEMA}, keys array<binary>, counts array<int>"
    )
    word_counts = checkpoint(
        apply_per_bucket(
            word_requests,
            _resolve_word_counts,
            f"{MESSAGE_SCHEMA}, reply array<bigint>, n_words bigint, n_distinct bigint",
        ),
        free_shuffles=True,
    )
    n_words, n_distinct = (
        total or 0
        for total in word_counts.agg(F.sum("n_words"), F.sum("n_distinct")).first()
    )
    n_end_tokens = corpus.rows.filter(~F.col("held_out")).count()
    end_in_vocab = int(n_end_tokens > 0)
    log_normaliser = np.log10(
        n_words + n_end_tokens + SMOOTHING * (n_distinct + end_in_vocab + 1)
    )

    replies = word_counts.drop("n_words", "n_distinct").unionByName(
        _compute_gram_costs(corpus, reader), allowMissingColumns=True
    )
    n_tokens = F.col("n_words") + 1
    return corpus.each_with(replies, reader.add_up, DOC_TOTALS_SCHEMA).select(
        "doc_id",
        "held_out",
        n_tokens.alias("n_tokens"),
        (F.col("n_known") + end_in_vocab).alias("n_known"),
        F.lit(n_words + n_end_tokens).cast("bigint").alias("train_tokens"),
        (
            F.col("log_counts")
            + float(np.log10(n_end_tokens + SMOOTHING))
            - n_tokens * float(log_normaliser)
        ).alias("base_score"),
        (F.col("bits") * -float(np.log10(2))).alias("score"),
        (F.col("bits") / F.col("n_bytes")).alias("bits_per_byte"),
    )


def _compute_gram_costs(corpus: Shards, reader: "_Reader") -> DataFrame:
    """Return the code length (``bits``) of each n-gram a shard requested. Training and lookup share one shuffle."""
    requests = corpus.each(
        reader.count_grams, f"{MESSAGE_SCHEMA}, keys array<bigint>, counts array<int>"
    )
    model = compute_code_lengths(
        apply_per_bucket(requests, _sum_grams, "gram bigint, count bigint"),
        reader.depth,
        reader.buckets,
    )
    gram_costs = model.withColumn("bucket", F.col("gram") % GRAM_PRIME % reader.buckets)
    cogrouped = requests.groupBy("bucket").cogroup(gram_costs.groupBy("bucket"))
    return cogrouped.applyInArrow(
        _lookup_gram_costs, f"{MESSAGE_SCHEMA}, bits array<float>"
    )


@dataclass(frozen=True)
class _Occurrences:
    """A dictionary-encoded shard: its distinct keys, their sort order by bucket, and each text's key indices."""

    keys: pa.Array
    buckets: np.ndarray
    order: np.ndarray
    numbers: np.ndarray
    offsets: np.ndarray

    def send(self, shard: pa.Table) -> pa.Table:
        train_mask = np.repeat(~shard["held_out"].to_numpy(), np.diff(self.offsets))
        counts = np.zeros(len(self.keys), np.int32)
        np.add.at(counts, self.numbers[train_mask], np.int32(1))
        return build_messages(
            shard,
            self.buckets[self.order],
            keys=self.keys.take(self.order),
            counts=counts[self.order],
        )

    def sums(self, replies: np.ndarray) -> np.ndarray:
        values = np.empty_like(replies)
        values[self.order] = replies
        return segment_sums(values[self.numbers], self.offsets)


@dataclass(frozen=True)
class _Reader:
    depth: int
    buckets: int

    def count_words(self, shard: pa.Table) -> pa.Table:
        return self._words(_tokenise(shard)).send(shard)

    def count_grams(self, shard: pa.Table) -> pa.Table:
        return self._grams(_tokenise(shard)).send(shard)

    def add_up(self, shard: pa.Table, replies: pa.Table) -> pa.Table:
        tokens = _tokenise(shard)
        counts = flatten_replies(replies)
        words = self._words(tokens)
        grams = self._grams(tokens)
        return pa.table(
            {
                "doc_id": shard["doc_id"],
                "held_out": shard["held_out"],
                "n_words": np.diff(words.offsets),
                "n_known": words.sums(counts > 0),
                "log_counts": words.sums(np.log10(counts + SMOOTHING)),
                "n_bytes": np.diff(grams.offsets),
                "bits": grams.sums(flatten_lists(replies.sort_by("bucket")["bits"])),
            }
        )

    def _words(self, tokens: pa.ListArray) -> _Occurrences:
        words, offsets = flatten(tokens)
        encoded = words.dictionary_encode()
        distinct = Texts.of(encoded.dictionary)
        hashes = Words(
            distinct.data, distinct.offsets[:-1], distinct.offsets[1:], distinct.offsets
        ).fingerprints()
        return _build_occurrences(encoded, hashes % np.uint64(self.buckets), offsets)

    def _grams(self, tokens: pa.ListArray) -> _Occurrences:
        padded = Texts.of(
            pc.binary_join_element_wise(
                END_MARKER * self.depth, pc.binary_join(tokens, b" "), END_MARKER, b""
            )
        )
        grams = sliding_uint64(padded.data)[
            window_fits(padded.offsets, self.depth + 1)
        ].view(np.int64)
        grams &= (1 << 8 * (self.depth + 1)) - 1
        encoded = pa.array(grams).dictionary_encode()
        offsets = padded.offsets - self.depth * np.arange(len(padded.offsets))
        return _build_occurrences(
            encoded, encoded.dictionary.to_numpy() % GRAM_PRIME % self.buckets, offsets
        )


def _tokenise(shard: pa.Table) -> pa.ListArray:
    return Texts.of(pc.ascii_lower(shard["text"])).words().to_arrow()


def _build_occurrences(
    encoded: pa.DictionaryArray, buckets: np.ndarray, offsets: np.ndarray
) -> _Occurrences:
    return _Occurrences(
        encoded.dictionary,
        buckets,
        sort_records([buckets])[0],
        encoded.indices.to_numpy(),
        offsets,
    )


def _sum_counts_by_key(asked: pa.Table) -> tuple[pa.DictionaryArray, np.ndarray]:
    encoded = flatten(asked["keys"])[0].dictionary_encode()
    return encoded, np.bincount(
        encoded.indices.to_numpy(), flatten_lists(asked["counts"])
    ).astype(np.int64)


def _resolve_word_counts(asked: pa.Table) -> pa.Table:
    """Return each word's count across all shards. The first reply also includes the bucket totals."""
    encoded, totals = _sum_counts_by_key(asked)
    is_first = np.arange(len(asked)) == 0
    replies = build_replies(asked, "keys", totals[encoded.indices.to_numpy()])
    replies = replies.append_column("n_words", pa.array(is_first * totals.sum()))
    return replies.append_column(
        "n_distinct", pa.array(is_first * np.count_nonzero(totals))
    )


def _sum_grams(asked: pa.Table) -> pa.Table:
    encoded, totals = _sum_counts_by_key(asked)
    return pa.table({"gram": encoded.dictionary, "count": totals})


def _lookup_gram_costs(asked: pa.Table, model: pa.Table) -> pa.Table:
    gram_indices = pc.index_in(
        flatten(asked["keys"])[0], value_set=model["gram"].combine_chunks()
    )
    bits = model["bits"].to_numpy().astype(np.float32)[gram_indices.to_numpy()]
    return build_replies(asked, "keys", bits).rename_columns({"reply": "bits"})
