"""Byte-level BPE encoding in overlapping chunks, and decoding.

A long text is split into overlapping chunks, which tasks pre-tokenise independently. A chunk that starts inside
a pre-token splits its first characters incorrectly, but stays aligned once it reaches a true boundary. Merging
follows the true boundaries from chunk to chunk, and the resulting segments are again encoded in parallel.
A text that fits in one chunk is pre-tokenised and encoded in its input partition, without a shuffle.

Token ids are stored as little-endian uint32 values in a binary column, the format that training data loaders read.
"""

from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.kernels.arrays import release_memory
from matinee.llm.buffers import SPACE, Texts, slice_batches
from matinee.llm.documents import select_texts
from matinee.llm.vocabulary import SPLIT_PATTERN, Vocabulary
from matinee.operators.skew import repartition_evenly
from matinee.session import checkpoint

ID_BYTES = 4
CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256
SLICE_BYTES = 1 << 21
PRETOKEN_CACHE_SIZE = 1 << 19
# Bytes that cannot start a whitespace character in UTF-8.
IS_WORD_START_BYTE = np.array(
    [byte > SPACE and byte not in b"\xc2\xe1\xe2\xe3" for byte in range(256)]
)
# Delimits words encoded in one call. No word can contain it, since texts are split at every space before a letter.
WORD_SEPARATOR = "a b c"
# A match that ends this close to the end of a chunk is unreliable, since the following text could change it.
LOOKAHEAD_CHARS = 4

# Maps the token ids of a batch of complete texts to the output columns.
Postprocessor = Callable[[pa.Array], dict[str, pa.Array]]


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Return each document's ``doc_id`` and token ``ids``, without special tokens. Null or empty text has no tokens.

    The result does not depend on the chunk sizes.
    """
    return _encode(
        docs,
        vocabulary,
        chunk_chars,
        overlap_chars,
        lambda ids: {"ids": ids},
        "ids binary",
    )


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each document's ``doc_id``, ``id_list`` and ``decoded`` bytes, decoding in the task that emits the ids."""
    tokens = _tokens_by_id(vocabulary)

    def postprocess(ids: pa.Array) -> dict[str, pa.Array]:
        return {"id_list": _unpack_ids(ids), "decoded": _decode_ids(tokens, ids)}

    return _encode(
        docs,
        vocabulary,
        CHUNK_CHARS,
        OVERLAP_CHARS,
        postprocess,
        "id_list array<int>, decoded binary",
    )


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode token ids to concatenated bytes. They are not read as UTF-8, since a token may hold a partial character."""
    tokens = _tokens_by_id(vocabulary)

    @F.arrow_udf("binary")
    def decoded(column: pa.Array) -> pa.Array:
        slices = slice_batches([pa.record_batch({"ids": column})], SLICE_BYTES, "ids")
        return pa.chunked_array(
            [_decode_ids(tokens, batch["ids"]) for batch in slices], pa.binary()
        ).combine_chunks()

    return decoded(ids)


def id_list(ids: Column) -> Column:
    """Convert packed token ids to an array of integers."""
    return F.arrow_udf(_unpack_ids, "array<int>")(ids)


def count_ids(ids: Column) -> Column:
    """Count the packed token ids in each row."""
    return (F.length(ids) / ID_BYTES).cast("bigint")


def _encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int,
    overlap_chars: int,
    finish: Postprocessor,
    output_schema: str,
) -> DataFrame:
    texts = select_texts(docs)
    fits_one_chunk = F.length("text") <= chunk_chars + overlap_chars
    encoded_short = texts.filter(fits_one_chunk).mapInArrow(
        partial(_encode_texts, vocabulary, finish), f"doc_id bigint, {output_schema}"
    )

    # A surrogate key distinguishes rows with the same doc_id. It is checkpointed before any shuffle depends on it.
    long_texts = texts.filter(~fits_one_chunk).withColumn(
        "row", F.monotonically_increasing_id()
    )
    chunk_schema = "row bigint, doc_id bigint, start bigint, text string"
    pretokenised_schema = f"{chunk_schema}, lengths array<int>"
    chunks = checkpoint(
        long_texts.mapInArrow(
            partial(_split_into_chunks, chunk_chars, overlap_chars), chunk_schema
        )
    )
    pretokenised = repartition_evenly(chunks, "row", "start").mapInArrow(
        partial(_pretokenise, vocabulary.pattern), pretokenised_schema
    )
    pattern = vocabulary.pattern
    segments = pretokenised.groupBy("row").applyInArrow(
        lambda group: _merge_overlapping_chunks(pattern, group), pretokenised_schema
    )
    encoded_segments = repartition_evenly(segments, "row", "start").mapInArrow(
        partial(_encode_segments, vocabulary),
        "row bigint, doc_id bigint, start bigint, ids binary",
    )
    return encoded_short.unionByName(
        encoded_segments.groupBy("row").applyInArrow(
            lambda group: _concat_segment_ids(finish, group), encoded_short.schema
        )
    )


def _tokens_by_id(vocabulary: Vocabulary) -> pa.Array:
    by_id = {rank: token for token, rank in vocabulary.ranks.items()}
    return pa.array([by_id.get(rank) for rank in range(max(by_id) + 1)], pa.binary())


def _decode_ids(tokens: pa.Array, ids: pa.Array) -> pa.Array:
    packed = Texts.of(ids)
    token_bytes = tokens.take(packed.data.view("<u4"))
    if token_bytes.null_count:
        raise ValueError("an id is not in the vocabulary")
    return _concat_ranges(token_bytes, packed.offsets // ID_BYTES)


def _concat_ranges(parts: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Concatenate the byte strings in ``parts`` between each pair of consecutive ``bounds``."""
    buffer = Texts.of(parts)
    return Texts(buffer.data, buffer.offsets[bounds]).to_arrow()


def _unpack_ids(ids: pa.Array) -> pa.Array:
    packed = Texts.of(ids)
    return pa.ListArray.from_arrays(
        (packed.offsets // ID_BYTES).astype(np.int32), packed.data.view("<i4")
    )


class _BoundedCache(dict):
    """A memoization cache that evicts all entries when it reaches its size limit."""

    def __init__(self, function: Callable[[str], bytes]) -> None:
        self.function = function

    def __missing__(self, key: str) -> bytes:
        if len(self) >= PRETOKEN_CACHE_SIZE:
            self.clear()
        self[key] = value = self.function(key)
        return value

    def joined(self, keys: Iterable[str]) -> bytes:
        return b"".join(map(self.__getitem__, keys))


def _make_pretoken_encoder(vocabulary: Vocabulary) -> Callable[[str], bytes]:
    """Build a function that encodes a single pre-token to packed token ids."""
    encoding = tiktoken.Encoding(
        "pieces", pat_str="(?s).+", mergeable_ranks=vocabulary.ranks, special_tokens={}
    )
    return lambda pretoken: array("I", encoding.encode_ordinary(pretoken)).tobytes()


def _words(column: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts before each space that precedes a word; return dictionary-encoded words and per-text offsets."""
    texts = Texts.of(column)
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    space_positions = np.flatnonzero(texts.data[:-1] == SPACE)
    is_boundary[space_positions] = IS_WORD_START_BYTE[texts.data[space_positions + 1]]
    is_boundary[texts.offsets] = True
    bounds = np.flatnonzero(is_boundary)
    words = Texts(texts.data, bounds).to_arrow(pa.string())
    return words.dictionary_encode(), np.searchsorted(bounds, texts.offsets)


def _make_text_encoder(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.Array]:
    """Build a function that encodes a column of single-chunk texts to packed token ids.

    The default pattern always starts a pre-token at a space before a word. Splitting there is far cheaper
    than running the regex, and each distinct word in the column is pre-tokenised and BPE-encoded only once.
    """
    if vocabulary.pattern != SPLIT_PATTERN:
        split = regex.compile(vocabulary.pattern).findall
        pretoken_cache = _BoundedCache(_make_pretoken_encoder(vocabulary))
        return lambda column: pa.array(
            [pretoken_cache.joined(split(text)) for text in column.to_pylist()],
            pa.binary(),
        )

    special_tokens = {WORD_SEPARATOR: max(vocabulary.ranks.values()) + 1}
    encoding = tiktoken.Encoding(
        "words",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens=special_tokens,
    )

    def encode_by_word(column: pa.Array) -> pa.Array:
        words, text_offsets = _words(column)
        joined_words = WORD_SEPARATOR.join(
            ["", *words.dictionary.to_numpy(zero_copy_only=False), ""]
        )
        ids = encoding.encode_to_numpy(joined_words, allowed_special="all")
        separators = np.flatnonzero(ids == special_tokens[WORD_SEPARATOR])
        word_ids = Texts(
            np.delete(ids, separators).view(np.uint8),
            ID_BYTES * (separators - np.arange(len(separators))),
        )
        return _concat_ranges(word_ids.to_arrow().take(words.indices), text_offsets)

    return encode_by_word


def _encode_texts(
    vocabulary: Vocabulary, finish: Postprocessor, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encode_column = _make_text_encoder(vocabulary)
    for batch in slice_batches(batches, SLICE_BYTES):
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], **finish(encode_column(batch["text"]))}
        )
    del encode_column
    release_memory()


def _split_into_chunks(
    chunk_chars: int, overlap_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, SLICE_BYTES):
        chunks = [
            (index, start, text[start : start + chunk_chars + overlap_chars])
            for index, text in enumerate(batch["text"].to_pylist())
            for start in range(0, len(text) - overlap_chars, chunk_chars)
        ]
        row_indices, starts, chunk_texts = map(list, zip(*chunks))
        keys = batch.select(["row", "doc_id"]).take(row_indices)
        yield keys.append_column("start", pa.array(starts)).append_column(
            "text", pa.array(chunk_texts)
        )


def _pretokenise(
    pattern: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    split = regex.compile(pattern).findall
    for batch in slice_batches(batches, SLICE_BYTES):
        lengths = [
            list(map(len, split(text, concurrent=False)))
            for text in batch["text"].to_pylist()
        ]
        yield batch.append_column("lengths", pa.array(lengths, pa.list_(pa.int32())))


def _merge_overlapping_chunks(pattern: str, chunks: pa.Table) -> pa.Table:
    """Merge one text's overlapping chunks into contiguous segments with the full text's pre-token boundaries."""
    chunks = chunks.sort_by("start")
    starts = chunks["start"].to_pylist()
    chunk_texts = chunks["text"].to_pylist()
    text = (
        "".join(
            chunk[: end - start]
            for chunk, (start, end) in zip(chunk_texts, pairwise(starts))
        )
        + chunk_texts[-1]
    )
    match = regex.compile(pattern).match
    segments = []
    position = 0
    for start, chunk, lengths in zip(starts, chunk_texts, chunks["lengths"]):
        candidate_bounds = start + np.concatenate(
            [[0], np.cumsum(lengths.values.to_numpy())]
        )
        if start + len(chunk) < len(text):
            candidate_bounds = candidate_bounds[
                candidate_bounds <= max(start, start + len(chunk) - LOOKAHEAD_CHARS)
            ]
        bounds = [position]
        # Chunks are misaligned only when a pre-token extends past the overlap.
        while bounds[-1] < candidate_bounds[-1] and bounds[-1] not in candidate_bounds:
            bounds.append(match(text, bounds[-1]).end())
        segments.append(
            np.concatenate([bounds, candidate_bounds[candidate_bounds > bounds[-1]]])
        )
        position = int(segments[-1][-1])
    return pa.table(
        {
            "row": chunks["row"],
            "doc_id": chunks["doc_id"],
            "start": [bounds[0] for bounds in segments],
            "text": [text[bounds[0] : bounds[-1]] for bounds in segments],
            "lengths": pa.array(
                [np.diff(bounds).astype(np.int32) for bounds in segments],
                pa.list_(pa.int32()),
            ),
        }
    )


def _encode_segments(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encode_pretokens = _BoundedCache(_make_pretoken_encoder(vocabulary)).joined

    def split_pretokens(text: str, lengths: pa.ListScalar) -> list[str]:
        return [
            text[start:end]
            for start, end in pairwise(
                accumulate(lengths.values.to_numpy().tolist(), initial=0)
            )
        ]

    for batch in slice_batches(batches, SLICE_BYTES):
        ids = list(
            map(
                encode_pretokens,
                map(split_pretokens, batch["text"].to_pylist(), batch["lengths"]),
            )
        )
        yield batch.select(["row", "doc_id", "start"]).append_column(
            "ids", pa.array(ids, pa.binary())
        )


def _concat_segment_ids(finish: Postprocessor, segments: pa.Table) -> pa.Table:
    ids = b"".join(segments.sort_by("start")["ids"].to_pylist())
    return pa.table(
        {"doc_id": segments["doc_id"].slice(0, 1), **finish(pa.array([ids]))}
    )
