"""Test chunked BPE encoding against tiktoken on unchunked texts."""

import random
import struct

import pytest
import tiktoken
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from matinee.llm import bpe, queries
from matinee.llm.vocabulary import Vocabulary, load_vocabulary
from tests.llm.corpus import (
    make_documents_df,
    empty_documents_df,
    edge_case_documents,
    sha256,
    stored,
)
from tests.support import assert_same_rows, create_dataframe, rows_of

# Fragments that affect pre-token boundaries: contractions, whitespace runs, digits, symbols and multibyte characters.
FRAGMENTS = (*"'s  \n\t\u00a0\u3000\x1cÉ7!😀語", "ll", "re", "  ", "ab")


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(queries.MULTILINGUAL_VOCABULARY)


def make_reference_encoder(vocabulary):
    settings = {
        "pat_str": vocabulary.pattern,
        "mergeable_ranks": vocabulary.ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("whole", **settings).encode_ordinary


def tokenizer_edge_cases():
    rng = random.Random(1)
    random_documents = [
        (100 + i, "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 150))))
        for i in range(150)
    ]
    return [
        *random_documents,
        (99, "x" + " " * 300 + "y" * 300 + "'ll" * 50),
        (98, "<|endoftext|>"),
    ]


@pytest.mark.parametrize(
    "chunk_chars, overlap_chars", [(32_768, 256), (40, 12), (7, 2), (5, 0)]
)
def test_chunked_encoding_matches_reference_and_round_trips(
    vocabulary, chunk_chars, overlap_chars
):
    rows = (
        edge_case_documents(20_000 if chunk_chars > 1000 else 300)
        + tokenizer_edge_cases()
    )
    encoded = bpe.encode(
        make_documents_df(rows), vocabulary, chunk_chars, overlap_chars
    )
    ids = F.col("ids")
    encode = make_reference_encoder(vocabulary)
    expected = [
        (doc_id, (text or "").encode(), encode(text or "")) for doc_id, text in rows
    ]
    assert_same_rows(
        encoded.select("doc_id", bpe.decode(ids, vocabulary), bpe.id_list(ids)),
        expected,
    )


def test_batch_encoding_preserves_word_boundaries(vocabulary):
    rng = random.Random(2)
    whitespace = [chr(code) for code in range(0x3001) if chr(code).isspace()]
    fragments = [
        *bpe.WORD_SEPARATOR * 8,
        bpe.WORD_SEPARATOR,
        *whitespace,
        "'s",
        "§",
        "—",
        "ぁ",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randint(0, 12))))
        for doc_id in range(5000)
    ]
    actual = bpe.encode_and_decode(make_documents_df(rows), vocabulary).select(
        "doc_id", "id_list"
    )
    encode = make_reference_encoder(vocabulary)
    assert_same_rows(actual, [(doc_id, encode(text)) for doc_id, text in rows])


def test_empty_and_null_texts_produce_no_tokens(vocabulary):
    assert_same_rows(
        bpe.encode(make_documents_df([(1, ""), (2, None)]), vocabulary),
        [(1, b""), (2, b"")],
    )


def test_resplits_chunks_whose_boundaries_never_align(vocabulary):
    three_digit_vocab = Vocabulary(vocabulary.ranks, r"\p{N}{1,3}|\P{N}")
    rows = [(1, "1234567890" * 30), (2, "a 12345")]
    actual = bpe.encode(make_documents_df(rows), three_digit_vocab, 20, 8).select(
        "doc_id", bpe.id_list(F.col("ids"))
    )
    assert_same_rows(
        actual,
        [
            (doc_id, make_reference_encoder(three_digit_vocab)(text))
            for doc_id, text in rows
        ],
    )


def test_long_whitespace_run_round_trips(vocabulary):
    rows = [(1, "a" + " " * 2_000_000 + "b"), (2, None), (3, "é")]
    decoded = bpe.encode_and_decode(make_documents_df(rows), vocabulary).select(
        "doc_id", F.sha2("decoded", 256)
    )
    assert rows_of(decoded) == [(doc_id, sha256(text or "")) for doc_id, text in rows]


def test_decode_returns_raw_bytes_and_rejects_unknown_ids(vocabulary):
    def decode_token(token_id):
        ids = create_dataframe([(struct.pack("<I", token_id),)], "ids binary")
        return rows_of(ids.select(bpe.decode(F.col("ids"), vocabulary)))

    assert decode_token(vocabulary.ranks[b"\xc3"]) == [(b"\xc3",)]
    with pytest.raises(PythonException):
        decode_token(60_000)


def test_empty_input_returns_no_rows(vocabulary):
    assert bpe.encode(empty_documents_df(), vocabulary).isEmpty()


def test_round_trip_report_contains_id_and_text_digests(
    spark, sample_folder, vocabulary
):
    encode = make_reference_encoder(vocabulary)
    expected = [
        (
            doc_id,
            len(encode(text)),
            sha256(",".join(map(str, encode(text)))),
            sha256(text),
        )
        for doc_id, text in stored(sample_folder)
    ]
    assert_same_rows(queries.token_round_trip(spark, sample_folder), expected)
