"""Tests that task retries and lost shuffle output do not change results."""

import pyarrow as pa
import pytest
from pyspark import TaskContext

from matinee.llm import (
    bpe,
    exact_dedup,
    near_dedup,
    queries,
    substring_dedup,
    suffix_dedup,
)
from matinee.llm.shards import PartitionSizes
from matinee.llm.vocabulary import load_vocabulary
from tests.llm.corpus import make_documents_df, edge_case_documents, generate_text
from tests.shuffle_loss import losing_shuffles
from tests.support import assert_same_rows, rows_of

SMALL_SIZES = PartitionSizes(shard_bytes=20_000)

OPERATORS = {
    "exact": exact_dedup.find_copies,
    "near": lambda docs: near_dedup.find_near_duplicates(docs, sizes=SMALL_SIZES),
    "passages": lambda docs: substring_dedup.remove_repeated_passages(
        docs, sizes=SMALL_SIZES
    ),
    "bytes": suffix_dedup.remove_repeated_bytes,
    "tokens": lambda docs: bpe.encode(
        docs, load_vocabulary(queries.MULTILINGUAL_VOCABULARY), 100, 20
    ),
}


@pytest.fixture
def docs():
    duplicates = [
        (100 + i, generate_text(i % 50, 60) + " end" * (i % 2)) for i in range(200)
    ]
    return make_documents_df(edge_case_documents(300) + duplicates).select(
        "doc_id", "text"
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retry_does_not_change_results(docs, name):
    def fail_first_attempt(batches):
        table = pa.Table.from_batches(list(batches))
        if TaskContext.get().attemptNumber() == 0:
            yield from table.slice(0, len(table) // 2).to_batches()
            raise ConnectionError("lost on purpose")
        yield from table.take(list(reversed(range(len(table))))).to_batches()

    assert_same_rows(
        OPERATORS[name](docs.mapInArrow(fail_first_attempt, docs.schema)),
        OPERATORS[name](docs),
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_lost_shuffle_output_does_not_change_results(spark, docs, name):
    with losing_shuffles(spark) as shuffle_losses:
        actual = rows_of(OPERATORS[name](docs))

    assert shuffle_losses
    assert_same_rows(actual, OPERATORS[name](docs))
