"""End-to-end pipeline tests on a synthetic corpus with one case per stage. The insults and the password are fake."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from matinee.llm import bpe, queries
from matinee.llm.vocabulary import load_vocabulary
from tests.llm.corpus import make_documents_df, edge_case_documents, generate_text
from tests.support import to_arrow_table, assert_same_rows


def write_corpus(data_dir, rows, labels):
    pq.write_table(make_documents_df(rows).toArrow(), data_dir / "documents.parquet")
    pq.write_table(
        to_arrow_table(labels, "doc_id bigint, toxic int"), data_dir / "labels.parquet"
    )
    return str(data_dir)


def test_pipeline_applies_every_stage_and_preserves_remaining_text(spark, tmp_path):
    clean = [(i, generate_text(i, 60)) for i in range(100, 220)]
    toxic = [(i, generate_text(i, 60) + " you rotten rotter") for i in range(300, 340)]
    duplicates = [(400, clean[0][1].replace(" ", "\n")), (401, clean[1][1] + " more")]
    secret = (402, "log in with password=notarealone today")
    labels = [(i, 0) for i, _ in clean[:100]] + [(i, 1) for i, _ in toxic[:30]]
    edge_cases = [row for row in edge_case_documents() if row[0] != 6]
    packed_df = corpus_pipeline.run(
        spark,
        write_corpus(
            tmp_path, [*edge_cases, *clean, *toxic, *duplicates, secret], labels
        ),
    )

    vocabulary = load_vocabulary(queries.PACKING_VOCABULARY)
    decoded_by_id = {}
    for row in (
        packed_df.withColumn("data", bpe.decode(F.col("ids"), vocabulary))
        .orderBy("piece")
        .collect()
    ):
        decoded_by_id[row.doc_id] = decoded_by_id.get(row.doc_id, b"") + row.data
    expected = {
        doc_id: text or ""
        for doc_id, text in [*edge_cases, *clean]
        if doc_id not in (None, 2, 3)
    }
    expected |= {8: "[SECRET]", 402: "log in with [SECRET] today"}
    assert_same_rows(
        [(doc_id, data[:-1].decode()) for doc_id, data in decoded_by_id.items()],
        expected.items(),
    )


def test_stages_handle_empty_corpus_and_preserve_schema(spark, tmp_path):
    data_dir = write_corpus(tmp_path, [], [])
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = [stage(spark, docs, data_dir) for _, stage in corpus_pipeline.STAGES]
    assert all(result.isEmpty() for result in results)
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
