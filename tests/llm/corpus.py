"""Small synthetic corpora for testing the corpus operators."""

import hashlib
import random
import re
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import create_dataframe

Document = tuple[int | None, str | None]

SYLLABLES = ("ka", "lo", "mi", "né", "ruß", "to", "Ba", "shi", "ven", "語")

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "anchor bucket class_id content document held_out ids keep_id kept key length lines n node offset place range root "
    "row run score sequence_id shard spans start toxic words"
).split()


def generate_text(seed: object, n_words: int) -> str:
    """Generate random words. Texts from different seeds share no long word sequences."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def edge_case_documents(long_text_words: int = 20_000) -> list[Document]:
    """Return nulls, blanks, duplicate rows and ids, extreme ids, Unicode, repetitive texts and one very long text."""
    duplicate_text = generate_text("twice", 80)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r "),
        (None, None),
        (None, generate_text("no id", 60)),
        (4, generate_text("no id", 60)),
        (5, duplicate_text),
        (5, duplicate_text),
        (6, generate_text("one id", 70)),
        (6, generate_text("same id", 70)),
        (-(2**63), "one"),
        (2**63 - 1, "One  two\tthree"),
        (7, "e\u0301 😀\u00a0😀 \x00 \x1c \u2003 ÄÖ İ\u0085x " * 12),
        (8, "a" * 700),
        (9, "la di " * 90),
        (10, generate_text("long", long_text_words) + "\n" + duplicate_text),
    ]


def make_documents_df(rows: Iterable[Document], n_partitions: int = 3) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns whose names collide with internal ones or need quoting."""
    extra_columns = {
        name: F.when(F.col("doc_id") % 2 == 0, name)
        for name in (*CONFLICTING_COLUMNS, "a.b c")
    }
    return (
        create_dataframe(rows, "doc_id bigint, text string")
        .withColumns(extra_columns)
        .repartition(n_partitions)
    )


def empty_documents_df() -> DataFrame:
    return make_documents_df([])


def stored(
    folder: str, name: str = "documents", columns: Sequence[str] = ("doc_id", "text")
) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{folder}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def run_sql(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
        return connection.sql(sql).to_arrow_table()


def id_order(row: Sequence) -> tuple[bool, int]:
    """Return a sort key that orders rows by id, nulls last."""
    return row[0] is None, row[0] or 0
