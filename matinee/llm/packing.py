"""Pack encoded documents into training sequences without splitting documents that fit in one sequence.

``encode_document_pieces`` splits only the documents that exceed the sequence length. ``pack_pieces`` counts pieces
by length, runs a genetic algorithm on these counts to build a packing plan for the whole corpus, and assigns the
pieces to the planned slots without shuffling them. ``assemble_sequences`` concatenates their token ids.
"""

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matinee.llm.bpe import ID_BYTES, encode, count_ids
from matinee.llm.genetic_packing import EvolutionConfig, Packing, evolve_packing
from matinee.llm.shards import write_bucketed_by_shard
from matinee.llm.vocabulary import Vocabulary
from matinee.operators.skew import add_prefix_sum
from matinee.session import checkpoint

SEQUENCE_TOKENS = 1024
# Pieces are stored in shards of 4,096.
SHARD_BITS = 12

SLOT_SCHEMA = "slot_length bigint, first bigint, until bigint, each bigint, first_sequence bigint, first_offset bigint"


def encode_document_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Encode the documents and return ``doc_id, piece, start, length, ids`` per piece.

    ``end_id`` is appended to every document, so a null or empty one yields a piece of length 1. Documents longer
    than ``capacity`` are split into full-length pieces, except that the first piece may be shorter.
    """
    encoded = encode(docs, vocabulary).withColumn(
        "ids", F.concat("ids", F.lit(end_id.to_bytes(ID_BYTES, "little")))
    )
    n_tokens = count_ids(F.col("ids"))

    def build_piece(end: Column, index: Column) -> Column:
        length = F.least(end, F.lit(capacity))
        ids = F.substring(
            "ids",
            ((end - length) * ID_BYTES + 1).cast("int"),
            (length * ID_BYTES).cast("int"),
        )
        return F.struct(
            index.alias("piece"),
            (end - length).alias("start"),
            length.alias("length"),
            ids.alias("ids"),
        )

    end_offsets = F.sequence((n_tokens - 1) % capacity + 1, n_tokens, F.lit(capacity))
    return encoded.select("doc_id", F.inline(F.transform(end_offsets, build_piece)))


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    evolution: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Assign a ``sequence_id`` and an ``offset`` within it to each row of ``pieces``, which must have a ``length``.

    Sequences are numbered from 0, hold at most ``capacity`` tokens and have no gaps. Duplicate rows each get their
    own position. Existing ``sequence_id`` and ``offset`` columns are overwritten.
    """
    spark = pieces.sparkSession
    length = F.col("length")
    rows = pieces.select(
        length.cast("bigint"), F.struct("*"), F.monotonically_increasing_id()
    )
    rows = rows.toDF("length", "row", "place")
    rows = write_bucketed_by_shard(
        rows.withColumn("shard", F.shiftright("place", SHARD_BITS))
    )
    counts = checkpoint(rows.groupBy("shard", "length").count())
    if not counts.filter(~length.between(1, capacity) | length.isNull()).isEmpty():
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    length_histogram = dict(counts.groupBy("length").sum("count").collect())
    slots = spark.createDataFrame(
        list(
            _generate_slots(
                evolve_packing(spark, length_histogram, capacity, evolution)
            )
        ),
        SLOT_SCHEMA,
    )

    numbered = _number_pieces_by_length(rows, counts)
    index_in_slot = F.col("n") - F.col("first")
    join_condition = (
        (length == F.col("slot_length"))
        & (index_in_slot >= 0)
        & (F.col("n") < F.col("until"))
    )
    # Safe to broadcast: the number of packing patterns is bounded by the capacity and offspring count, not corpus size.
    assigned = numbered.join(F.broadcast(slots), join_condition)
    row = (
        F.col("row")
        .withField(
            "sequence_id",
            F.col("first_sequence")
            + F.call_function("div", index_in_slot, F.col("each")),
        )
        .withField(
            "offset", F.col("first_offset") + index_in_slot % F.col("each") * length
        )
    )
    return assigned.select(row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets`` in order."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces", F.lit(b""), lambda acc, piece: F.concat(acc, piece.ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _number_pieces_by_length(pieces: DataFrame, counts: DataFrame) -> DataFrame:
    """Add a zero-based index ``n`` within each piece length. Only the counts per shard and length are shuffled."""
    prefix_sums = add_prefix_sum(counts, "length", ["shard"], F.col("count"), "earlier")
    shard_offsets = prefix_sums.groupBy("shard").agg(
        F.map_from_entries(F.collect_list(F.struct("length", "earlier")))
    )
    index_in_shard = (
        F.row_number().over(Window.partitionBy("shard", "length").orderBy("place")) - 1
    )
    joined = pieces.withColumn("n", index_in_shard).join(
        shard_offsets.toDF("shard", "earlier"), "shard"
    )
    return joined.withColumn("n", F.col("n") + F.col("earlier")[F.col("length")]).drop(
        "earlier"
    )


def _generate_slots(packing: Packing) -> Iterator[tuple[int, ...]]:
    """Yield one ``SLOT_SCHEMA`` row per packing pattern and length, mapping a range of pieces to sequence positions."""
    assigned_counts: Counter[int] = Counter()
    sequence_id = 0
    for pattern, n_sequences in sorted(packing.items()):
        offset = 0
        for length, pieces_per_sequence in Counter(pattern).items():
            yield length, assigned_counts[length], assigned_counts[
                length
            ] + n_sequences * pieces_per_sequence, pieces_per_sequence, sequence_id, offset
            assigned_counts[length] += n_sequences * pieces_per_sequence
            offset += length * pieces_per_sequence
        sequence_id += n_sequences
