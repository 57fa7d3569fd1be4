"""Near-duplicate detection using LSH banding over DartMinHash signatures.

Each document is represented as a weighted set of word shingles. A shingle's weight is ``1 + floor(log2(count))``,
so a heavily repeated phrase cannot dominate a text. Documents with identical sets collapse into one *node*. Nodes
whose signatures match in a band share a *bucket*, two nodes in a bucket get an *edge* if their exact weighted
Jaccard similarity meets the threshold, and each connected component is a duplicate class.

Buckets are neither capped nor expanded into all pairs. Each iteration compares a few pivots per bucket with the
members from other classes and then removes those pivots, until only one class remains. Between iterations, a member
is pruned if its total overlap with all other classes is too small to match even the bucket's minimum-weight node.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matinee.kernels.arrays import offsets_to_row_indices, run_offsets
from matinee.llm.buffers import (
    Texts,
    nth_random,
    expand_counts,
    slice_batches,
    window_fingerprints,
    window_fits,
)
from matinee.llm.components import connected_components
from matinee.llm.darts import compute_signatures
from matinee.llm.documents import select_texts
from matinee.llm.ordering import sort_records
from matinee.llm.shards import Shards, PartitionSizes, to_list_array, shard_texts
from matinee.operators.skew import lookup_join
from matinee.session import checkpoint, stage_as_parquet

SIGNATURE_SLICE_BYTES = 1 << 18
INITIAL_PIVOTS = 2
# For limits up to 1,000, Spark applies the window group limit in each task before the shuffle.
MAX_PIVOTS = 1000
# Shingles are binned into tiers by the number of nodes that contain them: under 4, under 16, and so on.
NUM_TIERS = 6
ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and LSH banding parameters. The defaults miss about 1 in 20,000 pairs with a similarity of 0.8."""

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 25
    band_size: int = 5


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    sizes: PartitionSizes = PartitionSizes(),
) -> DataFrame:
    """Assign each document to a near-duplicate class and return ``doc_id, class_id, class_size, kept``.

    ``class_id`` is the smallest id in the class, and exactly one row with that id is ``kept``. A text with fewer
    words than a shingle is treated as a single shingle, so it matches only texts with the same words. All null,
    empty and whitespace-only texts form one class.
    """
    return _assign_duplicate_classes(
        shard_texts(select_texts(docs), sizes.shard_bytes), similarity
    ).drop("shard", "place")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    sizes: PartitionSizes = PartitionSizes(),
) -> DataFrame:
    """Return the input rows that ``find_near_duplicates`` marks as ``kept``, unchanged."""
    corpus = shard_texts(
        select_texts(docs, whole_rows=True).withColumn(
            "document", _document_without_text()
        ),
        sizes.shard_bytes,
    )
    duplicates = _assign_duplicate_classes(
        Shards(corpus.rows.drop("document"), corpus.n_bytes), similarity
    ).filter("NOT kept")

    def drop_rows(shard: pa.Table, rows_to_drop: pa.Table) -> pa.Table:
        return shard.filter(
            pc.invert(pc.is_in(shard["place"], rows_to_drop["place"].combine_chunks()))
        )

    deduplicated = corpus.each_with(
        duplicates.select("shard", "place"), drop_rows, corpus.rows.schema
    )
    return deduplicated.select(
        F.inline(
            F.array(
                F.col("document").withField("text", F.concat("document.text", "text"))
            )
        )
    )


def _document_without_text() -> Column:
    """Return the ``document`` struct with its text emptied (null stays null) to avoid storing the text twice."""
    return F.col("document").withField("text", F.substring("document.text", 1, 0))


def _assign_duplicate_classes(
    corpus: Shards, similarity: SimilarityConfig
) -> DataFrame:
    bigint_columns = ("shard", "place", "doc_id", "weight", "digest", "check")
    schema = (
        ", ".join(f"{name} bigint" for name in bigint_columns) + ", bands array<bigint>"
    )
    signatures = corpus.rows.mapInArrow(
        partial(_compute_batch_signatures, similarity), schema
    )
    signatures = checkpoint(
        signatures.withColumn("row", F.monotonically_increasing_id())
    )
    node_ids = signatures.groupBy("digest", "check").agg(F.min("row").alias("node"))
    nodes = signatures.withColumnRenamed("row", "node").join(
        node_ids, "node", "left_semi"
    )

    roots = _find_components(
        corpus,
        checkpoint(nodes.select("node", "shard", "place", "weight", "bands")),
        similarity,
    )
    rows = _with_roots(lookup_join(signatures, node_ids, ["digest", "check"]), roots)
    rows = stage_as_parquet(rows.select("shard", "place", "doc_id", "row", "root"))
    classes = rows.groupBy("root").agg(
        F.min("doc_id").alias("class_id"),
        F.count("*").alias("class_size"),
        F.min_by("row", F.struct(F.isnull("doc_id"), "doc_id", "shard", "place")).alias(
            "first_row"
        ),
    )
    is_representative = F.col("row") == F.col("first_row")
    rows = lookup_join(rows, classes, "root")
    return rows.select(
        "shard",
        "place",
        "doc_id",
        "class_id",
        "class_size",
        is_representative.alias("kept"),
    )


def _find_components(
    corpus: Shards, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``node, root`` for each node that is connected to a node with a smaller id.

    ``members`` holds the unresolved nodes in each ``bucket``, with their ``weight``, their class ``root``, and the
    statistics from ``_cross_class_overlap_stats``. The first iteration uses a node's full weight as its overlap bound.
    """
    banded = nodes.select("node", "weight", F.explode("bands").alias("bucket"))
    candidate_buckets = (
        banded.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    members = checkpoint(
        lookup_join(banded, candidate_buckets, "bucket"), free_shuffles=True
    )
    candidate_nodes = nodes.join(members.select("node").distinct(), "node").select(
        "shard", "place", "node"
    )
    shingle_sets = corpus.each_with(
        candidate_nodes,
        partial(_build_shingle_lists, similarity),
        "node bigint, shingles array<bigint>",
    )
    shingle_sets = checkpoint(shingle_sets)

    initial_overlap = F.array("weight", *[F.lit(0)] * (NUM_TIERS - 1))
    members = members.withColumns(
        {"root": F.col("node"), "shared": initial_overlap, "typical": F.lit(0.0)}
    )
    roots = members.select("node", "root").limit(0)
    n_pivots = INITIAL_PIVOTS
    while True:
        pivots = stage_as_parquet(_select_pivots(members, n_pivots))
        edges = checkpoint(
            _find_verified_edges(members, pivots, shingle_sets, similarity.threshold),
            free_shuffles=True,
        )
        if not edges.isEmpty():
            roots = connected_components(roots.union(_contract_edges(edges, roots)))
        non_pivots = members.join(
            pivots.select("bucket", "node"), ["bucket", "node"], "left_anti"
        )
        members = _filter_mixed_buckets(
            _with_roots(non_pivots.drop("root", "shared", "typical"), roots)
        )
        if members.isEmpty():
            return roots
        shingle_sets = checkpoint(
            shingle_sets.drop("root").join(
                members.select("node", "root").distinct(), "node"
            ),
            free_shuffles=True,
        )
        max_overlap = sum(F.col("shared")[tier] for tier in range(NUM_TIERS))
        can_match = _meets_jaccard_threshold(
            max_overlap,
            F.col("weight"),
            F.greatest(max_overlap, "lightest"),
            similarity.threshold,
        )
        members = _filter_mixed_buckets(
            members.join(_cross_class_overlap_stats(shingle_sets), "node").filter(
                can_match
            )
        )
        if members.isEmpty():
            return roots
        n_pivots = min(n_pivots**2, MAX_PIVOTS)


def _with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    return lookup_join(df, roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _contract_edges(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Map both endpoints of each edge to their roots and deduplicate to one edge per pair of classes."""
    partially_resolved = _with_roots(
        edges.withColumnRenamed("root", "other"), roots
    ).selectExpr("other AS node", "root AS first")
    resolved = _with_roots(partially_resolved, roots)
    return resolved.select(
        F.greatest("first", "root").alias("node"),
        F.least("first", "root").alias("root"),
    ).distinct()


def _filter_mixed_buckets(members: DataFrame) -> DataFrame:
    """Keep members of buckets that span multiple classes, adding the bucket's minimum weight as ``lightest``."""
    members = stage_as_parquet(members.drop("lightest"))
    buckets = members.groupBy("bucket").agg(
        _is_mixed(), F.min("weight").alias("lightest")
    )
    return stage_as_parquet(
        lookup_join(members, buckets.filter("mixed").drop("mixed"), "bucket")
    )


def _is_mixed() -> Column:
    return (F.min("root") < F.max("root")).alias("mixed")


def _cross_class_overlap_stats(shingle_sets: DataFrame) -> DataFrame:
    """Compute each node's per-tier weight ``shared`` with other classes and its shingle frequency score, ``typical``.

    Within a tier, the overlap of two nodes from different classes is at most the smaller of their ``shared`` weights.
    """
    exploded = shingle_sets.select(
        "node",
        "root",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    shingles = (
        exploded.groupBy("shingle")
        .agg(_is_mixed(), F.count("*").alias("holders"))
        .filter("mixed")
    )
    shingles = shingles.withColumn(
        "tier", F.least(F.floor(F.log(4.0, "holders")), F.lit(NUM_TIERS - 1))
    )
    shared_weights = F.array(
        *(F.count_if(F.col("tier") == tier) for tier in range(NUM_TIERS))
    ).alias("shared")
    frequency_score = (F.sum("holders") / F.max("size")).alias("typical")
    return (
        lookup_join(exploded, shingles, "shingle")
        .groupBy("node")
        .agg(shared_weights, frequency_score)
    )


def _select_pivots(members: DataFrame, n_pivots: int) -> DataFrame:
    """Select each bucket's top members by ``typical``, round-robin across classes to exhaust small classes first."""
    sort_keys = [F.desc("typical"), "node"]
    ranked_in_class = members.withColumn(
        "turn",
        F.row_number().over(Window.partitionBy("bucket", "root").orderBy(*sort_keys)),
    )
    ranked_in_bucket = ranked_in_class.filter(F.col("turn") <= n_pivots).withColumn(
        "pick",
        F.row_number().over(Window.partitionBy("bucket").orderBy("turn", *sort_keys)),
    )
    return ranked_in_bucket.filter(F.col("pick") <= n_pivots).drop("turn", "pick")


def _meets_jaccard_threshold(
    overlap: Column, weight: Column, other_weight: Column, threshold: float
) -> Column:
    return overlap >= threshold * (weight + other_weight - overlap) - ROUNDING_TOLERANCE


def _find_verified_edges(
    members: DataFrame, pivots: DataFrame, shingle_sets: DataFrame, threshold: float
) -> DataFrame:
    """Return edges between pivots and same-bucket members of other classes, verified by exact Jaccard similarity."""
    pivot = F.col("pivot")
    max_overlap = sum(
        F.least(F.col("shared")[tier], pivot.shared[tier]) for tier in range(NUM_TIERS)
    )
    can_match = _meets_jaccard_threshold(
        max_overlap, F.col("weight"), pivot.weight, threshold
    )
    candidates = (
        lookup_join(
            members, pivots.select("bucket", F.struct("*").alias("pivot")), "bucket"
        )
        .filter((F.col("root") != pivot.root) & can_match)
        .select(
            F.greatest("node", pivot.node).alias("node"),
            F.least("node", pivot.node).alias("root"),
        )
        .distinct()
    )
    pairs = lookup_join(candidates, shingle_sets.select("node", "shingles"), "node")
    pairs = lookup_join(
        pairs, shingle_sets.selectExpr("node AS root", "shingles AS others"), "root"
    )
    overlap = F.size(F.array_intersect("shingles", "others"))
    return pairs.filter(
        _meets_jaccard_threshold(
            overlap, F.size("shingles"), F.size("others"), threshold
        )
    ).select("node", "root")


def _weighted_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as parallel arrays of row index, shingle hash and weight."""
    words = Texts.of(texts).words()
    pad_counts = np.maximum(shingle_words - np.diff(words.offsets), 0)
    padded = np.insert(
        words.fingerprints(), np.repeat(words.offsets[1:], pad_counts), 0
    )
    offsets = words.offsets + np.append(0, np.cumsum(pad_counts))
    in_bounds = window_fits(offsets, shingle_words)
    row_indices = offsets_to_row_indices(offsets)[in_bounds]
    shingles = window_fingerprints(padded, shingle_words)[in_bounds]
    order, is_run_start = sort_records([row_indices, shingles])
    first_indices = order[is_run_start]
    counts = np.diff(np.flatnonzero(is_run_start), append=len(order))
    return (
        row_indices[first_indices],
        shingles[first_indices],
        1 + np.log2(counts).astype(np.int64),
    )


def _compute_batch_signatures(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    signature_size = similarity.bands * similarity.band_size
    for batch in slice_batches(batches, SIGNATURE_SLICE_BYTES):
        row_indices, shingles, weights = _weighted_shingles(
            batch["text"], similarity.shingle_words
        )
        signature_hashes = nth_random(
            compute_signatures(row_indices, shingles, weights, signature_size),
            np.arange(signature_size),
        )
        bands = (
            signature_hashes.reshape(-1, similarity.band_size)
            .sum(axis=1)
            .view(np.int64)
        )
        row_starts = run_offsets(row_indices)[:-1]
        digest, checksum = (
            np.add.reduceat(nth_random(shingles, 2 * weights + salt), row_starts).view(
                np.int64
            )
            for salt in (0, 1)
        )
        yield pa.record_batch(
            {
                **{name: batch[name] for name in ("shard", "place", "doc_id")},
                "weight": np.add.reduceat(weights, row_starts),
                "digest": digest,
                "check": checksum,
                "bands": to_list_array(
                    similarity.bands * np.arange(len(batch) + 1), bands
                ),
            }
        )


def _build_shingle_lists(
    similarity: SimilarityConfig, shard: pa.Table, wanted: pa.Table
) -> pa.Table:
    """Expand each shingle into one hash per unit of weight, reducing weighted Jaccard to plain set Jaccard."""
    row_indices, shingles, weights = _weighted_shingles(
        shard["text"].take(wanted["place"]), similarity.shingle_words
    )
    shingle_indices, unit_indices = expand_counts(weights)
    shingle_lists = to_list_array(
        run_offsets(row_indices[shingle_indices]),
        nth_random(shingles[shingle_indices], unit_indices).view(np.int64),
    )
    return pa.table({"node": wanted["node"], "shingles": shingle_lists})
