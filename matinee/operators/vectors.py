"""Exact search over latent vectors: top-k movies per user and nearest neighbors per movie.

Each task multiplies one block of queries by one block of movies and keeps only each query's top
matches, so the full score matrix is never shuffled or stored. When both sides are large and the movies cluster,
they are first partitioned into cells of similar vectors. A cell's centroid and radius bound every score in it, and
a query is routed only to the cells that could beat the threshold or its provisional k-th score.
When the movies do not cluster, the most promising block is searched first, and its results provide score lower
bounds for searching the remaining blocks. Both strategies return the same result.
"""

import math
from collections.abc import Callable
from functools import partial, reduce
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.functions.numbers import SCORE_SCALE, quantize_score, strict_threshold
from matinee.functions.packing import NUMPY_TYPES
from matinee.functions.reuse import with_opaque_column
from matinee.kernels.arrays import row_dot_products, unpack_rows
from matinee.kernels.cells import CellSelector, compared_vectors
from matinee.kernels.dense import (
    MatchCriteria,
    count_tile,
    match_noted_tile,
    match_tile,
    promise,
)
from matinee.kernels.mutual import match_both_ways
from matinee.operators.cells import (
    VECTOR_SAMPLE_SIZE,
    CellIndex,
    should_use_cell_index,
    build_cell_index,
    sample_vectors,
)
from matinee.operators.ranking import collect_ranked_lists
from matinee.operators.skew import lookup_join, repartition_evenly
from matinee.operators.tiles import (
    Batches,
    assign_block,
    num_blocks,
    element_at_index,
    explode_block_ids,
    map_tile_pairs,
)
from matinee.session import Checkpoints, checkpoint, task_slots

VECTORS_PER_BLOCK = 65_536
# Indexing n movies costs about as much as running 250 * sqrt(n) queries. Require four times that many to build an index.
QUERIES_PER_ROOT = 1000
# A provisional top-k list is selected from about this many times k candidates.
PROVISIONAL_CANDIDATE_FACTOR = 8
# Queries run in waves of about this many query-block pairs per task slot.
WAVE_VISITS_PER_SLOT = 1 << 19

USER_LIST_LENGTH = 20
SIMILARITY_THRESHOLD = 0.6

MATCHES_SCHEMA = "id bigint, matches array<struct<mid: bigint, score: double>>"


def user_lists(
    user_factors: DataFrame,
    movie_factors: DataFrame,
    limit: int = USER_LIST_LENGTH,
    seen: DataFrame | None = None,
) -> DataFrame:
    """Return each user's top ``movies`` with a positive predicted score, excluding ``seen`` pairs."""
    users = user_factors.select(F.col("uid").alias("id"), "features")
    excluded = None if seen is None else seen.select(F.col("uid").alias("id"), "mid")
    return find_exact_matches(
        users, movie_factors, positive_match(limit), excluded
    ).toDF("uid", "movies")


def similar_movies(
    movie_factors: DataFrame,
    above: float | None = SIMILARITY_THRESHOLD,
    limit: int | None = None,
) -> DataFrame:
    """Return each movie's ``neighbors`` by cosine similarity: all ``above`` a threshold, the top ``limit``, or both.

    Each pair is scored once for both directions. With a limit, this applies only to pairs in different unindexed blocks.
    """
    match = cosine_match(above, limit)
    if limit is not None:
        return _nearest_movies(movie_factors.select("mid", "features"), match).toDF(
            "mid", "neighbors"
        )
    return collect_ranked_lists(
        _symmetrize_pairs(find_matching_pairs(movie_factors, match)), "id", "matches"
    ).toDF("mid", "neighbors")


def find_matching_pairs(movie_factors: DataFrame, match: MatchCriteria) -> DataFrame:
    """Return ``id, mid, score`` for each movie pair that passes the threshold, in one direction only.

    Each movie is compared with later cells and with higher IDs in its own cell. Without an index, blocks act as cells.
    """
    movies = movie_factors.select("mid", "features")
    if _should_partition(
        movies_as_queries(movies), movies, n_movies := movies.count(), match
    ):
        cell_index = build_cell_index(movies, movies, match.cosine)
        queries = movies_as_queries(cell_index.movies, "cell").withColumn(
            "home", F.col("cell")
        )
        return explode_matches(find_matches_with_pruning(queries, cell_index, match))
    n_blocks = num_blocks(n_movies, VECTORS_PER_BLOCK)
    queries = (
        movies_as_queries(movies)
        .withColumn("home", assign_block("id", n_blocks))
        .withColumn("block", F.explode(F.sequence("home", F.lit(n_blocks - 1))))
        .withColumn("cells", F.array("block"))
    )
    movie_blocks = movies.withColumns(
        dict.fromkeys(("block", "cell"), assign_block("mid", n_blocks))
    )
    return explode_matches(_match_blocks(queries, movie_blocks, match, None))


def count_similar_movies(
    movie_factors: DataFrame, above: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return the untruncated ``similar_movies`` list sizes as ``mid, n_similar``, without materializing the lists."""
    min_score = strict_threshold(above)
    queries = movie_factors.selectExpr("mid AS id", "features")
    movies = movie_factors.select("mid", "features")
    if not _should_partition(
        queries, movies, n_movies := movies.count(), cosine_match(above)
    ):
        queries, movies = _assign_brute_force_blocks(queries, movies, n_movies)
    else:
        cell_index = build_cell_index(movies, queries, cosine=True)
        bounded_queries = queries.withColumn("floor", F.lit(min_score))
        queries = cell_index.route(
            bounded_queries, cell_index.cells.within_reach, VECTORS_PER_BLOCK
        )
        movies = cell_index.blocks(VECTORS_PER_BLOCK)
    counts = search_blocks(
        queries, movies, partial(count_tile, floor=min_score), "id bigint, count bigint"
    )
    return (
        counts.groupBy("id")
        .agg(F.sum("count"))
        .toDF("mid", "n_similar")
        .filter("n_similar > 0")
    )


def positive_match(limit: int) -> MatchCriteria:
    """Build criteria for the top ``limit`` positive predicted scores."""
    return MatchCriteria(cosine=False, limit=limit, floor=0.0)


def cosine_match(above: float | None, limit: int | None = None) -> MatchCriteria:
    """Build criteria for a cosine similarity search with a threshold, a top-k limit, or both."""
    if above is None and limit is None:
        raise ValueError("give a threshold, a limit or both")
    return MatchCriteria(
        cosine=True,
        limit=limit,
        floor=float("-inf") if above is None else strict_threshold(above),
    )


def movies_as_queries(movie_factors: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert movies to queries that exclude self-matches."""
    return movie_factors.select(
        F.col("mid").alias("id"),
        "features",
        F.array("mid").alias("excluded"),
        *extra_columns,
    )


def find_exact_matches(
    queries: DataFrame,
    movies: DataFrame,
    match: MatchCriteria,
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Return the ``matches`` for each query ``id``: one sorted row if there is a limit, otherwise any number of rows.

    ``excluded`` lists ``id, mid`` pairs to skip. Each is routed only to the tile that scores that pair, so
    even a user who has rated every movie adds at most one block of IDs to any task.
    """
    movies = movies.select("mid", "features")
    if _should_partition(queries, movies, n_movies := movies.count(), match):
        return find_matches_with_pruning(
            queries, build_cell_index(movies, queries, match.cosine), match, excluded
        )
    if match.limit is None or n_movies <= VECTORS_PER_BLOCK:
        return _match_blocks(
            *_assign_brute_force_blocks(queries, movies, n_movies), match, excluded
        )
    if (n_queries := queries.count()) <= VECTORS_PER_BLOCK:
        return _match_in_rounds(queries, n_queries, movies, n_movies, match, excluded)
    likely_movies, remaining_movies = _split_by_match_likelihood(
        movies, queries, match, 1 / num_blocks(n_movies, VECTORS_PER_BLOCK)
    )
    n_likely = likely_movies.count()
    initial_matches = checkpoint(
        _match_in_rounds(queries, n_queries, likely_movies, n_likely, match, excluded),
        free_shuffles=True,
    )
    bounded_queries = checkpoint(_join_lower_bounds(queries, initial_matches, match))
    remaining_matches = _match_in_rounds(
        bounded_queries,
        n_queries,
        remaining_movies,
        n_movies - n_likely,
        match,
        excluded,
    )
    return _merge_lists(initial_matches.union(remaining_matches), match.limit)


def find_matches_with_pruning(
    queries: DataFrame,
    cell_index: CellIndex,
    match: MatchCriteria,
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Compute the result of ``find_exact_matches`` using a cell index to prune the search."""
    bounded_queries = add_score_lower_bounds(queries, cell_index, match, excluded)
    return find_matches_in_cells(
        bounded_queries, cell_index, cell_index.cells.within_reach, match, excluded
    )


def add_score_lower_bounds(
    queries: DataFrame,
    cell_index: CellIndex,
    match: MatchCriteria,
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Add each query's score lower bound as ``floor``: its provisional k-th score if it has one, else the threshold."""
    if match.limit is None:
        return queries.withColumn("floor", F.lit(match.floor))
    cells = cell_index.cells
    cell_selector = partial(
        cells.most_promising,
        num_blocks(PROVISIONAL_CANDIDATE_FACTOR * match.limit, cells.sizes.mean()),
    )
    return checkpoint(
        _join_lower_bounds(
            queries,
            find_matches_in_cells(queries, cell_index, cell_selector, match, excluded),
            match,
        )
    )


def find_matches_in_cells(
    queries: DataFrame,
    cell_index: CellIndex,
    cell_selector: CellSelector,
    match: MatchCriteria,
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Find each query's ``matches`` in the cells chosen by ``cell_selector``."""
    routed_queries = cell_index.route(queries, cell_selector, VECTORS_PER_BLOCK)
    match_lists = _match_blocks(
        routed_queries, cell_index.blocks(VECTORS_PER_BLOCK), match, excluded
    )
    return (
        match_lists if match.limit is None else _merge_lists(match_lists, match.limit)
    )


def explode_matches(match_lists: DataFrame) -> DataFrame:
    """Explode ``matches`` arrays into ``id, mid, score`` rows."""
    return match_lists.select("id", F.inline("matches"))


def explode_symmetric_matches(match_lists: DataFrame) -> DataFrame:
    """Explode and deduplicate movie-to-movie matches, returning each pair once in each direction."""
    low = F.least("id", "mid").alias("low")
    high = F.greatest("id", "mid").alias("high")
    return _symmetrize_pairs(
        explode_matches(match_lists)
        .groupBy(low, high)
        .agg(F.max("score"))
        .toDF("id", "mid", "score")
    )


def cosine(left: str, right: str, precision: str) -> Column:
    """Compute the cosine similarity of two columns of packed, non-zero vectors with element type ``precision``."""
    dtype = NUMPY_TYPES[precision]

    @F.arrow_udf("double")
    def cosine_udf(a: pa.Array, b: pa.Array) -> pa.Array:
        x = unpack_rows(a, dtype)
        y = unpack_rows(b, dtype)
        return pa.array(
            row_dot_products(x, y)
            / (row_dot_products(x, x) * row_dot_products(y, y)) ** 0.5
        )

    # Mark the UDF nondeterministic so that a filter on its result does not evaluate it twice.
    return cosine_udf.asNondeterministic()(left, right)


def _should_partition(
    queries: DataFrame, movies: DataFrame, n_movies: int, match: MatchCriteria
) -> bool:
    if n_movies <= VECTORS_PER_BLOCK or queries.count() < QUERIES_PER_ROOT * math.sqrt(
        n_movies
    ):
        return False
    return n_movies <= VECTOR_SAMPLE_SIZE or should_use_cell_index(
        movies, queries, match
    )


def _nearest_movies(movies: DataFrame, match: MatchCriteria) -> DataFrame:
    """Find each movie's top ``matches`` among all other movies.

    Blocks form a ring: tile ``distance * n_blocks + block`` pairs a block with the one ``distance`` positions after it.
    Results from earlier waves provide the score lower bounds for the next wave.
    """
    queries = movies_as_queries(movies)
    n_slots = task_slots(movies.sparkSession)
    if (n_movies := movies.count()) <= VECTORS_PER_BLOCK:
        return _match_blocks(
            *_assign_brute_force_blocks(queries, movies, n_movies), match, None
        )
    if _should_partition(queries, movies, n_movies, match):
        return find_matches_with_pruning(
            queries, build_cell_index(movies, queries, match.cosine), match
        )
    n_blocks = _choose_ring_size(n_movies, n_slots)
    kernel = partial(match_both_ways, match=match)
    n_tiles = math.comb(n_blocks + 1, 2)
    tiles_per_wave = n_slots * num_blocks(WAVE_VISITS_PER_SLOT, VECTORS_PER_BLOCK)
    queries = queries.withColumn("block", assign_block("id", n_blocks))

    def search_wave(bounded_queries: DataFrame, tiles: range) -> DataFrame:
        distances = F.sequence(
            F.lit(tiles[0] // n_blocks), F.lit(tiles[-1] // n_blocks)
        )
        replicated = bounded_queries.withColumn("distance", F.explode(distances))
        distance = F.col("distance")
        positions = F.col("block"), F.pmod(F.col("block") - distance, F.lit(n_blocks))
        sides = (
            replicated.withColumn(
                "tile", distance * n_blocks + position - tiles[0]
            ).drop("distance")
            for position in positions
        )
        in_wave = F.col("tile").between(0, len(tiles) - 1)
        return map_tile_pairs(
            *(side.filter(in_wave) for side in sides),
            len(tiles),
            kernel,
            MATCHES_SCHEMA,
        )

    first_wave, *remaining_waves = (
        range(n_tiles)[start : start + tiles_per_wave]
        for start in range(0, n_tiles, tiles_per_wave)
    )
    match_lists = _merge_lists(
        search_wave(queries.withColumn("floor", F.lit(match.floor)), first_wave),
        match.limit,
    )
    checkpoints = Checkpoints()
    for tiles in remaining_waves:
        stale_checkpoints = checkpoints
        checkpoints = Checkpoints()
        accumulated = checkpoints.add(match_lists)
        stale_checkpoints.release()
        match_lists = _merge_lists(
            accumulated.union(
                search_wave(
                    checkpoints.add(_join_lower_bounds(queries, accumulated, match)),
                    tiles,
                )
            ),
            match.limit,
        )
    return match_lists


def _choose_ring_size(n_movies: int, n_slots: int) -> int:
    """Return the smallest block count that fits in memory, or slightly more if that leaves far fewer task slots idle."""

    def estimate_runtime(n_blocks: int) -> float:
        # Reading a movie and building its match list costs about as much as scoring it against half a block.
        block_size = n_movies / n_blocks
        return (
            num_blocks(math.comb(n_blocks + 1, 2), n_slots)
            * block_size
            * (block_size + VECTORS_PER_BLOCK / 2)
        )

    min_blocks = num_blocks(n_movies, VECTORS_PER_BLOCK)
    return min(
        range(min_blocks, min_blocks + math.isqrt(2 * n_slots)), key=estimate_runtime
    )


def _split_by_match_likelihood(
    movies: DataFrame, queries: DataFrame, match: MatchCriteria, fraction: float
) -> tuple[DataFrame, DataFrame]:
    """Split movies into the approximate ``fraction`` most likely to match the queries, and the remainder."""
    mean_query = sample_vectors(queries, "id", cosine=True).mean(axis=0)
    use_cosine = match.cosine

    @F.arrow_udf("double")
    def match_likelihood_udf(features: pa.Array) -> pa.Array:
        return pa.array(promise(compared_vectors(features, use_cosine), mean_query))

    scored_movies = checkpoint(
        movies.withColumn("promise", match_likelihood_udf("features"))
    )
    (cutoff,) = scored_movies.approxQuantile(
        "promise", [1 - fraction], fraction / 100
    ) or [0.0]
    is_likely = F.col("promise") > cutoff
    return scored_movies.filter(is_likely).drop("promise"), scored_movies.filter(
        ~is_likely
    ).drop("promise")


def _join_lower_bounds(
    queries: DataFrame, provisional_matches: DataFrame, match: MatchCriteria
) -> DataFrame:
    lower_bounds = provisional_matches.select(
        "id", F.get("matches.score", match.limit - 1).alias("floor")
    )
    return queries.join(lower_bounds, "id", "left").withColumn(
        "floor", F.coalesce("floor", F.lit(match.floor))
    )


def _match_in_rounds(
    queries: DataFrame,
    n_queries: int,
    movies: DataFrame,
    n_movies: int,
    match: MatchCriteria,
    excluded: DataFrame | None,
) -> DataFrame:
    """Search all movie blocks and return one merged match list per query."""
    n_blocks = num_blocks(n_movies, VECTORS_PER_BLOCK)

    def search_wave(
        wave_queries: DataFrame, wave_exclusions: DataFrame | None
    ) -> DataFrame:
        return _merge_lists(
            _match_blocks(
                *_assign_brute_force_blocks(wave_queries, movies, n_movies),
                match,
                wave_exclusions,
            ),
            match.limit,
        )

    n_waves = num_blocks(
        n_queries * n_blocks, WAVE_VISITS_PER_SLOT * task_slots(queries.sparkSession)
    )
    if n_waves == 1:
        return search_wave(queries, excluded)
    # Vector replication grows with queries times movies, so keep only one wave's copies on disk at a time.
    wave_results = []
    for wave in range(n_waves):
        in_wave = assign_block(F.xxhash64(F.col("id").cast("bigint")), n_waves) == wave
        match_lists = search_wave(
            queries.filter(in_wave),
            None if excluded is None else excluded.filter(in_wave),
        )
        wave_results.append(checkpoint(match_lists, free_shuffles=True))
    return reduce(DataFrame.union, wave_results)


def _assign_brute_force_blocks(
    queries: DataFrame, movies: DataFrame, n_movies: int
) -> tuple[DataFrame, DataFrame]:
    """Replicate each query to every ``block`` and assign each movie to one."""
    n_blocks = num_blocks(n_movies, VECTORS_PER_BLOCK)
    return queries.withColumn("block", explode_block_ids(n_blocks)), movies.withColumn(
        "block", assign_block("mid", n_blocks)
    )


def _match_blocks(
    queries: DataFrame,
    movies: DataFrame,
    match: MatchCriteria,
    excluded: DataFrame | None,
) -> DataFrame:
    if excluded is None:
        return search_blocks(
            queries, movies, partial(match_tile, match=match), MATCHES_SCHEMA
        )
    # Send exclusions to the tiles as separate rows. A join would shuffle and sort every replicated vector again.
    excluded_with_block = lookup_join(excluded, movies.select("mid", "block"), "mid")
    block_exclusions = excluded_with_block.groupBy("id", "block").agg(
        F.collect_set("mid").alias("excluded")
    )
    notes = block_exclusions.join(
        queries.select("id", "block"), ["id", "block"], "left_semi"
    )
    return search_blocks(
        queries, movies, partial(match_noted_tile, match=match), MATCHES_SCHEMA, notes
    )


def search_blocks(
    queries: DataFrame,
    movies: DataFrame,
    kernel: Callable[[pa.Table, pa.Table], Batches],
    schema: str,
    notes: DataFrame | None = None,
) -> DataFrame:
    """Run ``kernel`` on each movie ``block``, using enough tiles to hold its queries. Blocks without queries are skipped.

    ``notes`` holds metadata rows keyed by ``id`` and ``block``. They are passed with the tile's queries, flagged ``is_note``.
    """
    query_counts = dict(queries.groupBy("block").count().collect())
    tile_counts = [0] * (max(query_counts, default=0) + 1)
    for block, count in query_counts.items():
        tile_counts[block] = num_blocks(count, VECTORS_PER_BLOCK)
    # Add tiles to the most heavily loaded blocks so that no task slots sit idle while the last tiles run.
    for _ in range(-sum(tile_counts) % task_slots(queries.sparkSession)):
        tile_counts[
            max(
                query_counts, key=lambda block: query_counts[block] / tile_counts[block]
            )
        ] += 1
    first_tile = element_at_index(accumulate(tile_counts, initial=0), "block")
    n_tiles = element_at_index(tile_counts, "block")
    if notes is not None:
        queries = queries.unionByName(
            notes.withColumn("is_note", F.lit(True)), allowMissingColumns=True
        )
    queries = queries.withColumn(
        "tile", (first_tile + F.pmod(F.xxhash64("id"), n_tiles)).cast("int")
    )
    tile_ids = F.explode(
        F.sequence(first_tile.cast("int"), (first_tile + n_tiles - 1).cast("int"))
    )
    movies = movies.filter(n_tiles > 0).withColumn("tile", tile_ids)
    return map_tile_pairs(
        queries.drop("block"),
        movies.drop("block"),
        max(sum(tile_counts), 1),
        kernel,
        schema,
    )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr("stack(2, id, mid, mid, id) AS (id, mid)", "score")


def _merge_lists(match_lists: DataFrame, limit: int) -> DataFrame:
    """Merge each query's sorted lists into one top-k list. Single lists and entries below the k-th score skip the sort."""
    entries = F.flatten(F.collect_list("matches")).alias("matches")
    needs_merge = F.col("n_lists") > 1
    grouped = (
        repartition_evenly(match_lists, "id")
        .groupBy("id")
        .agg(entries, F.count("*").alias("n_lists"))
    )
    kth_score = F.when(
        needs_merge, F.get(F.sort_array("matches.score", asc=False), limit - 1)
    )
    # Lower the cutoff to include scores that tie with the k-th at ranking precision.
    cutoff = F.coalesce(
        kth_score - (2 + F.abs(kth_score)) / SCORE_SCALE, F.lit(float("-inf"))
    )
    candidates = F.filter("matches", lambda entry: entry["score"] >= F.col("lowest"))
    with_sort_keys = F.transform(
        candidates,
        lambda entry: F.struct(-quantize_score(entry["score"]), entry.alias("entry")),
    )
    merged = F.when(
        needs_merge, F.slice(F.sort_array(with_sort_keys)["entry"], 1, limit)
    ).otherwise(F.col("matches"))
    return with_opaque_column(
        with_opaque_column(grouped, "lowest", cutoff), "matches", merged
    ).select("id", "matches")
