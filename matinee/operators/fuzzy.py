"""Typo-tolerant genre search.

Queries and genre terms are equi-joined on blocking keys. Any two strings within the allowed edit
distance are guaranteed to share a key, so the distance is computed only for those candidate pairs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.functions.lists import collect_sorted
from matinee.functions.text import search_terms
from matinee.operators.ranking import top_n_per_group
from matinee.operators.skew import lookup_join

MAX_RESULTS = 100
MAX_EDIT_DISTANCE = 2

# Queries up to this length use deletion variants as blocking keys. Their number grows quadratically with length.
MAX_SHORT_QUERY_LENGTH = 15


def allowed_edits(query: Column) -> Column:
    """Return the maximum edit distance for a query: 0 for up to two characters, 1 for up to five, otherwise 2."""
    return (
        F.when(F.length(query) <= 2, 0)
        .when(F.length(query) <= 5, 1)
        .otherwise(MAX_EDIT_DISTANCE)
    )


def fuzzy_match_terms(
    queries: DataFrame, terms: DataFrame, swaps: bool = False
) -> DataFrame:
    """Match distinct ``query`` and ``term`` values, returning the pairs within the allowed number of ``edits``."""
    query_keys = queries.select(
        "query", F.explode(_query_blocking_keys(F.col("query"))).alias("key")
    )
    term_keys = terms.select(
        "term", F.explode(_term_blocking_keys(F.col("term"))).alias("key")
    )
    edits = (_osa_distance if swaps else F.levenshtein)(
        F.col("query"), F.col("term"), MAX_EDIT_DISTANCE
    ).alias("edits")
    candidates = query_keys.join(term_keys, "key").select("query", "term", edits)
    return candidates.filter(
        F.col("edits").between(0, allowed_edits(F.col("query")))
    ).distinct()


def search_by_genre(
    requests: DataFrame,
    movies: DataFrame,
    limit: int = MAX_RESULTS,
    swaps: bool = False,
) -> DataFrame:
    """Return movies with a genre term that fuzzy-matches each genre request, ordered by ``edits``, then ``mid``.

    With ``swaps``, transposing two adjacent characters counts as one edit instead of two.
    """
    genre_requests = requests.filter(
        (F.col("kind") == "genres") & F.isnotnull("query_text")
    )
    genre_requests = genre_requests.select(
        "request_id", F.lower("query_text").alias("query")
    )
    postings = movies.select(
        "mid", F.explode(F.array_distinct(search_terms(F.col("genres")))).alias("term")
    )
    # All movies for a term tie on edit distance, so only the first `limit` per term are needed.
    posting_lists = (
        top_n_per_group(postings, ["term"], ["mid"], limit)
        .groupBy("term")
        .agg(F.collect_list("mid").alias("mids"))
    )
    matched_terms = fuzzy_match_terms(
        genre_requests.select("query").distinct(),
        postings.select("term").distinct(),
        swaps,
    )
    matches = lookup_join(matched_terms, posting_lists, "term").select(
        "query", "edits", F.explode("mids").alias("mid")
    )
    min_edits = matches.groupBy("query", "mid").agg(F.min("edits").alias("edits"))
    top_matches = top_n_per_group(min_edits, ["query"], ["edits", "mid"], limit)
    results = top_matches.groupBy("query").agg(
        collect_sorted(["pos"], F.struct("pos", "mid", "edits")).alias("movies")
    )
    return lookup_join(genre_requests, results, "query").select(
        "request_id", F.inline("movies")
    )


def _osa_distance(left: Column, right: Column, most: int) -> Column:
    """Return the optimal string alignment distance, or null above ``most``. Tries each edit at the first mismatch."""
    if most == 0:
        return F.when(left == right, 0)

    def distance_from(pos: Column) -> Column:
        def suffix_distance(left_skip: int, right_skip: int) -> Column:
            return _osa_distance(
                F.substr(left, pos + left_skip),
                F.substr(right, pos + right_skip),
                most - 1,
            )

        is_swap = F.substr(left, pos, F.lit(2)) == F.reverse(
            F.substr(right, pos, F.lit(2))
        )
        return 1 + F.least(
            suffix_distance(1, 1),
            suffix_distance(1, 0),
            suffix_distance(0, 1),
            F.when(is_swap, suffix_distance(2, 2)),
        )

    char_matches = F.zip_with(
        F.split(left, ""), F.split(right, ""), lambda x, y: x.eqNullSafe(y)
    )
    first_mismatch = F.array(F.array_position(char_matches, False).cast("int"))
    return F.when(left == right, 0).otherwise(
        F.transform(first_mismatch, distance_from)[0]
    )


def _query_blocking_keys(query: Column) -> Column:
    """Build a query's blocking keys: deletion variants if it is short, otherwise three segments.

    Strings within k edits become equal after deleting up to k characters from each. For a long query,
    two edits leave at least one of the three segments intact. Each segment omits its last character,
    so that a transposition cannot affect two segments.
    """
    query_array = F.array(query)
    max_edits = allowed_edits(query)
    return (
        F.when(
            F.length(query) > MAX_SHORT_QUERY_LENGTH,
            _split_segments(query, _segment_length(F.length(query)), F.lit(0)),
        )
        .when(max_edits == 0, query_array)
        .when(max_edits == 1, _deletion_variants(query_array))
        .otherwise(_deletion_variants(_deletion_variants(query_array)))
    )


def _term_blocking_keys(term: Column) -> Column:
    """Build blocking keys covering every query that could match, since edits change the length and shift segments."""
    length = F.length(term)
    empty_array = F.array().cast("array<string>")
    sizes = F.sequence(
        _segment_length(length - MAX_EDIT_DISTANCE),
        _segment_length(length + MAX_EDIT_DISTANCE),
    )
    shifts = F.sequence(F.lit(-MAX_EDIT_DISTANCE), F.lit(MAX_EDIT_DISTANCE))

    def shifted_segments(size: Column) -> Column:
        return F.flatten(
            F.transform(shifts, lambda shift: _split_segments(term, size, shift))
        )

    segments = F.flatten(F.transform(sizes, shifted_segments))
    return F.array_union(
        F.when(
            length - MAX_EDIT_DISTANCE <= MAX_SHORT_QUERY_LENGTH,
            _deletion_variants(_deletion_variants(F.array(term))),
        ).otherwise(empty_array),
        F.when(length + MAX_EDIT_DISTANCE > MAX_SHORT_QUERY_LENGTH, segments).otherwise(
            empty_array
        ),
    )


def _deletion_variants(texts: Column) -> Column:
    """Return the input strings and all their single-character deletions."""

    def generate_variants(text: Column) -> Column:
        positions = F.sequence(F.lit(0), F.length(text))
        return F.transform(
            positions, lambda pos: F.concat(F.left(text, pos), F.substr(text, pos + 2))
        )

    return F.array_distinct(F.flatten(F.transform(texts, generate_variants)))


def _segment_length(length: Column) -> Column:
    return F.floor(length / 3).cast("int")


def _split_segments(text: Column, size: Column, shift: Column) -> Column:
    return F.array(
        *(F.substr(text, size * index + shift + 1, size - 1) for index in range(3))
    )
