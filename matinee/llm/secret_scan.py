"""Detect and redact credentials using only DataFrame functions, without a shuffle.

Three regexes match common credential formats. Randomness tests then detect keys that match no known format:

1. Each long token is assigned the smallest encoding whose alphabet contains all of its characters.
2. Three statistics measure its deviation from uniform sampling of that alphabet: chi-squared on symbol counts,
   a runs test around the alphabet's midpoint, and the serial correlation of adjacent symbols.
3. For words, paths and identifiers, this deviation grows with the square root of the length. A token's p-value is
   the probability that such a string would look at least as random, so short tokens provide little evidence.
4. A length-weighted Benjamini-Hochberg procedure selects tokens per document at a given false discovery rate (FDR).
"""

import math
import string
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.llm.documents import restore_rows_with_text, select_texts
from matinee.llm.expressions import (
    bind,
    substring_from_blocks,
    prefix_scan,
    split_text_blocks,
    total,
)

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_CHARS = 8
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{12,}"
LONG_HEX_PATTERN = "[0-9a-f]{32,}"
LONG_TOKEN_PATTERN = "[A-Za-z0-9+/_-]{20,}"
PLAIN_TOKEN_PATTERN = r"\A([A-Z]?[a-z+/_-]+|[A-Z+/_-]+|[0-9+/_-]+)\z"

# Tie-break order for spans with the same start offset.
PATTERN_KINDS = ("assign", "access", "hex")
SECRET_KINDS = (*PATTERN_KINDS, "random")

# Ordered by size: hexadecimal, base 32 and base 36 in either case, base 62, base 64 and its URL-safe variant.
ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    "234567" + string.ascii_lowercase,
    "234567" + string.ascii_uppercase,
    string.digits + string.ascii_lowercase,
    string.digits + string.ascii_uppercase,
    string.digits + string.ascii_uppercase + string.ascii_lowercase,
    "+/" + string.digits + string.ascii_uppercase + string.ascii_lowercase,
    "-_" + string.digits + string.ascii_uppercase + string.ascii_lowercase,
)

# An ordinary string of n characters deviates from random by at least ORDINARY_DRIFT * sqrt(n) standard errors.
ORDINARY_DRIFT = 0.9


def find_secrets(docs: DataFrame, discovery_rate: float = 0.05) -> DataFrame:
    """Return ``doc_id`` and the detected secret ``spans``, an array of ``kind, start, end``, for each document.

    Offsets are zero-based code points, end-exclusive. Spans are sorted by start, then in ``SECRET_KINDS`` order.
    Spans of the same kind never overlap, and a ``random`` span is dropped if another span covers it.
    Null and empty texts produce an empty array.
    """
    return select_texts(docs).select(
        "doc_id", secret_spans(F.col("text"), discovery_rate).alias("spans")
    )


def redact_secrets(
    docs: DataFrame, discovery_rate: float = 0.05, placeholder: str = "[SECRET]"
) -> DataFrame:
    """Return all rows, replacing each secret or group of overlapping secrets in the text with one ``placeholder``."""
    df = select_texts(docs, whole_rows=True)
    redacted = bind(
        secret_spans(df.text, discovery_rate),
        lambda spans: _redact_spans(df.text, spans, placeholder),
    )
    return restore_rows_with_text(
        df.withColumn("redacted", redacted), F.col("redacted")
    )


def secret_spans(text: Column, discovery_rate: float = 0.05) -> Column:
    """Build the ``spans`` expression of ``find_secrets`` for a non-null text column."""

    def has_long_value(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match.text, ASSIGNMENT_PATTERN, 2))
            >= MIN_ASSIGNED_CHARS
        )

    def to_spans(matches: Column, kind: str) -> Column:
        order = F.lit(SECRET_KINDS.index(kind)).alias("order")
        return F.transform(
            matches,
            lambda match: F.struct(
                match.start.alias("start"), order, match.end.alias("end")
            ),
        )

    def drop_covered_random_spans(sorted_spans: Column) -> Column:
        return bind(
            prefix_scan(sorted_spans.end, F.greatest),
            lambda max_ends: F.filter(
                sorted_spans,
                lambda span, i: (span.order < len(PATTERN_KINDS))
                | (span.end > max_ends[i]),
            ),
        )

    def label_span(span: Column) -> Column:
        return F.struct(
            F.lit(list(SECRET_KINDS))[span.order].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        )

    all_spans = F.concat(
        to_spans(
            F.filter(_find_matches(text, ASSIGNMENT_PATTERN), has_long_value), "assign"
        ),
        to_spans(_find_matches(text, ACCESS_KEY_PATTERN), "access"),
        to_spans(_find_matches(text, LONG_HEX_PATTERN), "hex"),
        to_spans(
            _filter_by_fdr(_find_matches(text, LONG_TOKEN_PATTERN), discovery_rate),
            "random",
        ),
    )
    return F.transform(
        bind(F.sort_array(all_spans), drop_covered_random_spans), label_span
    )


def randomness_z_scores(token: Column) -> Column:
    """Return the ``uniformity, runs, serial`` z-scores, or null if the token is plain or matches no encoding."""
    candidates = [
        F.when(F.btrim(token, F.lit(alphabet)) == "", F.lit(alphabet))
        for alphabet in ALPHABETS
    ]
    alphabet = F.when(~token.rlike(PLAIN_TOKEN_PATTERN), F.coalesce(*candidates))
    return bind(
        alphabet,
        lambda symbols: F.when(
            symbols.isNotNull(), _randomness_statistics(token, symbols)
        ),
    )


def _randomness_statistics(token: Column, alphabet: Column) -> Column:
    length = F.length(token).cast("double")
    n_symbols = F.length(alphabet).cast("double")

    def squared_count(symbol: Column) -> Column:
        return F.pow(length - F.length(F.replace(token, symbol)), 2)

    chi_squared = (
        total(F.split(alphabet, ""), squared_count, "double") * n_symbols / length
        - length
    )

    def multiply_adjacent(centred: Column) -> Column:
        return F.transform(
            F.slice(centred, 2, F.size(centred)), lambda value, i: value * centred[i]
        )

    def compute_z_scores(products: Column) -> Column:
        n_pairs = length - 1
        n_sign_changes = F.size(F.filter(products, lambda product: product < 0))
        covariance = total(products, lambda product: product, "double") / n_pairs
        return F.struct(
            (
                (chi_squared - (n_symbols - 1))
                / F.sqrt(2 * (n_symbols - 1) * n_pairs / length)
            ).alias("uniformity"),
            ((2 * n_sign_changes - n_pairs) / F.sqrt(n_pairs)).alias("runs"),
            (covariance / ((n_symbols * n_symbols - 1) / 12) * F.sqrt(n_pairs)).alias(
                "serial"
            ),
        )

    values = F.transform(
        F.split(token, ""),
        lambda symbol: F.position(symbol, alphabet) - (n_symbols + 1) / 2,
    )
    return bind(bind(values, multiply_adjacent), compute_z_scores)


def _p_value(token: Column) -> Column:
    def to_p_value(z_scores: Column) -> Column:
        distance = F.sqrt(
            z_scores.uniformity**2 + z_scores.runs**2 + z_scores.serial**2
        )
        return bind(distance - ORDINARY_DRIFT * F.sqrt(F.length(token)), _normal_cdf)

    return bind(randomness_z_scores(token), to_p_value)


def _normal_cdf(z: Column) -> Column:
    """Approximate the standard normal CDF using Abramowitz and Stegun formula 26.2.17."""
    coefficients = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)
    t = 1 / (1 + 0.2316419 * F.abs(z))
    series = reduce(
        lambda acc, coefficient: t * (coefficient + acc),
        reversed(coefficients),
        F.lit(0.0),
    )
    tail = F.exp(-z * z / 2) / math.sqrt(2 * math.pi) * series
    return F.when(z < 0, tail).otherwise(1 - tail)


def _filter_by_fdr(tokens: Column, fdr: float) -> Column:
    """Keep tokens that pass the Benjamini-Hochberg step-up procedure at ``fdr``, weighted by log token length."""

    def weight(token: Column) -> Column:
        return F.log(token.end - token.start)

    def score_token(token: Column) -> Column:
        weighted_p = _p_value(token.text) / weight(token)
        return F.struct(
            weighted_p.alias("p"), token.start.alias("start"), token.end.alias("end")
        )

    def apply_step_up(ranked: Column) -> Column:
        passing_ranks = bind(
            total(ranked, weight, "double"),
            lambda total_weight: F.transform(
                ranked,
                lambda token, i: F.when(token.p * total_weight <= fdr * (i + 1), i + 1),
            ),
        )
        return F.slice(ranked, 1, F.coalesce(F.array_max(passing_ranks), F.lit(0)))

    return bind(
        F.sort_array(
            F.filter(
                F.transform(tokens, score_token), lambda token: token.p.isNotNull()
            )
        ),
        apply_step_up,
    )


def _find_matches(text: Column, pattern: str) -> Column:
    """Return all regex matches as ``text, start, end``, deriving offsets from cumulative match and gap lengths."""

    def add_offsets(matches: Column) -> Column:
        def to_struct(match: Column, end: Column) -> Column:
            return F.struct(
                match.alias("text"),
                (end - F.length(match)).alias("start"),
                end.alias("end"),
            )

        gaps = F.when(
            F.size(matches) > 0, F.slice(F.split(text, pattern), 1, F.size(matches))
        ).otherwise(matches)
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        return F.zip_with(
            matches,
            F.slice(
                prefix_scan(lengths, lambda left, right: left + right),
                2,
                F.size(matches),
            ),
            to_struct,
        )

    return bind(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def _redact_spans(text: Column, spans: Column, placeholder: str) -> Column:
    def extract_gaps(blocks: Column, max_ends: Column) -> Column:
        def gap_before(span: Column, i: Column) -> Column:
            return F.when(
                span.start >= max_ends[i],
                substring_from_blocks(blocks, max_ends[i], span.start),
            )

        return F.array_append(
            F.transform(spans, gap_before),
            substring_from_blocks(blocks, F.element_at(max_ends, -1), F.length(text)),
        )

    gaps = bind(
        split_text_blocks(text),
        lambda blocks: bind(
            prefix_scan(spans.end, F.greatest), partial(extract_gaps, blocks)
        ),
    )
    # A span that overlaps an earlier one has a null gap. array_join skips nulls, so no extra placeholder is added.
    return F.when(F.size(spans) > 0, F.array_join(gaps, placeholder)).otherwise(text)
