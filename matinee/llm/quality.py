"""Rule-based line cleaning and document quality filtering, using only DataFrame functions.

Each row is processed independently: nothing is shuffled, and no step costs more than sorting
the document's words.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.functions.reuse import with_opaque_column
from matinee.llm.documents import (
    WHITE_SPACE,
    WORD_PATTERN,
    restore_rows_with_text,
    select_texts,
)
from matinee.llm.expressions import bind, total

SYMBOL_PATTERN = "[#*$%&|<>]"

# Terminal punctuation in Latin, CJK, Arabic and Indic scripts, optionally followed by closing quotes and brackets.
SENTENCE_END_PATTERN = rf"""[.!?:;…。！？؟।]["'”’»)\]」]*+[{WHITE_SPACE}]*+\z"""

# Separators between menu or breadcrumb entries, and navigation labels that appear on a line of their own.
MENU_SEPARATOR_PATTERN = r"\||[ \t][>»›•·/][ \t]"
MENU_ENTRIES = (
    "back to top",
    "contact us",
    "home",
    "log in",
    "menu",
    "next",
    "previous",
    "read more",
    "share",
    "sign in",
    "sign up",
    "skip to content",
)

# Phrases found in legal notices, consent banners and placeholder text.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "general public license",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "spdx-license-identifier",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)

LINE_VIOLATIONS = ("navigation", "boilerplate", "punctuation")


@dataclass(frozen=True)
class QualityRules:
    """Document-level thresholds, followed by line-level thresholds."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_percent: int = 50
    max_menu_entry_words: int = 4
    max_notice_words: int = 40
    max_symbols_per_word: float = 0.5


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return each document's quality metrics, filter decision and cleaned text.

    Metrics computed on the original text:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by trigrams that occur more than once;
    - ``base_failed``: too few words, or too many repeated words. Null and empty texts fail this check.

    A non-blank line is removed if it violates a rule, and ``n_<violation>_lines`` counts only its first violation:

    - ``navigation``: a menu entry, or short entries between separators;
    - ``boilerplate``: a short notice with a boilerplate phrase, or a duplicate of an earlier line;
    - ``punctuation``: no terminal punctuation, or a high symbol-to-word ratio.

    ``clean_text`` holds the remaining lines and ``lost_chars`` counts the code points in the removed lines. A
    document is ``kept`` unless it fails the base checks or cleaning removes too large a share of its lines' text.
    """
    return _with_quality_metrics(select_texts(docs), rules)


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows that ``assess_quality`` marks as ``kept``, with their text replaced by the cleaned text."""
    assessed = _with_quality_metrics(select_texts(docs, whole_rows=True), rules)
    return restore_rows_with_text(
        with_opaque_column(assessed, "kept", F.col("kept")).filter("kept"),
        F.col("clean_text"),
    )


def _with_quality_metrics(df: DataFrame, rules: QualityRules) -> DataFrame:
    def filter_lines(violation: str | None) -> Column:
        return F.filter("lines", lambda line: line.fault.eqNullSafe(violation))

    tokenised = df.withColumns(
        {
            "words": F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0),
            "lines": _classify_lines(F.col("text"), rules),
        }
    )
    metrics = tokenised.select(
        *(name for name in df.columns if name != "text"),
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOL_PATTERN)).cast("bigint").alias("n_symbols"),
        F.size(F.filter("lines", lambda line: line.repeated))
        .cast("bigint")
        .alias("n_dup_lines"),
        _count_repeated_words(F.col("words")).cast("bigint").alias("n_repeat_words"),
        *(
            F.size(filter_lines(violation)).cast("bigint").alias(f"n_{violation}_lines")
            for violation in LINE_VIOLATIONS
        ),
        total(F.col("lines"), lambda line: F.length(line.text)).alias("line_chars"),
        total(
            F.col("lines"),
            lambda line: F.nvl2(line.fault, F.length(line.text), F.lit(0)),
        ).alias("lost_chars"),
        F.array_join(filter_lines(None).text, "\n").alias("clean_text"),
    )
    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    exceeds_loss_limit = 100 * F.col("lost_chars") > rules.max_lost_percent * F.col(
        "line_chars"
    )
    return metrics.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & ~exceeds_loss_limit}
    ).drop("line_chars")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams, found by sorting position-tagged trigrams and comparing neighbours."""

    def build_trigram_entry(position: Column) -> Column:
        return F.concat_ws(
            " ",
            words[position],
            words[position + 1],
            words[position + 2],
            position.cast("string"),
        )

    def parse_position(entry: Column) -> Column:
        return F.substring_index(entry, " ", -1).cast("int")

    def find_repeated_positions(entries: Column) -> Column:
        duplicate_indices = bind(
            F.transform(entries, lambda entry: F.substring_index(entry, " ", 3)),
            lambda trigrams: F.filter(
                F.sequence(F.lit(1), F.size(trigrams) - 1),
                lambda i: trigrams[i] == trigrams[i - 1],
            ),
        )
        return F.flatten(
            F.transform(
                duplicate_indices,
                lambda i: F.array(
                    parse_position(entries[i - 1]), parse_position(entries[i])
                ),
            )
        )

    positions = bind(
        F.sort_array(
            F.transform(F.sequence(F.lit(0), F.size(words) - 3), build_trigram_entry)
        ),
        find_repeated_positions,
    )
    covered = F.flatten(
        F.transform(
            F.array_distinct(positions),
            lambda position: F.array(position, position + 1, position + 2),
        )
    )
    return F.when(F.size(words) > 3, F.size(F.array_distinct(covered))).otherwise(0)


def _classify_lines(text: Column, rules: QualityRules) -> Column:
    """Return ``place, text, repeated, fault`` structs in line order. Duplicate lines are found by sorting on text."""

    def classify_line(line: Column, previous: Column) -> Column:
        has_words = line.text.rlike(WORD_PATTERN)
        is_duplicate = has_words & line.text.eqNullSafe(previous.text)
        violation = F.when(has_words, _first_violation(line.text, is_duplicate, rules))
        return F.struct(
            line.place.alias("place"),
            line.text.alias("text"),
            is_duplicate.alias("repeated"),
            violation.alias("fault"),
        )

    def classify_sorted_lines(lines: Column) -> Column:
        return F.transform(
            lines, lambda line, i: classify_line(line, F.get(lines, i - 1))
        )

    indexed_lines = F.transform(
        F.split(text, "\n"),
        lambda line, position: F.struct(line.alias("text"), position.alias("place")),
    )
    return F.sort_array(bind(F.sort_array(indexed_lines), classify_sorted_lines))


def _first_violation(line: Column, is_duplicate: Column, rules: QualityRules) -> Column:
    """Return the first rule a non-blank line violates, or null. Words are counted only after a cheaper check matches."""

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(line, F.lit(pattern))

    def has_short_entries(n_separators: Column) -> Column:
        return (n_separators > 1) & (
            count_matches(WORD_PATTERN)
            <= rules.max_menu_entry_words * (n_separators + 1)
        )

    def has_boilerplate_phrase(lowercased: Column) -> Column:
        return F.exists(
            F.lit(list(BOILERPLATE_PHRASES)),
            lambda phrase: F.contains(lowercased, phrase),
        )

    is_menu = bind(count_matches(MENU_SEPARATOR_PATTERN), has_short_entries)
    is_menu_entry = line.rlike(
        rf"(?i)\A[\s\p{{Punct}}]*+({'|'.join(MENU_ENTRIES)})[\s\p{{Punct}}]*+\z"
    )
    is_notice = bind(F.lower(line), has_boilerplate_phrase) & (
        count_matches(WORD_PATTERN) <= rules.max_notice_words
    )
    exceeds_symbol_ratio = bind(
        count_matches(SYMBOL_PATTERN),
        lambda n_symbols: (n_symbols > 0)
        & (n_symbols > rules.max_symbols_per_word * count_matches(WORD_PATTERN)),
    )
    return (
        F.when(is_menu | is_menu_entry, "navigation")
        .when(is_duplicate | is_notice, "boilerplate")
        .when(exceeds_symbol_ratio | ~line.rlike(SENTENCE_END_PATTERN), "punctuation")
    )
