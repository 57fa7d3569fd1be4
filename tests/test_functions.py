"""Tests for column expressions against hand-computed values."""

from datetime import date

from pyspark.sql import functions as F

from matinee.functions import lists, numbers, text, times
from matinee.functions.reuse import with_opaque_column
from tests.support import create_dataframe, get_physical_plan


def apply(function, values, data_type="string"):
    df = create_dataframe([(value,) for value in values], f"value {data_type}")
    return dict(df.select("value", function(F.col("value"))).collect())


def test_split_fields_drops_only_trailing_empty_fields():
    cases = {
        "a|b||": ["a", "b"],
        "|a": ["", "a"],
        "a||b": ["a", "", "b"],
        "||": [],
        "": [""],
        None: None,
    }
    assert apply(lambda value: text.split_fields(value, "|"), cases) == cases


def test_trim_padding_strips_control_characters_but_keeps_non_ascii_whitespace():
    cases = {"\t a b \r\n": "a b", "\x00a\x1f": "a", " a ": " a ", "  ": ""}
    assert apply(text.trim_padding, cases) == cases


def test_search_terms_are_alphanumeric_tokens():
    cases = {
        "Don't STOP-2": ["don", "t", "stop", "2"],
        "Café|Москва🎬東京": ["café", "москва", "東京"],
        "?!": [],
    }
    assert apply(text.search_terms, cases) == cases


def test_preferred_genre_is_lowercased_first_word():
    cases = {"Science Fiction": "science", "Noir": "noir", " Noir": "", None: None}
    assert apply(text.preferred_genre, cases) == cases


def test_integer_parsing_is_strict():
    cases = {"007": 7, "+7": 7, "0" * 30 + "7": 7, str(-(2**63)): -(2**63)}
    cases |= dict.fromkeys([str(2**63), " 7", "7\n", "7.0", "", "-", "٧", None])
    assert apply(numbers.parse_integer, cases) == cases


def test_decimal_parsing_is_strict():
    cases = {"4": 4.0, "-0.25": -0.25, "+04.50": 4.5}
    cases |= dict.fromkeys(
        ["4.", ".5", "1e1", "NaN", "Infinity", "4.5d", "4.5 ", f"{2**63}.0", ""]
    )
    assert apply(numbers.parse_decimal, cases) == cases


def test_half_star_bin_rounds_half_up():
    cases = {0.0: 0, 0.24: 0, 0.25: 1, 0.5: 1, 2.25: 5, 5.0: 10, 5.25: 11, -1.0: -2}
    assert apply(numbers.half_star_bin, cases, "double") == cases


def test_name_hash_wraps_on_overflow_and_uses_utf16_code_units():
    cases = {
        "": 0,
        "Aa": 2112,
        "BB": 2112,
        "movie_user": -1829411974,
        "😀": 0xD83D * 31 + 0xDE00,
    }
    cases |= {"é\n": 0xE9 * 31 + 10, "a😀\x00": ((97 * 31 + 0xD83D) * 31 + 0xDE00) * 31}
    assert apply(numbers.name_hash, cases) == cases


def test_timestamps_are_normalized_to_seconds():
    cases = {
        1554349689: 1554349689,
        1554349689999: 1554349689,
        10**11: 10**11,
        10**11 + 1: 10**8,
        -1: -1,
    }
    assert apply(times.in_seconds, cases, "bigint") == cases


def test_months_change_at_midnight_utc():
    cases = {1735689599: "202412", 1735689600: "202501", 0: "197001", -1: "196912"}
    assert (
        apply(
            lambda value: times.format_year_month(times.to_year_month(value)),
            cases,
            "bigint",
        )
        == cases
    )


def test_release_date_parses_only_valid_dates_in_supported_formats():
    cases = dict.fromkeys(
        ["March 4, 1998", "March 04, 1998", "1998-03-04"], date(1998, 3, 4)
    )
    cases |= dict.fromkeys(
        [
            "February 29, 1999",
            "march 4, 1998",
            "Mar 4, 1998",
            "1998",
            "1998-3-4",
            "1998-03-04\n",
        ]
    )
    assert apply(times.release_date, cases) == cases


def test_top_entries_breaks_ties_by_lowest_id():
    df = create_dataframe(
        [(0, [(5, 0.7), (2**63 - 1, 0.9), (-(2**63), 0.7), (3, 0.9)])], "similar_movies"
    )
    (top_neighbors,) = df.select(lists.top_entries("neighbors", 3)).first()
    assert top_neighbors == [(3, 0.9), (2**63 - 1, 0.9), (-(2**63), 0.7)]


def test_opaque_column_is_evaluated_once(spark):
    df = with_opaque_column(spark.range(3), "digest", F.md5(F.col("id").cast("string")))
    result_df = df.filter(F.col("digest") > "5").select(F.length("digest"))
    assert get_physical_plan(result_df).count("md5(") == 1
