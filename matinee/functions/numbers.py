"""Strict numeric parsing, score quantization for ranking, and user id hashing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"

# Scores equal to nine decimal places are tied, so floating-point summation order does not affect ranking.
SCORE_SCALE = 1e9


def parse_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a bigint; return null on overflow or other input, including spaces."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a 64-bit integer with an optional fractional part as a double; return null otherwise, including for NaN."""
    integer_part = F.substring_index(text, ".", 1).try_cast("bigint")
    return F.when(
        text.rlike(DECIMAL_PATTERN) & integer_part.isNotNull(), text.try_cast("double")
    )


def quantize_score(score: Column | str) -> Column:
    """Scale and round a score to ranking precision, avoiding the decimal string conversion that ``round`` does."""
    return F.rint((F.col(score) if isinstance(score, str) else score) * SCORE_SCALE)


def strict_threshold(threshold: float) -> float:
    """Return the cutoff a score must exceed to be strictly greater than ``threshold`` at ranking precision."""
    return threshold + 0.5 / SCORE_SCALE


def deterministic_uniform(seed: int, *columns: str) -> Column:
    """Hash the seed and column values to a uniform number in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / 2**53


def half_star_bin(score: Column) -> Column:
    """Bin a score to the nearest half star, rounding half up: 0.25 is bin 1 and 5.0 is bin 10."""
    return F.floor(score / 0.5 + 0.5)


def name_hash(name: Column) -> Column:
    """Compute the web tier's user id: ``h = 31 * h + unit`` over UTF-16 code units, as a signed 32-bit integer."""

    def update_hash(acc: Column, char: Column) -> Column:
        code_point = F.ascii(char)
        # Code points above U+FFFF are encoded as a surrogate pair.
        high = 0xD800 + F.shiftright(code_point - 0x10000, 10)
        low = 0xDC00 + code_point % 0x400
        return (
            F.when(code_point <= 0xFFFF, acc * 31 + code_point).otherwise(
                (acc * 31 + high) * 31 + low
            )
            % 2**32
        )

    unsigned_hash = F.aggregate(F.split(name, ""), F.lit(0).cast("bigint"), update_hash)
    return ((unsigned_hash + 2**31) % 2**32 - 2**31).cast("int")
