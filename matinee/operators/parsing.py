"""Parse input file lines and log lines into typed rows, with a rejection reason for each invalid line."""

import operator
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee import schemas
from matinee.functions.numbers import parse_decimal, parse_integer
from matinee.functions.reuse import with_opaque_column
from matinee.functions.text import split_fields, trim_padding
from matinee.operators.skew import lookup_join

# The prefix that the web tier writes before each rating call in its log.
RATING_MARKER = "MOVIE_RATING_PREFIX:"


@dataclass(frozen=True)
class RecordLayout:
    """The delimiter and per-field parsers of an unquoted record. Extra fields are ignored."""

    delimiter: str
    fields: Mapping[str, Callable[[Column], Column]]

    def parse(self, df: DataFrame, text_column: str) -> DataFrame:
        """Add the typed fields parsed from ``text_column``, and a rejection ``reason`` that is null on success."""
        typed_fields = [
            parser(F.get("_pieces", index)).alias(name)
            for index, (name, parser) in enumerate(self.fields.items())
        ]
        numeric_fields = [
            name for name, parser in self.fields.items() if parser is not trim_padding
        ]
        has_too_few_fields = F.size("_pieces") < len(typed_fields)
        has_bad_number = reduce(operator.or_, map(F.isnull, numeric_fields))
        reason = F.when(has_too_few_fields, "too_few_fields").when(
            has_bad_number, "bad_number"
        )
        tokenized = with_opaque_column(
            df, "_pieces", split_fields(F.col(text_column), self.delimiter)
        )
        parsed = with_opaque_column(
            tokenized, "_fields", F.struct(*typed_fields)
        ).select("*", "_fields.*")
        return parsed.withColumn("reason", reason).drop("_pieces", "_fields")


_RATING_FIELDS = {
    "uid": parse_integer,
    "mid": parse_integer,
    "score": parse_decimal,
    "ts": parse_integer,
}

FILE_LAYOUTS = {
    "movies": RecordLayout(
        "^",
        {
            "mid": parse_integer,
            **dict.fromkeys(schemas.MOVIE_TEXT_COLUMNS, trim_padding),
        },
    ),
    "ratings": RecordLayout(",", _RATING_FIELDS),
    "tags": RecordLayout(
        ",",
        {
            "uid": parse_integer,
            "mid": parse_integer,
            "tag": trim_padding,
            "ts": parse_integer,
        },
    ),
}
EVENT_LAYOUT = RecordLayout("|", _RATING_FIELDS)

VALIDATION_COLUMNS = ("line_id", "file_name", "kind", "reason", "line")


def parse_valid_rows(lines: DataFrame, kind: str) -> DataFrame:
    """Parse the lines of one kind and return the valid ones as ``line_id`` and the typed fields."""
    return (
        _parse_kind(lines, kind)
        .filter(F.isnull("reason"))
        .select("line_id", *FILE_LAYOUTS[kind].fields)
    )


def validate_lines(lines: DataFrame, kinds: Iterable[str] = FILE_LAYOUTS) -> DataFrame:
    """Return each input line with its rejection ``reason``, which is null for valid lines."""
    per_kind = [_parse_kind(lines, kind).select(*VALIDATION_COLUMNS) for kind in kinds]
    return reduce(DataFrame.unionByName, per_kind)


def find_rejected_lines(
    lines: DataFrame, kinds: Iterable[str] = FILE_LAYOUTS
) -> DataFrame:
    """Return the raw lines that fail validation, with the rejection reason."""
    return validate_lines(lines, kinds).filter(F.isnotnull("reason"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line once, for jobs that need both valid and rejected rows.

    Valid rows have their typed fields. Rejected rows keep the raw line and have a ``reason``.
    """
    per_kind = [_parse_kind(lines, kind) for kind in FILE_LAYOUTS]
    parsed = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), per_kind)
    return parsed.withColumn("line", F.when(F.isnotnull("reason"), F.col("line")))


def select_valid_rows(parsed: DataFrame, kind: str) -> DataFrame:
    """Select the same rows as ``parse_valid_rows`` from the output of ``parse_lines``."""
    return parsed.filter((F.col("kind") == kind) & F.isnull("reason")).select(
        "line_id", *FILE_LAYOUTS[kind].fields
    )


def select_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Select the same rows as ``find_rejected_lines`` from the output of ``parse_lines``."""
    return parsed.filter(F.isnotnull("reason")).select(*VALIDATION_COLUMNS)


def validate_files(lines: DataFrame) -> DataFrame:
    """Summarize the errors per file, and how many lines load if any invalid line rejects the whole file."""
    bad_line_id = F.when(F.isnotnull("reason"), F.col("line_id"))
    counts = (
        validate_lines(lines)
        .groupBy("file_name", "kind")
        .agg(
            F.count("*").alias("n_lines"),
            F.count(bad_line_id).alias("n_bad"),
            F.min(bad_line_id).alias("first_bad_line_id"),
        )
    )
    return counts.withColumn(
        "n_loaded", F.when(F.col("n_bad") == 0, F.col("n_lines")).otherwise(0)
    )


def filter_valid_files(lines: DataFrame, validation_results: DataFrame) -> DataFrame:
    """Keep only the lines of files in which ``validate_files`` found no errors."""
    return lookup_join(
        lines,
        validation_results.filter(F.col("n_bad") > 0),
        ["file_name", "kind"],
        "left_anti",
    )


def extract_payloads(log: DataFrame) -> DataFrame:
    """Extract the trimmed text between a log line's first marker and the next marker or the end of the line.

    A line is kept only if something other than further markers follows its first marker.
    """
    after_marker = F.get(F.split("line", RATING_MARKER, 2), 1)
    has_payload = F.col("line").contains(RATING_MARKER) & (
        F.replace(after_marker, F.lit(RATING_MARKER)) != ""
    )
    payload = trim_padding(F.substring_index(after_marker, RATING_MARKER, 1))
    return log.filter(has_payload).select("log_id", payload.alias("payload"))


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Add ``uid, mid, score, ts`` from each payload, and the ``reason`` if it is malformed."""
    return EVENT_LAYOUT.parse(payloads, "payload")


def format_log_line() -> Column:
    """Format a rating call as a log line that ``extract_payloads`` and ``parse_payloads`` can read back."""
    values = (F.col(name).cast("string") for name in EVENT_LAYOUT.fields)
    return F.concat(F.lit(RATING_MARKER), F.concat_ws(EVENT_LAYOUT.delimiter, *values))


def _parse_kind(lines: DataFrame, kind: str) -> DataFrame:
    return FILE_LAYOUTS[kind].parse(lines.filter(F.col("kind") == kind), "line")
