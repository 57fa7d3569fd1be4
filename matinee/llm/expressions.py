"""Column expression helpers for per-row operators built on Spark's array functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SCAN_BLOCK = 256
TEXT_BLOCK = 1024


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once even if it is reused or read in an array lambda."""
    return F.transform(F.array(value), func)[0]


def total(
    items: Column, value_fn: Callable[[Column], Column], data_type: str = "bigint"
) -> Column:
    """Sum ``value_fn`` over the elements of an array."""
    return F.aggregate(
        items, F.lit(0).cast(data_type), lambda acc, item: acc + value_fn(item)
    )


def split_text_blocks(text: Column) -> Column:
    """Split text into blocks of ``TEXT_BLOCK`` code points for ``substring_from_blocks``. The last may be shorter."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{TEXT_BLOCK}}}+"), 0)


def substring_from_blocks(blocks: Column, start: Column, end: Column) -> Column:
    """Return the substring at the zero-based code point offsets ``[start, end)``.

    ``substr`` scans from the start of the text, so taking many substrings of a long text would take quadratic time.
    """
    first, last = (
        F.floor(position / TEXT_BLOCK).cast("int") for position in (start, end)
    )
    return F.substr(
        F.array_join(F.slice(blocks, first + 1, last - first + 1), ""),
        start % TEXT_BLOCK + 1,
        end - start,
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Scan ``n`` integers into ``n + 1`` entries, where entry ``i`` combines the first ``i`` values starting from 0.

    Appending copies the array, so the scan runs in blocks to avoid quadratic time on long arrays.
    """

    def scan(items: Column) -> Column:
        initial = F.array(F.lit(0)).cast("array<int>")
        return F.aggregate(
            items,
            initial,
            lambda acc, item: F.array_append(acc, combine(F.element_at(acc, -1), item)),
        )

    def merge_blocks(blocks: Column) -> Column:
        prefixes = F.slice(
            scan(F.transform(blocks, lambda block: F.element_at(block, -1))),
            1,
            F.size(blocks),
        )
        return F.flatten(F.zip_with(blocks, prefixes, apply_prefix))

    def apply_prefix(block: Column, prefix: Column) -> Column:
        return F.transform(
            F.slice(block, 1, SCAN_BLOCK), lambda item: combine(prefix, item)
        )

    def scan_blocks(items: Column) -> Column:
        block_starts = F.sequence(F.lit(0), F.size(items), F.lit(SCAN_BLOCK))
        return F.transform(
            block_starts, lambda start: scan(F.slice(items, start + 1, SCAN_BLOCK))
        )

    return bind(bind(values, scan_blocks), merge_blocks)
