"""Detect which fingerprints in a shard have duplicates anywhere in the corpus.

A shard sends each distinct fingerprint to its bucket as four bytes: 30 fingerprint bits, a flag for whether it is
indexed, and a flag for whether it repeats within the shard. There are no false negatives. The false positive rate
is about 0.1%, unless ``checks`` supplies 64 additional hash bits per fingerprint.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from matinee.llm.ordering import distinct_records
from matinee.llm.shards import (
    MESSAGE_SCHEMA,
    flatten_lists,
    apply_per_bucket,
    build_messages,
    flatten_replies,
    build_replies,
)

PROBE_SCHEMA = f"{MESSAGE_SCHEMA}, keys array<int>"
CHECKED_PROBE_SCHEMA = f"{PROBE_SCHEMA}, checks array<bigint>"

INDEXED, REPEATED = 1, 2
FLAG_BITS = 2


@dataclass(frozen=True)
class Probes:
    """A shard's fingerprints. Duplicates are reported only if an occurrence is ``indexed``; by default all are."""

    buckets: int
    fingerprints: np.ndarray
    indexed: np.ndarray | None = None
    checks: np.ndarray | None = None

    def send(self, shard: pa.Table, within_shard: bool = True) -> pa.Table:
        """Build the probe messages. If ``within_shard`` is false, only duplicates in other shards count."""
        (buckets, keys, *checks), first_indices, group_ids = self._distinct()
        keys = keys[first_indices] << FLAG_BITS
        keys[group_ids if self.indexed is None else group_ids[self.indexed]] |= INDEXED
        if within_shard:
            keys[np.bincount(group_ids) > 1] |= REPEATED
        extra_columns = (
            {"checks": checks[0][first_indices].view(np.int64)} if checks else {}
        )
        return build_messages(
            shard, buckets[first_indices], keys=keys.view(np.int32), **extra_columns
        )

    def hits(self, replies: pa.Table) -> np.ndarray:
        """Return a boolean mask of the fingerprints that have duplicates."""
        return flatten_replies(replies)[self._distinct()[2]]

    def _distinct(self) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        buckets = (self.fingerprints >> np.uint64(32)) * np.uint64(
            self.buckets
        ) >> np.uint64(32)
        records = [buckets, self.fingerprints.astype(np.uint32) >> FLAG_BITS]
        if self.checks is not None:
            records.append(self.checks)
        return records, *distinct_records(records)


def resolve_probes(probes: DataFrame) -> DataFrame:
    """Find duplicates in each bucket and return the replies consumed by ``Probes.hits``."""
    return apply_per_bucket(
        probes, _resolve_bucket_probes, f"{MESSAGE_SCHEMA}, reply array<boolean>"
    )


def _resolve_bucket_probes(asked: pa.Table) -> pa.Table:
    keys = flatten_lists(asked["keys"]).view(np.uint32)
    checks = [flatten_lists(asked["checks"])] if "checks" in asked.column_names else []
    _, group_ids = distinct_records([keys >> FLAG_BITS, *checks])
    is_repeated = np.bincount(group_ids) > 1
    is_repeated[group_ids[keys & REPEATED > 0]] = True
    is_indexed = np.zeros_like(is_repeated)
    is_indexed[group_ids[keys & INDEXED > 0]] = True
    return build_replies(asked, "keys", (is_repeated & is_indexed)[group_ids])
