"""Remove all occurrences of duplicated word sequences, using fixed-size blocks as anchors.

1. **Index.** Split each text into contiguous blocks of half a window, so every window contains a full block.
2. **Probe.** Look up every block-length sliding window in the index. If a window is duplicated, the other
   occurrence matches one of its blocks, so both occurrences contain a hit.
3. **Extend.** Expand each hit to all full windows that contain it, and group those by content. Duplicate windows
   overlap to form the maximal repeats. Occurrences are never compared pairwise, so the cost per occurrence stays
   the same even for a passage that appears in a third of all documents.

Windows are compared by fingerprints of more than 94 bits, so collisions are unlikely even at petabyte scale.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.llm.buffers import (
    Texts,
    Words,
    window_coverage_mask,
    expand_counts,
    mask_to_spans,
    segment_sums,
    window_fingerprints,
    window_fits,
)
from matinee.llm.census import (
    CHECKED_PROBE_SCHEMA,
    PROBE_SCHEMA,
    Probes,
    resolve_probes,
)
from matinee.llm.documents import select_texts
from matinee.llm.shards import PartitionSizes, shard_texts

RESULT_SCHEMA = "doc_id bigint, n_words bigint, n_removed bigint, spans array<struct<start:bigint,end:bigint>>, text string"
WORDS_PER_BYTE = 0.2


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, sizes: PartitionSizes = PartitionSizes()
) -> DataFrame:
    """Return ``doc_id, n_words, n_removed``, the removed ``spans`` and the remaining ``text`` for each document.

    A word is removed if it belongs to a sequence of ``window`` words that also occurs elsewhere, in the same or
    another document. All occurrences are removed, including the first, so duplicate rows are all emptied. Spans are
    the maximal removed ranges as zero-based, end-exclusive word offsets. The remaining words are joined by single
    spaces. No words are removed from texts that are null, empty or shorter than ``window``.
    """
    corpus = shard_texts(select_texts(docs), sizes.shard_bytes)
    finder = _RepeatedPassageFinder(window, corpus.buckets(WORDS_PER_BYTE, sizes))
    hits = resolve_probes(corpus.each(finder.probe, PROBE_SCHEMA))
    # The final pass reuses the hits to map the second round of replies back to their windows.
    repeats = resolve_probes(
        corpus.each_with(hits, finder.extend, CHECKED_PROBE_SCHEMA)
    )
    replies = hits.withColumn("extended", F.lit(False)).unionByName(
        repeats.withColumn("extended", F.lit(True))
    )
    return corpus.each_with(replies, finder.remove, RESULT_SCHEMA)


@dataclass(frozen=True)
class _RepeatedPassageFinder:
    """Runs the probe, extend and remove passes over a shard."""

    window: int
    buckets: int

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def probe(self, shard: pa.Table) -> pa.Table:
        words = Texts.of(shard["text"]).words()
        return self._anchors(words, words.fingerprints())[1].send(shard)

    def extend(self, shard: pa.Table, hits: pa.Table) -> pa.Table:
        return self._extensions(Texts.of(shard["text"]).words(), hits)[1].send(shard)

    def remove(self, shard: pa.Table, replies: pa.Table) -> pa.Table:
        words = Texts.of(shard["text"]).words()
        start_mask, window_probes = self._extensions(
            words, replies.filter(pc.invert(replies["extended"]))
        )
        start_mask[start_mask] = window_probes.hits(replies.filter(replies["extended"]))
        is_removed = window_coverage_mask(start_mask, self.window)
        return pa.table(
            {
                "doc_id": shard["doc_id"],
                "n_words": np.diff(words.offsets),
                "n_removed": segment_sums(is_removed, words.offsets),
                "spans": mask_to_spans(is_removed, words.offsets),
                "text": pc.binary_join(words.keep(~is_removed).to_arrow(), b" ").view(
                    pa.string()
                ),
            }
        )

    def _anchors(self, words: Words, hashes: np.ndarray) -> tuple[np.ndarray, Probes]:
        """Return the start mask and probes for block-length sliding windows. Only aligned blocks are indexed."""
        start_mask = window_fits(words.offsets, self.block)
        is_block_start = expand_counts(np.diff(words.offsets))[1] % self.block == 0
        return start_mask, Probes(
            self.buckets,
            window_fingerprints(hashes, self.block)[start_mask],
            is_block_start[start_mask],
        )

    def _extensions(self, words: Words, replies: pa.Table) -> tuple[np.ndarray, Probes]:
        """Return the start mask and probes for the full windows that contain an anchor hit."""
        hashes = words.fingerprints()
        hit_mask, anchor_probes = self._anchors(words, hashes)
        hit_mask[hit_mask] = anchor_probes.hits(replies)
        start_mask = window_coverage_mask(hit_mask[::-1], self.window - self.block + 1)[
            ::-1
        ] & window_fits(words.offsets, self.window)
        check_hashes = window_fingerprints(words.fingerprints(seed=1), self.window)[
            start_mask
        ]
        return start_mask, Probes(
            self.buckets,
            window_fingerprints(hashes, self.window)[start_mask],
            checks=check_hashes,
        )
