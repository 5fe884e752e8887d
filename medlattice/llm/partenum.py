"""Shingle sets and their PartEnum signatures (Arasu, Ganti and Kaushik, 2006).

The Hamming distance between sets that meet the similarity threshold is bounded by their sizes.
For each size band, the shingle domain is split into partitions, and each partition into ``PARTS``
parts. For every partition, a set emits one signature per leave-one-out subset of the parts. A single
difference leaves one of the partition's signatures intact, so at least two are needed to change
them all. There are enough partitions that similar sets always share a signature.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from medlattice.llm.words import TokenizedTexts, mix64
from medlattice.llm.workers import to_list_array, ranges, prefix_sums

PARTS = 3
# Partitions per section. A signature's low bits store its partition index within the section, so
# the other columns of a set's postings are repetitive and compress to almost nothing.
SECTION_PARTITIONS = 1 << 12
# The largest set size of each band.
BAND_LIMITS = np.unique((1.5 ** np.arange(56)).astype(np.int64))
# Allocate more partitions than strictly required so a set can drop its most frequent signatures.
_SURPLUS_FACTOR = 1.1


@dataclass(frozen=True)
class Similarity:
    """Similarity threshold: texts are linked if their shingle Jaccard similarity is at least ``percent``."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the percentage must lie in (0, 100]"
            )

    def shingle_sets(self, texts: pa.Array) -> pa.ListArray:
        """Return the sorted distinct 64-bit shingle hashes of each text, after ASCII lowercasing.

        A text shorter than one shingle yields a single shingle of all its words. A text without
        words yields an empty set.
        """
        words = TokenizedTexts(pc.ascii_lower(texts))
        window_hashes = words.window_hashes(self.shingle_words)
        sets = []
        for start, stop in pairwise(words.bounds.tolist()):
            if stop - start >= self.shingle_words:
                hashes = np.sort(window_hashes[start : stop - self.shingle_words + 1])
                sets.append(hashes[np.append(True, hashes[1:] != hashes[:-1])])
            else:
                short_text_hashes = (
                    [xxh3_64_intdigest(words.hashes[start:stop])]
                    if stop > start
                    else []
                )
                sets.append(np.uint64(short_text_hashes))
        return to_list_array(
            np.concatenate(sets), np.int64([len(shingles) for shingles in sets])
        )

    def is_met(
        self, intersection_size: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        """Return whether sets with the given sizes and intersection size meet the threshold."""
        return 100 * intersection_size >= self.percent * (
            size + other_size - intersection_size
        )

    def signatures(self, sets: pa.ListArray) -> dict[str, np.ndarray]:
        """Return every ``signature`` with its ``owner`` (set index), ``band`` and ``section``.

        A pair is matched in the band of its smaller set, so a set emits signatures for every band
        that could contain a smaller match. ``spare`` is the slack: the differences needed to change
        all of the set's signatures in that band, minus the fewest that rule out a match.
        """
        owners, bands, partition_counts, slack = self._entries(
            sets.value_lengths().to_numpy()
        )
        entry_sets = sets.take(owners)
        shingles = entry_sets.flatten().to_numpy()
        entry_indices = pc.list_parent_indices(entry_sets).to_numpy()
        part_indices = (shingles >> 33).astype(np.int64) * (PARTS * partition_counts)[
            entry_indices
        ] >> 31
        part_hashes = np.zeros((partition_counts.sum(), PARTS), np.uint64)
        np.add.at(
            part_hashes.ravel(),
            PARTS * prefix_sums(partition_counts)[entry_indices] + part_indices,
            shingles,
        )
        subset_hashes = (part_hashes.sum(axis=1, keepdims=True) - part_hashes).ravel()

        signature_entries = np.repeat(np.arange(len(owners)), PARTS * partition_counts)
        slots = ranges(0, PARTS * partition_counts)
        slot_hashes = mix64((bands[signature_entries] << 40 | slots).astype(np.uint64))
        sections, partition_indices = np.divmod(slots // PARTS, SECTION_PARTITIONS)
        return {
            "owner": owners[signature_entries],
            "band": bands[signature_entries],
            "section": sections,
            "spare": slack[signature_entries],
            "signature": mix64(subset_hashes + slot_hashes).view(np.int64)
            & -SECTION_PARTITIONS
            | partition_indices,
        }

    def _entries(self, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the set index, band, partition count and slack for each applicable (set, band) pair."""
        similarity_pct = self.percent
        distance_pct = 100 - self.percent
        sizes = sizes.astype(np.int64)
        min_bands = np.searchsorted(BAND_LIMITS, -(-sizes * similarity_pct // 100))
        band_counts = np.where(
            sizes > 0, np.searchsorted(BAND_LIMITS, sizes) - min_bands + 1, 0
        )
        owners = np.repeat(np.arange(len(sizes)), band_counts)
        bands = ranges(min_bands, band_counts)
        size, limit = sizes[owners], BAND_LIMITS[bands]
        partition_counts = (
            np.ceil(
                (limit * distance_pct // similarity_pct + 1) / 2 * _SURPLUS_FACTOR
            ).astype(np.int64)
            + 1
        )
        max_match_size = np.where(size > limit, limit, size * 100 // similarity_pct)
        max_differences = (
            (size + max_match_size) * distance_pct // (100 + similarity_pct)
        )
        return (
            owners,
            bands,
            partition_counts,
            2 * partition_counts - (max_differences + 1),
        )
