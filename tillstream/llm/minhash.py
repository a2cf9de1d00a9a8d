"""MinHash signatures and a sequential Bayesian test for pruning candidate pairs.

Two signatures match at each position with probability equal to the sets' Jaccard similarity. Positions are compared
in batches, and a pair is pruned as soon as the posterior probability that it meets the threshold is too low.
The remaining pairs are verified on their full sets (Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing
for Fast Similarity Search", 2012).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa

from tillstream.llm.arrays import extend, hash_words, segment_offsets

# Number of shingles hashed at a time, small enough to fit in the CPU cache.
_STRIDE = 256


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH with configurable similarity threshold and recall for near-duplicate detection.

    Each text is represented by its distinct n-grams of ``shingle_words`` words, with ASCII letters lowercased; a
    shorter text is a single shingle. Sets are linked if their Jaccard similarity is at least ``threshold``.
    ``miss_probability`` bounds both the probability that a pair at the threshold shares no band of ``band_rows``
    positions, which determines the number of bands, and the posterior probability of wrongly pruning a candidate,
    summed over the tests run after each ``batch`` of positions.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-5
    band_rows: int = 8
    batch: int = 64

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold < 1
            and 0 < self.miss_probability < 1
            and self.shingle_words > 0
        ):
            raise ValueError(
                "The threshold and the miss probability lie between 0 and 1; a shingle needs a word."
            )

    @cached_property
    def bands(self) -> int:
        return math.ceil(
            math.log(self.miss_probability)
            / math.log1p(-(self.threshold**self.band_rows))
        )

    @cached_property
    def checkpoints(self) -> list[tuple[int, int]]:
        """The pruning schedule, as (positions compared, minimum matches required) pairs.

        With a uniform prior, m matches in n positions give the similarity a Beta(m + 1, n - m + 1) posterior. Its
        mass above t equals the probability of at most m successes in n + 1 trials with success probability t.
        """
        num_hashes, schedule = len(self._multipliers), []
        batch_ends = [*range(self.batch, num_hashes, self.batch), num_hashes]
        for n in batch_ends:
            matches = np.arange(1, n + 2)
            log_ratios = np.log(
                (n + 2 - matches) / matches * self.threshold / (1 - self.threshold)
            )
            pmf = np.exp(
                (n + 1) * math.log1p(-self.threshold)
                + np.cumsum(np.append(0, log_ratios))
            )
            schedule.append(
                (
                    n,
                    int(
                        np.searchsorted(
                            np.cumsum(pmf), self.miss_probability / len(batch_ends)
                        )
                    ),
                )
            )
        return schedule

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes."""
        words = hash_words(texts)
        hashes = words.hashes[words.indices]
        ngram_hashes = [hashes]
        for shift in range(1, self.shingle_words):
            ngram_hashes.append(extend(ngram_hashes[-1], np.roll(hashes, -shift)))
        lengths = np.clip(words.counts, 1, self.shingle_words)
        return [
            _sorted_unique(ngram_hashes[length - 1][start : start + count - length + 1])
            for start, count, length in zip(
                segment_offsets(words.counts), words.counts, lengths
            )
        ]

    def signatures(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Compute one signature row per set. Each position permutes the 32-bit values with its own odd multiplier."""
        min_hashes = np.full(
            (len(sets), len(self._multipliers)), np.iinfo(np.uint32).max, np.uint32
        )
        for row, shingles in zip(min_hashes, sets):
            values = shingles.astype(np.uint32) | np.uint32(1)
            for start in range(0, len(values), _STRIDE):
                np.minimum(
                    row,
                    (values[start : start + _STRIDE, None] * self._multipliers).min(
                        axis=0
                    ),
                    out=row,
                )
        return min_hashes

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band of each signature to an LSH bucket. Different bands never share a bucket."""
        banded = signatures.reshape(len(signatures), self.band_rows, self.bands).astype(
            np.uint64
        )
        return reduce(
            extend, banded.transpose(1, 0, 2), np.arange(self.bands, dtype=np.uint64)
        )

    def survivors(
        self, signatures: np.ndarray, query: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the ``candidates`` that pass every checkpoint against ``query``, by descending match count."""
        matches = np.zeros(len(candidates), np.int64)
        start = 0
        for end, min_matches in self.checkpoints:
            if not len(candidates):
                break
            matches += (
                signatures[candidates, start:end] == signatures[query, start:end]
            ).sum(axis=1)
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
            start = end
        return candidates[np.argsort(-matches, kind="stable")]

    def is_similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check whether the exact Jaccard similarity meets the threshold, using integer arithmetic."""
        overlap = int(
            np.count_nonzero(right.take(right.searchsorted(left), mode="clip") == left)
        )
        return (
            overlap * self.ratio.denominator
            >= (len(left) + len(right) - overlap) * self.ratio.numerator
        )

    def merge_groups(
        self, sets: Sequence[np.ndarray], groups: np.ndarray, split: int = 0
    ) -> np.ndarray:
        """Return a copy of ``groups`` with the groups of similar sets merged under their lowest label.

        Sets already in the same group are not compared, so n near duplicates take about n exact comparisons. If
        ``split`` is given, ``sets[:split]`` are compared only with ``sets[split:]``.
        """
        signatures = self.signatures(sets)
        groups = groups.copy()
        buckets = self.buckets(signatures)
        for i in range(split or 1, len(sets)):
            unmerged = np.flatnonzero(groups[: split or i] != groups[i])
            candidates = unmerged[(buckets[unmerged] == buckets[i]).any(axis=1)]
            for j in self.survivors(signatures, i, candidates):
                if groups[j] != groups[i] and self.is_similar(sets[i], sets[j]):
                    low, high = sorted((groups[i], groups[j]))
                    groups[groups == high] = low
        return groups

    @cached_property
    def _multipliers(self) -> np.ndarray:
        seeds = np.arange(1, self.bands * self.band_rows + 1, dtype=np.uint64)
        return extend(seeds, seeds).astype(np.uint32) | np.uint32(1)

    @cached_property
    def ratio(self) -> Fraction:
        """The decimal threshold as an exact fraction, for comparisons in integer arithmetic."""
        return Fraction(str(self.threshold))


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
