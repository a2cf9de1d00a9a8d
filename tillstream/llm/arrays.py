"""Arrow and NumPy helpers that run on executors over size-bounded slices of record batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 << 20


class HashedWords(NamedTuple):
    """Dictionary-encoded words: distinct word ``hashes``, each word's index into them, and word counts per text."""

    hashes: np.ndarray
    indices: np.ndarray
    counts: np.ndarray


def slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into evenly sized slices, each with at most ``size`` bytes of ``column`` plus one row."""
    for batch in batches:
        if batch.num_rows:
            cum_bytes = np.cumsum(pc.binary_length(batch[column]).to_numpy() + 1)
            n_slices = -(-cum_bytes[-1] // size)
            ends = np.unique(
                np.searchsorted(
                    cum_bytes, np.arange(1, n_slices + 1) * cum_bytes[-1] // n_slices
                )
                + 1
            )
            for start, end in zip([0, *ends], ends):
                yield batch.slice(start, end - start)
        # Python workers are reused across tasks and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()


def segment_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given lengths."""
    return np.cumsum(lengths) - lengths


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its segment, given the segment lengths."""
    return np.arange(lengths.sum()) - np.repeat(segment_offsets(lengths), lengths)


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split on ASCII whitespace and return the dictionary-encoded words and the word count per text."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(pc.binary_length(tokens.flatten()), 0)
    text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    return tokens.flatten().filter(is_word).dictionary_encode(), np.bincount(
        text_indices, minlength=len(texts)
    )


def hash_words(texts: pa.Array) -> HashedWords:
    """Split texts into ASCII-lowercased words and compute a 64-bit hash once per distinct word."""
    words, counts = split_words(pc.ascii_lower(texts))
    vocabulary = words.dictionary.cast(pa.large_binary()).to_pylist()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return HashedWords(hashes, words.indices.to_numpy(), counts)


def extend(hashes: np.ndarray, more: np.ndarray) -> np.ndarray:
    """Extend each sequence hash by one element from ``more``, using the SplitMix64 mixing function."""
    mixed = hashes * np.uint64(0x9E3779B97F4A7C15) + more
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))
