"""Word tokenization and n-gram shingling for batches of texts, using flat NumPy arrays."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The higher bits are reserved for a rank, so one integer is both a shingle's sort key and its id.
SHINGLE_BITS = 58
REMEMBERED_BYTES = 80 << 20

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def offsets_of(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments of these sizes, followed by the total."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + size)``."""
    offsets = offsets_of(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


@dataclass(frozen=True)
class Words:
    """Texts tokenized on ASCII whitespace. Expensive work runs once per ``vocabulary`` entry.

    Text ``i`` consists of the vocabulary entries ``codes[offsets[i] : offsets[i + 1]]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        offsets = token_lists.offsets.to_numpy().astype(np.int64)
        offsets -= np.searchsorted(np.flatnonzero(~is_word), offsets)
        encoded = tokens.filter(is_word).dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


class WordCache:
    """Caches the binary results of an expensive per-word function, up to ``REMEMBERED_BYTES``."""

    def __init__(self, compute: Callable[[pa.Array], pa.Array]):
        self._compute = compute
        self._forget()

    def _forget(self) -> None:
        self._words, self._results = pa.array([], pa.string()), pa.array(
            [], pa.binary()
        )

    def of(self, vocabulary: pa.Array) -> pa.Array:
        """Return the results for an array of distinct words, computing only cache misses."""
        if self._words.nbytes + self._results.nbytes > REMEMBERED_BYTES:
            self._forget()
        vocabulary = vocabulary.cast(pa.string())
        # With this argument order, Arrow builds its hash table from the much smaller side.
        vocab_indices = pc.index_in(self._words, vocabulary)
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices.drop_null().to_numpy()] = np.flatnonzero(
            vocab_indices.is_valid()
        )
        if len(misses := vocabulary.filter(cache_indices < 0)):
            cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
            self._results = pa.concat_arrays([self._results, self._compute(misses)])
            self._words = pa.concat_arrays([self._words, misses])
        return self._results.take(cache_indices)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted distinct hashes of each text's ``width``-word shingles.

    ASCII letters are lowercased. A text shorter than ``width`` words has one shingle, or none if
    it has no words.
    """
    words = Words.of(pc.ascii_lower(texts))
    word_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )
    # Zero-pad each text so that shingles do not cross text boundaries.
    padded = np.insert(word_hashes[words.codes], np.repeat(words.offsets[1:], width), 0)
    hashes = np.zeros(max(len(padded) - width, 0), np.uint64)
    for offset in range(width):
        hashes += padded[offset : offset + len(hashes)]
        hashes *= _GOLDEN_RATIO
        hashes ^= hashes >> np.uint64(32)
    hashes >>= np.uint64(64 - SHINGLE_BITS)

    shingles_per_text = []
    for text_idx, (start, end) in enumerate(pairwise(words.offsets.tolist())):
        shingle_count = max(end - start - width + 1, min(end - start, 1))
        shingles_per_text.append(
            sorted_distinct(hashes[start + text_idx * width :][:shingle_count])
        )
    return shingles_per_text
