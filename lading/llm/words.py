"""Dictionary-encode the words of texts, in batches of a few megabytes.

Words repeat, so expensive operations run once per distinct word in a batch and the results are
mapped back to the texts by index.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BATCH_BYTES = 2 * 2**20


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. Text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace. A null text has no words."""
        word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = word_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        is_nonempty = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
        offsets = counts_to_offsets(is_nonempty)[word_lists.offsets.to_numpy()]
        return cls(encoded.dictionary, codes[is_nonempty], offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def rewrite(self, transform: Callable[[pa.Array], pa.Array]) -> "Words":
        """Replace each word with the zero or more words that ``transform`` maps it to."""
        replacements = Words.split(transform(self.vocabulary))
        counts = np.diff(replacements.offsets)[self.codes]
        codes = replacements.codes[
            concat_ranges(replacements.offsets[self.codes], counts)
        ]
        return Words(
            replacements.vocabulary, codes, counts_to_offsets(counts)[self.offsets]
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word occurrence."""
        return hash_strings(self.vocabulary)[self.codes]

    def owners(self) -> np.ndarray:
        """Return the index of the parent text for each word occurrence."""
        return np.repeat(np.arange(len(self)), np.diff(self.offsets))


def iter_batch_slices(
    texts: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of about ``batch_bytes`` bytes each, without splitting any text."""
    byte_offsets = counts_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ]
    batch_starts = np.flatnonzero(
        np.diff(byte_offsets // batch_bytes, prepend=-1)
    ).tolist()
    return (slice(start, end) for start, end in pairwise([*batch_starts, len(texts)]))


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return an order-sensitive hash for each window of ``length`` consecutive hashes."""
    count = max(len(hashes) - length + 1, 0)
    combined = np.zeros(count, np.uint64)
    for shift in range(length):
        combined = (combined ^ hashes[shift : shift + count]) * np.uint64(
            0x9E3779B97F4A7C15
        )
        combined ^= combined >> np.uint64(32)
    return combined


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)
