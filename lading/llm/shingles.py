"""Compute sets of word n-grams (shingles) from text."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from lading.llm.words import Words, hash_ngrams, counts_to_offsets, iter_batch_slices

_SET_COLUMNS = "size long, digest_high long, digest_low long, shingles array<long>"


def compute_shingle_sets(
    df: DataFrame, words: int, sample_fraction: float = 1.0
) -> DataFrame:
    """Replace the ``text`` column with the size, 128-bit digest and hashes of its shingle set.

    Text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``words`` words
    produces one shingle; null text or text without words produces none. Size and digest always
    cover the full set, while ``shingles`` keeps only the hashes in the lowest ``sample_fraction``
    of the hash range.
    """
    max_hash = np.uint64(min(int(sample_fraction * 2**64), 2**64 - 1))

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"]):
                shingle_sets = list(_hash_shingles(batch["text"][batch_slice], words))
                digests = np.frombuffer(
                    b"".join(map(xxhash.xxh3_128_digest, shingle_sets)), np.int64
                )
                sampled = [
                    hashes[: hashes.searchsorted(max_hash, "right")]
                    for hashes in shingle_sets
                ]
                offsets = counts_to_offsets([len(hashes) for hashes in sampled]).astype(
                    np.int32
                )
                shingles = pa.ListArray.from_arrays(
                    offsets, np.concatenate(sampled).view(np.int64)
                )
                yield (
                    batch[batch_slice]
                    .append_column("size", pa.array(map(len, shingle_sets), pa.int64()))
                    .append_column("digest_high", pa.array(digests[0::2]))
                    .append_column("digest_low", pa.array(digests[1::2]))
                    .append_column("shingles", shingles)
                    .drop_columns("text")
                )

    schema = StructType([*df.drop("text").schema, *StructType.fromDDL(_SET_COLUMNS)])
    return df.mapInArrow(shingle_batches, schema)


def _hash_shingles(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingle hashes in ascending order."""
    words = Words.split(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    ngram_hashes = hash_ngrams(word_hashes, shingle_size)
    for start, end in pairwise(words.offsets.tolist()):
        if end - start < shingle_size:
            yield hash_ngrams(word_hashes[start:end], max(end - start, 1))
        else:
            sorted_hashes = np.sort(ngram_hashes[start : end - shingle_size + 1])
            yield sorted_hashes[
                np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
            ]
