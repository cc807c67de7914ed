"""Encode and decode text columns with a streaming byte-level BPE tokenizer."""

from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from lading.llm.bpe_stream import StreamDecoder, StreamEncoder
from lading.llm.bpe_vocabulary import Ranges, Vocabulary, character_classes
from lading.llm.tokens import ID_BYTES, unpack_ids
from lading.llm.words import iter_batch_slices

CHUNK_SIZE = 8192


class ByteLevelBpe:
    """Column functions that match the output of the ``tokenizers`` library.

    Special tokens in the input are recognised but never added; nothing is truncated or padded.
    Rows are processed independently, ``CHUNK_SIZE`` characters or ids at a time, with no shuffle,
    so duplicate rows, other columns and empty tables need no special handling. Null input is
    treated as empty.
    """

    def __init__(self, spark: SparkSession, path: str):
        definition = Path(path).read_text(encoding="utf-8")
        self.lookahead = _vocabulary(definition).lookahead
        self._shared = spark.sparkContext.broadcast((definition, character_classes()))

    def encode(self, text: Column | str) -> Column:
        """Encode text to token ids, packed as little-endian unsigned 32-bit integers."""

        @F.arrow_udf("binary")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(self._encode_all, _split_batches(batches))

        return encode(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode packed token ids to text, including special tokens."""

        @F.arrow_udf("string")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(self._decode_all, _split_batches(batches))

        return decode(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one Python worker; return a struct of ``ids`` and ``decoded``."""

        @F.arrow_udf("ids binary, decoded string")
        def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ids in map(self._encode_all, _split_batches(batches)):
                yield pa.StructArray.from_arrays(
                    [ids, self._decode_all(ids)], ["ids", "decoded"]
                )

        return round_trip(text)

    def _encode_all(self, texts: pa.Array) -> pa.Array:
        encoder = _get_encoder(*self._shared.value)
        return pa.array(
            [_encode(encoder, text or "") for text in texts.to_pylist()], pa.binary()
        )

    def _decode_all(self, batch: pa.Array) -> pa.Array:
        decoder = StreamDecoder(_vocabulary(self._shared.value[0]))
        return pa.array(
            [_decode(decoder, ids or b"") for ids in batch.to_pylist()], pa.string()
        )


def _split_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    return (
        batch[row_slice] for batch in batches for row_slice in iter_batch_slices(batch)
    )


def _encode(encoder: StreamEncoder, text: str) -> bytes:
    encoder.reset()
    offsets = range(0, len(text), CHUNK_SIZE)
    return b"".join(
        encoder.feed(text[i : i + CHUNK_SIZE], i == offsets[-1]) for i in offsets
    )


def _decode(decoder: StreamDecoder, packed_ids: bytes) -> str:
    offsets = range(0, len(packed_ids), CHUNK_SIZE * ID_BYTES)
    chunks = (unpack_ids(packed_ids[i : i + offsets.step]) for i in offsets)
    return "".join(map(decoder.feed, chunks)) + decoder.feed([], final=True)


@lru_cache(maxsize=1)
def _vocabulary(definition: str) -> Vocabulary:
    return Vocabulary.parse(definition)


@lru_cache(maxsize=1)
def _get_encoder(
    definition: str, classes: tuple[Ranges, Ranges, Ranges]
) -> StreamEncoder:
    """Return one encoder per Python worker, so its word cache is reused across tasks."""
    return StreamEncoder(_vocabulary(definition), classes)
