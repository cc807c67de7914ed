"""Encode text as token ids using a tokenizer file from the ``tokenizers`` library.

Throughout this package, an id sequence is a binary value of little-endian unsigned 32-bit integers.
Training loaders can memory-map this format, and Spark can slice, concatenate and hash it.
"""

import os
import re
from collections.abc import Sequence
from functools import lru_cache, partial
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lading.llm.bpe_vocabulary import byte_alphabet
from lading.llm.words import iter_batch_slices

ID_BYTES = 4
MAX_CACHED_WORDS = 800_000
MAX_CACHED_WORD_BYTES = 48

_LOOKUP_BYTES = 12 * 2**20
_ENCODE_BYTES = 2**14

# A run of Latin-1 letters, which normalisation only lowercases and pre-tokenization never splits.
_PLAIN_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
_BYTE_TO_CHAR = {byte: char for char, byte in byte_alphabet().items()}


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pack_ids(ids: Sequence[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


def unpack_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


def count_ids(packed: Column | str) -> Column:
    return (F.octet_length(packed) / ID_BYTES).cast("long")


def token_ids(
    spark: SparkSession, text: Column | str, path: str, uncased_words: bool = False
) -> Column:
    """Encode each text without truncating or adding special tokens. A null text yields no ids.

    The tokenizer file is read on the driver and broadcast to the executors. Set ``uncased_words``
    for a byte-level tokenizer that ignores case and whitespace and encodes each run of letters
    independently. This produces the same ids, but caches them per word to avoid re-encoding.
    """
    definition = spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        encoder = _get_encoder(definition.value)
        if uncased_words:
            chunks = [
                encoder.by_word(texts[batch])
                for batch in iter_batch_slices(texts, _LOOKUP_BYTES)
            ]
        else:
            chunks = [encoder.whole(texts)]
        # Release unused Arrow memory, or the worker would hold it through all later jobs.
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(chunks)

    return encode(text)


class _Encoder:
    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def whole(self, texts: pa.Array) -> pa.Array:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        chunks = (
            texts[batch].fill_null("")
            for batch in iter_batch_slices(texts, _ENCODE_BYTES)
        )
        encodings = (
            encoding
            for chunk in chunks
            for encoding in encode(chunk.to_numpy(False).tolist())
        )
        return pa.array((pack_ids(encoding.ids) for encoding in encodings), pa.binary())

    def by_word(self, texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(self._simplify(texts.fill_null("")))
        num_cached = len(self._words)
        dict_array = pa.concat_arrays(
            [self._words, words.flatten()]
        ).dictionary_encode()
        ids = pa.concat_arrays(
            [self._ids, self._new_words(dict_array.dictionary[num_cached:])]
        )
        is_short = (
            pc.binary_length(dict_array.dictionary).to_numpy() <= MAX_CACHED_WORD_BYTES
        )
        cache_indices = np.flatnonzero(is_short)[:MAX_CACHED_WORDS]
        self._words, self._ids = dict_array.dictionary.take(cache_indices), ids.take(
            cache_indices
        )
        ids_per_word = pa.ListArray.from_arrays(
            words.offsets, ids.take(dict_array.indices[num_cached:])
        )
        return pc.binary_join(ids_per_word, b"")

    def _new_words(self, words: pa.Array) -> pa.Array:
        """Encode uncached words. Plain words use the model directly, which is several times faster."""
        tokenize = self._tokenizer.model.tokenize
        encode = self._tokenizer.encode

        def encode_word(word: str) -> list[int]:
            if not _PLAIN_WORD.fullmatch(word):
                return encode(word, add_special_tokens=False).ids
            byte_level_word = (
                word.lower().encode().decode("latin-1").translate(_BYTE_TO_CHAR)
            )
            return [token.id for token in tokenize(byte_level_word)]

        return pa.array(
            (pack_ids(encode_word(word)) for word in words.to_numpy(False)), pa.binary()
        )

    def _simplify(self, texts: pa.Array) -> pa.Array:
        """Normalise texts to reduce the number of distinct words without changing their ids.

        Special tokens must be preserved verbatim.
        """
        lowered = pc.ascii_lower(texts)
        text_bytes = bytes(lowered.buffers()[2] or b"")
        special_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if any(
            token.content.encode().lower() in text_bytes for token in special_tokens
        ):
            return texts
        return _detach_punctuation(lowered)


def _detach_punctuation(texts: pa.StringArray) -> pa.StringArray:
    """Insert a space before each comma or full stop that follows a-z."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset :][: len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[: offsets[-1]]
    positions = np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord("."))) + 1
    positions = positions[
        (data[positions - 1] >= ord("a")) & (data[positions - 1] <= ord("z"))
    ]
    new_offsets = (offsets + positions.searchsorted(offsets)).astype(np.int32)
    new_data = np.insert(data, positions, ord(" "))
    return pa.StringArray.from_buffers(
        len(texts), pa.py_buffer(new_offsets), pa.py_buffer(new_data)
    )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _Encoder:
    """Return one shared encoder per Python worker, so its word cache is reused across tasks."""
    return _Encoder(definition)
