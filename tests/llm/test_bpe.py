import json
from hashlib import sha256
from pathlib import Path
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lading.llm import queries
from lading.llm.bpe import ByteLevelBpe
from lading.llm.bpe_stream import StreamDecoder, StreamEncoder
from lading.llm.bpe_vocabulary import (
    Vocabulary,
    character_classes,
    compute_lookahead_bytes,
)
from lading.llm.tokens import pack_ids, resolve_tokenizer_path, unpack_ids
from lading.sources.tables import read_table
from tests.llm.made_up_texts import EDGE_CASE_TEXTS, make_documents_df

TOKENIZER_PATH = resolve_tokenizer_path("byte_bpe_50k.json")
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
VOCABULARY = Vocabulary.parse(Path(TOKENIZER_PATH).read_text(encoding="utf-8"))
ENCODER = StreamEncoder(VOCABULARY, character_classes())

TEXT_FRAGMENTS = [
    "'",
    "l",
    "re",
    " ",
    "\n",
    "the",
    "é",
    "😀",
    "1",
    "=",
    "<|end",
    "oftext|>",
    "\x85",
    "𝐀",
]
REPEATED_FRAGMENTS = st.builds(
    str.__mul__, st.sampled_from(TEXT_FRAGMENTS), st.sampled_from([1, 1, 1, 2, 7, 300])
)
TEXTS = st.lists(REPEATED_FRAGMENTS | st.text(max_size=3), max_size=12).map("".join)


def reference_token_ids(text):
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


def chunks(sequence, size):
    return [sequence[start : start + size] for start in range(0, len(sequence), size)]


@settings(deadline=None, max_examples=400)
@given(TEXTS, st.integers(1, 20))
def test_stream_encoder_matches_reference_for_any_chunk_size(text, chunk_size):
    packed = b"".join(map(ENCODER.feed, chunks(text, chunk_size))) + ENCODER.feed(
        "", final=True
    )
    assert unpack_ids(packed) == reference_token_ids(text)


@settings(deadline=None)
@given(st.lists(st.integers(94, 255) | st.integers(0, 50_300)), st.integers(1, 4))
def test_stream_decoder_matches_reference_for_any_ids(ids, chunk_size):
    decoder = StreamDecoder(VOCABULARY)
    text = "".join(map(decoder.feed, chunks(ids, chunk_size))) + decoder.feed(
        [], final=True
    )
    assert text == REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("letters", ["etaoin", " ", "-=", "0123456789"])
def test_encodes_very_long_word_in_constant_memory(letters):
    text = "".join(Random(1).choices(letters, k=20_000))
    packed = b""
    for chunk in chunks(text, 97):
        packed += ENCODER.feed(chunk)
        assert ENCODER.held_back < 4 * VOCABULARY.lookahead
    assert unpack_ids(packed + ENCODER.feed("", final=True)) == reference_token_ids(
        text
    )


@pytest.mark.parametrize("seed", range(20))
def test_bytes_beyond_lookahead_do_not_change_tokens(seed):
    rng = Random(seed)
    token_bytes = {n: bytes([n]) for n in range(3)}
    merges = []
    while len(merges) < 12:
        left, right = rng.choices(range(min(len(token_bytes), 6)), k=2)
        if (
            merged := token_bytes[left] + token_bytes[right]
        ) not in token_bytes.values():
            merges.append((left, right, len(token_bytes)))
            token_bytes[len(token_bytes)] = merged
    lookahead = compute_lookahead_bytes(merges, token_bytes)
    ranks = {merge[:2]: rank for rank, merge in enumerate(merges)}
    vocabulary = Vocabulary(
        token_bytes, [0, 1, 2], ranks, [m[2] for m in merges], {}, 0, lookahead
    )
    for _ in range(300):
        word = bytes(rng.choices(range(3), k=lookahead + 30))
        prefix_tokens = vocabulary.merge(word[:-15])
        remaining_bytes = len(word) - 15
        for prefix_token, word_token in zip(prefix_tokens, vocabulary.merge(word)):
            remaining_bytes -= len(token_bytes[prefix_token])
            assert prefix_token == word_token or remaining_bytes < lookahead


def test_chained_merges_extend_lookahead():
    # Whether "e" follows "d" determines whether "cd" merges, which in turn affects "bc" and "ab".
    merges = [(left, left + 1, 10 + left) for left in (3, 2, 1, 0)]
    assert (
        compute_lookahead_bytes(merges, dict(enumerate([b"a", b"b", b"c", b"d", b"e"])))
        == 4
    )


def test_rejects_unsupported_tokenizer_config():
    config = json.loads(Path(TOKENIZER_PATH).read_text(encoding="utf-8")) | {
        "normalizer": {"type": "NFC"}
    }
    with pytest.raises(ValueError, match="plain byte-level"):
        Vocabulary.parse(json.dumps(config))


def test_edge_case_rows_round_trip(spark):
    bpe = ByteLevelBpe(spark, TOKENIZER_PATH)
    docs_df = make_documents_df(
        spark, [(None, text) for text in 2 * EDGE_CASE_TEXTS + ["😀 é" * 30_000]]
    )
    encoded_df = docs_df.withColumn("ids", bpe.encode("text"))
    rows = encoded_df.select("text", "ids", bpe.decode("ids")).collect()
    assert len(rows) == docs_df.count()
    for text, ids, decoded in rows:
        assert (unpack_ids(ids), decoded) == (reference_token_ids(text), text or "")
    assert make_documents_df(spark, []).select(bpe.encode("text")).collect() == []


def test_bpe_round_trip_query_matches_reference(spark, sample_tables):
    expected = []
    for doc in read_table(spark, sample_tables, "documents").collect():
        ids = reference_token_ids(doc.text)
        digests = (
            sha256(data).hexdigest() for data in (pack_ids(ids), doc.text.encode())
        )
        expected.append((doc.doc_id, len(ids), *digests))
    assert (
        sorted(map(tuple, queries.bpe_round_trip(spark, sample_tables).collect()))
        == expected
    )
