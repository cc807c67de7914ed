import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lading.llm import corpus, queries
from lading.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from lading.llm.packing_plan import integer_partitions, plan_patterns, solve_repeats
from lading.llm.tokens import pack_ids, token_ids, resolve_tokenizer_path, unpack_ids
from lading.sources.tables import read_table
from tests.llm.made_up_texts import EDGE_CASE_TEXTS, make_documents_df


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(corpus.PACKING_TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def get_sequence_lengths(chunks, max_length):
    """Return sequence lengths, asserting contiguous IDs and offsets and no sequence over max_length."""
    lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    assert (
        sorted(lengths) == list(range(len(lengths)))
        and max(lengths.values()) <= max_length
    )
    return list(lengths.values())


@pytest.mark.parametrize("uncased_words", [False, True])
def test_token_ids_match_reference_tokenizer(spark, library_ids, uncased_words):
    unicode_text = " ".join(f"{chr(n)} A{chr(n)}b{chr(n)}." for n in range(0x400))
    texts = [
        *EDGE_CASE_TEXTS,
        unicode_text,
        "ends in a",
        ". starts with a stop",
        "b",
        ",",
        None,
    ]
    ids_col = token_ids(
        spark, "text", resolve_tokenizer_path(corpus.PACKING_TOKENIZER), uncased_words
    )
    texts_df = spark.createDataFrame(
        [(text,) for text in texts], "text string"
    ).coalesce(1)
    for text, packed_ids in texts_df.select("text", ids_col).collect():
        assert unpack_ids(packed_ids) == library_ids(text)


def test_packed_documents_includes_each_token_once_with_little_padding(
    spark, sample_tables, library_ids
):
    chunks = queries.packed_documents(spark, sample_tables).collect()
    chunks_by_doc = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        chunks_by_doc[chunk.doc_id].append(chunk)
    for doc in read_table(spark, sample_tables, "documents").collect():
        ids, position = library_ids(doc.text) + [2], 0
        for chunk in chunks_by_doc[doc.doc_id]:
            assert (chunk.start, chunk.doc_tokens) == (position, len(ids))
            assert chunk.ids_crc32 == zlib.crc32(
                pack_ids(ids[position : position + chunk.length])
            )
            position += chunk.length
        assert position == len(ids)
    assert np.mean(get_sequence_lengths(chunks, 4096)) > 0.99 * 4096


def test_edge_case_documents_are_chunked_packed_and_padded(spark, several_partitions):
    docs = [
        (1, range(25)),
        (2, [7] * 10),
        (2, [7] * 10),
        (None, [8] * 9),
        (3, [9] * 3),
        (4, []),
    ]
    rows = [(doc_id, pack_ids(ids), 0) for doc_id, ids in docs] + [(5, None, 0)]
    chunks_df = chunk_documents(
        spark.createDataFrame(rows, "doc_id long, ids binary, start int"), 10
    )
    packed_df = pack_chunks(
        chunks_df.withColumns({"offset": F.lit("extra"), "rank": F.lit(0)}), 10
    )
    assert sorted(get_sequence_lengths(packed_df.collect(), 10)) == [
        8,
        9,
        10,
        10,
        10,
        10,
    ]
    sequences = [
        unpack_ids(row.ids) for row in assemble_sequences(packed_df, 10, 99).collect()
    ]
    assert sorted(sequences) == [
        list(range(10)),
        [7] * 10,
        [7] * 10,
        [8] * 9 + [99],
        list(range(10, 20)),
        [20, 21, 22, 23, 24, 9, 9, 9],
    ]


def test_packing_handles_empty_input_and_null_text(spark):
    assert corpus.packing_layout(make_documents_df(spark, [])).isEmpty()
    chunks = corpus.packing_layout(
        make_documents_df(spark, [(None, None)] * 5000)
    ).collect()
    assert sorted(get_sequence_lengths(chunks, 4096)) == [904, 4096]


def test_rejects_chunks_with_oversized_or_null_length(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_chunks(spark.createDataFrame([(3,), (11,), (None,)], "length long"), 10)


def test_least_squares_finds_packing_missed_by_best_fit():
    # Best-fit decreasing would pair the length-4 chunks and need 1167 sequences.
    (pattern,) = plan_patterns({4: 1000, 3: 2000}, window=10)
    assert pattern == (0, 1000, ((4, 1), (3, 2)))


def test_solve_repeats_satisfies_kkt_conditions():
    rng = np.random.default_rng(3)
    patterns = np.array(list(integer_partitions(40, 3, 40)))
    target_counts = rng.integers(0, 500, 41)
    weights = np.arange(41) / 40
    repeats = solve_repeats(patterns, target_counts, weights)
    packed_counts = np.bincount(patterns.ravel(), np.repeat(repeats, 3))
    neg_gradient = ((target_counts - packed_counts) * weights**2)[patterns].sum(axis=1)
    assert (
        repeats.min() >= 0
        and neg_gradient.max() < 1e-3
        and abs(neg_gradient[repeats > 0]).max() < 1e-3
    )


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 50), st.integers(0, 10**11)), st.integers(1, 60))
def test_packing_plan_matches_chunk_length_histogram(histogram, num_buckets):
    packed_counts = Counter()
    for free_space, repeats, slots in plan_patterns(histogram, 50, num_buckets):
        assert (
            0 <= free_space == 50 - sum(length * count for length, count in slots)
            and repeats > 0
        )
        for length, count in slots:
            packed_counts[length] += count * repeats
    assert packed_counts == +Counter(histogram)
