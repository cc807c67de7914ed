import re
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lading.llm import queries, tile_search
from lading.llm.jaccard import drop_near_duplicates, cluster_near_duplicates
from lading.llm.set_trie import SetTrie
from lading.sources.tables import read_table
from tests.llm.made_up_texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    prose,
)


def brute_force_components(rows, shingle_size, threshold_pct):
    """Compare all pairs and return (doc_id, n_shingles, component_id, n_links) for each row."""
    shingle_sets = []
    for _, text in rows:
        tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(tokens) - shingle_size + 1, min(len(tokens), 1)))
        shingle_sets.append(
            {tuple(tokens[start : start + shingle_size]) for start in starts}
        )
    labels, link_counts = list(range(len(rows))), Counter()
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and 100 * min(len(a), len(b)) >= threshold_pct * max(len(a), len(b)):
            if 100 * len(a & b) >= threshold_pct * (len(a) + len(b) - len(a & b)):
                link_counts.update((i, j))
                labels = [
                    labels[i] if label == labels[j] else label for label in labels
                ]
    label_id_pairs = [
        (label, key) for label, (key, _) in zip(labels, rows) if key is not None
    ]
    min_ids = dict(sorted(label_id_pairs, reverse=True))
    return [
        (key, len(shingle_sets[i]), min_ids.get(labels[i]), link_counts[i])
        for i, (key, _) in enumerate(rows)
    ]


@pytest.fixture(scope="module")
def rows():
    rng = Random(5)
    template = prose(rng, 120)
    passage = prose(rng, 60)
    long_doc = prose(rng, 30_000)
    texts = [apply_random_edits(rng, template, rng.randrange(5)) for _ in range(150)]
    texts += [passage + prose(rng, rng.randrange(25), 10**9) for _ in range(60)]
    texts += [prose(rng, rng.randrange(1, 14), 2) for _ in range(80)]
    texts += [
        long_doc,
        apply_random_edits(rng, long_doc, 100),
        apply_random_edits(rng, long_doc, 2000),
    ]
    texts += [long_doc[start : start + 100] for start in range(0, 120, 4)]
    texts = (
        [" ".join(words) for words in texts] + 2 * EDGE_CASE_TEXTS + ["ONE", "É", "é"]
    )
    rng.shuffle(texts)
    docs = list(enumerate(texts))
    return docs + docs[:5] + [(None, texts[7]), (None, "by itself"), (9, texts[10])]


@pytest.mark.parametrize(
    "words, percent, block_sets", [(3, 90, 10), (5, 80, 128), (1, 40, 30)]
)
def test_clustering_matches_brute_force(
    spark, several_partitions, rows, words, percent, block_sets
):
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, rows), words, percent, block_sets=block_sets
    )
    assert clusters_df.columns == ["doc_id", "n_shingles", "component_id", "n_links"]
    assert Counter(map(tuple, clusters_df.collect())) == Counter(
        brute_force_components(rows, words, percent)
    )


def test_similar_documents_matches_brute_force_on_sample(spark, sample_tables):
    rows = (
        read_table(spark, sample_tables, "documents").select("doc_id", "text").collect()
    )
    actual = queries.similar_documents(spark, sample_tables).collect()
    assert sorted(map(tuple, actual)) == sorted(brute_force_components(rows, 3, 90))


def test_deduplication_keeps_one_row_per_component(spark):
    rows = [
        (5, "a b c d e f g h i j"),
        (3, "a b c d e f g h"),  # Jaccard similarity with the first row is exactly 80%.
        (3, "a b c d e f g h"),
        (1, "a b c d e f x"),
        (None, "nameless"),
        (None, "NAMELESS"),
        (8, None),
        (8, None),
    ]
    docs_df = make_documents_df(spark, rows)
    deduped_df = drop_near_duplicates(docs_df, words=1)
    assert deduped_df.dtypes == docs_df.dtypes
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [3, 1, None, 8, 8]
    )


def test_large_cluster_includes_peripheral_documents(
    spark, configure, monkeypatch, rows
):
    configure({"spark.sql.shuffle.partitions": "18"})
    monkeypatch.setattr(tile_search, "SMALL_GROUP_BLOCKS", 2)
    rows = list(enumerate(text for _, text in rows))
    deduped_df = drop_near_duplicates(
        make_documents_df(spark, rows), words=3, percent=90, block_sets=4
    )
    expected_ids = [
        key
        for key, _, component, _ in brute_force_components(rows, 3, 90)
        if key == component
    ]
    assert sorted(row.doc_id for row in deduped_df.collect()) == expected_ids


def test_spanning_links_cover_large_cluster_with_few_edges(
    spark, configure, monkeypatch, tmp_path
):
    configure({"spark.sql.shuffle.partitions": "32"})
    monkeypatch.setattr(tile_search, "SMALL_GROUP_BLOCKS", 2)
    cluster_rows = [(node, 20, 1, list(range(20)), 3) for node in range(300)]
    nodes_df = spark.createDataFrame(
        cluster_rows, ["node", "size", "rows", "tokens", "prefix"]
    )
    search = tile_search.TileSearch(nodes_df, 90, 10, str(tmp_path))
    assert sum(row.links for row in search.all_links().collect()) == 300 * 299
    spanning_links = search.spanning_links().collect()
    assert len({row.node for row in spanning_links}) == 300
    assert sum(row.links for row in spanning_links) < 300 * 299 / 4


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).isEmpty()


SET_ROWS_STRATEGY = st.lists(
    st.tuples(st.sets(st.integers(0, 11), min_size=1), st.integers(0, 2)), max_size=12
)


@settings(deadline=None)
@given(
    SET_ROWS_STRATEGY,
    SET_ROWS_STRATEGY,
    st.integers(1, 100),
    st.sets(st.integers(0, 11)),
)
def test_trie_finds_similar_pairs_filtered_by_first_shared_token(
    indexed, probes, threshold_pct, allowed_tokens
):
    def to_arrays(set_rows):
        token_arrays = [np.array(sorted(tokens)) * 21 for tokens, _ in set_rows]
        return token_arrays, np.array(
            [len(tokens) + extra_count for tokens, extra_count in set_rows], int
        )

    allowed_mask = np.isin(np.arange(12 * 21), [21 * token for token in allowed_tokens])
    matches = SetTrie(*to_arrays(indexed)).search(
        *to_arrays(probes), threshold_pct, allowed_mask
    )
    assert sorted((i, j) for i, probe_indices in matches for j in probe_indices) == [
        (i, j)
        for i, (a, extra_a) in enumerate(indexed)
        for j, (b, extra_b) in enumerate(probes)
        if 100 * len(a & b) >= threshold_pct * (len(a | b) + extra_a + extra_b)
        and min(a & b) in allowed_tokens
    ]
