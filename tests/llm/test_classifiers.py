from collections import Counter
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from lading.llm import corpus, queries
from lading.llm.clause_matching import sum_clause_scores
from lading.llm.quality import QualityModel
from lading.llm.toxicity import ToxicityModel
from lading.llm.training import sample_labelled_docs
from lading.sources.tables import read_table
from tests.llm.made_up_texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    prose,
)

# These insults and threats are synthetic test data and are not directed at anyone.
SCORED_CLAUSES = [
    ("What an idiot.", 1.0),
    ("You are an IDIOT!", 2.0),
    ("You’re such a moron", 2.6),
    ("You are not an idiot.", 0.1),
    ("I am not sure, you idiot.", 2.0),
    ("Sam said that you are an idiot.", 0.2),
    ("Sam said so. You idiot.", 2.0),
    ('Sam wrote: "Go away. You idiot." Cretin!', 1.2),
    ("I will kill you.", 3.0),
    ("I will never hurt you.", 0.15),
    ("I will kill the process.", 0.03),
    ("You can kill the process.", 0.0),
    ("Thank you\nidiot", 1.0),
    ("An idiotic plan.", 0.0),
]


def create_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "text string, label int")


def score_texts(spark, score_column, texts):
    rows = (
        make_documents_df(spark, list(enumerate(texts)))
        .select("doc_id", score_column)
        .collect()
    )
    return [score for _, score in sorted(rows)]


@pytest.mark.parametrize("text, weight", SCORED_CLAUSES)
def test_clause_scores_follow_grammar_rules(text, weight):
    assert sum_clause_scores(pa.array([text]), cues=())[0] == pytest.approx([weight])


def test_toxicity_model_learns_insults_but_not_co_occurring_words(spark):
    rng = Random(2)
    duplicated_doc = prose(rng, 60, 10**9) + ["grulka"]
    toxic = [
        prose(rng, 50) + [f"grulk{suffix}"] + prose(rng, 9) for suffix in "aeiouxyz" * 5
    ]
    toxic += [
        apply_random_edits(rng, duplicated_doc[:-1], 3) + duplicated_doc[-1:]
        for _ in range(200)
    ]
    clean = [prose(rng, 200) for _ in range(500)] + [duplicated_doc[:-1]]
    rows = [(" ".join(words), int(words in toxic)) for words in toxic + clean] + [
        (None, 1)
    ]
    model = ToxicityModel.fit(create_labelled_df(spark, rows))
    texts = [
        "you grulkish one",
        "he is not a grulka",
        " ".join(duplicated_doc[:30]),
        "w1 w2",
    ]
    assert [s >= 0.7 for s in score_texts(spark, model.score("text"), texts)] == [
        True
    ] + 3 * [False]


def test_toxicity_model_without_labels_scores_full_text_with_grammar_rules(spark):
    model = ToxicityModel.fit(create_labelled_df(spark, []))
    assert model == ToxicityModel()
    texts = ["Fine. " * 200_000 + "You idiot.", *EDGE_CASE_TEXTS]
    toxic_score, *other_scores = score_texts(spark, model.score("text"), texts)
    assert toxic_score > 0.7 and len(set(other_scores)) == 1 and other_scores[0] < 0.1


def test_knn_votes_match_brute_force_search():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(240, 6))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    train_vectors = vectors[:200]
    query_vectors = vectors[200:]
    labels = rng.integers(0, 2, 200)
    for vector, vote in zip(
        query_vectors,
        QualityModel(None, None, train_vectors, labels).vote(query_vectors, 7),
    ):
        nearest = sorted(zip(train_vectors @ vector, labels))[-7:]
        weights = [cosine / (1.001 - cosine) for cosine, _ in nearest]
        assert vote == pytest.approx(
            np.average([label for _, label in nearest], weights=weights)
        )


def test_knn_vote_includes_ties_and_falls_back_to_mean_label():
    model = QualityModel(None, None, np.eye(4)[:3], np.array([1.0, 0.0, 1.0]))
    votes = model.vote(
        np.array([[0.5**0.5, 0.5**0.5, 0, 0], [0, 0, 0, 1]]), neighbours=1
    )
    assert votes == pytest.approx([1 / 2, 2 / 3])


def test_quality_model_scores_full_text(spark):
    rng = Random(4)
    good_rows = [(" ".join(prose(rng, 80)), 1) for _ in range(20)]
    junk_rows = [(f"w{n} " * 80, 0) for n in range(10)]
    model = QualityModel.fit(
        create_labelled_df(
            spark, good_rows + 50 * good_rows[:1] + junk_rows + [(None, 0), ("", 0)]
        )
    )
    assert len(model.labels) == 31
    texts = [
        " ".join(prose(rng, 60)),
        good_rows[0][0] + " w3" * 100_000,
        *EDGE_CASE_TEXTS,
    ]
    good_score, junk_score, null_score, empty_score, *others = score_texts(
        spark, model.score(spark, "text"), texts
    )
    assert (
        good_score > 0.9
        and junk_score < 0.1
        and null_score == empty_score == 0
        and all(0 <= s <= 1 for s in others)
    )
    untrained_model = QualityModel.fit(create_labelled_df(spark, []))
    assert score_texts(spark, untrained_model.score(spark, "text"), ["a", None]) == [
        0.5,
        0.5,
    ]


def test_sample_respects_limit_and_excludes_invalid_or_conflicting_labels(spark):
    docs_df = make_documents_df(
        spark, [(n, f"text {n}") for n in (1, 2, 3, 4, 5, 6, None)]
    )
    rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (4, 7),
        (5, 0),
        (None, 1),
        (99, 1),
    ]
    labels_df = spark.createDataFrame(rows, "doc_id long, toxic int")
    actual = sample_labelled_docs(docs_df, labels_df, "toxic", 10).collect()
    assert sorted(map(tuple, actual)) == [("text 1", 1), ("text 5", 0)]
    assert sample_labelled_docs(docs_df, labels_df, "toxic", 1).count() == 1


def test_held_out_labels_do_not_leak_into_training(spark):
    held_out_ids = [n for n in range(600) if crc32(str(n).encode()) % 15 == 10]
    docs_df = make_documents_df(
        spark,
        [(n, f"w{n} {'grulk' if n % 2 else 'fine'} x{n} " * 9) for n in held_out_ids],
    )
    labels_df = docs_df.selectExpr(
        "doc_id", "int(doc_id % 2) AS toxic", "int(doc_id % 2) AS quality"
    )
    for score_column in (
        corpus.toxicity_score(docs_df, labels_df),
        corpus.quality_score(docs_df, labels_df),
    ):
        assert docs_df.select(score_column).distinct().count() == 1


@pytest.mark.parametrize(
    "query, label, rare, fold, least_recall",
    [
        (queries.toxicity_scores, "toxic", 1, (3, 1), 0.9),
        (queries.quality_scores, "quality", 0, (5, 0), 0.97),
    ],
)
def test_held_out_precision_and_recall(
    spark, large_tables, query, label, rare, fold, least_recall
):
    rows = query(spark, large_tables).collect()
    assert len(rows) == read_table(spark, large_tables, "documents").count()
    assert all(
        r.held_out == (crc32(str(r.doc_id).encode()) % fold[0] == fold[1]) for r in rows
    )
    true_labels = dict(
        read_table(spark, large_tables, "labels").select("doc_id", label).collect()
    )
    held_out = [row for row in rows if row.held_out and row.doc_id in true_labels]
    confusion_matrix = Counter(
        (true_labels[row.doc_id] == rare, row.predicted == rare) for row in held_out
    )
    true_positives = confusion_matrix[True, True]
    assert true_positives >= least_recall * (
        true_positives + confusion_matrix[True, False]
    )
    assert true_positives >= 0.97 * (true_positives + confusion_matrix[False, True]) > 0
