from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from lading.llm import corpus
from lading.workspace import materialise_to_parquet
from tests.llm.made_up_texts import make_documents_df, apply_random_edits, prose


def write_tables(spark, folder, rows, labels):
    make_documents_df(spark, rows).write.parquet(f"{folder}/documents.parquet")
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write a synthetic labelled corpus and return its folder.

    Document IDs start at 0 for clean text, 1000 for toxic text, 2000 for low-quality text, 3000 for
    exact duplicates and 4000 for near-duplicates.
    """
    rng = Random(6)
    clean = [prose(rng, 150) for _ in range(120)] + [prose(rng, 40_000)]
    # "grulk" is an insult made up for the test.
    toxic = [[*prose(rng, 70), "grulk", *prose(rng, 70), "grulk"] for _ in range(30)]
    low_quality = [prose(rng, 1) * 90 for _ in range(30)]
    exact_duplicates = [
        [word.upper() if not n else word for n, word in enumerate(clean[0])]
    ] * 3
    near_duplicates = [
        apply_random_edits(rng, clean[n], 1) + ["more"] for n in (1, 1, 1, 2, 120)
    ]
    categories = enumerate(
        [clean, toxic, low_quality, exact_duplicates, near_duplicates]
    )
    rows = [
        (1000 * k + n, " ".join(words))
        for k, docs in categories
        for n, words in enumerate(docs)
    ]
    labels = [
        (n, int(n // 1000 != 2), int(n // 1000 == 1)) for n, _ in rows if n % 10 < 8
    ]
    edge_case_rows = [rows[5], (None, " ".join(prose(rng, 99))), (500, None), (501, "")]
    edge_case_labels = [(None, 0, 1), (9, None, None), labels[0]]
    folder = tmp_path_factory.mktemp("corpus")
    return write_tables(spark, folder, rows + edge_case_rows, labels + edge_case_labels)


def test_each_stage_removes_expected_documents(spark, planted, tmp_path):
    docs_df = spark.read.parquet(f"{planted}/documents.parquet")
    removed_ids_by_stage = [
        range(1000, 1030),
        range(2000, 2030),
        [0, 3000, 3001, 5, 500],
        range(4000, 4005),
    ]
    for (_, stage), removed_ids in zip(corpus_pipeline.STAGES, removed_ids_by_stage):
        filtered_df = materialise_to_parquet(
            stage(spark, docs_df, planted), str(tmp_path)
        )
        before, after = Counter(docs_df.collect()), Counter(filtered_df.collect())
        assert filtered_df.dtypes == docs_df.dtypes and not after - before
        assert sorted(row.doc_id for row in (before - after).elements()) == sorted(
            removed_ids
        )
        docs_df = filtered_df


def test_pipeline_packs_retained_documents(spark, planted):
    packed_doc_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, planted).collect()
    }
    assert packed_doc_ids == {*range(1, 121), 3002, 501, None}


def test_empty_input_returns_empty_result(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).isEmpty()


def test_default_arrow_batch_size_does_not_override_user_setting(spark):
    default_session = spark.newSession()
    tuned_session = spark.newSession()
    tuned_session.conf.set(corpus.ARROW_BATCH_SETTING, "9m")
    for session, expected_size in (
        (default_session, corpus.ARROW_BATCH_BYTES),
        (tuned_session, "9m"),
    ):
        corpus.configure_arrow_batch_size(session)
        assert session.conf.get(corpus.ARROW_BATCH_SETTING) == expected_size
