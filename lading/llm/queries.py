"""Queries that apply the corpus operators to whole tables.

Each query takes a SparkSession and a folder with the Parquet tables ``documents``, ``labels``,
``pages`` and ``embeddings``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lading.llm import corpus
from lading.llm.archive_reader import read_index, read_records, resolve_revisits
from lading.llm.archive_writer import payload_digest, write_packages
from lading.llm.bpe import ByteLevelBpe
from lading.llm.exact_dedup import mark_exact_duplicates, normalise
from lading.llm.hamming_search import find_nearest_neighbours, sign_code
from lading.llm.html_extraction import MainTextModel, generate_training_pages
from lading.llm.jaccard import cluster_near_duplicates
from lading.llm.tokens import count_ids, resolve_tokenizer_path
from lading.llm.training import Fold
from lading.sources.tables import read_table
from lading.workspace import new_folder_path


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and links (Jaccard >= 0.9, 3-word shingles)."""
    return cluster_near_duplicates(
        read_table(spark, folder, "documents"), words=3, percent=90
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document chunk's position in packed sequences of at most 4096 tokens."""
    return corpus.packing_layout(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was held out from training."""
    docs_df = read_table(spark, folder, "documents")
    score = corpus.toxicity_score(docs_df, read_table(spark, folder, "labels"))
    return _predictions(docs_df, score, corpus.TOXICITY_HELD_OUT, corpus.TOXIC_FROM)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality and flag whether its label was held out from training."""
    docs_df = read_table(spark, folder, "documents")
    score = corpus.quality_score(docs_df, read_table(spark, folder, "labels"))
    return _predictions(docs_df, score, corpus.QUALITY_HELD_OUT, corpus.GOOD_FROM)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and read them back, resolving revisit records to their response payload."""
    packages = write_packages(
        read_table(spark, folder, "pages"), new_folder_path(spark, "archive")
    )
    summary = F.struct(
        "page_id",
        F.octet_length("payload").cast("long").alias("bytes"),
        payload_digest("payload").alias("digest"),
    )
    records_df = read_records(read_index(packages))
    return resolve_revisits(records_df, summary, "page_id", "record_type").select(
        "page_id",
        F.col("response.bytes").alias("payload_bytes"),
        F.col("response.digest").alias("payload_digest"),
        "record_type",
        F.when(F.col("record_type") == "revisit", F.col("response.page_id")).alias(
            "refers_to"
        ),
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Mark exact duplicates, returning each document's canonical id and normalised text hash."""
    docs_df = read_table(spark, folder, "documents")
    hashed_df = docs_df.select(
        "doc_id", "text", F.sha2(normalise("text"), 256).alias("text_sha256")
    )
    marked_df = mark_exact_duplicates(hashed_df)
    return marked_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


EXACT_COPIES_SQL = """
WITH normalised AS (
    SELECT doc_id, translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    doc_id = max(doc_id) OVER equal AS kept, sha256(text) AS text_sha256
FROM normalised WINDOW equal AS (PARTITION BY text)
"""


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and the hashes of its token ids and decoded text."""
    tokenizer = ByteLevelBpe(spark, resolve_tokenizer_path("byte_bpe_50k.json"))
    docs_df = read_table(spark, folder, "documents")
    return docs_df.select("doc_id", tokenizer.round_trip("text").alias("both")).select(
        "doc_id",
        count_ids("both.ids").alias("n_tokens"),
        F.sha2("both.ids", 256).alias("ids_sha256"),
        F.sha2("both.decoded", 256).alias("decoded_sha256"),
    )


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text, removing boilerplate."""
    pages_df = read_table(spark, folder, "pages")
    model = MainTextModel.fit(generate_training_pages(pages_df))
    extracted_df = pages_df.select(
        "page_id", "url", model.main_text("html").alias("text")
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def nearest_sign_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 20.

    Uses the Hamming distance between sign bits and excludes self-matches.
    """
    embeddings_df = read_table(spark, folder, "embeddings")
    codes_df = embeddings_df.select("vec_id", sign_code("embedding").alias("code"))
    return find_nearest_neighbours(
        codes_df.filter(F.col("vec_id") % 20 == 0), codes_df, k=10
    )


NEAREST_SIGN_CODES_SQL = """
WITH signs AS (
    SELECT vec_id, [CASE WHEN x > 0 THEN 1.0 ELSE -1.0 END FOR x IN embedding] AS code
    FROM embeddings WHERE len(embedding) > 0
), distances AS (
    SELECT q.vec_id AS query_id, r.vec_id AS neighbour_id,
        ((len(q.code) - list_dot_product(q.code, r.code)) / 2)::BIGINT AS distance
    FROM signs q JOIN signs r ON q.vec_id <> r.vec_id WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbour_id) AS rank,
    neighbour_id, distance
FROM distances QUALIFY rank <= 10
"""


def _predictions(
    docs_df: DataFrame, score: Column, holdout_fold: Fold, threshold: float
) -> DataFrame:
    scored_df = docs_df.select(
        "doc_id", holdout_fold.holds("doc_id").alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
