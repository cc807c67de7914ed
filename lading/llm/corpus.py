"""Production settings for the corpus jobs, shared by the queries and the pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lading.llm import quality, toxicity
from lading.llm.packing import chunk_documents, pack_chunks
from lading.llm.tokens import pack_ids, token_ids, resolve_tokenizer_path
from lading.llm.training import Fold, sample_labelled_docs

TOXICITY_HELD_OUT, TOXIC_FROM = Fold(3, 1), 0.7
QUALITY_HELD_OUT, GOOD_FROM = Fold(5, 0), 0.3

PACKING_TOKENIZER = "word_bpe_49k.json"
WINDOW = 4096
END_ID = 2

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = "4m"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a size.

    Executors and their Python workers retain the buffers of their largest batches, so memory use
    accumulates across operators in one session. The setting does not affect results.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def toxicity_score(docs: DataFrame, labels: DataFrame) -> Column:
    """Fit a model on the ``toxic`` labels outside the held-out fold and score ``text``."""
    train_labels = labels.filter(~TOXICITY_HELD_OUT.holds("doc_id"))
    sample = sample_labelled_docs(docs, train_labels, "toxic", toxicity.TRAINING_ROWS)
    return toxicity.ToxicityModel.fit(sample).score("text")


def quality_score(docs: DataFrame, labels: DataFrame) -> Column:
    """Fit a model on the ``quality`` labels outside the held-out fold and score ``text``."""
    train_labels = labels.filter(~QUALITY_HELD_OUT.holds("doc_id"))
    sample = sample_labelled_docs(docs, train_labels, "quality", quality.TRAINING_ROWS)
    return quality.QualityModel.fit(sample).score(docs.sparkSession, "text")


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Tokenize each document, append ``END_ID`` and chunk the ids to fit the context window."""
    path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_folder)
    ids = token_ids(docs.sparkSession, "text", path, uncased_words=True)
    tokenized = docs.select(
        "doc_id", F.concat(ids, F.lit(pack_ids([END_ID]))).alias("ids")
    )
    return chunk_documents(tokenized, WINDOW)


def packing_layout(docs: DataFrame) -> DataFrame:
    """Return each chunk's placement, replacing its ids with a checksum to avoid shuffling them."""
    chunks = tokenize_and_chunk(docs).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_chunks(chunks, WINDOW)
