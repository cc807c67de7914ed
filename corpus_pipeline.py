"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the table directory. All but the
last return full rows of ``documents``, including extra columns. Null text is treated as empty,
null and duplicate ids get no special handling, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from lading.llm import corpus
from lading.llm.exact_dedup import drop_exact_duplicates
from lading.llm.jaccard import drop_near_duplicates
from lading.sources.tables import read_table
from lading.workspace import new_folder_path, scratch_folder, materialise_to_parquet


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose toxicity score is below the threshold."""
    corpus.configure_arrow_batch_size(spark)
    score = corpus.toxicity_score(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(score < corpus.TOXIC_FROM)


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that meet the quality threshold, or all documents if none is labelled."""
    corpus.configure_arrow_batch_size(spark)
    score = corpus.quality_score(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(score >= corpus.GOOD_FROM)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row per near-duplicate cluster (Jaccard 0.8 on 5-word shingles)."""
    corpus.configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs, words=5, percent=80)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence."""
    corpus.configure_arrow_batch_size(spark)
    return corpus.packing_layout(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result as Parquet in the shared folder.

    The final output is kept; intermediate results are deleted at the end.
    """
    *filter_stages, (_, last_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with scratch_folder(spark) as temp_dir:
        for _, stage in filter_stages:
            docs = materialise_to_parquet(stage(spark, docs, sf_dir), temp_dir)
        return materialise_to_parquet(
            last_stage(spark, docs, sf_dir), new_folder_path(spark, "corpus")
        )
