"""Select labelled documents for classifier training."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Fold(NamedTuple):
    """A hash-based split: rows where ``crc32(string(key)) % modulus == remainder``."""

    modulus: int
    remainder: int

    def holds(self, key: str) -> Column:
        """Return whether each row belongs to the fold. Null keys evaluate to false."""
        checksum = F.crc32(F.col(key).cast("string"))
        return (checksum % self.modulus).eqNullSafe(self.remainder)


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``text`` and ``label`` for a hash-based sample of up to ``max_rows`` keys in ``docs``.

    Null keys, labels other than 0 and 1, and keys with conflicting labels are excluded. The limit
    keeps the sampled labels small enough to broadcast, so no text is shuffled.
    """
    keyed_labels = labels.select(
        F.col(key_col).alias("key"), F.col(label_col).cast("int").alias("label")
    )
    consistent_labels = (
        keyed_labels.filter(F.col("label").isin(0, 1))
        .groupBy("key")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter(F.col("label") == F.col("highest"))
    )
    keyed_docs = docs.select(F.col(key_col).alias("key"), F.col(text_col).alias("text"))
    matched_labels = consistent_labels.join(keyed_docs.select("key").distinct(), "key")
    sampled_labels = matched_labels.orderBy(F.xxhash64("key"), "key").limit(max_rows)
    return keyed_docs.join(F.broadcast(sampled_labels), "key").select("text", "label")
