"""Exact deduplication by progressive refinement, in built-in functions only.

Texts are grouped by length, those that still have company by a hash of their beginning, and only
those that still have company then are normalised and hashed in full. Texts are equal when they
are identical after lower-casing A-Z; a null text equals the empty one.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lading.llm.key_filter import build_duplicate_key_filter
from lading.operators.joins import with_group_aggregates
from lading.workspace import checkpoint

PREFIX_CHARS = 256


def normalise(text: Column | str) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)


def mark_exact_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Every row of ``docs`` without its text, plus ``keep_id``, ``group_size`` and ``kept``.

    Of equal texts the row with the largest key stays; a null key counts as the smallest. Exactly
    one row of a group is ``kept``, even if rows repeat. Columns that already have one of the three
    names are replaced, an empty table gives no rows, and no text is ever shuffled.
    """
    rows = _flag_duplicate_candidates(docs, key, text)
    digest = F.when(F.col("suspect"), _full_hash())
    hashed = rows.select(
        F.col("row").dropFields(text).alias("row"),
        F.struct("length", "prefix", digest.alias("digest")).alias("content"),
        F.struct("key", F.monotonically_increasing_id().alias("place")).alias("rank"),
    )
    grouped = with_group_aggregates(
        checkpoint(hashed),
        "content",
        "rank",
        best=(F.max, "rank"),
        size=(F.sum, F.lit(1)),
    )
    marked = (
        F.col("row")
        .withField("keep_id", F.col("best.key"))
        .withField("group_size", F.col("size"))
        .withField("kept", F.col("rank") == F.col("best"))
    )
    return grouped.select(marked.alias("row")).select("row.*")


def drop_exact_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The whole rows that :func:`mark_exact_copies` calls kept.

    Rows without company pass straight through. Of the others, each task sends on one per text.
    """
    rows = _flag_duplicate_candidates(docs, key, text)
    equal_texts = Window.partitionBy(_full_hash()).orderBy(F.desc_nulls_last("key"))
    ranked = rows.filter("suspect").select(
        "row", F.row_number().over(equal_texts).alias("place")
    )
    alone = rows.filter(~F.col("suspect")).select("row.*")
    return alone.union(ranked.filter(F.col("place") == 1).select("row.*"))


def _flag_duplicate_candidates(docs: DataFrame, key: str, text: str) -> DataFrame:
    """The rows, with ``suspect`` false only where length or beginning rule out a copy."""
    rows = docs.select(
        F.struct("*").alias("row"),
        F.col(key).alias("key"),
        F.col(text).alias("text"),
        F.zeroifnull(F.octet_length(text)).alias("length"),
        F.xxhash64(normalise(F.substring(text, 1, PREFIX_CHARS))).alias("prefix"),
    )
    outlines = checkpoint(rows.select("length", "prefix"))
    same_length = (
        build_duplicate_key_filter(outlines, "length")
        .mark(outlines, "suspect")
        .filter("suspect")
    )
    return build_duplicate_key_filter(same_length, "length", "prefix").mark(
        rows, "suspect"
    )


def _full_hash() -> Column:
    return F.unhex(F.sha2(normalise("text"), 256))
