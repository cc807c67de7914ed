"""Fuzzy name matching by edit distance without a cross join. Ignores case and surrounding spaces."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lading.functions.text import digest, normalise_text
from lading.operators.components import group_by_shared_tokens
from lading.operators.joins import lookup, with_group_aggregates
from lading.workspace import checkpoint


def cluster_spellings(
    df: DataFrame, blocking_cols: Sequence[str], name_col: str, weight_col: str
) -> DataFrame:
    """Cluster similar names, adding ``canonical`` and ``group_size`` to each row.

    Rows must be unique on ``blocking_cols`` and ``name_col``. Rows with equal ``blocking_cols``
    are linked if their names are at most one edit apart, and each connected component is a
    cluster. Its canonical name has the highest ``weight_col``; ties go to the lowest by code point.

    Each name is split into a (prefix, suffix) pair around every character and every gap. Two names
    share a pair if and only if they are within one edit, so candidates need no verification.
    """
    nodes = checkpoint(df.withColumn("_node", F.monotonically_increasing_id()))
    splits = nodes.withColumn("_text", normalise_text(name_col)).withColumn(
        "_cut", F.explode(F.sequence(F.lit(0), F.length("_text") * 2))
    )
    # Even positions split between characters; odd positions delete a character.
    prefix = F.left("_text", F.shiftright("_cut", 1))
    suffix = F.substr("_text", F.shiftright(F.col("_cut") + 1, 1) + 1)
    tokens = splits.select(
        "_node", digest(*blocking_cols, prefix, suffix).alias("token")
    )

    clusters = group_by_shared_tokens(nodes, checkpoint(tokens), "_node")
    sort_key = F.struct((-F.col(weight_col)).alias("rarity"), name_col)
    with_stats = with_group_aggregates(
        clusters,
        "group_id",
        "_node",
        best=(F.min, sort_key),
        group_size=(F.sum, F.lit(1)),
    )
    return with_stats.select(
        *df.columns, F.col("best")[name_col].alias("canonical"), "group_size"
    )


def suggest_nearest(
    df: DataFrame, name_col: str, vocabulary: DataFrame, max_distance: int
) -> DataFrame:
    """Add the closest match's ``suggestion`` and ``distance``, or nulls beyond ``max_distance``.

    ``vocabulary`` has two columns: a spelling and its suggestion. Ties go to the spelling that
    sorts first. Names are compared only with entries whose length allows a match.
    """
    length = F.length(normalise_text("spelling"))
    candidates = vocabulary.toDF("spelling", "suggestion").withColumn(
        "length", F.explode(F.sequence(length - max_distance, length + max_distance))
    )
    distance = F.levenshtein(
        normalise_text(name_col), normalise_text("spelling"), max_distance
    ).cast("bigint")
    best_matches = (
        df.select(name_col, F.length(normalise_text(name_col)).alias("length"))
        .join(candidates, "length")
        .withColumn("distance", distance)
        .filter(F.col("distance") >= 0)
        .groupBy(name_col)
        .agg(F.min(F.struct("distance", "spelling", "suggestion")).alias("best"))
        .select(name_col, "best.suggestion", "best.distance")
    )
    return lookup(df, best_matches, [name_col])
