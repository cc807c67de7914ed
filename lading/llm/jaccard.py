"""Exact Jaccard similarity self-join of documents on word n-grams, using prefix trees.

1. *Prefilter.* Prune sets with too many unshared shingles to reach the similarity threshold.
2. *Order.* Sort each remaining distinct set by a global token order, rarest shingle first.
   Equal-sized sets that differ only in unshared shingles are merged into one node (``twins``).
3. *Search.* Compare nodes that share a prefix token, using prefix trees of bounded size
   (see :mod:`lading.llm.tile_search` and :mod:`lading.llm.set_trie`).
4. *Cluster.* Compute connected components over the links and join them back to sets and rows.

Shingles are compared by hash, using at least 57 bits.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lading.functions.columns import holds
from lading.llm.key_filter import KeyFilter
from lading.llm.shingles import compute_shingle_sets
from lading.llm.tile_search import BLOCK_SETS, TileSearch
from lading.operators.components import connected_components
from lading.operators.frames import union_all
from lading.operators.joins import lookup, with_group_aggregates
from lading.workspace import checkpoint, scratch_folder, materialise_to_parquet

_PREFILTER_MARGIN = 0.16

_DIGEST = ["digest_high", "digest_low"]


def cluster_near_duplicates(
    docs: DataFrame,
    words: int = 5,
    percent: int = 80,
    key_col: str = "doc_id",
    text_col: str = "text",
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Return the key, ``n_shingles``, ``component_id`` and ``n_links`` for each row of ``docs``.

    Two rows are linked when 100 * intersection >= ``percent`` * union of their ``words``-word
    shingle sets (see :func:`compute_shingle_sets`). ``component_id`` is the smallest key in the
    row's connected component, including its own. ``n_links`` counts the other rows it links to,
    including exact duplicates.

    Empty sets have no links. Rows with duplicate or null keys are processed normally, but
    ``component_id`` is null only if all keys in the component are. Other columns are ignored, and
    empty input gives empty output. ``block_sets`` controls task size and doesn't affect the result.
    """
    rows = docs.select(F.col(key_col).alias("key"), F.col(text_col).alias("text"))
    return _link(rows, words, percent, block_sets, count_links=True).select(
        F.col("key").alias(key_col),
        F.col("size").alias("n_shingles"),
        "component_id",
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame,
    words: int = 5,
    percent: int = 80,
    key_col: str = "doc_id",
    text_col: str = "text",
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Keep the full row with the smallest key in each :func:`cluster_near_duplicates` component.

    Unlinked rows, including all rows without words, pass through unchanged. Links aren't counted
    here, which avoids an all-pairs comparison within very large clusters.
    """
    rows = docs.select(
        F.struct("*").alias("row"),
        F.col(key_col).alias("key"),
        F.col(text_col).alias("text"),
        F.struct(key_col, F.xxhash64(text_col)).alias("identity"),
    )
    clustered = _link(rows.drop("row"), words, percent, block_sets, count_links=False)
    linked = clustered.filter(F.col("n_links") > 0)
    flagged = KeyFilter(linked.select("identity")).mark(rows, "passes")
    is_candidate = holds(F.col("passes") & F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    components = linked.select("identity", "component").distinct()
    candidates = lookup(flagged.filter(is_candidate), components, ["identity"])
    # Key filter false positives have no component, so each gets its own window partition.
    window = Window.partitionBy(
        "component", F.when(F.isnull("component"), F.col("identity"))
    )
    row_number = F.row_number().over(
        window.orderBy(F.asc_nulls_last("key"), "identity")
    )
    deduplicated = candidates.withColumn("place", row_number).filter(
        F.col("place") == 1
    )
    return (
        flagged.filter(~is_candidate)
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def _link(
    rows: DataFrame, words: int, percent: int, block_sets: int, count_links: bool
) -> DataFrame:
    """Drop ``text`` and add ``size``, ``n_links``, ``component`` and ``component_id`` to ``rows``.

    If ``count_links`` is false, ``n_links`` is not exact: a positive value only means a link exists.
    """
    if words < 1 or not 0 < percent <= 100:
        raise ValueError("words must be positive, and percent between 1 and 100")
    with scratch_folder(rows.sparkSession) as folder:
        candidates = materialise_to_parquet(
            _prefilter_candidates(rows.select("text"), words, percent), folder
        )
        flagged = KeyFilter(candidates).mark(
            compute_shingle_sets(rows, words), "hopeful"
        )
        candidate_shingles = F.when(F.col("hopeful"), F.col("shingles"))
        doc_sets = materialise_to_parquet(
            flagged.withColumn("shingles", candidate_shingles).drop("hopeful"), folder
        )

        sets = materialise_to_parquet(_distinct_sets(doc_sets, candidates), folder)
        ordered = materialise_to_parquet(
            _apply_global_token_order(sets, percent), folder
        )
        nodes = materialise_to_parquet(_merge_equivalent_sets(ordered), folder)
        search = TileSearch(nodes, percent, block_sets, folder)
        links = search.all_links() if count_links else search.spanning_links()
        set_components = _assign_set_components(
            sets, ordered, _aggregate_node_results(nodes, links), percent
        )
        return checkpoint(
            _assign_row_components(doc_sets.drop("shingles"), set_components)
        )


def _max_missing_shingles(percent: int) -> Column:
    """Return a set's slack: the maximum number of its shingles that a similar set can lack."""
    return F.expr(f"size * {100 - percent} div 100")


def _prefilter_candidates(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Return the ``digest_high`` of every set that may be similar to a different set.

    A set can be pruned once it has more unshared shingles than its slack. Only a fraction of the
    hash range, somewhat larger than the slack fraction, is checked, which avoids shuffling the
    other shingles. Sets that aren't pruned go on to the full comparison.
    """
    sample_fraction = 1 - percent / 100 + _PREFILTER_MARGIN
    sets = compute_shingle_sets(texts, words, sample_fraction).filter(F.col("size") > 0)
    # Append each set's digest as a sentinel: an extra unshared shingle that carries its slack.
    postings = sets.select(
        F.explode(F.array_append("shingles", F.col("digest_high"))).alias("shingle"),
        F.col("digest_high").alias("holder"),
        "size",
    )
    slack = F.when(
        F.col("shingle") == F.col("holder"), _max_missing_shingles(percent)
    ).otherwise(0)
    shingle_stats = postings.groupBy("shingle").agg(
        F.min("holder").alias("digest_high"),
        F.max("holder").alias("last"),
        F.max(slack).alias("slack"),
    )
    unshared = shingle_stats.filter(F.col("digest_high") == F.col("last"))
    remaining_slack = unshared.groupBy("digest_high").agg(
        (F.sum(F.col("slack") - 1) + 1).alias("spare")
    )
    return remaining_slack.filter(F.col("spare") >= 0).select("digest_high")


def _distinct_sets(doc_sets: DataFrame, candidates: DataFrame) -> DataFrame:
    grouped = doc_sets.dropna(subset="shingles").groupBy(*_DIGEST, "size")
    deduplicated = grouped.agg(
        F.count("*").alias("copies"), F.first("shingles").alias("shingles")
    )
    candidate_sets = deduplicated.join(candidates, "digest_high", "left_semi")
    return candidate_sets.withColumn("set", F.monotonically_increasing_id())


def _apply_global_token_order(sets: DataFrame, percent: int) -> DataFrame:
    """Return each set's shared shingles as ascending ``tokens``, with their ``prefix`` length.

    A token is a shingle hash with its frequency bucket in the high bits. The first common token of
    two similar sets always falls within both prefixes (prefix filtering).
    """
    postings = sets.select("set", F.explode("shingles").alias("shingle"))
    shared = postings.groupBy("shingle").count().filter(F.col("count") > 1)
    frequency_buckets = shared.select(
        "shingle", F.ceil(F.log2("count")).alias("frequency")
    )
    token = F.shiftleft("frequency", 57).bitwiseOR(F.shiftrightunsigned("shingle", 7))
    tokens = (
        lookup(postings, frequency_buckets, ["shingle"])
        .dropna(subset="frequency")
        .groupBy("set")
        .agg(F.sort_array(F.collect_list(token)).alias("tokens"))
    )
    num_unshared = F.col("size") - F.size("tokens")
    signature = F.concat_ws(" ", "size", F.col("tokens").cast("array<string>"))
    return (
        tokens.join(sets.select("set", "size", "copies"), "set")
        .withColumn("prefix", _max_missing_shingles(percent) + 1 - num_unshared)
        .filter(F.col("prefix") > 0)
        .withColumn("twins", F.md5(signature))
    )


def _merge_equivalent_sets(ordered: DataFrame) -> DataFrame:
    grouped = ordered.groupBy("twins", "size", "prefix")
    return grouped.agg(
        F.min("set").alias("node"),
        F.sum("copies").alias("rows"),
        F.first("tokens").alias("tokens"),
    )


def _aggregate_node_results(nodes: DataFrame, links: DataFrame) -> DataFrame:
    components = connected_components(links.select("node", "root"))
    dfs = [nodes.withColumn("shared", F.size("tokens")), links.drop("root"), components]
    return (
        union_all(dfs)
        .groupBy("node")
        .agg(
            *[F.max(name).alias(name) for name in ("twins", "rows", "shared")],
            F.zeroifnull(F.sum("links")).alias("links"),
            F.coalesce(F.max("group_id"), "node").alias("root"),
        )
    )


def _assign_set_components(
    sets: DataFrame, ordered: DataFrame, nodes: DataFrame, percent: int
) -> DataFrame:
    """Return the component ``root`` and ``links`` count of each set linked to a different set."""
    similar_within_node = F.col("shared") * (100 + percent) >= 2 * percent * F.col(
        "size"
    )
    num_links = F.col("links") + F.when(
        similar_within_node, F.col("rows") - F.col("copies")
    ).otherwise(0)
    joined = lookup(ordered.select("set", "size", "copies", "twins"), nodes, ["twins"])
    linked = joined.select("set", "root", num_links.alias("links")).filter(
        F.col("links") > 0
    )
    return linked.join(sets.select("set", *_DIGEST), "set").drop("set")


def _assign_row_components(doc_sets: DataFrame, set_components: DataFrame) -> DataFrame:
    non_empty = doc_sets.filter(F.col("size") > 0)
    sets = non_empty.groupBy(*_DIGEST).agg(
        F.min("key").alias("lowest"), F.count("*").alias("copies")
    )
    linked = sets.join(set_components, _DIGEST, "left")
    component = F.when(F.isnull("root"), F.array(*_DIGEST)).otherwise(F.array("root"))
    with_component_ids = with_group_aggregates(
        checkpoint(linked.withColumn("component", component)),
        "component",
        "digest_low",
        component_id=(F.min, "lowest"),
    )
    return lookup(doc_sets, with_component_ids, _DIGEST).select(
        *doc_sets.columns,
        "component",
        F.coalesce("component_id", "key").alias("component_id"),
        (F.zeroifnull("links") + F.zeroifnull(F.col("copies") - 1)).alias("n_links"),
    )
