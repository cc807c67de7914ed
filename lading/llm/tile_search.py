"""Set similarity search over globally ordered token sets, with bounded memory per task.

Similar sets share at least one prefix token. Each prefix token is assigned to a candidate *group*,
each group is split into *blocks*, and a *tile* is a pair of blocks from one group: one is indexed
in a trie and the other probes it. A tile returns link counts and a spanning forest, never the
matching pairs.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lading.llm.set_trie import SetTrie
from lading.operators.components import connected_components
from lading.operators.frames import get_shuffle_partitions
from lading.operators.joins import lookup
from lading.workspace import materialise_to_parquet

BLOCK_SETS = 128
SMALL_GROUP_BLOCKS = 32

# Bound task memory by limiting the shingles per block. Each set counts as at least 256 shingles.
_BLOCK_SHINGLES, _LEAST_LOAD = 2**18, 256


class TileSearch:
    """Find similarity links among rows of ``node``, ``size``, ``rows``, ``tokens`` and ``prefix``.

    Each result row has a linked ``node``, a ``root`` it is connected to, and ``links``: the sum of
    ``rows`` over its matches in one tile. Results are materialised in ``folder``.
    """

    def __init__(self, nodes: DataFrame, percent: int, block_sets: int, folder: str):
        self._nodes, self._percent = nodes, percent
        self._block_sets = block_sets
        self._folder = folder
        self._members = materialise_to_parquet(
            _assign_candidate_groups(nodes), folder
        ).withColumn("settled", F.lit(False))

    def all_links(self) -> DataFrame:
        """Find every link exactly once. The cost is quadratic in the distinct sets per group."""
        return self._search(self._with_blocks(self._members), _candidate_blocks())

    def spanning_links(self) -> DataFrame:
        """Find enough links to produce the same connected components as :meth:`all_links`.

        In a large group, the first pass compares only adjacent blocks in a ring, which takes linear
        time and connects a cluster of near-duplicates. Members of the group's largest component are
        then marked ``settled``: the second pass compares them with all other members, but not with
        each other.
        """
        blocked_members = self._with_blocks(self._members)
        is_large = F.col("blocks") > SMALL_GROUP_BLOCKS
        adjacent_blocks = F.array(
            *[F.pmod(F.col("own") + step, "blocks") for step in (-1, 1)]
        )
        initial_links = self._search(
            blocked_members,
            F.when(is_large, adjacent_blocks).otherwise(_candidate_blocks()),
        )
        large_groups = blocked_members.filter(is_large).drop("blocks", "open_blocks")
        if large_groups.isEmpty():
            return initial_links
        members = self._settle(
            large_groups, connected_components(initial_links.select("node", "root"))
        )
        return initial_links.union(
            self._search(self._with_blocks(members), _candidate_blocks())
        )

    def _settle(self, members: DataFrame, components: DataFrame) -> DataFrame:
        with_components = members.join(components, "node", "left")
        with_roots = materialise_to_parquet(
            with_components.withColumn("root", F.coalesce("group_id", "node")),
            self._folder,
        )
        sizes = with_roots.groupBy("group", "root").count()
        largest = sizes.groupBy("group").agg(
            F.max(F.struct("count", "root")).alias("largest")
        )
        with_largest = lookup(with_roots, largest, ["group"])
        return with_largest.withColumn(
            "settled", F.col("root") == F.col("largest.root")
        )

    def _with_blocks(self, members: DataFrame) -> DataFrame:
        """Add each group's number of ``blocks``; the first ``open_blocks`` hold unsettled members.

        Groups are split into blocks of about ``block_sets`` sets until every task has a tile, then
        further only as needed to bound memory.
        """
        blocks_for_all_tasks = F.lit(
            math.isqrt(2 * get_shuffle_partitions(members)) + 1
        )
        load = F.greatest(F.least("size", F.lit(_BLOCK_SHINGLES)), F.lit(_LEAST_LOAD))

        def count_blocks(condition: Column) -> Column:
            parallel_blocks = F.least(
                F.ceil(F.count_if(condition) / self._block_sets), blocks_for_all_tasks
            )
            return F.greatest(
                parallel_blocks,
                F.ceil(F.sum(F.when(condition, load)) / _BLOCK_SHINGLES),
            )

        open_blocks = count_blocks(~F.col("settled"))
        settled_blocks = count_blocks(F.col("settled"))
        block_counts = members.groupBy("group").agg(
            open_blocks.alias("open_blocks"),
            (open_blocks + settled_blocks).alias("blocks"),
        )
        return lookup(members, block_counts, ["group"]).filter(F.col("open_blocks") > 0)

    def _search(self, members: DataFrame, candidate_blocks: Column) -> DataFrame:
        """Search the tiles that pair each member's ``own`` block with its ``candidate_blocks``."""
        node_hash = F.xxhash64("node")
        own = F.col("own")
        other = F.col("other")
        settled_block = F.col("open_blocks") + F.pmod(
            node_hash, F.col("blocks") - F.col("open_blocks")
        )
        block = F.when(F.col("settled"), settled_block).otherwise(
            F.pmod(node_hash, "open_blocks")
        )
        assigned = (
            members.drop("size").join(self._nodes, "node").withColumn("own", block)
        )
        tile_rows = assigned.withColumn("other", F.explode(candidate_blocks)).select(
            "group",
            F.least(own, other).alias("stored_block"),
            F.greatest(own, other).alias("probing_block"),
            (own <= other).alias("is_stored"),
            (own >= other).alias("is_probe"),
            *["node", "size", "rows", "tokens", "openers"],
        )
        return materialise_to_parquet(
            _search_tiles(tile_rows, self._percent), self._folder
        )


def _assign_candidate_groups(nodes: DataFrame) -> DataFrame:
    """Return one row per node and ``group``, with its prefix tokens in that group as ``openers``.

    A token's group key comes from the node with the longest prefix containing that token. Tokens
    of near-duplicates therefore fall into a few groups, and each node is shuffled once per group
    rather than once per token.
    """
    group_key = F.shiftleft("prefix", 36).bitwiseOR(
        F.shiftrightunsigned(F.xxhash64("node"), 28)
    )
    prefixes = nodes.select(
        F.explode(F.slice("tokens", 1, F.col("prefix").cast("int"))).alias("token"),
        "node",
        "size",
        group_key.alias("name"),
    )
    token_groups = prefixes.groupBy("token").agg(
        F.max("name").alias("group"), F.count("*").alias("n")
    )
    grouped = lookup(prefixes, token_groups.filter(F.col("n") > 1), ["token"]).dropna(
        subset="group"
    )
    return grouped.groupBy("group", "node", "size").agg(
        F.collect_list("token").alias("openers")
    )


def _candidate_blocks() -> Column:
    """Return all block ids in the group, or only the open ones for a settled member."""
    count = F.when(F.col("settled"), F.col("open_blocks")).otherwise(F.col("blocks"))
    return F.sequence(F.lit(0), count - 1)


def _search_tiles(tile_rows: DataFrame, percent: int) -> DataFrame:
    # Partition each group's tiles round-robin rather than by hash to avoid skew.
    num_partitions = get_shuffle_partitions(tile_rows)
    tile_index = F.expr("probing_block * (probing_block + 1) div 2 + stored_block")
    partition_id = F.pmod(F.hash("group") + tile_index, num_partitions).cast("int")
    partitioned = tile_rows.withColumn("task", partition_id).repartitionById(
        num_partitions, "task"
    )
    tiles = partitioned.groupBy("task", "group", "stored_block", "probing_block")

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, percent)

    return tiles.applyInArrow(search, "node long, root long, links long")


def _search_tile(tile: pa.Table, percent: int) -> pa.Table:
    """Return each linked node in the tile with its lowest connected node and matched row count."""
    nodes, sizes, row_counts = (
        tile[name].to_numpy() for name in ("node", "size", "rows")
    )
    stored, probes = (
        np.flatnonzero(tile[name].to_numpy()) for name in ("is_stored", "is_probe")
    )
    tokens = tile["tokens"].combine_chunks()
    vocabulary, ranks = np.unique(tokens.flatten().to_numpy(), return_inverse=True)
    sets = np.split(ranks, np.cumsum(tokens.value_lengths().to_numpy())[:-1])
    prefix_mask = np.zeros(len(vocabulary), bool)
    prefix_mask[
        vocabulary.searchsorted(tile["openers"].combine_chunks().flatten().to_numpy())
    ] = True

    trie = SetTrie([sets[i] for i in stored], sizes[stored])
    is_self_join = len(stored) + len(probes) > len(nodes)
    roots = nodes.copy()
    links = np.zeros(len(nodes), np.int64)
    for member, similar in trie.search(
        [sets[i] for i in probes], sizes[probes], percent, prefix_mask
    ):
        node_idx = stored[member]
        matches = probes[similar]
        if is_self_join:
            matches = matches[matches < node_idx]
        links[node_idx] += row_counts[matches].sum()
        links[matches] += row_counts[node_idx]
        if (roots[matches] != roots[node_idx]).any():
            roots_to_merge = np.append(roots[matches], roots[node_idx])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return pa.table({"node": nodes, "root": roots, "links": links}).filter(links > 0)
