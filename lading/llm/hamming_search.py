"""Exact nearest-neighbour search over binary codes using multi-index hashing.

Implements Norouzi, Punjani and Fleet, "Fast Exact Search in Hamming Space with Multi-Index
Hashing" (2014). Rows are hash-partitioned into shards and queries into blocks, both of bounded
size. The hash includes the key, so a very common code causes no task skew. Each task indexes one
shard for one block, and Spark merges the per-shard results.
"""

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lading.llm.words import counts_to_offsets, concat_ranges
from lading.workspace import checkpoint

SHARD_ROWS = 1_000_000
BLOCK_QUERIES = 20_000

_CANDIDATE_BATCH_SIZE = 2**21


def sign_code(vector: Column | str) -> Column:
    """Encode one bit per component, set if positive, padded to whole bytes. Null stays null."""

    def hex_digit(position: Column) -> Column:
        values = [
            F.nanvl(F.get(vector, position * 4 + bit), F.lit(0)) for bit in range(4)
        ]
        return F.hex(
            sum(F.when(v > 0, 8 >> bit).otherwise(0) for bit, v in enumerate(values))
        )

    num_digits = F.ceil(F.array_size(vector) / 8).cast("int") * 2
    digits = F.transform(
        F.array_repeat(F.lit(0), num_digits), lambda _, i: hex_digit(i)
    )
    return F.unhex(F.array_join(digits, ""))


def find_nearest_neighbours(
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    key_col: str = "vec_id",
    code_col: str = "code",
    shard_rows: int = SHARD_ROWS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, ``rank``, ``neighbour_id`` and ``distance``.

    Both DataFrames need an integer key and a binary code; other columns are ignored. Ties go to the
    smaller key, and self-matches (same key and code) are excluded. Only codes of equal length are
    compared. Inputs are deduplicated, and rows with a null key or a null or empty code are dropped.
    A query returns fewer than ``k`` neighbours only if there are not enough eligible rows.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries, rows = (
        _select_valid_codes(df, key_col, code_col) for df in (queries, rows)
    )
    num_shards = max(math.ceil(rows.count() / shard_rows), 1)
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        math.ceil(queries.count() / block_queries), math.ceil(parallelism / num_shards)
    )

    tiled_rows = _partition_and_replicate(
        rows, "shard", num_shards, "block", num_blocks
    ).withColumn("asks", F.lit(False))
    tiled_queries = _partition_and_replicate(
        queries, "block", num_blocks, "shard", num_shards
    ).withColumn("asks", F.lit(True))
    tiles = (
        tiled_rows.unionByName(tiled_queries)
        .withColumn("tile", (F.col("shard") * num_blocks + F.col("block")).cast("int"))
        .withColumn("width", F.octet_length("code"))
        .repartitionById(num_shards * num_blocks, "tile")
    )

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, k + 1)

    matches = tiles.groupBy("tile", "width").applyInArrow(
        search, "query_id long, code binary, neighbour_id long, distance long"
    )
    neighbours = matches.filter(
        (F.col("query_id") != F.col("neighbour_id")) | (F.col("distance") > 0)
    )
    window = Window.partitionBy("query_id", "code").orderBy("distance", "neighbour_id")
    ranked = neighbours.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= k
    )
    return ranked.select(
        "query_id", F.col("rank").cast("long"), "neighbour_id", "distance"
    )


class MultiIndex:
    """An index with one hash table per code segment. Each code is a row of bytes."""

    def __init__(self, codes: np.ndarray):
        self._words = _to_uint64_words(codes)
        self._count = len(codes)
        self._bits = 8 * codes.shape[1]
        num_segments = math.ceil(self._bits / max(round(math.log2(self._count)), 4))
        self._segments = np.array_split(np.arange(self._bits), num_segments)
        self._tables = [
            (
                np.argsort(values),
                counts_to_offsets(np.bincount(values, minlength=2 ** len(segment))),
            )
            for segment, values in zip(self._segments, self._segment_values(codes))
        ]

    def search(self, codes: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distances and positions of the ``k`` nearest codes to each query.

        Ties are broken by position. Each step increases one segment's search radius by one bit.
        After step ``r`` every unseen code has a Hamming distance above ``r``, so a query is
        complete once its kth distance is at most ``r``.
        """
        words = _to_uint64_words(codes)
        values = self._segment_values(codes)
        # Encode results as distance * count + position so they sort by distance, then position.
        top_k = np.full(
            (len(codes), min(k, self._count)), (self._bits + 1) * self._count
        )
        pending, radius = np.arange(len(codes)), 0
        while len(pending):
            flips, segment = divmod(radius, len(self._segments))
            masks = _bit_flip_masks(len(self._segments[segment]), flips)
            postings, offsets = self._tables[segment]
            max_candidates = max(
                len(masks), min(len(masks) * np.diff(offsets).max(), self._count), 1
            )
            batch_size = max(_CANDIDATE_BATCH_SIZE // max_candidates, 1)
            for query_batch in np.split(
                pending, range(batch_size, len(pending), batch_size)
            ):
                buckets = values[segment][query_batch, None] ^ masks
                sizes = offsets[buckets + 1] - offsets[buckets]
                positions = postings[
                    concat_ranges(offsets[buckets].ravel(), sizes.ravel())
                ]
                query_idx = np.repeat(query_batch, sizes.sum(axis=1))
                word_distances = np.bitwise_count(
                    self._words[positions] ^ words[query_idx]
                )
                distances = word_distances.sum(axis=1, dtype=np.int64)
                _merge_top_k(top_k, query_idx, distances * self._count + positions)
            pending = pending[top_k[pending, -1] // self._count > radius]
            radius += 1
        return np.divmod(top_k, self._count)

    def _segment_values(self, codes: np.ndarray) -> list[np.ndarray]:
        def get_bit(position: int) -> np.ndarray:
            return (codes[:, position // 8] >> (position % 8) & 1).astype(np.int32)

        return [
            sum(
                get_bit(position) << shift
                for shift, position in enumerate(segment.tolist())
            )
            for segment in self._segments
        ]


def _select_valid_codes(df: DataFrame, key_col: str, code_col: str) -> DataFrame:
    rows = df.select(
        F.col(key_col).cast("long").alias("key"), F.col(code_col).alias("code")
    )
    return checkpoint(
        rows.distinct().filter(F.isnotnull("key") & (F.octet_length("code") > 0))
    )


def _partition_and_replicate(
    df: DataFrame,
    partition_col: str,
    num_partitions: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    replica_id = F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1))).alias(
        replica_col
    )
    return df.select(
        "*",
        F.pmod(F.xxhash64("key", "code"), num_partitions).alias(partition_col),
        replica_id,
    )


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    tile = tile.sort_by("key")
    is_query = tile["asks"].to_numpy()
    keys = tile["key"].to_numpy()
    codes = np.frombuffer(b"".join(tile["code"].to_numpy()), np.uint8).reshape(
        len(tile), -1
    )
    query_idx, row_idx = np.flatnonzero(is_query), np.flatnonzero(~is_query)
    distances = positions = np.empty((len(query_idx), 0), np.int64)
    if len(query_idx) and len(row_idx):
        # Search each distinct query code once. Only the first k rows per code can make the top k.
        distinct, inverse = np.unique(codes[query_idx], axis=0, return_inverse=True)
        row_idx = row_idx[_rank_duplicates(codes[row_idx]) < k]
        distances, positions = (
            x[inverse] for x in MultiIndex(codes[row_idx]).search(distinct, k)
        )
    result_query_idx = np.repeat(query_idx, positions.shape[1])
    return pa.table(
        {
            "query_id": keys[result_query_idx],
            "code": tile["code"].take(result_query_idx),
            "neighbour_id": keys[row_idx[positions.ravel()]],
            "distance": distances.ravel(),
        }
    )


def _rank_duplicates(codes: np.ndarray) -> np.ndarray:
    """Return the number of earlier occurrences of each code."""
    order = np.lexsort(_to_uint64_words(codes).T)
    run_ids = np.append(0, (codes[order[1:]] != codes[order[:-1]]).any(axis=1).cumsum())
    ranks = np.empty(len(codes), np.int64)
    ranks[order] = np.arange(len(codes)) - run_ids.searchsorted(run_ids)
    return ranks


def _merge_top_k(top_k: np.ndarray, query_idx: np.ndarray, results: np.ndarray) -> None:
    """Merge results into ``top_k`` in place, keeping each query's row sorted and deduplicated."""
    is_better = results < top_k[query_idx, -1]
    query_idx, results = query_idx[is_better], results[is_better]
    is_new = np.logical_and.reduce([column[query_idx] != results for column in top_k.T])
    changed, k = np.unique(query_idx), top_k.shape[1]
    query_idx = np.append(query_idx[is_new], np.repeat(changed, k))
    results = np.append(results[is_new], top_k[changed])
    order = np.lexsort((results, query_idx))
    offsets = query_idx[order].searchsorted(changed)
    top_k[changed] = results[order[offsets[:, None] + np.arange(k)]]


def _to_uint64_words(codes: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.pad(codes, ((0, 0), (0, -codes.shape[1] % 8)))).view(
        np.uint64
    )


@lru_cache(maxsize=64)
def _bit_flip_masks(bits: int, flips: int) -> np.ndarray:
    return np.flatnonzero(np.bitwise_count(np.arange(2**bits)) == flips)
