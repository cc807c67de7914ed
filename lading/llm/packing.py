"""Pack tokenized documents into training sequences with little padding."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lading.llm.packing_plan import PackingPattern, plan_patterns
from lading.llm.tokens import ID_BYTES, count_ids, pack_ids
from lading.operators.ordered import number_rows
from lading.workspace import scratch_folder, materialise_to_parquet

_RUN_COLUMNS = (
    "run_length",
    "first_sequence",
    "first_offset",
    "times",
    "first_rank",
    "end_rank",
)


def chunk_documents(
    docs_df: DataFrame, window: int, key_col: str = "doc_id", ids_col: str = "ids"
) -> DataFrame:
    """Return one row per chunk with the key, ``start``, ``length``, ``doc_tokens`` and ``ids``.

    A document that fits the context window is a single chunk; longer ones are split into full
    windows and a remainder. Null or empty ids produce no chunks. Other columns are dropped.
    """
    sized_df = docs_df.select(
        key_col, F.col(ids_col).alias("ids"), count_ids(ids_col).alias("doc_tokens")
    )
    starts = F.sequence(F.lit(0), F.col("doc_tokens") - 1, F.lit(window))

    def split_into_chunks(doc_token_ids: Column) -> Column:
        def build_chunk(start: Column) -> Column:
            token_ids = F.substring(
                doc_token_ids, (start * ID_BYTES + 1).cast("int"), window * ID_BYTES
            )
            return F.struct(start.alias("start"), token_ids.alias("ids"))

        return F.transform(F.when(F.col("doc_tokens") > 0, starts), build_chunk)

    # Bind the ids to a lambda variable so they are copied from the row once, not once per chunk.
    chunks = F.transform(F.array("ids"), split_into_chunks)[0]
    chunks_df = sized_df.select(key_col, "doc_tokens", F.inline(chunks))
    return chunks_df.select(
        key_col, "start", count_ids("ids").alias("length"), "doc_tokens", "ids"
    )


def pack_chunks(chunks_df: DataFrame, window: int) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within it, based on its ``length``.

    Sequence ids start at 0 and each sequence is filled contiguously from offset 0. Planning uses
    only the length histogram (see :func:`plan_patterns`). Chunks are then assigned to slots by
    their rank in a range-partitioned sort, so frequent lengths do not cause skew.

    Chunks of equal length are ranked by their other columns; duplicate rows and null keys each get
    a slot. Existing ``sequence_id`` and ``offset`` columns are overwritten, and empty input returns
    no rows. Raises ``ValueError`` if a length is null or outside 1..``window``.
    """
    spark = chunks_df.sparkSession
    with scratch_folder(spark) as folder:
        staged_df = materialise_to_parquet(
            chunks_df.select("length", F.struct("*").alias("row")), folder
        )
        valid_length = F.when(F.col("length").between(1, window), F.col("length"))
        histogram = dict(
            staged_df.groupBy(valid_length).count().collect()
        )  # At most window + 1 rows.
        if None in histogram:
            raise ValueError(
                f"{histogram[None]} pieces have no length between 1 and {window}"
            )
        ranked_df = number_rows(staged_df, F.struct("length", "row"), "rank", start=0)

    slot_ranges_df = F.broadcast(
        _build_slot_ranges(spark, plan_patterns(histogram, window))
    )
    in_range = F.col("rank").between(F.col("first_rank"), F.col("end_rank") - 1)
    assigned_df = ranked_df.join(
        slot_ranges_df, (F.col("length") == F.col("run_length")) & in_range
    )
    row = (
        F.col("row")
        .withField(
            "sequence_id", F.expr("first_sequence + (rank - first_rank) div times")
        )
        .withField(
            "offset", F.expr("first_offset + (rank - first_rank) % times * length")
        )
    )
    return assigned_df.select(row.alias("row")).select("row.*")


def assemble_sequences(packed_df: DataFrame, window: int, pad_id: int) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``piece_lengths``, ``n_tokens`` and ``ids``.

    ``ids`` is padded to the window size unless the token count is already a power of two.
    """
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "length", "ids"))
    ).alias("pieces")
    sequences_df = packed_df.groupBy("sequence_id").agg(
        sorted_chunks, F.sum("length").alias("n_tokens")
    )
    pad_length = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        window - F.col("n_tokens")
    )
    padding = F.unhex(F.repeat(F.lit(pack_ids([pad_id]).hex()), pad_length.cast("int")))
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk)
    )
    return sequences_df.select(
        "sequence_id",
        F.col("pieces.length").alias("piece_lengths"),
        "n_tokens",
        F.concat(token_ids, padding).alias("ids"),
    )


def _build_slot_ranges(
    spark: SparkSession, patterns: Sequence[PackingPattern]
) -> DataFrame:
    """Map each pattern slot to the range of chunk ranks that fills it (a few rows per length)."""
    slots, sequence_id = [], 0
    for pattern in patterns:
        offset = 0
        for length, multiplicity in pattern.slots:
            slots.append(
                (
                    length,
                    sequence_id,
                    offset,
                    multiplicity,
                    multiplicity * pattern.repeats,
                )
            )
            offset += length * multiplicity
        sequence_id += pattern.repeats
    slot_ranges, rank = [], 0
    for *slot, count in sorted(slots):
        slot_ranges.append(dict(zip(_RUN_COLUMNS, (*slot, rank, rank + count))))
        rank += count
    schema = pa.schema([(name, pa.int64()) for name in _RUN_COLUMNS])
    return spark.createDataFrame(pa.Table.from_pylist(slot_ranges, schema))
