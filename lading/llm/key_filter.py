"""Bloom filter for selecting a small set of candidate rows without shuffling the full table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lading.workspace import checkpoint

FILTER_WORDS = 2**21


class KeyFilter:
    """A blocked Bloom filter over a DataFrame of keys, stored as at most ``words`` 64-bit rows.

    There are no false negatives. The false positive rate grows with the number of keys (beyond
    about ten per word), so callers must run an exact check on the rows that pass.
    """

    def __init__(self, keys_df: DataFrame, words: int = FILTER_WORDS):
        key_hash = F.xxhash64(*keys_df.columns)
        self._word = F.pmod(key_hash, F.lit(words))
        self._mask = _bit_mask(key_hash, 58).bitwiseOR(_bit_mask(key_hash, 52))
        bits_df = keys_df.groupBy(self._word.alias("_word")).agg(
            F.bit_or(self._mask).alias("_bits")
        )
        self._bits = checkpoint(bits_df)

    def mark(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a boolean ``output_col`` that is false if the row's key is definitely absent.

        ``df`` must contain the key columns.
        """
        joined_df = df.join(
            F.broadcast(self._bits), self._word == F.col("_word"), "left"
        )
        might_contain = F.col("_bits").bitwiseAND(self._mask).eqNullSafe(self._mask)
        return joined_df.select(*df.columns, might_contain.alias(output_col))


def build_duplicate_key_filter(df: DataFrame, *key_cols: str) -> KeyFilter:
    """Build a Bloom filter of the keys that occur in more than one row."""
    return KeyFilter(
        df.groupBy(*key_cols).count().filter(F.col("count") > 1).drop("count")
    )


def _bit_mask(key_hash: Column, shift: int) -> Column:
    position = F.shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), position)
