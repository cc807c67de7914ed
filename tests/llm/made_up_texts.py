"""Synthetic text data for the tests."""

from random import Random

from pyspark.sql import DataFrame, SparkSession

# Column names that the operators use internally, added to the input to test for name collisions.
CLASHING_NAMES = (
    "row key length prefix size rank content suspect place identity component label score ids"
    " _word _bits _salt"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "It's  42nd, isn't it?\n\n  I'LL say: x.y, z., a..b ,c",
    "İstanbul ΟΔΥΣΣΕΥΣ Straße é ́ ǅ",
    "no break em\x85next\x1cfile\x00null",
    "日本語のテキスト 😀👩‍👩‍👧 𝐀𝐁 ՘\U00011de0",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|endof",
    "x" * 3000 + " " * 700 + "-" * 900,
]


def prose(rng: Random, num_words: int, vocabulary_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary_size)}" for _ in range(num_words)]


def apply_random_edits(rng: Random, words: list[str], num_edits: int) -> list[str]:
    edited = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(edited))
        edited[index : index + 1] = rng.choice(
            [[], prose(rng, 1, 10**9), prose(rng, 2, 3)]
        )
    return edited


def make_documents_df(
    spark: SparkSession, rows: list[tuple], add_clashing_columns: bool = True
) -> DataFrame:
    """Create a three-partition DataFrame of ``doc_id``, ``text`` and optional clashing columns."""
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    extra_columns = (
        [f"'extra' AS `{name}`" for name in CLASHING_NAMES]
        if add_clashing_columns
        else []
    )
    return df.selectExpr("*", *extra_columns)
