"""Language-agnostic selection of words and stems that distinguish toxic texts from clean ones."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lading.llm.clause_matching import tokenize_clauses
from lading.llm.words import hash_ngrams, iter_batch_slices
from lading.operators.frames import sum_columns
from lading.workspace import checkpoint

_STEM_LENGTHS = range(3, 9)
_MIN_RATE_RATIO = 15
_FALSE_CUES = 0.05


def select_discriminative_cues(labelled: DataFrame, max_cues: int) -> list[str]:
    """Return cues significantly more frequent in toxic texts, by descending likelihood ratio."""
    word_counts = checkpoint(_count_words(labelled))
    num_toxic, num_clean, vocab_size = word_counts.agg(
        F.sum("toxic"), F.sum("clean"), F.count("*")
    ).first()
    if not num_toxic or not num_clean:
        return []
    toxic_share = num_toxic / (num_toxic + num_clean)
    llr = _log_likelihood_term("toxic", toxic_share) + _log_likelihood_term(
        "clean", 1 - toxic_share
    )
    significant_cues = _count_cues(word_counts).filter(
        (F.col("toxic") / num_toxic >= _MIN_RATE_RATIO * F.col("clean") / num_clean)
        & (llr >= math.log(vocab_size / _FALSE_CUES))
    )
    return [
        row.cue for row in significant_cues.orderBy(llr.desc(), "cue").take(max_cues)
    ]


def _count_words(labelled: DataFrame) -> DataFrame:
    """Count each word's occurrences in ``clean`` texts and distinct contexts in ``toxic`` texts.

    Counting distinct trigram contexts stops duplicates of a toxic text from inflating its counts.
    """

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = ["word", "context", "clean"]
        for batch in batches:
            for chunk in iter_batch_slices(batch["text"]):
                padded_texts = pc.binary_join_element_wise(
                    "", batch["text"][chunk], "", "\n"
                )
                tokens = tokenize_clauses(padded_texts)
                is_toxic = batch["label"][chunk].to_numpy()[tokens.owners()] == 1
                clean_counts = np.bincount(
                    tokens.codes[~is_toxic], minlength=len(tokens.vocabulary)
                )
                null_contexts = pa.nulls(len(clean_counts), pa.int64())
                yield pa.record_batch(
                    [tokens.vocabulary, null_contexts, clean_counts], columns
                )
                contexts = hash_ngrams(tokens.hashes(), 3)[is_toxic[1:-1]].view(
                    np.int64
                )
                words = tokens.vocabulary.take(tokens.codes[1:-1][is_toxic[1:-1]])
                yield pa.record_batch(
                    [words, contexts, np.zeros_like(contexts)], columns
                )

    counts = labelled.mapInArrow(count_tokens, "word string, context long, clean long")
    return counts.groupBy("word").agg(
        F.count_distinct("context").alias("toxic"), F.sum("clean").alias("clean")
    )


def _count_cues(word_counts: DataFrame) -> DataFrame:
    stems = [
        F.struct(
            F.concat(F.substring("word", 1, length), F.lit("*")).alias("cue"),
            F.ascii(F.substring("word", length + 1, 1)).alias("next"),
        )
        for length in _STEM_LENGTHS
    ]
    candidates = F.array_append(
        F.filter(F.array(*stems), lambda stem: stem["next"] > 0),
        F.struct(F.col("word").alias("cue"), F.lit(0).alias("next")),
    )
    cues = (
        word_counts.select("toxic", "clean", F.inline(candidates))
        .groupBy("cue")
        .agg(
            *sum_columns("toxic", "clean"),
            F.min("next").alias("first"),
            F.max("next").alias("last")
        )
    )
    # Drop stems always followed by the same character, since the longer form makes them redundant.
    return cues.filter((F.col("last") == 0) | (F.col("first") != F.col("last")))


def _log_likelihood_term(count_col: str, expected_share: float) -> Column:
    """Return one class's term of the log-likelihood ratio against equal rates in both classes."""
    observed_share = F.try_divide(count_col, F.col("toxic") + F.col("clean"))
    return F.zeroifnull(F.col(count_col) * F.log(observed_share / expected_share))
