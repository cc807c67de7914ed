"""Score document quality by k-nearest-neighbour voting in a latent semantic space.

Each text's words, word shapes and repetitions are hashed into a fixed-width feature vector, then
projected using a truncated SVD of the labelled texts' TF-IDF matrix. The labelled vectors are
broadcast, and documents are compared against all of them in blocks (exact brute-force search).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lading.llm.words import Words, hash_ngrams, hash_strings, iter_batch_slices

TRAINING_ROWS = 8_000
DIMENSIONS = 48
NEIGHBOURS = 5

_BLOCK_ROWS = 128

# Each feature group has its own column range and weight in the feature vector.
_WORDS = slice(0, 768)
_SHAPES = slice(768, 1020)
_REPEATS = slice(1020, 1024)
_KIND_WEIGHTS = ((_WORDS, 0.25), (_SHAPES, 1.0), (_REPEATS, 1.0))
_TERMS = _REPEATS.stop

_SHAPE_RULES = ((r"[\p{Ll}\p{Lo}\pM]+", "a"), (r"\p{Lu}+", "A"), (r"\pN+", "0"))


@dataclass(frozen=True)
class QualityModel:
    """A k-NN model that stores the training texts as unit vectors, each with its mean label."""

    idf: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        max_rows: int = TRAINING_ROWS,
        dimensions: int = DIMENSIONS,
    ) -> "QualityModel":
        """Fit the model on rows of ``text`` and ``label`` (1 for good quality).

        Texts with identical features are merged so that duplicates cannot dominate the vote. At
        most ``max_rows`` examples, sampled by hash, are kept to bound the broadcast size.
        """

        @F.arrow_udf("binary")
        def extract_terms(texts: pa.Array) -> pa.Array:
            rows = (
                row
                for batch_slice in iter_batch_slices(texts)
                for row in term_weights(texts[batch_slice])
            )
            return pa.array((row.tobytes() for row in rows), pa.binary())

        distinct_df = labelled_df.groupBy(extract_terms("text").alias("terms")).agg(
            F.avg("label")
        )
        sample = distinct_df.orderBy(F.xxhash64("terms")).take(max_rows)
        terms = np.frombuffer(b"".join(row[0] for row in sample), np.float16).reshape(
            -1, _TERMS
        )
        idf = 1 + np.log((1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0)))
        tfidf = _tf_idf(terms, idf)
        eigenvalues, eigenvectors = np.linalg.eigh(tfidf.T @ tfidf)
        basis = eigenvectors[:, eigenvalues > 1e-9][:, -dimensions:]
        return cls(
            idf,
            basis,
            _l2_normalise(tfidf @ basis),
            np.array([row[1] for row in sample]),
        )

    def embed(self, texts: pa.Array) -> np.ndarray:
        return _l2_normalise(_tf_idf(term_weights(texts), self.idf) @ self.basis)

    def vote(self, vectors: np.ndarray, neighbours: int = NEIGHBOURS) -> np.ndarray:
        """Return the similarity-weighted mean label of each vector's nearest neighbours.

        Ties with the k-th neighbour are included. A vector with no similar neighbours falls back
        to the mean of all labels, or 0.5 if there are no labels.
        """
        if not len(self.labels):
            return np.full(len(vectors), 0.5)
        cosines = vectors @ self.vectors.T
        kth = -min(neighbours, len(self.labels))
        threshold = np.maximum(
            np.partition(cosines, kth, axis=1)[:, [kth]] - 1e-12, 1e-9
        )
        rows, neighbour_indices = np.nonzero(cosines >= threshold)
        weights = cosines[rows, neighbour_indices] / (
            1.001 - cosines[rows, neighbour_indices]
        )
        total_weight = np.bincount(rows, weights, len(vectors))
        positive_weight = np.bincount(
            rows, weights * self.labels[neighbour_indices], len(vectors)
        )
        return np.divide(
            positive_weight,
            total_weight,
            out=np.full(len(total_weight), self.labels.mean()),
            where=total_weight > 0,
        )

    def score(
        self, spark: SparkSession, text: Column | str, neighbours: int = NEIGHBOURS
    ) -> Column:
        """Return a quality score from 0 to 1, computed from the full text alone without a shuffle.

        Null text is treated as empty, and texts without words are similar only to one another.
        """
        broadcast_model = spark.sparkContext.broadcast(self)

        @F.arrow_udf("double")
        def score_quality(texts: pa.Array) -> pa.Array:
            model = broadcast_model.value
            vectors = np.vstack(
                [
                    model.embed(texts[batch_slice])
                    for batch_slice in iter_batch_slices(texts)
                ]
            )
            blocks = np.split(vectors, range(_BLOCK_ROWS, len(vectors), _BLOCK_ROWS))
            return pa.array(
                np.concatenate([model.vote(block, neighbours) for block in blocks])
            )

        return score_quality(text)


def term_weights(texts: pa.Array) -> np.ndarray:
    """Return the square root of each hashed term's relative frequency, one row per text."""
    words = Words.split(texts)
    doc_indices = words.owners()
    shapes = words.vocabulary
    for pattern, replacement in _SHAPE_RULES:
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    shapes = shapes.dictionary_encode()
    shape_hashes = hash_strings(shapes.dictionary)[shapes.indices.to_numpy()][
        words.codes
    ]
    hashes = words.hashes()

    counts = np.zeros((len(words), _TERMS))
    repetition_types = _classify_repetitions(
        hashes + doc_indices.astype(np.uint64), doc_indices
    )
    for group, values in (
        (_WORDS, hashes),
        (_SHAPES, shape_hashes),
        (_REPEATS, repetition_types),
    ):
        width = group.stop - group.start
        flat_indices = doc_indices * width + (values % width).astype(np.int64)
        counts[:, group] = np.bincount(
            flat_indices, minlength=len(words) * width
        ).reshape(-1, width)
    lengths = np.diff(words.offsets)
    counts[lengths == 0, -1] = 1
    return np.sqrt(counts / np.maximum(lengths, 1)[:, None]).astype(np.float16)


def _classify_repetitions(hashes: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
    """Label each word 2 if it repeats the previous word, 1 if it ends a repeated trigram, else 0."""
    repetition_types = np.zeros(len(hashes), np.int64)
    trigrams = hash_ngrams(hashes, 3)
    repetition_types[2:] = doc_indices[2:] == doc_indices[:-2]
    repetition_types[np.unique(trigrams, return_index=True)[1] + 2] = 0
    repetition_types[1:][hashes[1:] == hashes[:-1]] = 2
    return repetition_types


def _tf_idf(terms: np.ndarray, idf: np.ndarray) -> np.ndarray:
    tfidf = terms * idf
    return np.hstack(
        [weight * _l2_normalise(tfidf[:, group]) for group, weight in _KIND_WEIGHTS]
    )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.divide(vectors, norms, out=np.zeros_like(vectors), where=norms > 1e-9)
