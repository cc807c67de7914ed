"""Toxicity scoring with a weighted finite-state clause grammar.

The grammar's structure is fixed (see :mod:`lading.llm.clause_grammar`). Labelled documents are used
to learn which words and stems are insults, and how to map a document's *evidence* (the total weight
of its matched clauses) to a probability.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lading.llm.clause_matching import tokenize_clauses, match_cues, sum_clause_scores
from lading.llm.insult_lexicon import select_discriminative_cues
from lading.llm.shingles import compute_shingle_sets
from lading.llm.words import iter_batch_slices
from lading.operators.dedup import top_n_per_key
from lading.workspace import scratch_folder, materialise_to_parquet

TRAINING_ROWS = 20_000
MAX_CUES = 1_000

_MAX_TEXTS_PER_CLUSTER = 2

# Prior coefficients, under which a single standalone insult scores about 0.8.
_PRIOR = (-4.0, 6.0, 0.5, 0.0)
_PRIOR_STRENGTH = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier. Defaults to the built-in English grammar; train it with :meth:`fit`."""

    cues: tuple[str, ...] = ()
    coefficients: tuple[float, ...] = _PRIOR

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        max_rows: int = TRAINING_ROWS,
        max_cues: int = MAX_CUES,
    ) -> "ToxicityModel":
        """Train on ``text`` and ``label`` (1 for toxic). Empty input returns the default model.

        Word counts are computed in Spark after downsampling near-duplicates. The top ``max_cues``
        cues are then pruned, and the coefficients fitted, on the driver using summary statistics
        from at most ``max_rows`` texts.
        """
        with scratch_folder(labelled.sparkSession) as folder:
            train_df = materialise_to_parquet(
                _downsample_near_duplicates(labelled), folder
            )
            cues = select_discriminative_cues(train_df, max_cues)
            if cues:
                cues = _prune_cues(
                    cues, _collect_sample(train_df, _cue_counts("text", cues), max_rows)
                )
            sample = _collect_sample(train_df, _score_text("text", cues), max_rows)
        labels, evidence, lengths = (column.to_numpy() for column in sample.columns)
        coefficients, _ = _fit_logistic_regression(
            _build_features(evidence, lengths), labels, np.array(_PRIOR)
        )
        return cls(tuple(cues), tuple(coefficients.tolist()))

    def score(self, text: Column | str) -> Column:
        """Return the probability that the whole text is toxic, computed per row with no shuffle.

        All texts without a matched clause, including null and empty ones, get the same score.
        """

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            features = _build_features(*sum_clause_scores(texts, self.cues))
            return pa.array(_sigmoid(features @ self.coefficients))

        return toxicity(text)


def _downsample_near_duplicates(labelled: DataFrame) -> DataFrame:
    """Keep a few texts per label and near-duplicate cluster (same min or max shingle hash)."""
    shingle_sets = compute_shingle_sets(
        labelled.select("text", "label", F.col("text").alias("whole")), words=4
    )
    df = shingle_sets.select(
        "whole", "label", F.array_min("shingles"), F.array_max("shingles")
    )
    df = df.toDF("text", "label", "lowest", "highest")
    for hash_col in ("lowest", "highest"):
        cluster_keys = ["label", hash_col]
        df = top_n_per_key(
            df, cluster_keys, [F.xxhash64("text")], _MAX_TEXTS_PER_CLUSTER, "place"
        )
    return df.select("text", "label")


def _collect_sample(df: DataFrame, summary: Column, max_rows: int) -> pa.Table:
    """Collect the label and ``summary`` fields for a hash-based sample of distinct texts."""
    summarised = df.select(
        F.xxhash64("text").alias("pick"), "label", summary.alias("summary")
    )
    sample = summarised.distinct().orderBy("pick", "label").limit(max_rows)
    return sample.select("label", "summary.*").toArrow()


def _score_text(text: str, cues: Sequence[str]) -> Column:
    @F.arrow_udf("evidence double, length double")
    def compute_evidence(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            sum_clause_scores(texts, cues), ["evidence", "length"]
        )

    return compute_evidence(text)


def _cue_counts(text: str, cues: Sequence[str]) -> Column:
    """Count each text's tokens, both in total and per best-matching cue."""
    field_names = ["length", "cues", "counts"]

    def count_batch(texts: pa.Array) -> pa.Array:
        tokens = tokenize_clauses(texts)
        cue_indices = match_cues(tokens.vocabulary, cues)[tokens.codes]
        pair_keys = (tokens.owners() * len(cues) + cue_indices)[cue_indices >= 0]
        pair_keys, counts = np.unique(pair_keys, return_counts=True)
        offsets = pair_keys.searchsorted(np.arange(len(tokens) + 1) * len(cues)).astype(
            np.int32
        )
        lists = [
            pa.ListArray.from_arrays(offsets, values)
            for values in (pair_keys % len(cues), counts)
        ]
        return pa.StructArray.from_arrays(
            [np.diff(tokens.offsets), *lists], field_names
        )

    @F.arrow_udf("length long, cues array<long>, counts array<long>")
    def count_cues(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [count_batch(texts[batch]) for batch in iter_batch_slices(texts)]
        )

    return count_cues(text)


def _prune_cues(cues: Sequence[str], sample: pa.Table) -> list[str]:
    """Prune cues by backward elimination, dropping each one whose removal lowers the loss.

    Cues with the most matches in non-toxic texts are tried first. This removes stems that are too
    short and words that merely co-occur with insults.
    """
    labels = sample["label"].to_numpy()
    lengths = sample["length"].to_numpy()
    text_indices = pc.list_parent_indices(sample["cues"]).to_numpy()
    cue_indices, counts = (
        pc.list_flatten(sample[name]).to_numpy() for name in ("cues", "counts")
    )
    subsumes = np.array([[_subsumes(cue, other) for other in cues] for cue in cues])

    def fit(
        cue_mask: np.ndarray, initial_coefficients: np.ndarray
    ) -> tuple[np.ndarray, float]:
        evidence = np.bincount(
            text_indices, counts * cue_mask[cue_indices], len(labels)
        )
        return _fit_logistic_regression(
            _build_features(evidence, lengths), labels, initial_coefficients
        )

    is_selected = np.ones(len(cues), bool)
    coefficients, loss = fit(is_selected, np.array(_PRIOR))
    false_positives = subsumes @ np.bincount(
        cue_indices, labels[text_indices] == 0, len(cues)
    )
    for cue in np.argsort(-false_positives, kind="stable")[
        : np.count_nonzero(false_positives)
    ]:
        is_selected[cue] = False
        trial_coefficients, trial_loss = fit(
            subsumes[is_selected].any(axis=0), coefficients
        )
        if trial_loss < loss:
            coefficients = trial_coefficients
            loss = trial_loss
        else:
            is_selected[cue] = True
    return list(compress(cues, is_selected & (subsumes[is_selected].sum(axis=0) == 1)))


def _subsumes(cue: str, other: str) -> bool:
    return other.startswith(cue[:-1]) if cue.endswith("*") else cue == other


def _build_features(evidence: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Build the features: an intercept plus evidence presence, total and density per 100 tokens."""
    presence = -np.expm1(-2 * evidence)
    density = np.log1p(100 * evidence / (lengths + 20))
    return np.column_stack(
        [np.ones_like(evidence), presence, np.log1p(evidence), density]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, coefficients: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression and return its coefficients and final loss.

    Uses damped Newton steps with L2 regularisation towards the prior.
    """

    def compute_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        log_loss = np.logaddexp(0, logits).sum() - labels @ logits
        return log_loss + _PRIOR_STRENGTH / 2 * np.square(weights - _PRIOR).sum()

    loss = compute_loss(coefficients)
    improvement = np.inf
    while improvement > 1e-7:
        probs = _sigmoid(features @ coefficients)
        gradient = (probs - labels) @ features + _PRIOR_STRENGTH * (
            coefficients - _PRIOR
        )
        hessian = (features.T * probs * (1 - probs)) @ features
        step = np.linalg.solve(
            hessian + _PRIOR_STRENGTH * np.eye(len(_PRIOR)), gradient
        )
        while (improvement := loss - compute_loss(coefficients - step)) < -1e-9:
            step /= 2
        coefficients = coefficients - step
        loss = loss - improvement
    return coefficients, loss
