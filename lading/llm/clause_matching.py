"""Tokenize texts and score them with the abusive-clause grammar.

A *cue* is a pattern for additional insults: either a whole word or a stem with a trailing ``*``.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lading.llm.clause_grammar import LEXICON, Symbol, score_clauses
from lading.llm.words import Words, iter_batch_slices

_MARKS = (
    "".join(LEXICON[kind] for kind in (Symbol.QUOTE, Symbol.STOP)).replace(" ", "")
    + ",;:¶"
)


def tokenize_clauses(texts: pa.Array) -> Words:
    """Split texts into lowercase words, clause punctuation and line-end markers."""

    def split_punctuation(words: pa.Array) -> pa.Array:
        lowered = pc.replace_substring(pc.utf8_lower(words), "’", "'")
        return pc.replace_substring_regex(
            lowered, rf"([{_MARKS}])|^'|'$|[^\pL\pM\pN']", r" \1 "
        )

    return Words.split(pc.replace_substring(texts, "\n", " ¶ ")).rewrite(
        split_punctuation
    )


def match_cues(vocabulary: pa.Array, cues: Sequence[str]) -> np.ndarray:
    """Return each word's index in ``cues``: its exact match, else its longest stem, else -1."""
    stems = pa.array(
        [cue[:-1] if cue.endswith("*") else None for cue in cues], pa.string()
    )
    cue_indices = pc.index_in(vocabulary, pa.array(cues, pa.string()))
    for length in sorted(
        {len(cue) - 1 for cue in cues if cue.endswith("*")}, reverse=True
    ):
        prefixes = pc.utf8_slice_codeunits(vocabulary, 0, length)
        cue_indices = pc.coalesce(cue_indices, pc.index_in(prefixes, stems))
    return cue_indices.fill_null(-1).to_numpy()


def sum_clause_scores(
    texts: pa.Array, cues: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total clause score and the token count of each full text."""
    scores, lengths = np.zeros((2, len(texts)))
    for chunk in iter_batch_slices(texts):
        tokens = tokenize_clauses(texts[chunk])
        symbol_map = np.where(
            match_cues(tokens.vocabulary, cues) < 0, Symbol.WORD, Symbol.INSULT
        )
        for symbol, words in LEXICON.items():
            symbol_map[
                pc.is_in(tokens.vocabulary, pa.array(words.split())).to_numpy(False)
            ] = symbol
        symbols, lengths[chunk] = symbol_map[tokens.codes], np.diff(tokens.offsets)
        # Skip texts with no INSULT or VIOLENCE symbol, since they always score zero.
        for row in np.unique(
            tokens.owners()[np.isin(symbols, (Symbol.INSULT, Symbol.VIOLENCE))]
        ):
            start, end = tokens.offsets[row : row + 2]
            scores[chunk.start + row] = sum(score_clauses(symbols[start:end].tolist()))
    return scores, lengths
