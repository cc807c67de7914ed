"""Parse a byte-level BPE vocabulary and compute the lookahead its merges require."""

import json
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from itertools import pairwise, repeat

from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

_NO_MERGE = 2**31

# Unicode assigns no letters, digits or spaces beyond its first four planes.
_CODE_POINTS = 0x40000

Ranges = tuple[tuple[int, int], ...]


@dataclass(frozen=True)
class Vocabulary:
    token_bytes: dict[int, bytes]
    byte_ids: list[int]
    ranks: dict[tuple[int, int], int]
    merged_ids: list[int]
    special_ids: dict[str, int]
    longest_token: int
    lookahead: int

    @classmethod
    def parse(cls, definition: str) -> "Vocabulary":
        """Read the JSON of a ``tokenizers`` file. Anything but plain byte-level BPE is refused."""
        config = json.loads(definition)
        _check_supported(config)
        vocab = config["model"]["vocab"]
        char_to_byte = byte_alphabet()
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        token_bytes = {
            token_id: token.encode() for token, token_id in special_ids.items()
        }
        for token in vocab.keys() - special_ids.keys():
            token_bytes[vocab[token]] = bytes(map(char_to_byte.__getitem__, token))
        pairs = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        return cls(
            token_bytes,
            [vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
            {(left, right): rank for rank, (left, right, _) in enumerate(merges)},
            [merged for _, _, merged in merges],
            special_ids,
            max(map(len, token_bytes.values())),
            compute_lookahead_bytes(merges, token_bytes),
        )

    def merge(self, word: bytes) -> list[int]:
        """Encode a whole word to ids, merging the lowest-ranked pair first (leftmost on a tie)."""
        ids = list(map(self.byte_ids.__getitem__, word))
        get_rank = self.ranks.get
        ranks = list(map(get_rank, pairwise(ids), repeat(_NO_MERGE)))
        while ranks and (rank := min(ranks)) != _NO_MERGE:
            i = ranks.index(rank)
            ids[i] = merged = self.merged_ids[rank]
            del ids[i + 1], ranks[i]
            if i:
                ranks[i - 1] = get_rank((ids[i - 1], merged), _NO_MERGE)
            if i < len(ranks):
                ranks[i] = get_rank((merged, ids[i + 1]), _NO_MERGE)
        return ids


def compute_lookahead_bytes(
    merges: Sequence[tuple[int, int, int]], token_bytes: dict[int, bytes]
) -> int:
    """Return an upper bound on the bytes that must follow a token before it can no longer change.

    Merges apply in rank order, and each can extend the unstable suffix of the input by at most one
    stable token: its left token, if the suffix may begin with its right token. ``max_suffix_len``
    tracks the longest possible unstable suffix that begins with each token. See also Berglund and
    van der Merwe, "Formalizing BPE Tokenization" (2023).
    """
    max_suffix_len, used_ids = defaultdict(int), set()
    for left, right, merged in merges:
        if merged in used_ids:
            raise ValueError("A merge uses a token that a later merge makes")
        used_ids.update((left, right))
        max_suffix_len[left] = max(
            max_suffix_len[left], len(token_bytes[left]) + max_suffix_len[right]
        )
        max_suffix_len[merged] = max(max_suffix_len[merged], max_suffix_len[left])
    return max(max_suffix_len.values(), default=0)


@cache
def character_classes() -> tuple[Ranges, Ranges, Ranges]:
    """Return the code point ranges that ``tokenizers`` treats as letters, digits and whitespace.

    The ranges are queried from that library because Python uses a different Unicode version.
    """
    code_points = range(_CODE_POINTS)
    all_chars = "".join("!" if 0xD800 <= cp < 0xE000 else chr(cp) for cp in code_points)
    splitters = (
        Split(Regex(p), "removed", invert=True) for p in (r"\p{L}+", r"\p{N}+", r"\s+")
    )
    return tuple(
        tuple(
            (start, end - 1) for _, (start, end) in splitter.pre_tokenize_str(all_chars)
        )
        for splitter in splitters
    )


def byte_alphabet() -> dict[str, int]:
    """Map the characters used in vocabulary files to byte values.

    Visible Latin-1 bytes represent themselves; the rest are assigned code points from U+0100 up.
    """
    visible = [byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20]
    remapped = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {
        chr(256 + i): b for i, b in enumerate(remapped)
    }


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, model_options))
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError(
            "Only plain byte-level BPE without a normalizer can be streamed"
        )
