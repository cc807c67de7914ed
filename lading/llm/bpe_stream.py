"""Streaming byte-level BPE encoder and decoder with bounded memory use."""

import codecs
import re
from collections.abc import Iterable

from lading.llm.bpe_vocabulary import Ranges, Vocabulary
from lading.llm.tokens import pack_ids

MAX_CACHED_WORDS = 400_000
MAX_CACHED_WORD_CHARS = 40

# Confirming a word boundary takes two characters of lookahead: "'" + "l" may become "'ll".
_WORD_LOOKAHEAD = 2
_NON_BMP_PATTERN = re.compile("[\U00010000-\U0010ffff]")


class StreamEncoder:
    """Incremental encoder that emits each packed token id once no later input can change it.

    Each of its three stages keeps a bounded buffer: a possible special token prefix, characters
    with no confirmed word boundary, and the trailing bytes of a partial word, which later merges
    may still affect.
    """

    def __init__(
        self, vocabulary: Vocabulary, char_classes: tuple[Ranges, Ranges, Ranges]
    ):
        self._vocabulary = vocabulary
        self._known = _WordCache(vocabulary)
        # Both patterns split BMP text identically, but non-BMP ranges make matching far slower.
        self._basic_words = _word_pattern(char_classes, 0xFFFF)
        self._any_words = _word_pattern(char_classes, 0x10FFFF)
        special_tokens = sorted(vocabulary.special_ids, key=len, reverse=True)
        self._specials = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._special_lookahead = len(special_tokens[0]) - 1 if special_tokens else 0
        self.reset()

    def reset(self) -> None:
        self._unchecked, self._unsplit, self._unmerged = "", "", b""

    @property
    def held_back(self) -> int:
        """The number of buffered characters and bytes awaiting more input."""
        return len(self._unchecked) + len(self._unsplit) + len(self._unmerged)

    def feed(self, chunk: str, final: bool = False) -> bytes:
        """Return the ids finalised by ``chunk``. ``final`` flushes the buffers for a new text."""
        text = self._unchecked + chunk
        encoded = []
        start = 0
        safe_end = len(text) if final else len(text) - self._special_lookahead
        for special_match in self._specials.finditer(text):
            if special_match.start() >= safe_end:
                break
            encoded.append(self._split(text[start : special_match.start()], final=True))
            encoded.append(pack_ids([self._vocabulary.special_ids[special_match[0]]]))
            start = special_match.end()
        end = max(start, safe_end)
        encoded.append(self._split(text[start:end], final))
        self._unchecked = text[end:]
        return b"".join(encoded)

    def _split(self, chunk: str, final: bool) -> bytes:
        text = self._unsplit + chunk
        pattern = (
            self._any_words if _NON_BMP_PATTERN.search(text) else self._basic_words
        )
        words, pending_word, self._unsplit = pattern.findall(text), "", ""
        while words and not final and len(self._unsplit) < _WORD_LOOKAHEAD:
            pending_word = words.pop()
            self._unsplit = pending_word + self._unsplit

        encoded = b""
        if self._unmerged and words:
            encoded = _encode_word(
                self._vocabulary, self._unmerged + words.pop(0).encode()
            )
            self._unmerged = b""
        encoded += b"".join(map(self._known.__getitem__, words))
        if len(pending_word) > 2 * _WORD_LOOKAHEAD:
            # A word this long is a run of one character class, so its last two characters are
            # enough to resume matching.
            self._unsplit = self._unsplit[len(pending_word) - _WORD_LOOKAHEAD :]
            prefix = self._unmerged + pending_word[:-_WORD_LOOKAHEAD].encode()
            stable_ids, self._unmerged = _stable_tokens(self._vocabulary, prefix)
            encoded += pack_ids(stable_ids)
        return encoded


class StreamDecoder:
    """Incremental decoder that emits each character as soon as its last byte arrives.

    Its state is an incomplete UTF-8 sequence of at most three bytes. As in ``tokenizers``, invalid
    sequences become U+FFFD and out-of-vocabulary ids are skipped.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._bytes_of = vocabulary.token_bytes.get
        self._unfinished = b""

    def feed(self, ids: Iterable[int], final: bool = False) -> str:
        encoded = self._unfinished + b"".join(filter(None, map(self._bytes_of, ids)))
        text, consumed = codecs.utf_8_decode(encoded, "replace", final)
        self._unfinished = encoded[consumed:]
        return text


class _WordCache(dict):
    """Bounded cache from whole words to packed token ids. Only short words are stored."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary

    def __missing__(self, word: str) -> bytes:
        ids = _encode_word(self._vocabulary, word.encode())
        if len(self) < MAX_CACHED_WORDS and len(word) <= MAX_CACHED_WORD_CHARS:
            self[word] = ids
        return ids


def _stable_tokens(vocabulary: Vocabulary, word: bytes) -> tuple[list[int], bytes]:
    """Return leading ids that later input can't change, and a remainder shorter than the window."""
    stable_ids = []
    offset = 0
    window_size = 2 * vocabulary.lookahead + vocabulary.longest_token
    while len(word) - offset >= window_size:
        safe_end = offset + window_size - vocabulary.lookahead
        for token_id in vocabulary.merge(word[offset : offset + window_size]):
            if offset + len(vocabulary.token_bytes[token_id]) > safe_end:
                break
            stable_ids.append(token_id)
            offset += len(vocabulary.token_bytes[token_id])
    return stable_ids, word[offset:]


def _encode_word(vocabulary: Vocabulary, word: bytes) -> bytes:
    stable_ids, remainder = _stable_tokens(vocabulary, word)
    return pack_ids(stable_ids + vocabulary.merge(remainder))


def _word_pattern(
    char_classes: tuple[Ranges, Ranges, Ranges], max_code_point: int
) -> re.Pattern:
    """Compile the byte-level BPE pre-tokenizer regex for code points up to ``max_code_point``."""
    letter, digit, space = (
        "".join(
            f"\\U{low:08x}-\\U{high:08x}"
            for low, high in ranges
            if low <= max_code_point
        )
        for ranges in char_classes
    )
    return re.compile(
        f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{digit}]+| ?[^{space}{letter}{digit}]+"
        f"|[{space}]+(?![^{space}])|[{space}]+"
    )
