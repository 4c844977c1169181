"""Vectorized tokenization and token hashing for batches of texts."""

import sys
import unicodedata
from functools import cache, cached_property, lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillbook.llm.batches import lengths_to_offsets, offsets_to_segment_ids

SPACE, LOWER, UPPER, DIGIT, STOP, PAUSE, SYMBOL = KINDS = range(7)

# Each mode maps character classes to groups. A run of one group is a token; group 0 is skipped.
WORDS = np.array([0, 1, 1, 1, 0, 0, 0], np.uint8)
WORDS_AND_MARKS = np.array([0, 1, 1, 1, 2, 2, 2], np.uint8)
NON_WHITESPACE = np.array([0, 1, 1, 1, 1, 1, 1], np.uint8)

_HASH_BASE = 0x9E3779B97F4A7C15


class TokenSpans(NamedTuple):
    """Start and end offsets of each token, plus each text's offsets into the token arrays."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        return offsets_to_segment_ids(self.bounds)

    @property
    def follows(self) -> np.ndarray:
        """Boolean mask of tokens that have a preceding token in the same text."""
        return np.diff(self.owners, prepend=-1) == 0

    def per_text(self, values: np.ndarray, reducer: np.ufunc = np.add) -> np.ndarray:
        """Aggregate token values per text (sum by default). Texts with no tokens get 0."""
        reduced = np.zeros(len(self.counts))
        non_empty = self.counts > 0
        reduced[non_empty] = reducer.reduceat(
            values, self.bounds[:-1][non_empty], dtype=np.float64
        )
        return reduced


class CodePointBuffer:
    """Concatenated code points for a batch of texts, each terminated by a newline."""

    def __init__(self, texts: pa.StringArray):
        strings = texts.to_pylist()
        encoded = "\n".join([*strings, ""]).encode("utf-32-le")
        self.points = np.frombuffer(encoded, np.uint32).astype(np.intp)
        self.bounds = lengths_to_offsets([len(text) + 1 for text in strings])
        self.kinds = _tables()[0].take(self.points)

    def split(self, groups: np.ndarray) -> TokenSpans:
        # bytes.translate is several times faster than the equivalent array indexing.
        table = groups.tobytes().ljust(256, b"\0")
        group_ids = np.frombuffer(self.kinds.tobytes().translate(table), np.uint8)
        run_starts = np.flatnonzero(np.diff(group_ids, prepend=np.uint8(0)) != 0)
        token_runs = np.flatnonzero(group_ids[run_starts] != 0)
        starts = run_starts[token_runs]
        return TokenSpans(
            starts, run_starts[token_runs + 1], np.searchsorted(starts, self.bounds)
        )

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a case-insensitive 64-bit hash of each character span."""
        prefix_sums, inverse_powers = self._running_hash
        return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])

    def alphabet(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the lowercase code point and count of each distinct non-whitespace character."""
        counts = np.bincount(self.points)
        code_points = np.flatnonzero(counts)
        char_classes, lowercase_map = _tables()
        code_points = code_points[char_classes[code_points] != SPACE]
        return lowercase_map[code_points].astype(np.int64), counts[code_points]

    @cached_property
    def folded(self) -> np.ndarray:
        """The lowercased code points."""
        return _tables()[1].take(self.points)

    @cached_property
    def _running_hash(self) -> tuple[np.ndarray, np.ndarray]:
        """Polynomial hash prefix sums and inverse powers, for hashing any span in O(1)."""
        size = len(self.points)
        powers, inverse_powers = _powers(max(1 << 19, size))
        prefix_sums = np.zeros(size + 1, np.uint64)
        np.multiply(self.folded + 1, powers[:size], out=prefix_sums[1:])
        return np.cumsum(prefix_sums, out=prefix_sums), inverse_powers


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def trigram_hashes(word_hashes: np.ndarray, tokens: TokenSpans) -> np.ndarray:
    """Hash each word together with up to two preceding words from the same text."""
    has_prev = tokens.follows
    bigram_hashes = word_hashes + mix64(np.roll(word_hashes, 1)) * has_prev
    return word_hashes + mix64(np.roll(bigram_hashes, 1)) * has_prev


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, ...]:
    bases = (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    return tuple(np.cumprod(np.full(size, base, np.uint64)) for base in bases)


@cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Build character class and lowercase lookup tables. Caseless scripts count as lowercase."""
    lowercase_map = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    chars = lowercase_map.view("U1")
    char_classes = np.full(len(lowercase_map), SYMBOL, np.uint8)
    combining_marks = [
        cp for cp in range(1 << 16) if unicodedata.category(chr(cp))[0] == "M"
    ]
    char_classes[combining_marks] = char_classes[np.char.isalpha(chars)] = LOWER
    char_classes[np.char.isupper(chars)] = UPPER
    char_classes[np.char.isdigit(chars)] = DIGIT
    char_classes[np.char.isspace(chars)] = SPACE
    char_classes[[ord(char) for char in ".!?…。！？"]] = STOP
    char_classes[[ord(char) for char in ",;:'\"()-‘’“”«»、，"]] = PAUSE
    uppercase_points = np.flatnonzero(char_classes == UPPER)
    lowercase_map[uppercase_points] = [
        ord(chr(cp).lower()[0]) for cp in uppercase_points
    ]
    return char_classes, lowercase_map
