"""Extract features for the two co-training views: text content and crawl metadata."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.llm.batches import offsets_to_segment_ids
from tillbook.llm.characters import (
    NON_WHITESPACE,
    DIGIT,
    KINDS,
    LOWER,
    PAUSE,
    SPACE,
    STOP,
    SYMBOL,
    UPPER,
    CodePointBuffer,
    TokenSpans,
    trigram_hashes,
)

WORD_BUCKETS = 64
WINDOW_WORDS = 16
LEVELS = 32
# Eleven word categories, each with an overall and a peak density, plus two repetition features.
CONTENT_WIDTH = 2 * 11 + 2 + len(KINDS) + WORD_BUCKETS

_TEXT = "coalesce(text, '')"
_SPACE_COUNT = f"octet_length({_TEXT}) - octet_length(replace({_TEXT}, ' '))"
_CHAR_COUNT = f"coalesce(try_cast(n_chars AS BIGINT), length({_TEXT}))"
_LINES = rf"split({_TEXT}, '\n')"
_METADATA = (
    f"pmod(xxhash64(CAST(source AS STRING)), {LEVELS})",
    f"pmod(xxhash64(CAST(lang AS STRING)), {LEVELS})",
    f"1.5 * log2(greatest({_CHAR_COUNT}, 1))",
    f"2 * log2(size({_LINES}))",
    f"2 * log2(1 + array_max(transform({_LINES}, line -> octet_length(line))))",
    f"2 * greatest({_CHAR_COUNT}, 0) / (1 + {_SPACE_COUNT})",
)
_SHIFTS = [8 * byte_index for byte_index in reversed(range(len(_METADATA)))]


def metadata_levels() -> Column:
    """Bucket a page's source, language, size, line count, longest line and word length into levels.

    The levels are packed into a single integer, one byte per field.
    """
    level_exprs = (
        f"shiftleft(CAST(least({field_expr}, {LEVELS - 1}) AS BIGINT), {shift})"
        for field_expr, shift in zip(_METADATA, _SHIFTS, strict=True)
    )
    return F.expr(" + ".join(level_exprs))


def metadata_features(levels: pa.Int64Array) -> np.ndarray:
    """One-hot encode the level of each metadata field."""
    one_hot = np.eye(LEVELS, dtype=np.float32)[
        levels.to_numpy()[:, None] >> _SHIFTS & 0xFF
    ]
    return one_hot.reshape(len(levels), LEVELS * len(_METADATA))


def content_features(texts: pa.StringArray) -> np.ndarray:
    """Compute frequency features for character and word categories, repeats and hashed words.

    Word categories also get a peak sliding-window density, to detect localized junk in long texts.
    """
    characters = CodePointBuffer(texts)
    tokens = characters.split(NON_WHITESPACE)
    starts = tokens.starts
    ends = tokens.ends
    char_categories = characters.kinds
    word_hashes = characters.hashes(starts, ends)
    doc_indices = tokens.owners
    first_category = char_categories[starts]
    last_category = char_categories[ends - 1]
    lengths = ends - starts
    category_masks = [
        (word_hashes == np.roll(word_hashes, 1)) & tokens.follows,
        first_category == SYMBOL,
        first_category == DIGIT,
        first_category == UPPER,
        char_categories[starts + 1] == UPPER,
        last_category == SYMBOL,
        last_category == STOP,
        last_category == PAUSE,
        (last_category >= STOP) & (char_categories[ends - 2] >= STOP),
        lengths <= 3,
        lengths >= 12,
    ]
    total_counts, peak_counts = count_word_categories(category_masks, tokens)
    buckets = doc_indices * WORD_BUCKETS + (word_hashes % WORD_BUCKETS).astype(np.int64)
    word_counts = np.column_stack(
        [
            total_counts,
            _count_repeats(word_hashes, doc_indices, len(texts)),
            _count_repeats(
                trigram_hashes(word_hashes, tokens), doc_indices, len(texts)
            ),
            np.bincount(buckets, minlength=len(texts) * WORD_BUCKETS).reshape(
                -1, WORD_BUCKETS
            ),
        ]
    )
    frequencies = [
        word_counts / np.maximum(tokens.counts, WINDOW_WORDS)[:, None],
        count_char_categories(characters, tokens) / np.diff(characters.bounds)[:, None],
        peak_counts / WINDOW_WORDS,
    ]
    return np.sqrt(np.column_stack(frequencies), dtype=np.float32)


def _count_repeats(
    hashes: np.ndarray, doc_indices: np.ndarray, num_docs: int
) -> np.ndarray:
    """Count duplicate hashes within each text, excluding first occurrences."""
    keys = np.sort(doc_indices << 40 | (hashes >> 24).astype(np.int64))
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 40, minlength=num_docs)


def count_word_categories(
    category_masks: list[np.ndarray], tokens: TokenSpans
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total count and the maximum sliding-window count per text and word category.

    Each text is preceded by one window of padding, so that no window spans two texts.
    """
    padded_offsets = tokens.bounds + WINDOW_WORDS * np.arange(len(tokens.bounds))
    is_word = np.zeros(padded_offsets[-1] + WINDOW_WORDS, bool)
    is_word[np.arange(len(tokens.starts)) + WINDOW_WORDS * (tokens.owners + 1)] = True
    padded_masks = np.zeros((len(category_masks), len(is_word)), np.uint8)
    for row, mask in zip(padded_masks, category_masks, strict=True):
        row[is_word] = mask.view(np.uint8)
    window_counts = np.zeros((len(category_masks), padded_offsets[-1]), np.uint8)
    for shift in range(WINDOW_WORDS):
        window_counts += padded_masks[:, shift : shift + padded_offsets[-1]]
    total_counts = [
        np.diff(np.searchsorted(np.flatnonzero(mask), tokens.bounds))
        for mask in category_masks
    ]
    return (
        np.column_stack(total_counts),
        np.maximum.reduceat(window_counts, padded_offsets[:-1], axis=1).T,
    )


def count_char_categories(
    characters: CodePointBuffer, tokens: TokenSpans
) -> np.ndarray:
    """Count each text's characters by category, given its whitespace-delimited tokens.

    Most characters are lowercase letters or spaces, so those counts are derived by subtraction.
    """
    other_positions = np.flatnonzero(characters.kinds > LOWER)
    doc_indices = offsets_to_segment_ids(
        np.searchsorted(other_positions, characters.bounds)
    )
    flat_indices = doc_indices * len(KINDS) + characters.kinds[other_positions]
    counts = np.bincount(
        flat_indices, minlength=len(tokens.counts) * len(KINDS)
    ).reshape(-1, len(KINDS))
    non_space_counts = tokens.per_text(tokens.ends - tokens.starts)
    counts[:, LOWER] = non_space_counts - counts.sum(axis=1)
    counts[:, SPACE] = np.diff(characters.bounds) - non_space_counts
    return counts
