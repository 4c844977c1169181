"""Batched byte-level BPE tokenization."""

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from tillbook.errors import SettingError
from tillbook.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    from_byte_buffer,
    encode_by_parts,
    to_byte_buffer,
)

_WORDS_PER_CALL = 200

# Pre-tokenization pattern that byte-level tokenizers apply before merging.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Outside these stable Unicode ranges, libraries may classify letters and digits differently.
_UNSAFE_CHAR_PATTERN = re.compile(
    r"[^\x00-\u021f\u0400-\u045f\u2010-\u2027\u4e00-\u9fa5]"
)
# In a vocabulary these bytes map to themselves; the rest map to code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# UTF-8 lead bytes that cannot start whitespace. The four excluded below can start Unicode spaces.
_STARTS_WORD = np.arange(256) > ord(" ")
_STARTS_WORD[[0xC2, 0xE1, 0xE2, 0xE3]] = False


class ByteBpe:
    """A faster byte-level BPE encoder that produces the same token IDs as ``tokenizers``.

    A byte-level tokenizer never merges a word's leading space with the preceding text, so texts can
    be split there and each distinct word encoded once. ``tiktoken`` encodes faster, with identical
    results for the tokenizers that ``check_definition`` accepts. Special tokens and less common
    scripts fall back to ``tokenizers``.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.specials = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        unicode_to_byte = dict(
            enumerate(sorted(set(range(256)) - set(_PRINTABLE)), 0x100)
        )
        ranks = {
            token.translate(unicode_to_byte).encode("latin-1"): token_id
            for token, token_id in self.tokenizer.get_vocab().items()
        }
        self.quick = tiktoken.Encoding(
            "", pat_str=_PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self.byte_lengths = np.zeros(max(ranks.values()) + 1, np.int16)
        self.byte_lengths[list(ranks.values())] = [len(token) for token in ranks]

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        data, offsets = to_byte_buffer(texts)
        return encode_by_parts(
            data, offsets, _is_word_prefix_space(data, offsets)[1:], self._encode_words
        )

    def _encode_words(self, words: pa.LargeBinaryArray) -> pa.ListArray:
        data, offsets = to_byte_buffer(words)
        is_chunk_start = ~_is_word_prefix_space(data, offsets)[offsets[:-1]]
        is_chunk_start[::_WORDS_PER_CALL] = True
        chunks = from_byte_buffer(
            data, np.append(offsets[:-1][is_chunk_start], len(data))
        )
        encoded = map(self._encode_text, chunks.cast(pa.large_string()).to_pylist())
        ids = np.concatenate([np.zeros(0, np.uint32), *encoded])
        return to_list_array(
            ids, np.searchsorted(lengths_to_offsets(self.byte_lengths[ids]), offsets)
        )

    def _encode_text(self, text: str) -> np.ndarray:
        if _UNSAFE_CHAR_PATTERN.search(text) or any(
            special in text for special in self.specials
        ):
            return np.array(
                self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
            )
        return self.quick.encode_to_numpy(text, disallowed_special=())


@lru_cache(maxsize=1)
def check_definition(definition: str) -> None:
    """Reject a tokenizer whose output could depend on adjacent words or the BPE implementation.

    If token IDs increase in merge order and every token encodes to itself, merging by the merge
    list is equivalent to merging by the ID of the resulting token.
    """
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    special_tokens_supported = all(
        token["content"].isascii()
        and not (" " in token["content"] or token["lstrip"] or token["rstrip"])
        for token in config["added_tokens"]
    )
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or not special_tokens_supported
    ):
        raise SettingError(
            "The tokenizer must be a plain byte-level one, without a normalizer."
        )

    model = Tokenizer.from_str(definition).model
    vocabulary = config["model"]["vocab"]
    merged_tokens = [
        "".join(pair).replace(" ", "") for pair in config["model"]["merges"]
    ]
    special_tokens = {token["content"] for token in config["added_tokens"]}
    multibyte_tokens = [
        token for token in vocabulary if len(token) > 1 and token not in special_tokens
    ]
    in_merge_order = merged_tokens == sorted(multibyte_tokens, key=vocabulary.get)
    if not in_merge_order or any(
        len(model.tokenize(token)) != 1 for token in merged_tokens
    ):
        raise SettingError(
            "The tokenizer's vocabulary must be what its merges make, in order."
        )


@lru_cache(maxsize=1)
def byte_bpe(definition: str) -> ByteBpe:
    """Return the encoder for a JSON tokenizer definition, cached per process."""
    return ByteBpe(definition)


def _is_word_prefix_space(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the space bytes that directly precede a word in the same text."""
    mask = (data == ord(" ")) & np.roll(_STARTS_WORD[data], -1)
    mask[offsets[offsets > 0] - 1] = False
    return mask
