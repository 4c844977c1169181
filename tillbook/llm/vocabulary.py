"""Exact corpus token counts and the mapping from tokens to window network symbols.

The most frequent tokens get dedicated symbols. All others are hashed by suffix into shared buckets.
A token's probability within its bucket comes from its count if it occurs in the corpus, and from a
character-level model otherwise. Every possible token therefore has a probability, and rare tokens
are neither skipped nor all given the same score.

Only a size-limited vocabulary is sent to tasks. The remaining counts stay in a table to be joined.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tillbook.functions.expressions import with_columns, named
from tillbook.llm.batches import (
    SLICE_BYTES,
    TEXT_EXPR,
    Columns,
    to_list_array,
    lengths_to_offsets,
    map_batches,
    slice_batch,
)
from tillbook.llm.characters import WORDS_AND_MARKS, CodePointBuffer, TokenSpans
from tillbook.llm.window_network import SYMBOLS
from tillbook.storage.scratch import stage

SUFFIX_BUCKETS = 512
DEDICATED_SYMBOLS = SYMBOLS - SUFFIX_BUCKETS
OOV_SCHEMA = "array<struct<key bigint, times int, spelling double>>"

_NUM_CODE_POINTS = 0x110000
_CHARACTER_MARKER = -1


class Vocabulary(NamedTuple):
    """Token hashes in descending frequency order, with the counts used to estimate probabilities.

    ``tail`` holds the hash (``key``) and count (``held``) of each out-of-vocabulary (OOV) token in
    the corpus.
    """

    listed: pd.Index
    counts: np.ndarray
    symbols: np.ndarray
    symbol_counts: np.ndarray
    character_logs: np.ndarray
    end_log: float
    tail: DataFrame | None

    def head(self) -> "Vocabulary":
        """Return a copy without the ``tail`` DataFrame, so it can be serialized for tasks."""
        return self._replace(tail=None)

    def symbols_of(self, texts: pa.StringArray) -> tuple[TokenSpans, np.ndarray]:
        """Tokenize the texts and return the token spans and their symbols."""
        characters, tokens, hashes = _tokenize(texts)
        return tokens, self._symbols(
            characters, tokens, self.listed.get_indexer(hashes)
        )

    def encode(
        self, texts: pa.StringArray
    ) -> tuple[TokenSpans, np.ndarray, np.ndarray]:
        """Return token spans, symbols and log P(token | symbol), treating OOV tokens as unseen."""
        return self.encode_for_join(texts)[:3]

    def encode_for_join(
        self, texts: pa.StringArray
    ) -> tuple[TokenSpans, np.ndarray, np.ndarray, pa.ListArray]:
        """Return the ``encode`` output plus each text's distinct OOV tokens as ``OOV_SCHEMA``.

        For tokens found in ``tail``, the caller should replace ``spelling`` with the log count.
        """
        characters, tokens, hashes = _tokenize(texts)
        ranks = self.listed.get_indexer(hashes)
        symbols = self._symbols(characters, tokens, ranks)
        log_probs = np.zeros(len(ranks))
        log_totals = np.log(self.symbol_counts)

        shared = np.flatnonzero(ranks >= DEDICATED_SYMBOLS)
        log_probs[shared] = np.log(self.counts.take(ranks[shared])) - log_totals.take(
            symbols[shared]
        )

        oov = np.flatnonzero(ranks < 0)
        spelling = self._spelling(characters, tokens.starts[oov], tokens.ends[oov])
        log_probs[oov] = spelling - log_totals.take(symbols[oov])

        keys = hashes[oov]
        doc_indices = tokens.owners[oov]
        pair_ids = doc_indices * len(keys) + pd.factorize(keys)[0]
        _, first, counts = np.unique(pair_ids, return_index=True, return_counts=True)
        entries = pa.StructArray.from_arrays(
            [keys[first], counts.astype(np.int32), spelling[first]],
            ["key", "times", "spelling"],
        )
        offsets = np.searchsorted(doc_indices[first], np.arange(len(tokens.bounds)))
        return tokens, symbols, log_probs, to_list_array(entries, offsets)

    def _symbols(
        self, characters: CodePointBuffer, tokens: TokenSpans, ranks: np.ndarray
    ) -> np.ndarray:
        symbols = ranks.astype(np.int16)
        shared = np.flatnonzero(ranks >= DEDICATED_SYMBOLS)
        oov = np.flatnonzero(ranks < 0)
        symbols[shared] = self.symbols.take(ranks[shared])
        buckets = _hash_suffixes(characters, tokens.starts[oov], tokens.ends[oov])
        symbols[oov] = DEDICATED_SYMBOLS + buckets
        return symbols

    def _spelling(
        self, characters: CodePointBuffer, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return each token's character-level log-probability, including the end-of-token term."""
        offsets = lengths_to_offsets(ends - starts)
        positions = np.arange(offsets[-1]) + np.repeat(
            starts - offsets[:-1], ends - starts
        )
        log_probs = self.character_logs.take(characters.folded[positions], mode="clip")
        return np.add.reduceat(log_probs, offsets[:-1]) + self.end_log


def build_vocabulary(docs: DataFrame, max_listed: int) -> Vocabulary:
    """Count all tokens and characters, and build a vocabulary of up to ``max_listed`` tokens.

    Tokens with a dedicated symbol are always included. Counts are staged in a scratch directory.
    """
    partial_counts = map_batches(
        docs.select(*named(text=TEXT_EXPR)),
        _count,
        "key bigint, ending smallint, held bigint",
    )
    corpus_counts = stage(
        partial_counts.groupBy("key", "ending").agg(*named(held="sum(held)"))
    )
    alphabet = corpus_counts.where(f"ending = {_CHARACTER_MARKER}").toArrow()
    tokens = with_columns(
        corpus_counts.where(f"ending != {_CHARACTER_MARKER}"),
        band="floor(8 * log2(held))",
    )
    band_sizes = tokens.groupBy("band").count().collect()
    min_band, remaining = 8 * 64, max_listed
    for band, size in sorted(band_sizes, reverse=True):
        if (remaining := remaining - size) >= 0:
            min_band = band
    top_tokens = tokens.where(f"band >= {min_band}").toArrow()
    if len(top_tokens) < DEDICATED_SYMBOLS and remaining < 0:
        top_tokens = (
            tokens.orderBy(tokens.held.desc(), "key").limit(DEDICATED_SYMBOLS).toArrow()
        )

    top_tokens = top_tokens.sort_by([("held", "descending"), ("key", "ascending")])
    tail = tokens
    if len(top_tokens):
        cutoff_count = top_tokens["held"][-1].as_py()
        cutoff_key = top_tokens["key"][-1].as_py()
        tail = tokens.where(
            f"held < {cutoff_count} OR held = {cutoff_count} AND key > {cutoff_key}"
        )
    tail_totals = tail.groupBy("ending").agg(*named(held="sum(held)")).toArrow()

    counts = top_tokens["held"].to_numpy()
    buckets = top_tokens["ending"].to_numpy()
    oov_counts = 1 + np.bincount(
        tail_totals["ending"].to_numpy(), tail_totals["held"].to_numpy(), SUFFIX_BUCKETS
    )
    dedicated_counts = np.pad(
        counts[:DEDICATED_SYMBOLS], (0, max(0, DEDICATED_SYMBOLS - len(counts)))
    )
    bucket_counts = oov_counts + np.bincount(
        buckets[DEDICATED_SYMBOLS:], counts[DEDICATED_SYMBOLS:], SUFFIX_BUCKETS
    )
    symbol_counts = np.concatenate([np.maximum(dedicated_counts, 1e-3), bucket_counts])

    # Smooth with one pseudocount spread over all code points. The last entry covers unseen ones.
    char_counts = np.bincount(alphabet["key"].to_numpy(), alphabet["held"].to_numpy())
    total = char_counts.sum() + 1 + symbol_counts.sum()
    ranks = np.arange(len(counts))
    return Vocabulary(
        pd.Index(top_tokens["key"].to_numpy()),
        counts,
        np.where(ranks < DEDICATED_SYMBOLS, ranks, DEDICATED_SYMBOLS + buckets).astype(
            np.int16
        ),
        symbol_counts,
        np.log((np.append(char_counts, 0) + 1 / _NUM_CODE_POINTS) / total),
        np.log(symbol_counts.sum() / total),
        tail.select("key", "held"),
    )


def _tokenize(texts: pa.StringArray) -> tuple[CodePointBuffer, TokenSpans, np.ndarray]:
    characters = CodePointBuffer(texts)
    tokens = characters.split(WORDS_AND_MARKS)
    return (
        characters,
        tokens,
        characters.hashes(tokens.starts, tokens.ends).view(np.int64),
    )


def _hash_suffixes(
    characters: CodePointBuffer, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    return (
        characters.hashes(np.maximum(starts, ends - 2), ends) % SUFFIX_BUCKETS
    ).astype(np.int16)


def _count(batch: pa.RecordBatch) -> Iterator[Columns]:
    """Pre-aggregate counts over the whole batch, since most tokens recur across its slices."""
    chunks = slice_batch(batch, batch["text"], SLICE_BYTES)
    partial_counts = pa.concat_tables(
        pa.table(cols) for chunk in chunks for cols in _count_slice(chunk)
    )
    totals = partial_counts.group_by(["key", "ending"], use_threads=False).aggregate(
        [("held", "sum")]
    )
    for rows in totals.to_batches():
        yield {"key": rows["key"], "ending": rows["ending"], "held": rows["held_sum"]}


def _count_slice(chunk: pa.RecordBatch) -> Iterator[Columns]:
    characters, tokens, hashes = _tokenize(chunk["text"])
    codes, unique_hashes = pd.factorize(hashes)
    token_indices = np.empty(len(unique_hashes), np.intp)
    token_indices[codes] = np.arange(len(codes))
    buckets = _hash_suffixes(
        characters, tokens.starts[token_indices], tokens.ends[token_indices]
    )
    yield {"key": unique_hashes, "ending": buckets, "held": np.bincount(codes)}

    code_points, counts = characters.alphabet()
    yield {
        "key": code_points,
        "ending": np.full(len(code_points), _CHARACTER_MARKER, np.int16),
        "held": counts,
    }
