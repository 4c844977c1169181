"""Score documents by masked pseudo-log-likelihood (Salazar et al., ACL 2020).

A window network learns to predict masked tokens from their left and right context, at every
position of every document. Token chunks are hash-partitioned into shards of bounded size. In each
phase, every shard of that phase trains its own replica of the network and Spark averages the
replicas' parameters, so training scales to more data by adding shards.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillbook.errors import SettingError
from tillbook.functions.expressions import with_columns, named
from tillbook.llm.batches import (
    SLICE_BYTES,
    TEXT_EXPR,
    Columns,
    lengths_to_offsets,
    carried,
    from_byte_buffer,
    map_batches,
    map_groups,
    map_texts,
    offsets_to_segment_ids,
    to_byte_buffer,
    slice_batch,
)
from tillbook.llm.characters import TokenSpans
from tillbook.llm.vocabulary import OOV_SCHEMA, Vocabulary, build_vocabulary
from tillbook.llm.window_network import PAD_SYMBOL, CONTEXT_OFFSETS, WindowNetwork
from tillbook.session import get_shuffle_partitions
from tillbook.storage.scratch import scratch_folder, scratch_scope, stage

# Caps the size of the vocabulary sent to every task, at 18 bytes per token.
MAX_VOCAB_SIZE = 1 << 22

_CONTEXT_RADIUS = max(CONTEXT_OFFSETS)
_EXAMPLES_PER_ROW = 256
_PARAMETERS_PER_ROW = 1024
_STEPS_PER_REPLICA = 150
_LEARNING_RATE = 0.02
# Log probabilities are summed as fixed-point integers, so the sum is independent of row order.
_LOG_PROB_SCALE = 1 << 26


class MaskedModel(NamedTuple):
    """A corpus vocabulary and the network trained on that corpus."""

    vocabulary: Vocabulary
    network: WindowNetwork


def fit_masked_model(
    docs: DataFrame,
    phases: int = 4,
    shard_examples: int = 250_000,
    max_listed: int = 1 << 18,
) -> MaskedModel:
    """Build the vocabulary and train on every token position, each in one of the ``phases``.

    Tokens are lowercased words and runs of other symbols. Phase and shard assignment use a hash of
    the text, so exact duplicates are trained on once and the model is independent of ids, row order
    and partitioning. All token counts are retained: ``max_listed`` only controls how many are sent
    to the tasks rather than joined. An empty corpus produces a uniform model.
    """
    if phases < 1 or max_listed > MAX_VOCAB_SIZE:
        raise SettingError(
            f"Train at least one phase, and list at most {MAX_VOCAB_SIZE} tokens."
        )
    vocabulary = build_vocabulary(docs, max_listed)
    network = WindowNetwork.untrained(vocabulary.symbol_counts)
    num_shards = ceil(vocabulary.symbol_counts.sum() / phases / shard_examples)
    # Set the partition count explicitly: coalescing is size-based, and shards are small but slow.
    num_partitions = min(num_shards, get_shuffle_partitions(docs.sparkSession))

    texts_df = docs.select(*named(text=TEXT_EXPR, digest="xxhash64(text)"))
    chunks_df = map_batches(
        texts_df, partial(_chunk_symbols, vocabulary.head()), "seed bigint, run binary"
    )
    chunks_df = with_columns(chunks_df, phase=f"int(pmod(xxhash64(0, seed), {phases}))")
    with scratch_scope():
        path = f"{scratch_folder(docs.sparkSession)}/runs"
        chunks_df.write.parquet(path, partitionBy="phase")
        staged_df = docs.sparkSession.read.schema(chunks_df.schema).parquet(path)
        for phase in range(phases):
            phase_df = (
                staged_df.filter(f"phase = {phase}").select("seed", "run").distinct()
            )
            phase_df = phase_df.select(
                "run", *named(shard=f"pmod(xxhash64(1, seed), {num_shards})")
            )
            train_fn = partial(
                _train_replica, network, _LEARNING_RATE * (1 - phase / phases)
            )
            phase_df = phase_df.repartition(num_partitions, "shard")
            replicas_df = map_groups(
                phase_df, ["shard"], train_fn, "start int, block binary, weight bigint"
            )
            blocks_df = replicas_df.repartition("start").sortWithinPartitions("start")
            sums_df = map_batches(
                blocks_df,
                _sum_parameter_blocks,
                "at int, weighted double, weight bigint",
            )
            mean_df = sums_df.groupBy("at").agg(
                *named(value="float(sum(weighted) / sum(weight))")
            )
            parameters = mean_df.toArrow().sort_by("at")["value"].to_numpy()
            if len(parameters):
                network = WindowNetwork(parameters)
    return MaskedModel(vocabulary, network)


def score_pseudo_likelihood(
    docs: DataFrame, model: MaskedModel, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Compute ``n_tokens``, ``pseudo_log_likelihood`` and ``pseudo_perplexity`` per document.

    The log-likelihood is the sum of each token's natural log probability given the two tokens on
    either side. A text that is null or has no tokens gets a log-likelihood of 0 and a null
    perplexity. Rows are scored independently, including those with null or duplicate ids.
    """
    head_vocab = model.vocabulary.head()
    network = model.network

    def score_batch(texts: pa.StringArray) -> Columns:
        tokens, symbols, within_symbol_log_probs, oov_tokens = (
            head_vocab.encode_for_join(texts)
        )
        symbol_log_probs = network.log_probabilities(
            build_contexts(symbols, tokens), symbols
        )
        base_log_probs = tokens.per_text(symbol_log_probs + within_symbol_log_probs)
        return {
            "n_tokens": tokens.counts,
            "spelled": base_log_probs,
            "unlisted": oov_tokens,
        }

    output_exprs = {
        "n_tokens": "n_tokens",
        "pseudo_log_likelihood": "total",
        # Cap the exponent: the perplexity of a single very long word would overflow a double.
        "pseudo_perplexity": "if(n_tokens > 0, exp(least(-total / n_tokens, 700)), NULL)",
    }
    input_df = docs.select("text", *carried(carry, output_exprs))
    carry_aliases = [f"kept_{i}" for i in range(len(input_df.columns) - 1)]
    schema = f"n_tokens bigint, spelled double, unlisted {OOV_SCHEMA}"
    scored_df = map_texts(
        input_df.toDF("text", *carry_aliases), score_batch, schema, carry_aliases
    )
    # Materialize so that both downstream reads, and any retry, see the same row ids.
    scored_df = stage(with_columns(scored_df, row="monotonically_increasing_id()"))

    oov_counts_df = scored_df.selectExpr("row", "inline(unlisted)").join(
        model.vocabulary.tail, "key"
    )
    correction_expr = f"sum(bigint(rint(times * (ln(held) - spelling) * {_LOG_PROB_SCALE}))) / {_LOG_PROB_SCALE}"
    corrections_df = oov_counts_df.groupBy("row").agg(*named(gain=correction_expr))
    totals_df = with_columns(
        scored_df.join(corrections_df, "row", "left"),
        total="spelled + coalesce(gain, 0)",
    )
    return totals_df.select(*carry_aliases, *named(**output_exprs)).toDF(
        *input_df.columns[1:], *output_exprs
    )


def build_contexts(symbols: np.ndarray, tokens: TokenSpans) -> np.ndarray:
    """Return one row of context symbols per token, without crossing text boundaries."""
    padded, positions = _pad_symbols(symbols, tokens)
    return _gather_neighbours(padded, positions)


def _pad_symbols(
    symbols: np.ndarray, tokens: TokenSpans
) -> tuple[np.ndarray, np.ndarray]:
    """Return the symbols with padding around each text, and each token's index in that array."""
    positions = np.arange(len(symbols)) + _CONTEXT_RADIUS * (tokens.owners + 1)
    padded = np.full(
        len(symbols) + _CONTEXT_RADIUS * len(tokens.bounds), PAD_SYMBOL, np.int16
    )
    padded[positions] = symbols
    return padded, positions


def _gather_neighbours(padded: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return np.column_stack([padded[positions + offset] for offset in CONTEXT_OFFSETS])


def _span_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices covered by the given spans."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def _chunk_symbols(vocabulary: Vocabulary, batch: pa.RecordBatch) -> Iterator[Columns]:
    """Split each text's symbols into bounded chunks, one per row, with context on both sides."""
    for batch_slice in slice_batch(batch, batch["text"], SLICE_BYTES):
        tokens, symbols = vocabulary.symbols_of(batch_slice["text"])
        padded, positions = _pad_symbols(symbols, tokens)
        chunk_offsets = lengths_to_offsets(-(-tokens.counts // _EXAMPLES_PER_ROW))
        doc_indices = offsets_to_segment_ids(chunk_offsets)
        chunk_indices = np.arange(len(doc_indices)) - chunk_offsets[doc_indices]
        chunk_starts = tokens.bounds[doc_indices] + chunk_indices * _EXAMPLES_PER_ROW
        lengths = np.diff(chunk_starts, append=len(symbols)) + 2 * _CONTEXT_RADIUS
        chunks = padded[
            _span_indices(positions[chunk_starts] - _CONTEXT_RADIUS, lengths)
        ]
        yield {
            "seed": batch_slice["digest"].to_numpy()[doc_indices] + chunk_indices,
            "run": from_byte_buffer(
                chunks.view(np.uint8), lengths_to_offsets(lengths) * chunks.itemsize
            ),
        }


def _train_replica(
    network: WindowNetwork, rate: float, shard: pa.RecordBatch
) -> Iterator[Columns]:
    """Train a replica on every token in a shard and yield its parameters in blocks."""
    data, offsets = to_byte_buffer(shard["run"].sort())
    chunks = data.view(np.int16)
    offsets = offsets // chunks.itemsize
    positions = _span_indices(
        offsets[:-1] + _CONTEXT_RADIUS, np.diff(offsets) - 2 * _CONTEXT_RADIUS
    )
    replica = network.trained(
        _gather_neighbours(chunks, positions),
        chunks[positions],
        _STEPS_PER_REPLICA,
        rate,
    )
    parameters = replica.parameters
    block_offsets = np.append(
        np.arange(0, len(parameters), _PARAMETERS_PER_ROW), len(parameters)
    )
    yield {
        "start": block_offsets[:-1],
        "block": from_byte_buffer(
            parameters.view(np.uint8), block_offsets * parameters.itemsize
        ),
        "weight": np.full(len(block_offsets) - 1, len(positions)),
    }


def _sum_parameter_blocks(batch: pa.RecordBatch) -> Iterator[Columns]:
    """Compute each parameter's weighted sum over the replica blocks in a batch."""
    starts = batch["start"].to_numpy()
    for start in np.unique(starts):
        block_rows = batch.filter(starts == start)
        weights = block_rows["weight"].to_numpy()
        parameters = (
            to_byte_buffer(block_rows["block"])[0]
            .view(np.float32)
            .reshape(len(weights), -1)
        )
        yield {
            "at": start + np.arange(parameters.shape[1]),
            "weighted": weights.astype(np.float64) @ parameters,
            "weight": np.full(parameters.shape[1], weights.sum()),
        }
