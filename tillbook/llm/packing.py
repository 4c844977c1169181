"""Pack documents into training sequences, splitting only those that exceed the capacity."""

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.errors import SettingError
from tillbook.functions.expressions import named
from tillbook.llm.batches import (
    TEXT_EXPR,
    Columns,
    lengths_to_offsets,
    from_byte_buffer,
    map_batches,
    offsets_to_segment_ids,
    slice_batch,
)
from tillbook.llm.byte_bpe import byte_bpe, check_definition
from tillbook.llm.packing_plan import Pattern, plan_sequences
from tillbook.operators.ranking import with_position
from tillbook.storage.scratch import stage

CAPACITY = 2048
MAX_CAPACITY = 1 << 15

# Larger slices contain more repeated words, which reduces tokenizer work.
_SLICE_BYTES = 16_000_000
_RUN_COLUMNS = [
    "run_length",
    "first_position",
    "sequences",
    "copies",
    "first_sequence",
    "first_offset",
]


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, eos_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split into pieces of up to ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (the token offset within the document),
    ``length`` and ``ids`` (little-endian uint32 values). Only a document's first piece can be
    shorter than the capacity. A null or empty text produces just the EOS token. Each row is treated
    as a separate document, including rows with null or duplicate ids.
    """
    _check_capacity(capacity)
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    check_definition(tokenizer_json)

    def tokenize_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        for batch_slice in slice_batch(batch, batch["text"], _SLICE_BYTES):
            encoded = byte_bpe(tokenizer_json).encode(batch_slice["text"])
            offsets = encoded.offsets.to_numpy()
            ids = np.insert(encoded.values.to_numpy(), offsets[1:], eos_id).astype(
                "<u4", copy=False
            )
            doc_lengths = np.diff(offsets).astype(np.int64) + 1
            piece_offsets = lengths_to_offsets(-(-doc_lengths // capacity))
            doc_indices = offsets_to_segment_ids(piece_offsets)
            piece_indices = np.arange(len(doc_indices)) - piece_offsets[doc_indices]
            piece_ends = (
                (doc_lengths[doc_indices] - 1) % capacity + 1 + piece_indices * capacity
            )
            piece_lengths = np.minimum(piece_ends, capacity)
            yield {
                "doc_id": batch_slice["doc_id"].take(doc_indices),
                "piece": piece_indices,
                "start": piece_ends - piece_lengths,
                "length": piece_lengths,
                "ids": from_byte_buffer(
                    ids.view(np.uint8), ids.itemsize * lengths_to_offsets(piece_lengths)
                ),
            }

    texts_df = docs.select(*named(doc_id="CAST(doc_id AS BIGINT)", text=TEXT_EXPR))
    return map_batches(
        texts_df,
        tokenize_batch,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack(pieces_df: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in it, both zero-based and contiguous.

    ``pieces_df`` requires ``doc_id``, ``piece`` and a ``length`` between 1 and the capacity; other
    columns are passed through. Pieces of equal length are assigned in id order, so the result is
    independent of partitioning. They are numbered by a range sort of the keys alone, which spreads
    even the most common length over many tasks. The broadcast plan has a few rows per length.
    """
    _check_capacity(capacity)
    input_df = pieces_df.drop("sequence_id", "offset")
    staging_cols = named(given="struct(*)", row="monotonically_increasing_id()")
    staged_df = stage(input_df.select("length", "doc_id", "piece", *staging_cols))
    grouped_by_length = staged_df.groupBy(
        F.expr(f"if(length BETWEEN 1 AND {capacity}, length, NULL)")
    )
    histogram = dict(grouped_by_length.count().collect())
    if None in histogram:
        raise SettingError(
            f"{histogram[None]} pieces don't have a length from 1 to {capacity}."
        )

    runs = np.array(
        list(_placement_runs(plan_sequences(histogram, capacity))), np.int64
    )
    plan_df = pieces_df.sparkSession.createDataFrame(
        pa.table(list(runs.reshape(-1, len(_RUN_COLUMNS)).T), _RUN_COLUMNS)
    )
    index_in_run = "(position - first_position)"
    assigned_df = with_position(
        staged_df.drop("given"), ["doc_id", "piece", "row"], ["length"]
    ).join(
        F.broadcast(plan_df),
        F.expr(
            f"length = run_length AND {index_in_run} BETWEEN 0 AND sequences * copies - 1"
        ),
    )
    placement_cols = named(
        sequence_id=f"first_sequence + {index_in_run} div copies",
        offset=f"first_offset + {index_in_run} % copies * length",
    )
    packed_df = staged_df.join(assigned_df.select("row", *placement_cols), "row")
    return packed_df.select("given.*", "sequence_id", "offset")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Build one training row per sequence, with ``ids`` and per-piece ``doc_ids`` and ``offsets``."""
    sequences_df = packed_df.groupBy("sequence_id").agg(
        *named(
            length="sum(length)", held="sort_array(collect_list((offset, doc_id, ids)))"
        )
    )
    return sequences_df.select(
        "sequence_id",
        "length",
        *named(
            ids="aggregate(held, X'', (joined, piece) -> concat(joined, piece.ids))",
            doc_ids="held.doc_id",
            offsets="held.offset",
        ),
    )


def _placement_runs(patterns: Iterable[Pattern]) -> Iterator[tuple[int, ...]]:
    """Yield a ``_RUN_COLUMNS`` row for each run of consecutive equal-length pieces in a plan."""
    assigned_counts, sequence_id = Counter(), 0
    for lengths, num_sequences in patterns:
        offset = 0
        for length, group in groupby(sorted(lengths, reverse=True)):
            per_sequence = len(list(group))
            yield length, assigned_counts[
                length
            ] + 1, num_sequences, per_sequence, sequence_id, offset
            assigned_counts[length] += num_sequences * per_sequence
            offset += length * per_sequence
        sequence_id += num_sequences


def _check_capacity(capacity: int) -> None:
    if not 1 <= capacity <= MAX_CAPACITY:
        raise SettingError(
            f"A sequence holds from 1 to {MAX_CAPACITY} tokens, not {capacity}."
        )
