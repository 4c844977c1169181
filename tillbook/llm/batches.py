"""Helpers for running NumPy and Arrow code over DataFrame partitions in size-bounded slices."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.storage.files import StoragePath, TemporaryFolder
from tillbook.storage.scratch import get_checkpoint_dir

Columns = Mapping[str, Sequence | np.ndarray | pa.Array]

TEXT_EXPR = "coalesce(make_valid_utf8(CAST(text AS STRING)), '')"
SLICE_BYTES = 500_000

_distribution_lock = threading.Lock()
_registered_contexts: WeakSet = WeakSet()


def distribute_package(spark: SparkSession) -> None:
    """Make the library importable on executors, even if it is installed only on the driver."""
    with _distribution_lock:
        if spark.sparkContext in _registered_contexts:
            return
        package = Path(__file__).parents[1]
        # A package imported from an archive was already distributed with --py-files.
        if package.is_dir():
            zip_buffer = io.BytesIO()
            with zipfile.ZipFile(zip_buffer, "w") as archive:
                for module in package.rglob("*.py"):
                    archive.writestr(
                        str(module.relative_to(package.parent)), module.read_bytes()
                    )
            path = f"{TemporaryFolder(spark, get_checkpoint_dir(spark)).path}/{package.name}-tasks.zip"
            StoragePath(spark, path).create(zip_buffer.getvalue())
            spark.sparkContext.addPyFile(path)
        _registered_contexts.add(spark.sparkContext)


def carried(carry: Sequence[str], result_names: Iterable[str]) -> list[Column]:
    """Return the passthrough columns, excluding any replaced by a result column."""
    reserved = {name.lower() for name in result_names}
    return [
        F.col(f"`{name.replace('`', '``')}`")
        for name in carry
        if name.lower() not in reserved
    ]


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to each non-empty Arrow batch; it yields a column mapping per output batch."""
    distribute_package(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in func(batch) if batch.num_rows else ():
                yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        # Workers are reused and would otherwise retain their peak memory allocation across jobs.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Like ``map_batches``, with one batch per group. The caller must keep group sizes bounded."""
    distribute_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(group: pa.Table) -> pa.Table:
        results = func(pa.concat_batches(group.to_batches()))
        batches = [
            pa.RecordBatch.from_pydict(columns, arrow_schema) for columns in results
        ]
        return pa.Table.from_batches(batches, arrow_schema)

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def map_rows(
    df: DataFrame,
    inputs: Sequence[Column],
    func: Callable[..., Columns],
    schema: str,
    carry: Sequence[str],
    slice_size: int = SLICE_BYTES,
) -> DataFrame:
    """Map each row to its passthrough columns plus the result of applying ``func`` to ``inputs``.

    The size of the first input, a string or list column, determines the number of rows per call.
    """
    result_schema = StructType.fromDDL(schema)
    carry_columns = carried(carry, result_schema.names)
    carry_schema = df.select(*carry_columns).schema

    def process_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        for chunk in slice_batch(batch, batch.column(0), slice_size):
            input_arrays = chunk.columns[: len(input_names)]
            carry_arrays = chunk.columns[len(input_names) :]
            yield {
                **dict(zip(carry_schema.names, carry_arrays, strict=True)),
                **func(*input_arrays),
            }

    input_names = [f"input_{i}" for i in range(len(inputs))]
    projected = df.select(*inputs, *carry_columns).toDF(
        *input_names, *(f"kept_{i}" for i in range(len(carry_columns)))
    )
    return map_batches(
        projected, process_batch, StructType(carry_schema.fields + result_schema.fields)
    )


def map_texts(
    docs: DataFrame,
    func: Callable[..., Columns],
    schema: str,
    carry: Sequence[str],
    inputs: Sequence[Column] = (),
    slice_size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``map_rows`` to each document's text and any additional inputs."""
    return map_rows(docs, [F.expr(TEXT_EXPR), *inputs], func, schema, carry, slice_size)


def slice_batch(
    batch: pa.RecordBatch, column: pa.Array, limit: int
) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most ``limit`` bytes or elements in ``column``, or one oversized row."""
    offsets = (
        column.offsets.to_numpy()
        if pa.types.is_list(column.type)
        else to_byte_buffer(column)[1]
    )
    start = 0
    while start < batch.num_rows:
        end = max(
            start + 1,
            np.searchsorted(offsets, int(offsets[start]) + limit, "right") - 1,
        )
        yield batch.slice(start, end - start)
        start = end


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array from bytes and offsets; the zero-copy inverse of ``to_byte_buffer``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_padded_matrix(lists: pa.ListArray) -> np.ndarray:
    """Return a matrix with one row per list, zero-padded to the longest list."""
    lengths = lists.value_lengths().to_numpy()
    values = lists.flatten().to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def encode_by_parts(
    data: np.ndarray,
    offsets: np.ndarray,
    can_split: np.ndarray,
    encode: Callable[[pa.LargeBinaryArray], pa.ListArray],
) -> pa.ListArray:
    """Return the token IDs of each text, encoding each distinct word only once.

    ``can_split`` marks the adjacent byte pairs that can be split without changing the tokenization.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = can_split
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = from_byte_buffer(data, word_offsets).dictionary_encode()
    encoded = encode(words.dictionary).take(words.indices)
    return to_list_array(
        encoded.values,
        encoded.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)],
    )
