"""Running NumPy code on a DataFrame a few megabytes at a time, however large its partitions are."""

import ctypes
import platform
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelftide.llm.arrays import split_by_weight

CHUNK_BYTES = 1 << 20

# A kernel takes a chunk of rows and yields its results as columns by name.
Columns = Mapping[str, object]
Kernel = Callable[[pa.RecordBatch], Iterable[Columns]]


def map_chunks(
    frame: DataFrame, kernel: Kernel, schema: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Apply `kernel` to the rows where they are. A row is never divided, however long it is."""
    return _apply_kernel(
        frame, lambda batches: _split_batches(batches, chunk_bytes), kernel, schema
    )


def map_groups(
    frame: DataFrame,
    key: str,
    kernel: Kernel,
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `kernel` to chunks of whole groups, sorted by the integer `key`. The caller bounds a group's size.

    Unlike `applyInArrow`, this makes one call for thousands of small groups.
    """
    grouped = frame.repartition(key).sortWithinPartitions(key)
    return _apply_kernel(
        grouped,
        lambda batches: _align_chunks_to_groups(
            _split_batches(batches, chunk_bytes), key
        ),
        kernel,
        schema,
    )


def to_numpy_columns(chunk: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """The named columns, which hold no nulls, as NumPy arrays."""
    return [chunk[name].to_numpy(zero_copy_only=False) for name in names]


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """For all elements of a list column: the row that each is in, and its value."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return np.repeat(np.arange(len(lists)), lengths), lists.flatten().to_numpy()


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """A list column with one list per row of `matrix`."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def concat_binary(blobs: pa.Array, dtype: type) -> np.ndarray:
    """The values of a binary column, end to end, as one array of `dtype`."""
    return np.frombuffer(b"".join(blobs.to_pylist()), dtype)


def to_binary_array(data: bytes | np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of `data` between consecutive bounds, as a binary column that shares its memory."""
    offsets = pa.array(bounds).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(data)]
    )


def release_memory() -> None:
    """Give freed memory back to the system. A Python worker outlives its task, and would keep its peak."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def _apply_kernel(
    frame: DataFrame, cut: Callable, kernel: Kernel, schema: str
) -> DataFrame:
    fields = StructType.fromDDL(schema)
    layout = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in cut(batches):
            for columns in kernel(chunk):
                yield pa.RecordBatch.from_pydict(dict(columns), layout)
        release_memory()

    return frame.mapInArrow(run, fields)


def _row_bytes(batch: pa.RecordBatch) -> np.ndarray:
    sizes = np.full(batch.num_rows, 8 * batch.num_columns)
    for column in batch.columns:
        if pa.types.is_list(column.type):
            sizes += 8 * pc.list_value_length(column).fill_null(0).to_numpy()
        elif pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type):
            sizes += pc.binary_length(column).fill_null(0).to_numpy()
    return sizes


def _split_batches(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in split_by_weight(_row_bytes(batch), chunk_bytes):
            yield batch[rows]


def _align_chunks_to_groups(
    chunks: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    unfinished = []
    for chunk in chunks:
        keys = chunk[key].to_numpy()
        last_group = int(np.searchsorted(keys, keys[-1]))
        if last_group or (unfinished and unfinished[0][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*unfinished, chunk[:last_group]])
            unfinished = []
        unfinished.append(chunk[last_group:])
    if unfinished:
        yield pa.concat_batches(unfinished)
