"""Helpers for running NumPy code over a task's Arrow batches in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from fxspark.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

Batches = Iterable[pa.RecordBatch]

_CHUNK_BYTES = 2**20
_SLICE_BYTES = 2**23
_ROWS_PER_BATCH = 1024


def make_document_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `func` on each document. `func` returns structs as tuples."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = [func(*(value.as_py() for value in row)) for row in zip(*columns)]
        return pa.array(results, arrow_type)

    return arrow_udf(process_batch, return_type)


def release_memory() -> None:
    """Release unused memory from this process's Arrow memory pools to the OS."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_in_slices(convert: Callable[..., pa.Array], *columns: pa.Array) -> pa.Array:
    """Apply `convert` to a task's batch in slices of a few MB, releasing memory after each."""
    # Workers are reused across tasks, and Arrow's default allocator retains much freed memory.
    pa.set_memory_pool(pa.system_memory_pool())
    num_rows = len(columns[0])
    rows_per_slice = max(num_rows * _SLICE_BYTES // max(columns[0].nbytes, 1), 1)
    results = []
    for start in range(0, num_rows, rows_per_slice):
        results.append(
            convert(*(column.slice(start, rows_per_slice) for column in columns))
        )
        release_memory()
    return pa.concat_arrays(results)


def map_batches_and_release(
    convert: Callable[[Batches], Batches], batches: Batches
) -> Batches:
    """Apply `convert` to a task's batches, then release unused memory before the next task."""
    pa.set_memory_pool(pa.system_memory_pool())
    yield from convert(batches)
    release_memory()


def text_chunks(
    batches: Batches, chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about `chunk_bytes` bytes of `text`, never splitting a text."""
    for batch in filter(len, batches):
        end_offsets = np.cumsum(pc.binary_length(batch["text"]).to_numpy() + 1)
        split_points = np.flatnonzero(np.diff(end_offsets // chunk_bytes)) + 1
        for start, end in pairwise([0, *split_points, len(batch)]):
            yield batch.slice(start, end - start)


def map_rows(
    df: DataFrame, convert: Callable[[Iterator[dict]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through a generator that takes dictionaries and yields tuples."""
    row_type = to_arrow_type(DataType.fromDDL(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = convert(
            row
            for batch in batches
            for start in range(0, len(batch), _ROWS_PER_BATCH)
            for row in batch.slice(start, _ROWS_PER_BATCH).to_pylist()
        )
        while chunk := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: list[str],
    convert: Callable[[list[dict]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply `convert` to each of many small groups. The caller must bound the group size."""

    def process_groups(partition: Iterator[dict]) -> Iterator[tuple]:
        for _, group_rows in groupby(partition, itemgetter(*keys)):
            yield from convert(list(group_rows))

    return map_rows(
        df.repartition(*keys).sortWithinPartitions(*keys), process_groups, schema
    )
