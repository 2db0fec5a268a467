"""Helpers for running vectorised Python over Spark partitions in batches of bounded size.

Functions passed to these helpers return a sequence of columns: NumPy arrays, Arrow arrays or lists.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wakeline.llm.arrays import list_lengths, lengths_to_offsets, run_bounds

SLICE_SIZE = 1 << 20
"""Maximum text bytes or list elements per slice. A row that exceeds the limit gets its own slice."""

_OUTPUT_BATCH_BYTES = 1 << 18
_ROWS_PER_BATCH = 256


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    size_column: str = "text",
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Apply `func` to slices of consecutive rows whose `size_column` values total at most `slice_size` in length."""
    arrow_schema = _parse_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = (
            func(batch[row_slice])
            for batch in batches
            for row_slice in iter_slices(batch[size_column], slice_size)
        )
        return _coalesce_batches(results, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    key_columns: Sequence[str],
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
) -> DataFrame:
    """Group by the integer `key_columns` and apply `func` to each group of two or more rows.

    The caller must bound the group size. Unlike `applyInArrow`, this has negligible overhead for each small group.
    """
    arrow_schema = _parse_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _coalesce_batches(
            (func(group) for group in _groups(batches, key_columns) if len(group) > 1),
            arrow_schema,
        )

    return (
        df.repartition(*key_columns)
        .sortWithinPartitions(*key_columns)
        .mapInArrow(process_partition, schema)
    )


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through `func` as tuples, so state such as an open file or digest persists across rows."""
    arrow_schema = _parse_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[start : start + _ROWS_PER_BATCH]
            for batch in batches
            for start in range(0, len(batch), _ROWS_PER_BATCH)
        )
        input_rows = (
            row
            for chunk in chunks
            for row in zip(*(column.to_pylist() for column in chunk.columns))
        )
        return _coalesce_batches(_iter_column_batches(func(input_rows)), arrow_schema)

    return df.mapInArrow(process_partition, schema)


def chunked(items: Iterator, size: int) -> Iterator[list]:
    """Split an iterator into lists of `size` items. The last list may be shorter."""
    return iter(lambda: list(islice(items, size)), [])


def make_sliced_udf(
    func: Callable[..., Sequence], schema: str
) -> Callable[..., Column]:
    """Wrap `func` in an Arrow UDF that returns a struct. Inputs are sliced by the size of the first column."""
    arrow_schema = _parse_arrow_schema(schema)

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[row_slice] for column in columns))
            for row_slice in iter_slices(columns[0])
        )
        return pa.concat_batches(
            list(_coalesce_batches(results, arrow_schema))
        ).to_struct_array()

    # Mark the UDF nondeterministic so the optimiser does not inline it into a downstream filter and evaluate it twice.
    return F.arrow_udf(process_batch, schema).asNondeterministic()


def iter_slices(column: pa.Array, max_size: int = SLICE_SIZE) -> Iterator[slice]:
    """Yield row slices of at most `max_size` text bytes or list elements. An oversized row gets its own slice."""
    is_list = pa.types.is_list(column.type)
    offsets = lengths_to_offsets(
        list_lengths(column)
        if is_list
        else pc.binary_length(column).fill_null(0).to_numpy()
    )
    start = 0
    while start < len(column):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def rows_to_columns(rows: Sequence[tuple], num_columns: int) -> list[Sequence]:
    """Transpose row tuples into `num_columns` columns."""
    return list(zip(*rows)) or [()] * num_columns


def _parse_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _iter_column_batches(rows: Iterable[tuple]) -> Iterator[list[Sequence]]:
    buffer, buffered_size = [], 0
    for row in rows:
        buffer.append(row)
        buffered_size += sum(
            len(value) for value in row if isinstance(value, (str, bytes))
        )
        if buffered_size >= _OUTPUT_BATCH_BYTES or len(buffer) == _ROWS_PER_BATCH:
            yield list(zip(*buffer))
            buffer, buffered_size = [], 0
    if buffer:
        yield list(zip(*buffer))


def _groups(
    batches: Iterable[pa.RecordBatch], key_columns: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    carryover = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*carryover, batch]) if carryover else batch
        starts = run_bounds(*(combined[name].to_numpy() for name in key_columns))[
            :-1
        ].tolist()
        yield from (combined[start:stop] for start, stop in pairwise(starts))
        carryover = [combined[starts[-1] :]]
    yield from carryover


def _coalesce_batches(
    results: Iterable[Sequence], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_size = [], 0
    for columns in results:
        if len(columns[0]):
            buffer.append(pa.RecordBatch.from_arrays(list(columns), schema=schema))
            buffered_size += buffer[-1].get_total_buffer_size()
        if buffered_size >= _OUTPUT_BATCH_BYTES:
            yield pa.concat_batches(buffer)
            buffer, buffered_size = [], 0
    if buffer:
        yield pa.concat_batches(buffer)
