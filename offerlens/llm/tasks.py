"""Runs numpy code inside Spark tasks, on Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from offerlens.operators.groups import SortOrder
from offerlens.sources.package import distribute_package

BATCH_BYTES = 2 << 20
# Small enough for a slice's intermediate arrays to fit in the CPU cache.
SLICE_BYTES = 512 << 10

Columns = Sequence[np.ndarray | pa.Array | list]
BatchTransform = Callable[[pa.RecordBatch], Columns]
RecordExtractor = Callable[[pa.RecordBatch], np.ndarray]


def map_batches(
    df: DataFrame, func: BatchTransform, schema: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Apply ``func`` to batches of about ``batch_bytes``. It must return the columns of ``schema``, in order."""
    return _map_in_arrow(
        df, lambda batches: _split_batches(batches, batch_bytes), func, schema
    )


def map_record_chunks(
    df: DataFrame,
    extract_records: RecordExtractor,
    chunk_size: int,
    func: Callable[[np.ndarray], Columns],
    schema: str,
) -> DataFrame:
    """Extract numpy records and apply ``func`` to chunks of about ``chunk_size``, never splitting a row's records."""

    def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        buffer, n_buffered = [], 0
        for batch in _split_batches(batches, SLICE_BYTES):
            buffer.append(extract_records(batch))
            n_buffered += len(buffer[-1])
            if n_buffered >= chunk_size:
                records = np.concatenate(buffer)
                buffer = []
                n_buffered = 0
                yield records
        if n_buffered:
            yield np.concatenate(buffer)

    return _map_in_arrow(df, iter_chunks, func, schema)


def map_column(
    column: Column, func: Callable[[pa.Array], np.ndarray], data_type: str
) -> Column:
    """Apply ``func`` to batches of one column as an Arrow UDF. The other columns stay in the JVM."""
    distribute_package(SparkSession.active())

    def apply_in_batches(values: pa.Array) -> pa.Array:
        batches = _split_batches([pa.record_batch([values], ["value"])], BATCH_BYTES)
        return pa.array(np.concatenate([func(batch["value"]) for batch in batches]))

    return arrow_udf(apply_in_batches, data_type)(column)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    func: BatchTransform,
    schema: str,
) -> DataFrame:
    """Group by the integer ``keys`` and apply ``func`` to each sorted group. The caller must bound the group size."""

    def apply_per_group(batch: pa.RecordBatch) -> Columns:
        offsets = run_bounds(*(batch[key].to_numpy() for key in keys))
        results = [
            func(batch[start:end]) for start, end in zip(offsets[:-1], offsets[1:])
        ]
        return [_concatenate(parts) for parts in zip(*results)]

    return map_group_batches(df, keys, order, apply_per_group, schema)


def map_group_batches(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    func: BatchTransform,
    schema: str,
) -> DataFrame:
    """Like ``map_groups``, but pass ``func`` many complete groups per call, which suits very small groups."""
    partitioned = df.repartition(*keys).sortWithinPartitions(*keys, *order)
    return _map_in_arrow(
        partitioned,
        lambda batches: _align_batches_to_groups(batches, keys),
        func,
        schema,
    )


def _map_in_arrow(
    df: DataFrame, rebatch: Callable, func: BatchTransform, schema: str
) -> DataFrame:
    distribute_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches):
            columns = func(batch)
            if len(columns) and len(columns[0]):
                arrays = [
                    _to_arrow_array(col, field.type)
                    for col, field in zip(columns, arrow_schema, strict=True)
                ]
                yield pa.record_batch(arrays, schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def _to_arrow_array(column, data_type: pa.DataType) -> pa.Array:
    return (
        column.cast(data_type)
        if isinstance(column, pa.Array)
        else pa.array(column, data_type)
    )


def _concatenate(parts: Columns):
    if isinstance(parts[0], list):
        return [value for part in parts for value in part]
    return (
        pa.concat_arrays(parts)
        if isinstance(parts[0], pa.Array)
        else np.concatenate(parts)
    )


def _split_batches(
    batches: Iterable[pa.RecordBatch], batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > batch_bytes:
            yield from _split_batches(
                [batch[: len(batch) // 2], batch[len(batch) // 2 :]], batch_bytes
            )
        elif len(batch):
            yield batch


def _align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that every batch ends on a group boundary."""
    buffer, buffered_key = [], None
    for batch in _split_batches(batches, BATCH_BYTES):
        key_columns = [batch[key].to_numpy() for key in keys]
        last_group_start = run_bounds(*key_columns)[-2]
        last_key = [column[-1] for column in key_columns]
        if last_key != buffered_key and (buffer or last_group_start):
            yield pa.concat_batches([*buffer, batch[:last_group_start]])
            buffer = []
        buffer.append(batch[last_group_start:])
        buffered_key = last_key
    if buffer:
        yield pa.concat_batches(buffer)


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the total row count."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [column[1:] != column[:-1] for column in columns], axis=0
    )
    return np.flatnonzero(is_boundary)
