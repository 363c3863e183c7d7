"""Helpers for processing Arrow batches in Spark tasks."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "2m"


def limit_arrow_batch_size(rows: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size unless already configured, and return ``rows`` unchanged.

    A batch's word arrays use many times more memory than its raw text.
    """
    if rows.sparkSession.conf.get(BATCH_BYTES_SETTING, None) is None:
        rows.sparkSession.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    return rows


def map_partitions(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` on small batches, then release unused memory, as workers are reused."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        pa.default_memory_pool().release_unused()

    return limit_arrow_batch_size(rows).mapInArrow(process_partition, schema)


def map_batches(
    rows: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    return map_partitions(rows, lambda batches: map(function, batches), schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Apply ``function(batch, group_ids)`` to sorted batches, each holding many complete groups.

    ``group_ids`` gives each row's zero-based group index within the batch. Keys must be non-null
    integers, and the caller is responsible for bounding the group size.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = None
        for batch in batches:
            batch = batch if pending is None else pa.concat_batches([pending, batch])
            group_ids = (
                np.cumsum(group_start_mask(*(batch[key].to_numpy() for key in keys)))
                - 1
            )
            last_group_start = int(np.searchsorted(group_ids, group_ids[-1]))
            pending = batch[last_group_start:]
            if last_group_start:
                yield function(batch[:last_group_start], group_ids[:last_group_start])
        if pending is not None:
            yield function(pending, np.zeros(len(pending), np.int64))

    sorted_df = rows.repartition(*keys).sortWithinPartitions(*keys, *order)
    return map_partitions(sorted_df, process_partition, schema)


def group_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return is_start


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ``[start, end)`` ranges into parallel arrays of range indices and values."""
    lengths = np.maximum(ends - starts, 0)
    indices = np.repeat(np.arange(len(starts)), lengths)
    return (
        indices,
        np.arange(len(indices)) + (starts - lengths_to_offsets(lengths)[:-1])[indices],
    )


def flatten_lists(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values and list offsets, treating null lists as empty."""
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from the raw bytes of ``values``, split at the element offsets."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
