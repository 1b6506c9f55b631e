"""Element-wise summation of fixed-shape arrays across the partitions of a DataFrame."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_SLICE_VALUES = 1 << 12
_SLICE_SCHEMA = "start long, content binary"


def sum_over_partitions(
    df: DataFrame,
    accumulate: Callable[[np.ndarray, Iterator[pa.RecordBatch]], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Call `accumulate(acc, batches)` to fill a zeroed array per partition, and sum the arrays.

    The arrays are shuffled in slices and summed incrementally, so no task holds more than one
    array and the driver collects only the final sum, regardless of the number of partitions.
    """

    def compute_partial_sum(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        acc = np.zeros(shape)
        accumulate(acc, batches)
        flat = acc.ravel()
        starts = range(0, flat.size, _SLICE_VALUES)
        yield _serialize_slices(
            {start: flat[start : start + _SLICE_VALUES] for start in starts}
        )

    def merge_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for start, values in _deserialize_slices(batch, math.prod(shape)):
                sums[start] = sums.get(start, 0) + values
        yield _serialize_slices(sums)

    slices = df.mapInArrow(compute_partial_sum, _SLICE_SCHEMA).repartition("start")
    result = np.zeros(math.prod(shape))
    for start, values in _deserialize_slices(
        slices.mapInArrow(merge_slices, _SLICE_SCHEMA).toArrow(), result.size
    ):
        result[start : start + len(values)] = values
    return result.reshape(shape)


def _serialize_slices(slices: dict[int, np.ndarray]) -> pa.RecordBatch:
    starts = [start for start, values in slices.items() if values.any()]
    payloads = [
        pa.compress(slices[start].tobytes(), "zstd", asbytes=True) for start in starts
    ]
    return pa.record_batch(
        {
            "start": pa.array(starts, pa.int64()),
            "content": pa.array(payloads, pa.binary()),
        }
    )


def _deserialize_slices(
    batch: pa.RecordBatch | pa.Table, array_size: int
) -> Iterator[tuple[int, np.ndarray]]:
    for start, payload in zip(batch["start"].to_pylist(), batch["content"]):
        n_bytes = 8 * min(_SLICE_VALUES, array_size - start)
        yield start, np.frombuffer(pa.decompress(payload.as_buffer(), n_bytes, "zstd"))
