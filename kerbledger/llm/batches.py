"""Row-wise Python processing of Arrow batches, sliced to limit worker memory usage."""

import gc
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from kerbledger.schemas import to_ddl

SLICE_BYTES = 4 << 20
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield consecutive slices of at most `SLICE_BYTES`. An oversized row gets its own slice."""
    if batch.num_rows > 1 and batch.nbytes > SLICE_BYTES:
        yield from split_batch(batch.slice(0, batch.num_rows // 2))
        yield from split_batch(batch.slice(batch.num_rows // 2))
    elif batch.num_rows:
        yield batch


def with_arrow_columns(
    df: DataFrame,
    func: Callable[..., Sequence],
    input_columns: Sequence[str],
    output_columns: Mapping[str, str],
    drops: Sequence[str] = (),
) -> DataFrame:
    """Add `output_columns` (name: type) by applying `func` to `input_columns`.

    `func` takes one Arrow array per input column and returns one sequence per output column.
    Existing columns pass through unless listed in `drops` or replaced by an output column.

    If `ARROW_BATCH_BYTES_CONF` is unset in the session, it is lowered to fit one slice. At Spark's
    64 MB default, a worker's input and output buffers use hundreds of megabytes of off-heap memory.
    """
    if df.sparkSession.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(ARROW_BATCH_BYTES_CONF, SLICE_BYTES * 3 // 4)
    input_indices = [df.columns.index(name) for name in input_columns]
    excluded_columns = {name.lower() for name in (*output_columns, *drops)}
    passthrough_columns = {
        i: name
        for i, name in enumerate(df.columns)
        if name.lower() not in excluded_columns
    }
    positional_df = df.toDF(*(f"_{i}" for i in range(len(df.columns))))
    output_fields = StructType.fromDDL(to_ddl(output_columns))
    schema = StructType(
        [*(positional_df.schema[i] for i in passthrough_columns), *output_fields]
    )
    arrow_types = [to_arrow_type(field.dataType) for field in output_fields]

    def process_batches(batches):
        for batch in batches:
            for chunk in split_batch(batch):
                results = func(*(chunk.column(i) for i in input_indices))
                arrays = [
                    pa.array(values, arrow_type)
                    for values, arrow_type in zip(results, arrow_types)
                ]
                yield pa.record_batch(
                    [*map(chunk.column, passthrough_columns), *arrays],
                    names=schema.names,
                )
        # Release memory because the Python worker is reused by later tasks.
        gc.collect()
        pa.default_memory_pool().release_unused()

    return positional_df.mapInArrow(process_batches, schema).toDF(
        *passthrough_columns.values(), *output_columns
    )


def iter_strings(texts: pa.Array) -> Iterator[str]:
    """Iterate over an Arrow array as Python strings, replacing nulls with empty strings."""
    return (text.as_py() or "" for text in texts)


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def split_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split a flat array into Arrow binary values, one per pair of consecutive offsets."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_binary(values: pa.Array, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array and its offsets, treating nulls as empty. Inverse of `split_binary`."""
    array = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = array.buffers()
    byte_offsets = np.frombuffer(offsets_buffer, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    flat_values = np.frombuffer(
        memoryview(data_buffer)[byte_offsets[0] : byte_offsets[-1]], dtype
    )
    return flat_values, (byte_offsets - byte_offsets[0]) // flat_values.itemsize
