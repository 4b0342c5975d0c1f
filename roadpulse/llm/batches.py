"""Run NumPy code over Arrow batches in small slices to bound per-task memory usage."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20


def quoted_column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    excluded = {name.lower() for name in names}
    return [quoted_column(name) for name in df.columns if name.lower() not in excluded]


def text_bytes() -> Column:
    """Cast the `text` column to UTF-8 bytes so that even malformed text can be passed to Python."""
    return F.col("text").cast("string").cast("binary").alias("text")


def iter_slices(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a string or list array into whole-row slices of about `limit` bytes or elements."""
    is_list = pa.types.is_list(values.type)
    lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
    cumulative_lengths = np.cumsum(lengths.fill_null(0).to_numpy(), dtype=np.int64)
    return iter_key_slices(cumulative_lengths // limit)


def iter_key_slices(keys: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal keys."""
    boundaries = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
    return (slice(start, end) for start, end in pairwise(boundaries) if start < end)


def with_arrow_columns(
    df: DataFrame,
    input_cols: Sequence[Column],
    output_ddl: str,
    kernel_factory: Callable[[], Callable[..., Sequence]],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns declared in `output_ddl`, replacing existing columns with the same names.

    `kernel_factory` is called once per task. The kernel receives one Arrow array per input column,
    sliced by the size of the first, and returns one sequence per output field. Other columns never
    leave the JVM.
    """
    schema = StructType.fromDDL(output_ddl)
    arrow_fields = list(to_arrow_schema(schema))

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for batch in batches:
            input_arrays = batch.flatten()
            for row_slice in iter_slices(input_arrays[0], slice_bytes):
                results = kernel(*(values[row_slice] for values in input_arrays))
                arrays = [
                    pa.array(r, f.type)
                    for r, f in zip(results, arrow_fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    input_struct = F.struct(
        *(col.alias(f"input{i}") for i, col in enumerate(input_cols))
    )
    # Expand the struct with a generator so downstream filters cannot evaluate the UDF again.
    output_cols = F.inline(F.array(F.arrow_udf(apply_kernel, schema)(input_struct)))
    return df.select(*columns_except(df, schema.names), output_cols)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key_col: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per key. The input batches must be sorted by `key_col`."""
    buffer, current_key = [], None
    for batch in batches:
        keys = batch[key_col].to_numpy()
        for key_slice in iter_key_slices(keys):
            if buffer and keys[key_slice.start] != current_key:
                yield buffer[0] if len(buffer) == 1 else pa.concat_batches(buffer)
                buffer = []
            buffer.append(batch[key_slice])
            current_key = keys[key_slice.start]
    if buffer:
        yield pa.concat_batches(buffer)


def to_list_array(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    """Convert one or more NumPy arrays of the same dtype to an Arrow list array, one row each."""
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays))
