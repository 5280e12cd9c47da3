"""Run Python functions on executors. Rows are transferred as Arrow batches and converted to objects in small chunks."""

from collections.abc import Callable, Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

_BATCH_SIZE = 512


def map_rows(
    df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterator[tuple]],
    schema: str,
    output_batch_size: int = _BATCH_SIZE,
) -> DataFrame:
    """Stream each partition through a generator that takes and yields tuples. Arrays are passed as numpy arrays."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (chunk for batch in batches for chunk in _slice_batch(batch))
        results = func(
            row
            for chunk in chunks
            for row in zip(*map(_to_python_values, chunk.columns))
        )
        while output_rows := list(islice(results, output_batch_size)):
            columns = [
                pa.array(values, field.type)
                for values, field in zip(zip(*output_rows), arrow_schema)
            ]
            yield pa.record_batch(columns, schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_values(column: Column, func: Callable, return_type: str) -> Column:
    """Apply ``func`` to each value of a column using an Arrow UDF."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_batch(values: pa.Array) -> pa.Array:
        result_chunks = [
            pa.array([func(value) for value in _to_python_values(chunk)], arrow_type)
            for chunk in _slice_batch(values)
        ]
        return pa.concat_arrays(result_chunks)

    return F.arrow_udf(process_batch, return_type)(column)


def _slice_batch(
    batch: pa.Array | pa.RecordBatch,
) -> Iterator[pa.Array | pa.RecordBatch]:
    return (
        batch.slice(offset, _BATCH_SIZE) for offset in range(0, len(batch), _BATCH_SIZE)
    )


def _to_python_values(column: pa.Array) -> Sequence:
    return (
        column.to_numpy(zero_copy_only=False)
        if pa.types.is_list(column.type)
        else column.to_pylist()
    )
