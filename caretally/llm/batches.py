"""Apply NumPy functions to a column in cache-sized chunks of whole rows."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caretally.llm.arrays import lengths_to_offsets

CHUNK_SIZE = 1 << 20


def named(name: str) -> Column:
    """Reference a column by its exact name, quoting it so that dots are treated literally."""
    return F.col("`" + name.replace("`", "``") + "`")


def as_utf8_text(name: str) -> Column:
    """Cast a column to string, replacing invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(named(name).cast("string"))


def split_batches(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split batches so that the last column holds about ``size`` bytes or list elements.

    Rows are never split, so a chunk exceeds ``size`` by at most its last row.
    """
    for batch in batches:
        values = batch.columns[-1]
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(values.type)
            else pc.binary_length
        )
        chunk_ids = (
            lengths_to_offsets(length_fn(values).fill_null(0).to_numpy())[:-1] // size
        )
        starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def map_column(
    df: DataFrame,
    column: Column,
    func: Callable[[pa.Array], Sequence[pa.Array | np.ndarray]],
    schema: str,
    keep: Sequence[str] = (),
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Apply ``func`` to ``column`` and return the ``keep`` columns plus the outputs in ``schema``.

    Produces one row per input row without a shuffle. An output column replaces a ``keep`` column of
    the same name. PySpark broadcasts everything ``func`` captures, so that must be bounded in size.
    """
    computed_schema = StructType.fromDDL(schema)
    computed_names = {name.lower() for name in computed_schema.names}
    passthrough_cols = [
        named(name) for name in keep if name.lower() not in computed_names
    ]
    output_schema = StructType([*df.select(*passthrough_cols).schema, *computed_schema])
    output_names = output_schema.names

    def process_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        *passthrough_arrays, values = chunk.columns
        return pa.record_batch([*passthrough_arrays, *func(values)], names=output_names)

    def process_partition(batches):
        yield from map(process_chunk, split_batches(batches, chunk_size))
        # Workers outlive their tasks, so release unused memory to make it available to later stages.
        pa.default_memory_pool().release_unused()

    input_cols = [
        source.alias(f"input_{i}")
        for i, source in enumerate([*passthrough_cols, column])
    ]
    return df.select(*input_cols).mapInArrow(process_partition, output_schema)


def map_text(
    name: str, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Return an Arrow UDF expression that computes one value per row of a text column."""

    @F.arrow_udf(result_type)
    def process_texts(texts: pa.Array) -> pa.Array:
        chunks = split_batches([pa.record_batch({"text": texts})])
        return pa.concat_arrays([func(chunk["text"]) for chunk in chunks])

    return process_texts(as_utf8_text(name))
