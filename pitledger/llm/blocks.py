"""Helpers for applying Python functions to a DataFrame in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Intermediate arrays are roughly a dozen times the batch size and should fit in the CPU cache.
BLOCK_BYTES = 2**19

# The input row index for each output row, followed by the new columns.
DerivedRows = tuple[Sequence[int], Sequence[Any]]


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def text_key(column: str) -> Column:
    """Return a 16-byte MD5 hash. Unlike an ID, it is never null and depends only on the text."""
    return F.unhex(F.md5(F.coalesce(F.col(column).cast("string"), F.lit(""))))


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Recursively halve batches until each fits in `BLOCK_BYTES` or contains a single row."""
    for batch in batches:
        if batch.num_rows > 1 and batch.nbytes > BLOCK_BYTES:
            midpoint = batch.num_rows // 2
            yield from split_batches([batch.slice(0, midpoint), batch.slice(midpoint)])
        elif batch.num_rows:
            yield batch


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence[Any]]],
    fields: str | StructType,
) -> DataFrame:
    """Apply `func` to each partition's batches. It must yield column lists matching `fields`."""
    schema = (
        StructType.fromDDL(fields) if isinstance(fields, str) else fields.toNullable()
    )
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(split_batches(batches)):
            if len(columns) and len(columns[0]):
                yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_column(
    df: DataFrame, column: str, func: Callable[[pa.Array], DerivedRows], fields: str
) -> DataFrame:
    """Replace `column` with the `fields` computed by applying `func` to each batch of its values.

    An input row can produce any number of output rows; its other columns are copied to each.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            row_indices, new_columns = func(batch[column])
            passthrough = batch.drop_columns(column).columns
            yield [
                *(
                    values.take(pa.array(row_indices, pa.int64()))
                    for values in passthrough
                ),
                *new_columns,
            ]

    schema = StructType([*df.drop(column).schema, *StructType.fromDDL(fields)])
    return map_partitions(df, process_batches, schema)


def flat_map_values(
    df: DataFrame, column: str, func: Callable[[Any], Iterable[tuple]], fields: str
) -> DataFrame:
    """Like `map_column`, but `func` takes a single value and yields its output rows."""

    def flat_map_batch(values: pa.Array) -> DerivedRows:
        results = [list(func(value)) for value in values.to_pylist()]
        row_indices = np.repeat(np.arange(len(results)), list(map(len, results)))
        return row_indices, list(
            zip(*(row for rows in results for row in rows), strict=True)
        )

    return map_column(df, column, flat_map_batch, fields)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the UTF-8 bytes and their offsets. `texts` must have no nulls."""
    texts = texts.cast(pa.large_string())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
