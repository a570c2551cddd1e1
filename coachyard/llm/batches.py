"""Helpers for applying NumPy functions to a DataFrame in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

BATCH_BYTES = 2**20

Columns = Sequence[pa.Array | np.ndarray | list]


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns | Iterator[Columns]],
    schema: StructType | str,
    sized_by: str = "text",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply `func` to each Arrow batch to produce the columns of `schema`.

    A batch holds about `batch_bytes` of the `sized_by` column. Oversized values are never split, so a function
    that produces a large output for one may yield its result in chunks.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)
    column_names = df.columns

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _split_batch(
                batch.rename_columns(column_names), sized_by, batch_bytes
            ):
                result = func(chunk)
                for columns in result if isinstance(result, Iterator) else [result]:
                    yield pa.RecordBatch.from_arrays(list(columns), schema=arrow_schema)

    # Use positional column names, because Spark would parse a dot in a name as nested field access.
    return df.toDF(*map(str, range(len(column_names)))).mapInArrow(
        process_batches, schema
    )


def with_computed_columns(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    added_ddl: str,
    drop: Sequence[str] = (),
    sized_by: str = "text",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Append the columns declared in `added_ddl`, one value per row, replacing any columns of the same name."""
    added_fields = StructType.fromDDL(added_ddl).fields
    excluded_names = {
        name.lower() for name in (*drop, *(field.name for field in added_fields))
    }
    passthrough_indices = [
        index
        for index, name in enumerate(df.columns)
        if name.lower() not in excluded_names
    ]
    schema = StructType(
        [*(df.schema[index] for index in passthrough_indices), *added_fields]
    )

    def append_columns(batch: pa.RecordBatch) -> Columns:
        return [*batch.select(passthrough_indices).columns, *func(batch)]

    return map_batches(df, append_columns, schema, sized_by, batch_bytes)


def build_schema(
    df: DataFrame, column_names: Sequence[str], added_ddl: str
) -> StructType:
    """Build a schema from the given columns of `df`, followed by those declared in `added_ddl`."""
    input_fields = [
        StructField(name, df.schema[name].dataType) for name in column_names
    ]
    return StructType([*input_fields, *StructType.fromDDL(added_ddl).fields])


def select_doc_texts(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text` to avoid name collisions with intermediate columns."""
    return docs.select("doc_id", F.col("text").cast("string").alias("text"))


def build_list_array(
    row_indices: np.ndarray, values: pa.Array | np.ndarray, num_rows: int
) -> pa.ListArray:
    """Group `values` into `num_rows` lists, one per row. The values must already be sorted by row index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(num_rows + 1)).astype(np.int32), values
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate the element-wise pairs of two integer arrays. Values must be in [0, 2^31)."""
    pairs = np.sort((left << 32) | right)
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _split_batch(
    batch: pa.RecordBatch, sized_by: str, batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    sizes = pc.binary_length(batch[sized_by]).fill_null(0).to_numpy().astype(np.int64)
    chunk_ids = (np.cumsum(sizes) - sizes) // batch_bytes
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(sizes)]
    ):
        yield batch.slice(start, end - start)
