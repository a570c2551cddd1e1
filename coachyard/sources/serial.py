"""Assign consecutive surrogate keys to new rows without shuffling them into a single partition."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachyard.sources.scratch import materialize

# monotonically_increasing_id() stores a per-partition counter in this many low bits, and the partition id above them.
_COUNTER_BITS = 33


def with_new_ids(df: DataFrame, key: str, last_id: int) -> DataFrame:
    """Assign ids `last_id + 1` through `last_id + n` to the n rows whose `key` is null or missing.

    New rows are numbered within each partition, then materialized so that retries cannot change the numbers.
    Per-partition counts give each partition's starting offset, so the ids follow the order of sorted input.
    """
    df = df if key in df.columns else df.withColumn(key, F.lit(None).cast("bigint"))
    indexed = materialize(
        df.withColumn("_draw", F.when(F.isnull(key), F.monotonically_increasing_id()))
    )
    partition_id = F.shiftright("_draw", _COUNTER_BITS).cast("int")
    counts = dict(
        indexed.filter("_draw IS NOT NULL").groupBy(partition_id).count().collect()
    )
    offsets = accumulate(
        (counts.get(i, 0) for i in range(max(counts, default=0))), initial=last_id + 1
    )
    offset = F.expr(f"array({', '.join(f'{start}L' for start in offsets)})")[
        partition_id
    ]
    return indexed.withColumn(
        key, F.coalesce(key, offset + F.col("_draw") % 2**_COUNTER_BITS)
    ).drop("_draw")
