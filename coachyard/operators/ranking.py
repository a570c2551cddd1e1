"""Row numbers, ranks and running totals that avoid processing an entire group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coachyard.sources.scratch import materialize

type Order = Sequence[Column | str]


def with_position(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    value_col: str | None = None,
) -> DataFrame:
    """Add `position`, the 1-based row number within each group, or across all rows if `group_cols` is empty.

    If `value_col` is given, also add its `running_total` (including the current row) and its `group_total`.
    Group keys must not be null.

    A plain window would sort each group in one task. Instead, rows are range-partitioned, numbered within each
    partition, and offset by the totals of the preceding partitions.
    """
    numbered = _with_sliced_running_total(
        df, group_cols, order_by, F.col(value_col) if value_col else F.lit(0)
    )
    return numbered.select(
        *df.columns,
        "position",
        *(["running_total", "group_total"] if value_col else []),
    )


def with_rank(df: DataFrame, value_col: str) -> DataFrame:
    """Add `rank`: 1 plus the number of rows with a greater `value_col`, which must not be null.

    Only the distinct values and their counts are sorted. The ranks are then joined back to the rows.
    """
    value_counts = with_position(
        df.groupBy(value_col).count(), [], [F.desc(value_col)], "count"
    )
    return df.join(
        materialize(
            value_counts.selectExpr(value_col, "running_total - count + 1 AS rank")
        ),
        value_col,
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, n: int
) -> DataFrame:
    """Return the first `n` rows of each group with their `position`.

    Spark applies the limit in every task before the shuffle, so skewed groups are reduced on the map side.
    """
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("position", position).filter(f"position <= {n}")


def _with_running_total(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, value: Column
) -> DataFrame:
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.withColumns(
        {
            "position": F.count("*").over(window),
            "running_total": F.sum(value).over(window),
        }
    )


def _with_sliced_running_total(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, value: Column
) -> DataFrame:
    # Range boundaries are sampled, so materialize the partition ids to keep them consistent across both reads.
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "slice", F.spark_partition_id()
        )
    )
    slice_cols = [*group_cols, "slice"]
    by_group = Window.partitionBy(*group_cols)
    preceding = by_group.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        partitioned.groupBy(*slice_cols)
        .agg(F.count("*").alias("slice_rows"), F.sum(value).alias("slice_total"))
        .select(
            *slice_cols,
            F.sum("slice_rows").over(preceding).alias("rows_before"),
            F.sum("slice_total").over(preceding).alias("total_before"),
            F.sum("slice_total").over(by_group).alias("group_total"),
        )
    )
    adjusted = {
        "position": F.expr("position + coalesce(rows_before, 0)"),
        "running_total": F.expr("running_total + coalesce(total_before, 0)"),
    }
    return (
        _with_running_total(partitioned, slice_cols, order_by, value)
        .join(offsets, slice_cols)
        .withColumns(adjusted)
    )
