"""Exact quantiles for low-cardinality columns, such as whole minutes or passenger counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Return each group's `row_count` and named percentiles, using the nearest rank, ceil(p * n / 100).

    Rows are pre-aggregated into counts per distinct value before the shuffle, so a skewed group only requires
    sorting a small histogram instead of all its rows.
    """
    by_group = Window.partitionBy(*group_cols)
    histogram = (
        df.groupBy(*group_cols, value_col)
        .count()
        .withColumn("reached", F.sum("count").over(by_group.orderBy(value_col)))
        .withColumn("row_count", F.sum("count").over(by_group))
    )
    return histogram.groupBy(*group_cols, "row_count").agg(
        *(
            F.expr(
                f"min({value_col}) FILTER (WHERE reached * 100 >= row_count * {percentile}) AS {name}"
            )
            for name, percentile in percentiles.items()
        )
    )
