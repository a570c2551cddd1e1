"""Helpers for combining, reshaping and splitting DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def explode_rows(rows: Iterable[Mapping[str, Column]]) -> Column:
    """Return a generator column that emits one row per mapping of column names to values."""
    structs = (
        F.struct(*(value.alias(name) for name, value in row.items())) for row in rows
    )
    return F.inline(F.array(*structs))


def collect_distinct_days(df: DataFrame, *columns: Column | str) -> list[date]:
    """Collect the sorted distinct dates in date or timestamp columns. The date range bounds the result size."""
    days = df.select(
        F.explode(F.array(*(F.to_date(column) for column in columns))).alias("day")
    )
    return sorted(row.day for row in days.dropna().distinct().collect())


def split_by_range(df: DataFrame, column: Column, num_splits: int) -> list[DataFrame]:
    """Split `df` into at most `num_splits` similarly sized, ascending ranges of a non-null numeric or time column.

    Rows with equal values stay in the same range. An empty input returns an empty list.
    """
    quantiles = F.percentile_approx(
        column, [(i + 1) / num_splits for i in range(num_splits)], 20 * num_splits
    )
    # Collect the bounds as strings to avoid time zone conversion on the round trip through the driver.
    upper_bounds = df.agg(quantiles.cast("array<string>")).first()[0]
    if not upper_bounds:
        return []
    data_type = df.select(column).schema[0].dataType
    split_points = [
        F.lit(bound).cast(data_type) for bound in dict.fromkeys(upper_bounds)
    ][:-1]
    is_above = [F.lit(True), *(column > point for point in split_points), F.lit(False)]
    return [
        df.filter(above_lower & ~above_upper)
        for above_lower, above_upper in pairwise(is_above)
    ]
