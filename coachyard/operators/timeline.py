"""Time-based window operations, partitioned into time blocks to spread skewed keys across tasks."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coachyard.functions.times import DAY, HOUR, ntz_epoch_seconds
from coachyard.operators.frames import explode_rows

INTERVALS_PER_TASK = 500_000


def in_overlapping_blocks(
    rows: DataFrame, time_col: str, block_size: int, lookback: int, lookahead: int
) -> DataFrame:
    """Prepare rows for a range window from `lookback` seconds before to `lookahead` seconds after each row.

    Time is split into blocks of `block_size` seconds, and each row is replicated to every `block` that needs it.
    A window partitioned by `block` and ordered by `second` is then exact for rows where `at_home` is true;
    the caller must drop the other replicas afterwards.
    """
    blocks = f"sequence(floor((second - {lookahead}) / {block_size}), floor((second + {lookback}) / {block_size}))"
    return (
        rows.withColumn("second", ntz_epoch_seconds(time_col))
        .selectExpr("*", f"explode({blocks}) AS block")
        .selectExpr("*", f"block = floor(second / {block_size}) AS at_home")
    )


def peak_overlap(
    intervals: DataFrame, group_cols: Sequence[str], start: str, end: str
) -> DataFrame:
    """Return each group's maximum concurrent intervals (`peak`), its first timestamp, and total interval duration.

    Intervals are half-open: [start, end). A sweep line processes each day independently, starting from zero,
    and each daily peak is then offset by the intervals still open from earlier days.

    Timestamps may be nearly unique, so a task aggregating by timestamp may hold its entire input in memory.
    The intervals are therefore counted first to choose the number of partitions for each stage.
    """
    num_tasks = max(
        ceil(intervals.count() / INTERVALS_PER_TASK),
        intervals.sparkSession.sparkContext.defaultParallelism,
    )
    events = explode_rows(
        {"moment": F.col(column), "step": F.lit(delta)}
        for column, delta in ((start, 1), (end, -1))
    )
    # `origin` salts hot timestamps across tasks. The range frame gives a timestamp's partial sums the same `level`.
    salted_keys = [*group_cols, "moment", "origin"]
    deltas = (
        intervals.select(*group_cols, events)
        .withColumn("origin", F.spark_partition_id())
        .repartition(num_tasks, *salted_keys)
        .groupBy(*salted_keys)
        .agg(F.sum("step").alias("step"))
    )
    daily_stats = (
        deltas.withColumn("second", ntz_epoch_seconds("moment"))
        .withColumn("day", F.expr(f"floor(second / {DAY})"))
        .repartition(num_tasks, *group_cols, "day")
        .withColumn(
            "level",
            F.sum("step").over(
                Window.partitionBy(*group_cols, "day").orderBy("second")
            ),
        )
        .groupBy(*group_cols, "day")
        .agg(
            F.expr("min(struct(-level AS depth, moment)) AS top"),
            F.expr("sum(step) AS net"),
            F.expr(f"-sum(step * (second - day * {DAY})) AS seconds"),
        )
    )
    return (
        daily_stats.repartition(num_tasks, *group_cols)
        .withColumn(
            "carried",
            F.sum("net").over(Window.partitionBy(*group_cols).orderBy("day"))
            - F.col("net"),
        )
        .groupBy(*group_cols)
        .agg(
            F.expr(
                "min(struct(top.depth - carried AS depth, top.moment AS moment)) AS top"
            ),
            F.expr(f"sum(seconds) - sum(net * day) * {DAY} AS total_seconds"),
        )
        .selectExpr(
            *group_cols,
            "-top.depth AS peak",
            "top.moment AS first_reached_at",
            "total_seconds",
        )
    )


def with_preceding_max(
    rows: DataFrame, group_col: str, time_col: str, value_col: str
) -> DataFrame:
    """Add `earlier_maximum`, the maximum over the group's preceding rows. Requires one row per group and time."""
    rows = rows.withColumn("block", F.floor(ntz_epoch_seconds(time_col) / HOUR))
    block_window = (
        Window.partitionBy(group_col, "block")
        .orderBy(time_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    group_window = (
        Window.partitionBy(group_col)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_maxima = (
        rows.groupBy(group_col, "block")
        .agg(F.max(value_col).alias(value_col))
        .select(
            group_col, "block", F.max(value_col).over(group_window).alias("carried")
        )
    )
    return (
        rows.join(preceding_maxima, [group_col, "block"])
        .withColumn(
            "earlier_maximum",
            F.greatest("carried", F.max(value_col).over(block_window)),
        )
        .drop("block", "carried")
    )


def merge_intervals(
    intervals: DataFrame,
    group_cols: Sequence[str],
    start: str,
    end: str,
    max_gap: int,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Merge each group's intervals that are at most `max_gap` seconds apart, summing `sum_cols`.

    Intervals that start in the same slot of `max_gap` seconds always merge. Pre-aggregating them limits
    the window's input to one row per slot, however skewed the group is.
    """
    aggs = [
        F.min(start).alias(start),
        F.max(end).alias(end),
        *(F.sum(name).alias(name) for name in sum_cols),
    ]
    slots = intervals.groupBy(
        *group_cols, F.floor(ntz_epoch_seconds(start) / max(max_gap, 1)).alias("slot")
    ).agg(*aggs)
    window = Window.partitionBy(*group_cols).orderBy("slot")
    merge_cutoff = (
        F.max(ntz_epoch_seconds(end)).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        + max_gap
    )
    return (
        slots.withColumn("is_break", ntz_epoch_seconds(start) > merge_cutoff)
        .withColumn("span", F.count_if("is_break").over(window))
        .groupBy(*group_cols, "span")
        .agg(*aggs)
        .drop("span")
    )
