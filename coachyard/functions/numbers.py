"""Exact rounding helpers and aggregates shared across reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE_INTEGER = "decimal(30,0)"


def rounded_quotient(dividend: Column, divisor: Column) -> Column:
    """Divide two integers, rounding half away from zero. Return null if the divisor is 0.

    Floating-point division would round some exact halves incorrectly. Instead, the quotient is truncated, then
    adjusted by one away from zero if the remainder is at least half the divisor in magnitude.
    """
    divisor = F.nullifzero(divisor)
    return F.call_function("div", dividend, divisor) + F.call_function(
        "div", dividend % divisor * 2, divisor
    )


def rounded_percent(part: str, total: str) -> Column:
    """Return the percentage rounded exactly to two decimals (23 of 160 is 14.38), or null if `total` is 0."""
    return (
        rounded_quotient(F.col(part).cast(_WIDE_INTEGER) * 10_000, F.col(total)) / 100.0
    )


def percent(part: str, total: str) -> Column:
    """Return `part` as an unrounded percentage of `total`, or null if `total` is 0."""
    return F.try_divide(F.col(part) * 100.0, total)


def sum_if(condition: Column, column: str) -> Column:
    """Sum `column` over the rows matching `condition`, counting other rows as 0."""
    return F.sum(F.when(condition, F.col(column)).otherwise(0))


def traffic_aggregates() -> list[Column]:
    """Return aggregate expressions for total trips and total passengers."""
    return [
        F.count("*").alias("total_trips"),
        F.sum("passengers").alias("total_passengers"),
    ]


def traffic_rollup_aggregates() -> list[Column]:
    """Return aggregate expressions that roll up the totals from `traffic_aggregates`."""
    return [
        F.sum(column).alias(column) for column in ("total_trips", "total_passengers")
    ]
