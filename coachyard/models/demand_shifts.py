"""Change point detection for sustained shifts in route demand.

Daily trips per route are modelled as Poisson counts with mean level * seasonal factor * weekday factor. The
seasonal factor measures network-wide demand on each day, capturing growth and holidays. The weekday factor is
the route's own day-of-week effect. Change points are detected by binary segmentation across all routes at once.
Each route has one row per calendar day, so window partitions stay small regardless of trip volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coachyard.functions.times import arrival_date
from coachyard.operators.frames import union_all
from coachyard.schema import ROUTE
from coachyard.sources.scratch import materialize, materialize_with

# High-volume routes get roughly equal weight in the seasonal factor, so a shift at one hub is not mistaken for
# a network-wide change. A route with this many trips gets half weight.
HALF_WEIGHT_TRIPS = 100
# Pseudocount, in trips, that shrinks a route's weekday factor towards 1.
WEEKDAY_PRIOR_TRIPS = 50
# A gap between two days with service counts as a closure if at least this many trips were expected in it.
CLOSURE_TRIPS = 10


def find_demand_shifts(
    trips: DataFrame,
    min_days: int = 7,
    min_ratio: float = 1.25,
    min_evidence: float = 20.0,
) -> DataFrame:
    """Return one row per route and `shift_date`, the first day at the new demand level.

    The level must hold for `min_days` on both sides and change by a factor of at least `min_ratio`, and
    `evidence`, the likelihood-ratio statistic, must reach `min_evidence`. Levels are in trips per average
    network day. `kind` is 'rise', 'fall', 'start' or 'end'. Temporary closures are not reported as shifts.
    """
    series = _with_exposure(_drop_closures(_build_daily_series(trips)))
    series = _adjust_for_overdispersion(series).withColumn(
        "segment", F.min("day").over(Window.partitionBy(*ROUTE))
    )

    # Only segments that were just split are re-evaluated in the next iteration.
    finalized = []
    while True:
        series = _split_segments(series, min_days, min_ratio, min_evidence)
        series, metrics = materialize_with(series, {"cut_days": F.count_if("was_cut")})
        finalized.append(series.filter("NOT was_cut"))
        if not metrics["cut_days"]:
            return _summarize_shifts(union_all(finalized), min_ratio, min_evidence)
        series = series.filter("was_cut").drop("was_cut")


def _build_daily_series(trips: DataFrame) -> DataFrame:
    """Count `trips` per route for every `day` with any network activity, and add that day's `season` factor."""
    counts = trips.groupBy(*ROUTE, F.unix_date(arrival_date()).alias("day")).count()
    normalized_count = F.col("count") / (
        F.sum("count").over(Window.partitionBy(*ROUTE)) + HALF_WEIGHT_TRIPS
    )
    counts = materialize(counts.withColumn("vote", normalized_count))
    metric_exprs = {
        "first": F.min("day"),
        "last": F.max("day"),
        "average": F.avg("votes"),
    }
    days, metrics = materialize_with(
        counts.groupBy("day").agg(F.sum("vote").alias("votes")), metric_exprs
    )
    return (
        counts.select(*ROUTE)
        .distinct()
        .selectExpr(
            "*",
            f"explode(sequence({metrics['first'] or 0}, {metrics['last'] or 0})) AS day",
        )
        .join(days.withColumn("season", F.col("votes") / metrics["average"]), "day")
        .join(counts, [*ROUTE, "day"], "left")
        .selectExpr(*ROUTE, "day", "season", "coalesce(count, 0) AS trips")
    )


def _drop_closures(series: DataFrame) -> DataFrame:
    """Drop temporary closures: runs of zero-trip days too long to be chance, after which service resumes."""
    by_route = Window.partitionBy(*ROUTE)
    by_gap = Window.partitionBy(*ROUTE, "so_far")
    in_service = "so_far > 0 AND (so_far < total OR trips > 0)"
    return (
        series.withColumns(
            {
                "so_far": F.sum("trips").over(by_route.orderBy("day")),
                "total": F.sum("trips").over(by_route),
            }
        )
        .withColumn(
            "rate",
            F.col("total")
            / F.sum(F.expr(f"IF({in_service}, season, 0)")).over(by_route),
        )
        .withColumn(
            "due", F.sum(F.expr("IF(trips = 0, rate * season, 0)")).over(by_gap)
        )
        .filter(f"NOT ({in_service} AND trips = 0 AND due >= {CLOSURE_TRIPS})")
    )


def _with_exposure(series: DataFrame) -> DataFrame:
    """Add `exposure`: the day's expected trips at a level of 1, given the seasonal and weekday factors."""
    by_route = Window.partitionBy(*ROUTE)
    by_weekday = Window.partitionBy(*ROUTE, F.expr("pmod(day, 7)"))
    expected_trips = (
        F.sum("season").over(by_weekday)
        * F.col("total")
        / F.sum("season").over(by_route)
    )
    weekday_factor = (F.sum("trips").over(by_weekday) + WEEKDAY_PRIOR_TRIPS) / (
        expected_trips + WEEKDAY_PRIOR_TRIPS
    )
    return series.select(
        *ROUTE, "day", "trips", (weekday_factor * F.col("season")).alias("exposure")
    )


def _adjust_for_overdispersion(series: DataFrame) -> DataFrame:
    """Divide each route's trips and exposure by its dispersion factor, estimated from day-to-day differences.

    This leaves levels unchanged and reduces the test statistic for noisy routes.
    """
    by_route = Window.partitionBy(*ROUTE)
    level = F.col("trips") / F.col("exposure")
    diffs = series.withColumn(
        "jump", level - F.lag(level).over(by_route.orderBy("day"))
    )
    expected_variance = 2 * F.avg(level / F.col("exposure")).over(by_route)
    dispersion = F.greatest(
        F.avg(F.pow("jump", 2)).over(by_route) / expected_variance, F.lit(1.0)
    )
    return diffs.select(
        *ROUTE,
        "day",
        *((F.col(name) / dispersion).alias(name) for name in ("trips", "exposure")),
    )


def _split_segments(
    series: DataFrame, min_days: int, min_ratio: float, min_evidence: float
) -> DataFrame:
    """Split each segment at its best qualifying change point, if any. Segments are keyed by their first day."""
    by_segment = Window.partitionBy(*ROUTE, "segment")
    preceding = by_segment.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    aggs = {
        "days": F.count("*"),
        "trips": F.sum("trips"),
        "exposure": F.sum("exposure"),
    }
    splits = series.withColumns(
        {f"{name}_before": agg.over(preceding) for name, agg in aggs.items()}
    )
    splits = splits.withColumns(
        {
            f"{name}_after": agg.over(by_segment) - F.col(f"{name}_before")
            for name, agg in aggs.items()
        }
    )
    qualifies = f"least(days_before, days_after) >= {min_days} AND {_is_shift(min_ratio, min_evidence)}"
    best_split = F.max(F.expr(f"IF({qualifies}, struct(evidence, day), NULL)")).over(
        by_segment
    )
    return (
        _score_splits(splits)
        .withColumn("best", best_split)
        .withColumn("segment", F.expr("IF(day >= best.day, best.day, segment)"))
        .select(*series.columns, F.isnotnull("best").alias("was_cut"))
    )


def _summarize_shifts(
    series: DataFrame, min_ratio: float, min_evidence: float
) -> DataFrame:
    """Compare each final segment with the previous one and keep the change points that still meet the thresholds."""
    by_route = Window.partitionBy(*ROUTE).orderBy("segment")
    aggs = {
        "days": F.count("*"),
        "trips": F.sum("trips"),
        "exposure": F.sum("exposure"),
    }
    splits = (
        series.groupBy(*ROUTE, "segment")
        .agg(*(agg.alias(f"{name}_after") for name, agg in aggs.items()))
        .withColumns(
            {f"{name}_before": F.lag(f"{name}_after").over(by_route) for name in aggs}
        )
    )
    return (
        _score_splits(splits)
        .filter(_is_shift(min_ratio, min_evidence))
        .selectExpr(
            *ROUTE,
            "date_from_unix_date(segment) AS shift_date",
            "CASE WHEN trips_before = 0 THEN 'start' WHEN trips_after = 0 THEN 'end' "
            "WHEN level_after > level_before THEN 'rise' ELSE 'fall' END AS kind",
            "level_before",
            "level_after",
            "days_before",
            "days_after",
            "evidence",
        )
    )


def _score_splits(splits: DataFrame) -> DataFrame:
    """Add the levels before and after each split, and `evidence`, the likelihood-ratio statistic against no split."""

    def log_likelihood(trips: str, exposure: str) -> str:
        return f"coalesce(({trips}) * ln(try_divide({trips}, {exposure})), 0)"

    split_ll = f"{log_likelihood('trips_before', 'exposure_before')} + {log_likelihood('trips_after', 'exposure_after')}"
    pooled_ll = log_likelihood(
        "trips_before + trips_after", "exposure_before + exposure_after"
    )
    return splits.selectExpr(
        "*",
        "try_divide(trips_before, exposure_before) AS level_before",
        "try_divide(trips_after, exposure_after) AS level_after",
        f"2 * ({split_ll} - {pooled_ll}) AS evidence",
    )


def _is_shift(min_ratio: float, min_evidence: float) -> str:
    levels = "level_before, level_after"
    return f"evidence >= {min_evidence} AND greatest({levels}) >= {min_ratio} * least({levels}) AND days_before > 0"
