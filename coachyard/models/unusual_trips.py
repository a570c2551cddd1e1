"""Anomaly scoring and ranking of trips, to prioritize outliers for review."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachyard.functions.times import arrival_hour, duration_minutes
from coachyard.operators.quantiles import exact_percentiles
from coachyard.operators.ranking import with_rank
from coachyard.schema import ROUTE, SERVICE
from coachyard.session import run_concurrently
from coachyard.sources.scratch import materialize

# Each feature maps to (column, grouping columns). Categorical features are scored by frequency within the
# group, and numeric features by distance from the group median.
CATEGORICAL_FEATURES = {
    "route": ("terminal_id", ("origin_city_id",)),
    "company": ("company_id", ROUTE),
    "vehicle_class": ("vehicle_class_id", SERVICE),
    "hour": ("arrival_hour", ROUTE),
}
NUMERIC_FEATURES = {
    "duration": ("duration_minutes", ROUTE),
    "passengers": ("passengers", ("terminal_id", "vehicle_class_id")),
}

# Minimum group size needed to estimate a baseline for a numeric feature.
MIN_TRIPS = 8


def rank_unusual_trips(trips: DataFrame) -> DataFrame:
    """Return every trip with its anomaly `score`, 1-based `unusual_rank` and top-scoring feature, `main_reason`.

    The score is the sum of per-feature negative log-likelihoods, each near 0 for a typical value. Baselines
    use frequencies and quartiles, which are robust to the outliers themselves. Trips with equal scores
    share a rank.
    """
    trips = trips.select(
        "trip_id",
        *SERVICE,
        "vehicle_class_id",
        arrival_hour(),
        duration_minutes(),
        "passengers",
    )
    joint_counts = materialize(
        trips.groupBy(*SERVICE, "vehicle_class_id", "arrival_hour").count()
    )

    def fit_baseline(feature: str) -> DataFrame:
        if feature in CATEGORICAL_FEATURES:
            return materialize(
                _rarity_scores(joint_counts, feature, *CATEGORICAL_FEATURES[feature])
            )
        return materialize(_robust_stats(trips, feature, *NUMERIC_FEATURES[feature]))

    features = [*CATEGORICAL_FEATURES, *NUMERIC_FEATURES]
    scored = trips
    for baseline in run_concurrently(trips.sparkSession, fit_baseline, features):
        scored = scored.join(
            baseline,
            [column for column in baseline.columns if column in trips.columns],
            "left",
        )
    for feature, (column, _) in NUMERIC_FEATURES.items():
        # Use a heavy-tailed Student's t (8 degrees of freedom) so one extreme value does not dominate the score.
        z_score = f"({column} - {feature}_middle) / {feature}_spread"
        scored = scored.withColumn(
            f"{feature}_surprise",
            F.expr(f"coalesce(4.5D * log1p(pow({z_score}, 2) / 8), 0)"),
        )

    reasons = ", ".join(
        f"struct({feature}_surprise AS surprise, '{feature}' AS aspect)"
        for feature in features
    )
    scored = scored.selectExpr(
        *trips.columns,
        f"round({' + '.join(f'{feature}_surprise' for feature in features)}, 3) AS score",
        f"greatest({reasons}).aspect AS main_reason",
    )
    return with_rank(materialize(scored), "score").selectExpr(
        *scored.columns, "rank AS unusual_rank"
    )


def _rarity_scores(
    joint_counts: DataFrame, feature: str, column: str, keys: Sequence[str]
) -> DataFrame:
    """Score each value by the log ratio of its group's highest frequency to its own frequency."""
    counts = joint_counts.groupBy(*keys, column).agg(F.sum("count").alias("count"))
    max_counts = materialize(counts.groupBy(*keys).agg(F.max("count").alias("most")))
    return counts.join(max_counts, list(keys)).selectExpr(
        *keys, column, f"ln(most / count) AS {feature}_surprise"
    )


def _robust_stats(
    trips: DataFrame, feature: str, column: str, keys: Sequence[str]
) -> DataFrame:
    """Return each group's median and IQR-based standard deviation estimate, the latter floored at 1."""
    quartiles = exact_percentiles(
        trips, keys, column, {"low": 25, "middle": 50, "high": 75}
    )
    return quartiles.filter(f"row_count >= {MIN_TRIPS}").selectExpr(
        *keys,
        f"double(middle) AS {feature}_middle",
        f"greatest((double(high) - low) / 1.349D, 1) AS {feature}_spread",
    )
