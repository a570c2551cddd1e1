"""Stratified sampling with an exact size per stratum."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachyard.operators.ranking import with_position
from coachyard.sources.scratch import materialize

# Oversampling factors tried when pre-filtering candidates. The smallest is enough for large strata.
_MARGINS = (1.05, 1.5, 3, 8)


def sample_per_stratum(
    df: DataFrame, stratum_col: str, key_col: str, inverse_rate: int, seed: int
) -> DataFrame:
    """Sample ceil(n / `inverse_rate`) rows from each stratum of size n, and add each row's sampling `weight`.

    Rows with the lowest hashes of the seed and the unique `key_col` are selected, so the sample does not depend
    on row order or task retries. A counting pass finds a hash threshold that retains enough rows per stratum,
    so only those candidates are shuffled and ranked.
    """
    df = df.withColumn("lot", F.xxhash64(F.lit(seed), key_col) / 2.0**64 + 0.5)
    sample_size = f"(count(*) + {inverse_rate - 1}) DIV {inverse_rate}"
    thresholds = (f"{factor / inverse_rate}D" for factor in _MARGINS)
    cases = " ".join(
        f"WHEN count_if(lot <= {threshold}) >= {sample_size} THEN {threshold}"
        for threshold in thresholds
    )
    strata = df.groupBy(stratum_col).agg(
        F.expr(f"{sample_size} AS quota"),
        F.expr(f"count(*) / ({sample_size}) AS weight"),
        F.expr(f"CASE {cases} ELSE 1D END AS bar"),
    )
    candidates = df.join(materialize(strata), stratum_col).filter("lot <= bar")
    sampled = with_position(candidates, [stratum_col], ["lot", key_col]).filter(
        "position <= quota"
    )
    return sampled.drop("lot", "quota", "bar", "position")
