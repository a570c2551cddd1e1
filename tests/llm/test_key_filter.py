from __future__ import annotations

import pytest

from coachyard.llm import key_filter
from tests.support import collect_sorted_rows


@pytest.mark.parametrize(
    ("filter_words", "most_candidates"), [(2**20, 210), (16, 500), (2, 2000)]
)
def test_join_is_exact_regardless_of_filter_saturation(
    spark_at_scale, monkeypatch, filter_words, most_candidates
):
    monkeypatch.setattr(key_filter, "FILTER_WORDS", filter_words)
    left_df = spark_at_scale.range(2000).selectExpr(
        "struct(nullif(id, 0) AS id) AS key", "id"
    )
    right_df = left_df.filter("id % 10 = 0").selectExpr("key", "-id AS partner")
    joined_df = key_filter.sparse_left_join(left_df, right_df, "key")
    assert collect_sorted_rows(joined_df, "id", "partner") == [
        (id_, None if id_ % 10 else -id_) for id_ in range(2000)
    ]
    assert (
        key_filter.split_by_keys(left_df, right_df, "key")[0].count() <= most_candidates
    )
