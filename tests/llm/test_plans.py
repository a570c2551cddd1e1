from __future__ import annotations

import html
import re

import duckdb
import pytest

from coachyard.llm import plans, sql
from tests.support import sort_nulls_first, collect_sorted_rows


@pytest.mark.parametrize(
    ("plan", "statement"),
    [
        (plans.benchmark_overlap, sql.BENCHMARK_OVERLAP),
        (plans.repeated_lines, sql.REPEATED_LINES),
        (plans.repeated_passages, sql.REPEATED_PASSAGES),
        (plans.near_duplicates, sql.NEAR_DUPLICATES),
        (plans.nearest_vectors, sql.NEAREST_VECTORS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_plan_matches_reference_sql(spark_at_scale, data_dir, plan, statement):
    input_dir = data_dir / "sf0.01"
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark", "embeddings"):
            conn.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{input_dir}/{table}.parquet'"
            )
        expected = conn.sql(statement)
        result_df = plan(spark_at_scale, str(input_dir))
        assert result_df.columns == expected.columns
        assert collect_sorted_rows(result_df) == sort_nulls_first(expected.fetchall())


def test_extracts_article_text_from_sample_pages(spark, data_dir):
    expected = []
    pages = duckdb.sql(
        f"SELECT page_id, url, html FROM '{data_dir}/sf0.1/pages.parquet'"
    )
    for page_id, url, markup in pages.fetchall():
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_rows(
        plans.page_texts(spark, str(data_dir / "sf0.1"))
    ) == sort_nulls_first(expected)
