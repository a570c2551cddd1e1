"""A five-stage pipeline that builds a training mix from raw documents.

`sf_dir` is a directory containing the `documents`, `labels` and `benchmark` tables. Each stage reads the previous
stage's full output from Parquet. All stages but the last preserve their input columns, regardless of name. Empty
input produces empty output. Null and empty texts pass the four filters and contribute nothing to the mix.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachyard.llm.decontamination import decontaminate
from coachyard.llm.jaccard_join import drop_near_duplicates
from coachyard.llm.line_dedup import remove_repeated_lines
from coachyard.llm.mixing import mix_sources
from coachyard.llm.plans import SOURCE_WEIGHTS, read_table, toxicity_model
from coachyard.llm.scratch import materialize_result
from coachyard.llm.toxicity import drop_toxic
from coachyard.session import build_session


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on `labels`. Duplicate rows are kept or dropped together."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def without_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping first occurrences, then update `n_chars` and drop documents that became blank."""
    cleaned = remove_repeated_lines(
        docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("row"))
    )
    is_unchanged = F.col("n_removed") == 0
    updates = {
        "text": F.col("text"),
        "n_chars": F.when(is_unchanged, F.col("row.n_chars")).otherwise(
            F.length("text")
        ),
    }
    filtered = cleaned.filter(is_unchanged | F.col("text").rlike(r"\S"))
    return filtered.select(
        *(updates.get(name, F.col("row")[name]).alias(name) for name in docs.columns)
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each cluster of exact or near duplicates. Duplicate rows collapse to one."""
    return drop_near_duplicates(docs)


def without_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with text from `benchmark`. Duplicate rows are kept or dropped together."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights. `copy` indexes each document's copies."""
    return mix_sources(docs, SOURCE_WEIGHTS)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line_dedup", without_repeated_lines),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_quotes),
    ("mixing", mixed_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Write the training mix of a folder's documents as Parquet."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "folder", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the result")
    options = parser.parse_args(arguments)
    run(build_session(), options.folder).write.parquet(options.output)


if __name__ == "__main__":
    main()
