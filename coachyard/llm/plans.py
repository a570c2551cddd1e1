"""Reports that run the corpus operators with production settings on a folder of `<table>.parquet` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coachyard.llm import toxicity
from coachyard.llm.batches import select_doc_texts
from coachyard.llm.columns import total_span_length
from coachyard.llm.decontamination import find_contamination
from coachyard.llm.html_extraction import extract_main_text
from coachyard.llm.jaccard_join import find_near_duplicate_groups
from coachyard.llm.license_templates import FAMILY_NAMES, TEMPLATES
from coachyard.llm.licenses import scan_licenses
from coachyard.llm.line_dedup import remove_repeated_lines
from coachyard.llm.mixing import plan_mix
from coachyard.llm.substring_dedup import remove_repeated_passages
from coachyard.llm.vector_search import top_inner_products
from coachyard.sources.files import escape_glob

SOURCE_WEIGHTS = (1, 2, 3)
QUERY_STRIDE = 100
VECTOR_SCALE = 1024


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{folder}/{name}.parquet"))


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the folder's labels, holding out a third for evaluation."""
    train_labels = read_table(spark, folder, "labels").filter(~_is_held_out())
    return toxicity.train_toxicity(read_table(spark, folder, "documents"), train_labels)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, with a digest of the matched item ids."""
    contamination = find_contamination(
        _texts(spark, folder), read_table(spark, folder, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        total_span_length("spans").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(
            _join_sorted_distinct(F.col("item_ids").cast("array<string>")), 256
        ).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many lines keep-first deduplication removes per document, with a digest of the remaining text."""
    deduplicated = remove_repeated_lines(_texts(spark, folder))
    return deduplicated.select(
        "doc_id",
        "n_lines",
        "n_removed",
        F.size("removed_runs").cast("long").alias("n_runs"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words passage deduplication removes per document, with a digest of the remaining words."""
    deduplicated = remove_repeated_passages(_texts(spark, folder))
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to its near-duplicate group."""
    return find_near_duplicate_groups(_texts(spark, folder))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's toxicity score, its offending sentence count and whether its label was held out."""
    scored = toxicity.score_toxicity(
        _texts(spark, folder), toxicity_model(spark, folder)
    )
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        F.size("offending").cast("long").alias("n_offending"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 10 inner-product neighbors of every 100th embedding, with components quantized to integers."""

    def quantize(component: Column) -> Column:
        return F.when(
            F.abs(component) < float("inf"),
            F.floor(component.cast("double") * VECTOR_SCALE),
        )

    quantized = F.transform("embedding", quantize)
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", quantized.alias("embedding")
    )
    return top_inner_products(
        vectors, vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words each document contributes to a corpus-sized mix, with round-robin source weights."""
    plan = plan_mix(read_table(spark, folder, "documents"), SOURCE_WEIGHTS)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Report the licenses each document cites and where it mentions one of the four main license families."""
    scanned = scan_licenses(_texts(spark, folder))
    family_indices = [TEMPLATES.index(name) for name in FAMILY_NAMES]
    scanned = scanned.withColumn(
        "base",
        F.filter("findings", lambda finding: finding["template"].isin(family_indices)),
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").cast("long").alias("first_word"),
        F.array_max("base.start").cast("long").alias("last_word"),
        _join_sorted_distinct(F.col("base.label")).alias("base_labels"),
        _join_sorted_distinct(F.col("findings.label")).alias("labels"),
        F.coalesce(F.array_max("findings.score"), F.lit(0.0)).alias("score"),
    )


def _texts(spark: SparkSession, folder: str) -> DataFrame:
    return select_doc_texts(read_table(spark, folder, "documents"))


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _join_sorted_distinct(strings: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(strings)), ",")
