"""Detect license names and notices by diagonal voting, using only built-in Spark functions.

Each word n-gram in a document is joined to the template n-grams on its hash. A hit votes for its diagonal: the
document position minus the template position. An exact copy puts all its votes on one diagonal, while an inserted
or deleted word shifts later votes to an adjacent one, so nearby diagonals are merged. Each candidate span is then
verified by how much of the template it matches in order. Only hits are shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coachyard.llm.columns import (
    ALPHANUMERIC_WORD_PATTERN,
    document_key,
    lowercase_words,
    neighbours_at,
    explode_with_neighbours,
)
from coachyard.llm.license_templates import TEMPLATES, LicenseTemplate
from coachyard.llm.scratch import store

MIN_SCORE = 0.6
MAX_SHIFT = 5

# Templates shorter than NOTICE_WORDS are license names, which are looked up by bigram and must match exactly.
NOTICE_WORDS = 8
_NAME_GRAM, _NOTICE_GRAM = 2, 4
_MAX_BROADCAST_WORDS = 200_000


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = MIN_SCORE,
    max_shift: int = MAX_SHIFT,
) -> DataFrame:
    """Return each input row's `doc_id`, `n_words` and license `findings`, sorted by position.

    A finding has word positions `start` and `end` (zero-based, end exclusive), a `template` index into `templates`,
    a `label` and a `score`: the matched word count divided by the greater of the template and span lengths. Notices
    must reach `min_score`, and each edit may insert or delete up to `max_shift` words. Findings may overlap.

    Words are alphanumeric tokens with A-Z lowercased. Null and empty texts have no words, duplicate rows get
    identical results, and other columns are ignored.
    """
    words = docs.select(
        document_key().alias("doc"), lowercase_words("text").alias("words")
    )
    ngrams = _explode_ngrams(words.withColumn("n_words", F.size("words").cast("long")))
    # Join on the hash and compare words to rule out collisions. Keep each document's first row so that
    # documents without hits still appear in the output.
    is_hit = (F.col("gram_hash") == F.col("template_hash")) & (
        _ngram_words() == F.col("template_gram")
    )
    is_first = (F.coalesce("position", F.lit(0)) == 0) & (
        F.col("gram_size") == _NAME_GRAM
    )
    hits = ngrams.join(
        _build_template_ngrams(docs.sparkSession, templates), is_hit, "left"
    ).withColumn("is_first", is_first)
    hits = hits.filter(F.col("is_first") | F.isnotnull("places"))
    hits = store(
        hits.select("doc", "n_words", "is_first", "position", "gram_size", "places")
    )

    votes = hits.select("doc", "position", "gram_size", F.inline("places"))
    spans = _verify_bands(_merge_diagonals(votes, max_shift), min_score)
    label = F.lit([template.label for template in templates])[F.col("template")]
    finding = F.struct("start", "end", "template", label.alias("label"), "score")
    findings = store(
        spans.groupBy("doc").agg(
            F.sort_array(F.collect_list(finding)).alias("findings")
        )
    )
    rows = (
        hits.filter("is_first").select("doc", "n_words").join(findings, "doc", "left")
    )
    return rows.select(
        "doc.doc_id", "n_words", F.coalesce("findings", F.array()).alias("findings")
    )


def _explode_ngrams(rows: DataFrame) -> DataFrame:
    """Explode `words` into one `gram_hash` per `position` and `gram_size`. Rows without words get a null position."""
    rows = rows.select(
        "*", explode_with_neighbours(F.col("words"), 0, _NOTICE_GRAM - 1)
    ).drop("words")
    rows = rows.withColumn("gram_size", F.explode(F.lit([_NAME_GRAM, _NOTICE_GRAM])))
    name_hash, notice_hash = (
        F.xxhash64(*(f"near.{offset}" for offset in range(size)))
        for size in (_NAME_GRAM, _NOTICE_GRAM)
    )
    return rows.withColumn(
        "gram_hash",
        F.when(F.col("gram_size") == _NAME_GRAM, name_hash).otherwise(notice_hash),
    )


def _ngram_words() -> Column:
    return F.slice(neighbours_at(range(_NOTICE_GRAM)), 1, F.col("gram_size"))


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Build an inverted index from each distinct template n-gram to its occurrences (`places`)."""
    word_counts = [
        len(re.findall(ALPHANUMERIC_WORD_PATTERN, template.text.lower()))
        for template in templates
    ]
    if min(word_counts, default=0) < _NAME_GRAM:
        raise ValueError(
            f"Give at least one template, each of at least {_NAME_GRAM} words"
        )
    texts = F.posexplode(F.lit([template.text for template in templates])).alias(
        "template", "text"
    )
    words = (
        spark.range(1, numPartitions=1)
        .select(texts)
        .select("template", lowercase_words("text").alias("words"))
    )
    ngrams = _explode_ngrams(words.withColumn("length", F.size("words")))
    ngram_size = F.when(F.col("length") < NOTICE_WORDS, _NAME_GRAM).otherwise(
        _NOTICE_GRAM
    )
    ngrams = ngrams.filter(
        (F.col("gram_size") == ngram_size)
        & (F.col("position") + ngram_size <= F.col("length"))
    )
    occurrences = F.collect_list(
        F.struct("template", "length", F.col("position").alias("offset"))
    ).alias("places")
    index = ngrams.groupBy(
        F.col("gram_hash").alias("template_hash"), _ngram_words().alias("template_gram")
    ).agg(occurrences)
    return (
        F.broadcast(index) if sum(word_counts) <= _MAX_BROADCAST_WORDS else store(index)
    )


def _merge_diagonals(votes: DataFrame, max_shift: int) -> DataFrame:
    """Merge nearby diagonals into bands and collect each band's `votes`, sorted by position."""
    group_keys = ["doc", "template", "length", "gram_size"]
    diagonals = votes.groupBy(
        *group_keys, (F.col("position") - F.col("offset")).alias("diagonal")
    ).agg(F.collect_set(F.struct("position", "offset")).alias("votes"))
    diagonal_window = Window.partitionBy("doc", "template").orderBy("diagonal")
    within_max_shift = (
        F.col("diagonal") - F.lag("diagonal").over(diagonal_window) <= max_shift
    )
    diagonals = diagonals.withColumn(
        "opens",
        F.when(within_max_shift & (F.col("length") >= NOTICE_WORDS), 0).otherwise(1),
    )
    bands = diagonals.withColumn("band", F.sum("opens").over(diagonal_window)).groupBy(
        *group_keys, "band"
    )
    return bands.agg(F.sort_array(F.flatten(F.collect_list("votes"))).alias("votes"))


def _verify_bands(bands: DataFrame, min_score: float) -> DataFrame:
    """Add `start`, `end` and `score` to each band and filter by score. Votes out of template order are ignored."""

    def accumulate_vote(acc: Column, vote: Column) -> Column:
        new_words = F.least(
            vote["position"] - acc["position"],
            vote["offset"] - acc["offset"],
            F.col("gram_size"),
        )
        return F.when(
            new_words > 0, vote.withField("matched", acc["matched"] + new_words)
        ).otherwise(acc)

    first_vote = F.col("votes")[0]
    spans = bands.withColumn(
        "last",
        F.aggregate(
            "votes",
            first_vote.withField("matched", F.col("gram_size")),
            accumulate_vote,
        ),
    )
    spans = spans.withColumns(
        {
            "start": first_vote["position"],
            "end": F.col("last.position") + F.col("gram_size"),
        }
    )
    spans = spans.withColumn(
        "score",
        F.col("last.matched") / F.greatest("length", F.col("end") - F.col("start")),
    )
    return spans.filter(
        F.col("score")
        >= F.when(F.col("length") < NOTICE_WORDS, 1.0).otherwise(min_score)
    )
