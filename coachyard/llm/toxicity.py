"""Document- and sentence-level toxicity scoring with multiple-instance learning.

Only documents are labelled, but the model scores sentences, and a document is toxic if any of its sentences is.
A clean label therefore applies to every sentence, while a toxic label is attributed to the sentences that least
resemble clean ones. Features are a sentence's words and their prefixes, so other forms of a known word also match.

A sentence ends at a newline, or at `.`, `!` or `?` followed by whitespace. Scores depend only on the text.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachyard.llm.batches import (
    Columns,
    distinct_pairs,
    build_list_array,
    map_batches,
    concat_ranges,
    select_doc_texts,
    with_computed_columns,
)
from coachyard.llm.columns import ALPHANUMERIC_WORD_PATTERN
from coachyard.llm.noisy_or import Bags, fit_noisy_or, hazard, probability
from coachyard.llm.scratch import store
from coachyard.llm.words import Words, mix64
from coachyard.sources.scratch import materialize_with, scratch_scope

THRESHOLD = 0.7
MAX_EXAMPLES = 20_000
MAX_FEATURES = 4096

_STEM_BYTES = (3, 12)
_BATCH_BYTES = 2 * 2**20
_MAX_BROADCAST_LABELS = 1_000_000
# Feature selection thresholds: minimum toxic-to-clean document frequency ratio and minimum G statistic.
_MIN_LIFT, _MIN_EVIDENCE = 3.0, 6.0
# Features that recur within toxic documents rank higher, counting at most this many sentences per document.
_MAX_OCCURRENCES = 3
# L1 penalty for the strongest feature. Other features are penalized in inverse proportion to their evidence.
_PENALTY = 0.03
# One false negative is assumed to cost as much as four false positives.
_CLEAN_CLASS_WEIGHT = 0.25


class ToxicityModel(NamedTuple):
    """Feature hashes in ascending order, and their weights."""

    features: np.ndarray
    weights: np.ndarray


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_features: int = MAX_FEATURES,
) -> ToxicityModel:
    """Train a model on at most `max_examples` labelled documents, sampled by a hash of their id.

    `labels` has `doc_id` and `toxic` (0 or 1) columns. Labels with a null in either, or with no text, are ignored.
    For duplicate ids, any toxic label takes precedence and the lexicographically greatest text is used. Identical
    texts are deduplicated. Unless both classes are present, the model is empty and flags nothing as toxic.

    Spark counts all features in the sample and selects the `max_features` most informative. Only sentences that
    contain a selected feature are collected to the driver for fitting, as lists of feature indices.
    """
    with scratch_scope(docs.sparkSession):
        examples, totals = materialize_with(
            _sample_examples(docs, labels, max_examples),
            {"all": F.count("*"), "toxic": F.count_if("toxic")},
        )
        if totals["toxic"] in (0, totals["all"]):
            return ToxicityModel(np.zeros(0, dtype=np.int64), np.zeros(0))
        features, evidence = _select_features(
            examples, totals["toxic"], totals["all"] - totals["toxic"], max_features
        )
        weights = fit_noisy_or(
            _build_bags(examples, features),
            _PENALTY * evidence.max(initial=0) / evidence,
        )
    return ToxicityModel(features[weights > 0], weights[weights > 0])


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, min_sentence_score: float = 0.3
) -> DataFrame:
    """Add a `score` from 0 to 1 and an array of `offending` sentences, replacing any columns with those names.

    Each offending sentence has its own `score`, `text`, `start` and `end` (zero-based, end-exclusive code point
    offsets). Null texts and texts without words score 0. Duplicate rows are kept and get the same score.
    """
    added_schema = "score double, offending array<struct<start: long, end: long, score: double, text: string>>"
    return with_computed_columns(
        docs,
        partial(_score_batch, model, min_sentence_score),
        added_schema,
        batch_bytes=_BATCH_BYTES,
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of `docs` that score below `threshold`, unchanged."""

    def filter_batch(batch: pa.RecordBatch) -> Columns:
        return batch.filter(
            _Sentences(batch["text"]).scores(model)[0] < threshold
        ).columns

    return map_batches(docs, filter_batch, docs.schema, batch_bytes=_BATCH_BYTES)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    valid_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = store(
        valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    sample = F.broadcast(sample) if max_examples <= _MAX_BROADCAST_LABELS else sample
    labelled_docs = select_doc_texts(docs).filter("text != ''").join(sample, "doc_id")
    deduped_by_id = labelled_docs.groupBy("doc_id", "toxic").agg(
        F.max("text").alias("text")
    )
    return deduped_by_id.groupBy("text").agg(F.max("toxic").alias("toxic"))


def _select_features(
    examples: DataFrame, n_toxic: int, n_clean: int, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of the features most associated with toxic labels, and their evidence scores."""
    schema = "feature long, toxic long, clean long, uses long"
    counts = map_batches(examples, _count_features, schema, batch_bytes=_BATCH_BYTES)
    counts = counts.groupBy("feature").agg(
        *(F.sum(name).alias(name) for name in ("toxic", "clean", "uses"))
    )
    doc_freq = (F.col("toxic") + F.col("clean")) / (n_toxic + n_clean)
    contingency_cells = [
        cell
        for n_present, total in ((F.col("toxic"), n_toxic), (F.col("clean"), n_clean))
        for cell in (
            (n_present, total * doc_freq),
            (total - n_present, total * (1 - doc_freq)),
        )
    ]
    g_statistic = 2 * sum(
        F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0)
        for observed, expected in contingency_cells
    )
    candidates = counts.filter(
        F.col("toxic") / n_toxic >= _MIN_LIFT * F.col("clean") / n_clean
    )
    candidates = candidates.filter(g_statistic >= _MIN_EVIDENCE).withColumn(
        "evidence", g_statistic * F.col("uses") / F.col("toxic")
    )
    selected = (
        candidates.orderBy(F.desc("evidence"), "feature")
        .limit(max_features)
        .toArrow()
        .sort_by("feature")
    )
    return selected["feature"].to_numpy(), selected["evidence"].to_numpy()


def _build_bags(examples: DataFrame, features: np.ndarray) -> Bags:
    added_schema = "instances array<array<int>>"
    with_sort_key = examples.withColumn("order", F.xxhash64("text"))
    bags = with_computed_columns(
        with_sort_key,
        partial(_extract_sentence_features, features),
        added_schema,
        drop=["text"],
        batch_bytes=_BATCH_BYTES,
    )
    bags = bags.toArrow().sort_by("order")
    instances = bags["instances"].combine_chunks()
    entries = instances.flatten()
    is_toxic = bags["toxic"].to_numpy()
    return Bags(
        labels=is_toxic,
        importance=np.where(is_toxic, 1, _CLEAN_CLASS_WEIGHT),
        bag_of_instance=instances.value_parent_indices().to_numpy(),
        instance_of_entry=entries.value_parent_indices().to_numpy(),
        feature_of_entry=entries.flatten().to_numpy().astype(np.int64),
    )


class _Sentences:
    """Byte ranges and row indices (`owners`) of the sentences in a batch. Sentences without words are skipped."""

    def __init__(self, texts: pa.Array):
        self.words = words = Words(texts, ALPHANUMERIC_WORD_PATTERN, fold=True)
        delimiters = np.flatnonzero(np.isin(words.data, list(b"\n.!?"), kind="table"))
        boundaries = delimiters[
            (words.data[delimiters] == ord("\n"))
            | (words.data[delimiters + 1] <= ord(" "))
        ]
        first_words = np.searchsorted(words.starts, boundaries)
        non_empty = np.flatnonzero(np.diff(first_words))
        self.starts = words.starts[first_words[non_empty]]
        self.ends = boundaries[non_empty + 1] + (
            words.data[boundaries[non_empty + 1]] != ord("\n")
        )
        self.owners = np.searchsorted(words.text_starts, self.starts, side="right") - 1
        self._of_word = np.repeat(
            np.arange(len(non_empty)), np.diff(first_words)[non_empty]
        )

    def features(
        self, vocabulary: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sorted, distinct (sentence, feature) index pairs and the `vocabulary` (default: all batch features)."""
        encoded = pa.array(self.words.hashes()).dictionary_encode()
        term_hashes = encoded.dictionary.to_numpy()
        word_to_term = encoded.indices.to_numpy()
        term_to_word = np.zeros(len(term_hashes), dtype=np.int64)
        term_to_word[word_to_term] = np.arange(len(word_to_term))
        starts = self.words.starts[term_to_word]
        lengths = (self.words.ends - self.words.starts)[term_to_word]

        min_bytes, max_bytes = _STEM_BYTES
        n_stems = np.clip(lengths - min_bytes, 0, max_bytes - min_bytes + 1)
        stem_hashes = mix64(
            self.words.hash_bytes(
                np.repeat(starts, n_stems),
                concat_ranges(np.full(len(n_stems), min_bytes), n_stems),
            )
        )
        hashes = np.insert(stem_hashes, np.cumsum(n_stems), term_hashes).view(np.int64)
        vocabulary = pc.unique(hashes).to_numpy() if vocabulary is None else vocabulary
        feature_ids = pc.index_in(hashes, pa.array(vocabulary)).fill_null(-1).to_numpy()

        counts = np.bincount(
            np.repeat(np.arange(len(term_hashes)), n_stems + 1)[feature_ids >= 0],
            minlength=len(term_hashes),
        )
        matched_words = np.flatnonzero(counts[word_to_term])
        term_ids = word_to_term[matched_words]
        entries = feature_ids[feature_ids >= 0][
            concat_ranges((np.cumsum(counts) - counts)[term_ids], counts[term_ids])
        ]
        return (
            *distinct_pairs(
                np.repeat(self._of_word[matched_words], counts[term_ids]), entries
            ),
            vocabulary,
        )

    def scores(self, model: ToxicityModel) -> tuple[np.ndarray, np.ndarray]:
        """Return the toxicity probabilities per document and per sentence."""
        sentence_ids, feature_ids, _ = self.features(model.features)
        hazards = hazard(
            np.bincount(sentence_ids, model.weights[feature_ids], len(self.owners))
        )
        return probability(
            np.bincount(self.owners, hazards, len(self.words.counts))
        ), probability(hazards)


def _count_features(batch: pa.RecordBatch) -> Columns:
    sentences = _Sentences(batch["text"])
    sentence_ids, feature_ids, features = sentences.features()
    pair_keys, occurrences = np.unique(
        sentences.owners[sentence_ids] * len(features) + feature_ids, return_counts=True
    )
    rows, feature_ids = np.divmod(pair_keys, len(features))
    is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[rows]
    count_weights = (
        is_toxic,
        ~is_toxic,
        is_toxic * np.minimum(occurrences, _MAX_OCCURRENCES),
    )
    return [
        features,
        *(
            np.bincount(feature_ids, weights, len(features)).astype(np.int64)
            for weights in count_weights
        ),
    ]


def _extract_sentence_features(features: np.ndarray, batch: pa.RecordBatch) -> Columns:
    sentences = _Sentences(batch["text"])
    sentence_ids, feature_ids, _ = sentences.features(features)
    matched, instance_ids = np.unique(sentence_ids, return_inverse=True)
    return [
        build_list_array(
            sentences.owners[matched],
            build_list_array(instance_ids, feature_ids.astype(np.int32), len(matched)),
            len(batch),
        )
    ]


def _score_batch(
    model: ToxicityModel, min_sentence_score: float, batch: pa.RecordBatch
) -> Columns:
    sentences = _Sentences(batch["text"])
    doc_scores, sentence_scores = sentences.scores(model)
    flagged = np.flatnonzero(sentence_scores >= min_sentence_score)
    rows = sentences.owners[flagged]
    continuation_offsets = np.flatnonzero(sentences.words.data & 0xC0 == 0x80)
    doc_starts, starts, ends = (
        byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
        for byte_offsets in (
            sentences.words.text_starts[rows],
            sentences.starts[flagged],
            sentences.ends[flagged],
        )
    )
    starts, ends = starts - doc_starts, ends - doc_starts
    texts = {row: batch["text"][row].as_py() for row in set(rows)}
    snippets = pa.array(
        [texts[row][start:end] for row, start, end in zip(rows, starts, ends)],
        pa.string(),
    )
    offending = pa.StructArray.from_arrays(
        [starts, ends, sentence_scores[flagged], snippets],
        ["start", "end", "score", "text"],
    )
    return [doc_scores, build_list_array(rows, offending, len(batch))]
