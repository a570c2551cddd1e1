from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pytest

from coachyard.llm.noisy_or import Bags, fit_noisy_or, hazard, probability
from coachyard.llm.plans import read_table, toxicity_scores
from coachyard.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.llm.support import CONFLICTING_COLUMNS, EDGE_CASE_DOCS, make_corpus
from tests.support import sort_nulls_first, rows, collect_sorted_rows

LABEL_SCHEMA = "doc_id bigint, toxic int"
# Made-up words used as placeholders for insults.
TOXIC_WORDS = ["grobble", "grobbler", "grobbling", "snárk"]


def generate_sentence(rng: Random, *injected_words: str) -> str:
    words = [f"w{rng.randrange(200)}é" for _ in range(rng.randrange(3, 9))] + list(
        injected_words
    )
    return " ".join(rng.sample(words, len(words))) + rng.choice(".!?")


def generate_labelled_docs(
    seed: int, num_docs: int
) -> list[tuple[int, str, str | None]]:
    """Generate (doc_id, text, toxic sentence or None) tuples. Every fourth document has one toxic sentence."""
    rng, docs = Random(seed), []
    for doc_id in range(num_docs):
        toxic_sentence = (
            None if doc_id % 4 else generate_sentence(rng, rng.choice(TOXIC_WORDS))
        )
        sentences = [generate_sentence(rng) for _ in range(rng.randrange(1, 12))] + [
            toxic_sentence
        ] * bool(toxic_sentence)
        docs.append(
            (
                doc_id,
                rng.choice([" ", "\n"]).join(rng.sample(sentences, len(sentences))),
                toxic_sentence,
            )
        )
    return docs


@pytest.fixture(scope="module")
def model(spark):
    docs = generate_labelled_docs(0, 500)
    labels = [(doc_id, int(bool(toxic_sentence))) for doc_id, _, toxic_sentence in docs]
    labels += [
        (0, 0),
        labels[1],
        (None, 1),
        (2, None),
        (9001, 1),
        (9003, 1),
        (777_777, 1),
    ]
    training_docs = [doc[:2] for doc in docs] + EDGE_CASE_DOCS + [docs[0][:2]]
    return train_toxicity(
        make_corpus(spark, training_docs),
        make_corpus(spark, labels, LABEL_SCHEMA),
        max_examples=400,
    )


def test_model_trained_on_document_labels_locates_toxic_sentences(spark, model):
    docs = generate_labelled_docs(1, 200)
    scored = score_toxicity(make_corpus(spark, [doc[:2] for doc in docs]), model)
    scored = collect_sorted_rows(scored, "doc_id", "score", "offending")
    for (_, text, toxic_sentence), (_, score, spans) in zip(docs, scored, strict=True):
        assert (score >= 0.7) == bool(toxic_sentence)
        assert [span.text for span in spans] == (
            [toxic_sentence] if toxic_sentence else []
        )
        assert all(text[span.start : span.end] == toxic_sentence for span in spans)


def test_feature_that_always_cooccurs_with_a_stronger_one_scores_high_alone():
    # All 60 positive bags contain feature 0; half also contain an instance with feature 1.
    bag_indices = np.concatenate([np.arange(60), np.arange(30)])
    bags = Bags(
        np.arange(200) < 60,
        np.ones(200),
        bag_indices,
        np.arange(90),
        np.repeat([0, 1], [60, 30]),
    )
    assert probability(hazard(fit_noisy_or(bags, np.array([0.03, 0.06])))).min() > 0.7


def test_edge_case_rows_and_very_long_texts(spark, model):
    rng = Random(2)
    long_text = " ".join(generate_sentence(rng) for _ in range(10_000))
    clean_docs = [(1, long_text), (2, "..."), (2, "..."), *EDGE_CASE_DOCS]
    docs_df = make_corpus(
        spark, [*clean_docs, (3, long_text + " GROBBLE"), (None, "a grobblesome word")]
    )
    assert collect_sorted_rows(drop_toxic(docs_df, model)) == sort_nulls_first(
        (*doc, *CONFLICTING_COLUMNS) for doc in clean_docs
    )
    no_words_df = docs_df.filter("doc_id IN (2, 9001, 9002, 9003)")
    assert (
        rows(score_toxicity(no_words_df, model), "score", "offending")
        == [(0.0, [])] * 5
    )


def test_empty_tables(spark, model):
    docs_df = make_corpus(spark, [(1, "grobble")])
    assert (
        drop_toxic(
            docs_df, train_toxicity(docs_df, make_corpus(spark, [], LABEL_SCHEMA))
        ).count()
        == 1
    )
    assert score_toxicity(make_corpus(spark, []), model).isEmpty()


def test_recall_and_precision_on_held_out_labels(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.1")
    scored_df = (
        toxicity_scores(spark, dataset_dir)
        .filter("held_out")
        .join(read_table(spark, dataset_dir, "labels"), "doc_id")
    )
    confusion_matrix = Counter(rows(scored_df, "toxic", "predicted"))
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0.85
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1]) > 0.9
    )
