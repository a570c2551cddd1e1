from __future__ import annotations

from collections import Counter
from random import Random

import pytest

from coachyard.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_DOCS,
    make_corpus,
    make_numbered_text,
    spaced_words,
    positions_to_spans,
)
from tests.support import sort_nulls_first, rows, collect_sorted_rows


def brute_force_dedup(docs: list[tuple], ngram_size: int) -> list[tuple]:
    tokenized_docs = [spaced_words(text) for _, text in docs]
    ngrams_per_doc = [
        [
            tuple(words[start : start + ngram_size])
            for start in range(len(words) - ngram_size + 1)
        ]
        for words in tokenized_docs
    ]
    ngram_counts = Counter(ngram for ngrams in ngrams_per_doc for ngram in ngrams)
    result = []
    for (doc_id, _), words, ngrams in zip(docs, tokenized_docs, ngrams_per_doc):
        duplicate_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(ngram_size)
        }
        retained_words = [
            word
            for position, word in enumerate(words)
            if position not in duplicate_positions
        ]
        result.append(
            (
                doc_id,
                len(words),
                len(duplicate_positions),
                positions_to_spans(duplicate_positions),
                retained_words,
            )
        )
    return sort_nulls_first(result)


@pytest.mark.parametrize(("min_words", "different_words"), [(2, 90), (7, 4), (35, 2)])
def test_removed_words_match_brute_force(spark, min_words, different_words):
    rng, tokenized_docs = Random(min_words), [["é"]]
    for _ in range(90):
        words = []
        for _ in range(rng.randrange(4)):
            source_words = rng.choice(tokenized_docs)
            words += source_words[rng.randrange(len(source_words) + 1) :][
                : rng.randrange(2 * min_words)
            ]
            words += [
                f"w{rng.randrange(different_words)}" for _ in range(rng.randrange(60))
            ]
        tokenized_docs.append(words)
    separators = [" ", " ", "\n", "\t "]
    docs = [
        (doc_id, "".join(word + rng.choice(separators) for word in words))
        for doc_id, words in enumerate(tokenized_docs)
    ]
    docs += [
        *EDGE_CASE_DOCS,
        (None, make_numbered_text("n", 36)),
        (None, make_numbered_text("n", 37)),
    ]
    docs += [(100, make_numbered_text("twin", 40))] * 2 + [(101, "x " * 36)]
    deduped_df = remove_repeated_passages(make_corpus(spark, docs), min_words)
    actual = rows(deduped_df, "doc_id", "n_words", "n_removed", "removed_spans", "text")
    assert sort_nulls_first(
        (*fields, spaced_words(text)) for *fields, text in actual
    ) == brute_force_dedup(docs, min_words)


def test_preserves_remaining_text_and_other_columns(spark):
    passage = make_numbered_text("p", 35)
    long_text = make_numbered_text("w", 200_000)
    docs = [
        (1, f" A\tB\n{passage}\n C "),
        (2, f"é {passage}"),
        (3, make_numbered_text("p", 34)),
        (4, None),
    ]
    docs += [(5, long_text + " end"), (6, long_text)]
    deduped_df = remove_repeated_passages(
        make_corpus(spark, [*docs, (7, passage.upper()), (8, "ha " * 20_000)])
    )
    expected_texts = [
        " A\tB\nC ",
        "é ",
        make_numbered_text("p", 34),
        None,
        "end",
        "",
        passage.upper(),
        "",
    ]
    expected = [
        (doc_id, text, "doc", "spans", "odd.name")
        for doc_id, text in enumerate(expected_texts, 1)
    ]
    assert (
        collect_sorted_rows(deduped_df, "doc_id", "text", "doc", "spans", "`odd.name`")
        == expected
    )


def test_empty_input(spark):
    assert remove_repeated_passages(make_corpus(spark, [])).isEmpty()
