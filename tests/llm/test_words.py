from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from coachyard.llm.columns import ALPHANUMERIC_WORD_PATTERN, WHITESPACE_WORD_PATTERN
from coachyard.llm.words import Words, hash_ngrams
from tests.llm.support import alphanumeric_words, spaced_words

TEXT_LIST_STRATEGY = st.lists(
    st.none() | st.text("aAb1 \n\t\x00.-éK\xa0😀", max_size=40), min_size=1, max_size=6
)


@given(TEXT_LIST_STRATEGY, st.booleans())
@settings(deadline=None, database=None)
def test_tokenization_matches_reference_and_only_equal_words_share_a_hash(
    texts, fold_case
):
    words = Words(
        pa.array(texts, pa.string()),
        ALPHANUMERIC_WORD_PATTERN if fold_case else WHITESPACE_WORD_PATTERN,
        fold=fold_case,
    )
    expected = [
        (alphanumeric_words if fold_case else spaced_words)(text) for text in texts
    ]
    flattened = [word for doc_words in expected for word in doc_words]
    assert words.counts.tolist() == list(map(len, expected))
    assert [word.decode() for word in words.strings().to_pylist()] == flattened
    assert (
        len(set(flattened))
        == len(set(words.hashes()))
        == len(set(zip(flattened, words.hashes())))
    )


def test_long_word_hashes_depend_on_every_byte_and_its_position():
    variants = ["x" * position + "y" + "x" * (99 - position) for position in range(100)]
    variants += ["x" * 100, "x" * 101, "x" * 100 + "\0"]
    assert len(set(Words(pa.array(variants), WHITESPACE_WORD_PATTERN).hashes())) == len(
        variants
    )


@given(st.lists(st.integers(1, 2), max_size=40), st.integers(1, 9))
@settings(deadline=None, database=None)
def test_only_equal_ngrams_share_a_hash(values, ngram_size):
    word_hashes = Words(
        pa.array([" ".join(map(str, values))]), WHITESPACE_WORD_PATTERN
    ).hashes()
    ngrams = [
        tuple(values[start : start + ngram_size])
        for start in range(len(values) - ngram_size + 1)
    ]
    ngram_hashes = hash_ngrams(word_hashes, ngram_size)
    assert (
        len(set(ngrams))
        == len(np.unique(ngram_hashes))
        == len(set(zip(ngrams, ngram_hashes, strict=True)))
    )
