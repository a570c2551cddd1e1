from __future__ import annotations

from random import Random

from coachyard.llm.license_templates import FAMILY_NAMES, LicenseTemplate
from coachyard.llm.licenses import scan_licenses
from coachyard.llm.plans import license_mentions
from tests.llm.support import (
    EDGE_CASE_DOCS,
    alphanumeric_words,
    make_corpus,
    make_numbered_text,
)
from tests.support import sort_nulls_first, collect_sorted_rows


def test_finds_all_license_name_occurrences(spark):
    rng = Random(5)
    fragments = [
        "cc",
        "BY",
        "by",
        "MIT",
        "mİt",
        "License",
        "apache",
        "GNU general",
        "public",
        "public license",
        "é",
    ]
    texts = (
        "".join(rng.choice(fragments) + rng.choice(" -\n_") for _ in range(length))
        for length in range(70)
    )
    docs = list(enumerate(texts))
    docs += [
        docs[-1],
        (70, "cc by cc by"),
        (71, "GNU general public x license"),
        *EDGE_CASE_DOCS,
    ]
    expected = []
    for doc_id, text in docs:
        words = alphanumeric_words(text)
        matches = [
            (start, start + len(name_words), template_index, label, 1.0)
            for start in range(len(words))
            for template_index, (label, name_words) in enumerate(
                (label, alphanumeric_words(name)) for label, name in FAMILY_NAMES
            )
            if words[start : start + len(name_words)] == name_words
        ]
        expected.append((doc_id, len(words), matches))
    assert collect_sorted_rows(
        scan_licenses(make_corpus(spark, docs), FAMILY_NAMES)
    ) == sort_nulls_first(expected)


def test_notice_matching_tolerates_edits_and_rejects_fragments(spark):
    words = make_numbered_text("n", 20).split()
    texts = [
        ["before", *words, "after"],
        [*words[:10], "two", "more", *words[10:]],
        [*words[:8], *words[10:]],
        [*words[:9], "changed", *words[10:]],
        [*words, *words],
        words[:11],
        [*words[10:], *words[:10]],
        [*words[:10], *["far"] * 6, *words[10:]],
    ]
    result_df = scan_licenses(
        make_corpus(spark, enumerate(map(" ".join, texts))),
        [LicenseTemplate("made-up", " ".join(words))],
    )
    assert [
        [(start, end, score) for start, end, _, _, score in matches]
        for _, _, matches in collect_sorted_rows(result_df)
    ] == [
        [(1, 21, 1.0)],
        [(0, 22, 20 / 22)],
        [(0, 18, 0.9)],
        [(0, 20, 0.95)],
        [(0, 20, 1.0), (20, 40, 1.0)],
        [],
        [],
        [],
    ]


def test_report_includes_license_families_and_additional_labels(spark, tmp_path):
    notice = (
        "Redistribution and use in source and binary forms, with or without changes, "
    )
    notice += "are permitted provided that the"
    long_text = make_numbered_text("w", 200_000) + " Apache License"
    docs = [
        (1, "Under CC BY-NC 4.0 or the MIT license"),
        (2, notice),
        (3, None),
        (4, long_text),
    ]
    make_corpus(spark, docs).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_sorted_rows(license_mentions(spark, str(tmp_path))) == [
        (1, 10, 2, 1, 8, "cc-by,mit", "cc-by,cc-by-nc,mit", 1.0),
        (2, 17, 0, None, None, "", "bsd", 16 / 21),
        (3, 0, 0, None, None, "", "", 0.0),
        (4, 200_002, 1, 200_000, 200_000, "apache", "apache", 1.0),
    ]


def test_empty_input(spark):
    assert scan_licenses(make_corpus(spark, [])).isEmpty()
