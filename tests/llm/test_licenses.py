"""The license scan against exhaustive search. The misspelled notices are made up for the tests."""

import re

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_doc_id,
    create_documents_df,
)
from tests.support import collect_sorted_rows, get_sample_snapshot_path
from wardflow.llm import plans
from wardflow.llm.licenses import LicenseNotice, scan_licenses

CORE_PHRASE_LABELS = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def split_normalized_words(text):
    lowercased = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def min_edit_distance(text, phrase):
    words = split_normalized_words(text)
    ngrams = (
        words[start : start + size]
        for start in range(len(words))
        for size in range(1, 7)
    )
    return min(edit_distance(" ".join(ngram), phrase) for ngram in ngrams)


def find_license_matches(spark, text):
    return collect_by_doc_id(scan_licenses(create_documents_df(spark, [text])))[0][
        "matches"
    ]


def test_exact_matches_agree_with_brute_force_search(spark):
    data_dir = get_sample_snapshot_path("sf0.01")
    expected = []
    for doc_id, text in collect_sorted_rows(
        plans.read_table(spark, data_dir, "documents"), "doc_id", "text"
    ):
        words = split_normalized_words(text)
        matches = [
            (start, label)
            for start in range(len(words))
            for phrase, label in CORE_PHRASE_LABELS.items()
            if words[start : start + phrase.count(" ") + 1] == phrase.split()
        ]
        first_last_offsets = (
            (matches[0][0], matches[-1][0]) if matches else (None, None)
        )
        labels = ",".join(sorted({label for _, label in matches}))
        expected.append((doc_id, len(words), len(matches), *first_last_offsets, labels))
    report = collect_sorted_rows(plans.license_scan(spark, data_dir))
    assert [row[:6] for row in report] == expected and any(row[2] for row in report)
    for *_, base_labels, labels, score, _ in report:
        assert set(base_labels.split(",")) - {""} <= set(labels.split(","))
        assert score == 1 if base_labels else 0 <= score <= 1


def test_fuzzy_search_finds_exactly_the_notices_within_max_edits(spark):
    generator = TextGenerator(2)
    notice = LicenseNotice("gpl", "general public license", 2)

    def generate_misspelled_notice():
        chars = list(notice.phrase)
        for _ in range(generator.randrange(5)):
            pos = generator.randrange(len(chars))
            chars[pos : pos + generator.randrange(2)] = generator.choice(
                ["", "x", "é", " "]
            )
        return " ".join(
            [*generator.words(generator.randrange(3)), "".join(chars), generator.word()]
        )

    texts = [generate_misspelled_notice() for _ in range(400)]
    results = collect_by_doc_id(
        scan_licenses(create_documents_df(spark, texts), [notice])
    )
    for doc_id, text in enumerate(texts):
        edits = min_edit_distance(text, notice.phrase)
        actual = [match["edits"] for match in results[doc_id]["matches"]]
        assert actual == ([edits] if edits <= notice.max_edits else []), text


def test_spans_use_code_point_offsets_in_original_text(spark):
    text = "😀 © 2020, ALL  rihgts\nreserved. (CC-BY-SA)"
    actual = [
        (
            match["label"],
            match["edits"],
            match["word"],
            text[match["start"] : match["end"]],
        )
        for match in find_license_matches(spark, text)
    ]
    assert actual == [
        ("reserved", 2, 3, "ALL  rihgts\nreserved"),
        ("cc-by", 0, 6, "CC-BY"),
        ("cc-by-sa", 0, 6, "CC-BY-SA"),
    ]


def test_matches_all_occurrences_on_word_boundaries(spark):
    matches = find_license_matches(spark, "cc by cc by acc by cc bye éCC BY cc by")
    assert [match["word"] for match in matches] == [0, 2, 10]


def test_finds_notice_at_end_of_long_text(spark):
    (match,) = find_license_matches(spark, "all the rights " * 100_000 + "MIT licence")
    assert (match["label"], match["word"]) == ("mit", 300_000)


def test_edge_case_texts_have_word_counts_and_no_matches(spark):
    expected = [
        (doc_id, len(split_normalized_words(text)), [])
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert (
        collect_sorted_rows(scan_licenses(create_documents_df(spark, EDGE_CASE_TEXTS)))
        == expected
    )


@pytest.mark.parametrize(
    "phrase, edits", [("CC BY", 0), ("cc  by", 0), ("cc", 2), ("", 0)]
)
def test_rejects_unmatchable_notice(phrase, edits):
    with pytest.raises(ValueError):
        LicenseNotice("label", phrase, edits)
