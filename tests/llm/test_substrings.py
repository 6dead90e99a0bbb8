"""Test substring deduplication against a brute-force sliding-window search."""

from hashlib import sha256

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_doc_id,
    create_documents_df,
    split_words,
)
from tests.support import (
    create_df,
    collect_sorted_rows,
    get_sample_snapshot_path,
    settings,
)
from wardflow.llm import plans
from wardflow.llm.substrings import DifferenceCover, remove_repeated_passages

SINGLE_ROW_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}


def brute_force_dedup(docs, window=20):
    seen = set()
    for doc_id, text in sorted(docs):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window + 1):
            ngram = " ".join(words[start : start + window])
            if ngram in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        deduped_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), deduped_text


def assert_matches_brute_force(spark, texts, window=20, **options):
    result_df = remove_repeated_passages(
        create_documents_df(spark, texts), window, **options
    )
    actual = collect_sorted_rows(result_df, "doc_id", "n_words", "n_removed", "text")
    assert actual == list(brute_force_dedup(enumerate(texts), window))
    return [row[2] for row in actual]


def make_unique_words(prefix, count):
    return [f"{prefix}-{i}" for i in range(count)]


def test_sample_documents_match_brute_force(spark):
    data_dir = get_sample_snapshot_path("sf0.01")
    docs = collect_sorted_rows(
        plans.read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (*row, sha256(text.encode()).hexdigest())
        for *row, text in brute_force_dedup(docs)
    ]
    assert collect_sorted_rows(plans.substring_dedup(spark, data_dir)) == expected


@pytest.mark.parametrize("length, removed", [(19, 0), (20, 20)])
def test_detects_single_duplicate_window_at_every_offset_pair(spark, length, removed):
    period = DifferenceCover().period
    texts = [
        " ".join(
            make_unique_words(f"{pair}/{side}", offset)
            + make_unique_words(pair, length)
        )
        for pair in range(period**2)
        for side, offset in enumerate(divmod(pair, period))
    ]
    assert assert_matches_brute_force(spark, texts) == [0, removed] * period**2


@pytest.mark.parametrize(
    "window, cover",
    [(7, DifferenceCover(7, (0, 1, 3))), (13, DifferenceCover(7, (0, 1, 3)))],
)
@pytest.mark.parametrize(
    "batching", [{}, SINGLE_ROW_BATCH_CONF], ids=["batched", "one by one"]
)
def test_handles_anchor_collisions_with_two_word_vocabulary(
    spark, window, cover, batching
):
    generator = TextGenerator(window)
    texts = [
        " ".join(generator.choices("ab", k=generator.randrange(60))) for _ in range(60)
    ]
    with settings(spark, batching):
        assert_matches_brute_force(spark, texts + EDGE_CASE_TEXTS, window, cover=cover)


def test_matches_windows_on_original_text_within_and_across_documents(spark):
    passage = make_unique_words("p", 25)
    other_passage = make_unique_words("o", 30)
    texts = [
        passage + passage,
        passage[5:] + other_passage,
        passage[15:] + other_passage[:10],
        ["same"] * 50,
    ]
    assert assert_matches_brute_force(spark, list(map(" ".join, texts))) == [
        25,
        20,
        20,
        49,
    ]


def test_matching_ignores_whitespace_but_not_case_or_word_order(spark):
    words = make_unique_words("w", 20)
    texts = [
        " ".join(words),
        "\t\n ".join(words),
        " ".join(words).title(),
        " ".join(words[::-1]),
    ]
    assert assert_matches_brute_force(spark, texts) == [0, 20, 0, 0]


def test_deduplicates_common_footer_and_very_long_document(spark):
    generator = TextGenerator(4)
    footer = generator.prose(60)
    long_text = generator.prose(100_000)
    texts = [generator.prose(30) + footer for _ in range(300)] + [
        long_text + long_text[:500]
    ]
    assert all(assert_matches_brute_force(spark, texts)[1:])


def test_reports_removed_ranges_and_treats_each_id_as_one_document(spark):
    passage = " ".join(make_unique_words("p", 21))
    rows = [
        (-5, passage),
        (-5, passage),
        (-5, None),
        (None, passage),
        (2**62, f"a {passage} b"),
    ]
    result = collect_by_doc_id(
        remove_repeated_passages(create_df(spark, "doc_id long, text string", rows))
    )
    assert {
        doc_id: (row["text"], row["removed"]) for doc_id, row in result.items()
    } == {
        -5: (passage, []),
        2**62: ("a b", [{"start": 1, "end": 22}]),
    }


def test_rejects_cover_that_would_miss_matches(spark):
    with pytest.raises(ValueError, match="no difference cover"):
        DifferenceCover(7, (0, 1, 2))
    with pytest.raises(ValueError, match="at least as long"):
        remove_repeated_passages(
            create_documents_df(spark, []), 6, DifferenceCover(7, (0, 1, 3))
        )
