"""The quality rules and the order of their cascade. The junk texts are made up for the tests."""

import re
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    create_documents_df,
    split_words,
)
from tests.support import (
    get_explain_output,
    collect_sorted_rows,
    get_sample_snapshot_path,
)
from wardflow.llm import plans, quality_rules
from wardflow.llm.quality_rules import (
    RULES,
    Rule,
    estimate_rules,
    filter_by_rules,
    quality_report,
)

TEXT_GENERATOR = TextGenerator(7)
CLEAN_TEXTS = [
    TEXT_GENERATOR.prose(num_words, lang)
    for num_words in (20, 100, 2_000)
    for lang in ("en", "de", "es")
]
LINES = [" ".join(TEXT_GENERATOR.words(5)) for _ in range(12)]
LOW_QUALITY_TEXTS = {
    "too_short": " ".join(TEXT_GENERATOR.words(19)),
    "repetitive": CLEAN_TEXTS[3] * 2,
    "symbols": " | ".join(TEXT_GENERATOR.words(50)),
    "shouting": CLEAN_TEXTS[4].upper(),
    "digits": " ".join(map(str, range(1000, 1050))),
    "word_length": " ".join("".join(TEXT_GENERATOR.words(9)) for _ in range(30)),
    "duplicate_lines": "\naccept all cookies and continue\n".join(LINES),
    "stutter": "".join(f"{word} " * 4 for word in CLEAN_TEXTS[0].split()),
    "bullet_list": "\n".join(f"- {line}" for line in LINES),
    "teasers": "...\n".join(LINES),
    "filler": CLEAN_TEXTS[3] + "Lorem ipsum",
    "garbled": CLEAN_TEXTS[5].replace("ñ", "�").replace("ll", "�"),
}


def compute_expected_metrics(text):
    text, words = text or "", split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def assert_metrics_match(report, docs):
    rows = collect_sorted_rows(report)
    assert [row[:-1] for row in rows] == [
        (doc_id, *compute_expected_metrics(text)) for doc_id, text in docs
    ]
    assert not any(base_failed and passed for *_, base_failed, passed in rows)
    return rows


def test_computes_metrics_and_keeps_high_quality_sample_documents(spark):
    data_dir = get_sample_snapshot_path("sf0.01")
    docs = collect_sorted_rows(
        plans.read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    rows = assert_metrics_match(plans.quality_rules(spark, data_dir), docs)
    labels = dict(
        collect_sorted_rows(
            plans.read_table(spark, data_dir, "labels"), "doc_id", "quality"
        )
    )
    confusion_matrix = Counter(
        (labels.get(row[0]), row[-1]) for row in rows if not row[-2]
    )
    assert confusion_matrix[1, False] < 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] > confusion_matrix[0, True]


def test_computes_metrics_for_edge_case_repetitive_and_long_texts(spark):
    fragments = ["a ", "b ", "a\n", "a\r\n", " \n", "a\t", "#<é "]
    texts = [
        "".join(TEXT_GENERATOR.choices(fragments, k=TEXT_GENERATOR.randrange(90)))
        for _ in range(200)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *LOW_QUALITY_TEXTS.values(),
        "\n".join(TEXT_GENERATOR.words(60_000) * 2),
        "a " * 100_000,
    ]
    assert_metrics_match(
        quality_report(create_documents_df(spark, texts)), enumerate(texts)
    )


def test_base_thresholds_are_exclusive(spark):
    def make_text(num_repeated, num_unique):
        repeated_words = [f"r{i}x" for i in range(num_repeated)]
        return " ".join(
            [*repeated_words, *(f"u{i}x" for i in range(num_unique)), *repeated_words]
        )

    report = quality_report(
        create_documents_df(
            spark,
            [make_text(0, 19), make_text(0, 20), make_text(9, 41), make_text(9, 42)],
        )
    )
    assert collect_sorted_rows(report, "doc_id", "base_failed") == list(
        enumerate([True, False, True, False])
    )


def test_each_rule_rejects_violations_and_accepts_clean_text(spark):
    docs = create_documents_df(
        spark, [*(LOW_QUALITY_TEXTS[rule.name] for rule in RULES), *CLEAN_TEXTS]
    )
    rejection_flags = (rule.rejects(F.col("text")).alias(rule.name) for rule in RULES)
    rows = [
        row[1:] for row in collect_sorted_rows(docs.select("doc_id", *rejection_flags))
    ]
    assert [rule.name for i, rule in enumerate(RULES) if not rows[i][i]] == []
    assert not any(map(any, rows[len(RULES) :]))


def test_filter_result_is_independent_of_rule_order(spark):
    docs = create_documents_df(
        spark, [*CLEAN_TEXTS, *LOW_QUALITY_TEXTS.values(), *EDGE_CASE_TEXTS]
    )
    for rules in (RULES, RULES[::-1]):
        assert collect_sorted_rows(filter_by_rules(docs, rules)) == list(
            enumerate(CLEAN_TEXTS)
        )


def test_rules_are_ordered_by_rejections_per_cost(spark):
    def slow_predicate(text):
        return quality_rules.repeated_word_count(F.repeat(text, 200)) >= 0

    rules = [
        Rule("slow, rejects all", slow_predicate),
        Rule("fast, rejects none", lambda text: text == ""),
        Rule("fast, rejects half", lambda text: text.startswith("0")),
        Rule("slow, rejects none", lambda text: ~slow_predicate(text)),
    ]
    docs = create_documents_df(spark, [f"{i % 2} {CLEAN_TEXTS[0]}" for i in range(200)])
    estimates = {
        estimate.rule.name: estimate for estimate in estimate_rules(docs, rules)
    }
    first, *_, last = estimates
    assert (first, last) == ("fast, rejects half", "slow, rejects none")
    assert estimates[first].rejection_rate == 0.5
    assert estimates[last].nanoseconds > 5 * estimates[first].nanoseconds


def test_rule_evaluation_short_circuits_on_first_failure(spark):
    rules = [
        Rule(
            "fragile",
            lambda text: F.when(text == "fatal", F.raise_error("text")).isNotNull(),
        ),
        Rule("strict", lambda text: text != "fine"),
    ]
    failed_rule = quality_rules.first_failed_rule(
        create_documents_df(spark, ["flawed"] * 2_000), rules
    )
    result_df = create_documents_df(spark, ["fatal", "fine"]).select(
        "doc_id", failed_rule
    )
    assert collect_sorted_rows(result_df) == [(0, "strict"), (1, None)]


def test_plan_has_no_python_udfs_or_shuffles(spark):
    plan = get_explain_output(
        plans.quality_rules(spark, get_sample_snapshot_path("sf0.001")), "simple"
    )
    assert not re.search("Python|Pandas|Arrow|Exchange", plan)
