"""Test the secret scan and its trigram index. All credentials are fake."""

import hashlib
import re

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_doc_id,
    create_documents_df,
)
from tests.support import (
    get_explain_output,
    create_df,
    collect_sorted_rows,
    get_sample_snapshot_path,
)
from wardflow.llm import plans, trigrams
from wardflow.llm.secret_scan import RULES, SecretRule, find_secrets, redact_secrets
from wardflow.sources.scratch import store

SECRET_EXAMPLES = {
    "assign": "Api_Key = 'made-up-value",
    "access": "AKIA" + "MADEUP00" * 2,
    "hex": "0123456789abcdef" * 2,
    "bearer": "Bearer " + "made.up" * 4,
    "github": "ghp_" + "MadeUp" * 6,
    "google": "AIza" + "Made-Up" * 5,
    "jwt": "eyJ" + "MadeUp00.eyJ" + "MadeUp00.MadeUp",
    "private_key": "-----BEGIN FAKE PRIVATE KEY-----\nMadeUp==\n-----END FAKE PRIVATE KEY-----",
    "slack": "xoxb-" + "made-up" * 2,
    "stripe": "sk_live_" + "MadeUp" * 3,
    "url_login": "://reader:made-up@",
}
ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def format_spans(spans):
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)


def summarize_core_spans(text):
    matches_by_rule = [
        [
            m
            for m in re.finditer(ASSIGNMENT_PATTERN, text, re.ASCII | re.IGNORECASE)
            if len(m[2]) >= 6
        ],
        [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
        [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24],
    ]
    spans = sorted(
        (m.start(), rule_index, m.end())
        for rule_index, matches in enumerate(matches_by_rule)
        for m in matches
    )
    formatted_spans = format_spans(
        (*span, list(SECRET_EXAMPLES)[span[1]]) for span in spans
    )
    return (
        *map(len, matches_by_rule),
        hashlib.sha256(formatted_spans.encode()).hexdigest(),
    )


def reference_scan(text, rules=RULES):
    return sorted(
        (match.start(), rule_index, match.end(), rule.kind)
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    )


def assert_matches_reference_scan(result_df, texts, rules=RULES):
    actual = {
        doc_id: [tuple(span.values()) for span in spans]
        for doc_id, spans in collect_sorted_rows(result_df)
    }
    assert actual == {
        doc_id: reference_scan(text, rules) for doc_id, text in enumerate(texts)
    }


def generate_fuzz_texts(count):
    generator = TextGenerator(5)
    fragments = [
        *SECRET_EXAMPLES.values(),
        "TOKEN:",
        "secret=abc",
        "toKen=abcdef",
        "AKIA",
        "abcdef01",
    ]
    fragments += [" ", " ", " ", "\n", '"', "é", "😀", "İ"] * 2
    return [
        "".join(generator.choices(fragments, k=generator.randrange(12)))
        for _ in range(count)
    ]


@pytest.mark.parametrize("corpus", ["sample", "jumbles"])
def test_report_matches_reference_regex_scan(spark, tmp_path, corpus):
    data_dir = (
        get_sample_snapshot_path("sf0.01") if corpus == "sample" else str(tmp_path)
    )
    create_documents_df(
        spark, generate_fuzz_texts(300) + EDGE_CASE_TEXTS
    ).write.parquet(f"{tmp_path}/documents.parquet")
    docs = collect_sorted_rows(
        plans.read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, *summarize_core_spans(text or ""), format_spans(reference_scan(text)))
        for doc_id, text in docs
    ]
    assert collect_sorted_rows(plans.secret_scan(spark, data_dir)) == expected


def test_each_rule_detects_its_credential_type(spark):
    texts = [f"see {SECRET_EXAMPLES[rule.kind]} here" for rule in RULES]
    results = collect_by_doc_id(find_secrets(create_documents_df(spark, texts)))
    for rule_index, rule in enumerate(RULES):
        end = 4 + len(SECRET_EXAMPLES[rule.kind])
        assert results[rule_index]["spans"] == [
            dict(start=4, rule=rule_index, end=end, kind=rule.kind)
        ]


def test_finds_secrets_at_any_offset_and_throughout_long_text(spark):
    texts = [
        "é" * 500 + " " * offset + SECRET_EXAMPLES["access"] for offset in range(30)
    ]
    texts.append(
        f"{'lorem ' * 30}{SECRET_EXAMPLES['assign']} " * 5_000
        + SECRET_EXAMPLES["slack"]
    )
    assert_matches_reference_scan(
        find_secrets(create_documents_df(spark, texts)), texts
    )


def test_persisted_index_supports_new_rules(spark):
    patterns = [
        "abc(a|bb)+c",
        "(?i)a[bc]{2}a?b",
        "(abc|c)b",
        "ab.ab",
        r"\bcab(?!c)",
        "(ab){2,}c*b",
    ]
    rules = [SecretRule(pattern, pattern) for pattern in patterns]
    generator = TextGenerator(6)
    texts = ["".join(generator.choices("aabbcA ", k=30)) for _ in range(400)]
    docs = create_documents_df(spark, texts)
    assert all(any(re.search(pattern, text) for text in texts) for pattern in patterns)
    for index in (None, store(trigrams.build_index(docs))):
        assert_matches_reference_scan(find_secrets(docs, rules, index), texts, rules)


def test_scans_only_index_candidates_unless_rule_has_no_trigrams(spark):
    unrelated_index = trigrams.build_index(create_documents_df(spark, ["harmless"]))
    text = f"{SECRET_EXAMPLES['access']} {SECRET_EXAMPLES['hex']}"
    docs = create_df(spark, "doc_id long, text string", [(0, text), (None, text)])
    result_df = find_secrets(docs, index=unrelated_index).select("doc_id", "spans.kind")
    assert collect_sorted_rows(result_df) == [(None, ["access", "hex"]), (0, ["hex"])]


def test_posting_list_intersection_and_union(spark):
    index = trigrams.build_index(
        create_documents_df(spark, ["abcd", "abc", "bcd ABC", "xyz", ""])
    )
    queries = [
        trigrams.trigram_query(pattern) for pattern in ("abcd", "abcd|xyz", "nowhere")
    ]
    assert collect_sorted_rows(trigrams.candidate_blocks(index, queries)) == [
        (0, [0b0101, 0b1101, 0])
    ]


@pytest.mark.parametrize(
    "pattern, mandatory",
    [
        (r"key\d+=val", {"key", "=va", "val"}),
        ("(?i)ab[CD]e", {"abc", "abd", "bce", "bde"}),
        ("abc(def)?", {"abc"}),
        ("[0-9a-f]{24,}", set()),
        *((pattern, set()) for pattern in ("abc|d", "(abc)*", "ab[^c]", "(?!abc).")),
    ],
)
def test_extracts_required_trigrams_from_pattern(pattern, mandatory):
    assert trigrams.trigram_query(pattern).trigrams() == mandatory


def test_redaction_merges_overlapping_spans(spark):
    def redact_text(text):
        parts, cursor = [], 0
        for start, _, end, _ in reference_scan(text):
            if start >= cursor:
                parts += [text[cursor:start], "[REDACTED]"]
            cursor = max(cursor, end)
        return text and "".join(parts) + text[cursor:]

    texts = [
        *generate_fuzz_texts(200),
        *EDGE_CASE_TEXTS,
        *(f"{text} {SECRET_EXAMPLES['hex']}{text}" for text in EDGE_CASE_TEXTS),
    ]
    assert collect_sorted_rows(
        redact_secrets(create_documents_df(spark, texts))
    ) == list(enumerate(map(redact_text, texts)))


def test_plans_have_no_python_udfs(spark):
    docs = create_documents_df(spark, ["text"])
    for result_df in (trigrams.build_index(docs), redact_secrets(docs)):
        assert not re.search(
            "Python|Pandas|Arrow", get_explain_output(result_df, "simple")
        )
