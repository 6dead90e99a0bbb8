"""The corpus pipeline on planted cases. The junk and the password are made up for the tests."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    TextGenerator,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows
from wardflow.llm.plans import read_table
from wardflow.sources.scratch import store

TEXT_GENERATOR = TextGenerator(14)
LANGUAGES = ["en", "en", "en", "en", "en", "de"]
CLEAN_TEXTS = {
    doc_id: TEXT_GENERATOR.prose(600, LANGUAGES[doc_id % 6]) for doc_id in range(120)
}
JUNK_TEXTS = {
    doc_id: TEXT_GENERATOR.junk(600, LANGUAGES[doc_id % 6])
    for doc_id in range(120, 180)
}
TEXTS_WITH_SECRETS = {
    n: f"{TEXT_GENERATOR.prose(600, LANGUAGES[n % 6])}password=made-up-{n} é"
    for n in range(180, 198)
}
DUPLICATE_TEXTS = {
    204: CLEAN_TEXTS[0],
    205: CLEAN_TEXTS[1].replace("\n", " "),
    206: CLEAN_TEXTS[2] + "er",
}
TEXTS = CLEAN_TEXTS | JUNK_TEXTS | TEXTS_WITH_SECRETS | DUPLICATE_TEXTS
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def snapshot(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    rows = [(n, text, LANGUAGES[n % 6], "web", len(text)) for n, text in TEXTS.items()]
    create_df(spark, DOCUMENT_SCHEMA, rows).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = [
        (doc_id, int(doc_id in CLEAN_TEXTS)) for doc_id in CLEAN_TEXTS | JUNK_TEXTS
    ]
    create_df(spark, "doc_id long, quality int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def outputs(spark, snapshot):
    docs = read_table(spark, snapshot, "documents")
    outputs = {}
    for name, stage in STAGES.items():
        docs = outputs[name] = store(stage(spark, docs, snapshot))
    return outputs


def get_stage_texts(outputs, name):
    assert (
        outputs[name].dtypes
        == create_df(outputs[name].sparkSession, DOCUMENT_SCHEMA, []).dtypes
    )
    rows = collect_sorted_rows(outputs[name], "doc_id", "text", "n_chars")
    assert all(len(text) == n_chars for _, text, n_chars in rows)
    assert len({row[0] for row in rows}) == len(rows)
    return {doc_id: text for doc_id, text, _ in rows}


def test_quality_filter_drops_only_junk_documents(outputs):
    assert (
        get_stage_texts(outputs, "quality_classifier")
        == CLEAN_TEXTS | TEXTS_WITH_SECRETS | DUPLICATE_TEXTS
    )


def test_removes_exact_and_near_duplicates(outputs):
    assert (
        get_stage_texts(outputs, "simhash_near_dedup")
        == CLEAN_TEXTS | TEXTS_WITH_SECRETS
    )


def test_redacts_secrets_without_dropping_documents(outputs):
    redacted = {
        n: text.replace(f"password=made-up-{n}", "[REDACTED]")
        for n, text in TEXTS_WITH_SECRETS.items()
    }
    assert get_stage_texts(outputs, "secret_scan") == CLEAN_TEXTS | redacted


def test_mixing_increases_minority_language_share_without_duplicates(outputs):
    before = get_stage_texts(outputs, "secret_scan")
    after = get_stage_texts(outputs, "domain_mixing")
    assert after.items() < before.items()
    assert Counter(LANGUAGES[doc_id % 6] for doc_id in after)["de"] / len(after) > 0.25


def test_mixing_preserves_monolingual_corpus(spark, snapshot, outputs):
    english_df = outputs["secret_scan"].filter("lang = 'en'")
    assert collect_sorted_rows(
        STAGES["domain_mixing"](spark, english_df, snapshot)
    ) == collect_sorted_rows(english_df)


def test_end_to_end_run_packs_exactly_the_mixed_documents(spark, snapshot, outputs):
    packed_df = corpus_pipeline.run(spark, snapshot)
    assert collect_sorted_rows(packed_df) == collect_sorted_rows(outputs["packing"])
    totals = collect_sorted_rows(
        packed_df.groupBy("doc_id", "doc_tokens").sum("length")
    )
    assert [doc_id for doc_id, *_ in totals] == list(
        get_stage_texts(outputs, "domain_mixing")
    )
    assert all(tokens == packed_tokens for _, tokens, packed_tokens in totals)


def test_empty_input_produces_no_sequences(spark, tmp_path):
    create_df(spark, DOCUMENT_SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    create_df(spark, "doc_id long, quality int", []).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_cases_and_preserves_extra_columns(spark, snapshot, name):
    rows = [
        (n, TEXTS[n], LANGUAGES[n % 6], None, None)
        for n in (*range(110, 130), 110, 110)
    ]
    rows += [
        (n, text, None, None, None)
        for n, text in enumerate([*EDGE_CASE_TEXTS, CLEAN_TEXTS[9] * 100])
    ]
    docs = create_df(
        spark,
        DOCUMENT_SCHEMA,
        [*rows, (None, TEXTS_WITH_SECRETS[180], "en", "web", 0), (None,) * 5],
    )
    baseline = STAGES[name](spark, docs, snapshot).toArrow()
    actual = STAGES[name](spark, with_conflicting_columns(docs), snapshot).toArrow()
    assert len(baseline) > 0 and collect_sorted_rows(
        actual, *baseline.column_names
    ) == collect_sorted_rows(baseline)
    if name != "packing":
        assert set(collect_sorted_rows(actual, *CONFLICTING_COLUMN_NAMES)) == {
            tuple(CONFLICTING_COLUMN_NAMES)
        }
