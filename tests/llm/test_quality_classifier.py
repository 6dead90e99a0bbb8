"""The quality classifier and its parts. The junk texts are made up for the tests."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_TEXTS, TextGenerator, create_documents_df
from tests.support import create_df, collect_sorted_rows, get_sample_snapshot_path
from wardflow.llm import plans
from wardflow.llm.corpus import sample_labelled_docs
from wardflow.llm.network import fit_network, fit_temperature
from wardflow.llm.quality_classifier import fit_quality_classifier
from wardflow.llm.word_vectors import fit_word_vectors

LABEL_SCHEMA = "doc_id long, quality int"
TEXT_GENERATOR = TextGenerator(9)
TEXTS = [
    TEXT_GENERATOR.prose(80) if doc_id % 4 else TEXT_GENERATOR.junk(80)
    for doc_id in range(240)
]
LABELS = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(len(TEXTS))]


def collect_scores(model, docs):
    return [
        score for _, score in collect_sorted_rows(docs.select("doc_id", model.score()))
    ]


@pytest.fixture(scope="module")
def model(spark):
    return plans.train_quality_model(
        create_documents_df(spark, TEXTS), create_df(spark, LABEL_SCHEMA, LABELS)
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark):
    data_dir = get_sample_snapshot_path("sf0.1")
    scored_pdf = plans.quality_scores(spark, data_dir).toPandas()
    assert len(scored_pdf) == plans.read_table(spark, data_dir, "documents").count()
    assert scored_pdf.held_out.equals(
        scored_pdf.doc_id.map(lambda i: zlib.crc32(b"%d" % i) % 3 == 1)
    )
    assert (
        scored_pdf.score.between(0, 1).all()
        and (scored_pdf.predicted == (scored_pdf.score >= 0.5)).all()
    )
    held_out = scored_pdf[scored_pdf.held_out].merge(
        plans.read_table(spark, data_dir, "labels").toPandas()
    )
    error_rate = (held_out.predicted != held_out.quality).mean()
    low_quality_rate = 1 - held_out.quality.mean()
    assert error_rate < 0.35 * low_quality_rate
    assert np.minimum(held_out.score, 1 - held_out.score).mean() == pytest.approx(
        error_rate, abs=0.03
    )


def test_scores_are_independent_of_held_out_labels_and_partitioning(spark, model):
    flipped_quality = F.when(plans.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels = create_df(spark, LABEL_SCHEMA, LABELS).withColumn(
        "quality", flipped_quality
    )
    docs = create_documents_df(spark, TEXTS, partitions=7)
    assert collect_scores(
        plans.train_quality_model(docs, labels), docs
    ) == collect_scores(model, create_documents_df(spark, TEXTS))


def test_filters_unseen_documents_using_full_text(spark, model):
    mostly_junk = TEXT_GENERATOR.prose(5_000) + TEXT_GENERATOR.junk(100_000)
    texts = [
        TEXT_GENERATOR.prose(80),
        TEXT_GENERATOR.junk(80),
        TEXT_GENERATOR.prose(100_000),
        mostly_junk,
    ]
    assert collect_sorted_rows(
        model.keep(create_documents_df(spark, texts)), "doc_id"
    ) == [(0,), (2,)]


def test_scores_edge_case_texts_and_treats_null_as_empty(spark, model):
    scores = collect_scores(model, create_documents_df(spark, EDGE_CASE_TEXTS))
    assert all(0 <= score <= 1 for score in scores) and len(set(scores[:3])) == 1


@pytest.mark.parametrize(
    "labels, score", [([], 0.5), ([(0, 1), (1, 1), (2, None)], 0.75)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    docs = create_documents_df(spark, TEXTS[:4])
    model = fit_quality_classifier(docs, create_df(spark, LABEL_SCHEMA, labels))
    assert collect_scores(model, docs) == [score] * 4


def test_training_sample_is_bounded_and_ignores_invalid_labels(spark):
    docs = create_df(
        spark, "doc_id long, text string", [(1, "a"), (1, "b"), (2, None), (3, "c")]
    )
    labels = create_df(
        spark, LABEL_SCHEMA, [(1, 1), (1, 0), (2, 1), (3, None), (None, 1), (9, 1)]
    )
    sample = sample_labelled_docs(docs, labels, "quality", 10)
    assert collect_sorted_rows(sample, "doc_id", "label", "text") == [
        (1, 0, "b"),
        (2, 1, ""),
    ]
    assert sample_labelled_docs(docs, labels, "quality", 1).count() == 1


def test_words_with_same_context_have_same_embedding(spark):
    texts = ["the grey cat sat down", "the grey dog sat down", "we all ran far away"]
    model = fit_word_vectors(create_documents_df(spark, texts))
    cat, dog, ran = (
        model.vectors[model.vocabulary.index(w)] for w in (b"cat", b"dog", b"ran")
    )
    assert cat @ dog == pytest.approx(1) and cat @ ran < 0.5
    pooled = model.pool(pa.array([b"cat ran " * 5_000]))[0]
    assert pooled[: len(cat)] == pytest.approx((cat + ran) / 2, abs=1e-4)


def test_network_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(0).normal(size=(1_500, 2))
    labels = (features.prod(axis=1) > 0).astype(float)
    network = fit_network(features[:1_000], labels[:1_000], hidden_units=16, seed=0)
    assert (
        network.probabilities(features[1_000:]).round() == labels[1_000:]
    ).mean() > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.logistic(size=len(logits)) < logits).astype(float)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)
