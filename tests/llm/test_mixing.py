"""Test soft domain classification and the fitting of sampling rates to target weights."""

import json
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_doc_id,
    create_documents_df,
    split_words,
)
from tests.support import create_df, collect_sorted_rows, get_sample_snapshot_path
from wardflow.llm import plans
from wardflow.llm.domains import fit_domain_classifier
from wardflow.llm.mixing import Recipe, fit_mixture

TEXT_GENERATOR = TextGenerator(12)
LANGUAGES = ["en"] * 420 + ["de"] * 120 + ["es"] * 60
TEXTS = [
    TEXT_GENERATOR.prose(TEXT_GENERATOR.randrange(20, 80), lang) for lang in LANGUAGES
]
TEXTS += [
    TEXT_GENERATOR.prose(30, "en") + TEXT_GENERATOR.prose(30, "de") for _ in range(60)
] + EDGE_CASE_TEXTS
UNIFORM_WEIGHTS = dict.fromkeys(["de", "en", "es"], 1.0)


@pytest.fixture(scope="module")
def docs(spark):
    return create_documents_df(spark, TEXTS)


@pytest.fixture(scope="module")
def classifier(spark, docs):
    labels = list(enumerate(LANGUAGES))[::3]
    return fit_domain_classifier(
        docs, create_df(spark, "doc_id long, domain string", labels)
    )


def mixture_to_arrays(mixture):
    rows = collect_sorted_rows(
        mixture.rates, "doc_id", "n_tokens", "posterior", "rate", "copies"
    )
    _, tokens, posteriors, rates, copies = map(np.array, zip(*rows))
    return tokens[:, None] * posteriors, posteriors, rates, copies


def test_classifies_unlabelled_and_mixed_domain_texts(docs, classifier):
    classified_df = docs.select("doc_id", classifier.membership().alias("m")).select(
        "doc_id", "m.*"
    )
    _, tokens, posteriors = map(np.array, zip(*collect_sorted_rows(classified_df)))
    assert list(tokens) == [len(split_words(text)) for text in TEXTS]
    assert posteriors.sum(axis=1) == pytest.approx(1)
    assert [classifier.domains[i] for i in posteriors[:600].argmax(axis=1)] == LANGUAGES
    assert (posteriors[600:660, :2] > 0.001).all()
    assert posteriors[660] == pytest.approx([0.2, 0.7, 0.1])


def test_expected_and_sampled_token_counts_match_targets(docs, classifier):
    mixture = fit_mixture(
        docs, classifier, Recipe({"de": 2, "en": 2, "es": 1}, budget=0.8)
    )
    tokens, _, rates, copies = mixture_to_arrays(mixture)
    targets = 0.8 * tokens.sum() * np.array([0.4, 0.4, 0.2])
    assert mixture.converged and mixture.targets == pytest.approx(targets)
    assert rates @ tokens == pytest.approx(mixture.expected)
    assert mixture.expected == pytest.approx(targets, rel=1e-3)
    assert copies @ tokens == pytest.approx(targets, rel=0.15)
    assert (rates >= 0).all() and (np.abs(copies - rates) < 1).all()


def test_rates_match_numpy_gradient_descent(docs, classifier):
    mixture = fit_mixture(
        docs, classifier, Recipe(UNIFORM_WEIGHTS, max_rate=2), max_steps=3, tolerance=0
    )
    tokens, posteriors, actual_rates, _ = mixture_to_arrays(mixture)
    rates = np.ones(len(tokens))
    step_size = 1.0
    domain_sizes = tokens.sum(axis=0)
    for _ in range(3):
        residuals = (rates @ tokens - mixture.targets) / domain_sizes
        delta = (rates - step_size * posteriors @ residuals).clip(0, 2) - rates
        curvature = ((delta @ tokens) ** 2 / domain_sizes).sum()
        rates = rates + delta
        step_size = round(delta**2 @ tokens.sum(axis=1) / curvature, 2)
    assert actual_rates == pytest.approx(rates, abs=1e-6)


def test_overlapping_domains_converge_to_targets(docs, classifier):
    weak_classifier = replace(
        classifier, log_likelihoods=classifier.log_likelihoods / 60
    )
    recipe = Recipe({"de": 22, "en": 68, "es": 10}, budget=0.5)
    mixture = fit_mixture(docs, weak_classifier, recipe)
    tokens, posteriors, rates, _ = mixture_to_arrays(mixture)
    assert posteriors.max() < 0.9 and mixture.converged
    assert rates @ tokens == pytest.approx(mixture.targets, rel=1e-3)
    assert not fit_mixture(docs, weak_classifier, recipe, max_steps=1).converged


def test_reports_shortfall_when_target_exceeds_max_rate(docs, classifier):
    mixture = fit_mixture(
        docs, classifier, Recipe({"es": 1.0, "absent": 5.0}, max_rate=2)
    )
    tokens, _, rates, _ = mixture_to_arrays(mixture)
    assert rates[540:600] == pytest.approx(2) and rates[:540].max() < 0.01
    assert mixture.expected[2] == pytest.approx(2 * tokens[:, 2].sum(), rel=0.01)
    assert mixture.converged and mixture.targets[2] == pytest.approx(tokens.sum())


def test_fill_increases_budget_until_smallest_domain_is_nearly_exhausted(
    docs, classifier
):
    mixture = fit_mixture(docs, classifier, Recipe(budget=0.1, max_rate=1, fill=True))
    tokens, _, rates, _ = mixture_to_arrays(mixture)
    assert rates @ tokens == pytest.approx(mixture.targets, rel=1e-3)
    domain_shares = tokens.sum(axis=0) / tokens.sum()
    max_feasible_budget = np.sqrt(domain_shares[2]) * np.sqrt(domain_shares).sum()
    assert mixture.recipe.budget == pytest.approx(
        1 - 1.1 * (1 - max_feasible_budget), abs=1e-6
    )
    assert rates[540:600] == pytest.approx(
        mixture.recipe.budget / max_feasible_budget, rel=1e-3
    )


@pytest.mark.parametrize(
    "available, budget",
    [
        ([7, 7, 7], 2),
        ([7, 0, 7], 2),
        ([9, 10, 11], 1.78),
        ([1, 500, 500], 0.5),
        ([0, 0, 0], 0.5),
    ],
)
def test_filled_budget_is_bounded_by_min_budget_and_max_rate(available, budget):
    recipe = Recipe(UNIFORM_WEIGHTS, budget=0.5, max_rate=2, fill=True)
    assert recipe.filled(
        list(UNIFORM_WEIGHTS), np.array(available, float)
    ).budget == pytest.approx(budget)


def test_draw_applies_copy_count_to_each_duplicate_row(docs, classifier):
    duplicated_df = docs.union(docs).withColumn("note", F.lit("kept"))
    mixture = fit_mixture(duplicated_df, classifier, Recipe(UNIFORM_WEIGHTS))
    copy_counts = collect_by_doc_id(mixture.rates.select("doc_id", "copies").distinct())
    expected = [
        (i, TEXTS[i], "kept")
        for i in sorted(copy_counts)
        for _ in range(copy_counts[i]["copies"])
    ]
    assert collect_sorted_rows(mixture.draw(duplicated_df)) == [
        row for row in expected for _ in range(2)
    ]


def test_falls_back_to_single_domain_and_uniform_rate_without_labels(spark, docs):
    classifier = fit_domain_classifier(
        docs, create_df(spark, "doc_id long, domain string", [])
    )
    mixture = fit_mixture(docs, classifier, Recipe(budget=0.25))
    assert mixture.domains == ["all"] and set(
        collect_sorted_rows(mixture.rates, "rate")
    ) == {(0.25,)}


def test_upsamples_underrepresented_languages_in_sample_data(spark):
    data_dir = get_sample_snapshot_path("sf0.01")
    languages = (
        plans.read_table(spark, data_dir, "documents")
        .select("doc_id", "lang")
        .toPandas()
    )
    mixed_pdf = plans.domain_mixing(spark, data_dir).toPandas().merge(languages)
    assert (
        len(mixed_pdf) == len(languages)
        and (mixed_pdf.domain == mixed_pdf.lang).mean() > 0.95
    )
    assert list(mixed_pdf.expected_tokens) == pytest.approx(
        list(mixed_pdf.target_tokens), rel=1e-3
    )
    totals = (mixed_pdf.rate * mixed_pdf.n_tokens) @ pd.DataFrame(
        map(json.loads, mixed_pdf.posteriors)
    )
    assert dict(totals) == pytest.approx(
        dict(zip(mixed_pdf.domain, mixed_pdf.target_tokens)), rel=1e-3
    )
    rates = mixed_pdf.groupby("domain").rate.mean()
    assert rates.pop("en") < 1 < rates.min()


def test_rejects_invalid_recipes(docs, classifier):
    with pytest.raises(ValueError, match="not negative"):
        Recipe({"en": -1.0})
    with pytest.raises(ValueError, match="none of the domains"):
        fit_mixture(docs, classifier, Recipe({"absent": 1.0}))
