"""Soft domain membership from a naive Bayes classifier over hashed words."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.corpus import sample_labelled_docs, apply_batch_udf
from wardflow.llm.words import Words
from wardflow.sources.scratch import release, store

# These limits cap the collected and broadcast model at 32 MB.
MAX_DOMAINS = 256
_NUM_HASH_BUCKETS = 1 << 14

_SMOOTHING = 0.1

# Naive Bayes assumes words are independent, so it is overconfident on long texts. Scaling the mean
# log-likelihood by at most this word count lets a mixed text belong to several domains.
_INDEPENDENT_WORDS = 8


@dataclass(frozen=True)
class DomainClassifier:
    domains: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray

    def membership(self, column: str = "text") -> Column:
        """Return a struct of ``n_tokens`` (whitespace-delimited) and a ``posterior`` per domain.

        Empty or null text has zero tokens, and its posterior equals the domain priors.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)

        def classify(texts: pa.Array) -> list[dict]:
            return list(
                map(broadcast_model.value._classify, _hash_words_to_buckets(texts))
            )

        return apply_batch_udf(
            classify, "struct<n_tokens: long, posterior: array<double>>", column
        )

    def _classify(self, buckets: np.ndarray) -> dict:
        n_tokens = len(buckets)
        buckets, counts = np.unique(buckets, return_counts=True)
        log_likelihood = (
            counts
            @ self.log_likelihoods[buckets]
            / max(1, n_tokens / _INDEPENDENT_WORDS)
        )
        scores = self.log_priors + log_likelihood
        exp_scores = np.exp(scores - scores.max())
        return {"n_tokens": n_tokens, "posterior": exp_scores / exp_scores.sum()}


def fit_domain_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "domain",
    max_training_rows: int = 10_000,
) -> DomainClassifier:
    """Fit a classifier to ``label_column`` of ``labels`` on up to ``max_training_rows`` documents.

    Null labels and ids are ignored, and conflicting labels resolve to the minimum. If there are no
    labels, all documents belong to the single domain ``all``.
    """
    domain_labels = labels.select(
        "doc_id", F.col(label_column).cast("string").alias("domain")
    )
    sample = store(
        sample_labelled_docs(docs, domain_labels, "domain", max_training_rows)
    )
    doc_counts = dict(sample.groupBy("label").count().collect()) or {"all": 1}
    if len(doc_counts) > MAX_DOMAINS:
        raise ValueError(
            f"{label_column} has {len(doc_counts)} values; at most {MAX_DOMAINS} can be domains"
        )
    domains = sorted(doc_counts)

    hashed_docs = sample.select(
        "label", apply_batch_udf(_hash_words_to_buckets, "array<int>").alias("slots")
    )
    hashed_words = hashed_docs.select(
        "label", F.explode_outer("slots").alias("slot")
    ).dropna()
    entries = F.collect_list(F.struct("slot", "count")).alias("entries")
    bucket_counts = (
        hashed_words.groupBy("label", "slot")
        .count()
        .groupBy("label")
        .agg(entries)
        .toArrow()
    )
    release(sample)
    counts = np.zeros((_NUM_HASH_BUCKETS, len(domains)))
    for domain, domain_entries in zip(
        bucket_counts["label"].to_pylist(), bucket_counts["entries"]
    ):
        buckets, frequencies = (
            column.to_numpy() for column in domain_entries.values.flatten()
        )
        counts[buckets, domains.index(domain)] = frequencies

    # Smooth towards the pooled frequencies so that an unseen word does not favor any domain.
    pooled = (counts.sum(axis=1, keepdims=True) + 1) / (
        counts.sum() + _NUM_HASH_BUCKETS
    )
    likelihoods = (1 - _SMOOTHING) * counts / counts.sum(axis=0).clip(
        1
    ) + _SMOOTHING * pooled
    priors = np.array([doc_counts[domain] for domain in domains]) / sum(
        doc_counts.values()
    )
    return DomainClassifier(domains, np.log(priors), np.log(likelihoods))


def _hash_words_to_buckets(texts: pa.Array) -> list[np.ndarray]:
    """Return the hash bucket of every word, as one array per text."""
    words = Words.of(texts)
    return words.per_text((words.hashes() % _NUM_HASH_BUCKETS).astype(np.int32))
