"""Document quality classifier: a calibrated MLP over pooled random-indexing word vectors."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from wardflow.llm.corpus import sample_labelled_docs, apply_batch_udf
from wardflow.llm.network import MLPClassifier, fit_network
from wardflow.llm.word_vectors import WordVectors, fit_word_vectors

THRESHOLD = 0.5


@dataclass(frozen=True)
class QualityClassifier:
    """A trained quality model, about 1 MB regardless of corpus size."""

    word_vectors: WordVectors
    network: MLPClassifier

    def score(self, column: str = "text") -> Column:
        """Return the probability of label 1, using only the full text. Null is treated as empty."""
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)

        def predict_batch(texts: pa.Array) -> np.ndarray:
            model = broadcast_model.value
            # Round because the low-order bits of a matrix product vary with batch size.
            return model.network.probabilities(model.word_vectors.pool(texts)).round(9)

        return apply_batch_udf(predict_batch, "double", column)

    def keep(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Filter to rows scoring at least ``threshold``, including duplicates and null ids."""
        return docs.filter(self.score() >= threshold)


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_training_rows: int = 20_000,
    hidden_units: int = 32,
    seed: int = 0,
) -> QualityClassifier:
    """Fit a classifier on the 0/1 ``label_col`` of ``labels``, joined to ``docs`` on ``doc_id``.

    Word vectors are fitted on all of ``docs``. The network is trained on the pooled vectors of at
    most ``max_training_rows`` labelled documents. Null labels and ids are ignored, and conflicting
    labels resolve to the minimum. With no labels every score is 0.5; with a single class, scores
    are biased towards that class.
    """
    word_vectors = fit_word_vectors(docs)
    bc_vectors = docs.sparkSession.sparkContext.broadcast(word_vectors)
    pooled = apply_batch_udf(
        lambda texts: list(bc_vectors.value.pool(texts)), "array<float>"
    )
    sample = sample_labelled_docs(docs, labels, label_col, max_training_rows)
    examples = (
        sample.select("doc_id", "label", pooled.alias("pooled"))
        .toArrow()
        .sort_by("doc_id")
    )

    values = examples["pooled"].combine_chunks().flatten().to_numpy().astype(np.float64)
    features = values.reshape(-1, word_vectors.pooled_size)
    targets = (examples["label"].to_numpy() > 0).astype(np.float64)
    return QualityClassifier(
        word_vectors, fit_network(features, targets, hidden_units, seed)
    )
