"""Resample a corpus to target domain weights under soft domain membership.

A document with t tokens, posterior p and sampling rate r contributes an expected r * t * p[d]
tokens to domain d. Rates are fitted by projected gradient descent within [0, max_rate], minimizing
the squared residuals against the domain targets, each divided by the domain's size. Per token, the
gradient is 1-Lipschitz in the rates, so a step size of 1 is always safe. That is far too small when
domains overlap, so each step size comes from the curvature along the previous step (Birgin,
Martínez and Raydan, "Nonmonotone Spectral Projected Gradient Methods on Convex Sets", 2000).

Each step is one aggregation over all documents. A document's gradient is the dot product of its
posterior and the relative residuals, so its rate can be recomputed from the step history. No rates
are persisted between steps, and only one value per domain plus two scalars leave the executors.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.llm.corpus import Batches, map_batches, text_or_empty
from wardflow.llm.domains import DomainClassifier
from wardflow.llm.expressions import array_literal, total
from wardflow.sources.scratch import store

# Nonmonotone line search: the loss may rise, but not above its maximum over this many prior steps.
_STEP_HISTORY_SIZE = 10
_MAX_STEP_LENGTH = 10_000.0

# For infeasible targets, stop once no rates can reduce the loss by more than this fraction.
_LOSS_TOLERANCE = 1e-3

# Dropping documents also drops some of the scarcest domain's tokens, so a filled budget drops
# this multiple of what it would need to if domains did not overlap.
_OVERLAP_ALLOWANCE = 1.1


@dataclass(frozen=True)
class Recipe:
    """Sampling config: ``budget`` times the corpus's tokens, with rates capped at ``max_rate``.

    ``weights`` are the relative domain targets. Omitted domains get zero weight, and the weight of
    a domain with no tokens is redistributed. Without weights, each domain's target is proportional
    to its size raised to the power ``flattening``, which upsamples small domains.

    With ``fill``, the budget is a minimum and grows as long as every domain can supply its share. A
    corpus that already matches the target weights is then repeated in full ``max_rate`` times.
    """

    weights: Mapping[str, float] | None = None
    flattening: float = 0.5
    budget: float = 1.0
    max_rate: float = 4.0
    seed: int = 0
    fill: bool = False

    def __post_init__(self):
        values = [
            self.budget,
            self.max_rate,
            self.flattening,
            *(self.weights or {}).values(),
        ]
        if not all(math.isfinite(value) and value >= 0 for value in values):
            raise ValueError("a recipe's numbers must be finite and not negative")

    @property
    def even_rate(self) -> float:
        """The uniform sampling rate used to initialize gradient descent."""
        return float(min(self.budget, self.max_rate))

    def targets(self, domains: Sequence[str], available: np.ndarray) -> np.ndarray:
        """Return the target token count for each domain."""
        return self.budget * available.sum() * self._shares(domains, available)

    def filled(self, domains: Sequence[str], available: np.ndarray) -> "Recipe":
        """Return this recipe, with its budget expanded to the ``available`` tokens if ``fill``."""
        if not (self.fill and available.any()):
            return self
        required = available.sum() * self._shares(domains, available)
        shortfall = 1 - (available[required > 0] / required[required > 0]).min()
        feasible_budget = (
            round(float(1 - _OVERLAP_ALLOWANCE * shortfall), 6) * self.max_rate
        )
        return replace(self, budget=max(self.budget, feasible_budget))

    def _shares(self, domains: Sequence[str], available: np.ndarray) -> np.ndarray:
        if self.weights is None:
            weights = available**self.flattening
        else:
            weights = np.array([self.weights.get(domain, 0.0) for domain in domains])
        weights = np.where(available > 0, weights, 0.0)
        if available.any() and not weights.any():
            raise ValueError(f"the weights name none of the domains {list(domains)}")
        return weights / (weights.sum() or 1)


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates for a corpus.

    If ``converged``, ``expected`` is as close to ``targets`` as the rate bounds allow.

    ``members`` has one row per input row: ``doc_id``, ``content`` (a text hash), ``n_tokens`` and
    ``posterior``. Each entry in ``steps`` is the per-domain relative residuals times the step size.
    """

    classifier: DomainClassifier
    recipe: Recipe
    members: DataFrame
    steps: list[list[float]]
    targets: np.ndarray
    expected: np.ndarray
    converged: bool

    @property
    def domains(self) -> list[str]:
        return self.classifier.domains

    @property
    def rates(self) -> DataFrame:
        """``members`` with ``rate`` and ``copies``, the rate after unbiased stochastic rounding."""
        return self._decided(self.members)

    def draw(self, docs: DataFrame) -> DataFrame:
        """Resample ``docs``, emitting each row ``copies`` times with all its columns.

        Rows are reclassified, which is cheaper than shuffling their text to join with the rates.
        """
        members = _classify_members(docs, self.classifier, F.struct("*").alias("row"))
        copies = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
        return self._decided(members).select("row", copies).select("row.*")

    def _decided(self, members: DataFrame) -> DataFrame:
        row_hash = F.xxhash64("doc_id", "content", F.lit(self.recipe.seed))
        rates = members.withColumn(
            "rate", _compute_rate_after_steps(self.steps, self.recipe)
        )
        uniform_noise = F.shiftrightunsigned(row_hash, 11) / 2**53
        return rates.withColumn("copies", F.floor(F.col("rate") + uniform_noise))


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    recipe: Recipe = Recipe(),
    max_steps: int = 100,
    tolerance: float = 1e-4,
) -> Mixture:
    """Fit a sampling rate for every row of ``docs``.

    The fit converges once each domain's residual is within ``tolerance`` times its size, or a lower
    bound on the loss shows that the rate bounds allow no closer fit. If ``max_steps`` is reached
    first, the best rates so far are returned with ``converged=False``.

    Duplicate rows each count and get the same rate and copies; a null id is treated like any other.
    Texts with no tokens do not affect the fit and get the rate of an average document.
    """
    members = store(_classify_members(docs, classifier))
    available = _sum_over_tokens(
        members, lambda posteriors: posteriors, len(classifier.domains)
    )
    recipe = recipe.filled(classifier.domains, available)
    targets = recipe.targets(classifier.domains, available)
    sizes = available.clip(1e-9)

    def compute_loss(residuals: np.ndarray) -> float:
        return float((residuals**2 / sizes).sum() / 2)

    def has_converged(expected: np.ndarray) -> bool:
        within_tolerance = bool((np.abs(expected - targets) <= tolerance * sizes).all())
        return within_tolerance or loss_lower_bound >= (
            1 - _LOSS_TOLERANCE
        ) * compute_loss(expected - targets)

    history = [available * recipe.even_rate]
    steps = []
    step_size, loss_lower_bound = 1.0, 0.0
    for _ in range(max_steps):
        if has_converged(history[-1]):
            break
        # Round so that the result does not depend on the summation order across executors.
        rel_residuals = ((history[-1] - targets) / sizes).round(8)
        step = (step_size * rel_residuals).tolist()
        candidate, squared_change, neg_gradient = _evaluate_step(
            members, steps, step, recipe
        )
        # By duality, any residual vector gives a lower bound on the loss.
        bound = recipe.max_rate * neg_gradient / step_size - rel_residuals @ (
            targets + sizes * rel_residuals / 2
        )
        loss_lower_bound = max(loss_lower_bound, float(bound))
        max_recent_loss = max(
            compute_loss(expected - targets)
            for expected in history[-_STEP_HISTORY_SIZE:]
        )
        if step_size > 1 and compute_loss(candidate - targets) >= max_recent_loss:
            step_size = max(step_size / 4, 1.0)
            continue
        curvature = 2 * compute_loss(candidate - history[-1])
        step_size = float(
            np.clip(squared_change / (curvature or 1), 1, _MAX_STEP_LENGTH).round(2)
        )
        history.append(candidate)
        steps.append(step)

    best_idx = int(
        np.argmin([compute_loss(expected - targets) for expected in history])
    )
    converged = has_converged(history[best_idx]) or has_converged(history[-1])
    return Mixture(
        classifier,
        recipe,
        members,
        steps[:best_idx],
        targets,
        history[best_idx],
        converged,
    )


def _classify_members(
    docs: DataFrame, classifier: DomainClassifier, *extra_columns: Column
) -> DataFrame:
    content_hash = F.xxhash64(text_or_empty()).alias("content")
    classified = docs.select(
        "doc_id", content_hash, *extra_columns, classifier.membership().alias("member")
    )
    return classified.select("*", "member.*").drop("member")


def _evaluate_step(
    members: DataFrame, steps: list[list[float]], next_step: list[float], recipe: Recipe
) -> tuple[np.ndarray, float, float]:
    """Apply ``next_step`` after ``steps`` and return three token-weighted sums.

    These are the expected tokens per domain, the squared rate change, and ``min(gradient, 0)``.
    """

    def compute_metrics(posteriors: np.ndarray) -> np.ndarray:
        rates = np.full(len(posteriors), recipe.even_rate)
        for step in [*steps, next_step]:
            gradients = np.einsum("ij,j->i", posteriors, step)
            prev_rates = rates
            rates = (rates - gradients).clip(0, recipe.max_rate)
        contributions = posteriors * rates[:, None]
        return np.column_stack(
            [contributions, (rates - prev_rates) ** 2, gradients.clip(max=0)]
        )

    sums = _sum_over_tokens(members, compute_metrics, len(next_step) + 2)
    return sums[:-2], sums[-2], sums[-1]


def _sum_over_tokens(
    members: DataFrame, metrics_fn: Callable[[np.ndarray], np.ndarray], n_metrics: int
) -> np.ndarray:
    """Sum the ``n_metrics`` values ``metrics_fn`` returns per posterior, weighted by tokens."""

    def sum_partition(batches: Batches) -> Batches:
        sums = np.zeros(n_metrics)
        for batch in filter(len, batches):
            posteriors = batch["posterior"].flatten().to_numpy().reshape(len(batch), -1)
            sums += np.einsum(
                "i,ij->j", batch["n_tokens"].to_numpy(), metrics_fn(posteriors)
            )
        yield pa.record_batch({"place": np.arange(n_metrics), "sum": sums})

    partial_sums = map_batches(
        members.select("n_tokens", "posterior"), sum_partition, "place long, sum double"
    )
    totals = dict(partial_sums.groupBy("place").sum("sum").collect())
    return np.array([totals.get(i, 0.0) for i in range(n_metrics)])


def _compute_rate_after_steps(steps: list[list[float]], recipe: Recipe) -> Column:
    def apply_step(rate: Column, step: Column) -> Column:
        gradient = total(
            F.zip_with("posterior", step, lambda prob, residual: prob * residual),
            "double",
        )
        return F.least(
            F.greatest(rate - gradient, F.lit(0.0)), F.lit(float(recipe.max_rate))
        )

    return F.aggregate(
        array_literal(steps, "array<array<double>>"),
        F.lit(recipe.even_rate),
        apply_step,
    )
