"""Heuristic quality rules evaluated as a short-circuit cascade, using only built-in functions.

Evaluation stops at the first rule that rejects a document, so rule order affects the cost but never
the result. For independent rules the optimal order is by rejection rate per unit of cost
(Hellerstein and Stonebraker, "Predicate Migration", 1993). Both are measured on a sample.

Words are split on ASCII whitespace, and lines on line feeds.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.llm.corpus import text_or_empty
from wardflow.llm.expressions import let, total

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SAMPLE_ROWS = 2_000

_CONTROL_WHITESPACE = "\t\n\x0b\x0c\r"


def words(text: Column) -> Column:
    """Split text into words. Splitting on one literal is much faster than matching each word."""
    return F.array_remove(F.split(_normalize_whitespace(text), " "), "")


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def word_char_count(text: Column) -> Column:
    return F.length(F.replace(_normalize_whitespace(text), F.lit(" "))).cast("long")


def symbol_count(text: Column) -> Column:
    return _count_chars(text, "#*$%&|<>")


def duplicate_lines(text: Column) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    n_dups = let(
        _non_blank_lines(text),
        lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
    )
    return n_dups.cast("long")


def repeated_word_count(text: Column, window: int = REPEAT_WINDOW) -> Column:
    """Count the words covered by repeated n-grams of ``window`` words, compared by 64-bit hash."""

    def count_from_words(all_words: Column) -> Column:
        def hash_ngram(start: Column) -> Column:
            return F.xxhash64(*(all_words[start + offset] for offset in range(window)))

        hashes = F.transform(
            F.sequence(F.lit(0), F.size(all_words) - window), hash_ngram
        )
        return F.when(
            F.size(all_words) >= window, let(hashes, count_from_hashes)
        ).otherwise(0)

    def count_from_hashes(hashes: Column) -> Column:
        ngrams = F.transform(
            hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))
        )
        n_covered = let(
            let(F.sort_array(ngrams), find_duplicate_starts), count_covered_words
        )
        return F.when(
            F.size(F.array_distinct(hashes)) < F.size(hashes), n_covered
        ).otherwise(0)

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["hash"].isin(
                F.get(ngrams, i - 1)["hash"], F.get(ngrams, i + 1)["hash"]
            )

        return F.sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def non_overlapping_length(start: Column, i: Column) -> Column:
            return F.least(F.get(starts, i + 1) - start, F.lit(window))

        return total(F.transform(starts, non_overlapping_length))

    return let(words(text), count_from_words)


def _normalize_whitespace(text: Column) -> Column:
    for char in _CONTROL_WHITESPACE:
        text = F.replace(text, F.lit(char), F.lit(" "))
    return text


def _count_chars(text: Column, character_class: str) -> Column:
    """Count matching characters. Fast when they are rare: Java skips the rest in a tight loop."""
    return F.length(F.regexp_replace(text, f"[^{character_class}]+", "")).cast("long")


def _non_blank_lines(text: Column) -> Column:
    return F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^ {_CONTROL_WHITESPACE}]")
    )


def _matching_line_fraction(text: Column, pattern: str) -> Column:
    def compute_fraction(lines: Column) -> Column:
        matching = F.filter(lines, lambda line: line.rlike(pattern))
        return F.try_divide(F.size(matching), F.size(lines))

    return let(_non_blank_lines(text), compute_fraction)


def _duplicate_line_fraction(text: Column) -> Column:
    def compute_fraction(lines: Column) -> Column:
        deduped_text = F.array_join(F.array_distinct(lines), "")
        full_text = F.array_join(lines, "")
        return 1 - F.try_divide(F.length(deduped_text), F.length(full_text))

    return let(_non_blank_lines(text), compute_fraction)


def _has_abnormal_word_length(text: Column) -> Column:
    return let(
        F.try_divide(word_char_count(text), word_count(text)),
        lambda mean: ~mean.between(2, 20),
    )


def _consecutive_repeat_count(text: Column) -> Column:
    """Count the words that repeat the previous word."""
    return F.regexp_count(text, F.lit(r"\s(\S++)(?=\s+\1(?!\S))"))


def _too_short(n_words: Column) -> Column:
    return n_words < MIN_WORDS


def _too_repetitive(n_repeat_words: Column, n_words: Column) -> Column:
    return 100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words


@dataclass(frozen=True)
class Rule:
    """A quality rule. ``rejects`` builds a predicate on the text; a null result is a pass."""

    name: str
    rejects: Callable[[Column], Column]


BASE_RULES = (
    Rule("too_short", lambda text: _too_short(word_count(text))),
    Rule(
        "repetitive",
        lambda text: _too_repetitive(repeated_word_count(text), word_count(text)),
    ),
)
# Language-agnostic rules similar to those in Rae et al., "Scaling Language Models" (2021).
CONTENT_RULES = (
    Rule("symbols", lambda text: symbol_count(text) > 0.04 * F.length(text)),
    Rule("shouting", lambda text: _count_chars(text, r"\p{Lu}") > 0.4 * F.length(text)),
    Rule("digits", lambda text: _count_chars(text, "0-9") > 0.4 * F.length(text)),
    Rule("word_length", _has_abnormal_word_length),
    Rule("duplicate_lines", lambda text: _duplicate_line_fraction(text) > 0.3),
    Rule(
        "stutter", lambda text: _consecutive_repeat_count(text) > 0.05 * F.length(text)
    ),
    Rule(
        "bullet_list", lambda text: _matching_line_fraction(text, r"^\s*[-*•·]\s") > 0.9
    ),
    Rule(
        "teasers", lambda text: _matching_line_fraction(text, r"(\.\.\.|…)\s*$") > 0.5
    ),
    Rule("filler", lambda text: text.rlike("(?i)lorem ipsum")),
    Rule(
        "garbled",
        lambda text: _count_chars(text, r"\x00-\x08\uFFFD") > 0.01 * F.length(text),
    ),
)
RULES = (*BASE_RULES, *CONTENT_RULES)


@dataclass(frozen=True)
class RuleEstimate:
    rule: Rule
    rejection_rate: float
    nanoseconds: float


def estimate_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> list[RuleEstimate]:
    """Estimate each rule's rejection rate and mean runtime on about ``sample_rows`` documents.

    Results are sorted by rejection rate per unit of time, highest first. Rules are timed on the
    executors, which excludes scheduling and I/O. Rates are smoothed so that rules with no
    rejections are ordered by cost. Empty input preserves the original rule order.
    """
    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    rule_ids = F.array(*map(F.lit, range(len(rules)))).cast("array<int>")
    sample = docs.select(text_or_empty().alias("text")).sample(fraction, seed=0)
    sample = sample.select("text", F.explode(rule_ids).alias("number"))

    def nano_time() -> Column:
        return F.reflect(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")

    rejected = _build_case_when(
        [
            (F.col("number") == i, rule.rejects(F.col("text")))
            for i, rule in enumerate(rules)
        ]
    )
    timed = sample.select(
        "number",
        nano_time().alias("began"),
        rejected.alias("rejected"),
        nano_time().alias("ended"),
    )
    summary = timed.groupBy("number").agg(
        (F.count_if(F.col("rejected").cast("boolean")) + 0.5) / (F.count("*") + 1),
        F.greatest(F.avg(F.col("ended") - F.col("began")), F.lit(1.0)),
    )
    rule_stats = {rule_id: stats for rule_id, *stats in summary.collect()}
    estimates = [
        RuleEstimate(rule, *rule_stats.get(i, (0.5, 1.0)))
        for i, rule in enumerate(rules)
    ]
    return sorted(
        estimates, key=lambda estimate: -estimate.rejection_rate / estimate.nanoseconds
    )


def first_failed_rule(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> Column:
    """Return the name of the first rule that rejects ``text``, or null if all rules pass.

    Rule order is optimized for ``docs``. If several rules reject a text, the one reported depends
    on measured runtimes, but the pass/fail result is deterministic.
    """
    ordered_rules = [
        estimate.rule for estimate in estimate_rules(docs, rules, sample_rows)
    ]
    branches = [
        (rule.rejects(text_or_empty()), F.lit(rule.name)) for rule in ordered_rules
    ]
    return _build_case_when(branches).cast("string")


def filter_by_rules(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Filter to rows that pass every rule. Each row is evaluated only on its own text."""
    return docs.filter(first_failed_rule(docs, rules).isNull())


def quality_report(docs: DataFrame, rules: Sequence[Rule] = CONTENT_RULES) -> DataFrame:
    """Return the main metrics and pass/fail result per row, including duplicates and null ids.

    ``base_failed`` is true if a base rule rejects the text, which includes empty and null text.
    Base rules run first because the report needs their metrics anyway. The cascade of ``rules``
    then determines ``kept`` for the remaining rows.
    """
    text = text_or_empty()
    metrics = docs.select(
        "doc_id",
        "text",
        word_count(text).alias("n_words"),
        word_char_count(text).alias("word_chars"),
        symbol_count(text).alias("n_symbols"),
        duplicate_lines(text).alias("n_dup_lines"),
        repeated_word_count(text).alias("n_repeat_words"),
    )
    n_words = F.col("n_words")
    base_failed = _too_short(n_words) | _too_repetitive(
        F.col("n_repeat_words"), n_words
    )
    passed = F.when(base_failed, False).otherwise(
        first_failed_rule(docs, rules).isNull()
    )
    return metrics.withColumns({"base_failed": base_failed, "kept": passed}).drop(
        "text"
    )


def _build_case_when(branches: Sequence[tuple[Column, Column]]) -> Column:
    """Build a single CASE expression, which Spark short-circuits at the first true condition."""
    case = F.when(F.lit(False), None)
    for condition, value in branches:
        case = case.when(condition, value)
    return case
