"""Credential detection and redaction, using only built-in functions.

Each rule's regex runs only on the candidate documents returned by the trigram index. A rule with
no required trigrams runs on every document.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.llm import trigrams
from wardflow.llm.corpus import text_or_empty
from wardflow.llm.expressions import let, prefix_scan
from wardflow.sources.scratch import store


@dataclass(frozen=True)
class SecretRule:
    """A regex rule that detects one kind of secret.

    ``pattern`` must behave the same in Python and Java and must not match the empty string. Its
    leftmost non-overlapping matches are reported if ``group`` has ``min_length`` characters or more.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Assignments to credential-like names, cloud access key ids and long hexadecimal strings.
CORE_RULES = (
    SecretRule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# The published formats of other common credentials.
RULES = (
    *CORE_RULES,
    SecretRule("bearer", r"(?i)(?<!\w)bearer [A-Za-z0-9._~+/-]{20,}=*"),
    SecretRule("github", r"(?<!\w)gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("google", r"(?<!\w)AIza[A-Za-z0-9_-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]*"),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]*-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("slack", r"(?<!\w)xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"(?<!\w)[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("url_login", r"://[^\s:/@]{1,64}:[^\s/@]{3,128}@"),
)

_SPANS_TYPE = "array<struct<start: long, rule: int, end: long, kind: string>>"


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` of detected secrets for each row, including duplicates.

    A span holds its ``start`` and exclusive ``end`` in code points, and the index and ``kind`` of
    its ``rule``. Spans are sorted by start, then rule; spans from different rules may overlap.
    Empty or null text has no spans. Rows with a null id are scanned by every rule. ``index`` is the
    materialized output of :func:`trigrams.build_index` for ``docs``, and is built if omitted.
    """
    return _with_spans(docs.select("doc_id", "text"), rules, index).select(
        "row.doc_id", "spans"
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret in ``docs`` with ``placeholder``, merging overlapping spans.

    All rows are kept. Other columns and texts with no secrets, including nulls, are unchanged.
    """
    text, spans = F.col("row.text"), F.col("spans")
    redacted = F.when(
        F.size(spans) > 0, _replace_spans(text, spans, placeholder)
    ).otherwise(text)
    row = F.col("row").withField("text", redacted)
    return _with_spans(docs, rules, index).select(row.alias("row")).select("row.*")


def _with_spans(
    docs: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> DataFrame:
    """Return each input row as a ``row`` struct alongside its ``spans``."""
    queries = {rule: trigrams.trigram_query(rule.pattern) for rule in rules}
    indexed_rules = [rule for rule in rules if queries[rule] != trigrams.MATCH_ALL]
    index = trigrams.build_index(docs) if index is None else index
    # Materialize the candidates so Spark can use their actual size to decide on a broadcast join.
    candidates = store(
        trigrams.candidate_blocks(index, [queries[rule] for rule in indexed_rules])
    )

    def is_candidate(rule: SecretRule) -> Column:
        if rule not in indexed_rules:
            return F.lit(True)
        doc_bit = F.col("bitmaps")[indexed_rules.index(rule)].bitwiseAND(
            trigrams.bit_of("row.doc_id")
        )
        return F.col("row.doc_id").isNull() | (doc_bit != 0)

    def apply_rule(rule: SecretRule, rule_id: int) -> Column:
        text = text_or_empty("row.text")
        has_match = F.when(is_candidate(rule), text.rlike(rule.pattern))
        return F.when(has_match, _find_spans(text, rule, rule_id)).otherwise(
            empty_spans
        )

    empty_spans = F.array().cast(_SPANS_TYPE)
    spans_per_rule = [apply_rule(rule, rule_id) for rule_id, rule in enumerate(rules)]
    rows = docs.select(
        F.struct("*").alias("row"), trigrams.block_of("doc_id").alias("block")
    )
    spans = F.sort_array(F.concat(empty_spans, *spans_per_rule))
    return rows.join(candidates, "block", "left").select("row", spans.alias("spans"))


def _find_spans(text: Column, rule: SecretRule, rule_id: int) -> Column:
    """Return the spans of ``text`` that match ``rule``.

    Spark does not return offsets with the matches, so they are derived from the cumulative lengths
    of the matches and the gaps between them.
    """

    def build_span(match: Column, end: Column) -> Column:
        span = F.struct(
            (end - F.length(match["whole"])).alias("start"),
            F.lit(rule_id).alias("rule"),
            end.alias("end"),
            F.lit(rule.kind).alias("kind"),
        )
        return F.when(F.length(match["measured"]) >= rule.min_length, span)

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, rule.pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches["whole"], lambda gap, m: F.length(gap) + F.length(m)
        )
        ends = prefix_scan(lengths.cast("array<long>"), operator.add)
        return F.array_compact(F.zip_with(matches, ends, build_span))

    full_matches = F.regexp_extract_all(text, F.lit(rule.pattern), 0).alias("whole")
    group_matches = F.regexp_extract_all(text, F.lit(rule.pattern), rule.group).alias(
        "measured"
    )
    return let(F.arrays_zip(full_matches, group_matches), locate_matches)


def _replace_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Join the text segments outside ``spans`` with ``placeholder``.

    UTF-32 is fixed-width, so each segment can be sliced without scanning the text.
    """

    def join_segments(utf32_bytes: Column) -> Column:
        def extract_segment(start: Column, end: Column) -> Column:
            position = (4 * start + 1).cast("int")
            size = (4 * (end - start)).cast("int")
            segment = F.substring(utf32_bytes, position, size)
            byte_order_mark = F.unhex(F.lit("0000FEFF"))
            return F.when(
                start <= end, F.decode(F.concat(byte_order_mark, segment), "UTF-32")
            )

        starts = F.array_prepend(
            prefix_scan(spans["end"], F.greatest), F.lit(0).cast("long")
        )
        ends = F.array_append(spans["start"], F.length(text).cast("long"))
        return F.array_join(F.zip_with(starts, ends, extract_segment), placeholder)

    return let(F.encode(text, "UTF-32"), join_segments)
