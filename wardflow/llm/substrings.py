"""Substring deduplication using difference-cover anchors.

A difference cover modulo a period is a set of residues whose differences give every residue. Any
two positions can therefore be advanced by the same distance, less than the period, so that both
land in the cover (Burkhardt and Kärkkäinen, "Fast Lightweight Suffix Array Construction and
Checking", 2003). Two equal windows thus contain, at the same offset, an equal anchor of
``window - period + 1`` words that starts at a cover position in both.

Only anchors are hashed and shuffled for the whole corpus. Duplicate anchors are extended to the
full windows around them, which determine what is removed. No pairwise comparison is needed.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest, xxh3_128_digest

from wardflow.llm.corpus import (
    Batches,
    select_docs_with_id,
    map_batches,
    map_rows,
    encode_utf8,
)
from wardflow.llm.word_runs import WordRuns
from wardflow.sources.scratch import store

_RESULT_SCHEMA = """doc_id long, text string, n_words long, n_removed long,
    removed array<struct<start: long, end: long>>"""
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class DifferenceCover:
    period: int = 13
    residues: tuple[int, ...] = (0, 1, 3, 9)

    def __post_init__(self):
        differences = {
            (a - b) % self.period for a in self.residues for b in self.residues
        }
        if len(differences) < self.period:
            raise ValueError(
                f"{self.residues} is no difference cover modulo {self.period}"
            )

    def positions_below(self, limit: int) -> np.ndarray:
        residues = sorted({residue % self.period for residue in self.residues})
        positions = (np.arange(0, limit, self.period)[:, None] + residues).ravel()
        return positions[positions < limit]


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, cover: DifferenceCover = DifferenceCover()
) -> DataFrame:
    """Remove every span of ``window`` words that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then start position. Words are split on ASCII whitespace,
    and windows are compared by a 128-bit hash of the input text, before any removal.

    Returns one row per ``doc_id`` with ``text`` (the remaining words, joined by spaces),
    ``n_words``, ``n_removed`` and the ``removed`` word index ranges. Rows that share an id are
    deduplicated to their maximum text; rows with a null id are dropped. A null text has no words.
    """
    if window < cover.period:
        raise ValueError("the window must be at least as long as the cover's period")
    texts = select_docs_with_id(docs).select("doc_id", encode_utf8())
    with _eager_shuffle_cleanup(docs.sparkSession):
        anchors = store(_find_shared_anchors(texts, window - cover.period + 1, cover))

    documents = texts.groupBy("doc_id").agg(F.max("text").alias("text"))
    duplicates = _find_repeated_windows(
        documents.join(anchors, "doc_id"), window, cover.period
    )
    joined = documents.join(duplicates, "doc_id", "left")
    return map_rows(
        joined,
        partial(_remove_windows, window=window),
        _RESULT_SCHEMA,
        rows_per_batch=256,
    )


def _find_shared_anchors(
    texts: DataFrame, length: int, cover: DifferenceCover
) -> DataFrame:
    """Return, per document, the ``starts`` of anchors that occur more than once in the corpus."""

    def hash_anchors(batches: Batches) -> Batches:
        for batch in batches:
            spans = []
            for words in map(WordRuns, batch["text"].to_pylist()):
                starts = cover.positions_below(len(words) - length + 1)
                spans.append(
                    (starts, b"".join(words.digests(starts, length, xxh3_64_digest)))
                )
            yield _build_occurrence_batch(batch["doc_id"], spans, ["hash"])

    anchors = map_batches(
        texts, hash_anchors, "hash long, doc_id long, start int, repeat boolean"
    )
    hash_count = F.count("*").over(Window.partitionBy("hash"))
    is_shared = F.col("repeat").isNotNull() | (hash_count > 1)
    shared = anchors.withColumn("is_shared", is_shared).filter("is_shared")
    return shared.groupBy("doc_id").agg(F.collect_list("start").alias("starts"))


def _find_repeated_windows(
    anchored_docs: DataFrame, window: int, period: int
) -> DataFrame:
    """Return, per document, the ``starts`` of windows around shared anchors that occur earlier."""

    def extend_anchors(batches: Batches) -> Batches:
        for batch in batches:
            spans = []
            for text, anchors in zip(batch["text"].to_pylist(), batch["starts"]):
                words = WordRuns(text)
                first_starts = anchors.values.to_numpy() - (period - 1)
                starts = np.flatnonzero(
                    _coverage_mask(first_starts, period, len(words) - window + 1)
                )
                spans.append(
                    (starts, b"".join(words.digests(starts, window, xxh3_128_digest)))
                )
            yield _build_occurrence_batch(batch["doc_id"], spans, ["high", "low"])

    schema = "high long, low long, doc_id long, start int, repeat boolean"
    rank = F.row_number().over(
        Window.partitionBy("high", "low").orderBy("doc_id", "start")
    )
    windows = map_batches(anchored_docs, extend_anchors, schema).withColumn(
        "rank", rank
    )
    duplicates = windows.filter(F.col("repeat") | (F.col("rank") > 1))
    return duplicates.groupBy("doc_id").agg(F.collect_list("start").alias("starts"))


def _build_occurrence_batch(
    doc_ids: pa.Array, spans: list[tuple[np.ndarray, bytes]], hash_columns: list[str]
) -> pa.RecordBatch:
    """Build one row per hashed word span, emitting each hash at most once per batch.

    ``repeat`` is true if the batch has an earlier occurrence, false for the first of several, and
    null otherwise. Known duplicates need no comparison, so they are keyed by document id instead
    of hash. This avoids shuffle skew even if a passage appears in a third of all documents.
    """
    starts = np.concatenate([np.empty(0, np.int64), *(starts for starts, _ in spans)])
    span_doc_ids = np.repeat(doc_ids.to_numpy(), [len(starts) for starts, _ in spans])
    digests = b"".join(digests for _, digests in spans)
    hashes = np.frombuffer(digests, np.int64).reshape(-1, len(hash_columns)).T.copy()

    order = np.lexsort((span_doc_ids, *hashes))
    same_hash = (np.diff(hashes[:, order]) == 0).all(axis=0)
    is_duplicate = np.zeros(len(span_doc_ids), bool)
    is_unique = np.ones(len(span_doc_ids), bool)
    is_duplicate[order[1:][same_hash]] = True
    is_unique[order[:-1][same_hash]] = is_unique[is_duplicate] = False
    hashes[:, is_duplicate] = span_doc_ids[is_duplicate]
    location = {"doc_id": span_doc_ids, "start": starts.astype(np.int32)}
    return pa.record_batch(
        dict(zip(hash_columns, hashes))
        | location
        | {"repeat": pa.array(is_duplicate, mask=is_unique)}
    )


def _coverage_mask(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Return a mask of ``size`` positions, true within any ``[start, start + length)`` interval."""
    size = max(size, 0)
    start_counts = np.bincount(starts.clip(0, size), minlength=size + 1)
    end_counts = np.bincount((starts + length).clip(0, size), minlength=size + 1)
    return (start_counts - end_counts).cumsum()[:size] > 0


def _remove_windows(documents: Iterator[dict], window: int) -> Iterator[dict]:
    for document in documents:
        words, bounds = WordRuns(document["text"]), []
        if document["starts"]:
            is_removed = _coverage_mask(
                np.array(document["starts"]), window, len(words)
            )
            bounds = np.flatnonzero(
                np.diff(is_removed, prepend=False, append=False)
            ).tolist()
        retained_ranges = zip([0, *bounds[1::2]], [*bounds[::2], len(words)])
        segments = [
            words.run(start, end) for start, end in retained_ranges if start < end
        ]
        yield {
            "doc_id": document["doc_id"],
            "text": b" ".join(segments).decode(errors="replace"),
            "n_words": len(words),
            "n_removed": sum(bounds[1::2]) - sum(bounds[::2]),
            "removed": list(zip(bounds[::2], bounds[1::2])),
        }


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when an action ends, without waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
