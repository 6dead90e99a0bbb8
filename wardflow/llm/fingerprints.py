"""I-Match document fingerprints with randomised lexicons.

Based on Chowdhury et al., "Collection Statistics for Fast Duplicate Document Detection" (2002), and
Kołcz et al., "Improved Robustness of Signature-Based Near-Replica Detection via Lexicon
Randomization" (2004).

The lexicon holds only terms within an inverse document frequency (IDF) range: common terms are
poor discriminators and rare ones are mostly noise. A signature is the hash of a text's sorted
distinct terms in one random subset of the lexicon, so edits outside that subset do not change it.
The first subset is the whole lexicon and the others shrink geometrically, so that at any text
length some signatures detect a single changed term while others are robust to heavy editing.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_hexdigest

from wardflow.llm.corpus import count_terms, map_rows, apply_batch_udf, text_or_empty
from wardflow.llm.expressions import let, total
from wardflow.llm.words import Words, hash_words, mix64
from wardflow.operators.keyed import flag_matches, lookup
from wardflow.sources.scratch import store

# Maximum lexicon size to broadcast to the executors, at eight bytes per term.
MAX_BROADCAST_TERMS = 8_000_000

# With fewer lexicon terms than this, unrelated texts are too likely to collide.
MIN_LEXICON_TERMS = 5

_SEPARATOR = ":"
_MEMBERSHIP_TEST_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class Lexicon:
    """Hashes of the terms within the IDF range.

    ``terms`` holds each term's ``hash``; ``shared`` is a broadcast copy, or None if too large.
    ``least_share`` is the fraction of terms in the last and smallest of the ``subsets``.
    """

    terms: DataFrame
    shared: Broadcast | None
    subsets: int = 64
    least_share: float = 1 / 2048

    def with_fingerprints(self, df: DataFrame, **text_columns: str) -> DataFrame:
        """Add a fingerprint column for each ``output_column=text_column`` argument.

        A fingerprint has one colon-separated signature per subset, empty if the text has no terms
        in that subset. Texts with too few lexicon terms fall back to all their terms, so that short
        or rare-language texts do not become false duplicates. Texts with no terms, including
        nulls, all get the same fingerprint.
        """
        for output_column, column in text_columns.items():
            if self.shared:
                df = df.withColumn(output_column, self._signed_in_place(column))
            else:
                df = self._signed_by_join(df, column, output_column)
        return df

    def _signed_in_place(self, column: str) -> Column:
        broadcast_lexicon = self.shared
        fingerprint_fn = _make_fingerprint_fn(self.subsets, self.least_share)

        def compute_fingerprints(texts: pa.Array) -> list[str]:
            words = Words.folded(texts).as_sets()
            hashes = words.hashes()
            in_lexicon = _is_in_lexicon(hashes, broadcast_lexicon.value)
            return list(
                map(fingerprint_fn, words.per_text(hashes), words.per_text(in_lexicon))
            )

        return apply_batch_udf(compute_fingerprints, "string", column)

    def _signed_by_join(
        self, df: DataFrame, column: str, output_column: str
    ) -> DataFrame:
        """Compute the same fingerprints with a shuffle join on terms, once per distinct text."""
        fingerprint_fn = _make_fingerprint_fn(self.subsets, self.least_share)

        def hash_terms(texts: pa.Array) -> list[np.ndarray]:
            words = Words.folded(texts).as_sets()
            return words.per_text(words.hashes().view(np.int64))

        def compute_fingerprints(rows: Iterator[dict]) -> Iterator[dict]:
            for row in rows:
                hashes = np.array(row["in_band"] + row["others"], np.int64).view(
                    np.uint64
                )
                in_lexicon = np.arange(len(hashes)) < len(row["in_band"])
                yield {
                    "digest": row["digest"],
                    "fingerprint": fingerprint_fn(hashes, in_lexicon),
                }

        digest = F.unhex(F.sha2(text_or_empty(column), 256)).alias("digest")
        hashes = df.select(
            digest, apply_batch_udf(hash_terms, "array<long>", column).alias("hashes")
        )
        terms = hashes.select(
            "digest", F.explode_outer("hashes").alias("hash")
        ).distinct()
        terms_by_digest = (
            flag_matches(terms, self.terms, ["hash"], "counts")
            .groupBy("digest")
            .agg(
                F.collect_list(F.when(F.col("counts"), F.col("hash"))).alias("in_band"),
                F.collect_list(F.when(~F.col("counts"), F.col("hash"))).alias("others"),
            )
        )
        fingerprints = map_rows(
            terms_by_digest, compute_fingerprints, "digest binary, fingerprint string"
        )
        joined = lookup(
            df.select(F.struct("*").alias("row"), digest), fingerprints, ["digest"]
        )
        output_row = F.col("row").withField(output_column, F.col("fingerprint"))
        return joined.select(output_row.alias("row")).select("row.*")


def find_terms_in_idf_range(
    docs: DataFrame, min_idf: float, max_idf: float
) -> DataFrame:
    """Return each ``term`` whose ``idf``, ln(row count / document frequency), is within range."""
    doc_frequencies = count_terms(
        docs, lambda texts: Words.folded(texts).as_sets().counts()
    )
    idf = F.log(F.lit(docs.count()) / F.col("count"))
    return doc_frequencies.filter(idf.between(min_idf, max_idf)).select(
        "term", idf.alias("idf")
    )


def fit_lexicon(docs: DataFrame, min_idf: float = 3.0, max_idf: float = 8.0) -> Lexicon:
    """Build a lexicon from all ``docs``, by default keeping terms found in 0.03% to 5% of them.

    Regardless of corpus size, the lexicon is bounded by exp(``max_idf``) times the mean number of
    distinct terms per document, so only a very wide IDF range makes it too large to broadcast.
    """
    hashes = apply_batch_udf(
        lambda terms: hash_words(terms.to_pylist()).view(np.int64), "long", "term"
    )
    terms = store(
        find_terms_in_idf_range(docs, min_idf, max_idf).select(hashes.alias("hash"))
    )
    if terms.count() > MAX_BROADCAST_TERMS:
        return Lexicon(terms, None)
    sorted_hashes = np.sort(terms.toArrow()["hash"].to_numpy().view(np.uint64))
    return Lexicon(terms, docs.sparkSession.sparkContext.broadcast(sorted_hashes))


def fingerprint_documents(docs: DataFrame, lexicon: Lexicon | None = None) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for each row, including duplicates and null ids."""
    lexicon = lexicon or fit_lexicon(docs)
    return lexicon.with_fingerprints(
        docs.select("doc_id", "text"), fingerprint="text"
    ).drop("text")


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching signatures (0 to 1), ignoring those empty on both sides."""
    agreement = F.zip_with(
        F.split(left, _SEPARATOR),
        F.split(right, _SEPARATOR),
        lambda a, b: F.when((a != "") | (b != ""), (a == b).cast("int")),
    )
    return let(
        F.array_compact(agreement),
        lambda match_flags: total(match_flags) / F.size(match_flags),
    )


def _is_in_lexicon(hashes: np.ndarray, lexicon: np.ndarray) -> np.ndarray:
    if not len(lexicon):
        return np.zeros(len(hashes), bool)
    return lexicon.take(lexicon.searchsorted(hashes), mode="clip") == hashes


def _make_fingerprint_fn(
    n_subsets: int, min_fraction: float
) -> Callable[[np.ndarray, np.ndarray], str]:
    """Build a function that fingerprints a text from its term hashes and in-lexicon mask."""
    fractions = np.geomspace(1, min_fraction, n_subsets)
    salts = mix64(np.arange(1, n_subsets + 1, dtype=np.uint64))[:, None] | 1
    thresholds = (np.ceil(fractions * 2**32).astype(np.uint64)[:, None] << 32) - 1

    def compute_fingerprint(terms: np.ndarray, in_lexicon: np.ndarray) -> str:
        if not len(terms):
            return xxh3_64_hexdigest(b"") + _SEPARATOR * (n_subsets - 1)
        terms = np.sort(
            terms[in_lexicon]
            if np.count_nonzero(in_lexicon) >= MIN_LEXICON_TERMS
            else terms
        )
        batch_size = max(1, _MEMBERSHIP_TEST_BATCH_SIZE // len(terms))
        batches = (
            slice(start, start + batch_size)
            for start in range(0, n_subsets, batch_size)
        )
        return _SEPARATOR.join(
            _compute_signatures(terms, salts[batch], thresholds[batch])
            for batch in batches
        )

    return compute_fingerprint


def _compute_signatures(
    terms: np.ndarray, salts: np.ndarray, thresholds: np.ndarray
) -> str:
    """Return one signature per subset, joined by colons.

    A term is in a subset if its hash times the subset's salt is at most the subset's threshold.
    """
    subset_indices, term_indices = np.divmod(
        np.flatnonzero(terms * salts <= thresholds), len(terms)
    )
    term_bytes = terms[term_indices].tobytes()
    offsets = (
        subset_indices.searchsorted(np.arange(len(salts) + 1)) * terms.itemsize
    ).tolist()
    return _SEPARATOR.join(
        [
            xxh3_64_hexdigest(term_bytes[start:end]) if end > start else ""
            for start, end in pairwise(offsets)
        ]
    )
