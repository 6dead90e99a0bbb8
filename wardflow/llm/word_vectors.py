"""Build word vectors with random indexing and pool them into one vector per document.

Based on Sahlgren, "An Introduction to Random Indexing" (2005). Each word has a sparse random index
vector of +1 and -1 entries. Its word vector is the sum of the index vectors of all its neighbours
in the corpus, so words in similar contexts get similar vectors, in one pass and without training.

Case and punctuation are preserved because they are strong quality signals. Out-of-vocabulary words
fall back to their word shape: ``Zebra,`` becomes ``Aa,``.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.llm.corpus import Batches, count_terms, map_batches, encode_utf8
from wardflow.llm.words import Words, hash_words, mix64

_NONZERO_ENTRIES = 4
_LEVELS_PER_DOUBLING = 8
_POOLING_BATCH_SIZE = 4096

# Row 0 is the fallback for unknown shapes. Shapes start with a space to avoid colliding with words.
_UNKNOWN = b" "
_LOWERCASE_LETTERS = string.ascii_lowercase.encode() + bytes(range(128, 256))
_SHAPE_OF_BYTE = bytes.maketrans(
    string.ascii_uppercase.encode() + string.digits.encode() + _LOWERCASE_LETTERS,
    b"A" * 26 + b"0" * 10 + b"a" * len(_LOWERCASE_LETTERS),
)


@dataclass(frozen=True)
class WordVectors:
    """Embeddings with one unit-length row of ``vectors`` per word or shape in ``vocabulary``."""

    vocabulary: list[bytes]
    vectors: np.ndarray

    @property
    def pooled_size(self) -> int:
        return 2 * self.vectors.shape[1] + 4

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return one feature vector per text, all zeros if the text has no words.

        The features are the per-dimension mean and standard deviation of the word vectors, the norm
        of that mean, the mean cosine similarity of adjacent words, the fraction of adjacent words
        with the same vocabulary index, and the log word count.
        """
        pooled = [
            self._pool_rows(indices)
            for indices in _lookup_row_indices(texts, self.vocabulary)
        ]
        return np.array(pooled, np.float32).reshape(-1, self.pooled_size)

    def _pool_rows(self, indices: np.ndarray) -> np.ndarray:
        sums, sum_squares = np.zeros((2, self.vectors.shape[1]))
        similarity_sum = 0.0
        for start in range(0, len(indices), _POOLING_BATCH_SIZE):
            with_overlap = self.vectors.take(
                indices[start : start + _POOLING_BATCH_SIZE + 1], axis=0
            )
            batch = with_overlap[:_POOLING_BATCH_SIZE]
            sums += np.einsum("ij->j", batch)
            sum_squares += np.einsum("ij,ij->j", batch, batch)
            similarity_sum += float(
                np.einsum("ij,ij->", with_overlap[:-1], with_overlap[1:])
            )
        count = max(len(indices), 1)
        mean = sums / count
        std = np.sqrt(np.maximum(sum_squares / count - mean**2, 0))
        n_repeats = np.count_nonzero(indices[1:] == indices[:-1])
        stats = [
            math.sqrt(mean @ mean),
            similarity_sum / count,
            n_repeats / count,
            math.log1p(len(indices)),
        ]
        return np.concatenate([mean, std, stats])


def fit_word_vectors(
    docs: DataFrame,
    vocabulary_size: int = 4096,
    dimensions: int = 64,
    context_window: int = 2,
) -> WordVectors:
    """Fit vectors for the most frequent words and shapes, using ``context_window`` words per side.

    Uses the full corpus without sampling. Only model-sized data is collected to the driver.
    """
    counts = count_terms(docs, _count_words_and_shapes)
    ranked_terms = top_k_candidates(counts, vocabulary_size).orderBy(
        F.desc("count"), "term"
    )
    terms = ranked_terms.limit(vocabulary_size).select("term").collect()
    vocabulary = [_UNKNOWN, *sorted(bytes(term) for (term,) in terms)]

    sums = _context_sums(docs, vocabulary, dimensions, context_window)
    # Mean-centre the vectors: all words share frequent neighbours, which do not distinguish them.
    unit_vectors = _normalize_rows(sums)
    vectors = _normalize_rows(unit_vectors - unit_vectors.mean(axis=0))
    return WordVectors(vocabulary, vectors.astype(np.float32))


def top_k_candidates(counts: DataFrame, k: int) -> DataFrame:
    """Return a superset of the top ``k`` rows by ``count``, including ties and near ties.

    An ordered limit alone would send ``k`` rows from every partition to a single node. A log-scale
    histogram of at most 512 rows gives a lower bound on the top counts, used to prefilter the rows.
    """
    binned = counts.withColumn("level", F.floor(F.log2("count") * _LEVELS_PER_DOUBLING))
    histogram = binned.groupBy("level").agg(F.count("*").alias("terms"))
    terms_above = F.sum("terms").over(Window.orderBy(F.desc("level"))) - F.col("terms")
    top_bins = histogram.withColumn("above", terms_above).filter(F.col("above") < k)
    return binned.join(F.broadcast(top_bins), "level", "left_semi").drop("level")


def index_vectors(
    vocabulary: list[bytes], dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and signs of the non-zero entries, each shaped (entries, words)."""
    hashes = mix64(
        hash_words(vocabulary) + np.arange(_NONZERO_ENTRIES, dtype=np.uint64)[:, None]
    )
    return ((hashes >> 1) % dimensions).astype(np.int64), np.where(
        hashes & 1, 1.0, -1.0
    )


def _context_sums(
    docs: DataFrame, vocabulary: list[bytes], dimensions: int, context_window: int
) -> np.ndarray:
    """Sum the index vectors of each word's neighbours. Integer sums are exact in any order."""
    size = len(vocabulary) * dimensions

    def accumulate(batches: Batches) -> Batches:
        sums = np.zeros(size)
        entries = list(zip(*index_vectors(vocabulary, dimensions)))
        for batch in batches:
            for words, neighbours in _neighbour_pairs(
                _lookup_row_indices(batch["text"], vocabulary), context_window
            ):
                row_offsets = words * dimensions
                for positions, signs in entries:
                    sums += np.bincount(
                        row_offsets + positions[neighbours], signs[neighbours], size
                    )
        sums = sums.reshape(-1, dimensions).astype(np.int64)
        nonzero_rows = np.flatnonzero(sums.any(axis=1))
        vectors = pa.array(list(sums[nonzero_rows]), pa.list_(pa.int64()))
        yield pa.record_batch({"row": nonzero_rows, "sums": vectors})

    partial_sums = map_batches(
        docs.select(encode_utf8()), accumulate, "row long, sums array<long>"
    )
    totals = partial_sums.groupBy("row").agg(
        *(F.sum(F.col("sums")[i]) for i in range(dimensions))
    )
    sums = np.zeros((len(vocabulary), dimensions))
    for row, *values in totals.collect():
        sums[row] = values
    return sums


def _neighbour_pairs(
    documents: list[np.ndarray], context_window: int
) -> Iterator[tuple[np.ndarray, ...]]:
    for distance in range(1, context_window + 1) if documents else ():
        left = np.concatenate([indices[:-distance] for indices in documents])
        right = np.concatenate([indices[distance:] for indices in documents])
        yield from ((left, right), (right, left))


def _lookup_row_indices(texts: pa.Array, vocabulary: list[bytes]) -> list[np.ndarray]:
    """Map each text's words to vocabulary indices, falling back to the word shape, then row 0."""
    words = Words.of(texts)
    terms = pa.array(vocabulary, pa.binary())
    word_indices, shape_indices = (
        pc.index_in(form, terms) for form in (words.distinct, _word_shapes(words))
    )
    return words.per_text(
        pc.coalesce(word_indices, shape_indices, 0).to_numpy().astype(np.int64)
    )


def _count_words_and_shapes(texts: pa.Array) -> pa.Table:
    """Count words and shapes. Words count once per text, so no text can dominate the vocabulary."""
    words = Words.of(texts).as_sets()
    counts = words.counts()
    by_shape = counts.set_column(0, "term", _word_shapes(words)).group_by(
        "term", use_threads=False
    )
    shape_counts = by_shape.aggregate([("count", "sum")]).select(["term", "count_sum"])
    return pa.concat_tables([counts, shape_counts.rename_columns(counts.column_names)])


def _word_shapes(words: Words) -> pa.Array:
    """Return each distinct word's shape, collapsing runs of a character class to one symbol."""
    line = b"\t ".join([b"", *words.distinct.to_numpy(zero_copy_only=False)])
    symbols = np.frombuffer(line.translate(_SHAPE_OF_BYTE), np.uint8)
    is_run_start = np.diff(symbols, prepend=np.uint8(0)) != 0
    return pc.split_pattern(
        pa.array([symbols[is_run_start].tobytes()]), "\t"
    ).flatten()[1:]


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True).clip(1e-12)
