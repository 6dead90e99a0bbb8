"""Split batches of texts into words and dictionary-encode them with Arrow.

Most words in a batch are duplicates, so per-word operations run only once per distinct word.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words, where text i is ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.BinaryArray
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into words on ASCII whitespace."""
        trimmed = pc.ascii_trim_whitespace(texts.cast(pa.binary()).view(pa.string()))
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = word_lists.flatten().view(pa.binary()).dictionary_encode()
        bounds = np.concatenate([[0], word_lists.value_lengths().fill_null(0)]).cumsum(
            dtype=np.int64
        )
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds)

    @classmethod
    def folded(cls, texts: pa.Array) -> "Words":
        """Lowercase ASCII letters and split texts on non-alphanumeric ASCII characters."""
        return cls.of(
            pa.array(
                [text.translate(NORMALIZATION_TABLE) for text in texts.to_pylist()],
                pa.binary(),
            )
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        return hash_words(self.distinct.to_numpy(zero_copy_only=False))

    def per_text(self, values: np.ndarray) -> list[np.ndarray]:
        """Expand ``values`` (one per distinct word) into one array per text, in word order."""
        return np.split(values[self.codes], self.bounds[1:])[:-1]

    def as_sets(self) -> "Words":
        """Deduplicate the words within each text."""
        stride = max(len(self.distinct), 1)
        key_offsets = np.arange(len(self.bounds)) * stride
        keys = np.sort(np.repeat(key_offsets[:-1], np.diff(self.bounds)) + self.codes)
        keys = keys[np.diff(keys, prepend=-1) > 0]
        return Words(self.distinct, keys % stride, keys.searchsorted(key_offsets))

    def counts(self) -> pa.Table:
        """Return a table of each ``term`` and its ``count``."""
        counts = np.bincount(self.codes, minlength=len(self.distinct))
        return pa.table({"term": self.distinct, "count": counts})


def hash_words(words: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
