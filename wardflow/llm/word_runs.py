"""Offset-based access to spans of consecutive words in a text.

One Python object per word uses roughly ten times the memory of the text, which can exhaust a worker
on very long documents. An offset uses about as much memory as the word itself.
"""

from collections.abc import Callable, Iterator

import numpy as np

Digest = Callable[[bytes, int], bytes]

_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\x0b\x0c\r", b"     ")
_RUNS_PER_BATCH = 1 << 14


def collapse_whitespace(text: bytes) -> bytes:
    """Trim the text and collapse consecutive ASCII whitespace to a single space."""
    line = text.translate(_WHITESPACE_TO_SPACE).strip()
    while len(collapsed := line.replace(b"  ", b" ")) < len(line):
        line = collapsed
    return line


class WordRuns:
    """Zero-indexed view of the words in a text. Words in a span are joined by single spaces."""

    def __init__(self, text: bytes):
        self._line = collapse_whitespace(text)
        padded = b" %b " % self._line if self._line else b" "
        self._offsets = np.flatnonzero(np.frombuffer(padded, np.uint8) == ord(" "))

    def __len__(self) -> int:
        return len(self._offsets) - 1

    def run(self, start: int, end: int) -> bytes:
        """Return the words in ``[start, end)``. Requires ``start < end``."""
        return self._line[self._offsets[start] : self._offsets[end] - 1]

    def digests(
        self, starts: np.ndarray, length: int, hash_fn: Digest, seed: int = 0
    ) -> Iterator[bytes]:
        """Hash the ``length`` words at each of ``starts``, yielding concatenated digests per batch."""
        line, offsets = self._line, self._offsets
        for batch_start in range(0, len(starts), _RUNS_PER_BATCH):
            batch = starts[batch_start : batch_start + _RUNS_PER_BATCH]
            spans = zip(offsets[batch].tolist(), (offsets[batch + length] - 1).tolist())
            yield b"".join([hash_fn(line[start:end], seed) for start, end in spans])
