"""Tokenize batches of texts into token ids, packed as little-endian unsigned 32-bit integers."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from wardflow.llm.corpus import release_arrow_memory
from wardflow.llm.words import Words

ID_TYPE = np.dtype("<u4")

# Maximum number of words a task caches between batches, at roughly 35 bytes per word.
_WORD_CACHE_SIZE = 1_000_000
_WORDS_PER_CALL = 256
_SEPARATOR = "\n"


def make_encoder(tokenizer_json: str) -> Callable[[pa.Array], list[bytes]]:
    """Build a function that encodes UTF-8 texts as packed token ids using the given tokenizer."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: bytes) -> bytes:
        return pack_ids(_ids(tokenizer, text))

    probe = b" It's a\tsmall,\n\nsmall \x0b1\x0c2\rworld . . "
    if encode(probe) == b"".join(map(encode, probe.split())):
        return _WordEncoder(tokenizer)
    return lambda texts: list(map(encode, texts.to_pylist()))


def pack_ids(ids: list[int]) -> bytes:
    return np.array(ids, ID_TYPE).tobytes()


class _WordEncoder:
    """Encoder that caches ids per word, for tokenizers that split on and discard whitespace."""

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.add_special_tokens([_SEPARATOR])
        self._tokenizer = tokenizer
        self._words = self._ids = pa.array([], pa.binary())

    def __call__(self, texts: pa.Array) -> list[bytes]:
        words = Words.of(texts)
        release_arrow_memory()
        ids_per_word = self._look_up(words.distinct).take(words.codes)
        return pc.binary_join(
            pa.ListArray.from_arrays(words.bounds, ids_per_word), b""
        ).to_pylist()

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids for each of the distinct ``words`` and update the LRU cache."""
        indices = pc.index_in(self._words, words)
        hits = indices.drop_null().to_numpy()
        is_unused = indices.is_null()
        misses = np.flatnonzero(np.bincount(hits, minlength=len(words)) == 0)
        id_arrays = [
            self._ids.filter(indices.is_valid()),
            self._encode(words.take(misses)),
        ]
        ids = pa.concat_arrays(id_arrays).take(np.concatenate([hits, misses]).argsort())
        self._words, self._ids = self._words.filter(is_unused), self._ids.filter(
            is_unused
        )
        release_arrow_memory()
        self._words = pa.concat_arrays([words, self._words])[:_WORD_CACHE_SIZE]
        self._ids = pa.concat_arrays([ids, self._ids])[:_WORD_CACHE_SIZE]
        release_arrow_memory()
        return ids

    def _encode(self, words: pa.Array) -> pa.Array:
        """Tokenize words in batches, delimited by a separator token that no word can contain."""
        separator = _SEPARATOR.encode()
        encoded = bytearray()
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words.slice(start, _WORDS_PER_CALL).to_numpy(zero_copy_only=False)
            encoded += pack_ids(
                _ids(self._tokenizer, separator.join(batch) + separator)
            )
        ids = np.frombuffer(encoded, ID_TYPE)
        in_word = ids != self._tokenizer.token_to_id(_SEPARATOR)
        offsets = np.append(0, in_word.cumsum()[~in_word] * ID_TYPE.itemsize).astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids[in_word])]
        return pa.Array.from_buffers(pa.binary(), len(words), buffers)


def _ids(tokenizer: Tokenizer, text: bytes) -> list[int]:
    texts = [text.decode(errors="replace")]
    return tokenizer.encode_batch_fast(texts, add_special_tokens=False)[0].ids
