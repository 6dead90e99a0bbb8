"""A Bloom filter stored as a small table, used to rule out non-matching rows without a shuffle.

Each key sets three bits in one of a fixed number of 64-bit words, so the filter can be broadcast
regardless of source size. There are no false negatives, but false positives increase with the
number of keys, so an exact join must follow. The helpers return SQL so that views can use them too.
"""

from collections.abc import Sequence

BLOOM_FILTER_WORDS = 1 << 18


def build_bloom_filter_sql(source: str, keys: Sequence[str]) -> str:
    """Build SQL for a filter on ``keys`` in ``source``, of at most ``BLOOM_FILTER_WORDS`` rows."""
    columns = (
        f"{_word(keys)} AS _word, ifnull(bit_or({_bitmask_sql(keys)}), 0) AS _bits"
    )
    return f"SELECT {columns} FROM {source} GROUP BY ALL"


def build_bloom_probe_sql(keys: Sequence[str]) -> str:
    """Build the semi-join condition to probe a filter. Key types must match those of its source."""
    return f"_word = {_word(keys)} AND ({_bitmask_sql(keys)} & ~_bits) = 0"


def _word(keys: Sequence[str]) -> str:
    return f"({_hash(keys)} & {BLOOM_FILTER_WORDS - 1})"


def _bitmask_sql(keys: Sequence[str]) -> str:
    bit_positions = (
        f"int(shiftright({_hash(keys)}, {shift}) & 63)" for shift in (40, 46, 52)
    )
    return (
        "("
        + " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
        + ")"
    )


def _hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"
