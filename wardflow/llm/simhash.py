"""Near-duplicate detection by SimHash, with exact comparison of fingerprints in tiles.

Fingerprints follow Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (2002).
Distinct fingerprints are partitioned into tiles by popcount. The popcount difference is a lower
bound on Hamming distance, so only tiles whose popcounts are within the radius are paired. Each pair
of tiles is compared exhaustively using XOR and popcount, and emits a spanning forest of its matches
rather than every edge.

This alone is quadratic, so tiles are built within zones (LSH buckets), whose number grows with the
corpus. The bits are split into bands, and fingerprints within the radius differ in at most
``radius`` bands (Manku et al., "Detecting Near-Duplicates for Web Crawling", 2007). A zone holds
the fingerprints that agree on selected bits from one combination of all but ``radius`` bands.
Matching fingerprints always share a zone, so there are no false negatives.
"""

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from wardflow.llm.corpus import Batches, select_docs_with_id, map_batches, per_text
from wardflow.llm.word_runs import WordRuns
from wardflow.operators.components import connected_components
from wardflow.operators.keyed import lookup, drop_null_keys
from wardflow.sources.scratch import store

SHINGLE_WORDS = 4
RADIUS = 4

_BITS = 64
_SEED = 42
_CACHE_BLOCK_ROWS = 64


def simhash(column: str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a signed 64-bit fingerprint as the bitwise majority of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Text shorter than ``shingle_words``
    is treated as a single shingle. Null text or text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle must have at least one word")

    def compute_fingerprint(text: bytes) -> int:
        if not (words := WordRuns(text.lower())):
            return 0
        length = min(shingle_words, len(words))
        starts = np.arange(len(words) - length + 1)
        votes = np.zeros(_BITS, np.int64)
        for hashes in words.digests(starts, length, xxh64_digest, _SEED):
            bits = np.unpackbits(np.frombuffer(hashes, np.uint8))
            votes += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.int32)
        return int.from_bytes(
            np.packbits(votes > len(starts) // 2).tobytes(), signed=True
        )

    return per_text(compute_fingerprint, "long", column)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the component's minimum doc id).

    Documents are connected if their fingerprints differ in at most ``radius`` bits, so all texts
    with no words form one group. Returns one row per input row with an id, including duplicates.
    """
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    fingerprints = store(select_docs_with_id(docs).select("doc_id", fingerprint))
    distinct_df = store(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )

    components = connected_components(find_spanning_edges(distinct_df, radius))
    joined = distinct_df.join(
        components.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    members = store(
        joined.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    min_ids = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = lookup(members, min_ids, ["component"]).select(
        "fingerprint", "component_id"
    )
    return lookup(fingerprints, labels, ["fingerprint"])


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` in each near-duplicate group, with all its columns.

    Rows with a null id are dropped. Among rows that share an id, one with the maximum text is kept.

    Documents are joined only against the ids that are dropped or duplicated. That list is
    materialized so Spark knows its size. As long as it is small enough to broadcast, the remaining
    rows are not shuffled.
    """
    id_stats = (
        near_duplicate_groups(docs, shingle_words, radius)
        .groupBy("doc_id")
        .agg(
            F.bool_or(F.col("doc_id") == F.col("component_id")).alias("stays"),
            F.count("*").alias("rows"),
        )
    )
    affected_ids = store(
        id_stats.filter(~F.col("stays") | (F.col("rows") > 1)).drop("rows")
    )
    rows = drop_null_keys(docs, ["doc_id"]).select("doc_id", F.struct("*").alias("row"))
    duplicates = rows.join(store(affected_ids.filter("stays")), "doc_id", "left_semi")
    deduped = duplicates.groupBy("doc_id").agg(
        F.max_by("row", F.struct("row.text")).alias("row")
    )
    return (
        rows.join(affected_ids, "doc_id", "left_anti")
        .unionByName(deduped)
        .select("row.*")
    )


def find_spanning_edges(
    distinct_df: DataFrame,
    radius: int = RADIUS,
    tile_size: int = 1024,
    zone_size: int = 16_384,
) -> DataFrame:
    """Return edges (``node``, ``neighbour``) spanning the components of the near-duplicate graph.

    Nodes are the values of ``distinct_df.fingerprint``. Tile and zone sizes are approximate, and a
    skewed zone is simply split into more tiles.
    """
    if not 0 <= radius < _BITS:
        raise ValueError(f"the radius must be from 0 to {_BITS - 1}")
    tiles = store(
        _build_tiles(
            distinct_df, zone_masks(distinct_df.count(), radius, zone_size), tile_size
        )
    )

    def alias_tiles(side: str) -> DataFrame:
        return tiles.toDF(side, f"{side}_values")

    def compare_tiles(batches: Batches) -> Batches:
        for batch in batches:
            for pair in zip(batch["left_values"], batch["right_values"]):
                nodes, roots = _spanning_forest(
                    *(tile.values.to_numpy() for tile in pair), radius
                )
                if len(nodes):
                    yield pa.record_batch({"node": nodes, "neighbour": roots})

    pairs = (
        tile_pairs(tiles, radius)
        .join(alias_tiles("left"), "left")
        .join(alias_tiles("right"), "right")
        .select("left_values", "right_values")
    )
    return map_batches(pairs, compare_tiles, "node long, neighbour long")


def tile_pairs(tiles: DataFrame, radius: int) -> DataFrame:
    """Return (``left``, ``right``) tile pairs in the same zone with popcounts within ``radius``."""
    zone = F.col("tile.zone").alias("zone")
    popcount = F.col("tile.ones")
    candidate_popcount = F.explode(F.sequence(popcount, popcount + radius))
    left = tiles.select(
        F.col("tile").alias("left"), zone, candidate_popcount.alias("ones")
    )
    right = tiles.select(F.col("tile").alias("right"), zone, popcount.alias("ones"))
    pairs = left.join(right, ["zone", "ones"]).select("left", "right")
    return pairs.filter(F.col("left") <= F.col("right"))


def zone_masks(n_fingerprints: int, radius: int, zone_size: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``radius`` agree on at least one.

    Each mask uses enough bits to keep the average zone size at most ``zone_size``. More bands allow
    more bits but need more masks, so the band count is chosen to minimize total comparisons.
    """

    def estimate_comparisons(n_bands: int) -> int:
        matching_bits = (n_bands - radius) * ((_BITS - 1) // n_bands)
        return comb(n_bands, radius) * max(zone_size, n_fingerprints >> matching_bits)

    n_bands = min(range(radius + 1, _BITS + 1), key=estimate_comparisons)
    width = (_BITS - 1) // n_bands
    n_mask_bits = (n_fingerprints // zone_size).bit_length()
    combos = combinations(range(n_bands), n_bands - radius)
    bit_sets = (
        [band * width + bit for band in combo for bit in range(width)]
        for combo in combos
    )
    return sorted({sum(1 << bit for bit in bits[:n_mask_bits]) for bits in bit_sets})


def _build_tiles(distinct_df: DataFrame, masks: list[int], tile_size: int) -> DataFrame:
    fingerprint = F.col("fingerprint")
    zones = [
        F.struct(
            F.lit(mask_id).alias("mask"), fingerprint.bitwiseAND(mask).alias("bits")
        )
        for mask_id, mask in enumerate(masks)
    ]
    popcount = F.bit_count(fingerprint).alias("ones")
    zoned = distinct_df.select(
        fingerprint, F.explode(F.array(*zones)).alias("zone"), popcount
    )
    tile_counts = zoned.groupBy("zone", "ones").agg(
        F.ceil(F.count("*") / tile_size).alias("parts")
    )
    salt = F.pmod(F.xxhash64(fingerprint), F.coalesce("parts", F.lit(1))).alias("part")
    return (
        lookup(zoned, tile_counts.filter(F.col("parts") > 1), ["zone", "ones"])
        .groupBy(F.struct("zone", "ones", salt).alias("tile"))
        .agg(F.collect_list(fingerprint).alias("fingerprints"))
    )


def _spanning_forest(
    left: np.ndarray, right: np.ndarray, radius: int
) -> tuple[np.ndarray, ...]:
    """Match two tiles and return each non-root fingerprint with its root (component minimum)."""
    is_match = np.empty((len(left), len(right)), bool)
    for start in range(0, len(left), _CACHE_BLOCK_ROWS):
        rows = slice(start, start + _CACHE_BLOCK_ROWS)
        is_match[rows] = (
            np.bitwise_count((left[rows, None] ^ right).view(np.uint64)) <= radius
        )
    left_idx, right_idx = np.divmod(np.flatnonzero(is_match), len(right))
    nodes, edges = np.unique(
        np.stack([left[left_idx], right[right_idx]]), return_inverse=True
    )

    roots = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
    is_non_root = roots != np.arange(len(nodes))
    return nodes[is_non_root], nodes[roots[is_non_root]]
