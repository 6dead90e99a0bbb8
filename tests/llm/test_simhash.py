"""Test SimHash grouping against a brute-force all-pairs comparison."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    create_documents_df,
    split_words,
)
from tests.support import (
    get_final_plan,
    create_df,
    collect_sorted_rows,
    get_sample_snapshot_path,
    settings,
)
from wardflow.llm import plans
from wardflow.llm.simhash import (
    drop_near_duplicates,
    find_spanning_edges,
    tile_pairs,
    zone_masks,
)


def reference_simhash(text):
    words = split_words((text or "").encode().lower().decode())
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def find_pairs_within_radius(fingerprints, radius):
    return [
        (left_id, right_id)
        for left_id, left_bits in fingerprints.items()
        for right_id, right_bits in fingerprints.items()
        if left_id < right_id
        and ((left_bits ^ right_bits) % 2**64).bit_count() <= radius
    ]


@pytest.mark.parametrize("corpus", ["sample", "odd"])
def test_simhash_groups_match_brute_force(spark, tmp_path, corpus):
    long_text = TextGenerator(10).prose(60_000)
    edge_cases = [
        *EDGE_CASE_TEXTS,
        "A b C",
        "a b c",
        "É b c",
        "é b c",
        "a a a a a b",
        long_text,
        long_text[9:],
    ]
    create_documents_df(spark, edge_cases).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    data_dir = (
        get_sample_snapshot_path("sf0.01") if corpus == "sample" else str(tmp_path)
    )
    docs = collect_sorted_rows(
        plans.read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in docs}
    component_ids = reference_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, 4)
    )
    actual = collect_sorted_rows(
        plans.simhash_groups(spark, data_dir), "doc_id", "fingerprint", "component_id"
    )
    assert actual == [
        (i, f"{bits:016x}", component_ids[i]) for i, bits in fingerprints.items()
    ]
    assert len(set(component_ids.values())) < len(docs)


@pytest.mark.parametrize(
    "radius, tile_size, zone_size",
    [(4, 1024, 10_000), (4, 3, 10_000), (4, 3, 1), (7, 8, 50)],
)
def test_tiling_preserves_connected_components(spark, radius, tile_size, zone_size):
    rng, values = random.Random(radius), set()
    for value in [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(25))]:
        for _ in range(20):
            values.add(value - (value >> 63 << 64))
            flipped_bits = rng.sample(range(64), rng.randint(1, radius + 1))
            value ^= sum(1 << bit for bit in flipped_bits)
    expected = find_pairs_within_radius({value: value for value in values}, radius)
    fingerprints_df = create_df(
        spark, "fingerprint long", [(value,) for value in values]
    )
    actual = collect_sorted_rows(
        find_spanning_edges(fingerprints_df, radius, tile_size, zone_size)
    )
    assert reference_connected_components(
        values, actual
    ) == reference_connected_components(values, expected)


@pytest.mark.parametrize("fingerprints", [10**3, 10**7, 10**10, 10**12])
def test_zone_masks_bound_zone_size_without_false_negatives(fingerprints):
    masks = zone_masks(fingerprints, 4, 16_384)
    rng = random.Random(0)
    assert len(masks) <= 35 and all(
        fingerprints >> mask.bit_count() <= 16_384 for mask in masks
    )
    for _ in range(20_000):
        diff_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert not all(diff_bits & mask for mask in masks)


def test_dense_component_is_connected_without_emitting_all_pairs(spark):
    values = {(1 << i) | (1 << j) for i in range(40) for j in range(i)}
    edges = collect_sorted_rows(
        find_spanning_edges(
            create_df(spark, "fingerprint long", [(v,) for v in values])
        )
    )
    assert set(reference_connected_components(values, edges).values()) == {3}
    assert len(edges) < 10 * len(values)


def test_tile_pairs_are_pruned_when_popcount_difference_exceeds_radius(spark):
    popcounts_df = create_df(
        spark, "zone int, ones int", [(0, 20), (0, 24), (0, 25), (1, 22)]
    )
    pairs_df = tile_pairs(
        popcounts_df.select(F.struct("zone", "ones").alias("tile")), radius=4
    )
    actual = collect_sorted_rows(
        pairs_df.selectExpr("left.ones AS one", "right.ones AS other")
    )
    assert actual == [(20, 20), (20, 24), (22, 22), (24, 24), (24, 25), (25, 25)]


def test_dedup_keeps_one_row_per_group_regardless_of_group_size(spark):
    generator = TextGenerator(11)
    common_text = generator.prose(2_000)
    other_text = generator.prose(50)
    rows = [(doc_id, f"{common_text} {doc_id % 7}", "copy") for doc_id in range(5, 300)]
    rows += [(3, other_text, "twice")] * 2 + [
        (None, generator.prose(50), "no id"),
        (1, None, None),
    ]
    deduped_df = drop_near_duplicates(
        create_df(spark, "doc_id long, text string, note string", rows)
    )
    assert collect_sorted_rows(deduped_df) == [
        (1, None, None),
        (3, other_text, "twice"),
        rows[0],
    ]


def test_dedup_avoids_shuffling_text_when_duplicates_are_few(spark):
    docs_df = create_df(
        spark, "doc_id long, text string", enumerate(["a b", "A b", "c d"])
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert "Exchange hashpartitioning" not in get_final_plan(deduped_df)
    assert collect_sorted_rows(deduped_df) == [(0, "a b"), (2, "c d")]


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_dedup_result_is_independent_of_broadcast_threshold(spark, broadcast_limit):
    rows = [
        (1, "a"),
        (1, "a"),
        (2, "a"),
        (2, "a"),
        (3, "b"),
        (3, "c"),
        (4, "b"),
        (5, None),
    ]
    docs_df = create_df(
        spark, "doc_id long, text string", [*rows, (6, ""), (None, "d")]
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        assert collect_sorted_rows(drop_near_duplicates(docs_df)) == [
            (1, "a"),
            (3, "c"),
            (5, None),
        ]
