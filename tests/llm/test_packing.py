"""Test sequence packing by reconstructing each document's tokens from its chunks."""

import os
import struct
import zlib
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_TEXTS, TextGenerator, create_documents_df
from tests.support import (
    create_df,
    collect_sorted_rows,
    get_sample_snapshot_path,
    settings,
)
from wardflow.llm import plans
from wardflow.llm.packing import split_into_powers_of_two, pack_documents

TEXT_GENERATOR = TextGenerator(8)
TEXTS = [
    *EDGE_CASE_TEXTS,
    "it's <|endoftext|> 12\n\n  3",
    *(TEXT_GENERATOR.prose(n, "es") for n in (50, 40_000)),
]


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_token_bytes(texts, name="word_bpe_49k.json"):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encodings = (
        tokenizer.encode(text or "", add_special_tokens=False) for text in texts
    )
    return [
        struct.pack(f"<{len(encoding) + 1}I", *encoding.ids, 1)
        for encoding in encodings
    ]


@pytest.mark.parametrize(
    "tokens, pieces",
    [
        (1, [(0, 1)]),
        (8, [(0, 8)]),
        (7, [(0, 4), (4, 2), (6, 1)]),
        (18, [(0, 8), (8, 8), (16, 2)]),
    ],
)
def test_splits_into_powers_of_two_up_to_max_length(tokens, pieces):
    assert list(split_into_powers_of_two(tokens, 8)) == pieces


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_concatenated_chunks_match_document_tokens(spark, name):
    packed_df = pack_documents(
        create_documents_df(spark, TEXTS), get_tokenizer_path(name)
    )
    reconstructed = defaultdict(bytes)
    for doc_id, start, length, ids in collect_sorted_rows(
        packed_df, "doc_id", "start", "length", "ids"
    ):
        assert (4 * start, 4 * length) == (len(reconstructed[doc_id]), len(ids))
        reconstructed[doc_id] += ids
    assert list(reconstructed.values()) == encode_token_bytes(TEXTS, name)


def test_packs_sample_documents_without_padding(spark):
    data_dir = get_sample_snapshot_path("sf0.001")
    texts = dict(
        collect_sorted_rows(
            plans.read_table(spark, data_dir, "documents"), "doc_id", "text"
        )
    )
    token_bytes = dict(zip(texts, encode_token_bytes(texts.values())))
    offsets = defaultdict(int)
    chunks = (
        plans.sequence_packing(spark, data_dir).orderBy("doc_id", "start").collect()
    )
    for chunk in chunks:
        ids = token_bytes[chunk.doc_id]
        assert (chunk.start, chunk.doc_tokens) == (offsets[chunk.doc_id], len(ids) // 4)
        offsets[chunk.doc_id] += chunk.length
        assert chunk.ids_crc32 == zlib.crc32(
            ids[4 * chunk.start : 4 * offsets[chunk.doc_id]]
        )
        assert chunk.offset == 0 and chunk.length == 2**chunk.bucket <= 2048
    assert offsets == {doc_id: len(ids) // 4 for doc_id, ids in token_bytes.items()}
    ids, buckets = zip(*sorted((chunk.sequence_id, chunk.bucket) for chunk in chunks))
    assert ids == tuple(range(len(chunks))) and list(buckets) == sorted(buckets)


def test_sequence_ids_are_independent_of_partitioning(spark):
    def collect_packed_rows(partitions):
        with settings(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
            return collect_sorted_rows(
                pack_documents(
                    create_documents_df(spark, TEXTS, partitions), max_length=256
                )
            )

    assert collect_packed_rows(1) == collect_packed_rows(5)


def test_duplicate_rows_and_null_ids_get_separate_sequences(spark):
    docs = create_df(
        spark, "doc_id long, text string", [(1, "a"), (1, "a"), (None, None)]
    )
    packed_rows = collect_sorted_rows(
        pack_documents(docs), "sequence_id", "doc_id", "length"
    )
    assert packed_rows == [(0, None, 1), (1, 1, 2), (2, 1, 2)]


def test_rejects_non_power_of_two_max_length(spark):
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(create_documents_df(spark, []), max_length=1000)
