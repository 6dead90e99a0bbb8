"""Packing documents into training sequences by power-of-two decomposition.

Based on Pouransari et al., "Dataset Decomposition: Faster LLM Training with Variable Sequence
Length Curriculum" (2024). A document is split into pieces according to the binary decomposition of
its token count. Each piece is its own sequence, and sequences of equal length form a bucket from
which batches are sampled. As a result, no sequence crosses a document boundary or needs padding.
"""

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardflow.llm.corpus import (
    Batches,
    map_batches,
    get_shuffle_partitions,
    encode_utf8,
)
from wardflow.llm.tokens import ID_TYPE, make_encoder, pack_ids
from wardflow.sources.scratch import store

PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
DEFAULT_TOKENIZER = "word_bpe_49k.json"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    max_length: int = 2048,
    eos_id: int = 1,
) -> DataFrame:
    """Run :func:`tokenize_and_split` followed by :func:`assign_sequence_ids`."""
    return assign_sequence_ids(
        tokenize_and_split(docs, tokenizer_path, max_length, eos_id)
    )


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    max_length: int = 2048,
    eos_id: int = 1,
) -> DataFrame:
    """Tokenize each row, append ``eos_id`` and split the tokens into pieces, longest first.

    The output follows :data:`PIECES_SCHEMA`. ``ids`` holds a piece's tokens as little-endian
    unsigned 32-bit integers, and ``start`` is its token offset in the document. Empty or null text
    yields one piece containing only ``eos_id``. Duplicate rows and rows with a null id are
    processed like any other. The tokenizer file is read on the driver and broadcast to the
    executors; it defaults to :data:`DEFAULT_TOKENIZER` in the ``TOKENIZER_DIR`` directory.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two")
    tokenizer_path = tokenizer_path or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )
    with open(tokenizer_path, encoding="utf-8") as file:
        broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())

    def split_doc(doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        width = ID_TYPE.itemsize
        n_tokens = len(ids) // width
        for start, length in split_into_powers_of_two(n_tokens, max_length):
            yield doc_id, start, length, n_tokens, ids[
                start * width : (start + length) * width
            ]

    def tokenize_batches(batches: Batches) -> Batches:
        encode, eos = None, pack_ids([eos_id])
        for batch in filter(len, batches):
            encode = encode or make_encoder(broadcast_tokenizer.value)
            tokenized = zip(batch["doc_id"].to_pylist(), encode(batch["text"]))
            pieces = (
                piece
                for doc_id, ids in tokenized
                for piece in split_doc(doc_id, ids + eos)
            )
            *int_columns, ids = zip(*pieces)
            columns = [
                *(pa.array(column, pa.int64()) for column in int_columns),
                pa.array(ids),
            ]
            yield pa.record_batch(columns, column_names)

    column_names = StructType.fromDDL(PIECES_SCHEMA).names
    input_df = docs.select(F.col("doc_id").cast("long").alias("doc_id"), encode_utf8())
    return map_batches(input_df, tokenize_batches, PIECES_SCHEMA)


def split_into_powers_of_two(
    n_tokens: int, max_length: int
) -> Iterator[tuple[int, int]]:
    """Yield the start offset and length of each piece."""
    start = 0
    while start < n_tokens:
        length = min(max_length, 1 << ((n_tokens - start).bit_length() - 1))
        yield start, length
        start += length


def assign_sequence_ids(pieces: DataFrame, seed: int = 0) -> DataFrame:
    """Add each piece's ``bucket`` (log2 of its length), ``sequence_id`` and ``offset`` (always 0).

    Ids are consecutive from 0, ordered by bucket and shuffled by ``seed`` within each bucket. This
    ordering is split into shards that are numbered in parallel, each starting at the cumulative
    row count of the preceding shards. The result does not depend on the number of shards.
    """
    spark = pieces.sparkSession
    shard_bits = (4 * get_shuffle_partitions(spark)).bit_length()
    sort_key = F.xxhash64("doc_id", "start", F.lit(seed))
    sharded = store(pieces).select(
        F.struct("*").alias("piece"),
        F.bit_count(F.col("length") - 1).alias("bucket"),
        F.shiftright(sort_key, 64 - shard_bits).alias("shard"),
        sort_key.alias("draw"),
    )
    # At most eight rows per bucket and shuffle partition, so the window and broadcast stay small.
    shard_counts = sharded.groupBy("bucket", "shard").count()
    preceding_count = F.sum("count").over(Window.orderBy("bucket", "shard")) - F.col(
        "count"
    )
    shard_offsets = shard_counts.select(
        "bucket", "shard", preceding_count.alias("first_id")
    )

    shard_window = Window.partitionBy("bucket", "shard").orderBy("draw", "piece")
    return sharded.join(F.broadcast(shard_offsets), ["bucket", "shard"]).select(
        "piece.*",
        (F.col("first_id") + F.row_number().over(shard_window) - 1).alias(
            "sequence_id"
        ),
        F.lit(0).cast("long").alias("offset"),
        "bucket",
    )
