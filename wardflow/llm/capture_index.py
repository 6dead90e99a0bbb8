"""Two-level index that maps URLs to record locations in web archives.

Captures are sorted by a SURT-style key (reversed host first), which keeps a site's pages adjacent,
and written as CDXJ lines in independently compressed blocks. Each task writes one shard, which
ends with a sparse block index: the key range and byte range of every block. A lookup
binary-searches the block index and then reads only the blocks that may contain its key.
"""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain, groupby, islice
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.llm.corpus import map_rows
from wardflow.llm.range_files import MemberReader, MemberWriter, folder_uri

_LOCATION_SCHEMA = "file string, offset long, length long"
_SHARD_SCHEMA = f"first_key string, last_key string, {_LOCATION_SCHEMA}"
_LOOKUP_RESULT_SCHEMA = f"key string, page_id long, url string, {_LOCATION_SCHEMA}"

_URL_PATTERN = (
    r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?"  # scheme and user
    r"([^/?#]*?)(:\d+)?(/[^?#]*)?(?:\?([^#]*))?"  # host, port, path and query
    r"(?:#.*)?\z"  # fragment
)
_MAX_UNICODE_CHAR = "\U0010ffff"


def url_key(url: Column) -> Column:
    """``https://www.Example.org/A?z=1&b=2#top`` gives ``org,example)/a?b=2&z=1``; null is empty."""
    normalized = F.regexp_replace(
        F.lower(F.coalesce(url, F.lit(""))), r"[\x00-\x20]", "%20"
    )
    host, port, path, query = (
        F.regexp_extract(normalized, _URL_PATTERN, group) for group in range(1, 5)
    )
    host_labels = F.split(F.regexp_replace(host, r"^www\d*\.|\.$", ""), r"\.")
    sorted_query = F.array_join(F.sort_array(F.split(query, "&")), "&")
    return F.concat(
        F.array_join(F.reverse(host_labels), ","),
        F.regexp_replace(port, "^:(80|443)$", ""),
        F.lit(")"),
        F.regexp_replace(path, "^$", "/"),
        F.regexp_replace(sorted_query, "^(?=.)", "?"),
    )


def write_index(captures: DataFrame, folder: str, lines_per_block: int = 256) -> None:
    """Write an index of every row in ``captures``, including duplicates, under ``folder``.

    Shards are range-partitioned by key and entry, so a skewed host or URL spans multiple shards.
    """
    uri = folder_uri(captures.sparkSession, f"{folder}/index")
    payload = F.to_json(F.struct("url", "page_id", "file", "offset", "length"))
    entries = captures.select(
        url_key(F.col("url")).alias("key"),
        F.concat_ws(" ", F.regexp_replace("date", r"\D", ""), payload).alias("entry"),
    )
    sorted_entries = entries.repartitionByRange("key", "entry").sortWithinPartitions(
        "key", "entry"
    )
    write_shard = partial(_write_shard, uri=uri, lines_per_block=lines_per_block)
    map_rows(sorted_entries, write_shard, _SHARD_SCHEMA).write.parquet(
        f"{folder}/shards"
    )


def find_urls(urls: DataFrame, folder: str) -> DataFrame:
    """Look up the captures whose key matches a ``url`` in ``urls``, deduplicating lookup keys.

    Returns ``key``, ``page_id``, ``url``, ``file``, ``offset`` and ``length``.
    """
    keys = urls.select(url_key(F.col("url")).alias("low")).distinct()
    return _lookup_key_ranges(keys.withColumn("high", F.col("low")), folder)


def find_prefixes(urls: DataFrame, folder: str) -> DataFrame:
    """Like :func:`find_urls`, but match each distinct ``url`` key as a prefix."""
    keys = urls.select(url_key(F.col("url")).alias("low")).distinct()
    return _lookup_key_ranges(
        keys.withColumn("high", F.concat("low", F.lit(_MAX_UNICODE_CHAR))), folder
    )


def _lookup_key_ranges(ranges: DataFrame, folder: str) -> DataFrame:
    """Return captures with keys from ``low`` to ``high``, parallelizing wide ranges by block."""
    spark = ranges.sparkSession
    uri = folder_uri(spark, f"{folder}/index")
    # Safe to collect: one row per writer task, so the shuffle partition count bounds this list.
    manifest = (
        spark.read.schema(_SHARD_SCHEMA)
        .parquet(f"{folder}/shards")
        .toArrow()
        .to_pylist()
    )
    shards = spark.sparkContext.broadcast(
        sorted(manifest, key=itemgetter("first_key", "last_key"))
    )

    def locate_blocks(key_ranges: Iterator[dict]) -> Iterator[dict]:
        with MemberReader(uri) as reader:
            read_block_index = lru_cache(2)(
                lambda shard: json.loads(reader.read(shards.value[shard]))
            )
            for key_range in key_ranges:
                for block_index in map(
                    read_block_index, _find_overlapping_parts(shards.value, key_range)
                ):
                    yield from (
                        key_range | block_index[i]
                        for i in _find_overlapping_parts(block_index, key_range)
                    )

    sorted_ranges = ranges.repartitionByRange("low").sortWithinPartitions("low")
    requests = map_rows(
        sorted_ranges, locate_blocks, f"low string, high string, {_LOCATION_SCHEMA}"
    )
    requests_by_block = requests.repartition("file", "offset").sortWithinPartitions(
        "file", "offset"
    )
    return map_rows(
        requests_by_block, partial(_search_blocks, uri=uri), _LOOKUP_RESULT_SCHEMA
    )


def _write_shard(
    entries: Iterator[dict], uri: str, lines_per_block: int
) -> Iterator[dict]:
    if (first_entry := next(entries, None)) is None:
        return
    entries = chain([first_entry], entries)
    block_index = []
    with MemberWriter(uri, ".cdxj.gz") as writer:
        while block := list(islice(entries, lines_per_block)):
            location = writer.append(
                "".join(f"{e['key']} {e['entry']}\n" for e in block).encode()
            )
            block_index.append(
                {"first_key": block[0]["key"], "last_key": block[-1]["key"]} | location
            )
        location = writer.append(json.dumps(block_index).encode())
    yield {
        "first_key": first_entry["key"],
        "last_key": block_index[-1]["last_key"],
    } | location


def _find_overlapping_parts(parts: list[dict], key_range: dict) -> range:
    """Return the indices of the sorted shards or blocks that overlap ``key_range``."""
    return range(
        bisect_left(parts, key_range["low"], key=itemgetter("last_key")),
        bisect_right(parts, key_range["high"], key=itemgetter("first_key")),
    )


def _search_blocks(requests: Iterator[dict], uri: str) -> Iterator[dict]:
    with MemberReader(uri) as reader:
        for location, block_requests in groupby(requests, _get_location):
            lines = reader.read(location).decode().split("\n")[:-1]
            keys = [line.partition(" ")[0] for line in lines]
            for request in block_requests:
                for i in range(
                    bisect_left(keys, request["low"]),
                    bisect_right(keys, request["high"]),
                ):
                    payload = lines[i][lines[i].index(" {") :]
                    yield {"key": keys[i]} | json.loads(payload)


def _get_location(row: dict) -> dict:
    return {name: row[name] for name in ("file", "offset", "length")}
