"""Web archives and their index, by exact round trips. The pages are made up for the tests."""

import base64
import gzip
import hashlib
import re
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_TEXTS
from tests.support import (
    inject_task_failure,
    create_df,
    simulate_executor_loss,
    collect_sorted_rows,
    get_sample_snapshot_path,
)
from wardflow.llm import plans
from wardflow.llm.capture_index import find_prefixes, find_urls, url_key, write_index
from wardflow.llm.warc import read_records, write_archives

PAGE_SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = datetime(2025, 1, 2, 3, 4, 5, tzinfo=UTC)
PAGES = [
    *(
        (n, f"http://site{n % 5}.example/{n % 3}/{n}", f"<p>{n % 40}</p>")
        for n in range(90)
    ),
    *((100 + n, "https://hot.example/", f"<p>visit {n}</p>") for n in range(45)),
    *((200 + n, text, text) for n, text in enumerate(EDGE_CASE_TEXTS)),
    (
        300,
        "http://a.example/x y\r\nWARC-Type: revisit {",
        "WARC/1.1\r\n\r\n\r\n" * 100_000,
    ),
]


def compute_expected_summaries(pages):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    max_id_by_payload = {payload: page_id for page_id, payload in sorted(payloads)}
    return sorted(
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if max_id_by_payload[payload] == page_id
            else ("revisit", max_id_by_payload[payload])
        )
        for page_id, payload in payloads
    )


def archive(pages_df, crawl_dir, **options):
    captures_df = write_archives(pages_df, str(crawl_dir), CAPTURED_AT, **options)
    write_index(captures_df, str(crawl_dir), lines_per_block=4)
    return captures_df


@pytest.fixture(scope="module")
def crawl(spark, tmp_path_factory):
    crawl_dir = str(tmp_path_factory.mktemp("crawl") / "a crawl")
    return crawl_dir, archive(
        create_df(spark, PAGE_SCHEMA, PAGES), crawl_dir, file_bytes=5_000
    )


def lookup_page_ids(spark, lookup_fn, crawl_dir, *urls):
    matches_df = lookup_fn(
        create_df(spark, "url string", [(url,) for url in urls]), str(crawl_dir)
    )
    return [page_id for (page_id,) in collect_sorted_rows(matches_df, "page_id")]


def test_sample_pages_round_trip_through_index(spark):
    data_dir = get_sample_snapshot_path("sf0.01")
    pages = collect_sorted_rows(
        plans.read_table(spark, data_dir, "pages"), "page_id", "url", "html"
    )
    assert collect_sorted_rows(
        plans.warc_round_trip(spark, data_dir)
    ) == compute_expected_summaries(pages)


def test_edge_case_pages_round_trip_through_index(spark, tmp_path):
    create_df(spark, PAGE_SCHEMA, PAGES).write.parquet(str(tmp_path / "pages.parquet"))
    assert collect_sorted_rows(
        plans.warc_round_trip(spark, str(tmp_path))
    ) == compute_expected_summaries(PAGES)


def test_payloads_are_deduplicated_and_restorable(crawl):
    crawl_dir, captures_df = crawl
    records = collect_sorted_rows(
        read_records(captures_df, crawl_dir), "page_id", "refers_to", "payload"
    )
    stored = {
        page_id: payload for page_id, _, payload in records if payload is not None
    }
    assert len(set(stored.values())) == len(stored)
    restored = {
        page_id: stored.get(page_id, stored.get(refers_to))
        for page_id, refers_to, _ in records
    }
    assert restored == {page_id: (html or "").encode() for page_id, _, html in PAGES}


def test_standard_gzip_reader_yields_well_formed_records(crawl):
    files = list(Path(crawl[0], "archives").iterdir())
    headers = []
    for file in files:
        with gzip.open(file) as stream:
            while stream.readline() == b"WARC/1.1\r\n":
                lines = (
                    line.decode().rstrip() for line in iter(stream.readline, b"\r\n")
                )
                headers.append(dict(line.split(": ", 1) for line in lines))
                block = stream.read(int(headers[-1]["Content-Length"]))
                assert (
                    block.startswith(b"HTTP/1.1 200") and stream.read(4) == b"\r\n\r\n"
                )
    record_types = {fields["WARC-Record-ID"]: fields["WARC-Type"] for fields in headers}
    assert len(record_types) == len(PAGES) and len(files) > 8
    assert {fields["WARC-Date"] for fields in headers} == {"2025-01-02T03:04:05Z"}
    referenced_types = {
        record_types[fields["WARC-Refers-To"]]
        for fields in headers
        if "WARC-Profile" in fields
    }
    assert referenced_types == {"response"}


def test_url_keys_start_with_reversed_host(spark):
    expected = {
        "https://www.Example.org/A?z=1&b=2#top": "org,example)/a?b=2&z=1",
        "http://user@news.example.org:80": "org,example,news)/",
        "example.org:8080/x y": "org,example:8080)/x%20y",
        None: ")/",
    }
    urls_df = create_df(spark, "url string", [(url,) for url in expected])
    assert (
        dict(collect_sorted_rows(urls_df.withColumn("key", url_key(F.col("url")))))
        == expected
    )


def test_url_lookup_finds_all_captures_across_blocks(spark, crawl):
    indexed_urls = [
        "http://WWW.hot.example",
        "https://hot.example/#top",
        "http://site1.example/1/1",
    ]
    missing_urls = ["http://aaa.aaa/", "http://site1.example/1/", "http://zzz.zzz/"]
    assert lookup_page_ids(
        spark, find_urls, crawl[0], *indexed_urls, *missing_urls
    ) == [1, *range(100, 145)]


def test_prefix_lookup_matches_host_or_path(spark, crawl):
    page_ids = lookup_page_ids(
        spark, find_prefixes, crawl[0], "site2.example", "site3.example/1/"
    )
    assert page_ids == [n for n in range(90) if n % 5 == 2 or (n % 5, n % 3) == (3, 1)]


def test_url_lookup_reads_only_candidate_index_block(spark, tmp_path):
    pages = [(n, f"http://example.org/{n:02}", "") for n in range(40)]
    archive(create_df(spark, PAGE_SCHEMA, pages), tmp_path)
    for shard in (tmp_path / "index").iterdir():
        if re.match(rb"org,example\)/00 ", gzip.decompress(shard.read_bytes())):
            shard.write_bytes(b"\0" * 20 + shard.read_bytes()[20:])
    assert lookup_page_ids(spark, find_urls, tmp_path, "http://example.org/04") == [4]
    with pytest.raises(PythonException):
        lookup_page_ids(spark, find_urls, tmp_path, "http://example.org/03")


def test_small_payloads_tied_ids_and_null_ids_are_response_records(spark, tmp_path):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (None, "u", "abc")]
    pages_df = create_df(spark, PAGE_SCHEMA, rows + [(4, "u", "abc")] * 2)
    records_df = read_records(
        archive(pages_df, tmp_path, min_revisit_bytes=3), str(tmp_path)
    )
    expected = [(None, None), (1, None), (2, None), (3, 4), (4, None), (4, None)]
    assert collect_sorted_rows(records_df, "page_id", "refers_to") == expected


def test_captures_are_unaffected_by_task_failure_and_executor_loss(spark, tmp_path):
    captures_df = archive(
        inject_task_failure(create_df(spark, PAGE_SCHEMA, PAGES[:90])), tmp_path
    )
    simulate_executor_loss(spark)
    assert collect_sorted_rows(read_records(captures_df, str(tmp_path)), "page_id") == [
        (n,) for n in range(90)
    ]
