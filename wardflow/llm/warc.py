"""Write web pages to WARC 1.1 archives with deduplicated payloads; read records by byte range."""

import base64
import hashlib
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.llm.corpus import map_rows, encode_utf8
from wardflow.llm.range_files import MemberReader, MemberWriter, folder_uri
from wardflow.operators.keyed import lookup
from wardflow.sources.scratch import release, store

CAPTURES_SCHEMA = (
    "page_id long, url string, date string, file string, offset long, length long"
)
RECORDS_SCHEMA = """page_id long, url string, record_type string, refers_to long, payload_bytes long,
    payload_digest string, payload binary"""

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_READ_BATCH_BYTES = 1 << 20


def target_uri() -> Column:
    """Return the page's WARC target URI, or ``about:blank`` if its URL is null or empty."""
    return F.coalesce(
        F.nullif(F.col("url").cast("string"), F.lit("")), F.lit("about:blank")
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``) to a new folder.

    The payload is the UTF-8 encoded HTML, or empty if that is null. Among identical payloads of at
    least ``min_revisit_bytes``, the largest ``page_id`` is a response and the others are revisits.
    Duplicate rows each get a record, rows with a null id or tied for the largest id are responses,
    and other columns are ignored. Files roll over once they reach ``file_bytes``.

    Returns the captures table (:data:`CAPTURES_SCHEMA`), written alongside the archives. Spark only
    commits output from successful tasks, so it never references a lost executor's orphaned files.
    """
    spark = pages.sparkSession
    payloads = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        target_uri().alias("url"),
        encode_utf8("html").alias("payload"),
        F.unhex(F.sha2(encode_utf8("html"), 256)).alias("content"),
    )
    revisits = _find_revisits(payloads.filter(F.length("payload") >= min_revisit_bytes))
    records = lookup(payloads, revisits, ["page_id", "content"]).drop("content")
    write_partition = partial(
        _write_files,
        uri=folder_uri(spark, f"{folder}/archives"),
        date=captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"),
        file_bytes=file_bytes,
    )
    map_rows(records, write_partition, CAPTURES_SCHEMA).write.parquet(
        f"{folder}/captures"
    )
    return spark.read.schema(CAPTURES_SCHEMA).parquet(f"{folder}/captures")


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """Read the record at the ``file``, ``offset`` and ``length`` of each row of ``captures``.

    The result follows :data:`RECORDS_SCHEMA`. Response payloads are verified against their digests.
    A revisit has a null ``payload``, with the payload size and digest of the record it ``refers_to``.
    """
    uri = folder_uri(captures.sparkSession, f"{folder}/archives")

    def read_partition(locations: Iterator[dict]) -> Iterator[dict]:
        with MemberReader(uri) as reader:
            yield from (_parse_record(reader.read(location)) for location in locations)

    sorted_locations = (
        captures.select("file", "offset", "length")
        .repartition("file", F.floor(F.col("offset") / _READ_BATCH_BYTES))
        .sortWithinPartitions("file", "offset")
    )
    return map_rows(sorted_locations, read_partition, RECORDS_SCHEMA, rows_per_batch=64)


def _find_revisits(payloads: DataFrame) -> DataFrame:
    """Return the ``page_id`` and ``content`` of each revisit, with the ``original`` it refers to.

    Payloads are dropped before shuffling by content hash. Duplicate payloads compress so well that
    Spark would not detect the resulting partition skew.
    """
    pages = store(payloads.drop("payload"))
    originals = pages.groupBy("content").agg(
        F.max(F.struct("page_id", "url")).alias("original")
    )
    joined = lookup(pages.drop("url"), originals, ["content"])
    revisits = store(
        joined.filter(F.col("page_id") < F.col("original.page_id")).distinct()
    )
    release(pages)
    return revisits


def _write_files(
    pages: Iterator[dict], uri: str, date: str, file_bytes: int
) -> Iterator[dict]:
    for first_page in pages:
        with MemberWriter(uri, ".warc.gz") as writer:
            for page in chain([first_page], pages):
                location = writer.append(_format_record(page, date))
                yield {
                    "page_id": page["page_id"],
                    "url": page["url"],
                    "date": date,
                } | location
                if writer.size >= file_bytes:
                    break


def _format_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    digest = _digest(payload)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_head("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, date, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_url(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, date, digest),
            "WARC-Refers-To-Target-URI": _escape_url(original["url"]),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_head("WARC/1.1", fields) + block + _BLANK_LINE


def _parse_record(record: bytes) -> dict:
    fields, rest = _parse_head(record)
    http_headers, body = _parse_head(rest[: int(fields["Content-Length"])])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = fields["WARC-Type"] == "response"
    if is_response and _digest(body) != digest:
        raise ValueError(
            f"the payload of {fields['WARC-Record-ID']} does not match its digest"
        )
    page_id = fields.get("WARC-Page-ID")
    refers_to = fields.get("WARC-Refers-To-Page-ID")
    return {
        "page_id": page_id and int(page_id),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": refers_to and int(refers_to),
        "payload_bytes": int(http_headers["Content-Length"]),
        "payload_digest": digest,
        "payload": body if is_response else None,
    }


def _format_head(first_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _parse_head(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, rest = message.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), rest


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page: dict, date: str, digest: str) -> str:
    name = f"{page['url']} {page['page_id']} {date} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _escape_url(url: str) -> str:
    """Percent-encode whitespace, control and non-ASCII characters, which would break a header."""
    return quote(url, safe=string.punctuation)
