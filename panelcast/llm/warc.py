"""Write web pages to WARC 1.1 archives and look them up by URL through a capture index.

Each record is a separate gzip member, so it can be read by byte range. Payloads are deduplicated:
among pages with identical payloads, the one with the smallest ``page_id`` is stored as a
``response`` record and the others as ``revisit`` records that refer to it.

A null ``html`` is stored as an empty payload, and a null ``url`` as ``about:blank``. A null
``page_id`` sorts last. Every input row produces a record, including duplicate rows, of which at
most one is the response and the rest are revisits. Other columns are ignored. An empty input
produces an archive with no files.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from base64 import b32encode
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    rank,
    row_number,
    sha1,
    struct,
    unhex,
)

from panelcast.llm import task_files
from panelcast.llm.capture_index import CAPTURE_SCHEMA, GZIP, CaptureIndex, url_key
from panelcast.llm.columns import text_or_empty, int_div
from panelcast.llm.skew import salted_join, get_shuffle_partitions
from panelcast.llm.tasks import map_partitions, iter_tuples
from panelcast.sources import files
from panelcast.sources.scratch import materialize
from panelcast.sources.versions import require_latest_version, new_version

RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, "
    "payload_digest string, payload_bytes long, payload binary"
)

_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_COMPRESSION_LEVEL = 4
_BYTES_PER_READER = 64 << 20
_NOT_IN_A_HEADER = re.compile(r"[\x00-\x20\x7f]")


class CorruptRecordError(ValueError):
    """Raised when a stored record does not match its declared length or digest."""


@dataclass(frozen=True)
class Archive:
    """The WARC files and capture index for one version of an archive folder."""

    folder: str
    index: CaptureIndex

    def fetch(self, urls_df: DataFrame) -> DataFrame:
        """Return the records whose URL key matches a value in the ``url`` column, each once."""
        return self.read(
            self.index.look_up(urls_df.select(url_key("url").alias("url_key")))
        )

    def read(self, captures_df: DataFrame) -> DataFrame:
        """Read captures by byte range into ``RECORD_SCHEMA`` rows. A corrupt record fails the job.

        Revisit records have the digest and size of the original payload, but a null ``payload``.
        """
        folder = self.folder

        def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for file_name, ranges in groupby(iter_tuples(batches), itemgetter(0)):
                with task_files.open_file(f"{folder}/{file_name}") as stream:
                    for _, offset, length in ranges:
                        yield _parse_record(
                            zlib.decompress(stream.read_at(length, offset), GZIP)
                        )

        ranges_df = captures_df.select("file", "offset", "length").repartition(
            get_shuffle_partitions(captures_df),
            "file",
            int_div(col("offset"), _BYTES_PER_READER),
        )
        sorted_df = ranges_df.sortWithinPartitions("file", "offset")
        return map_partitions(sorted_df, read_ranges, RECORD_SCHEMA)


def write_archive(
    pages: DataFrame, folder: str, captured_at: datetime | None = None
) -> Archive:
    """Write ``(page_id, url, html)`` rows as a new version of ``folder``.

    ``captured_at`` defaults to the current time. The pages are shuffled once, and each non-empty
    shuffle partition is written as one file.
    """
    spark = pages.sparkSession
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    with new_version(spark, folder) as version:
        output_dir = files.qualify_path(spark, version.path)

        def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            rows = iter_tuples(batches)
            if first_row := next(rows, None):
                file_name = task_files.partition_file_name(".warc.gz")
                offset = 0
                with task_files.create(f"{output_dir}/{file_name}") as stream:
                    for key, *fields in chain([first_row], rows):
                        record = zlib.compress(
                            _serialize_record(date, *fields), _COMPRESSION_LEVEL, GZIP
                        )
                        yield key, file_name, offset, len(record)
                        offset += stream.write(record)

        captures_df = materialize(
            map_partitions(_plan_records(pages), write_partition, CAPTURE_SCHEMA),
            "captures",
        )
        version.manifest["index"] = CaptureIndex.write(
            captures_df, f"{output_dir}/index"
        ).shards
    return open_archive(spark, folder)


def open_archive(spark: SparkSession, folder: str) -> Archive:
    """Open the latest complete archive version in ``folder``."""
    version = require_latest_version(spark, folder)
    path = files.qualify_path(spark, version.path)
    return Archive(path, CaptureIndex(f"{path}/index", version.manifest["index"]))


def _plan_records(pages: DataFrame) -> DataFrame:
    """Return each page's URL key and ``_serialize_record`` arguments, in deterministic order."""
    payload = text_or_empty("html").cast("binary")
    page_id = col("page_id").cast("long")
    page = struct(
        page_id.isNull(), page_id.alias("id"), text_or_empty("url").alias("url")
    )
    hashed_df = pages.select(
        page.alias("page"),
        payload.alias("payload"),
        unhex(sha1(payload)).alias("digest"),
    )
    digests_df = hashed_df.groupBy("digest").agg(
        F.min("page").alias("first"), count("*").alias("n_rows")
    )
    duplicates_df = materialize(digests_df.filter("n_rows > 1"), "repeated-payloads")
    joined_df = salted_join(
        hashed_df, duplicates_df, "digest", spread_by="page", how="left"
    )

    # Duplicate rows get the same salt, so they share a window partition and can be numbered.
    window = Window.partitionBy("digest", "salt").orderBy("page")
    copy_index = row_number().over(window) - rank().over(window)
    first_page = coalesce("first", "page")
    return joined_df.select(
        url_key("page.url"),
        "digest",
        "payload",
        "page.id",
        "page.url",
        copy_index,
        first_page.id,
        first_page.url,
    ).toDF(
        "url_key",
        "digest",
        "payload",
        "page_id",
        "url",
        "copy",
        "first_id",
        "first_url",
    )


def _serialize_record(
    date: str,
    digest: bytes,
    payload: bytes,
    page_id: int | None,
    url: str,
    copy_index: int,
    first_id: int | None,
    first_url: str,
) -> bytes:
    payload_digest = f"sha1:{b32encode(digest).decode()}"
    is_response = (page_id, url, copy_index) == (first_id, first_url, 0)
    block = _HTTP_HEAD % len(payload) + (payload if is_response else b"")
    headers = {
        "WARC-Type": "response" if is_response else "revisit",
        "WARC-Record-ID": _record_id(date, payload_digest, page_id, copy_index, url),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_target_uri(url),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": payload_digest,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if not is_response:
        headers |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _record_id(date, payload_digest, first_id, 0, first_url),
            "WARC-Refers-To-Target-URI": _escape_target_uri(first_url),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": first_id,
        }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (lines.encode(), block)


def _record_id(*parts: str | int | None) -> str:
    return f"<{uuid5(NAMESPACE_URL, ' '.join(map(str, parts))).urn}>"


def _escape_target_uri(url: str) -> str:
    return _NOT_IN_A_HEADER.sub(lambda match: quote(match[0]), url) or "about:blank"


def _parse_record(record: bytes) -> tuple:
    warc_header, http_header, body = record.split(b"\r\n\r\n", 2)
    headers = _parse_headers(warc_header)
    payload = body[:-4]
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = headers["WARC-Type"] == "response"
    if int(headers["Content-Length"]) != len(http_header) + 4 + len(payload) or (
        is_response and b32encode(hashlib.sha1(payload).digest()).decode() != digest
    ):
        raise CorruptRecordError(f"the record {headers['WARC-Record-ID']} is damaged")
    page_id, refers_to = map(headers.get, ("WARC-Page-ID", "WARC-Refers-To-Page-ID"))
    return (
        page_id and int(page_id),
        headers["WARC-Target-URI"],
        headers["WARC-Type"],
        refers_to and int(refers_to),
        digest,
        int(_parse_headers(http_header)["Content-Length"]),
        payload if is_response else None,
    )


def _parse_headers(raw_header: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in raw_header.decode().split("\r\n")[1:])
