"""Test lossless round trips through WARC archives and their capture index."""

from __future__ import annotations

import gzip
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from panelcast.llm import queries_sql
from panelcast.llm.capture_index import CAPTURE_SCHEMA, CaptureIndex, url_key
from panelcast.llm.queries import warc_round_trip
from panelcast.llm.warc import open_archive, write_archive
from tests.llm.support import to_multiset, write_corpus
from tests.support import assert_matches_sql

URL = "https://example.org/a"


def test_duplicate_payloads_become_revisits_of_lowest_page_id(spark, tmp_path):
    pages = [
        (n, f"http://h{n % 9}.test/{n % 700}", f"<p>{n % 3 and n}") for n in range(2400)
    ]
    pages += [(-1, None, None), (-2, "", "")]
    pages += [(-3, "no url\r\n\r\n😀", "é\r\n\r\nWARC/1.1\r\n" * 99_999)]
    data_dir = write_corpus(tmp_path, pages=pages)

    assert_matches_sql(
        warc_round_trip(spark, data_dir), queries_sql.WARC_RECORDS, data_dir
    )


def test_writes_standard_warc_with_one_response_for_duplicate_rows(spark, tmp_path):
    rows = [
        (None, URL, "same"),
        (2, URL, "same"),
        (2, URL, "same"),
        (3, "http://other.test", "é"),
    ]
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    write_archive(pages_df.withColumn("digest", lit(1)), str(tmp_path))

    urls_df = spark.createDataFrame(
        [("http://WWW.example.org/a#top",), ("absent",)], "url string"
    )
    records_df = open_archive(spark, str(tmp_path)).fetch(urls_df)
    assert to_multiset(
        records_df.select("page_id", "record_type", "refers_to", "payload")
    ) == Counter(
        [
            (2, "response", None, b"same"),
            (2, "revisit", 2, None),
            (None, "revisit", 2, None),
        ]
    )
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*/*.warc.gz")
    )
    record_ids = set(re.findall(rb"Record-ID: (\S+)", content))
    assert (
        len(record_ids) == 4
        and len(record_ids & set(re.findall(rb"Refers-To: (\S+)", content))) == 1
    )
    while content:
        header, content = content.split(b"\r\n\r\n", 1)
        length = int(re.search(rb"Content-Length: (\d+)", header)[1])
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and content[length : length + 4] == b"\r\n\r\n"
        )
        content = content[length + 4 :]


def test_url_key_normalizes_urls_to_surt_form(spark):
    expected_keys = {
        "https://www.Example.org/a?y=1&x=2#top": "org,example)/a?x=2&y=1",
        "http://user@m.example.org:8080": "org,example,m:8080)/",
        "example.org:443/B": "org,example)/B",
        None: ")/",
    }
    urls_df = spark.createDataFrame(list(zip(expected_keys)), "url string")
    assert dict(urls_df.select("url", url_key("url")).collect()) == expected_keys


@pytest.mark.parametrize("as_prefix", [False, True])
def test_index_lookup_matches_full_scan(spark, tmp_path, as_prefix):
    keys = [f"org,h{n % 7})/{n}" for n in range(200)] + ["org,h3)/hot"] * 150
    keys += [f"org,h5)/{'long' * 100}{n}" for n in range(100)]
    captures = [(key, "file", n, 1) for n, key in enumerate(keys)]
    index = CaptureIndex.write(
        spark.createDataFrame(captures, CAPTURE_SCHEMA), str(tmp_path), 8
    )
    lookup_keys = [
        "org,h3)/hot",
        "org,h3)/hot",
        "org,h1)/1",
        "org,h1)",
        "a",
        "z",
        keys[-5],
        keys[-99],
    ]

    result = index.look_up(
        spark.createDataFrame(list(zip(lookup_keys)), "url_key string"), as_prefix
    )

    is_match = (
        (lambda key: key.startswith(tuple(lookup_keys)))
        if as_prefix
        else lookup_keys.__contains__
    )
    assert len(index.shards) > 1
    assert to_multiset(result) == Counter(
        capture for capture in captures if is_match(capture[0])
    )


def test_empty_input_produces_empty_archive(spark, empty_dir):
    assert warc_round_trip(spark, empty_dir).isEmpty()
