"""A two-level index from URLs to the byte ranges of their captures.

Captures are sorted by a SURT-style key that starts with the reversed host, which keeps a site's
pages contiguous. The sorted lines are written to shards of independently compressed blocks. Each
shard has a sparse index in a ``.directory`` sidecar file, with one line per block. A lookup
binary-searches the shard key ranges, then the sparse index, then the matching block, and reads
nothing else.
"""

from __future__ import annotations

import json
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    when,
)

from panelcast.llm import task_files
from panelcast.llm.columns import text_or_empty
from panelcast.llm.tasks import map_partitions, iter_tuples

CAPTURE_SCHEMA = "url_key string, file string, offset long, length long"
GZIP = 16 + zlib.MAX_WBITS

# These two limits cap the size of the shard list, which is broadcast to every lookup task.
_MAX_SHARDS = 16_384
_FENCE_CHARS = 256

_CAPTURES_PER_SHARD = 2_000_000
_LAST_CHARACTER = chr(0x10FFFF)

# Capture groups: host, port, path and query string.
_URL = r"(?s)^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*)([^/?#]*)([^?#]*)\??([^#]*)"


def url_key(url: Column | str) -> Column:
    """Canonicalize a URL into its SURT-style sort key, treating null as an empty URL.

    For example, ``https://www.Example.org/a?y&x#top`` becomes ``org,example)/a?x&y``.
    """
    host, port, path, query = (
        regexp_extract(text_or_empty(url), _URL, n) for n in range(1, 5)
    )
    host_labels = split(regexp_replace(lower(host), r"^www\d*\.|\.$", ""), r"\.")
    sorted_query = array_join(sort_array(split(query, "&")), "&")
    return concat(
        array_join(reverse(host_labels), ","),
        when(port.isin(":80", ":443"), "").otherwise(port),
        lit(")"),
        when(path == "", "/").otherwise(path),
        when(query == "", "").otherwise(concat(lit("?"), sorted_query)),
    )


@dataclass(frozen=True)
class CaptureIndex:
    """A persisted index. Each shard entry is ``(file name, min key prefix, max key prefix)``."""

    folder: str
    shards: list[tuple[str, str, str]]

    @classmethod
    def write(
        cls, captures_df: DataFrame, folder: str, block_lines: int = 1000
    ) -> CaptureIndex:
        """Write an index of materialized ``CAPTURE_SCHEMA`` rows. A hot key may span shards."""

        def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            blocks = batched(iter_tuples(batches), block_lines)
            if first_block := next(blocks, None):
                name = task_files.partition_file_name(".cdx.gz")
                block_index = []
                with task_files.create(f"{folder}/{name}") as stream:
                    for block in chain([first_block], blocks):
                        offset = stream.tell()
                        length = stream.write(
                            zlib.compress(_to_json_lines(block), wbits=GZIP)
                        )
                        block_index.append((block[0][0], block[-1][0], offset, length))
                with task_files.create(f"{folder}/{name}.directory") as stream:
                    stream.write(_to_json_lines(block_index))
                yield name, block_index[0][0][:_FENCE_CHARS], block_index[-1][1][
                    :_FENCE_CHARS
                ]

        n_captures = captures_df.count()
        n_cores = captures_df.sparkSession.sparkContext.defaultParallelism
        n_shards = max(
            n_captures // _CAPTURES_PER_SHARD,
            min(n_captures // block_lines, n_cores),
            1,
        )
        sort_cols = ("url_key", "file", "offset")
        sorted_df = captures_df.repartitionByRange(
            min(n_shards, _MAX_SHARDS), *sort_cols
        )
        sorted_df = sorted_df.sortWithinPartitions(*sort_cols)
        shards_df = map_partitions(
            sorted_df, write_shard, "name string, low string, high string"
        )
        return cls(folder, sorted(map(tuple, shards_df.collect())))

    def look_up(self, keys: DataFrame, as_prefix: bool = False) -> DataFrame:
        """Return the captures matching ``keys.url_key`` exactly, or by prefix if ``as_prefix``."""
        shards_bc = keys.sparkSession.sparkContext.broadcast(self.shards)
        folder = self.folder
        suffix = _LAST_CHARACTER if as_prefix else ""

        def route_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            names, min_keys, max_keys = (
                [shard[n] for shard in shards_bc.value] for n in range(3)
            )
            for (key,) in iter_tuples(batches):
                start = bisect_left(max_keys, key[:_FENCE_CHARS])
                yield from (
                    (name, key)
                    for name in names[start : bisect_right(min_keys, key + suffix)]
                )

        def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for name, rows in groupby(iter_tuples(batches), itemgetter(0)):
                yield from _search_shard(
                    f"{folder}/{name}", ((key, key + suffix) for _, key in rows)
                )

        # Deduplicate first so that a hot key is routed to its shards only once.
        distinct_keys_df = keys.select("url_key").dropna().distinct()
        routed_df = map_partitions(
            distinct_keys_df, route_keys, "shard string, key string"
        )
        partitioned_df = routed_df.repartition("shard").sortWithinPartitions(
            "shard", "key"
        )
        matches_df = map_partitions(partitioned_df, search_shards, CAPTURE_SCHEMA)
        return matches_df.distinct() if as_prefix else matches_df


def _search_shard(uri: str, key_ranges: Iterator[tuple[str, str]]) -> Iterator[list]:
    """Yield the shard's captures within the inclusive ``key_ranges``, given in ascending order."""
    with task_files.open_file(f"{uri}.directory") as stream:
        min_keys, max_keys, offsets, lengths = zip(*_from_json_lines(stream.read()))
    cached_block, captures, keys = None, [], []
    with task_files.open_file(uri) as stream:
        for low, high in key_ranges:
            for block in range(
                bisect_left(max_keys, low), bisect_right(min_keys, high)
            ):
                if block != cached_block:
                    compressed = stream.read_at(lengths[block], offsets[block])
                    cached_block, captures = block, _from_json_lines(
                        zlib.decompress(compressed, GZIP)
                    )
                    keys = [capture[0] for capture in captures]
                yield from captures[bisect_left(keys, low) : bisect_right(keys, high)]


def _to_json_lines(rows: Iterable[tuple]) -> bytes:
    return "".join(f"{json.dumps(row)}\n" for row in rows).encode()


def _from_json_lines(lines: bytes) -> list[list]:
    return json.loads(b"[%b]" % b",".join(lines.splitlines()))
