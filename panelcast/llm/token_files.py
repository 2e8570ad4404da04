"""Read and write a corpus as range-coded token ids, in files range-partitioned by ``doc_id``.

Each file contains a sequence of encoded blocks (see ``range_coder``), a block size table, a
document table and a trailer. Documents can span blocks, but not files.

Null text is treated as empty and encoded as just the end id. Rows are not deduplicated: rows with
the same ``doc_id`` are ordered by a hash of their text, and null ids sort last. Other columns are
ignored. An empty input produces no token files and reads back as an empty DataFrame.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import asdict, dataclass
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, xxhash64

from panelcast.llm import task_files
from panelcast.llm.columns import text_or_empty
from panelcast.llm.range_coder import CorruptBlockError, decode_blocks, encode_blocks
from panelcast.llm.tasks import map_partitions, slice_by_bytes, iter_tuples
from panelcast.llm.tokenizing import load_tokenizer
from panelcast.llm.words import WordEncoder
from panelcast.sources import files
from panelcast.sources.versions import require_latest_version, new_version

_MAGIC = b"TOKENS02"

# Block count, document count, CRC-32 of the block size and document tables, and magic bytes.
_TRAILER = struct.Struct("<QQI8s")
_DOCUMENT = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
_LISTING_SCHEMA = "file string, n_documents long, n_tokens long, n_bytes long"

_BLOCKS_AT_ONCE = 192


@dataclass(frozen=True)
class TokenFormat:
    """Tokenization settings and the number of token ids per encoded block.

    Set ``by_word`` if the tokenizer discards whitespace and never merges across it. Each distinct
    word is then tokenized only once, which produces the same ids many times faster.
    """

    end_id: int
    by_word: bool = False
    block_ids: int = 8192


def write_token_files(
    docs_df: DataFrame, folder: str, tokenizer_path: str, token_format: TokenFormat
) -> DataFrame:
    """Tokenize ``(doc_id, text)`` into a new version of ``folder`` and return the file listing.

    ``tokenizer_path`` points to a ``tokenizers`` JSON file, which only the driver needs to read.
    One file is written per non-empty shuffle partition.
    """
    spark = docs_df.sparkSession
    tokenizer_json = spark.sparkContext.broadcast(Path(tokenizer_path).read_bytes())
    sort_keys = (asc_nulls_last("doc_id"), xxhash64("text"))
    texts_df = docs_df.select(
        col("doc_id").cast("long"), text_or_empty("text").alias("text")
    )
    with new_version(spark, folder) as version:
        output_dir = files.qualify_path(spark, version.path)

        def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            if (first_batch := next(batches, None)) is not None:
                tokenize = load_tokenizer(tokenizer_json.value, token_format.by_word)
                yield _write_file(
                    chain([first_batch], batches), output_dir, tokenize, token_format
                )

        sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        map_partitions(sorted_df, write_partition, _LISTING_SCHEMA).write.parquet(
            f"{version.path}/listing"
        )
        version.manifest.update(
            asdict(token_format), tokenizer=Path(tokenizer_path).name
        )
    return _read_manifest(spark, version.path)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(doc_id, start, ids)`` for every document in the latest version of ``folder``.

    ``start`` is the document's token offset in the corpus. ``ids`` holds little-endian unsigned
    32-bit integers, readable with ``numpy.frombuffer``. A corrupt file fails the job.
    """
    input_dir = files.qualify_path(spark, require_latest_version(spark, folder).path)
    listing_df = _read_manifest(spark, input_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for file_name, start in iter_tuples(batches):
            for doc_id, ids in _read_file(f"{input_dir}/{file_name}"):
                yield doc_id, start, ids
                start += len(ids) // 4

    # An unpartitioned window is safe here because there is only one row per file.
    offset = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
    offsets_df = listing_df.select("file", offset.alias("start")).repartition(
        max(listing_df.count(), 1)
    )
    return map_partitions(
        offsets_df, read_partition, "doc_id long, start long, ids binary"
    )


def _read_manifest(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_LISTING_SCHEMA).parquet(f"{path}/listing")


def _write_file(
    batches: Iterable[pa.RecordBatch],
    folder: str,
    tokenize: Callable[[pa.Array], pa.ListArray],
    token_format: TokenFormat,
) -> tuple[str, int, int, int]:
    doc_ids, lengths, block_sizes = [], [], []

    def iter_token_chunks() -> Iterator[np.ndarray]:
        for batch in batches:
            doc_ids.extend(batch["doc_id"].to_pylist())
            for texts in slice_by_bytes(batch["text"], WordEncoder.SLICE_BYTES):
                ids = tokenize(texts)
                offsets = ids.offsets.to_numpy()
                lengths.extend((np.diff(offsets) + 1).tolist())
                yield np.insert(ids.values.to_numpy(), offsets[1:], token_format.end_id)

    file_name = task_files.partition_file_name(".tokens")
    with task_files.create(f"{folder}/{file_name}") as stream:
        for blocks in batched(
            _blocks(iter_token_chunks(), token_format.block_ids), _BLOCKS_AT_ONCE
        ):
            block_sizes.extend(map(stream.write, encode_blocks(blocks)))
        documents = [
            (i or 0, i is not None, n) for i, n in zip(doc_ids, lengths, strict=True)
        ]
        tables = (
            np.array(block_sizes, "<u4").tobytes()
            + np.array(documents, _DOCUMENT).tobytes()
        )
        stream.write(tables)
        stream.write(
            _TRAILER.pack(len(block_sizes), len(documents), zlib.crc32(tables), _MAGIC)
        )
        return file_name, len(documents), sum(lengths), stream.tell()


def _blocks(chunks: Iterable[np.ndarray], size: int) -> Iterator[np.ndarray]:
    remainder = np.empty(0, np.int32)
    for chunk in chunks:
        ids = np.concatenate([remainder, chunk])
        full_blocks, remainder = np.split(ids, [len(ids) - len(ids) % size])
        yield from full_blocks.reshape(-1, size)
    if len(remainder):
        yield remainder


def _read_file(uri: str) -> Iterator[tuple[int | None, bytes]]:
    with task_files.open_file(uri) as stream:
        tables_end = stream.size() - _TRAILER.size
        n_blocks, n_documents, checksum, magic = _TRAILER.unpack(
            stream.read_at(_TRAILER.size, tables_end)
        )
        tables_size = 4 * n_blocks + _DOCUMENT.itemsize * n_documents
        if magic != _MAGIC or tables_size > tables_end:
            raise CorruptBlockError(f"{uri} is no complete token file")
        tables = stream.read_at(tables_size, tables_end - tables_size)
        if zlib.crc32(tables) != checksum:
            raise CorruptBlockError(f"the tables of {uri} do not match their checksum")

        stream.seek(0)
        size_batches = batched(
            np.frombuffer(tables, "<u4", n_blocks).tolist(), _BLOCKS_AT_ONCE
        )
        blocks = chain.from_iterable(
            decode_blocks(list(map(stream.read, sizes))) for sizes in size_batches
        )
        documents = np.frombuffer(tables, _DOCUMENT, offset=4 * n_blocks)
        buffer = bytearray()
        for doc_id, has_id, n_tokens in documents.tolist():
            while len(buffer) < 4 * n_tokens:
                buffer += next(blocks).data
            yield (doc_id if has_id else None), bytes(buffer[: 4 * n_tokens])
            del buffer[: 4 * n_tokens]
