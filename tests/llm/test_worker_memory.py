"""Test Arrow batch size limits and cross-stage cache eviction in Python workers."""

from __future__ import annotations

import gc
import weakref

import pyarrow as pa
from pyspark.sql.functions import col

from panelcast.llm import sentence_pieces, tasks
from panelcast.llm.queries import PIECE_MODEL, resolve_tokenizer_path
from tests.support import spark_settings


def measure_max_batch_bytes(spark) -> int:
    """Return the size in bytes of the largest batch a worker gets from a 30 MB text partition."""
    texts_df = spark.range(3000, numPartitions=1).selectExpr(
        "lpad(id, 10000, 'x') AS text"
    )
    size_col = tasks.map_column(
        col("text"), lambda batch: pa.repeat(batch.nbytes, len(batch)), "long"
    )
    sizes = [size for (size,) in texts_df.select(size_col).collect()]
    assert len(sizes) == 3000
    return max(sizes)


def test_batch_size_is_capped_for_long_texts(spark):
    assert measure_max_batch_bytes(spark) < 7 << 20


def test_respects_session_batch_size_config(spark):
    with spark_settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "16m"}):
        assert 15 << 20 < measure_max_batch_bytes(spark) < 17 << 20


def test_cached_codec_is_evicted_by_stage_that_does_not_use_it(monkeypatch):
    model = sentence_pieces.SentencePieces(resolve_tokenizer_path(PIECE_MODEL))._model
    codec_ref = weakref.ref(sentence_pieces._load_codec(model))

    monkeypatch.setattr(tasks, "_stage", lambda: 1)
    assert sentence_pieces._load_codec(model) is codec_ref()
    tasks._evict_idle_caches()
    gc.collect()
    assert codec_ref() is not None

    monkeypatch.setattr(tasks, "_stage", lambda: 2)
    tasks._evict_idle_caches()
    assert codec_ref() is None
