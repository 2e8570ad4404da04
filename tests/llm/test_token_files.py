"""Test lossless round trips through the range coder and token files."""

from __future__ import annotations

import zlib
from collections import Counter
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from panelcast.llm.queries import (
    WORD_TOKENIZER,
    token_file_round_trip,
    resolve_tokenizer_path,
)
from panelcast.llm.range_coder import (
    MAX_BLOCK_IDS,
    CorruptBlockError,
    decode_blocks,
    encode_blocks,
)
from panelcast.llm.token_files import TokenFormat, read_token_files, write_token_files
from panelcast.llm.tokenizing import load_tokenizer
from panelcast.llm.words import WordEncoder, split_words
from tests.llm.support import generate_text
from tests.support import spark_settings

TOKEN_IDS = st.lists(
    st.integers(0, 3) | st.integers(0, 300_000), min_size=1, max_size=200
)


@given(st.lists(TOKEN_IDS, min_size=1, max_size=5))
@settings(deadline=None, max_examples=60)
def test_blocks_round_trip_and_are_encoded_independently(id_lists):
    blocks = [np.array(ids) for ids in id_lists]
    encoded = encode_blocks(blocks)

    assert [block.tolist() for block in decode_blocks(encoded)] == id_lists
    assert encode_blocks(blocks[-1:]) == encoded[-1:]


def test_each_context_order_compresses_predictable_input():
    rng = np.random.default_rng(1)
    n_ids = MAX_BLOCK_IDS
    unique_pair_cycle = [
        token_id for a in range(5) for b in range(a, 5) for token_id in sorted({a, b})
    ]
    # Use odd periods so that a block's lanes do not all reach each pair at the same step.
    blocks = {
        "noise": rng.integers(0, 50_000, n_ids),
        "order 0": rng.choice(64, n_ids, p=[0.937] + [0.001] * 63),
        "order 1": np.resize(rng.permutation(67), n_ids),
        "order 2": np.resize(unique_pair_cycle, n_ids),
    }
    encoded = encode_blocks(list(blocks.values()))
    bits_per_id = {name: 8 * len(block) / n_ids for name, block in zip(blocks, encoded)}

    assert all(map(np.array_equal, decode_blocks(encoded), blocks.values()))
    assert (
        bits_per_id["order 0"] < 0.9
        and bits_per_id["order 1"] < 0.3
        and bits_per_id["order 2"] < 0.3
    )


def test_detects_bit_flip_in_any_byte():
    (block,) = encode_blocks([np.random.default_rng(2).integers(0, 40, 120)])
    for offset in range(len(block)):
        # Deliberately corrupted for the test.
        with pytest.raises(CorruptBlockError):
            decode_blocks(
                [block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :]]
            )


def test_word_encodings_are_cached_until_evicted():
    def encode_code_points(words: pa.Array) -> pa.Array:
        cache_misses.extend(words.to_pylist())
        return pa.array(
            [list(map(ord, word)) for word in words.to_pylist()], pa.list_(pa.int32())
        )

    cache_misses = []
    encoder = WordEncoder(encode_code_points, max_bytes=4000)
    for text in [
        "first words",
        *(generate_text(seed % 9) + " first" for seed in range(18)),
    ]:
        (ids,) = encoder(split_words(pa.array([text]))).to_pylist()
        assert ids == [*map(ord, "".join(text.split()))]

    assert cache_misses.count("first") == 1 and len(cache_misses) > len(
        set(cache_misses)
    )


def test_encoding_by_stem_matches_full_text_tokenization():
    rng = Random(3)
    path = Path(resolve_tokenizer_path(WORD_TOKENIZER))
    fragments = [*".,;:!?'-7   \n", *"word Word WORD s T é É İ Σ ß 漢 😀".split()]
    fragments += [
        "\u0301",
        "\u0958",
        "\u212a",
        "\xa0",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    texts = ["".join(rng.choices(fragments, k=n % 40)) for n in range(3000)]
    texts += [f"A{chr(code_point)}, {chr(code_point)}b." for code_point in range(0x600)]
    tokenize = load_tokenizer(path.read_bytes(), True)
    tokenizer = Tokenizer.from_file(str(path))

    for batch in ([""], texts[:50], texts):
        expected = tokenizer.encode_batch(batch, add_special_tokens=False)
        assert tokenize(pa.array(batch)).to_pylist() == [
            encoding.ids for encoding in expected
        ]


def test_files_store_token_ids_in_document_order(
    spark, corpus_dir, documents, tmp_path
):
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        rows = (
            token_file_round_trip(spark, corpus_dir, str(tmp_path))
            .orderBy("start")
            .collect()
        )

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    expected = Counter()
    for doc_id, text, *_ in documents:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        expected[doc_id, len(ids), zlib.crc32(ids)] += 1
    assert (
        Counter((row.doc_id, row.n_tokens, row.ids_crc32) for row in rows) == expected
    )
    assert [row.doc_id for row in rows] == [
        *sorted(row.doc_id for row in rows[:-1]),
        None,
    ]
    assert [row.start for row in rows] == [
        0,
        *np.cumsum([row.n_tokens for row in rows[:-1]]),
    ]
    assert len(list(tmp_path.glob("*/*.tokens"))) > 1


def test_supports_custom_tokenizer_and_rejects_truncated_file(spark, tmp_path):
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json")
    text = generate_text(1, 300)
    docs_df = spark.createDataFrame([(5, text)], "doc_id int, text string")
    write_token_files(
        docs_df, str(tmp_path), tokenizer_path, TokenFormat(end_id=50256, block_ids=64)
    )

    ids = np.frombuffer(read_token_files(spark, str(tmp_path)).first().ids, "<u4")
    assert Tokenizer.from_file(tokenizer_path).encode(text).ids == ids[:-1].tolist()

    # Deliberately corrupted for the test.
    (file,) = tmp_path.glob("*/*.tokens")
    file.write_bytes(file.read_bytes()[:-3])
    with pytest.raises(PythonException, match="no complete token file"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_input_round_trips_to_empty_result(spark, empty_dir):
    assert token_file_round_trip(spark, empty_dir).isEmpty()
