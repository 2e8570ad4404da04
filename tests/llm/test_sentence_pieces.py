"""Test Viterbi segmentation against the SentencePiece library and a brute-force search."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from panelcast.llm.queries import (
    PIECE_MODEL,
    sentence_piece_round_trip,
    resolve_tokenizer_path,
)
from panelcast.llm.sentence_pieces import (
    WORD_BOUNDARY_MARKER,
    PieceLattice,
    SentencePieces,
)
from tests.llm.support import write_corpus


def enumerate_segmentations(word: str, pieces: dict[str, float]) -> Iterator[list[str]]:
    if not word:
        yield []
    for piece in filter(word.startswith, pieces):
        yield from (
            [piece, *rest]
            for rest in enumerate_segmentations(word[len(piece) :], pieces)
        )


@given(
    st.dictionaries(st.text("ab", min_size=2, max_size=4), st.floats(-9, -1)),
    st.sets(st.text("ab", min_size=1, max_size=9), min_size=1),
)
@settings(deadline=None)
def test_unigram_segmentation_maximizes_total_score(multi_char_scores, words):
    scores = multi_char_scores | {"a": -3.5, "b": -4.25}
    for word, pieces in PieceLattice(scores, ranked=False).split(list(words)):
        best_score = max(
            sum(map(scores.get, candidate))
            for candidate in enumerate_segmentations(word, scores)
        )
        assert "".join(pieces) == word
        assert sum(map(scores.get, pieces)) == pytest.approx(best_score)


def test_shared_prefix_is_scored_once(monkeypatch):
    lattice = PieceLattice({"a": -1.0, "b": -1.0, "ab": -1.5}, ranked=False)
    prefixes = []
    original_step = lattice._best_step
    monkeypatch.setattr(
        lattice,
        "_best_step",
        lambda word, end, path: prefixes.append(word[:end])
        or original_step(word, end, path),
    )
    list(lattice.split(["abb", "b", "aba", "ab"]))

    assert prefixes == ["a", "ab", "aba", "abb", "b"]


def test_token_ids_match_sentencepiece_and_round_trip(spark, documents, tmp_path):
    processor = SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_MODEL))
    rng = Random(1)
    pieces = [
        processor.id_to_piece(n).replace(WORD_BOUNDARY_MARKER, " ")
        for n in range(259, 32_000)
    ]
    pieces += [" ", "  ", "\n", "a", "=", "\U000e0100"] * 2_000
    texts = ["".join(rng.choices(pieces, k=40)) for _ in range(500)] + [" " * 77]
    rows = [(1000 + n, text, "en", "web") for n, text in enumerate(texts)] + documents

    result = sentence_piece_round_trip(
        spark, write_corpus(tmp_path, documents=rows)
    ).collect()

    assert Counter(
        (row.doc_id, tuple(row.ids), row.round_trip) for row in result
    ) == Counter(
        (
            doc_id,
            tuple(processor.encode(text or "")),
            WORD_BOUNDARY_MARKER not in (text or ""),
        )
        for doc_id, text, *_ in rows
    )


def test_decode_handles_nulls_control_tokens_and_invalid_bytes(spark):
    tokenizer = SentencePieces(resolve_tokenizer_path(PIECE_MODEL))
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([1, 272, None, 2],), ([258],)], "ids array<int>"
    )

    assert [row[0] for row in ids_df.select(tokenizer.decode("ids")).collect()] == [
        "",
        "",
        "the",
        "�",
    ]


def test_empty_input_returns_no_token_ids(spark, empty_dir):
    assert sentence_piece_round_trip(spark, empty_dir).isEmpty()
