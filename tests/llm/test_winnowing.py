"""Test winnowing against a reference implementation and verify its detection guarantee."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from numpy.lib.stride_tricks import sliding_window_view

from panelcast.llm.winnowing import (
    Winnowing,
    format_fingerprint,
    jaccard_similarity,
    rolling_hashes,
    shared_positions,
)
from tests.llm.support import generate_text

TEXTS = st.text("ab😀\x00", max_size=80)


def reference_winnow(text: str, winnowing: Winnowing) -> list[int]:
    hashes = rolling_hashes(text, winnowing.gram)
    width = min(winnowing.window, len(hashes))
    offsets_from_right = sliding_window_view(hashes, width)[:, ::-1].argmin(axis=1)
    return sorted(
        set(np.arange(len(offsets_from_right)) + width - 1 - offsets_from_right)
    )


@given(TEXTS.filter(bool), st.integers(1, 6), st.integers(1, 13))
@settings(deadline=None)
def test_selects_rightmost_minimum_of_each_window(text, gram, window):
    positions, hashes = Winnowing(gram, window).select(text)

    assert positions.tolist() == reference_winnow(text, Winnowing(gram, window))
    assert hashes.tolist() == [
        rolling_hashes(text[start : start + gram], gram)[0] for start in positions
    ]


@given(TEXTS, TEXTS, st.text("abc", min_size=10, max_size=10))
@settings(deadline=None)
def test_always_detects_passage_of_guaranteed_length(prefix, suffix, passage):
    winnowing = Winnowing(gram=4, window=7)
    positions, hashes = winnowing.select(prefix + passage + suffix)
    (position,), (expected_hash,) = winnowing.select(passage)

    assert (len(prefix) + position, expected_hash) in zip(positions, hashes)


@pytest.mark.parametrize(
    "text", [generate_text(1, 20_000), "x" * 70_000], ids=["prose", "all ties"]
)
def test_long_text_matches_reference(text):
    assert Winnowing().select(text)[0].tolist() == reference_winnow(text, Winnowing())


def test_similarity_reflects_text_overlap(spark):
    text = generate_text(1, 900)
    other_text = generate_text(2, 900)
    pairs = [(text, text), (text, text[:3000] + other_text[3000:]), (text, other_text)]
    pairs += [(None, ""), ("a", None)]
    fingerprint = Winnowing().fingerprint
    fingerprints_df = spark.createDataFrame(
        pairs, "position string, hash string"
    ).select(fingerprint("position").alias("a"), fingerprint("hash").alias("b"))
    a, b = fingerprints_df.a, fingerprints_df.b

    similarities, positions, is_equal = zip(
        *fingerprints_df.select(
            jaccard_similarity(a, b),
            shared_positions(a, b),
            format_fingerprint(a) == format_fingerprint(b),
        ).collect()
    )

    assert similarities == (1, pytest.approx(1 / 3, abs=0.1), 0, 1, 0)
    assert is_equal == (True, False, False, True, False)
    assert 3000 - Winnowing().guarantee <= max(positions[1]) < 3000
    assert fingerprints_df.limit(0).isEmpty()


def test_shared_positions_handles_repeated_hashes_in_long_fingerprints_and_nulls(spark):
    expr_template = (
        "transform(sequence(0, 299999), n -> struct(n AS position, bigint({}) AS hash))"
    )
    left_expr = expr_template.format("n % 200000")
    right_expr = expr_template.format("-n")
    fingerprints_df = spark.range(2).selectExpr(
        f"{left_expr} AS a", f"if(id = 0, {right_expr}, NULL) AS b"
    )

    positions_df = fingerprints_df.select(
        shared_positions(fingerprints_df.a, fingerprints_df.b)
    )

    assert [row[0] for row in positions_df.collect()] == [[0, 200_000], None]
