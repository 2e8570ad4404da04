"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pytest

from panelcast.llm import queries_sql
from panelcast.llm.components import connected_components
from panelcast.llm.minhash import MinHash
from panelcast.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from panelcast.llm.queries import near_duplicate_groups
from tests.llm.support import (
    to_multiset,
    edge_case_documents,
    generate_text,
    write_corpus,
)
from tests.support import assert_matches_sql, get_test_data_dir


def apply_random_edits(text: str, n_edits: int, rng: Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def test_sample_data_groups_match_all_pairs_reference(spark):
    data_dir = get_test_data_dir("sf0.01")
    result = near_duplicate_groups(spark, data_dir)
    assert_matches_sql(result, queries_sql.NEAR_DUPLICATE_GROUPS, data_dir)


def test_finds_all_near_threshold_matches_in_skewed_buckets(spark, tmp_path):
    rng = Random(1)
    edit_chain = [generate_text(2, 100)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], 2, rng))
    variants = [
        apply_random_edits(generate_text(1, 100), rng.randint(2, 4), rng)
        for _ in range(150)
    ]
    boilerplate = [
        f"{generate_text(3, 60)} {generate_text(100 + n, rng.randint(8, 40))}"
        for n in range(150)
    ]
    boundary_cases = [
        "a b c d e f g",
        "A B C D E F G h",
        "É b",
        "é b",
        "é  B",
        "b é",
        "",
        None,
    ]
    texts = edit_chain + variants + boilerplate + boundary_cases + ["just a copy"] * 700
    rng.shuffle(texts)
    data_dir = write_corpus(
        tmp_path, documents=[(*row, "en", "web") for row in enumerate(texts)]
    )

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    result = group_near_duplicates(docs_df, block_shingles=1500)

    assert_matches_sql(result, queries_sql.NEAR_DUPLICATE_GROUPS, data_dir)


def test_deduplication_keeps_one_row_per_group(spark):
    edge_cases = edge_case_documents()
    duplicates = [
        (None, generate_text(907), "en", "x"),
        (999, generate_text(905, 60_000) + " more", "en", "x"),
    ]
    docs_df = spark.createDataFrame(
        edge_cases + duplicates, ["doc_id", "text", "node", "row_key"]
    )

    assert to_multiset(drop_near_duplicates(docs_df)) == Counter(set(edge_cases))


def test_minhash_signatures_estimate_jaccard_similarity():
    hashes = np.random.default_rng(1).integers(0, 2**64, (200, 400), np.uint64)
    minhash = MinHash()
    estimates = [
        np.mean(minhash.signature(h[:350]) == minhash.signature(h[50:])) for h in hashes
    ]

    assert np.mean(estimates) == pytest.approx(0.75, abs=0.01)
    assert np.std(estimates) < 1.2 * (0.75 * 0.25 / 255) ** 0.5


def test_path_and_star_graphs_each_form_one_component(spark):
    path = Random(1).sample(range(40), 40)
    edges = [*zip(path, path[1:]), *((9999, n) for n in range(100, 1300)), (50, 50)]

    roots = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )

    assert roots == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 1300), 9999], 100
    )


def test_empty_input_returns_no_groups(spark, empty_dir):
    assert near_duplicate_groups(spark, empty_dir).isEmpty()
