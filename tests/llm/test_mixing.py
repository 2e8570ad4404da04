"""Test source mixing against exactly computed targets, and its blocks against its documents."""

from __future__ import annotations

import re
from collections import Counter
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql.functions import lit, sequence, transform

from panelcast.llm.mixing import MixSettings, mix_sources, named_weights, permuted
from panelcast.llm.queries import source_mix
from tests.llm.support import to_multiset, generate_text, split_words
from tests.support import executed_plan, spark_settings


def expected_targets(source_sizes: Counter) -> dict[str | None, Fraction]:
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    budget, targets = Fraction(3, 2) * source_sizes.total(), {}
    while True:
        shares = {
            source: budget * w / sum(weights.values()) for source, w in weights.items()
        }
        capped_sources = [
            source for source in shares if shares[source] > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            budget -= targets[source]
            del weights[source]


def test_mix_meets_source_targets_and_is_deterministic(spark, corpus_dir, documents):
    source_sizes, sampled_words = Counter(), Counter()
    for _, text, _, source in documents:
        source_sizes[source] += len(split_words(text))
    result = source_mix(spark, corpus_dir)
    rows = result.collect()
    targets = expected_targets(source_sizes)

    expected = Counter(
        (doc_id, len(split_words(text))) for doc_id, text, *_ in documents
    )
    assert Counter(row[:2] for row in rows) == expected
    for row in rows:
        sampled_words[row.source] += row.taken
        assert 0 <= row.taken <= 2 * row.size
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", executed_plan(result)
    )
    with spark_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert to_multiset(source_mix(spark, corpus_dir)) == Counter(map(tuple, rows))


def test_shards_are_full_mix_sources_and_preserve_document_words(spark):
    rows = [
        (n, "abc"[n % 3], generate_text(n, 20 + n % 50), "extra") for n in range(300)
    ]
    docs_df = spark.createDataFrame(
        rows + rows[:2], ["doc_id", "source", "text", "row"]
    )
    settings = MixSettings(budget=0.8, block_words=16, shard_blocks=100)
    mix = mix_sources(docs_df, named_weights({"a": 3.0, "b": 1.0}), settings)

    blocks = mix.blocks().toPandas()
    documents = mix.documents().collect()

    full_shards = blocks[blocks.shard < blocks.shard.max()]
    assert all(
        sorted(slots) == list(range(100))
        for _, slots in full_shards.groupby("shard").slot
    )
    shares = (full_shards.source == "a").groupby(full_shards.shard).mean()
    assert shares.between(0.6, 0.9).all() and shares.nunique() > 1
    assert (blocks.words.map(len) != 16).sum() <= 3 and set(blocks.source) == {"a", "b"}
    sampled_words = split_words(" ".join(document.text for document in documents))
    assert Counter(blocks.words.explode()) == Counter(sampled_words)
    assert {row for row in rows if row[1] == "a"} <= set(map(tuple, documents))


def test_permuted_returns_key_dependent_permutation(spark):
    cases_df = spark.createDataFrame(
        list(product((1, 2, 97, 1024), (1, 2))), "n long, k int"
    )
    indices = sequence(lit(0), cases_df.n - 1)
    shuffled = transform(indices, lambda index: permuted(index, cases_df.n, cases_df.k))
    orders = {
        (n, key): order
        for n, key, order in cases_df.select("n", "k", shuffled).collect()
    }

    assert all(sorted(order) == list(range(n)) for (n, _), order in orders.items())
    assert sum(a == b for a, b in zip(orders[1024, 1], orders[1024, 2])) < 10


def test_empty_input_returns_empty_mix(spark, empty_dir):
    assert source_mix(spark, empty_dir).isEmpty()
