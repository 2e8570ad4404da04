"""Near-duplicate detection: circulant MinHash LSH candidates, verified by exact Jaccard similarity.

Texts with identical shingle sets are first deduplicated into one node. Each node is compared with
the first node of each of its LSH buckets, which resolves most buckets in linear time. Buckets that
still span several components are compared pairwise (see ``set_tiles``), so no bucket is capped.

A null text, or one without words, matches nothing and forms its own group. Every input row appears
once in the output. Rows are matched on text only, even if they share a ``doc_id``. A group's id is
null only if all of its ``doc_id`` values are null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    explode,
    max_by,
    md5,
    min_by,
    monotonically_increasing_id,
    size,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from panelcast.llm.components import connected_components
from panelcast.llm.minhash import MinHash
from panelcast.llm.set_tiles import BLOCK_SHINGLES, find_links_within_groups
from panelcast.llm.skew import broadcast_if_small, first_per_key, salted_join
from panelcast.sources.scratch import materialize


def group_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for every row of ``(doc_id, text)``.

    ``component_id`` is the smallest id in the connected component; rows with that id are ``kept``.
    """
    grouped = _assign_components(docs, minhash, block_shingles)
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep exactly one row per group, the one with the smallest id, preserving all columns."""
    kept_rows = _assign_components(docs, minhash, BLOCK_SHINGLES).filter("kept")
    group_key = coalesce(col("component").cast("string").cast("binary"), "row_key")
    representatives = first_per_key(
        kept_rows.select(group_key.alias("group"), "row_key"), "group", "row_key"
    )
    unique_docs = first_per_key(
        docs.select(struct("*").alias("row"), _row_key()), "row_key"
    )
    return unique_docs.join(representatives, "row_key", "semi").select("row.*")


def _row_key() -> Column:
    row_json = to_json(struct("doc_id", xxhash64("text").alias("text")))
    return unhex(md5(row_json)).alias("row_key")


def _assign_components(
    docs: DataFrame, minhash: MinHash, block_shingles: int
) -> DataFrame:
    sketches = docs.select("doc_id", _row_key(), minhash.sketch("text").alias("sketch"))
    sketches = sketches.select("doc_id", "row_key", "sketch.*")
    # Materialize to keep the generated ids stable. Each shingle set uses its first row as its node.
    doc_nodes = materialize(
        sketches.withColumn("node", monotonically_increasing_id()), "sketches"
    )
    # Identical sets have identical buckets, so partial aggregation shuffles them once per task.
    first_row = min_by(struct("node", "row_key", "n_shingles", "buckets"), "node")
    distinct_sets = doc_nodes.groupBy("digest").agg(
        first_row.alias("first"),
        F.min("doc_id").alias("least_id"),
        count("*").alias("n_rows"),
    )
    distinct_sets = materialize(
        distinct_sets.select("*", "first.*").drop("first"), "distinct-sets"
    )
    roots = _find_component_roots(
        docs, distinct_sets.filter("n_shingles > 0"), minhash, block_shingles
    )

    set_components = _with_component(
        distinct_sets.select("digest", "node", "least_id", "n_rows"), roots
    )
    set_components = materialize(set_components, "set-components")
    components = set_components.groupBy("component").agg(
        F.min("least_id").alias("component_id"), count("*").alias("n_rows")
    )
    sets_with_ids = salted_join(
        set_components, components, "component", spread_by="node"
    )
    lookup = materialize(
        sets_with_ids.select("digest", "n_rows", "component", "component_id"), "groups"
    )

    has_words = col("n_shingles") > 0
    component_id = when(has_words, col("component_id")).otherwise(col("doc_id"))
    return salted_join(doc_nodes, lookup, "digest", spread_by="node").select(
        "doc_id",
        "n_shingles",
        "row_key",
        when(has_words, col("component")).alias("component"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def _find_component_roots(
    docs: DataFrame, nodes: DataFrame, minhash: MinHash, block_shingles: int
) -> DataFrame:
    """Return ``(node, root)`` for each node connected to a node with a smaller id."""
    node_buckets = nodes.select(
        "node", "n_shingles", explode("buckets").alias("bucket")
    )
    buckets = node_buckets.groupBy("bucket").agg(
        F.min("node").alias("first"), count("*").alias("n_rows")
    )
    shared_buckets = materialize(buckets.filter("n_rows > 1"), "shared-buckets")
    members = materialize(
        salted_join(node_buckets, shared_buckets, "bucket", "node").drop("salt"),
        "members",
    )
    shingle_sets = _build_shingle_sets(
        docs, nodes.join(members.select("node").distinct(), "node"), minhash
    )

    roots = connected_components(_link_to_first_member(members, shingle_sets, minhash))
    unresolved = _find_unresolved_members(
        materialize(_with_component(members, roots), "members")
    )
    merged_roots = connected_components(
        find_links_within_groups(unresolved, shingle_sets, minhash, block_shingles)
    )
    root_mapping = merged_roots.selectExpr("node AS root", "root AS merged")
    root_lookup = (
        roots.groupBy("root")
        .agg(count("*").alias("n_rows"))
        .join(root_mapping, "root", "left")
    )
    remapped = salted_join(roots, root_lookup, "root", spread_by="node")
    return remapped.select("node", coalesce("merged", "root").alias("root")).union(
        merged_roots
    )


def _build_shingle_sets(
    docs: DataFrame, nodes: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return ``(node, shingles)``. Recomputing candidates' sets is cheaper than storing every set."""
    candidates = broadcast_if_small(
        materialize(nodes.select("node", "row_key"), "candidates")
    )
    texts = first_per_key(
        docs.select("text", _row_key()).join(candidates, "row_key"), "node"
    )
    return materialize(
        texts.select("node", minhash.shingles("text").alias("shingles")), "sets"
    )


def _link_to_first_member(
    members: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    pairs = materialize(
        members.select("node", "first").filter("node != first").distinct(), "pairs"
    )
    first_members = pairs.groupBy("first").agg(count("*").alias("n_rows"))
    first_members = first_members.join(
        shingle_sets.toDF("first", "first_shingles"), "first", "left"
    )
    set_pairs = salted_join(
        pairs.join(shingle_sets, "node"), first_members, "first", spread_by="node"
    )
    intersection_size = size(array_intersect("shingles", "first_shingles")).cast("long")
    size_sum = size("shingles").cast("long") + size("first_shingles")
    return set_pairs.filter(minhash.are_alike(intersection_size, size_sum)).select(
        "node", "first"
    )


def _find_unresolved_members(members: DataFrame) -> DataFrame:
    """Return the members of multi-component buckets, grouped by the bucket's largest component.

    This merges the many buckets of one near-duplicate cluster into a single group.
    """
    bucket_stats = (
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            max_by("component", struct("count", -col("component"))).alias("group"),
            F.sum("count").alias("n_rows"),
            count("*").alias("n_components"),
        )
    )
    joined = salted_join(
        members, materialize(bucket_stats, "bucket-components"), "bucket", "node"
    )
    unresolved = joined.filter("n_components > 1")
    return unresolved.select("group", "node", "component", "n_shingles").distinct()


def _with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    component = coalesce("root", "node")
    return (
        df.join(roots, "node", "left").withColumn("component", component).drop("root")
    )
