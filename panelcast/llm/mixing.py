"""Mix sources to target weights as shards of fixed-length blocks, using only Spark SQL.

1. Each source's documents are concatenated in hash order and split into blocks of words.
2. Each source gets a target word count, which sets the number of blocks to sample: its *draws*.
3. Each shard samples how many of its slots go to each source. These counts are multinomial,
   conditioned on summing to each source's draws. Unconstrained counts would miss the targets and
   could exceed the epoch limit.
4. A source's draws are mapped through a keyed permutation of its blocks, reseeded every epoch, so
   blocks are sampled without replacement within an epoch.
5. The blocks are joined to the slots by index.

Only a source's last block in an epoch can be partial, so each source meets its target exactly,
rounded to whole words. All randomness is hash-based, so results are deterministic regardless of
partitioning.

A null or empty text has size 0 and is never sampled. A null source is treated as its own source.
Every input row, including duplicates, is a separate document, and other columns may hold anything.
An empty input produces an empty mix.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    create_map,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    md5,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    transform,
    try_element_at,
    unhex,
    when,
    xxhash64,
)

from panelcast.llm.columns import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    bind_once,
    text_or_empty,
    int_div,
    ceil_div,
)
from panelcast.llm.skew import (
    first_per_key,
    salted_join,
    get_shuffle_partitions,
    with_exclusive_running_total,
)
from panelcast.sources.scratch import materialize

# Maps a source's name and zero-based rank (code point order, nulls last) to its weight.
Weighting = Callable[[Column, Column], Column]

_PACKING_BUCKETS = 4096
_SHUFFLE_ROUNDS = 32
_ROWS_PER_RUN = 4096


@dataclass(frozen=True)
class MixSettings:
    """Mix settings: target ``budget`` times the corpus word count, up to ``max_epochs`` per source."""

    budget: float = 1.0
    max_epochs: int = 2
    block_words: int = 512
    shard_blocks: int = 1024
    seed: int = 42


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Weighting:
    """Return a weighting that looks up sources by name. Sources with weight 0 are excluded."""
    weight_map = create_map(*map(lit, chain.from_iterable(weights.items())))
    return lambda source, rank: coalesce(
        try_element_at(weight_map, source), lit(default)
    )


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Return a weighting that cycles through ``weights`` in source rank order."""
    return lambda source, rank: lit(list(weights))[(rank % len(weights)).cast("int")]


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a mix, computed from word counts only.

    ``sources`` holds each source's size, weight and target; ``placed`` holds each document's word
    offset within its source; ``slots`` holds the block assigned to each slot of each shard.
    """

    docs: DataFrame
    settings: MixSettings
    sources: DataFrame
    placed: DataFrame
    slots: DataFrame

    def spans(self) -> DataFrame:
        """Return the document spans (``first_word``, ``n_words``) that fill each slot."""
        block_size = self.settings.block_words
        start = col("start")
        end = expr("start + size")
        block_range = sequence(int_div(start, block_size), int_div(end - 1, block_size))
        doc_blocks = self.placed.filter("size > 0").withColumn(
            "block", explode(block_range)
        )
        span_start = greatest(start, col("block") * block_size)
        span_end = least(end, col("block") * block_size + col("block_words"))
        span_cols = {"first_word": span_start - start, "n_words": span_end - span_start}
        return (
            doc_blocks.join(self.slots, ["key", "block"])
            .withColumns(span_cols)
            .filter("n_words > 0")
        )

    def usage(self) -> DataFrame:
        """Return each document's size, source size and target, and sampled word count (``taken``)."""
        sampled_counts = (
            self.spans().groupBy("row").agg(F.sum("n_words").alias("taken"))
        )
        sources = self.sources.select("key", "source_size", "target", "n_rows")
        joined = salted_join(self.placed, sources, "key", spread_by="row").join(
            sampled_counts, "row", "left"
        )
        sampled_words = coalesce("taken", lit(0)).alias("taken")
        return joined.select(
            "doc_id", "size", "source_size", "target", sampled_words, "source"
        )

    def blocks(self) -> DataFrame:
        """Return the mix as blocks: ``(shard, slot, source, epoch, words)``."""
        spans = collect_list(struct("shard", "slot", "epoch", "first_word", "n_words"))
        by_document = self.spans().groupBy("row", "row_key", "source", "start")
        doc_spans = self._with_rows(by_document.agg(spans.alias("spans")))

        def attach_words(words: Column) -> Column:
            return transform(
                "spans", lambda span: span.withField("words", _slice_words(words, span))
            )

        segments = doc_spans.select(
            "source",
            "start",
            inline(bind_once(_extract_matches(WORD_PATTERN), attach_words)),
        )
        sorted_segments = array_sort(collect_list(struct("start", "words")))
        by_slot = segments.groupBy("shard", "slot", "source", "epoch")
        return by_slot.agg(flatten(sorted_segments["words"]).alias("words"))

    def documents(self) -> DataFrame:
        """Return the mix in the input schema, with one row per sampled document and epoch.

        Fully sampled texts are unchanged. Partially sampled texts keep only the sampled spans.
        """
        by_epoch = self.spans().groupBy("row", "row_key", "epoch", "size")
        epoch_spans = by_epoch.agg(
            (F.sum("n_words") == col("size")).alias("is_whole"),
            array_sort(collect_list(struct("first_word", "n_words"))).alias("spans"),
        )

        def concat_spans(words: Column) -> Column:
            return array_join(
                flatten(transform("spans", lambda span: _slice_words(words, span))), ""
            )

        text = when(col("is_whole"), col("doc.text"))
        text = text.otherwise(
            bind_once(
                _extract_matches(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), concat_spans
            )
        )
        sampled_docs = self._with_rows(epoch_spans).select(
            col("doc").withField("text", text).alias("doc")
        )
        return sampled_docs.select("doc.*")

    def _with_rows(self, doc_spans: DataFrame) -> DataFrame:
        keyed_docs = self.docs.select(struct("*").alias("doc"), _row_digest(self.docs))
        return first_per_key(keyed_docs, "row_key").join(doc_spans, "row_key")


def mix_sources(
    docs: DataFrame, weighting: Weighting, settings: MixSettings
) -> MixPlan:
    """Build a mix plan for ``(doc_id, source, text)``. Texts are scanned once and never shuffled."""
    # Non-null join key that preserves the sort order of the sources.
    source_key = coalesce(concat(lit("+"), "source"), lit("null")).alias("key")
    word_count = (
        regexp_count(text_or_empty("text"), lit(WORD_PATTERN))
        .cast("long")
        .alias("size")
    )
    row_id = monotonically_increasing_id().alias("row")
    doc_sizes = materialize(
        docs.select(
            "doc_id", "source", source_key, word_count, row_id, _row_digest(docs)
        ),
        "sizes",
    )

    bucketed = doc_sizes.withColumn(
        "bucket", pmod(xxhash64("row_key", lit(settings.seed)), lit(_PACKING_BUCKETS))
    )
    doc_offsets = with_exclusive_running_total(
        bucketed, col("size"), ["key"], ["row_key", "row"]
    )
    doc_offsets = materialize(
        doc_offsets.withColumnRenamed("before", "start").drop("bucket"), "packing"
    )
    sources = _allocate_targets(_assign_source_weights(doc_sizes, weighting), settings)
    # Materialize, or Spark would estimate the size from the small counts table and broadcast the slots.
    slots = materialize(
        _assign_slots(compute_shard_counts(sources, settings), settings), "slots"
    )
    return MixPlan(docs, settings, sources, doc_offsets, slots)


def compute_shard_counts(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Compute ``n_slots`` per shard and source.

    Draws are numbered consecutively across sources, then randomly permuted onto the slots.
    """
    target_words = F.round("target").cast("long")
    n_blocks = ceil_div(col("source_size"), settings.block_words)
    partial_epoch_blocks = ceil_div(
        target_words % col("source_size"), settings.block_words
    )
    n_draws = (
        int_div(target_words, col("source_size")) * n_blocks + partial_epoch_blocks
    )
    active_sources = sources.filter(target_words > 0).withColumns(
        {"words": target_words, "n_draws": n_draws}
    )
    n_slots = active_sources.agg(F.sum("n_draws")).first()[0] or 1

    # Explode in two stages so that no single task generates all the draws of a large source.
    run_start = col("run")
    last_draw = col("before") + col("n_draws") - 1
    draws = (
        with_exclusive_running_total(active_sources, col("n_draws"), [], ["key"])
        .withColumn("run", explode(sequence("before", last_draw, lit(_ROWS_PER_RUN))))
        .repartition(get_shuffle_partitions(sources), run_start)
        .withColumn(
            "number",
            explode(
                sequence(run_start, least(run_start + _ROWS_PER_RUN - 1, last_draw))
            ),
        )
    )
    slot = permuted(col("number"), lit(n_slots), lit(settings.seed))
    shard = int_div(slot, settings.shard_blocks).alias("shard")
    return draws.groupBy("key", "source_size", "words", shard).agg(
        count("*").alias("n_slots")
    )


def permuted(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a keyed pseudorandom permutation of 0 to ``size - 1``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which needs no lookup table:
    each round pairs up all indices, and a hash of the pair decides whether they are swapped.
    """

    def swap_or_not(current: Column, round_number: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_number), size) - current, size)
        should_swap = xxhash64(key, round_number, greatest(current, partner)) < 0
        return when(should_swap, partner).otherwise(current)

    rounds = sequence(lit(1), lit(_SHUFFLE_ROUNDS))
    return aggregate(rounds, index.cast("long"), swap_or_not)


def _assign_source_weights(doc_sizes: DataFrame, weighting: Weighting) -> DataFrame:
    source_totals = doc_sizes.groupBy("key", "source").agg(
        F.sum("size").alias("source_size"), count("*").alias("n_rows")
    )
    partitioned = source_totals.repartitionByRange("key").withColumn(
        "bucket", spark_partition_id()
    )
    ranked = with_exclusive_running_total(
        materialize(partitioned, "source-sizes"), lit(1), [], ["key"]
    )
    weight = weighting(col("source"), col("before")).cast("double")
    return materialize(
        ranked.withColumn("weight", weight).drop("before"), "source-weights"
    )


def _allocate_targets(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Allocate the budget by weight, redistributing the excess from sources at the epoch cap."""
    weight = col("weight")
    max_words = col("source_size") * settings.max_epochs
    words_per_weight = 0.0
    while True:
        is_capped = (weight * words_per_weight >= max_words) & (weight > 0)
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, max_words)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_ratio = (
            (settings.budget * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_ratio <= words_per_weight:
            return sources.withColumn(
                "target", least(weight * words_per_weight, max_words)
            )
        words_per_weight = next_ratio


def _assign_slots(shard_counts: DataFrame, settings: MixSettings) -> DataFrame:
    """Return ``(shard, slot, key, epoch, block, block_words)``, numbering draws across shards."""
    bucket = int_div(col("shard"), _ROWS_PER_RUN)
    bucketed = materialize(shard_counts.withColumn("bucket", bucket), "shard-counts")
    draw_range = sequence("before", col("before") + col("n_slots") - 1)
    draws = with_exclusive_running_total(bucketed, col("n_slots"), ["key"], ["shard"])
    draws = draws.repartition(get_shuffle_partitions(bucketed), "shard").withColumn(
        "draw", explode(draw_range)
    )

    block_size = settings.block_words
    source_size = col("source_size")
    n_full_blocks = int_div(source_size, block_size)
    n_blocks = ceil_div(source_size, block_size)
    epoch = int_div(col("draw"), n_blocks)
    index = col("draw") % n_blocks
    permuted_index = permuted(index, n_full_blocks, col("epoch_key"))
    epoch_words = least(source_size, col("words") - epoch * source_size)
    sort_keys = (xxhash64("key", "draw", lit(settings.seed)), "key", "draw")
    return draws.withColumn(
        "epoch_key", xxhash64("key", epoch, lit(settings.seed))
    ).select(
        "shard",
        (row_number().over(Window.partitionBy("shard").orderBy(*sort_keys)) - 1).alias(
            "slot"
        ),
        "key",
        epoch.alias("epoch"),
        when(index < n_full_blocks, permuted_index).otherwise(index).alias("block"),
        least(lit(block_size), epoch_words - index * block_size).alias("block_words"),
    )


def _row_digest(docs: DataFrame) -> Column:
    """Return an MD5 digest over all columns of a row, aliased as ``row_key``."""
    metadata_cols = (
        docs[f"`{name}`"] for name in sorted(docs.columns) if name != "text"
    )
    row_json = to_json(struct(*metadata_cols, xxhash64("text").alias("text")))
    return unhex(md5(row_json)).alias("row_key")


def _extract_matches(pattern: str) -> Column:
    return regexp_extract_all(text_or_empty("doc.text"), lit(pattern), 0)


def _slice_words(words: Column, span: Column) -> Column:
    return F.slice(
        words, span["first_word"].cast("int") + 1, span["n_words"].cast("int")
    )
