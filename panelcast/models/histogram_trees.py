"""Histogram-based, level-wise tree growth that trains the next tree of several fits at once.

For each level, tasks aggregate residual counts and sums by node, feature and bin. These histograms
are shuffled by fit and feature group, and only the best splits are collected to the driver. Only
the smaller of two siblings is aggregated; the larger is derived by subtraction from the parent.

Each histogram cell is a complex number (sum + count * i), so one addition updates both values.
Residuals are quantised to integer multiples of a small unit. All sums are therefore exact, and
trees do not depend on row order or partitioning.

Most cells are empty, so histograms are stored sparsely as a shape, a bitmap and the non-empty
cells. A block aggregates and shuffles its cells as packed integers if sum and count fit in one.
"""

from __future__ import annotations

import gc
import math
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, cycle, pairwise, product
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle

from panelcast.models.bundles import BundledBins, bundle_features, take_unchecked
from panelcast.models.routing import TreeRouter
from panelcast.settings import Booster

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FEATURES_PER_GROUP = 16

# Maximum number of partial histograms a task buffers per key before merging them.
_PARTS_AT_ONCE = 16

# Each boosting round extends the residuals' lineage, which must stay short enough to serialise.
_CHECKPOINT_ROUNDS = 50

# Object count threshold: a worker's imported modules exceed it, while a task creates far fewer.
_MANY_OBJECTS = 20_000

# Sentinel fit ID of the label column, shared as the initial residuals by fits with no trees yet.
_LABELS = -1


@dataclass
class Node:
    """A tree node with its mean residual. Bins <= ``cut`` go to ``left``, others to ``left + 1``."""

    n_rows: int = 0
    mean: float = 0.0
    value: float = 0.0
    gain: float = 0.0
    feature: int = -1
    cut: int = -1
    left: int = -1


Tree = list[Node]


class _TreeLevel(NamedTuple):
    """Tree state sent to tasks for one level. Below the root, frontier nodes are sibling pairs."""

    fold: int
    unit: float
    row_share: float
    salt: int
    min_leaf_rows: int
    splits: np.ndarray
    counted: list[int]
    parent_places: list[int]
    allowed: np.ndarray
    is_last: bool


class ResidualBlocks:
    """Cached blocks of binned rows, with the current residuals of each fit."""

    def __init__(
        self,
        blocks: RDD,
        edges: Sequence[np.ndarray],
        fits: Sequence[tuple[int, Booster]],
    ) -> None:
        self._fits = fits
        self._n_features = len(edges)
        self._n_bins = 1 + max(map(len, edges))
        self._n_rounds = 0
        self._n_trees = [0] * len(fits)
        self._units: dict[int, float] = {}
        self._blocks = blocks
        self._keep(blocks.flatMap(_init_residuals), range(len(fits)))

    def add_trees(self, fit_ids: Iterable[int]) -> dict[int, tuple[Tree, float]]:
        """Add one tree to each given fit, and return it with the held-out fold's squared error.

        A fit starts the first time its ID is passed. If omitted later, it cannot be resumed.
        """
        trees = self._grow(fit_ids)
        updates = {}
        for fit_id, tree in trees.items():
            learning_rate = self._fits[fit_id][1].learning_rate
            # The first tree boosts from the label mean rather than from zero.
            offset = (
                0
                if self._n_trees[fit_id]
                else (1 - learning_rate) * round(tree[0].mean, 6)
            )
            for node in tree:
                node.value = offset + learning_rate * node.mean
            leaves = [node_id for node_id, node in enumerate(tree) if not node.gain]
            updates[fit_id] = (
                _splits_to_array(tree),
                leaves,
                np.array([tree[leaf].value for leaf in leaves]),
            )
            self._n_trees[fit_id] += 1
        self._n_rounds += 1
        errors = self._keep(
            self._each_block(_update_residuals, updates, 0 in self._n_trees), trees
        )
        return {fit_id: (tree, errors[fit_id]) for fit_id, tree in trees.items()}

    def close(self) -> None:
        """Unpersist the cached blocks."""
        self._blocks.unpersist()

    def _each_block(self, work: Callable[..., Iterable], *args: object) -> RDD:
        return self._blocks.mapPartitions(
            partial(_apply_to_block, partial(work, *args))
        )

    def _keep(self, blocks: RDD, fit_ids: Iterable[int]) -> dict[int, float]:
        held_out = {fit_id: self._fits[fit_id][0] for fit_id in fit_ids}
        previous_blocks, self._blocks = self._blocks, blocks.persist(
            StorageLevel.MEMORY_AND_DISK
        )
        if self._n_rounds and self._n_rounds % _CHECKPOINT_ROUNDS == 0:
            blocks.checkpoint()
        try:
            block_stats = self._each_block(_summarise_residuals, held_out).collect()
        finally:
            previous_blocks.unpersist()
        errors = {}
        for fit_id in block_stats[0]:
            counts, max_residuals, squared_errors = zip(
                *(stats[fit_id] for stats in block_stats)
            )
            if not np.isfinite(max_residuals).all():
                raise ValueError("labels must be neither missing nor infinite")
            _, n_bits = math.frexp(sum(counts) * max(max_residuals))
            self._units[fit_id] = 2.0 ** (n_bits + 1 - sys.float_info.mant_dig)
            errors[fit_id] = math.fsum(squared_errors)
        return errors

    def _grow(self, fit_ids: Iterable[int]) -> dict[int, Tree]:
        trees = {fit_id: [Node()] for fit_id in fit_ids}
        frontiers = {fit_id: ([0], []) for fit_id in trees}
        n_groups = math.ceil(self._n_features / _FEATURES_PER_GROUP)
        n_tasks = min(self._blocks.context.defaultParallelism, len(trees) * n_groups)
        partitioner = _assign_search_tasks(trees, n_groups, n_tasks).get
        level_rdds: list[RDD] = []
        try:
            while frontiers:
                levels = {
                    fit_id: self._level(
                        fit_id, trees[fit_id], *frontier, depth=len(level_rdds)
                    )
                    for fit_id, frontier in frontiers.items()
                }
                partials = self._each_block(_build_histograms, levels, self._n_bins)
                merged = partials.partitionBy(n_tasks, partitioner).mapPartitions(
                    _merge_histograms_by_key, True
                )
                with_parents = merged.union(level_rdds[-1]) if level_rdds else merged
                grouped = with_parents.groupByKey(n_tasks, partitioner)
                results = grouped.flatMap(
                    partial(_search_splits, levels, n_groups), True
                )
                level_rdds.append(results.persist(StorageLevel.MEMORY_AND_DISK))
                # Sort by feature group so that ties go to the lowest feature index.
                for key, best_splits in sorted(
                    results.mapValues(lambda result: result["best"]).collect()
                ):
                    fit_id = key // n_groups
                    for node_id, split in zip(
                        frontiers[fit_id][0], best_splits, strict=True
                    ):
                        _update_best_split(
                            trees[fit_id], node_id, levels[fit_id].unit, *split
                        )
                frontiers = {
                    fit_id: _order_children_by_size(trees[fit_id], node_ids)
                    for fit_id, (node_ids, _) in frontiers.items()
                    if not levels[fit_id].is_last
                    and any(trees[fit_id][node_id].gain for node_id in node_ids)
                }
        finally:
            for rdd in level_rdds:
                rdd.unpersist()
        level_rdds[-1].cleanShuffleDependencies()
        return trees

    def _level(
        self,
        fit_id: int,
        tree: Tree,
        node_ids: list[int],
        parent_places: list[int],
        depth: int,
    ) -> _TreeLevel:
        fold, booster = self._fits[fit_id]
        seed = [booster.seed % 2**64, self._n_trees[fit_id]]
        n_sampled = (
            math.ceil(booster.feature_share * self._n_features)
            if booster.max_depth
            else 0
        )
        feature_mask = np.tile(
            np.arange(self._n_features) < n_sampled, (len(node_ids), 1)
        )
        return _TreeLevel(
            fold=fold,
            unit=self._units[fit_id],
            row_share=booster.row_share,
            salt=2 * int(np.random.default_rng(seed).integers(2**63)) + 1,
            min_leaf_rows=booster.min_leaf_rows,
            splits=_splits_to_array(tree),
            counted=node_ids[: len(parent_places) or 1],
            parent_places=parent_places,
            allowed=np.random.default_rng([*seed, 1 + depth]).permuted(
                feature_mask, axis=1
            ),
            is_last=depth + 1 >= booster.max_depth,
        )


def _assign_search_tasks(
    fit_ids: Iterable[int], n_groups: int, n_tasks: int
) -> dict[int, int]:
    """Assign (fit, feature group) keys to tasks round-robin, to balance groups of unequal size."""
    keys = (
        fit_id * n_groups + group for group, fit_id in product(range(n_groups), fit_ids)
    )
    return dict(zip(keys, cycle(range(n_tasks))))


def _update_best_split(
    tree: Tree,
    at: int,
    unit: float,
    gain: float,
    feature: int,
    cut: int,
    *child_stats: complex,
) -> None:
    """Apply a candidate split to node ``at`` if its gain exceeds that of the current split."""
    node, total = tree[at], sum(child_stats)
    node.n_rows, node.mean = int(total.imag), unit * total.real / max(total.imag, 1)
    if gain > node.gain:
        left = node.left if node.gain else len(tree)
        node.gain, node.feature, node.cut, node.left = gain, feature, cut, left
        tree[left : left + 2] = [
            Node(int(s.imag), unit * s.real / s.imag) for s in child_stats
        ]


def _order_children_by_size(
    tree: Tree, node_ids: list[int]
) -> tuple[list[int], list[int]]:
    """Return the child IDs, smaller siblings first, and their parents' indices in ``node_ids``."""
    parent_indices = [i for i, node_id in enumerate(node_ids) if tree[node_id].gain]
    left_ids = (tree[node_ids[i]].left for i in parent_indices)
    siblings = (
        sorted((left, left + 1), key=lambda node_id: tree[node_id].n_rows)
        for left in left_ids
    )
    smaller, larger = zip(*siblings)
    return [*smaller, *larger], parent_indices


def _splits_to_array(tree: Tree) -> np.ndarray:
    splits = [
        (node_id, node.feature, node.cut, node.left)
        for node_id, node in enumerate(tree)
        if node.gain
    ]
    return np.array(splits, np.int32)


def _init_residuals(block: tuple) -> list:
    keys, folds, bins, demand = block
    return _columns(keys, folds, bundle_features(bins), {_LABELS: demand})


def _get_fit_residuals(residuals: Mapping[int, np.ndarray], fit_id: int) -> np.ndarray:
    return residuals[fit_id if fit_id in residuals else _LABELS]


def _columns(
    keys: np.ndarray, folds: np.ndarray, bins: BundledBins, residuals: Mapping
) -> list:
    """Flatten a block to one record per column, as small records reach Python workers faster."""
    columns = *residuals.values(), *bins.columns, *bins.codes
    return [list(residuals), keys, folds, bins.bundle_of, *columns]


def _apply_to_block(work: Callable[[tuple], Iterable], partition: Iterator) -> Iterator:
    # Workers run garbage collection after every task, which is slow unless module objects are frozen.
    if len(gc.get_objects()) > _MANY_OBJECTS:
        gc.freeze()
    if records := list(partition):
        fit_ids, keys, folds, bundle_of, *columns = records
        residuals = dict(zip(fit_ids, columns))
        columns = columns[len(fit_ids) :]
        bins = BundledBins(
            bundle_of, columns[: len(bundle_of)], columns[len(bundle_of) :]
        )
        yield from work((keys, folds, bins, residuals))


def _update_residuals(
    steps: Mapping[int, tuple], keeps_labels: bool, block: tuple
) -> list:
    keys, folds, bins, previous = block
    router = TreeRouter(bins)
    all_rows = np.ones(len(keys), bool)
    residuals = {
        fit_id: _get_fit_residuals(previous, fit_id)
        - values.take(router.places(splits, leaves, all_rows) - 1)
        for fit_id, (splits, leaves, values) in steps.items()
    }
    if keeps_labels:
        residuals[_LABELS] = previous[_LABELS]
    return _columns(keys, folds, bins, residuals)


def _summarise_residuals(
    held_out: Mapping[int, int], block: tuple
) -> Iterator[dict[int, tuple]]:
    """Yield each fit's training row count, maximum absolute training residual and held-out SSE."""
    _, folds, _, residuals = block
    stats = {}
    for fit_id, fold in held_out.items():
        fit_residuals = _get_fit_residuals(residuals, fit_id)
        is_held_out = folds == fold
        train_errors = np.abs(fit_residuals[~is_held_out])
        stats[fit_id] = (
            len(train_errors),
            train_errors.max(initial=0),
            np.square(fit_residuals[is_held_out]).sum(),
        )
    yield stats


def _build_histograms(
    levels: Mapping[int, _TreeLevel], n_bins: int, block: tuple
) -> Iterator[tuple]:
    """Yield a block's histograms of shape (feature, node, bin), keyed by fit and feature group."""
    keys, folds, bins, residuals = block
    groups = list(
        batched(zip(bins.bundle_of.tolist(), bins.columns), _FEATURES_PER_GROUP)
    )
    router = TreeRouter(bins)
    for fit_id, level in levels.items():
        row_mask = folds != level.fold
        if level.row_share < 1:
            row_mask &= keys * np.uint64(level.salt) < int(level.row_share * 2**64)
        nodes = router.places(level.splits, level.counted, row_mask)
        rows = np.flatnonzero(nodes > 0)
        nodes = nodes.take(rows).astype(np.intp) - 1
        values, count_bits = _pack_cells(
            np.rint(
                take_unchecked(_get_fit_residuals(residuals, fit_id), rows) / level.unit
            )
        )
        terms = bins.terms(nodes, rows, values)
        offsets = {bundle: n_bins * nodes for bundle, (nodes, _, _) in terms.items()}
        # Reuse one buffer for all features, since a single feature's histogram stays in CPU cache.
        histogram = np.zeros(len(level.counted) * n_bins, values.dtype)
        for key, group in enumerate(groups, start=fit_id * len(groups)):
            mask = np.empty((len(group), len(histogram)), bool)
            sums = []
            for feature_mask, (bundle, column) in zip(mask, group):
                _, indices, cells = terms[bundle]
                np.add.at(
                    histogram, offsets[bundle] + take_unchecked(column, indices), cells
                )
                (nonempty,) = np.not_equal(histogram, 0, out=feature_mask).nonzero()
                sums.append(take_unchecked(histogram, nonempty))
                histogram[nonempty] = 0
            shape = len(group), len(level.counted), n_bins
            yield key, (shape, np.packbits(mask), np.concatenate(sums), count_bits)


def _pack_cells(quantised: np.ndarray) -> tuple[np.ndarray, int]:
    """Return one cell per row and the number of low bits holding the count (0 for complex cells)."""
    count_bits = len(quantised).bit_length() or 1
    # Any partial sum is bounded by the total of all positive or of all negative values.
    max_abs_sum = (int(np.abs(quantised).sum()) + abs(int(quantised.sum()))) // 2
    if max_abs_sum.bit_length() + count_bits > 63:
        return quantised + 1j, 0
    return (quantised.astype(np.int64) << count_bits) + 1, count_bits


def _unpack_histogram(
    shape: tuple, bitmap: np.ndarray, cells: np.ndarray, count_bits: int = 0
) -> tuple:
    """Return a block's histogram with any packed integer cells converted to complex cells."""
    if not count_bits:
        return shape, bitmap, cells
    unpacked = np.empty(len(cells), complex)
    unpacked.real, unpacked.imag = cells >> count_bits, cells & (2**count_bits - 1)
    return shape, bitmap, unpacked


def _unpack_nonempty_mask(shape: tuple[int, ...], bitmap: np.ndarray) -> np.ndarray:
    return np.unpackbits(bitmap, count=math.prod(shape)).view(bool).reshape(shape)


def _sum_histograms(
    parts: Sequence[tuple], axes: tuple[int, int, int] = (0, 1, 2)
) -> tuple:
    """Sum sparse histograms and transpose the result to ``axes``."""
    shapes, bitmaps, cells = zip(*parts)
    mask = (
        _unpack_nonempty_mask(shapes[0], np.bitwise_or.reduce(bitmaps))
        .transpose(axes)
        .copy()
    )
    indices = np.flatnonzero(mask)
    ranks = np.empty(mask.size, np.min_scalar_type(len(indices)))
    ranks[indices] = np.arange(len(indices), dtype=ranks.dtype)
    ranks = ranks.reshape(mask.shape).transpose(np.argsort(axes)).ravel()
    sums = np.zeros(len(indices), complex)
    for part_bitmap, part_cells in zip(bitmaps, cells):
        part_indices = np.flatnonzero(_unpack_nonempty_mask(shapes[0], part_bitmap))
        # An unpickled array has its own copy of the dtype, which makes ``add.at`` 30 times slower.
        np.add.at(sums, take_unchecked(ranks, part_indices), part_cells.view(complex))
    return mask.shape, np.packbits(mask), sums


def _merge_histograms_by_key(parts: Iterator[tuple]) -> Iterator[tuple]:
    """Sum the per-block histograms by key, yielding histograms of shape (node, feature, bin)."""
    buffers: dict[int, list[tuple]] = {}
    for key, part in parts:
        buffers.setdefault(key, []).append(_unpack_histogram(*part))
        if len(buffers[key]) > _PARTS_AT_ONCE:
            buffers[key] = [_sum_histograms(buffers[key])]
    while buffers:
        key, histograms = buffers.popitem()
        yield key, {"counted": _sum_histograms(histograms, axes=(1, 0, 2))}


def _append_sibling_histograms(
    counted: tuple, parents: tuple, parent_places: list[int]
) -> tuple:
    """Append each ``counted`` node's sibling histogram, derived by subtraction from the parent."""
    counted_mask = _unpack_nonempty_mask(*counted[:2])
    parent_mask = _unpack_nonempty_mask(*parents[:2])
    bounds = np.cumsum([0, *map(np.count_nonzero, parent_mask)])
    sibling_cells = np.concatenate(
        [parents[2][bounds[i] : bounds[i + 1]] for i in parent_places]
    )
    sibling_mask = parent_mask[parent_places]
    indices = np.flatnonzero(sibling_mask)
    sibling_cells[np.flatnonzero(take_unchecked(counted_mask, indices))] -= counted[2]
    sibling_mask.ravel()[indices] = has_rows = sibling_cells.imag != 0
    mask = np.concatenate([counted_mask, sibling_mask])
    return (
        mask.shape,
        np.packbits(mask),
        np.concatenate([counted[2], sibling_cells.compress(has_rows)]),
    )


def _search_splits(
    levels: Mapping[int, _TreeLevel], n_groups: int, family: tuple
) -> Iterator[tuple]:
    """Yield each frontier node's best split in a feature group, plus histograms for the next level."""
    key, records = family
    fit_id, group = divmod(key, n_groups)
    if fit_id not in levels:
        return
    merged = {name: value for record in records for name, value in record.items()}
    level = levels[fit_id]
    histograms = merged["counted"]
    if level.parent_places:
        histograms = _append_sibling_histograms(
            histograms, merged["parents"], level.parent_places
        )
    best_splits = list(
        _find_best_splits(level, group * _FEATURES_PER_GROUP, *histograms)
    )
    yield key, {"best": best_splits, "parents": None if level.is_last else histograms}


def _find_best_splits(
    level: _TreeLevel,
    first_feature: int,
    shape: tuple[int, int, int],
    bitmap: np.ndarray,
    cells: np.ndarray,
) -> Iterator[tuple]:
    """Yield each node's best (gain, feature, cut, left, right), numbering from ``first_feature``."""
    if not len(cells):
        # Only a root node can be empty.
        yield 0.0, -1, -1, 0j, 0j
        return
    _, n_features, n_bins = shape
    indices = np.flatnonzero(_unpack_nonempty_mask(shape, bitmap))
    bounds = indices.searchsorted(np.arange(0, math.prod(shape) + 1, n_bins))
    lengths = np.diff(bounds)
    totals = np.add.reduceat(cells, bounds[:-1])
    # Segmented cumulative sum: each (node, feature) segment first subtracts the previous total.
    left = cells.copy()
    left[bounds[1:-1]] -= totals[:-1]
    right = totals.repeat(lengths)
    right -= left.cumsum(out=left)
    with np.errstate(divide="ignore", invalid="ignore"):
        gains = (left.real / left.imag - right.real / right.imag) ** 2 * (
            left.imag * right.imag
        )
    allowed = level.allowed[:, first_feature : first_feature + n_features].repeat(
        lengths
    )
    gains[~allowed | (np.minimum(left.imag, right.imag) < level.min_leaf_rows)] = -1
    node_ranges = pairwise(bounds[::n_features].tolist())
    for (start, end), total in zip(
        node_ranges, totals[::n_features].tolist(), strict=True
    ):
        best = start + gains[start:end].argmax()
        if gains[best] < 0:
            yield 0.0, -1, -1, total, 0j
            continue
        feature, cut = divmod(int(indices[best]) % (n_features * n_bins), n_bins)
        gain = float(gains[best] * (level.unit / total.imag) ** 2)
        yield gain, first_feature + feature, cut, complex(left[best]), complex(
            right[best]
        )
