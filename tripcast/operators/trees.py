"""Growing one boosted tree from binned rows: what each task does with the rows it holds."""

from __future__ import annotations

import random
from dataclasses import asdict, dataclass

import numpy as np


@dataclass(frozen=True)
class BoosterParams:
    """Boosted-tree settings in the usual gradient-boosting vocabulary.

    ``eta`` is the shrinkage per round, ``colsample_bytree`` the share of the
    features drawn for each tree, and ``reg_lambda`` the L2 penalty on leaf
    values: a leaf adds the sum of its residuals over (their number +
    ``reg_lambda``).
    """

    eta: float = 0.5
    max_depth: int = 10
    min_child_weight: int = 10
    subsample: float = 0.8
    colsample_bytree: float = 0.3
    reg_lambda: float = 0.8
    rounds: int = 2000
    early_stopping: int = 100
    seed: int = 42
    max_bins: int = 128

    def drawn_features(self, number: int, count: int) -> list[int]:
        """The features, of ``count``, that tree ``number`` may split on."""
        return sorted(random.Random(self.seed + number).sample(range(count), max(1, round(self.colsample_bytree * count))))

    def as_dict(self) -> dict:
        return asdict(self)


# A tree is an array of nodes: the root is 1 and node i has the children 2i and 2i + 1.
# Rows whose bin of ``feature`` is at most ``last`` go left; a leaf has feature -1.
LAST_BIN = 255
NODE = np.dtype([("feature", "i4"), ("last", "i4"), ("gain", "f8"), ("n", "f8"), ("total", "f8"), ("squares", "f8")])


@dataclass
class Tree:
    """A grown tree and the features that it was grown on."""

    nodes: np.ndarray
    drawn: list[int]

    def reaches(self, node: int, bins: np.ndarray) -> np.ndarray:
        """Whether each row passes ``node``; ``bins`` has a row per feature."""
        inside = np.ones(bins.shape[1], bool)
        while node > 1:
            parent = self.nodes[node // 2]
            left = bins[self.drawn[parent["feature"]]] <= int(parent["last"])
            inside &= ~left if node % 2 else left
            node //= 2
        return inside

    def places(self, bins: np.ndarray) -> np.ndarray:
        """The leaf of each row; ``bins`` has a row per feature."""
        count = bins.shape[1]
        rows, flat = np.arange(count), bins.ravel()
        # A leaf leads to itself: no bin lies above the last one.
        inner = self.nodes["feature"] >= 0
        numbers = np.arange(len(inner))
        first = np.where(inner, np.array(self.drawn)[self.nodes["feature"]], 0) * count
        last = np.where(inner, self.nodes["last"], LAST_BIN).astype(np.uint8)
        below = np.where(inner, 2 * numbers, numbers)
        place = np.ones(count, np.int64)
        for _ in range(int(numbers[inner].max(initial=0)).bit_length()):
            place = below.take(place) + (flat.take(first.take(place) + rows) > last.take(place))
        return place


def bin_sums(bins: np.ndarray, rest: np.ndarray, at: np.ndarray, count: int, width: int) -> np.ndarray:
    """Number and sum of ``rest`` per node (``at``, of ``count``), feature and bin (of ``width``)."""
    sums = np.empty((2, count, len(bins), width))
    start = at * width
    for i, own in enumerate(bins):
        key = start + own
        sums[0, :, i] = np.bincount(key, minlength=count * width).reshape(count, width)
        sums[1, :, i] = np.bincount(key, rest, count * width).reshape(count, width)
    return sums


def node_sums(rest: np.ndarray, at: np.ndarray, count: int) -> np.ndarray:
    """Number, sum and sum of squares of ``rest`` per node."""
    return np.array([np.bincount(at, w, count) for w in (None, rest, rest * rest)])


def split_nodes(nodes: np.ndarray, ids: np.ndarray, sums: np.ndarray, params: BoosterParams) -> None:
    """Give the nodes ``ids`` their best split, if one lowers the penalised squared error."""
    left = sums.cumsum(axis=3)[..., :-1]
    whole = sums.sum(axis=3, keepdims=True)
    right = whole - left

    def score(part: np.ndarray) -> np.ndarray:
        return part[1] ** 2 / np.maximum(part[0] + params.reg_lambda, 1e-12)

    gain = score(left) + score(right) - score(whole)
    gain[np.minimum(left[0], right[0]) < max(1, params.min_child_weight)] = 0
    gain = gain.reshape(len(ids), -1)
    best = gain.argmax(axis=1)
    most = gain[np.arange(len(ids)), best]
    useful = most > 1e-9
    feature, last = np.divmod(best, left.shape[3])
    nodes["feature"][ids] = np.where(useful, feature, -1)
    nodes["last"][ids], nodes["gain"][ids] = last, np.where(useful, most, 0.0)


def deal_nodes(rows: dict[int, float], tasks: int) -> dict[int, int]:
    """The task of each node, the one with the fewest rows so far, largest nodes first."""
    held, found = [0.0] * tasks, {}
    for node in sorted(rows, key=rows.get, reverse=True):
        found[node] = held.index(min(held))
        held[found[node]] += rows[node]
    return found


# Up to so many rows, each node is summed by itself: that is fast, and adds no rounding.
FEW_ROWS = 20_000


def grow_below(root: int, bins: np.ndarray, rest: np.ndarray, width: int, params: BoosterParams) -> tuple[np.ndarray, np.ndarray]:
    """All nodes from ``root`` down, grown from its rows: their numbers and what they hold.

    From more than ``FEW_ROWS`` rows, only the child with fewer rows of two is
    summed per bin; the other has what is left of their parent's sums.
    """
    nodes, few = np.zeros(2 ** (params.max_depth + 1), NODE), len(rest) <= FEW_ROWS
    nodes["feature"] = -1
    # ``at`` is the place of a row's node in ``ids``, the nodes of a level.
    ids, at, found = np.array([root]), np.zeros(len(rest), np.int64), []
    above = None  # sums of the parents of ``ids``, which lie there in pairs
    while True:
        own = node_sums(rest, at, len(ids))
        nodes["n"][ids], nodes["total"][ids], nodes["squares"][ids] = own
        found.append(ids)
        large = own[0] >= 2 * max(1, params.min_child_weight)
        if ids[0] >= 2**params.max_depth or not large.any():
            break
        if above is None or few:
            number = np.full(len(ids), -1)
            number[large] = np.arange(large.sum())
            summed = number.take(at)
            rows = np.flatnonzero(summed >= 0)
            sums = bin_sums(bins.take(rows, axis=1), rest.take(rows), summed.take(rows), int(large.sum()), width)
        else:
            pairs = np.flatnonzero(large.reshape(-1, 2).any(axis=1))
            fewer = own[0].reshape(-1, 2)[pairs].argmin(axis=1)
            number = np.full(len(ids), -1)
            number[2 * pairs + fewer] = each = np.arange(len(pairs))
            summed = number.take(at)
            rows = np.flatnonzero(summed >= 0)
            lesser = bin_sums(bins.take(rows, axis=1), rest.take(rows), summed.take(rows), len(pairs), width)
            sums = np.empty((2, len(pairs), 2, *lesser.shape[2:]))
            sums[:, each, fewer] = lesser
            sums[:, each, 1 - fewer] = above[:, pairs] - lesser
            sums = sums.reshape(2, -1, *lesser.shape[2:])[:, large.reshape(-1, 2)[pairs].ravel()]
        split_nodes(nodes, ids[large], sums, params)
        inner = nodes["feature"][ids] >= 0
        if not inner.any():
            break
        above, parents = sums[:, inner[large]], ids[inner]
        if not inner.all():
            number = np.full(len(ids), -1)
            number[inner] = np.arange(len(parents))
            at = number.take(at)
            kept = np.flatnonzero(at >= 0)
            bins, rest, at = bins.take(kept, axis=1), rest.take(kept), at.take(kept)
        first = nodes["feature"][parents].astype(np.int64) * len(rest)
        right = bins.ravel().take(first.take(at) + np.arange(len(rest))) > nodes["last"][parents].astype(np.uint8).take(at)
        at = 2 * at + right
        ids = np.stack([2 * parents, 2 * parents + 1], axis=1).ravel()
    ids = np.concatenate(found)
    return ids, nodes[ids]


@dataclass
class Block:
    """The rows of a partition: bins per feature, what is left of the label, and which rows are held out."""

    number: int
    bins: np.ndarray
    rest: np.ndarray
    held: np.ndarray

    def drawn_rows(self, tree: int, params: BoosterParams) -> np.ndarray:
        """Which rows tree number ``tree`` is grown on: about a share ``subsample`` of the training rows."""
        if params.subsample >= 1:
            return ~self.held
        draw = np.random.default_rng([params.seed, tree, self.number]).random(len(self.rest))
        return ~self.held & (draw < params.subsample)

    def rows_below(self, tree: Tree, ids: list[int], drawn: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per node of ``ids``, the bins of the tree's features and the rest of the ``drawn`` rows that pass it."""
        found = []
        for node in ids:
            rows = np.flatnonzero(drawn & tree.reaches(node, self.bins))
            found.append((np.array([self.bins[f].take(rows) for f in tree.drawn]), self.rest.take(rows)))
        return found

    def errors(self) -> np.ndarray:
        """Number of rows and sum of squares of the training and the held-out rows."""
        return node_sums(self.rest, self.held.astype(np.int64), 2)[[0, 2]]

    def after(self, tree: Tree, params: BoosterParams) -> Block:
        step = params.eta * tree.nodes["total"] / np.maximum(tree.nodes["n"] + params.reg_lambda, 1e-12)
        return Block(self.number, self.bins, self.rest - step[tree.places(self.bins)], self.held)
