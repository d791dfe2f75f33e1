"""Column expressions for a tree ensemble's log-odds and exact Shapley values.

Spark ML cannot load trees from a table or explain individual rows, so both are implemented as Arrow UDFs.
Each tree is divided into blocks of leaves whose paths use at most eight splits in total. The split
outcomes are packed into a one-byte bitmask per row, which indexes lookup tables of the block's
contributions to the score and explanation. Tasks therefore only perform comparisons and lookups.
Rows are computed independently, so identical rows get identical results regardless of batching.
"""

import sys
from collections.abc import Iterator, Sequence
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from loanloom.model import MAX_DEPTH, MAX_NODES, Model, ModelError, Tree

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Node indices along a root-to-leaf path.
Path = tuple[int, ...]

# _GOES_LEFT[b, bitmask] is true if rows with that bitmask take the left branch at a block's split b.
_GOES_LEFT = (np.arange(2**MAX_DEPTH) >> np.arange(MAX_DEPTH)[:, None] & 1).astype(bool)


class TreeFunctions:
    """Scoring and explanation expressions over a feature vector column. The model is broadcast once per instance."""

    def __init__(self, spark: SparkSession, model: Model) -> None:
        if sum(map(len, model.trees)) > MAX_NODES:
            raise ModelError(f"a model may have at most {MAX_NODES} nodes")
        self.count = len(model.trees)
        self._context = spark.sparkContext
        self._positions = {
            name: feature_idx
            for feature_idx, name in enumerate(model.manifest.feature_names)
        }
        self._blocks = [
            list(_split_into_leaf_blocks(tree, self._positions)) for tree in model.trees
        ]

    def log_odds(self, features: Column | str) -> Column:
        """Return the sum of the row's leaf values across all trees."""
        return self.staged_log_odds(features, [self.count])[0]

    def staged_log_odds(
        self, features: Column | str, tree_counts: Sequence[int]
    ) -> Column:
        """Return an array of cumulative log-odds at each of the ascending ``tree_counts``."""
        tables = self._leaf_tables
        n_features = len(self._positions)

        @arrow_udf("array<double>")
        def sum_leaves(vectors: pa.Array) -> pa.Array:
            batch = _FeatureBatch(vectors, n_features)
            total, stages = np.zeros(len(vectors)), []
            for start, stop in zip((0, *tree_counts), tree_counts):
                for tree in tables.value[start:stop]:
                    for splits, leaf_values in tree:
                        total += batch.look_up(leaf_values, batch.codes(splits))
                stages.append(total.copy())
            return _to_list_array(np.column_stack(stages))

        return sum_leaves(features)

    def explanation(self, features: Column | str) -> Column:
        """Return a struct of ``log_odds``, ``impacts`` (one Shapley value per feature) and ``ranking``.

        The value of a feature subset is the expected log-odds when splits on those features follow the
        row and all other splits are weighted by training cover (Lundberg et al. 2020). The impacts and
        ``base_value`` therefore sum to the log-odds. ``ranking`` lists feature indices by descending
        absolute impact, with ties broken by the lower index.
        """
        tables = self._impact_tables
        n_features = len(self._positions)

        @arrow_udf(
            "struct<log_odds: double, impacts: array<double>, ranking: array<int>>"
        )
        def explain(vectors: pa.Array) -> pa.Array:
            batch = _FeatureBatch(vectors, n_features)
            total = np.zeros(len(vectors))
            impacts = list(np.zeros((n_features, len(vectors))))
            for splits, leaf_values, feature_impacts in tables.value:
                bitmasks = batch.codes(splits)
                total += batch.look_up(leaf_values, bitmasks)
                for feature_idx, table in feature_impacts.items():
                    impacts[feature_idx] += batch.look_up(table, bitmasks)
            impact_matrix = np.column_stack(impacts)
            ranking = np.argsort(-np.abs(impact_matrix), kind="stable").astype(np.int32)
            fields = {
                "log_odds": total,
                "impacts": _to_list_array(impact_matrix),
                "ranking": _to_list_array(ranking),
            }
            return pa.StructArray.from_arrays(fields.values(), fields)

        return explain(features)

    @cached_property
    def base_value(self) -> float:
        """The model's expected log-odds when no feature values are known."""
        return sum(
            (block.expected_value() for tree in self._blocks for block in tree), 0.0
        )

    @cached_property
    def _leaf_tables(self) -> Broadcast:
        return self._context.broadcast(
            [
                [(block.splits, block.leaf_values()) for block in tree]
                for tree in self._blocks
            ]
        )

    @cached_property
    def _impact_tables(self) -> Broadcast:
        return self._context.broadcast(
            [
                (block.splits, block.leaf_values(), block.impacts())
                for tree in self._blocks
                for block in tree
            ]
        )


class _FeatureBatch:
    """An Arrow batch of feature vectors. Comparisons are cached because trees share most of their splits."""

    def __init__(self, vectors: pa.Array, n_features: int) -> None:
        columns = np.ascontiguousarray(
            vectors.flatten().to_numpy().reshape(len(vectors), n_features).T
        )
        self._goes_left = cache(
            lambda feature_idx, threshold: (columns[feature_idx] < threshold).view(
                np.uint8
            )
        )
        self._found = np.empty(len(vectors))

    def codes(self, splits: Sequence[tuple[int, float]]) -> np.ndarray:
        bitmasks = np.zeros(len(self._found), np.uint8)
        for split in reversed(splits):
            bitmasks += bitmasks
            bitmasks += self._goes_left(*split)
        return bitmasks.astype(np.intp)

    def look_up(self, table: np.ndarray, bitmasks: np.ndarray) -> np.ndarray:
        """Return table entries in a buffer that the next call overwrites. Skipping bounds checks halves the runtime."""
        return table.take(bitmasks, out=self._found, mode="wrap")


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )


class _LeafBlock:
    """A block of adjacent leaves from one tree, with their contributions indexed by split bitmask."""

    def __init__(
        self, tree: Tree, paths: Sequence[Path], feature_indices: dict[str, int]
    ) -> None:
        split_indices = _get_split_indices(paths)
        self.splits = [
            (feature_indices[tree[idx].feature], tree[idx].threshold)
            for idx in split_indices
        ]
        self._size = 2 ** len(split_indices)
        goes_left = dict(zip(split_indices, _GOES_LEFT[:, : self._size]))
        # For each leaf and each feature on its path, store the bitmasks that satisfy its splits and the cover fraction.
        self._leaves = []
        for path in paths:
            matches, fractions = {}, {}
            for node_idx, child_idx in zip(path, path[1:]):
                split = tree[node_idx]
                feature_idx = feature_indices[split.feature]
                takes_branch = (
                    goes_left[node_idx]
                    if child_idx == split.left_child
                    else ~goes_left[node_idx]
                )
                matches[feature_idx] = (
                    matches.get(feature_idx, takes_branch) & takes_branch
                )
                fractions[feature_idx] = (
                    fractions.get(feature_idx, 1.0)
                    * tree[child_idx].cover
                    / split.cover
                )
            self._leaves.append(
                (tree[path[-1]].leaf_value, matches, np.array(list(fractions.values())))
            )

    def expected_value(self) -> float:
        return float(
            sum(value * fractions.prod() for value, _, fractions in self._leaves)
        )

    def leaf_values(self) -> np.ndarray:
        """Build a lookup table from bitmask to leaf value, with 0 where the leaf belongs to another block."""
        table = np.zeros(self._size)
        for value, matches, _ in self._leaves:
            table[np.all(list(matches.values()), axis=0)] = value
        return table

    def impacts(self) -> dict[int, np.ndarray]:
        """Build lookup tables of this block's Shapley values, keyed by feature index and then by bitmask.

        A leaf's value function is a product with one factor per feature. A feature's Shapley value is then
        its marginal gain times the integral, over t in [0, 1], of the product of the other features' factors
        when each is known with probability t (Owen 1972). The integrand is a polynomial, so the quadrature is exact.
        """
        tables = {feature_idx: np.zeros(self._size) for feature_idx, _ in self.splits}
        for value, matches, fractions in self._leaves:
            if matches:
                gains = np.array(list(matches.values())) - fractions[:, None]
                factors = fractions[:, None] + gains * _QUADRATURE_POINTS[:, None, None]
                integrands = factors.prod(axis=1, keepdims=True) / factors
                integrals = (integrands * _QUADRATURE_WEIGHTS[:, None, None]).sum(
                    axis=0
                )
                for feature_idx, impact in zip(matches, value * gains * integrals):
                    tables[feature_idx] += impact
        return tables


def _unit_quadrature(n_points: int) -> tuple[np.ndarray, np.ndarray]:
    points, weights = np.polynomial.legendre.leggauss(n_points)
    return (points + 1) / 2, weights / 2


_QUADRATURE_POINTS, _QUADRATURE_WEIGHTS = _unit_quadrature(MAX_DEPTH // 2)


def _get_split_indices(paths: Sequence[Path]) -> list[int]:
    return sorted({node_idx for path in paths for node_idx in path[:-1]})


def _iter_leaf_paths(tree: Tree, path: Path = (0,)) -> Iterator[Path]:
    node = tree[path[-1]]
    if node.leaf_value is not None:
        yield path
    elif len(path) > MAX_DEPTH:
        raise ModelError(f"a tree may be at most {MAX_DEPTH} splits deep")
    else:
        yield from _iter_leaf_paths(tree, (*path, node.left_child))
        yield from _iter_leaf_paths(tree, (*path, node.right_child))


def _split_into_leaf_blocks(
    tree: Tree, feature_indices: dict[str, int]
) -> Iterator[_LeafBlock]:
    paths: list[Path] = []
    for path in _iter_leaf_paths(tree):
        if len(_get_split_indices([*paths, path])) > MAX_DEPTH:
            yield _LeafBlock(tree, paths, feature_indices)
            paths = []
        paths.append(path)
    yield _LeafBlock(tree, paths, feature_indices)
