"""A fitted model's feature manifest and trees. Model size is independent of the number of applicants."""

from dataclasses import dataclass
from datetime import date
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, struct, to_json

from loanloom.schema import MODEL_HISTORY_FEATURES

# Models are shipped to every executor, so loading or fitting one that exceeds these limits fails.
MAX_NODES = 65_536
MAX_DEPTH = 8
MAX_FEATURE_BYTES = 2**26


class ModelError(ValueError):
    """Raised when a model is missing, incomplete or too large, or cannot be fitted on the given data."""


@dataclass(frozen=True)
class FeatureManifest:
    """Ordered model inputs: numeric columns with their training medians, categorical columns with their levels."""

    version: str
    medians: dict[str, float]
    levels: dict[str, tuple[str, ...]]

    @property
    def feature_names(self) -> list[str]:
        one_hot = [
            f"{column.upper()}_{level}"
            for column, levels in self.levels.items()
            for level in levels
        ]
        return [column.upper() for column in self.medians] + one_hot

    @property
    def reads_history(self) -> bool:
        return any(column in self.medians for column in MODEL_HISTORY_FEATURES)


class Node(NamedTuple):
    """A split node, or a leaf if ``leaf_value`` is set.

    A split sends a row left if its feature is strictly below the threshold. Children are indices into
    the tree, with the root at index 0. ``cover`` is the training weight that reached the node.
    """

    feature: str | None
    threshold: float | None
    left_child: int | None
    right_child: int | None
    leaf_value: float | None
    cover: float


Tree = tuple[Node, ...]


@dataclass(frozen=True)
class Model:
    """A tree ensemble in boosting order. A row's log-odds of default is the sum of its leaf values."""

    manifest: FeatureManifest
    trees: tuple[Tree, ...]


class TrainingMetrics(NamedTuple):
    """Metrics and metadata for a training run. AUC and KS are computed on the validation set."""

    auc: float | None
    ks_statistic: float | None
    n_train: int
    n_val: int
    default_rate: float
    trained_on: date
    feature_names: list[str]
    split_seed: int


def collect_features(features: DataFrame) -> list[Row]:
    """Collect a DataFrame with one row per feature or category level to the driver, after checking its size."""
    n_bytes = features.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    if n_bytes > MAX_FEATURE_BYTES:
        raise ModelError(
            f"the features take {n_bytes} bytes, over {MAX_FEATURE_BYTES}; is a category free text?"
        )
    return features.collect()


def collect_trees(nodes: DataFrame) -> tuple[Tree, ...]:
    """Collect trees from a DataFrame with one row per node: ``tree_id``, ``place`` and the fields of ``Node``."""
    rows = nodes.select("tree_id", "place", *Node._fields).take(MAX_NODES + 1)
    if len(rows) > MAX_NODES:
        raise ModelError(f"a model may have at most {MAX_NODES} nodes")
    by_tree = groupby(sorted(rows, key=lambda row: row[:2]), key=lambda row: row[0])
    return tuple(tuple(Node(*row[2:]) for row in tree) for _, tree in by_tree)
