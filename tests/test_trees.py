import math
import random
from functools import cache
from itertools import combinations

import pytest

from loanloom.frames import create_small_dataframe
from loanloom.functions.trees import TreeFunctions
from loanloom.model import FeatureManifest, Model, ModelError, Node
from tests.support import collect_column, session_settings

MANIFEST = FeatureManifest("test", dict.fromkeys("abcdefghi", 0.0), {})
FEATURE_NAMES = MANIFEST.feature_names
FEATURE_VALUES = [-1.0, 0.0, 0.5, 1.0, 2.0]


def random_tree(
    rng: random.Random, max_depth: int, stop: float = 0.25
) -> tuple[Node, ...]:
    """Build a random unbalanced tree that may repeat a feature on a path and never splits on the last feature."""
    nodes = []

    def build_subtree(cover: float, remaining_depth: int) -> int:
        node_index = len(nodes)
        nodes.append(Node(None, None, None, None, rng.uniform(-1, 1), cover))
        if remaining_depth and (remaining_depth == max_depth or rng.random() >= stop):
            left_fraction = rng.uniform(0.05, 0.95)
            children = build_subtree(
                cover * left_fraction, remaining_depth - 1
            ), build_subtree(cover * (1 - left_fraction), remaining_depth - 1)
            nodes[node_index] = Node(
                rng.choice(FEATURE_NAMES[:-1]),
                rng.choice(FEATURE_VALUES),
                *children,
                None,
                cover
            )
        return node_index

    build_subtree(100.0, max_depth)
    return tuple(nodes)


def expected_leaf_value(
    tree, known_features: dict[str, float], node_index: int = 0
) -> float:
    node = tree[node_index]
    if node.leaf_value is not None:
        return node.leaf_value
    if node.feature in known_features:
        return expected_leaf_value(
            tree,
            known_features,
            (
                node.left_child
                if known_features[node.feature] < node.threshold
                else node.right_child
            ),
        )
    children = node.left_child, node.right_child
    return (
        sum(
            tree[child].cover * expected_leaf_value(tree, known_features, child)
            for child in children
        )
        / node.cover
    )


def shapley_values(trees, vector) -> list[float]:
    @cache
    def evaluate_subset(feature_indices: frozenset) -> float:
        return sum(
            expected_leaf_value(
                tree, {FEATURE_NAMES[i]: vector[i] for i in feature_indices}
            )
            for tree in trees
        )

    num_features = len(FEATURE_NAMES)
    return [
        sum(
            (
                evaluate_subset(frozenset({*subset, i}))
                - evaluate_subset(frozenset(subset))
            )
            / (num_features * math.comb(num_features - 1, size))
            for size in range(num_features)
            for subset in combinations(set(range(num_features)) - {i}, size)
        )
        for i in range(num_features)
    ]


@pytest.fixture(scope="module")
def trees():
    rng = random.Random(4)
    return tuple(random_tree(rng, depth) for depth in (0, 1, 2, 4, 4, 4, 6, 8))


@pytest.fixture(scope="module")
def vectors():
    rng = random.Random(5)
    return [[rng.choice(FEATURE_VALUES) for _ in FEATURE_NAMES] for _ in range(12)]


def evaluate(spark, vectors, expression):
    df = create_small_dataframe(
        spark, list(enumerate(vectors)), "place int, features array<double>"
    )
    return collect_column(df.withColumn("result", expression), "result")


def test_shap_values_match_brute_force_shapley_values(spark, trees, vectors):
    tree_functions = TreeFunctions(spark, Model(MANIFEST, trees))
    assert tree_functions.base_value == pytest.approx(
        sum(expected_leaf_value(tree, {}) for tree in trees)
    )
    for vector, (log_odds, shap_values, _) in zip(
        vectors, evaluate(spark, vectors, tree_functions.explanation("features"))
    ):
        assert shap_values == pytest.approx(shapley_values(trees, vector), abs=1e-12)
        assert shap_values[-1] == 0
        assert tree_functions.base_value + sum(shap_values) == pytest.approx(log_odds)


def test_staged_log_odds_sum_first_n_trees(spark, trees, vectors):
    staged_expr = TreeFunctions(spark, Model(MANIFEST, trees)).staged_log_odds(
        "features", [1, 3, 8]
    )
    for vector, staged_log_odds in zip(vectors, evaluate(spark, vectors, staged_expr)):
        leaf_values = [
            expected_leaf_value(tree, dict(zip(FEATURE_NAMES, vector)))
            for tree in trees
        ]
        assert staged_log_odds == pytest.approx(
            [sum(leaf_values[:num_trees]) for num_trees in (1, 3, 8)], abs=1e-14
        )


def test_results_do_not_depend_on_arrow_batch_size(spark, trees, vectors):
    explanation_expr = TreeFunctions(spark, Model(MANIFEST, trees)).explanation(
        "features"
    )
    batched_results = evaluate(spark, vectors * 40, explanation_expr)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        assert evaluate(spark, vectors, explanation_expr) * 40 == batched_results


def test_rejects_tree_exceeding_max_depth(spark):
    with pytest.raises(ModelError, match="deep"):
        TreeFunctions(
            spark, Model(MANIFEST, (random_tree(random.Random(6), 9, stop=0),))
        ).log_odds("features")
