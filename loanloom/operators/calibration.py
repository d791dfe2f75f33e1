"""Platt scaling (Platt 1999): a logistic regression on the log-odds corrects probabilities inflated by class weights."""

from dataclasses import replace
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from loanloom.functions.decisions import logistic
from loanloom.model import Model, ModelError, Node
from loanloom.schema import LABEL

_MAX_ITERATIONS = 100
_TOLERANCE = 1e-9


class Calibration(NamedTuple):
    """The calibrated log-odds is ``intercept + slope * log_odds``. Both are None if no unique finite MLE exists."""

    intercept: float | None
    slope: float | None

    def columns(self) -> dict[str, Column]:
        """``calibrated_probability``, ``intercept`` and ``slope``, for rows with ``log_odds``."""
        intercept, slope = (lit(value).cast("double") for value in self)
        calibrated = logistic(intercept + slope * col("log_odds"))
        return {
            "calibrated_probability": calibrated,
            "intercept": intercept,
            "slope": slope,
        }

    def apply_to(self, model: Model) -> Model:
        """Return a calibrated model by scaling the leaf values and adding a single-leaf tree for the intercept."""

        def scale_leaf(node: Node) -> Node:
            return (
                node
                if node.leaf_value is None
                else node._replace(leaf_value=node.leaf_value * self.slope)
            )

        intercept_tree = (Node(None, None, None, None, self.intercept, 1.0),)
        manifest = replace(
            model.manifest, version=f"{model.manifest.version}+calibrated"
        )
        return Model(
            manifest,
            (intercept_tree, *(tuple(map(scale_leaf, tree)) for tree in model.trees)),
        )


def fit_calibration(scored: DataFrame) -> Calibration:
    """Fit by unweighted maximum likelihood. ``scored`` is read once per iteration, so materialize it first."""
    if not _classes_overlap(scored):
        return Calibration(None, None)
    regression = GeneralizedLinearRegression(
        family="binomial", labelCol=LABEL, maxIter=_MAX_ITERATIONS, tol=_TOLERANCE
    )
    fitted = regression.fit(
        scored.select(LABEL, array_to_vector(array("log_odds")).alias("features"))
    )
    if fitted.summary.numIterations >= _MAX_ITERATIONS:
        raise ModelError(
            f"the calibration did not converge in {_MAX_ITERATIONS} iterations"
        )
    return Calibration(fitted.intercept, float(fitted.coefficients[0]))


def _classes_overlap(scored: DataFrame) -> bool:
    """Check that each class's maximum score exceeds the other's minimum, the exact condition for a unique finite MLE."""
    ranges = (
        scored.groupBy(LABEL)
        .agg(F.min("log_odds").alias("low"), F.max("log_odds").alias("high"))
        .take(3)
    )
    return (
        len(ranges) == 2
        and ranges[0].low < ranges[1].high
        and ranges[1].low < ranges[0].high
    )
