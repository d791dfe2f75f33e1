"""Model scoring, decisions and explanations. Each row is scored independently, without a shuffle."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, get, lit, posexplode

from loanloom.functions.decisions import (
    DecisionPolicy,
    logistic,
    risk_score,
    top_reasons,
)
from loanloom.functions.trees import TreeFunctions
from loanloom.functions.values import round_half_even
from loanloom.model import Model
from loanloom.operators.cleaning import count_missing_numerics
from loanloom.operators.encoding import feature_vector, with_features
from loanloom.schema import HISTORY_FLAGS, MODEL_HISTORY_FEATURES, PROBABILITY


class Scorer:
    """Applies a model and decision policy to batch or streaming DataFrames containing the application fields.

    Missing values are imputed with 0 unless ``fill_with_medians`` is set. Models that use credit history always
    impute with training medians, because zeros would give a new customer a seemingly perfect credit record.
    """

    def __init__(
        self,
        spark: SparkSession,
        model: Model,
        policy: DecisionPolicy = DecisionPolicy(),
        *,
        fill_with_medians: bool = False
    ) -> None:
        self.manifest = model.manifest
        self.policy = policy
        self.trees = TreeFunctions(spark, model)
        self._fill_with_medians = fill_with_medians or model.manifest.reads_history

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``features``, ``log_odds``, the unrounded probability, score, decision and model version."""
        return self._decide(
            self._encode(df).withColumn("log_odds", self.trees.log_odds("features"))
        )

    def explain(self, df: DataFrame) -> DataFrame:
        """Add the ``score`` columns, per-feature Shapley ``impacts`` (positive is riskier) and their ``ranking``."""
        encoded_df = self._encode(df)
        explained_df = encoded_df.withColumn(
            "_explanation", self.trees.explanation("features")
        )
        return self._decide(explained_df.select(*encoded_df.columns, "_explanation.*"))

    def answer(self, df: DataFrame, *keep: str) -> DataFrame:
        """Score and explain each row, returning the ``keep`` columns and the response columns."""
        return self.explain(df).select(*keep, *self.answer_columns())

    def answer_columns(self) -> list[Column | str]:
        """Return the response columns for an explained row. Score and decision use the unrounded probability."""
        probability = round_half_even(col(PROBABILITY)).alias(PROBABILITY)
        return [probability, "risk_score", "decision", self.reasons(), "model_version"]

    def reasons(self) -> Column:
        """Return the ``top_reasons`` column for an explained row."""
        return top_reasons(
            col("impacts"), col("ranking"), self.manifest.feature_names
        ).alias("top_reasons")

    def probability_without_history(self, columns: Sequence[str]) -> Column:
        """Return the probability for a row with these columns, scored as a new customer with no credit history."""
        medians = {
            name: 0.0 if name in HISTORY_FLAGS else median
            for name, median in self.manifest.medians.items()
        }
        non_history_cols = set(columns) - {*MODEL_HISTORY_FEATURES, *HISTORY_FLAGS}
        manifest = replace(self.manifest, medians=medians)
        vector = feature_vector(
            manifest, non_history_cols, fill_with_medians=self._fill_with_medians
        )
        return logistic(self.trees.log_odds(vector))

    def score_in_stages(self, df: DataFrame, tree_counts: Sequence[int]) -> DataFrame:
        """Return one row per input row and tree count, with the ``log_odds`` of the first ``n_trees`` trees.

        ``tree_counts`` must be in ascending order.
        """
        stages = posexplode(self.trees.staged_log_odds("features", tree_counts)).alias(
            "_stage", "log_odds"
        )
        staged_df = self._encode(df).select("*", stages)
        return staged_df.withColumn(
            "n_trees", get(lit(list(tree_counts)), "_stage")
        ).drop("_stage")

    def compare_fills(self, df: DataFrame) -> DataFrame:
        """Compare zero and median imputation, aggregating applicants by the resulting pair of decisions."""
        zero_fill_prob, median_fill_prob = (
            logistic(
                self.trees.log_odds(
                    feature_vector(
                        self.manifest, df.columns, fill_with_medians=use_medians
                    )
                )
            )
            for use_medians in (False, True)
        )
        return (
            df.select(
                zero_fill_prob.alias("zero"),
                median_fill_prob.alias("median"),
                count_missing_numerics().alias("n_filled"),
            )
            .groupBy(
                self.policy.decide(col("zero")).alias("zero_decision"),
                self.policy.decide(col("median")).alias("median_decision"),
            )
            .agg(
                count("*").alias("n_applicants"),
                count_if(col("n_filled") > 0).alias("n_with_gaps"),
                avg("zero").alias("mean_zero_probability"),
                avg("median").alias("mean_median_probability"),
            )
        )

    def _encode(self, df: DataFrame) -> DataFrame:
        return with_features(
            df, self.manifest, fill_with_medians=self._fill_with_medians
        )

    def _decide(self, df: DataFrame) -> DataFrame:
        probability = col(PROBABILITY)
        return df.withColumn(PROBABILITY, logistic(col("log_odds"))).withColumns(
            {
                "risk_score": risk_score(probability),
                "decision": self.policy.decide(probability),
                "model_version": lit(self.manifest.version),
            }
        )
