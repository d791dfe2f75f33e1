"""Evaluate models as served: backtest a history model on holdout data and compare logged predictions with outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from loanloom.functions.decisions import DecisionPolicy
from loanloom.functions.values import flag
from loanloom.model import ModelError
from loanloom.operators.cleaning import fill_categories
from loanloom.operators.enrichment import USED_HISTORY
from loanloom.operators.evaluation import (
    performance_by_month,
    separation,
    threshold_sweep,
)
from loanloom.operators.scoring import Scorer
from loanloom.operators.splitting import VALIDATION, with_split
from loanloom.plans.feature_store import join_history_if_needed
from loanloom.schema import (
    APPLICANT_ID,
    LABEL,
    LABELLED_APPLICATIONS,
    MODEL_HISTORY_FEATURES,
    OUTCOMES,
    PROBABILITY,
)
from loanloom.sources.extracts import read_extract, read_table
from loanloom.sources.model_store import load_training_run
from loanloom.sources.prediction_log import read_log
from loanloom.sources.storage import overwrite_table


def evaluate_history_model(
    spark: SparkSession, input_dir: str, model_dir: str, store_dir: str, output_dir: str
) -> DataFrame:
    """Backtest a credit history model using the feature store, and compute the cost of each approval threshold.

    Writes the ``applicants`` table to ``output_dir``, plus ``metrics`` and ``thresholds`` for the validation split.
    Returns the applicants with the AUC, KS statistic and lowest-cost threshold added to every row.
    """
    model, training_run = load_training_run(spark, model_dir)
    if not model.manifest.reads_history:
        raise ModelError(f"the model in {model_dir} reads no credit history")
    scorer = Scorer(spark, model)
    applications_df = fill_categories(
        read_table(spark, input_dir, LABELLED_APPLICATIONS, reused=True)
    )
    enriched_df = join_history_if_needed(
        model.manifest,
        with_split(applications_df, seed=training_run.split_seed),
        store_dir,
    )
    no_history_probability = when(
        col(USED_HISTORY), scorer.probability_without_history(enriched_df.columns)
    )
    explained_df = scorer.explain(enriched_df).select(
        APPLICANT_ID,
        LABEL,
        "split_name",
        USED_HISTORY,
        sum(flag(col(name).isNull()) for name in MODEL_HISTORY_FEATURES).alias(
            "n_history_filled"
        ),
        PROBABILITY,
        coalesce(no_history_probability, PROBABILITY).alias("no_history_probability"),
        scorer.reasons(),
    )
    applicants_df = overwrite_table(explained_df, f"{output_dir}/applicants")
    holdout_df = applicants_df.filter(col("split_name") == VALIDATION)
    metrics = overwrite_table(separation(holdout_df), f"{output_dir}/metrics").first()
    best_threshold = (
        overwrite_table(threshold_sweep(holdout_df), f"{output_dir}/thresholds")
        .filter("is_best")
        .first()
    )
    metric_cols = {
        name: lit(metrics[name]).cast("double") for name in ("auc", "ks_statistic")
    }
    return applicants_df.withColumns(
        metric_cols | {"best_threshold_percent": lit(best_threshold.threshold_percent)}
    )


def report_live_performance(
    spark: SparkSession,
    log_dir: str,
    outcomes_dir: str,
    report_dir: str,
    *,
    policy: DecisionPolicy = DecisionPolicy(),
) -> DataFrame:
    """Join logged predictions to loan outcomes, then overwrite and return the monthly performance report."""
    report_df = performance_by_month(
        read_log(spark, log_dir), read_extract(spark, outcomes_dir, OUTCOMES), policy
    )
    return overwrite_table(report_df, report_dir)
