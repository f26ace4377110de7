"""Shared ML job utilities: target encoding, model training, persistence, scoring and evaluation."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    current_timestamp,
    lit,
    ln,
    log1p,
    when,
    zeroifnull,
)

from fleetloom.operators.joins import broadcast_if_small, skew_join
from fleetloom.session import materialize
from fleetloom.sinks.warehouse import Warehouse

# Default train/test cutoff: models train on earlier data and are evaluated on the rest.
DEFAULT_SPLIT_TIME = datetime(2025, 6, 10, tzinfo=UTC)

# Round predictions to this many decimals to mask floating-point noise from summation order.
DECIMALS = 6

_NUM_HASH_FEATURES = 512


@dataclass(frozen=True)
class Predictor:
    """A feature-hashing model, which needs no vocabulary and handles nulls and unseen values.

    ``predictions`` selects the output from the scored examples, and ``grade`` computes its metrics.
    """

    name: str
    features: Sequence[str]
    learner: Estimator
    predictions: Callable[[DataFrame], DataFrame]
    grade: Callable[[DataFrame], Mapping[str, float | None]]

    def run(self, examples: DataFrame, warehouse: Warehouse) -> DataFrame:
        """Fit to ``label`` on rows where ``is_training`` is true and score rows where it is false.

        The model is saved and reloaded before scoring. Predictions overwrite the table
        'predictions.<name>', and evaluation metrics are appended to 'model_quality.<name>'.
        """
        examples = materialize(
            examples.withColumn("label", col("label").cast("double"))
        )
        # One all-null example per class keeps the fit defined on empty or single-class data.
        dummy_df = warehouse.spark.range(0, 2, 1, 1).selectExpr("double(id) AS label")
        train_df = examples.filter("is_training").unionByName(
            dummy_df, allowMissingColumns=True
        )
        hasher = FeatureHasher(
            inputCols=list(self.features),
            outputCol="features",
            numFeatures=_NUM_HASH_FEATURES,
        )
        model_path = (warehouse.root / "models" / self.name / uuid4().hex).path
        Pipeline(stages=[hasher, self.learner]).fit(train_df).save(model_path)

        scored_df = PipelineModel.load(model_path).transform(
            examples.filter("NOT is_training")
        )
        table = warehouse.table(f"predictions.{self.name}")
        row_count = table.replace(self.predictions(scored_df))
        metrics = self.grade(table.read())
        metrics_df = warehouse.spark.range(0, 1, 1, 1).select(
            current_timestamp().alias("trained_at"),
            lit(model_path).alias("model_path"),
            lit(row_count).cast("bigint").alias("scored_rows"),
            *[lit(value).cast("double").alias(name) for name, value in metrics.items()],
        )
        warehouse.table(f"model_quality.{self.name}").append(metrics_df)
        return table.read()


def build_risk_predictor(
    name: str,
    features: Sequence[str],
    keys: Sequence[str],
    outcome_col: str,
    risk_col: str,
) -> Predictor:
    """Build a logistic model that outputs ``keys``, the true outcome and the predicted risk."""

    def select_predictions(df: DataFrame) -> DataFrame:
        probability = F.round(vector_to_array(df.probability)[1], DECIMALS)
        return df.select(
            *keys, (df.label == 1).alias(outcome_col), probability.alias(risk_col)
        )

    def compute_metrics(df: DataFrame) -> dict:
        eval_df = df.selectExpr(
            f"double({outcome_col}) AS label", f"{risk_col} AS rawPrediction"
        )
        base_rate, mean_risk = eval_df.agg(avg("label"), avg("rawPrediction")).first()
        auc = (
            BinaryClassificationEvaluator().evaluate(eval_df)
            if base_rate and base_rate < 1
            else None
        )
        return {
            "area_under_roc": auc,
            "outcome_share": base_rate,
            "mean_risk": mean_risk,
        }

    estimator = LogisticRegression(
        family="binomial", regParam=1e-3, maxIter=50, tol=1e-4
    )
    return Predictor(name, features, estimator, select_predictions, compute_metrics)


def with_target_encoding(
    examples: DataFrame, history: DataFrame, key: str, prior: Column, weight: float
) -> DataFrame:
    """Add ``<key>_record``: the key's mean ``label`` in ``history`` on days before ``day``.

    The mean is smoothed toward ``prior`` with a pseudo-count of ``weight``, so unseen keys get the
    prior. History is pre-aggregated by day, so hot keys do not skew the window.
    """
    past_days = (
        Window.partitionBy(key)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_totals = history.groupBy(key, "day").agg(
        F.sum(F.sum("label")).over(past_days).alias("_sum"),
        F.sum(count("*")).over(past_days).alias("_count"),
    )
    smoothed_mean = (zeroifnull("_sum") + weight * prior) / (
        zeroifnull("_count") + weight
    )
    joined = skew_join(
        examples, broadcast_if_small(running_totals), [key, "day"], "left"
    )
    return joined.withColumn(f"{key}_record", smoothed_mean).drop("_sum", "_count")


def log_odds(probability: Column) -> Column:
    """Return the logit of a probability strictly between 0 and 1."""
    return ln(probability / (1 - probability))


def log1p_clipped(value: Column) -> Column:
    """Return ln(1 + value) for long-tailed amounts, clipping negatives to 0 and keeping nulls."""
    return log1p(when(value < 0, 0).otherwise(value))
