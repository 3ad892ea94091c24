"""Classifier trained on historical approvals, used to detect anomalous stored decisions."""

from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.files import HadoopFileSystem
from creditloom.labels import Decision
from creditloom.operators.history import get_latest_decisions
from creditloom.operators.relational import derive_columns
from creditloom.session import get_shuffle_partitions

NUMERIC_FEATURES = (
    "credit_score",
    "mfi_outstanding",
    "mfi_past_due",
    "total_installment",
    "monthly_income",
    "lender_count",
)
# Every fifth lead is scored but excluded from training.
HOLDOUT_CONDITION = "lead_id % 5 = 0"

_FEATURES = (*NUMERIC_FEATURES, "try_divide(total_installment, monthly_income)")


def build_training_examples(decision_history: DataFrame) -> DataFrame:
    """Return each lead's latest decision with its features and the ``approved`` and ``held_out`` flags."""
    decisions = get_latest_decisions(
        decision_history, "decision", *NUMERIC_FEATURES
    ).filter("decision IS NOT NULL")
    is_approved = f"startswith(decision, {Decision.APPROVE.sql})"
    return derive_columns(decisions, approved=is_approved, held_out=HOLDOUT_CONDITION)


@dataclass(frozen=True)
class ApprovalModel:
    """Random forest approval classifier, chosen because the policy is threshold-based.

    If ``forest`` is None, every row gets a probability of 0.5.
    """

    forest: RandomForestClassificationModel | None

    @classmethod
    def fit(cls, training_df: DataFrame) -> "ApprovalModel":
        """Train the model. The result is deterministic regardless of input partitioning or row order."""
        if not _has_both_classes(training_df):
            return cls(None)
        num_partitions = get_shuffle_partitions(training_df.sparkSession)
        sorted_df = training_df.repartition(
            num_partitions, "lead_id"
        ).sortWithinPartitions("lead_id")
        classifier = RandomForestClassifier(
            numTrees=16, maxDepth=8, maxBins=64, minInstancesPerNode=3, seed=0
        )
        return cls(
            classifier.fit(
                _with_features(derive_columns(sorted_df, label="double(approved)"))
            )
        )

    def save(self, path: str) -> None:
        """Save the model to a new directory. Does nothing if no forest was trained."""
        if self.forest:
            self.forest.save(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ApprovalModel":
        """Load a model written by :meth:`save`."""
        return cls(
            RandomForestClassificationModel.load(path)
            if HadoopFileSystem(spark).exists(path)
            else None
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add a ``probability`` column with the predicted probability of approval."""
        if not self.forest:
            return derive_columns(df, probability="0.5D")
        approval_probability = vector_to_array("probability")[1].alias("probability")
        return self.forest.transform(_with_features(df)).select(
            *df.columns, approval_probability
        )


def compute_roc_auc(scored_df: DataFrame) -> float | None:
    """Return the ROC AUC of ``probability`` against ``approved``, or None if either class is missing."""
    if not _has_both_classes(scored_df):
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    return evaluator.evaluate(derive_columns(scored_df, label="double(approved)"))


def _has_both_classes(df: DataFrame) -> bool:
    return bool(df.selectExpr("bool_or(approved) AND bool_or(NOT approved)").first()[0])


def _with_features(df: DataFrame) -> DataFrame:
    """Add the ``features`` vector. Nulls are imputed as -1, which trees can split from all valid values."""
    features_sql = ", ".join(f"coalesce({feature}, -1)" for feature in _FEATURES)
    return df.withColumn("features", array_to_vector(F.expr(f"array({features_sql})")))
