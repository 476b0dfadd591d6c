"""Binary logistic regression on named DataFrame columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offermart.operators.bags import union_all, count_by
from offermart.operators.staging import stage

_NUM_HASHED_FEATURES = 1 << 13


def fit(df: DataFrame, label_col: str, feature_cols: Sequence[str]) -> PipelineModel:
    """Fit a model that predicts the boolean `label_col` from numeric and categorical `feature_cols`.

    Identical rows are deduplicated and weighted by count, so with rounded numeric features the
    training set stops growing with the data. Features are hashed, so the model has a fixed size and
    handles null and unseen values. One row per class with all-null features acts as a prior, which
    keeps the fit well defined even if a class never occurs.
    """
    labelled = df.select(F.col(label_col).cast("double").alias("label"), *feature_cols)
    prior = df.sparkSession.range(2, numPartitions=1).selectExpr("double(id) AS label")
    weighted_df = count_by(union_all([labelled, prior]), *labelled.columns)
    hasher = FeatureHasher(
        inputCols=list(feature_cols),
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    regression = LogisticRegression(
        weightCol="copies", regParam=0.01, maxIter=30, tol=1e-5
    )
    # Sort for a deterministic summation order, so the same data produces the same model.
    training_df = stage(weighted_df.sortWithinPartitions(labelled.columns))
    return Pipeline(stages=[hasher, regression]).fit(training_df)


def with_probability(model: PipelineModel, df: DataFrame, output_col: str) -> DataFrame:
    """Add the predicted probability of the positive class to `df` as `output_col`."""
    probability = vector_to_array("probability")[1]
    return model.transform(df).select(*df.columns, probability.alias(output_col))
