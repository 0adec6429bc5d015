"""Fit individual logistic regressions with MLlib on the output of ``stage_for_training``.

MLlib standardizes internally without centring, so sparse features stay sparse and any number of
features works. To fit several related models at once, see :mod:`scorewright.models.shared_fits`.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import unwrap_udt, when

from scorewright.functions.numeric import all_finite
from scorewright.functions.vectors import get_feature_names, get_num_features
from scorewright.models.linear import NO_PENALTY, LinearModel, Penalty

DEFAULT_MAX_ITER = 1000

# Each iteration does little work per row, so training uses fewer, larger partitions than the scan.
ROWS_PER_TASK = 200_000
MIN_TASKS = 4


def fit_logistic(
    train_df: DataFrame, penalty: Penalty = NO_PENALTY, max_iter: int = DEFAULT_MAX_ITER
) -> LinearModel:
    """Fit a logistic regression by minimizing the mean log-loss plus a regularization penalty."""
    model = _build_estimator("vector", penalty, max_iter).fit(
        _coalesce_for_training(train_df)
    )
    return LinearModel(
        model.intercept, model.coefficients.toArray()[: get_num_features(train_df)]
    )


def fit_scoring_model(train_df: DataFrame, penalty: Penalty) -> PipelineModel:
    """Fit an assembler, scaler and classifier pipeline for tables with one column per feature.

    The scaler does not centre. Centring would only shift the intercept and make the vectors dense.
    """
    feature_names = get_feature_names(train_df)
    assembler = VectorAssembler(
        inputCols=feature_names, outputCol="vector", handleInvalid="keep"
    )
    scaler = StandardScaler(inputCol="vector", outputCol="scaled")
    stages = [scaler, _build_estimator("scaled", penalty, DEFAULT_MAX_ITER)]
    pipeline_model = Pipeline(stages=stages).fit(_coalesce_for_training(train_df))
    return PipelineModel([assembler, *pipeline_model.stages])


def apply_scoring_model(
    model: PipelineModel, df: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Return ``passthrough_cols`` and the class 1 ``probability`` (null for non-finite input)."""
    is_scorable = all_finite(unwrap_udt("vector")["values"])
    probability = when(is_scorable, vector_to_array("probability")[1])
    return model.transform(df).select(
        *passthrough_cols, probability.alias("probability")
    )


def _build_estimator(
    features_col: str, penalty: Penalty, max_iter: int
) -> LogisticRegression:
    return LogisticRegression(
        featuresCol=features_col,
        regParam=penalty.reg_param,
        elasticNetParam=penalty.elastic_net,
        maxIter=max_iter,
    )


def _coalesce_for_training(train_df: DataFrame) -> DataFrame:
    n_partitions = max(MIN_TASKS, train_df.count() // ROWS_PER_TASK)
    return train_df.select("label", "vector").coalesce(n_partitions)
