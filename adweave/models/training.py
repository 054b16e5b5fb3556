"""Shared training utilities: categorical feature hashing and model persistence."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat_ws, lit

from adweave.sinks.folders import Location
from adweave.sinks.scratch import new_scratch_path

# Model queries train on events before this date and predict for events on or after it.
TRAINING_CUTOFF = date(2025, 1, 2)

# Feature hashing needs no vocabulary, so the model size stays fixed however dirty the input is.
_NUM_HASHED_FEATURES = 1 << 15


def traits(features: Mapping[str, Column]) -> Column:
    """Encode features as an array of ``name=value`` strings. Null is treated as its own category."""
    return array(
        *[concat_ws("=", lit(name), value) for name, value in features.items()]
    )


def fit_on_features(
    examples: DataFrame,
    estimator: LinearRegression | LogisticRegression,
    l2_penalty: float,
) -> PipelineModel | None:
    """Fit one coefficient per hashed feature, or return None if there are no examples.

    Args:
        examples: Training data with ``traits``, ``label`` and ``count``, the number of rows each
            example represents. It is read several times.
        l2_penalty: L2 regularization strength. It doesn't scale with the data size, so it shrinks
            the coefficients of rare features and barely affects common ones.
    """
    total_weight = examples.agg(F.sum("count")).first()[0]
    if not total_weight:
        return None
    estimator.setWeightCol("count").setRegParam(
        l2_penalty / total_weight
    ).setStandardization(False)
    hashing_tf = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    return Pipeline(stages=[hashing_tf, estimator]).fit(examples)


def load_or_fit_model(
    spark: SparkSession, model_dir: str | None, fit: Callable[[], PipelineModel | None]
) -> PipelineModel | None:
    """Load the model from ``model_dir``, or fit one and save it there if none exists.

    Without a ``model_dir``, the model is saved to a new directory under ``spark.checkpoint.dir``.
    """
    model_path = Location(spark, model_dir or new_scratch_path(spark))
    if model_path.exists():
        return PipelineModel.load(str(model_path))
    model = fit()
    if model is not None:
        staging_path = model_path.draft()
        model.save(str(staging_path))
        model_path.publish(staging_path)
    return model
