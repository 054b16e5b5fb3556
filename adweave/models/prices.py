"""Bid price regression on campaign, device, location and time, to improve on mean imputation.

Price effects are multiplicative, so the model is linear in log price. This also limits the
influence of outliers, such as an occasional price that is a hundred times too high.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    dayofweek,
    exp,
    greatest,
    hour,
    least,
    lit,
    log,
    when,
)

from adweave.feeds import BIDS, EVENT_TIME, REQUEST_ID
from adweave.functions.numbers import finite_or_null
from adweave.functions.text import parse_location
from adweave.models.training import (
    TRAINING_CUTOFF,
    fit_on_features,
    load_or_fit_model,
    traits,
)
from adweave.operators.cleaning import filter_not_null
from adweave.sinks.scratch import materialize, scratch_folder
from adweave.sources.tables import read_feed

_SHRINKAGE = 2.0

# Clamp log prices to this magnitude so that exp() doesn't overflow or underflow a double.
_LOG_PRICE_LIMIT = 700.0


def valid_price_or_null() -> Column:
    """Return ``bid_price`` if it is finite and positive, otherwise null."""
    return when(col("bid_price") > 0, finite_or_null("bid_price"))


def fit_price_model(bids: DataFrame) -> PipelineModel | None:
    """Fit weighted least squares on the mean log price of bids with identical features.

    This is equivalent to fitting on the individual bids.
    """
    labelled = filter_not_null(
        _with_features(bids).withColumn("label", log(valid_price_or_null())), "label"
    )
    group_means = labelled.groupBy("traits").agg(
        avg("label").alias("label"), count("*").alias("count")
    )
    estimator = LinearRegression(maxIter=20, tol=1e-5)
    with scratch_folder(bids.sparkSession) as scratch:
        return fit_on_features(materialize(group_means, scratch), estimator, _SHRINKAGE)


def with_predicted_price(bids: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``predicted_price`` to raw ``bids``, or null if there is no model. Supports streaming."""
    if model is None:
        return bids.withColumn("predicted_price", lit(None).cast("double"))
    log_price = greatest(
        least("prediction", lit(_LOG_PRICE_LIMIT)), lit(-_LOG_PRICE_LIMIT)
    )
    predictions = model.transform(_with_features(bids))
    return predictions.select(*bids.columns, exp(log_price).alias("predicted_price"))


def bid_price_model_query(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    split: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict bid prices from ``split`` on, using a model trained on earlier bids.

    The model is saved to ``model_dir``. An existing model there is reused without retraining.
    """
    bids = read_feed(spark, data_dir, BIDS)
    before_split = col(EVENT_TIME) < lit(split)
    model = load_or_fit_model(
        spark, model_dir, lambda: fit_price_model(bids.filter(before_split))
    )
    return with_predicted_price(bids.filter(~before_split), model).select(
        REQUEST_ID,
        "ad_campaign_id",
        col(EVENT_TIME).alias(BIDS.time_column),
        valid_price_or_null().alias("bid_price"),
        "predicted_price",
    )


def _with_features(bids: DataFrame) -> DataFrame:
    features = {
        "campaign": col("ad_campaign_id"),
        "device": col("device_type"),
        "country": parse_location("user_location")["country"],
        "hour": hour(EVENT_TIME),
        "weekday": dayofweek(EVENT_TIME),
    }
    return bids.withColumn("traits", traits(features))
