"""Conversion propensity model: logistic regression on impression and bid features."""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayofweek, floor, hour, isnotnull, lit, log2

from adweave.feeds import EVENT_TIME, IMPRESSIONS, REQUEST_ID, Feeds
from adweave.functions.numbers import age_decade
from adweave.functions.text import parse_location
from adweave.models.prices import valid_price_or_null
from adweave.models.training import (
    TRAINING_CUTOFF,
    fit_on_features,
    load_or_fit_model,
    traits,
)
from adweave.operators.matching import aggregate_by_request, with_converted
from adweave.operators.skew import lookup_join
from adweave.sinks.scratch import materialize
from adweave.sources.tables import read_feeds

_SHRINKAGE = 20.0


def build_impression_examples(feeds: Feeds) -> DataFrame:
    """Return one row per impression with its features (``traits``) and label (``converted``).

    Features come from the impression and its request's bids, never from conversions.
    """
    bid_features = aggregate_by_request(
        feeds.bids,
        # Hash first: max() over strings requires a sort, while max() over numbers doesn't.
        F.max(F.hash("device_type")).alias("device_type"),
        F.max(age_decade("user_age")).alias("age_decade"),
        F.round(log2(F.max(valid_price_or_null()))).alias("price_level"),
    )
    passthrough_columns = [
        "ad_campaign_id",
        "ad_creative_id",
        "website",
        "ad_format",
        *bid_features.columns[1:],
    ]
    features = {
        **{name: col(name) for name in passthrough_columns},
        "country": parse_location("geo_location")["country"],
        "quarter_of_day": floor(hour(EVENT_TIME) / 6),
        "weekend": dayofweek(EVENT_TIME).isin(1, 7),
        "has_request": isnotnull(REQUEST_ID),
    }
    labelled = with_converted(feeds.impressions, feeds.conversions)
    return lookup_join(labelled, bid_features, [REQUEST_ID]).select(
        REQUEST_ID,
        "ad_creative_id",
        "ad_campaign_id",
        col(EVENT_TIME).alias(IMPRESSIONS.time_column),
        "converted",
        traits(features).alias("traits"),
    )


def fit_propensity(examples: DataFrame) -> PipelineModel | None:
    """Fit the propensity model on the materialized output of ``build_impression_examples``."""
    labelled = examples.withColumns(
        {"label": col("converted").cast("double"), "count": lit(1)}
    )
    return fit_on_features(
        labelled, LogisticRegression(maxIter=25, tol=1e-5), _SHRINKAGE
    )


def with_probability(examples: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Replace ``traits`` with the conversion ``probability``, or 0 if there is no model."""
    without_features = examples.drop("traits")
    if model is None:
        return without_features.withColumn("probability", lit(0.0))
    probability = vector_to_array(col("probability"))[1].alias("probability")
    return model.transform(examples).select(*without_features.columns, probability)


def conversion_propensity_query(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    split: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Score impressions from ``split`` on, using a model trained on earlier impressions.

    The model is saved to ``model_dir``. An existing model there is reused without retraining.
    """
    examples = materialize(build_impression_examples(read_feeds(spark, data_dir)))
    before_split = col(IMPRESSIONS.time_column) < lit(split)
    model = load_or_fit_model(
        spark, model_dir, lambda: fit_propensity(examples.filter(before_split))
    )
    return with_probability(examples.filter(~before_split), model)
