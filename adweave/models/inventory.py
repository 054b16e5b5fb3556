"""Hourly impression inventory forecasts per website."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    date_trunc,
    explode,
    lit,
    map_from_entries,
    sequence,
    struct,
    timestamp_add,
    to_date,
    zeroifnull,
)

from adweave.feeds import EVENT_TIME, IMPRESSIONS
from adweave.models.training import TRAINING_CUTOFF
from adweave.operators.cleaning import filter_not_null
from adweave.sinks.scratch import materialize
from adweave.sources.tables import read_feed

_HOURS_PER_DAY = 24

# Weight of the global hourly profile, in days. Traffic bursts make per-website profiles noisy.
_DAYS_OF_COMMON_RHYTHM = 60

# Days below this fraction of the peak daily row count come from bad timestamps, not real traffic.
_LEAST_SHARE_OF_A_DAY = 0.01


def count_hourly_impressions(impressions: DataFrame) -> DataFrame:
    hour = date_trunc("hour", EVENT_TIME).alias("hour_start")
    grouped = filter_not_null(impressions, "website", EVENT_TIME).groupBy(
        "website", hour
    )
    return grouped.agg(count("*").alias("impressions"))


def forecast_inventory(hourly_counts: DataFrame, start: date, days: int) -> DataFrame:
    """Return an hourly ``forecast`` per website for ``days`` days from ``start``.

    Each website's daily mean before ``start`` is distributed over the day using a weighted
    average of its own hourly profile and the global one. ``hourly_counts`` is read several times.
    """
    history = hourly_counts.filter(col("hour_start") < lit(start))
    history = history.withColumn("hour", F.hour("hour_start"))
    daily_counts = history.groupBy(to_date("hour_start")).agg(
        F.sum("impressions").alias("rows")
    )
    max_daily_count = daily_counts.agg(F.max("rows")).scalar()
    valid_days = daily_counts.filter(
        col("rows") >= _LEAST_SHARE_OF_A_DAY * max_daily_count
    )
    n_valid_days = valid_days.count()
    global_counts = dict(history.groupBy("hour").agg(F.sum("impressions")).collect())
    global_total = max(1, sum(global_counts.values()))
    global_profile = [
        global_counts.get(hour, 0) / global_total for hour in range(_HOURS_PER_DAY)
    ]

    website_counts = (
        history.groupBy("website", "hour")
        .agg(F.sum("impressions").alias("rows"))
        .groupBy("website")
        .agg(
            F.sum("rows").alias("total"),
            map_from_entries(collect_list(struct("hour", "rows"))).alias(
                "rows_by_hour"
            ),
        )
    )
    hour_offset = explode(sequence(lit(0), lit(days * _HOURS_PER_DAY - 1)))
    hour = col("step") % _HOURS_PER_DAY
    observed = zeroifnull(col("rows_by_hour")[hour])
    prior = col("total") * lit(global_profile)[hour]
    site_weight = n_valid_days / (n_valid_days + _DAYS_OF_COMMON_RHYTHM)
    return website_counts.withColumn("step", hour_offset).select(
        "website",
        timestamp_add("hour", "step", lit(start).cast("timestamp")).alias("hour_start"),
        (
            (site_weight * observed + (1 - site_weight) * prior) / max(1, n_valid_days)
        ).alias("forecast"),
    )


def inventory_forecast_query(
    spark: SparkSession, data_dir: str, split: date = TRAINING_CUTOFF, days: int = 4
) -> DataFrame:
    """Forecast each website's hourly impressions from ``split`` on, alongside the actual counts."""
    hourly_counts = materialize(
        count_hourly_impressions(read_feed(spark, data_dir, IMPRESSIONS))
    )
    forecast = forecast_inventory(hourly_counts, split, days)
    with_actuals = forecast.join(hourly_counts, ["website", "hour_start"], "left")
    impressions = zeroifnull("impressions").alias("impressions")
    return with_actuals.select("website", "hour_start", impressions, "forecast")
