"""Markov chain attribution: the conversions lost if a website were removed from user journeys.

Journeys define a Markov chain over websites. With N the chain's fundamental matrix (expected
visits to one website from another), the probability of converting via website w is

    P(reach w) * P(convert from w)  =  (visits to w per journey) / N[w, w] * (N b)[w],

where b holds the probabilities of converting directly from each website. The removal effects thus
need only two values from N per website, which are computed iteratively on the sparse chain.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    count_distinct,
    inline,
    isnull,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from adweave.feeds import ANONYMOUS_USER, CONVERSIONS, EVENT_TIME, IMPRESSIONS
from adweave.operators.chains import expected_visits
from adweave.operators.cleaning import filter_not_null, filter_typed_conversions
from adweave.operators.ordered import add_global_row_number, with_running_totals_by_time
from adweave.operators.skew import HotKeys
from adweave.sinks.scratch import materialize
from adweave.sources.tables import read_selected_feeds


def count_journey_transitions(
    impressions: DataFrame, conversions: DataFrame
) -> DataFrame:
    """Count user transitions (``steps``) from website ``source`` to ``target``.

    A null source marks the start of a journey and a null target its conversion. A journey ends at
    the user's first typed conversion. The anonymous id is excluded because many users share it.
    """
    event_columns = ["user_id", EVENT_TIME]
    visits = filter_not_null(impressions, "website").select(*event_columns, "website")
    events = visits.unionByName(
        filter_typed_conversions(conversions).select(*event_columns),
        allowMissingColumns=True,
    )
    events = filter_not_null(events, EVENT_TIME).filter(
        col("user_id") != ANONYMOUS_USER
    )

    hot_keys = HotKeys.find(events, ["user_id"])
    timeline = events.withColumn("converts", isnull("website"))
    order_by = [EVENT_TIME, "converts", "website"]
    running_aggs = {
        "previous": (F.max, struct(*order_by)),
        "ended": (F.max, col("converts")),
    }

    def build_transition(source: str, count: Column) -> Column:
        target = col("website").alias("target")
        return struct(col(source).alias("source"), target, count.alias("steps"))

    incoming = build_transition("previous.website", lit(1))
    self_loops = build_transition("website", col("copies") - 1)
    return (
        with_running_totals_by_time(
            timeline, hot_keys, order_by, running_aggs, include_current=False
        )
        .filter(~col("ended").eqNullSafe(True))
        .select(inline(array(incoming, self_loops)))
        .filter((col("steps") > 0) & coalesce("source", "target").isNotNull())
        .groupBy("source", "target")
        .agg(F.sum("steps").alias("steps"))
    )


def markov_attribution(transitions: DataFrame) -> DataFrame:
    """Compute each website's ``visits``, ``removal_effect`` and ``credit``.

    ``transitions`` is the output of ``count_journey_transitions``. Credit for the converted
    journeys is allocated in proportion to the removal effects.
    """
    transitions = materialize(transitions)
    by_target = filter_not_null(transitions, "target").groupBy(
        col("target").alias("website")
    )
    websites = add_global_row_number(
        by_target.agg(F.sum("steps").alias("visits")), [asc("website")], "state"
    )
    website_count, conversion_count = transitions.agg(
        count_distinct("target"), F.sum(when(isnull("target"), col("steps")))
    ).first()

    # Conversion is state 0. It has no outgoing transitions, so its expected visits equal its probability.
    transition_probs = (
        transitions.join(websites.toDF("row", "source", "visits"), "source")
        .join(websites.drop("visits").toDF("column", "target"), "target", "left")
        .withColumns(
            {"column": zeroifnull("column"), "chance": col("steps") / col("visits")}
        )
    )
    conversions_via_site = col("visits") / col("itself") * col("state_0")
    effects = websites.join(
        expected_visits(transition_probs, website_count + 1), "state"
    ).select(
        "website",
        "visits",
        (conversions_via_site / lit(conversion_count).cast("double")).alias(
            "removal_effect"
        ),
    )
    total_effect = effects.agg(F.sum("removal_effect")).scalar()
    return effects.withColumn(
        "credit", try_divide("removal_effect", total_effect) * conversion_count
    )


def markov_attribution_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each website by the share of conversions that would be lost without it."""
    return markov_attribution(
        count_journey_transitions(
            *read_selected_feeds(spark, data_dir, IMPRESSIONS, CONVERSIONS)
        )
    )
