"""Tests for trained models, using held-out accuracy or brute-force reference implementations."""

from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col

from adweave.feeds import ANONYMOUS_USER
from adweave.models.inventory import inventory_forecast_query
from adweave.models.markov import count_journey_transitions, markov_attribution_query
from adweave.models.prices import bid_price_model_query, with_predicted_price
from adweave.models.propensity import conversion_propensity_query
from adweave.models.recommendations import campaign_recommendations_query
from adweave.models.segments import user_segments_query
from adweave.models.training import TRAINING_CUTOFF, load_or_fit_model
from adweave.plans.reports_sql import CONVERTED_IMPRESSIONS
from adweave.plans.results_sql import TYPED_CONVERSIONS
from adweave.session import scoped_settings
from adweave.sources.tables import read_feeds
from adweave.streaming.replays import stream_predict_bid_price_query
from tests.build import LARGE_INPUT_SETTINGS, at, bid, impression, write_feeds
from tests.compare import assert_rows, run_duckdb, rows

TRAINING_PERIOD_FILTER = f"event_timestamp < '{TRAINING_CUTOFF}'"
VALID_BID_FILTER = "isfinite(bid_price) AND bid_price > 0"


def compute_roc_auc(labels, scores):
    num_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / num_positives / (len(labels) - num_positives)


def test_propensity_outperforms_campaign_rate_baseline(spark, sample_dir):
    scored_pdf = conversion_propensity_query(spark, sample_dir).toPandas()
    campaign_rate_sql = f"""
        SELECT ad_campaign_id, avg(is_converted::INT) FROM {CONVERTED_IMPRESSIONS}
        WHERE {TRAINING_PERIOD_FILTER} GROUP BY ALL"""
    baseline = scored_pdf["ad_campaign_id"].map(
        dict(run_duckdb(sample_dir, campaign_rate_sql).fetchall())
    )

    labels = scored_pdf["converted"]
    probability = scored_pdf["probability"]
    baseline_auc = compute_roc_auc(labels, baseline.fillna(baseline.mean()))
    assert compute_roc_auc(labels, probability) > baseline_auc + 0.05
    assert probability.mean() == pytest.approx(labels.mean(), rel=0.15)


def test_propensity_scores_every_held_out_impression(spark, awkward_dir):
    scored_df = conversion_propensity_query(spark, awkward_dir)
    held_out_sql = f"""
        SELECT bid_req_id, ad_creative_id, ad_campaign_id, event_timestamp, is_converted, true
        FROM {CONVERTED_IMPRESSIONS} WHERE NOT {TRAINING_PERIOD_FILTER}"""
    range_check_df = scored_df.withColumn(
        "probability", col("probability").between(0, 1)
    )
    assert_rows(range_check_df, run_duckdb(awkward_dir, held_out_sql).fetchall())


def test_price_model_outperforms_mean_baseline(spark, sample_dir):
    scored_pdf = bid_price_model_query(spark, sample_dir).toPandas()
    mean_sql = f"SELECT avg(bid_price) FROM bid_requests WHERE {TRAINING_PERIOD_FILTER} AND {VALID_BID_FILTER}"
    [(mean_price,)] = run_duckdb(sample_dir, mean_sql).fetchall()

    def compute_log_mae(prediction):
        return np.log(prediction / scored_pdf["bid_price"]).abs().mean()

    assert compute_log_mae(scored_pdf["predicted_price"]) < 0.6 * compute_log_mae(
        mean_price
    )


def test_predicted_price_is_in_range_for_every_held_out_bid(spark, awkward_dir):
    scored_df = bid_price_model_query(spark, awkward_dir)
    held_out_sql = f"""
        SELECT bid_req_id, ad_campaign_id, event_timestamp, if({VALID_BID_FILTER}, bid_price, NULL), true
        FROM bid_requests WHERE NOT {TRAINING_PERIOD_FILTER}"""
    range_check_df = scored_df.withColumn(
        "predicted_price", col("predicted_price").between(0.01, 100)
    )
    assert_rows(range_check_df, run_duckdb(awkward_dir, held_out_sql).fetchall())


@pytest.mark.parametrize("query", [conversion_propensity_query, bid_price_model_query])
def test_saved_model_is_reused_without_retraining(spark, awkward_dir, tmp_path, query):
    initial_rows = rows(query(spark, awkward_dir, f"{tmp_path}/model"))
    # This split leaves the training set empty, and all rows are scored.
    rescored_df = query(
        spark, awkward_dir, f"{tmp_path}/model", split=at(days=-99).date()
    )
    assert set(initial_rows) < set(rows(rescored_df))


def test_models_handle_single_class_and_constant_price(spark, tmp_path):
    times = [at(), at(), at(days=9)]
    impressions = [impression(time=time) for time in times]
    bids = [bid(time=time) for time in times]
    data_dir = write_feeds(tmp_path, impressions, [], bids)

    assert_rows(
        conversion_propensity_query(spark, data_dir).select("probability"), [(0.0,)]
    )
    assert_rows(
        bid_price_model_query(spark, data_dir).select("predicted_price"), [(0.5,)]
    )
    assert_rows(user_segments_query(spark, data_dir), [("u1", 3, 0, 0.0, 0.0, 0)])
    assert_rows(
        markov_attribution_query(spark, data_dir), [("a.example", 3, None, None)]
    )


def test_streaming_price_imputation_matches_batch(spark, awkward_dir, tmp_path):
    streamed_df = stream_predict_bid_price_query(spark, awkward_dir, str(tmp_path))

    model = load_or_fit_model(
        spark, f"{tmp_path}/model_priced_bids_model", fit=pytest.fail
    )
    bids_df = with_predicted_price(read_feeds(spark, awkward_dir).bids, model)
    bids_df = bids_df.select(
        "bid_req_id", "user_id", "event_timestamp", "bid_price", "predicted_price"
    )
    expected = [
        (
            (*row, price, False)
            if price is not None and np.isfinite(price)
            else (*row, prediction, True)
        )
        for *row, price, prediction in rows(bids_df)
    ]
    assert_rows(streamed_df, expected)


def test_inventory_forecast_outperforms_mean_baseline(spark, large_sample_dir):
    hourly_mean_sql = f"""
        SELECT website,
               count(*) * 3600 / epoch('{TRAINING_CUTOFF}' - min(min(event_timestamp)) OVER ())
        FROM ad_impressions WHERE {TRAINING_PERIOD_FILTER} AND website IS NOT NULL GROUP BY website"""
    means = dict(run_duckdb(large_sample_dir, hourly_mean_sql).fetchall())
    hourly_pdf = inventory_forecast_query(spark, large_sample_dir).toPandas()

    def compute_mae(forecast):
        return (forecast - hourly_pdf.impressions).abs().mean()

    assert len(hourly_pdf) == 96 * len(means) and (hourly_pdf.forecast >= 0).all()
    assert compute_mae(hourly_pdf.forecast) <= 0.9 * compute_mae(
        hourly_pdf.website.map(means)
    )
    assert hourly_pdf.forecast.sum() == pytest.approx(
        hourly_pdf.impressions.sum(), rel=0.3
    )


def test_inventory_forecast_does_not_train_on_held_out_data(spark, tmp_path):
    held_out = [
        impression(time=at(days=4), website=website) for website in ("", "", "new")
    ]
    hourly_df = inventory_forecast_query(
        spark, write_feeds(tmp_path, [impression(website=""), *held_out])
    )
    expected = [("", at(days=day), 2 * (day == 4), 1.0) for day in range(4, 8)]
    assert_rows(hourly_df.filter("forecast > 0 OR impressions > 0"), expected)


def test_segments_are_compact_and_non_empty(spark, sample_dir):
    users_pdf = user_segments_query(spark, sample_dir).toPandas()
    counts = users_pdf[["bids", "conversions"]]
    shares = users_pdf[["high_share", "night_share"]]
    features = np.column_stack([np.log1p(counts), shares])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = users_pdf["segment"].to_numpy()

    assert set(segments) == set(range(6))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(6)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.97
    assert ((features - centroids[segments]) ** 2).sum() <= 0.5 * (features**2).sum()


def test_segment_features_match_sql_for_every_user_with_bids(spark, awkward_dir):
    features_sql = f"""
        SELECT user_id, count(*),
               (SELECT count(*) FROM {TYPED_CONVERSIONS} c WHERE c.user_id = b.user_id),
               count(*) FILTER (isfinite(bid_price) AND bid_price >= 0.7) / count(*),
               count(*) FILTER (hour(event_timestamp) < 6) / count(*)
        FROM bid_requests b WHERE user_id IS NOT NULL GROUP BY user_id"""
    features_df = user_segments_query(spark, awkward_dir).drop("segment")
    assert_rows(features_df, run_duckdb(awkward_dir, features_sql).fetchall())


def test_markov_removal_effects_match_brute_force(spark, any_dir):
    journeys_sql = f"""
        SELECT list(website ORDER BY event_timestamp, website), converted_at IS NOT NULL
        FROM ad_impressions LEFT JOIN (
            SELECT user_id, min(event_timestamp) AS converted_at
            FROM {TYPED_CONVERSIONS} GROUP BY user_id) USING (user_id)
        WHERE user_id <> '{ANONYMOUS_USER}' AND website IS NOT NULL
            AND event_timestamp <= coalesce(converted_at, 'infinity')
        GROUP BY user_id, converted_at"""
    journeys = run_duckdb(any_dir, journeys_sql).fetchall()
    visits = Counter(website for websites, _ in journeys for website in websites)
    start_state, conversion_state, null_state = range(3)
    state_ids = {website: index for index, website in enumerate(visits, start=3)}
    transition_counts = np.zeros((len(state_ids) + 3,) * 2)
    for websites, converted in journeys:
        for transition in pairwise(
            [
                start_state,
                *map(state_ids.get, websites),
                conversion_state if converted else null_state,
            ]
        ):
            transition_counts[transition] += 1

    def conversion_prob_without(removed_state):
        transition_probs = transition_counts / np.maximum(
            transition_counts.sum(axis=1, keepdims=True), 1
        )
        transition_probs[removed_state] = 0
        return np.linalg.inv(np.eye(len(transition_counts)) - transition_probs)[
            start_state, conversion_state
        ]

    effects = {
        site: 1
        - conversion_prob_without(state_ids[site]) / conversion_prob_without(null_state)
        for site in visits
    }
    scale = transition_counts[:, conversion_state].sum() / sum(effects.values())
    expected = [
        (site, visits[site], effect, effect * scale) for site, effect in effects.items()
    ]
    assert_rows(markov_attribution_query(spark, any_dir), expected)


def test_skew_handling_preserves_journey_transitions(spark, awkward_dir):
    impressions_df, conversions_df, _ = read_feeds(spark, awkward_dir)
    # Keep only a few conversions so that journeys span many minutes.
    conversions_df = conversions_df.filter(col("event_timestamp") >= TRAINING_CUTOFF)
    expected = rows(count_journey_transitions(impressions_df, conversions_df))
    with scoped_settings(spark, LARGE_INPUT_SETTINGS):
        assert_rows(count_journey_transitions(impressions_df, conversions_df), expected)


def get_campaigns_per_user(data_dir, table, condition):
    campaigns_sql = f"""
        SELECT user_id, list(ad_campaign_id) FROM {table}
        WHERE user_id IS NOT NULL AND ad_campaign_id IS NOT NULL AND {condition} GROUP BY ALL"""
    return defaultdict(list, run_duckdb(data_dir, campaigns_sql).fetchall())


def test_recommendations_match_brute_force_top_k(spark, any_dir):
    viewed = get_campaigns_per_user(any_dir, "ad_impressions", TRAINING_PERIOD_FILTER)
    conversions = get_campaigns_per_user(
        any_dir, TYPED_CONVERSIONS, TRAINING_PERIOD_FILTER
    )
    converted = {user: set(campaigns) for user, campaigns in conversions.items()}
    popularity = Counter(
        campaign for campaigns in converted.values() for campaign in campaigns
    )
    interaction_weights = {}
    affinity = defaultdict(Counter)
    for user, campaigns in converted.items():
        events = Counter([*viewed[user], *campaigns])
        interaction_weights[user] = {
            source: count / events.total() for source, count in events.items()
        }
        for source, weight in interaction_weights[user].items():
            affinity[source].update(dict.fromkeys(campaigns, weight))

    def score(user, campaign):
        weighted_affinities = [
            weight * affinity[source][campaign] / affinity[source].total()
            for source, weight in interaction_weights[user].items()
        ]
        return max(weighted_affinities) or -1 / popularity[campaign]

    recommendations = defaultdict(dict)
    for user, rank, campaign, actual_score in sorted(
        rows(campaign_recommendations_query(spark, any_dir))
    ):
        assert (
            rank == len(recommendations[user]) + 1 and campaign not in converted[user]
        )
        assert actual_score == pytest.approx(score(user, campaign))
        recommendations[user][campaign] = actual_score
    for user, campaigns in converted.items():
        scores = sorted(
            (score(user, candidate) for candidate in set(popularity) - campaigns),
            reverse=True,
        )
        assert list(recommendations[user].values()) == pytest.approx(scores[:5])


def test_recommendations_outperform_popularity_baseline(spark, large_sample_dir):
    converted = get_campaigns_per_user(
        large_sample_dir, TYPED_CONVERSIONS, TRAINING_PERIOD_FILTER
    )
    held_out = get_campaigns_per_user(
        large_sample_dir, TYPED_CONVERSIONS, f"NOT {TRAINING_PERIOD_FILTER}"
    )
    popularity = Counter(
        campaign for campaigns in converted.values() for campaign in set(campaigns)
    )
    ranked_campaigns = sorted(
        popularity, key=lambda campaign: (-popularity[campaign], campaign)
    )
    baseline = [
        (user, campaign)
        for user, campaigns in converted.items()
        for campaign in [
            candidate for candidate in ranked_campaigns if candidate not in campaigns
        ][:5]
    ]

    def count_hits(pairs):
        return sum(campaign in held_out[user] for user, campaign in pairs)

    recommendations_df = campaign_recommendations_query(spark, large_sample_dir)
    assert count_hits(
        rows(recommendations_df.select("user_id", "ad_campaign_id"))
    ) > count_hits(baseline)
