"""DuckDB SQL equivalents of the queries in ``audiences``."""

from adweave.feeds import ANONYMOUS_USER
from adweave.plans.intake_sql import union_all_feeds
from adweave.plans.results_sql import TYPED_CONVERSIONS, spend

_IDENTIFIED_IMPRESSIONS = """(
    SELECT * FROM ad_impressions WHERE user_id IS NOT NULL AND ad_campaign_id IS NOT NULL)"""

_MEMBER_JOIN_CONDITION = "user_id = m.user_id AND ad_campaign_id = m.ad_campaign_id"

CAMPAIGN_LIFT = f"""
    WITH members AS (
        SELECT user_id, ad_campaign_id, min(event_timestamp) AS bid_at FROM bid_requests
        WHERE user_id <> '{ANONYMOUS_USER}' AND ad_campaign_id IS NOT NULL
        GROUP BY ALL HAVING bid_at IS NOT NULL),
    outcomes AS (
        SELECT *, (SELECT min(event_timestamp) FROM {TYPED_CONVERSIONS}
                   WHERE {_MEMBER_JOIN_CONDITION} AND event_timestamp >= m.bid_at) AS converted_at
        FROM members m),
    exposures AS (
        SELECT *, EXISTS (
            SELECT 1 FROM ad_impressions
            WHERE {_MEMBER_JOIN_CONDITION} AND event_timestamp <= coalesce(m.converted_at, 'infinity')
        ) AS exposed
        FROM outcomes m),
    counts AS (
        SELECT ad_campaign_id, count(*) FILTER (exposed) AS exposed_users,
               count(converted_at) FILTER (exposed) AS exposed_converters,
               count(*) FILTER (NOT exposed) AS control_users,
               count(converted_at) FILTER (NOT exposed) AS control_converters,
               count(converted_at) / count(*) AS p
        FROM exposures GROUP BY ALL)
    SELECT * EXCLUDE (p),
           exposed_converters / nullif(exposed_users, 0)
               - control_converters / nullif(control_users, 0) AS lift,
           lift / sqrt(nullif(p * (1 - p), 0) * (1 / exposed_users + 1 / control_users)) AS z_score
    FROM counts
"""

REACH_FREQUENCY = f"""
    SELECT ad_campaign_id, frequency, count(*) AS unique_users,
           (sum(count(*)) OVER (PARTITION BY ad_campaign_id ORDER BY frequency DESC))::BIGINT
               AS users_at_least,
           count(*) FILTER (converted) AS converters
    FROM (
        SELECT ad_campaign_id, count(*) AS frequency, EXISTS (
            SELECT 1 FROM {TYPED_CONVERSIONS} c
            WHERE c.user_id = i.user_id AND c.ad_campaign_id = i.ad_campaign_id) AS converted
        FROM {_IDENTIFIED_IMPRESSIONS} i GROUP BY ad_campaign_id, user_id)
    GROUP BY ad_campaign_id, frequency
"""

COHORT_RETENTION = f"""
    WITH active AS (
        SELECT DISTINCT user_id, event_timestamp::DATE AS day FROM ad_impressions
        WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL
    ), followed AS (
        SELECT *, min(day) OVER (PARTITION BY user_id) AS cohort_date, EXISTS (
            SELECT 1 FROM {TYPED_CONVERSIONS} c
            WHERE c.user_id = active.user_id AND c.event_timestamp::DATE = day) AS converted
        FROM active)
    SELECT cohort_date, (day - cohort_date)::INT AS day_offset, count(*) AS active_users,
           count(*) FILTER (converted) AS converters,
           count(*) / first(count(*)) OVER (PARTITION BY cohort_date ORDER BY day) AS retention
    FROM followed GROUP BY cohort_date, day
"""

FREQUENCY_CAP_BREACHES = f"""
    SELECT ad_campaign_id, event_timestamp::DATE AS event_date, count(*) AS impressions,
           count(*) FILTER (earlier >= 3) AS over_cap,
           count(DISTINCT user_id) FILTER (earlier >= 3) AS users_over_cap
    FROM (
        SELECT *, count(*) OVER (
            PARTITION BY user_id, ad_campaign_id ORDER BY event_timestamp
            RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
        ) AS earlier
        FROM {_IDENTIFIED_IMPRESSIONS} WHERE event_timestamp IS NOT NULL)
    GROUP BY ALL
"""


def _funnel_stage_sql(previous_stage: str, conversion_type: str) -> str:
    return f"""(
        SELECT user_id, ad_campaign_id, min(event_timestamp) AS reached_at
        FROM ad_conversions JOIN {previous_stage} USING (user_id, ad_campaign_id)
        WHERE conversion_type = '{conversion_type}' AND event_timestamp >= {previous_stage}.reached_at
        GROUP BY ALL)"""


ORDERED_CONVERSION_FUNNEL = f"""
    WITH viewed AS (
        SELECT user_id, ad_campaign_id, min(event_timestamp) AS reached_at
        FROM {_IDENTIFIED_IMPRESSIONS} WHERE event_timestamp IS NOT NULL GROUP BY ALL),
    registered AS {_funnel_stage_sql("viewed", "register")},
    installed AS {_funnel_stage_sql("registered", "install")},
    bought AS {_funnel_stage_sql("installed", "purchase")}
    SELECT ad_campaign_id, count(*) AS viewers, count(registered.reached_at) AS registrations,
           count(installed.reached_at) AS installs, count(bought.reached_at) AS buyers
    FROM viewed
    LEFT JOIN registered USING (user_id, ad_campaign_id)
    LEFT JOIN installed USING (user_id, ad_campaign_id)
    LEFT JOIN bought USING (user_id, ad_campaign_id)
    GROUP BY ALL
"""

CAMPAIGN_AUDIENCE_OVERLAP = f"""
    WITH audiences AS (
        SELECT *, count(*) OVER (PARTITION BY ad_campaign_id) AS size
        FROM (SELECT DISTINCT user_id, ad_campaign_id FROM {_IDENTIFIED_IMPRESSIONS}))
    SELECT a.ad_campaign_id AS campaign_a, b.ad_campaign_id AS campaign_b, a.size AS users_a,
           b.size AS users_b, count(*) AS shared_users,
           count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM audiences a
    JOIN audiences b ON a.user_id = b.user_id AND a.ad_campaign_id < b.ad_campaign_id
    GROUP BY a.ad_campaign_id, b.ad_campaign_id, a.size, b.size
"""

IDENTITY_CLUSTERS = f"""
    WITH RECURSIVE sightings AS (
        SELECT DISTINCT bid_req_id, user_id
        FROM ({union_all_feeds(lambda feed: f"SELECT bid_req_id, user_id FROM {feed.table}")})
        WHERE user_id <> 'u000000000000'
    ), links AS (
        SELECT DISTINCT a.user_id AS here, b.user_id AS there
        FROM sightings a JOIN sightings b USING (bid_req_id)
    ), reached (user_id, origin) AS (
        SELECT user_id, user_id FROM sightings
        UNION
        SELECT there, origin FROM reached JOIN links ON here = user_id WHERE origin < there)
    SELECT user_id, min(origin) AS person_id,
           count(*) OVER (PARTITION BY min(origin)) AS cluster_size
    FROM reached GROUP BY user_id
"""

USER_LOCATION_HISTORY = """
    WITH sightings AS (
        SELECT user_id, event_timestamp, max(user_location) AS user_location FROM bid_requests
        WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL AND user_location IS NOT NULL
        GROUP BY ALL
    ), moves AS (
        SELECT *, user_location IS DISTINCT FROM lag(user_location) OVER (
            PARTITION BY user_id ORDER BY event_timestamp) AS moved
        FROM sightings
    ), stays AS (
        SELECT *, count(*) FILTER (moved) OVER (
            PARTITION BY user_id ORDER BY event_timestamp) AS version
        FROM moves)
    SELECT user_id, version, user_location, min(event_timestamp) AS valid_from,
           lead(min(event_timestamp)) OVER (PARTITION BY user_id ORDER BY version) AS valid_to,
           count(*) AS observations
    FROM stays GROUP BY user_id, version, user_location
"""

SPEND_BAND_TRANSITIONS = f"""
    SELECT from_band, to_band, count(*) AS transitions, count(DISTINCT user_id) AS unique_users,
           count(*) / sum(count(*)) OVER (PARTITION BY from_band) AS share
    FROM (
        SELECT user_id, avg_spent_threshold AS to_band,
               lag(avg_spent_threshold) OVER (PARTITION BY user_id ORDER BY window_start)
                   AS from_band
        FROM {spend()} WHERE user_id IS NOT NULL)
    WHERE from_band IS NOT NULL GROUP BY from_band, to_band
"""
