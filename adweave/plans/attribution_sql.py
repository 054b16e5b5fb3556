"""DuckDB reference queries for ``attribution`` that join conversions directly to impressions."""

from adweave.plans.results_sql import TYPED_CONVERSIONS

_NUMBERED_EVENT_CTES = f"""
    conversions AS MATERIALIZED (SELECT *, row_number() OVER () AS id FROM {TYPED_CONVERSIONS}),
    impressions AS MATERIALIZED (SELECT *, row_number() OVER () AS id FROM ad_impressions)"""

_IN_PAST_WEEK = """
    i.user_id = c.user_id
    AND i.event_timestamp BETWEEN c.event_timestamp - INTERVAL 7 DAY AND c.event_timestamp"""

LAST_TOUCH_ATTRIBUTION = f"""
    WITH {_NUMBERED_EVENT_CTES}
    SELECT c.user_id, c.conversion_type, c.event_timestamp AS conversion_ts,
           i.event_timestamp AS impression_ts, i.ad_campaign_id, i.website
    FROM conversions c LEFT JOIN impressions i ON {_IN_PAST_WEEK}
    QUALIFY row_number() OVER (
        PARTITION BY c.id
        ORDER BY i.event_timestamp DESC, i.ad_campaign_id NULLS LAST, i.website NULLS LAST) = 1
"""

LINEAR_ATTRIBUTION = f"""
    WITH {_NUMBERED_EVENT_CTES}
    SELECT ad_campaign_id, website, count(DISTINCT id) AS credited_impressions, sum(part) AS credit
    FROM (
        SELECT i.*, 1 / count(*) OVER (PARTITION BY c.id) AS part
        FROM conversions c
        JOIN impressions i ON i.ad_campaign_id = c.ad_campaign_id AND {_IN_PAST_WEEK})
    GROUP BY ALL
"""

TIME_DECAY_ATTRIBUTION = f"""
    WITH {_NUMBERED_EVENT_CTES}
    SELECT ad_campaign_id, website, count(DISTINCT id) AS credited_impressions, sum(part) AS credit
    FROM (
        SELECT i.*,
               0.5 ^ ((epoch_us(c.event_timestamp) - epoch_us(i.event_timestamp)) / 864e8) AS decay,
               decay / sum(decay) OVER (PARTITION BY c.id) AS part
        FROM conversions c
        JOIN impressions i ON i.ad_campaign_id = c.ad_campaign_id AND {_IN_PAST_WEEK})
    GROUP BY ALL
"""
