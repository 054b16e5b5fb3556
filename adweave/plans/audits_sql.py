"""DuckDB SQL equivalents of the queries in ``audits``."""

from adweave.feeds import Feed
from adweave.plans.intake_sql import union_all_feeds
from adweave.plans.results_sql import TYPED_CONVERSIONS, joined

JOIN_FANOUT_AUDIT = f"""
    SELECT impression_rows, conversion_rows, bid_rows, count(*) AS requests,
           sum(joined_rows)::BIGINT AS joined_rows
    FROM (
        SELECT count(*) FILTER (kind = 'impression') AS impression_rows,
               count(*) FILTER (kind = 'conversion') AS conversion_rows,
               count(*) FILTER (kind = 'bid') AS bid_rows,
               count(*) FILTER (kind = 'joined') AS joined_rows
        FROM (
            SELECT bid_req_id, 'impression' AS kind FROM ad_impressions
            UNION ALL SELECT bid_req_id, 'conversion' FROM {TYPED_CONVERSIONS}
            UNION ALL SELECT bid_req_id, 'bid' FROM bid_requests
            UNION ALL SELECT bid_req_id, 'joined' FROM {joined()})
        WHERE bid_req_id IS NOT NULL GROUP BY bid_req_id)
    GROUP BY ALL
"""

CONVERSION_MATCH_AUDIT = """
    SELECT ad_campaign_id, outcome, count(*) AS conversions,
           count(*) / sum(count(*)) OVER (PARTITION BY ad_campaign_id) AS share
    FROM (
        SELECT ad_campaign_id, CASE
            WHEN conversion_type IS NULL THEN 'no_type'
            WHEN bid_req_id IS NULL THEN 'no_request_id'
            WHEN event_timestamp IS NULL THEN 'no_time'
            WHEN NOT EXISTS (
                SELECT 1 FROM ad_impressions i
                WHERE i.bid_req_id = c.bid_req_id AND i.event_timestamp IS NOT NULL
            ) THEN 'no_impression'
            WHEN NOT EXISTS (
                SELECT 1 FROM ad_impressions i
                WHERE i.bid_req_id = c.bid_req_id
                    AND c.event_timestamp <= i.event_timestamp + INTERVAL 2 MINUTE
            ) THEN 'too_late'
            ELSE 'matched' END AS outcome
        FROM ad_conversions c)
    GROUP BY ad_campaign_id, outcome
"""


def _mismatches_sql(other_feed: str, table: str, field: str) -> str:
    return f"""
        SELECT i.website, '{other_feed}' AS other_feed, '{field}' AS field, count(*) AS pairs,
               count(*) FILTER (i.{field} IS NULL OR o.{field} IS NULL) AS unknown_pairs,
               count(*) FILTER (i.{field} <> o.{field}) AS different_pairs,
               different_pairs / nullif(pairs - unknown_pairs, 0) AS mismatch_rate
        FROM ad_impressions i JOIN {table} o USING (bid_req_id)
        GROUP BY i.website"""


CROSS_FEED_MISMATCH = " UNION ALL ".join(
    _mismatches_sql(other_feed, table, field)
    for other_feed, table in [
        ("bids", "bid_requests"),
        ("conversions", "ad_conversions"),
    ]
    for field in ["user_id", "ad_campaign_id"]
)

CONVERSION_LAG_PROFILE = f"""
    SELECT ad_campaign_id, conversion_type, count(*) AS conversions,
           count(*) FILTER (lag <= 120) AS within_2_minutes,
           count(*) FILTER (lag <= 3600) AS within_1_hour,
           count(*) FILTER (lag <= 86400) AS within_1_day,
           list(lag ORDER BY lag)[(conversions + 1) // 2] AS median_lag,
           list(lag ORDER BY lag)[(9 * conversions + 9) // 10] AS p90_lag
    FROM (
        SELECT *, (epoch_us(event_timestamp) - (
            SELECT epoch_us(min(event_timestamp)) FROM ad_impressions i
            WHERE i.bid_req_id = c.bid_req_id)) / 1e6 AS lag
        FROM {TYPED_CONVERSIONS} c)
    WHERE lag IS NOT NULL
    GROUP BY ad_campaign_id, conversion_type
"""

LOOKBACK_LOSS = """
    WITH matched AS (
        SELECT event_timestamp AS shown_at, (
            SELECT max(b.event_timestamp) FROM bid_requests b
            WHERE b.bid_req_id = i.bid_req_id
                AND b.event_timestamp <= i.event_timestamp + INTERVAL 2 MINUTE) AS newest_bid
        FROM ad_impressions i)
    SELECT lookback_hours, count(newest_bid) AS matched_impressions,
           count(*) FILTER (newest_bid < shown_at - to_hours(lookback_hours)) AS lost_impressions,
           lost_impressions / nullif(matched_impressions, 0) AS lost_share
    FROM (SELECT unnest([1, 6, 24, 72]) AS lookback_hours) LEFT JOIN matched ON true
    GROUP BY lookback_hours
"""


def _late_arrivals_sql(feed: Feed) -> str:
    return f"""
        SELECT landed_at::DATE AS landing_date, count(*) AS row_count,
               count(*) - count(event_timestamp) AS untimed_rows,
               count(*) FILTER (behind > {feed.lateness.total_seconds()}) AS late_rows,
               max(behind) AS max_behind_seconds
        FROM (
            SELECT *, greatest(0, epoch_us(max(event_timestamp) OVER (
                ORDER BY landed_at RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP
            )) - epoch_us(event_timestamp)) / 1e6 AS behind
            FROM {feed.table})
        GROUP BY ALL"""


LATE_ARRIVAL_AUDIT = union_all_feeds(_late_arrivals_sql)


def _mark(table: str, lateness_minutes: int) -> str:
    return f"""(
        SELECT max(event_timestamp) - INTERVAL {lateness_minutes} MINUTE FROM {table}
        WHERE landed_at < hour_start + INTERVAL 1 HOUR)"""


FEED_FRESHNESS = f"""
    WITH hours AS (
        SELECT unnest(generate_series(
            date_trunc('hour', min(landed_at)), max(landed_at), INTERVAL 1 HOUR)) AS hour_start
        FROM ({union_all_feeds(lambda feed: f"SELECT landed_at FROM {feed.table}")})
    ), marks AS (
        SELECT hour_start, {_mark("ad_impressions", 10)} AS impressions_mark,
               {_mark("ad_conversions", 5)} AS conversions_mark,
               {_mark("bid_requests", 10)} AS bids_mark
        FROM hours)
    SELECT *, list_sort([impressions_mark, conversions_mark, bids_mark], 'ASC', 'NULLS FIRST')[1]
               AS complete_until,
           CASE WHEN impressions_mark IS NOT DISTINCT FROM complete_until THEN 'impressions'
                WHEN conversions_mark IS NOT DISTINCT FROM complete_until THEN 'conversions'
                ELSE 'bids' END AS slowest_feed
    FROM marks
"""
