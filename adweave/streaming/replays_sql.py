"""DuckDB reference queries for the final output tables of the streams in ``replays``.

The two streams that use approximate distinct user counts have no reference query.
"""

from adweave.feeds import Feed
from adweave.plans import results_sql
from adweave.plans.intake_sql import (
    accepted,
    union_all_feeds,
    null_counts,
    raw_records_sql,
)
from adweave.plans.results_sql import (
    FINITE_PRICE,
    TYPED_CONVERSIONS,
    joined,
    window_start_sql,
)

STREAM_AVG_SPENT = results_sql.AVG_SPENT
STREAM_USER_PROFILE = results_sql.USER_PROFILE
STREAM_FUNNEL = results_sql.FUNNEL
STREAM_USER_PERFORMANCE = results_sql.USER_PERFORMANCE

STREAM_ATTRIBUTION_BOUNDED = f"""
    SELECT bid_req_id, user_id, ad_campaign_id, ad_impressions_ts, conversion_type, device_type,
           bid_req_ts_est
    FROM {joined(lookback="1 DAY")}
"""

STREAM_NULL_REPORT = union_all_feeds(
    lambda feed: null_counts(feed, by="landed_at::DATE AS landing_date,")
)

STREAM_IMPUTE_BID_PRICE = f"""
    SELECT bid_req_id, user_id, event_timestamp AS bid_req_ts_est,
           coalesce(price, (
               SELECT round(avg({FINITE_PRICE})::DECIMAL(38, 9), 2)::DOUBLE FROM bid_requests
               WHERE landed_at::DATE = (SELECT min(landed_at)::DATE FROM bid_requests)
           )) AS bid_price,
           price IS NULL AS was_missing
    FROM (SELECT *, {FINITE_PRICE} AS price FROM bid_requests)
"""


def _ledger_sql(feed: Feed) -> str:
    return f"""
        SELECT file_id, status,
               CASE WHEN status = 'loaded' THEN len({raw_records_sql(feed)}) ELSE 0 END AS records
        FROM (
            SELECT *, CASE
                WHEN NOT {accepted(feed)} THEN 'rejected'
                WHEN row_number() OVER (PARTITION BY content ORDER BY landed_at, file_id) > 1
                    THEN 'resent'
                ELSE 'loaded' END AS status
            FROM {feed.archive})"""


STREAM_INGEST_FILES = union_all_feeds(_ledger_sql)

STREAM_DEDUP_CONVERSIONS = (
    f"SELECT DISTINCT * EXCLUDE (landed_at) FROM {TYPED_CONVERSIONS}"
)

STREAM_UNSERVED_BIDS = f"""
    SELECT bid_req_id, ad_campaign_id, application, event_timestamp AS bid_req_ts_est,
           {FINITE_PRICE} AS bid_price
    FROM bid_requests b
    WHERE bid_req_id IS NOT NULL AND event_timestamp IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM ad_impressions i
        WHERE i.bid_req_id = b.bid_req_id
            AND i.event_timestamp >= b.event_timestamp - INTERVAL 2 MINUTE
            AND i.event_timestamp <= b.event_timestamp + INTERVAL 10 MINUTE)
"""

STREAM_SLIDING_CAMPAIGN_BIDS = f"""
    SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, ad_campaign_id,
           count(*) AS bids, count(price) AS priced_bids, sum(price) AS bid_total,
           avg(price) AS avg_price
    FROM (
        SELECT {window_start_sql("event_timestamp")} - to_minutes(10 * unnest(range(6))) AS window_start,
               ad_campaign_id, {FINITE_PRICE} AS price
        FROM bid_requests WHERE event_timestamp IS NOT NULL)
    GROUP BY ALL
"""

STREAM_USER_SESSIONS = """
    WITH gaps AS (
        SELECT *, event_timestamp > lag(event_timestamp) OVER (
            PARTITION BY user_id ORDER BY event_timestamp) + INTERVAL 30 MINUTE AS after_gap
        FROM ad_impressions WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL
    ), numbered AS (
        SELECT *, count(*) FILTER (after_gap) OVER (
            PARTITION BY user_id ORDER BY event_timestamp) AS session
        FROM gaps)
    SELECT user_id, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end,
           count(*) AS impressions, count(DISTINCT website) AS websites,
           count(DISTINCT ad_campaign_id) AS campaigns
    FROM numbered GROUP BY user_id, session
"""

STREAM_LATE_BIDS = f"""
    WITH days AS (
        SELECT day, max(newest) OVER (
            ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
        FROM (
            SELECT landed_at::DATE AS day, max(event_timestamp) AS newest
            FROM bid_requests GROUP BY ALL)
    ), judged AS (
        SELECT *, coalesce(event_timestamp < newest_before - INTERVAL 10 MINUTE, false) AS late
        FROM bid_requests JOIN days ON day = landed_at::DATE
        WHERE event_timestamp IS NOT NULL)
    SELECT {window_start_sql("event_timestamp")} AS window_start,
           count(*) FILTER (NOT late) AS accepted_bids, count(*) FILTER (late) AS late_bids,
           avg({FINITE_PRICE}) FILTER (NOT late) AS avg_price
    FROM judged GROUP BY ALL
"""
