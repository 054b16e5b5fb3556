"""DuckDB SQL for the expected contents of the ``upkeep`` tables after all deliveries."""

from adweave.plans.results_sql import CAMPAIGN_CTR, FINITE_PRICE, spend


def _spend_run_sql(run_number: int, landed_before: str) -> str:
    bids = f"(SELECT * FROM bid_requests WHERE landed_at < '{landed_before}')"
    return f"SELECT *, {run_number} AS run FROM {spend(bids, baseline=bids)}"


DAILY_RUNS_LATEST = f"""
    SELECT window_start, user_id, count(*)::INT AS versions,
           first(avg_spent ORDER BY run) AS first_avg_spent,
           last(avg_spent ORDER BY run) AS avg_spent
    FROM ({_spend_run_sql(1, "2024-12-30")} UNION ALL {_spend_run_sql(2, "2025-01-03")}
          UNION ALL {_spend_run_sql(3, "infinity")})
    GROUP BY ALL
"""

INCREMENTAL_CAMPAIGN_WINDOWS = f"""
    SELECT window_start, ad_campaign_id, impressions AS unique_users, conversions, ctr
    FROM ({CAMPAIGN_CTR})
"""


def _latest_non_null_sql(field: str) -> str:
    return f"""
        first({field} ORDER BY event_timestamp DESC, {field} DESC) FILTER ({field} IS NOT NULL)
            AS {field}"""


USER_PROFILE_UPSERT = f"""
    SELECT user_id, {_latest_non_null_sql("user_age")}, {_latest_non_null_sql("user_gender")}, {_latest_non_null_sql("user_interests")},
           {_latest_non_null_sql("user_location")}, min(event_timestamp) AS first_seen,
           max(event_timestamp) AS last_seen, count(*) AS bids
    FROM bid_requests WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL
    GROUP BY user_id
"""

BID_ARCHIVE_PARTITIONS = f"""
    SELECT event_timestamp::DATE AS event_date, count(*) AS row_count,
           count(*) - count({FINITE_PRICE}) AS missing_prices, min({FINITE_PRICE}) AS min_price,
           max({FINITE_PRICE}) AS max_price, min(event_timestamp) AS first_event,
           max(event_timestamp) AS last_event, max(landed_at) AS last_landed
    FROM bid_requests GROUP BY ALL
"""

DEDUP_BID_REQUESTS = f"""
    SELECT bid_req_id, user_id, ad_campaign_id, price AS bid_price, event_timestamp, landed_at,
           count(*) OVER (PARTITION BY bid_req_id) AS copies
    FROM (SELECT *, {FINITE_PRICE} AS price FROM bid_requests WHERE bid_req_id IS NOT NULL)
    QUALIFY row_number() OVER (
        PARTITION BY bid_req_id
        ORDER BY event_timestamp DESC NULLS LAST, landed_at DESC, price DESC NULLS LAST,
                 ad_campaign_id NULLS LAST, user_id NULLS LAST) = 1
"""
