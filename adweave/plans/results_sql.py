"""DuckDB SQL for the queries in ``results``, plus shared SQL fragments."""

FINITE_PRICE = "CASE WHEN isfinite(bid_price) THEN bid_price END"

TYPED_CONVERSIONS = "(SELECT * FROM ad_conversions WHERE conversion_type IS NOT NULL)"


def window_start_sql(time_col: str) -> str:
    return f"time_bucket(INTERVAL 10 MINUTE, {time_col}, TIMESTAMP '1970-01-01')"


def cleaned_bids(bids: str = "bid_requests", baseline: str = "bid_requests") -> str:
    return f"""(
        SELECT bid_req_id, user_id, user_age, user_gender, user_interests, user_location,
               coalesce({FINITE_PRICE}, (
                   SELECT round(avg({FINITE_PRICE})::DECIMAL(38, 9), 2)::DOUBLE FROM {baseline}
               )) AS bid_price,
               device_type, coalesce(browser, 'NA') AS browser, application, ad_campaign_id,
               event_timestamp AS bid_req_ts_est
        FROM {bids})"""


def joined(lookback: str | None = None) -> str:
    def time_range_sql(time_col: str) -> str:
        lower_bound = (
            f" AND {time_col} >= i.event_timestamp - INTERVAL {lookback}"
            if lookback
            else ""
        )
        return f"{time_col} <= i.event_timestamp + INTERVAL 2 MINUTE{lower_bound}"

    return f"""(
        SELECT i.bid_req_id, i.ad_creative_id, i.user_id, i.ad_campaign_id, i.website, i.ad_format,
               coalesce(i.geo_location, 'Unknown') AS geo_location,
               i.event_timestamp AS ad_impressions_ts, c.conversion_type,
               b.* EXCLUDE (bid_req_id, user_id, ad_campaign_id)
        FROM ad_impressions i
        LEFT JOIN {TYPED_CONVERSIONS} c
            ON c.bid_req_id = i.bid_req_id AND {time_range_sql("c.event_timestamp")}
        LEFT JOIN {cleaned_bids()} b
            ON b.bid_req_id = i.bid_req_id AND {time_range_sql("b.bid_req_ts_est")})"""


def spend(bids: str = "bid_requests", baseline: str = "bid_requests") -> str:
    return f"""(
        SELECT window_start, window_end, user_id, avg(bid_price) AS avg_spent,
               CASE WHEN round(avg_spent, 9) < 0.4 THEN 'low'
                    WHEN round(avg_spent, 9) >= 0.7 THEN 'high'
                    ELSE 'moderate' END AS avg_spent_threshold
        FROM {windowed_rows_sql(cleaned_bids(bids, baseline))}
        GROUP BY window_start, window_end, user_id)"""


def windowed_rows_sql(relation: str) -> str:
    return f"""(
        SELECT {window_start_sql("bid_req_ts_est")} AS window_start,
               window_start + INTERVAL 10 MINUTE AS window_end, *
        FROM {relation} WHERE bid_req_ts_est IS NOT NULL)"""


# Conversions per distinct user, rounded half up with integer arithmetic to avoid float error.
_CONVERSIONS_PER_USER = """
    ((2000 * count(conversion_type) + count(DISTINCT user_id))
        // nullif(2 * count(DISTINCT user_id), 0)) / 1000"""

CLEAN_BID_REQUESTS = f"SELECT * FROM {cleaned_bids()}"

STANDARD_EVENT_LOG = f"""
    SELECT *, strftime(event_ts - INTERVAL 5 HOUR, '%Y-%m-%d %H:%M:%S EST') AS event_ts_est
    FROM (
        SELECT 'impressions' AS feed, bid_req_id, user_id, ad_campaign_id,
               coalesce(geo_location, 'Unknown') AS detail, event_timestamp AS event_ts
        FROM ad_impressions
        UNION ALL
        SELECT 'conversions', bid_req_id, user_id, ad_campaign_id, conversion_type, event_timestamp
        FROM {TYPED_CONVERSIONS}
        UNION ALL
        SELECT 'bids', bid_req_id, user_id, ad_campaign_id, coalesce(browser, 'NA'), event_timestamp
        FROM bid_requests)
"""

IMPRESSION_FEATURES = """
    SELECT bid_req_id, ad_creative_id, user_id, event_timestamp AS ad_impressions_ts,
           hour(event_timestamp)::INT AS hour_of_day,
           (dayofweek(event_timestamp) + 1)::INT AS day_of_week,
           month(event_timestamp)::INT AS month, year(event_timestamp)::INT AS year,
           place AS geo_location, pieces[1] AS country, pieces[2] AS region, pieces[3] AS city
    FROM (
        SELECT *, coalesce(geo_location, 'Unknown') AS place, string_split(place, '-') AS pieces
        FROM ad_impressions)
"""

ATTRIBUTION_JOIN = f"""
    SELECT i.bid_req_id, i.ad_creative_id, i.user_id, i.ad_campaign_id, i.website,
           i.event_timestamp AS ad_impressions_ts, c.conversion_type,
           c.event_timestamp AS conversions_ts_est
    FROM ad_impressions i
    LEFT JOIN {TYPED_CONVERSIONS} c ON c.bid_req_id = i.bid_req_id
        AND c.event_timestamp <= i.event_timestamp + INTERVAL 2 MINUTE
"""

ENRICHED_IMPRESSIONS = f"SELECT * FROM {joined()}"

AVG_SPENT = f"SELECT * FROM {spend()}"

AVG_SPENT_RANKING = f"""
    SELECT row_number() OVER (
               ORDER BY round(avg_spent, 9) DESC NULLS LAST, window_start, user_id NULLS LAST
           ) AS spend_rank,
           window_start, user_id, avg_spent
    FROM {spend()}
"""

USER_PROFILE = f"""
    SELECT user_id, geo_location, user_age, user_gender, user_interests FROM {joined()}
"""

_FUNNEL_STEP_ORDER = (
    "ORDER BY ad_impressions_ts, ad_campaign_id NULLS FIRST, conversion_type"
)

FUNNEL = f"""
    SELECT window_start, window_end, user_id,
           coalesce(
               list(ad_campaign_id {_FUNNEL_STEP_ORDER}) FILTER (ad_campaign_id IS NOT NULL), []
           ) AS ad_campaign_list,
           list(conversion_type {_FUNNEL_STEP_ORDER}) AS conversion_type_list
    FROM {windowed_rows_sql(joined())}
    WHERE conversion_type IS NOT NULL
    GROUP BY ALL
"""

CAMPAIGN_CTR = f"""
    SELECT window_start, window_end, ad_campaign_id, count(DISTINCT user_id) AS impressions,
           count(conversion_type) AS conversions, {_CONVERSIONS_PER_USER} AS ctr
    FROM {windowed_rows_sql(joined())}
    GROUP BY ALL
"""

WEBSITE_CONVERSION_RATE = f"""
    SELECT window_start, window_end, website, conversion_type,
           count(conversion_type) AS conversions, count(DISTINCT user_id) AS unique_users,
           {_CONVERSIONS_PER_USER} AS conversion_rate
    FROM {windowed_rows_sql(joined())}
    GROUP BY ALL
"""

USER_PERFORMANCE = f"""
    SELECT window_start, window_end, user_id, count(DISTINCT user_id) AS impressions,
           count(conversion_type) AS conversions, {_CONVERSIONS_PER_USER} AS ctr
    FROM {windowed_rows_sql(joined())}
    GROUP BY ALL
"""
