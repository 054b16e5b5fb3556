"""DuckDB SQL equivalents of the queries in ``reports``."""

from adweave.plans.results_sql import FINITE_PRICE, TYPED_CONVERSIONS, window_start_sql

CONVERTED_IMPRESSIONS = f"""(
    SELECT *, EXISTS (
        SELECT 1 FROM {TYPED_CONVERSIONS} c
        WHERE c.bid_req_id = i.bid_req_id
            AND c.event_timestamp <= i.event_timestamp + INTERVAL 2 MINUTE) AS is_converted
    FROM ad_impressions i)"""

_SERVED_BIDS = """(
    SELECT *, EXISTS (
        SELECT 1 FROM ad_impressions i
        WHERE i.bid_req_id = b.bid_req_id
            AND i.event_timestamp >= b.event_timestamp - INTERVAL 2 MINUTE) AS served
    FROM bid_requests b)"""


def _distinct_events_sql(event_type: str, relation: str) -> str:
    return (
        f"SELECT DISTINCT '{event_type}' AS kind, * EXCLUDE (landed_at) FROM {relation}"
    )


CAMPAIGN_DAILY_REPORT = f"""
    SELECT event_timestamp::DATE AS event_date, ad_campaign_id,
           count(*) FILTER (kind = 'bid') AS bids, count(*) FILTER (served) AS served_bids,
           coalesce(sum({FINITE_PRICE}) FILTER (served), 0) AS spend,
           count(*) FILTER (kind = 'impression') AS impressions,
           count(DISTINCT user_id) FILTER (kind = 'impression') AS reach,
           count(*) FILTER (kind = 'conversion') AS conversions,
           spend / nullif(conversions, 0) AS cost_per_conversion
    FROM ({_distinct_events_sql("bid", _SERVED_BIDS)}
          UNION ALL BY NAME {_distinct_events_sql("impression", "ad_impressions")}
          UNION ALL BY NAME {_distinct_events_sql("conversion", TYPED_CONVERSIONS)})
    WHERE event_timestamp IS NOT NULL
    GROUP BY event_date, ad_campaign_id
"""

GEO_ROLLUP = f"""
    SELECT (3 - bit_count(grouping(country, region, city)))::INT AS geo_level,
           country, region, city, count(*) AS impressions,
           count(DISTINCT user_id) AS unique_users, count(*) FILTER (is_converted) AS converted,
           converted / impressions AS conversion_rate
    FROM (
        SELECT *, string_split(coalesce(geo_location, 'Unknown'), '-') AS pieces,
               pieces[1] AS country, pieces[2] AS region, pieces[3] AS city
        FROM {CONVERTED_IMPRESSIONS})
    GROUP BY ROLLUP (country, region, city) HAVING count(*) > 0
"""

DAYPART_PERFORMANCE = f"""
    SELECT *, conversion_rate / nullif(
        sum(converted) OVER same_format / sum(impressions) OVER same_format, 0) AS lift
    FROM (
        SELECT ad_format, (dayofweek(event_timestamp) + 1)::INT AS day_of_week,
               hour(event_timestamp)::INT AS hour_of_day, count(*) AS impressions,
               count(*) FILTER (is_converted) AS converted,
               converted / impressions AS conversion_rate
        FROM {CONVERTED_IMPRESSIONS} WHERE event_timestamp IS NOT NULL
        GROUP BY ad_format, day_of_week, hour_of_day)
    WINDOW same_format AS (PARTITION BY ad_format)
"""

AUDIENCE_CUBE = f"""
    SELECT grouping(age_decade, user_gender, device_type)::INT AS rolled_up,
           age_decade, user_gender, device_type, count(*) AS bids,
           count(DISTINCT user_id) AS unique_users, count(*) FILTER (served) AS served_bids,
           avg({FINITE_PRICE}) AS avg_price
    FROM (
        SELECT *, CASE WHEN user_age BETWEEN 1 AND 119 THEN user_age // 10 * 10 END AS age_decade
        FROM {_SERVED_BIDS})
    GROUP BY CUBE (age_decade, user_gender, device_type) HAVING count(*) > 0
"""

INTEREST_PERFORMANCE = f"""
    WITH judged AS (
        SELECT *, EXISTS (
            SELECT 1 FROM {TYPED_CONVERSIONS} c WHERE c.bid_req_id = b.bid_req_id) AS is_converted
        FROM bid_requests b
    ), rated AS (
        SELECT *, avg(is_converted::INT) OVER (PARTITION BY ad_campaign_id) AS campaign_rate
        FROM judged
    ), tagged AS (
        SELECT *, unnest(list_distinct(list_transform(
            string_split(user_interests, ','), lambda tag: lower(trim(tag, ' '))))) AS interest
        FROM rated)
    SELECT ad_campaign_id, interest, count(*) AS bids, count(*) FILTER (is_converted) AS converted,
           converted / bids / nullif(any_value(campaign_rate), 0) AS lift
    FROM tagged WHERE interest <> '' GROUP BY ad_campaign_id, interest
"""

TOP_CREATIVES = f"""
    SELECT ad_campaign_id, (row_number() OVER (
               PARTITION BY ad_campaign_id
               ORDER BY conversion_rate DESC, impressions DESC, ad_creative_id
           ))::INT AS creative_rank,
           * EXCLUDE (ad_campaign_id)
    FROM (
        SELECT ad_campaign_id, ad_creative_id, count(*) AS impressions,
               count(*) FILTER (is_converted) AS converted,
               converted / impressions AS conversion_rate
        FROM {CONVERTED_IMPRESSIONS}
        WHERE ad_campaign_id IS NOT NULL AND ad_creative_id IS NOT NULL
        GROUP BY ad_campaign_id, ad_creative_id HAVING count(*) >= 20)
    QUALIFY creative_rank <= 3
"""

WIN_RATE_BY_PRICE = f"""
    SELECT *, served_bids / bids AS win_rate,
           sum(served_bids) OVER so_far / sum(bids) OVER so_far AS win_rate_up_to
    FROM (
        SELECT device_type,
               len(list_filter(range(1, 21), lambda tenths: bid_price >= tenths / 10))::INT
                   AS price_bucket,
               count(*) AS bids, count(*) FILTER (served) AS served_bids
        FROM {_SERVED_BIDS} WHERE isfinite(bid_price) AND bid_price >= 0
        GROUP BY ALL)
    WINDOW so_far AS (PARTITION BY device_type ORDER BY price_bucket)
"""

CAMPAIGN_TRAFFIC_SPIKES = f"""
    WITH counts AS (
        SELECT ad_campaign_id, {window_start_sql("event_timestamp")} AS window_start,
               count(*) AS impressions
        FROM ad_impressions WHERE ad_campaign_id IS NOT NULL AND event_timestamp IS NOT NULL
        GROUP BY ALL
    ), compared AS (
        SELECT *, coalesce(sum(impressions) OVER (
            PARTITION BY ad_campaign_id ORDER BY window_start
            RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 10 MINUTE PRECEDING
        ), 0) AS past_day
        FROM counts)
    SELECT ad_campaign_id, window_start, impressions, past_day / 144 AS baseline,
           impressions / nullif(baseline, 0) AS ratio
    FROM compared
    WHERE window_start >= (SELECT min(window_start) FROM counts) + INTERVAL 24 HOUR
        AND impressions >= 10 AND impressions * 144 >= 5 * past_day
"""

INVALID_TRAFFIC_BY_WEBSITE = f"""
    SELECT website, count(*) AS impressions, count(*) FILTER (suspect) AS suspect_impressions,
           count(DISTINCT user_id) FILTER (suspect) AS suspect_users,
           suspect_impressions / impressions AS suspect_share
    FROM (
        SELECT *, user_id IS NOT NULL AND event_timestamp IS NOT NULL
            AND count(*) OVER (PARTITION BY website, user_id, {window_start_sql("event_timestamp")}) >= 30
            AND NOT EXISTS (SELECT 1 FROM {TYPED_CONVERSIONS} c WHERE c.user_id = i.user_id)
            AS suspect
        FROM ad_impressions i)
    GROUP BY website
"""
