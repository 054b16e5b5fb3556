"""DuckDB SQL equivalents of the queries in ``jobs``."""

from adweave.feeds import FEEDS, Feed
from adweave.plans.intake_sql import union_all_feeds, records
from adweave.plans.results_sql import joined, spend, windowed_rows_sql


def control_totals_sql(spend_sql: str, joined_sql: str) -> str:
    def window_totals_sql(
        table_name: str, group_keys: str, predicate: str = "true"
    ) -> str:
        return f"""
            SELECT '{table_name}', count(*), coalesce(sum(conversions), 0)::BIGINT
            FROM (
                SELECT count(conversion_type) AS conversions
                FROM {windowed_rows_sql("joined")} WHERE {predicate} GROUP BY window_start, {group_keys})"""

    return f"""(
        WITH joined AS MATERIALIZED {joined_sql}
        SELECT 'avg_spent' AS table_name, count(*) AS row_count,
               count(*) FILTER (avg_spent_threshold = 'high') AS control_total
        FROM {spend_sql}
        UNION ALL SELECT 'user_profile', count(*), count(user_age) FROM joined
        UNION ALL {window_totals_sql("funnel", "user_id", "conversion_type IS NOT NULL")}
        UNION ALL {window_totals_sql("campaign_ctr", "ad_campaign_id")}
        UNION ALL {window_totals_sql("website_conversion_rate", "website, conversion_type")}
        UNION ALL {window_totals_sql("user_performance", "user_id")})"""


def _daily_landing_ctes(feed: Feed) -> str:
    """Build CTEs for all of the feed's records and for the subset that excludes late arrivals."""
    return f"""
        days_of_{feed.name} AS MATERIALIZED (
            SELECT * FROM ({records(feed)})
            JOIN (SELECT file_id, landed_at::DATE AS day FROM {feed.archive}) USING (file_id)),
        landed_{feed.name} AS MATERIALIZED (
            SELECT *, event_timestamp + to_seconds({feed.lateness.total_seconds()}) < (
                SELECT max(earlier.event_timestamp) FROM days_of_{feed.name} earlier
                WHERE earlier.day < arrived.day) AS is_late
            FROM days_of_{feed.name} arrived),
        {feed.table} AS (SELECT * FROM landed_{feed.name} WHERE is_late IS NOT TRUE)"""


def _landed_totals_sql(feed: Feed) -> str:
    return f"""
        SELECT 'landed_{feed.name}', count(*), count(*) FILTER (is_late) FROM landed_{feed.name}
        HAVING EXISTS (SELECT 1 FROM {feed.archive} WHERE content <> '')"""


_FEEDS_FROM_FILES = ", ".join(
    f"{feed.table} AS MATERIALIZED ({records(feed)})" for feed in FEEDS
)

_BASELINE_BIDS = """(
    SELECT * FROM bid_requests WHERE event_timestamp IS NULL OR event_timestamp < '2024-12-30')"""

BATCH_JOB = (
    f"WITH {_FEEDS_FROM_FILES} SELECT * FROM {control_totals_sql(spend(), joined())}"
)

STREAMING_JOB = BATCH_JOB

_LANDING_TIMES = union_all_feeds(lambda feed: f"SELECT landed_at FROM {feed.archive}")

_FIRST_DAYS_BIDS = f"""(
    SELECT * FROM landed_bids WHERE day = (SELECT min(landed_at)::DATE FROM ({_LANDING_TIMES})))"""

_LIVE_TOTALS = control_totals_sql(
    spend("landed_bids", baseline=_FIRST_DAYS_BIDS), joined()
)

STREAMING_JOB_LIVE = f"""
    WITH {", ".join(map(_daily_landing_ctes, FEEDS))}
    SELECT * FROM {_LIVE_TOTALS}
    UNION ALL {" UNION ALL ".join(map(_landed_totals_sql, FEEDS))}
"""

_FEEDS_WITH_LATE_ROWS = ", ".join(
    f"{feed.table} AS (SELECT * FROM landed_{feed.name})" for feed in FEEDS
)

LATE_ROW_REPAIR = f"""
    WITH {", ".join(map(_daily_landing_ctes, FEEDS))}
    SELECT * FROM {_LIVE_TOTALS} earlier(table_name, rows_before, total_before)
    JOIN (WITH {_FEEDS_WITH_LATE_ROWS} SELECT * FROM {_LIVE_TOTALS}) USING (table_name)
"""

STREAMING_JOB_RESTART = f"""
    SELECT * FROM {control_totals_sql(spend(baseline=_BASELINE_BIDS), joined(lookback="1 DAY"))}
"""

BACKFILL_THEN_STREAM = f"""
    SELECT user_id, geo_location, user_age, user_gender, user_interests,
           CASE WHEN ad_impressions_ts >= '2024-12-30' THEN 'streaming' ELSE 'batch' END
               AS written_by
    FROM {joined()}
"""
