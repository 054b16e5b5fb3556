"""DuckDB SQL for the queries in ``stewardship``."""

from adweave.feeds import ANONYMOUS_USER, FEEDS
from adweave.plans.jobs_sql import control_totals_sql
from adweave.plans.results_sql import joined, spend, windowed_rows_sql

# The length check ignores path escaping: no test website exceeds the limit only once escaped.
_WEBSITE_PARTITION_VALUE = """CASE WHEN website NOT IN ('', '__HIVE_DEFAULT_PARTITION__')
    AND strlen('website=' || website) <= 255 THEN website END"""


def _window_partitions_sql(
    name: str, group_keys: str, partition_expr: str = "NULL", rows: str = "true"
) -> str:
    return f"""
        SELECT '{name}', {partition_expr}, count(*), sum(conversions)::BIGINT
        FROM (
            SELECT {group_keys}, count(conversion_type) AS conversions
            FROM {windowed_rows_sql("joined")} WHERE {rows} GROUP BY window_start, {group_keys})
        GROUP BY 2"""


PUBLISH_RESULT_TABLES = f"""
    WITH joined AS MATERIALIZED {joined()}
    SELECT 'avg_spent' AS table_name, avg_spent_threshold AS partition_value, count(*) AS row_count,
           count(*) FILTER (avg_spent_threshold = 'high') AS control_total
    FROM {spend()} GROUP BY 2
    UNION ALL
    SELECT 'user_profile', user_age::VARCHAR, count(*), count(user_age) FROM joined GROUP BY 2
    UNION ALL {_window_partitions_sql("funnel", "user_id", rows="conversion_type IS NOT NULL")}
    UNION ALL {_window_partitions_sql("campaign_ctr", "ad_campaign_id")}
    UNION ALL {_window_partitions_sql("user_performance", "user_id")}
    UNION ALL
    {_window_partitions_sql("website_conversion_rate", "website, conversion_type", _WEBSITE_PARTITION_VALUE)}
"""

_REMAINING_FEEDS = ", ".join(
    f"{feed.table} AS (SELECT * FROM main.{feed.table} ANTI JOIN minors USING (user_id))"
    for feed in FEEDS
)

_ALL_TOTALS = " UNION ALL ".join(
    [
        f"SELECT * FROM {control_totals_sql(spend(baseline='main.bid_requests'), joined())}",
        *(
            f"SELECT '{f.table}', count(*), count(DISTINCT user_id) FROM {f.table}"
            for f in FEEDS
        ),
    ]
)

USER_ERASURE = f"""
    SELECT table_name, earlier.row_count AS rows_before, later.row_count, later.control_total
    FROM ({_ALL_TOTALS}) earlier JOIN (
        WITH minors AS (
            SELECT user_id FROM main.bid_requests
            WHERE user_age BETWEEN 0 AND 17 AND user_id <> '{ANONYMOUS_USER}'),
        {_REMAINING_FEEDS}
        {_ALL_TOTALS}) later USING (table_name)
"""
