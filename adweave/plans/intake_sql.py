"""DuckDB SQL equivalents of the queries in ``intake``."""

from collections.abc import Callable

from adweave.feeds import BIDS, CONVERSIONS, FEEDS, IMPRESSIONS, Feed

_FIRST_LINE = r"regexp_split_to_array(content, '\r?\n')[1]"
_TIMESTAMP_PATTERN = r"(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d+)?)(Z|[+-]\d\d:[0-5]\d| EST)?"


def union_all_feeds(build_sql: Callable[[Feed], str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{feed.name}' AS feed, * FROM ({build_sql(feed)})" for feed in FEEDS
    )


def accepted(feed: Feed) -> str:
    if feed.file_format == "csv":
        return f"({_FIRST_LINE} = '{','.join(feed.file_columns)}')"
    return """(CASE WHEN json_valid(content) THEN json_type(content) = 'ARRAY'
        AND list_has_all(['OBJECT'], json_type(content, '$[*]')) ELSE false END)"""


def raw_records_sql(feed: Feed) -> str:
    """Build a SQL expression for a file's list of raw records, empty if the file is rejected."""
    if feed.file_format == "csv":
        items = r"list_filter(regexp_split_to_array(content, '\r?\n')[2:], lambda l: trim(l) <> '')"
    else:
        items = "json_extract(content, '$[*]')"
    return f"(CASE WHEN {accepted(feed)} THEN {items} ELSE [] END)"


def _text_records_sql(feed: Feed) -> str:
    field_template = (
        """regexp_extract_all(',' || item, ',("(?:[^"]|"")*"|[^,]*)', 1)[{}]"""
    )
    select_exprs = []
    for position, name in enumerate(feed.file_columns, start=1):
        if feed.file_format == "csv":
            raw = field_template.format(position)
            unquoted = f"""replace({raw}[2:-2], '""', '"')"""
            value = f"""nullif(CASE WHEN {raw} LIKE '"%"' THEN {unquoted} ELSE {raw} END, '')"""
        else:
            value = f"json_extract_string(item, '$.{name}')"
        select_exprs.append(f'{value} AS "{name}"')
    items_sql = (
        f"SELECT file_id, unnest({raw_records_sql(feed)}) AS item FROM {feed.archive}"
    )
    return f"(SELECT file_id, item, {', '.join(select_exprs)} FROM ({items_sql}))"


def _safe_cast_sql(name: str, data_type: str) -> str:
    column = f'"{name}"'
    if data_type == "string":
        return column
    if data_type == "timestamp":
        zone = f"replace(regexp_extract({column}, '{_TIMESTAMP_PATTERN}', 2), ' EST', '-05:00')"
        offset_minutes = f"""CASE WHEN {zone} IN ('', 'Z') THEN 0
            ELSE ({zone}[1] || '1')::INT * ({zone}[2:3]::INT * 60 + {zone}[5:6]::INT) END"""
        pattern = _TIMESTAMP_PATTERN
        local_ts = f"try_cast(regexp_extract({column}, '{_TIMESTAMP_PATTERN}', 1) AS TIMESTAMP)"
        value = f"{local_ts} - to_minutes({offset_minutes})"
    else:
        pattern = r"[+-]?\d+" if data_type == "int" else r"[+-]?(\d+\.?\d*|\.\d+)"
        value = f"try_cast({column} AS {data_type})"
    return f"CASE WHEN regexp_full_match({column}, '{pattern}') THEN {value} END"


def records(feed: Feed) -> str:
    columns = [
        f"{_safe_cast_sql(feed.name_in_files(column), data_type)} AS {column}"
        for column, data_type in feed.columns.items()
    ]
    return f"SELECT file_id, {', '.join(columns)} FROM {_text_records_sql(feed)}"


def _schema_check_sql(feed: Feed) -> str:
    expected_columns = str(list(feed.file_columns))
    if feed.file_format == "csv":
        is_readable = "content <> ''"
        actual_columns = f"string_split({_FIRST_LINE}, ',')"
    else:
        is_readable = accepted(feed)
        actual_columns = f"""CASE WHEN json_array_length(content) = 0 THEN {expected_columns}
            ELSE flatten(json_keys(content, '$[*]')) END"""
    return f"""
        SELECT file_id,
               CASE WHEN NOT ({is_readable}) THEN 'unreadable'
                    WHEN missing_columns <> [] THEN 'missing'
                    WHEN unexpected_columns <> [] THEN 'unexpected'
                    WHEN NOT {accepted(feed)} THEN 'reordered'
                    ELSE 'ok' END AS status,
               missing_columns, unexpected_columns
        FROM (
            SELECT *, CASE WHEN {is_readable} THEN {actual_columns} ELSE {expected_columns} END AS found,
                   list_filter({expected_columns}, lambda c: NOT list_contains(found, c))
                       AS missing_columns,
                   list_sort(list_distinct(
                       list_filter(found, lambda c: NOT list_contains({expected_columns}, c))
                   )) AS unexpected_columns
            FROM {feed.archive})"""


def _type_check_sql(feed: Feed) -> str:
    checks = []
    for name, data_type in feed.file_columns.items():
        is_mismatch = (
            f"""("{name}" <> '' AND ({_safe_cast_sql(name, data_type)}) IS NULL)"""
        )
        if feed.file_format == "json":
            is_mismatch += f" OR json_type(item, '$.{name}') NOT IN ('VARCHAR', 'NULL')"
        checks.append(f"""
            SELECT '{name}' AS column_name, '{data_type}' AS expected_type, count(*) AS violations,
                   count(DISTINCT file_id) AS files
            FROM texts WHERE {is_mismatch} HAVING count(*) > 0""")
    return f"WITH texts AS MATERIALIZED {_text_records_sql(feed)} {' UNION ALL '.join(checks)}"


def null_counts(feed: Feed, by: str = "") -> str:
    counts = ", ".join(
        f"count(*) - count({column}) AS {column}" for column in feed.columns
    )
    return f"""
        SELECT * EXCLUDE (row_count), row_count
        FROM (SELECT {by} count(*) AS row_count, {counts} FROM {feed.table} GROUP BY ALL)
        UNPIVOT (null_count FOR column_name IN ({", ".join(feed.columns)}))
        WHERE null_count > 0"""


def _findings_sql(feed: Feed) -> str:
    return f"""
        WITH {feed.table} AS ({records(feed)}), files AS MATERIALIZED ({_schema_check_sql(feed)})
        SELECT rule, column_name, count(*) AS violations
        FROM (
            SELECT status || '_files' AS rule, '*' AS column_name FROM files
            WHERE status IN ('unreadable', 'reordered')
            UNION ALL
            SELECT 'files_with_unexpected_columns', '*' FROM files WHERE unexpected_columns <> []
            UNION ALL
            SELECT 'files_without_column', unnest(missing_columns) FROM files)
        GROUP BY ALL
        UNION ALL SELECT 'type_mismatches', column_name, violations FROM ({_type_check_sql(feed)})
        UNION ALL SELECT 'null_values', column_name, null_count FROM ({null_counts(feed)})"""


READ_IMPRESSION_FILES = records(IMPRESSIONS)
READ_CONVERSION_FILES = records(CONVERSIONS)
READ_BID_FILES = records(BIDS)
FILE_SCHEMA_CHECK = union_all_feeds(_schema_check_sql)
FILE_TYPE_CHECK = union_all_feeds(_type_check_sql)
NULL_REPORT = union_all_feeds(null_counts)
FEED_VALIDATION = union_all_feeds(_findings_sql)
