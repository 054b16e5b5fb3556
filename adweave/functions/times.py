"""Helpers for time windows, durations and calendar parts."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_format,
    dayofweek,
    hour,
    lit,
    month,
    pmod,
    timestamp_micros,
    unix_micros,
    year,
)

WINDOW = timedelta(minutes=10)

# The resolution of Spark timestamps.
TICK = timedelta(microseconds=1)

# Spark's watermarks start at 1970 and drop any earlier row, so watermarked timestamps are shifted
# forward by this offset. It is almost 20,000 years, and a multiple of every common window duration.
_STREAM_CLOCK_OFFSET = timedelta(days=7_207_200)

# Eastern Standard Time, used all year with no daylight saving adjustment.
EST_OFFSET = timedelta(hours=-5)


def to_interval_string(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for Spark windows, watermarks and triggers."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


def window_start(time_col: Column | str, duration: timedelta = WINDOW) -> Column:
    """Floor ``time_col`` to its epoch-aligned window start. Unlike ``F.window``, drops no rows."""
    micros = unix_micros(time_col)
    return timestamp_micros(micros - pmod(micros, lit(duration // TICK)))


def window_bounds() -> list[Column]:
    """Flatten the ``window`` struct of a windowed aggregation into start and end columns."""
    return [
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
    ]


def to_stream_clock(time_col: Column | str) -> Column:
    """Shift ``time_col`` forward by the offset used for watermarked columns."""
    return timestamp_micros(unix_micros(time_col) + _STREAM_CLOCK_OFFSET // TICK)


def restore_timestamps(rows: DataFrame, *times: str) -> DataFrame:
    """Undo ``to_stream_clock`` on the ``times`` columns, which also drops their watermarks."""
    offset_micros = _STREAM_CLOCK_OFFSET // TICK
    restored = {
        name: timestamp_micros(unix_micros(name) - offset_micros) for name in times
    }
    return rows.withColumns(restored)


def without_watermark(time_col: str) -> Column:
    """Copy ``time_col`` without its watermark, as Spark allows only one event-time column."""
    return timestamp_micros(unix_micros(time_col))


def is_null_or_before(time_col: str, cutoff: date) -> Column:
    """Check whether ``time_col`` is null or before ``cutoff``. Never null, so safe to negate."""
    return col(time_col).isNull() | (col(time_col) < lit(cutoff))


def calendar_parts(time_col: Column | str) -> dict[str, Column]:
    """Extract the hour, day of week (1 is Sunday), month and year."""
    return {
        "hour_of_day": hour(time_col),
        "day_of_week": dayofweek(time_col),
        "month": month(time_col),
        "year": year(time_col),
    }


def format_est(time_col: str) -> Column:
    """Format ``time_col`` in Eastern Standard Time, e.g. ``2024-12-31 19:05:00 EST``."""
    return date_format(col(time_col) + lit(EST_OFFSET), "yyyy-MM-dd HH:mm:ss 'EST'")
