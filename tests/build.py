"""Builders for small test feeds. All IDs, people and places are synthetic."""

import csv
import io
import json
from datetime import datetime, timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq

from adweave.feeds import FEEDS
from adweave.operators.skew import HOT_ROWS_SETTING

START = datetime(2024, 12, 29, 12)
TICK = timedelta(microseconds=1)

# Exercise large-input code paths on small data: salt hot keys and disable auto broadcast joins.
LARGE_INPUT_SETTINGS = {
    HOT_ROWS_SETTING: "8",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us"),
}


def at(minutes=0, **kwargs):
    return START + timedelta(minutes=minutes, **kwargs)


def make_event(request="r1", time=START, **values):
    defaults = {"user_id": "u1", "ad_campaign_id": "c1", "landed_at": time or START}
    return {"bid_req_id": request, "event_timestamp": time, **defaults, **values}


def impression(request="r1", time=START, **values):
    return make_event(request, time, **{"website": "a.example", **values})


def conversion(request="r1", time=START, **values):
    return make_event(request, time, **{"conversion_type": "install", **values})


def bid(request="r1", time=START, **values):
    return make_event(request, time, **{"bid_price": 0.5, "user_age": 30, **values})


def write_feeds(data_dir, impressions=(), conversions=(), bids=()):
    """Append the rows to the feed tables in ``data_dir``, writing one new file per feed."""
    for feed, rows in zip(FEEDS, (impressions, conversions, bids)):
        _write_parquet_file(
            data_dir, feed.table, {**feed.columns, "landed_at": "timestamp"}, rows
        )
    return str(data_dir)


def write_archives(data_dir, impressions=(), conversions=(), bids=(), first_id=0):
    """Append file contents to the archives in ``data_dir``, with landing times an hour apart."""
    columns = {"file_id": "bigint", "file_name": "string", "landed_at": "timestamp"}
    for feed, contents in zip(FEEDS, (impressions, conversions, bids)):
        files = [
            {
                "file_id": n,
                "file_name": "../same",
                "landed_at": at(hours=n),
                "content": text,
            }
            for n, text in enumerate(contents, first_id)
        ]
        _write_parquet_file(
            data_dir, feed.archive, {**columns, "content": "string"}, files
        )
    return str(data_dir)


def serialize_rows(feed, rows):
    """Serialize ``rows`` as well-formed JSON or CSV, according to the feed's file format."""

    def serialize_field(row, column):
        value = row.get(column)
        return value.isoformat() if isinstance(value, datetime) else value

    records = [
        [serialize_field(row, column) for column in feed.columns] for row in rows
    ]
    if feed.file_format == "json":
        return json.dumps(
            [dict(zip(feed.file_columns, record)) for record in records], indent=1
        )
    buffer = io.StringIO()
    csv.writer(buffer).writerows([list(feed.file_columns), *records])
    return buffer.getvalue()


def write_raw_files(data_dir, impressions=(), conversions=(), bids=()):
    """Write one new raw file per non-empty feed to its landing directory under ``data_dir``."""
    for feed, rows in zip(FEEDS, (impressions, conversions, bids)):
        landing_dir = Path(data_dir, feed.name)
        landing_dir.mkdir(parents=True, exist_ok=True)
        if rows:
            temp_path = landing_dir / "_upload"
            temp_path.write_bytes(serialize_rows(feed, rows).encode())
            temp_path.rename(landing_dir / f"{uuid4().hex}.{feed.file_format}")


def _write_parquet_file(data_dir, table, columns, rows):
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns.items()])
    path = Path(data_dir, f"{table}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema), path / f"{uuid4().hex}.parquet"
    )
