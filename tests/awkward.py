"""Edge-case feed data: ties, boundary timestamps, hot keys, unusual strings and malformed files.

All data, including the corrupted files, is synthetic.
"""

import math
import random
from datetime import datetime, timedelta

from adweave.feeds import BIDS, CONVERSIONS, IMPRESSIONS
from tests.build import TICK, serialize_rows, at, bid, conversion, impression

_DAYS = [datetime(2024, 12, day) for day in (26, 29, 30)] + [
    datetime(2025, 1, d) for d in (2, 4)
]
_MINUTES = [0, 0, 0, 2, 5, 10, 12, 30, 60, 24 * 60]
_TEXT = ["", " ", "a", "A", "a ", "é", "書", "～", "\U0001f600", "NA", None]
_CHOICES = {
    "bid_req_id": ["hot"] * 12
    + ["", "R1", "r1 ", None, None]
    + [f"r{n}" for n in range(90)],
    "user_id": ["u000000000000"] * 12 + _TEXT + [f"u{n}" for n in range(12)],
    "ad_campaign_id": ["c1"] * 6 + ["c2", "c3", "C1", "", "～", "\U0001f600", None],
    "ad_creative_id": ["k1", "k2", "k3", "k4", "", None],
    "website": ["a.example"] * 4
    + [
        "",
        "007",
        "A.example",
        "a.example ",
        "é.example",
        "https://a.example/?q=1%20*",
        None,
    ]
    + ["__HIVE_DEFAULT_PARTITION__", "long" * 100],
    "ad_format": ["banner", "video", "", None],
    "geo_location": ["X-Y-Z", "X-Y-Z-W", "X-Y", "X-Y-", "X", "-", "", "Unknown", None],
    "conversion_type": ["register", "install", "purchase"] * 3 + ["Purchase", "", None],
    "user_age": [-1, 0, 1, 29, 30, 119, 120, None],
    "user_gender": ["f", "m", "", None],
    "user_interests": [
        "tea,jazz",
        " Tea ,tea,,",
        "CRÊPES,crêpes",
        "a\t,a",
        ",",
        "",
        None,
    ],
    "user_location": ["X-Y", "X-Y", "X-Z", "", None],
    "bid_price": [
        0.0,
        -0.5,
        0.1,
        0.3,
        0.4,
        0.7,
        0.7,
        1.9999,
        2.0,
        70.0,
        math.nan,
        math.inf,
        None,
    ],
    "device_type": ["phone", "tv", "", None],
    "browser": _TEXT,
    "application": ["app", None],
}


def generate_feed_rows(seed=0):
    """Generate random edge-case impression, conversion and bid rows."""
    rng = random.Random(seed)

    def generate_row():
        event_time = rng.choice(_DAYS) + timedelta(minutes=rng.choice(_MINUTES))
        event_time += rng.choice([0, 0, 1, -1]) * TICK
        return {
            **{column: rng.choice(values) for column, values in _CHOICES.items()},
            "event_timestamp": None if rng.random() < 0.05 else event_time,
            "landed_at": event_time
            + timedelta(minutes=rng.choice([-5, 0, 0, 5, 600, 3000])),
        }

    def generate_feed(row_count):
        rows = [generate_row() for _ in range(row_count)]
        redelivered = [
            {**row, "landed_at": row["landed_at"] + timedelta(1)} for row in rows[:10]
        ]
        return rows + rows[10:20] + redelivered

    bot_row = {
        **generate_row(),
        "user_id": "robot",
        "ad_campaign_id": "c2",
        "event_timestamp": _DAYS[3],
    }
    return generate_feed(400) + [bot_row] * 30, generate_feed(200), generate_feed(400)


def make_epoch_timestamp_rows():
    """Build impressions, conversions and bids at or before the epoch, plus one normal request."""
    timestamps = [
        datetime(1970, 1, 1),
        datetime(1969, 12, 31, 23, 59),
        datetime(1, 2, 1),
        at(),
    ]
    feeds = [
        [
            make_row(f"r{n}", timestamp, landed_at=at())
            for n, timestamp in enumerate(timestamps)
        ]
        for make_row in (impression, conversion, bid)
    ]
    feeds[0].append(impression("r0", at(days=2)))
    feeds[2].append(bid("unserved", timestamps[1], landed_at=at()))
    return feeds


def generate_file_contents():
    """Generate valid, duplicate and malformed impression, conversion and bid file contents."""
    impressions, conversions, bids = generate_feed_rows(seed=1)
    json_files = [
        *[
            serialize_rows(IMPRESSIONS, rows)
            for rows in (impressions[:99], impressions[99:])
        ]
        * 2,
        "",
        " [ ] ",
        "[{}]",
        "{}",
        "null",
        "[null]",
        "[1]",
        '[{"user_id": "u1"}, []]',
        '[{"user_id": "u1"}] trailing',
        '[{"user_id": "u1"}][]',
        '[{"user_id": "u1"}, {"user_id": "u',
        "[{'user_id': 'u1'}]",
        '[{"User_id": "u1", "zeta": null, "website": "\\u00e9.example", "ad_campaign_id": 17}]',
        '[{"ad_format": true, "website": "", "timestamp": 5, "geo_location": {"a":[1]}}]',
    ]
    return (
        json_files,
        _generate_csv_files(CONVERSIONS, conversions),
        _generate_csv_files(BIDS, bids),
    )


def _generate_csv_files(feed, rows):
    columns = list(feed.file_columns)
    header = ",".join(columns)
    return [
        *[serialize_rows(feed, chunk) for chunk in (rows[:99], rows[99:])] * 2,
        "",
        "\n",
        header,
        f'{header}\n\nshort\r\n  \n"a,b"," c ",#,\\\n{"x," * 20}\n,,,\n{header}',
        f"{header},extra,extra,Extra\n1",
        f"{header},{columns[0]}\n1",
        f"{header} \n1",
        f"\ufeff{header}\n1",
        f"\ufeff{header}\r\n1\r\n",
        ",".join(columns[1:]) + "\n1",
        ",".join(reversed(columns)) + "\r\n1",
    ]
