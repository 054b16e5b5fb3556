"""Declared schemas, file formats and allowed lateness for the three feeds."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame

REQUEST_ID = "bid_req_id"
EVENT_TIME = "event_timestamp"
LANDED_AT = "landed_at"

# Placeholder user id sent by devices that withhold the real one.
ANONYMOUS_USER = "u000000000000"


@dataclass(frozen=True, eq=False)
class Feed:
    """The data contract with one feed's producers.

    Attributes:
        name: The feed's name in reports.
        columns: Declared columns and their Spark types, in file order.
        time_column: Name of the event-time column after cleaning.
        lateness: How far a streamed row may lag behind the feed's latest event time.
        file_format: ``json`` (one array of objects per file) or ``csv`` (with a header).
        table: Name of the Parquet table of parsed rows.
        archive: Name of the Parquet table of raw input files.
        time_in_files: Name of the event-time column in the raw files.
    """

    name: str
    columns: dict[str, str]
    time_column: str
    lateness: timedelta
    file_format: str
    table: str
    archive: str
    time_in_files: str = EVENT_TIME

    def name_in_files(self, column: str) -> str:
        return self.time_in_files if column == EVENT_TIME else column

    @property
    def file_columns(self) -> dict[str, str]:
        """The declared column types, keyed by the column names used in the raw files."""
        return {
            self.name_in_files(column): dtype for column, dtype in self.columns.items()
        }

    @property
    def header(self) -> str:
        """The CSV header line for the declared columns."""
        return ",".join(self.file_columns)

    @property
    def schema(self) -> str:
        return ", ".join(f"{column} {dtype}" for column, dtype in self.columns.items())


IMPRESSIONS = Feed(
    name="impressions",
    columns={
        "ad_creative_id": "string",
        "user_id": "string",
        "website": "string",
        "ad_format": "string",
        "geo_location": "string",
        "ad_campaign_id": "string",
        "event_timestamp": "timestamp",
        "bid_req_id": "string",
    },
    time_column="ad_impressions_ts",
    lateness=timedelta(minutes=10),
    file_format="json",
    table="ad_impressions",
    archive="impression_files",
    time_in_files="timestamp",
)

CONVERSIONS = Feed(
    name="conversions",
    columns={
        "user_id": "string",
        "ad_campaign_id": "string",
        "conversion_type": "string",
        "event_timestamp": "timestamp",
        "bid_req_id": "string",
    },
    time_column="conversions_ts_est",
    lateness=timedelta(minutes=5),
    file_format="csv",
    table="ad_conversions",
    archive="conversion_files",
)

BIDS = Feed(
    name="bids",
    columns={
        "bid_req_id": "string",
        "user_id": "string",
        "user_age": "int",
        "user_gender": "string",
        "user_interests": "string",
        "user_location": "string",
        "bid_price": "double",
        "device_type": "string",
        "browser": "string",
        "application": "string",
        "ad_campaign_id": "string",
        "event_timestamp": "timestamp",
    },
    time_column="bid_req_ts_est",
    lateness=timedelta(minutes=10),
    file_format="csv",
    table="bid_requests",
    archive="bid_files",
)

FEEDS = (IMPRESSIONS, CONVERSIONS, BIDS)


class Feeds(NamedTuple):
    """One DataFrame per feed, in the order of ``FEEDS``."""

    impressions: DataFrame
    conversions: DataFrame
    bids: DataFrame

    @classmethod
    def of(cls, load_feed: Callable[[Feed], DataFrame]) -> Feeds:
        return cls(*map(load_feed, FEEDS))

    def map(self, transform: Callable[[DataFrame, Feed], DataFrame]) -> Feeds:
        return Feeds(*map(transform, self, FEEDS))

    def union(self) -> DataFrame:
        """Union the three DataFrames by name. They must have the same columns."""
        return self.impressions.unionByName(self.conversions).unionByName(self.bids)
