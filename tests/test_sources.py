"""Tests for reading source files. All file contents, including corrupt records, are synthetic."""

import gzip
from datetime import datetime

import pytest
from pyspark.sql.functions import spark_partition_id

from adweave.feeds import BIDS, CONVERSIONS
from adweave.plans import intake
from adweave.sinks.tables import Table
from adweave.sources.tables import read_archive_chunks
from tests.build import serialize_rows, at, bid, conversion, write_archives
from tests.compare import assert_rows, rows

NOON = datetime(2024, 12, 31, 12)

PARSING_CASES = {
    "int": {
        "7": 7,
        "+7": 7,
        "-2147483648": -(2**31),
        "2147483648": None,
        "7.0": None,
        " 7": None,
    },
    "double": {
        "0.5": 0.5,
        "-.5": -0.5,
        "3": 3.0,
        "0,5": None,
        "1e3": None,
        "NaN": None,
    },
    "timestamp": {
        "2024-12-31T12:00:00": NOON,
        "2024-12-31 12:00:00Z": NOON,
        "2024-12-31T17:30:00+05:30": NOON,
        "2024-12-31T07:00:00 EST": NOON,
        "2024-12-31T12:00:00.25": NOON.replace(microsecond=250_000),
        "2024-02-30T12:00:00": None,
        "2024-12-31T24:00:00": None,
        "2024-12-31": None,
        "2024-12-31T12:00:00\n": None,
    },
}


def test_large_file_chunks_span_multiple_partitions(spark, tmp_path):
    data_dir = write_archives(
        tmp_path, bids=[serialize_rows(BIDS, [bid(user_interests="x" * 999)] * 3_000)]
    )
    partitions_df = (
        read_archive_chunks(spark, data_dir, BIDS)
        .select(spark_partition_id())
        .distinct()
    )
    assert partitions_df.count() > 1


def test_json_number_in_string_column_preserves_raw_text(spark, tmp_path):
    values = [
        "1.10",
        "1e3",
        "20240101.0",
        "1e999",
        "-0",
        "0." + "1" * 40,
        '{"a":[1.50,"2.0"]}',
    ]
    records = [f'{{"website": "\\":7", "user_id" : {value}}}' for value in values]
    files = [f"[{','.join(records)}]", '[{"user_id": 01}]', "[{1: 2}]"]

    parsed_df = intake.read_impression_files_query(
        spark, write_archives(tmp_path, files)
    )

    assert_rows(
        parsed_df.select("website", "user_id"), [('":7', value) for value in values]
    )


def test_rejected_file_recovery_is_idempotent(spark, tmp_path):
    truncated_json = ' [{"user_id":"a", "ad_campaign_id":1.50},\n{"timestamp": "2024-12-31 12:00:00"}, {"u'
    impressions = [
        truncated_json,
        '[{"user_id": "b"}, 7, {}]',
        '[{}, {"a": NaN}]',
        "{}",
        "",
        "[{}]",
    ]
    conversions = [
        'bid_req_id,extra,user_id,user_id\r\nr1,x,"c,""d""",other\r\n  \r\n"open,,e\n,\n',
        "unknown,columns\n1,2",
        serialize_rows(CONVERSIONS, [conversion()]),
    ]
    data_dir = write_archives(
        tmp_path, impressions, conversions, ["bid_price,user_age\n0.5,old"]
    )
    intake.rejected_file_recovery_query(spark, data_dir, f"{data_dir}/out")
    files_before = sorted(tmp_path.rglob("*"))

    assert_rows(
        intake.rejected_file_recovery_query(spark, data_dir, f"{data_dir}/out"),
        [
            ("impressions", 0, None, "a", "1.50", None, 6),
            ("impressions", 0, None, None, None, NOON, 7),
            ("impressions", 1, None, "b", None, None, 7),
            ("impressions", 2, None, None, None, None, 8),
            ("conversions", 0, "r1", 'c,"d"', None, None, 3),
            ("conversions", 0, '"open', "e", None, None, 3),
            ("conversions", 0, None, None, None, None, 5),
            ("bids", 0, None, None, None, None, 11),
        ],
    )
    assert sorted(tmp_path.rglob("*")) == files_before
    rejected_df = Table(spark, f"{data_dir}/out/rejected_impression_files").read()
    assert_rows(rejected_df.select("file_id", "records"), enumerate([2, 1, 1, 0, 0]))


def test_rejected_files_are_recorded_with_reason(spark, tmp_path):
    valid_csv = serialize_rows(CONVERSIONS, [conversion()])
    reordered_csv = valid_csv.replace(
        "user_id,ad_campaign_id", "ad_campaign_id,user_id"
    )
    files = [
        valid_csv,
        "",
        reordered_csv,
        valid_csv.replace("user_id,", ""),
        f"extra,{valid_csv}",
    ]
    data_dir = write_archives(tmp_path, conversions=files)

    records_df = intake.read_conversion_files_query(spark, data_dir, out_dir=data_dir)

    assert_rows(records_df.select("file_id"), [(0,)])
    assert_rows(
        Table(spark, f"{data_dir}/rejected_files").read().select("file_id", "reason"),
        enumerate(["unreadable", "reordered", "missing", "unexpected"], start=1),
    )


def test_type_check_records_status_for_every_feed(spark, tmp_path, caplog):
    data_dir = write_archives(
        tmp_path, bids=[serialize_rows(BIDS, [bid(user_age="old")] * 2)]
    )

    intake.file_type_check_query(spark, data_dir, out_dir=data_dir)

    assert_rows(
        Table(spark, f"{data_dir}/validation").read(),
        [
            ("impressions", "passed", []),
            ("conversions", "passed", []),
            ("bids", "failed", ["type_mismatches in user_age: 2"]),
        ],
    )
    assert "bids failed validation" in caplog.text
