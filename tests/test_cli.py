"""Tests for the CLI, excluding runs of the main job."""

import pytest

from adweave.catalog import QUERIES
from adweave.cli import main
from adweave.sinks.folders import Location
from adweave.sinks.scratch import new_scratch_path
from adweave.sinks.tables import Table
from tests.build import bid, write_feeds
from tests.compare import assert_rows


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(QUERIES)
    assert all(description.endswith(".") for description in descriptions.values())


def test_query_writes_parquet(spark, tmp_path):
    data_dir = write_feeds(tmp_path, bids=[bid(bid_price=0.3), bid(bid_price=None)])
    main(
        [
            "query",
            "clean_bid_requests",
            "--data",
            data_dir,
            "--output",
            f"{tmp_path}/out",
        ]
    )
    output_df = spark.read.parquet(f"{tmp_path}/out")
    assert_rows(output_df.select("bid_price", "browser"), [(0.3, "NA")] * 2)


def test_query_cleans_up_scratch_files(spark, tmp_path):
    data_dir = write_feeds(tmp_path, bids=[bid()])
    scratch_root = Location(spark, f"{new_scratch_path(spark)}/..")
    before = scratch_root.names()
    main(
        [
            "query",
            "avg_spent_ranking",
            "--data",
            data_dir,
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert (
        spark.read.parquet(f"{tmp_path}/out").count() == 1
        and scratch_root.names() == before
    )


def test_query_accepts_known_parameters_and_rejects_unknown(tmp_path):
    args = ["query", "daily_runs_latest", "--data", write_feeds(tmp_path, bids=[bid()])]
    main([*args, "--set", f"out_dir={tmp_path}/out", "--set", "run_days=2025-02-01"])
    assert len(list(tmp_path.glob("out/avg_spent_history/write=*"))) == 2

    with pytest.raises(SystemExit, match="run_days"):
        main([*args, "--set", "days=2025-02-01"])


def test_export_copies_only_current_rows(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/table")
    table.replace(spark.range(5))
    table.replace(spark.range(2))
    main(["export", f"{tmp_path}/table", "--output", f"{tmp_path}/out"])
    assert_rows(spark.read.parquet(f"{tmp_path}/out").select("id"), [(0,), (1,)])


@pytest.mark.parametrize(
    "wrong", ["--mode=hourly", "--table=other=path", "--table=funnel"]
)
def test_job_rejects_invalid_arguments(wrong, capsys):
    path_args = [
        f"--{name}=x" for name in ("impressions", "conversions", "bids", "output")
    ]
    with pytest.raises(SystemExit):
        main(["job", "--mode=batch", *path_args, wrong])
    assert f"argument {wrong.split('=')[0]}" in capsys.readouterr().err
