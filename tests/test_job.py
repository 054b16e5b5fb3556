"""End-to-end tests for the main job, run on raw feed directories."""

from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from adweave.cli import main
from adweave.job import JobPaths, run_job
from adweave.sinks.tables import Table
from adweave.streaming.runs import StreamOptions
from tests.build import at, bid, conversion, write_raw_files, impression
from tests.compare import assert_rows, rows

# r1 converts within the match window and r2 after it; r3 has no bid. r4's bid and impression arrive
# in different batches, and its null price is imputed as 0.5, the mean of the other prices.
FIRST_BATCH = (
    [
        impression("r1", at(1), geo_location="X-Y-Z"),
        impression("r2", at(2), user_id="u2"),
        impression("r3", at(3), user_id="u3"),
    ],
    [
        conversion("r1", at(3)),
        conversion("r2", at(5)),
        conversion("r1", conversion_type=None),
    ],
    [
        bid("r1", at(0), bid_price=0.8),
        bid("r2", at(1), bid_price=0.2, user_id="u2", user_age=41),
        bid("r4", at(10), bid_price=None),
    ],
)
SECOND_BATCH = (
    [impression("r4", at(45))],
    [conversion("r4", at(46), conversion_type="purchase")],
    [],
)

EARLY, LATER = (at(0), at(10)), (at(10), at(20))
EXPECTED_ROWS = {
    "avg_spent": [
        (*EARLY, "u1", 0.8, "high"),
        (*EARLY, "u2", 0.2, "low"),
        (*LATER, "u1", 0.5, "moderate"),
    ],
    "user_profile": [
        ("u1", "X-Y-Z", 30, None, None),
        ("u2", "Unknown", 41, None, None),
        ("u3", "Unknown", None, None, None),
        ("u1", "Unknown", 30, None, None),
    ],
    "funnel": [
        (*EARLY, "u1", ["c1"], ["install"]),
        (*LATER, "u1", ["c1"], ["purchase"]),
    ],
    "campaign_ctr": [(*EARLY, "c1", 2, 1, 0.5), (*LATER, "c1", 1, 1, 1.0)],
    "website_conversion_rate": [
        (*EARLY, "a.example", "install", 1, 1, 1.0),
        (*EARLY, "a.example", None, 0, 1, 0.0),
        (*LATER, "a.example", "purchase", 1, 1, 1.0),
    ],
    "user_performance": [
        (*EARLY, "u1", 1, 1, 1.0),
        (*EARLY, "u2", 1, 0, 0.0),
        (*LATER, "u1", 1, 1, 1.0),
    ],
}


@pytest.fixture
def paths(tmp_path):
    return JobPaths.under(str(tmp_path), f"{tmp_path}/out")


@pytest.fixture
def funnel_fails_once(monkeypatch):
    """Make the first non-empty write to the funnel table fail."""
    failed = []

    def inject_failure(write):
        def wrapper(table, df, *args):
            if (
                str(table.location).endswith("funnel")
                and not failed
                and not df.isEmpty()
            ):
                failed.append(True)
                raise OSError("disk full")
            return write(table, df, *args)

        return wrapper

    for name in ("append", "revise"):
        monkeypatch.setattr(Table, name, inject_failure(getattr(Table, name)))


def assert_expected_rows(tables):
    assert list(tables) == list(EXPECTED_ROWS)
    for name, table in tables.items():
        assert_rows(table.read(), EXPECTED_ROWS[name])


def stream(spark, paths, lookback=None, **options):
    small_input_options = StreamOptions(total_bytes=0, **options)
    return run_job(spark, paths, "streaming", lookback, options=small_input_options)


def served(**event_times):
    impressions = [
        impression(name, time, user_id=name) for name, time in event_times.items()
    ]
    return (
        impressions,
        [],
        [bid(name, time, user_id=name) for name, time in event_times.items()],
    )


def list_write_dirs(tmp_path):
    return sorted(tmp_path.glob("out/*/write=*"))


def test_rejects_unknown_mode(spark, paths):
    with pytest.raises(ValueError, match="mode must be"):
        run_job(spark, paths, "hourly")


def test_batch_run_from_cli(spark, tmp_path):
    write_raw_files(tmp_path, *FIRST_BATCH)
    write_raw_files(tmp_path, *SECOND_BATCH)
    args = [
        f"--{name}={tmp_path}/{name}" for name in ("impressions", "conversions", "bids")
    ]
    args += [f"--output={tmp_path}/out", f"--table=funnel={tmp_path}/elsewhere"]
    (tmp_path / "settings").write_text("\n".join(args))

    main(["job", "--mode=batch", f"@{tmp_path}/settings"])

    paths = JobPaths(
        "", "", "", f"{tmp_path}/out", tables={"funnel": f"{tmp_path}/elsewhere"}
    )
    assert_expected_rows(paths.result_tables(spark))
    assert {path.name for path in tmp_path.glob("out/*/write=*/*=*")} == {
        *(f"avg_spent_threshold={band}" for band in ("low", "moderate", "high")),
        *(f"user_age={age}" for age in (30, 41, "__HIVE_DEFAULT_PARTITION__")),
        "website=a.example",
    }
    findings = dict(
        rows(paths.validation_table(spark).read().select("feed", "findings"))
    )
    assert findings["conversions"] == ["null_values in conversion_type: 1"]


def test_failed_batch_run_resumes_with_same_run_id(
    spark, tmp_path, paths, funnel_fails_once
):
    write_raw_files(tmp_path, *FIRST_BATCH)
    write_raw_files(tmp_path, *SECOND_BATCH)
    with pytest.raises(OSError, match="disk full"):
        run_job(spark, paths, "batch", run_id="monday")

    assert_expected_rows(run_job(spark, paths, "batch", run_id="monday"))

    funnel = run_job(spark, paths, "batch", run_id="tuesday")["funnel"]
    assert_rows(funnel.read(), EXPECTED_ROWS["funnel"] * 2)
    assert funnel.read(stamped=True).select("updated_ts").distinct().count() == 2


def test_final_streaming_run_resumes_after_failure(
    spark, tmp_path, paths, funnel_fails_once
):
    write_raw_files(tmp_path, *FIRST_BATCH)
    write_raw_files(tmp_path, *SECOND_BATCH)
    with pytest.raises(StreamingQueryException, match="disk full"):
        stream(spark, paths, final=True)
    assert not spark.streams.active
    assert_expected_rows(stream(spark, paths, final=True))

    before = list_write_dirs(tmp_path)
    stream(spark, paths, final=True)
    with pytest.raises(ValueError, match="would come twice"):
        run_job(spark, replace(paths, checkpoints=f"{tmp_path}/lost"), "streaming")
    assert list_write_dirs(tmp_path) == before


def test_ongoing_stream_catches_up_after_empty_start_failure_and_restart(
    spark, tmp_path, paths, funnel_fails_once
):
    write_raw_files(tmp_path)
    assert all(table.read().isEmpty() for table in stream(spark, paths).values())

    write_raw_files(tmp_path, *FIRST_BATCH)
    (tmp_path / "conversions/empty.csv").touch()
    with pytest.raises(StreamingQueryException, match="disk full"):
        stream(spark, paths)
    assert_rows(
        stream(spark, paths)["campaign_ctr"].read(), EXPECTED_ROWS["campaign_ctr"][:1]
    )

    write_raw_files(tmp_path, *SECOND_BATCH)
    assert_expected_rows(stream(spark, paths, final=True))
    findings = (
        paths.validation_table(spark).read().filter("feed = 'conversions'").collect()
    )
    assert sum("unreadable_files in *: 1" in row.findings for row in findings) == 1


def test_ongoing_stream_respects_configured_lookback(spark, tmp_path, paths):
    write_raw_files(tmp_path, *served(early=at(0), close=at(9)))
    stream(spark, paths, timedelta(hours=1))
    repeat_impressions = [
        impression(name, at(69), user_id=f"{name} again") for name in ("early", "close")
    ]
    write_raw_files(tmp_path, repeat_impressions)

    tables = stream(spark, paths)

    matched_users = ["early", "close", "close again"]
    assert_rows(tables["user_performance"].read().select("user_id"), zip(matched_users))
    ages_df = tables["user_profile"].read().select("user_id", "user_age")
    assert_rows(
        ages_df, [("early again", None), *[(user, 30) for user in matched_users]]
    )
