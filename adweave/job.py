"""The main job: read the three raw feeds, validate, clean, join, and write six result tables."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from adweave.feeds import FEEDS, Feed, Feeds
from adweave.operators import metrics, validation
from adweave.operators.cleaning import clean_feeds
from adweave.operators.match_counts import count_matches, multiplying_requests
from adweave.operators.matching import DEFAULT_RULE, MatchRule, join_on_grid
from adweave.operators.request_grid import RequestSaltGrid
from adweave.session import run_in_parallel, scale_shuffle_partitions, scoped_settings
from adweave.sinks.folders import Location
from adweave.sinks.result_tables import spend_sort_order, result_tables
from adweave.sinks.scratch import materialize, working_copies
from adweave.sinks.tables import Table
from adweave.sources.files import (
    list_input_files,
    parse_folder,
    read_folder,
    with_empty_files,
)
from adweave.sources.parsers import records_of
from adweave.streaming.landing import Landing
from adweave.streaming.live import LiveResults
from adweave.streaming.outputs import (
    get_or_create_match_rule,
    start_joined_results,
    start_spend,
)
from adweave.streaming.runs import StreamOptions, StreamRun

MODES = ("batch", "streaming")

# Input files are often tiny, and by default a task reads at most 32 files.
_SMALL_FILES_CONF = {"spark.sql.files.openCostInBytes": "512k"}


@dataclass(frozen=True)
class JobPaths:
    """Input and output paths for the job.

    Attributes:
        impressions: Directory of JSON files.
        conversions: Directory of CSV files.
        bids: Directory of CSV files.
        output: Directory for the result tables and the ``validation`` table.
        checkpoints: Streaming checkpoint directory; ``<output>/checkpoints`` if None.
        tables: Path overrides for result tables stored outside ``output``, by table name.
    """

    impressions: str
    conversions: str
    bids: str
    output: str
    checkpoints: str | None = None
    tables: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def under(cls, feeds_dir: str, output: str) -> JobPaths:
        """Build paths for feeds stored at ``<feeds_dir>/<feed name>``."""
        return cls(*[f"{feeds_dir}/{feed.name}" for feed in FEEDS], output)

    @property
    def checkpoint_dir(self) -> str:
        return self.checkpoints or f"{self.output}/checkpoints"

    def folder_of(self, feed: Feed) -> str:
        return getattr(self, feed.name)

    def result_tables(self, spark: SparkSession) -> dict[str, Table]:
        return result_tables(spark, self.output, self.tables)

    def validation_table(self, spark: SparkSession) -> Table:
        return Table(spark, f"{self.output}/validation")


def run_job(
    spark: SparkSession,
    paths: JobPaths,
    mode: str,
    lookback: timedelta | None = None,
    run_id: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> dict[str, Table]:
    """Run the job to completion and return the six result tables.

    Args:
        mode: ``batch`` or ``streaming``.
        lookback: Maximum time by which a matching bid or conversion may precede an impression.
            Unlimited by default. A limit lets a live job skip reading older rows.
        run_id: Batch only. A rerun with the same id writes only to tables missing that run.
        options: Streaming only.
    """
    if mode == "batch":
        _run_batch(spark, paths, MatchRule(lookback=lookback), run_id)
    elif mode == "streaming":
        with running_streams(spark, paths, lookback, options) as run:
            run.wait()
    else:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
    return paths.result_tables(spark)


def _run_batch(
    spark: SparkSession, paths: JobPaths, rule: MatchRule, run_id: str | None
) -> None:
    """Parse and join the feeds once, then build the tables from the materialized results."""
    tables = paths.result_tables(spark)
    input_files: dict[Feed, DataFrame] = {}
    scale_shuffle_partitions(
        spark, sum(Location(spark, paths.folder_of(feed)).size() for feed in FEEDS)
    )
    with working_copies(spark) as scratch_dir, scoped_settings(
        spark, _SMALL_FILES_CONF
    ):

        def parse_feed(feed: Feed) -> DataFrame:
            raw_df = read_folder(spark, paths.folder_of(feed), feed)
            input_files[feed] = list_input_files(raw_df)
            return materialize(parse_folder(raw_df, feed, scratch_dir), scratch_dir)

        def check_feed(df: DataFrame, feed: Feed) -> DataFrame:
            return validation.findings_in(
                with_empty_files(df, input_files[feed], feed), feed
            )

        def validate() -> None:
            validation.report(
                parsed.map(check_feed).union(), paths.validation_table(spark), run_id
            )

        def write_spend() -> None:
            tables["avg_spent"].append(
                metrics.avg_spent(feeds.bids), run_id, spend_sort_order()
            )

        def write_joined_results() -> None:
            grid = RequestSaltGrid.fit(feeds)
            joined_df = join_on_grid(feeds, rule, grid).select(*metrics.JOINED_COLUMNS)
            match_counts_df = None
            if rule == DEFAULT_RULE and multiplying_requests(grid) is not None:
                match_counts_df = materialize(count_matches(feeds, grid=grid))
            results = metrics.build_joined_results(
                materialize(joined_df), match_counts_df
            )
            run_in_parallel(
                spark, lambda name: tables[name].append(results[name], run_id), results
            )

        parsed = Feeds(*run_in_parallel(spark, parse_feed, FEEDS))
        feeds = clean_feeds(parsed.map(records_of))
        run_in_parallel(
            spark, lambda step: step(), [write_joined_results, write_spend, validate]
        )


@contextmanager
def running_streams(
    spark: SparkSession,
    paths: JobPaths,
    lookback: timedelta | None = None,
    options: StreamOptions = StreamOptions(),
) -> Iterator[StreamRun]:
    """Run the streaming job for the duration of a ``with`` block.

    On first start, the backlog of files is ingested before anything else, since the price used to
    impute missing values is computed from it. The same applies to a self-terminating run.

    A job whose first run is final joins the streams and appends each window once. Any other job
    incrementally updates the results affected by each micro-batch; see ``LiveResults``.
    """
    tables = paths.result_tables(spark)
    checkpoints = paths.checkpoint_dir
    landing = Landing(spark, paths.output)
    is_long_running = options.trigger is not None
    if landing.exists() and not Location(spark, checkpoints).exists():
        raise ValueError(
            f"without {checkpoints}, all that is in {paths.output} would come twice"
        )

    def start_landing(run: StreamRun) -> None:
        for feed in FEEDS:
            landing.start(
                run, feed, paths.folder_of(feed), paths.validation_table(spark)
            )

    def start_results(run: StreamRun) -> None:
        if run.pinned("stays_open", lambda: not options.final):
            LiveResults(
                spark, paths.output, tables, get_or_create_match_rule(run, lookback)
            ).start(run)
        else:
            on_time_feeds = landing.records(
                streaming=True, wanted=lambda _: ~col("is_late")
            )
            start_joined_results(run, on_time_feeds, tables, lookback)
        bids = landing.records(streaming=True).bids
        start_spend(run, bids, lambda: landing.records().bids, tables["avg_spent"])

    with scoped_settings(spark, _SMALL_FILES_CONF):
        if not (is_long_running and landing.exists()):
            with StreamRun(
                spark, checkpoints, replace(options, trigger=None, final=False)
            ) as run:
                start_landing(run)
                run.wait()
                landing.create_missing(run)

        with StreamRun(spark, checkpoints, options) as run:
            if is_long_running:
                start_landing(run)
            start_results(run)
            yield run


def repair_late_rows(spark: SparkSession, paths: JobPaths) -> dict[str, Table]:
    """Backfill the result tables with rows the live job flagged as late, and return the tables.

    Stop the job first, as a table supports only one writer at a time. It can resume afterwards.
    """
    if not Location(spark, paths.checkpoint_dir).exists():
        raise FileNotFoundError(paths.checkpoint_dir)
    run = StreamRun(spark, paths.checkpoint_dir)
    if not run.pinned("stays_open", lambda: True):
        raise ValueError(
            f"the job in {paths.output} was final from the start and has ended"
        )
    tables = paths.result_tables(spark)
    LiveResults(
        spark, paths.output, tables, get_or_create_match_rule(run, None)
    ).repair()
    return tables
