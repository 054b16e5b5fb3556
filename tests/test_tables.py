"""Tests for table storage: atomic writes, idempotency, partitioning and cleanup."""

from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, col, desc

from adweave.session import run_in_parallel
from adweave.sinks.folders import Location
from adweave.sinks.publishing import Publisher
from adweave.sinks.scratch import (
    materialize,
    new_scratch_path,
    scratch_folder,
    working_copies,
)
from adweave.sinks.tables import REVISION_KEY, Table
from tests.compare import assert_rows, rows


@pytest.fixture
def frame(spark):
    return lambda *pairs: spark.createDataFrame(
        list(pairs), "key string, value int"
    ).coalesce(1)


def test_append_is_idempotent_per_write_id(spark, tmp_path, frame):
    table = Table(spark, str(tmp_path))
    table.append(frame(("a", 1)), "day-1")
    table.append(frame(("a", 2)), "day-1")
    table.append(frame(("b", 3)), "1")

    assert_rows(table.read(), [("a", 1), ("b", 3)])
    assert_rows(table.read("1"), [("b", 3)])


def test_rejects_path_traversal_in_write_id(spark, tmp_path, frame):
    with pytest.raises(ValueError, match="write id"):
        Table(spark, str(tmp_path)).append(frame(), "../elsewhere")


def test_failed_write_leaves_no_files_and_can_be_retried(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    df = spark.range(4, numPartitions=4)
    with pytest.raises(PySparkException):
        table.append(df.select((1 / (col("id") - 3)).alias("id")), "run")
    assert not list(tmp_path.iterdir())

    table.append(df, "run")
    assert table.read().count() == 4


def test_reader_keeps_snapshot_when_table_is_replaced(spark, tmp_path, frame):
    table = Table(spark, str(tmp_path))
    table.replace(frame(("old", 1)))
    snapshot_df = table.read()
    table.replace(frame(("new", 2)))
    table.append(frame(("added", 3)))

    assert_rows(snapshot_df, [("old", 1)])
    assert_rows(table.read(), [("new", 2), ("added", 3)])


def test_drop_old_versions_preserves_versions_from_other_writers(
    spark, tmp_path, frame
):
    Table(spark, str(tmp_path)).replace(frame(("a", 0)), "foreign")
    table = Table(spark, str(tmp_path))
    for version in (1, 2):
        table.replace(frame(("a", version)), f"own-{version}")

    table.drop_old_versions(keep=0)

    assert [table.holds(write_id) for write_id in ("foreign", "own-1", "own-2")] == [
        True,
        False,
        True,
    ]
    assert_rows(table.read(), [("a", 2)])


def test_replace_partitions_preserves_other_partitions(spark, tmp_path, frame):
    table = Table(spark, str(tmp_path), partition_by="value")
    table.append(frame(("a", 1), ("b", 2), ("c", None)))
    table.replace_partitions(frame(("d", 2), ("e", None)))
    table.append(frame(("f", 2)))

    assert_rows(table.read(), [("a", 1), ("d", 2), ("f", 2), ("e", None)])


def test_revise_replaces_rows_by_key_across_partitions(spark, tmp_path, frame):
    def create_keyed_df(*pairs):
        return frame(*pairs).withColumn(REVISION_KEY, col("key"))

    table = Table(spark, str(tmp_path), partition_by="value")
    table.revise(
        create_keyed_df(("kept", 1), ("changed", 1), ("gone", 2)), create_keyed_df()
    )
    table.revise(
        create_keyed_df(("changed", 2), ("changed", 3)),
        create_keyed_df(("changed", 0), ("gone", 0)),
    )
    assert_rows(table.read(), [("kept", 1), ("changed", 2), ("changed", 3)])

    rows_before_compaction = rows(table.read(stamped=True))
    table.fold()
    assert_rows(table.read(stamped=True), rows_before_compaction)
    table.revise(create_keyed_df(), create_keyed_df(("changed", 0)))
    assert_rows(table.read(), [("kept", 1)])
    assert len(table.superseded()) == 2


def test_publisher_overwrites_only_its_own_output(spark, tmp_path, frame):
    publisher = Publisher("orc")
    output_path = f"{tmp_path}/table"
    publisher.publish(frame(("old", 1)), output_path, "key")
    schema = publisher.publish(frame(("007", 2)), output_path, "key")
    with pytest.raises(PySparkException, match="already exists"):
        Publisher("orc").publish(frame(), output_path, "key")

    assert_rows(
        spark.read.load(output_path, "orc", schema).select("key", "value"), [("007", 2)]
    )


def test_arbitrary_string_partition_values_round_trip(spark, tmp_path, frame):
    keys = [
        None,
        "",
        " ",
        "007",
        "a/b=c%20*",
        "é",
        "x" * 500,
        "__HIVE_DEFAULT_PARTITION__",
    ]
    keys += ["/" * 83, "/" * 84]
    pairs = [(key, i) for i, key in enumerate(keys)]
    Table(spark, str(tmp_path), partition_by="key").append(frame(*pairs))

    assert_rows(Table(spark, str(tmp_path)).read(), pairs)


def test_ordered_append_sorts_across_files_within_partition(spark, tmp_path):
    df = spark.range(50_000).select("id", (col("id") % 2).cast("string").alias("key"))
    table = Table(spark, str(tmp_path), partition_by="key")
    table.append(df.repartition(3), order_by=[desc("id")])

    files = sorted(tmp_path.glob("*/key=0/*.parquet"))
    assert len(files) > 1
    assert pq.read_table(files)["id"].to_pylist() == list(reversed(range(0, 50_000, 2)))


def test_empty_write_preserves_schema(spark, tmp_path, frame):
    table = Table(spark, str(tmp_path), partition_by="value")
    table.append(frame())
    assert table.read(stamped=True).dtypes == [
        *frame().dtypes,
        ("updated_ts", "timestamp"),
    ]


def test_scratch_folder_cleanup_deletes_only_its_own_data(spark):
    outer_df = materialize(spark.range(3))
    with scratch_folder(spark) as scratch_dir:
        assert materialize(outer_df, scratch_dir).count() == 3
    assert not Location(spark, scratch_dir).exists()
    assert outer_df.count() == 3


def test_working_copies_cleanup_skips_files_from_unrelated_threads(spark):
    def write_scratch_file(_=None):
        return Location(spark, materialize(spark.range(1).coalesce(1)).inputFiles()[0])

    with working_copies(spark), ThreadPoolExecutor() as pool:
        scoped_files = [
            write_scratch_file(),
            *run_in_parallel(spark, write_scratch_file, [0]),
        ]
        unrelated_file = pool.submit(write_scratch_file).result()
    assert unrelated_file.exists() and not any(file.exists() for file in scoped_files)


def test_scratch_path_requires_shared_checkpoint_dir_on_cluster():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    mock_spark = SimpleNamespace(sparkContext=mock_context, conf={})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_spark)

    mock_spark.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert new_scratch_path(mock_spark).startswith("hdfs:///shared/adweave-")


def test_model_scoring_succeeds_after_counted_write(spark, tmp_path):
    session = spark.newSession()
    table = Table(session, str(tmp_path))
    table.replace(session.range(2).toDF("label"), counted=True)
    training_df = table.read().withColumn("features", array_to_vector(array("label")))

    scored_df = LogisticRegression(maxIter=1).fit(training_df).transform(training_df)

    assert len(scored_df.collect()) == table.known_row_count() == 2
