import os

import pytest

from adweave.feeds import FEEDS
from adweave.session import configure, session_builder
from tests import awkward
from tests.build import serialize_rows, write_archives, write_feeds


@pytest.fixture(scope="session")
def spark():
    session = (
        session_builder("adweave-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return configure(session)


@pytest.fixture(autouse=True)
def no_stream_is_left_running(spark):
    yield
    assert not spark.streams.active


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.01 and sf0.1", pytrace=False
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root):
    """Path to a dataset with two weeks of synthetic traffic."""
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def large_sample_dir(data_root):
    """Path to a synthetic traffic dataset large enough to evaluate recommendations."""
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_feeds(data_dir, *awkward.generate_feed_rows())
    return write_archives(data_dir, *awkward.generate_file_contents())


@pytest.fixture(scope="session")
def unset_clocks_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("unset")
    feed_rows = awkward.make_epoch_timestamp_rows()
    write_feeds(data_dir, *feed_rows)
    return write_archives(
        data_dir,
        *[[serialize_rows(feed, rows)] for feed, rows in zip(FEEDS, feed_rows)],
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    write_feeds(data_dir)
    return write_archives(data_dir)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)
