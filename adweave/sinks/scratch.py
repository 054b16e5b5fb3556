"""Scratch directories that are shared by all executors and survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from adweave.session import is_local
from adweave.sinks.folders import Location

_scope: ContextVar[str | None] = ContextVar("working_copies", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="adweave-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """An unused path below ``spark.checkpoint.dir``."""
    parent = _scope.get() or _get_scratch_root(spark)
    return f"{parent.rstrip('/')}/adweave-{uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a shared scratch directory and delete it when the ``with`` block exits."""
    scratch_dir = Location(spark, new_scratch_path(spark)).make_folder()
    try:
        yield str(scratch_dir)
    finally:
        scratch_dir.remove()


@contextmanager
def working_copies(spark: SparkSession) -> Iterator[str]:
    """Delete all scratch directories created within a ``with`` block when it exits.

    Query results are read from these directories, so write or collect them inside the block.
    Scratch directories of other threads that share the session are unaffected.
    """
    with scratch_folder(spark) as scratch_dir:
        token = _scope.set(scratch_dir)
        try:
            yield scratch_dir
        finally:
            _scope.reset(token)


def materialize(df: DataFrame, scratch_dir: str | None = None) -> DataFrame:
    """Write ``df`` to shared storage as Parquet and return a DataFrame that reads it back.

    Unlike a cache, the copy survives executor loss, is scanned with Parquet column pruning, and
    gives the planner a known size.
    """
    spark = df.sparkSession
    path = f"{scratch_dir}/{uuid4().hex}" if scratch_dir else new_scratch_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
