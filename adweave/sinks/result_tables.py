"""The six result tables of the main job."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc,
    col,
    count,
    count_if,
    desc,
    lit,
    zeroifnull,
)

from adweave.feeds import Feeds
from adweave.operators import metrics
from adweave.operators.matching import join_feeds
from adweave.operators.request_grid import RequestSaltGrid
from adweave.sinks.scratch import materialize
from adweave.sinks.tables import Table, output_table

# Storage layout options by table name.
RESULT_TABLES = {
    "avg_spent": {"partition_by": "avg_spent_threshold", "gather": False},
    "user_profile": {"partition_by": "user_age"},
    "funnel": {},
    "campaign_ctr": {},
    "website_conversion_rate": {"partition_by": "website"},
    "user_performance": {},
}


def result_table(spark: SparkSession, out_dir: str | None, name: str) -> Table:
    """Return the result table ``name`` under ``out_dir``, or a new scratch directory if None."""
    return output_table(spark, out_dir, name, **RESULT_TABLES[name])


def result_tables(
    spark: SparkSession, out_dir: str, paths: Mapping[str, str] | None = None
) -> dict[str, Table]:
    """Return the result tables by name, located in ``out_dir`` unless overridden by ``paths``."""
    paths = paths or {}
    if unknown_tables := sorted(set(paths) - set(RESULT_TABLES)):
        raise ValueError(f"unknown result tables: {unknown_tables}")
    return {
        name: Table(spark, paths.get(name, f"{out_dir}/{name}"), **layout)
        for name, layout in RESULT_TABLES.items()
    }


def spend_sort_order() -> list[Column]:
    """Return the ``avg_spent`` sort order. Tiebreakers spread a frequent mean across tasks."""
    return [desc("avg_spent"), asc("window_start"), asc("user_id")]


def build_results(
    cleaned: Feeds, grid: RequestSaltGrid | None = None
) -> dict[str, DataFrame]:
    """Build the six result DataFrames, keyed by table name, materializing the shared join once."""
    joined = materialize(join_feeds(cleaned, grid=grid).select(*metrics.JOINED_COLUMNS))
    return {
        "avg_spent": metrics.avg_spent(cleaned.bids),
        **metrics.build_joined_results(joined),
    }


def control_total(name: str) -> Column:
    """Return the aggregate expression used to reconcile the result table ``name`` between runs.

    It counts 'high' rows in ``avg_spent``, non-null ages in ``user_profile``, and conversions in
    the four windowed tables, whose totals must therefore match.
    """
    overrides = {
        "avg_spent": count_if(col("avg_spent_threshold") == "high"),
        "user_profile": count("user_age"),
        "funnel": F.sum(array_size("conversion_type_list")),
    }
    return zeroifnull(overrides.get(name, F.sum("conversions")))


def compute_control_totals(
    tables: Mapping[str, Table],
    total_of: Callable[[str], Column] | None = control_total,
) -> DataFrame:
    """Compute ``row_count`` and ``control_total`` for each table from its stored data.

    If ``total_of`` is None, return only row counts and skip scanning tables with a known count.
    """

    def summarize_table(name: str) -> DataFrame:
        table = tables[name]
        name_col = lit(name).alias("table_name")
        if total_of is None and (row_count := table.known_row_count()) is not None:
            single_row_df = table.spark.range(1, numPartitions=1)
            return single_row_df.select(
                name_col, lit(row_count).cast("bigint").alias("row_count")
            )
        total_exprs = [total_of(name).alias("control_total")] if total_of else []
        return table.read().agg(name_col, count("*").alias("row_count"), *total_exprs)

    return reduce(DataFrame.unionByName, map(summarize_table, tables))
