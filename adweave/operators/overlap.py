"""User overlap between items, computed as a distributed sparse matrix product."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_union,
    col,
    count,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)

# Approximate number of items along each side of the output block that one task holds.
ITEMS_PER_BLOCK = 1_024

_ROWS_PER_TASK = 1_000_000


def compute_weighted_overlap(
    entries: DataFrame, block_size: int = ITEMS_PER_BLOCK
) -> DataFrame:
    """For each item pair (a, b), sum a's ``left`` weight times b's ``right`` weight over users.

    A self-join would produce n * n rows for a user with n items. Instead, users are sharded
    across tasks, and each task multiplies its users' weight matrices and emits only the sums.
    Items are split into blocks (the ``tile`` column) to bound task memory for any item count.
    Ids stay in Arrow buffers, since Python strings would take several times the memory.

    Args:
        entries: ``user``, ``item``, ``left`` and ``right``, one row per user and item. It is
            read twice.

    Returns:
        ``left_item``, ``right_item`` and ``weight`` for pairs with a nonzero weight.
    """
    row_count, item_count = entries.agg(
        count("*"), approx_count_distinct("item")
    ).first()
    num_blocks = 1 + item_count // block_size
    parallelism = entries.sparkSession.sparkContext.defaultParallelism
    num_shards = max(1 + row_count // _ROWS_PER_TASK, parallelism // num_blocks**2)

    def multiply_blocks(key, table):
        import numpy as np
        import pyarrow as pa

        def encode_column(column):
            return table[column].dictionary_encode("encode").combine_chunks()

        users = encode_column("user").indices.to_numpy()
        items = encode_column("item")

        def extract_block(weight_col, block_id):
            """Return the block's item ids and each entry's user, local item index and weight."""
            weights = table[weight_col].to_numpy()
            mask = (table["tile"].to_numpy() == block_id.as_py()) & (weights != 0)
            codes = items.indices.to_numpy()[mask]
            is_used = np.bincount(codes, minlength=len(items.dictionary)) > 0
            local_idx = is_used.cumsum(dtype=np.int32) - 1
            return (
                items.dictionary.filter(is_used),
                users[mask],
                local_idx[codes],
                weights[mask],
            )

        left_ids, left_users, left_items, left_weights = extract_block("left", key[1])
        right_ids, right_users, right_items, right_weights = extract_block(
            "right", key[2]
        )
        # Sort the right entries so that each user's entries are contiguous.
        order = np.argsort(right_users, kind="stable")
        right_items = right_items[order]
        right_weights = right_weights[order]
        right_counts = np.bincount(right_users, minlength=users.max() + 1)
        ends = right_counts.cumsum()

        sums = np.zeros((len(left_ids), len(right_ids)))
        order = np.argsort(left_items, kind="stable")
        for item, left_idx in enumerate(
            np.split(order, np.bincount(left_items).cumsum())[:-1]
        ):
            counts = right_counts[left_users[left_idx]]
            right_idx = np.repeat(
                ends[left_users[left_idx]] - counts.cumsum(), counts
            ) + np.arange(counts.sum())
            products = (
                np.repeat(left_weights[left_idx], counts) * right_weights[right_idx]
            )
            sums[item] = np.bincount(right_items[right_idx], products, len(right_ids))
        row_idx, col_idx = sums.nonzero()
        columns = [
            left_ids.take(row_idx),
            right_ids.take(col_idx),
            sums[row_idx, col_idx],
        ]
        return pa.table(columns, ["left_item", "right_item", "weight"])

    def make_block_pair(left: Column, right: Column) -> Column:
        return struct(left.alias("left_tile"), right.alias("right_tile"))

    block = col("tile")
    all_blocks = sequence(lit(0), lit(num_blocks - 1))
    block_pairs = array_union(
        transform(all_blocks, lambda other: make_block_pair(block, other)),
        transform(all_blocks, lambda other: make_block_pair(other, block)),
    )
    return (
        entries.withColumn("tile", pmod(F.hash("item"), lit(num_blocks)))
        .select(
            "*",
            pmod(xxhash64("user"), lit(num_shards)).alias("shard"),
            inline(block_pairs),
        )
        .groupBy("shard", "left_tile", "right_tile")
        .applyInArrow(
            multiply_blocks, "left_item string, right_item string, weight double"
        )
        .groupBy("left_item", "right_item")
        .agg(F.sum("weight").alias("weight"))
    )
