"""Tiling for all-pairs ticker comparisons, so that a large group is not processed by one task.

A large group is hash-partitioned into blocks by ticker. A *tile* is a pair of blocks, or a single
block, and each pair of the group's tickers is compared in exactly one tile: the one formed by
their blocks. A small group is a single tile.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from barwright.operators.joins import join_lookup

TILE_KEY = ("low_block", "high_block")


def replicate_to_tiles(
    members: DataFrame, group_cols: Sequence[str], block_size: int
) -> DataFrame:
    """Hash rows into blocks of about ``block_size`` and replicate each to its block's tiles."""
    blocks_needed = ceil(count("*") / block_size).alias("blocks")
    large_groups = (
        members.groupBy(*group_cols).agg(blocks_needed).filter(col("blocks") > 1)
    )
    num_blocks = coalesce("blocks", lit(1))
    return (
        join_lookup(members, large_groups, group_cols, "left")
        .withColumn("block", pmod(xxhash64("ticker"), num_blocks))
        .withColumn("partner", explode(sequence(lit(0), num_blocks - 1)))
        .withColumn("low_block", least("block", "partner"))
        .withColumn("high_block", greatest("block", "partner"))
        .drop("blocks", "partner")
    )
