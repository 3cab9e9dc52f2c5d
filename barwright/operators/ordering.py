"""Scalable row numbers, running totals and window functions for large or skewed data.

Spark processes each window partition in a single task, which does not scale to a global window or
a heavily skewed key. These operators instead range-partition the rows into evenly sized *blocks*,
compute within each block, and carry a small amount of state across block boundaries.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    product,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from barwright.workspace import materialize, shuffle_partitions

SortOrder = Sequence[Column | str]

_BLOCK, _POSITION = "_block", "_position"
# ``monotonically_increasing_id`` starts each partition at its partition ID times this value.
_POSITIONS_PER_BLOCK = 2**33


class CumulativeAggregate(NamedTuple):
    """A per-block aggregate, a function to combine partial results, and an initial value."""

    aggregate: Callable[[Column], Column]
    combine: Callable
    start: float | None


SUM = CumulativeAggregate(F.sum, operator.add, 0)
PRODUCT = CumulativeAggregate(product, operator.mul, 1.0)
LEAST = CumulativeAggregate(F.min, least, None)
GREATEST = CumulativeAggregate(F.max, greatest, None)


def _with_block_position(rows: DataFrame) -> DataFrame:
    position_cols = {
        _BLOCK: spark_partition_id(),
        _POSITION: monotonically_increasing_id(),
    }
    return rows.withColumns(position_cols)


def _sort_into_blocks(rows: DataFrame, order_by: SortOrder) -> DataFrame:
    """Sort ``rows`` and add a block ID and a monotonically increasing position.

    Range boundaries can change between evaluations, so the result is materialized.
    """
    return materialize(
        _with_block_position(
            rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
        )
    )


def _repartition_by_block(blocks: DataFrame) -> DataFrame:
    """Put each block in its own partition for windowing, avoiding hash partitioning collisions."""
    return blocks.repartitionById(shuffle_partitions(blocks.sparkSession), _BLOCK)


def _lookup_by_block(values: Mapping[int, float]) -> Column:
    lookup = [values.get(block, 0) for block in range(max(values, default=0) + 1)]
    return lit(lookup)[col(_BLOCK)]


def top_k_per_group(
    rows: DataFrame, group_cols: Sequence[str], order_by: SortOrder, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based row number in ``place``.

    Spark limits each group to ``k`` rows per task before the shuffle, so large groups are safe.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(col("place") <= k)


def with_global_row_number(
    rows: DataFrame, order_by: SortOrder, output_col: str = "place", first: int = 1
) -> DataFrame:
    """Add a consecutive global row number. Only one summary row per block is collected."""
    blocks = _sort_into_blocks(rows, order_by)
    block_stats = blocks.groupBy(_BLOCK).agg(F.min(_POSITION), count("*")).collect()
    offsets, next_row_number = {}, first
    for block, first_position, size in sorted(block_stats):
        offsets[block] = next_row_number - first_position
        next_row_number += size
    return blocks.withColumn(
        output_col, col(_POSITION) + _lookup_by_block(offsets)
    ).drop(_BLOCK, _POSITION)


def with_running_totals(
    rows: DataFrame,
    order_by: SortOrder,
    values: Mapping[str, Column],
    agg: CumulativeAggregate = SUM,
    inclusive: bool = True,
) -> DataFrame:
    """Add a running total for each of ``values``, including the current row if ``inclusive``.

    Nulls are ignored. Only one total per block and value is collected to the driver.
    """
    blocks = _sort_into_blocks(rows, order_by)
    initial = lit(agg.start)
    total_exprs = [
        coalesce(agg.aggregate(value), initial).alias(name)
        for name, value in values.items()
    ]
    block_totals = sorted(blocks.groupBy(_BLOCK).agg(*total_exprs).collect())
    running_window = (
        Window.partitionBy(_BLOCK)
        .orderBy(_POSITION)
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
    running_totals = {}
    for name, value in values.items():
        prefix_totals = accumulate(
            (row[name] for row in block_totals), agg.combine, initial=agg.start
        )
        prefix_by_block = dict(
            zip((row[_BLOCK] for row in block_totals), prefix_totals)
        )
        local_total = coalesce(agg.aggregate(value).over(running_window), initial)
        running_totals[name] = agg.combine(
            _lookup_by_block(prefix_by_block), local_total
        )
    return blocks.withColumns(running_totals).drop(_BLOCK, _POSITION)


def with_preceding_aggregates(
    rows: DataFrame,
    key_cols: Sequence[str],
    order_by: SortOrder,
    values: Mapping[str, Column],
    agg: CumulativeAggregate,
) -> DataFrame:
    """Aggregate ``values`` over each key's preceding rows. Keys may be skewed but not null."""
    blocks = _sort_into_blocks(rows, [*key_cols, *order_by])
    frame_bounds = (Window.unboundedPreceding, -1)
    preceding_blocks = (
        Window.partitionBy(*key_cols).orderBy(_BLOCK).rowsBetween(*frame_bounds)
    )
    preceding_rows = (
        Window.partitionBy(*key_cols, _BLOCK)
        .orderBy(_POSITION)
        .rowsBetween(*frame_bounds)
    )
    totals = struct(
        *(agg.aggregate(name).over(preceding_blocks).alias(name) for name in values)
    )
    # Only a block's first key can start in an earlier block, so this has at most one row per block.
    prefix_totals = (
        blocks.groupBy(*key_cols, _BLOCK)
        .agg(*(agg.aggregate(value).alias(name) for name, value in values.items()))
        .withColumn("_carried", when(count("*").over(preceding_blocks) > 0, totals))
        .filter(col("_carried").isNotNull())
        .select(*key_cols, _BLOCK, "_carried")
    )

    def combine_partials(name: str) -> Column:
        partials = col("_carried")[name], agg.aggregate(values[name]).over(
            preceding_rows
        )
        return agg.combine(
            *(coalesce(part, lit(agg.start)) for part in partials)
        ).alias(name)

    joined = _repartition_by_block(blocks).join(
        broadcast(prefix_totals), [*key_cols, _BLOCK], "left"
    )
    return joined.select(*rows.columns, *map(combine_partials, values))


def with_running_min(
    rows: DataFrame,
    key_cols: Sequence[str],
    order_by: SortOrder,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the running minimum of ``value_col`` per key. Keys may be skewed but not null."""
    with_prior_min = with_preceding_aggregates(
        rows, key_cols, order_by, {output_col: col(value_col)}, LEAST
    )
    return with_prior_min.withColumn(output_col, least(output_col, value_col))


def with_lookback(
    rows: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    depth: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add window columns that look back at most ``depth`` rows. Safe for skewed keys.

    The last ``depth`` rows of each block are replicated to later blocks, and the copies are dropped
    after windowing. Every block with a successor contains at least its boundary row, so replicating
    to the next ``depth`` blocks is always enough. Sorting each block in descending order puts the
    overlap rows first, so blocks are read only once and need not be materialized.
    """
    block = col(_BLOCK)
    sort_cols = [*key_cols, *order_by]
    offset_from_end = col(_POSITION) - block.cast("bigint") * _POSITIONS_PER_BLOCK
    target_blocks = when(offset_from_end < depth, sequence(block, block + depth))
    return (
        rows.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*map(desc, sort_cols))
        .transform(_with_block_position)
        .withColumn("_home", block)
        .withColumn(_BLOCK, explode(target_blocks.otherwise(array(block))))
        .transform(_repartition_by_block)
        .withColumns(
            dict(
                build_columns(Window.partitionBy(*key_cols, _BLOCK).orderBy(*order_by))
            )
        )
        .filter(col("_home") == block)
        .drop(_BLOCK, _POSITION, "_home")
    )
