"""Tests that operators for skewed keys and global ordering are exact and distribute the work."""

import itertools
import operator
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, lit, nullif, spark_partition_id

from barwright.operators import ordering
from barwright.operators.components import component_roots
from barwright.operators.correlations import comovement_groups, list_correlations
from barwright.operators.joins import join_lookup
from barwright.operators.returns import get_non_null_returns
from barwright.operators.tiles import TILE_KEY, replicate_to_tiles
from barwright.plans.indicators import exponential_averages
from barwright.plans.watchlists import COMOVEMENT_GROUPS_SQL, WATCHLIST_CORRELATIONS_SQL
from barwright.sources.tables import read_series, read_watchlists
from barwright.workspace import small_table
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    day,
    get_physical_plan,
    rows_of,
)


def make_skewed_df(spark, num_rows: int):
    """Build a DataFrame with pseudorandom values where about half the rows have key 0."""
    return spark.range(num_rows).selectExpr(
        "id",
        "if(id % 2 = 0, 0, id % 37) AS key",
        "nullif(pmod(xxhash64(id), 50), 7) AS value",
    )


def test_global_row_numbers_are_consecutive_across_blocks(spark, as_if_large):
    numbered_df = ordering.with_global_row_number(
        make_skewed_df(spark, 500), [desc("key"), "id"]
    )
    sorted_rows = sorted(
        rows_of(numbered_df, "key", "id", "place"), key=lambda row: (-row[0], row[1])
    )
    assert [row_number for _, _, row_number in sorted_rows] == list(range(1, 501))


@pytest.mark.parametrize("inclusive", [True, False])
def test_running_sums_accumulate_across_blocks(spark, as_if_large, inclusive):
    totals = ordering.with_running_totals(
        make_skewed_df(spark, 300), ["id"], {"total": col("value")}, inclusive=inclusive
    )
    _, values, actual = zip(*sorted(rows_of(totals, "id", "value", "total")))
    expected = list(itertools.accumulate((value or 0 for value in values), initial=0))
    assert list(actual) == (expected[1:] if inclusive else expected[:-1])


def test_running_products_handle_nulls_negatives_and_zero(spark, as_if_large):
    factors = [None, 2.0, -0.5, None, 3.0, -1.0, 4.0, 0.25, 0.0, 5.0]
    df = small_table(spark, enumerate(factors), "id int, factor double")
    product_columns = {"level": col("factor")}
    products = ordering.with_running_totals(
        df, ["id"], product_columns, ordering.PRODUCT
    )
    expected = itertools.accumulate(
        (1.0 if f is None else f for f in factors), operator.mul
    )
    assert_rows_equal(products.select("id", "level"), list(enumerate(expected)))


@pytest.mark.parametrize(
    "size", [24, 2000], ids=["blocks shorter than the window", "long blocks"]
)
def test_blockwise_windows_match_native_windows(spark, as_if_large, size):
    def build_columns(window):
        return {
            "back": lag("value", 10).over(window),
            "recent": F.sum("value").over(window.rowsBetween(-10, -1)),
        }

    df = make_skewed_df(spark, size)
    native_window = Window.partitionBy("key").orderBy("id")
    lookback_df = ordering.with_lookback(df, ["key"], ["id"], 10, build_columns)
    assert_rows_equal(
        lookback_df, rows_of(df.withColumns(build_columns(native_window)))
    )
    running_min_df = ordering.with_running_min(df, ["key"], ["id"], "value", "least")
    assert_rows_equal(
        running_min_df,
        rows_of(df.withColumn("least", F.min("value").over(native_window))),
    )


def max_hot_key_share(df) -> float:
    sizes = rows_of(df.filter("key = 0").groupBy(spark_partition_id()).count(), "count")
    return max(sizes)[0] / sum(size for (size,) in sizes)


def test_lookback_splits_hot_key_across_partitions(spark, as_if_large, configure):
    configure("spark.sql.shuffle.partitions", "24")
    df = ordering.with_lookback(
        make_skewed_df(spark, 20_000),
        ["key"],
        ["id"],
        1,
        lambda w: {"back": lag("id").over(w)},
    )
    assert max_hot_key_share(df.filter("back IS NOT NULL")) < 0.4


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    df = make_skewed_df(spark, 1000).withColumn("key", nullif("key", lit(3)))
    lookup = small_table(
        spark, [(0, "a"), (0, "b"), (1, "c"), (None, "d")], "key long, tag string"
    )
    assert_rows_equal(
        join_lookup(df, lookup, ["key"], how), rows_of(df.join(lookup, "key", how))
    )


def test_lookup_is_broadcast_only_below_size_threshold(spark, as_if_large, configure):
    configure("spark.sql.shuffle.partitions", "24")
    configure("spark.sql.autoBroadcastJoinThreshold", "20KB")
    df = make_skewed_df(spark, 20_000)

    def build_join(width: int):
        lookup = spark.range(37).selectExpr(
            "id AS key", f"array(repeat('x', {width})) AS notes"
        )
        return join_lookup(df, lookup, ["key"])

    assert "SortMergeJoin" not in get_physical_plan(build_join(10))
    assert "SortMergeJoin" in get_physical_plan(build_join(1000))
    assert max_hot_key_share(build_join(1000)) < 0.4


def test_tile_size_is_bounded_for_large_groups(spark):
    members = make_skewed_df(spark, 2000).selectExpr("key", "string(id) AS ticker")
    sizes = (
        replicate_to_tiles(members, ["key"], block_size=50)
        .groupBy("key", *TILE_KEY)
        .count()
    )
    assert sizes.agg(F.max("count")).first()[0] < 150


def test_tiled_correlations_include_each_pair_once(spark, awkward):
    returns = get_non_null_returns(read_series(spark, awkward))
    pairs = list_correlations(returns, read_watchlists(spark, awkward), block_size=2)
    assert_matches_sql(pairs, awkward, WATCHLIST_CORRELATIONS_SQL)


def test_comovement_groups_span_tiles(spark, awkward):
    series = read_series(spark, awkward)
    watchlists = read_watchlists(spark, awkward)
    groups = comovement_groups(series, watchlists, block_size=2)
    assert_matches_sql(groups, awkward, COMOVEMENT_GROUPS_SQL)


def test_correlations_handle_near_zero_variance_on_overlapping_dates(spark):
    jitter = [1e-4 * (i % 3) for i in range(70)]
    returns = {
        "BARELY": [5000 + delta for delta in jitter],
        "LATER": [0.3] * 70 + [9.0],
        "PLAIN": [-delta for delta in jitter],
    }
    rows = [
        (ticker, day(i), r) for ticker in returns for i, r in enumerate(returns[ticker])
    ]
    df = small_table(spark, rows, "ticker string, trade_date date, daily_return double")
    pairs = list_correlations(df, df.select(lit(1).alias("list_id"), "ticker"))
    expected = [
        ("BARELY", "LATER", None),
        ("BARELY", "PLAIN", -1),
        ("LATER", "PLAIN", None),
    ]
    assert_rows_equal(pairs.select("ticker_a", "ticker_b", "correlation"), expected)


def test_connected_components_handle_long_chains(spark):
    nodes = random.Random(5).sample(range(1000), 70)
    chain = nodes[:40]
    star = nodes[40:60]
    ring = nodes[60:]
    edges = [
        *itertools.pairwise(chain),
        *((star[0], node) for node in star),
        *itertools.pairwise(ring * 2),
    ]
    roots = component_roots(small_table(spark, edges, "a int, b int"), "a", "b")
    expected = [
        (node, min(component))
        for component in (chain, star, ring)
        for node in component
    ]
    assert_rows_equal(roots, [(node, root) for node, root in expected if node != root])


def test_ema_state_is_preserved_across_batches(spark, awkward, as_if_large):
    expected = []
    for ticker, bars in (
        brute_force.series(awkward).dropna(subset="close_price").groupby("ticker")
    ):
        fast = slow = bars["close_price"].iloc[0]
        for trade_date, close in zip(bars["trade_date"], bars["close_price"]):
            fast = fast + 2 / 11 * (close - fast)
            slow = slow + 2 / 51 * (close - slow)
            expected.append((ticker, trade_date, close, fast, slow))
    assert_rows_equal(exponential_averages(spark, awkward), expected)
