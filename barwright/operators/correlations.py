"""Pairwise correlations between tickers on the same watchlist, and the resulting co-movement groups.

Short watchlists overlap heavily, so their pairs are deduplicated using ticker symbols alone and
each is correlated once, in batches of thousands. Long watchlists are partitioned into tiles, where
a few matrix products yield all correlations. In both cases, returns are shuffled once per ticker
per batch or tile rather than once per pair.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    pmod,
    posexplode,
    sort_array,
    xxhash64,
)

from barwright.operators.components import component_roots
from barwright.operators.joins import join_lookup
from barwright.operators.tiles import TILE_KEY, replicate_to_tiles
from barwright.operators.vectors import (
    MIN_DAYS,
    get_clipped_returns,
    iter_dense_chunks,
    pack_returns,
)
from barwright.operators.watchlists import get_distinct_members, filter_to_watchlists
from barwright.schema import BAR_KEY
from barwright.workspace import materialize

_BLOCK_SIZE = 512
_PAIRS_PER_BATCH = 2048
_ENDS = ("ticker_a", "ticker_b")
_BATCH = ("batch_a", "batch_b")
_PAIR_SCHEMA = "ticker_a string, ticker_b string"
# A variance this small relative to its sum of squares indicates catastrophic cancellation.
_CANCELLATION_TOLERANCE = 1e-6


def list_correlations(
    returns: DataFrame,
    watchlists: DataFrame,
    min_days: int = MIN_DAYS,
    block_size: int = _BLOCK_SIZE,
) -> DataFrame:
    """Correlate each ticker pair that shares a watchlist and at least ``min_days`` return dates."""
    watchlist_returns = filter_to_watchlists(
        returns.select(*BAR_KEY, "daily_return"), watchlists
    )
    schema = f"{_PAIR_SCHEMA}, lists bigint, days bigint, correlation double"
    return (
        _map_watchlist_pairs(
            watchlist_returns, watchlists, min_days, block_size, _pair_rows, schema
        )
        .groupBy("ticker_a", "ticker_b")
        .agg(
            F.sum("lists").alias("lists"),
            F.min("days").alias("days"),
            F.min("correlation").alias("correlation"),
        )
    )


def comovement_groups(
    series: DataFrame,
    watchlists: DataFrame,
    threshold: float = 0.5,
    block_size: int = _BLOCK_SIZE,
) -> DataFrame:
    """Group watchlist tickers into connected components of the correlation graph.

    An edge connects two tickers that share a watchlist and have a correlation of at least
    ``threshold``. Each batch or tile computes its components locally, so it emits at most one edge
    per ticker.
    """
    watchlist_bars = materialize(
        filter_to_watchlists(
            series.select(*BAR_KEY, "open_price", "close_price"), watchlists
        )
    )
    returns = get_clipped_returns(watchlist_bars)
    build_edges = partial(_correlation_edges, threshold)
    edges = _map_watchlist_pairs(
        returns, watchlists, MIN_DAYS, block_size, build_edges, _PAIR_SCHEMA
    )
    roots = component_roots(edges, "ticker_a", "ticker_b")
    ticker_groups = materialize(
        watchlist_bars.select("ticker")
        .distinct()
        .join(roots.withColumnRenamed("node", "ticker"), "ticker", "left")
        .select("ticker", coalesce("root", "ticker").alias("group_ticker"))
    )
    group_sizes = ticker_groups.groupBy("group_ticker").agg(
        count("*").alias("group_size")
    )
    return join_lookup(ticker_groups, group_sizes, ["group_ticker"]).select(
        *ticker_groups.columns, "group_size"
    )


def _map_watchlist_pairs(
    returns: DataFrame,
    watchlists: DataFrame,
    min_days: int,
    block_size: int,
    build_output: Callable[..., pa.Table],
    schema: str,
) -> DataFrame:
    """Correlate the pairs in each batch or tile and apply ``build_output`` to the results.

    ``build_output`` takes the same arguments as :func:`_pair_rows`.
    """
    vectors = materialize(pack_returns(returns, min_days))
    members = get_distinct_members(watchlists)
    size_flags = members.groupBy("list_id").agg(
        (count("*") > block_size).alias("is_long")
    )
    members = join_lookup(members, size_flags.where("is_long"), ["list_id"], "left")

    def process_batch(pairs: pa.Table, tickers: pa.Table) -> pa.Table:
        a, b = (
            pc.index_in(pairs[ticker_col], tickers["ticker"]).to_numpy()
            for ticker_col in _ENDS
        )
        days, *moments = _pair_moments(tickers, a, b)
        a, b, days, list_counts, *moments = (
            values[days >= min_days]
            for values in (a, b, days, pairs["lists"].to_numpy(), *moments)
        )
        return build_output(
            tickers, a, b, list_counts, days, _pearson(tickers, a, b, days, *moments)
        )

    def process_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("ticker")
        a, b, days, correlations = _correlate_tile(tile, min_days)
        return build_output(tile, a, b, np.ones_like(a), days, correlations)

    short_list_members = join_lookup(
        members.where("is_long IS NULL"), vectors.select("ticker"), ["ticker"]
    )
    pairs = _batched_pairs(short_list_members)
    batch_tickers = pairs.select(
        *_BATCH, explode(array(*_ENDS)).alias("ticker")
    ).distinct()
    batch_tickers = materialize(batch_tickers).join(vectors, "ticker")
    batches = pairs.groupBy(*_BATCH).cogroup(batch_tickers.groupBy(*_BATCH))
    tiles = replicate_to_tiles(members.where("is_long"), ["list_id"], block_size).join(
        vectors, "ticker"
    )
    return batches.applyInArrow(process_batch, schema).union(
        tiles.groupBy("list_id", *TILE_KEY).applyInArrow(process_tile, schema)
    )


def _batched_pairs(members: DataFrame) -> DataFrame:
    """Return distinct pairs from short watchlists with their ``lists`` count, hashed into even batches."""
    pairs = materialize(
        members.groupBy("list_id")
        .agg(sort_array(collect_list("ticker")).alias("tickers"))
        .select("tickers", posexplode("tickers").alias("earlier", "ticker_b"))
        .withColumn("ticker_a", explode(F.slice("tickers", 1, col("earlier"))))
        .groupBy(*_ENDS)
        .agg(count("*").alias("lists"))
    )
    num_buckets = math.isqrt(pairs.count() // _PAIRS_PER_BATCH) + 1
    return pairs.withColumns(
        {
            batch_col: pmod(xxhash64(ticker_col), num_buckets)
            for batch_col, ticker_col in zip(_BATCH, _ENDS)
        }
    )


def _pair_rows(tickers: pa.Table, *pairs: np.ndarray) -> pa.Table:
    """Build one output row per ticker pair.

    ``pairs`` holds five parallel arrays: two of row indices into ``tickers``, then the watchlist
    counts, overlapping day counts and correlations (NaN where undefined).
    """
    a, b, list_counts, days, correlations = pairs
    metrics = {
        "days": days.astype(np.int64),
        "correlation": pa.array(correlations, from_pandas=True),
    }
    return pa.table(
        {**_ticker_pair_columns(tickers, a, b), "lists": list_counts, **metrics}
    )


def _correlation_edges(
    threshold: float, tickers: pa.Table, *pairs: np.ndarray
) -> pa.Table:
    a, b, *_, correlations = pairs
    roots = _local_roots(
        tickers.num_rows, a[correlations >= threshold], b[correlations >= threshold]
    )
    non_root_indices = np.flatnonzero(roots != np.arange(tickers.num_rows))
    return pa.table(
        _ticker_pair_columns(tickers, non_root_indices, roots[non_root_indices])
    )


def _ticker_pair_columns(
    tile: pa.Table, a: np.ndarray, b: np.ndarray
) -> dict[str, pa.ChunkedArray]:
    return {"ticker_a": tile["ticker"].take(a), "ticker_b": tile["ticker"].take(b)}


def _correlate_tile(tile: pa.Table, min_days: int) -> tuple[np.ndarray, ...]:
    """Correlate the tile's pairs that have at least ``min_days`` overlapping days.

    Return both row index arrays, the day counts and the correlations (NaN where undefined).
    """
    # Entry [i, j] of each matrix aggregates over the days that tickers i and j have in common.
    overlap_days, sums, sum_squares, sum_products = np.zeros(
        (4, tile.num_rows, tile.num_rows)
    )
    for _, chunk in iter_dense_chunks(tile, absent=np.nan):
        present = np.isfinite(chunk).astype(float)
        values = np.nan_to_num(chunk)
        overlap_days += present @ present.T
        sums += values @ present.T
        sum_squares += values**2 @ present.T
        sum_products += values @ values.T

    pair_mask = np.triu(overlap_days >= min_days, 1)
    if tile["low_block"][0] != tile["high_block"][0]:
        block = tile["block"].to_numpy()
        pair_mask &= block[:, None] != block
    a, b = np.nonzero(pair_mask)

    moments = (
        sums[a, b],
        sums[b, a],
        sum_squares[a, b],
        sum_squares[b, a],
        sum_products[a, b],
    )
    return a, b, overlap_days[a, b], _pearson(tile, a, b, overlap_days[a, b], *moments)


def _pair_moments(tickers: pa.Table, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the overlapping day counts and :func:`_pearson` ``moments`` for rows ``a`` and ``b``."""
    moments = np.zeros((6, len(a)))
    for _, chunk in iter_dense_chunks(tickers, absent=np.nan):
        present = np.isfinite(chunk)
        values = np.nan_to_num(chunk)
        overlap_mask = present[a] & present[b]
        x, y = values[a] * overlap_mask, values[b] * overlap_mask
        moments += [
            terms.sum(axis=1) for terms in (overlap_mask, x, y, x * x, y * y, x * y)
        ]
    return moments


def _pearson(
    tickers: pa.Table,
    a: np.ndarray,
    b: np.ndarray,
    days: np.ndarray,
    *moments: np.ndarray,
) -> np.ndarray:
    """Compute Pearson correlations from each pair's sums, sums of squares and sum of products."""
    sum_a, sum_b, sum_sq_a, sum_sq_b, sum_products = moments
    centered_sum_sq_a = sum_sq_a - sum_a**2 / days
    centered_sum_sq_b = sum_sq_b - sum_b**2 / days
    with np.errstate(invalid="ignore", divide="ignore"):
        correlations = (sum_products - sum_a * sum_b / days) / np.sqrt(
            centered_sum_sq_a * centered_sum_sq_b
        )
    is_unstable = (centered_sum_sq_a < _CANCELLATION_TOLERANCE * sum_sq_a) | (
        centered_sum_sq_b < _CANCELLATION_TOLERANCE * sum_sq_b
    )
    for pair_idx in np.flatnonzero(is_unstable):
        correlations[pair_idx] = _correlate_pair_stable(
            tickers.take([a[pair_idx], b[pair_idx]])
        )
    return np.clip(correlations, -1, 1)


def _correlate_pair_stable(ticker_pair: pa.Table) -> float:
    """Correlate one pair using a slower, numerically stable method.

    This is the fallback for returns that are constant or nearly constant on the overlapping days.
    """
    returns = np.hstack(
        [chunk for _, chunk in iter_dense_chunks(ticker_pair, absent=np.nan)]
    )
    returns = returns[:, np.isfinite(returns).all(axis=0)]
    return np.corrcoef(returns)[0, 1] if np.ptp(returns, axis=1).all() else np.nan


def _local_roots(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the lowest index in each node's connected component, given edges between ``a`` and ``b``."""
    roots = np.arange(num_nodes)
    while (roots[a] != roots[b]).any():
        np.minimum.at(roots, np.concatenate([a, b]), roots[np.concatenate([b, a])])
        roots = roots[roots]
    return roots
