"""Compute the long-only minimum-variance portfolio of each watchlist.

A ticker's *deviations* are its n demeaned returns divided by sqrt(n - 1), with missing days filled
with 0. Their dot products are the covariances, so a portfolio's volatility is the norm of its
weighted deviations, and a watchlist's full covariance matrix is never needed.

Each task solves a watchlist exactly on a *working set*, initially its least volatile members. Any
remaining members are tested in blocks against the resulting portfolio. Those that would lower its
variance most join the current holdings in the next working set, until none would. An optimum holds
at most one more ticker than there are days, so the number of trading days bounds every working set.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    sqrt,
    stddev_samp,
    struct,
    transform,
    xxhash64,
)

from barwright.operators.joins import join_lookup
from barwright.operators.ordering import top_k_per_group
from barwright.operators.vectors import MIN_DAYS, iter_dense_chunks, pack_returns
from barwright.operators.watchlists import join_member_returns, get_distinct_members
from barwright.workspace import materialize

_BLOCK_SIZE = 256
_MAX_ROUNDS = 100
# The variance found exceeds the minimum by at most 2 * (_RELATIVE_GAP * variance + _ABSOLUTE_GAP).
_RELATIVE_GAP, _ABSOLUTE_GAP = 1e-4, 1e-7
# Keeps the system nonsingular when tickers are perfectly correlated.
_RIDGE = 1e-13

_MEMBER = ["list_id", "ticker"]
_SOLVED = (
    "list_id bigint, members bigint, tickers array<string>, weights array<double>,"
    " daily_volatility double, is_final boolean, days array<int>, returns array<double>"
)


def minimum_variance(
    returns: DataFrame,
    watchlists: DataFrame,
    min_days: int = MIN_DAYS,
    block_size: int = _BLOCK_SIZE,
) -> DataFrame:
    """Return the minimum-variance weight of each list member with at least ``min_days`` returns.

    Each row also has the portfolio's ``daily_volatility`` and the ``equal_weight_volatility``.
    Raises ``ArithmeticError`` if the optimization does not converge.
    """
    vectors = materialize(_pack_deviations(returns, watchlists, min_days))
    ticker_stats = vectors.drop("days", "returns")
    members = materialize(
        join_lookup(get_distinct_members(watchlists), ticker_stats, ["ticker"])
    )
    portfolios = _optimise_portfolios(members, vectors, block_size)

    deviation_norms = (
        join_member_returns(
            members.select(*_MEMBER), vectors.select("ticker", "days", "returns")
        )
        .groupBy("list_id", "trade_date")
        .agg(F.sum("daily_return").alias("deviation"))
        .groupBy("list_id")
        .agg(sqrt(F.sum(col("deviation") ** 2)).alias("length"))
    )
    volatilities = portfolios.join(deviation_norms, "list_id").selectExpr(
        "list_id", "daily_volatility", "length / members AS equal_weight_volatility"
    )
    member_weights = members.join(_explode_holdings(portfolios), _MEMBER, "left")
    return join_lookup(member_weights, volatilities, ["list_id"]).selectExpr(
        *_MEMBER,
        "return_count",
        "coalesce(weight, 0D) AS weight",
        *volatilities.columns[1:],
    )


def _pack_deviations(
    returns: DataFrame, watchlists: DataFrame, min_days: int
) -> DataFrame:
    """Return each watchlist ticker's packed deviations, return count and volatility."""
    aggregations = {
        "mean": avg("daily_return"),
        "volatility": stddev_samp("daily_return"),
    }
    packed = pack_returns(returns, min_days, return_count=count("*"), **aggregations)
    scale = sqrt(col("return_count") - 1)
    return (
        packed.join(watchlists.select("ticker").distinct(), "ticker")
        .withColumn(
            "returns", transform("returns", lambda r: (r - col("mean")) / scale)
        )
        .drop("mean")
    )


def _optimise_portfolios(
    members: DataFrame, vectors: DataFrame, block_size: int
) -> DataFrame:
    """Return one row per watchlist with its optimal portfolio."""
    vectors = vectors.select("ticker", "days", "returns")
    member_counts = members.groupBy("list_id").agg(count("*").alias("members"))
    working_set = top_k_per_group(
        members, ["list_id"], ["volatility", "ticker"], block_size
    ).select(*_MEMBER)
    converged = []
    for _ in range(_MAX_ROUNDS):
        solutions = materialize(
            join_lookup(working_set, vectors, ["ticker"])
            .groupBy("list_id")
            .agg(collect_list(struct(*vectors.columns)).alias("working_set"))
            .join(member_counts, "list_id")
            .mapInArrow(_solve_lists, _SOLVED)
        )
        converged.append(solutions.filter("is_final"))
        pending = solutions.filter("NOT is_final")
        if pending.isEmpty():
            break
        candidates = members.select(*_MEMBER).join(
            _explode_holdings(pending), _MEMBER, "left_anti"
        )
        entering_tickers = materialize(
            _select_entering_tickers(pending, candidates, vectors, block_size)
        )
        converged.append(pending.join(entering_tickers, "list_id", "left_anti"))
        if entering_tickers.isEmpty():
            break
        holdings = _explode_holdings(
            pending.join(entering_tickers, "list_id", "left_semi")
        )
        working_set = holdings.select(*_MEMBER).union(entering_tickers)
    else:
        raise ArithmeticError(
            f"some portfolios still improved after {_MAX_ROUNDS} rounds"
        )
    return reduce(DataFrame.unionByName, converged)


def _explode_holdings(portfolios: DataFrame) -> DataFrame:
    holdings = inline(arrays_zip("tickers", "weights")).alias("ticker", "weight")
    return portfolios.select("list_id", holdings)


def _select_entering_tickers(
    portfolios: DataFrame, candidates: DataFrame, vectors: DataFrame, block_size: int
) -> DataFrame:
    """Select up to ``block_size`` candidates per watchlist that would lower its variance most."""
    block_key = ["list_id", "block"]
    portfolios = portfolios.withColumn("blocks", ceil(col("members") / block_size))
    bucketed = join_lookup(
        candidates, portfolios.select("list_id", "blocks"), ["list_id"]
    )
    bucketed = bucketed.select(
        *_MEMBER, pmod(xxhash64("ticker"), col("blocks")).alias("block")
    )
    replicated = portfolios.withColumn(
        "block", explode(sequence(lit(0), col("blocks") - 1))
    )
    gains = (
        join_lookup(bucketed, vectors, ["ticker"])
        .groupBy(*block_key)
        .cogroup(replicated.select(*block_key, "days", "returns").groupBy(*block_key))
        .applyInArrow(
            _find_improving_tickers, "list_id bigint, ticker string, gain double"
        )
    )
    return top_k_per_group(
        gains, ["list_id"], [desc("gain"), "ticker"], block_size
    ).select(*_MEMBER)


def _find_improving_tickers(block: pa.Table, portfolio: pa.Table) -> pa.Table:
    """Return tickers whose covariance with the portfolio is below its variance, so would lower it."""
    combined = pa.concat_tables(
        [table.select(["days", "returns"]) for table in (portfolio, block)],
        promote_options="permissive",
    )
    deviations = _to_dense(combined)[1]
    variance = deviations[0] @ deviations[0]
    gaps = variance - deviations[1:] @ deviations[0]
    improves = gaps > _RELATIVE_GAP * variance + _ABSOLUTE_GAP
    gains = gaps[improves] / _stable_norms(deviations[1:][improves] - deviations[0])
    return (
        block.select(_MEMBER)
        .filter(pa.array(improves))
        .append_column("gain", pa.array(gains))
    )


def _solve_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            columns = (batch[name] for name in ("list_id", "members", "working_set"))
            yield pa.RecordBatch.from_pylist(
                [_solve_list(*row) for row in zip(*columns)]
            )


def _solve_list(
    list_id: pa.Scalar, members: pa.Scalar, working_set: pa.ListScalar
) -> dict:
    """Return a working set's optimal portfolio, with its deviations if other members may improve it."""
    tickers = pa.RecordBatch.from_struct_array(working_set.values).sort_by("ticker")
    days, deviations = _to_dense(tickers)
    weights = minimum_variance_weights(deviations)
    portfolio = weights @ deviations
    volatility = _stable_norms(portfolio)
    is_final = tickers.num_rows == members.as_py() or bool(
        volatility < _ABSOLUTE_GAP**0.5
    )
    output_slice = slice(0 if is_final else None)
    return {
        "list_id": list_id.as_py(),
        "members": members.as_py(),
        "tickers": tickers["ticker"].filter(weights > 0).to_pylist(),
        "weights": weights[weights > 0],
        "daily_volatility": volatility,
        "is_final": is_final,
        "days": days[output_slice],
        "returns": portfolio[output_slice],
    }


def _to_dense(vectors: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    days, chunks = zip(*iter_dense_chunks(vectors))
    return np.concatenate(days), np.hstack(chunks)


def _stable_norms(vectors: np.ndarray) -> np.ndarray:
    """Compute Euclidean norms along the last axis, even where squaring would overflow."""
    return np.hypot.reduce(vectors, axis=-1)


def minimum_variance_weights(deviations: np.ndarray) -> np.ndarray:
    """Return non-negative weights summing to 1 that minimize the norm of the weighted row sum.

    Non-negative least squares with the sum constraint as an extra equation has the same solution up
    to scale. It is solved with the Lawson-Hanson active-set method on rows scaled to unit norm.
    """
    norms = _stable_norms(deviations)
    if norms.min() == 0:
        return (norms == 0) / np.count_nonzero(norms == 0)
    unit_rows = deviations / norms[:, None]
    inv_norms = norms.min() / norms
    gram = (
        unit_rows @ unit_rows.T
        + np.outer(inv_norms, inv_norms)
        + _RIDGE * np.eye(len(norms))
    )
    coefs = np.zeros(len(norms))
    while (slack := np.where(coefs > 0, 0, inv_norms - gram @ coefs)).max() > 0:
        new_coefs = _add_to_active_set(gram, inv_norms, coefs, slack.argmax())
        if inv_norms @ new_coefs <= inv_norms @ coefs:
            break
        coefs = new_coefs
    return coefs * inv_norms / (inv_norms @ coefs)


def _add_to_active_set(
    gram: np.ndarray, target: np.ndarray, coefs: np.ndarray, new_index: int
) -> np.ndarray:
    """Add ``new_index`` to the active set and solve, dropping any coefficients that reach 0."""
    active = coefs > 0
    active[new_index] = True
    while True:
        solution = np.zeros_like(coefs)
        solution[active] = np.linalg.solve(gram[np.ix_(active, active)], target[active])
        negative = np.flatnonzero(solution < 0)
        if not negative.size:
            return solution
        step_sizes = coefs[negative] / (coefs[negative] - solution[negative])
        coefs = np.maximum(coefs + step_sizes.min() * (solution - coefs), 0)
        active[negative[step_sizes.argmin()]] = False
