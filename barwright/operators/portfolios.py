"""Portfolio risk and return metrics for watchlists and momentum quintiles."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_append,
    avg,
    concat,
    count_if,
    desc,
    expr,
    floor,
    lag,
    least,
    max_by,
    month,
    row_number,
    sort_array,
    trunc,
    when,
    year,
)

from barwright.functions.prices import round_for_comparison, mean_return
from barwright.operators.joins import broadcast_join_calendar
from barwright.operators.ordering import with_global_row_number
from barwright.operators.returns import get_non_null_returns
from barwright.operators.vectors import pack_returns
from barwright.operators.watchlists import join_member_returns, get_distinct_members
from barwright.workspace import materialize


def compute_watchlist_losses(series: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Compute each watchlist's equal-weighted percentage ``loss`` for every date with a return."""
    vectors = pack_returns(get_non_null_returns(series), min_days=1)
    return (
        join_member_returns(get_distinct_members(watchlists), vectors)
        .groupBy("list_id", "trade_date")
        .agg((0.0 - mean_return(F.col("daily_return"))).alias("loss"))
    )


def value_at_risk(losses: DataFrame, days: int = 250, worst: int = 3) -> DataFrame:
    """Backtest each watchlist's historical value at risk (VaR) over the preceding ``days`` losses.

    ``value_at_risk`` is the minimum and ``expected_shortfall`` the mean of the ``worst`` largest
    losses in the window (a 99% confidence level by default). ``breach_rate`` is the running
    fraction of losses that exceed VaR. Rows without a full lookback window are dropped.

    Losses are split into chunks of ``days`` rows, so each window is a suffix of one chunk plus a
    prefix of the next. Running maxima over those avoid sorting the full window for every row.
    """
    date_window = Window.partitionBy("list_id").orderBy("trade_date")
    chunk_window = Window.partitionBy("list_id", "stretch")
    suffix_losses = lag(array_append("worst_after", F.col("loss")), days).over(
        date_window
    )
    tail_losses = sort_array(concat(suffix_losses, "worst_before"), asc=False)
    breached = F.col("loss") > F.col("tail")[worst - 1]
    return (
        losses.withColumn("stretch", floor((row_number().over(date_window) - 1) / days))
        .transform(
            _with_largest_prior_losses,
            "worst_after",
            chunk_window.orderBy(desc("trade_date")),
            worst,
        )
        .transform(
            _with_largest_prior_losses,
            "worst_before",
            chunk_window.orderBy("trade_date"),
            worst,
        )
        .withColumn("tail", tail_losses)
        .filter("stretch > 0")
        .select(
            "list_id",
            "trade_date",
            "loss",
            F.col("tail")[worst - 1].alias("value_at_risk"),
            (sum(F.col("tail")[i] for i in range(worst)) / worst).alias(
                "expected_shortfall"
            ),
            breached.alias("breached"),
            avg(breached.cast("double")).over(date_window).alias("breach_rate"),
        )
    )


def _with_largest_prior_losses(
    losses: DataFrame, name: str, window: WindowSpec, count: int
) -> DataFrame:
    """Add an array of the ``count`` largest preceding losses in ``window``, padded with nulls."""
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    rank_cols = [f"{name}_{i}" for i in range(count)]
    candidate = F.col("loss")
    for rank_col in rank_cols:
        losses = losses.withColumn(rank_col, F.max(candidate).over(preceding_rows))
        # The smaller of the current loss and the loss at this rank is a candidate for the next rank.
        candidate = when(F.col(rank_col).isNotNull(), least("loss", rank_col))
    return losses.withColumn(name, array(*rank_cols)).drop(*rank_cols)


def assign_momentum_quintiles(series: DataFrame, lookback_months: int = 6) -> DataFrame:
    """Assign each ticker a monthly ``quintile`` by its return over the prior ``lookback_months``.

    Returns use the last positive close of each calendar month. A ticker is included if it has both
    closes needed for ``past_return``; ``held_return`` also requires a close in the holding month.
    Quintile 1 has the lowest past returns, and ties are broken by ticker.
    """
    monthly_closes = materialize(
        series.filter(F.col("close_price") > 0)
        .groupBy("ticker", trunc("trade_date", "month").alias("month_start"))
        .agg(max_by("close_price", "trade_date").alias("close"))
    )
    candidates = monthly_closes.select(
        "ticker",
        add_months("month_start", 1).alias("held_month"),
        (
            (F.col("close") / _value_at_month_offset("close", -lookback_months) - 1)
            * 100
        ).alias("past_return"),
        ((_value_at_month_offset("close", 1) / F.col("close") - 1) * 100).alias(
            "held_return"
        ),
    ).withColumnRenamed("held_month", "month_start")
    calendar = monthly_closes.select("month_start").distinct()
    eligible = broadcast_join_calendar(
        candidates.filter("past_return IS NOT NULL"), calendar, "month_start"
    )

    order_by = ["month_start", round_for_comparison(F.col("past_return")), "ticker"]
    ranked = with_global_row_number(materialize(eligible), order_by)
    month_stats = ranked.groupBy("month_start").agg(
        F.min("place").alias("first_place"), F.count("*").alias("tickers")
    )
    quintile = expr("int(5 * (place - first_place) DIV tickers + 1) AS quintile")
    return broadcast_join_calendar(ranked, month_stats, "month_start").select(
        *eligible.columns, quintile
    )


def compute_quintile_returns(quintiles: DataFrame) -> DataFrame:
    """Compute member counts, new member counts and mean returns per month and quintile."""
    return (
        quintiles.withColumn(
            "is_new",
            ~F.col("quintile").eqNullSafe(_value_at_month_offset("quintile", -1)),
        )
        .groupBy("month_start", "quintile")
        .agg(
            F.count("*").alias("members"),
            count_if("is_new").alias("entered"),
            F.count("held_return").alias("priced"),
            avg("past_return").alias("past_return"),
            avg("held_return").alias("held_return"),
        )
    )


def _value_at_month_offset(col: str, offset: int) -> Column:
    """Return the ticker's ``col`` exactly ``offset`` calendar months later, or null if missing."""
    month_index = year("month_start") * 12 + month("month_start")
    month_window = Window.partitionBy("ticker").orderBy(month_index)
    return F.max(col).over(month_window.rangeBetween(offset, offset))
