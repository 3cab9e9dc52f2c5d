"""Data profiling for the price history: column statistics, null counts and correlations."""

from pyspark.sql import DataFrame, SparkSession

from barwright import sql_fragments as sql
from barwright.operators import profile
from barwright.schema import MEASURE_COLUMNS, PRICE_COLUMNS
from barwright.sources.tables import read_history


def column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Compute counts, mean, standard deviation, min and max for each raw history column."""
    return profile.profile(read_history(spark, source))


COLUMN_PROFILE_SQL = f"WITH {sql.BARS_CTE}" + "\nUNION ALL".join(
    [f"""
SELECT '{name}' AS column_name, count(*) AS row_count, count({name}) AS filled,
       avg({name}) AS mean_value, stddev_samp({name}) AS stddev_value,
       min({name})::DOUBLE AS min_number, max({name})::DOUBLE AS max_number,
       NULL::VARCHAR AS min_text, NULL::VARCHAR AS max_text
FROM bars""" for name in MEASURE_COLUMNS]
    + [f"""
SELECT '{name}', count(*), count({name}), NULL, NULL, NULL, NULL, min({name}), max({name})
FROM daily_bars""" for name in ("trade_date", "ticker")]
)


def null_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count the all-null, incomplete and undated rows and distinct trading days in the history."""
    return profile.audit_nulls(read_history(spark, source))


NULL_AUDIT_SQL = f"""
SELECT count(*) AS row_count, count(*) FILTER (nulls = 6) AS all_null,
       count(*) FILTER (nulls > 0) AS any_null, count(*) FILTER (has_nan) AS nan_rows,
       count(*) FILTER (parsed IS NULL) AS undated,
       count(parsed) FILTER (nulls = 0 AND NOT has_nan) AS complete,
       count(DISTINCT parsed) AS trading_days
FROM (
    SELECT {sql.parse_date("trade_date")} AS parsed,
           {" + ".join(f"({name} IS NULL)::INT" for name in (*MEASURE_COLUMNS, "ticker"))} AS nulls,
           {" OR ".join(f"isnan({name})" for name in PRICE_COLUMNS)} AS has_nan
    FROM daily_bars
)
"""


def feature_correlation(spark: SparkSession, source: str) -> DataFrame:
    """Compute the Pearson correlation matrix of candidate features: open, high, low and volume."""
    return profile.compute_correlation_matrix(read_history(spark, source))


FEATURE_CORRELATION_SQL = f"""
WITH {sql.BARS_CTE},
used AS (
    SELECT * FROM bars
    WHERE {" AND ".join(f"{name} IS NOT NULL" for name in profile.CANDIDATE_FEATURES)}
)""" + "\nUNION ALL".join(
    f"""
SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS rows_used,
       {sql.pearson(a, b)} AS correlation
FROM used""" for a in profile.CANDIDATE_FEATURES for b in profile.CANDIDATE_FEATURES
)
