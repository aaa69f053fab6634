"""Market outlook jobs over features with their predictions attached."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickflow.operators import outlook as O
from tickflow.plans.reports import attached


def volatility_percentile(spark: SparkSession, root: str) -> DataFrame:
    """Percentile of each product's latest 60-bar volatility in its history."""
    return O.volatility_percentile(attached(spark, root))


def volatility_trend(spark: SparkSession, root: str) -> DataFrame:
    """Recent against earlier volatility and the spike-label pressure."""
    return O.volatility_trend(attached(spark, root))


def turbulence_outlook(spark: SparkSession, root: str) -> DataFrame:
    """Chances of higher turbulence over the next minute, hour and day."""
    return O.turbulence_outlook(attached(spark, root))


def directional_probability(spark: SparkSession, root: str) -> DataFrame:
    """Heuristic up-move probability from return momentum."""
    return O.directional_probability(attached(spark, root))


def price_scenario(spark: SparkSession, root: str) -> DataFrame:
    """Next-hour and next-day price move scenarios."""
    return O.price_scenario(attached(spark, root))


def rolling_outlook(spark: SparkSession, root: str) -> DataFrame:
    """The turbulence outlook at every bar over its last 300 rows."""
    return O.rolling_outlook(attached(spark, root))


def rolling_price_scenario(spark: SparkSession, root: str) -> DataFrame:
    """The price scenario at every bar over its last 300 rows."""
    return O.rolling_price_scenario(attached(spark, root))
