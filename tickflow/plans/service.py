"""Scoring-service health jobs over the request log and service telemetry tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickflow.operators import service as S
from tickflow.sources.tables import read_table


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "request_log")


def request_counts(spark: SparkSession, root: str) -> DataFrame:
    """Requests, 4xx and 5xx per endpoint and method."""
    return S.request_counts(_log(spark, root))


def latency_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative request-duration histogram per endpoint and method."""
    return S.latency_histogram(_log(spark, root))


def histogram_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Latency p50/p95/p99 over sliding five-minute windows, from histogram buckets."""
    return S.histogram_quantiles(_log(spark, root))


def throughput_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per-second request and scored-row rates over one-minute windows."""
    return S.throughput_rates(_log(spark, root))


def error_rates(spark: SparkSession, root: str) -> DataFrame:
    """Server, client and combined error shares over sliding five-minute windows."""
    return S.error_rates(_log(spark, root))


def latency_summary(spark: SparkSession, root: str) -> DataFrame:
    """Load-test style summary of prediction calls."""
    return S.latency_summary(_log(spark, root))


def approx_latency_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based latency percentiles per endpoint and method."""
    return S.approx_latency_percentiles(_log(spark, root))


def error_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Error texts by descending count."""
    return S.error_breakdown(_log(spark, root))


def replay_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Replay progress, backlog and cursor speed per instance."""
    return S.replay_freshness(read_table(spark, root, "gauge_samples"))


def consumer_lag(spark: SparkSession, root: str) -> DataFrame:
    """Consumer lag per consumer and topic."""
    return S.consumer_lag(read_table(spark, root, "consumer_offsets"))


def metric_totals(spark: SparkSession, root: str) -> DataFrame:
    """Total value per metric name in each archived scrape."""
    return S.metric_totals(read_table(spark, root, "scrape_lines"))


def slo_compliance(spark: SparkSession, root: str) -> DataFrame:
    """Hourly service-objective checks."""
    return S.slo_compliance(_log(spark, root), read_table(spark, root, "gauge_samples"))


def error_budget_burn(spark: SparkSession, root: str) -> DataFrame:
    """Hourly error-budget burn of health availability with burn alerts."""
    return S.error_budget_burn(_log(spark, root))


def incident_report(spark: SparkSession, root: str) -> DataFrame:
    """Incidents that burned the error budget fast, with extent, cost and likely cause."""
    return S.incident_report(_log(spark, root), read_table(spark, root, "gauge_samples"))
