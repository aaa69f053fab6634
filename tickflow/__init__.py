"""tickflow: market-tick analytics on Apache Spark.

Turns raw feed messages and archived ticks into gap-free one-second bars and
rolling volatility features, labels volatility spikes, trains and evaluates
spike classifiers, scores tables and streams, and reports on market outlook,
data drift and scoring-service health.

Every operator takes and returns Spark DataFrames; nothing is collected to the
driver except bounded parameter rows (model coefficients, sketch split points).
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
