"""Column expressions shared by the operators.

All helpers return Spark Column expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(c: str | Column) -> Column:
    """The value, or null where it is null, NaN or +/- infinity."""
    x = col(c).cast("double")
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def not_nan(c: str | Column) -> Column:
    """The value, or null where it is NaN (infinities pass)."""
    x = col(c).cast("double")
    return F.when(~F.isnan(x), x)


def is_finite(c: str | Column) -> Column:
    return finite(c).isNotNull()


def clamp(x: Column, lo: float = 0.05, hi: float = 0.95) -> Column:
    """max(lo, min(hi, x)); a null x gives hi, as the dashboard's clamp does."""
    return F.greatest(F.lit(lo), F.coalesce(F.least(F.lit(hi), x), F.lit(hi)))


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def round_half_away(x: Column, places: int) -> Column:
    """Round half away from zero (Spark's ``round`` is HALF_UP on decimals)."""
    return F.round(x, places)


def parse_utc(c: str | Column, what: str = "timestamp") -> Column:
    """Parse ISO-8601 text ('Z' or '+00:00', 0-9 fraction digits) to a UTC instant.

    Text that does not parse fails the job with a clear error instead of
    silently becoming null; a null input stays null.
    """
    s = col(c)
    unparsable = F.raise_error(F.concat(F.lit(f"unparsable {what}: "), s))
    # In a condition, the text would be parsed a second time.
    return F.coalesce(F.try_to_timestamp(s), F.when(s.isNotNull(), unparsable)).cast("timestamp")


def parse_utc_lenient(c: str | Column) -> Column:
    """Parse ISO-8601 text to a UTC instant; unparsable text becomes null."""
    return F.try_to_timestamp(col(c)).cast("timestamp")


def utc_text(ts: str | Column, fmt: str) -> Column:
    """Format an instant as UTC wall-clock text whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(col(ts), F.current_timezone()), fmt)


def epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds since the epoch (floor), as BIGINT."""
    micros = F.unix_micros(col(ts))
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")


def bar_index(ts: str | Column, bar_seconds: int) -> Column:
    """Index of the left-closed bar of ``bar_seconds`` holding ``ts`` (epoch aligned)."""
    micros = F.unix_micros(col(ts))
    step = F.lit(int(bar_seconds) * 1_000_000)
    return ((micros - F.pmod(micros, step)) / step).cast("bigint")


def bar_start(index: str | Column, bar_seconds: int) -> Column:
    return F.timestamp_seconds(col(index) * F.lit(int(bar_seconds)))


def minute_ceiling(ts: str | Column) -> Column:
    """Smallest whole minute at or after ``ts``."""
    m = F.date_trunc("minute", col(ts))
    return F.when(m == col(ts), m).otherwise(m + F.expr("INTERVAL 1 MINUTE"))


def hour_ceiling(ts: str | Column) -> Column:
    h = F.date_trunc("hour", col(ts))
    return F.when(h == col(ts), h).otherwise(h + F.expr("INTERVAL 1 HOUR"))
