"""Scoring-service health analytics over the request log, gauge samples,
consumer offsets and archived metric scrapes.

Sliding time windows are computed from per-minute (or per-hour) aggregates:
the raw log is reduced once with map-side combining, and the windows run over
the small per-slot table, whose size depends on the time span only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions import hour_ceiling, minute_ceiling
from tickflow.operators.ordering import positions
from tickflow.operators.quantiles import exact_quantiles
from tickflow.sources.tables import stored

# Upper bounds of the request-duration histogram buckets, in seconds.
LATENCY_BOUNDS = [0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5, 5.0, 10.0, float("inf")]


def _status_class(lo: int, hi: int) -> Column:
    return (F.col("status") >= lo) & (F.col("status") <= hi)


def request_counts(log: DataFrame) -> DataFrame:
    """Requests per endpoint and method, with 4xx and 5xx counts."""
    return log.groupBy("endpoint", "method").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(_status_class(400, 499)).alias("client_errors"),
        F.count_if(F.col("status") >= 500).alias("server_errors"),
    )


def http_histogram_rows(log: DataFrame) -> DataFrame:
    """Requests the HTTP latency histogram observes (metric scrapes left out)."""
    return log.where(~((F.col("method") == "GET") & (F.col("endpoint") == "/metrics")))


def latency_histogram(log: DataFrame, bounds=LATENCY_BOUNDS) -> DataFrame:
    """Cumulative <= buckets per endpoint and method, with count, sum and mean."""
    rows = http_histogram_rows(log)
    aggs = [F.count_if(F.col("duration_s") <= F.lit(b)).alias(f"b{i}") for i, b in enumerate(bounds)]
    wide = rows.groupBy("endpoint", "method").agg(
        *aggs, F.count(F.lit(1)).alias("total_count"), F.sum("duration_s").alias("total_sum"), F.avg("duration_s").alias("mean")
    )
    arr = F.array(*[F.struct(F.lit(float(b)).alias("le"), F.col(f"b{i}").alias("bucket_count")) for i, b in enumerate(bounds)])
    return wide.select("endpoint", "method", F.inline(arr), "total_count", "total_sum", "mean")


def _minute_grid(slots: DataFrame, slot_col: str, step: str) -> DataFrame:
    """Every slot from the first to the last, as one column ``slot_col``."""
    span = slots.agg(F.min(slot_col).alias("lo"), F.max(slot_col).alias("hi"))
    return span.select(F.explode(F.sequence("lo", "hi", F.expr(f"INTERVAL {step}"))).alias(slot_col))


def _sliding(slots: DataFrame, slot_col: str, seconds: int, cols: list[str]) -> DataFrame:
    """Sum ``cols`` over the slots in (t - seconds, t] for every slot t."""
    w = Window.orderBy(F.unix_seconds(slot_col)).rangeBetween(-(seconds - 1), 0)
    return slots.select(slot_col, *[F.sum(c).over(w).alias(c) for c in cols])


def histogram_quantiles(log: DataFrame, qs=(0.5, 0.95, 0.99), bounds=LATENCY_BOUNDS, window_min: int = 5) -> DataFrame:
    """p50, p95 and p99 over sliding windows (t - 5 min, t] estimated from the
    cumulative histogram buckets by linear interpolation inside the bucket; the
    overflow bucket gives the top finite bound."""
    rows = http_histogram_rows(log).withColumn("ts", minute_ceiling("ts"))
    per_min = rows.groupBy("ts").agg(*[F.count_if(F.col("duration_s") <= F.lit(b)).alias(f"b{i}") for i, b in enumerate(bounds)])
    grid = _minute_grid(per_min, "ts", "1 MINUTE").join(per_min, "ts", "left").fillna(0)
    cols = [f"b{i}" for i in range(len(bounds))]
    win = _sliding(grid, "ts", window_min * 60, cols)
    n = F.col(f"b{len(bounds) - 1}")
    cum = F.array(*[F.col(c).cast("double") for c in cols])
    finite_bounds = [b for b in bounds if b != float("inf")]
    ub = F.array(*[F.lit(float(b)) for b in finite_bounds], F.lit(float(finite_bounds[-1])))
    lb = F.array(F.lit(0.0), *[F.lit(float(b)) for b in finite_bounds])

    def est(q: float) -> Column:
        rank = n * q
        # 1-based index of the first bucket whose cumulative count reaches the rank.
        idx = F.aggregate(
            F.sequence(F.lit(1), F.lit(len(bounds))),
            F.lit(0),
            lambda acc, i: F.when((acc == 0) & (F.element_at(cum, i) >= rank), i).otherwise(acc),
        )
        c = F.element_at(cum, idx)
        c0 = F.when(idx > 1, F.element_at(cum, idx - 1)).otherwise(F.lit(0.0))
        lo = F.element_at(lb, idx)
        hi = F.element_at(ub, idx)
        inside = lo + (hi - lo) * F.try_divide(rank - c0, c - c0)
        return F.when(idx == len(bounds), F.lit(float(finite_bounds[-1]))).otherwise(F.coalesce(inside, lo))

    return win.where(n > 0).select(
        "ts", n.cast("bigint").alias("requests"), *[est(q).alias(f"p{int(round(q * 100))}") for q in qs]
    )


def throughput_rates(log: DataFrame, window_s: int = 60) -> DataFrame:
    """Per-second rates over one-minute windows: requests by endpoint; prediction
    requests and scored rows by source (successful predict calls only)."""
    d = log.withColumn("ts", minute_ceiling("ts"))
    req = d.groupBy("ts", F.col("endpoint").alias("label")).agg((F.count(F.lit(1)) / window_s).alias("rate"))
    ok = d.where(F.col("source").isNotNull() & (F.col("status") == 200))
    pred = ok.groupBy("ts", F.col("source").alias("label")).agg(
        (F.count(F.lit(1)) / window_s).alias("prediction_requests"),
        (F.coalesce(F.sum("rows_scored"), F.lit(0)) / window_s).alias("prediction_rows"),
    )
    return (
        req.select("ts", F.lit("requests").alias("series"), "label", "rate")
        .unionByName(pred.select("ts", F.lit("prediction_requests").alias("series"), "label", F.col("prediction_requests").alias("rate")))
        .unionByName(pred.select("ts", F.lit("prediction_rows").alias("series"), "label", F.col("prediction_rows").alias("rate")))
    )


def error_rates(log: DataFrame, window_min: int = 5) -> DataFrame:
    """Server-error, client-error and combined shares over (t - 5 min, t] at
    every whole minute, empty windows included."""
    d = log.withColumn("ts", minute_ceiling("ts"))
    per_min = d.groupBy("ts").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("status") >= 500).alias("s5"),
        F.count_if(_status_class(400, 499)).alias("s4"),
    )
    grid = _minute_grid(per_min, "ts", "1 MINUTE").join(per_min, "ts", "left").fillna(0)
    win = _sliding(grid, "ts", window_min * 60, ["n", "s5", "s4"])
    den = F.greatest(F.col("n").cast("double"), F.lit(1e-9))
    return win.select(
        "ts",
        F.col("n").cast("bigint").alias("requests"),
        (F.col("s5") / den).alias("server_share"),
        (F.col("s4") / den).alias("client_share"),
        ((F.col("s5") + F.col("s4")) / den).alias("error_share"),
    )


def latency_summary(log: DataFrame) -> DataFrame:
    """Load-test summary of POST /predict: successes, failures and latency
    statistics over the successful calls (interpolated percentiles)."""
    calls = log.where((F.col("method") == "POST") & (F.col("endpoint") == "/predict"))
    ok = _status_class(200, 299)
    good = calls.where(ok).select("duration_s")
    counts = calls.agg(F.count_if(ok).alias("succeeded"), F.count_if(~ok | F.col("status").isNull()).alias("failed"))
    stats = good.agg(
        F.min("duration_s").alias("min"),
        F.max("duration_s").alias("max"),
        F.avg("duration_s").alias("mean"),
        F.when(F.count("duration_s") == 1, F.lit(0.0)).otherwise(F.stddev_samp("duration_s")).alias("std"),
    )
    q = exact_quantiles(good, [], "duration_s", [0.5, 0.95, 0.99])
    qw = q.agg(*[F.max(F.when(F.col("quantile") == p, F.col("value"))).alias(name) for name, p in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99))])
    return counts.crossJoin(stats).crossJoin(qw).select("succeeded", "failed", "min", "p50", "p95", "p99", "max", "mean", "std")


def approx_latency_percentiles(log: DataFrame, accuracy: int = 1000) -> DataFrame:
    """p50, p95 and p99 per endpoint and method from a bounded-memory sketch."""
    return log.groupBy("endpoint", "method").agg(
        F.count(F.lit(1)).alias("requests"),
        F.percentile_approx("duration_s", [0.5, 0.95, 0.99], accuracy).alias("p"),
    ).select("endpoint", "method", "requests", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p95"), F.col("p")[2].alias("p99"))


def error_breakdown(log: DataFrame) -> DataFrame:
    """Error texts by descending count, ties by text."""
    counts = log.where(F.col("error").isNotNull()).groupBy("error").agg(F.count(F.lit(1)).alias("count"))
    ranked = positions(counts, [F.col("count").desc(), F.col("error").asc()])
    return ranked.select((F.col("pos") + 1).alias("rank"), "error", "count")


def replay_freshness(gauges: DataFrame, window_s: int = 300) -> DataFrame:
    """Per instance: progress and backlog at the latest sample and the cursor's
    least-squares slope (per second) over the last five minutes."""
    latest = gauges.groupBy("instance").agg(
        F.max("ts").alias("latest_ts"),
        F.max_by(F.struct("replay_rows", "replay_cursor"), F.col("ts")).alias("r"),
    )
    x = F.unix_micros("ts").cast("double") / 1e6
    recent = gauges.join(latest.select("instance", "latest_ts"), "instance").where(
        F.col("replay_cursor").isNotNull() & (F.col("ts") > F.col("latest_ts") - F.expr(f"INTERVAL {window_s} SECONDS")) & (F.col("ts") <= F.col("latest_ts"))
    )
    y = F.col("replay_cursor").cast("double")
    slope = recent.groupBy("instance").agg(
        F.count(F.lit(1)).alias("k"), F.covar_pop(y, x).alias("cov"), F.var_pop(x).alias("vx")
    ).select("instance", F.when((F.col("k") >= 2) & (F.col("vx") > 0), F.col("cov") / F.col("vx")).alias("slope"))
    rows, cur = F.col("r.replay_rows"), F.col("r.replay_cursor")
    known = rows.isNotNull() & cur.isNotNull()
    return latest.join(slope, "instance", "left").select(
        "instance",
        "latest_ts",
        F.when(known, cur / F.greatest(rows, F.lit(1))).alias("progress"),
        F.when(known, F.greatest(rows - cur, F.lit(0)).cast("bigint")).alias("backlog"),
        "slope",
    )


def consumer_lag(offsets: DataFrame) -> DataFrame:
    """Summed positive gap between end offset and position per consumer and topic,
    from each partition's latest row with both offsets known."""
    known = offsets.where(F.col("end_offset").isNotNull() & F.col("position").isNotNull())
    latest = known.groupBy("consumer", "topic", "partition").agg(
        F.max("ts").alias("ts"), F.max_by(F.struct("end_offset", "position"), F.col("ts")).alias("o")
    )
    return latest.groupBy("consumer", "topic").agg(
        F.count(F.lit(1)).alias("partitions"),
        F.sum(F.greatest(F.col("o.end_offset") - F.col("o.position"), F.lit(0))).cast("bigint").alias("lag"),
        F.max("ts").alias("as_of"),
    )


def metric_totals(lines: DataFrame) -> DataFrame:
    """Total value per metric name in each scrape, from text exposition lines.

    Comments, blank lines, ``_created`` series and values that are not finite
    numbers are skipped.
    """
    line = F.col("line")
    keep = (F.trim(line) != "") & ~line.startswith("#")
    name = F.regexp_extract(line, r"^([^{ ]*)", 1)
    value = F.substring_index(line, " ", -1).try_cast("double")
    d = lines.where(keep).select("scrape_ts", "instance", name.alias("name"), value.alias("value"))
    d = d.where(~F.col("name").endswith("_created") & F.col("value").isNotNull() & ~F.isnan("value") & (F.abs("value") != float("inf")))
    return d.groupBy("scrape_ts", "instance", "name").agg(F.sum("value").alias("total"), F.count(F.lit(1)).alias("series"))


def _hour_slot(ts: str) -> Column:
    """Start t of the hour window (t, t + 1 h] holding ``ts``."""
    return hour_ceiling(ts) - F.expr("INTERVAL 1 HOUR")


def slo_compliance(log: DataFrame, gauges: DataFrame) -> DataFrame:
    """Hourly objectives: 7-day health availability, inference p95, server-error
    share and model loaded; all_ok when all hold (a null passes)."""
    d = log.withColumn("hour", _hour_slot("ts"))
    health = (F.col("method") == "GET") & (F.col("endpoint") == "/health")
    per_hour = d.groupBy("hour").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status") >= 500).alias("s5"),
        F.count_if(health).alias("h"),
        F.count_if(health & _status_class(200, 299)).alias("h_ok"),
    )
    grid = _minute_grid(per_hour, "hour", "1 HOUR").join(per_hour, "hour", "left").fillna(0)
    w7 = Window.orderBy(F.unix_seconds("hour")).rangeBetween(-(7 * 24 - 1) * 3600, 0)
    grid = grid.select(
        "hour",
        "requests",
        "s5",
        F.sum("h").over(w7).alias("h7"),
        F.sum("h_ok").over(w7).alias("h7_ok"),
    )
    p95 = exact_quantiles(d.select("hour", "inference_s"), ["hour"], "inference_s", [0.95]).select(
        "hour", F.col("value").alias("inference_p95")
    )
    g = gauges.withColumn("hour", _hour_slot("ts")).groupBy("hour").agg(
        F.bool_and(F.coalesce(F.col("model_loaded") == 1, F.lit(False))).alias("model_ok")
    )
    out = grid.join(p95, "hour", "left").join(g, "hour", "left").select(
        "hour",
        F.when(F.col("h7") > 0, F.col("h7_ok") / F.col("h7")).alias("availability"),
        "inference_p95",
        F.when(F.col("requests") > 0, F.col("s5") / F.col("requests")).otherwise(F.lit(0.0)).alias("server_share"),
        F.coalesce("model_ok", F.lit(True)).alias("model_ok"),
    )
    ok = (
        F.coalesce(F.col("availability") >= 0.99, F.lit(True))
        & F.coalesce(F.col("inference_p95") <= 0.05, F.lit(True))
        & F.coalesce(F.col("server_share") <= 0.01, F.lit(True))
        & F.col("model_ok")
    )
    return out.withColumn("all_ok", ok)


def error_budget_burn(log: DataFrame, budget_share: float = 0.01) -> DataFrame:
    """Hourly burn of the health error budget, with fast (2% in 1 h) and slow
    (5% in 6 h) alerts."""
    health = log.where((F.col("method") == "GET") & (F.col("endpoint") == "/health")).withColumn("ts", hour_ceiling("ts"))
    per_hour = health.groupBy("ts").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(~_status_class(200, 299) | F.col("status").isNull()).alias("bad")
    )
    grid = _minute_grid(per_hour, "ts", "1 HOUR").join(per_hour, "ts", "left").fillna(0)
    t = F.unix_seconds("ts")
    w7 = Window.orderBy(t).rangeBetween(-(7 * 24 - 1) * 3600, 0)
    w6 = Window.orderBy(t).rangeBetween(-5 * 3600, 0)
    d = grid.select("ts", "bad", (budget_share * F.sum("n").over(w7)).alias("budget"), F.sum("bad").over(w6).alias("bad6"))
    c1 = F.when(F.col("budget") > 0, F.col("bad") / F.col("budget"))
    c6 = F.when(F.col("budget") > 0, F.col("bad6") / F.col("budget"))
    return d.select(
        "ts",
        "budget",
        c1.alias("consumed_1h"),
        c6.alias("consumed_6h"),
        F.coalesce(c1 >= 0.02, F.lit(False)).alias("fast_alert"),
        F.coalesce(c6 >= 0.05, F.lit(False)).alias("slow_alert"),
    )


def incident_report(log: DataFrame, gauges: DataFrame) -> DataFrame:
    """Each run of hours that burned the error budget fast, with its extent, cost and likely cause.

    An incident covers the hours before its alerts, over all instances. The cause is the
    most frequent kind of server error, that is the error text before its first colon.
    The log is first reduced to one row for each hour and kind of error.
    """
    alerts = error_budget_burn(log).where("fast_alert")
    run = F.unix_seconds("ts") - 3600 * F.row_number().over(Window.orderBy("ts"))
    hours = stored(alerts.select("ts", "budget", run.alias("run")), "incidents")

    def per_incident(df: DataFrame) -> DataFrame:
        return df.withColumn("ts", hour_ceiling("ts")).join(hours.select("ts", "run"), "ts")

    failed = (F.col("method") == "GET") & (F.col("endpoint") == "/health") & (~_status_class(200, 299) | F.col("status").isNull())
    kind = F.when(F.col("status") >= 500, F.trim(F.substring_index("error", ":", 1)))
    requests = per_incident(log).groupBy("run", kind.alias("kind")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status") >= 500).alias("server_errors"), F.count_if(failed).alias("failed_checks")
    )
    most = F.when(F.col("kind").isNotNull(), F.struct((-F.col("server_errors")).alias("fewest"), "kind"))
    requests = requests.groupBy("run").agg(*[F.sum(c).alias(c) for c in ("requests", "server_errors", "failed_checks")], F.min(most)["kind"].alias("top_error"))
    readings = per_incident(gauges).groupBy("run").agg(F.count_if(F.col("model_loaded") == 0).alias("unloaded"), F.count("model_loaded").alias("readings"))
    extent = hours.groupBy("run").agg((F.min("ts") - F.expr("INTERVAL 1 HOUR")).alias("start_ts"), F.max("ts").alias("end_ts"), F.max_by("budget", "ts").alias("budget"))
    return extent.join(requests, "run").join(readings, "run", "left").select(
        "start_ts",
        "end_ts",
        "requests",
        "server_errors",
        "failed_checks",
        (F.col("failed_checks") / F.col("budget")).alias("budget_spent"),
        "top_error",
        F.when(F.col("readings") > 0, F.col("unloaded") / F.col("readings")).alias("unloaded_share"),
    )
