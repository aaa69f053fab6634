"""Streaming jobs against plain replays, for different cuts into micro-batches and with restarts."""

from __future__ import annotations

import json
import math
import random
import statistics
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tickflow.functions import parse_utc
from tickflow.operators import bars
from tickflow.operators.features import FeatureConfig, build_features, dense_bars_with_returns
from tickflow.operators.modeling import MODEL_FEATURES, LogisticModel
from tickflow.operators.ticks import coerce_ticks
from tickflow.sources.schemas import FEED_MESSAGE, OVERNIGHT_TICK, TICK
from tickflow.streaming.features import LiveFeatures
from tickflow.streaming.feed import RECORD_ORDER, follow_ticks, publish_ticks, published_ticks, read_topic, unseen
from tickflow.streaming.jobs import run_feature_refresh, run_stream_bars
from tickflow.streaming.late import BarsWithDelay
from tickflow.streaming.live import run_live_features
from tickflow.streaming.outcomes import ForecastOutcomes

START = datetime(2026, 5, 4, 23, 58, tzinfo=timezone.utc)
KEYS = ["product_id", "window_end_ts"]


def iso(t: datetime) -> str:
    return t.isoformat().replace("+00:00", "Z")


def some_ticks(seed: int, n: int, seconds: int, late: float = 0.1) -> list[dict]:
    """Ticks in order of arrival; some come minutes late, some values are missing."""
    rng, rows = random.Random(seed), []
    for i in range(n):
        arrival = START + timedelta(microseconds=round(i * seconds / n * 1e6) + rng.randrange(1000))
        event = arrival - timedelta(seconds=rng.choice([5, 12, 200]) if rng.random() < late else rng.random())
        mid = 100 + rng.gauss(0, 1)
        bid, ask = (None if rng.random() < 0.1 else mid + d for d in (-0.01, 0.01))
        product = rng.choice(["A-USD", "A-USD", "B-USD"]) if 0.2 < i / n < 0.6 else "A-USD"
        rows.append({"event_ts": iso(event), "ingest_ts": iso(arrival), "product_id": product, "channel": "ticker", "price": rng.choice([mid, None, float("nan")]), "best_bid": bid, "best_ask": ask, "source_sequence": i, "tick_pos": 0, "tick_id": i})
    return rows + rows[-3:]


def land(spark, rows: list[dict], schema, folder: str) -> None:
    spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema).coalesce(1).write.mode("append").parquet(folder)


def same(got, want) -> None:
    got, want = (x.toPandas().sort_values(KEYS).reset_index(drop=True)[want.columns] for x in (got, want))
    assert len(got) == len(want) > 0
    for c in want.columns:
        close = (got[c] - want[c]).abs() < 1e-9 if want[c].dtype.kind == "f" else got[c] == want[c]
        assert (close | (got[c].isna() & want[c].isna())).all(), c


@pytest.mark.parametrize("cuts", [[0, 400], [0, 90, 100, 310, 400]])
def test_feature_table_equals_the_batch_job(spark, tmp_path, cuts):
    cfg = FeatureConfig(chunk_bars=100)
    rows = some_ticks(1, 400, 900)
    cuts = [*cuts[:-1], len(rows)]
    for low, high in zip(cuts, cuts[1:]):
        land(spark, rows[low:high], TICK, str(tmp_path / "landing"))
        stream = spark.readStream.schema(TICK).parquet(str(tmp_path / "landing"))
        table = run_feature_refresh(stream, str(tmp_path / "table"), cfg, finish=high == len(rows))
        ticks = spark.createDataFrame([tuple(r.get(f.name) for f in TICK) for r in rows[:high]], TICK)
        if high in (cuts[1], len(rows)):
            same(table.read(), build_features(coerce_ticks(ticks), cfg, source="live"))
    sent = table.feed().groupBy(*KEYS).count()
    assert sent.filter("count > 1").count() == 0
    assert sent.count() == table.read().count()


def test_repeated_batch_changes_nothing(spark, tmp_path):
    cfg = FeatureConfig(chunk_bars=100)
    rows = some_ticks(2, 200, 400)
    parts = [coerce_ticks(spark.createDataFrame([tuple(r.get(f.name) for f in TICK) for r in part], TICK)) for part in (rows[:120], rows[120:])]
    table = LiveFeatures(spark, str(tmp_path / "table"), cfg)
    table.update(parts[0], 0)
    table.update(parts[1], 1)
    table.update(parts[1], 1)  # as after a stop before Spark noted the batch
    table.finish()
    table.finish()
    same(table.read(), build_features(parts[0].union(parts[1]), cfg, source="live"))
    assert table.feed().count() == table.feed().select(*KEYS).distinct().count() == table.read().count()


def test_a_batch_reads_only_the_bars_its_windows_reach(spark, tmp_path, monkeypatch):
    cfg, read = FeatureConfig(chunk_bars=100), []
    begin = datetime(2026, 5, 4, tzinfo=timezone.utc)
    rows = [{"event_ts": iso(begin + timedelta(seconds=i)), "ingest_ts": iso(begin + timedelta(seconds=i)), "product_id": "A-USD", "price": 100.0 + i % 7, "source_sequence": i, "tick_pos": 0} for i in range(450)]
    dense_bars = bars.chunked_dense_bars
    monkeypatch.setattr(bars, "chunked_dense_bars", lambda sparse, spec: read.append(sparse.count()) or dense_bars(sparse, spec))
    table = LiveFeatures(spark, str(tmp_path / "table"), cfg)
    for batch_id, part in enumerate((rows[:440], rows[440:])):
        table.update(coerce_ticks(spark.createDataFrame([tuple(r.get(f.name) for f in TICK) for r in part], TICK)), batch_id)
    # The 50 bars of the chunk, the 61 before it and one for everything earlier.
    assert read == [440, 50 + 61 + 1]


def test_bars_of_a_batch_are_merged_once(spark, tmp_path, monkeypatch):
    plans, dense_bars = [], bars.chunked_dense_bars
    monkeypatch.setattr(bars, "chunked_dense_bars", lambda sparse, spec: plans.append(sparse._jdf.queryExecution().optimizedPlan().toString()) or dense_bars(sparse, spec))
    ticks = spark.createDataFrame([tuple(r.get(f.name) for f in TICK) for r in some_ticks(5, 50, 100)], TICK)
    LiveFeatures(spark, str(tmp_path / "table"), FeatureConfig(chunk_bars=100)).update(coerce_ticks(ticks), 0)
    assert len(plans) == 1 and "Aggregate" not in plans[0]


def test_a_time_is_parsed_once(spark):
    text = spark.range(1).select(F.lit("2026-05-04T00:00:00Z").alias("t")).repartition(1)
    plan = text.select(parse_utc("t").alias("parsed"))._jdf.queryExecution().analyzed().toString()
    assert plan.count("try_to_timestamp(") == 1


def test_open_bars_are_kept_in_the_given_number_of_parts(spark, tmp_path):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    rows = some_ticks(7, 60, 1500, late=0)
    for low, high in ((0, 40), (40, len(rows))):
        land(spark, rows[low:high], TICK, str(tmp_path / "landing"))
        stream = spark.readStream.schema(TICK).parquet(str(tmp_path / "landing"))
        run_stream_bars(stream, str(tmp_path / "bars"), str(tmp_path / "checkpoint"), partitions=3)
    assert sorted(f.name for f in (tmp_path / "checkpoint/state/0").glob("[0-9]*")) == ["0", "1", "2"]
    assert spark.conf.get("spark.sql.shuffle.partitions") == before != "3"
    assert spark.read.parquet(str(tmp_path / "bars")).count() > 0


def message(number: int, received: datetime, payload) -> dict:
    return {"message_id": number, "connection_id": number % 2, "received_ts": received, "payload": payload if isinstance(payload, str) else json.dumps(payload)}


def some_messages() -> list[dict]:
    """Made-up feed messages of two connections, one without heartbeats from the middle on."""
    rows, rng = [], random.Random(3)
    for i in range(240):
        received = START + timedelta(seconds=i, microseconds=123456)
        if i % 20 < 2 and (i % 2 or i < 100):
            payload = {"channel": "heartbeats"}
        elif i % 31 == 0:
            payload = "{broken"
        else:
            tickers = [{"product_id": rng.choice(["A-USD", "B-USD"]), "price": str(100 + rng.random()), "event_time": iso(received)} for _ in range(2)]
            payload = {"channel": "ticker", "timestamp": iso(received), "sequence_num": i, "events": [{"tickers": tickers}]}
        rows.append(message(i, received, payload))
        if i % 50 == 7:
            rows.append(rows[-1])
    return rows


def test_live_path_survives_stops_and_repeated_records(spark, tmp_path):
    cfg, rows, folder = FeatureConfig(chunk_bars=100), some_messages(), str(tmp_path / "live")
    last_beat, first, want = {}, {}, 0
    for r in rows:
        connection, at, payload = r["connection_id"], r["received_ts"], r["payload"]
        first.setdefault(connection, at)
        if "heartbeats" in payload:
            last_beat[connection] = at
        elif "tickers" in payload and (at - last_beat.get(connection, first[connection])).total_seconds() <= 45:
            want += 2
    for low, high in ((0, 70), (70, 180), (180, len(rows))):
        land(spark, rows[low:high], FEED_MESSAGE, str(tmp_path / "landing"))
        publish_ticks(spark, spark.readStream.schema(FEED_MESSAGE).parquet(str(tmp_path / "landing")), folder)
        if low != 70:
            table = follow_ticks(spark, folder, cfg)
    assert published_ticks(spark, folder).count() == spark.read.json(f"{folder}/archive").count() == want
    # A publisher that stopped before it noted its batch publishes the records once more.
    spark.read.schema("key string, value string").json(f"{folder}/topic/batch_id=1").write.json(f"{folder}/topic/again")
    table = follow_ticks(spark, folder, cfg, finish=True)
    ticks = read_topic(spark, f"{folder}/topic/batch_id=*").drop("published_batch", "copy")
    assert ticks.count() == want < read_topic(spark, f"{folder}/topic/*").count()
    same(table.read(), build_features(coerce_ticks(ticks.withColumn("ingest_ts", F.col("ingest_ts").cast("string"))), cfg, "live", RECORD_ORDER))


def test_new_records_are_stored_once_and_old_ones_left_out(spark, tmp_path):
    shared, seen = Path(spark.conf.get("spark.checkpoint.dir")), str(tmp_path / "seen")
    record = lambda *numbers: spark.createDataFrame([(0, n, 0, 0, 1) for n in numbers], "published_batch long, message_id long, event_pos int, ticker_pos int, copy int")
    before = set(shared.glob("records-*"))
    assert unseen(spark, record(1, 2, 3), seen, 0).count() == 3
    assert len(set(shared.glob("records-*")) - before) == 1
    assert sorted(r.message_id for r in unseen(spark, record(2, 3, 4, 4, 5), seen, 1).collect()) == [4, 5]


@pytest.mark.parametrize("cuts", [[0, 500], [0, 130, 131, 400, 500]])
def test_delay_follows_arrival_not_batches(spark, tmp_path, cuts):
    rows = some_ticks(4, 497, 300, late=0.3)
    for low, high in zip(cuts, cuts[1:]):
        land(spark, rows[low:high], OVERNIGHT_TICK, str(tmp_path / "landing"))
        stream = spark.readStream.schema(OVERNIGHT_TICK).parquet(str(tmp_path / "landing"))
        bars = BarsWithDelay(spark, str(tmp_path / "bars")).follow(stream, finish=high == cuts[-1])
    want, latest = {}, None
    for r in sorted(rows, key=lambda r: (r["ingest_ts"], r["tick_id"])):
        event = datetime.fromisoformat(r["event_ts"])
        second = event.replace(microsecond=0)
        if latest is None or second + timedelta(seconds=1) > latest - timedelta(seconds=10):
            want.setdefault((r["product_id"], second), []).append((event, r, latest is not None and event < latest))
        latest = max(latest or event, event)
    got = {(r.product_id, r.window_start.replace(tzinfo=timezone.utc)): r for r in bars.read().select("*").collect()}
    assert bars.read().count() == len(want) and set(got) == set(want)
    for key, ticks in want.items():
        ticks.sort(key=lambda t: (t[0], t[1]["ingest_ts"], t[1]["tick_id"]))
        prices = [t[1]["price"] for t in ticks if t[1]["price"] is not None and not math.isnan(t[1]["price"])]
        bids = [t[1]["best_bid"] for t in ticks if t[1]["best_bid"] is not None]
        row = got[key]
        assert (row.last_price, row.last_bid) == (prices[-1] if prices else None, bids[-1] if bids else None)
        assert (row.tick_count, row.rows, row.late_rows) == (len(prices), len(ticks), sum(t[2] for t in ticks))


def plain_live_rows(ticks: list[tuple[float, float, float]]) -> list[tuple]:
    """Live features of one product's (arrival second, mid price, spread), each row from the whole list."""
    rows, before, average = [], None, 0.0
    for second in range(math.ceil(ticks[1][0]), math.ceil(ticks[-1][0]) + 1):
        known = [t for t in ticks if t[0] <= second]
        change = math.log(known[-1][1] / (known[-2][1] if before is None else before))
        before, average = known[-1][1], 0.125 * abs(change) + 0.875 * average
        row = [second, before, change, known[-1][2], average]
        for n in (5, 15, 60):
            mids = [t[1] for t in known if t[0] >= second - n]
            changes = [math.log(b / a) for a, b in zip(mids, mids[1:])]
            row += [len(mids), statistics.pstdev(changes) if changes else 0.0, max(mids) - min(mids) if mids else 0.0]
        rows.append(tuple(row))
    return rows


@pytest.mark.parametrize("cuts", [[0, 303], [0, 1, 100, 220, 303]])
def test_live_features_equal_a_plain_replay(spark, tmp_path, cuts):
    rows = [r | {"best_bid": r["best_bid"] and 99.0 + r["source_sequence"] % 7, "best_ask": 101.0, "price": 100.0} for r in some_ticks(5, 300, 500)]
    end = {"event_ts": "2100-01-01T00:00:00Z", "ingest_ts": "2100-01-01T00:00:00Z", "product_id": "end", "price": 1.0}
    for low, high in zip(cuts, cuts[1:]):
        land(spark, rows[low:high] + [end] * (high == cuts[-1]), TICK, str(tmp_path / "landing"))
        run_live_features(spark.readStream.schema(TICK).parquet(str(tmp_path / "landing")), str(tmp_path / "rows"), str(tmp_path / "checkpoint"))
    columns = ["midprice", "return_1s", "spread_bps", "ewma_abs_return", "tick_count_5s", None, None, "tick_count_15s", "realized_vol_15s", "price_range_15s", "tick_count_60s", "realized_vol_60s", "price_range_60s"]
    got = {}
    for r in spark.read.parquet(str(tmp_path / "rows")).withColumn("second", F.unix_seconds("ts")).collect():
        assert got.setdefault((r.product_id, r.second), r) is r
    for product in ("A-USD", "B-USD"):
        ticks = []
        for r in rows:
            if r["product_id"] == product:
                mid = (r["best_bid"] + 101) / 2 if r["best_bid"] else 100.0
                ticks.append((datetime.fromisoformat(r["ingest_ts"]).timestamp(), mid, (101 - (r["best_bid"] or mid)) / mid * 1e4))
        want = plain_live_rows(sorted(ticks))
        assert sorted(second for p, second in got if p == product) == [row[0] for row in want]
        for second, *values in want:
            for name, value in zip(columns, values):
                assert name is None or getattr(got[product, second], name) == pytest.approx(value, abs=1e-9), name


def test_forecasts_are_published_and_then_judged(spark, tmp_path):
    cuts = [0, 250, 260, 603]
    cfg, spike_from, folder = FeatureConfig(chunk_bars=100), 0.0085, str(tmp_path / "table")
    weights = [0.0] * 5 + [1.0, -1.0] + [0.0] * 2 + [1.0]
    model = LogisticModel(list(MODEL_FEATURES), [0.0] * 10, [0.002] * 10, weights, -0.2, 0.55)
    rows = some_ticks(6, 600, 700)
    for low, high in zip(cuts, cuts[1:]):
        land(spark, rows[low:high], TICK, str(tmp_path / "landing"))
        stream = spark.readStream.schema(TICK).parquet(str(tmp_path / "landing"))
        job = ForecastOutcomes(spark, folder, model, spike_from, cfg)  # a new one, as after a restart
        job.follow(stream, f"{folder}/checkpoint", lambda batch, _: coerce_ticks(batch), finish=high == cuts[-1])
        if high != cuts[-1]:
            # The newest minute's forecasts are out, and their outcomes are not.
            newest = job.feed().agg(F.max("window_end_ts")).first()[0]
            waiting = job.outcomes().agg(F.sum("unresolved"), F.sum("scored")).first()
            assert job.forecasts().filter(F.col("window_end_ts") == newest).count() and 50 <= waiting[0] < waiting[1]

    ticks = coerce_ticks(spark.createDataFrame([tuple(r.get(f.name) for f in TICK) for r in rows], TICK))
    returns = {}
    for r in dense_bars_with_returns(ticks, cfg).orderBy(*KEYS).collect():
        returns.setdefault(r.product_id, []).append((r.window_end_ts, r.return_1s))
    want, scored = {}, set()
    for r in build_features(ticks, cfg).collect():
        values = [r[name] for name in MODEL_FEATURES]
        if any(v is None or not math.isfinite(v) for v in values):
            continue
        scored.add((r.product_id, r.window_end_ts))
        odds = 1 / (1 + math.exp(-(-0.2 + sum(w * v / 0.002 for w, v in zip(weights, values)))))
        following = [x for at, x in returns[r.product_id] if timedelta() < at - r.window_end_ts <= timedelta(seconds=60) and x is not None]
        case = (odds >= 0.55, statistics.stdev(following) >= spike_from) if len(following) >= 20 else None
        count = want.setdefault((r.product_id, r.window_end_ts.replace(second=0)), [0] * 6)
        count[0] += 1
        count[[None, (True, True), (True, False), (False, True), (False, False)].index(case) + 1] += 1
    got = {(r.product_id, r.minute): [r.scored, r.unresolved, r.hits, r.false_alarms, r.misses, r.quiet] for r in job.outcomes(drained=True).collect()}
    assert got == want and all(sum(column) for column in zip(*want.values()))
    published = [(r.product_id, r.window_end_ts) for r in job.forecasts().collect()]
    assert len(published) == len(set(published)) and set(published) <= scored
