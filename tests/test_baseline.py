"""The trailing-baseline anomaly rule against hand-made cases and a naive per-row loop."""

from __future__ import annotations

import math
import os
from decimal import ROUND_HALF_UP, Decimal

from citygauge.operators.baseline import flag_anomalies, score_new_readings
from citygauge.operators.ingest import raise_alerts
from citygauge.sources.tables import Tables
from helpers import dec, frame, lookups, reading

Q = Decimal("0.0001")


def naive(rows):
    """Per-row loop over the rule: baseline in [t - 24 h, t), rounded mean and sample deviation."""
    out = {}
    for rid, sid, value, at in rows:
        window = [v for (_, s2, v, t2) in rows if s2 == sid and at - 86400e6 <= t2 < at]
        n = len(window)
        mean = (sum(window) / n).quantize(Q, ROUND_HALF_UP) if n else None
        std = None
        if n >= 2:
            m = sum(window) / n
            std = Decimal(math.sqrt(sum((x - m) ** 2 for x in window) / (n - 1))).quantize(Q, ROUND_HALF_UP)
        out[rid] = bool(std is not None and std > 0 and abs(value - mean) > 3 * std)
    return out


def test_three_sigma_examples(spark):
    hist = [reading(i, 1, v, f"2024-03-01 0{i}:00:00") for i, v in [(1, 9), (2, 10), (3, 11)]]
    probes = [reading(10 + i, 1, v, "2024-03-01 05:00:00") for i, v in enumerate(["13", "13.0001", "6.9999"])]
    results = {}
    for probe in probes:
        df = frame(spark, "sensor_reading", hist + [probe])
        row = flag_anomalies(df).where(f"reading_id = {probe['reading_id']}").first()
        results[probe["reading_id"]] = row
    assert [results[i].is_anomaly for i in (10, 11, 12)] == [False, True, True]
    assert results[10].baseline_mean == dec("10.0000") and results[10].baseline_std == dec("1.0000")


def test_stored_threshold_is_upper_bound(spark):
    *_, alert_types = lookups(spark)
    hist = [reading(i, 1, v, f"2024-03-01 0{i}:00:00") for i, v in [(1, 9), (2, 10), (3, 11)]]
    rows = hist + [reading(11, 1, "13.0001", "2024-03-01 05:00:00"), reading(12, 2, "5", "2024-03-01 05:00:00")]
    flagged = flag_anomalies(frame(spark, "sensor_reading", rows))
    alerts = raise_alerts(flagged, alert_types).collect()
    assert [(a.reading_id, a.threshold_value, a.alert_type_id, a.is_resolved) for a in alerts] == \
        [(11, dec("13.0000"), 1, False)]
    # Without an anomaly alert type there are no alerts.
    assert raise_alerts(flagged, alert_types.where("alert_type_id = 2"), None).count() == 0
    fixed = raise_alerts(flagged, alert_types, threshold=dec("99")).first()
    assert fixed.threshold_value == dec("99.0000")


def test_boundaries(spark):
    rows = [reading(1, 1, 5, "2024-03-01 00:00:00"), reading(2, 1, 5, "2024-03-01 00:00:00"),
            reading(3, 1, 7, "2024-03-01 12:00:00"), reading(4, 1, 100, "2024-03-02 00:00:00"),
            reading(5, 1, 100, "2024-03-02 00:00:00")]
    res = {r.reading_id: r for r in flag_anomalies(frame(spark, "sensor_reading", rows)).collect()}
    # A reading exactly 24 h older is in the baseline; one at the same instant is not.
    assert res[4].baseline_mean == dec("5.6667")
    assert res[4].baseline_std is not None and res[4].is_anomaly
    assert res[5].baseline_mean == res[4].baseline_mean
    # One earlier reading (or none) never flags; a constant history never flags.
    assert res[1].baseline_mean is None and not res[1].is_anomaly
    assert res[3].baseline_std == dec("0.0000") and not res[3].is_anomaly


def test_matches_naive_loop_on_odd_tables(spark, odd):
    readings = Tables(spark, odd).sensor_reading
    got = {r.reading_id: r.is_anomaly for r in flag_anomalies(readings).collect()}
    rows = [(r.reading_id, r.sensor_id, r.reading_value, r.reading_at.timestamp() * 1e6)
            for r in readings.select("reading_id", "sensor_id", "reading_value", "reading_at").collect()]
    assert got == naive(rows)


def test_new_readings_see_stored_and_each_other(spark):
    stored = frame(spark, "sensor_reading", [reading(1, 1, 9, "2024-03-01 01:00:00"),
                                             reading(2, 1, 10, "2024-03-01 02:00:00")])
    new = frame(spark, "sensor_reading", [reading(3, 1, 11, "2024-03-01 03:00:00"),
                                          reading(4, 1, 13.0001, "2024-03-01 04:00:00")])
    scored = {r.reading_id: r for r in score_new_readings(new, stored, ["reading_id"]).collect()}
    assert scored[4].baseline_mean == dec("10.0000") and scored[4].is_anomaly
    assert scored[3].baseline_mean == dec("9.5000")


def test_dense_sensor_on_minute_and_day_edges(spark):
    import datetime as dt
    import random
    rnd = random.Random(7)
    base = dt.datetime(2024, 3, 1, 0, 0, 0)
    rows, rid = [], 0
    # One busy sensor: bursts inside single minutes, readings exactly on minute and 24 h boundaries,
    # repeated instants; plus a sparse second sensor.
    for minute in list(range(0, 30)) + list(range(1430, 1475)) + [2879, 2880, 2881]:
        for k in range(rnd.randint(1, 6)):
            micros = rnd.choice([0, 0, 999_999, rnd.randint(0, 59_999_999)])
            at = base + dt.timedelta(minutes=minute, microseconds=micros)
            rid += 1
            value = 999 if rid % 37 == 0 else round(rnd.uniform(0, 50), 4)
            rows.append(reading(rid, 1, value, at.isoformat(sep=" ")))
    for h in range(0, 60, 7):
        rid += 1
        rows.append(reading(rid, 2, rnd.choice([5, 5, 80]), (base + dt.timedelta(hours=h)).isoformat(sep=" ")))
    df = frame(spark, "sensor_reading", rows)
    got = {r.reading_id: r.is_anomaly for r in flag_anomalies(df).collect()}
    plain = [(r["reading_id"], r["sensor_id"], r["reading_value"], r["reading_at"].timestamp() * 1e6) for r in rows]
    assert got == naive(plain)
    assert any(got.values())
