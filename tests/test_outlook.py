"""Threshold alerts, drift, measurements, the forecast and the city overview on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from citygauge.jobs import views
from citygauge.operators.measures import daily_measures
from citygauge.operators.proximity import near_pairs, sensor_drift
from citygauge.operators.thresholds import threshold_alerts
from citygauge.plans.forecast import forecast_hourly
from helpers import dec, frame, lookups, reading, sensor, ts


def registered(code, critical):
    return {"sensor_code": code, "thresholds": None if critical is None else (1.0, critical)}


def test_threshold_alerts(spark):
    sensors = frame(spark, "sensor", [sensor(1, "A-1", active=False), sensor(2, "a-1 "), sensor(3, "B-1"), sensor(4, "C-1")])
    registry = frame(spark, "sensor_registry", [
        registered("a-1", 9.0), registered("A-1 ", 5.00005), registered("A-1", None), registered("A-1", -1e300),
        registered("B-1", float("nan")), registered("B-1", 1e15), registered(None, 0.0)])
    readings = frame(spark, "sensor_reading", [
        reading(1, 1, "5.0001", "2031-01-01 00:00:00"), reading(2, 1, "5.0002", "2031-01-01 00:00:00"),
        reading(3, 2, "5.0002", "2031-01-01 00:00:00", True), reading(4, 2, "5.0002", "2031-01-01 00:00:00", True),
        reading(5, 3, "99999999999999", "2031-01-01 00:00:00"), reading(6, 4, "7", "2031-01-01 00:00:00"),
        reading(7, 99, "7", "2031-01-01 00:00:00")])
    kinds = lookups(spark)[3]
    found = threshold_alerts(readings, sensors, registry, kinds).collect()
    assert sorted((r.reading_id, r.sensor_id, r.alert_type_id, r.threshold_value) for r in found) == [
        (2, 1, 2, dec("5.0001")), (3, 2, 2, dec("5.0001")), (4, 2, 2, dec("5.0001"))]
    assert len({r.alert_id for r in found}) == 3
    assert threshold_alerts(readings, sensors, registry, kinds.where("alert_type_id <> 2")).count() == 0


def test_near_pairs_across_the_date_line_and_the_pole(spark):
    places = spark.createDataFrame(
        [(1, 179.9999, 0.0), (2, -179.9999, 0.0), (3, 10.0, 89.9999), (4, -170.0, 89.9999), (5, 0.0, 0.0), (6, 0.0, 0.0),
         (7, None, 0.0), (8, 0.0, 90.5), (9, 0.0, 0.01)], "id int, lng double, lat double")
    assert sorted((r.id_a, r.id_b) for r in near_pairs(places, "id", 100.0).collect()) == [(1, 2), (3, 4), (5, 6)]


def located(sid, latitude, type_id=1):
    return {**sensor(sid, f"S-{sid}", type_id), "latitude": latitude and dec(latitude), "longitude": dec("10")}


@pytest.mark.parametrize("level", ["0", "90000000000000"])
def test_drift_is_measured_against_neighbours(spark, level):
    sensors = frame(spark, "sensor", [located(1, "50"), located(2, "50.001"), located(3, "50.002"), located(4, "50", 2),
                                      located(5, None), located(6, "51")])
    rows = []
    for n, day in enumerate((1, 2, 5)):
        at = f"2031-01-0{day} 12:00:00"
        # Sensor 1 gains 0.5 a day; the others stay level, and all types share the level.
        for sid, value in ((1, dec("0.5") * day), (2, dec(1)), (3, dec(3)), (4, dec(n)), (5, dec(n)), (6, dec(n))):
            rows.append(reading(len(rows), sid, dec(level) + value, at))
    rows.append(reading(100, 2, dec(level) + 50, "2031-01-09 00:00:00"))
    found = {r.sensor_id: r for r in sensor_drift(frame(spark, "sensor_reading", rows), sensors).collect()}
    assert sorted(found) == [1, 2, 3]
    assert found[1].compared_days == 3 and found[1].drift_per_day == pytest.approx(0.5, abs=1e-6)
    assert found[1].mean_difference == pytest.approx(0.5 * 8 / 3 - 2, abs=1e-6)
    assert found[2].drift_per_day == pytest.approx(-0.25, abs=1e-6)


def test_measures_equal_sorted_lists(spark):
    pick = random.Random(5)
    events, groups = [], {}
    for n in range(400):
        city = pick.choice(["X", "x", None])
        day = pick.choice([1, 2])
        raw = {name: pick.choice([pick.gauss(0, 100), 5.0, -0.0, 1e-9, None, float("nan"), float("-inf")])
               for name in pick.sample(["pm25", "PM25", "new "], 2)}
        events.append({"timestamp": ts(f"2031-01-0{day} 23:59:59"), "metadata": city and ("S", city, "AIR"), "raw": raw})
        for name, value in raw.items():
            if value is not None and math.isfinite(value):
                groups.setdefault((city, dt.date(2031, 1, day), name), []).append(value)
    events += [{"timestamp": ts("2031-01-01 00:00:00"), "raw": None}, {"timestamp": ts("2031-01-01 00:00:00"), "raw": {}}]

    def percentile(values, p):
        place = p * (len(values) - 1)
        low, high = values[math.floor(place)], values[math.ceil(place)]
        return low + (high - low) * (place - math.floor(place))

    found = daily_measures(frame(spark, "sensor_event", events)).collect()
    assert {(r.city, r.event_date, r.measure) for r in found} == set(groups) and len(found) == len(groups)
    for r in found:
        values = sorted(groups[r.city, r.event_date, r.measure])
        assert r.sensor_type == (r.city and "AIR") and r.value_count == len(values)
        assert (r.avg_value, r.min_value, r.max_value, r.median, r.p95) == pytest.approx(
            (sum(values) / len(values), values[0], values[-1], percentile(values, 0.5), percentile(values, 0.95)), abs=1e-9)


def hourly(spark, series, end, hours):
    """One reading an hour up to ``end`` for each (city, value by hour of history)."""
    sensors = frame(spark, "sensor", [sensor(city, f"S-{city}", 1, city) for city in series])
    rows = [{**reading(0, city, round(value(at), 4), str(at.replace(tzinfo=None))), "reading_id": city * 10_000 + n}
            for city, value in series.items() for n in range(hours)
            for at in [end - dt.timedelta(hours=hours - n)]]
    return frame(spark, "sensor_reading", rows), sensors


def test_forecast_carries_patterns_on(spark):
    end = ts("2031-03-01 05:00:00")
    patterns = {1: lambda at: 42.0, 2: lambda at: at.hour * 3.0 + (70 if at.hour == 8 else 0),
                3: lambda at: (at.weekday() * 24 + at.hour) * 37 % 101, 4: lambda at: 0.0}
    readings, sensors = hourly(spark, patterns, end, 672)
    later = readings.where("reading_id = 10000").select(
        *[F.lit(end + dt.timedelta(minutes=5)).alias(c) if c == "reading_at" else F.col(c) for c in readings.columns])
    found = forecast_hourly(readings.union(later), sensors, end + dt.timedelta(minutes=59)).collect()
    assert len(found) == 4 * 24
    for r in found:
        at = r.forecast_hour.replace(tzinfo=dt.timezone.utc)
        assert end <= at < end + dt.timedelta(hours=24)
        assert r.predicted_value == pytest.approx(patterns[r.city_id](at), abs=1e-6)


def test_forecast_from_little_history(spark):
    end = ts("2031-03-01 05:00:00")
    readings, sensors = hourly(spark, {1: lambda at: at.hour}, end, 3)
    found = forecast_hourly(readings, sensors, end, 200).collect()
    assert len(found) == 200 and all(r.predicted_value == pytest.approx(3.0) for r in found)
    assert forecast_hourly(readings, sensors, "2030-01-01T00:00:00").count() == 0


def test_forecast_takes_no_noise_for_a_pattern(spark, small):
    """The bundled readings scatter around a level, so their plain mean is hard to beat on days not seen yet."""
    from citygauge.operators.rollups import hourly_rollup
    from citygauge.sources.tables import Tables
    t = Tables(spark, small)
    readings = t.sensor_reading.cache()
    ours, plain = 0.0, 0.0
    for day in (10, 17, 24, 30):
        start = ts(f"2024-04-{day} 00:00:00")
        actual = hourly_rollup(readings, t.sensor, start, start + dt.timedelta(hours=24)).withColumnRenamed("snapshot_hour", "forecast_hour")
        level = hourly_rollup(readings, t.sensor, end=start).groupBy("city_id", "sensor_type_id").agg(F.avg("avg_value").alias("level"))
        errors = (forecast_hourly(readings, t.sensor, start).join(actual, ["city_id", "sensor_type_id", "forecast_hour"])
                  .join(level, ["city_id", "sensor_type_id"])
                  .agg(F.sum(F.abs(F.col("predicted_value") - F.col("avg_value"))), F.sum(F.abs(F.col("level") - F.col("avg_value")))).first())
        ours, plain = ours + float(errors[0]), plain + float(errors[1])
    readings.unpersist()
    assert 0 < ours <= 1.01 * plain


def test_city_overview_adds_up(spark, small):
    rows = views.city_overview(spark, small).collect()
    assert len({r.city_id for r in rows}) == len(rows) == spark.table("city_health_scorecard").count()
    assert sum(r.sensors for r in rows) == spark.table("sensor_status").count()
    status = spark.table("alert_response").groupBy("sla_status").count().collect()
    counts = {r.sla_status: r["count"] for r in status}
    assert sum(r.open_alerts for r in rows) == counts["OPEN"]
    assert sum(r.breached_alerts for r in rows) == counts["SLA_BREACHED_MINOR"] + counts["SLA_BREACHED_MAJOR"]
    latest = {}
    for r in spark.table("hourly_trend").where("type_code = 'AIR_QUALITY'").collect():
        latest[r.city_id] = max(latest.get(r.city_id, (r.hour_bucket,)), (r.hour_bucket, r.hourly_avg, r.rolling_24_avg))
    assert {r.city_id: (r.air_quality_avg, r.air_quality_rolling_24_avg) for r in rows if r.air_quality_avg is not None} == {
        city: found[1:] for city, found in latest.items()}
