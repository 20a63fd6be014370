"""Hourly and daily rollups, the keyed upsert and the reading grid."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from citygauge.operators import rollups
from citygauge.sources.warehouse import Warehouse
from helpers import dec, frame, reading, sensor, ts


def sample(spark):
    sensors = frame(spark, "sensor", [sensor(1, "a", 1, 1), sensor(2, "b", 1, 1, active=False),
                                      sensor(3, "c", 2, 1, active=False)])
    rows = frame(spark, "sensor_reading", [
        reading(1, 1, "1.0001", "2024-04-30 10:00:00", True), reading(2, 2, "2", "2024-04-30 10:59:59"),
        reading(3, 1, "7", "2024-04-30 11:00:00"), reading(4, 3, "4", "2024-04-30 10:30:00"),
        reading(5, 99, "4", "2024-04-30 10:30:00")])
    return sensors, rows


def test_hour_boundaries(spark):
    sensors, rows = sample(spark)
    snap = rollups.refresh_hourly_snapshot(rows, sensors, ts("2024-04-30 10:45:00")).orderBy("sensor_type_id")
    got = [(r.sensor_type_id, r.avg_value, r.reading_count, r.alert_count) for r in snap.collect()]
    assert got == [(1, dec("1.5001"), 2, 1), (2, dec("4.0000"), 1, 0)]  # 1.50005 rounds half up
    assert rollups.refresh_hourly_snapshot(rows, sensors, ts("2024-04-30 14:00:00")).count() == 0
    back = rollups.backfill_snapshots(rows, sensors, ts("2024-04-30 11:20:00"), hours=2).collect()
    assert sorted((r.sensor_type_id, r.snapshot_hour.hour) for r in back) == [(1, 10), (1, 11)]


def test_daily_default_date(spark):
    sensors, rows = sample(spark)
    daily = rollups.refresh_daily_summary(rows, sensors, ts("2024-05-01 06:00:00")).collect()
    assert {r.summary_date for r in daily} == {dt.date(2024, 4, 30)}
    assert {r.sensor_type_id: r.total_readings for r in daily} == {1: 3, 2: 1}
    assert all(r.health_score is None for r in daily)


def test_upsert_twice_changes_only_computed_at(spark, scratch):
    sensors, rows = sample(spark)
    wh = Warehouse(spark, scratch)
    snaps = rollups.hourly_rollup(rows, sensors)
    first = {(r.city_id, r.sensor_type_id, r.snapshot_hour): r
             for r in wh.upsert_snapshots(snaps, ts("2024-05-01 00:00:00")).collect()}
    wh.upsert_snapshots(snaps.where(F.col("sensor_type_id") == 1), ts("2024-05-02 00:00:00"))
    second = {(r.city_id, r.sensor_type_id, r.snapshot_hour): r for r in wh.snapshots().collect()}
    assert first.keys() == second.keys()
    for key, row in second.items():
        before = first[key]
        assert row.snapshot_id == before.snapshot_id and row.avg_value == before.avg_value
        assert (row.computed_at != before.computed_at) == (key[1] == 1)


def test_time_grid_and_missing(spark):
    sensors, rows = sample(spark)
    one = rollups.sensor_time_grid(sensors, ts("2024-04-30 10:00:00"), ts("2024-04-30 10:00:00")).collect()
    assert [(r.sensor_id, r.tick_at.hour) for r in one] == [(1, 10)]
    grid = rollups.sensor_time_grid(sensors, ts("2024-04-30 10:00:00"), ts("2024-04-30 10:31:00"))
    assert grid.count() == 4
    missing = rollups.missing_readings(sensors, rows, ts("2024-04-30 10:00:00"), ts("2024-04-30 11:00:00"))
    slots = sorted((r.slot_start.hour, r.slot_start.minute) for r in missing.collect())
    assert slots == [(10, 15), (10, 30), (10, 45)]


def test_uptime(spark):
    sensors, rows = sample(spark)
    out = rollups.sensor_uptime(sensors, rows, ts("2024-04-30 10:00:00"), ts("2024-04-30 10:45:00")).collect()
    assert [(r.sensor_id, r.expected_slots, r.observed_slots, r.uptime_pct) for r in out] == [(1, 3, 1, dec("33.33"))]


def test_uptime_keeps_the_slots_out_of_the_driver(spark):
    sensors, rows = frame(spark, "sensor", [sensor(1, "A")]), frame(spark, "sensor_reading", [])
    out = rollups.sensor_uptime(sensors, rows, ts("2024-04-30 10:00:00"), ts("2024-04-30 10:45:00"))
    outer = [x for x in out._jdf.queryExecution().executedPlan().toString().splitlines() if "LeftOuter" in x]
    assert outer and all("SortMergeJoin" in x for x in outer)
