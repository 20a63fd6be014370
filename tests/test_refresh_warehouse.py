"""The warehouse refresh against a rollup of all readings at once, over repeated and mixed runs."""

from __future__ import annotations

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from citygauge.jobs import ingest
from citygauge.operators.baseline import flag_anomalies
from citygauge.sources.tables import Tables
from citygauge.sources.warehouse import Warehouse


def expected_days(t, new, flags):
    """Row by row: figures per (city, date, type) over stored readings and new ones with their flags."""
    place = {s.sensor_id: (s.city_id, s.sensor_type_id) for s in t.sensor.collect()}
    resolved = {r.alert_id for r in t.alert_resolution.collect()}
    days = defaultdict(lambda: [[], 0, 0, 0])
    rows = [(r.sensor_id, r.reading_at, r.reading_value, r.is_anomaly, False) for r in t.sensor_reading.collect()]
    rows += [(r.sensor_id, r.reading_at, r.reading_value, flags[r.reading_id], True) for r in new]
    for sensor, at, value, flag, is_new in rows:
        if sensor in place:
            city, kind = place[sensor]
            day = days[city, at.date(), kind]
            day[0].append(value)
            day[1] += is_new
            day[2] += flag
            day[3] += is_new and flag
    for a in t.alert.collect():
        key = (place[a.sensor_id][0], a.alert_raised_at.date(), place[a.sensor_id][1]) if a.sensor_id in place else None
        if key in days and not a.is_resolved and a.alert_id not in resolved:
            days[key][3] += 1
    return {(*key, (sum(v) / len(v)).quantize(Decimal("0.0001"), ROUND_HALF_UP), min(v), max(v), len(v), new, flagged,
             still_open) for key, (v, new, flagged, still_open) in days.items()}


def test_refresh_equals_rollup_of_everything(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    t, wh = Tables(spark, root), Warehouse(spark, scratch)
    first = {tuple(r) for r in ingest.refresh_warehouse(spark, root, warehouse=scratch).collect()}
    new = wh.readings().collect()
    columns = ["reading_id", "sensor_id", "reading_at", "reading_value"]
    everything = t.sensor_reading.select(*columns).unionByName(wh.readings().select(*columns))
    flags = {r.reading_id: r.is_anomaly for r in flag_anomalies(everything).collect()}
    assert all(r.is_anomaly == flags[r.reading_id] for r in new)
    assert first == expected_days(t, new, flags)

    # The same input again: the same report, and no day is read again.
    tables = ("sensor_reading", "alert", "dead_letter", "analytics_snapshot", "city_daily_summary")
    held = {name: spark.read.parquet(wh.path(name)).count() for name in tables}
    assert {tuple(r) for r in ingest.refresh_warehouse(spark, root, warehouse=scratch).collect()} == first
    assert {name: spark.read.parquet(wh.path(name)).count() for name in tables} == held
    assert wh.refresh_partials(t.sensor_reading, t.sensor).count() == 0
    daily = {(r.city_id, r.summary_date, r.sensor_type_id): r.total_readings
             for r in spark.read.parquet(wh.path("city_daily_summary")).collect()}
    assert daily == {r[:3]: r[6] for r in first}

    # Readings of another job: only their days are read, and all figures stay those of a full rollup.
    late = wh.readings().limit(3).withColumn("reading_id", F.col("reading_id") + 7_000_000)
    wh.append_readings(wh.materialize(late.drop("reading_date"), "late"))
    again = wh.refresh_partials(t.sensor_reading, t.sensor)
    days = {r.reading_date for r in late.collect()}
    assert {r.day for r in again.select("day").distinct().collect()} == days
    assert wh.partials().agg(F.sum("n")).first()[0] == sum(r[6] for r in first) + 3
