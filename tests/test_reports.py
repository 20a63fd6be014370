"""Reports, views and serving queries on hand-made tables with the edge cases that matter."""

from __future__ import annotations

from citygauge.plans import reports, serving, views
from helpers import dec, frame, lookups, reading, sensor, ts

AS_OF = ts("2024-05-01 00:00:00")


def test_dense_rank_keeps_ties(spark):
    _, cities, types, _ = lookups(spark)
    sensors = frame(spark, "sensor", [sensor(i, f"s-{i} ") for i in range(1, 6)])
    rows = []
    for sid in range(1, 5):
        rows += [reading(sid * 10, sid, 1, "2024-04-30 10:00:00", anomaly=True),
                 reading(sid * 10 + 1, sid, 1, "2024-04-30 11:00:00")]
    rows += [reading(60, 5, 1, "2024-04-30 10:00:00"), reading(61, 99, 1, "2024-04-30 10:00:00", anomaly=True)]
    out = reports.top_anomalous_sensors(frame(spark, "sensor_reading", rows), sensors, types, cities, AS_OF).collect()
    assert [(r.city_name, r.city_rank) for r in out] == [("North", 1)] * 4 + [("North", 2)]
    assert out[0].sensor_code == "S-1" and out[0].anomaly_rate_pct == dec("50.00")


def test_rollup_levels(spark):
    _, cities, types, _ = lookups(spark)
    sensors = frame(spark, "sensor", [sensor(1, "A", 1, 1), sensor(2, "B", 2, 1), sensor(3, "C", 1, 2)])
    rows = [reading(1, 1, 10, "2024-04-30 10:00:00", True), reading(2, 2, 20, "2024-04-30 10:00:00"),
            reading(3, 3, 30, "2024-04-30 10:00:00"), reading(4, 3, 31, "2024-04-30 11:00:00")]
    out = reports.city_type_rollup(frame(spark, "sensor_reading", rows), sensors, types, cities, AS_OF).collect()
    assert [(r.city_name, r.sensor_type, r.row_type) for r in out] == [
        ("North", "AIR_QUALITY", "DETAIL"), ("North", "TRAFFIC", "DETAIL"), ("North", "ALL TYPES", "CITY_SUBTOTAL"),
        ("South", "AIR_QUALITY", "DETAIL"), ("South", "ALL TYPES", "CITY_SUBTOTAL"),
        ("ALL CITIES", "ALL TYPES", "GRAND_TOTAL")]
    assert out[-1].sensor_count == 3 and out[-1].reading_count == 4 and out[-1].avg_reading == dec("22.75")
    assert out[2].anomaly_rate_pct == dec("50.00")


def test_alert_minutes_and_sla(spark):
    _, cities, _, alert_types = lookups(spark)
    sensors = frame(spark, "sensor", [sensor(1, "a"), sensor(2, "b")])
    alerts = frame(spark, "alert", [
        {"alert_id": 1, "sensor_id": 1, "alert_type_id": 4, "trigger_value": dec(1), "threshold_value": dec(1),
         "alert_raised_at": ts("2024-04-30 10:00:59"), "alert_resolved_at": ts("2024-04-30 10:31:00"),
         "is_resolved": True},
        {"alert_id": 2, "sensor_id": 2, "alert_type_id": 4, "trigger_value": dec(1), "threshold_value": dec(1),
         "alert_raised_at": ts("2024-04-30 11:00:00"), "is_resolved": True},
        {"alert_id": 3, "sensor_id": 1, "alert_type_id": 4, "trigger_value": dec(1), "threshold_value": dec(1),
         "alert_raised_at": ts("2024-04-30 12:00:00"), "alert_resolved_at": ts("2024-04-30 12:10:00"),
         "is_resolved": False}])
    resp = {r.alert_id: r for r in views.alert_response(alerts, sensors, cities, alert_types).collect()}
    assert resp[1].resolution_minutes == 31 and resp[1].sla_status == "SLA_BREACHED_MINOR"
    assert resp[2].sla_status == "SLA_BREACHED_MAJOR" and resp[3].sla_status == "OPEN"
    assert [resp[i].cumulative_alert_count for i in (1, 2, 3)] == [1, 1, 2]
    assert resp[1].avg_resolution_minutes_by_type == 20.5
    sla = reports.alert_sla_report(alerts, alert_types, sensors, cities, AS_OF).collect()
    assert len(sla) == 1 and sla[0].sla_compliance_pct is None and sla[0].involved_sensors == "A, B"
    assert (sla[0].resolved_31_to_120, sla[0].resolved_alerts, sla[0].open_alerts) == (1, 2, 1)


def test_status_and_scorecard(spark):
    countries, cities, types, _ = lookups(spark)
    sensors = frame(spark, "sensor", [sensor(1, "a"), sensor(2, "b"), sensor(3, "c", active=False),
                                      sensor(4, "d", 1, 2)])
    rows = [reading(1, 1, 5, "2024-04-30 23:45:00"), reading(2, 2, 5, "2024-04-30 23:44:59"),
            reading(3, 4, 5, "2024-04-30 23:50:00", True)]
    alerts = frame(spark, "alert", [
        {"alert_id": i, "sensor_id": 1, "alert_type_id": 1, "trigger_value": dec(1), "threshold_value": dec(1),
         "alert_raised_at": ts("2024-04-30 20:00:00"), "is_resolved": False} for i in range(11)])
    status = {r.sensor_id: r.sensor_status for r in views.sensor_status(
        sensors, types, cities, frame(spark, "sensor_reading", rows), alerts, AS_OF).collect()}
    assert status == {1: "ALERT", 2: "STALE", 3: "OFFLINE", 4: "ANOMALY"}
    card = {r.city_id: r for r in views.city_health_scorecard(
        countries, cities, sensors, types, frame(spark, "sensor_reading", rows), alerts, AS_OF).collect()}
    assert card[1].health_score == 0 and card[3].health_score == 100 and card[3].air_quality_avg is None
    assert card[2].health_score == 95 and card[2].air_quality_anomalies == 1
    assert (card[3].health_rank, card[2].health_rank, card[1].health_rank) == (1, 2, 3)


def test_paging_clamps(spark):
    assert serving.page_bounds(0, 0) == (1, 10)
    assert serving.page_bounds(3, 5000) == (3, 1000)
    _, cities, types, _ = lookups(spark)
    sensors = frame(spark, "sensor", [sensor(1, "a")])
    rows = frame(spark, "sensor_reading", [reading(i, 1, i, f"2024-04-30 {i:02d}:00:00") for i in range(12)])
    page = serving.search_readings(rows, sensors, types, cities, type_code="air_quality ", page=2, page_size=5)
    assert [r.reading_id for r in page.collect()] == [6, 5, 4, 3, 2]
    total = serving.search_readings_total(rows, sensors, types, cities, from_ts=ts("2024-04-30 02:00:00"),
                                          to_ts=ts("2024-04-30 04:00:00")).first()
    assert total.total_count == 3


def test_hierarchy_shape(spark):
    countries, cities, types, _ = lookups(spark)
    sensors = frame(spark, "sensor", [sensor(1, "a"), sensor(2, "b", active=False), sensor(3, "c", 2, 2)])
    rows = reports.sensor_hierarchy(countries, cities, sensors, types).collect()
    assert [r.depth for r in rows].count(3) == 2 and [r.depth for r in rows].count(2) == 2
    assert rows[0].path == "Alpha" and rows[0].tree_node == "Alpha"
    assert any(r.path == "Alpha > North  > AIR_QUALITY > a" and r.tree_node == "      a" for r in rows)


def test_city_documents_nest(spark):
    _, cities, types, _ = lookups(spark)
    sensors = frame(spark, "sensor", [sensor(2, "b"), sensor(1, "a"), sensor(3, "c", active=False)])
    rows = frame(spark, "sensor_reading", [reading(1, 1, 5, "2024-04-30 10:00:00"),
                                           reading(2, 1, 6, "2024-04-30 10:00:00")])
    docs = {r.city_id: r for r in reports.city_documents(cities, sensors, types, rows).collect()}
    assert [s.sensor_id for s in docs[1].sensors] == [1, 2]
    assert docs[1].sensors[0].latest_reading.reading_value == dec(6)
    assert docs[1].sensors[1].latest_reading is None and docs[2].sensors is None


def test_reading_context_blocks_do_not_change_results(spark, small):
    from citygauge.sources.tables import Tables
    t = Tables(spark, small)
    args = (t.sensor_reading, t.sensor, t.sensor_type, t.city, AS_OF, 24 * 30)
    whole = {r.reading_id: tuple(r) for r in reports.reading_context(*args).collect()}
    pieces = {r.reading_id: tuple(r) for r in reports.reading_context(*args, block_rows=48).collect()}
    assert whole == pieces and len(whole) > 1000


def test_recent_tail_top_k_equals_full_sort(spark):
    import datetime as dt
    countries, cities, types, _ = lookups(spark)
    sensors = frame(spark, "sensor", [sensor(i, f"s-{i}", 1 + i % 3, 1 + i % 2) for i in range(1, 7)])
    start = dt.datetime(2024, 3, 1)
    # Sparse readings over several weeks, so the first one-day window holds too few groups.
    rows = [reading(i, 1 + i % 7, i % 11, (start + dt.timedelta(hours=17 * i)).isoformat(sep=" "))
            for i in range(1, 60)]
    readings = frame(spark, "sensor_reading", rows)
    got = [tuple(r) for r in serving.sensor_performance(readings, sensors, types, cities, countries, 12).collect()]
    everything = serving._performance(readings, sensors, types, cities, countries,
                                      __import__("pyspark.sql.functions", fromlist=["F"]).date_trunc(
                                          "hour", "reading_at"))
    full = [tuple(r) for r in everything.orderBy(everything.reading_hour.desc(), "sensor_code", "sensor_id")
            .limit(12).collect()]
    assert got == full and len(got) == 12
