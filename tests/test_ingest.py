"""Message decoding, sensor resolution, bulk shredding and batch ingest."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from citygauge.operators import ingest as ing
from citygauge.sources.warehouse import Warehouse
from helpers import dec, frame, lookups, reading, sensor, ts

ENQ = "2024-03-05 10:00:00"


def messages(spark, bodies):
    return frame(spark, "reading_message", [
        {"message_id": i + 1, "enqueued_at": ts(ENQ), "dequeue_count": 1, "body": b} for i, b in enumerate(bodies)])


def test_decode_reasons(spark):
    # Made-up queue bodies covering each decode path.
    bodies = [
        '{"sensor_code": "ab-1 ", "value": 12.34565, "timestamp": "2024-03-01T04:56:08+02:00"}',
        '{"SensorCode": "AB-1", "Value": 3}',
        '{oops', 'null', '', '   ', '[1, 2]',
        '{"sensor_code": "  ", "value": 1}',
        '{"value": 1}',
        '{"sensor_code": "AB-1", "value": "12.5"}',
        '{"sensor_code": "AB-1"}',
        '{"sensor_code": "AB-1", "value": null}',
        '{"sensor_code": "AB-1", "value": 1, "timestamp": "yesterday"}',
        '{"sensorCode": "AB-1", "value": 1e3, "timestamp": "2024-03-01T00:00:00.5Z"}',
    ]
    out = {r.message_id: r for r in ing.decode_messages(messages(spark, bodies)).collect()}
    assert set(out) == {1, 2, 3, 5, 6, 7, 10, 11, 12, 13, 14}
    assert out[1].reject_reason is None and out[1].sensor_code == "AB-1"
    assert out[1].reading_value == dec("12.3457")
    assert out[1].reading_at == dt.datetime(2024, 3, 1, 2, 56, 8)
    assert out[2].reject_reason is None and out[2].reading_at == dt.datetime(2024, 3, 5, 10, 0, 0)
    assert all(out[i].reject_reason == "malformed" for i in (3, 5, 6, 7))
    assert out[10].reject_reason == "malformed"
    assert out[11].reject_reason == "missing_value" and out[12].reject_reason == "missing_value"
    assert out[13].reject_reason == "malformed"
    assert out[14].reject_reason is None and out[14].reading_value == dec("1000.0000")
    letters = ing.dead_letters(messages(spark, bodies)).select("message_id").collect()
    assert sorted(r.message_id for r in letters) == [3, 5, 6, 7, 10, 13]


def test_resolve_prefers_active_lowest_id(spark):
    sensors = frame(spark, "sensor", [sensor(5, "AB-1"), sensor(3, "ab-1 "), sensor(2, "AB-1", active=False),
                                      sensor(9, "CD-2", active=False)])
    decoded = ing.decode_messages(messages(spark, [
        '{"sensor_code": "ab-1", "value": 1}', '{"sensor_code": "CD-2", "value": 1}',
        '{"sensor_code": " AB-1", "value": 1}', '{"sensor_code": "ZZ", "value": 1}']))
    res = {r.message_id: r for r in ing.resolve_sensors(decoded, sensors).collect()}
    assert res[1].sensor_id == 3 and res[1].reject_reason is None
    assert [res[i].reject_reason for i in (2, 3, 4)] == ["unknown_or_inactive"] * 3


def test_bulk_outcomes_and_summary(spark):
    *_, alert_types = lookups(spark)
    sensors = frame(spark, "sensor", [sensor(1, "S-1"), sensor(2, "S-2", active=False)])
    payloads = frame(spark, "bulk_payload", [
        {"payload_id": 1, "received_at": ts("2024-03-02 00:00:00"), "body":
            '[{"sensor_code": "S-1", "value": 1, "timestamp": "2024-03-01T10:00:00Z"},'
            ' {"sensor_code": "nope", "value": 2}, {"sensor_code": "s-2 ", "value": 3},'
            ' {"sensor_code": "S-1", "value": "x"}, null]'},
        {"payload_id": 2, "received_at": ts("2024-03-02 00:00:00"), "body": "   "},
        {"payload_id": 3, "received_at": ts("2024-03-02 00:00:00"), "body": "{}"},
        {"payload_id": 4, "received_at": ts("2024-03-02 00:00:00"), "body": "[]"}])
    shredded = ing.shred_bulk(payloads).collect()
    assert [(r.payload_id, r.position) for r in shredded] == [(1, i) for i in range(5)]
    outcomes, readings, alerts = ing.bulk_outcomes(payloads, sensors, None, alert_types)
    got = {r.position: r.outcome for r in outcomes.collect()}
    assert got == {0: "success", 1: "failed", 2: "failed", 3: "skipped", 4: "skipped"}
    summary = {r.payload_id: (r.success_count, r.failed_count, r.skipped_count, r.status)
               for r in ing.bulk_summary(payloads, outcomes).collect()}
    assert summary == {1: (1, 2, 2, "partial"), 2: (0, 0, 0, "rejected"), 3: (0, 0, 0, "ok"), 4: (0, 0, 0, "ok")}
    stamped, _, _ = ing.bulk_outcomes(payloads, sensors, None, alert_types, arrival_stamped=True)
    times = {r.position: r.reading_at for r in stamped.collect()}
    assert (times[1] - times[0]).microseconds == 1


def test_message_ingest_is_idempotent(spark, scratch):
    *_, alert_types = lookups(spark)
    sensors = frame(spark, "sensor", [sensor(1, "S-1")])
    stored = frame(spark, "sensor_reading", [reading(i, 1, v, f"2024-03-01 0{i}:00:00")
                                             for i, v in [(1, 9), (2, 10), (3, 11)]])
    msgs = messages(spark, ['{"sensor_code": "S-1", "value": 13.0001, "timestamp": "2024-03-01T05:00:00Z"}',
                            '{"sensor_code": "S-1", "value": 10, "timestamp": "2024-03-01T04:00:00Z"}',
                            '{oops'])
    wh = Warehouse(spark, scratch)
    for _ in range(2):
        outcomes, readings, alerts, letters = ing.message_outcomes(msgs, sensors, stored, alert_types)
        wh.append_readings(readings)
        wh.append_alerts(alerts)
        wh.append_dead_letters(letters)
    rows = {r.message_id: r for r in outcomes.collect()}
    # Message 1 sees the stored readings and message 2 (10 at 04:00): mean 10, std 0.8165.
    assert rows[1].outcome == "accepted" and rows[1].is_anomaly and rows[1].alert_raised
    assert rows[3].outcome == "dead_letter" and rows[3].reading_id is None
    assert wh.readings().count() == 2 and spark.read.parquet(wh.path("alert")).count() == 1
    assert spark.read.parquet(wh.path("dead_letter")).count() == 1
    ids = [r.reading_id for r in wh.readings().collect()]
    assert len(set(ids)) == 2 and min(ids) > 3


def test_touch_sensors(spark):
    sensors = frame(spark, "sensor", [sensor(1, "A"), sensor(2, "B")])
    touched = ing.touch_sensors(sensors, spark.createDataFrame([(1,), (1,)], "sensor_id bigint"),
                                ts("2024-05-01 00:00:00"))
    got = {r.sensor_id: r.updated_at for r in touched.collect()}
    assert got[1] != got[2] and touched.columns == sensors.columns
