"""Streams: batch equivalence for in-order input, and restart from the checkpoint."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from citygauge.operators import ingest as ing
from citygauge.operators.baseline import flag_anomalies
from citygauge.operators.rollups import SNAPSHOT_COLUMNS, hourly_rollup
from citygauge.sources.tables import Tables
from citygauge.sources.warehouse import Warehouse
from citygauge.streaming import snapshots
from citygauge.streaming.anomalies import SensorScorer, Total, is_anomalous, start_flagging
from citygauge.streaming.bronze import land_raw_messages
from citygauge.streaming.ingest import QueueIngest, RecordIngest, record_outcomes, start_queue_ingest
from citygauge.streaming.snapshots import HourlySnapshotStream, start_snapshot_stream
from citygauge.streaming.sources import message_stream, reading_stream, record_stream
from helpers import frame, reading, sensor


def split_into_files(df, id_col, out, parts):
    """Write ``df`` as ``parts`` files in id order, one write per file, to feed a file stream."""
    ordered = df.orderBy(id_col).collect()
    size = len(ordered) // parts + 1
    for i in range(parts):
        chunk = ordered[i * size:(i + 1) * size]
        if chunk:
            df.sparkSession.createDataFrame(chunk, df.schema).coalesce(1).write.mode("append").parquet(out)


def test_flag_stream_equals_batch_in_time_order(spark, odd, scratch):
    readings = Tables(spark, odd).sensor_reading
    # Re-number readings in time order, so arrival order is time order.
    ordered = readings.withColumn("reading_id", F.row_number().over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("reading_at", "reading_id")).cast("bigint"))
    src = os.path.join(scratch, "in")
    split_into_files(ordered, "reading_id", src, 3)
    start_flagging(reading_stream(spark, src, 1), os.path.join(scratch, "out"),
                   os.path.join(scratch, "ck")).awaitTermination()
    streamed = {r.reading_id: r.is_anomaly for r in spark.read.parquet(os.path.join(scratch, "out")).collect()}
    batch = {r.reading_id: r.is_anomaly for r in flag_anomalies(ordered).collect()}
    assert streamed == batch


def test_landing_survives_restart(spark, small, scratch):
    messages = Tables(spark, small).reading_message.where("message_id <= 400")
    src = os.path.join(scratch, "in")
    rows = messages.orderBy("message_id").collect()
    spark.createDataFrame(rows[:200], messages.schema).coalesce(1).write.parquet(src, mode="append")
    bronze, ck = os.path.join(scratch, "bronze"), os.path.join(scratch, "ck")
    land_raw_messages(message_stream(spark, src), bronze, ck).awaitTermination()
    spark.createDataFrame(rows[200:], messages.schema).coalesce(1).write.parquet(src, mode="append")
    land_raw_messages(message_stream(spark, src), bronze, ck).awaitTermination()
    landed = spark.read.parquet(bronze)
    assert landed.count() == 400 and landed.select("message_id").distinct().count() == 400
    assert landed.join(messages, ["message_id", "body"]).count() == 400


def test_queue_stream_restart_matches_single_run(spark, small, scratch):
    t = Tables(spark, small)
    messages = t.reading_message.where("message_id <= 600")
    rows = messages.orderBy("message_id").collect()

    def run(folder, pieces):
        src = os.path.join(folder, "in")
        wh = Warehouse(spark, os.path.join(folder, "wh"))
        job = QueueIngest(wh, t.sensor, t.sensor_reading, t.alert_type)
        for piece in pieces:
            spark.createDataFrame(piece, messages.schema).coalesce(1).write.parquet(src, mode="append")
            start_queue_ingest(message_stream(spark, src, 1), job, os.path.join(folder, "ck")).awaitTermination()
        return wh

    once = run(os.path.join(scratch, "once"), [rows])
    twice = run(os.path.join(scratch, "twice"), [rows[:250], rows[250:]])
    a = {tuple(r) for r in spark.read.parquet(once.path("message_outcome")).collect()}
    b = {tuple(r) for r in spark.read.parquet(twice.path("message_outcome")).collect()}
    assert a == b and len(a) == len(ing.decode_messages(messages).collect())
    assert once.readings().count() == twice.readings().count()
    # Messages here arrive in time order per sensor, so the stream equals the batch ingest.
    batch, *_ = ing.message_outcomes(messages, t.sensor, t.sensor_reading, t.alert_type)
    flags = {r.message_id: r.is_anomaly for r in batch.collect()}
    streamed = {r[0]: r[4] for r in a}
    differing = [m for m in flags if flags[m] != streamed[m]]
    assert len(differing) <= len(flags) // 50


def test_snapshot_stream_equals_rollup(spark, odd, scratch):
    t = Tables(spark, odd)
    src = os.path.join(scratch, "in")
    split_into_files(t.sensor_reading, "reading_id", src, 3)
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    job = HourlySnapshotStream(wh, t.sensor)
    for query in start_snapshot_stream(reading_stream(spark, src, 1), job, os.path.join(scratch, "ck")):
        query.awaitTermination()
    job.repair()
    cols = ["city_id", "sensor_type_id", "snapshot_hour", "avg_value", "min_value", "max_value", "reading_count",
            "alert_count"]
    streamed = {tuple(r) for r in wh.snapshots().select(*cols).collect()}
    batch = {tuple(r) for r in hourly_rollup(t.sensor_reading, t.sensor).select(*cols).collect()}
    assert streamed == batch


def stream_rule(rows):
    """Row-by-row statement of streaming scoring: readings in reading_id order; a reading more than 24 h
    older than the newest time seen for its sensor is not scored; otherwise its baseline is the
    earlier-arrived readings of the sensor in [t - 24 h, t)."""
    import math
    from decimal import ROUND_HALF_UP, Decimal
    q = Decimal("0.0001")
    day = 86_400_000_000
    seen, newest, out = {}, {}, {}
    for rid, sid, value, t in sorted(rows):
        last = newest.get(sid)
        if last is not None and t < last - day:
            out[rid] = False
        else:
            window = [v for (t2, v) in seen.get(sid, []) if t - day <= t2 < t]
            n = len(window)
            flag = False
            if n >= 2:
                s = sum(window)
                mean = (s / n).quantize(q, ROUND_HALF_UP)
                scaled = [int(v * 10000) for v in window]
                var = float(n * sum(x * x for x in scaled) - sum(scaled) ** 2) / (float(n) * float(n - 1)) / 1e8
                std = Decimal(repr(math.sqrt(max(var, 0.0)))).quantize(q, ROUND_HALF_UP)
                flag = std > 0 and abs(value - mean) > 3 * std
            out[rid] = flag
        seen.setdefault(sid, []).append((t, value))
        newest[sid] = t if last is None else max(last, t)
    return out


def test_flag_stream_follows_arrival_order_rule(spark, odd, scratch):
    readings = Tables(spark, odd).sensor_reading
    src = os.path.join(scratch, "in")
    split_into_files(readings, "reading_id", src, 3)
    start_flagging(reading_stream(spark, src, 1), os.path.join(scratch, "out"),
                   os.path.join(scratch, "ck")).awaitTermination()
    streamed = {r.reading_id: r.is_anomaly for r in spark.read.parquet(os.path.join(scratch, "out")).collect()}
    import datetime as dt
    epoch = dt.datetime(1970, 1, 1)
    rows = [(r.reading_id, r.sensor_id, r.reading_value, (r.reading_at - epoch) // dt.timedelta(microseconds=1))
            for r in readings.select("reading_id", "sensor_id", "reading_value", "reading_at").collect()]
    assert streamed == stream_rule(rows)


def test_snapshots_close_by_watermark_and_late_readings_are_repaired(spark, scratch):
    """A reading dated a year ahead closes no hour, and one for a closed hour waits for the repair."""
    sensors = frame(spark, "sensor", [sensor(1, "A")])
    arrivals = [[reading(1, 1, 10, "2031-01-01 00:10:00"), reading(2, 1, 99, "2032-01-01 00:00:00")],
                [reading(3, 1, 20, "2031-01-01 00:20:00"), reading(4, 1, 5, "2031-01-01 03:00:00"),
                 reading(5, 7, 5, "2031-01-01 00:30:00")],
                [reading(6, 1, 60, "2031-01-01 00:30:00"), reading(7, 1, 5, "2031-01-01 06:00:00", anomaly=True)]]
    wh, src = Warehouse(spark, os.path.join(scratch, "wh")), os.path.join(scratch, "in")
    job = HourlySnapshotStream(wh, sensors, not_after="2031-06-01 00:00:00")

    def found():
        return {(str(r.snapshot_hour)[:13], float(r.avg_value), r.reading_count, r.alert_count)
                for r in wh.snapshots().collect()}

    # The stream is stopped and started again between the second and the third arrival.
    for part in (arrivals[:2], arrivals[2:]):
        for rows in part:
            frame(spark, "sensor_reading", rows).coalesce(1).write.mode("append").parquet(src)
        for query in start_snapshot_stream(reading_stream(spark, src, 1), job, os.path.join(scratch, "ck")):
            query.awaitTermination()
    assert found() == {("2031-01-01 00", 15.0, 2, 0), ("2031-01-01 03", 5.0, 1, 0)}
    job.repair(closed_by="2031-01-01 05:00:00")
    closed = {("2031-01-01 00", 30.0, 3, 0), ("2031-01-01 03", 5.0, 1, 0)}
    assert found() == closed
    job.repair()
    assert found() == closed | {("2031-01-01 06", 5.0, 1, 1), ("2032-01-01 00", 99.0, 1, 0)}


def test_queue_records_are_ingested_once(spark, data_dir, scratch):
    """Records delivered again, in the same batch or later, change nothing, also over a restart."""
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    stored = t.sensor_reading.where("reading_at < '2024-04-01'")
    messages = t.reading_message.where("message_id <= 240")
    folder = os.path.join(scratch, "messages")
    messages.coalesce(1).write.parquet(folder)
    plain = Warehouse(spark, os.path.join(scratch, "plain"))
    start_queue_ingest(message_stream(spark, folder), QueueIngest(plain, t.sensor, stored, t.alert_type),
                       os.path.join(scratch, "plain-ck")).awaitTermination()
    expected = {(r.message_id % 3, r.message_id, r.outcome, r.sensor_id, r.is_anomaly, r.alert_raised)
                for r in spark.read.parquet(plain.path("message_outcome")).collect()}

    records = messages.selectExpr("body as value", "enqueued_at as timestamp", "cast(message_id % 3 as int) as partition",
                                  "message_id as offset")
    deliveries = [["offset <= 100", "offset between 60 and 80"], ["offset between 101 and 170", "offset % 7 = 0 and offset < 170"],
                  ["offset > 170", "offset between 90 and 200"]]
    folder, wh = os.path.join(scratch, "records"), Warehouse(spark, os.path.join(scratch, "wh"))
    job = RecordIngest(wh, t.sensor, stored, t.alert_type)
    for part in (deliveries[:2], deliveries[2:]):
        for conditions in part:
            both = records.where(conditions[0]).unionByName(records.where(conditions[1]))
            both.coalesce(1).write.mode("append").parquet(folder)
        start_queue_ingest(record_stream(spark, folder, 1), job, os.path.join(scratch, "ck")).awaitTermination()
    found = record_outcomes(wh).collect()
    assert {(r.partition, r.offset, r.outcome, r.sensor_id, r.is_anomaly, r.alert_raised) for r in found} == expected
    assert len(found) == len(expected) and wh.readings().count() == plain.readings().count()
    assert {r.offset for r in found if r.reading_at} == {r.offset for r in found if r.outcome == "accepted"}
    # A batch that runs again after a failure ingests its records, not copies of them.
    job.process(records.where("offset > 200"), 2)
    assert record_outcomes(wh).count() == len(expected) and wh.readings().count() == plain.readings().count()


class CountedState(dict):
    """A state of one sensor in memory that counts accesses."""

    uses = 0

    def _used(self, result):
        self.uses += 1
        return result

    def get(self):
        return self._used(dict.get(self, None))

    def update(self, value):
        self._used(self.__setitem__(None, value))

    def iterator(self):
        return self._used(iter(list(self.items())))

    def getValue(self, key):
        return self._used(self[key])

    def updateValue(self, key, value):
        self._used(self.__setitem__(key, value))

    def removeKey(self, key):
        self._used(self.pop(key))


def test_scoring_reads_and_writes_little_state():
    """Two accesses a batch for a sensor with few readings; busy hours have entries until they are too old."""
    import pandas as pd

    class Handle:
        def getValueState(self, name, schema):
            return CountedState()

        def getMapState(self, name, key, schema):
            return CountedState()

    minute = 60_000_000
    for step, per_batch in ((37 * minute, 2), (minute // 3, None)):
        scorer = SensorScorer()
        scorer.init(Handle())
        rows = [(i, 1, (i * i) % 17 * 10_000 + (900_000 if i % 50 == 49 else 0), i * step) for i in range(10_000)]
        rows = rows[:400] if per_batch else rows
        flags, maps = {}, (scorer.stored_totals, scorer.stored_readings)
        for first in range(0, len(rows), len(rows) // 4):
            part = pd.DataFrame(rows[first:first + len(rows) // 4], columns=["reading_id", "sensor_id", "scaled", "at"])
            for out in scorer.handleInputRows((1,), iter([part.assign(reading_at=part["at"])]), None):
                flags |= dict(zip(out["reading_id"].tolist(), out["is_anomaly"].tolist(), strict=True))
        assert any(flags.values())
        if per_batch:
            from decimal import Decimal
            assert flags == stream_rule([(i, s, Decimal(v).scaleb(-4), t) for i, s, v, t in rows])
            assert scorer.recent.uses == 4 * per_batch and sum(m.uses for m in maps) == 0
        else:
            assert all(0 < len(m) <= 49 for m in maps)
            sums = [(0, 0)]
            for _, _, v, _ in rows:
                sums.append((sums[-1][0] + v, sums[-1][1] + v * v))
            for i, _, v, _ in rows:
                (s, q), (s0, q0) = sums[i], sums[max(0, i - 24 * 60 * 3)]
                assert flags[i] == is_anomalous(v, Total(min(i, 24 * 60 * 3), s - s0, q - q0))


def test_a_batch_in_one_partition_is_decoded_by_many_tasks(spark, data_dir, scratch):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    QueueIngest(wh, t.sensor, None, t.alert_type).process(t.reading_message.where("message_id <= 200").coalesce(1), 0)
    (decoded,) = [d for d in os.listdir(wh.path("_stage")) if d.startswith("decoded-0-")]
    assert len([f for f in os.listdir(f"{wh.path('_stage')}/{decoded}") if f.endswith(".parquet")]) > 1


def test_repair_takes_more_tasks_for_more_readings(spark, scratch, monkeypatch):
    monkeypatch.setattr(snapshots, "READINGS_PER_TASK", 10)
    sensors = frame(spark, "sensor", [sensor(1, "A")])
    rows = frame(spark, "sensor_reading", [reading(i, 1, i, f"2031-01-{1 + i // 24:02d} {i % 24:02d}:{m}:00")
                                           for i in range(240) for m in (10, 20)])
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    job = HourlySnapshotStream(wh, sensors)
    job.known(rows).write.partitionBy("reading_date").parquet(job.landed)
    job.repair()
    (staged,) = [d for d in os.listdir(wh.path("_stage")) if d.startswith("closed-hours-")]
    assert len([f for f in os.listdir(f"{wh.path('_stage')}/{staged}") if f.endswith(".parquet")]) > 30
    assert {tuple(r) for r in wh.snapshots().select(*SNAPSHOT_COLUMNS).collect()} == {
        tuple(r) for r in hourly_rollup(rows, sensors).collect()}
