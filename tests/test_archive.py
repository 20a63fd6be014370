"""Moving old events into the readings, with stops after every step. All events are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from citygauge.operators.archive import ARCHIVE_BIT, EventArchive
from citygauge.sources.warehouse import Warehouse
from helpers import dec, frame, sensor, ts

AS_OF = "2031-03-31 12:00:00"


def event(at, code="A-1", value=1.0, anomaly=None, raw=None):
    return {"timestamp": ts(at), "metadata": (code, "X", "NOISE"), "value": value, "is_anomaly": anomaly, "raw": raw}


@pytest.fixture()
def archive(spark, scratch):
    cold = [event("2031-02-01 05:00:00", "a-1 ", 0.00005, True, {"db": 1.5}), event("2031-02-01 05:00:00"),
            event("2031-02-01 05:00:00"), event("2031-03-01 11:59:59", "B-1", -2.00005)]
    misfits = [event("2031-02-02 00:00:00", "C-9"), event("2031-02-02 00:00:00", None),
               event("2031-02-02 00:00:00", value=None), event("2031-02-02 00:00:00", value=float("nan")),
               event("2031-02-03 00:00:00", value=1e14)]
    warm = [event("2031-03-01 12:00:00", value=7.0), event("2032-01-01 00:00:00")]
    moved = EventArchive(Warehouse(spark, scratch))
    moved.load(frame(spark, "sensor_event", cold + misfits + warm))
    return moved


SENSORS = [sensor(4, "A-1", active=False), sensor(9, "a-1"), sensor(8, "A-1 "), sensor(5, "B-1", active=False)]


def check(archive, spark):
    rows = archive.archived().collect()
    assert sorted((r.sensor_id, r.reading_value, r.is_anomaly, r.raw_payload, r.reading_hour) for r in rows if r.raw_payload) == [
        (8, dec("0.0001"), True, '{"db":1.5}', 5)]
    assert sorted((r.sensor_id, r.reading_value) for r in rows) == [
        (5, dec("-2.0001")), (8, dec("0.0001")), (8, dec("1.0000")), (8, dec("1.0000"))]
    assert len({r.reading_id for r in rows}) == 4 and all(r.reading_id >= ARCHIVE_BIT for r in rows)
    assert archive.set_aside().count() == 5
    assert sorted(r.value for r in archive.events().collect()) == [1.0, 7.0]


@pytest.mark.parametrize("stop", [None, "append_readings", "path", "note"])
def test_move_is_finished_after_a_stop(spark, archive, monkeypatch, stop):
    sensors = frame(spark, "sensor", SENSORS)
    archive.plan(sensors, AS_OF, 30 * 86_400)
    if stop:
        # Fail at one of the steps that carry the plan out.
        with monkeypatch.context() as broken:
            target = archive if stop == "note" else archive.wh
            kept = getattr(target, stop)

            def fail(*args):
                if stop != "path" or "set_aside" in args[0]:
                    raise RuntimeError("stopped")
                return kept(*args)

            broken.setattr(target, stop, fail)
            with pytest.raises(RuntimeError, match="stopped"):
                archive.finish()
    archive.finish()
    check(archive, spark)
    if stop is None:
        # Nothing is left to move; a later cutoff goes on with the ids.
        archive.plan(sensors, AS_OF, 30 * 86_400)
        archive.finish()
        check(archive, spark)
        archive.plan(sensors, "2031-04-01 12:00:00", 30 * 86_400)
        archive.finish()
        rows = archive.archived()
        assert rows.count() == 5 and rows.select("reading_id").distinct().count() == 5
        assert archive.events().where(F.col("value") == 7).count() == 0
