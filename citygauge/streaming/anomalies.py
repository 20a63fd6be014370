"""Streaming anomaly scoring with per-sensor state.

Readings arrive in reading_id order and each is scored against those of its
sensor that came before it. A reading's 24-hour baseline is the totals of the 23
whole hours in it, plus whole minutes and single readings of the two hours that it
cuts, so scoring a reading costs the same however many readings its baseline holds.

Each access to state takes longer than scoring a reading. Readings of hours with few
of them are therefore one value per sensor, read and written once in a batch. Busy
hours have entries of their own, keyed by sensor and hour: their totals, and apart
from them their readings. Of these a batch loads few and writes back only those it
changed.

A reading is scored only if it is at most 24 h older than the newest time seen
for its sensor, so hours that lie over 48 h back are dropped. Values are whole
ten-thousandths and totals are exact; the rounding matches the batch rule in
``citygauge.operators.baseline``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from citygauge.functions.expr import MICROS_PER_HOUR, MICROS_PER_MINUTE
from citygauge.session import ship_package

HOURS = 24
SCALE = 10_000
MINUTES_PER_HOUR = 60

OUTPUT_SCHEMA = "reading_id long, sensor_id long, reading_at timestamp, is_anomaly boolean"
# Sums and sums of squares are whole numbers of any size, so they are kept as text.
TOTAL_SCHEMA = "n long, s string, q string"
READINGS_SCHEMA = "times array<long>, values array<long>"
RECENT_SCHEMA = f"newest long, {READINGS_SCHEMA}, busy array<long>"
# An hour with more readings is busy.
FEW = 60


class Total:
    """Count, sum and sum of squares of values."""

    __slots__ = ("n", "q", "s")

    def __init__(self, n: int = 0, s: int = 0, q: int = 0):
        self.n, self.s, self.q = n, s, q

    def add(self, value: int) -> None:
        self.n += 1
        self.s += value
        self.q += value * value

    def merge(self, other: Total | None) -> None:
        if other is not None:
            self.n += other.n
            self.s += other.s
            self.q += other.q


def is_anomalous(value: int, baseline: Total) -> bool:
    """The batch rule on whole ten-thousandths: std > 0 and |value - mean| > 3 * std, on the rounded figures."""
    n, s = baseline.n, baseline.s
    if n < 2:
        return False
    variance = float(n * baseline.q - s * s) / (float(n) * float(n - 1)) / 1e8
    std = int(Decimal(repr(math.sqrt(max(variance, 0.0)))).quantize(Decimal("0.0001"), ROUND_HALF_UP) * SCALE)
    half_up = (2 * abs(s) + n) // (2 * n)
    return std > 0 and abs(value - (half_up if s >= 0 else -half_up)) > 3 * std


class SensorScorer(StatefulProcessor):
    """Scores the readings of one sensor at a time, in reading_id order."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.recent = handle.getValueState("recent", RECENT_SCHEMA)
        self.stored_totals = handle.getMapState("totals", "hour long", TOTAL_SCHEMA)
        self.stored_readings = handle.getMapState("readings", "hour long", READINGS_SCHEMA)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        newest, times, values, busy = self.recent.get() or (None, (), (), ())
        self.busy = set(busy)
        self.hours = {hour: Total(n, int(s), int(q))
                      for (hour,), (n, s, q) in (self.stored_totals.iterator() if self.busy else ())}
        self.opened: dict[int, tuple[list[int], list[int]]] = {}
        self.minutes: dict[int, tuple[Total, list[tuple[int, int]]]] = {}
        for at, value in zip(times, values, strict=True):
            self.add(at, value)
        changed = set()
        arrived = pd.concat(list(rows), ignore_index=True).sort_values("reading_id", kind="stable")
        flags = []
        for at, value in zip(arrived["at"].tolist(), arrived["scaled"].tolist(), strict=True):
            too_late = newest is not None and at < newest - HOURS * MICROS_PER_HOUR
            flags.append(not too_late and is_anomalous(value, self.baseline(at)))
            newest = at if newest is None else max(newest, at)
            if at >= newest - 2 * HOURS * MICROS_PER_HOUR:
                changed.add(self.add(at, value))
        self.store(changed, newest)
        yield pd.DataFrame({"reading_id": arrived["reading_id"], "sensor_id": arrived["sensor_id"],
                            "reading_at": arrived["reading_at"], "is_anomaly": flags})

    def open(self, hour: int) -> None:
        """Load the readings of ``hour`` by minute, if they are not loaded yet."""
        if hour in self.opened:
            return
        self.opened[hour] = ([], [])
        if hour in self.busy:
            for at, value in zip(*self.stored_readings.getValue((hour,)), strict=True):
                self.keep(hour, at, value)

    def keep(self, hour: int, at: int, value: int) -> None:
        times, values = self.opened[hour]
        times.append(at)
        values.append(value)
        total, readings = self.minutes.setdefault(at // MICROS_PER_MINUTE, (Total(), []))
        total.add(value)
        readings.append((at, value))

    def add(self, at: int, value: int) -> int:
        hour = at // MICROS_PER_HOUR
        self.open(hour)
        self.keep(hour, at, value)
        self.hours.setdefault(hour, Total()).add(value)
        return hour

    def baseline(self, at: int) -> Total:
        """Totals of the readings in [at - 24 h, at)."""
        found = Total()
        hour, minute = at // MICROS_PER_HOUR, at // MICROS_PER_MINUTE
        for whole in range(hour - HOURS + 1, hour):
            found.merge(self.hours.get(whole))
        self.open(hour)
        self.open(hour - HOURS)
        day_ago = minute - HOURS * MINUTES_PER_HOUR
        for cut, whole_minutes in ((hour, range(hour * MINUTES_PER_HOUR, minute)),
                                   (hour - HOURS, range(day_ago + 1, (hour - HOURS + 1) * MINUTES_PER_HOUR))):
            for whole in whole_minutes if cut in self.hours else ():
                found.merge(self.minutes[whole][0] if whole in self.minutes else None)
        for part in (minute, day_ago):
            for when, value in self.minutes.get(part, (None, ()))[1]:
                if at - HOURS * MICROS_PER_HOUR <= when < at:
                    found.add(value)
        return found

    def store(self, changed: set[int], newest: int) -> None:
        """Write back what has changed and forget the hours over 48 h before ``newest``."""
        oldest = (newest - 2 * HOURS * MICROS_PER_HOUR) // MICROS_PER_HOUR
        times, values, busy = [], [], []
        for hour, total in self.hours.items():
            if hour < oldest:
                if hour in self.busy:
                    self.stored_totals.removeKey((hour,))
                    self.stored_readings.removeKey((hour,))
            elif hour in self.busy or total.n > FEW:
                busy.append(hour)
                if hour in changed:
                    self.stored_totals.updateValue((hour,), (total.n, str(total.s), str(total.q)))
                    self.stored_readings.updateValue((hour,), self.opened[hour])
            else:
                times += self.opened[hour][0]
                values += self.opened[hour][1]
        self.recent.update((newest, times, values, busy))

    def close(self) -> None:
        pass


def flag_anomalies_stream(readings: DataFrame) -> DataFrame:
    """A streaming DataFrame of (reading_id, sensor_id, reading_at, is_anomaly), one row per reading."""
    ship_package(readings.sparkSession)
    prepared = readings.select("reading_id", "sensor_id", "reading_at", F.unix_micros("reading_at").alias("at"),
                               (F.col("reading_value") * SCALE).cast("bigint").alias("scaled"))
    return prepared.groupBy("sensor_id").transformWithStateInPandas(SensorScorer(), OUTPUT_SCHEMA, "append", "none")


def start_flagging(readings: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write the streaming flags to ``out_path`` (exactly once, via the file sink and its checkpoint)."""
    writer = (flag_anomalies_stream(readings).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(out_path)
