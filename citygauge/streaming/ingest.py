"""Continuous ingest of queue messages with Structured Streaming.

Each micro-batch (``foreachBatch``) lands the raw messages in bronze, decodes
them, resolves sensors, scores accepted readings, raises alerts and appends
readings, alerts, dead letters, outcomes and sensor touches to the warehouse.
Every append is keyed (message_id, reading_id, alert_id), so a batch replayed
after a failure adds nothing twice, and the checkpoint makes a restart resume
at the first uncommitted batch.

Messages arrive in message_id order. A reading's baseline holds the readings
stored before the run, the readings of earlier batches, and the readings of
its own batch with a lower message_id. Spark sorts the readings by sensor and time,
and one pass over them totals the stored ones of the last 24 hours. The last part is
a two-dimensional condition (lower id, time in range), computed per sensor with a
Fenwick tree over the batch's times; its size is bounded by the micro-batch size.
"""

from __future__ import annotations

import bisect
from collections import deque
from collections.abc import Iterable, Iterator
from decimal import Decimal
from itertools import batched, chain, groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from citygauge.operators import ingest as ing
from citygauge.operators.baseline import (PART_TYPES, UNIT, anomaly_flag, day_spans, with_baseline_figures,
                                          within_days)
from citygauge.session import ship_package, task_count
from citygauge.sources.sinks import append_new, same_partitions, table_exists
from citygauge.sources.warehouse import Warehouse

MICROS_PER_DAY = 86_400_000_000
SCALE = 10_000
ROWS_PER_FRAME = 10_000

SUMS_SCHEMA = T.StructType([T.StructField("message_id", T.LongType()),
                            *[T.StructField(f"baseline_{c}", kind) for c, kind in PART_TYPES.items()]])


# Records of a partitioned queue take this bit in their message id, then offset and partition.
RECORD_BIT = 1 << 61
PARTITION_BITS = 10


class _Fenwick:
    def __init__(self, size: int):
        self.n = [0] * (size + 1)
        self.s = [0] * (size + 1)
        self.q = [0] * (size + 1)

    def add(self, i: int, v: int) -> None:
        i += 1
        while i < len(self.n):
            self.n[i] += 1
            self.s[i] += v
            self.q[i] += v * v
            i += i & -i

    def prefix(self, i: int) -> tuple[int, int, int]:
        """Totals over positions [0, i)."""
        n = s = q = 0
        while i > 0:
            n += self.n[i]
            s += self.s[i]
            q += self.q[i]
            i -= i & -i
        return n, s, q


def _stored_sums(rows: Iterable[tuple]) -> Iterator[tuple]:
    """For one sensor's rows in time order: each new row with the totals of the stored ones in [t - 24 h, t)."""
    window = deque()
    n = s = q = 0
    for t, together in groupby(rows, itemgetter(1)):
        while window and window[0][0] < t - MICROS_PER_DAY:
            v = window.popleft()[1]
            n, s, q = n - 1, s - v, q - v * v
        stored = []
        for _, _, v, message_id in together:
            if message_id is None:
                stored.append(v)
            else:
                yield message_id, t, v, n, s, q
        for v in stored:
            window.append((t, v))
            n, s, q = n + 1, s + v, q + v * v


def _sensor_sums(rows: Iterable[tuple]) -> Iterator[tuple]:
    """The baseline totals of one sensor's new rows: stored rows, and new ones with a lower message_id."""
    new = sorted(_stored_sums(rows), key=itemgetter(0))
    times = sorted({row[1] for row in new})
    tree = _Fenwick(len(times))
    for message_id, t, v, n, s, q in new:
        at = bisect.bisect_left(times, t)
        n_hi, s_hi, q_hi = tree.prefix(at)
        n_lo, s_lo, q_lo = tree.prefix(bisect.bisect_left(times, t - MICROS_PER_DAY))
        q1, q0 = divmod(q + q_hi - q_lo, UNIT)
        yield message_id, n + n_hi - n_lo, Decimal(s + s_hi - s_lo).scaleb(-4), Decimal(q1), Decimal(q0)
        tree.add(at, v)


def sums_in_order(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Baseline totals of the new rows among rows sorted by sensor and time.

    Of a sensor, its new rows and a day of its stored ones are held at a time.
    """
    def unpack(pdf: pd.DataFrame) -> Iterator[tuple]:
        ids = [m if new else None for m, new in zip(pdf["message_id"].tolist(), pdf["is_new"].tolist(), strict=True)]
        return zip(pdf["sensor_id"].tolist(), pdf["t_us"].tolist(), pdf["v_scaled"].tolist(), ids, strict=True)

    sensors = groupby(chain.from_iterable(map(unpack, batches)), itemgetter(0))
    for part in batched(chain.from_iterable(_sensor_sums(rows) for _, rows in sensors), ROWS_PER_FRAME):
        yield pd.DataFrame(part, columns=SUMS_SCHEMA.fieldNames())


def score_in_order(new: DataFrame, history: DataFrame | None) -> DataFrame:
    """Score new readings against ``history`` plus new readings with a lower message_id."""
    spark = new.sparkSession
    ship_package(spark)

    def figures(rows: DataFrame, message_id: Column, is_new: bool) -> DataFrame:
        return rows.where(F.col("reading_at").isNotNull()).select(
            "sensor_id", F.unix_micros("reading_at").alias("t_us"),
            F.coalesce((F.col("reading_value") * SCALE).cast("bigint"), F.lit(0)).alias("v_scaled"),
            message_id.alias("message_id"), F.lit(is_new).alias("is_new"))

    rows = figures(new, F.col("message_id"), True)
    if history is not None:
        # Only the days and sensors that baselines of this batch reach.
        history = (within_days(history, day_spans(new, before=1))
                   .join(new.select("sensor_id").distinct(), "sensor_id", "left_semi"))
        rows = rows.unionByName(figures(history, F.lit(0).cast("bigint"), False))
    sums = (rows.repartition(task_count(spark), "sensor_id").sortWithinPartitions("sensor_id", "t_us")
            .mapInPandas(sums_in_order, SUMS_SCHEMA))
    scored = with_baseline_figures(new.select("message_id", "reading_id", "raw_payload", "sensor_id", "reading_at",
                                              "reading_value").join(sums, "message_id"))
    return scored.withColumn("is_anomaly", anomaly_flag(F.col("reading_value"), F.col("baseline_mean"),
                                                        F.col("baseline_std")))


class QueueIngest:
    """The per-batch work of the queue ingest stream, writing into one warehouse."""

    def __init__(self, warehouse: Warehouse, sensors: DataFrame, stored: DataFrame | None, alert_types: DataFrame,
                 threshold=None):
        self.wh = warehouse
        self.sensors = sensors
        self.stored = stored
        self.alert_types = alert_types
        self.threshold = threshold

    def history(self, first_message_id: int) -> DataFrame | None:
        """Readings stored before the run plus those of messages below ``first_message_id``."""
        earlier = self.wh.stored_readings(self.stored)
        if earlier is None:
            return None
        # Of this kind of message, later ones are stored only if this batch runs again.
        first = ing.MESSAGE_READING_TAG | first_message_id
        last = first | (RECORD_BIT - 1)
        return earlier.where(~F.col("reading_id").between(first, last))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Ingest one micro-batch; may be called again for the same batch."""
        # The micro-batch is re-read from its source files if a cached block is lost.
        batch = batch.persist()
        try:
            self._process(batch, batch_id)
        finally:
            batch.unpersist()

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        wh = self.wh
        append_new(batch.withColumn("arrival_date", F.to_date("enqueued_at")), wh.path("bronze_message"),
                   ["message_id"], ["arrival_date"])
        first = batch.agg(F.min("message_id")).first()[0]
        if first is None:
            return
        # A batch may arrive in a single partition, and decoding is what takes the time: it is spread out, and done once.
        spread = batch.repartition(task_count(wh.spark), "message_id")
        decoded = wh.materialize(ing.decode(spread).where(~F.col("dropped")), f"decoded-{batch_id}")
        resolved = ing.resolve_codes(decoded.where(F.col("reject_reason").isNull()), self.sensors)
        new = resolved.where(F.col("sensor_id").isNotNull()).select(
            "message_id", ing.message_reading_id(F.col("message_id")).alias("reading_id"), "sensor_id",
            "reading_at", "reading_value", "raw_payload")
        scored = wh.materialize(score_in_order(new, self.history(first)), f"scored-{batch_id}")
        alerts = ing.raise_alerts(scored, self.alert_types, self.threshold)
        typed = ing.alert_type_named(self.alert_types, ing.ANOMALY_ALERT_TYPE).count() > 0
        outcome = (F.when(F.col("reject_reason") == ing.REASON_MALFORMED, "dead_letter")
                   .when(F.col("reject_reason").isNotNull() | F.col("reading_id").isNull(), "rejected")
                   .otherwise("accepted"))
        outcomes = (decoded.select("message_id", "reject_reason", "enqueued_at")
                    .join(scored.select("message_id", "reading_id", "sensor_id", "is_anomaly", "reading_value",
                                        "reading_at"), "message_id", "left")
                    .select("message_id", outcome.alias("outcome"), "reading_id", "sensor_id", "is_anomaly",
                            (F.coalesce(F.col("is_anomaly"), F.lit(False)) & F.lit(typed)).alias("alert_raised"),
                            "reading_value", "reading_at", "enqueued_at",
                            F.to_date("enqueued_at").alias("arrival_date")))
        outcomes = wh.materialize(outcomes, f"outcomes-{batch_id}")
        wh.append_readings(scored.select(
            "reading_id", "sensor_id", "reading_value", "reading_at", "raw_payload", "is_anomaly",
            F.hour("reading_at").alias("reading_hour")))
        wh.append_alerts(alerts)
        wh.append_dead_letters(decoded.where(F.col("reject_reason") == ing.REASON_MALFORMED)
                               .select("message_id", "enqueued_at", "dequeue_count", "body",
                                       F.col("reject_reason").alias("reason")))
        touches = (outcomes.where(F.col("outcome") == "accepted").groupBy("sensor_id")
                   .agg(F.max("enqueued_at").alias("updated_at"), F.max("message_id").alias("message_id"))
                   .withColumn("touch_date", F.to_date("updated_at")))
        append_new(touches, wh.path("sensor_touch"), ["sensor_id", "message_id"], ["touch_date"])
        append_new(outcomes.drop("enqueued_at"), wh.path("message_outcome"), ["message_id"], ["arrival_date"])


class RecordIngest(QueueIngest):
    """Ingest from a partitioned queue that may deliver a record more than once.

    Partition and offset identify a record, and each is ingested once, however
    deliveries fall into micro-batches. Every batch stores the range of offsets that
    it took from each partition. A record beyond all ranges of its partition is new
    without a lookup. Only for the others are landed records read, and only those of
    the same arrival dates, since a copy has its record's time.
    """

    @property
    def ranges(self) -> str:
        return self.wh.path("offset_range")

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        """Records as messages, numbered by offset and then partition."""
        number = (F.lit(RECORD_BIT).bitwiseOR(F.shiftleft("offset", PARTITION_BITS))
                  .bitwiseOR(F.col("partition").cast("bigint")))
        records = batch.dropDuplicates(["partition", "offset"]).select(
            number.alias("message_id"), F.col("timestamp").alias("enqueued_at"), F.lit(1).alias("dequeue_count"),
            F.col("value").alias("body"), F.lit(batch_id).cast("bigint").alias("batch_id"), "partition", "offset")
        new = self.wh.materialize(self.unseen(records, batch_id), f"records-{batch_id}")
        super()._process(new.drop("partition", "offset"), batch_id)
        taken = (new.groupBy("batch_id", "partition")
                 .agg(F.min("offset").alias("first"), F.max("offset").alias("last")))
        append_new(taken, self.ranges, ["batch_id", "partition"])

    def unseen(self, records: DataFrame, batch_id: int) -> DataFrame:
        """Records that no batch before ``batch_id`` has taken."""
        wh = self.wh
        if not table_exists(wh.spark, self.ranges):
            return records
        reached = (wh.spark.read.parquet(self.ranges).where(F.col("batch_id") < batch_id)
                   .groupBy("partition").agg(F.max("last").alias("reached")))
        marked = wh.materialize(records.join(reached, "partition", "left"), f"delivered-{batch_id}")
        doubtful = marked.where(F.col("offset") <= F.col("reached")).withColumn("arrival_date", F.to_date("enqueued_at"))
        landed = wh.spark.read.parquet(wh.path("bronze_message")).where(F.col("batch_id") < batch_id)
        seen = doubtful.join(same_partitions(landed, doubtful, "arrival_date").select("message_id"), "message_id",
                             "left_semi")
        return marked.join(seen.select("message_id"), "message_id", "left_anti").select(*records.columns)


def record_outcomes(warehouse: Warehouse) -> DataFrame:
    """The outcome of every ingested record, by partition and offset."""
    number = F.col("message_id").bitwiseAND(F.lit(RECORD_BIT - 1))
    found = warehouse.spark.read.parquet(warehouse.path("message_outcome"))
    return found.where(F.col("message_id") >= RECORD_BIT).select(
        number.bitwiseAND(F.lit((1 << PARTITION_BITS) - 1)).cast("int").alias("partition"),
        F.shiftright(number, PARTITION_BITS).alias("offset"), "outcome", "sensor_id", "reading_value", "reading_at",
        "is_anomaly", "alert_raised")


def start_queue_ingest(messages: DataFrame, job: QueueIngest, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    writer = messages.writeStream.foreachBatch(job.process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_sensors(spark: SparkSession, sensors: DataFrame, warehouse: Warehouse) -> DataFrame:
    """The sensor table with updated_at set from the latest touch of each sensor."""
    path = warehouse.path("sensor_touch")
    if not table_exists(spark, path):
        return sensors
    latest = spark.read.parquet(path).groupBy("sensor_id").agg(F.max("updated_at").alias("__touched"))
    joined = sensors.join(latest, "sensor_id", "left")
    stamp = F.coalesce(F.col("__touched"), F.col("updated_at"))
    return joined.select(*[stamp.alias(c) if c == "updated_at" else F.col(c) for c in sensors.columns])
