"""Ingest: decode queue messages and bulk payloads, resolve sensors, score, alert.

All parsing is done by Spark's JSON variant functions, one pass per row on the
executors. Ingest is set-based: a batch is scored in one plan against stored
readings plus the other readings of the batch, instead of a cursor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citygauge.functions.expr import as_timestamp, norm_code
from citygauge.operators.baseline import capped_measure, day_spans, score_new_readings, within_days
from citygauge.sources.schemas import MEASURE

# An ISO-8601 date, optionally with a time and a zone offset. Checked before the
# cast, because Spark's timestamp cast also accepts words such as 'yesterday'.
ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?)?$"

# Variant schema names of JSON numbers.
NUMBER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE"]

# Replay-stable ids of new facts. Stored ids are assigned from 1 upwards, so
# tagged ids never collide with them:
# * readings from queue messages: bit 62 | message_id (message_id < 2^61);
# * readings from bulk payloads: bit 61 | payload_id << 20 | position
#   (payload_id < 2^41, fewer than 2^20 elements per payload);
# * alerts take the id of the reading that raised them (one alert per reading).
MESSAGE_READING_TAG = 1 << 62
BULK_READING_TAG = 1 << 61
BULK_POSITION_BITS = 20

ANOMALY_ALERT_TYPE = "ANOMALY_DETECTED"

REASON_MALFORMED = "malformed"
REASON_MISSING_VALUE = "missing_value"
REASON_UNKNOWN = "unknown_or_inactive"


def _field(obj: Column, *names: str) -> Column:
    """The value of the first key of a map<string,variant> that equals one of ``names`` ignoring case."""
    matches = F.map_filter(obj, lambda k, v: F.lower(k).isin(*names))
    return F.try_element_at(F.map_values(matches), F.lit(1))


def _is_number(v: Column) -> Column:
    kind = F.schema_of_variant(v)
    return kind.isin(*NUMBER_TYPES) | kind.startswith("DECIMAL")


def _as_text(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


# Nothing but white space.
BLANK = r"^\s*$"


def parse_iso_timestamp(text: Column) -> Column:
    """An ISO-8601 time (offsets honoured), or null when the text is not one."""
    return F.when(text.rlike(ISO_TIMESTAMP), F.try_to_timestamp(text))


def _number_to_measure(v: Column) -> Column:
    """A JSON number as decimal(18,4), rounded half away from zero."""
    text = F.to_json(v)
    return F.round(text.try_cast(T.DecimalType(38, 18)), 4).try_cast(MEASURE)


def decode(messages: DataFrame) -> DataFrame:
    """Decode queue messages, keeping every input column and a ``dropped`` marker.

    Keys match ignoring case; the code is ``sensor_code`` or ``sensorcode``.
    Each inspection of the parsed document is its own projection, so every
    variant lookup is evaluated once per row.
    """
    parsed = messages.withColumn("__v", F.try_parse_json(F.col("body")))
    with_obj = parsed.withColumn("__obj", F.try_variant_get(F.col("__v"), "$", "map<string,variant>"))
    fields = with_obj.select(
        "*", F.is_variant_null(F.col("__v")).alias("__json_null"),
        _as_text(_field(F.col("__obj"), "sensor_code", "sensorcode")).alias("__code"),
        _field(F.col("__obj"), "value").alias("__value"),
        _field(F.col("__obj"), "timestamp").alias("__time"))
    kinds = fields.select(
        "*", F.schema_of_variant(F.col("__value")).alias("__vkind"),
        F.schema_of_variant(F.col("__time")).alias("__tkind"),
        _as_text(F.col("__time")).alias("__ttext"),
        (F.col("__value").isNull() | F.is_variant_null(F.col("__value"))).alias("__vabsent"),
        (F.col("__time").isNull() | F.is_variant_null(F.col("__time"))).alias("__tabsent"))
    typed = kinds.select(
        "*", parse_iso_timestamp(F.col("__ttext")).alias("__device"),
        (F.col("__vkind").isin(*NUMBER_TYPES) | F.col("__vkind").startswith("DECIMAL")).alias("__vnum"),
        _number_to_measure(F.col("__value")).alias("__measure"))
    is_object = F.col("__obj").isNotNull()
    code_missing = F.col("__code").isNull() | F.col("__code").rlike(BLANK)
    # A number that no measure can hold is as useless as a text.
    bad_value = ~F.col("__vabsent") & (~F.col("__vnum") | F.col("__measure").isNull())
    bad_time = ~F.col("__tabsent") & (~(F.col("__tkind") == "STRING") | F.col("__device").isNull())
    reason = (F.when(~is_object, F.lit(REASON_MALFORMED))
              .when(bad_value | bad_time, F.lit(REASON_MALFORMED))
              .when(F.col("__vabsent"), F.lit(REASON_MISSING_VALUE)))
    dropped = F.coalesce(F.col("__json_null"), F.lit(False)) | (is_object & code_missing)
    return typed.select(
        *messages.columns,
        dropped.alias("dropped"),
        F.when(is_object, norm_code(F.col("__code"))).alias("sensor_code"),
        F.when(is_object & ~F.col("__vabsent") & ~bad_value, F.col("__measure"))
        .alias("reading_value"),
        F.when(is_object, F.when(F.col("__tabsent"), F.col("enqueued_at")).otherwise(F.col("__device")))
        .alias("reading_at"),
        F.col("body").alias("raw_payload"),
        reason.alias("reject_reason"))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Typed readings from queue messages, one row per message not dropped, with a reject reason or null."""
    return (decode(messages).where(~F.col("dropped"))
            .select("message_id", "sensor_code", "reading_value", "reading_at", "raw_payload", "reject_reason"))


def dead_letters(messages: DataFrame) -> DataFrame:
    """Messages that cannot be decoded, unchanged, with their reason."""
    return malformed(decode(messages).where(~F.col("dropped")))


def malformed(decoded: DataFrame) -> DataFrame:
    return (decoded.where(F.col("reject_reason") == REASON_MALFORMED)
            .select("message_id", "enqueued_at", "dequeue_count", "body", F.col("reject_reason").alias("reason")))


def active_code_lookup(sensors: DataFrame) -> DataFrame:
    """Normalised code -> the active sensor with the lowest id among those sharing it."""
    return (sensors.where(F.col("is_active"))
            .groupBy(norm_code("sensor_code").alias("__code"))
            .agg(F.min(F.struct("sensor_id", "sensor_type_id", "city_id")).alias("__s"))
            .select("__code", "__s.sensor_id", "__s.sensor_type_id", "__s.city_id"))


def resolve_codes(rows: DataFrame, sensors: DataFrame, code_col: str = "sensor_code") -> DataFrame:
    """Add sensor_id, sensor_type_id and city_id of the active sensor named by ``code_col`` (null if none)."""
    lookup = active_code_lookup(sensors)
    return rows.join(lookup, norm_code(F.col(code_col)) == F.col("__code"), "left").drop("__code")


def resolve_sensors(decoded: DataFrame, sensors: DataFrame) -> DataFrame:
    """Map the codes of accepted decoded readings to active sensors; unknown or inactive ones are rejected."""
    ok = decoded.where(F.col("reject_reason").isNull()).drop("reject_reason")
    resolved = resolve_codes(ok, sensors)
    return resolved.select("message_id", "sensor_code", "sensor_id", "sensor_type_id", "city_id",
                           F.when(F.col("sensor_id").isNull(), F.lit(REASON_UNKNOWN)).alias("reject_reason"))


def message_reading_id(message_id: Column) -> Column:
    return F.lit(MESSAGE_READING_TAG).bitwiseOR(message_id.cast("bigint"))


def bulk_reading_id(payload_id: Column, position: Column) -> Column:
    return (F.lit(BULK_READING_TAG).bitwiseOR(F.shiftleft(payload_id.cast("bigint"), BULK_POSITION_BITS))
            .bitwiseOR(position.cast("bigint")))


def conform_readings(decoded: DataFrame, sensors: DataFrame) -> DataFrame:
    """Accepted readings shaped like the reading table, with replay-stable ids and derived hour and date."""
    return message_readings(decoded, sensors).select(
        "message_id", "reading_id", "sensor_id", "reading_value", "reading_at",
        F.hour("reading_at").alias("reading_hour"), F.to_date("reading_at").alias("reading_date"), "raw_payload",
        F.lit(False).alias("is_anomaly"))


def alert_type_named(alert_types: DataFrame, name: str) -> DataFrame:
    """The lowest alert_type_id called ``name`` (ignoring case and trailing spaces); no row if none."""
    return (alert_types.where(norm_code("type_name") == name)
            .agg(F.min("alert_type_id").alias("alert_type_id"))
            .where(F.col("alert_type_id").isNotNull()))


def raise_alerts(flagged: DataFrame, alert_types: DataFrame, threshold=None) -> DataFrame:
    """One open anomaly alert per flagged reading; empty when the anomaly alert type is missing.

    ``flagged`` has reading_id, sensor_id, reading_at, reading_value,
    baseline_mean, baseline_std and is_anomaly. The stored threshold is the
    given one, else mean + 3 * std (also for low outliers).
    """
    # The alert type is a single-row aggregate, joined on a constant key.
    kind = F.broadcast(alert_type_named(alert_types, ANOMALY_ALERT_TYPE).withColumn("__k", F.lit(1)))
    hits = flagged.where(F.col("is_anomaly")).withColumn("__k", F.lit(1)).join(kind, "__k")
    limit = (F.lit(threshold).cast(MEASURE) if threshold is not None
             else capped_measure(F.col("baseline_mean") + F.lit(3) * F.col("baseline_std")))
    return hits.select(
        F.col("reading_id").alias("alert_id"), "reading_id", "sensor_id", "alert_type_id",
        F.col("reading_value").cast(MEASURE).alias("trigger_value"), limit.alias("threshold_value"),
        F.col("reading_at").alias("alert_raised_at"), F.lit(None).cast("timestamp").alias("alert_resolved_at"),
        F.lit(False).alias("is_resolved"), F.lit(None).cast("string").alias("notes"))


def touch_sensors(sensors: DataFrame, reporting: DataFrame, as_of) -> DataFrame:
    """Set updated_at = as_of on every sensor id in ``reporting``; all other columns unchanged."""
    hit = reporting.select("sensor_id").distinct().withColumn("__hit", F.lit(True))
    touched = sensors.join(hit, "sensor_id", "left")
    stamp = F.when(F.col("__hit"), as_timestamp(as_of)).otherwise(F.col("updated_at"))
    return touched.select(*[stamp.alias(c) if c == "updated_at" else F.col(c) for c in sensors.columns])


def score_and_alert(new: DataFrame, stored: DataFrame | None, alert_types: DataFrame, carry: list[str],
                    threshold=None, stage=None, ingested: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Score new readings (reading_id, sensor_id, reading_at, reading_value + ``carry``) and raise alerts.

    ``ingested`` holds the readings of earlier runs (a part of ``stored``). A
    reading found there keeps its flag and raises no alert, so a batch can be
    ingested again at any time, whatever has arrived since. ``stage``, when
    given, materialises the scored rows (for example to a staging table) so that
    everything derived from them reuses one computation.
    Returns (scored readings with is_anomaly and alert_raised, alerts).
    """
    carry = list(dict.fromkeys(["reading_id", *carry]))
    repeated = None
    if ingested is not None:
        flags = within_days(ingested, day_spans(new)).select("reading_id", "is_anomaly")
        repeated = new.select(*carry, "sensor_id", "reading_at", "reading_value").join(flags, "reading_id")
        new = new.join(flags, "reading_id", "left_anti")
    scored = score_new_readings(new, stored, carry).withColumn("__stored", F.lit(False))
    if repeated is not None:
        scored = scored.unionByName(repeated.withColumn("__stored", F.lit(True)), allowMissingColumns=True)
    if stage is not None:
        scored = stage(scored, "scored")
    alerts = raise_alerts(scored.where(~F.col("__stored")), alert_types, threshold)
    has_type = alert_type_named(alert_types, ANOMALY_ALERT_TYPE).select(F.lit(True).alias("__typed"), F.lit(1).alias("__k"))
    with_flag = (scored.withColumn("__k", F.lit(1)).join(F.broadcast(has_type), "__k", "left")
                 .withColumn("alert_raised", F.col("is_anomaly") & F.coalesce(F.col("__typed"), F.lit(False)))
                 .drop("__k", "__typed", "__stored"))
    return with_flag, alerts


# ---------------------------------------------------------------- bulk payloads

def blank_body(body: Column) -> Column:
    return body.isNull() | body.rlike(BLANK)


def shred_bulk(payloads: DataFrame) -> DataFrame:
    """One row per element of each body that is a JSON array; other bodies give no rows."""
    arr = F.try_variant_get(F.try_parse_json(F.col("body")), "$", "array<variant>")
    elements = payloads.select("payload_id", "received_at", F.posexplode(arr).alias("position", "__e"))
    obj = F.try_variant_get(F.col("__e"), "$", "map<string,variant>")
    code = F.try_element_at(obj, F.lit("sensor_code"))
    value = F.try_element_at(obj, F.lit("value"))
    stamp = F.try_element_at(obj, F.lit("timestamp"))
    code_text = F.when(F.schema_of_variant(code) == "STRING", _as_text(code))
    value_num = F.when(_is_number(value), _number_to_measure(value)).when(
        F.schema_of_variant(value) == "STRING", F.round(_as_text(value).try_cast(T.DecimalType(38, 18)), 4)
        .try_cast(MEASURE))
    stamp_ts = F.when(F.schema_of_variant(stamp) == "STRING", parse_iso_timestamp(_as_text(stamp)))
    return elements.select("payload_id", F.col("position").cast("int").alias("position"),
                           code_text.alias("sensor_code"), value_num.alias("value"), stamp_ts.alias("device_at"),
                           F.to_json(F.col("__e")).alias("raw_element"), "received_at")


def bulk_elements(payloads: DataFrame, sensors: DataFrame, arrival_stamped: bool = False) -> DataFrame:
    """Shredded elements of non-blank payloads with reading_at, the resolved sensor and an outcome.

    skipped: null code or value; failed: no active sensor has the code;
    success otherwise. reading_at is the device time, else the receive time;
    with ``arrival_stamped`` it is the receive time plus the position in
    microseconds for every element.
    """
    elements = shred_bulk(payloads.where(~blank_body(F.col("body"))))
    if arrival_stamped:
        reading_at = F.timestamp_micros(F.unix_micros("received_at") + F.col("position").cast("bigint"))
    else:
        reading_at = F.coalesce(F.col("device_at"), F.col("received_at"))
    elements = elements.withColumn("reading_at", reading_at)
    resolved = resolve_codes(elements, sensors)
    skipped = F.col("sensor_code").isNull() | F.col("value").isNull()
    outcome = F.when(skipped, "skipped").when(F.col("sensor_id").isNull(), "failed").otherwise("success")
    return resolved.withColumn("outcome", outcome)


def element_readings(labelled: DataFrame) -> DataFrame:
    """The readings of successful bulk elements, not yet scored."""
    return labelled.where(F.col("outcome") == "success").select(
        "payload_id", "position", bulk_reading_id(F.col("payload_id"), F.col("position")).alias("reading_id"),
        "sensor_id", "reading_at", F.col("value").alias("reading_value"), "raw_element")


def bulk_outcomes(payloads: DataFrame, sensors: DataFrame, stored: DataFrame | None, alert_types: DataFrame,
                  arrival_stamped: bool = False, threshold=None, stage=None,
                  ingested: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Ingest bulk elements: outcome per element, new readings and alerts.

    Successful elements are scored against stored readings plus all other
    successful elements; those among ``ingested`` keep their flag. Returns
    (outcomes, new readings, alerts).
    """
    labelled = bulk_elements(payloads, sensors, arrival_stamped)
    if stage is not None:
        labelled = stage(labelled, "elements")
    scored, alerts = score_and_alert(element_readings(labelled), stored, alert_types, ["payload_id", "position", "raw_element"],
                                     threshold, stage, ingested)
    outcomes = (labelled.select("payload_id", "position", "outcome", "reading_at")
                .join(scored.select("payload_id", "position", "reading_id", "sensor_id", "is_anomaly", "alert_raised"),
                      ["payload_id", "position"], "left")
                .select("payload_id", "position", "outcome", "reading_id", "sensor_id", "reading_at", "is_anomaly",
                        F.coalesce(F.col("alert_raised"), F.lit(False)).alias("alert_raised")))
    readings = scored.select("reading_id", "sensor_id", "reading_value", "reading_at",
                             F.col("raw_element").alias("raw_payload"), "is_anomaly",
                             F.hour("reading_at").alias("reading_hour"), F.to_date("reading_at").alias("reading_date"))
    return outcomes, readings, alerts


def bulk_summary(payloads: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per payload: success, failed and skipped counts and the status (rejected, partial or ok)."""
    counts = outcomes.groupBy("payload_id").agg(
        F.count_if(F.col("outcome") == "success").alias("success_count"),
        F.count_if(F.col("outcome") == "failed").alias("failed_count"),
        F.count_if(F.col("outcome") == "skipped").alias("skipped_count"))
    zero = F.lit(0).cast("bigint")
    joined = payloads.select("payload_id", "body").join(counts, "payload_id", "left")
    rejected = blank_body(F.col("body"))

    def count(c):
        return F.when(rejected, zero).otherwise(F.coalesce(F.col(c), zero)).alias(c)

    status = (F.when(rejected, "rejected")
              .when(F.coalesce(F.col("failed_count"), zero) > 0, "partial").otherwise("ok"))
    return joined.select("payload_id", count("success_count"), count("failed_count"), count("skipped_count"),
                         status.alias("status"))


def message_readings(decoded: DataFrame, sensors: DataFrame) -> DataFrame:
    """The readings of decoded messages that name an active sensor, not yet scored."""
    resolved = resolve_codes(decoded.where(F.col("reject_reason").isNull()), sensors)
    return resolved.where(F.col("sensor_id").isNotNull()).select(
        "message_id", message_reading_id(F.col("message_id")).alias("reading_id"), "sensor_id", "reading_at",
        "reading_value", "raw_payload")


def message_outcomes(messages: DataFrame, sensors: DataFrame, stored: DataFrame | None, alert_types: DataFrame,
                     threshold=None, stage=None,
                     ingested: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Ingest queue messages: outcome per message, new readings, alerts and dead letters.

    dead_letter: malformed; rejected: missing value or unknown/inactive
    sensor; accepted otherwise. Readings among ``ingested`` keep their flag. Returns (outcomes, readings, alerts, dead letters).
    """
    decoded = decode(messages).where(~F.col("dropped"))
    if stage is not None:
        decoded = stage(decoded, "decoded")
    scored, alerts = score_and_alert(message_readings(decoded, sensors), stored, alert_types,
                                     ["message_id", "raw_payload"], threshold, stage, ingested)
    outcome = (F.when(F.col("reject_reason") == REASON_MALFORMED, "dead_letter")
               .when(F.col("reject_reason").isNotNull(), "rejected")
               .when(F.col("reading_id").isNull(), "rejected")
               .otherwise("accepted"))
    outcomes = (decoded.select("message_id", "reject_reason")
                .join(scored.select("message_id", "reading_id", "sensor_id", "is_anomaly", "alert_raised"),
                      "message_id", "left")
                .select("message_id", outcome.alias("outcome"), "reading_id", "sensor_id", "is_anomaly",
                        F.coalesce(F.col("alert_raised"), F.lit(False)).alias("alert_raised")))
    readings = scored.select("reading_id", "sensor_id", "reading_value", "reading_at", "raw_payload", "is_anomaly",
                             F.hour("reading_at").alias("reading_hour"), F.to_date("reading_at").alias("reading_date"))
    return outcomes, readings, alerts, malformed(decoded)
