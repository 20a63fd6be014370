"""Queries over the document side: event documents and the sensor registry.

Event documents carry nested metadata and a free-form map; registry documents
carry a nested city, a GeoJSON point, thresholds and tags. Nested fields are
plain column paths, so filters on them still reach the Parquet reader.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citygauge.functions.expr import EARTH_RADIUS_M, as_timestamp, haversine_m, since, tokens

# Lower bounds of the value histogram buckets; the last bound closes the final bucket.
HISTOGRAM_BOUNDS = [0, 50, 100, 150, 200, 300, 500]
OVERFLOW_BUCKET = "500+"


def recent_events(events: DataFrame, as_of, days: float = 0, hours: float = 0) -> DataFrame:
    return events.where(F.col("timestamp") >= since(as_of, days=days, hours=hours))


def _anomalous():
    return F.coalesce(F.col("is_anomaly"), F.lit(False))


def hourly_event_stats(events: DataFrame, as_of, hours: int = 24) -> DataFrame:
    """Per city, type and UTC hour: mean, min, max, counts and anomaly rate, rounded half to even."""
    grouped = (recent_events(events, as_of, hours=hours)
               .groupBy(F.col("metadata.city").alias("city"), F.col("metadata.type").alias("sensor_type"),
                        F.date_trunc("hour", "timestamp").alias("hour"))
               .agg(F.avg("value").alias("avg_value"), F.min("value").alias("min_value"),
                    F.max("value").alias("max_value"), F.count(F.lit(1)).alias("reading_count"),
                    F.count_if(_anomalous()).alias("anomaly_count")))
    rate = F.col("anomaly_count") * 100.0 / F.col("reading_count")
    return (grouped.select("city", "sensor_type", "hour",
                           F.bround("avg_value", 2).alias("avg_value"), F.bround("min_value", 2).alias("min_value"),
                           F.bround("max_value", 2).alias("max_value"), "reading_count", "anomaly_count",
                           F.bround(rate, 2).alias("anomaly_rate_pct"))
            .orderBy(F.col("city").asc_nulls_first(), F.col("sensor_type").asc_nulls_first(),
                     F.col("hour").desc()))


def histogram_bucket(value) -> F.Column:
    """Half-open buckets named by their lower bound; negative, large and null values overflow."""
    expr = None
    for lo, hi in zip(HISTOGRAM_BOUNDS, HISTOGRAM_BOUNDS[1:]):
        cond = (value >= lo) & (value < hi)
        expr = F.when(cond, F.lit(str(lo))) if expr is None else expr.when(cond, F.lit(str(lo)))
    return expr.otherwise(F.lit(OVERFLOW_BUCKET))


def bucket_order(bucket) -> F.Column:
    return F.when(bucket == OVERFLOW_BUCKET, F.lit(float("inf"))).otherwise(bucket.cast("double"))


def events_by_city(events: DataFrame, as_of, days: int = 7) -> DataFrame:
    return (recent_events(events, as_of, days=days)
            .groupBy(F.col("metadata.city").alias("city"))
            .agg(F.count(F.lit(1)).alias("count"), F.avg("value").alias("avg"))
            .orderBy(F.col("count").desc(), F.col("city").asc_nulls_first()))


def events_by_type(events: DataFrame, as_of, days: int = 7) -> DataFrame:
    return (recent_events(events, as_of, days=days)
            .groupBy(F.col("metadata.type").alias("type"))
            .agg(F.count(F.lit(1)).alias("count"), F.count_if(_anomalous()).alias("anomalies"))
            .orderBy(F.col("anomalies").desc(), F.col("type").asc_nulls_first()))


def value_histogram(events: DataFrame, as_of, days: int = 7) -> DataFrame:
    return (recent_events(events, as_of, days=days)
            .groupBy(histogram_bucket(F.col("value")).alias("bucket"))
            .agg(F.count(F.lit(1)).alias("count"))
            .orderBy(bucket_order(F.col("bucket"))))


def event_summary(events: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Totals of the recent events; no row at all when none match."""
    return (recent_events(events, as_of, days=days)
            .agg(F.count(F.lit(1)).alias("total_readings"), F.count_if(_anomalous()).alias("total_anomalies"),
                 F.avg("value").alias("overall_avg"))
            .where(F.col("total_readings") > 0))


def event_facets(events: DataFrame, as_of, days: int = 7) -> DataFrame:
    """One row with four facet arrays computed from one scan of the recent events.

    A single GROUPING SETS aggregate produces the city, type, bucket and total
    groups together; the four arrays are then assembled from that small result.
    """
    recent = recent_events(events, as_of, days=days).select(
        F.col("metadata.city").alias("city"), F.col("metadata.type").alias("type"),
        histogram_bucket(F.col("value")).alias("bucket"), "value", _anomalous().alias("anom"))
    groups = (recent.groupingSets([["city"], ["type"], ["bucket"], []], "city", "type", "bucket")
              .agg(F.count(F.lit(1)).alias("count"), F.avg("value").alias("avg"),
                   F.count_if("anom").alias("anomalies"), F.grouping_id().alias("gid")))
    # grouping_id bits follow (city, type, bucket): a set bit means "not grouped by".
    is_city, is_type, is_bucket, is_total = (F.col("gid") == 3), (F.col("gid") == 5), (F.col("gid") == 6), \
        (F.col("gid") == 7)

    def facet(cond, sort_key, payload):
        return F.transform(F.array_sort(F.collect_list(F.when(cond, F.struct(sort_key.alias("k"),
                                                                                   payload.alias("p"))))),
                           lambda x: x["p"])

    by_city = facet(is_city, F.struct(-F.col("count"), F.col("city")),
                    F.struct(F.col("city"), F.col("count"), F.col("avg")))
    by_type = facet(is_type, F.struct(-F.col("anomalies"), F.col("type")),
                    F.struct(F.col("type"), F.col("count"), F.col("anomalies")))
    histogram = facet(is_bucket, bucket_order(F.col("bucket")), F.struct(F.col("bucket"), F.col("count")))
    summary = facet(is_total & (F.col("count") > 0), F.lit(0),
                    F.struct(F.col("count").alias("total_readings"), F.col("anomalies").alias("total_anomalies"),
                             F.col("avg").alias("overall_avg")))
    return groups.agg(by_city.alias("by_city"), by_type.alias("by_type"), histogram.alias("value_histogram"),
                      summary.alias("summary"))


def enrich_anomalies(events: DataFrame, registry: DataFrame) -> DataFrame:
    """Anomalous events with their registry document's description, city and thresholds."""
    flagged = events.where(F.col("is_anomaly")).select(
        "timestamp", "value", F.col("metadata.sensor_code").alias("code"))
    docs = registry.select(F.col("sensor_code").alias("code"), "description", "city", "thresholds")
    critical = F.col("thresholds.critical")
    exceeded = (F.when(F.col("value").isNull(), F.lit(False))
                .when(critical.isNull(), F.lit(True))
                .otherwise(F.col("value") > critical))
    return (flagged.join(docs, "code")
            .select("timestamp", "value", "description", "city", "thresholds", exceeded.alias("exceeded_critical"))
            .orderBy(F.col("timestamp").desc()))


def sensors_near(registry: DataFrame, lng: float, lat: float, max_meters: float = 10_000) -> DataFrame:
    """Active registered sensors within ``max_meters`` of (lng, lat), nearest first.

    A latitude/longitude box prefilters the documents with cheap comparisons
    before the haversine distance is evaluated.
    """
    coords = F.col("location.coordinates")
    d_lng = F.try_element_at(coords, F.lit(1))
    d_lat = F.try_element_at(coords, F.lit(2))
    located = (registry.where(F.col("is_active") & d_lng.isNotNull() & d_lat.isNotNull())
               .withColumn("__lng", d_lng).withColumn("__lat", d_lat))
    reach_deg = math.degrees(max_meters / EARTH_RADIUS_M)
    boxed = located.where(F.col("__lat").between(lat - reach_deg, lat + reach_deg))
    cos_lat = math.cos(math.radians(min(89.9, abs(lat) + reach_deg)))
    lng_reach = reach_deg / cos_lat if cos_lat > 0 else 360.0
    if lng_reach < 180 and -180 <= lng - lng_reach and lng + lng_reach <= 180:
        boxed = boxed.where(F.col("__lng").between(lng - lng_reach, lng + lng_reach))
    dist = haversine_m(F.lit(float(lng)), F.lit(float(lat)), F.col("__lng"), F.col("__lat"))
    return (boxed.withColumn("__m", dist).where(F.col("__m") <= max_meters)
            .select("sensor_code", "sensor_type", "description", F.col("city.name").alias("city_name"),
                    (F.col("__m") / 1000.0).alias("distance_km"))
            .orderBy("distance_km", "sensor_code"))


def search_sensors(registry: DataFrame, query: str) -> DataFrame:
    """Registry documents whose description or city name contains any query term, best score first.

    score = sum over fields and matching terms of 0.5 + 0.5 * (term count in field) / (tokens in field).
    Everything runs as array expressions per document; the query terms are a
    literal array, so there is no join or explode.
    """
    terms = F.array_distinct(tokens(F.lit(query)))

    def field_score(text):
        toks = tokens(text)
        n = F.size(toks)

        def term_score(acc, term):
            hits = F.size(F.filter(toks, lambda t: t == term))
            return acc + F.when(hits > 0, F.lit(0.5) + F.lit(0.5) * hits / n).otherwise(F.lit(0.0))
        return F.aggregate(terms, F.lit(0.0), term_score)

    scored = registry.select("sensor_code", "description",
                             (field_score(F.col("description")) + field_score(F.col("city.name"))).alias("score"))
    return scored.where(F.col("score") > 0).orderBy(F.col("score").desc(), "sensor_code")


def active_sensors(registry: DataFrame) -> DataFrame:
    """Active registry documents, by city name (null first) then sensor code."""
    return (registry.where(F.col("is_active"))
            .orderBy(F.col("city.name").asc_nulls_first(), F.col("sensor_code").asc_nulls_first()))


def find_events(events: DataFrame, since_ts, sensor_type: str = "AIR_QUALITY", max_value: float = 100) -> DataFrame:
    """Events of one type with a value at or below ``max_value`` since ``since_ts``, newest first."""
    return (events.where((F.col("metadata.type") == sensor_type) & F.col("value").isNotNull()
                         & (F.col("value") <= max_value) & (F.col("timestamp") >= as_timestamp(since_ts)))
            .select("timestamp", F.col("metadata.sensor_code").alias("sensor_code"), "value", "is_anomaly")
            .orderBy(F.col("timestamp").desc()))


def split_expired(events: DataFrame, as_of, seconds: int = 2_592_000) -> tuple[DataFrame, DataFrame]:
    """Split event documents by the retention period: (kept, expired)."""
    cutoff = since(as_of, seconds=seconds)
    keep = F.col("timestamp") >= cutoff
    return events.where(keep), events.where(~keep)
