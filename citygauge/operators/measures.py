"""Daily figures for the separate measurements that event documents carry in their ``raw`` map."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GROUP = ["city", "sensor_type", "event_date", "measure"]


def _band(value: Column) -> Column:
    """A number that never falls as ``value`` rises; values in one band differ by about a four-thousandth."""
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * 4096)


def daily_measures(events: DataFrame) -> DataFrame:
    """Count, mean, range, median and 95th percentile per city, sensor type, UTC date and measurement.

    Percentiles are exact and interpolated linearly. Equal values are counted
    first, then ranked within narrow bands of values, and the bands' totals say
    where each band starts; so even a group that holds most of the events is
    ranked by many tasks. Null groups as null; values that are null or not finite are left out.
    """
    values = (events.select(F.col("metadata.city").alias("city"), F.col("metadata.type").alias("sensor_type"),
                            F.to_date("timestamp").alias("event_date"), F.explode("raw").alias("measure", "value"))
              .where(F.abs("value") < float("inf")))
    # Null groups have to meet again in the join below, which compares the key as a whole.
    counts = (values.groupBy(F.struct(*GROUP).alias("group"), "value").agg(F.count("*").alias("n"))
              .withColumn("band", _band(F.col("value"))))
    bands = counts.groupBy("group", "band").agg(F.sum("n").alias("n"))
    whole = Window.partitionBy("group")
    starts = bands.select(
        F.col("group").alias("in_group"), F.col("band").alias("in_band"), F.sum("n").over(whole).alias("total"),
        (F.sum("n").over(whole.orderBy("band")) - F.col("n")).alias("before"))
    last = F.col("before") + F.sum("n").over(Window.partitionBy("group", "band").orderBy("value"))
    ranked = (counts.join(starts, F.col("group").eqNullSafe(F.col("in_group")) & (F.col("band") == F.col("in_band")))
              .withColumn("end", last).withColumn("start", F.col("end") - F.col("n")))

    def at(place: Column) -> Column:
        """The value at a place of the sorted group, from 0."""
        return F.max(F.when((F.col("start") <= place) & (place < F.col("end")), F.col("value")))

    def percentile(p: float) -> Column:
        place = F.lit(p) * (F.col("total") - 1)
        share = F.max(place - F.floor(place))
        return at(F.floor(place)) * (1 - share) + at(F.ceil(place)) * share

    return ranked.groupBy("group").agg(
        F.sum("n").alias("value_count"), (F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("avg_value"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"), percentile(0.5).alias("median"),
        percentile(0.95).alias("p95")).select("group.*", "value_count", "avg_value", "min_value", "max_value", "median", "p95")
