"""Streaming sources: folders of Parquet (or JSON) files that arrive over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citygauge.sources.schemas import QUEUE_RECORD, READING_MESSAGE, SENSOR_READING


def file_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None,
                fmt: str = "parquet") -> DataFrame:
    """A streaming DataFrame over the files arriving in ``path``, read with a declared schema."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def message_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Queue messages (message_id, enqueued_at, dequeue_count, body) as they land."""
    return file_stream(spark, path, READING_MESSAGE, max_files_per_trigger)


def reading_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Sensor readings as they land."""
    return file_stream(spark, path, SENSOR_READING, max_files_per_trigger)


def record_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Records of a partitioned queue (value, timestamp, partition, offset) as they are delivered."""
    return file_stream(spark, path, QUEUE_RECORD, max_files_per_trigger)
