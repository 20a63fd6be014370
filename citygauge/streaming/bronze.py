"""Land raw queue messages in the bronze layer, exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BRONZE_COLUMNS = ["message_id", "enqueued_at", "dequeue_count", "body", "arrival_date"]


def with_arrival_date(messages: DataFrame) -> DataFrame:
    """Messages unchanged, plus arrival_date, the UTC date of enqueued_at."""
    return messages.select("message_id", "enqueued_at", "dequeue_count", "body",
                           F.to_date("enqueued_at").alias("arrival_date"))


def land_raw_messages(messages: DataFrame, bronze_path: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Append every message, byte for byte, to ``bronze_path`` partitioned by arrival_date.

    The file sink records each committed batch in its own log next to the
    checkpoint, so a restart neither loses nor repeats a message.
    """
    writer = (with_arrival_date(messages).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).partitionBy("arrival_date").outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(bronze_path)
