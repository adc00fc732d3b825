"""Notifications whose invoice lines don't reach the line report in time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unanswered_notifications(notifications: DataFrame, lines: DataFrame, delay_minutes: int = 60, lateness: str = "10 minutes") -> DataFrame:
    """The notifications without a line of the same InvoiceNumber from their own
    time to ``delay_minutes`` later, both included.

    ``notifications``: topic, partition, offset, InvoiceNumber, notified_at;
    ``lines``: InvoiceNumber, arrived_at.  On streams, a notification waits in the
    state until both have passed its last moment by ``lateness``; then it and the
    lines it could have had are forgotten.  Rows that come later than that behind
    the newest of their stream don't count.  One without an InvoiceNumber has no
    lines.  Rows without a topic only move the time on: send them where a stream
    ends or falls silent, so that the last notifications are judged.
    """
    # Rows without a number get keys of their own instead of one large group.
    itself = F.concat_ws(":", F.lit("record"), "topic", "partition", "offset")
    at = F.concat(F.lit("line:"), F.col("arrived_at").cast("string"))
    number = F.concat(F.lit("invoice:"), "InvoiceNumber")
    waiting = notifications.withWatermark("notified_at", lateness).withColumn("answer", F.coalesce(number, itself))
    arrived = lines.withWatermark("arrived_at", lateness).select(F.coalesce(number, at).alias("line"), "arrived_at")
    in_time = F.col("arrived_at").between(F.col("notified_at"), F.col("notified_at") + F.expr(f"interval {int(delay_minutes)} minutes"))
    joined = waiting.join(arrived, (F.col("answer") == F.col("line")) & in_time, "left")
    # A filter on the topic alone would run before the watermark, which then wouldn't see the rows that move the time on.
    return joined.where("line is null and (topic is not null or notified_at is null)").select("topic", "partition", "offset", "InvoiceNumber", "notified_at")
