"""How far behind the stream load runs, per micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lag_per_batch(messages: DataFrame) -> DataFrame:
    """Messages applied and rejected, and their average and largest lag in seconds.

    ``messages`` has ``batch_id``, ``status``, ``received_at`` and ``processed_at``.
    Whole microseconds since the epoch are compared and summed exactly, so neither time
    zones nor the order of rows matter.
    """
    lag = F.unix_micros("processed_at") - F.unix_micros("received_at")
    return messages.groupBy("batch_id").agg(
        F.count_if(F.col("status") == "OK").alias("messages_applied"),
        F.count_if(F.col("status") == "REJECTED").alias("messages_rejected"),
        (F.sum(lag.cast("decimal(20,0)")).cast("double") / F.count(lag) / 1e6).alias("avg_lag_seconds"),
        (F.max(lag) / 1e6).alias("max_lag_seconds"),
    )
