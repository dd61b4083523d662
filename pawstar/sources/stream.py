"""The sale message stream: Kafka topic ``sales_data`` or message files.

Either way the stream has ``msg_offset`` (arrival order), ``topic``,
``received_at`` and ``payload`` (the message text).  Kafka's own offsets order a
topic of one partition only.  With several, the producer numbers its messages in
a header, whose name ``read_kafka_stream`` takes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MESSAGE_SCHEMA = "msg_offset bigint, topic string, received_at timestamp, payload string"


def header_number(name: str, headers: str = "headers") -> Column:
    """The whole number that a message's last header called ``name`` holds as text."""
    values = F.filter(headers, lambda h: h["key"] == name)
    return F.try_element_at(values, F.lit(-1))["value"].cast("string").try_cast("bigint")


def read_kafka_stream(
    spark: SparkSession, servers: str, topic: str = "sales_data", options: dict | None = None, sequence: str | None = None
) -> DataFrame:
    """Subscribe to ``topic`` from the earliest offset; the value is read as text.

    ``sequence`` names the header that gives the order of messages across
    partitions.  Each message keeps its ``topic_partition`` and ``partition_offset``.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("includeHeaders", sequence is not None)
    )
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load().select(
        (F.col("offset") if sequence is None else header_number(sequence)).alias("msg_offset"),
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("partition_offset"),
        F.col("topic"),
        F.col("timestamp").alias("received_at"),
        F.col("value").cast("string").alias("payload"),
    )


def read_message_files(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Message Parquet files as a stream (offline stand-in for the topic).

    ``path`` is a folder of message files or a single Parquet file.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.isFile(hpath):
        reader = reader.option("pathGlobFilter", hpath.getName())
        path = hpath.getParent().toString()
    return reader.parquet(path).select(
        "msg_offset", "topic", F.col("received_at").cast("timestamp").alias("received_at"), "payload"
    )


def publish_kafka(messages: DataFrame, servers: str, topic: str = "sales_data") -> None:
    """Write ``value`` messages to ``topic`` without a message key."""
    (
        messages.select(F.col("value").cast("string").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )


def publish_files(messages: DataFrame, folder: str, topic: str = "sales_data") -> int:
    """Write messages as Parquet message files readable by ``read_message_files``;
    returns the number of messages sent."""
    out = messages.select(
        F.col("seq").alias("msg_offset"),
        F.lit(topic).alias("topic"),
        F.current_timestamp().alias("received_at"),
        F.col("value").alias("payload"),
    )
    out.write.parquet(folder)
    return messages.sparkSession.read.parquet(folder).count()
