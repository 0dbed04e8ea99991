"""Kafka topics through Spark's Kafka source and sink.

Records have the Kafka source's columns: key, value, topic, partition, offset,
timestamp, timestampType. The Kafka connector jar must be on the classpath.
"""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_topic(spark: SparkSession, brokers: str, topics: str | list, stream: bool = True,
               starting: str | dict = "earliest", ending: str | dict | None = None,
               options: dict | None = None) -> DataFrame:
    """Subscribes from the earliest retained offsets and carries on when offsets are lost.

    ``failOnDataLoss=false`` keeps the query running when retention deleted
    offsets it had not read yet. ``starting``/``ending`` also take per-partition
    offsets ``{topic: {partition: offset}}`` for bounded batch reads.
    """
    names = topics if isinstance(topics, str) else ",".join(topics)
    reader = (spark.readStream if stream else spark.read).format("kafka")
    reader = (reader.option("kafka.bootstrap.servers", brokers).option("subscribe", names)
              .option("startingOffsets", starting if isinstance(starting, str) else json.dumps(starting))
              .option("failOnDataLoss", "false"))
    if ending is not None and not stream:
        reader = reader.option("endingOffsets", ending if isinstance(ending, str) else json.dumps(ending))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def publish_records(lines: DataFrame, value: str = "value", key: str | None = None) -> DataFrame:
    """Topic records for lines: UTF-8 bytes of the line plus one LF; unkeyed unless ``key``."""
    body = F.encode(F.concat(F.col(value), F.lit("\n")), "UTF-8")
    key_col = F.lit(key).cast("binary") if key is not None else F.lit(None).cast("binary")
    return lines.select(key_col.alias("key"), body.alias("value"))


def write_topic(records: DataFrame, brokers: str, topic: str, checkpoint: str | None = None):
    """Appends ``value`` (and ``key`` if present) to a topic; starts a stream for streaming input.

    The Kafka sink is at-least-once: after a restart from the checkpoint a
    micro-batch may be written again, but no record is lost.
    """
    if records.isStreaming:
        if checkpoint is None:
            raise ValueError("a streaming write needs a checkpoint folder")
        return (records.writeStream.format("kafka").option("kafka.bootstrap.servers", brokers)
                .option("topic", topic).option("checkpointLocation", checkpoint).start())
    (records.write.format("kafka").option("kafka.bootstrap.servers", brokers)
     .option("topic", topic).save())
    return None


def publish_lines(lines: DataFrame, brokers: str, topic: str, key: str | None = None,
                  value: str = "value", checkpoint: str | None = None):
    """Sends each line as one record (UTF-8 plus LF), unkeyed unless ``key``; batch or stream."""
    return write_topic(publish_records(lines, value, key), brokers, topic, checkpoint)
