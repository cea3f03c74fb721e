"""Publishing message logs to Kafka topics.

The batch and streaming jobs write their logs as Parquet folders; where a
Kafka topic is the transport instead, these helpers publish the same rows.
They need the Spark Kafka connector on the class path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def publish(messages: DataFrame, servers: str, topic: str, key: str = "msg_key", value: str = "value") -> None:
    """Write ``(key, value)`` text pairs of ``messages`` to ``topic`` in one batch."""
    (
        messages.select(F.col(key).cast("string").alias("key"), F.col(value).cast("string").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )


def publish_keyed_log(keyed: DataFrame, servers: str, topic: str) -> None:
    """Write the keyed log (``bus_key, value``) in ``seq`` order; Kafka's partitioner keeps each bus in one partition."""
    publish(keyed.orderBy("seq"), servers, topic, key="bus_key")
