"""Message streams normalised to ``message_id, publish_time, payload``.

Any source can feed the review jobs once it has these three columns: a file
source with the table's schema, or a broker. For Kafka, the record key holds
the message id as decimal text and the broker's record timestamp is the
publish time. A record without such a key gets a hash of its timestamp and
value as id, so only its own copies share it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def from_kafka(records: DataFrame) -> DataFrame:
    """Kafka records (``key, value, timestamp, ...``) as review messages."""
    return records.select(
        F.coalesce(F.col("key").cast("string").try_cast("bigint"), F.xxhash64("timestamp", "value")).alias("message_id"),
        F.col("timestamp").alias("publish_time"),
        F.col("value").alias("payload"),
    )


def stream_kafka(spark: SparkSession, bootstrap_servers: str, topic: str, **options: str) -> DataFrame:
    """A review-message stream from a Kafka topic (needs the Kafka connector on the classpath)."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic))
    for k, v in options.items():
        reader = reader.option(k, v)
    return from_kafka(reader.load())
