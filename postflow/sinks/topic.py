"""Publish records to topics.

``topic_records`` projects rows into the Kafka sink layout (topic, key,
value, partition, headers). ``write_topic`` sends them to a broker when the
Kafka connector is installed, and always can keep a Parquet archive of the
record layout, which also keeps the timestamp and offset Spark's Kafka sink
cannot take.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow import schemas

# Output order of topic records: identity first, then payload and metadata.
RECORD_COLUMNS = ["topic", "partition", "offset", "key", "value", "timestamp", "timestampType", "headers"]


def topic_records(
    df: DataFrame,
    topic: str | Column,
    value: Column,
    key: Column | None = None,
    partition: Column | None = None,
    headers: Column | None = None,
    timestamp: Column | None = None,
    offset: Column | None = None,
    timestamp_type: Column | None = None,
) -> DataFrame:
    """Rows in the record layout; ``topic`` is a name or a per-row column."""
    topic_col = F.lit(topic) if isinstance(topic, str) else topic
    none = F.lit(None)
    return df.select(
        (key if key is not None else none).cast("binary").alias("key"),
        value.cast("binary").alias("value"),
        topic_col.cast("string").alias("topic"),
        (partition if partition is not None else none).cast("int").alias("partition"),
        (offset if offset is not None else none).cast("bigint").alias("offset"),
        (timestamp if timestamp is not None else F.current_timestamp()).cast("timestamp").alias("timestamp"),
        (timestamp_type if timestamp_type is not None else F.lit(0)).cast("int").alias("timestampType"),
        (headers if headers is not None else none).cast(schemas.TOPIC_RECORD["headers"].dataType).alias("headers"),
    )


def kafka_available(spark) -> bool:
    """Whether Spark can load the Kafka data source."""
    try:
        spark.read.format("kafka").load()
    except Exception as err:
        text = str(err)
        return "DATA_SOURCE_NOT_FOUND" not in text and "Failed to find data source" not in text
    return True


def write_topic(records: DataFrame, archive: str | None = None, bootstrap_servers: str | None = None) -> None:
    """Batch publish: to the broker when servers are given, and to a Parquet
    archive partitioned by topic when ``archive`` is given."""
    if bootstrap_servers:
        if not kafka_available(records.sparkSession):
            raise RuntimeError("the Kafka connector is not on the classpath; publish to an archive instead")
        (
            records.select("topic", "key", "value", "partition", "headers")
            .write.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("includeHeaders", "true")
            .save()
        )
    if archive:
        records.select(*RECORD_COLUMNS).write.mode("append").partitionBy("topic").parquet(archive)


def read_archive(spark, archive: str) -> DataFrame:
    """Records written by ``write_topic`` to an archive folder."""
    return spark.read.schema(schemas.TOPIC_RECORD).parquet(archive).select(*RECORD_COLUMNS)
