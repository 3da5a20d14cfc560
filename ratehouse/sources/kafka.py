"""Kafka source and sink for the change log. Requires the spark-sql-kafka package on the cluster."""

from pyspark.sql import DataFrame, SparkSession


def to_change_log(records_df: DataFrame) -> DataFrame:
    """Map records from a single Kafka topic to the change log schema.

    `feed` comes from the record's `feed` header if the CDC producer set one, and defaults to the topic name.
    """
    return records_df.selectExpr(
        "offset AS log_offset",
        "partition AS log_partition",
        "nvl(string(get(filter(headers, header -> header.key = 'feed'), 0).value), topic) AS feed",
        "timestamp AS arrived_at",
        "string(key) AS record_key",
        "string(value) AS record_value",
    )


def stream_topic(
    spark: SparkSession, brokers: str, topic: str, max_offsets: int | None = None
) -> DataFrame:
    """Stream a topic from the earliest offsets, with at most `max_offsets` messages per micro-batch if set."""
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", brokers)
    if max_offsets:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets)
    return to_change_log(
        reader.options(
            subscribe=topic, startingOffsets="earliest", includeHeaders=True
        ).load()
    )


def to_ordered_kafka_records(records_df: DataFrame) -> DataFrame:
    """Map records to the Kafka sink schema, partitioned by key and sorted by `seq` to preserve per-key ordering."""
    sorted_df = records_df.repartition("record_key").sortWithinPartitions(
        "record_key", "seq"
    )
    return sorted_df.selectExpr(
        "topic",
        "topic_partition AS partition",
        "record_key AS key",
        "record_value AS value",
    )


def send_records(records_df: DataFrame, brokers: str) -> None:
    """Write records to Kafka. Requires the columns `topic`, `topic_partition`, `record_key`, `record_value` and `seq`."""
    producer_options = {
        "kafka.bootstrap.servers": brokers,
        "kafka.enable.idempotence": "true",
        "kafka.acks": "all",
    }
    to_ordered_kafka_records(records_df).write.format("kafka").options(
        **producer_options
    ).save()
