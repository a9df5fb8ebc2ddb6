"""Kafka and console sinks for messages."""

from pyspark.sql import DataFrame

from streamlayers.session import get_kafka_client_options

ID_HEADER = "message_id"


def to_kafka_records(messages_df: DataFrame) -> DataFrame:
    """Convert rows of ``topic``, ``value`` and ``message_id`` to Kafka records without a key."""
    header = (
        f"struct('{ID_HEADER}' AS key, CAST(string(message_id) AS BINARY) AS value)"
    )
    return messages_df.selectExpr("topic", "value", f"array({header}) AS headers")


def send_to_kafka(messages_df: DataFrame, brokers: str) -> None:
    """Send each message to the Kafka topic in its ``topic`` column.

    Delivery is at-least-once because retried tasks resend messages, so consumers should deduplicate
    on the ID header. Requires Spark's Kafka connector on the classpath.
    """
    options = get_kafka_client_options(messages_df.sparkSession) | {
        "kafka.bootstrap.servers": brokers
    }
    to_kafka_records(messages_df).write.format("kafka").options(**options).save()


def echo(label: str, messages_df: DataFrame) -> None:
    """Print each value in a micro-batch with a label prefix, fetching one partition at a time."""
    for message in messages_df.select("value").toLocalIterator():
        print(f"{label}> {message.value}")
