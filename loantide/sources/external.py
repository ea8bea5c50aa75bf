"""Access to external systems: the source database, the Kafka topic and its connector.

The readers require their JARs on the Spark classpath. They return the same columns as the Parquet
inputs, so jobs can use either interchangeably.
"""

from __future__ import annotations

import urllib.parse
import urllib.request

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loantide.schemas import CHANGE_MESSAGES, SOURCE_LOANS
from loantide.session import configure

_KAFKA_COLUMNS = {
    "offset": "message_offset",
    "partition": "topic_partition",
    "timestamp": "message_ts",
    "key": "message_key",
    "value": "message_value",
}


def read_source_table(
    spark: SparkSession, url: str, table: str, connections: int, **options: str
) -> DataFrame:
    """Read the source table over JDBC, partitioned into ``connections`` id ranges."""
    options = {"preferTimestampNTZ": "true", **options}
    bounds_query = f"(SELECT MIN(id) AS low, MAX(id) AS high FROM {table}) id_range"
    min_id, max_id = (
        configure(spark).read.jdbc(url, bounds_query, properties=options).first()
    )
    df = spark.read.jdbc(
        url, table, "id", min_id or 0, max_id or 0, connections, properties=options
    )
    return _conform_to_schema(df, SOURCE_LOANS)


def stream_topic(
    spark: SparkSession, brokers: str, topic: str, **options: str
) -> DataFrame:
    """Stream change messages from a Kafka topic, starting at the earliest offsets by default."""
    options = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        **options,
    }
    return from_kafka_records(
        configure(spark).readStream.format("kafka").options(**options).load()
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the change message schema."""
    return _conform_to_schema(
        records.withColumnsRenamed(_KAFKA_COLUMNS), CHANGE_MESSAGES
    )


def connector_status(
    connect_url: str, connector: str, timeout_seconds: float = 5
) -> str:
    """Fetch the status JSON for a connector and its tasks from the Kafka Connect REST API."""
    url = f"{connect_url.rstrip('/')}/connectors/{urllib.parse.quote(connector, safe='')}/status"
    with urllib.request.urlopen(url, timeout=timeout_seconds) as response:
        return response.read().decode(errors="replace")


def _conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    return df.select(
        *(F.col(field.name).cast(field.dataType).alias(field.name) for field in schema)
    )
