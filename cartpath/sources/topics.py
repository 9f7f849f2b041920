"""Readers for the three message topics: events, rule configs and alerts.

A topic is read as delivered: one row per message with its log position
(``seq``), arrival time and the message text.  Schemas are fixed, never
inferred.  Batch reads take a folder or file of Parquet (a topic dump);
stream reads take a folder that a producer appends files to, or a Kafka
topic when the connector is on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from cartpath.session import apply_recommended_conf

EVENT_MESSAGE_SCHEMA = StructType(
    [
        StructField("seq", LongType()),
        StructField("arrival_ts", TimestampType()),
        StructField("topic_partition", IntegerType()),
        StructField("msg_key", StringType()),
        StructField("value", StringType()),
    ]
)

CONFIG_MESSAGE_SCHEMA = StructType(
    [
        StructField("seq", LongType()),
        StructField("arrival_ts", TimestampType()),
        StructField("value", StringType()),
    ]
)

ALERT_MESSAGE_SCHEMA = StructType(
    [
        StructField("seq", LongType()),
        StructField("arrival_ts", TimestampType()),
        StructField("msg_key", StringType()),
        StructField("value", StringType()),
    ]
)

TOPIC_SCHEMAS = {
    "event_messages": EVENT_MESSAGE_SCHEMA,
    "config_messages": CONFIG_MESSAGE_SCHEMA,
    "alert_messages": ALERT_MESSAGE_SCHEMA,
}


def _conform(df: DataFrame, schema: StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


ROWS_PER_TASK = 250_000


def tasks_for(df: DataFrame) -> int:
    """Tasks that give every core work and none more than ``ROWS_PER_TASK`` rows (counts ``df``)."""
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // ROWS_PER_TASK))


def read_topic(spark: SparkSession, path: str, schema: StructType, spread: bool = True) -> DataFrame:
    """Batch read of a topic dump in Parquet with a fixed schema.

    Parsing JSON is the costliest per-row step.  A file is read by at most
    one task per row group, and a row group can hold millions of messages.
    So the messages are spread by ``seq`` first, at most about
    ``ROWS_PER_TASK`` to a task: parsing uses every core, and no task grows
    with the input.  ``spread=False`` skips this for topics that stay
    small at any scale, such as the rule configs.  Reading a topic sets the
    session to UTC, which the jobs' dates rely on.
    """
    apply_recommended_conf(spark)
    df = _conform(spark.read.schema(schema).parquet(path), schema)
    return df.repartition(tasks_for(df), "seq") if spread else df


def read_event_messages(spark: SparkSession, path: str) -> DataFrame:
    return read_topic(spark, path, EVENT_MESSAGE_SCHEMA)


def read_config_messages(spark: SparkSession, path: str) -> DataFrame:
    return read_topic(spark, path, CONFIG_MESSAGE_SCHEMA, spread=False)


def read_alert_messages(spark: SparkSession, path: str) -> DataFrame:
    return read_topic(spark, path, ALERT_MESSAGE_SCHEMA)


def table_path(folder: str, name: str) -> str:
    """Location of a topic dump named ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def distinct_positions(messages: DataFrame) -> DataFrame:
    """One row per log position.  Rows with equal ``seq`` are identical replays
    of one message, so any copy stands for all of them."""
    return messages.dropDuplicates(["seq"])


def read_topic_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream a topic from a folder of Parquet files, oldest file first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _conform(reader.parquet(folder), schema)


def kafka_messages(records: DataFrame) -> DataFrame:
    """Kafka records as ``(seq, arrival_ts, topic_partition, msg_key, value)``.

    An offset is unique within its partition only, so the log position joins both: the
    partition, then the offset in the lowest 48 bits. Positions of a partition are neighbours.
    """
    return records.select(
        F.shiftleft(F.col("partition").cast("long"), 48).bitwiseOR(F.col("offset").cast("long")).alias("seq"),
        F.col("timestamp").alias("arrival_ts"),
        F.col("partition").alias("topic_partition"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
    )


def read_kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    **options: str,
) -> DataFrame:
    """Stream a Kafka topic; ``options`` go to the connector as they are.

    They set security (``**{"kafka.security.protocol": "SSL"}``) or bound a micro-batch
    (``maxOffsetsPerTrigger="1000000"``).  The record timestamp is the arrival time.
    Needs the spark-sql-kafka connector on the classpath.
    """
    reader = spark.readStream.format("kafka").options(**options)
    raw = (
        reader.option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return kafka_messages(raw)
