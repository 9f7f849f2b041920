"""Watermarks, stamps and late events on hand-written rows and against a plain loop."""

import datetime as dt
import random

from pyspark.sql import functions as F
from cartpath.sources import topics
from tests.messages import at

SCHEMA = "seq long, arrival_ts timestamp, user_id string, channel string, event_time timestamp"
SECOND = dt.timedelta(seconds=1)


def frame(spark, rows):
    return spark.createDataFrame([(seq, at(arrived), "u", "APP", at(happened)) for seq, arrived, happened in rows], SCHEMA)


def naive(seconds):
    return None if seconds is None else at(seconds).replace(tzinfo=None)


def test_messages_of_one_row_group_are_spread_over_tasks(spark, scratch_dir, monkeypatch):
    # Made-up messages. The file is cut into many splits, and its only row group lies in one of them.
    rows = spark.range(4_000).selectExpr("id AS seq", "timestamp_seconds(id) AS arrival_ts", "0 AS topic_partition", "'k' AS msg_key", "sha2(string(id), 512) AS value")
    rows.coalesce(1).write.parquet(f"{scratch_dir}/events")
    monkeypatch.setattr(topics, "ROWS_PER_TASK", 100)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10k")
    try:
        sizes = topics.read_event_messages(spark, f"{scratch_dir}/events").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sum(r["count"] for r in sizes) == 4_000 and max(r["count"] for r in sizes) < 400
