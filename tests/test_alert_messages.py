"""The whole streaming job in one call, on small made-up topics."""

import pytest
from cartpath.operators.rules import ALERT_COLUMNS, Rule, with_default_rule
from cartpath.plans.ingest import kafka_records
from cartpath.sources.topics import CONFIG_MESSAGE_SCHEMA, EVENT_MESSAGE_SCHEMA, read_topic_stream
from cartpath.streaming.jobs import StreamLayout
from tests.messages import Topics


@pytest.fixture(scope="module")
def topics():
    t = Topics()
    t.config(0, 2)
    t.views(3, user="a")
    t.event("ADD_TO_CART", user="b")
    t.event(value="{broken")
    t.views(2, user="c", channel="KIOSK")
    t.purchase(user="a")
    t.config(0, 1)
    t.config(value="{broken")
    t.views(1, user="b")
    t.purchase(user="b")
    t.replay_event(2)
    t.views(3, user="a")
    t.purchase(user="c", channel="KIOSK")
    t.config(10, 1)
    t.purchase(user="a")
    t.config(0, 1)
    t.purchase(user="a")
    t.views(1, user="a")
    t.purchase(user="a")
    return t


class Feed:
    """Both topics as folders that grow slice by slice."""

    def __init__(self, spark, folder):
        self.spark, self.folder, self.slices = spark, folder, 0

    def deliver(self, events, configs):
        for rows, schema, name in ((events, EVENT_MESSAGE_SCHEMA, "events"), (configs, CONFIG_MESSAGE_SCHEMA, "configs")):
            self.spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{self.folder}/{name}/slice-{self.slices:03d}")
        self.slices += 1

    def streams(self):
        read = lambda name, schema: read_topic_stream(self.spark, f"{self.folder}/{name}/slice-*", schema, 1)
        return read("events", EVENT_MESSAGE_SCHEMA), read("configs", CONFIG_MESSAGE_SCHEMA)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_kafka_records_name_their_path(spark):
    messages = spark.createDataFrame([("u", "APP", 3, "{}")], "msg_key string, channel string, path_id long, value string")
    record = kafka_records(messages).first()
    assert (record["key"], record["value"], record["headers"][0]["key"], bytes(record["headers"][0]["value"])) == ("u", "{}", "path", b"u:APP:3")
