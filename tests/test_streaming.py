"""The streaming jobs on small made-up topics: state across micro-batches
and restarts, replays in later batches, late events and idempotent output."""

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from cartpath.operators.rules import ALERT_COLUMNS
from cartpath.plans.replay import PathJob
from cartpath.sources.topics import CONFIG_MESSAGE_SCHEMA, EVENT_MESSAGE_SCHEMA, read_topic_stream
from cartpath.streaming import jobs as S
from tests.messages import Topics


def write_slice(spark, rows, schema, folder, i):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/slice-{i:03d}")


def sorted_alerts(df):
    return sorted(tuple(r) for r in df.select(*ALERT_COLUMNS).collect())


def failing_after_alerts(overwrite, failed):
    """Fail each time alerts have been written and the rest of the batch has not."""

    def write(df, path, batch_id):
        overwrite(df, path, batch_id)
        if path.endswith("/alerts") and df.count():
            failed.append(batch_id)
            raise RuntimeError("failure made for this test")

    return write


def test_stream_equals_batch_across_restarts(spark, scratch_dir, monkeypatch):
    failed = []
    t = Topics()
    t.config(0, 2)
    t.views(2, user="a")
    first = t.event("ADD_TO_CART", user="b")
    cut1 = len(t.events)
    t.replay_event(first)  # replay delivered in a later batch
    t.views(1, user="a", etime="2026-02-28_00:00:00")  # 2+ days behind: late, still counts
    t.purchase(user="a")
    t.config(0, 1)
    cut2 = len(t.events)
    t.views(1, user="b")
    t.purchase(user="b")
    t.purchase(user="a")
    slices = [t.events[:cut1], t.events[cut1:cut2], t.events[cut2:]]
    layout = S.StreamLayout(f"{scratch_dir}/out")
    ev_in, cfg_in = f"{scratch_dir}/in/events", f"{scratch_dir}/in/configs"
    for i, part in enumerate(slices):
        cfg_part = [c for c in t.configs if (i == 0 and c[0] < part[-1][0]) or (i > 0 and slices[i - 1][-1][0] < c[0] < part[-1][0])]
        write_slice(spark, cfg_part, CONFIG_MESSAGE_SCHEMA, cfg_in, i)
        S.start_config_source(read_topic_stream(spark, f"{cfg_in}/slice-*", CONFIG_MESSAGE_SCHEMA, 1), layout).awaitTermination()
        write_slice(spark, part, EVENT_MESSAGE_SCHEMA, ev_in, i)
        stream = read_topic_stream(spark, f"{ev_in}/slice-*", EVENT_MESSAGE_SCHEMA, 1)
        if i == 1:
            with monkeypatch.context() as patch:
                patch.setattr(S, "overwrite_batch", failing_after_alerts(S.overwrite_batch, failed))
                with pytest.raises(StreamingQueryException):
                    S.start_alert_stream(stream, layout).awaitTermination()
            assert failed == [1]
        S.start_alert_stream(read_topic_stream(spark, f"{ev_in}/slice-*", EVENT_MESSAGE_SCHEMA, 1), layout).awaitTermination()
    events, configs = t.frames(spark)
    batch = PathJob(events, configs).alerts
    streamed = S.read_alerts(spark, layout)
    assert sorted_alerts(streamed) == sorted_alerts(batch)
    lengths = {(r["user_id"], r["path_id"]): r["purchase_path_length"] for r in streamed.collect()}
    assert lengths[("a", 0)] == 4  # two views, the late view and the purchase
    assert lengths[("b", 0)] == 3  # the replayed add counted once
    usage = spark.read.parquet(layout.config_usage)
    assert usage.count() >= 2
    counts = S.read_alert_counts(spark, layout).agg(F.sum("alerts")).first()[0]
    assert counts == batch.count()


def test_validation_stream_routes_each_position_once(spark, scratch_dir):
    t = Topics()
    good = t.event("VIEW_PRODUCT")
    bad = t.event("REFUND")
    t.replay_event(bad)
    layout = S.StreamLayout(f"{scratch_dir}/out")
    folder = f"{scratch_dir}/in"
    write_slice(spark, t.events[:2], EVENT_MESSAGE_SCHEMA, folder, 0)
    write_slice(spark, t.events[2:], EVENT_MESSAGE_SCHEMA, folder, 1)
    for q in S.start_validation_stream(read_topic_stream(spark, f"{folder}/slice-*", EVENT_MESSAGE_SCHEMA, 1), layout):
        q.awaitTermination()
    quarantine = spark.read.parquet(layout.quarantine).collect()
    accepted = spark.read.parquet(layout.accepted).collect()
    assert [(r["seq"], r["reason"]) for r in quarantine] == [(bad, "unknown_event_type")]
    assert [r["seq"] for r in accepted] == [good]


def test_open_path_state_is_readable_from_checkpoint(spark, scratch_dir):
    t = Topics()
    t.views(2, user="a")
    t.purchase(user="a")
    t.event("ADD_TO_CART", user="a")
    t.views(1, user="b")
    folder = f"{scratch_dir}/in"
    write_slice(spark, t.events, EVENT_MESSAGE_SCHEMA, folder, 0)
    ckpt = os.path.join(scratch_dir, "ckpt")
    S.start_closed_path_stream(
        read_topic_stream(spark, f"{folder}/slice-*", EVENT_MESSAGE_SCHEMA, 1), f"{scratch_dir}/paths", ckpt
    ).awaitTermination()
    state = {r["user_id"]: r for r in S.read_open_path_state(spark, ckpt).collect()}
    assert (state["a"]["next_path_id"], state["a"]["open_length"], state["a"]["open_add"]) == (1, 1, 1)
    assert (state["b"]["next_path_id"], state["b"]["open_view"]) == (0, 1)


def test_caller_logic_runs_per_micro_batch(spark, scratch_dir):
    t = Topics()
    t.config(0, 2)
    t.views(2, user="a")
    t.purchase(user="a")
    t.views(1, user="b", channel="KIOSK")
    layout = S.StreamLayout(f"{scratch_dir}/out")
    write_slice(spark, t.configs, CONFIG_MESSAGE_SCHEMA, f"{scratch_dir}/in/configs", 0)
    S.start_config_source(
        read_topic_stream(spark, f"{scratch_dir}/in/configs/slice-*", CONFIG_MESSAGE_SCHEMA, 1), layout
    ).awaitTermination()
    write_slice(spark, t.events, EVENT_MESSAGE_SCHEMA, f"{scratch_dir}/in/events", 0)
    S.start_rule_apply_stream(
        read_topic_stream(spark, f"{scratch_dir}/in/events/slice-*", EVENT_MESSAGE_SCHEMA, 1),
        layout,
        lambda df: df.withColumn("unruled", F.col("config_seq").isNull()).select("seq", "channel", "unruled"),
        f"{scratch_dir}/out/flags",
        f"{scratch_dir}/out/_checkpoints/flags",
    ).awaitTermination()
    got = {r["seq"]: r["unruled"] for r in spark.read.parquet(f"{scratch_dir}/out/flags").collect()}
    assert sum(got.values()) == 1 and len(got) == 4


def test_late_first_deliveries_pass_and_late_replays_do_not(spark, scratch_dir):
    import datetime as dt

    day = lambda n: dt.datetime(2026, 3, n)
    # Positions made up for this test: 3 first arrives days behind the others, 1 is replayed days later.
    batches = [[(1, day(2)), (2, day(20))], [(3, day(5)), (1, day(2))], [(1, day(2)), (4, day(21)), (3, day(5))]]
    for i, batch in enumerate(batches):
        write_slice(spark, [(seq, at, 0, "k", "{}") for seq, at in batch], EVENT_MESSAGE_SCHEMA, f"{scratch_dir}/in", i)
        stream = read_topic_stream(spark, f"{scratch_dir}/in/slice-*", EVENT_MESSAGE_SCHEMA, 1)
        S.start_dedupe_stream(stream, f"{scratch_dir}/out", f"{scratch_dir}/checkpoint").awaitTermination()
    assert sorted(r["seq"] for r in spark.read.parquet(f"{scratch_dir}/out").collect()) == [1, 2, 3, 4]


def test_landed_events_are_not_remembered_again(spark, scratch_dir):
    t = Topics()
    t.config(0, 1)
    first = t.event("ADD_TO_CART", user="a")
    bad = t.event("REFUND", user="a")
    cut = len(t.events)
    t.replay_event(first)
    t.replay_event(bad)
    t.purchase(user="a")
    layout = S.StreamLayout(f"{scratch_dir}/out")
    write_slice(spark, t.configs, CONFIG_MESSAGE_SCHEMA, f"{scratch_dir}/in/configs", 0)
    S.start_config_source(read_topic_stream(spark, f"{scratch_dir}/in/configs/slice-*", CONFIG_MESSAGE_SCHEMA, 1), layout).awaitTermination()
    for i, part in enumerate((t.events[:cut], t.events[cut:])):
        write_slice(spark, part, EVENT_MESSAGE_SCHEMA, f"{scratch_dir}/in/events", i)
        S.start_landing(read_topic_stream(spark, f"{scratch_dir}/in/events/slice-*", EVENT_MESSAGE_SCHEMA, 1), layout).awaitTermination()
        landed = S.read_landed_stream(spark, layout)
        alerts = S.start_alert_stream(landed, layout, unique=True)
        for query in (alerts, *S.start_validation_stream(landed, layout, unique=True)):
            query.awaitTermination()
        assert [o["operatorName"] for o in alerts.lastProgress["stateOperators"]] == ["applyInPandasWithState"]
    assert sorted_alerts(S.read_alerts(spark, layout)) == sorted_alerts(PathJob(*t.frames(spark)).alerts)
    assert [(r["seq"], r["reason"]) for r in spark.read.parquet(layout.quarantine).collect()] == [(bad, "unknown_event_type")]
    assert spark.read.parquet(layout.accepted).count() == 2


def test_neighbouring_positions_are_spread_over_tasks(spark, scratch_dir):
    # Made-up messages: one micro-batch of a gapless log.
    rows = spark.range(60_000).selectExpr("id AS seq", "timestamp_seconds(id) AS arrival_ts", "0 AS topic_partition", "'k' AS msg_key", "'{}' AS value")
    rows.write.parquet(f"{scratch_dir}/in/slice-000")
    layout = S.StreamLayout(f"{scratch_dir}/out")
    query = S.start_landing(read_topic_stream(spark, f"{scratch_dir}/in/slice-*", EVENT_MESSAGE_SCHEMA), layout)
    query.awaitTermination()
    groups = max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"])
    assert groups >= 7
    assert spark.read.parquet(layout.landed).count() == 60_000
