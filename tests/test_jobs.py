"""Table-landing jobs: idempotent reruns, strict mode, backfill and daily merge."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cartpath.operators.parse import RejectedMessageError
from cartpath.operators.rules import ALERT_COLUMNS
from cartpath.plans import daily_merge, ingest, rules_apply
from cartpath.plans.replay import PathJob
from tests.messages import T0, Topics


def small_topics() -> Topics:
    t = Topics()
    t.config(0, 2)
    t.config(0, 1, channel="WEB")
    for user in ("a", "b", "c"):
        t.views(3, user=user)
        t.purchase(user=user)
        t.views(2, user=user, channel="WEB")
        t.clock += 86400  # next day
        t.event("ADD_TO_CART", user=user, channel="WEB")
        t.purchase(user=user, channel="WEB")
        t.views(1, user=user)
    t.event("CLICK", user="a")  # rejected: unknown type
    return t


def rows(df):
    return sorted(tuple(r) for r in df.select(*ALERT_COLUMNS).collect())


def test_alert_job_rerun_and_quarantine(spark, scratch_dir):
    events, configs = small_topics().frames(spark)
    for _ in range(2):
        out = ingest.run_alert_job(spark, events, configs, f"{scratch_dir}/job")
    written = spark.read.parquet(out.alerts_path)
    assert rows(written) == rows(PathJob(events, configs).alerts)
    assert [r["reason"] for r in spark.read.parquet(out.quarantine_path).collect()] == ["unknown_event_type"]
    with pytest.raises(RejectedMessageError):
        ingest.run_alert_job(spark, events, configs, f"{scratch_dir}/strict", strict=True)


def test_config_changelog_reads_twice_without_growing(spark, scratch_dir):
    _, configs = small_topics().frames(spark)
    path = f"{scratch_dir}/changelog"
    assert ingest.read_config_changelog(spark, path).count() == 0
    for _ in range(3):
        ingest.ingest_config_changelog(configs, path, f"{scratch_dir}/q")
    assert ingest.read_config_changelog(spark, path).count() == 2
    for _ in range(2):
        ingest.append_config_messages(configs, f"{scratch_dir}/raw")
    assert ingest.read_raw_changelog(spark, f"{scratch_dir}/raw").count() == 2


def test_publish_retries_keep_one_copy(spark, scratch_dir):
    events, configs = small_topics().frames(spark)
    alerts = PathJob(events, configs).alerts
    n = alerts.count()
    for _ in range(3):
        ingest.publish_alerts(alerts, f"{scratch_dir}/sink", batch_id=7)
    assert ingest.read_published(spark, f"{scratch_dir}/sink").count() == n
    ingest.publish_alerts(alerts, f"{scratch_dir}/sink", batch_id=8)
    assert ingest.read_published(spark, f"{scratch_dir}/sink").count() == 2 * n


def test_backfill_replaces_only_the_range(spark, scratch_dir):
    events, configs = small_topics().frames(spark)
    alerts = PathJob(events, configs).alerts
    table = f"{scratch_dir}/alerts"
    stale = alerts.withColumn("purchase_path_length", F.lit(99))
    ingest.write_alerts_table(stale, table)
    lo, hi = T0, T0 + dt.timedelta(hours=12)
    ingest.backfill_alerts(spark, alerts, table, lo, hi)
    stored = spark.read.parquet(table)
    in_range = (F.col("closed_at") >= F.lit(lo)) & (F.col("closed_at") < F.lit(hi))
    assert rows(stored.filter(in_range)) == rows(alerts.filter(in_range))
    assert stored.filter(~in_range).filter(F.col("purchase_path_length") != 99).count() == 0
    assert stored.count() == alerts.count()


def test_backfill_clears_a_day_that_ends_up_without_alerts(spark, scratch_dir):
    events, configs = small_topics().frames(spark)
    alerts = PathJob(events, configs).alerts
    table = f"{scratch_dir}/alerts"
    ingest.write_alerts_table(alerts, table)
    lo, hi = T0, T0 + dt.timedelta(days=1)
    outside = alerts.filter(F.col("closed_at") >= F.lit(hi))
    assert 0 < outside.count() < alerts.count()
    ingest.backfill_alerts(spark, outside, table, lo, hi)
    assert rows(spark.read.parquet(table).select(*ALERT_COLUMNS)) == rows(outside)


def test_quarantine_is_written_and_strict_mode_fails(spark, scratch_dir):
    t = Topics()
    t.config()
    t.views(2)
    bad = t.event(value="{")
    events, configs = t.frames(spark)
    ingest.quarantine_messages(events, configs, f"{scratch_dir}/rejected")
    assert [(r["source"], r["seq"]) for r in spark.read.parquet(f"{scratch_dir}/rejected").collect()] == [("event", bad)]
    with pytest.raises(RejectedMessageError):
        ingest.quarantine_messages(events, configs, f"{scratch_dir}/strict", strict=True)


def test_daily_merge_matches_batch_and_reruns(spark, scratch_dir):
    events, configs = small_topics().frames(spark)
    job = PathJob(events, configs)
    last = daily_merge.run_daily_merge(spark, events, configs, f"{scratch_dir}/state", f"{scratch_dir}/alerts")
    state = {(r["user_id"], r["channel"]): r for r in spark.read.parquet(last).collect()}
    paths = job.paths.collect()
    for (user, channel), s in state.items():
        mine = [p for p in paths if p["user_id"] == user and p["channel"] == channel]
        assert s["next_path_id"] == sum(p["purchases"] for p in mine)
        open_len = sum(p["purchase_path_length"] for p in mine if p["closed_at"] is None)
        assert s["open_length"] == open_len
    merged_alerts = spark.read.parquet(f"{scratch_dir}/alerts").select(*ALERT_COLUMNS)
    assert rows(merged_alerts) == rows(job.alerts)
    day = sorted({r[0] for r in spark.read.parquet(f"{scratch_dir}/state").select("after").distinct().collect()})
    daily_merge.run_daily_merge(spark, events, configs, f"{scratch_dir}/state", f"{scratch_dir}/alerts",
                           days=[dt.date.fromisoformat(str(day[-1]))])
    assert sorted(spark.read.parquet(last).collect()) == sorted(state.values())
    assert rows(spark.read.parquet(f"{scratch_dir}/alerts").select(*ALERT_COLUMNS)) == rows(job.alerts)


def test_daily_merge_leaves_the_state_in_its_buckets(spark, scratch_dir):
    tables = daily_merge._StateTables(spark, scratch_dir, 8)
    state = tables.write(spark.createDataFrame([("u", "APP", 2, 1, 1, 0, 0, T0)], daily_merge.STATE_SCHEMA), T0.date())
    paths = spark.createDataFrame([("u", "APP", 0, 3, 2, 0, 0, 1, T0, T0, T0)], "user_id string, channel string, path_id long, purchase_path_length int, views int, adds int, removes int, purchases int, opened_at timestamp, closed_at timestamp, last_arrival_ts timestamp")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        merged = daily_merge.merge_state(state, daily_merge.increment_paths(state, paths))
        plan = merged._jdf.queryExecution().executedPlan().toString()
        # Only the day's rows are shuffled, and once for both joins.
        assert plan.count("Exchange hashpartitioning") == 1 and plan.count("Bucketed: true") == 2
        assert [tuple(r)[:7] for r in merged.collect()] == [("u", "APP", 3, 0, 0, 0, 0)]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        tables.forget()


def test_keyed_rule_apply_runs_pandas_logic(spark):
    events, configs = small_topics().frames(spark)
    job = PathJob(events, configs)

    def longest_run(pdf):
        pdf = pdf.sort_values(["arrival_ts", "seq"])
        run = best = 0
        for t in pdf["event_type"]:
            run = run + 1 if t == "VIEW_PRODUCT" else 0
            best = max(best, run)
        return pdf.head(1)[["user_id"]].assign(longest_view_run=best)

    got = rules_apply.keyed_rule_apply(
        job.events, job.versions, ["user_id"], pandas_fn=longest_run, schema="user_id string, longest_view_run long"
    ).collect()
    assert {r["user_id"]: r["longest_view_run"] for r in got} == {"a": 3, "b": 3, "c": 3}


def test_command_line_runner(spark, scratch_dir):
    from cartpath.__main__ import main

    events, configs = small_topics().frames(spark)
    events.write.parquet(f"{scratch_dir}/events")
    configs.write.parquet(f"{scratch_dir}/configs")
    main(["--events", f"{scratch_dir}/events", "--configs", f"{scratch_dir}/configs",
          "--output", f"{scratch_dir}/out", "--default-rule", "0,4"])
    assert rows(spark.read.parquet(f"{scratch_dir}/out/alerts")) == rows(PathJob(events, configs).alerts)
