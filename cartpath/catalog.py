"""Ready-to-run jobs over a folder of topic dumps.

Each function takes a ``SparkSession`` and a folder holding
``event_messages.parquet``, ``config_messages.parquet`` and
``alert_messages.parquet`` and returns the job's result as a DataFrame.
Jobs whose purpose is to land a table write it below the session's
checkpoint folder (``spark.checkpoint.dir``) and return what was written.
Parameters take their documented defaults; call the operator modules
directly for other values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartpath.constants import PURCHASE
from cartpath.operators import parse, paths, results, rules, watermarks
from cartpath.operators.configs import attach_config, config_asof_events, config_changes, latest_config
from cartpath.plans import analytics, assists, customers, daily_merge, ingest, models, reconciliation, reports, reprocess, rules_apply
from cartpath.plans.replay import PathJob
from cartpath.session import new_work_dir
from cartpath.sources.topics import (
    distinct_positions,
    read_alert_messages,
    read_config_messages,
    read_event_messages,
    table_path,
)

UTC = dt.timezone.utc
BACKFILL_FROM = dt.datetime(2026, 3, 10, tzinfo=UTC)
BACKFILL_TO = dt.datetime(2026, 3, 17, tzinfo=UTC)
DEFAULT_RULE = rules.Rule(history_purchase_times=0, max_purchase_path_length=4)


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return read_event_messages(spark, table_path(folder, "event_messages"))


def _configs(spark: SparkSession, folder: str) -> DataFrame:
    return read_config_messages(spark, table_path(folder, "config_messages"))


def _alert_topic(spark: SparkSession, folder: str) -> DataFrame:
    return read_alert_messages(spark, table_path(folder, "alert_messages"))


def _job(spark: SparkSession, folder: str, with_payload: bool = False) -> PathJob:
    return PathJob.from_folder(spark, folder, with_payload=with_payload)


def _typed_events(spark: SparkSession, folder: str) -> DataFrame:
    return parse.parse_events(_events(spark, folder))


def _events_with_payload(spark: SparkSession, folder: str) -> DataFrame:
    rows = parse.accepted_event_rows(_events(spark, folder))
    return distinct_positions(
        rows.select("seq", "arrival_ts", "user_id", "channel", "event_type", "event_time",
                    "product_id", "price", "amount")
    )


# ---- the whole job ---------------------------------------------------------------------


def purchase_path_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """One alert per closed purchase path longer than the threshold of the rule in force when its purchase arrived. Writes the alerts and the rejected messages as tables."""
    written = ingest.run_alert_job(spark, _events(spark, folder), _configs(spark, folder), new_work_dir(spark, "alert-job"))
    return spark.read.parquet(written.alerts_path)


def alerts_backfill_range(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute the alerts closed in [2026-03-10, 2026-03-17) over the full history and replace only that range of an alerts table."""
    work = new_work_dir(spark, "backfill")
    ingest.overwrite(_job(spark, folder).alerts, f"{work}/recomputed")
    alerts = spark.read.parquet(f"{work}/recomputed")
    table = f"{work}/alerts"
    # The table as an earlier run left it: everything but the range.
    ingest.write_alerts_table(
        alerts.filter((F.col("closed_at") < F.lit(BACKFILL_FROM)) | (F.col("closed_at") >= F.lit(BACKFILL_TO))),
        table,
    )
    ingest.backfill_alerts(spark, alerts, table, BACKFILL_FROM, BACKFILL_TO)
    stored = spark.read.parquet(table)
    return stored.filter(
        (F.col("closed_at") >= F.lit(BACKFILL_FROM)) & (F.col("closed_at") < F.lit(BACKFILL_TO))
    ).select(*rules.ALERT_COLUMNS)


def open_path_state_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each UTC day of messages into a per user and channel state table (next path number, open path counts) and append that day's alerts."""
    work = new_work_dir(spark, "daily-merge")
    last = daily_merge.run_daily_merge(
        spark, _events(spark, folder), _configs(spark, folder), f"{work}/state", f"{work}/alerts"
    )
    return spark.read.parquet(last) if last else spark.createDataFrame([], daily_merge.STATE_SCHEMA)


# ---- landing tables -------------------------------------------------------------------


def event_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Land accepted event messages as a typed table (payload, epoch time, late flag) plus a quarantine, partitioned by arrival day."""
    work = new_work_dir(spark, "event-ingest")
    ingest.ingest_events(_events(spark, folder), f"{work}/events", f"{work}/quarantine")
    return spark.read.parquet(f"{work}/events").select(*ingest.EVENT_TABLE_COLUMNS)


def config_changelog_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Append accepted rule versions to a changelog (re-reading adds nothing) and read it back with validity intervals and the mute flag."""
    work = new_work_dir(spark, "config-changelog")
    ingest.ingest_config_changelog(_configs(spark, folder), f"{work}/changelog", f"{work}/quarantine")
    return ingest.read_config_changelog(spark, f"{work}/changelog").select(
        "config_seq", "channel", "valid_from", "valid_to", "register_date",
        "history_purchase_times", "max_purchase_path_length", "muted",
    )


def alert_topic_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Clean a retained alert topic: decode, drop replays and quick resends, count copies and flag inconsistent alerts."""
    work = new_work_dir(spark, "alert-ingest")
    ingest.ingest_alert_topic(_alert_topic(spark, folder), f"{work}/alerts", f"{work}/quarantine")
    return spark.read.parquet(f"{work}/alerts")


def alert_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish alerts as keyed JSON messages per batch; a retried batch replaces its own output."""
    work = new_work_dir(spark, "publish")
    ingest.publish_alerts(_job(spark, folder).alerts, f"{work}/sink", batch_id=0)
    return ingest.read_published(spark, f"{work}/sink").select("msg_key", "channel", "path_id", "value")


def result_sink(spark: SparkSession, folder: str) -> DataFrame:
    """The published alert messages as (key, text) pairs."""
    return alert_publish(spark, folder).select("msg_key", "value")


def event_source(spark: SparkSession, folder: str) -> DataFrame:
    """The event topic with one row per log position, unparsed."""
    return distinct_positions(_events(spark, folder))


def config_source(spark: SparkSession, folder: str) -> DataFrame:
    """Append raw rule messages to a changelog folder once per log position and read it back."""
    work = new_work_dir(spark, "config-source")
    ingest.append_config_messages(_configs(spark, folder), f"{work}/changelog")
    return ingest.read_raw_changelog(spark, f"{work}/changelog")


# ---- parsing ----------------------------------------------------------------------------


def parse_events(spark: SparkSession, folder: str) -> DataFrame:
    """Typed events: one row per accepted log position."""
    return _typed_events(spark, folder)


def parse_configs(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rule versions: one row per accepted log position."""
    return parse.parse_configs(_configs(spark, folder))


def validate_event_types(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed event messages whose type is one of the four known ones."""
    return parse.validate_event_types(_events(spark, folder))


def rejected_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every rejected event and rule message once, with the first rule it breaks, as written to a quarantine table."""
    table = new_work_dir(spark, "quarantine")
    ingest.quarantine_messages(_events(spark, folder), _configs(spark, folder), table)
    return spark.read.parquet(table)


def purchase_events(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted events that close a purchase path."""
    return parse.purchase_events(_typed_events(spark, folder))


def extract_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Event time of every accepted event as a timestamp and epoch milliseconds."""
    return parse.extract_event_time(_events(spark, folder))


def extract_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Product, price and amount of every accepted event, money exact."""
    return parse.extract_payload(_events(spark, folder))


# ---- paths -------------------------------------------------------------------------------


def segment_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Every accepted event with its path number and the arrival of the purchase closing its path."""
    return _job(spark, folder).segmented.select("seq", "user_id", "channel", "path_id", "closed_at")


def collect_path_events(spark: SparkSession, folder: str) -> DataFrame:
    """Each path, open or closed, with its events in arrival order."""
    return paths.collect_path_events(_job(spark, folder).segmented)


def path_length(spark: SparkSession, folder: str) -> DataFrame:
    """Each closed path with its number of events."""
    return paths.path_length(_job(spark, folder).paths)


def event_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each closed path with the count of every event type present."""
    return paths.event_type_counts(_job(spark, folder).paths)


def path_event_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every path's events in arrival order, cut into numbered pieces of at most 1,000 events."""
    return paths.path_event_pieces(_job(spark, folder).segmented)


def sort_path_events(spark: SparkSession, folder: str) -> DataFrame:
    """Each closed path's events in event-time order."""
    return paths.sort_path_events(_job(spark, folder).segmented)


def keyed_open_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Each user and channel's unfinished path since its last purchase."""
    return paths.keyed_open_paths(_job(spark, folder).paths)


def long_path_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Alerting paths with the rule version that decided them."""
    return rules.long_path_rule(_job(spark, folder).judged)


def project_results(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts reduced to the four fields of an alert message."""
    return rules.project_results(_job(spark, folder).alerts)


def closed_paths(spark: SparkSession, folder: str) -> DataFrame:
    """All closed paths with counts, timing, the rule in force and the verdict, written as a table."""
    work = new_work_dir(spark, "closed-paths")
    reports.closed_paths_table(_job(spark, folder).judged).write.mode("overwrite").parquet(work)
    return spark.read.parquet(work)


def user_channel_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per user and channel: events, purchases, alerts, open path length and activity span."""
    job = _job(spark, folder)
    all_paths = attach_config(job.paths, job.versions, "closed_at", version_rows=job.version_rows)
    verdict = rules.long_path(
        F.col("history_purchase_times"), F.col("max_purchase_path_length"), F.col("purchase_path_length")
    )
    return reports.user_channel_summary(all_paths.withColumn("alert", F.coalesce(verdict, F.lit(False))))


# ---- rule versions --------------------------------------------------------------------------


def latest_config_query(spark: SparkSession, folder: str) -> DataFrame:
    """The last rule version of each channel."""
    return latest_config(parse.parse_configs(_configs(spark, folder)))


def config_asof_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every accepted event with the rule version in force on its arrival."""
    job = _job(spark, folder)
    return config_asof_events(job.events, job.versions)


def default_config_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts where paths with no rule in force are judged by a default rule (history 0, threshold 4)."""
    job = _job(spark, folder)
    judged = rules.with_default_rule(job.judged, DEFAULT_RULE)
    return judged.filter(F.col("alert")).select(
        *paths.PATH_KEYS, "closed_at", "purchase_path_length",
        paths.path_count_map(judged).alias("event_type_counts"), "used_default",
    )


def config_changes_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each rule version beside the one it replaced."""
    return config_changes(parse.parse_configs(_configs(spark, folder)))


def muted_config_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Muting rule versions with the purchases and long paths they silenced."""
    job = _job(spark, folder)
    return reports.muted_config_versions(job.judged, job.versions)


def unconfigured_channel_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Channels whose purchases closed with no rule in force."""
    return reports.unconfigured_channel_paths(_job(spark, folder).judged)


def config_version_alert_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per rule version: closed paths judged, alerts raised and their rate."""
    job = _job(spark, folder)
    return reports.config_version_alert_stats(job.judged, job.versions)


def rule_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Per rule update: paths judged, alerts raised and alerts the replaced rule would have raised."""
    job = _job(spark, folder)
    return reports.rule_change_impact(job.judged, job.versions)


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel and threshold 0..30: closed paths longer than the threshold."""
    return analytics.threshold_sweep(_job(spark, folder).paths)


def threshold_for_alert_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel, the smallest threshold keeping alerts within 10% of purchases."""
    return analytics.threshold_for_alert_budget(_job(spark, folder).paths)


def keyed_rule_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Example of caller logic per user and channel with the rule in force: events, purchases and purchases while muted."""
    return rules_apply.example_keyed(_job(spark, folder))


def unkeyed_rule_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Example of caller logic per event with the rule in force: events on channels with no rule."""
    return rules_apply.example_unkeyed(_job(spark, folder))


# ---- result messages ----------------------------------------------------------------------


def encode_results(spark: SparkSession, folder: str) -> DataFrame:
    """Each alert as its JSON message text."""
    return results.encode_results(_job(spark, folder).alerts)


def decode_results(spark: SparkSession, folder: str) -> DataFrame:
    """Alert messages of a topic decoded into typed rows."""
    return results.decode_results(_alert_topic(spark, folder))


# ---- event time ----------------------------------------------------------------------------


def bounded_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Each accepted event with the 24-hour watermark in force on its arrival."""
    return watermarks.bounded_watermark(_typed_events(spark, folder)).select(
        "seq", "arrival_ts", "event_time", "watermark"
    )


def monotonic_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Each accepted event stamped with the running maximum event time and a watermark 3.5 s behind."""
    return watermarks.monotonic_timestamps(_typed_events(spark, folder))


def late_events(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted events at or behind their 24-hour watermark; they still count in paths."""
    return watermarks.late_events(_typed_events(spark, folder))


def late_events_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel and day: events, late events and their share."""
    return reports.late_events_daily(watermarks.with_late_flag(_typed_events(spark, folder)))


def event_time_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel: how far event times trail arrival."""
    return reports.event_time_skew(_typed_events(spark, folder))


def out_of_order_events(spark: SparkSession, folder: str) -> DataFrame:
    """Per user and channel: events that arrived after an event with a later event time."""
    return paths.out_of_order_events(_job(spark, folder).segmented)


# ---- message quality -----------------------------------------------------------------------


def message_quality_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic, day and outcome: accepted, replayed and rejected messages."""
    return reports.message_quality_daily(
        parse.classify_event_messages(_events(spark, folder)),
        parse.classify_config_messages(_configs(spark, folder)),
    )


def dedupe_replayed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Log positions delivered more than once, per topic."""
    return reports.dedupe_replayed_messages(
        {
            "event": _events(spark, folder).select("seq"),
            "config": _configs(spark, folder).select("seq"),
            "alert": _alert_topic(spark, folder).select("seq"),
        }
    )


def producer_resend_report(spark: SparkSession, folder: str) -> DataFrame:
    """Event message texts sent under two or more log positions."""
    return reports.producer_resend_report(_events(spark, folder))


def alert_summary_by_channel_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel and day: cleaned retained alerts, consistent ones and mean length."""
    return reports.alert_summary_by_channel_day(results.clean_alerts(_alert_topic(spark, folder)))


# ---- path and purchase reports ----------------------------------------------------------


def path_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel: closed paths by length."""
    return reports.path_length_histogram(_job(spark, folder).paths)


def alerts_daily_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel and day: closed paths, alerts and alerted events, written with day replacement."""
    work = new_work_dir(spark, "alerts-daily")
    ingest.overwrite(reports.alerts_daily_by_channel(_job(spark, folder).judged), work, "day")
    return spark.read.parquet(work).select("channel", "day", "closed_paths", "alerts", "alert_events")


def path_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel: time from a path's first event to its purchase."""
    return reports.path_duration(_job(spark, folder).paths)


def purchase_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds between consecutive purchases of a user on a channel."""
    return reports.purchase_gap(_job(spark, folder).paths)


def conversion_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel and day: distinct users, viewers, cart adders and buyers."""
    return reports.conversion_funnel(parse.accepted_event_rows(_events(spark, folder)))


def cart_abandonment(spark: SparkSession, folder: str) -> DataFrame:
    """Open paths with a cart add and no activity for 24 hours before the end of input."""
    job = _job(spark, folder)
    end = job.event_messages.agg(F.max(F.unix_micros("arrival_ts"))).first()[0]
    return reports.cart_abandonment(paths.open_only(job.paths), end)


def revenue_daily_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel and day: purchases, priced purchases and exact revenue."""
    purchases = _events_with_payload(spark, folder).filter(F.col("event_type") == PURCHASE)
    return reports.revenue_daily_by_channel(purchases)


def path_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Each closed path with the product, price and amount of its purchase."""
    job = _job(spark, folder, with_payload=True)
    return reports.path_revenue(paths.summarize_paths_with_payload(job.segmented))


def product_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: views, adds, removes, purchases and revenue."""
    return reports.product_event_counts(_events_with_payload(spark, folder))


def product_coview_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Product pairs viewed together in at least five closed paths."""
    return analytics.product_coview_pairs(_job(spark, folder, with_payload=True).segmented)


def multi_channel_users(spark: SparkSession, folder: str) -> DataFrame:
    """Users active on two or more channels."""
    return reports.multi_channel_users(_typed_events(spark, folder))


def top_longest_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel, the ten longest closed paths."""
    return reports.top_longest_paths(_job(spark, folder).paths)


def top_users_by_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty users with the most purchases."""
    return reports.top_users_by_purchases(parse.purchase_events(_typed_events(spark, folder)))


def repeat_purchase_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel: buyers, repeat buyers and their share."""
    return reports.repeat_purchase_rate(parse.purchase_events(_typed_events(spark, folder)))


def first_vs_repeat_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel: first paths against later paths."""
    return reports.first_vs_repeat_paths(_job(spark, folder).paths)


def frequent_alert_users(spark: SparkSession, folder: str) -> DataFrame:
    """Users with three or more alerts across channels."""
    return reports.frequent_alert_users(_job(spark, folder).alerts)


def hourly_activity_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel and hour of day: events, purchases and active days."""
    return reports.hourly_activity_profile(_typed_events(spark, folder))


def channel_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Channel texts that fold to the same name, with their event and rule counts."""
    return reports.channel_spelling_variants(
        _typed_events(spark, folder), parse.parse_configs(_configs(spark, folder))
    )


def sample_alerts_per_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Up to twenty alerts per channel drawn uniformly at random, reproducible by seed."""
    return reports.sample_alerts_per_channel(_job(spark, folder).alerts, n=20, seed=7)


# ---- estimates and models ------------------------------------------------------------------


def approx_distinct_users_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel and day: events and an estimate of distinct users."""
    return analytics.approx_distinct_users_daily(_typed_events(spark, folder))


def approx_path_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel: estimated median, 90th and 99th percentile path length."""
    return analytics.approx_path_length_quantiles(_job(spark, folder).paths)


def approx_heavy_users(spark: SparkSession, folder: str) -> DataFrame:
    """Users holding at least 1% of accepted events, with their counts."""
    return analytics.approx_heavy_users(_typed_events(spark, folder))


def approx_event_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel: estimated median and 99th percentile lag of event time behind arrival."""
    return analytics.approx_event_lag_quantiles(_typed_events(spark, folder))


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products with at least 0.5% of all views, with their counts."""
    return analytics.approx_top_products(_events_with_payload(spark, folder))


def event_transition_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel: how often each event type follows another within a path."""
    return analytics.event_transition_matrix(paths.transitions(_job(spark, folder).segmented))


def expected_steps_to_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel and event type: expected further events until a purchase."""
    matrix = analytics.event_transition_matrix(paths.transitions(_job(spark, folder).segmented))
    return analytics.expected_steps_to_purchase(matrix)


def path_profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Closed paths grouped into five k-means profiles of their event mix."""
    return analytics.path_profile_clusters(_job(spark, folder).paths, k=5)


def purchase_propensity_model(spark: SparkSession, folder: str) -> DataFrame:
    """Open paths scored by a logistic model of a purchase in the coming days."""
    return models.purchase_propensity(_job(spark, folder).segmented)


def next_event_model(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel and context: probability of each next event type."""
    return models.next_event_model(_job(spark, folder).segmented)


def alert_volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel: daily alerts forecast for the next week."""
    job = _job(spark, folder)
    return models.alert_volume_forecast(job.alerts, job.event_rows)


def bot_user_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Users with an extreme event rate and few purchases."""
    return models.bot_users(_typed_events(spark, folder))


# ---- alerts against the retained topic, and across channels ------------------------------


def alert_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel and day: recomputed and retained alerts, and how many are missing, differ or are extra."""
    live = read_alert_messages(spark, table_path(folder, "live_alert_messages"))
    return reconciliation.reconcile_alerts(_job(spark, folder).alerts, results.clean_alerts(live))


def alert_topic_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Publish again the alerts that the live topic lost or sent with a wrong length."""
    live = results.clean_alerts(read_alert_messages(spark, table_path(folder, "live_alert_messages")))
    sink = new_work_dir(spark, "resent")
    ingest.resend_alerts(reconciliation.alerts_to_resend(_job(spark, folder).alerts, live), sink)
    return spark.read.parquet(sink)


def cross_channel_assists(spark: SparkSession, folder: str) -> DataFrame:
    """Per pair of channels: purchases on one within a week after the same user's events on the other."""
    return assists.cross_channel_assists(parse.accepted_event_rows(_events(spark, folder)))


# ---- customers and repairs -----------------------------------------------------------------------


def user_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's activity on all channels, cut into visits where more than 30 minutes pass."""
    return customers.user_visits(_typed_events(spark, folder))


def purchase_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Per week of first purchase, how many of its buyers bought in each week since."""
    return customers.purchase_cohort_retention(parse.purchase_events(_typed_events(spark, folder)))


def product_path_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Per product, how often interest within a path ends in buying it, something else or nothing yet."""
    return customers.product_path_conversion(_job(spark, folder, with_payload=True).segmented)


def alert_repurchase_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Share of buyers who return to the channel within seven days, after alerted and other purchases."""
    until = _events(spark, folder).agg(F.max("arrival_ts")).first()[0]
    return customers.alert_repurchase_effect(_job(spark, folder).judged, until)


def partition_order_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Users whose events lie in several topic partitions, where their order is not kept."""
    rows = parse.accepted_event_rows(_events(spark, folder))
    return customers.partition_order_audit(distinct_positions(rows.select("seq", "user_id", "topic_partition", "msg_key")))


def quarantine_reprocess(spark: SparkSession, folder: str) -> DataFrame:
    """Take mendable messages back into their paths and list the purchases whose alerts change."""
    work = new_work_dir(spark, "reprocess")
    reprocess.reprocess_quarantine(_events(spark, folder), _configs(spark, folder), work)
    return spark.read.parquet(f"{work}/changes")
