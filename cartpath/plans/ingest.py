"""Jobs that land tables: typed events, the rule changelog, cleaned alerts,
published alert messages, the batch alert job, backfills and the daily
incremental state merge.

Every writer is idempotent.  Full replays overwrite; incremental writers
either add only unseen log positions or replace exactly the partitions
(days, batches) they recompute, with ``partitionOverwriteMode=dynamic``.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from cartpath.operators import parse
from cartpath.operators.configs import config_versions
from cartpath.operators.paths import DEFAULT_POLICY, SkewPolicy
from cartpath.operators.results import alert_messages, alert_quarantine, clean_alerts, encode_value
from cartpath.operators.rules import ALERT_COLUMNS, Rule, alerts_from_judged, with_default_rule
from cartpath.operators.watermarks import with_late_flag
from cartpath.plans.replay import PathJob
from cartpath.plans.reports import utc_date
from cartpath.sources.topics import distinct_positions

RAW_CONFIG_SCHEMA = "seq bigint, arrival_ts timestamp, value string"
QUARANTINE_SCHEMA = "source string, seq bigint, arrival_ts timestamp, reason string, value string"
CHANGELOG_SCHEMA = (
    "config_seq bigint, channel string, valid_from timestamp, register_date string, "
    "history_purchase_times int, max_purchase_path_length int"
)


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A Parquet table, or an empty one with ``schema`` when it does not exist yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def overwrite(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(partition_by)
    writer.parquet(path)


# ---- the batch alert job ----------------------------------------------------------------


@dataclass
class AlertJobResult:
    alerts_path: str
    quarantine_path: str


def run_alert_job(
    spark: SparkSession,
    event_messages: DataFrame,
    config_messages: DataFrame,
    output_path: str,
    default_rule: Rule | None = None,
    strict: bool = False,
    policy: SkewPolicy = DEFAULT_POLICY,
) -> AlertJobResult:
    """Replay both topics and write ``alerts`` and ``quarantine`` under ``output_path``.

    Replays of a log position count once; rejected messages go to the
    quarantine with their reason (strict mode fails on the first one
    instead).  A rerun overwrites both tables with the same content.
    """
    job = PathJob(event_messages, config_messages, policy)
    if strict:
        parse.check_strict(job.classified_narrow, "event")
        parse.check_strict(job.classified_configs, "config")
    judged = job.judged if default_rule is None else with_default_rule(job.judged, default_rule)
    alerts = alerts_from_judged(judged).select(*ALERT_COLUMNS)
    quarantine = job.rejected_events.unionByName(
        parse.rejected_messages(job.classified_configs, "config")
    )
    result = AlertJobResult(f"{output_path}/alerts", f"{output_path}/quarantine")
    overwrite(alerts, result.alerts_path)
    overwrite(quarantine, result.quarantine_path)
    return result


def quarantine_messages(
    event_messages: DataFrame, config_messages: DataFrame, quarantine_path: str, strict: bool = False
) -> None:
    """Write every rejected message of both topics once, with its reason.

    Strict mode writes nothing and fails when there is a rejected message.
    """
    if strict:
        parse.check_strict(parse.classify_event_messages(event_messages), "event")
        parse.check_strict(parse.classify_config_messages(config_messages), "config")
    overwrite(parse.rejected_records(event_messages, config_messages), quarantine_path)


# ---- events ---------------------------------------------------------------------------------


def ingest_events(
    event_messages: DataFrame,
    events_path: str,
    quarantine_path: str,
    strict: bool = False,
) -> None:
    """Land typed events (with payload and the late flag) and their quarantine.

    Both tables are partitioned by UTC arrival day and written with dynamic
    partition overwrite, so re-landing a day replaces only that day.
    """
    classified = parse.classify_event_messages(event_messages)
    if strict:
        parse.check_strict(classified, "event")
    accepted = distinct_positions(classified.filter(F.col("reason").isNull()))
    typed = with_late_flag(
        accepted.select(
            "seq", "arrival_ts", "topic_partition", "msg_key", "user_id", "channel", "event_type",
            "event_time", "event_time_ms", "product_id", "price", "amount",
        )
    )
    overwrite(typed.withColumn("day", utc_date("arrival_ts")), events_path, "day")
    quarantine = parse.rejected_messages(classified, "event")
    overwrite(quarantine.withColumn("day", utc_date("arrival_ts")), quarantine_path, "day")


EVENT_TABLE_COLUMNS = (
    "seq", "arrival_ts", "topic_partition", "msg_key", "user_id", "channel", "event_type",
    "event_time", "event_time_ms", "product_id", "price", "amount", "late",
)


# ---- configs ------------------------------------------------------------------------------


def append_config_messages(config_messages: DataFrame, changelog_path: str) -> None:
    """Append raw config messages not yet in the changelog folder.

    Replays and messages already appended are skipped (by ``seq``), so reading
    the topic again from its earliest message adds nothing.
    """
    spark = config_messages.sparkSession
    existing = read_or_empty(spark, changelog_path, RAW_CONFIG_SCHEMA)
    new = distinct_positions(config_messages.select("seq", "arrival_ts", "value")).join(
        existing.select("seq"), "seq", "left_anti"
    )
    new = new.checkpoint(eager=True) if spark.sparkContext.getCheckpointDir() else new
    new.write.mode("append").parquet(changelog_path)


def read_raw_changelog(spark: SparkSession, changelog_path: str) -> DataFrame:
    """The appended raw config messages; a missing folder reads as empty."""
    return read_or_empty(spark, changelog_path, RAW_CONFIG_SCHEMA)


def ingest_config_changelog(
    config_messages: DataFrame, changelog_path: str, quarantine_path: str
) -> None:
    """Append new rule versions to the changelog table and rewrite the quarantine.

    Versions are keyed by ``config_seq``; one already present is not added
    again.  ``valid_to`` and ``muted`` are derived when the changelog is read.
    """
    spark = config_messages.sparkSession
    classified = parse.classify_config_messages(config_messages)
    versions = parse.parse_configs(config_messages)
    existing = read_or_empty(spark, changelog_path, CHANGELOG_SCHEMA)
    new = versions.select(*[c.split()[0] for c in CHANGELOG_SCHEMA.split(", ")]).join(
        existing.select("config_seq"), "config_seq", "left_anti"
    )
    new = new.checkpoint(eager=True) if spark.sparkContext.getCheckpointDir() else new
    new.write.mode("append").parquet(changelog_path)
    overwrite(parse.rejected_messages(classified, "config"), quarantine_path)


def read_config_changelog(spark: SparkSession, changelog_path: str) -> DataFrame:
    """Rule versions with ``valid_to`` and ``muted``."""
    return config_versions(read_or_empty(spark, changelog_path, CHANGELOG_SCHEMA))


# ---- alerts -------------------------------------------------------------------------------


def ingest_alert_topic(alert_messages_df: DataFrame, alerts_path: str, quarantine_path: str) -> None:
    """Write the cleaned alerts of a retained topic and its undecodable messages."""
    overwrite(clean_alerts(alert_messages_df), alerts_path)
    overwrite(alert_quarantine(alert_messages_df), quarantine_path)


def publish_alerts(alerts: DataFrame, sink_path: str, batch_id: int) -> None:
    """Write alerts as keyed JSON messages to ``sink_path``, one folder per batch.

    A retried batch overwrites its own folder, so the sink never holds a
    batch twice.
    """
    messages = alert_messages(alerts).withColumn("batch_id", F.lit(batch_id).cast("long"))
    overwrite(messages, sink_path, "batch_id")


def read_published(spark: SparkSession, sink_path: str) -> DataFrame:
    return read_or_empty(
        spark, sink_path, "msg_key string, channel string, path_id bigint, value string, batch_id bigint"
    )


RESENT_SCHEMA = "msg_key string, channel string, path_id bigint, closed_at timestamp, reason string, value string"


def resend_alerts(alerts: DataFrame, sink_path: str) -> None:
    """Append the messages of ``alerts_to_resend`` to ``sink_path``, each alert once over all runs."""
    messages = alerts.select(F.col("user_id").alias("msg_key"), "channel", "path_id", "closed_at", "reason", encode_value(alerts).alias("value"))
    keys = ["msg_key", "channel", "path_id"]
    sent = read_or_empty(alerts.sparkSession, sink_path, RESENT_SCHEMA)
    messages.join(sent.select(*keys), keys, "left_anti").write.mode("append").parquet(sink_path)


# ---- backfill ---------------------------------------------------------------------------------


def write_alerts_table(alerts: DataFrame, alerts_path: str) -> None:
    """Write alerts partitioned by the UTC day of ``closed_at``."""
    overwrite(alerts.withColumn("closed_day", utc_date("closed_at")), alerts_path, "closed_day")


ALERTS_TABLE_SCHEMA = (
    "user_id string, channel string, path_id bigint, closed_at timestamp, "
    "purchase_path_length int, event_type_counts map<string,int>, closed_day date"
)


def backfill_alerts(
    spark: SparkSession,
    recomputed: DataFrame,
    alerts_path: str,
    from_ts: dt.datetime,
    to_ts: dt.datetime,
) -> None:
    """Replace the alerts with ``from_ts <= closed_at < to_ts`` by ``recomputed`` ones.

    ``recomputed`` are alerts computed over the full history.  Only the day
    partitions that overlap the range are read and rewritten; within them, rows
    outside the range are kept as they were. A day left without alerts is
    overwritten by an empty partition.
    """
    lo, hi = F.lit(from_ts).cast("timestamp"), F.lit(to_ts).cast("timestamp")
    in_range = (F.col("closed_at") >= lo) & (F.col("closed_at") < hi)
    first_day, last_day = (t.astimezone(dt.timezone.utc).date() for t in (from_ts, to_ts))
    existing = read_or_empty(spark, alerts_path, ALERTS_TABLE_SCHEMA).filter(F.col("closed_day").between(first_day, last_day))
    kept = existing.filter(~in_range).drop("closed_day")
    fresh = recomputed.filter(in_range).select(*ALERT_COLUMNS)
    # Cut the lineage to the files being replaced before overwriting them.
    combined = kept.unionByName(fresh).withColumn("closed_day", utc_date("closed_at"))
    combined = combined.checkpoint(eager=True)
    days = lambda alerts: {r["closed_day"] for r in alerts.select("closed_day").distinct().collect()}
    emptied = days(existing) - days(combined)
    overwrite(combined, alerts_path, "closed_day")
    for day in emptied:
        overwrite(combined.drop("closed_day").limit(0), f"{alerts_path}/closed_day={day}")


def kafka_records(messages: DataFrame) -> DataFrame:
    """Alert messages as Kafka records: the user id as key, and a ``path`` header that names the
    path, so that consumers can drop copies."""
    path = F.concat_ws(":", "msg_key", "channel", F.col("path_id").cast("string")).cast("binary")
    return messages.select(F.col("msg_key").alias("key"), "value", F.array(F.struct(F.lit("path").alias("key"), path.alias("value"))).alias("headers"))
