"""Bring mendable messages back from the quarantine.

A producer's fault, such as ``purchase `` for ``PURCHASE`` or an unreadable event time, takes
events out of their paths and so distorts alerts. Paths follow arrival, so such an event can still
take its place. The job writes whole tables; running it again writes the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartpath.constants import EVENT_TYPES, PURCHASE
from cartpath.operators import parse
from cartpath.operators.paths import PATH_KEYS, segment, summarize_paths
from cartpath.operators.rules import ALERT_COLUMNS, alerts_from_judged, judge_paths
from cartpath.plans.ingest import overwrite
from cartpath.plans.replay import PathJob

EVENT_COLUMNS = ("seq", "arrival_ts", "user_id", "channel", "event_type")
MENDABLE = ("unknown_event_type", "bad_event_time")
LOWER, UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def mended_events(classified: DataFrame) -> DataFrame:
    """Rejected messages whose event type is known once outer spaces and ASCII case are ignored."""
    mended = F.translate(F.trim("event_type"), LOWER, UPPER)
    rows = classified.where(F.col("reason").isin(*MENDABLE)).withColumn("event_type", mended)
    return rows.where(F.col("event_type").isin(*EVENT_TYPES)).select(*EVENT_COLUMNS)


def _alerts_by_purchase(segmented: DataFrame, judged: DataFrame, name: str) -> DataFrame:
    """One row per alert: the log position of its purchase and what it said."""
    purchases = segmented.where(F.col("event_type") == PURCHASE).select(*PATH_KEYS, F.col("seq").alias("purchase_seq"))
    said = F.struct("user_id", "channel", "closed_at", "purchase_path_length", "views", "adds", "removes")
    return judged.where("alert").join(purchases, list(PATH_KEYS)).select("purchase_seq", said.alias(name))


def reprocess_quarantine(event_messages: DataFrame, config_messages: DataFrame, output_path: str) -> None:
    """Write ``events``, ``quarantine`` and ``alerts`` with the mended events, and ``changes``:
    every purchase whose alert was added, removed or changed by them."""
    before = PathJob(event_messages, config_messages)
    classified = parse.classify_event_messages(event_messages)
    recovered = mended_events(classified)
    overwrite(before.event_rows.select(*EVENT_COLUMNS).unionByName(recovered).dropDuplicates(["seq"]), f"{output_path}/events")
    overwrite(before.rejected_events.join(recovered.select("seq"), "seq", "left_anti"), f"{output_path}/quarantine")
    events = event_messages.sparkSession.read.parquet(f"{output_path}/events")
    segmented = segment(events, before.policy, total_rows=before.message_rows)
    judged = judge_paths(summarize_paths(segmented), before.versions, version_rows=before.version_rows)
    overwrite(alerts_from_judged(judged).select(*ALERT_COLUMNS), f"{output_path}/alerts")
    both = _alerts_by_purchase(before.segmented, before.judged, "old").join(_alerts_by_purchase(segmented, judged, "new"), "purchase_seq", "full_outer")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    either = F.coalesce("new", "old")
    changes = both.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        "purchase_seq", either["user_id"].alias("user_id"), either["channel"].alias("channel"), either["closed_at"].alias("closed_at"),
        change.alias("change"), F.col("old.purchase_path_length").alias("old_length"), F.col("new.purchase_path_length").alias("new_length"),
    )
    overwrite(changes, f"{output_path}/changes")
