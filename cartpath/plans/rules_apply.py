"""Run a caller's logic with the rule version in force attached.

Two hooks, for logic the built-in jobs do not cover:

* ``keyed_rule_apply``: events grouped by caller keys; the caller's
  aggregate expressions (or a pandas function, for procedural logic) run
  per group, and every event carries the rule version in force when it
  arrived, read-only.
* ``unkeyed_rule_apply``: the caller's per-event DataFrame transformation,
  with the rule version attached and no per-key state.

Both run in batch and, through ``foreachBatch``, on each micro-batch of a
stream.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartpath.constants import PURCHASE
from cartpath.operators.configs import attach_config
from cartpath.plans.replay import PathJob

RULE_FIELDS = ("config_seq", "history_purchase_times", "max_purchase_path_length")


def with_rule_in_force(events: DataFrame, versions: DataFrame, version_rows: int | None = None) -> DataFrame:
    """Events with the rule version of their channel in force at arrival."""
    return attach_config(events, versions, "arrival_ts", version_rows=version_rows)


def keyed_rule_apply(
    events: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column] | None = None,
    pandas_fn: Callable | None = None,
    schema: str | None = None,
    version_rows: int | None = None,
) -> DataFrame:
    """Group events by ``keys`` and run the caller's logic per group.

    Pass ``aggregates`` (built-in, partial-aggregation friendly) or
    ``pandas_fn`` with its output ``schema`` (``applyInPandas``, for logic
    that needs the group's rows in order).
    """
    enriched = with_rule_in_force(events, versions, version_rows)
    grouped = enriched.groupBy(*keys)
    if aggregates is not None:
        return grouped.agg(*aggregates)
    if pandas_fn is None or schema is None:
        raise ValueError("pass aggregates, or pandas_fn with schema")
    return grouped.applyInPandas(pandas_fn, schema)


def unkeyed_rule_apply(
    events: DataFrame,
    versions: DataFrame,
    fn: Callable[[DataFrame], DataFrame],
    version_rows: int | None = None,
) -> DataFrame:
    """Run the caller's per-event transformation on events with their rule."""
    return with_rule_in_force(events, versions, version_rows).transform(fn)


def example_keyed(job: PathJob) -> DataFrame:
    """Per user and channel: events, purchases, and purchases that arrived
    while the channel was muted."""
    muted = F.col("history_purchase_times") >= 10
    is_purchase = F.col("event_type") == PURCHASE
    return keyed_rule_apply(
        job.events,
        job.versions,
        ["user_id", "channel"],
        aggregates=[
            F.count("*").alias("events"),
            F.sum(F.when(is_purchase, 1).otherwise(0)).cast("long").alias("purchases"),
            F.sum(F.when(is_purchase & muted, 1).otherwise(0)).cast("long").alias("muted_purchases"),
        ],
        version_rows=job.version_rows,
    )


def example_unkeyed(job: PathJob) -> DataFrame:
    """Each event flagged when its channel had no rule in force on arrival."""
    return unkeyed_rule_apply(
        job.events.select("seq", "user_id", "channel", "event_type", "arrival_ts"),
        job.versions,
        lambda df: df.withColumn("unruled", F.col("config_seq").isNull()),
        version_rows=job.version_rows,
    )
