"""The long-path rule and the shape of its alerts.

A closed path raises an alert when the rule version in force at its
purchase has ``history_purchase_times < 10`` and the path is longer than
``max_purchase_path_length``; both comparisons are strict.  Despite its
name, ``history_purchase_times`` is a per-channel constant of the rule:
10 or more mutes the channel.  A path whose channel has no rule in force
raises nothing, unless a default rule is given.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartpath.constants import MUTE_HISTORY_LIMIT
from cartpath.operators.configs import attach_config
from cartpath.operators.paths import PATH_KEYS, closed_only, path_count_map

ALERT_COLUMNS = (
    "user_id", "channel", "path_id", "closed_at", "purchase_path_length", "event_type_counts",
)


@dataclass(frozen=True)
class Rule:
    """A channel rule: the mute counter and the path-length threshold."""

    history_purchase_times: int
    max_purchase_path_length: int


def long_path(history: Column, max_length: Column, length: Column) -> Column:
    """True when a path of ``length`` breaks the rule; null when there is no rule."""
    return (history < MUTE_HISTORY_LIMIT) & (length > max_length)


def judge_paths(paths: DataFrame, versions: DataFrame, version_rows: int | None = None) -> DataFrame:
    """Closed paths with the version in force at ``closed_at`` and the verdict.

    Adds ``config_seq``, ``history_purchase_times``,
    ``max_purchase_path_length`` (null without a version) and ``alert``.
    """
    judged = attach_config(closed_only(paths), versions, "closed_at", version_rows=version_rows)
    verdict = long_path(
        F.col("history_purchase_times"), F.col("max_purchase_path_length"), F.col("purchase_path_length")
    )
    return judged.withColumn("alert", F.coalesce(verdict, F.lit(False)))


def with_default_rule(judged: DataFrame, default: Rule) -> DataFrame:
    """Judge paths that had no version in force by ``default`` instead.

    Adds ``used_default``; the verdict of paths that had a version is unchanged.
    """
    no_rule = F.col("config_seq").isNull()
    default_verdict = long_path(
        F.lit(default.history_purchase_times),
        F.lit(default.max_purchase_path_length),
        F.col("purchase_path_length"),
    )
    return judged.withColumn("used_default", no_rule).withColumn(
        "alert", F.when(no_rule, default_verdict).otherwise(F.col("alert"))
    )


def alerts_from_judged(judged: DataFrame) -> DataFrame:
    """The alert rows in the job's result shape."""
    return judged.filter(F.col("alert")).select(
        *PATH_KEYS, "closed_at", "purchase_path_length", path_count_map(judged).alias("event_type_counts")
    )


def long_path_rule(judged: DataFrame) -> DataFrame:
    """Alerting paths with the rule version that decided."""
    return judged.filter(F.col("alert")).select(
        *PATH_KEYS,
        "purchase_path_length",
        "config_seq",
        "history_purchase_times",
        "max_purchase_path_length",
    )


def project_results(alerts: DataFrame) -> DataFrame:
    """The four result fields of an alert message."""
    return alerts.select("user_id", "channel", "purchase_path_length", "event_type_counts")
