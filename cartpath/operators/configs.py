"""Rule versions per channel and the as-of lookup of the version in force.

A config message replaces its channel's rule from its arrival on.  The
versions of a channel, ordered by ``(valid_from, config_seq)``, form a
changelog; a version holds on ``[valid_from, valid_to)`` where ``valid_to``
is the next version's ``valid_from``.  Of two versions arriving at the same
instant only the higher ``config_seq`` is ever in force, because the lower
one's interval is empty.

The changelog is tiny next to the events (one row per rule change), so the
as-of join broadcasts it: a ``BroadcastHashJoin`` on ``channel`` with the
time range as a residual condition.  Its row count is checked first; past
``max_broadcast_rows`` the join switches to an equi-join on
``(channel, day)`` against versions expanded over the days they cover,
which shuffles both sides and leaves hot days to adaptive skew handling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartpath.constants import MUTE_HISTORY_LIMIT

VERSION_ORDER = ("valid_from", "config_seq")
RULE_COLUMNS = ("config_seq", "history_purchase_times", "max_purchase_path_length")
DEFAULT_MAX_BROADCAST_ROWS = 200_000


def config_versions(configs: DataFrame) -> DataFrame:
    """Typed configs with ``valid_to`` and ``muted`` added.

    ``configs`` are the rows of ``parse_configs``.
    """
    w = Window.partitionBy("channel").orderBy(*VERSION_ORDER)
    return configs.select(
        "config_seq",
        "channel",
        "valid_from",
        F.lead("valid_from").over(w).alias("valid_to"),
        "register_date",
        "history_purchase_times",
        "max_purchase_path_length",
        (F.col("history_purchase_times") >= MUTE_HISTORY_LIMIT).alias("muted"),
    )


def latest_config(configs: DataFrame) -> DataFrame:
    """The last version of each channel, as broadcast state holds it at the end."""
    last = F.max_by(
        F.struct(
            "config_seq", "valid_from", "register_date", "history_purchase_times",
            "max_purchase_path_length",
        ),
        F.struct(*VERSION_ORDER),
    )
    return configs.groupBy("channel").agg(last.alias("_v")).select("channel", "_v.*")


def config_changes(configs: DataFrame) -> DataFrame:
    """Each version beside the one it replaced, as a change log.

    ``change`` is ``first`` or ``update``; ``unchanged`` tells whether the
    register date and both counts equal the previous version's.
    """
    w = Window.partitionBy("channel").orderBy(*VERSION_ORDER)
    prev = {c: F.lag(c).over(w) for c in ("config_seq", "register_date", "history_purchase_times", "max_purchase_path_length")}
    first = prev["config_seq"].isNull()
    unchanged = (
        prev["register_date"].eqNullSafe(F.col("register_date"))
        & prev["history_purchase_times"].eqNullSafe(F.col("history_purchase_times"))
        & prev["max_purchase_path_length"].eqNullSafe(F.col("max_purchase_path_length"))
    )
    return configs.select(
        "channel",
        "config_seq",
        "valid_from",
        F.lead("valid_from").over(w).alias("valid_to"),
        F.when(first, F.lit("first")).otherwise(F.lit("update")).alias("change"),
        prev["config_seq"].alias("prev_config_seq"),
        prev["history_purchase_times"].alias("prev_history_purchase_times"),
        prev["max_purchase_path_length"].alias("prev_max_purchase_path_length"),
        "history_purchase_times",
        "max_purchase_path_length",
        F.when(~first, unchanged).alias("unchanged"),
    )


def _in_force(at: Column) -> Column:
    valid_from = F.col("_cfg.valid_from")
    valid_to = F.col("_cfg.valid_to")
    return (valid_from <= at) & (valid_to.isNull() | (at < valid_to))


def attach_config(
    df: DataFrame,
    versions: DataFrame,
    at: str,
    rule_columns: tuple[str, ...] = RULE_COLUMNS,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    version_rows: int | None = None,
) -> DataFrame:
    """Left as-of join: each row of ``df`` gets the version of its ``channel``
    in force at timestamp column ``at`` (a version arriving at that very
    instant counts), or nulls when none is.

    ``versions`` are rows of ``config_versions``.  ``version_rows`` is their
    count when the caller already knows it; otherwise it is counted here.
    """
    if version_rows is None:
        version_rows = versions.count()
    cfg = versions.select(
        F.col("channel").alias("_cfg_channel"), "valid_from", "valid_to", *rule_columns
    ).alias("_cfg")
    left = df.alias("_ev")
    at_col = F.col(f"_ev.{at}")
    if version_rows <= max_broadcast_rows:
        cond = (F.col("_ev.channel") == F.col("_cfg._cfg_channel")) & _in_force(at_col)
        joined = left.join(F.broadcast(cfg), cond, "left")
    else:
        end = df.agg(F.max(at)).first()[0]
        if end is None:
            end = F.col("valid_from")
        days = cfg.withColumn(
            "_day",
            F.explode(
                F.sequence(
                    F.to_date("valid_from"),
                    F.to_date(F.coalesce(F.col("valid_to"), F.lit(end), F.col("valid_from"))),
                )
            ),
        ).alias("_cfg")
        keyed = left.withColumn("_day", F.to_date(at_col)).alias("_ev")
        cond = (
            (F.col("_ev.channel") == F.col("_cfg._cfg_channel"))
            & (F.col("_ev._day") == F.col("_cfg._day"))
            & _in_force(F.col(f"_ev.{at}"))
        )
        joined = keyed.join(days, cond, "left")
    return joined.select(
        *[F.col(f"_ev.{c}") for c in df.columns],
        *[F.col(f"_cfg.{c}").alias(c) for c in rule_columns],
    )


def config_asof_events(events: DataFrame, versions: DataFrame) -> DataFrame:
    """Every event with the rule version in force when it arrived."""
    return attach_config(
        events.select("seq", "user_id", "channel", "event_type", "arrival_ts"), versions, "arrival_ts"
    )
