"""Reports over typed events, paths and judged paths.

All dates and hours are UTC, computed from epoch seconds so they do not
depend on the session time zone.  Distinct counts are done as two
aggregations (first per entity, then per report key) rather than with
several ``countDistinct`` in one aggregation, which Spark would run by
copying every row once per distinct column.  Rankings inside a channel
use a two-level top-k so that a channel holding most of the data does not
land in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartpath.constants import ADD_TO_CART, PURCHASE, REMOVE_FROM_CART, VIEW_PRODUCT
from cartpath.operators.paths import KEYS, PATH_KEYS, closed_only

TOP_K_SALT_BUCKETS = 64


def utc_date(ts: str | Column) -> Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_hour_start(ts: str | Column) -> Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def utc_hour_of_day(ts: str | Column) -> Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.pmod(F.floor(F.unix_seconds(ts) / 3600), F.lit(24)).cast("int")


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """``later - earlier`` in seconds as a double, with microsecond precision."""
    later = F.col(later) if isinstance(later, str) else later
    earlier = F.col(earlier) if isinstance(earlier, str) else earlier
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def top_k_per_group(
    df: DataFrame,
    group: str,
    order: list[Column],
    k: int,
    salt: Column,
    rank_name: str = "rank",
) -> DataFrame:
    """Exact top ``k`` rows per ``group`` by ``order``, ranked from 1.

    First the top ``k`` within each ``(group, salt bucket)``, in parallel,
    then the top ``k`` among those few rows per group.
    """
    bucket = F.pmod(salt, F.lit(TOP_K_SALT_BUCKETS))
    w1 = Window.partitionBy(group, "_salt").orderBy(*order)
    local = (
        df.withColumn("_salt", bucket)
        .withColumn("_r", F.row_number().over(w1))
        .filter(F.col("_r") <= k)
        .drop("_r", "_salt")
    )
    w2 = Window.partitionBy(group).orderBy(*order)
    return local.withColumn(rank_name, F.row_number().over(w2)).filter(F.col(rank_name) <= k)


# ---- message and event reports -------------------------------------------------


def message_quality_daily(classified_events: DataFrame, classified_configs: DataFrame) -> DataFrame:
    """Per source, UTC day and outcome, the number of delivered messages.

    The first copy of a log position counts as accepted or as its rejection
    reason; every further copy counts as ``replay``.
    """

    def per_source(classified: DataFrame, source: str) -> DataFrame:
        per_seq = classified.groupBy("seq").agg(
            F.count("*").alias("_copies"),
            F.first("reason").alias("reason"),
            F.first("arrival_ts").alias("arrival_ts"),
        )
        outcomes = per_seq.select(
            utc_date("arrival_ts").alias("day"),
            F.explode(
                F.array(
                    F.struct(F.coalesce("reason", F.lit("accepted")).alias("outcome"), F.lit(1).alias("n")),
                    F.struct(F.lit("replay").alias("outcome"), (F.col("_copies") - 1).alias("n")),
                )
            ).alias("_o"),
        ).select("day", "_o.outcome", "_o.n")
        return (
            outcomes.groupBy("day", "outcome")
            .agg(F.sum("n").cast("long").alias("messages"))
            .filter(F.col("messages") > 0)
            .select(F.lit(source).alias("source"), "day", "outcome", "messages")
        )

    return per_source(classified_events, "event").unionByName(per_source(classified_configs, "config"))


def dedupe_replayed_messages(tables: dict[str, DataFrame]) -> DataFrame:
    """Log positions delivered more than once, per source topic."""
    out = None
    for source, df in tables.items():
        part = (
            df.groupBy("seq")
            .agg(F.count("*").cast("int").alias("copies"))
            .filter(F.col("copies") > 1)
            .select(F.lit(source).alias("source"), "seq", "copies")
        )
        out = part if out is None else out.unionByName(part)
    return out


def producer_resend_report(event_messages: DataFrame, max_broadcast_rows: int = 200_000) -> DataFrame:
    """Message texts held by two or more distinct log positions.

    Texts are first grouped by a hash and length on narrow rows; only the
    positions whose hash group has two or more members (resend candidates,
    normally few) carry their full text into the exact, byte-for-byte
    grouping.  The candidate set is broadcast when its count allows, so the
    full message texts are never shuffled as a whole.
    """
    present = event_messages.filter(F.col("value").isNotNull() & (F.col("value") != ""))
    keyed = present.select(
        "seq", "arrival_ts", "value",
        F.xxhash64("value").alias("_h"), F.length("value").alias("_len"),
    )
    positions = keyed.select("seq", "_h", "_len").dropDuplicates(["seq"])
    candidates = (
        positions.groupBy("_h", "_len").agg(F.count("*").alias("_n")).filter(F.col("_n") >= 2).select("_h", "_len")
    )
    small = candidates.count() <= max_broadcast_rows
    chosen = F.broadcast(candidates) if small else candidates
    texts = keyed.join(chosen, ["_h", "_len"], "left_semi").dropDuplicates(["seq"])
    return (
        texts.groupBy("value")
        .agg(
            F.min("seq").alias("first_seq"),
            F.count("*").cast("int").alias("copies"),
            F.min("arrival_ts").alias("first_arrival_ts"),
            F.max("arrival_ts").alias("last_arrival_ts"),
        )
        .filter(F.col("copies") >= 2)
        .select("first_seq", "copies", "first_arrival_ts", "last_arrival_ts")
    )


def event_time_skew(events: DataFrame) -> DataFrame:
    """Per channel, how far event times trail arrival (seconds)."""
    lag = seconds_between("arrival_ts", "event_time")
    return events.groupBy("channel").agg(
        F.count("*").alias("events"),
        _count_if(lag < 0).alias("ahead"),
        F.min(lag).alias("min_lag_s"),
        F.max(lag).alias("max_lag_s"),
        F.avg(lag).alias("avg_lag_s"),
    )


def late_events_daily(flagged: DataFrame) -> DataFrame:
    """Per channel and UTC day of arrival: events, late events and their share."""
    return (
        flagged.groupBy("channel", utc_date("arrival_ts").alias("day"))
        .agg(F.count("*").alias("events"), _count_if(F.col("late")).alias("late"))
        .withColumn("late_share", F.col("late") / F.col("events"))
    )


def conversion_funnel(event_rows: DataFrame) -> DataFrame:
    """Per channel and UTC day: distinct users, viewers, cart adders and buyers.

    Replayed copies do not change distinct counts, so this runs on accepted
    rows without removing replays first.
    """
    per_user = event_rows.groupBy("channel", utc_date("arrival_ts").alias("day"), "user_id").agg(
        F.max((F.col("event_type") == VIEW_PRODUCT).cast("int")).alias("_v"),
        F.max((F.col("event_type") == ADD_TO_CART).cast("int")).alias("_a"),
        F.max((F.col("event_type") == PURCHASE).cast("int")).alias("_p"),
    )
    return per_user.groupBy("channel", "day").agg(
        F.count("*").alias("users"),
        F.sum("_v").cast("long").alias("viewers"),
        F.sum("_a").cast("long").alias("carters"),
        F.sum("_p").cast("long").alias("buyers"),
    )


def hourly_activity_profile(events: DataFrame) -> DataFrame:
    """Per channel and UTC hour of day: events, purchases and active days."""
    per_day = events.groupBy(
        "channel", utc_hour_of_day("arrival_ts").alias("hour"), utc_date("arrival_ts").alias("_day")
    ).agg(F.count("*").alias("_n"), _count_if(F.col("event_type") == PURCHASE).alias("_p"))
    return per_day.groupBy("channel", "hour").agg(
        F.sum("_n").cast("long").alias("events"),
        F.sum("_p").cast("long").alias("purchases"),
        F.count("*").cast("int").alias("days_active"),
    )


def multi_channel_users(events: DataFrame) -> DataFrame:
    """Users with events on two or more channels (exact text)."""
    per_channel = events.groupBy("user_id", "channel").agg(
        F.count("*").alias("_n"), _count_if(F.col("event_type") == PURCHASE).alias("_p")
    )
    return (
        per_channel.groupBy("user_id")
        .agg(
            F.count("*").cast("int").alias("channels"),
            F.sum("_n").cast("long").alias("events"),
            F.sum("_p").cast("long").alias("purchases"),
        )
        .filter(F.col("channels") >= 2)
    )


def revenue_daily_by_channel(purchases: DataFrame) -> DataFrame:
    """Per channel and UTC day of arrival: purchases, priced ones and exact revenue."""
    return purchases.groupBy("channel", utc_date("arrival_ts").alias("day")).agg(
        F.count("*").alias("purchases"),
        F.count("amount").alias("priced"),
        F.sum("amount").cast("decimal(38,2)").alias("revenue"),
    )


def product_event_counts(events_with_payload: DataFrame) -> DataFrame:
    """Per product: views, adds, removes, purchases and exact revenue."""
    et = F.col("event_type")
    return (
        events_with_payload.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            _count_if(et == VIEW_PRODUCT).alias("views"),
            _count_if(et == ADD_TO_CART).alias("adds"),
            _count_if(et == REMOVE_FROM_CART).alias("removes"),
            _count_if(et == PURCHASE).alias("purchases"),
            F.sum(F.when(et == PURCHASE, F.col("amount"))).cast("decimal(38,2)").alias("revenue"),
        )
    )


def top_users_by_purchases(purchases: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` users with the most purchases over all channels."""
    per_channel = purchases.groupBy("user_id", "channel").agg(F.count("*").alias("_n"))
    per_user = per_channel.groupBy("user_id").agg(
        F.sum("_n").cast("long").alias("purchases"), F.count("*").cast("int").alias("channels")
    )
    order = [F.col("purchases").desc(), F.col("user_id").asc()]
    top = per_user.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "user_id",
        "purchases",
        "channels",
    )


def repeat_purchase_rate(purchases: DataFrame) -> DataFrame:
    """Per channel: buyers, buyers with two or more purchases, and their share."""
    per_user = purchases.groupBy("channel", "user_id").agg(F.count("*").alias("_n"))
    return (
        per_user.groupBy("channel")
        .agg(F.count("*").alias("buyers"), _count_if(F.col("_n") >= 2).alias("repeat_buyers"))
        .withColumn("repeat_rate", F.col("repeat_buyers") / F.col("buyers"))
    )


# ---- path reports ----------------------------------------------------------------


def path_length_histogram(paths: DataFrame) -> DataFrame:
    return (
        closed_only(paths)
        .groupBy("channel", "purchase_path_length")
        .agg(F.count("*").alias("paths"))
    )


def path_duration(paths: DataFrame) -> DataFrame:
    duration = seconds_between("closed_at", "opened_at")
    return closed_only(paths).groupBy("channel").agg(
        F.count("*").alias("paths"),
        F.avg(duration).alias("avg_duration_s"),
        F.max(duration).alias("max_duration_s"),
        _count_if(duration > 86400).alias("multi_day"),
    )


def purchase_gap(paths: DataFrame) -> DataFrame:
    """Seconds between consecutive purchases of a user on a channel.

    An equi-join of each path to the previous one spreads the work by path,
    so a user with very many purchases does not fill one task.
    """
    closed = closed_only(paths).select(*PATH_KEYS, "closed_at")
    prev = closed.select(
        *KEYS, (F.col("path_id") + 1).alias("path_id"), F.col("closed_at").alias("_prev_closed")
    )
    return closed.filter(F.col("path_id") >= 1).join(prev, list(PATH_KEYS)).select(
        *PATH_KEYS, seconds_between("closed_at", "_prev_closed").alias("gap_s")
    )


def first_vs_repeat_paths(paths: DataFrame) -> DataFrame:
    first = F.col("path_id") == 0
    length = F.col("purchase_path_length")
    return closed_only(paths).groupBy("channel").agg(
        _count_if(first).alias("first_paths"),
        F.avg(F.when(first, length)).alias("avg_first_length"),
        _count_if(~first).alias("repeat_paths"),
        F.avg(F.when(~first, length)).alias("avg_repeat_length"),
    )


def top_longest_paths(paths: DataFrame, k: int = 10) -> DataFrame:
    order = [
        F.col("purchase_path_length").desc(),
        F.col("closed_at").asc(),
        F.col("user_id").asc(),
        F.col("path_id").asc(),
    ]
    ranked = top_k_per_group(
        closed_only(paths), "channel", order, k, salt=F.xxhash64("user_id", "path_id")
    )
    return ranked.select(
        "channel", F.col("rank").cast("int").alias("rank"), "user_id", "path_id",
        "purchase_path_length", "closed_at",
    )


def path_revenue(path_payload: DataFrame) -> DataFrame:
    return closed_only(path_payload).select(
        *PATH_KEYS, "purchase_path_length", "views", "product_id", "price", "amount"
    )


def cart_abandonment(open_paths: DataFrame, end_of_input, idle_seconds: int = 86400) -> DataFrame:
    """Open paths with a cart add and no activity for ``idle_seconds`` before the end."""
    cutoff = F.timestamp_micros(F.lit(int(end_of_input) - idle_seconds * 1_000_000))
    return open_paths.filter(
        (F.col("adds") >= 1) & (F.col("last_arrival_ts") <= cutoff)
    ).select(
        *KEYS,
        "path_id",
        F.col("purchase_path_length").alias("open_length"),
        "adds",
        "removes",
        "last_arrival_ts",
    )


# ---- judged paths and alerts -------------------------------------------------------


def closed_paths_table(judged: DataFrame) -> DataFrame:
    return judged.select(
        *PATH_KEYS, "opened_at", "closed_at", "purchase_path_length", "views", "adds", "removes",
        "config_seq", "alert",
    )


def alerts_daily_by_channel(judged: DataFrame) -> DataFrame:
    alert = F.col("alert")
    return judged.groupBy("channel", utc_date("closed_at").alias("day")).agg(
        F.count("*").alias("closed_paths"),
        _count_if(alert).alias("alerts"),
        F.sum(F.when(alert, F.col("purchase_path_length")).otherwise(0)).cast("long").alias("alert_events"),
    )


def unconfigured_channel_paths(judged: DataFrame) -> DataFrame:
    return (
        judged.filter(F.col("config_seq").isNull())
        .groupBy("channel")
        .agg(
            F.count("*").alias("paths"),
            F.sum("purchase_path_length").cast("long").alias("events"),
            F.min("closed_at").alias("first_closed_at"),
            F.max("closed_at").alias("last_closed_at"),
        )
    )


def config_version_alert_stats(judged: DataFrame, versions: DataFrame) -> DataFrame:
    per_version = (
        judged.filter(F.col("config_seq").isNotNull())
        .groupBy("config_seq")
        .agg(F.count("*").alias("_judged"), _count_if(F.col("alert")).alias("_alerts"))
    )
    joined = versions.select("channel", "config_seq").join(
        F.broadcast(per_version), "config_seq", "left"
    )
    judged_n = F.coalesce("_judged", F.lit(0)).cast("long")
    alerts_n = F.coalesce("_alerts", F.lit(0)).cast("long")
    return joined.select(
        "channel",
        "config_seq",
        judged_n.alias("judged"),
        alerts_n.alias("alerts"),
        F.when(judged_n > 0, alerts_n / judged_n).alias("alert_rate"),
    )


def muted_config_versions(judged: DataFrame, versions: DataFrame) -> DataFrame:
    """Muting versions and the purchases and long paths they silenced."""
    muted = versions.filter(F.col("muted"))
    per_version = (
        judged.filter(F.col("config_seq").isNotNull())
        .groupBy("config_seq")
        .agg(
            F.count("*").alias("_judged"),
            _count_if(F.col("purchase_path_length") > F.col("max_purchase_path_length")).alias("_long"),
        )
    )
    joined = muted.join(F.broadcast(per_version), "config_seq", "left")
    return joined.select(
        "channel",
        "config_seq",
        "valid_from",
        "valid_to",
        "history_purchase_times",
        F.coalesce("_judged", F.lit(0)).cast("long").alias("purchases_judged"),
        F.coalesce("_long", F.lit(0)).cast("long").alias("long_paths"),
    )


def frequent_alert_users(alerts: DataFrame, min_alerts: int = 3) -> DataFrame:
    per_channel = alerts.groupBy("user_id", "channel").agg(
        F.count("*").alias("_n"),
        F.max("purchase_path_length").alias("_max"),
        F.max("closed_at").alias("_last"),
    )
    return (
        per_channel.groupBy("user_id")
        .agg(
            F.sum("_n").cast("long").alias("alerts"),
            F.count("*").cast("int").alias("channels"),
            F.max("_max").cast("int").alias("max_length"),
            F.max("_last").alias("last_closed_at"),
        )
        .filter(F.col("alerts") >= min_alerts)
    )


def user_channel_summary(paths_judged_all: DataFrame) -> DataFrame:
    """Per user and channel: events, purchases, alerts, open path and activity span.

    ``paths_judged_all`` holds every path, open or closed, with ``alert``.
    """
    is_open = F.col("closed_at").isNull()
    return paths_judged_all.groupBy(*KEYS).agg(
        F.sum("purchase_path_length").cast("long").alias("events"),
        F.sum("purchases").cast("long").alias("purchases"),
        _count_if(F.col("alert")).alias("alerts"),
        F.coalesce(F.max(F.when(is_open, F.col("purchase_path_length"))), F.lit(0)).cast("int").alias("open_length"),
        F.min("opened_at").alias("first_arrival_ts"),
        F.max("last_arrival_ts").alias("last_arrival_ts"),
    )


def alert_summary_by_channel_day(clean: DataFrame) -> DataFrame:
    return clean.groupBy("channel", utc_date("arrival_ts").alias("day")).agg(
        F.count("*").alias("alerts"),
        _count_if(F.col("consistent")).alias("consistent"),
        F.avg("purchase_path_length").alias("avg_length"),
    )


def sample_alerts_per_channel(alerts: DataFrame, n: int = 20, seed: int = 0) -> DataFrame:
    """Up to ``n`` alerts per channel, uniformly at random, reproducible by seed.

    Each alert gets a pseudo-random key from a hash of the seed and its path
    key; the ``n`` smallest keys per channel form a uniform sample without
    replacement, the same for the same seed and input.
    """
    keyed = alerts.withColumn("_key", F.xxhash64(F.lit(seed), "user_id", "channel", "path_id"))
    ranked = top_k_per_group(keyed, "channel", [F.col("_key").asc()], n, salt=F.col("_key"))
    return ranked.drop("_key", "rank")


# ---- channel spellings --------------------------------------------------------------------

# Full-width forms U+FF01..U+FF5E fold to ASCII U+0021..U+007E (a fixed offset).
_FULL_WIDTH = "".join(chr(c) for c in range(0xFF01, 0xFF5F))
_ASCII = "".join(chr(c) for c in range(0x21, 0x7F))
# Zero-width space, non-joiner, joiner and byte-order mark (Java regex escapes).
_ZERO_WIDTH = r"[\u200B\u200C\u200D\uFEFF]"
# White space at either end, the ideographic space included.
_OUTER_SPACE = r"^[\s\u3000]+|[\s\u3000]+$"


def canonical_channel(channel: Column) -> Column:
    """A channel name folded for comparison: full-width letters to ASCII,
    zero-width characters removed, outer white space trimmed, upper case."""
    folded = F.translate(channel, _FULL_WIDTH, _ASCII)
    folded = F.regexp_replace(folded, _ZERO_WIDTH, "")
    folded = F.regexp_replace(folded, _OUTER_SPACE, "")
    return F.upper(folded)


def channel_spelling_variants(events: DataFrame, configs: DataFrame) -> DataFrame:
    """Channel texts that fold to the same name as another text, with their
    event and rule-version counts; a misspelt channel never meets its rule."""
    ev = events.groupBy("channel").agg(F.count("*").alias("events"))
    cfg = configs.groupBy("channel").agg(F.count("*").alias("rule_versions"))
    both = ev.join(cfg, "channel", "full").select(
        "channel",
        F.coalesce("events", F.lit(0)).cast("long").alias("events"),
        F.coalesce("rule_versions", F.lit(0)).cast("long").alias("rule_versions"),
        canonical_channel(F.col("channel")).alias("canonical"),
    )
    w = Window.partitionBy("canonical")
    return both.withColumn("_variants", F.count("*").over(w)).filter(F.col("_variants") > 1).select(
        "canonical", "channel", "events", "rule_versions"
    )


def rule_change_impact(judged: DataFrame, versions: DataFrame) -> DataFrame:
    """For every rule update, the closed paths it judged, the alerts it raised,
    and the alerts the replaced rule would have raised on the same paths.

    A what-if for tuning: ``alerts - alerts_under_previous`` is how many
    alerts the change added (negative when it removed them).  First rules of
    a channel have no previous rule and no row.
    """
    w = Window.partitionBy("channel").orderBy("valid_from", "config_seq")
    with_prev = versions.select(
        "config_seq",
        F.lag("config_seq").over(w).alias("prev_config_seq"),
        F.lag("history_purchase_times").over(w).alias("_prev_hist"),
        F.lag("max_purchase_path_length").over(w).alias("_prev_max"),
    ).filter(F.col("prev_config_seq").isNotNull())
    paths = judged.filter(F.col("config_seq").isNotNull()).join(F.broadcast(with_prev), "config_seq")
    would = (F.col("_prev_hist") < 10) & (F.col("purchase_path_length") > F.col("_prev_max"))
    per_version = paths.groupBy("channel", "config_seq", "prev_config_seq").agg(
        F.count("*").alias("judged"),
        _count_if(F.col("alert")).alias("alerts"),
        _count_if(would).alias("alerts_under_previous"),
    )
    updates = versions.select("channel", "config_seq").join(F.broadcast(with_prev.select("config_seq", "prev_config_seq")), "config_seq")
    return updates.join(per_version, ["channel", "config_seq", "prev_config_seq"], "left").select(
        "channel",
        "config_seq",
        "prev_config_seq",
        F.coalesce("judged", F.lit(0)).cast("long").alias("judged"),
        F.coalesce("alerts", F.lit(0)).cast("long").alias("alerts"),
        F.coalesce("alerts_under_previous", F.lit(0)).cast("long").alias("alerts_under_previous"),
    )
