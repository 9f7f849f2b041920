"""Cutting events into purchase paths, and the per-path aggregates.

A user's events on one channel, in arrival order ``(arrival_ts, seq)``,
form a sequence; every ``PURCHASE`` closes the current path and belongs to
it.  ``path_id`` of an event is the number of purchases of its user and
channel strictly before it.

Plan
----
The cut is a running count, which Spark expresses as an analytic window
partitioned by ``(user_id, channel)``.  A plain window would put each
key's whole history into one task, and one very active user (or a bot)
can hold a large share of all events.  So keys are **sliced**:

1. Keys with more than ``SkewPolicy.split_rows`` events are *hot*.  A hot
   key's events are cut, in arrival order, into slices of roughly
   ``split_rows`` events each.  The cut points are taken from a sample of the
   key's log positions, so slices are even also when most events arrive
   within one second.  The sample only places the cuts; every event counts.
2. One shuffle on ``(user_id, channel, slice)`` feeds a window that removes
   replays (equal ``seq`` rows sort next to each other) and counts
   purchases before each event within its slice.
3. A small table, one row per hot slice and bounded by ``max_slices``, gives
   the purchases in earlier slices and the first purchase in later slices.
   It is broadcast back, so events are never shuffled a second time.

Keys that are not hot have a single slice ``0`` and skip step 3.  The
per-path aggregate that follows runs a partial aggregation inside the
same partitions before its own (much smaller) shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartpath.constants import ADD_TO_CART, PURCHASE, REMOVE_FROM_CART, VIEW_PRODUCT

KEYS = ("user_id", "channel")
ORDER = ("arrival_ts", "seq")
PATH_KEYS = ("user_id", "channel", "path_id")


@dataclass(frozen=True)
class SkewPolicy:
    """When and how finely a hot user and channel is split into slices.

    ``split_rows``: a key with more valid events than this is split, into
    slices of about this many events.  ``max_split_keys`` and ``max_slices``
    bound the broadcast tables: the threshold and slice size grow with the
    input so that neither bound is exceeded by more than the sample's error.
    """

    split_rows: int = 2_000_000
    max_split_keys: int = 50_000
    max_slices: int = 250_000

    def hot_threshold(self, total_rows: int) -> int:
        return max(self.split_rows, -(-total_rows // self.max_split_keys))

    def rows_per_slice(self, total_rows: int) -> int:
        return max(self.split_rows, -(-total_rows // self.max_slices))


DEFAULT_POLICY = SkewPolicy()


def _is(event_type: str) -> Column:
    return (F.col("event_type") == event_type).cast("int")


HOT_KEY_SCHEMA = "user_id string, channel string, _cuts array<struct<us: long, seq: long>>"
# Sampled events per slice that the cut points are chosen from.
MARKS_PER_SLICE = 100
# Steps of a binary search among up to two million cut points.
_SEARCH_STEPS = [1 << k for k in range(20, -1, -1)]


def _position() -> Column:
    """An event's place in arrival order as one comparable value."""
    return F.struct(F.unix_micros("arrival_ts").alias("us"), F.col("seq").alias("seq"))


def _hot_keys(events: DataFrame, policy: SkewPolicy, total_rows: int) -> DataFrame | None:
    """Hot keys with the first position of every slice but their first, or None when no key is hot.

    The policy bounds keys and cut points, so the table is collected once
    and reused by every branch that needs it.
    """
    per_slice = policy.rows_per_slice(total_rows)
    sizes = events.groupBy(*KEYS).agg(F.count("*").alias("_n"))
    hot = sizes.filter(F.col("_n") > policy.hot_threshold(total_rows)).select(*KEYS).collect()
    if not hot:
        return None
    keys = events.sparkSession.createDataFrame(hot, "user_id string, channel string")
    one_in = max(1, per_slice // MARKS_PER_SLICE)
    marks = (
        events.filter(F.pmod(F.xxhash64("seq"), F.lit(one_in)) == 0)
        .join(F.broadcast(keys), list(KEYS))
        .select(*KEYS, _position().alias("at"))
        .distinct()
    )
    place = F.row_number().over(Window.partitionBy(*KEYS).orderBy("at")) - 1
    cuts = marks.withColumn("_place", place).filter((F.col("_place") > 0) & (F.col("_place") % (per_slice // one_in) == 0))
    found = cuts.groupBy(*KEYS).agg(F.sort_array(F.collect_list("at")).alias("_cuts")).collect()
    return events.sparkSession.createDataFrame(found, HOT_KEY_SCHEMA) if found else None


def _slice_events(events: DataFrame, hot: DataFrame | None) -> DataFrame:
    if hot is None:
        return events.withColumn("slice", F.lit(0).cast("long")).withColumn("_hot", F.lit(False))
    joined = events.join(F.broadcast(hot), list(KEYS), "left")
    # The number of cut points at or before the event.
    passed = F.aggregate(
        F.lit(_SEARCH_STEPS),
        F.lit(0),
        lambda n, step: F.when(F.get("_cuts", n + step - 1) <= _position(), n + step).otherwise(n),
    )
    return joined.select(
        *events.columns,
        F.when(F.col("_cuts").isNull(), 0).otherwise(passed).cast("long").alias("slice"),
        F.col("_cuts").isNotNull().alias("_hot"),
    )


def _slice_carries(sliced: DataFrame, hot: DataFrame) -> DataFrame:
    """Per hot slice: purchases in earlier slices and the first purchase after it.

    One row per slice of a hot key, bounded by ``SkewPolicy.max_slices``.
    """
    all_slices = hot.select(*KEYS, F.explode(F.sequence(F.lit(0).cast("long"), F.size("_cuts").cast("long"))).alias("slice"))
    purchases = (
        sliced.filter(F.col("_hot") & (F.col("event_type") == PURCHASE))
        .select(*KEYS, "slice", "seq", "arrival_ts")
        .dropDuplicates([*KEYS, "slice", "seq"])
        .groupBy(*KEYS, "slice")
        .agg(F.count("*").alias("_p"), F.min("arrival_ts").alias("_first_close"))
    )
    w = Window.partitionBy(*KEYS).orderBy("slice")
    # Running frames only (a frame reaching to the partition's end would be
    # recomputed row by row): later slices are read in descending order.
    w_later = Window.partitionBy(*KEYS).orderBy(F.col("slice").desc())
    carried = all_slices.join(purchases, [*KEYS, "slice"], "left").select(
        *KEYS,
        "slice",
        F.coalesce(
            F.sum(F.coalesce("_p", F.lit(0))).over(w.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
        F.min("_first_close").over(w_later.rowsBetween(Window.unboundedPreceding, -1)).alias("_next_close"),
    )
    return carried


def count_hot_input(events: DataFrame) -> int:
    """Number of rows a split decision is based on (an action)."""
    return events.count()


def segment(
    events: DataFrame,
    policy: SkewPolicy = DEFAULT_POLICY,
    total_rows: int | None = None,
) -> DataFrame:
    """Give every valid event its ``path_id`` and ``closed_at``.

    ``events`` holds accepted events with at least ``user_id, channel, seq,
    arrival_ts, event_type``; replays (equal ``seq``) may occur and are
    removed here.  ``total_rows`` is an upper bound on the number of rows
    (for example the raw message count); when it is at most
    ``policy.split_rows`` no key can be hot and no statistics are gathered.
    Otherwise ``events`` is read twice, so pass a materialised DataFrame.

    Output: the input columns plus ``slice``, ``split_key`` (the key was
    split into slices), ``path_id`` (purchases of the
    key strictly before the event) and ``closed_at`` (arrival of the
    purchase that closes the event's path, null for an open path).
    """
    if total_rows is None:
        total_rows = count_hot_input(events)
    hot = None
    if total_rows > policy.split_rows:
        hot = _hot_keys(events, policy, total_rows)
    sliced = _slice_events(events, hot)
    w = Window.partitionBy(*KEYS, "slice").orderBy(*ORDER)
    is_purchase = (F.col("event_type") == PURCHASE).cast("int")
    dedup = sliced.withColumn(
        "_replay", F.coalesce(F.lag("seq").over(w) == F.col("seq"), F.lit(False))
    ).filter(~F.col("_replay"))
    counted = dedup.select(
        *sliced.columns,
        F.coalesce(
            F.sum(is_purchase).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_local"),
    )
    # The purchase closing an event's path within its slice: one aggregate
    # per (key, slice, local path) over the whole window partition, which
    # Spark computes once per partition rather than once per row.
    w_path = Window.partitionBy(*KEYS, "slice", "_local")
    local = counted.withColumn(
        "_local_close", F.max(F.when(is_purchase == 1, F.col("arrival_ts"))).over(w_path)
    )
    if hot is None:
        return local.select(
            *events.columns,
            "slice",
            F.lit(False).alias("split_key"),
            F.col("_local").cast("long").alias("path_id"),
            F.col("_local_close").alias("closed_at"),
        )
    carries = _slice_carries(sliced, hot)
    joined = local.join(F.broadcast(carries), [*KEYS, "slice"], "left")
    return joined.select(
        *events.columns,
        "slice",
        F.col("_hot").alias("split_key"),
        (F.col("_local") + F.coalesce("_offset", F.lit(0))).cast("long").alias("path_id"),
        F.coalesce("_local_close", "_next_close").alias("closed_at"),
    )


def summarize_paths(segmented: DataFrame) -> DataFrame:
    """One row per path, open or closed, with counts and timing.

    Columns: user_id, channel, path_id, purchase_path_length, views, adds,
    removes, purchases (0 or 1), opened_at, closed_at (null when open),
    last_arrival_ts.  The partial aggregate runs before the shuffle, so a
    long path costs one row per slice and map task, not one per event.
    """
    return segmented.groupBy(*PATH_KEYS).agg(
        F.count("*").cast("int").alias("purchase_path_length"),
        F.sum(_is(VIEW_PRODUCT)).cast("int").alias("views"),
        F.sum(_is(ADD_TO_CART)).cast("int").alias("adds"),
        F.sum(_is(REMOVE_FROM_CART)).cast("int").alias("removes"),
        F.sum(_is(PURCHASE)).cast("int").alias("purchases"),
        F.min("arrival_ts").alias("opened_at"),
        F.max(F.when(F.col("event_type") == PURCHASE, F.col("arrival_ts"))).alias("closed_at"),
        F.max("arrival_ts").alias("last_arrival_ts"),
    )


def closed_only(paths: DataFrame) -> DataFrame:
    return paths.filter(F.col("closed_at").isNotNull())


def open_only(paths: DataFrame) -> DataFrame:
    return paths.filter(F.col("closed_at").isNull())


def count_map(views: Column, adds: Column, removes: Column, purchases: Column) -> Column:
    """Map from each present event type to its count, keys in code-point order, no zeros."""
    full = F.create_map(
        F.lit(ADD_TO_CART), adds.cast("int"),
        F.lit(PURCHASE), purchases.cast("int"),
        F.lit(REMOVE_FROM_CART), removes.cast("int"),
        F.lit(VIEW_PRODUCT), views.cast("int"),
    )
    return F.map_filter(full, lambda _k, v: v > 0)


def path_count_map(paths: DataFrame) -> Column:
    return count_map(F.col("views"), F.col("adds"), F.col("removes"), F.col("purchases"))


def path_length(paths: DataFrame) -> DataFrame:
    """Closed paths with their length (the purchase included)."""
    return closed_only(paths).select(*PATH_KEYS, "closed_at", "purchase_path_length")


def event_type_counts(paths: DataFrame) -> DataFrame:
    """Closed paths with the count of each event type present."""
    return closed_only(paths).select(*PATH_KEYS, path_count_map(paths).alias("event_type_counts"))


def keyed_open_paths(paths: DataFrame) -> DataFrame:
    """Each user and channel's unfinished path; open paths never expire."""
    return open_only(paths).select(
        *KEYS,
        "path_id",
        F.col("purchase_path_length").alias("open_length"),
        F.col("opened_at").alias("first_arrival_ts"),
        "last_arrival_ts",
        count_map(F.col("views"), F.col("adds"), F.col("removes"), F.lit(0)).alias(
            "event_type_counts"
        ),
    )


def collect_path_events(segmented: DataFrame) -> DataFrame:
    """Every path, open or closed, with its events as a list in arrival order.

    The list is built per path, so a path with millions of events makes an
    array of that size in one task; ``path_event_pieces`` has no such rows.
    """
    item = F.struct(
        F.col("arrival_ts"), F.col("seq"), F.col("event_type"), F.col("event_time")
    )
    grouped = segmented.groupBy(*PATH_KEYS).agg(
        F.max("closed_at").alias("closed_at"), F.array_sort(F.collect_list(item)).alias("_items")
    )
    return grouped.select(
        *PATH_KEYS,
        "closed_at",
        F.transform(
            "_items",
            lambda e: F.struct(
                e["seq"].alias("seq"),
                e["event_type"].alias("event_type"),
                e["event_time"].alias("event_time"),
                e["arrival_ts"].alias("arrival_ts"),
            ),
        ).alias("events"),
    )


def path_event_pieces(segmented: DataFrame, piece_rows: int = 1_000) -> DataFrame:
    """Every path's events in arrival order, as numbered pieces of ``piece_rows`` events.

    Pieces count from 0 and only a path's last one may be shorter, so no row
    grows with the length of a path.  Events are numbered inside each slice.
    A path that began in an earlier slice goes on from the events it had
    there; that is at most one path per slice, so these counts are broadcast.
    """
    w = Window.partitionBy(*KEYS, "slice").orderBy(*ORDER)
    # A slice holds its paths one after the other: the path's first place comes off the running number.
    placed = segmented.withColumn("_place", F.row_number().over(w))
    numbered = placed.withColumn("_place", F.col("_place") - F.min("_place").over(Window.partitionBy(*KEYS, "slice", "path_id")))
    parts = segmented.filter("split_key").groupBy(*PATH_KEYS, "slice").agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy(*PATH_KEYS).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select(*PATH_KEYS, "slice", F.sum("_n").over(earlier).alias("_before")).filter("_before > 0")
    place = F.col("_place") + F.coalesce("_before", F.lit(0))
    item = F.struct("arrival_ts", "seq", "event_type", "event_time")
    return (
        numbered.join(F.broadcast(carried), [*PATH_KEYS, "slice"], "left")
        .groupBy(*PATH_KEYS, F.floor(place / piece_rows).cast("int").alias("piece"))
        .agg(F.array_sort(F.collect_list(item)).alias("events"))
    )


def sort_path_events(segmented: DataFrame) -> DataFrame:
    """Each closed path's events sorted by event time; ties keep arrival order."""
    closed = segmented.filter(F.col("closed_at").isNotNull())
    item = F.struct(F.col("event_time"), F.col("arrival_ts"), F.col("seq"), F.col("event_type"))
    grouped = closed.groupBy(*PATH_KEYS).agg(F.array_sort(F.collect_list(item)).alias("_items"))
    return grouped.select(
        *PATH_KEYS,
        F.transform(
            "_items",
            lambda e: F.struct(
                e["seq"].alias("seq"),
                e["event_type"].alias("event_type"),
                e["event_time"].alias("event_time"),
            ),
        ).alias("events"),
    )


def with_previous_events(segmented: DataFrame, depth: int = 2) -> DataFrame:
    """Adds ``_prev{i}_type`` and ``_prev{i}_path`` (i = 1..depth): the type and
    path of the i-th event before each event of the same user and channel.

    Lags are taken inside each slice.  For split keys, the first ``depth``
    events of a slice get theirs from a small table holding the first and
    last ``depth`` events of every slice (bounded by the slice count), where
    a lag over the whole key reaches across slice borders; that table is
    broadcast back by ``seq``.
    """
    w = Window.partitionBy(*KEYS, "slice").orderBy(*ORDER)
    lags = []
    for i in range(1, depth + 1):
        lags += [
            F.lag("event_type", i).over(w).alias(f"_prev{i}_type"),
            F.lag("path_id", i).over(w).alias(f"_prev{i}_path"),
        ]
    local = segmented.select("*", *lags)
    w_desc = Window.partitionBy(*KEYS, "slice").orderBy(*[F.col(c).desc() for c in ORDER])
    edges = (
        segmented.filter(F.col("split_key"))
        .select(
            *KEYS, "slice", *ORDER, "event_type", "path_id",
            F.row_number().over(w).alias("_head"),
            F.row_number().over(w_desc).alias("_tail"),
        )
        .filter((F.col("_head") <= depth) | (F.col("_tail") <= depth))
    )
    wk = Window.partitionBy(*KEYS).orderBy(*ORDER)
    fixed = edges.select(
        "seq",
        "slice",
        "_head",
        *[
            c
            for i in range(1, depth + 1)
            for c in (
                F.lag("event_type", i).over(wk).alias(f"_fix{i}_type"),
                F.lag("path_id", i).over(wk).alias(f"_fix{i}_path"),
            )
        ],
    ).filter((F.col("_head") <= depth) & (F.col("slice") > 0)).drop("_head", "slice")
    joined = local.join(F.broadcast(fixed), "seq", "left")
    has_fix = F.col("_fix1_type").isNotNull() | F.col("_fix1_path").isNotNull()
    out = joined
    for i in range(1, depth + 1):
        for part in ("type", "path"):
            out = out.withColumn(
                f"_prev{i}_{part}",
                F.when(has_fix, F.col(f"_fix{i}_{part}")).otherwise(F.col(f"_prev{i}_{part}")),
            )
    return out.drop(*[f"_fix{i}_{part}" for i in range(1, depth + 1) for part in ("type", "path")])


def transitions(segmented: DataFrame) -> DataFrame:
    """Consecutive event pairs within a path, as ``(channel, from_type, to_type)``."""
    prev = with_previous_events(segmented, depth=1)
    return prev.filter(
        F.col("_prev1_type").isNotNull() & (F.col("_prev1_path") == F.col("path_id"))
    ).select("channel", F.col("_prev1_type").alias("from_type"), F.col("event_type").alias("to_type"))


def summarize_paths_with_payload(segmented: DataFrame) -> DataFrame:
    """Path counts plus the closing purchase's product, price and amount.

    ``segmented`` must carry the payload columns of the events.
    """
    purchase = F.when(
        F.col("event_type") == PURCHASE, F.struct("product_id", "price", "amount")
    )
    return segmented.groupBy(*PATH_KEYS).agg(
        F.count("*").cast("int").alias("purchase_path_length"),
        F.sum(_is(VIEW_PRODUCT)).cast("int").alias("views"),
        F.max(F.when(F.col("event_type") == PURCHASE, F.col("arrival_ts"))).alias("closed_at"),
        F.max(purchase).alias("_purchase"),
    ).select(*PATH_KEYS, "purchase_path_length", "views", "closed_at", "_purchase.*")


def out_of_order_events(segmented: DataFrame) -> DataFrame:
    """Per user and channel, events that arrived after an event with a later
    event time.

    The running maximum of event time is taken inside each slice; for split
    keys the maximum of earlier slices comes from a table with one row per
    slice, broadcast back.
    """
    w = Window.partitionBy(*KEYS, "slice").orderBy(*ORDER)
    local = segmented.withColumn(
        "_prev_max", F.max("event_time").over(w.rowsBetween(Window.unboundedPreceding, -1))
    )
    per_slice = (
        segmented.filter(F.col("split_key"))
        .groupBy(*KEYS, "slice")
        .agg(F.max("event_time").alias("_slice_max"))
    )
    wk = Window.partitionBy(*KEYS).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_slice.select(*KEYS, "slice", F.max("_slice_max").over(wk).alias("_carry"))
    joined = local.join(F.broadcast(carry), [*KEYS, "slice"], "left")
    later_seen = F.greatest("_prev_max", "_carry") > F.col("event_time")
    return (
        joined.groupBy(*KEYS)
        .agg(
            F.count("*").alias("events"),
            F.sum(F.when(later_seen, 1).otherwise(0)).cast("long").alias("out_of_order"),
        )
        .filter(F.col("out_of_order") > 0)
    )
