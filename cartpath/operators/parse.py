"""Message validation: typed events and rule versions, and the rejected rest.

Every message is classified once.  An accepted message becomes a typed row;
any other gets the first reason it fails, in this order:

* events: malformed_json, missing_field, unknown_event_type, bad_event_time
* configs: malformed_json, missing_field, bad_integer

Field names are case-sensitive and extra fields are ignored.  Text fields
are kept exactly as decoded (no trimming or case folding), so ``"APP "``
and ``"app"`` are channels of their own.  Parsing is a narrow
transformation: it runs where the data is read, before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartpath.constants import (
    BAD_EVENT_TIME,
    BAD_INTEGER,
    EVENT_TYPES,
    MALFORMED_JSON,
    MISSING_FIELD,
    PURCHASE,
    UNKNOWN_EVENT_TYPE,
)
from cartpath.functions import json_fields as J
from cartpath.sources.topics import distinct_positions


class RejectedMessageError(RuntimeError):
    """Raised in strict mode when a message breaks the message rules."""


def _first_reason(*checks: tuple[Column, str]) -> Column:
    expr = None
    for failed, reason in checks:
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr


def classify_event_messages(messages: DataFrame) -> DataFrame:
    """All event messages (replays included) with typed fields and ``reason``.

    ``reason`` is null for accepted messages.  Typed fields of rejected
    messages are whatever could be read and must not be used.  The message
    is parsed once; the checks read cheap pieces of it, and the payload and
    ``data`` text are only built for the rows a caller keeps.
    """
    passthrough = [c for c in ("topic_partition", "msg_key") if c in messages.columns]
    parsed = messages.select(
        "seq", "arrival_ts", *passthrough, "value", J.parse_message(F.col("value")).alias("_json")
    )
    v = F.col("_json")
    pieces = J.barrier(
        parsed,
        {
            "_is_object": J.is_json_object(F.col("value"), v),
            "_m": J.fields(v, "userId: string, channel: string, eventType: string, eventTime: string, data: variant"),
        },
    )
    # A column of its own, since both the reason and the typed row need it.
    pieces = pieces.withColumn("event_time", J.event_time_from_parts(J.json_kind(J.field(v, "$.eventTime")), F.col("_m.eventTime")))
    missing = (
        F.col("_m.userId").isNull()
        | F.col("_m.channel").isNull()
        | F.col("_m.eventType").isNull()
        | ~J.present(F.col("_m.data"))
        | F.col("_m.eventTime").isNull()
    )
    reason = _first_reason(
        (~F.col("_is_object"), MALFORMED_JSON),
        (missing, MISSING_FIELD),
        (~F.col("_m.eventType").isin(*EVENT_TYPES), UNKNOWN_EVENT_TYPE),
        (F.col("event_time").isNull(), BAD_EVENT_TIME),
    )
    return pieces.select(
        "seq",
        "arrival_ts",
        *passthrough,
        "value",
        J.literal_text(F.col("value"), v, F.col("_m.userId"), "userId").alias("user_id"),
        J.literal_text(F.col("value"), v, F.col("_m.channel"), "channel").alias("channel"),
        J.literal_text(F.col("value"), v, F.col("_m.eventType"), "eventType").alias("event_type"),
        "event_time",
        F.unix_millis("event_time").alias("event_time_ms"),
        F.try_variant_get("_m.data", "$", "string").alias("data"),
        J.bigint_field(J.field(v, "$.data.productId")).alias("product_id"),
        J.money_field(J.field(v, "$.data.price")).alias("price"),
        J.money_field(J.field(v, "$.data.amount")).alias("amount"),
        reason.alias("reason"),
    )


def accepted_event_rows(messages: DataFrame) -> DataFrame:
    """Accepted events, one row per delivered message (replays not yet removed).

    Downstream path jobs remove replays inside their own shuffle, which
    saves a separate shuffle on ``seq``.
    """
    return classify_event_messages(messages).filter(F.col("reason").isNull()).drop("reason")


PARSED_EVENT_COLUMNS = ("seq", "arrival_ts", "user_id", "channel", "event_type", "event_time", "data")


def parse_events(messages: DataFrame) -> DataFrame:
    """Typed events: one row per distinct ``seq`` whose message is accepted.

    Resends of the same text under a new ``seq`` are separate events.
    """
    return distinct_positions(
        accepted_event_rows(messages).select(*PARSED_EVENT_COLUMNS)
    )


def check_strict(classified: DataFrame, what: str) -> None:
    """Fail with the first rejected message, for strict mode."""
    bad = classified.filter(F.col("reason").isNotNull()).select("seq", "reason").limit(1).collect()
    if bad:
        raise RejectedMessageError(
            f"{what} message at seq {bad[0]['seq']} rejected: {bad[0]['reason']}"
        )


def validate_event_types(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Well-formed event messages whose eventType is exactly one of the four.

    Event time plays no part.  In strict mode a well-formed message with any
    other type fails the job.
    """
    classified = classify_event_messages(messages)
    well_formed = classified.filter(
        F.col("reason").isNull() | F.col("reason").isin(UNKNOWN_EVENT_TYPE, BAD_EVENT_TIME)
    )
    if strict:
        check_strict(well_formed.filter(F.col("reason") == UNKNOWN_EVENT_TYPE), "event")
    return distinct_positions(
        well_formed.filter(F.col("event_type").isin(*EVENT_TYPES)).select("seq", "event_type")
    )


def purchase_events(events: DataFrame) -> DataFrame:
    """The typed events that close a purchase path."""
    return events.filter(F.col("event_type") == PURCHASE).select(
        "seq", "arrival_ts", "user_id", "channel", "event_time"
    )


def extract_event_time(messages: DataFrame) -> DataFrame:
    """Event time of every accepted event as a timestamp and epoch milliseconds."""
    return distinct_positions(
        accepted_event_rows(messages).select("seq", "event_time", "event_time_ms")
    )


def extract_payload(messages: DataFrame) -> DataFrame:
    """Product, price and amount of every accepted event, money kept exact."""
    return distinct_positions(
        accepted_event_rows(messages).select("seq", "event_type", "product_id", "price", "amount")
    )


def classify_config_messages(messages: DataFrame) -> DataFrame:
    """All config messages (replays included) with typed fields and ``reason``."""
    parsed = messages.select("seq", "arrival_ts", "value", J.parse_message(F.col("value")).alias("_json"))
    v = F.col("_json")
    hist = J.field(v, "$.historyPurchaseTimes")
    max_len = J.field(v, "$.maxPurchasePathLength")
    out = J.barrier(
        parsed,
        {
            "_is_object": J.is_json_object(F.col("value"), v),
            "channel": J.literal_text(F.col("value"), v, J.field_text(v, "$.channel"), "channel"),
            "register_date": J.literal_text(F.col("value"), v, J.field_text(v, "$.registerDate"), "registerDate"),
            "_has_hist": J.field_text(v, "$.historyPurchaseTimes").isNotNull(),
            "_has_max": J.field_text(v, "$.maxPurchasePathLength").isNotNull(),
            "history_purchase_times": J.int32_field(hist),
            "max_purchase_path_length": J.int32_field(max_len),
        },
    )
    missing = (
        F.col("channel").isNull()
        | F.col("register_date").isNull()
        | ~F.col("_has_hist")
        | ~F.col("_has_max")
    )
    reason = _first_reason(
        (~F.col("_is_object"), MALFORMED_JSON),
        (missing, MISSING_FIELD),
        (
            F.col("history_purchase_times").isNull() | F.col("max_purchase_path_length").isNull(),
            BAD_INTEGER,
        ),
    )
    return out.withColumn("reason", reason).drop("_json", "_is_object", "_has_hist", "_has_max")


CONFIG_COLUMNS = (
    "config_seq",
    "valid_from",
    "channel",
    "register_date",
    "history_purchase_times",
    "max_purchase_path_length",
)


def parse_configs(messages: DataFrame) -> DataFrame:
    """Typed rule versions: one row per distinct accepted ``seq``.

    ``config_seq`` is the log position and ``valid_from`` the arrival time.
    An identical rule re-sent under a new ``seq`` is a version of its own.
    """
    accepted = classify_config_messages(messages).filter(F.col("reason").isNull())
    return distinct_positions(accepted).select(
        F.col("seq").alias("config_seq"),
        F.col("arrival_ts").alias("valid_from"),
        "channel",
        "register_date",
        "history_purchase_times",
        "max_purchase_path_length",
    )


def rejected_messages(classified: DataFrame, source: str) -> DataFrame:
    """Quarantine rows of one topic: one per distinct rejected ``seq``."""
    return distinct_positions(
        classified.filter(F.col("reason").isNotNull()).select(
            F.lit(source).alias("source"), "seq", "arrival_ts", "reason", "value"
        )
    )


def rejected_records(event_messages: DataFrame, config_messages: DataFrame) -> DataFrame:
    """Every rejected event and config message once, with its first failing rule."""
    return rejected_messages(classify_event_messages(event_messages), "event").unionByName(
        rejected_messages(classify_config_messages(config_messages), "config")
    )
