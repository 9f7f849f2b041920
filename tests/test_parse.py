"""Message rules: acceptance, first failing reason and exact field values."""

import datetime as dt
from decimal import Decimal

import pytest

from cartpath.operators import parse
from cartpath.sources.topics import CONFIG_MESSAGE_SCHEMA, EVENT_MESSAGE_SCHEMA
from tests.messages import at, event_json


# Made-up messages, several deliberately broken.
EVENT_CASES = [
    ("ok_text_time", event_json(etime="2018-06-12_09:27:11"), None),
    ("ok_millis", event_json(etime=1528795631000), None),
    ("ok_millis_text", event_json(etime="1528795631000"), None),
    ("ok_numeric_user", event_json(user=4821930), None),
    ("ok_extra_field", event_json(appVersion="7.9.0"), None),
    ("ok_empty_user", event_json(user=""), None),
    ("truncated", event_json()[:40], "malformed_json"),
    ("empty", "", "malformed_json"),
    ("null", None, "malformed_json"),
    ("array", "[1,2]", "malformed_json"),
    ("trailing_text", event_json() + " xyz", "malformed_json"),
    ("trailing_space", event_json() + " \n", None),
    ("missing_data", '{"userId":"u","channel":"APP","eventType":"PURCHASE","eventTime":"2026-03-02_00:00:00"}', "missing_field"),
    ("null_user", event_json(user=None), "missing_field"),
    ("wrong_case_key", '{"userid":"u","channel":"APP","eventType":"PURCHASE","eventTime":"2026-03-02_00:00:00","data":{}}', "missing_field"),
    ("lower_type", event_json(etype="purchase"), "unknown_event_type"),
    ("padded_type", event_json(etype="PURCHASE "), "unknown_event_type"),
    ("bad_date", event_json(etime="2026-02-30_09:27:11"), "bad_event_time"),
    ("bad_hour", event_json(etime="2026-03-05_25:61:00"), "bad_event_time"),
    ("iso_time", event_json(etime="2026-03-05T10:00:00Z"), "bad_event_time"),
    ("empty_time", event_json(etime=""), "bad_event_time"),
    ("huge_millis", event_json(etime=9223372036854775807), "bad_event_time"),
    ("float_millis", event_json(etime=1528795631000.5), "bad_event_time"),
    ("missing_before_type", '{"channel":"APP","eventType":"nope","eventTime":"x","data":{}}', "missing_field"),
]


@pytest.fixture(scope="module")
def classified(spark):
    rows = [(i, at(i), 0, None, v) for i, (_, v, _) in enumerate(EVENT_CASES)]
    df = spark.createDataFrame(rows, EVENT_MESSAGE_SCHEMA)
    return {r["seq"]: r for r in parse.classify_event_messages(df).collect()}


@pytest.mark.parametrize("index", range(len(EVENT_CASES)))
def test_event_reason(classified, index):
    name, _, reason = EVENT_CASES[index]
    assert classified[index]["reason"] == reason, name


def test_event_fields_are_exact(classified):
    names = [c[0] for c in EVENT_CASES]
    text_time = classified[names.index("ok_text_time")]
    millis = classified[names.index("ok_millis")]
    assert text_time["event_time"] == millis["event_time"]
    assert text_time["event_time_ms"] == millis["event_time_ms"] == 1528795631000
    assert classified[names.index("ok_millis_text")]["event_time_ms"] == 1528795631000
    assert classified[names.index("ok_numeric_user")]["user_id"] == "4821930"
    assert classified[names.index("ok_empty_user")]["user_id"] == ""


def test_channel_text_is_not_normalised(spark):
    values = ['{"userId":"u","channel":"\\uff21PP","eventType":"VIEW_PRODUCT","eventTime":"2026-03-02_00:00:00","data":{}}',
              event_json(channel="APP "), event_json(channel="app")]
    df = spark.createDataFrame([(i, at(i), 0, None, v) for i, v in enumerate(values)], EVENT_MESSAGE_SCHEMA)
    got = sorted(r["channel"] for r in parse.parse_events(df).collect())
    assert got == sorted(["ＡPP", "APP ", "app"])


def test_money_is_exact(spark):
    values = [
        event_json(etype="PURCHASE", data={"productId": 196, "price": 600.00, "amount": 122.55}),
        '{"userId":"u","channel":"APP","eventType":"PURCHASE","eventTime":"2026-03-02_00:00:00","data":{"productId":7,"price":1.234,"amount":"5.00"}}',
        '{"userId":"u","channel":"APP","eventType":"PURCHASE","eventTime":"2026-03-02_00:00:00","data":{"productId":99999999999999999999,"price":-3,"amount":12345678901234567.89}}',
        '{"userId":"u","channel":"APP","eventType":"VIEW_PRODUCT","eventTime":"2026-03-02_00:00:00","data":"not an object"}',
    ]
    df = spark.createDataFrame([(i, at(i), 0, None, v) for i, v in enumerate(values)], EVENT_MESSAGE_SCHEMA)
    got = {r["seq"]: r for r in parse.extract_payload(df).collect()}
    assert (got[0]["product_id"], got[0]["price"], got[0]["amount"]) == (196, Decimal("600.00"), Decimal("122.55"))
    assert (got[1]["product_id"], got[1]["price"], got[1]["amount"]) == (7, None, None)
    assert (got[2]["product_id"], got[2]["price"]) == (None, Decimal("-3.00"))
    assert got[2]["amount"] is None
    assert got[3]["product_id"] is None


CONFIG_CASES = [
    ('{"channel":"APP","registerDate":"2026-01-01","historyPurchaseTimes":0,"maxPurchasePathLength":3}', None, 3),
    ('{"channel":"APP","registerDate":"2026-01-01","historyPurchaseTimes":"0","maxPurchasePathLength":"4"}', None, 4),
    ('{"channel":"APP","registerDate":20260320,"historyPurchaseTimes":0,"maxPurchasePathLength":-1}', None, -1),
    ('{"channel":"APP","registerDate":"2026-01-01","historyPurchaseTimes":0,"maxPurchasePathLength":3.5}', "bad_integer", None),
    ('{"channel":"APP","registerDate":"2026-01-01","historyPurchaseTimes":"abc","maxPurchasePathLength":3}', "bad_integer", None),
    ('{"channel":"APP","registerDate":"2026-01-01","historyPurchaseTimes":0,"maxPurchasePathLength":2147483648}', "bad_integer", None),
    ('{"channel":"APP","historyPurchaseTimes":0,"maxPurchasePathLength":3}', "missing_field", None),
    ('{"channel":null,"registerDate":"2026-01-01","historyPurchaseTimes":0,"maxPurchasePathLength":3}', "missing_field", None),
    ('{"channel":"APP","registerDate":"2026-01-01","histor', "malformed_json", None),
    ("", "malformed_json", None),
    (None, "malformed_json", None),
]


def test_config_rules(spark):
    df = spark.createDataFrame([(i, at(i), v) for i, (v, _, _) in enumerate(CONFIG_CASES)], CONFIG_MESSAGE_SCHEMA)
    got = {r["seq"]: r for r in parse.classify_config_messages(df).collect()}
    for i, (_, reason, max_len) in enumerate(CONFIG_CASES):
        assert got[i]["reason"] == reason, i
        if reason is None:
            assert got[i]["max_purchase_path_length"] == max_len
    assert got[2]["register_date"] == "20260320"


def test_replays_give_one_row_and_resends_stay(spark):
    v = event_json()
    rows = [(1, at(1), 0, "u1", v), (1, at(1), 0, "u1", v), (2, at(2), 0, "u1", v)]
    df = spark.createDataFrame(rows, EVENT_MESSAGE_SCHEMA)
    assert sorted(r["seq"] for r in parse.parse_events(df).collect()) == [1, 2]


def test_each_position_is_accepted_or_rejected(spark):
    rows = [(i, at(i), 0, None, v) for i, (_, v, _) in enumerate(EVENT_CASES)]
    df = spark.createDataFrame(rows, EVENT_MESSAGE_SCHEMA)
    cfg = spark.createDataFrame([], CONFIG_MESSAGE_SCHEMA)
    accepted = {r["seq"] for r in parse.parse_events(df).collect()}
    rejected = {r["seq"] for r in parse.rejected_records(df, cfg).collect()}
    assert accepted.isdisjoint(rejected)
    assert accepted | rejected == set(range(len(EVENT_CASES)))


def test_strict_mode_fails(spark):
    rows = [(0, at(0), 0, None, event_json(etype="CLICK"))]
    df = spark.createDataFrame(rows, EVENT_MESSAGE_SCHEMA)
    with pytest.raises(parse.RejectedMessageError):
        parse.validate_event_types(df, strict=True)
    assert parse.validate_event_types(df).count() == 0


def test_single_parse_per_message(spark):
    df = spark.createDataFrame([(0, at(0), 0, None, event_json())], EVENT_MESSAGE_SCHEMA)
    plan = parse.accepted_event_rows(df).select("seq", "user_id")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson") == 1


def test_text_behind_an_object_is_malformed_and_numbers_keep_their_digits(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from cartpath.operators.parse import classify_event_messages

    # Messages made up for this test.
    good = '{"userId":%s,"channel":"APP","eventType":"PURCHASE","eventTime":"2026-03-02_10:00:00","data":{"userId":7,"tags":[{"a":1}]}}'
    texts = [good % '"u"', good % '"u"' + "}", (good % '"u"') * 2, good % '"u"' + "," + good % '"u"', good % '"u"' + " x}", "{}],[{}", good % "1.50", good % "12.0", good % "1e5", good % "4821930"]
    rows = [(i, dt.datetime(2026, 3, 2), t) for i, t in enumerate(texts)]
    found = classify_event_messages(spark.createDataFrame(rows, "seq long, arrival_ts timestamp, value string")).orderBy("seq")
    reasons = [r["reason"] for r in found.collect()]
    assert reasons == [None, *["malformed_json"] * 5, None, None, None, None]
    users = [r["user_id"] for r in found.where(F.col("reason").isNull()).collect()]
    assert users == ["u", "1.50", "12.0", "1e5", "4821930"]


def test_kafka_positions_are_unique_across_partitions(spark):
    import datetime as dt

    from cartpath.sources.topics import kafka_messages

    at = dt.datetime(2026, 3, 2)
    records = [(partition, offset, at, b"k", b"v") for partition in (0, 1, 11) for offset in (0, 1, 70_000)]
    found = kafka_messages(spark.createDataFrame(records, "partition int, offset long, timestamp timestamp, key binary, value binary"))
    assert found.select("seq").distinct().count() == len(records)
    assert [r["topic_partition"] for r in found.where("topic_partition = 11").orderBy("seq").collect()] == [11] * 3


# Made-up ids: the message's own field, whatever other fields and texts say.
@pytest.mark.parametrize(
    "message, user",
    [
        ('{"data":{"userId":7.0},"userId":"7"', "7"),
        ('{"userId":"7.0","data":{"userId":7}', "7.0"),
        ('{"data":{"userId":1.5},"userId":1.50', "1.50"),
        ('{"data":[{"userId":1.5}],"userId" : 1.500', "1.500"),
        ('{"data":{"note":"} \\"userId\\":1.5, {"},"userId":1.50', "1.50"),
        ('{"data":{"}":1,"userId":5e2},"userId":500.0', "500.0"),
        ('{"data":1,"userId":5e2', "5e2"),
        ('{"data":1,"userId":-0', "-0"),
        ('{"data":1,"userId":12345678901234567890123', "12345678901234567890123"),
        ('{"data":1,"userId":"1.50"', "1.50"),
    ],
)
def test_ids_are_read_from_their_own_field(spark, message, user):
    value = message + ',"channel":"APP","eventType":"PURCHASE","eventTime":"2026-03-02_00:00:00"}'
    config = message.replace("userId", "channel") + ',"registerDate":"2026-01-01","historyPurchaseTimes":1,"maxPurchasePathLength":2}'
    assert parse.parse_events(spark.createDataFrame([(1, at(1), 0, None, value)], EVENT_MESSAGE_SCHEMA)).first()["user_id"] == user
    assert parse.parse_configs(spark.createDataFrame([(1, at(1), config)], CONFIG_MESSAGE_SCHEMA)).first()["channel"] == user


def test_money_counts_by_value(spark):
    prices = {"600.00": "600.00", "1.230": "1.23", "5e2": "500", "1.225e2": "122.50", "1.234": None, "1e-3": None, '"5"': None, "1e30": None, "12345678901234567.00": None}
    rows = [(i, at(i), 0, None, event_json(data={"price": 0}).replace('"price":0', f'"price":{p}')) for i, p in enumerate(prices)]
    got = parse.extract_payload(spark.createDataFrame(rows, EVENT_MESSAGE_SCHEMA)).orderBy("seq").collect()
    assert [r["price"] for r in got] == [None if p is None else Decimal(p) for p in prices.values()]


def test_event_time_text_must_have_the_exact_form_and_name_a_real_time(spark):
    # Made-up messages, one for each event time.
    times = {
        "2024-02-29_23:59:59": "2024-02-29 23:59:59", "2023-02-29_00:00:00": None, "2024-01-01_24:00:00": None,
        "2024-01-01_00:00:60": None, "2024-13-01_00:00:00": None, "2024-01-01T00:00:00": None, "2024-01-01_00:00:00\\n": None,
    }
    message = '{"userId":"u","channel":"APP","eventType":"PURCHASE","eventTime":"%s","data":{}}'
    rows = spark.createDataFrame([(i, message % text) for i, text in enumerate(times)], "seq long, value string")
    found = parse.classify_event_messages(rows.selectExpr("seq", "timestamp'2024-03-01' AS arrival_ts", "value"))
    got = [tuple(r) for r in found.orderBy("seq").selectExpr("CAST(event_time AS string)", "reason").collect()]
    assert got == [(time, None if time else "bad_event_time") for time in times.values()]
