"""Personal data against plain patterns. All addresses, numbers and keys are made up for these tests."""

import re

import pytest

from cartpath.llm.personal_data import KINDS, SpanModel, find_personal_data, train_span_model

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, match):
    number = re.sub("[^0-9]", "", match)
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(number))]
    return {
        "email": True,
        "ip": kind == "ip" and all(int(part) <= 255 for part in match.split(".")),
        "card": 16 <= len(number) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0,
        "phone": 8 <= len(number) <= 15,
    }[kind]


def plain_spans(text):
    return [(kind, m.start(), m.end()) for kind, p in PLAIN.items() for m in re.finditer(p, text) if valid(kind, m[0])]


def named(spans):
    return [(KINDS[s["kind"]], s["start"], s["end"]) for s in spans]


SCHEMA = "doc_id long, text string, strict string, loose string, plain string"


@pytest.fixture(scope="module")
def model(spark):
    words = "The river runs north. A stone tower stands there. We saw it in autumn"
    return train_span_model(spark.createDataFrame([(i, words, None, None, None) for i in range(40)], SCHEMA))


def test_plain_spans_match_simple_patterns(spark):
    texts = [
        None, "", "none", "a@b.c.@d.e a_b@c.d_e@f.g", "é@é.com \U0001f600 x@b.co 10.0.0.1", "1.2.3.4.5.6.7.8 0001.2.3.255 256.1.1.1 1.2.3",
        "+1 +1 (23) 456-7890 +12", "4111 1111 1111 1111 x 4111-1111-1111-1112 +4111111111111111", "9" * 20_000, "a" * 100_000, "a." * 20_000 + "@x",
        "a@" + "b." * 5_000 + "c", "+1" + " " * 50_000, "1.2.3.4 " * 5_000,
    ]
    rows = [(i, t, None, None, None) for i, t in enumerate(texts)] + [(None, "x@y.z", None, None, None)] * 2
    found = find_personal_data(spark.createDataFrame(rows, SCHEMA), SpanModel((), {k: 1.0 for k in KINDS})).collect()
    assert len(found) == len(rows)
    for r in found:
        expected = plain_spans((texts[r["doc_id"]] if r["doc_id"] is not None else "x@y.z") or "")
        assert named(r["plain"]) == named(r["spans"]) == expected
    assert find_personal_data(spark.createDataFrame([], SCHEMA), SpanModel((), {k: 1.0 for k in KINDS})).count() == 0


@pytest.mark.parametrize(
    "text, added",
    [
        ("The key is token = \"7c72db563d7f6e50cec00950f7bab1f2223b6afd\" here", ["secret"]),
        ("See commit 7c72db563d7f6e50cec00950f7bab1f2223b6afd for this", []),
        ("Please call (293) 555-9179 soon", ["phone"]),
        ("Open from 2024-10-12 on, price 12.99, version 1.2.3, 10:45:00", []),
        ("Reach me at home", []),
        ("mail: jo.smith (at) example.com", ["email"]),
        ("Call +1 (293) 555-9179 or write to x@mail.example", []),
        ("The host 2001:0db8:85a3:0000:0000:8a2e:0370:7334 answers", ["ip"]),
    ],
)
def test_model_adds_what_patterns_miss(spark, model, text, added):
    found = find_personal_data(spark.createDataFrame([(1, text, None, None, None)], SCHEMA), model).first()
    assert [k for k, a, e in named(found["spans"]) if (k, a, e) not in plain_spans(text)] == added


def test_model_without_texts(spark):
    assert set(train_span_model(spark.createDataFrame([], SCHEMA)).thresholds) == set(KINDS)
