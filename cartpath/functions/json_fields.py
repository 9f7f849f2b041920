"""Column expressions that read fields out of JSON message text.

Messages are parsed once into Spark's VARIANT type with ``try_parse_json``.
A variant keeps each JSON value's type and exact numeric value, which the
message rules need: integers must be JSON integers (not ``4.0``), money
must keep its cents exactly, and a number in a text field becomes its
literal text.  Everything here is a built-in expression, so it runs inside
whole-stage code generation with no Python in the row path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartpath.constants import MAX_EVENT_TIME_MS

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1

# A JSON object starts with "{", give or take JSON white space.
_OBJECT_START = r"^[ \t\r\n]*\{"
_DIGITS = r"^[0-9]+$"
_SIGNED_DIGITS = r"^-?[0-9]+$"
_EVENT_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# Variant types of a JSON number with at most two decimals.
_MONEY_TYPES = r"^(BIGINT|DECIMAL\([0-9]+,[0-2]\))$"


def parse_message(value: Column) -> Column:
    """A two-element list of the message and its hash as a VARIANT, or null.

    The parser stops after the first complete value and would accept any text behind
    it. Inside a list, such text is an error or moves the hash from second place, and no
    message can close the list around its own hash. One parse so tells whether the
    message is a single valid value. An object that repeats a field name is not valid:
    which value counts would be a guess.
    """
    return F.try_parse_json(F.concat(F.lit("["), value, F.lit(","), F.xxhash64(value), F.lit("]")))


def is_json_object(value: Column, parsed: Column) -> Column:
    """True when the whole text is one JSON object."""
    alone = F.try_variant_get(parsed, "$[1]", "bigint") == F.xxhash64(value)
    return F.coalesce(alone, F.lit(False)) & F.regexp_like(value, F.lit(_OBJECT_START))


def field(parsed: Column, path: str, kind: str = "variant") -> Column:
    """The message's value at a JSON path such as ``$.data.price`` (null when absent)."""
    return F.try_variant_get(parsed, f"$[0]{path[1:]}", kind)


def json_kind(v: Column) -> Column:
    """Spark's name for a variant's type: STRING, BIGINT, DECIMAL(p,s), OBJECT<...>, VOID..."""
    return F.schema_of_variant(v)


def field_text(parsed: Column, path: str) -> Column:
    """A field as text: strings decoded exactly, numbers as their literal text,
    objects and arrays as JSON text.  Null when the field is absent or JSON null."""
    return field(parsed, path, "string")


def number_literal(value: Column, name: str) -> Column:
    """The number that the message writes for a top-level field; null when not found.

    Texts are blanked first, except the field's own name. Where the name follows, the
    brackets opened and closed before it tell how deep it lies.
    """
    bare = F.regexp_replace(value, rf'("{name}")(?=\s*:)|"(?:[^"\\]|\\.)*+"', "$1")
    parts = F.split(bare, rf'"{name}"\s*:\s*', -1)

    def is_top(i: Column) -> Column:
        before = F.array_join(F.slice(parts, F.lit(1), i), "")
        return F.regexp_count(before, F.lit(r"[{\[]")) - F.regexp_count(before, F.lit(r"[}\]]")) == 1

    top = F.filter(F.sequence(F.lit(1), F.size(parts)), lambda i: (i < F.size(parts)) & is_top(i))
    return F.nullif(F.regexp_extract(F.get(parts, F.get(top, F.lit(0))), "^-?[0-9][-+.0-9eE]*", 0), F.lit(""))


def fields(parsed: Column, schema: str) -> Column:
    """Top-level fields as one struct, read in a single pass over the message.

    A field of type ``string`` reads like ``field_text``; one that is absent is null.
    """
    return F.try_variant_get(parsed, "$[0]", f"struct<{schema}>")


def literal_text(value: Column, parsed: Column, text: Column, name: str) -> Column:
    """A top-level field's ``text``, with a number exactly as the message writes it.

    A parsed ``1.50`` has lost its zero, so a number that isn't a plain integer is read
    from the message itself. Text fields and nested fields are never touched by this.
    """
    kind = json_kind(field(parsed, f"$.{name}"))
    rewritten = F.regexp_like(text, F.lit(r"^-?[0-9.]+(E-?[0-9]+)?$")) & (kind != "STRING") & ((kind != "BIGINT") | (text == "0"))
    return F.when(rewritten, F.coalesce(number_literal(value, name), text)).otherwise(text)


def present(v: Column) -> Column:
    """True when a variant exists and is not JSON null (cheaper than its text)."""
    return v.isNotNull() & ~F.is_variant_null(v)


def scalar_parts(v: Column) -> tuple[Column, Column]:
    """(kind, text) of a variant, the pieces the typed readers use.

    A JSON integer's text is its digits, so integers are read from the text
    with a cheap ``try_cast``; asking the variant for a number directly is
    much slower when the value turns out to be a string.
    """
    return json_kind(v), F.try_variant_get(v, "$", "string")


def integer_from_parts(kind: Column, text: Column, pattern: str) -> Column:
    """A JSON integer, or text matching ``pattern``, read as a 64-bit integer."""
    return F.when(
        (kind == "BIGINT") | ((kind == "STRING") & F.regexp_like(text, F.lit(pattern))),
        text.try_cast("bigint"),
    )


def int32_from_parts(kind: Column, text: Column) -> Column:
    """A count written as a JSON integer or as text of an optional minus and
    digits, within signed 32 bits; null otherwise (3.5, "abc", 2147483648)."""
    n = integer_from_parts(kind, text, _SIGNED_DIGITS)
    return F.when(n.between(INT32_MIN, INT32_MAX), n.cast("int"))


def int32_field(v: Column) -> Column:
    return int32_from_parts(*scalar_parts(v))


def event_time_from_parts(kind: Column, text: Column) -> Column:
    """Event time from either accepted form, as a UTC TIMESTAMP; null when invalid.

    Text ``yyyy-MM-dd_HH:mm:ss`` must be zero-padded and name a real date and
    time; a JSON integer or text of digits is epoch milliseconds from 0 to
    the end of year 9999.  Only JSON text can look like the first form, so
    ``kind`` is worked out for the others alone.
    """
    millis = integer_from_parts(kind, text, _DIGITS)
    from_millis = F.when(millis.between(0, MAX_EVENT_TIME_MS), F.timestamp_millis(millis))
    # The trailing "Z" pins the instant to UTC whatever the session time zone is. The form is
    # checked already, and a cast reads it far faster than a date pattern does.
    from_text = F.concat(F.translate(text, "_", "T"), F.lit("Z")).try_cast("timestamp")
    return F.when(F.regexp_like(text, F.lit(_EVENT_TIME_TEXT)), from_text).otherwise(from_millis)


def event_time_field(v: Column) -> Column:
    return event_time_from_parts(*scalar_parts(v))


def bigint_field(v: Column) -> Column:
    """A JSON integer within 64 bits; null for any other value."""
    return F.when(json_kind(v) == "BIGINT", F.try_variant_get(v, "$", "string").try_cast("bigint"))


def money_field(v: Column) -> Column:
    """A JSON number with at most two decimals that fits DECIMAL(18,2), exactly.

    The value counts, not its spelling: ``1.230`` is 1.23, ``5e2`` is 500 and ``1.234`` is null.
    """
    exact = F.try_variant_get(v, "$", "decimal(18,2)")
    from_exponent = (json_kind(v) == "DOUBLE") & (exact.cast("double") == F.try_variant_get(v, "$", "double"))
    return F.when(F.regexp_like(json_kind(v), F.lit(_MONEY_TYPES)) | from_exponent, exact)


def barrier(df, fields: dict[str, Column]):
    """Add ``fields`` through a one-row generator.

    Filters on these fields then stay above the generator instead of being
    pushed below it, where the optimizer would copy each field's whole
    expression, the JSON parse included, into the filter.  So every message
    is parsed exactly once.
    """
    row = F.struct(*[c.alias(name) for name, c in fields.items()])
    return df.select("*", F.inline(F.array(row)))
