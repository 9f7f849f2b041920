"""Personal data and credentials in texts, with DataFrame functions only.

Strict patterns find the plain cases: e-mail and IP addresses, card and phone numbers.
Loose generators then propose more spans, which may overlap: written-out mail addresses,
IPv6 addresses, numbers without the usual prefix, long keys. Gradient-boosted trees judge
each proposal by its format and by the words before it, and one threshold per kind decides.

No labelled texts are needed. The trees learn from made-up values of each kind, and from
look-alikes such as dates, prices and version numbers, set into words of the corpus itself.
The fitted trees are compiled into a column expression. All work on a text happens in its
own row, so nothing but the small training set is ever shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartpath.llm.tables import one_value, read_table

KINDS = ("email", "ip", "card", "phone", "secret")
CONTEXT_ROWS = 100
LEAST_PRECISION = 0.98


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """The check-digit rule of payment cards, for a text of digits."""
    from_right = F.transform(F.sequence(F.lit(1), F.length(number)), lambda i: F.substring(F.reverse(number), i, F.lit(1)).cast("int") * (F.lit(2) - i % 2))
    return F.aggregate(from_right, F.lit(0), lambda a, d: a + F.when(d > 9, d - 9).otherwise(d)) % 10 == 0


def _card(match: Column) -> Column:
    number = digits(match)
    return F.when(F.length(number).between(16, 19), passes_luhn(number)).otherwise(False)


@dataclass(frozen=True)
class Pattern:
    """What a span of ``kind`` looks like. Possessive quantifiers keep every search linear.

    ``needs`` is a much cheaper pattern that every text with such a span contains.
    """

    kind: str
    needs: str
    regex: str
    accepts: Callable[[Column], Column] = lambda match: F.lit(True)


STRICT = (
    Pattern("email", "@", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    Pattern("ip", r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", lambda m: m.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2}|(?<=0))(?:\.|$)){4}$")),
    Pattern("card", "[0-9]", r"[0-9](?:[\x20-]?[0-9])++", _card),
    Pattern("phone", r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: F.length(digits(m)).between(8, 15)),
)
# A number that stands alone: no letter, sign, address part or further digit group touches it.
_ALONE = r"(?=[(0-9])(?<![\p{L}\p{N}@._%+/:#-])(?<![0-9][\x20().-]{1,2})"
_ENDS = r"(?![\p{L}\p{N}@]|[\x20().-]{1,2}[0-9])"
LOOSE = (
    Pattern("email", r"(?i)[ (\[]at[ )\]]", r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]++ ?(?:\(at\)|\[at\]| at )\x20?[a-z0-9-]++(?:(?: ?(?:\(dot\)|\[dot\]| dot )\x20?|\.)[a-z0-9-]++){1,4}+"),
    Pattern("ip", "[0-9A-Fa-f]:[0-9A-Fa-f:]", r"(?<![0-9A-Za-z:.])(?:[0-9A-Fa-f]{0,4}:){2,7}+[0-9A-Fa-f]{1,4}(?![0-9A-Za-z:])"),
    Pattern("card", "[0-9]{2}", _ALONE + r"[0-9](?:[\x20-]?[0-9]){12,18}+" + _ENDS, lambda m: ~_card(m)),
    Pattern("phone", "[0-9]{2}", _ALONE + r"[(]?[0-9](?:[\x20().-]{0,2}[0-9]){6,14}+" + _ENDS, lambda m: ~m.rlike(r"^[0-9]+(\.[0-9]+){3}")),
    Pattern("secret", "[0-9][A-Za-z_]|[A-Za-z_][0-9]", r"(?<![A-Za-z0-9_+/=.@-])(?=[A-Za-z_+/=-]{0,64}[0-9])(?=[0-9_+/=-]{0,64}[A-Za-z])[A-Za-z0-9_+/=-]{16,}+(?![.@])"),
)

# Words that announce each kind, in the languages of the corpus.
ANNOUNCED = {
    "email": "mail|write|contact|schreib|correo|courriel",
    "ip": "ip|host|server|address|client|adresse",
    "card": "card|visa|master|amex|credit|karte|carte|tarjeta",
    "phone": "phone|tel|call|mobile|cell|fax|dial|ruf|handy|appel|llam|whatsapp",
    "secret": "token|secret|passw|api.?key|access.?key|private.?key|credential|auth|pwd|bearer",
}
OTHERWISE = "order|invoice|item|isbn|issn|version|release|page|chapter|price|total|serial|commit|sha|md5|checksum|id|no|nr|ref"

# Formats made up for training: 9 stands for a digit, x for a hexadecimal one, a for a letter; ? makes a card number valid.
EXAMPLES = {
    "email": ("aaaaa.aaaa at aaaaaa dot com", "aaaa99 (at) aaaaaaa.net", "aaaaaa[at]aaaaa[dot]org", "a.aaaaaa at aaaa.com"),
    "ip": ("xxxx:xxxx:xxxx:xxxx:xxxx:xxxx:xxxx:xxxx", "xxxx:xx:xxxx::xxxx", "fe80::xxxx:xxxx:xxxx:xxxx"),
    "card": ("3999 999999 9999?", "399999999999 99?", "39999999999999?", "4999999999999999", "4999 9999 9999 9999", "5299999999999999", "5499-9999-9999-9999"),
    "phone": ("(999) 999-9999", "999-999-9999", "999.999.9999", "0999 9999999", "099 999 99 99", "09 99 99 99 99", "999 999 999", "001 999 999 9999"),
    "secret": ("x" * 40, "x" * 32, "aaaa9aa9aaaaa9aa99aa", "aa_aaaa_99aa9aaa9aaaaaaa9a9aaaaa", "AAAA9AAAA99AAAAA9AAA"),
}
LOOK_ALIKES = {
    "email": ("aaaa at aaaaa.aaaa", "aaaaaa at aaaa dot aaaaaaa", "aaa at aaa.aaaa.aa"),
    "ip": ("99:99:99", "9:99:99", "99:99:99:99", "xx:xx:xx:xx:xx:xx"),
    "card": ("978-9-99-999999-9", "9999999999999", "99999999 999999", "1999-2999 1999-2999", "0099999999999999", "2099999999999999", "1999999999999", "8999999999999999999", "9099 9999 9999 9999"),
    "phone": ("2099-99-99", "99.99.2099", "1999-2099", "999 999 999 999 999", "9999999", "99999999", "9999 9999 9999", "9 999 999", "2099.99.99 99", "978-9-99-9999"),
    "secret": ("x" * 40, "x" * 64, "aaaaaaaaaaaaaaaaaaaa-9", "aaaa-aaaaa-aaa-aaaaaa-2099", "99999999999999999999", "xxxxxxxx-xxxx-xxxx-xxxx-xxxxxxxxxxxx"),
}


def scanned(text: Column, patterns: tuple[Pattern, ...]) -> Column:
    """Per pattern its matches and, for the gaps around them, length, end and start."""
    possible = lambda p, found: F.when(text.rlike(p.needs), found).otherwise(F.array().cast("array<string>"))
    gaps = lambda p: F.transform(possible(p, F.split(text, p.regex, -1)), lambda g: F.struct(F.length(g).alias("n"), F.right(g, F.lit(32)).alias("end"), F.left(g, F.lit(8)).alias("start")))
    return F.array(*[F.struct(possible(p, F.regexp_extract_all(text, F.lit(p.regex), F.lit(0))).alias("found"), gaps(p).alias("gaps")) for p in patterns])


def located(rows: DataFrame, keep: list[str], patterns: tuple[Pattern, ...], name: str) -> DataFrame:
    """Turn column ``name`` of ``scanned`` matches into arrays of spans, one per pattern.

    A span starts where the gaps and matches before it end. Their lengths are summed in
    steps of 64, so a text with very many matches takes no quadratic time.
    """

    def total(values: Column, first: Column, n: Column) -> Column:
        """Sum of ``n`` values from place ``first`` on."""
        return F.when(n > 0, F.aggregate(F.sequence(first, first + n - 1), F.lit(0), lambda a, i: a + F.coalesce(F.get(values, i), F.lit(0)))).otherwise(0)

    steps = lambda s: F.transform(s["found"], lambda m, i: F.get(s["gaps"], i)["n"] + F.length(m))
    sized = rows.select(*keep, one_value(name, F.transform(name, lambda s: F.struct(s["found"].alias("found"), s["gaps"].alias("gaps"), steps(s).alias("steps")))))
    parts = lambda s: F.transform(F.sequence(F.lit(0), F.floor(F.size(s["steps"]) / 64).cast("int")), lambda c: total(s["steps"], c * 64, F.lit(64)))
    summed = sized.select(*keep, one_value(name, F.transform(name, lambda s: s.withField("parts", parts(s)))))
    carried = summed.select(*keep, one_value(name, F.transform(name, lambda s: s.withField("parts", F.transform(s["parts"], lambda _, c: total(s["parts"], F.lit(0), c))))))

    def span(s: Column, m: Column, i: Column) -> Column:
        block = F.floor(i / 64).cast("int")
        start = F.get(s["parts"], block) + total(s["steps"], block * 64, i % 64) + F.get(s["gaps"], i)["n"]
        return F.struct(start.alias("start"), (start + F.length(m)).alias("end"), m.alias("match"), F.get(s["gaps"], i)["end"].alias("before"), F.get(s["gaps"], i + 1)["start"].alias("after"))

    def accepted(pattern: Pattern, s: Column) -> Column:
        return F.filter(F.transform(s["found"], lambda m, i: span(s, m, i)), lambda c: pattern.accepts(c["match"]))

    return carried.select(*keep, one_value(name, F.array(*[accepted(p, F.get(name, F.lit(i))) for i, p in enumerate(patterns)])))


def features(kind: str, match: Column, before: Column, after: Column) -> list[Column]:
    """Format and context of a proposed span as numbers."""
    number = digits(match)
    flag = lambda c: F.coalesce(c, F.lit(False)).cast("double")
    values = [
        F.lit(KINDS.index(kind)),
        F.length(match),
        F.length(number),
        F.regexp_count(match, F.lit("[0-9]+")),
        F.length(F.regexp_extract(match, "([0-9]+)", 1)),
        F.length(F.regexp_extract(match, "([0-9]+)[^0-9]*$", 1)),
        F.regexp_count(match, F.lit("[A-Za-z]")),
        F.regexp_count(match, F.lit("[0-9][A-Za-z]|[A-Za-z][0-9]")),
        flag(F.when(F.length(number).between(13, 19), passes_luhn(number))),
        F.substring(number, 1, 1).try_cast("int"),
        flag(match.rlike(r"^(19|20)[0-9][0-9]\b|\b(19|20)[0-9][0-9]$")),
        flag(match.rlike(r"(?i)[(\[](at|dot)[)\]]|\.(com|net|org|edu|gov|de|fr|es|io)$| dot (com|net|org|edu|gov|de|fr|es|io)$")),
        flag(match.rlike(r"^[(]?0|[()]")),
        flag(before.rlike(rf"(?i)(?<!\p{{L}})({ANNOUNCED[kind]})[^.!?\n]{{0,20}}$")),
        flag(before.rlike(rf"(?i)(?<!\p{{L}})({OTHERWISE})\W{{0,3}}$")),
        flag(before.rlike(r"""[=:]\s*["']?$""")),
        flag(before.rlike(r"[$€£]\s?$") | after.rlike(r"^\s?[%$€£]")),
    ]
    return [F.coalesce(v.cast("double"), F.lit(-1.0)) for v in values]


def training_examples(docs: DataFrame, context_rows: int = CONTEXT_ROWS) -> DataFrame:
    """Made-up spans with ``features``, ``kind`` and ``label``, set into words of ``docs``.

    About ``context_rows`` texts, chosen by a hash, lend their last words. Without any text
    the spans stand alone.
    """
    session = docs.sparkSession
    words = docs.select(F.right(F.regexp_replace(F.coalesce("text", F.lit("")), "[0-9@]+", ""), F.lit(24)).alias("words"), F.xxhash64("doc_id", F.lit(3)).alias("pick"))
    share = min(1.0, context_rows / max(1, docs.count()))
    lent = words.where(F.pmod("pick", F.lit(1_000_003)) <= share * 1_000_003)
    blank = session.range(40).select(F.lit("").alias("words"), F.col("id").alias("pick"))
    made = []
    for kind in KINDS:
        for label, formats in ((1.0, EXAMPLES[kind]), (0.0, LOOK_ALIKES[kind])):
            announced = ANNOUNCED[kind].replace(".?", "_").split("|") if label else OTHERWISE.split("|")
            made += [(kind, label, f, announced) for f in formats]
    # Each lent text takes every format.
    formats = F.array(*[F.struct(F.lit(k).alias("kind"), F.lit(y).alias("label"), F.lit(f).alias("format"), F.lit(words).alias("announced")) for k, y, f, words in made])
    drawn = lent.union(blank).select("words", "pick", F.inline(formats))
    draw = lambda i, n: F.pmod(F.xxhash64("pick", "format", i), F.lit(n)).cast("int")
    sign = lambda c, i: F.when(c == "9", draw(i, 10).cast("string")).when(c == "x", F.substring(F.lit("0123456789abcdef"), draw(i, 16) + 1, F.lit(1))).when(c == "a", F.substring(F.lit("etaoinshrdlucmfwypvbgkjqxz"), draw(i, 26) + 1, F.lit(1))).when(c == "A", F.substring(F.lit("ETAOINSHRDLUCMFWYPVBGKJQXZ"), draw(i, 26) + 1, F.lit(1))).otherwise(c)
    value = F.array_join(F.transform(F.sequence(F.lit(1), F.length("format")), lambda i: sign(F.substring("format", i, F.lit(1)), i)), "")
    valid = F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.replace(F.col("value"), F.lit("?"), d.cast("string"))), lambda v: passes_luhn(digits(v)))
    # Numbers and addresses are often not announced; keys without a word before them are taken for plain hashes.
    told = (F.col("kind") == "secret") & (F.col("label") == 1) | (draw(F.lit(-1), 3) == 0)
    joint = F.when(F.col("kind") == "secret", F.element_at(F.lit([' = "', ": ", "="]), draw(F.lit(-2), 3) + 1)).otherwise(F.element_at(F.lit([": ", " ", " is "]), draw(F.lit(-2), 3) + 1))
    spans = drawn.select("kind", "label", "pick", "words", "format", "announced", one_value("value", value)).select(
        "kind", "label", F.xxhash64("pick", "format").alias("row"),
        F.when(F.contains("value", F.lit("?")), F.get(valid, F.lit(0))).otherwise(F.col("value")).alias("match"),
        F.concat("words", F.lit(" "), F.when(told, F.concat(F.element_at("announced", F.pmod("pick", F.size("announced")).cast("int") + 1), joint)).otherwise("")).alias("before"),
    )
    of_kind = F.lit(None).cast("array<double>")
    for kind in KINDS:
        of_kind = F.when(F.col("kind") == kind, F.array(*features(kind, F.col("match"), F.right("before", F.lit(32)), F.lit(" ")))).otherwise(of_kind)
    return spans.select("kind", "label", "row", of_kind.alias("features"))


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees as nested (feature, limit, low branch, high branch), and a threshold per kind."""

    trees: tuple[tuple[float, object], ...]
    thresholds: dict[str, float]

    def score(self, values: Column) -> Column:
        def value(node) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            feature, limit, low, high = node
            return F.when(F.get(values, F.lit(feature)) <= limit, value(low)).otherwise(value(high))

        margin = F.lit(0.0)
        for weight, tree in self.trees:
            margin = margin + value(tree) * weight
        return 1 / (1 + F.exp(-2 * margin))


def read_trees(description: str) -> tuple[tuple[float, object], ...]:
    """The trees of a printed model."""
    lines = iter(description.splitlines()[1:])

    def node():
        line = next(lines).strip()
        if line.startswith("Predict"):
            return float(line.split(":")[1])
        feature, limit = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
        low = node()
        next(lines)
        return int(feature), float(limit), low, node()

    return tuple((float(re.search(r"weight (\S+)\)", line)[1]), node()) for line in lines if "Tree" in line)


def train_span_model(docs: DataFrame) -> SpanModel:
    """Fit the trees on four fifths of the made-up spans and the thresholds on the rest.

    A kind's threshold is the lowest that keeps ``LEAST_PRECISION`` among its held-out spans.
    """
    examples = training_examples(docs).cache()
    part = F.pmod("row", F.lit(5))
    names = [f"f{i}" for i in range(17)]
    vectors = VectorAssembler(inputCols=names, outputCol="vector").transform(examples.where(part != 0).select("label", *[F.get("features", F.lit(i)).alias(n) for i, n in enumerate(names)]))
    fitted = GBTClassifier(featuresCol="vector", maxIter=12, maxDepth=4, stepSize=0.3, seed=3).fit(vectors)
    model = SpanModel(read_trees(fitted.toDebugString), {})
    limits = F.explode(F.lit([k / 20 for k in range(6, 20)])).alias("limit")
    passed = examples.where(part == 0).select("kind", "label", model.score(F.col("features")).alias("score"), limits).where("score >= limit")
    precise = passed.groupBy("kind", "limit").agg(F.avg("label").alias("precision")).where(F.col("precision") >= LEAST_PRECISION)
    found = {r["kind"]: r["limit"] for r in precise.groupBy("kind").agg(F.min("limit").alias("limit")).collect()}
    examples.unpersist()
    return SpanModel(model.trees, {kind: found.get(kind, 0.95) for kind in KINDS})


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """``doc_id``, ``plain`` and ``spans`` for every row of ``docs(doc_id, text)``.

    Both are arrays of (kind number in ``KINDS``, start, end) in that order, counted in
    code points with the end left out. ``plain`` holds what the strict patterns accept,
    ``spans`` also the proposals that the model selects. Spans of different kinds may
    overlap. A null or empty text has none; repeated rows and null ids are judged as rows.
    """
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    both = text.select("doc_id", one_value("strict", scanned(F.col("text"), STRICT)), "text").select("doc_id", "strict", one_value("loose", scanned(F.col("text"), LOOSE)))
    found = located(located(both, ["doc_id", "loose"], STRICT, "strict"), ["doc_id", "strict"], LOOSE, "loose")

    def places(kind: str, spans: Column) -> Column:
        return F.transform(spans, lambda c: F.struct(F.lit(KINDS.index(kind)).alias("kind"), c["start"].alias("start"), c["end"].alias("end")))

    def valued(kind: str, spans: Column) -> Column:
        return F.transform(spans, lambda c: c.withField("values", F.array(*features(kind, c["match"], c["before"], c["after"]))))

    def selected(kind: str, spans: Column) -> Column:
        return F.filter(spans, lambda c: model.score(c["values"]) >= model.thresholds[kind])

    plain = F.flatten(F.array(*[places(p.kind, F.get("strict", F.lit(i))) for i, p in enumerate(STRICT)]))
    judged = [valued(p.kind, F.get("loose", F.lit(i))) for i, p in enumerate(LOOSE)]
    scored = found.select("doc_id", "loose", one_value("plain", plain)).select("doc_id", "plain", one_value("judged", F.array(*judged)))
    chosen = [places(p.kind, selected(p.kind, F.get("judged", F.lit(i)))) for i, p in enumerate(LOOSE)]
    return scored.select("doc_id", "plain", F.array_sort(F.flatten(F.array(F.col("plain"), *chosen))).alias("spans"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: plain finds counted and hashed, and all spans as text."""
    docs = read_table(spark, folder, "documents")
    found = find_personal_data(docs, train_span_model(docs))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(F.lit(list(KINDS)), s["kind"] + 1), s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("plain", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(p.kind) for p in STRICT], F.sha2(listed("plain"), 256).alias("base_sha256"), listed("spans").alias("spans"))
