"""Language identification from hashed character n-grams.

A sparse multinomial logistic regression on TF-IDF shares of 1- to 3-character
n-grams, trained with the follow-the-regularised-leader rule and an elastic-net
penalty, then calibrated with one temperature on rows kept out of the fit. Document
frequencies cover all learnable documents. The fit itself takes a bounded sample per
language, of whose whole texts only the n-gram counts reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartpath.llm.tables import read_table

FEATURES = 1 << 15
SAMPLE_PER_LANGUAGE = 1_500
EPOCHS = 3
UNKNOWN = "und"
MIN_SCORE = 0.5


def ngram_slots(text: str) -> np.ndarray:
    """Hashed slots of every 1-, 2- and 3-gram of lower-cased letters; other characters separate words."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    codes = np.where((codes < 65) | ((codes > 90) & (codes < 97)) | ((codes > 122) & (codes < 170)), np.uint32(32), codes)
    codes = np.concatenate(([np.uint32(32)], codes, [np.uint32(32)]))
    codes = codes[np.concatenate(([True], (codes[1:] != 32) | (codes[:-1] != 32)))] * np.uint32(0x9E3779B1)
    pairs = (codes[:-1] ^ (codes[1:] >> np.uint32(5))) * np.uint32(0x85EBCA6B)
    triples = (pairs[:-1] ^ (codes[2:] >> np.uint32(9))) * np.uint32(0xC2B2AE35)
    return np.concatenate((codes[1:-1], pairs, triples)) >> np.uint32(17)


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    temperature: float = 1.0

    def probabilities(self, logits: np.ndarray) -> np.ndarray:
        scaled = logits / self.temperature
        e = np.exp(scaled - scaled.max(axis=-1, keepdims=True))
        return e / e.sum(axis=-1, keepdims=True)

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        p = self.probabilities(self.weights[ngram_slots(text)].mean(axis=0))
        best = int(p.argmax())
        return self.languages[best], float(p[best])


def fit_ftrl(rows: list[tuple[np.ndarray, np.ndarray, int]], classes: int, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.05) -> np.ndarray:
    """Weights by slot and class; ``rows`` hold slots, their values and the class."""
    z, n = np.zeros((FEATURES, classes)), np.zeros((FEATURES, classes))

    def weights(z, n):
        return np.where(np.abs(z) <= l1, 0.0, -(z - np.sign(z) * l1) / ((beta + np.sqrt(n)) / alpha + l2))

    order = np.random.default_rng(11)
    for _ in range(EPOCHS):
        for i in order.permutation(len(rows)):
            slots, values, label = rows[i]
            w = weights(z[slots], n[slots])
            logits = values @ w
            p = np.exp(logits - logits.max())
            p /= p.sum()
            p[label] -= 1
            g = values[:, None] * p
            after = n[slots] + g * g
            z[slots] += g - (np.sqrt(after) - np.sqrt(n[slots])) / alpha * w
            n[slots] = after
    return weights(z, n)


def _slot_documents(batches) -> Iterator[pa.RecordBatch]:
    """Documents per slot, summed over a whole partition."""
    counts = np.zeros(FEATURES, dtype=np.int64)
    for batch in batches:
        for text in batch.column(0).to_pylist():
            counts[np.unique(ngram_slots(text))] += 1
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(FEATURES)), pa.array(counts)], ["slot", "n"])


def _slot_counts(batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [np.unique(ngram_slots(t), return_counts=True) for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("lang"), batch.column("pick"), pa.array([f[0].astype(np.int32).tobytes() for f in found], pa.binary()), pa.array([f[1].astype(np.int32).tobytes() for f in found], pa.binary())],
            ["lang", "pick", "slots", "counts"],
        )


def train_language_model(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit on ``labelled(doc_id, text, lang)``; rows with a null in text or lang are ignored.

    A language with more than ``per_language`` rows gives a sample of about that many,
    chosen by a hash of doc_id. Without any row the model knows no language.
    """
    rows = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((FEATURES, 0), dtype=np.float32))
    documents = rows.select("text").mapInArrow(_slot_documents, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    frequency = np.zeros(FEATURES)
    frequency[documents["slot"]] = documents["n"]
    idf = np.log((1 + sum(sizes.values())) / (1 + frequency)) + 1

    pick = F.pmod(F.xxhash64(F.coalesce("doc_id", F.lit(0)), F.lit(17)), F.lit(1_000_003)) / 1_000_003
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, per_language / n))])
    sample = rows.withColumn("pick", pick).where(F.col("pick") <= F.element_at(share, F.col("lang")))
    found = sample.mapInArrow(_slot_counts, "lang string, pick double, slots binary, counts binary").toPandas().sort_values(["lang", "pick"])
    slots, counts = ([np.frombuffer(x, dtype=np.int32) for x in found[name]] for name in ("slots", "counts"))
    data = [(s, c / max(1, c.sum()) * idf[s] * 10, languages.index(k)) for s, c, k in zip(slots, counts, found["lang"])]
    fit, held = [r for i, r in enumerate(data) if i % 5], data[::5]
    weights = fit_ftrl(fit or data, len(languages))
    model = LanguageModel(languages, (weights * idf[:, None] * 10).astype(np.float32))
    logits, labels = np.array([v @ weights[s] for s, v, _ in held]), np.array([k for *_, k in held])

    def loss(temperature: float) -> float:
        model.temperature = temperature
        likely = np.log(model.probabilities(logits) + 1e-12)
        # A thousandth of doubt keeps the temperature finite where every row is right.
        return -(0.999 * likely[np.arange(len(labels)), labels] + 0.001 * likely.mean(axis=1)).mean()

    model.temperature = float(min(np.geomspace(0.05, 20, 121), key=loss))
    return model


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row; ``und`` and 0 where a text is null or has no letter."""

    def run(batches):
        for batch in batches:
            found = [model.predict(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def held_out(remainder: int, parts: int) -> Column:
    """Whether a document belongs to the share of ids kept away from fitting."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts)) == remainder, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document by a model that never saw a quarter of them."""
    docs = read_table(spark, folder, "documents")
    model = train_language_model(docs.where(~held_out(2, 4)))
    return identify_language(docs, model).select("doc_id", held_out(2, 4).alias("held_out"), "lang_pred", "score")


def in_known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents in a language that the labels know; missing labels are filled in.

    Texts without letters go, and those whose best language is no likelier than all others
    together. Without any label no language can be told from another, and every row stays
    as it is.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs
    columns = docs.columns

    def run(batches):
        for batch in batches:
            found = [model.predict(t) for t in batch.column("text").to_pylist()]
            langs = [known or best for known, (best, _) in zip(batch.column("lang").to_pylist(), found)]
            batch = batch.set_column(batch.schema.get_field_index("lang"), "lang", pa.array(langs, pa.string()))
            yield batch.filter(pa.array([best != UNKNOWN and score > MIN_SCORE for best, score in found], pa.bool_()))

    return docs.mapInArrow(run, docs.schema).select(*columns)
