"""Remove every stretch of text that occurs earlier in the corpus.

A byte goes if it lies in a string of ``width`` bytes that also starts earlier: in a
document with a smaller id, or further left in the same one. The suffixes to compare are
spread over the cluster so that equal ones meet:

1. Each string of ``width`` bytes belongs to the smallest hash among its ``SEED``-byte
   substrings, its seed. Neighbouring strings with one seed form a fragment.
2. Of equal fragments, all but the first are repeats as a whole. Only the hashes of
   fragments are shuffled for that.
3. Different fragments with one seed, and fragments that hold their seed twice, may share
   strings in part. Their texts meet by seed and the suffixes are sorted by mergesort. Two
   suffixes compare in logarithmic time: prefix hashes and binary search find how far
   they agree. Neighbours that agree on ``width`` bytes are repeats, once their bytes are
   compared too.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartpath.llm.hashing import PrefixHash, text_blocks
from cartpath.llm.tables import read_table
from cartpath.session import checkpoint_dir

WIDTH = 100
SEED = 24
SORTED_BYTES = 4_000_000
CROWDED_SEED = 10_000
SPANS = "doc_id long, start long, size long"


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """Smallest or largest of every ``width`` neighbours, by doubling."""
    reach = 1
    while reach * 2 <= width:
        values, reach = pick(values[: len(values) - reach], values[reach:]), reach * 2
    return pick(values[: len(values) - (width - reach)], values[width - reach :]) if reach < width else values


def _fragments(width: int):
    """Fragments of each text as seed, hash, document, start, strings and an inner-repeat flag."""
    seeds = width - SEED + 1

    def run(batches):
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, data, starts in text_blocks(batch.column(1).to_pylist()):
                if len(data) <= width:
                    continue
                hashes = PrefixHash(data).windows(SEED)
                least = _sliding(hashes, seeds, np.minimum)
                text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
                # The newline behind a text is part of no string, so the last start never counts.
                inside = np.append(text[:-width] == text[width:], False)
                change = np.concatenate(([True], (least[1:] != least[:-1]) | (inside[1:] != inside[:-1]) | (text[1 : len(least)] != text[: len(least) - 1])))
                begin = np.flatnonzero(change)
                end = np.append(begin[1:], len(least))
                begin, end = begin[inside[begin]], end[inside[begin]]
                # A seed position is one that is the least of some window over it.
                padded = np.concatenate((np.zeros(seeds - 1, dtype=np.uint64), least, np.zeros(seeds - 1, dtype=np.uint64)))
                at = np.flatnonzero(_sliding(padded, seeds, np.maximum)[: len(hashes)] == hashes)
                twice = at[:-1][(hashes[at[1:]] == hashes[at[:-1]]) & (np.diff(at) <= seeds)]
                inner = np.searchsorted(twice, end - 1 + seeds) > np.searchsorted(twice, begin)
                doc = text[begin]
                spans = PrefixHash(data, second=True).spans(begin, end + width - 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(least[begin].view(np.int64)), pa.array(spans.view(np.int64)), pa.array(ids[first + doc], pa.int64()), pa.array(((begin - starts[doc]) << 32) | ((end - begin) << 1) | inner)],
                    ["seed", "body", "doc_id", "place"],
                )

    return run


class SuffixSorter:
    """Sorts suffixes of one byte array by their first ``width`` bytes within groups."""

    def __init__(self, data: np.ndarray, width: int):
        self.data, self.width = np.append(data, np.zeros(width + 1, dtype=np.uint8)), width
        self.hash = PrefixHash(self.data)

    def agree(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common extension from ``a`` and ``b``, at most ``width``."""
        found = np.full(len(a), self.width)
        open_ = np.flatnonzero(self.hash.spans(a, a + self.width) != self.hash.spans(b, b + self.width))
        a, b = a[open_], b[open_]
        low, high = np.zeros(len(a), dtype=np.int64), np.full(len(a), self.width - 1)
        for _ in range(self.width.bit_length()):
            middle = (low + high + 1) // 2
            same = self.hash.spans(a, a + middle) == self.hash.spans(b, b + middle)
            low, high = np.where(same, middle, low), np.where(same, high, np.maximum(middle - 1, low))
        found[open_] = low
        return found

    def identical(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the strings at ``a`` and ``b`` have the same bytes."""
        same = np.ones(len(a), dtype=bool)
        for i in range(self.width):
            same &= self.data[a + i] == self.data[b + i]
        return same

    def repeats(self, at: np.ndarray, group: np.ndarray) -> np.ndarray:
        """Mark suffixes that equal an earlier one of their group on ``width`` bytes.

        All groups are mergesorted at once; ``group`` is non-decreasing. A suffix that a
        merge finds equal to one before it is a repeat and leaves the sort, so many
        copies of one string cost a few comparisons each.
        """
        repeat = np.zeros(len(at), dtype=bool)
        order, run = np.arange(len(at)), np.arange(len(at)) - np.searchsorted(group, group)
        while len(order):
            of = group[order]
            head = np.flatnonzero(np.concatenate(([True], (of[1:] != of[:-1]) | (run[1:] != run[:-1]))))
            size = np.diff(np.append(head, len(order)))
            # Runs 2k and 2k+1 of a group merge; a run without such a neighbour stays as it is.
            pairs = np.flatnonzero((of[head[1:]] == of[head[:-1]]) & (run[head[:-1]] % 2 == 0) & (run[head[1:]] == run[head[:-1]] + 1))
            mate = np.zeros(len(head), dtype=np.int64)
            mate[pairs], mate[pairs + 1] = pairs + 1, pairs
            count = np.zeros(len(head), dtype=np.int64)
            count[pairs], count[pairs + 1] = size[pairs + 1], size[pairs]
            base = head.copy()
            base[pairs + 1] = head[pairs]
            part = np.repeat(np.arange(len(head)), size)
            left, other = run % 2 == 0, head[mate[part]]
            low, high, twin = np.zeros(len(order), dtype=np.int64), count[part], np.full(len(order), -1)
            while len(busy := np.flatnonzero(low < high)):
                middle = (low[busy] + high[busy]) // 2
                against = order[other[busy] + middle]
                a, b = at[against], at[order[busy]]
                common = self.agree(a, b)
                same = common == self.width
                twin[busy[same]] = against[same]
                ahead = np.where(same, ~left[busy], self.data[a + common] < self.data[b + common])
                low[busy], high[busy] = np.where(ahead, middle + 1, low[busy]), np.where(ahead, high[busy], middle)
            alike = np.flatnonzero((twin >= 0) & ~left)
            alike = alike[self.identical(at[order[alike]], at[twin[alike]])]
            repeat[order[alike]] = True
            merged = np.empty_like(order)
            merged[base[part] + np.arange(len(order)) - head[part] + low] = order
            last = np.maximum.reduceat(run, np.flatnonzero(np.concatenate(([True], of[1:] != of[:-1]))))
            runs = np.repeat(last, np.diff(np.append(np.flatnonzero(np.concatenate(([True], of[1:] != of[:-1]))), len(of))))
            stay = ~repeat[merged] & (runs > 1)
            order, run = merged[stay], (run // 2)[stay]
        return repeat


def repeats_within(rows: pd.DataFrame, width: int = WIDTH) -> pd.DataFrame:
    """Repeated strings among fragments ``(seed, doc_id, start, body)`` as joined spans."""
    rows = rows.sort_values(["seed", "doc_id", "start"], ignore_index=True)
    bodies = rows["body"].tolist()
    sizes = np.array([len(b) for b in bodies])
    begins = np.cumsum(sizes) - sizes
    sorter = SuffixSorter(np.frombuffer(b"".join(bodies), dtype=np.uint8), width)
    strings = sizes - width + 1
    fragment = np.repeat(np.arange(len(rows)), strings)
    inner = np.arange(len(fragment)) - np.repeat(np.cumsum(strings) - strings, strings)
    at, group = begins[fragment] + inner, np.unique(rows["seed"], return_inverse=True)[1][fragment]
    # A string whose hash is alone in its group has no partner and needs no sorting.
    key = sorter.hash.spans(at, at + width) + group.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    by_key = np.argsort(key)
    alike = key[by_key[1:]] == key[by_key[:-1]]
    paired = np.zeros(len(at), dtype=bool)
    paired[by_key[1:]] = alike
    paired[by_key[:-1]] |= alike
    at, group, fragment, inner = at[paired], group[paired], fragment[paired], inner[paired]
    # Only suffixes that begin alike need comparing: a radix step ahead of the mergesort.
    # Strings of equal hash start side by side, so the first merges find most repeats.
    begin = sorter.hash.spans(at, at + SEED) + group.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    dealt = np.lexsort((key[paired], begin))
    begin = begin[dealt]
    alike = np.cumsum(np.concatenate(([False], begin[1:] != begin[:-1]))) if len(begin) else group
    repeated = np.sort(dealt[sorter.repeats(at[dealt], alike)])
    cut = np.flatnonzero((np.diff(inner[repeated]) != 1) | (np.diff(fragment[repeated]) != 0)) + 1
    head, tail = (repeated[np.concatenate(([0], cut))], repeated[np.append(cut, len(repeated)) - 1]) if len(repeated) else (repeated, repeated)
    return pd.DataFrame({"doc_id": rows["doc_id"].to_numpy()[fragment[head]], "start": rows["start"].to_numpy()[fragment[head]] + inner[head], "size": inner[tail] - inner[head] + width})


def repeated_spans(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """``doc_id, start, size`` in bytes of text that starts earlier; spans may overlap."""
    data = docs.select("doc_id", F.col("text").cast("binary").alias("text")).where("doc_id is not null")
    found = data.where(F.octet_length("text") >= width).mapInArrow(_fragments(width), "seed long, body long, doc_id long, place long")
    seed, same = Window.partitionBy("seed"), Window.partitionBy("seed", "body").orderBy("doc_id", "place")
    strings = F.shiftright("place", 1).bitwiseAND(F.lit((1 << 31) - 1))
    judged = found.select("*", (F.min("body").over(seed) != F.max("body").over(seed)).alias("mixed"), F.count("*").over(seed).alias("crowd")).select(
        "seed", "doc_id", "mixed", "crowd", (F.row_number().over(same) > 1).alias("again"), F.shiftright("place", 32).alias("start"), strings.alias("n"), (F.col("place") % 2 == 1).alias("inner")
    )
    open_ = judged.where("again or mixed or inner").checkpoint()
    whole = open_.where("again").select("doc_id", "start", (F.col("n") + width - 1).alias("size"))

    # A seed in very many different texts is dealt string by string, so no task gets them all.
    crowded = F.col("crowd") > CROWDED_SEED
    partly = open_.where("not again").withColumn("from", F.explode(F.when(crowded, F.sequence(F.lit(0), F.col("n") - 1)).otherwise(F.array(F.lit(0).cast("long")))))
    spans = partly.select("doc_id", F.struct("seed", crowded.alias("crowded"), (F.col("start") + F.col("from")).alias("start"), F.when(crowded, 1).otherwise(F.col("n")).alias("n")).alias("span"))
    tasks = max(1, (spans.agg(F.sum(F.col("span.n") + width)).first()[0] or 0) // SORTED_BYTES)
    by_text = spans.groupBy("doc_id").agg(F.collect_list("span").alias("spans"))
    bodies = data.join(by_text, "doc_id").select("doc_id", "text", F.explode("spans").alias("s")).select(
        "doc_id", "s.seed", "s.crowded", "s.start", F.substring("text", (F.col("s.start") + 1).cast("int"), (F.col("s.n") + width - 1).cast("int")).alias("body")
    )
    seeded = bodies.select("doc_id", "start", "body", F.when(F.col("crowded"), F.xxhash64("body")).otherwise(F.col("seed")).alias("seed"))
    parts = seeded.groupBy(F.pmod(F.xxhash64("seed"), F.lit(tasks))).applyInPandas(lambda rows: repeats_within(rows, width), SPANS)
    return whole.union(parts)


def remove_repeated_text(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """What is left of every text: ``doc_id, n_bytes, n_removed, n_spans, kept`` (bytes).

    Texts are UTF-8 bytes and null counts as empty. A string never crosses documents, and
    repeats are judged on the input, not on what is left. ``n_spans`` counts the removed
    stretches. Rows that repeat a doc_id count as copies of one document; a row with a
    null doc_id is kept whole.
    """
    checkpoint_dir(docs.sparkSession)
    spans = repeated_spans(docs, width).groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "size"))).alias("spans"))
    joined = docs.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")).join(spans, "doc_id", "left")

    def cut(batches):
        for batch in batches:
            rows = []
            for doc, text, found in zip(*(c.to_pylist() for c in batch.columns)):
                kept, end, runs, last = [], 0, 0, -1
                for span in found or []:
                    if span["start"] > last:
                        kept.append(text[end : span["start"]])
                        runs += 1
                    last = end = max(end, span["start"] + span["size"])
                kept = b"".join([*kept, text[end:]])
                rows.append((doc, len(text), len(text) - len(kept), runs, kept))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 5, kinds)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return joined.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is repeated text, with a digest of the rest."""
    left = remove_repeated_text(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
