"""Remove passages of whole lines that other documents already hold.

Two kinds of passages are looked up in the corpus:

- From every line on, and up to every line, the shortest run of lines with
  ``PASSAGE_WORDS`` or more words. A repeated passage of that many words is made up of
  such runs wherever it stands, so it is found whole.
- Chunks of two lines or more, which also find passages of fewer words. A text is cut
  where a rolling hash over the last two line hashes is smaller than its neighbours, so a
  passage moved to other line numbers is cut in the same places.

A passage that occurs more than once stays where it comes first (smallest doc_id, then
position). The lines of every other copy are compared with the lines of that first one
byte by byte and removed if equal. Repeats are judged on the input, not on what is left.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartpath.llm.hashing import PrefixHash, mix, text_blocks
from cartpath.llm.tables import read_table
from cartpath.session import checkpoint_dir

PASSAGE_WORDS = 50
CHUNKS = "doc_id long, start int, size int, h1 long, h2 long"


def _chunks(batches):
    """Passages that may be removed: byte start, bytes without the last newline, and two hashes."""
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for first, data, starts in text_blocks(batch.column(1).to_pylist()):
            ends = np.flatnonzero(data == 10)
            begins = np.concatenate(([0], ends[:-1] + 1))
            space = np.isin(data, np.array([32, *range(9, 14)], dtype=np.uint8))
            word_starts = np.concatenate(([0], np.cumsum(~space & np.concatenate(([True], space[:-1])))))
            words = word_starts[ends] - word_starts[begins]
            one, two = PrefixHash(data), PrefixHash(data, second=True)
            lines = one.spans(begins, ends)
            new_text = np.isin(begins, starts)
            rolled = mix(lines + np.where(new_text, np.uint64(0), np.roll(lines, 1)) * np.uint64(3))
            long = words >= PASSAGE_WORDS
            after = np.where(np.roll(new_text, -1), np.uint64(2**64 - 1), np.roll(rolled, -1))
            cut = new_text | long | np.roll(long, 1) | (rolled < np.roll(rolled, 1)) & (rolled <= after)
            head = np.flatnonzero(cut)
            tail = np.append(head[1:], len(begins)) - 1
            full = np.concatenate(([0], np.cumsum(words > 0)))
            keep = full[tail + 1] - full[head] >= 2
            line, total = np.arange(len(begins)), np.concatenate(([0], np.cumsum(words)))
            until = np.searchsorted(total, total[:-1] + PASSAGE_WORDS) - 1
            since = np.searchsorted(total, total[1:] - PASSAGE_WORDS, "right") - 1
            head, tail = np.concatenate((head[keep], line, since)), np.concatenate((tail[keep], until, line))
            of = np.append(np.cumsum(new_text), -1)
            inside = (head >= 0) & (of[head] == of[tail])
            head, tail = np.divmod(np.unique(head[inside] * len(line) + tail[inside]), len(line))
            a, b = begins[head], ends[tail]
            text = np.searchsorted(starts, a, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[first + text], pa.int64()), pa.array(a - starts[text], pa.int32()), pa.array(b - a, pa.int32()), pa.array(one.spans(a, b).view(np.int64)), pa.array(two.spans(a, b).view(np.int64))],
                ["doc_id", "start", "size", "h1", "h2"],
            )


def _marked_lines(batches):
    """Lines of each text inside its marks, with the place of the line they repeat.

    A mark without a source covers lines that others repeat; their place is their own.
    """
    for batch in batches:
        rows = []
        for doc, text, marks in zip(*(c.to_pylist() for c in batch.columns)):
            marks.sort(key=lambda m: m["start"])
            copied = kept = 0
            for m in marks:
                copy = m["source"] is not None
                at, end = max(m["start"], copied if copy else kept), min(m["start"] + m["size"], len(text))
                while at <= end:
                    stop = text.find(b"\n", at)
                    stop = len(text) if stop < 0 else stop
                    rows.append((doc, at, copy, m["source"] if copy else doc, m["source_start"] + at - m["start"], text[at:stop]))
                    at = stop + 1
                copied, kept = (max(at, copied), kept) if copy else (copied, max(at, kept))
        kinds = [pa.int64(), pa.int32(), pa.bool_(), pa.int64(), pa.int32(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 6, kinds)], ["doc_id", "start", "copy", "source", "source_start", "line"])


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, start, size`` of every line in a later copy of a passage, in bytes of the text."""
    key = ["h1", "h2", "size"]
    data = docs.select("doc_id", F.col("text").cast("binary").alias("text")).where("doc_id is not null and text is not null")
    chunks = data.mapInArrow(_chunks, CHUNKS)
    again = chunks.groupBy(*key).agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "start")).alias("first")).where("n > 1").drop("n")
    copies = chunks.join(again, key).where(F.struct("doc_id", "start") != F.col("first")).select(
        "doc_id", "start", "size", F.col("first.doc_id").alias("source"), F.col("first.start").alias("source_start")
    ).checkpoint()
    begin, end = F.min("source_start"), F.max(F.col("source_start") + F.col("size"))
    sources = copies.groupBy(F.col("source").alias("doc_id")).agg(begin.alias("start"), (end - begin).alias("size"), F.lit(None).cast("long").alias("source"), begin.alias("source_start"))
    by_text = copies.unionByName(sources).groupBy("doc_id").agg(F.collect_set(F.struct("start", "size", "source", "source_start")).alias("marks"))
    lines = data.join(by_text, "doc_id").select("doc_id", "text", "marks").mapInArrow(_marked_lines, "doc_id long, start int, copy boolean, source long, source_start int, line binary")
    originals = lines.where("not copy").select("source", "source_start", "line")
    return lines.where("copy").join(originals, ["source", "source_start", "line"], "left_semi").select("doc_id", "start", F.octet_length("line").alias("size"))


def drop_repeated_chunks(docs: DataFrame) -> DataFrame:
    """``docs`` with later copies of passages cut out of ``text``, plus ``n_removed`` bytes.

    All columns and rows stay. Null texts and rows with a null doc_id are left as they are.
    Rows that repeat a doc_id count as one document. An ``n_removed`` that ``docs`` already
    has is replaced.
    """
    checkpoint_dir(docs.sparkSession)
    cuts = repeated_lines(docs).groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("start", "size"))).alias("__cuts"))
    data = F.col("text").cast("binary")
    ends = F.concat(F.array(F.lit(0)), F.transform("__cuts", lambda c: c["start"] + c["size"] + 1))
    begins = F.concat(F.transform("__cuts", lambda c: c["start"]), F.array(F.octet_length("text") + 1))
    kept = F.zip_with(ends, begins, lambda a, b: F.substring(data, a + 1, F.greatest(b - a, F.lit(0))).cast("string"))
    text = F.when(F.col("__cuts").isNull(), F.col("text")).otherwise(F.regexp_replace(F.array_join(kept, ""), r"\n\z", ""))
    joined = docs.join(cuts, "doc_id", "left").withColumn("__left", text)
    removed = F.coalesce(F.octet_length("text") - F.octet_length("__left"), F.lit(0)).cast("long")
    return joined.withColumn("n_removed", removed).withColumn("text", F.col("__left")).select(*[c for c in docs.columns if c != "n_removed"], "n_removed")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without passages that an earlier document holds."""
    docs = read_table(spark, folder, "documents")
    return drop_repeated_chunks(docs.select("doc_id", "text")).withColumn("n_chars", F.length("text").cast("long"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without repeated passages; those that held nothing else are gone."""
    left = drop_repeated_chunks(docs).where("n_removed = 0 or text rlike '\\\\S'")
    return left.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(*docs.columns)
