"""Find benchmark passages in documents, with DataFrame functions only.

An item's windows are its runs of ``window`` consecutive words (one shorter window
for a shorter item). A window occurs in a document only where all its words do, so
its prefix in an order by rarity is one word: its rarest in the corpus. Documents
meet windows on that word alone. The word's place in the window and the document's
length bound where the window could lie, and there its words are compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartpath.llm.tables import one_value, read_table

WINDOW = 13
BROADCAST_WINDOWS = 500_000
BROADCAST_WORDS = 2_000_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """ASCII letters (lower-cased), digits and all other non-ASCII characters form words."""
    parts = F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.filter(parts, lambda w: w != "")


def _corpus_counts(words: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Occurrences over all documents of each vocabulary word that occurs at all."""
    if vocabulary.count() <= BROADCAST_WORDS:
        return words.join(F.broadcast(vocabulary), "word", "left_semi").groupBy("word").count()
    return words.groupBy("word").count().join(vocabulary, "word", "left_semi")


def anchored_windows(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows whose words all occur in the corpus, keyed by their rarest word.

    Columns: ``anchor``, its ``place`` in the window, the window's ``words`` and ``size``,
    and the ``items`` that hold it.
    """
    items = benchmark.select("item_id", one_value("all", words_of(F.col("text")))).where(F.size("all") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - window + 1, F.lit(1)))
    windows = items.select("item_id", "all", F.explode(starts).alias("at")).select("item_id", F.slice("all", F.col("at"), window).alias("words"))
    windows = windows.groupBy("words").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    placed = windows.select("words", "items", F.posexplode("words").alias("place", "word"))
    corpus = docs.select(F.explode(words_of(F.col("text"))).alias("word"))
    counts = _corpus_counts(corpus, items.select(F.explode("all").alias("word")).distinct())
    rarest = F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "word", "place")).alias("rarest")
    return (
        placed.join(counts, "word", "left").groupBy("words").agg(rarest, F.first("items").alias("items")).where("rarest.count > 0")
        .select(F.col("rarest.word").alias("anchor"), F.col("rarest.place").alias("place"), F.col("words").alias("window"), F.size("words").alias("size"), "items")
    )


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, min_hit_percent: int = 5) -> DataFrame:
    """Per row of ``docs``: its words, the words inside benchmark windows and the items found.

    Returns ``doc_id, n_words, n_hit, items`` (sorted ids as text) and ``contaminated``: some
    word is hit, and at least ``min_hit_percent`` of the words are. Null texts have no
    words. Repeated rows are judged one by one. An empty benchmark hits nothing. Windows
    are broadcast in blocks of at most ``BROADCAST_WINDOWS``; a larger benchmark takes
    one pass over the documents per block.
    """
    windows = anchored_windows(docs, benchmark, window).checkpoint()
    blocks = max(1, -(-windows.count() // BROADCAST_WINDOWS))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", one_value("words", words_of(F.col("text"))))
    # The null word at the end carries every document's length through the join.
    spread = rows.select("row", "doc_id", "words", F.posexplode(F.concat("words", F.array(F.lit(None).cast("string")))).alias("at", "word"))
    start = F.col("at") - F.col("place")
    fits = (F.col("word") == F.col("anchor")) & (start >= 0) & (start + F.col("size") <= F.size("words"))
    same = F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("size")) == F.col("window")
    found = None
    for block in range(blocks):
        part = windows if blocks == 1 else windows.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block)
        hits = spread.join(F.broadcast(part), fits & same, "left").where("word is null or anchor is not null").select(
            "row", "doc_id", F.when(F.col("word").isNull(), F.col("at")).alias("n_words"),
            F.when(F.col("anchor").isNotNull(), F.struct(start.alias("first"), (start + F.col("size") - 1).alias("last"), "items")).alias("hit"),
        )
        found = hits if found is None else found.union(hits)
    by_row = found.groupBy("row", "doc_id").agg(F.max("n_words").cast("long").alias("n_words"), F.collect_set("hit").alias("hits"))
    places = F.array_distinct(F.flatten(F.transform("hits", lambda h: F.sequence(h["first"], h["last"]))))
    counted = by_row.select(
        "doc_id", "n_words", F.size(places).cast("long").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.transform("hits", lambda h: h["items"])))).alias("items")
    )
    return counted.withColumn("contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= min_hit_percent * F.col("n_words")))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold benchmark passages, with a digest of the items found."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )


def without_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that are not contaminated by the folder's benchmark."""
    found = contamination(docs, read_table(spark, folder, "benchmark"))
    return docs.join(found.where("contaminated").select("doc_id").distinct(), "doc_id", "left_anti")
