"""Rebuild conversations from messages that quote what they answer.

Lines that begin with ``>`` are quotes, with one level per mark. A message's own words and
each passage it quotes are normalised and hashed. A message answers the earlier message
whose own words it quotes at the first level. Where several wrote the same words, the one
that itself quoted what stands at the second level is preferred, then the earliest.

A quote that is no one's whole message was trimmed or comes from several messages. Each of
its lines is then looked up in the same way, and the message that most lines lead to is
answered; of several, the latest. Every distinct passage or line is looked up once, so a
phrase that everyone writes or quotes joins each message to one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartpath.llm.tables import one_value
from cartpath.session import checkpoint_dir

MARKS = r"^(?:[ \t]*>)*"


def _normal(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def _texts(level: int) -> Column:
    """The lines at one quote level."""
    return F.transform(F.filter("lines", lambda line: line["level"] == level), lambda line: line["text"])


def _line_hashes(level: int) -> Column:
    """Hashes of the distinct lines with words at one quote level."""
    return F.array_distinct(F.transform(F.filter(F.transform(_texts(level), _normal), lambda text: text != ""), lambda text: F.sha2(text, 256)))


def parse_quotes(messages: DataFrame) -> DataFrame:
    """``messages(message_id, sent, author, text)`` with quotes taken out of ``text``.

    ``own``, ``first`` and ``second`` hash what a message says and quotes at levels one
    and two; a level without words is null. ``own_lines`` and ``first_lines`` hash single lines.
    """
    marks = lambda line: F.regexp_extract(line, MARKS, 0)
    lines = F.transform(
        F.split(F.coalesce("text", F.lit("")), r"\r?\n"),
        lambda line: F.struct(F.length(F.regexp_replace(marks(line), "[^>]", "")).alias("level"), F.regexp_replace(line, MARKS, "").alias("text")),
    )
    said = messages.select("message_id", "sent", "author", one_value("lines", lines))
    passage = lambda level: _normal(F.array_join(_texts(level), " "))
    hashed = lambda level: F.when(passage(level) != "", F.sha2(passage(level), 256))
    own = F.array_join(_texts(0), "\n")
    return said.select(
        "message_id", "sent", "author", F.trim(F.regexp_replace(own, r"^\s+|\s+$", "")).alias("text"), hashed(0).alias("own"), hashed(1).alias("first"), hashed(2).alias("second"),
        _line_hashes(0).alias("own_lines"), _line_hashes(1).alias("first_lines"),
    )


def _earlier_writers(quoting: DataFrame, written: DataFrame) -> DataFrame:
    """``message_id, parent`` by ``unit``, a hash that ``quoting`` quotes and an earlier message wrote."""
    earliest = F.min(F.struct("sent", "message_id"))
    in_context = written.groupBy("unit", "context").agg(earliest.alias("close"))
    anywhere = written.groupBy("unit").agg(earliest.alias("any"))
    found = quoting.join(in_context, ["unit", "context"], "left").join(anywhere, "unit", "left")
    before = lambda name: F.when(F.col(name) < F.struct("sent", "message_id"), F.col(name))
    return found.select("message_id", F.coalesce(before("close"), before("any")).alias("parent")).where("parent is not null")


def link_replies(messages: DataFrame) -> DataFrame:
    """Every message with its conversation, the message it answers and its depth.

    Returns ``conversation_id, depth, message_id, parent_id, sent, author, text``; ordering a
    conversation by ``depth, sent, message_id`` puts every answer behind what it answers.
    Messages that quote nothing known begin a conversation, as do null texts. Rows with a
    null message_id are left out and repeated ids count once.
    """
    checkpoint_dir(messages.sparkSession)
    parsed = parse_quotes(messages.where("message_id is not null").dropDuplicates(["message_id"])).checkpoint()
    context = lambda level: F.coalesce(level, F.lit("")).alias("context")
    written = lambda unit: parsed.where("own is not null").select("message_id", "sent", unit.alias("unit"), context("first"))
    quoting = parsed.where("first is not null")
    whole = _earlier_writers(quoting.select("message_id", "sent", F.col("first").alias("unit"), context("second")), written(F.col("own"))).checkpoint()
    partly = quoting.join(whole, "message_id", "left_anti").select("message_id", "sent", F.explode("first_lines").alias("unit"), context("second"))
    votes = _earlier_writers(partly, written(F.explode("own_lines"))).groupBy("message_id", "parent").count()
    most = votes.groupBy("message_id").agg(F.max(F.struct("count", "parent")).alias("most")).select("message_id", "most.parent")
    parents = whole.unionByName(most).select("message_id", F.col("parent.message_id").alias("parent_id")).checkpoint()

    # Each round doubles how far a message looks up its chain of answers; one that has found the start leaves.
    linked = parsed.select("message_id").join(parents, "message_id", "left")
    paths = linked.select(
        "message_id", F.coalesce("parent_id", "message_id").alias("top"), F.when(F.col("parent_id").isNull(), 0).otherwise(1).cast("long").alias("depth"), F.col("parent_id").isNull().alias("done")
    ).checkpoint()
    climbing, paths = paths.where("not done"), paths.where("done")
    while not climbing.isEmpty():
        above = paths.unionByName(climbing).select(F.col("message_id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"), "done")
        climbed = climbing.drop("done").join(above, "top").select("message_id", F.col("next").alias("top"), (F.col("depth") + F.col("more")).alias("depth"), "done").checkpoint()
        climbing, paths = climbed.where("not done"), paths.unionByName(climbed.where("done"))
    return parsed.join(paths.drop("done"), "message_id").join(parents, "message_id", "left").select(
        F.col("top").alias("conversation_id"), "depth", "message_id", "parent_id", "sent", "author", "text"
    )
