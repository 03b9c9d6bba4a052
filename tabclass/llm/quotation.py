"""Quotation linking: rebuild conversations from messages that quote each other.

Lines that start with ``>`` marks are quotes; the number of marks is their
level.  Lines of one level in a row are a passage.  Passages are hashed, alone
and together with a neighbour one level deeper, which tells common texts such
as thanks apart by what they reply to.  A quoted passage is linked to the
latest earlier message that wrote it as its own text; single lines are only
used where no passage links.  The message that accounts for most of the quoted
text, at the lowest level that links at all, is the one replied to.  Following
these links to their start gives the conversation and the number
of replies before each message, so that ordering by both puts
a conversation in reply order.  The returned texts hold no quotes.

Null and empty texts stay as
messages without quotes.  Rows that repeat an id count once, with the
smallest text.  Everything is expressed with DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabclass.sources.workspace import materialize

QUOTE = r"^((?:>[ \t]?)+)"
ATTRIBUTION = r"^.{0,200} wrote:\s*$"
LINE, PASSAGE, PASSAGES = range(3)


def _level(line: Column) -> Column:
    return F.length(F.regexp_replace(F.regexp_extract(line, QUOTE, 1), "[^>]", ""))


def _passage(line: Column) -> Column:
    """A line without quote marks, capitals or extra blanks."""
    return F.trim(F.regexp_replace(F.lower(F.regexp_replace(line, QUOTE, "")), r"\s+", " "))


def _unit(kind: int, level: Column, text: Column, size: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), level.alias("level"), F.md5(text).alias("hash"), size.alias("size"))


def _passage_of(start: Column, k: Column) -> Column:
    """The lines from ``start`` to the next passage."""
    end = F.coalesce(F.get("starts", k + 1), F.size("body"))
    text = F.array_join(F.transform(F.slice("body", start + 1, end - start), lambda x: x["passage"]), "\n")
    return _unit(PASSAGE, F.get("body", start)["level"], text, F.length(text))


def _with_next(passage: Column, k: Column) -> Column:
    """A passage and the next one, if their levels differ by one."""
    after = F.get("runs", k + 1)
    step = after["level"] - passage["level"]
    both = F.concat_ws(" ", passage["hash"], after["hash"], step.cast("string"))
    return F.when(F.abs(step) == 1, _unit(PASSAGES, F.least(passage["level"], after["level"]), both, passage["size"] + after["size"]))


def parse_quotes(messages: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, block, text, n_quoted_lines, units): the text without quotes, and what is written or quoted.

    ``units`` has (kind, level, hash, size) of each line, passage, and pair of
    passages.  ``block`` grows with the id and holds a bounded share of them.
    """
    lines = F.split(F.coalesce("text", F.lit("")), "\r?\n")
    own = F.filter("lines", lambda x: (_level(x) == 0) & ~x.rlike(ATTRIBUTION))
    parsed = F.transform("lines", lambda x: F.struct(_level(x).alias("level"), _passage(x).alias("passage")))
    begins = F.filter(
        F.transform("body", lambda x, i: i), lambda i: (i == 0) | (F.get("body", i)["level"] != F.get("body", F.greatest(i - 1, F.lit(0)))["level"])
    )
    single = F.transform("parsed", lambda x: _unit(LINE, x["level"], x["passage"], F.length(x["passage"])))
    return (
        messages.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .repartitionByRange("id")
        .groupBy("id")
        .agg(F.min("text").alias("text"))
        .select("id", F.spark_partition_id().alias("block"), lines.alias("lines"))
        .select("id", "block", F.regexp_replace(F.array_join(own, "\n"), r"^\s+|\s+$", "").alias("text"), F.filter(parsed, lambda x: x["passage"] != "").alias("parsed"))
        .select("*", F.filter("parsed", lambda x: ~x["passage"].rlike(ATTRIBUTION)).alias("body"))
        .select("*", begins.alias("starts"))
        .select("*", F.transform("starts", _passage_of).alias("runs"))
        .select(
            "id",
            "block",
            "text",
            F.size(F.filter("parsed", lambda x: x["level"] > 0)).alias("n_quoted_lines"),
            F.concat(single, "runs", F.array_compact(F.transform("runs", _with_next))).alias("units"),
        )
    )


def link_replies(parsed: DataFrame) -> DataFrame:
    """(id, parent): the message each one replies to, for those whose quotes link to an earlier message.

    The latest earlier writer is looked up within the block of ids, and else
    among the last writers of the blocks before, so that a text found in very
    many messages is spread over many tasks.
    """
    units = parsed.select("id", "block", F.inline("units")).groupBy("id", "block", "kind", "level", "hash").agg(F.sum("size").alias("size"))
    writer = F.when(F.col("level") == 0, F.col("id"))
    earlier_blocks = Window.partitionBy("hash").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    last = units.groupBy("hash", "block").agg(F.max(writer).alias("last"), F.max("level").alias("deepest"))
    before = last.withColumn("before", F.max("last").over(earlier_blocks)).where("deepest > 0").select("hash", "block", "before")
    # A message's quotes come before its own text, which they can't be taken from.
    in_block = Window.partitionBy("hash", "block").orderBy("id", F.col("level") == 0).rowsBetween(Window.unboundedPreceding, 0)
    quotes = units.withColumn("within", F.max(writer).over(in_block)).where("level > 0")
    return (
        quotes.join(before, ["hash", "block"])
        .withColumn("writer", F.coalesce("within", "before"))
        .where("writer IS NOT NULL")
        .groupBy("id", "kind", "level", "writer")
        .agg(F.sum("size").alias("size"))
        .groupBy("id")
        .agg(F.max_by("writer", F.struct(F.col("kind") > LINE, -F.col("level"), "kind", "size", "writer")).alias("parent"))
    )


def follow_to_start(links: DataFrame) -> DataFrame:
    """(id, start, depth): the first message behind each link and the number of replies to it.

    Each pass joins the links to themselves and so doubles the steps taken.
    A reply is always later than what it quotes, so the links have no loops.
    """
    paths = materialize(links.select("id", F.col("parent").alias("start"), F.lit(1).alias("depth")))
    while True:
        ahead = paths.select(F.col("id").alias("start"), F.col("start").alias("next"), F.col("depth").alias("more"))
        joined = paths.join(ahead, "start", "left")
        if joined.where(F.col("next").isNotNull()).isEmpty():
            return paths
        paths = materialize(
            joined.select("id", F.coalesce("next", "start").alias("start"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"))
        )


def rebuild_conversations(messages: DataFrame, id_col: str = "message_id", text_col: str = "text") -> DataFrame:
    """One row for each message: its conversation, its place in reply order, and its text without quotes.

    Ids must grow in sending order.  ``conversation_id`` is the id of the
    first message; order by it, ``depth`` and the id to read a conversation.
    """
    parsed = materialize(parse_quotes(messages, id_col, text_col))
    links = materialize(link_replies(parsed))
    return (
        parsed.select("id", "text", "n_quoted_lines")
        .join(links, "id", "left")
        .join(follow_to_start(links), "id", "left")
        .select(
            F.col("id").alias(id_col),
            F.coalesce("start", "id").alias("conversation_id"),
            F.coalesce("depth", F.lit(0)).alias("depth"),
            F.col("parent").alias("parent_id"),
            "n_quoted_lines",
            "text",
        )
    )
