"""Rebuild conversations from messages that quote each other.

Each line of a message has a quote level, the number of ``>`` before it. Text at
level n was written by the message n replies earlier. Its passages are hashed
with line breaks and blanks normalised, so wrapping does not matter, and looked
up among the unquoted passages of the same thread. The nearest message found is
the one replied to. Replies then follow their parents, without quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytrack.llm.stored import stored

QUOTE = r"^(?:[ \t]*>)+"
ATTRIBUTION = r"(?i)^on .{1,200} wrote:$"


def quote_level(line: Column) -> Column:
    """Number of quote marks at the start of a line."""
    return F.length(F.regexp_replace(F.regexp_extract(line, QUOTE, 0), "[^>]", ""))


def own_text(text: Column) -> Column:
    """A message without quoted lines and the lines that introduce them."""
    own = F.filter(F.split(text, "\n"), lambda x: ~x.rlike(QUOTE) & ~F.trim(x).rlike(ATTRIBUTION))
    return F.trim(F.array_join(own, "\n"))


def passages(messages: DataFrame) -> DataFrame:
    """``thread_id, message_id, sent, level, hash, size`` of the passages of each message.

    At every quote level these are the whole text, its paragraphs and its lines,
    as a reply may quote a part.
    """
    lines = F.transform(F.split("text", "\n"), lambda x: F.struct(
        quote_level(x).alias("level"), F.trim(F.regexp_replace(x, QUOTE, "")).alias("words")))
    levels = (messages.select("thread_id", "message_id", "sent", lines.alias("lines"))
              .select("*", F.explode(F.array_distinct("lines.level")).alias("level")))
    # Lines of other levels become blank, and so end a paragraph.
    text = F.array_join(F.transform("lines", lambda x: F.when(
        (x["level"] == F.col("level")) & ~x["words"].rlike(ATTRIBUTION), x["words"]).otherwise("")), "\n")
    parts = F.concat(F.array("own"), F.split("own", r"\n\s*\n"), F.split("own", "\n"))
    plain = F.array_distinct(F.transform(parts, lambda x: F.lower(F.trim(F.regexp_replace(x, r"\s+", " ")))))
    return (levels.select("thread_id", "message_id", "sent", "level", text.alias("own"))
            .select("thread_id", "message_id", "sent", "level", F.explode(plain).alias("words")).where("words != ''")
            .select("thread_id", "message_id", "sent", "level", F.xxhash64("words").alias("hash"), F.length("words").alias("size")))


def quoted_links(messages: DataFrame) -> DataFrame:
    """``message_id, parent_id`` of messages that quote an earlier one of their thread.

    A passage that several messages wrote belongs to the latest before the
    quotation. Of the messages quoted at the lowest level, the one with the
    longest quoted passage is the parent, and of several the latest.
    """
    writes = F.col("level") == 0
    # At the same time quotations come first, so they see earlier messages only.
    before = Window.partitionBy("thread_id", "hash").orderBy("sent", writes, "message_id")
    writer = F.last(F.when(writes, F.struct("sent", "message_id")), ignorenulls=True).over(before)
    found = passages(messages).withColumn("by", writer).where(~writes & F.col("by").isNotNull())
    return (found.groupBy("message_id").agg(F.max(F.struct(-F.col("level"), "size", "by"))["by"]["message_id"].alias("parent_id")))


def link_conversations(messages: DataFrame) -> DataFrame:
    """Messages in reply order: ``root_id, depth, sent, message_id, parent_id, role, turn``.

    ``messages(thread_id, message_id, sent, role, text)``. Sorted by root, depth
    and time, every reply comes after its parent. ``turn`` is the chat form of a
    message: its role on one line, then its own text. A message that quotes
    nothing known starts a conversation; a NULL text is empty. Repeated ids
    share one parent, which must have been sent first before they were, so
    replies never form a loop. A message without an id answers nothing and is
    its own conversation, with a NULL root.
    """
    messages = messages.withColumn("text", F.coalesce("text", F.lit("")))
    first = messages.where(F.col("message_id").isNotNull()).groupBy("message_id").agg(F.min("sent").alias("first"))
    links = (quoted_links(messages).join(first, "message_id")
             .join(first.toDF("parent_id", "parent_first"), "parent_id").where("parent_first < first")
             .select("message_id", "parent_id"))
    steps = stored(first.select("message_id").join(links, "message_id", "left")
                   .select("message_id", "parent_id", F.coalesce("parent_id", "message_id").alias("up"),
                           F.when(F.col("parent_id").isNull(), 0).otherwise(1).cast("bigint").alias("depth")), "replies")
    # Each round doubles the distance that every message looks up.
    while True:
        above = steps.select(F.col("message_id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"))
        farther = stored(steps.join(above, "up").select("message_id", "parent_id", F.col("next").alias("up"),
                                                        (F.col("depth") + F.col("more")).alias("depth"), "more"), "replies")
        steps = farther.drop("more")
        if farther.where("more > 0").isEmpty():
            break
    turn = F.concat(F.lit("<|"), F.coalesce("role", F.lit("user")), F.lit("|>\n"), own_text(F.col("text")))
    return (messages.join(steps, "message_id", "left")
            .select(F.col("up").alias("root_id"), F.coalesce("depth", F.lit(0)).alias("depth"), "sent", "message_id", "parent_id", "role", turn.alias("turn")))
