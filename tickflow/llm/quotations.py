"""Conversations rebuilt from messages that quote each other.

Replies mark quoted lines with one ``>`` for each level. Every quoted passage is hashed in
a normalised form and joined to the messages that consist of it, first together with what
they quote themselves, then alone. Only a passage that no message matches is looked up by
its single lines. The shallowest level with a known passage tells the message that was
answered; deeper levels serve when that one is missing. Following the answers upwards
gives each message its conversation and its depth. Everything is a Spark expression, so
no text leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.llm.storage import Workspace

MARKS = r"^((?:[ \t]*>)+)"


def quoted_lines(text: Column) -> Column:
    """The text's lines as an array of (level, line), without their quotation marks."""
    level = lambda x: F.length(F.regexp_replace(F.regexp_extract(x, MARKS, 1), "[ \t]", ""))
    return F.transform(F.split(F.coalesce(text, F.lit("")), "\r?\n"), lambda x: F.struct(level(x).alias("level"), F.regexp_replace(x, MARKS + " ?", "").alias("line")))


def plain_lines(lines: Column) -> Column:
    """The lines that hold a word, in lower case with single spaces."""
    plain = lambda line: F.trim(F.regexp_replace(F.lower(line), r"[\s\x{A0}]+", " "))
    return F.filter(F.transform(lines, lambda x: F.struct(x.level.alias("level"), plain(x.line).alias("line"))), lambda x: x.line != "")


def passages(lines: Column) -> Column:
    """Passages of plain lines as an array of (level, own, quoted).

    A passage holds the lines of one level up to the next shallower line, so deeper
    quotations do not cut it, and all that a message says itself is one passage.
    ``quoted`` has the lines one level deeper that stand within it.
    """

    def stretches(level: Column, taken: Column) -> Column:
        # Plain lines hold neither line breaks nor form feeds.
        marked = F.transform(lines, lambda x: F.when(x.level < level, F.lit("\f")).when(x.level == taken, F.concat(x.line, F.lit("\n"))))
        return F.split(F.array_join(marked, ""), "\f")

    pair = lambda level: F.zip_with(stretches(level, level), stretches(level, level + 1), lambda own, quoted: F.struct(level.alias("level"), own.alias("own"), quoted.alias("quoted")))
    return F.filter(F.flatten(F.transform(F.array_distinct(F.transform(lines, lambda x: x.level)), pair)), lambda x: x.own != "")


def passage_keys(own: Column, quoted: Column) -> Column:
    """What a passage is looked up by, as an array of (kind, key, lines), the surest kind first.

    Kind 0 is the passage with what it quotes, kind 1 the passage alone, kind 2 each line.
    Passages are hashed without their line breaks, which quoting may move.
    """
    key = lambda kind, text, n: F.struct(F.lit(kind).alias("kind"), F.md5(text).alias("key"), n.cast("long").alias("lines"))
    joined = lambda text: F.translate(text, "\n", " ")
    single = F.split(F.btrim(own, F.lit("\n")), "\n")
    whole = F.array(key(0, F.concat(joined(own), F.lit("\f"), joined(quoted)), F.size(single)), key(1, joined(own), F.size(single)))
    return F.concat(whole, F.transform(single, lambda x: key(2, x, F.lit(1))))


def link_quotations(messages: DataFrame, id_col: str = "message_id", text_col: str = "text") -> DataFrame:
    """Conversations as ``(conversation_id, depth, message id, parent_id, text)``.

    ``conversation_id`` is the id of the first message, ``depth`` counts the answers
    since then; sorted by both and the id, a conversation reads in the order of replies.
    ``text`` is what the message itself says. Ids must be numbers that grow with time.

    A passage that several messages wrote in answer to the same text belongs to the first
    of them, so does a line, and only earlier messages can be answered. Of several
    candidates at a level, the one with the most quoted lines wins, then the earliest.
    Messages that quote nothing known start their own conversation. Null and empty texts
    say and quote nothing. Messages with a null id are left out, and of repeated ids one
    row stays, that with the smallest text. Other columns are ignored.
    """
    work = Workspace(messages.sparkSession, "quotations")
    source = messages.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    source = source.filter("id is not null").groupBy("id").agg(F.min("text").alias("text"))
    parsed = source.withColumn("lines", quoted_lines(F.col("text")))
    own = F.transform(F.filter("lines", lambda x: x.level == 0), lambda x: x.line)
    parsed = work.keep(parsed.select("id", F.btrim(F.array_join(own, "\n"), F.lit(" \t\r\n")).alias("text"), plain_lines(F.col("lines")).alias("lines")))
    found = parsed.select("id", F.posexplode(passages(F.col("lines"))).alias("passage", "x"))
    keys = found.select("id", "passage", "x.level", F.inline(passage_keys(F.col("x.own"), F.col("x.quoted"))))

    written = keys.filter("level = 0").groupBy("kind", "key").agg(F.min("id").alias("author"))
    quotes = keys.filter("level > 0").join(written, ["kind", "key"]).filter("author < id")
    surest = quotes.withColumn("surest", F.min("kind").over(Window.partitionBy("id", "passage"))).filter("kind = surest")
    votes = surest.groupBy("id", "level", "author").agg(F.sum("lines").alias("n"))
    parents = votes.groupBy("id").agg(F.min(F.struct("level", -F.col("n"), "author")).alias("best")).select("id", F.col("best.author").alias("parent"))

    # Each round doubles the distance that a message looks up; it is done once it sees its first message.
    links = work.keep(parsed.select("id").join(parents, "id", "left").select("id", "parent", F.coalesce("parent", "id").alias("top"), F.col("parent").isNotNull().cast("int").alias("depth"), F.col("parent").isNull().alias("done")))
    done, rising = links.filter("done"), links.filter("not done")
    while not rising.isEmpty():
        above = done.union(rising).select(F.col("id").alias("top"), F.col("top").alias("higher"), F.col("depth").alias("more"), F.col("done").alias("ends"))
        links = work.keep(rising.join(above, "top").select("id", "parent", F.col("higher").alias("top"), (F.col("depth") + F.col("more")).alias("depth"), F.col("ends").alias("done")))
        done, rising = done.union(links.filter("done")), links.filter("not done")
    return done.join(parsed, "id").select(F.col("top").alias("conversation_id"), "depth", F.col("id").alias(id_col), F.col("parent").alias("parent_id"), "text")
