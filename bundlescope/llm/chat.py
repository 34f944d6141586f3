"""Chat training text from event logs, with DataFrame functions only.

A chat service logs events, not finished conversations: a message is opened, its
text arrives in streamed pieces, users edit messages and ask for answers to be
generated again.  ``final_messages`` folds such a log into the messages that
stand at the end, and ``format_conversations`` renders each conversation as one
string with the spans a model should learn from.

Events by kind, all naming their message:

* ``message`` opens it, with its role and first text;
* ``delta`` appends text;
* ``edit`` replaces the text so far;
* ``regenerate`` empties it and drops the messages that followed it until then.

Rendered turns read ``[INST] text [/INST]`` (user), ``[REPLY] text</s>``
(assistant), ``[SYS] text [/SYS]`` (system) and ``[TURN role] text [/TURN]``.  A
backslash breaks up any such mark inside a text, and one more is added to marks
that have some already, so ``read_turns`` gets every text back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MARK = r"(/?(?:s>|INST\]|REPLY\]|SYS\]|TURN))"
_FORMS = {"user": ("[INST] ", " [/INST]"), "assistant": ("[REPLY] ", "</s>"),
          "system": ("[SYS] ", " [/SYS]")}
_OTHER_END = " [/TURN]"
_TURN = (r"(?s)\[INST\] .*? \[/INST\]|\[REPLY\] .*?</s>|\[SYS\] .*? \[/SYS\]"
         r"|\[TURN [^\]]*\] .*? \[/TURN\]")


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _MARK, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _MARK, r"$1$2$3")


def final_messages(events: DataFrame) -> DataFrame:
    """conv_id, message, began (place in the log), role and text of every
    message that stands at the end of the log.

    events: conv_id, seq, message, event, role, text.  Events are taken in order
    of seq; those with equal seq by kind as listed above, then by text.  Null
    texts add nothing, and repeated events count as often as they occur.  Events
    of unknown kind are ignored.  Only the pieces of one message meet in one
    value; other columns are ignored.
    """
    rank = F.array_position(F.array(*map(F.lit, ("message", "edit", "regenerate", "delta"))),
                            F.col("event")).cast("int")
    log = events.where(rank > 0).select(
        "conv_id", "message", "event", "role",
        F.struct(F.coalesce(F.col("seq").cast("bigint"), F.lit(-1)).alias("seq"), rank.alias("rank"),
                 F.coalesce("text", F.lit("")).alias("text")).alias("at"))
    pieces = F.sort_array(F.collect_list("at"))
    folded = log.groupBy("conv_id", "message").agg(
        F.min("at.seq").alias("began"), F.min_by("role", "at").alias("role"),
        F.max(F.when(F.col("event") == "regenerate", F.col("at.seq"))).alias("redone"),
        F.max(F.when(F.col("event") != "delta", F.struct("at.seq", "at.rank"))).alias("reset"),
        pieces.alias("pieces"))
    standing = F.filter("pieces", lambda p: F.col("reset").isNull() | (
        F.struct(p["seq"].alias("seq"), p["rank"].alias("rank")) >= F.col("reset")))
    text = F.array_join(F.transform(standing, lambda p: F.when(
        p["rank"] == 3, F.lit("")).otherwise(p["text"])), "")
    earlier = Window.partitionBy("conv_id").orderBy("began", "message") \
        .rowsBetween(Window.unboundedPreceding, -1)
    return folded.withColumn("cut", F.max("redone").over(earlier)) \
        .where(F.col("cut").isNull() | (F.col("cut") < F.col("began"))) \
        .select("conv_id", "message", "began", "role", text.alias("text"))


def format_conversations(messages: DataFrame) -> DataFrame:
    """conv_id, formatted and loss_spans (start and end code points, from 0, of
    every assistant text in formatted) for each conversation.

    messages: conv_id, message, began, role, text, as final_messages gives them.
    A null role is written as an empty one.
    """
    role = F.coalesce("role", F.lit(""))
    opening = F.concat(F.lit("[TURN "), F.url_encode(role), F.lit("] "))
    closing = F.lit(_OTHER_END)
    for name, (before, after) in _FORMS.items():
        opening = F.when(role == name, before).otherwise(opening)
        closing = F.when(role == name, after).otherwise(closing)
    order = Window.partitionBy("conv_id").orderBy("began", "message")
    turns = messages.select("conv_id", "message", "began", (role == "assistant").alias("learn"),
                            opening.alias("opening"), escape(F.col("text")).alias("text"),
                            closing.alias("closing")) \
        .withColumn("length", F.length("opening") + F.length("text") + F.length("closing")) \
        .withColumn("start", F.sum("length").over(order) - F.length("text") - F.length("closing"))
    own = F.struct("began", "message", F.concat("opening", "text", "closing").alias("turn"),
                   "learn", "start", (F.col("start") + F.length("text")).alias("end"))
    return turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(own)).alias("turns")).select(
        "conv_id", F.array_join("turns.turn", "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["learn"]), lambda t: F.struct(
            t["start"].alias("start"), t["end"].alias("end"))).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The role and text of every turn of a rendered conversation."""
    def read(turn: Column) -> Column:
        head = F.instr(turn, "] ") + 1
        role, tail = F.url_decode(F.substring(turn, F.lit(7), head - 8)), F.lit(len(_OTHER_END))
        for name, (before, after) in _FORMS.items():
            role = F.when(F.startswith(turn, F.lit(before)), name).otherwise(role)
            tail = F.when(F.startswith(turn, F.lit(before)), len(after)).otherwise(tail)
        text = F.substring(turn, head + 1, F.length(turn) - head - tail)
        return F.struct(role.alias("role"), unescape(text).alias("text"))

    return F.transform(F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(0)), read)


def digest(conversations: DataFrame) -> DataFrame:
    """Check sums of rendered conversations, all read back from the rendered
    text: conv_id, n_turns, turns_sha256 (role and text of every turn, each
    followed by a line feed), loss_chars and loss_sha256 (the text under the
    loss spans, unescaped) and formatted_chars."""
    turns, loss = F.col("turns"), F.col("loss")
    lines = F.array_join(F.transform(turns, lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    spans = F.array_join(F.transform("loss_spans", lambda s: unescape(F.substring(
        F.col("formatted"), s["start"].cast("int") + 1, (s["end"] - s["start"]).cast("int")))), "")
    return conversations.withColumn("turns", read_turns(F.col("formatted"))) \
        .withColumn("loss", spans).select(
            "conv_id", F.size(turns).cast("bigint").alias("n_turns"),
            F.sha2(lines, 256).alias("turns_sha256"), F.length(loss).cast("bigint").alias("loss_chars"),
            F.sha2(loss, 256).alias("loss_sha256"),
            F.length("formatted").cast("bigint").alias("formatted_chars"))
