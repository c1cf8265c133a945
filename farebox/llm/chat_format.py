"""Chat formatting: one training example for every assistant reply.

A conversation becomes one string in which every turn reads

    ### role: text</turn>

followed by a line break.  ``\\``, ``#``, ``:`` and ``</`` inside a role and
``\\``, ``#`` and ``</`` inside a text are escaped with a backslash, so neither
mark can occur in what people wrote and every turn can be read back exactly.
Each assistant turn is then expanded into its own example: all turns up to and
including that reply, of which only the reply is trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

HEAD, TAIL = "### ", "</turn>\n"
TRAINED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    """``text`` without any control string; null counts as empty."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    for plain, safe in (("\\", "\\\\"), ("#", "\\#"), ("</", "<\\/")):
        text = F.replace(text, F.lit(plain), F.lit(safe))
    return text


def unescaped(text: Column) -> Column:
    """The text that was escaped: each backslash goes, the character behind it stays."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns(conv_id, turn, role, text)``.

    Returns ``conv_id``, the whole ``formatted`` string, and ``replies``: where
    the text of each assistant turn begins (from 1) and its length, both in
    characters of ``formatted``.  Rows are put in order of turn, nulls first;
    rows with the same turn follow by role and text, and repeated rows all
    stay.  A null role or text counts as empty, and null is a conversation id
    like any other.  Other columns are ignored.
    """
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    head = F.concat(F.lit(HEAD), F.replace(escaped(role), F.lit(":"), F.lit("\\:")), F.lit(": "))
    said = turns.select("conv_id", "turn", role.alias("role"), head.alias("head"), escaped(F.col("text")).alias("body"))
    # Where each turn starts is a running sum, so a long conversation costs no more per turn.
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "body")
    size = F.length("head") + F.length("body") + len(TAIL)
    said = said.withColumn("position", F.row_number().over(order)).withColumn(
        "before", F.coalesce(F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    written = F.struct(
        "position",
        F.concat("head", "body", F.lit(TAIL)).alias("turn"),
        (F.col("role") == TRAINED_ROLE).alias("trained"),
        (F.col("before") + F.length("head") + 1).cast("int").alias("start"),
        F.length("body").alias("length"),
    )
    grouped = said.groupBy("conv_id").agg(F.array_sort(F.collect_list(written)).alias("said"))
    replies = F.filter("said", lambda s: s["trained"])
    return grouped.select(
        "conv_id",
        F.array_join(F.col("said.turn"), "").alias("formatted"),
        F.transform(replies, lambda s: F.struct(s["start"].alias("start"), s["length"].alias("length"))).alias("replies"),
    )


def expand_replies(conversations: DataFrame, keep_unanswered: bool = False) -> DataFrame:
    """One example per assistant turn of what ``format_conversations`` returns.

    ``example`` holds the conversation up to the end of reply number ``reply``
    (from 0); ``loss_start`` (from 1) and ``loss_length`` mark the text of that
    reply in it.  Other columns are kept.  Conversations without a reply have
    no example; with ``keep_unanswered`` they stay as a row of nulls.
    """
    explode = F.posexplode_outer if keep_unanswered else F.posexplode
    examples = conversations.select("*", explode("replies").alias("reply", "_span"))
    start, length = F.col("_span.start"), F.col("_span.length")
    return examples.select(
        *[c for c in conversations.columns if c not in ("formatted", "replies")],
        "reply",
        F.substring("formatted", F.lit(1), start + length + (len(TAIL) - 1)).alias("example"),
        start.alias("loss_start"),
        length.alias("loss_length"),
    )


def read_turns(formatted: Column) -> Column:
    """``array<struct<role, text>>`` read back from a formatted conversation."""
    turns = F.filter(F.split(formatted, TAIL), lambda t: t != "")
    head = r"^### ((?:[^\\:]|\\.)*+): "
    return F.transform(
        turns,
        lambda t: F.struct(
            unescaped(F.regexp_extract(t, r"(?s)" + head, 1)).alias("role"),
            unescaped(F.regexp_replace(t, r"(?s)" + head, "")).alias("text"),
        ),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of every conversation and of its trained text, read back from what was formatted."""
    lines = lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    whole = format_conversations(turns).withColumn("_turns", read_turns(F.col("formatted")))
    whole = whole.select(
        "conv_id",
        F.size("_turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("_turns", lines), ""), 256).alias("turns_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "formatted",
        "replies",
    )
    trained = expand_replies(whole, keep_unanswered=True).withColumn(
        "_text", unescaped(F.substring("example", F.col("loss_start"), F.col("loss_length")))
    )
    # Grouping on what belongs to a conversation needs no further shuffle.
    replies = F.array_sort(F.collect_list(F.struct("reply", F.coalesce("_text", F.lit("")).alias("text"))))
    loss = trained.groupBy("conv_id", "n_turns", "turns_sha256", "formatted_chars").agg(
        F.array_join(replies["text"], "").alias("_loss")
    )
    return loss.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        F.length("_loss").cast("long").alias("loss_chars"),
        F.sha2("_loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
