"""Rebuild chats from event logs and write them as training text with a loss mask.

A log row is one event of a conversation: ``conv_id``, ``seq`` (order), ``kind``,
``turn``, ``role``, ``text``. Kinds:

``message``     the turn's text starts as given
``delta``       a streamed part, appended to the turn's text
``edit``        the turn's text is replaced
``regenerate``  the turn starts anew with this text, and all later turns written so far are dropped

Events are partitioned by conversation, sorted by sequence and folded into final
messages. Each message is then rendered as ``<turn ROLE>``, a line end, the text,
``</turn>`` and a line end. Inside roles and texts the characters ``\\``, ``<``
and ``>`` are written ``\\b``, ``\\l`` and ``\\g``, so no text can forge a marker and
the format reads back exactly.

Built-in DataFrame functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ESCAPES = [("\\", "\\b"), ("<", "\\l"), (">", "\\g")]
TURN_PATTERN = r"<turn ([^<>]*)>\n([^<>]*)</turn>\n"


def escape(text: Column) -> Column:
    for plain, written in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescape(text: Column) -> Column:
    for plain, written in reversed(ESCAPES):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def conversation_events(conversations: DataFrame) -> DataFrame:
    """Turn rows (``conv_id``, ``turn``, ``role``, ``text``) as a log of one message event per row.

    Rows are numbered by turn, ties by role and text; repeated turns stay separate messages.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return conversations.select("conv_id", "turn", "role", "text").select(
        "conv_id", F.row_number().over(order).cast("long").alias("seq"), F.lit("message").alias("kind"),
        F.row_number().over(order).cast("long").alias("turn"), "role", "text",
    )


def final_messages(events: DataFrame) -> DataFrame:
    """Fold a log into its final messages: ``conv_id``, ``turn``, ``role``, ``text``.

    A null text or role counts as empty; the role is that of the turn's first
    event that names one, else of its last start. Events with equal ``seq`` are
    taken in order of turn, kind and text.
    """
    rank = F.struct("seq", "turn", "kind", F.coalesce("text", F.lit("")).alias("text"))
    log = events.select("conv_id", "turn", "kind", F.coalesce("role", F.lit("")).alias("role"), rank.alias("rank"))
    later = Window.partitionBy("conv_id").orderBy(F.desc("rank")).rowsBetween(Window.unboundedPreceding, -1)
    cut = F.min(F.when(F.col("kind") == "regenerate", F.col("turn"))).over(later)
    alive = log.withColumn("cut", cut).where("cut is null or cut >= turn")
    turns = alive.groupBy("conv_id", "turn").agg(
        F.max(F.when(F.col("kind") != "delta", F.col("rank"))).alias("start"),
        F.min(F.when(F.col("role") != "", F.struct("rank", "role")))["role"].alias("role"),
        F.sort_array(F.collect_list("rank")).alias("parts"),
    )
    live = F.filter("parts", lambda p: F.col("start").isNull() | (p >= F.col("start")))
    return turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.array_join(F.transform(live, lambda p: p["text"]), "").alias("text"),
    )


def format_conversations(events: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and its ``segments``.

    ``segments`` are the pieces of ``formatted`` in order, each with ``in_loss``:
    true for the texts of ``learn_role``, which a model is to learn to write, and
    false for markers and other texts. A conversation without events has no row;
    other columns are ignored.
    """
    body = F.struct(escape(F.col("text")).alias("text"), (F.col("role") == learn_role).alias("in_loss"))
    plain = lambda text: F.struct(text.alias("text"), F.lit(False).alias("in_loss"))
    pieces = F.array(plain(F.concat(F.lit("<turn "), escape(F.col("role")), F.lit(">\n"))), body,
                     plain(F.lit("</turn>\n")))
    chats = final_messages(events).groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", pieces.alias("pieces")))).alias("turns")
    )
    segments = F.flatten(F.transform("turns", lambda t: t["pieces"]))
    return chats.select("conv_id", segments.alias("segments")).select(
        "conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments"
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted chat: array of (role, text), unescaped."""
    roles = F.regexp_extract_all(formatted, F.lit(TURN_PATTERN), F.lit(1))
    texts = F.regexp_extract_all(formatted, F.lit(TURN_PATTERN), F.lit(2))
    return F.zip_with(roles, texts, lambda r, t: F.struct(unescape(r).alias("role"), unescape(t).alias("text")))


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, in order."""
    return unescape(F.array_join(F.transform(F.filter(segments, lambda s: s["in_loss"]), lambda s: s["text"]), ""))


def format_digests(formatted: DataFrame) -> DataFrame:
    """Check values read back from formatted chats, to compare them with their source.

    ``n_turns``, ``turns_sha256`` (role, line end, text, line end of each turn),
    ``loss_chars`` and ``loss_sha256`` (text under the loss mask), ``formatted_chars``.
    """
    line = lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    return formatted.select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        learned_text(F.col("segments")).alias("learned"),
    ).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", line), ""), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
