"""Chats as training text with turn marks, attachment placeholders and a loss mask.

A message holds typed parts: text, image, audio or document.  Each kind has its
own way into the turn's text: text is escaped, an attachment becomes a
placeholder.  The nth placeholder of a chat belongs to the nth entry of its
`attachments`, which tells the reference and how many tokens it expands to.

Every control string starts with `<|`.  Inside texts every `<` gets a backslash behind it, so no text can end
its turn or start another, not even one that is split over several parts.  Taking the backslashes away
restores it exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
#: Tokens that one unit of an attachment expands to: an image tile, a second of
#: audio, a page of a document.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 512}
PARTS_TYPE = "array<struct<kind:string,text:string,ref:string,units:int>>"
_ATTACHMENTS_TYPE = "array<struct<kind:string,ref:string,tokens:bigint>>"


def escape(text: Column) -> Column:
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<"), F.lit("<\\"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<\\"), F.lit("<"))


def _role_mark(role: Column) -> Column:
    """A role on one line without `<`; `_role_of` takes it back."""
    mark = F.coalesce(role, F.lit(""))
    for plain, coded in (("%", "%25"), ("\n", "%0A"), ("<", "%3C")):
        mark = F.replace(mark, F.lit(plain), F.lit(coded))
    return mark


def _role_of(mark: Column) -> Column:
    for plain, coded in (("<", "%3C"), ("\n", "%0A"), ("%", "%25")):
        mark = F.replace(mark, F.lit(coded), F.lit(plain))
    return mark


def text_parts(text: Column) -> Column:
    """A plain text as a message of one part."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"),
                            F.lit(None).cast("string").alias("ref"),
                            F.lit(None).cast("int").alias("units"))).cast(PARTS_TYPE)


def _visit(part: Column) -> Column:
    """A part as turn text; parts of unknown kind keep their text."""
    return (F.when(part["kind"].isin(*TOKENS_PER_UNIT), F.concat(F.lit("<|"), part["kind"], F.lit("|>")))
            .otherwise(escape(part["text"])))


def _attachment(part: Column) -> Column:
    each = F.create_map(*[F.lit(x) for kind in TOKENS_PER_UNIT.items() for x in kind])
    return F.struct(part["kind"].alias("kind"), part["ref"].alias("ref"),
                    (each[part["kind"]] * F.greatest(part["units"], F.lit(1))).cast("bigint").alias("tokens"))


def format_chats(messages: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per conversation from messages with conv_id, turn, role and `parts`.

    `segments` is the formatted chat in order, each piece with `loss`, true for
    what the role `learn_from` says.  `attachments` lists the placeholders in order.
    Messages are ordered by turn, then role and text; a null turn comes first, a
    null role or text is empty, and repeated rows stay repeated turns.  Messages
    with a null conv_id form one conversation.
    """
    parts = F.coalesce("parts", F.array().cast(PARTS_TYPE))
    turns = messages.select(
        "conv_id", "turn", _role_mark(F.col("role")).alias("role"),
        F.array_join(F.transform(parts, _visit), "").alias("content"),
        F.transform(F.filter(parts, lambda p: p["kind"].isin(*TOKENS_PER_UNIT)), _attachment)
        .cast(_ATTACHMENTS_TYPE).alias("attachments"))
    chats = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "content", "attachments"))).alias("_turns"))

    def piece(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def marked(t: Column) -> Column:
        return F.array(piece(F.concat(F.lit(TURN_START), t["role"], F.lit("\n")), F.lit(False)),
                       piece(t["content"], t["role"] == learn_from),
                       piece(F.lit(TURN_END), F.lit(False)))

    return chats.select("conv_id", F.flatten(F.transform("_turns", marked)).alias("segments"),
                        F.flatten(F.transform("_turns", lambda t: t["attachments"])).alias("attachments"))


def chat_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(text: Column) -> Column:
    """The turns of a formatted chat as array<struct<role, text>>, unescaped."""
    pieces = F.split(text, r"<\|im_start\|>")
    bodies = F.slice(pieces, F.lit(2), F.size(pieces) - 1)

    def turn(body: Column) -> Column:
        at = F.instr(body, "\n")
        said = F.substring(body, at + 1, F.length(body) - at - len(TURN_END))
        return F.struct(_role_of(F.substring_index(body, "\n", 1)).alias("role"), unescape(said).alias("text"))

    return F.transform(bodies, turn)


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format plain conversations and read turns and loss text back out of the result.

    Returns conv_id, n_turns, turns_sha256, loss_chars, loss_sha256 and
    formatted_chars, so that a training set can be compared with its source.
    """
    messages = conversations.select("conv_id", "turn", "role", text_parts(F.col("text")).alias("parts"))
    chats = format_chats(messages).select("conv_id", "segments", chat_text(F.col("segments")).alias("text"))
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    read = chats.select("conv_id", F.length("text").cast("bigint").alias("formatted_chars"),
                        read_turns(F.col("text")).alias("turns"), F.array_join(learned, "").alias("loss"))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"),
                       F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
                       F.length("loss").cast("bigint").alias("loss_chars"),
                       F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
