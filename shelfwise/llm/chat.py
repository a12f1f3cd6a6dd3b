"""Chat conversations as training text, with attachments and a loss mask.

A turn is a list of typed parts. One visit of the list turns text into escaped
text, and each image, audio clip or document into a placeholder. Attachments
are recorded in the order of their placeholders, with the number of tokens
each placeholder expands to. Everything is built from Spark's own functions.

A turn is written as

    <|im_start|>role
    text<|im_end|>

Control strings start with `<|`. In texts a backslash is put after the `<` of
`<|`, `<\\|`, `<\\\\|` and so on, and taken out again on reading, so no text can
forge a control string and every text comes back as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
PARTS = "array<struct<type:string,text:string,uri:string,size:long>>"
#: Tokens per unit of `size`: image pixels (28 x 28 patches), audio milliseconds, document pages.
TOKENS_PER_UNIT = {"image": 1 / 784, "audio": 1 / 40, "document": 512.0}


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _escape_role(role: Column) -> Column:
    """A role on one line: the first line break ends it."""
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def _unescape_role(role: Column) -> Column:
    pieces = F.split(unescape(role), r"\\\\")
    return F.array_join(F.transform(pieces, lambda p: F.replace(p, F.lit("\\n"), F.lit("\n"))), "\\")


def text_part(text: Column) -> Column:
    """A turn that is text alone, as a list of parts."""
    none = F.lit(None)
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), none.cast("string").alias("uri"),
                            none.cast("long").alias("size"))).cast(PARTS)


def _visit(part: Column) -> Column:
    """What a part adds to the text."""
    return F.when(part["type"].isin(*TOKENS_PER_UNIT), F.concat(F.lit("<|"), part["type"], F.lit("|>"))).otherwise(
        escape(F.coalesce(part["text"], F.lit(""))))


def _attachment(part: Column) -> Column:
    rate = F.coalesce(*[F.when(part["type"] == kind, F.lit(per)) for kind, per in TOKENS_PER_UNIT.items()])
    return F.struct(part["type"].alias("type"), part["uri"].alias("uri"),
                    F.greatest(F.lit(1), F.ceil(F.coalesce(part["size"], F.lit(0)) * rate)).cast("long").alias("tokens"))


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per conversation from `turns` (conv_id, turn, role, parts):

    formatted          the text of all turns in order of `turn`
    loss               per turn the span to learn, as (start, length) in characters
                       from the start of the turn's markup: an assistant's whole
                       text, nothing of other turns
    attachments        (type, uri, tokens) of every placeholder, in order
    attachment_tokens  their sum

    Null parts and texts are empty, a null role is an empty one, a null turn
    comes first, and ties go by role and text. Repeated rows are turns of their
    own, and rows without conv_id form one conversation. A part of unknown type
    counts as text. An attachment without size takes one token. Other columns
    are ignored.
    """
    parts = F.coalesce(F.col("parts").cast(PARTS), F.array().cast(PARTS))
    head = F.concat(F.lit(START), _escape_role(F.coalesce("role", F.lit(""))), F.lit("\n"))
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), head.alias("head"),
        F.array_join(F.transform(parts, _visit), "").alias("body"),
        F.transform(F.filter(parts, lambda p: p["type"].isin(*TOKENS_PER_UNIT)), _attachment).alias("attachments"))
    chats = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(
        F.struct("turn", "role", "body", "head", "attachments"))).alias("turns"))
    spans = F.transform("turns", lambda t: F.struct(
        F.length(t["head"]).alias("start"),
        F.when(t["role"] == "assistant", F.length(t["body"])).otherwise(0).alias("length")))
    attachments = F.flatten(F.col("turns.attachments"))
    return chats.select(
        "conv_id",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "").alias("formatted"),
        spans.alias("loss"), attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda a, b: a + b["tokens"]).alias("attachment_tokens"))


def read_chats(chats: DataFrame) -> DataFrame:
    """Read `formatted` and `loss` back: (conv_id, turns, loss_text, formatted_chars),
    with turns as (role, text) and the text under the mask, both as they were before escaping."""
    marked = F.split("formatted", r"(?<=<\|im_end\|>\n)")

    def turn(piece: Column) -> Column:
        body = F.substring(piece, F.lit(len(START) + 1), F.length(piece) - len(START) - len(END))
        break_ = F.instr(body, "\n")
        return F.struct(_unescape_role(F.substring(body, F.lit(1), break_ - 1)).alias("role"),
                        unescape(F.substring(body, break_ + 1, F.length(body))).alias("text"))

    learnt = F.zip_with(marked, "loss", lambda m, span: F.when(
        span["length"] > 0, unescape(F.substring(m, span["start"] + 1, span["length"]))).otherwise(""))
    return chats.select("conv_id", F.transform(F.filter(marked, lambda m: m != ""), turn).alias("turns"),
                        F.array_join(learnt, "").alias("loss_text"),
                        F.length("formatted").cast("long").alias("formatted_chars"))


def chat_digests(chats: DataFrame) -> DataFrame:
    """Digests of what `read_chats` reads back from formatted conversations."""
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_chats(chats).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"), "formatted_chars")
