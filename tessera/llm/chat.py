"""Format chat turns of typed content parts into one training string with a loss mask."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Stand for a line break in a role, and part two text parts that meet.
BREAK, JOINT = "<|br|>", "<|part|>"

#: What a turn's content is made of; sizes that don't apply to a type are NULL.
PART = "struct<type:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"
PATCH_PIXELS = 28
AUDIO_TOKENS_PER_SECOND = 25
DOCUMENT_TOKENS_PER_PAGE = 512


def escape(text: Column) -> Column:
    """Double the bar of every ``<|``, so no text can hold a control string."""
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def _tokens(part: Column) -> Column:
    """Tokens that a placeholder stands for once the attachment is encoded (1 at least)."""
    patches = F.ceil(part["width"] / PATCH_PIXELS) * F.ceil(part["height"] / PATCH_PIXELS)
    count = F.when(part["type"] == "image", patches) \
        .when(part["type"] == "audio", F.ceil(part["seconds"] * AUDIO_TOKENS_PER_SECOND)) \
        .when(part["type"] == "document", part["pages"] * DOCUMENT_TOKENS_PER_PAGE)
    return F.greatest(F.coalesce(count, F.lit(1)), F.lit(1)).cast("long")


def format_turns(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Flatten each turn's ``parts`` (see ``PART``) in order and add the template's marks.

    Text parts become escaped text.  Any other part becomes a placeholder such as ``<|image:0|>``,
    numbered within the turn; an unknown or NULL type counts as ``file``.  All input columns stay, and
    ``formatted`` is added: ``text`` (the turn's piece of the training string; the pieces of a
    conversation are simply joined by turn), ``header`` (code points before the content), ``loss_start``
    and ``loss_length`` (the code points under the loss mask: a trained role's content, else 0),
    ``attachments`` (index, type, uri and tokens, in order) and ``tokens``, their sum.  NULL parts and
    roles are empty; a line break in a role becomes ``BREAK``.  Each row is formatted on its own,
    so a conversation of any length is spread over all tasks.
    """
    parts = F.filter(F.coalesce("parts", F.from_json(F.lit("[]"), f"array<{PART}>")), lambda p: p.isNotNull())
    kind = lambda p: F.when(p["type"].isin("text", "image", "audio", "document"), p["type"]).otherwise("file")
    out = turns.withColumn("_parts", parts)
    out = out.withColumn("_files", F.filter(F.transform("_parts", lambda p, i: F.struct(
        i.alias("part"), kind(p).alias("type"), p["uri"].alias("uri"), _tokens(p).alias("tokens"))),
        lambda f: f["type"] != "text"))
    number = lambda i: F.array_position(F.transform("_files", lambda f: f["part"]), i) - 1
    meets = lambda i: (i > 0) & (F.get("_parts", i - 1)["type"] == "text")
    content = F.array_join(F.transform("_parts", lambda p, i: F.when(kind(p) == "text", F.concat(
        F.when(meets(i), JOINT).otherwise(""), escape(F.coalesce(p["text"], F.lit(""))))).otherwise(
        F.concat(F.lit("<|"), kind(p), F.lit(":"), number(i).cast("string"), F.lit("|>")))), "")
    role = F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit(BREAK))
    out = out.withColumn("_content", content).withColumn("_head", F.concat(F.lit(START), role, F.lit("\n")))
    trained = F.coalesce(F.col("role") == trained_role, F.lit(False))
    header = F.length("_head")
    return out.withColumn("formatted", F.struct(
        F.concat("_head", "_content", F.lit(END + "\n")).alias("text"), header.alias("header"),
        F.when(trained, header).otherwise(0).alias("loss_start"),
        F.when(trained, F.length("_content")).otherwise(0).alias("loss_length"),
        F.transform("_files", lambda f, i: F.struct(i.alias("index"), f["type"], f["uri"], f["tokens"])).alias("attachments"),
        F.aggregate("_files", F.lit(0).cast("long"), lambda n, f: n + f["tokens"]).alias("tokens"),
    )).drop("_parts", "_files", "_content", "_head")


def _plain(content: Column) -> Column:
    """The text of a turn's content: pieces are unescaped before they are joined, so no control string can form."""
    return F.array_join(F.transform(F.split(content, re.escape(JOINT)), unescape), "")


def read_turns(text: Column) -> Column:
    """Role and text of every turn in a training string, found by the template's marks alone."""
    pieces = F.split(text, re.escape(END) + "\n")

    def turn(piece: Column) -> Column:
        role = F.substring(piece, F.lit(len(START) + 1), F.locate("\n", piece) - len(START) - 1)
        return F.struct(unescape(F.replace(role, F.lit(BREAK), F.lit("\n"))).alias("role"),
                        _plain(F.substring(piece, F.locate("\n", piece) + 1, F.length(piece))).alias("text"))

    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def masked_text(formatted: Column) -> Column:
    """The text under the loss mask of a formatted turn."""
    return _plain(F.substring(formatted["text"], formatted["loss_start"] + 1, formatted["loss_length"]))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format whole conversations of plain text and sum up what their strings say.

    Takes ``conv_id, turn, role, text``; returns per conversation ``n_turns``, ``turns_sha256`` (over
    role, line break, text, line break of each turn), ``loss_chars`` and ``loss_sha256`` (the text under
    the loss mask) and ``formatted_chars``.  Turns that share a number are ordered by role and text.
    A digest covers a conversation as one string, so its formatted turns meet in one row.
    """
    typed = turns.select("conv_id", "turn", "role", F.array(F.struct(
        F.lit("text").alias("type"), F.coalesce("text", F.lit("")).alias("text"), F.lit(None).cast("string").alias("uri"),
        F.lit(None).cast("int").alias("width"), F.lit(None).cast("int").alias("height"),
        F.lit(None).cast("double").alias("seconds"), F.lit(None).cast("int").alias("pages"))).alias("parts"))
    ordered = format_turns(typed).select("conv_id", F.struct("turn", "role", "formatted").alias("t")) \
        .groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("made"))
    whole = ordered.select("conv_id", F.array_join("made.formatted.text", "").alias("text"),
                           F.array_join(F.transform("made.formatted", masked_text), "").alias("masked"))
    turns = read_turns(F.col("text"))
    lines = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return whole.select(
        "conv_id", F.size(turns).cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("masked").cast("long").alias("loss_chars"), F.sha2("masked", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"))
