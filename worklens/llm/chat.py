"""Chat transcripts as training text, with typed content parts and a loss mask.

Every message is a list of parts: text, image, audio or document.  Text is escaped and written as it is; any
other part becomes an ordered placeholder, its source is recorded, and it counts as many tokens as a model
expands it to.  Markers cannot be forged by what people write: ``\\`` and the bar of ``<|`` get a backslash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START, TURN_BODY, TURN_END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
PART_TYPE = "array<struct<kind:string, text:string, uri:string, units:int>>"
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 768}
"""Tokens for each image tile, second of audio and document page."""


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"(\\|(?<=<)\||^\|)", r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\\|])", "$1")


def text_part(text: Column) -> Column:
    """A message that consists of one text."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("uri"),
                            F.lit(None).cast("int").alias("units"))).cast(PART_TYPE)


def _visit(part: Column) -> Column:
    """Text of a part in the transcript."""
    kind = F.coalesce(part["kind"], F.lit("text"))
    return F.when(kind.isin(*TOKENS_PER_UNIT), F.concat(F.lit("<|"), kind, F.lit("|>"))).otherwise(
        escape(F.coalesce(part["text"], F.lit(""))))


def format_chats(messages: DataFrame) -> DataFrame:
    """One row for each conversation of ``messages`` (conv_id, turn, role, parts).

    Returns conv_id, formatted (the whole transcript), loss_spans (start and end, in code points, of what the
    assistant wrote), attachments (in order: placeholder number, turn, kind, uri, tokens) and
    attachment_tokens.  Turns are ordered by number, then role and content; repeated rows stay separate
    turns.  Null roles and texts are empty, null part lists have no parts, unknown kinds count as text, and
    missing units as one.  A null conv_id is a conversation of its own.  Other columns are not read.
    """
    parts = F.coalesce("parts", F.array().cast(PART_TYPE))
    body = F.array_join(F.transform(parts, _visit), "")
    head = F.concat(F.lit(TURN_START), escape(F.coalesce("role", F.lit(""))), F.lit(TURN_BODY))
    files = F.transform(F.filter(parts, lambda p: p["kind"].isin(*TOKENS_PER_UNIT)), lambda p: F.struct(
        F.col("turn").alias("turn"), p["kind"].alias("kind"), p["uri"].alias("uri"),
        (F.coalesce(p["units"], F.lit(1)) * F.element_at(
            F.create_map(*[F.lit(x) for pair in TOKENS_PER_UNIT.items() for x in pair]), p["kind"])).alias("tokens")))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "body")
    written = (messages.select("conv_id", "turn", "role", head.alias("head"), body.alias("body"), files.alias("files"))
               .withColumn("piece", F.concat("head", "body", F.lit(TURN_END)))
               .withColumn("place", F.row_number().over(order))
               .withColumn("end", F.sum(F.length("piece")).over(order.rowsBetween(Window.unboundedPreceding, 0))
                           - len(TURN_END))
               .withColumn("span", F.when(F.col("role") == "assistant", F.struct(
                   (F.col("end") - F.length("body")).alias("start"), F.col("end").alias("end")))))
    turns = F.sort_array(F.collect_list(F.struct("place", "piece", "span", "files")))
    return (written.groupBy("conv_id").agg(turns.alias("turns"))
            .select("conv_id", F.array_join("turns.piece", "").alias("formatted"),
                    F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans"),
                    F.flatten("turns.files").alias("attachments"))
            .withColumn("attachments", F.transform("attachments", lambda f, i: F.struct(
                i.alias("placeholder"), f["turn"].alias("turn"), f["kind"].alias("kind"), f["uri"].alias("uri"),
                f["tokens"].alias("tokens"))))
            .withColumn("attachment_tokens", F.aggregate("attachments.tokens", F.lit(0).cast("long"),
                                                         lambda total, n: total + n)))


def read_back(chats: DataFrame) -> DataFrame:
    """Digest of what a transcript says: turns and masked text, parsed from ``formatted`` and ``loss_spans``.

    Returns conv_id, n_turns, turns_sha256 (role, newline, text, newline for each turn), loss_chars,
    loss_sha256 (all masked text, unescaped) and formatted_chars.
    """
    pieces = F.slice(F.split("formatted", F.lit(r"<\|im_start\|>")), F.lit(2), F.size(F.split("formatted", F.lit(r"<\|im_start\|>"))))
    turns = F.transform(pieces, lambda p: F.struct(
        unescape(F.substring_index(p, TURN_BODY, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(p, TURN_BODY, -1), TURN_END, 1)).alias("text")))
    masked = F.array_join(F.transform("loss_spans", lambda s: unescape(
        F.substring("formatted", (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))), "")
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (chats.select("conv_id", "formatted", turns.alias("turns"), masked.alias("masked"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
                    F.length("masked").cast("long").alias("loss_chars"),
                    F.sha2(F.col("masked").cast("binary"), 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
