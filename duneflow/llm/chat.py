"""Conversations as single training texts, with a loss mask and attachments.

A turn is a list of typed content parts. Text parts become text; image, audio
and document parts become placeholders numbered in order through the
conversation, each recorded with its reference and the number of tokens that it
will take up. Assistant turns stand between ``<s>`` and ``</s>``, all others
between ``[INST]`` and ``[/INST]`` after their role.

A text that holds one of these control strings itself gets a backslash into it,
after the first character: ``</s>`` is written ``<\\/s>``, and ``<\\/s>`` in
turn ``<\\\\/s>``. Control strings in the output are thus always the
template's, and texts can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Tokens that an attachment takes up when its part does not say.
DEFAULT_TOKENS = {"image": 576, "audio": 750, "document": 1024}
PARTS = "array<struct<type: string, text: string, ref: string, tokens: long>>"

_REST = r"(/?s>|/?INST\]|(?:image|audio|document):)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _REST, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _REST, r"$1$2$3")


def text_parts(text: Column) -> Column:
    """A plain text as the only part of its turn; null counts as empty."""
    return F.array(F.struct(F.lit("text").alias("type"), F.coalesce(text, F.lit("")).alias("text"),
                            F.lit(None).cast("string").alias("ref"), F.lit(None).cast("long").alias("tokens"))).cast(PARTS)


def _is_text(part: Column) -> Column:
    return F.coalesce(part["type"], F.lit("text")) == "text"


def _attachments(turns: Column) -> Column:
    """Attachment parts of all turns in order."""
    return F.filter(F.flatten(F.transform(turns, lambda t: t["parts"])), lambda p: ~_is_text(p))


def _visit(turn: Column, first: Column) -> Column:
    """A turn's parts as one text; ``first`` is the number of its first attachment.

    Neighbouring text parts are escaped as one, since a control string may be
    spread over several.
    """
    def state(done: Column, text: Column, number: Column) -> Column:
        return F.struct(done.alias("done"), text.alias("text"), number.cast("int").alias("number"))

    def visit(held: Column, part: Column) -> Column:
        placeholder = F.concat(F.lit("<"), F.url_encode(part["type"]), F.lit(":"), held["number"].cast("string"), F.lit(">"))
        return F.when(_is_text(part), state(held["done"], F.concat(held["text"], F.coalesce(part["text"], F.lit(""))), held["number"])).otherwise(
            state(F.concat(held["done"], escape(held["text"]), placeholder), F.lit(""), held["number"] + 1))

    return F.aggregate(turn["parts"], state(F.lit(""), F.lit(""), first), visit, lambda held: F.concat(held["done"], escape(held["text"])))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format each conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``parts``).

    Returns ``conv_id``, ``n_turns``, ``formatted``, ``loss_spans`` (start and
    end in ``formatted`` of what the assistant says), ``attachments`` (number,
    type, reference, tokens) and ``attachment_tokens``. Turns stand in the order
    of ``turn``, then of role and parts; repeated rows are repeated turns. A
    null role is an empty one, a null part list an empty text, an attachment of
    an unknown type is written with that type, and of null tokens it takes
    those of ``DEFAULT_TOKENS``, or none. One conversation is one row, as it is
    one training text.
    """
    usual = F.create_map(*[F.lit(x) for item in DEFAULT_TOKENS.items() for x in item])
    held = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("parts", F.array().cast(PARTS)).alias("parts")))).alias("turns"))
    counts = F.transform("turns", lambda t: F.size(F.filter(t["parts"], lambda p: ~_is_text(p))))
    held = held.withColumn("counts", counts).withColumn("attached", _attachments(F.col("turns")))

    def write(turn: Column, at: Column) -> Column:
        first = F.when(F.size("attached") == 0, 0).otherwise(
            F.aggregate(F.slice("counts", 1, at), F.lit(0), lambda total, n: total + n))
        said = _visit(turn, first)
        return F.when(turn["role"] == "assistant", F.concat(F.lit("<s>"), said, F.lit("</s>"))).otherwise(
            F.concat(F.lit("[INST]"), F.url_encode(turn["role"]), F.lit("\n"), said, F.lit("[/INST]")))

    def mask(state: Column, piece: Column) -> Column:
        end = state["end"] + F.length(piece)
        span = F.struct((state["end"] + 3).alias("start"), (end - 4).alias("end"))
        return F.struct(end.alias("end"), F.when(piece.startswith("<s>"), F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    none = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start: int, end: int>>").alias("spans"))
    numbered = F.transform("attached", lambda p, i: F.struct(
        i.alias("number"), p["type"].alias("type"), p["ref"].alias("ref"),
        F.coalesce(p["tokens"], F.try_element_at(usual, p["type"]).cast("long"), F.lit(0)).alias("tokens")))
    return (held.withColumn("pieces", F.transform("turns", write)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.array_join("pieces", "").alias("formatted"),
        F.aggregate("pieces", none, mask, lambda s: s["spans"]).alias("loss_spans"), numbered.alias("attachments"))
        .withColumn("attachment_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"])))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of role and text.

    Attachments appear in the texts as their placeholders.
    """
    pieces = F.split(formatted, r"</s>|\[/INST\]", -1)

    def turn(piece: Column) -> Column:
        head = F.substring_index(piece, "\n", 1)
        assistant = piece.startswith("<s>")
        return F.struct(
            F.when(assistant, "assistant").otherwise(F.url_decode(F.substr(head, F.lit(7)))).alias("role"),
            unescape(F.substr(piece, F.when(assistant, 4).otherwise(F.length(head) + 2))).alias("text"))

    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), turn)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format plain conversations (``conv_id``, ``turn``, ``role``, ``text``) and sum up what the output says.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role and text, each
    with a line break, of all turns), ``loss_chars`` and ``loss_sha256`` (of
    all text under the loss mask) and ``formatted_chars``, all read back from
    the formatted text.
    """
    formatted = format_conversations(turns.select("conv_id", "turn", "role", text_parts(F.col("text")).alias("parts")))
    learned = F.array_join(F.transform("loss_spans", lambda s: unescape(
        F.substr("formatted", s["start"] + 1, s["end"] - s["start"]))), "")
    said = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return formatted.withColumn("read", read_turns(F.col("formatted"))).withColumn("learned", learned).select(
        "conv_id", F.size("read").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "attachment_tokens")
