"""Conversations as training text.

A message is a list of typed parts: texts and references to images, audio
and documents.  A visitor turns each part into text, attachments into
placeholders in the order in which they stand, and notes what each attachment
refers to and how many tokens it expands to.  Each turn becomes

    <|im_start|>ROLE
    CONTENT<|im_end|>

and a line feed.  Control strings that a text holds itself are escaped, so
nobody can open or close a turn by writing so, and reading gives every text
back unchanged.

A turn is one row, and a conversation is its rows in order: however long it
is, nothing holds it whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END, LINE_FEED = "<|im_start|>", "<|im_end|>", "<|lf|>"
LEARNT_ROLE = "assistant"
PART = "struct<kind:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"
# What attachments expand to: an image is cut into squares of so many pixels.
IMAGE_SQUARE, TOKENS_A_SECOND, TOKENS_A_PAGE = 28, 25, 1024


def escape(text: Column) -> Column:
    """``<|`` as ``<\\|``, ``<\\|`` as ``<\\\\|`` and so on."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


class PartVisitor:
    """What each kind of part becomes.  A kind without a method of its own is
    a file that stands for one token."""

    attachments = ("image", "audio", "document")

    def image(self, part: Column) -> Column:
        return F.ceil(part["width"] / IMAGE_SQUARE) * F.ceil(part["height"] / IMAGE_SQUARE)

    def audio(self, part: Column) -> Column:
        return F.ceil(part["seconds"] * TOKENS_A_SECOND)

    def document(self, part: Column) -> Column:
        return part["pages"].cast("long") * TOKENS_A_PAGE

    def is_text(self, part: Column) -> Column:
        return F.coalesce(part["kind"], F.lit("text")) == "text"

    def kind(self, part: Column) -> Column:
        return F.when(part["kind"].isin(*self.attachments), part["kind"]).otherwise("file")

    def content(self, part: Column) -> Column:
        """Escaped text, or a placeholder."""
        return F.when(self.is_text(part), escape(F.coalesce(part["text"], F.lit("")))).otherwise(F.concat(F.lit("<|"), self.kind(part), F.lit("|>")))

    def tokens(self, part: Column) -> Column:
        """Tokens that a placeholder expands to, one at least."""
        found = F.lit(1).cast("long")
        for kind in self.attachments:
            found = F.when(part["kind"] == kind, getattr(self, kind)(part).cast("long")).otherwise(found)
        return F.greatest(found, F.lit(1).cast("long"))


def text_parts(text: Column) -> Column:
    """The parts of a message that is one text."""
    nothing = [F.lit(None).alias(name) for name in ("uri", "width", "height", "seconds", "pages")]
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), *nothing)).cast(f"array<{PART}>")


def format_turns(messages: DataFrame, visitor: PartVisitor | None = None) -> DataFrame:
    """One row per row of ``messages`` (``conv_id``, ``turn``, ``role`` and
    ``parts``, an array of ``PART``): ``conv_id``, ``position`` in the
    conversation from 1 on, ``formatted``, ``start`` (its first character in
    the conversation's text), ``loss_start`` and ``loss_end`` (the characters
    of ``formatted`` that a model learns from; null for other roles) and
    ``attachments``, an array of (``kind``, ``uri``, ``tokens``).

    Turns are ordered by ``turn``, null first; equal ones by role and text.
    A null role or text counts as empty, null parts as none, and rows with a
    null ``conv_id`` as one conversation.  Further columns are ignored."""
    visitor = visitor or PartVisitor()
    parts = F.array_compact(F.coalesce("parts", F.array().cast(f"array<{PART}>")))
    rows = messages.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), parts.alias("parts"))
    content = F.array_join(F.transform("parts", visitor.content), "")
    head = F.concat(F.lit(START), F.replace(escape(F.col("role")), F.lit("\n"), F.lit(LINE_FEED)), F.lit("\n"))
    files = F.transform(
        F.filter("parts", lambda p: ~visitor.is_text(p)),
        lambda p: F.struct(visitor.kind(p).alias("kind"), p["uri"].alias("uri"), visitor.tokens(p).alias("tokens")),
    )
    rows = rows.select("conv_id", "turn", "role", head.alias("head"), content.alias("content"), files.alias("attachments"))
    rows = rows.withColumn("formatted", F.concat("head", "content", F.lit(f"{END}\n")))
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "content")
    before = F.sum(F.length("formatted").cast("long")).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    learnt = F.col("role") == LEARNT_ROLE
    return rows.select(
        "conv_id",
        F.row_number().over(in_order).alias("position"),
        "formatted",
        F.coalesce(before, F.lit(0)).alias("start"),
        F.when(learnt, F.length("head")).alias("loss_start"),
        F.when(learnt, F.length("head") + F.length("content")).alias("loss_end"),
        "attachments",
    )


def read_turns(turns: DataFrame) -> DataFrame:
    """What :func:`format_turns` was given, read from ``formatted`` and the
    mask alone: ``conv_id``, ``position``, ``role``, ``texts`` (one before,
    between and after attachments), ``learnt``, the text under the mask, and
    ``n_chars``, the length of ``formatted``."""
    body = F.substring("formatted", F.lit(len(START) + 1), F.length("formatted") - len(START) - len(END) - 1)
    cut = F.instr(body, "\n")
    role = unescape(F.replace(F.substring(body, F.lit(1), cut - 1), F.lit(LINE_FEED), F.lit("\n")))
    texts = F.transform(F.split(F.substring(body, cut + 1, F.length(body)), r"<\|[a-z]+\|>", -1), unescape)
    learnt = unescape(F.substring("formatted", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))
    return turns.select("conv_id", "position", role.alias("role"), texts.alias("texts"), learnt.alias("learnt"), F.length("formatted").cast("long").alias("n_chars"))
