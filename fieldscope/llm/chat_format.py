"""Conversations as training text, with a parser that proves each turn can be read back.

A turn is written as ``<|im_start|>role``, a line break, the text, ``<|im_end|>``
and a line break. Each turn is first written as it is and parsed again. If the
parser does not return the same role and text, the turn's content conflicts with
the template and is escaped: one backslash is put into every ``<|``, and into
everything that already looks escaped, so the step can be undone exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START = "<|im_start|>"
END = "<|im_end|>"
LEARNED_ROLE = "assistant"
#: A mark (``<|``) or a line break in a role (``<n|``), after any number of escapes.
_MARKS = r"<(\\*n?)\|"
_ESCAPED = r"<\\(\\*n?)\|"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _MARKS, r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, r"<$1|")


def _escape_role(role: Column) -> Column:
    return F.replace(escape(role), F.lit("\n"), F.lit("<n|"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(role, F.lit("<n|"), F.lit("\n")))


def _turn(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END + "\n"))


def parse(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``role`` and ``text``.

    A turn begins at its start mark, its role ends at the first line break and
    its text at the first end mark. A turn that does not follow this has NULLs.
    """
    pieces = F.split(formatted, r"\Q" + START + r"\E")

    def read(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        text = F.substring_index(piece.substr(F.length(role) + 2, F.length(piece)), END, 1)
        whole = F.concat(role, F.lit("\n"), text, F.lit(END + "\n")) == piece
        return F.struct(
            F.when(whole, _unescape_role(role)).alias("role"), F.when(whole, unescape(text)).alias("text")
        )

    return F.transform(F.slice(pieces, F.lit(2), F.greatest(F.size(pieces) - 1, F.lit(0))), read)


def format_conversations(turns: DataFrame) -> DataFrame:
    """Write every conversation as one text with a loss mask.

    Needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Returns one row per ``conv_id``: ``formatted``, and ``loss_spans``,
    the places (``start`` from 1, ``length``, in code points) of the assistant's
    texts, which are what a model learns to write.

    Turns are ordered by ``turn``, then role and text, so ties and repeated rows
    have a fixed order; a NULL turn comes first. A NULL role or text counts as
    empty. Rows with a NULL ``conv_id`` form one conversation. No rows give an
    empty result. A conversation is one text in the end, so its turns meet in
    one task; conversations are spread over all tasks.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    source = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    plain = _turn(F.col("role"), F.col("text"))
    same = parse(plain).eqNullSafe(F.array(F.struct(F.col("role"), F.col("text"))))
    written = source.select(
        "conv_id",
        "turn",
        "role",
        "text",
        F.when(same, F.struct(F.col("role").alias("role"), F.col("text").alias("text")))
        .otherwise(F.struct(_escape_role(F.col("role")).alias("role"), escape(F.col("text")).alias("text")))
        .alias("written"),
    ).withColumn("piece", _turn(F.col("written.role"), F.col("written.text")))
    before = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("piece")).over(before), F.lit(0)) + 1
    text_start = F.col("start") + len(START) + F.length("written.role") + 1
    span = F.struct(text_start.alias("start"), F.length("written.text").cast("bigint").alias("length"))
    placed = written.withColumn("start", start).select(
        "conv_id", F.struct("start", "piece", F.when(F.col("role") == LEARNED_ROLE, span).alias("span")).alias("placed")
    )
    ordered = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list("placed")).alias("placed"))
    return ordered.select(
        "conv_id",
        F.array_join("placed.piece", "").alias("formatted"),
        F.filter("placed.span", lambda x: x.isNotNull()).alias("loss_spans"),
    )


def learned_texts(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, as they were before formatting."""
    return F.transform(
        loss_spans, lambda x: unescape(F.substr(formatted, x["start"].cast("int"), x["length"].cast("int")))
    )
