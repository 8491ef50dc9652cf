"""Conversations as training text that can be read back turn by turn.

A turn is written as ``### role: text</turn>`` and a new line. A turn that holds a control string
or a backslash is escaped, and so is any other that a parser of the result would not give
back as it was. Escaping always reads back, and leaves no control string in a text that a model
could take for the start or end of a turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, MIDDLE, END = "### ", ": ", "</turn>\n"
#: What marks turns, wherever it stands, and what marks escapes.
CONTROLS = (START.strip(), END.strip(), "\\")


def _replace(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def escape(text: Column) -> Column:
    """``text`` with a backslash in every control string and before every backslash."""
    for old, new in (("\\", "\\\\"), ("</turn>", "<\\/turn>"), ("###", "\\#\\#\\#"), (": ", ":\\ ")):
        text = _replace(text, old, new)
    return text


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted text: an array of ``role`` and ``text``."""
    turns = F.filter(F.split(formatted, END), lambda turn: turn != "")

    def read(turn: Column) -> Column:
        middle = F.locate(MIDDLE, turn)  # escaping leaves none in a role
        return F.struct(
            unescape(F.substring(turn, F.lit(len(START) + 1), middle - len(START) - 1)).alias("role"),
            unescape(F.substring(turn, middle + len(MIDDLE), F.length(turn))).alias("text"),
        )

    return F.transform(turns, read)


def format_conversations(rows: DataFrame) -> DataFrame:
    """One formatted text for each conversation, with the spans that a model is trained on.

    ``rows`` needs ``conv_id``, ``turn``, ``role`` and ``text``. Turns follow ``turn``, then role
    and text where turns are equal; null roles and texts are empty. Returns ``conv_id``,
    ``formatted`` and ``loss_spans``: start and end, in code points, of every assistant text as
    it stands in ``formatted``. Rows without a ``conv_id`` form one conversation.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = rows.select("conv_id", "turn", role.alias("role"), text.alias("text"))

    def render(role: Column, text: Column) -> Column:
        return F.concat(F.lit(START), role, F.lit(MIDDLE), text, F.lit(END))

    back = parse_turns(render(F.col("role"), F.col("text")))
    rows = rows.withColumn("same", (F.size(back) == 1) & (back[0]["role"] == F.col("role")) & (back[0]["text"] == F.col("text")))
    held = [F.contains(F.col(column), F.lit(control)) for column in ("role", "text") for control in CONTROLS]
    is_plain = F.coalesce("same", F.lit(False)) & ~F.greatest(*held)
    for column in ("role", "text"):
        rows = rows.withColumn(f"{column}_out", F.when(is_plain, F.col(column)).otherwise(escape(F.col(column))))
    rows = rows.withColumn("out", render(F.col("role_out"), F.col("text_out")))

    ordered = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.length("out")).over(so_far) - len(END)
    rows = rows.select(
        "conv_id",
        "out",
        F.row_number().over(ordered).alias("at"),
        F.when(F.col("role") == "assistant", F.struct((end - F.length("text_out")).alias("start"), end.alias("end"))).alias("span"),
    )
    turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("at", "out", "span"))).alias("turns"))
    return turns.select(
        "conv_id",
        F.array_join(F.col("turns.out"), "").alias("formatted"),
        F.filter(F.col("turns.span"), lambda span: span.isNotNull()).alias("loss_spans"),
    )
