"""Training examples from conversations: each reply with all that was said before it.

A turn is written as ``<turn role>text</turn>`` and a line feed. A backslash after ``<`` keeps the same
characters inside a text apart from these marks, and reading takes it away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: What ends each turn.
CLOSE = "</turn>\n"


def escaped(text: Column) -> Column:
    """``text`` without turn marks; texts that hold none stay as they are."""
    return F.regexp_replace(text, r"<(\\*/?turn)", r"<\\$1")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, r"<\\(\\*/?turn)", "<$1")


def _role_mark(role: Column) -> Column:
    """The mark that opens a turn; signs that would end it early are written as in web addresses."""
    for sign, code in (("%", "%25"), ("<", "%3C"), (">", "%3E")):
        role = F.replace(role, F.lit(sign), F.lit(code))
    return F.concat(F.lit("<turn "), role, F.lit(">"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, an array of structs of ``role`` and ``text``."""

    def turn(part: Column) -> Column:
        role = F.substring_index(F.substr(part, F.lit(7)), ">", 1)
        text = F.substr(part, F.char_length(role) + 8)
        for code, sign in (("%3E", ">"), ("%3C", "<"), ("%25", "%")):
            role = F.replace(role, F.lit(code), F.lit(sign))
        return F.struct(role.alias("role"), unescaped(text).alias("text"))

    parts = F.split(formatted, CLOSE, -1)
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)


def training_examples(
    turns: DataFrame, *, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
    trained_role: str = "assistant",
) -> DataFrame:
    """An example for every turn of ``trained_role``: all turns up to it, of which only its own text is trained.

    Returns ``conv``, ``n_turns`` (in the example), ``text``, and ``target_start`` and ``target_end``, the trained
    code points counted from 0, end exclusive. Turns after the last reply, or a conversation without one, give
    one more example whose target is null, so that the examples hold every turn.

    Turns go by number (null first), equal ones by role and text; repeated rows are repeated turns. Null roles
    and texts are empty. An example is one text, so a conversation must fit in a row, and the examples of a
    conversation grow with the square of its turns.
    """
    rows = turns.select(
        F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col).cast("string"), F.lit("")).alias("role"),
        escaped(F.coalesce(F.col(text_col).cast("string"), F.lit(""))).alias("said"),
    )
    rows = rows.withColumn("line", F.concat(_role_mark(F.col("role")), "said", F.lit(CLOSE)))
    so_far = Window.partitionBy("conv").orderBy("turn", "role", "said").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.select(
        "conv", F.sum(F.char_length("line")).over(so_far).alias("end"), "line", F.char_length("said").alias("n_chars"),
        (F.col("role") == trained_role).alias("trained"),
    )
    whole = rows.groupBy("conv").agg(F.sort_array(F.collect_list(F.struct("end", "line", "n_chars", "trained"))).alias("lines"))
    ends = F.transform("lines", lambda x, i: F.struct((i + 1).alias("n_turns"), x["end"].alias("end"), x["n_chars"].alias("n_chars"), x["trained"].alias("trained")))
    wanted = F.filter(ends, lambda x: x["trained"] | (x["n_turns"] == F.size("lines")))
    whole = whole.select("conv", F.array_join(F.col("lines.line"), "").alias("all"), wanted.alias("wanted"))
    found = whole.select("conv", "all", F.explode_outer("wanted").alias("to"))
    target_end = F.when(F.col("to.trained"), F.col("to.end") - len(CLOSE))
    return found.select(
        "conv", F.col("to.n_turns").cast("long").alias("n_turns"), F.substr("all", F.lit(1), F.col("to.end").cast("int")).alias("text"),
        (target_end - F.col("to.n_chars")).alias("target_start"), target_end.alias("target_end"),
    )


def example_digests(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, read back from their texts.

    Returns ``conv``, ``n_turns``, ``turns_sha256`` (of role, line feed, text and line feed for each turn),
    ``loss_chars`` and ``loss_sha256`` (of all trained text), and ``formatted_chars`` of all examples.
    """
    target = F.substr("text", (F.col("target_start") + 1).cast("int"), (F.col("target_end") - F.col("target_start")).cast("int"))
    read = examples.select("conv", "n_turns", "text", F.coalesce(unescaped(target), F.lit("")).alias("trained"))
    found = read.groupBy("conv").agg(
        F.max_by("text", "n_turns").alias("longest"), F.sort_array(F.collect_list(F.struct("n_turns", "trained"))).alias("trained"),
        F.sum(F.char_length("text")).alias("formatted_chars"),
    )
    found = found.select("conv", read_turns(F.col("longest")).alias("turns"), F.array_join("trained.trained", "").alias("trained"), "formatted_chars")
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return found.select(
        "conv", F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
        F.char_length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"), "formatted_chars",
    )
