"""Conversations as training examples, one for every assistant turn.

An example holds all turns up to and including one assistant turn, and only that
reply counts for the loss. The template marks each turn as
``<|role|>``, a newline, the text, and ``<|end|>`` with a newline. Texts and roles cannot
forge a mark: a backslash is doubled, and a backslash parts ``<`` from a bar after it
and a bar from ``>``. ``read_turns`` undoes both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "<|end|>\n"
#: Roles that would end a mark early or look like the end mark get a backslash before them.
MARK_LIKE = r"end\z|>"


def escape(text: Column) -> Column:
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(doubled, F.lit("<|"), F.lit("<\\|")), F.lit("|>"), F.lit("|\\>"))


def unescape(text: Column) -> Column:
    """Undo ``escape``. Doubled backslashes are cut out first, so they cannot meet a bar."""
    def plain(part: Column) -> Column:
        return F.replace(F.replace(part, F.lit("|\\>"), F.lit("|>")), F.lit("<\\|"), F.lit("<|"))

    return F.array_join(F.transform(F.split(text, r"\\\\"), plain), "\\")


def format_conversations(turns: DataFrame, reply_role: str = "assistant") -> DataFrame:
    """Expand conversations into training examples.

    Reads ``conv_id, turn, role, text``. Returns ``conv_id``, ``example`` (from 0), ``formatted``,
    ``loss_start`` and ``loss_end``: the characters of ``formatted`` that hold the reply, its marks
    left out. Turns after the last reply, or a conversation without one, give a last
    example with an empty loss range, so no turn is lost. Rows are taken by turn, null
    turns first and ties by role and text; repeated rows stay. Null roles and texts
    count as empty, and rows with a null ``conv_id`` form one conversation.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    head = F.concat(F.lit("<|"), F.regexp_replace(escape(role), rf"^(?={MARK_LIKE})", r"\\"), F.lit("|>\n"))
    body = escape(text)
    rows = turns.select("conv_id", F.struct(
        F.col("turn").alias("turn"), role.alias("role"), text.alias("text"), (role == reply_role).alias("reply"),
        F.concat(head, body, F.lit(END)).alias("shown"), F.length(body).alias("size")).alias("row"))
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    ends = F.filter(F.sequence(F.lit(1), F.size("rows")),
                    lambda i: F.element_at("rows", i)["reply"] | (i == F.size("rows")))
    return (grouped.select("conv_id", "rows", F.posexplode(ends).alias("example", "last"))
            .select("conv_id", "example", F.element_at("rows", F.col("last")).alias("target"),
                    F.array_join(F.transform(F.slice("rows", F.lit(1), F.col("last")), lambda r: r["shown"]), "")
                    .alias("formatted"))
            .withColumn("loss_end", F.length("formatted") - len(END))
            .select("conv_id", "example", "formatted",
                    F.when(F.col("target.reply"), F.col("loss_end") - F.col("target.size")).otherwise(F.col("loss_end"))
                    .alias("loss_start"), "loss_end"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted example: an array of ``role`` and ``text``."""
    shown = F.split(formatted, r"<\|end\|>\n")

    def turn(part: Column) -> Column:
        head = F.instr(part, "|>\n")
        role = F.regexp_replace(F.substring(part, F.lit(3), head - 3), rf"^\\(?={MARK_LIKE})", "")
        return F.struct(unescape(role).alias("role"),
                        unescape(F.substring(part, head + 3, F.length(part))).alias("text"))

    return F.transform(F.slice(shown, F.lit(1), F.size(shown) - 1), turn)


def read_loss(examples: DataFrame) -> Column:
    """The text that an example is trained on."""
    start, end = examples["loss_start"], examples["loss_end"]
    return unescape(F.substring(examples["formatted"], start + 1, end - start))


def conversation_digest(examples: DataFrame) -> DataFrame:
    """Read formatted examples back, a row per conversation.

    ``turns_sha256`` covers role, newline, text, newline of every turn; ``loss_sha256`` covers all trained
    text in order; ``loss_chars`` and ``formatted_chars`` are their lengths in characters.
    """
    longest = F.max(F.struct("example", "turns"))["turns"]
    replies = F.transform(F.sort_array(F.collect_list(F.struct("example", "loss"))), lambda r: r["loss"])
    # Only the last example of a conversation holds all its turns.
    rows = examples.select("conv_id", "example", read_turns(F.col("formatted")).alias("turns"),
                           read_loss(examples).alias("loss"), F.length("formatted").alias("size"))
    whole = rows.groupBy("conv_id").agg(longest.alias("turns"), F.array_join(replies, "").alias("loss"),
                                        F.sum("size").alias("formatted_chars"))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return whole.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                        F.sha2(spoken.cast("binary"), 256).alias("turns_sha256"),
                        F.length("loss").cast("long").alias("loss_chars"),
                        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
                        F.col("formatted_chars").cast("long").alias("formatted_chars"))
