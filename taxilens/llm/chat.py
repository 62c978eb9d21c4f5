"""Chat formatting: conversations become training windows within a token budget, with a loss mask.

Running sums of turn tokens cut a conversation into spans of whole turns.  A window holds one span of new
turns, preceded by the conversation's system turn and a limited piece of history.  The loss covers only
the assistant texts among the new turns, so a text that later windows repeat as history is learned once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxilens.llm.common import read_table, word_count

#: New turns of a window hold at most this many tokens, unless a single turn is longer.
NEW_TOKENS = 1024
#: Turns repeated before the new ones: at most this many tokens and turns.
HISTORY_TOKENS = 256
HISTORY_TURNS = 4

#: A turn reads ``<turn ROLE>``, a line feed, the text, ``</turn>`` and a line feed.
TURN = r"<turn [^>]*>\n[^<]*</turn>\n"
TURN_PARTS = r"^<turn ([^>]*)>\n([^<]*)</turn>\n$"


def escape(text: Column) -> Column:
    """Text without angle brackets, so that it can hold no mark of the template: ``\\\\``, ``\\l`` and ``\\g`` stand for the three signs."""
    backslashes = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(backslashes, F.lit("<"), F.lit("\\l")), F.lit(">"), F.lit("\\g"))


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    pieces = F.transform(F.split(text, r"\\\\", -1), lambda piece: F.replace(
        F.replace(piece, F.lit("\\l"), F.lit("<")), F.lit("\\g"), F.lit(">")))
    return F.array_join(pieces, "\\")


def _numbered(turns: DataFrame, new_tokens: int) -> DataFrame:
    """Turns with their place, running tokens and span; the system turn comes first and counts no tokens.

    A turn belongs to the stretch of ``new_tokens`` in which it begins.  One that runs past the end of its
    stretch is a span of its own, so no other span exceeds the budget.
    """
    role, text = F.coalesce(F.col("role").cast("string"), F.lit("")), F.coalesce(F.col("text").cast("string"), F.lit(""))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    rows = (turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
            .withColumn("place", F.row_number().over(order))
            .withColumn("is_system", (F.col("place") == 1) & (F.col("role") == "system"))
            .withColumn("tokens", F.when(F.col("is_system"), F.lit(0)).otherwise(word_count(F.col("text"))))
            .withColumn("ends", F.sum("tokens").over(so_far)).withColumn("begins", F.col("ends") - F.col("tokens")))
    stretch = F.floor(F.col("begins") / new_tokens)
    overruns = F.col("ends") > (stretch + 1) * new_tokens
    span = 2 * stretch + overruns.cast("long")
    return rows.withColumn("span", span).withColumn("opens", F.coalesce(F.lag("span").over(order) != F.col("span"), F.lit(True)))


def format_conversations(turns: DataFrame, new_tokens: int = NEW_TOKENS, history_tokens: int = HISTORY_TOKENS) -> DataFrame:
    """One training window per row: ``conv_id``, ``window``, ``formatted``, ``new_from`` and ``loss``.

    ``new_from`` is the offset of the first new turn and ``loss`` lists the spans (``start``, ``end``, in code points)
    that are trained on.  Windows of a conversation sort by ``window``.  Turns with equal numbers go by role and
    text, repeated rows are turns of their own, and null roles and texts count as empty.  A first turn with the role
    system opens every window.  All work on a conversation follows one shuffle by ``conv_id``; memory is
    bounded by a window, not by the conversation.
    """
    order = Window.partitionBy("conv_id").orderBy("place")
    opening = F.when(F.col("opens"), F.struct("span", "begins"))
    system = F.first(F.when(F.col("is_system"), F.col("text")), ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, 0))
    rows = (_numbered(turns, new_tokens)
            .withColumn("later", F.collect_list(opening).over(order.rowsBetween(1, HISTORY_TURNS)))
            .withColumn("system", F.when(F.col("opens") & ~F.col("is_system"), system)))
    repeats = F.filter("later", lambda span: ~F.col("is_system") & (span["begins"] - F.col("begins") <= history_tokens))
    rows = rows.withColumn("target", F.explode(F.concat(F.array("span"), F.transform(repeats, lambda span: span["span"]))))

    head = F.concat(F.lit("<turn "), escape(F.col("role")), F.lit(">\n"))
    body = escape(F.col("text"))
    is_new = F.col("target") == F.col("span")
    turn = F.struct(F.col("place"), is_new.alias("is_new"), (is_new & (F.col("role") == "assistant")).alias("learned"),
                    head.alias("head"), body.alias("body"))
    windows = rows.groupBy("conv_id", F.col("target").alias("window")).agg(
        F.array_sort(F.collect_list(turn)).alias("turns"), F.max(F.when(is_new, F.col("system"))).alias("system"))
    opener = F.coalesce(F.concat(F.lit("<turn system>\n"), escape(F.col("system")), F.lit("</turn>\n")), F.lit(""))
    windows = windows.select("conv_id", "window", "turns", opener.alias("opener"))

    def place(done: Column, turn: Column) -> Column:
        start = done["at"] + F.length(turn["head"])
        end = start + F.length(turn["body"])
        loss = F.when(turn["learned"], F.concat(done["loss"], F.array(F.struct(start.alias("start"), end.alias("end"))))
                      ).otherwise(done["loss"])
        return F.struct((end + len("</turn>\n")).alias("at"), loss.alias("loss"),
                        F.when(turn["is_new"], done["new_from"]).otherwise(end + len("</turn>\n")).alias("new_from"))

    start = F.struct(F.length("opener").alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("loss"),
                     F.length("opener").alias("new_from"))
    text = F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit("</turn>\n"))), "")
    return windows.select("conv_id", "window", F.concat("opener", text).alias("formatted"),
                          F.aggregate("turns", start, place).alias("mask")).select(
        "conv_id", "window", "formatted", "mask.new_from", "mask.loss")


def read_turns(formatted: Column, new_from: Column) -> Column:
    """The new turns of a window as an array of ``role`` and ``text``."""
    found = F.regexp_extract_all(F.substring(formatted, new_from + 1, F.length(formatted)), F.lit(TURN), F.lit(0))
    return F.transform(found, lambda turn: F.struct(unescape(F.regexp_extract(turn, TURN_PARTS, 1)).alias("role"),
                                                    unescape(F.regexp_extract(turn, TURN_PARTS, 2)).alias("text")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, what its formatted windows hold: number and digest of the turns and of the text under the loss.

    Everything is read back from the formatted text, so equal digests prove that formatting loses nothing.
    """
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.transform("loss", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["end"] - s["start"])))
    windows = (format_conversations(turns).withColumn("turns", read_turns(F.col("formatted"), F.col("new_from")))
               .select("conv_id", F.struct("window", F.size("turns").alias("n"), F.array_join(lines, "").alias("text"),
                                           F.array_join(learned, "").alias("learned"),
                                           F.length("formatted").alias("chars")).alias("w")))
    whole = windows.groupBy("conv_id").agg(F.array_sort(F.collect_list("w")).alias("w"))

    def total(field: str) -> Column:
        return F.aggregate("w", F.lit(0).cast("long"), lambda a, w: a + w[field])

    whole = whole.select("conv_id", total("n").alias("n_turns"), F.array_join("w.text", "").alias("text"),
                         F.array_join("w.learned", "").alias("learned"), total("chars").alias("formatted_chars"))
    return whole.select("conv_id", "n_turns", F.sha2("text", 256).alias("turns_sha256"),
                        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                        "formatted_chars")
