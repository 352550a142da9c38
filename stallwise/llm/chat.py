"""Chat formatting in budgeted windows.

Turns are marked as ``<|im_start|>role``, a new line, the text, ``<|im_end|>``.
Prefix sums of the turns' tokens cut a conversation into runs of whole turns
that fit a training window. Every window after the first repeats the system
turn and as much of the turns just before it as the history allows; repeated
turns are never learned again, so each assistant text is a target exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    """Put a backslash into every ``<|`` (and one more where there are some), so no text holds a control string."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def about_tokens(text: Column) -> Column:
    """A token for every four characters, and four for the marks of the turn."""
    return F.ceil(F.length(text) / 4) + 4


def chat_windows(conversations: DataFrame, budget: int = 4096, history: int = 1024) -> DataFrame:
    """(conv_id, window, text, targets, repeated) for rows (conv_id, turn, role, text).

    ``targets`` are the (start, length) of the assistant texts to learn, in
    characters of ``text``; ``repeated`` counts the leading turns that earlier
    windows hold. New turns fill at most half the budget and one more turn;
    history takes at most ``history``. Texts are never cut: only a turn longer
    than half the budget can make a window exceed it. Null texts and
    roles are empty, rows of equal turn follow each other by role and text, and
    a null conv_id is a conversation of its own."""
    conv = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    until = conv.rowsBetween(Window.unboundedPreceding, 0)
    step = max(1, (budget - history) // 2)
    turns = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                                 F.coalesce("text", F.lit("")).alias("text"))
    turns = (turns.withColumn("place", F.row_number().over(conv))
             .withColumn("tokens", about_tokens(F.col("text"))).withColumn("end", F.sum("tokens").over(until))
             .withColumn("window", F.dense_rank().over(Window.partitionBy("conv_id").orderBy(F.floor((F.col("end") - 1) / step))))
             .withColumn("windows", F.max("window").over(Window.partitionBy("conv_id")))
             .withColumn("to_next", F.max("end").over(Window.partitionBy("conv_id", "window")) - F.col("end") + F.col("tokens")))
    body = escape(F.col("text"))
    label = F.replace(escape(F.col("role")), F.lit("\n"), F.lit("<|n|>"))
    system = (F.col("place") == 1) & (F.col("role") == "system")
    inside = (F.when(system, F.sequence("window", "windows"))
              .when((F.col("to_next") <= history) & (F.col("window") < F.col("windows")), F.array("window", F.col("window") + 1))
              .otherwise(F.array("window")))
    placed = turns.select("conv_id", "place", F.explode(inside).alias("window"), F.col("window").alias("own"),
                          F.concat(F.lit(START), label, F.lit("\n"), body, F.lit(END)).alias("piece"),
                          F.length(body).alias("size"), (F.col("role") == "assistant").alias("learn"))
    so_far = Window.partitionBy("conv_id", "window").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    placed = placed.withColumn("start", F.sum(F.length("piece")).over(so_far) - F.col("size") - len(END))
    new = F.col("window") == F.col("own")
    target = F.when(new & F.col("learn"), F.struct("start", F.col("size").alias("length")))
    return (placed.groupBy("conv_id", "window")
            .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "piece"))), lambda x: x["piece"]), "").alias("text"),
                 F.array_sort(F.collect_list(target)).alias("targets"),
                 F.count(F.when(~new, 1)).cast("int").alias("repeated")))


def read_turns(text: Column) -> Column:
    """The (role, text) of every turn in a formatted window."""
    parts = F.split(text, r"<\|im_end\|>\n")

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        rest = F.substring(part, F.length(role) + F.lit(2), F.length(part))
        role = F.replace(F.substring(role, F.lit(len(START) + 1), F.length(role)), F.lit("<|n|>"), F.lit("\n"))
        return F.struct(unescape(role).alias("role"), unescape(rest).alias("text"))

    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def read_targets(text: Column, targets: Column) -> Column:
    """The texts under the loss mask of a formatted window."""
    return F.transform(targets, lambda t: unescape(F.substring(text, t["start"] + 1, t["length"])))
