"""Training dialogues seen from every participant.

A conversation of several speakers becomes one dialogue per speaker: that one
speaks as the assistant and is learned from, the others are users with their
names.  System turns stay as they are for everybody.  Only built-in functions
are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.sequence import ordered_scan

SYSTEM = "system"
NAMELESS = "unknown"
#: Turns in one row; a longer dialogue goes on in the next part.
TURNS_PER_PART = 256


def _without_marks(said: Column) -> Column:
    """``said`` with blanks inside turn marks, so that no text can end its own
    turn and begin another speaker's."""
    return F.regexp_replace(said, r"<\|(im_start|im_end)\|>", "<| $1 |>")


def _rendered(turns: Column) -> Column:
    """The text of sorted turns, and the spans in it to learn from."""

    def step(acc: Column, t: Column) -> Column:
        begin = acc["at"] + F.length(t["head"])
        end = begin + F.length(t["body"])
        span = F.struct(begin.alias("start"), end.alias("end"))
        return F.struct(
            end.alias("at"),
            F.when(t["learn"], F.array_append(acc["learn"], span)).otherwise(acc["learn"]).alias("learn"),
        )

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("learn"))
    text = F.array_join(F.transform(turns, lambda t: F.concat(t["head"], t["body"])), "")
    return F.struct(text.alias("text"), F.aggregate(turns, start, step)["learn"].alias("learn"))


def rotate_perspectives(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", speaker: str = "role", text: str = "text"
) -> DataFrame:
    """One row per conversation, perspective and part: the rendered ``text`` and
    ``learn``, the spans (code points, end exclusive) that the speaker said,
    each with its end mark.

    Turns are in order of ``turn``, then speaker and text; repeated turns stay.
    A missing speaker is called ``unknown``, a missing text is empty, and rows
    without a conversation form one.  A conversation of system turns alone has
    no perspective.  Turn marks within texts and names get blanks, and line ends
    within names become blanks.  Parts keep the group that is put together small however
    long a conversation is.
    """
    rows = turns.select(
        F.col(conversation).alias("conv"), F.col(turn).alias("turn"),
        F.coalesce(F.col(speaker), F.lit(NAMELESS)).alias("speaker"), F.coalesce(F.col(text), F.lit("")).alias("body"),
    )
    placed = ordered_scan(rows, [F.col("turn").asc_nulls_last(), F.col("speaker"), F.col("body")], ["conv"]).select(
        "conv", "speaker", "body", F.col("row_in_group").alias("row")
    )
    views = rows.where(F.col("speaker") != SYSTEM).select(F.col("conv").alias("seen_in"), F.col("speaker").alias("perspective")).distinct()
    name = F.regexp_replace(_without_marks(F.col("speaker")), r"[\r\n]+", " ")
    own = F.col("speaker") == F.col("perspective")
    head = (
        F.when(own, "<|im_start|>assistant\n")
        .when(F.col("speaker") == SYSTEM, "<|im_start|>system\n")
        .otherwise(F.concat(F.lit("<|im_start|>user name="), name, F.lit("\n")))
    )
    # The line end after a turn belongs to the next head, not to what is learned.
    head = F.concat(F.when(F.col("row") > 1, "\n").otherwise(""), head)
    piece = F.struct("row", head.alias("head"), F.concat(_without_marks(F.col("body")), F.lit("<|im_end|>")).alias("body"), own.alias("learn"))
    return (
        placed.join(views, F.col("conv").eqNullSafe(F.col("seen_in")))
        .groupBy("conv", "perspective", F.floor((F.col("row") - 1) / TURNS_PER_PART).alias("part"))
        .agg(F.array_sort(F.collect_list(piece)).alias("turns"))
        .select(
            F.col("conv").alias(conversation), "perspective", "part", F.size("turns").cast("long").alias("n_turns"),
            F.inline(F.array(_rendered(F.col("turns")))),
        )
    )


def conversation_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation as each of its speakers would have to continue it."""
    return rotate_perspectives(spark.read.parquet(f"{data_dir}/conversations.parquet"))
