"""Chat formatting: every dialogue from the perspective of each of its speakers.

For each speaker a dialogue is rendered once, with that speaker as the
assistant and everyone else as a user who carries their own name.  Masks mark
the characters that a model is trained on: what the assistant says and the
mark that ends it.  System turns stay system turns for everyone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyfall.llm.storage import staged

SYSTEM = "system"
UNNAMED = "unknown"
BEGIN, END = "<|im_start|>", "<|im_end|>"
# A longer dialogue is rendered in parts of so many turns.
PART_TURNS = 256


def _head(message: Column) -> Column:
    """What stands before a message's content: its role and, for users, the name."""
    name = F.regexp_replace(_plain(message["name"]), r"[\r\n\x0B\f\x85\u2028\u2029]+", " ")
    name = F.when(message["name"].isNotNull(), F.concat(F.lit(" name="), name)).otherwise("")
    return F.concat(F.lit(BEGIN), message["role"], name, F.lit("\n"))


def _plain(text: Column) -> Column:
    """Text in which nothing can be taken for a mark."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def _mask(messages: Column) -> Column:
    """Spans of characters (``start``, ``end``) of the rendered messages that are trained on."""
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(state: Column, message: Column) -> Column:
        start = state["at"] + F.length(_head(message))
        end = start + F.length(_plain(message["content"])) + len(END)
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + 1).alias("at"),
                        F.when(message["role"] == "assistant", F.concat(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    return F.aggregate(messages, empty, add, lambda state: state["spans"])


def _placed(said: DataFrame) -> DataFrame:
    """Number the turns (``at``) of every dialogue from 0, without ever sorting a long dialogue in one task."""
    last = F.lit((1 << 63) - 1)
    said = said.withColumn("range", F.coalesce(F.floor(F.col("turn") / PART_TURNS), last))
    order = Window.partitionBy("dialogue", "range").orderBy("turn", "role", "text")
    said = staged(said.withColumn("nth", F.row_number().over(order)), "turns")
    before = Window.partitionBy("dialogue").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (said.groupBy("dialogue", "range").count()
              .select("dialogue", "range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")))
    return said.join(starts, ["dialogue", "range"]).select(
        "dialogue", (F.col("start") + F.col("nth") - 1).alias("at"), "role", "text")


def rotate_speakers(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                    text_col: str = "text", part_turns: int | None = PART_TURNS) -> DataFrame:
    """Render each dialogue once for each speaker.

    Returns the id column, ``part`` (0 unless the dialogue is very long),
    ``speaker``, ``messages`` (role, name, content), ``text`` and ``mask``.
    Every speaker of the dialogue has a row for each part, also for those in
    which they are silent.  A later part begins with the system turns of the
    parts before it, each text once.  With ``part_turns`` None, every dialogue
    is one part, however long.  Marks in names and texts are made harmless in
    the rendered ``text``; ``messages`` keeps them as they are.

    Turns are ordered by number, those without one last; repeated rows count
    once.  A turn without a role is spoken by ``unknown``, a null text is
    empty, and a row without a dialogue id is a dialogue of its own.  Dialogues
    of system turns alone have no speaker and no row.
    """
    said = turns.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"),
                        F.coalesce(role_col, F.lit(UNNAMED)).alias("role"),
                        F.coalesce(text_col, F.lit("")).alias("text")).distinct()
    alone = F.when(F.col("id").isNull(), F.xxhash64("turn", "role", "text"))
    placed = _placed(said.select(F.struct("id", alone.alias("alone")).alias("dialogue"), "turn", "role", "text"))
    ordered = F.sort_array(F.collect_list(F.struct("at", "role", "text")))
    part = F.floor(F.col("at") / part_turns).cast("int") if part_turns else F.lit(0)
    parts = (placed.groupBy("dialogue", part.alias("part"))
             .agg(ordered.alias("turns")))
    speakers = placed.where(F.col("role") != SYSTEM).select("dialogue", F.col("role").alias("speaker")).distinct()
    system = (placed.where(F.col("role") == SYSTEM).groupBy("dialogue", "role", "text").agg(F.min("at").alias("at"))
              .groupBy("dialogue").agg(ordered.alias("system")))
    earlier = F.filter("system", lambda turn: turn["at"] < F.col("part") * (part_turns or 0))
    whole = F.when(F.col("system").isNull(), F.col("turns")).otherwise(F.concat(earlier, "turns"))
    views = (parts.join(system, "dialogue", "left").select("dialogue", "part", whole.alias("turns"))
             .join(speakers, "dialogue").select("dialogue.id", "part", "turns", "speaker"))

    def message(turn: Column) -> Column:
        own = turn["role"] == F.col("speaker")
        role = F.when(turn["role"] == SYSTEM, SYSTEM).when(own, "assistant").otherwise("user")
        return F.struct(role.alias("role"), F.when(role == "user", turn["role"]).alias("name"),
                        turn["text"].alias("content"))

    views = views.select(F.col("id").alias(id_col), "part", "speaker", F.transform("turns", message).alias("messages"))
    rendered = F.transform("messages", lambda m: F.concat(_head(m), _plain(m["content"]), F.lit(END + "\n")))
    return views.select("*", F.array_join(rendered, "").alias("text"), _mask(F.col("messages")).alias("mask"))
