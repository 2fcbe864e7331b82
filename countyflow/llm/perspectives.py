"""Chat transcripts rendered once for every participant, with that speaker as the assistant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countyflow.llm.staging import staged, with_ids


def last_turns(turns: Column, n: int) -> Column:
    return F.slice(turns, F.greatest(F.size(turns) - (n - 1), F.lit(1)), n)


def in_parts(said: DataFrame, turns_per_part: int) -> DataFrame:
    """Turns with the part of the conversation that they fall into, by how many come before.

    Only conversations of more rows than fit in a part are put in order. Their turns are counted
    in blocks of turn numbers, so that none has to be ordered by one task.
    """
    sizes = said.groupBy("conv_id").count().where(F.col("count") > turns_per_part).select("conv_id")
    block = F.floor(F.coalesce("said.turn", F.lit(0)) / turns_per_part)
    rows = with_ids(said, "conv_id", sizes).distinct().withColumn("block", block)
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("conv_id", "block").count().select(
        F.col("conv_id").alias("of"), F.col("block").alias("in"), F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start")
    )
    within = F.row_number().over(Window.partitionBy("conv_id", "block").orderBy("said"))
    placed = rows.withColumn("within", within).join(starts, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("block") == F.col("in")))
    part = F.floor((F.col("start") + F.col("within") - 1) / turns_per_part).cast("long")
    whole = with_ids(said, "conv_id", sizes, without=True).select("conv_id", F.lit(0).cast("long").alias("part"), "said")
    # used twice below
    return whole.unionByName(staged(placed.select("conv_id", part.alias("part"), "said"), "long-dialogues"))


def known_before(said: DataFrame, instructions: str, turns_before: int) -> DataFrame:
    """What each part of a conversation in several parts takes from the others: all earlier
    instructions with the last turns before it, and the speakers of the whole conversation."""
    several = said.groupBy("conv_id").agg(F.min("part").alias("least"), F.max("part").alias("most")).where("least < most")
    parts = with_ids(said, "conv_id", several.select("conv_id")).groupBy("conv_id", "part").agg(F.sort_array(F.collect_set("said")).alias("turns"))
    brief = parts.select(
        "conv_id",
        "part",
        F.filter("turns", lambda t: t["speaker"] == instructions).alias("told"),
        last_turns(F.col("turns"), turns_before).alias("latest"),
        F.array_distinct(F.transform("turns", lambda t: t["speaker"])).alias("speakers"),
    )
    whole = Window.partitionBy("conv_id")
    in_order = whole.orderBy("part")
    told = F.flatten(F.collect_list("told").over(in_order.rowsBetween(Window.unboundedPreceding, -1)))
    latest = F.flatten(F.collect_list("latest").over(in_order.rowsBetween(-turns_before, -1)))
    return brief.select(
        "conv_id",
        "part",
        F.sort_array(F.array_union(told, last_turns(latest, turns_before))).alias("before"),
        F.array_distinct(F.flatten(F.collect_list("speakers").over(whole))).alias("everyone"),
    )


def rotate_perspectives(
    turns: DataFrame,
    conversation_column: str = "conv_id",
    turn_column: str = "turn",
    speaker_column: str = "role",
    text_column: str = "text",
    instructions: str = "system",
    turns_per_part: int = 256,
    turns_before: int = 16,
) -> DataFrame:
    """Each dialogue from the view of each of its speakers.

    Returns conv_id, part, participant, rendered, masks, n_turns, n_learned, new_from. In ``rendered``,
    the participant's turns are headed ``<|assistant|>``, those of others
    ``<|user name=...|>`` and instructions ``<|system|>``; each ends in ``<|end|>``. ``masks``
    lists the character ranges (start from 0, end excluded) to learn from: the participant's
    texts with their end marks.

    Turns follow their number, then speaker and text. Repeated rows of a turn count once. A
    null or empty text renders as an empty turn; a null speaker is called ``unknown``; rows
    without a turn number come first. Text that looks like a mark loses its bar, so it can't
    open a turn. A conversation of more than ``turns_per_part`` turns is rendered in
    parts, each for everyone who speaks in the conversation. A part begins with all earlier
    instructions and the ``turns_before`` turns before it; these aren't learned from, nor
    counted in n_turns and n_learned. They end at character ``new_from``: what follows there in
    each part joins to the whole dialogue. Instructions have no perspective of their own: a
    conversation of nothing else gives no row. A null conversation id is a
    conversation. Other columns are ignored.
    """
    safe = lambda c: F.replace(F.coalesce(c.cast("string"), F.lit("")), F.lit("<|"), F.lit("<"))
    speaker = F.coalesce(F.nullif(F.trim(safe(F.col(speaker_column))), F.lit("")), F.lit("unknown"))
    said = F.struct(F.col(turn_column).alias("turn"), speaker.alias("speaker"), safe(F.col(text_column)).alias("text"))
    rows = in_parts(turns.select(F.col(conversation_column).alias("conv_id"), said.alias("said")), turns_per_part)
    dialogues = (
        rows.unionByName(known_before(rows, instructions, turns_before), allowMissingColumns=True)
        .groupBy("conv_id", "part")
        .agg(F.sort_array(F.collect_set("said")).alias("turns"), F.first("before", True).alias("before"), F.first("everyone", True).alias("everyone"))
    )
    speakers = F.array_sort(F.coalesce("everyone", F.array_distinct(F.transform("turns", lambda t: t["speaker"]))))
    before = F.coalesce("before", F.slice("turns", 1, 0))
    views = dialogues.select("conv_id", "part", "turns", before.alias("before"), F.explode(F.array_remove(speakers, instructions)).alias("participant"))

    def render(t: Column, new: bool) -> Column:
        own = t["speaker"] == F.col("participant")
        head = (
            F.when(own, F.lit("<|assistant|>"))
            .when(t["speaker"] == instructions, F.lit("<|system|>"))
            .otherwise(F.concat(F.lit("<|user name="), t["speaker"], F.lit("|>")))
        )
        body = F.concat(t["text"], F.lit("<|end|>"))
        return F.struct((own & F.lit(new)).alias("learned"), F.length(head).alias("head"), F.length(body).alias("body"), F.concat(head, body).alias("shown"))

    def add_range(done: Column, t: Column) -> Column:
        start = done["at"] + t["head"]
        span = F.array(F.struct(start.alias("start"), (start + t["body"]).alias("end")))
        return F.struct((start + t["body"]).alias("at"), F.when(t["learned"], F.concat(done["masks"], span)).otherwise(done["masks"]).alias("masks"))

    none = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("masks"))
    shown = views.withColumn("shown", F.concat(F.transform("before", lambda t: render(t, False)), F.transform("turns", lambda t: render(t, True))))
    return shown.select(
        "conv_id",
        "part",
        "participant",
        F.array_join(F.transform("shown", lambda t: t["shown"]), "").alias("rendered"),
        F.aggregate("shown", none, add_range)["masks"].alias("masks"),
        F.size("turns").alias("n_turns"),
        F.size(F.filter("shown", lambda t: t["learned"])).alias("n_learned"),
        F.aggregate(F.slice("shown", F.lit(1), F.size("before")), F.lit(0), lambda at, t: at + t["head"] + t["body"]).alias("new_from"),
    )
