"""Render logged conversations as chat text, each snapshot of a growing conversation once.

Chat logs often store a conversation again after every turn, so most logged
conversations are a prefix of a longer one. A rolling hash of the turns so far names
every prefix; a conversation whose hash is a prefix of a longer one is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored

#: Turns that are hashed and rendered together; a longer conversation is rendered in several parts.
TURNS_PER_PART = 256
TURN = "concat('<|im_start|>', coalesce(role, ''), '\\n', coalesce(text, ''), '<|im_end|>\\n')"


def maximal_chats(turns: DataFrame) -> DataFrame:
    """(conv_id, n_turns, part, text) of every conversation that is no prefix of another.

    `turns` has conv_id, turn, role and text; other columns are ignored. Turns are in the order of `turn`,
    nulls last, ties by content; a repeated row counts once. Roles and texts must be equal for turns to be
    equal, a null to a null only; it is rendered as empty. Of equal conversations that with the smallest
    conv_id stays. Rows without a conv_id belong to no conversation and are left out. `text` holds
    TURNS_PER_PART turns at most, so `part` is 0 for all but very long conversations.
    """
    placed = stored(_placed(turns), "chat-turns")
    earlier = Window.partitionBy("conv_id", "part").orderBy("place")
    prefixes = stored(
        placed.withColumn("inside_a", F.expr("bit_xor(hash_a)").over(earlier))
        .withColumn("inside_b", F.expr("bit_xor(hash_b)").over(earlier))
        .join(_before_parts(placed), ["conv_id", "part"])
        .select(
            "conv_id", (F.col("place") + 1).alias("length"), "n_turns",
            F.expr("before_a ^ inside_a").alias("prefix_a"), F.expr("before_b ^ inside_b").alias("prefix_b"),
        ),
        "chat-prefixes",
    )
    whole = ["length", "prefix_a", "prefix_b"]
    conversations = prefixes.where("length = n_turns").groupBy(whole).agg(F.min("conv_id").alias("conv_id"))
    longer = prefixes.where("length < n_turns").select(whole).distinct()
    kept = conversations.join(longer, whole, "left_anti").select("conv_id")
    return (
        placed.join(kept, "conv_id", "left_semi")
        .groupBy("conv_id", "n_turns", "part")
        .agg(F.sort_array(F.collect_list(F.struct("place", "rendered"))).alias("turns"))
        .select("conv_id", "n_turns", "part", F.expr("array_join(transform(turns, t -> t.rendered), '')").alias("text"))
    )


def _placed(turns: DataFrame) -> DataFrame:
    """Every turn with its place in its conversation, the part it belongs to, and two hashes of place and content.

    Places are counted in runs of neighbouring turn numbers first, so that no task holds a whole long conversation.
    """
    rows = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", "role", "text").distinct()
    rows = rows.withColumn("run", F.expr(f"coalesce(floor(turn / {TURNS_PER_PART}), {2**62})"))
    before = Window.partitionBy("conv_id").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = rows.groupBy("conv_id", "run").agg(F.count("*").alias("rows"))
    runs = runs.select(
        "conv_id", "run", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"),
        F.sum("rows").over(Window.partitionBy("conv_id")).alias("n_turns"),
    )
    inside = Window.partitionBy("conv_id", "run").orderBy("turn", "role", "text")
    return (
        rows.withColumn("nth", F.row_number().over(inside))
        .join(runs, ["conv_id", "run"])
        .withColumn("place", F.col("start") + F.col("nth") - 1)
        .select(
            "conv_id", "n_turns", "place", F.floor(F.col("place") / TURNS_PER_PART).alias("part"), F.expr(TURN).alias("rendered"),
            F.expr("xxhash64(place, role IS NULL, role, text IS NULL, text)").alias("hash_a"),
            F.expr("xxhash64(text, text IS NULL, role, role IS NULL, place, 'second')").alias("hash_b"),
        )
    )


def _before_parts(placed: DataFrame) -> DataFrame:
    """The combined hashes of all turns before each part."""
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("conv_id", "part").agg(F.expr("bit_xor(hash_a)").alias("a"), F.expr("bit_xor(hash_b)").alias("b"))
    return parts.select(
        "conv_id", "part", F.coalesce(F.expr("bit_xor(a)").over(before), F.lit(0)).alias("before_a"),
        F.coalesce(F.expr("bit_xor(b)").over(before), F.lit(0)).alias("before_b"),
    )
