"""Chat logs to training text: drop snapshots of conversations that went on, then render the rest.

A chat service often logs a conversation anew after every turn. Each turn gets a hash of everything
up to it, so a conversation whose last hash also occurs inside a longer one is a snapshot of it.
Long conversations are hashed and rendered in blocks of turns; only the finished text is put together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 64  # turn numbers per block
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"  # ChatML turn marks


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """Each (conv_id, block) with its sorted turns and, per turn, a 128-bit hash of all turns up to it.

    Turn hashes hold the turn's number, role and text, and combine by exclusive or: within a block
    turn by turn, and over the earlier blocks of the conversation through one value per block.
    """
    block = F.floor(F.coalesce("turn", F.lit(0)) / BLOCK)
    rows = (turns.where(F.col("conv_id").isNotNull()).groupBy("conv_id", block.alias("block"))
            .agg(F.array_sort(F.collect_set(F.struct("turn", "role", "text"))).alias("turns")))
    name = lambda salt: lambda t: F.xxhash64(F.lit(salt), t["turn"], F.coalesce(t["role"], F.lit("\0")), F.coalesce(t["text"], F.lit("\0")))
    running = lambda salt: F.aggregate(F.transform("turns", name(salt)), F.array().cast("array<bigint>"),
                                       lambda done, x: F.array_append(done, x.bitwiseXOR(F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0).cast("long")))))
    rows = rows.withColumn("a", running(1)).withColumn("b", running(2)).withColumn("size", F.size("turns"))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.select("conv_id", "block", F.element_at("a", -1).alias("a"), F.element_at("b", -1).alias("b"), "size")
    before = sums.select("conv_id", "block", *(F.coalesce(F.bit_xor(c).over(earlier), F.lit(0).cast("long")).alias(f"{c}_before") for c in "ab"),
                         F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("turns_before"))
    return rows.join(before, ["conv_id", "block"]).select(
        "conv_id", "block", "turns", "turns_before",
        F.transform("a", lambda x: x.bitwiseXOR(F.col("a_before"))).alias("a"),
        F.transform("b", lambda x: x.bitwiseXOR(F.col("b_before"))).alias("b"))


def maximal_conversations(hashed: DataFrame) -> DataFrame:
    """Ids of conversations that are no snapshot: of equal ones the smallest id stays."""
    points = hashed.select("conv_id", F.posexplode(F.arrays_zip("a", "b")).alias("at", "h"), "turns_before").select(
        "conv_id", F.col("h.a").alias("a"), F.col("h.b").alias("b"), (F.col("turns_before") + F.col("at") + 1).alias("depth"))
    ends = points.groupBy("conv_id").agg(F.max_by(F.struct("a", "b"), "depth").alias("h"), F.max("depth").alias("depth"))
    ends = ends.select("conv_id", "h.a", "h.b", "depth")
    inner = points.join(ends.select("conv_id", F.col("depth").alias("length")), "conv_id").where("depth < length").select("a", "b", "depth").distinct()
    first = ends.groupBy("a", "b", "depth").agg(F.min("conv_id").alias("conv_id"))
    return first.join(inner, ["a", "b", "depth"], "left_anti").select("conv_id")


def chat_texts(turns: DataFrame) -> DataFrame:
    """Render the maximal conversations of (conv_id, turn, role, text) rows.

    One row per conversation: conv_id, n_turns, text. Repeated turns count once; turns with equal
    numbers are ordered by role and text; a null role is written as ``user`` and a null text as an
    empty one; rows without conv_id are left out.
    """
    hashed = prefix_hashes(turns)
    line = lambda t: F.concat(F.lit(OPEN), F.coalesce(t["role"], F.lit("user")), F.lit("\n"), F.coalesce(t["text"], F.lit("")), F.lit(f"{CLOSE}\n"))
    blocks = hashed.join(maximal_conversations(hashed), "conv_id", "left_semi").select(
        "conv_id", "block", F.size("turns").alias("n"), F.array_join(F.transform("turns", line), "").alias("text"))
    whole = blocks.groupBy("conv_id").agg(F.sum("n").alias("n_turns"), F.array_sort(F.collect_list(F.struct("block", "text"))).alias("blocks"))
    return whole.select("conv_id", "n_turns", F.array_join("blocks.text", "").alias("text"))
