"""Collapsing cumulative chat logs before they are rendered for training.

Chat services often log a conversation again after every turn. Each conversation gets a
rolling hash of its turns; one whose full hash is the hash of a shorter part of another
conversation is a snapshot of it and goes. Everything is built from DataFrame functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.tables import corpus_table, settled

#: Turn numbers that are hashed together in one task.
PART_TURNS = 4096


def rolling_hashes(turns: DataFrame) -> DataFrame:
    """``turns`` without repeated rows, each with ``part`` and the hash pair ``upto`` of its
    conversation's turns up to it.

    A turn's own hash covers its number, role and text, so the exclusive or of the turns so
    far names them in their order. Long conversations are hashed in parts of PART_TURNS
    numbers, and the totals of earlier parts are added."""
    own = [F.xxhash64(F.lit(seed), "turn", F.col("role").isNull(), "role", F.col("text").isNull(), "text") for seed in (1, 2)]
    part = F.coalesce(F.floor(F.col("turn") / PART_TURNS), F.lit(-1)).alias("part")
    rows = turns.select("conv_id", part, "turn", "role", "text", own[0].alias("a"), own[1].alias("b")).distinct()
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("conv_id", "part").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    totals = totals.select("conv_id", "part", *(F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in "ab"))
    # Turns of one number are hashed together: a log may hold several, in no set order.
    sofar = Window.partitionBy("conv_id", "part").orderBy("turn")
    running = rows.select("*", *(F.bit_xor(c).over(sofar).alias(f"{c}_sofar") for c in "ab"))
    both = [F.col(f"{c}_before").bitwiseXOR(F.col(f"{c}_sofar")).alias(c) for c in "ab"]
    return running.join(totals, ["conv_id", "part"]).select("conv_id", "part", "turn", "role", "text", F.struct(*both).alias("upto"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The turns of conversations that are no snapshot of another one.

    ``turns`` has conv_id, turn, role and text, any of them null; other columns are
    ignored. Turns are compared with their numbers. Of equal conversations the one with the
    smallest id stays. Rows without a conv_id belong to no conversation and are left out."""
    hashed = settled(rolling_hashes(turns.where("conv_id IS NOT NULL")))
    last = F.max(F.struct("part", F.coalesce("turn", F.lit(-1)), "upto"))
    whole = hashed.groupBy("conv_id").agg(last["upto"].alias("upto"))
    heads = whole.groupBy("upto").agg(F.min("conv_id").alias("conv_id"))
    inner = hashed.join(whole.select("conv_id", F.col("upto").alias("full")), "conv_id").where("upto != full")
    kept = heads.join(inner.select("upto").distinct(), "upto", "left_anti")
    return hashed.drop("upto").join(kept.select("conv_id"), "conv_id", "left_semi")


def rendered(turns: DataFrame) -> DataFrame:
    """``(conv_id, n_turns, chat)``: each conversation in a plain chat format, a header with the
    role and then the text of each turn, in the order of the turn numbers, which may have
    gaps. A null role is ``unknown``, and a null text is empty."""
    line = F.concat(F.lit("<|"), F.coalesce("role", F.lit("unknown")), F.lit("|>\n"), F.coalesce("text", F.lit("")), F.lit("\n"))
    ordered = F.array_sort(F.collect_list(F.struct("turn", line.alias("line"))))
    return turns.groupBy("conv_id").agg(
        F.count("*").alias("n_turns"), F.array_join(F.transform(ordered, lambda x: x["line"]), "").alias("chat")
    )


def rendered_conversations_job(spark: SparkSession, tables: str) -> DataFrame:
    """The maximal conversations of ``conversations``, ready for training."""
    return rendered(maximal_conversations(corpus_table(spark, tables, "conversations")))
