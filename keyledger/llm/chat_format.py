"""Render chat logs for training, keeping only the longest snapshot of each conversation.

Chat systems often log a conversation again after every turn, so that most
logged conversations are the start of a longer one.  Every turn gets a
rolling hash of the conversation up to it.  A conversation whose last hash
also occurs in the middle of another is a snapshot of that one and is left
out by an anti-join.  Of equal conversations the one with the least id stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Turns (conv_id, turn, role, text) of the conversations that no other one continues: conv_id, n, role, text.

    ``n`` numbers the turns from 1 in the order of ``turn``; turns with equal
    numbers are ordered by role and text, nulls first.  Repeated rows count
    once, and turns without a ``conv_id`` belong to no conversation and are
    left out.  Null roles and texts are compared as nulls.  Other columns are
    ignored.
    """
    within = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    kept = turns.where("conv_id is not null").select("conv_id", "turn", "role", "text").distinct()
    numbered = kept.withColumn("n", F.row_number().over(within))
    hashed = F.xxhash64("n", F.col("role").isNull(), "role", F.col("text").isNull(), "text")
    rolling = numbered.withColumn("own", hashed).select(
        "conv_id",
        "n",
        F.bit_xor("own").over(within.rowsBetween(Window.unboundedPreceding, 0)).alias("so_far"),
        F.lead("n").over(within).isNull().alias("is_last"),
    )
    whole = rolling.where("is_last").groupBy("n", "so_far").agg(F.min("conv_id").alias("conv_id"))
    continued = rolling.where("not is_last").select("n", "so_far").distinct()
    maximal = whole.join(continued, ["n", "so_far"], "left_anti").select("conv_id")
    return numbered.join(maximal, "conv_id", "left_semi").select("conv_id", "n", "role", "text")


def render(turns: DataFrame) -> DataFrame:
    """One training text per conversation: conv_id, n_turns, text.

    A turn becomes ``<|role|>``, a line break, its text and ``<|end|>``; a
    null role is written as ``unknown`` and a null text as nothing.
    """
    turn = F.concat(F.lit("<|"), F.coalesce("role", F.lit("unknown")), F.lit("|>\n"), F.coalesce("text", F.lit("")), F.lit("<|end|>"))
    ordered = F.array_sort(F.collect_list(F.struct("n", turn.alias("said"))))
    return turns.groupBy("conv_id").agg(ordered.alias("turns")).select(
        "conv_id", F.size("turns").alias("n_turns"), F.array_join("turns.said", "\n").alias("text")
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every maximal conversation as one training text."""
    return render(maximal_conversations(spark.read.parquet(f"{data_dir}/conversations.parquet")))
