"""Chat logs as training text, without the snapshots that a longer log repeats.

Services often log a conversation again after every turn. A rolling hash over
the turns gives each beginning of a conversation a number; a conversation whose
full hash is a beginning of a longer one is only a snapshot of it. Those are
anti-joined away before the turns that remain are rendered.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from starmart.sources.tables import read_table


def chatml(role: Column, text: Column) -> Column:
    """One turn in the ChatML layout."""
    return F.concat(F.lit("<|im_start|>"), role, F.lit("\n"), text, F.lit("<|im_end|>\n"))


@F.pandas_udf(ArrayType(StringType()))
def _prefix_hashes(conversations: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in conversations:
        rows = []
        for turns in batch:
            state, hashes = hashlib.blake2b(digest_size=16), []
            for turn in turns:
                state.update(turn.encode())
                hashes.append(state.copy().hexdigest())
            rows.append(hashes)
        yield pd.Series(rows)


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``(conversation, conv_id, n_turns, copies)`` of the conversations that no longer one begins with.

    ``turns`` has ``conversation`` (any key), ``conv_id`` and ``order``, a
    struct to sort by, and ``turn_hash``. Of equal conversations the smallest
    ``conv_id`` stays; ``copies`` counts them.
    """
    whole = turns.groupBy("conversation").agg(
        F.min("conv_id").alias("conv_id"), F.sort_array(F.collect_list(F.struct("order", "turn_hash"))).alias("turns"))
    hashed = whole.select("conversation", "conv_id", _prefix_hashes("turns.turn_hash").alias("hashes")).checkpoint()
    full = hashed.groupBy(F.element_at("hashes", -1).alias("hash")).agg(
        F.min(F.struct("conv_id", "conversation")).alias("kept"), F.first(F.size("hashes")).alias("n_turns"),
        F.count(F.lit(1)).alias("copies"))
    beginnings = hashed.select(F.explode(F.slice("hashes", F.lit(1), F.size("hashes") - 1)).alias("hash")).distinct()
    return full.join(beginnings, "hash", "left_anti").select("kept.conversation", "kept.conv_id", "n_turns", "copies")


def render_conversations(logs: DataFrame) -> DataFrame:
    """``(conv_id, n_turns, copies, text)``: each maximal conversation in one text.

    ``logs`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns go by
    ``turn``, then role and text where numbers repeat; repeated rows count once,
    NULL roles and texts are empty. A row without ``conv_id`` is a conversation
    of one turn.
    """
    rows = logs.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                       F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("turn_hash", F.sha2(F.concat_ws("\0", "role", "text"), 256))
    alone = F.concat(F.lit("row "), F.coalesce(F.col("turn").cast("string"), F.lit("")), F.lit(" "), F.col("turn_hash"))
    rows = rows.withColumn("conversation", F.coalesce(F.col("conv_id").cast("string"), alone))
    order = F.struct("turn", "role", "turn_hash").alias("order")
    kept = maximal_conversations(rows.select("conversation", "conv_id", order, "turn_hash").distinct())
    parts = F.sort_array(F.collect_set(F.struct("turn", "role", "turn_hash", "text")))
    texts = (rows.join(kept.select("conversation", "n_turns", "copies"), "conversation")
             .groupBy("conversation", "n_turns", "copies").agg(F.min("conv_id").alias("conv_id"), parts.alias("parts")))
    return texts.select("conv_id", "n_turns", "copies", F.array_join(
        F.transform("parts", lambda t: chatml(t["role"], t["text"])), "").alias("text"))


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """All maximal conversations of the logs, rendered."""
    return render_conversations(read_table(spark, data_dir, "conversations"))
