"""Conversations as rows of one turn each, gathered into one row per conversation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def gather_turns(rows: DataFrame, id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its id and `turns`, an array of (role, text) in the order of `turn`.

    A missing turn number comes first. Turns of one number stand in the order of role and text, and
    repeated rows stay. A missing role or text is empty. Rows without an id form one conversation.
    Other columns are not read. A conversation has to fit into one row, as it is one training text."""
    part = F.struct(
        F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text")
    )
    gathered = rows.select(F.col(id).alias("id"), part.alias("part")).groupBy("id").agg(F.sort_array(F.collect_list("part")).alias("parts"))
    turns = F.transform("parts", lambda p: F.struct(p["role"].alias("role"), p["text"].alias("text")))
    return gathered.select(F.col("id").alias(id), turns.alias("turns"))
