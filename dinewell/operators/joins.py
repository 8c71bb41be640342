"""Joins against a side whose size is checked before it is broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinewell.session import checkpoint_root


def checkpointed(df: DataFrame) -> DataFrame:
    """Write a derived table to the shared checkpoint folder and continue from it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint a derived table to shared storage and count its rows.

    The reliable checkpoint cuts lineage, so a lost executor does not force the
    whole upstream scan to be recomputed.
    """
    checkpoint_root(df.sparkSession)
    stored = df.checkpoint(eager=True)
    return stored, stored.count()


def join_small(large: DataFrame, small: DataFrame, on, how: str, max_broadcast_rows: int) -> DataFrame:
    """Join ``large`` with a derived ``small`` side.

    ``small`` is materialized and counted first.  It is broadcast only when its
    row count is within ``max_broadcast_rows``; beyond that the join falls back
    to a regular shuffle join planned by Spark.
    """
    return join_stored(large, checkpointed(small), on, how, max_broadcast_rows)


def join_stored(large: DataFrame, stored: DataFrame, on, how: str, max_broadcast_rows: int) -> DataFrame:
    """As :func:`join_small`, for a small side that is stored already and needs only be counted."""
    side = F.broadcast(stored) if stored.count() <= max_broadcast_rows else stored
    return large.join(side, on, how)
