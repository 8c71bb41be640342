"""Top-k per group and exact rank statistics that stay balanced under skew.

A window partitioned by a hot key puts the whole key in one task.  These
helpers first reduce inside (key, salt) sub-groups, so the final per-key window
only sees ``k * salt_buckets`` rows, and compute ranks from per-value counts
instead of sorting every row of a key together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SALT_BUCKETS = 32


def top_k_per_group(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    k: int,
    rank_col: str = "rank",
    salt_cols: list[str] | None = None,
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered from 1.

    ``order`` must be a total order (end with a unique column) so the result
    is deterministic.  Rows are first cut to the top ``k`` of each
    (group, salt) sub-group, where the salt hashes ``salt_cols``.
    """
    salt_on = salt_cols or df.columns
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*salt_on), F.lit(salt_buckets)))
    local = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    survivors = salted.withColumn("_local", F.row_number().over(local)).where(F.col("_local") <= k)
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return (
        survivors.withColumn(rank_col, F.row_number().over(final).cast("int"))
        .where(F.col(rank_col) <= k)
        .drop("_salt", "_local")
    )


def value_ranks(df: DataFrame, group_cols: list[str], value_col: str) -> DataFrame:
    """Per group and distinct value: ``n`` (group size), ``below`` (rows with a smaller value) and ``count``.

    Rows are first counted per (group, value); the running sum runs over the
    distinct values of a group, not over its rows.
    """
    counts = df.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy(*group_cols).orderBy(value_col)
    return (
        counts.withColumn("_upto", F.sum("count").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .withColumn("n", F.sum("count").over(Window.partitionBy(*group_cols)))
        .withColumn("below", F.col("_upto") - F.col("count"))
        .drop("_upto")
    )


def lower_median(df: DataFrame, group_cols: list[str], value_col: str) -> DataFrame:
    """The smallest value with at least half of the group's rows at or below it."""
    ranks = value_ranks(df, group_cols, value_col)
    qualifying = ranks.where((F.col("below") + F.col("count")) * 2 >= F.col("n"))
    return qualifying.groupBy(*group_cols).agg(F.min(value_col).alias("median"))


def running_sum(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    value_col: str,
    out_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Running sum of ``value_col`` in ``order_cols`` order within each group, for rows up to and including each row.

    Works without putting a large group (or, with no group columns, the whole
    table) in one task: rows are range-partitioned on group and order columns,
    each range partition computes its local running sums, and per-partition
    totals (one row per group and partition) give every partition the offset
    of the ranges before it.  Rows with equal group and order values fall in
    one range partition.
    """
    from dinewell.operators.joins import checkpointed

    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*group_cols, *order_cols]
    ranged = checkpointed(df.repartitionByRange(n, *keys).withColumn("_part", F.spark_partition_id()))
    local_w = (
        Window.partitionBy("_part", *group_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = ranged.withColumn("_local", F.sum(value_col).over(local_w))
    totals = ranged.groupBy(*group_cols, "_part").agg(F.sum(value_col).alias("_total"))
    offset_w = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_total").over(offset_w), F.lit(0))).drop("_total")
    joined = local.join(offsets, [*group_cols, "_part"]) if group_cols else local.join(F.broadcast(offsets), "_part")
    return joined.withColumn(out_col, F.col("_local") + F.col("_offset")).drop("_local", "_offset", "_part")
