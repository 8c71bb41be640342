"""Access to the raw input tables stored as Parquet in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer splits than the cluster has cores.

    Parsing page bodies is CPU-bound; a table stored as a few large row
    groups would otherwise be parsed by a few tasks.  A large table already
    has more splits than cores and is left as it is, so no shuffle is added
    at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_landed_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed page lines, spread over the cluster's cores for parsing."""
    return spread(read_table(spark, tables_dir, "search_pages"))
