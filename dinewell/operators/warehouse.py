"""The warehouse: four Parquet tables under one root folder.

* ``listings`` — the listing table, partitioned by ``filedate``;
* ``listings_staging`` — the 20 columns plus the extract each row came from;
* ``country_dim`` — country codes and names;
* ``run_log`` — one record per job step run.

Alerts for failed steps go to ``alerts``, extract lines that do not fit the
table to ``extract_quarantine``.  Tables are addressed by path, so
any Spark session (or a metastore, through :meth:`Warehouse.register`) can
read them.  A load replaces only the partitions present in its rows.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dinewell import schemas

TABLES = ("listings", "listings_staging", "country_dim", "run_log")

STAGING = T.StructType(schemas.LISTING.fields + [T.StructField("source_file", T.StringType(), True)])
COUNTRY_DIM = T.StructType(
    [
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("country_code", T.IntegerType(), True),
        T.StructField("country", T.StringType(), True),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "listings": schemas.LISTING_WITH_FILEDATE,
    "listings_staging": STAGING,
    "country_dim": COUNTRY_DIM,
    "run_log": schemas.STORED_RUN_LOG,
    "alerts": schemas.ALERT,
    "quarantine": schemas.LANDED_LINE,
    "extract_quarantine": schemas.EXTRACT_LINE,
}
PARTITIONS: dict[str, list[str]] = {"listings": ["filedate"]}
STAMP_FORMAT = "%Y%m%d_%H%M%S"


def hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def by_filedate(rows: DataFrame) -> DataFrame:
    """Bring the rows of each file date together before a partitioned write.

    Spark sizes the tasks at run time: small dates share one and a large date
    is split, so the number of files follows the data and not the number of
    tasks times dates.
    """
    return rows.sparkSession.sql("SELECT /*+ REBALANCE(filedate) */ * FROM {rows}", rows=rows)


class Warehouse:
    """Tables of one warehouse, stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def exists(self, table: str) -> bool:
        return path_exists(self.spark, self.path(table))

    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema (partition keys stay text)."""
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))

    def row_count(self, table: str) -> int:
        return self.read(table).count() if self.exists(table) else 0

    def _empty(self, table: str) -> DataFrame:
        return self.spark.createDataFrame([], SCHEMAS[table])

    def create_tables(self, tables=TABLES, database: str | None = None) -> None:
        """Create each table that is absent; existing tables and rows are kept.

        Creating a table makes its folder; reads use the declared schema, so an
        empty folder reads as an empty table.  Partitions already present under
        the listing folder are picked up on read, so an existing layout is
        registered without copying.
        """
        for table in tables:
            if not self.exists(table):
                fs, hpath = hadoop_path(self.spark, self.path(table))
                fs.mkdirs(hpath)
        if database:
            self.register(database, tables)

    def drop_tables(self, tables=TABLES, purge: bool = False, database: str | None = None) -> None:
        """Drop tables that exist.  With ``purge`` their rows are removed.

        With ``database`` the catalog entries are dropped too (a missing one is
        not an error).

        Tables are external: without purge the files stay and a later create
        over the same folder sees the old rows again.  Purging overwrites the
        table with zero rows, which also removes every partition.
        """
        if database:
            for table in tables:
                self.spark.sql(f"DROP TABLE IF EXISTS {database}.{table}")
        if not purge:
            return
        for table in tables:
            if self.exists(table):
                self._empty(table).write.mode("overwrite").parquet(self.path(table))

    def load_listings(self, rows: DataFrame) -> None:
        """Replace the whole listing table with ``rows`` (partitioned by filedate)."""
        rows = by_filedate(rows.select(*SCHEMAS["listings"].fieldNames()))
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy("filedate").parquet(self.path("listings"))

    def overwrite_partitions(self, rows: DataFrame) -> None:
        """Insert listing rows, replacing only the file dates present in ``rows``."""
        (
            by_filedate(rows.select(*SCHEMAS["listings"].fieldNames()))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("filedate")
            .parquet(self.path("listings"))
        )

    def replace(self, table: str, rows: DataFrame) -> None:
        """Replace an unpartitioned table with ``rows``."""
        rows.select(*SCHEMAS[table].fieldNames()).write.mode("overwrite").parquet(self.path(table))

    def append(self, table: str, rows: DataFrame) -> None:
        rows.select(*SCHEMAS[table].fieldNames()).write.mode("append").parquet(self.path(table))

    def snapshot(self, stamp: str) -> DataFrame:
        """Copy every existing table to ``<table>_<stamp>``; report rows copied.

        The copy keeps the partition layout and is independent of the live
        table, so a later drop, purge or reload leaves it unchanged.  Rows are
        counted while they are written.
        """
        rows = []
        for table in TABLES:
            if not self.exists(table):
                continue
            target = f"{table}_{stamp}"
            copied = Observation()
            rows_to_copy = self.read(table)
            if table in PARTITIONS:
                rows_to_copy = by_filedate(rows_to_copy)
            writer = rows_to_copy.observe(copied, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
            if table in PARTITIONS:
                writer = writer.partitionBy(*PARTITIONS[table])
            writer.parquet(self.path(target))
            rows.append((table, target, copied.get["rows"]))
        return self.spark.createDataFrame(rows, "table_name string, snapshot_name string, row_count bigint")

    def snapshot_stamps(self) -> dict[str, set[str]]:
        """The tables that each snapshot under the root holds, by the snapshot's stamp."""
        fs, root = hadoop_path(self.spark, self.root)
        found: dict[str, set[str]] = {}
        for name in [status.getPath().getName() for status in fs.listStatus(root)]:
            for table in TABLES:
                stamp = name.removeprefix(f"{table}_")
                if stamp != name and re.fullmatch(r"\d{8}_\d{6}", stamp):
                    found.setdefault(stamp, set()).add(table)
        return found

    def restore(self, restore_to: dt.datetime) -> str:
        """Replace every live table by its copy in the newest snapshot taken at or before ``restore_to``.

        Returns the stamp of that snapshot.  Snapshots stay as they are, so a
        restore can be repeated after a failure.  Without a snapshot that old,
        or if it lacks one of the live tables, nothing changes and the call
        raises ``LookupError``.
        """
        snapshots = self.snapshot_stamps()
        stamp = max((s for s in snapshots if s <= restore_to.strftime(STAMP_FORMAT)), default=None)
        if stamp is None:
            raise LookupError(f"no snapshot taken at or before {restore_to} in {self.root}")
        missing = {t for t in TABLES if self.exists(t)} - snapshots[stamp]
        if missing:
            raise LookupError(f"snapshot {stamp} holds no copy of {', '.join(sorted(missing))}")
        for table in sorted(snapshots[stamp]):
            copy = self.spark.read.schema(SCHEMAS[table]).parquet(self.path(f"{table}_{stamp}"))
            if table == "listings":
                self.load_listings(copy)
            else:
                self.replace(table, copy)
        return stamp

    def table_counts(self, tables=TABLES, database: str | None = None) -> DataFrame:
        """Rows per table, counted through the catalog when ``database`` is given."""
        if database:
            rows = [(t, self.spark.table(f"{database}.{t}").count()) for t in tables]
        else:
            rows = [(t, self.row_count(t)) for t in tables]
        return self.spark.createDataFrame(rows, "table_name string, row_count bigint")

    def register(self, database: str, tables=TABLES) -> None:
        """Expose the tables in the session catalog as external tables.

        Partition folders already under the listing table are registered, so
        rows loaded before the table existed in the catalog are visible.
        """
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        for table in tables:
            if not self.exists(table):
                continue
            ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS[table].fields)
            part = f" PARTITIONED BY ({', '.join(PARTITIONS[table])})" if table in PARTITIONS else ""
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {database}.{table} ({ddl}) USING parquet{part} LOCATION '{self.path(table)}'"
            )
            if table in PARTITIONS:
                self.spark.catalog.recoverPartitions(f"{database}.{table}")
