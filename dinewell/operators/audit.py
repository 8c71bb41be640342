"""Run records and failure alerts.

Every job step appends one run-log record ``job_id, job_step, command,
start_time, end_time, status``; a FAILED record raises one alert whose subject
is the step, whose body is a status line and whose detail is the record.
"""

from __future__ import annotations

import contextlib
import datetime as dt
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dinewell.functions.dates import format_log_time, utc_wall_clock
from dinewell.operators.warehouse import path_exists
from dinewell.schemas import RUN_LOG, RUN_LOG_COLUMNS, STORED_RUN_LOG

FAILED_BODY = "Status :FAILED"


def record_line(cols: list[Column]) -> Column:
    """Fields joined by commas, NULL fields as empty text."""
    return F.concat_ws(",", *[F.coalesce(c, F.lit("")) for c in cols])


def failure_alerts(records: DataFrame) -> DataFrame:
    """One alert per distinct record whose status is exactly FAILED."""
    failed = records.where(F.col("status") == F.lit("FAILED")).select(*RUN_LOG_COLUMNS).distinct()
    return failed.select(
        "job_id",
        F.col("job_step").alias("subject"),
        F.lit(FAILED_BODY).alias("body"),
        record_line([F.col(c) for c in RUN_LOG_COLUMNS]).alias("detail"),
    )


def job_id(start: Column) -> Column:
    """``ddMMyyMM`` of the UTC start (month written twice) followed by epoch seconds."""
    date = utc_wall_clock(start).cast("string")
    day, month, year = F.substring(date, 9, 2), F.substring(date, 6, 2), F.substring(date, 3, 2)
    return F.concat(day, month, year, month, F.unix_seconds(start).cast("string"))


def run_records(steps: DataFrame) -> DataFrame:
    """Step outcomes ``(start, end, job_step, command, failed)`` to run-log records.

    ``start`` and ``end`` are instants; the record keeps any other columns of
    ``steps`` in front and adds the six fields and the comma-joined ``line``.
    """
    extra = [c for c in steps.columns if c not in ("start", "end", "job_step", "command", "failed")]
    fields = [
        job_id(F.col("start")).alias("job_id"),
        F.col("job_step"),
        F.coalesce(F.col("command"), F.lit("NA")).alias("command"),
        format_log_time(F.col("start")).alias("start_time"),
        format_log_time(F.col("end")).alias("end_time"),
        F.when(F.col("failed"), F.lit("FAILED")).otherwise(F.lit("SUCCESS")).alias("status"),
    ]
    out = steps.select(*extra, *fields)
    return out.withColumn("line", record_line([F.col(c) for c in RUN_LOG_COLUMNS]))


def append_run_log(records: DataFrame, path: str, skip_loaded: bool = False) -> None:
    """Append six-field records to the run-log table stored at ``path``.

    Where ``records`` name the ``log_file`` and ``line_no`` they came from,
    those are stored too.
    With ``skip_loaded`` only records the table does not hold yet are written
    (all six fields compared, NULL equal to NULL), and duplicates inside the
    batch collapse, so loading the same lines again adds nothing.
    """
    spark = records.sparkSession
    batch = records.select(*[c for c in STORED_RUN_LOG.fieldNames() if c in records.columns])
    if skip_loaded:
        batch = batch.select(*RUN_LOG_COLUMNS).distinct()
        existing = _read_or_empty(spark, path)
        cond = [batch[c].eqNullSafe(existing[c]) for c in RUN_LOG_COLUMNS]
        batch = batch.join(existing, cond, "left_anti")
    batch.write.mode("append").parquet(path)


def _read_or_empty(spark: SparkSession, path: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], RUN_LOG)
    return spark.read.schema(RUN_LOG).parquet(path)


class StepAudit:
    """Log one run-log record per job step, and an alert when it fails.

    The record is written whatever the outcome; on failure an alert row is
    written and the error propagates.
    """

    def __init__(self, spark: SparkSession, run_log_path: str, alerts_path: str, clock=None):
        self.spark = spark
        self.run_log_path = run_log_path
        self.alerts_path = alerts_path
        self.clock = clock or (lambda: dt.datetime.now(dt.timezone.utc))

    @contextlib.contextmanager
    def step(self, job_step: str, command: str | None = None) -> Iterator[None]:
        """Log the enclosed work as one run of ``job_step``."""
        with self.steps(job_step, [command]):
            yield

    @contextlib.contextmanager
    def steps(self, job_step: str, commands: list[str | None]) -> Iterator[None]:
        """Log the enclosed work as one run per command, all with its start, end and outcome."""
        start = self.clock()
        failed = False
        try:
            yield
        except BaseException:
            failed = True
            raise
        finally:
            end = self.clock()
            steps = self.spark.createDataFrame(
                [(start, end, job_step, command, failed) for command in commands],
                "start timestamp, end timestamp, job_step string, command string, failed boolean",
            )
            records = run_records(steps).select(*RUN_LOG_COLUMNS)
            append_run_log(records, self.run_log_path)
            if failed:
                failure_alerts(records).write.mode("append").parquet(self.alerts_path)
