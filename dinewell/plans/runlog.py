"""Jobs over run-log files (``run_log_lines``) and the alerts derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinewell.functions.dates import epoch_seconds_of_wall_clock, parse_log_time
from dinewell.operators.audit import failure_alerts as alerts_of
from dinewell.operators.audit import run_records as records_of
from dinewell.operators.joins import checkpointed
from dinewell.operators.ranking import running_sum
from dinewell.schemas import RUN_LOG_COLUMNS
from dinewell.sources.runlog import distinct_records, parse_run_log_lines
from dinewell.sources.tables import read_table


def run_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "run_log_lines")


def parsed_run_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-empty run-log line as ``log_file, line_no`` plus six strings."""
    return parse_run_log_lines(run_log_lines(spark, tables_dir))


def failure_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert per distinct FAILED record, written to the alert table and read back."""
    from dinewell.operators.warehouse import Warehouse
    from dinewell.session import new_work_dir

    wh = Warehouse(spark, new_work_dir(spark, "alerts") + "/warehouse")
    wh.append("alerts", alerts_of(parsed_run_log(spark, tables_dir)))
    return wh.read("alerts")


def timed_records(records: DataFrame) -> DataFrame:
    """Distinct records with parsed UTC start/end and duration in seconds."""
    start = parse_log_time(F.col("start_time"))
    end = parse_log_time(F.col("end_time"))
    return (
        distinct_records(records)
        .withColumn("_start", start)
        .withColumn("_end", end)
        .withColumn("_start_s", epoch_seconds_of_wall_clock(F.col("_start")))
        .withColumn("_end_s", epoch_seconds_of_wall_clock(F.col("_end")))
        .withColumn("_duration", F.col("_end_s") - F.col("_start_s"))
    )


def run_durations_by_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per start date and step: runs, failures, average and longest duration."""
    t = timed_records(parsed_run_log(spark, tables_dir)).where(F.col("_start").isNotNull())
    usable = F.when(F.col("_duration") >= 0, F.col("_duration"))
    return t.groupBy(F.to_date("_start").alias("run_date"), "job_step").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "FAILED").alias("failures"),
        F.avg(usable).cast("double").alias("avg_duration_s"),
        F.max(usable).cast("bigint").alias("max_duration_s"),
    )


def job_id_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split job ids into their ddMMyyMM date part and epoch seconds and check the start."""
    t = timed_records(parsed_run_log(spark, tables_dir)).where(F.col("job_id").rlike(r"^[0-9]{9,}$"))
    date_text = F.concat(F.lit("20"), F.substring("job_id", 5, 2), F.lit("-"), F.substring("job_id", 3, 2), F.lit("-"), F.substring("job_id", 1, 2))
    epoch = F.substring(F.col("job_id"), 9, 1 << 20).try_cast("bigint")
    return t.select(
        *RUN_LOG_COLUMNS,
        F.try_to_date(date_text, "yyyy-MM-dd").alias("id_date"),
        epoch.alias("epoch_s"),
        F.coalesce(epoch == F.col("_start_s"), F.lit(False)).alias("start_matches"),
    )


def failure_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximal runs of two or more consecutive FAILED records per step.

    Failed records with equally many other records before them form a streak.
    The running count works over range partitions, so no task holds a whole step.
    """
    t = timed_records(parsed_run_log(spark, tables_dir)).where(F.col("_start").isNotNull())
    order = ["_start", "job_id", "job_step", "command", "start_time", "end_time", "status"]
    failed = F.coalesce(F.col("status") == "FAILED", F.lit(False))
    counted = running_sum(t.withColumn("other", (~failed).cast("int")), [], ["job_step", *order], "other", "streak")
    return (
        counted.where(failed)
        .groupBy("job_step", "streak")
        .agg(
            F.min_by("start_time", F.struct(*order)).alias("first_start"),
            F.max_by("start_time", F.struct(*order)).alias("last_start"),
            F.count(F.lit(1)).alias("failures"),
        )
        .where(F.col("failures") >= 2)
        .select("job_step", "first_start", "last_start", "failures")
    )


def overlapping_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of runs of one step whose time spans overlap.

    Of two overlapping runs, the later start lies within the earlier run's
    span.  Each span takes the smallest power of two of seconds (about an hour
    at least) that exceeds its length as its bucket width, so it touches at
    most two buckets however long it is, and each pair meets in one of them.
    """
    t = timed_records(parsed_run_log(spark, tables_dir)).where(
        F.col("_start").isNotNull() & F.col("_end").isNotNull() & (F.col("_end_s") >= F.col("_start_s"))
    )
    width = F.greatest(F.lit(12), F.length(F.bin(F.col("_end_s") - F.col("_start_s"))))
    t = checkpointed(t.select("job_step", "job_id", "start_time", "_start_s", "_end_s", width.alias("width"), F.struct(*RUN_LOG_COLUMNS).alias("rec")))
    widths = [row.width for row in t.select("width").distinct().collect()]  # at most one for each bit of a time
    bucket = lambda time: F.expr(f"shiftright({time}, width)")
    a = t.withColumn("bucket", F.explode(F.sequence(bucket("_start_s"), bucket("_end_s")))).alias("a")
    b = t.withColumn("width", F.explode(F.lit(widths).cast("array<int>"))).withColumn("bucket", bucket("_start_s")).alias("b")
    same_start = F.col("a._start_s") == F.col("b._start_s")
    earlier = (
        (F.col("a._start_s") < F.col("b._start_s"))
        | (same_start & (F.col("a.job_id") < F.col("b.job_id")))
        | (same_start & (F.col("a.job_id") == F.col("b.job_id")) & (F.to_json("a.rec") < F.to_json("b.rec")))
    )
    meets = [F.col(f"a.{name}") == F.col(f"b.{name}") for name in ("job_step", "width", "bucket")]
    return a.join(b, [*meets, F.col("b._start_s") <= F.col("a._end_s"), earlier]).select(
        F.col("a.job_step").alias("job_step"),
        F.col("a.job_id").alias("job_id_a"),
        F.col("a.start_time").alias("start_a"),
        F.col("b.job_id").alias("job_id_b"),
        F.col("b.start_time").alias("start_b"),
    )


def run_log_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (log line, problem): extra fields, bad time, bad status, end before start."""
    rows = parse_run_log_lines(run_log_lines(spark, tables_dir), with_field_count=True)
    start = parse_log_time(F.col("start_time"))
    end = parse_log_time(F.col("end_time"))
    problems = F.array(
        F.when(F.col("field_count") > 6, F.lit("extra_fields")),
        F.when(start.isNull() | end.isNull(), F.lit("bad_time")),
        F.when(~F.coalesce(F.col("status").isin("SUCCESS", "FAILED"), F.lit(False)), F.lit("bad_status")),
        F.when(start.isNotNull() & end.isNotNull() & (end < start), F.lit("ends_before_start")),
    )
    return rows.select(
        F.col("log_file"), F.col("line_no").cast("int").alias("line_no"), "job_id", F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("problem")
    )


def run_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Step outcomes as run-log records; a step whose end was not noted ends when it started."""
    outcomes = read_table(spark, tables_dir, "step_outcomes")
    steps = outcomes.select(
        "outcome_id",
        F.col("started_at").alias("start"),
        F.coalesce("ended_at", "started_at").alias("end"),
        "job_step",
        "command",
        "failed",
    )
    return records_of(steps)
