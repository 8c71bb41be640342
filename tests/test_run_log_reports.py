"""Run-log reports on a few made-up log lines, with the expected rows worked out by hand."""

from dinewell.plans import runlog


def log(spark, folder, *runs):
    """A folder of tables with one log line per run: id, start, end and status."""
    lines = [("log.log", n, f"{job},module_1,NA,{start},{end},{status}") for n, (job, start, end, status) in enumerate(runs)]
    spark.createDataFrame(lines, "log_file string, line_no int, line string").write.parquet(f"{folder}/run_log_lines.parquet")
    return folder


def test_a_run_with_a_mistyped_end_year_overlaps_all_later_runs(spark, scratch):
    folder = log(
        spark,
        scratch,
        ("1", "2023-04-01_10:00:00", "9023-04-01_10:05:00", "SUCCESS"),
        ("2", "2023-04-01_10:30:00", "2023-04-01_11:00:00", "SUCCESS"),
        ("3", "2023-04-01_11:00:00", "2023-04-01_11:10:00", "SUCCESS"),
        ("4", "2023-05-01_00:00:00", "2023-05-01_00:00:00", "SUCCESS"),
        ("5", "2023-03-01_00:00:00", "2023-03-01_09:00:00", "SUCCESS"),
    )
    pairs = [(row.job_id_a, row.job_id_b) for row in runlog.overlapping_runs(spark, folder).collect()]
    assert sorted(pairs) == [("1", "2"), ("1", "3"), ("1", "4"), ("2", "3")]


def test_streaks_of_failures_end_at_a_success(spark, scratch):
    days = ["FAILED", "FAILED", "SUCCESS", "FAILED", "SUCCESS", "FAILED", "FAILED", "FAILED"]
    runs = [(str(n), f"2023-04-0{n}_10:00:00", f"2023-04-0{n}_11:00:00", status) for n, status in enumerate(days, 1)]
    rows = [tuple(row) for row in runlog.failure_streaks(spark, log(spark, scratch, *runs)).collect()]
    assert sorted(rows) == [("module_1", "2023-04-01_10:00:00", "2023-04-02_10:00:00", 2), ("module_1", "2023-04-06_10:00:00", "2023-04-08_10:00:00", 3)]
