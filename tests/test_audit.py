"""Run records, the run log and failure alerts."""

# Restaurant names, places, ids, log lines and JSON bodies below are made up for the tests.

import datetime as dt

import pytest

from dinewell.operators.audit import StepAudit, append_run_log, failure_alerts, run_records
from dinewell.schemas import RUN_LOG, RUN_LOG_COLUMNS

UTC = dt.timezone.utc


def test_run_record_format(spark):
    start = dt.datetime(2024, 1, 30, 10, 0, 0, tzinfo=UTC)
    steps = spark.createDataFrame(
        [(start, start + dt.timedelta(seconds=90), "module_1", "ingest", False),
         (start, start - dt.timedelta(seconds=5), "module_2", None, True)],
        "start timestamp, end timestamp, job_step string, command string, failed boolean",
    )
    rows = run_records(steps).collect()
    epoch = int(start.timestamp())
    assert rows[0].job_id == f"30012401{epoch}"
    assert rows[0].line == f"30012401{epoch},module_1,ingest,2024-01-30_10:00:00,2024-01-30_10:01:30,SUCCESS"
    assert rows[1].command == "NA" and rows[1].status == "FAILED" and rows[1].end_time == "2024-01-30_09:59:55"


def test_alerts_one_per_distinct_failed_record(spark):
    rec = ("1", "module_2", None, "2024-01-30_10:00:00", "2024-01-30_09:00:00", "FAILED")
    log = spark.createDataFrame([rec, rec, ("2", "module_1", "x", "a", "b", "SUCCESS"), ("3", "m", "x", "a", "b", "failed")], RUN_LOG)
    alerts = failure_alerts(log).collect()
    assert len(alerts) == 1
    assert alerts[0].subject == "module_2" and alerts[0].body == "Status :FAILED"
    assert alerts[0].detail == "1,module_2,,2024-01-30_10:00:00,2024-01-30_09:00:00,FAILED"


def test_skip_loaded_is_repeatable(spark, scratch):
    rec = ("1", "module_2", None, "s", "e", "FAILED")
    log = spark.createDataFrame([rec, rec, ("2", "module_1", "x", "s", "e", "SUCCESS")], RUN_LOG)
    append_run_log(log, f"{scratch}/run_log", skip_loaded=True)
    append_run_log(log, f"{scratch}/run_log", skip_loaded=True)
    assert spark.read.parquet(f"{scratch}/run_log").count() == 2
    append_run_log(log, f"{scratch}/plain")
    append_run_log(log, f"{scratch}/plain")
    assert spark.read.parquet(f"{scratch}/plain").count() == 6


def test_step_audit_logs_failure_and_alert(spark, scratch):
    audit = StepAudit(spark, f"{scratch}/run_log", f"{scratch}/alerts")
    with audit.step("module_1", "ok step"):
        pass
    with pytest.raises(RuntimeError):
        with audit.step("module_2", None):
            raise RuntimeError("boom")
    log = spark.read.schema(RUN_LOG).parquet(f"{scratch}/run_log").select(*RUN_LOG_COLUMNS).collect()
    assert sorted(r.status for r in log) == ["FAILED", "SUCCESS"]
    alerts = spark.read.parquet(f"{scratch}/alerts").collect()
    assert len(alerts) == 1 and alerts[0].subject == "module_2"
