"""Totals over many time ranges follow events and requests, not their pairs.

All events and requests are made up for the tests.
"""

import datetime as dt
import os
import re
import tempfile

from pyspark.sql import functions as F

from depotflow.operators import history, ranges, requests
from fixture import _rows, fixture_tables

T = dt.datetime


def test_requests_take_whole_slots_of_the_log_and_test_only_their_ends(spark, monkeypatch):
    monkeypatch.setattr(requests, "EVENTS_PER_SLOT", 50)
    start = T(2024, 1, 1)
    # One event in 100 has no action, some share a time, and one has a wrong clock.
    seconds = F.when(F.col("id") == 7, 2e11).otherwise(F.floor(F.pmod(F.xxhash64("id"), F.lit(900_000)) / 7.0))
    logs = spark.range(3000).select("id", F.timestamp_seconds(1704067200 + seconds).cast("timestamp_ntz").alias("created_at"),
                                    F.when(F.col("id") % 100 > 0, F.concat(F.lit("a"), F.col("id") % 3)).alias("action"))
    spans = [(0, 130_000), (500, 500), (900, 100), (40_000, 90_000), (-1e9, 1e9), (-9e8, 60_000.5), (1e9, 2e9)]
    asked = [(i, "orders_logs", start + dt.timedelta(seconds=lo), start + dt.timedelta(seconds=hi), action, None)
             for i, (lo, hi, action) in enumerate((lo, hi, action) for lo, hi in spans for action in (None, "a1", "none such"))]
    intake = spark.createDataFrame(asked, "job_id long, kind string, range_lo timestamp_ntz, range_hi timestamp_ntz, action string, reason string")
    pairs = requests.range_request_pairs(intake, logs)
    want = sorted((job, r.id) for job, _, lo, hi, action, _ in asked for r in logs.collect()
                  if lo <= r.created_at <= hi and action in (None, r.action))
    assert len(want) > 10_000 and sorted(map(tuple, pairs.collect())) == want
    assert requests.range_request_pairs(intake, logs.limit(0)).isEmpty()
    # Most pairs come out of lists, not out of a test of each event.
    plan = pairs._jdf.queryExecution().optimizedPlan().toString()
    assert "explode(_events" in plan, plan


def test_a_range_of_a_year_is_made_of_few_cells(spark):
    year = spark.createDataFrame([(T(2024, 1, 1, 0, 7), T(2024, 12, 30, 9, 41))], "range_lo timestamp_ntz, range_hi timestamp_ntz")
    cells = ranges.range_cells(year, 0, 10**8).collect()
    assert len(cells) < 100
    covered = sorted((c.cell * c["size"], (c.cell + 1) * c["size"]) for c in cells if c["size"])
    assert all(a[1] == b[0] for a, b in zip(covered, covered[1:]))
    assert (covered[-1][1] - covered[0][0]) * 60 == (year.first().range_hi - year.first().range_lo).total_seconds()


def test_events_of_delivered_reports_are_counted_where_they_are_matched(spark):
    t = fixture_tables(spark)
    changes = _rows(spark, "export_job_changes", [(1, 7, "done", None, T(2024, 1, 1, 6, 0, 10))])
    stale = history.stale_activity_reports(t.export_jobs, changes, t.orders_logs)
    assert [(r.job_id, r.events, r.missing_events) for r in stale.collect()] == [(7, 7, 5)]
    plan = stale._jdf.queryExecution().optimizedPlan().toString()
    # No other join lies between the match of ranges and the count.
    assert re.search(r"Aggregate \[job_id[^\n]*\n([^\n]*Project[^\n]*\n)?[^\n]*Join Inner[^\n]*_log_day", plan), plan
