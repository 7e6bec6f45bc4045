"""Gaps on large wide frames, reruns on changed tables, odd payloads, local time zones.

All rows and payloads are made up for the tests.
"""

import datetime as dt
import os
import re
import subprocess
import sys
import tempfile

import pytest
from pyspark.sql import functions as F

from depotflow.functions.params import parse_payload
from depotflow.operators import analytics
from depotflow.operators.sequence import with_gaps
from depotflow.sources import sinks
from fixture import _rows, fixture_tables


def test_gaps_of_a_large_wide_frame_with_all_columns_written(spark):
    wide = spark.range(100_000).select(
        "id", (F.timestamp_seconds(1.7e9 + F.pmod(F.xxhash64("id"), F.lit(9_000_000)))).cast("timestamp_ntz").alias("created_at"),
        *[F.concat(F.lit("x" * 20), F.col("id")).alias(f"c{i}") for i in range(6)])
    out = f"{tempfile.mkdtemp(prefix='depotflow-test-')}/gaps"
    with_gaps(wide).write.parquet(out)
    rows = spark.read.parquet(out).select("created_at", "id", "ElapsedSeconds").toPandas().sort_values(["created_at", "id"])
    assert len(rows) == 100_000
    assert (rows.created_at.diff().dt.total_seconds().fillna(0) == rows.ElapsedSeconds).all()


@pytest.mark.parametrize("payload, order_id, reason", [
    ('{"order_id": 5} oops', None, "bad_payload"), ('{"order_id": 5}, {}', None, "bad_payload"),
    ('{"order_id": 5}] oops', None, "bad_payload"), ('{"order_id": 5}} oops', None, "bad_payload"),
    ('{"order_id": 7.0}', None, "bad_order_id"), ('{"order_id": "7\\n"}', None, "bad_order_id"),
    ("{'order_id': 7, 'a': 'x\\\\\"y'}", 7, None), (' {"order_id": "7"} ', 7, None)])
def test_order_payloads(spark, payload, order_id, reason):
    from depotflow.operators.requests import request_intake
    jobs = _rows(spark, "export_jobs", [(1, "orders", "pending", 0, payload, None, None)])
    got = request_intake(jobs).first()
    assert (got.order_id, got.reason) == (order_id, reason)


def test_quotes_in_single_quoted_values(spark):
    texts = {r"{'a': 'x\\" + '"' + "y'}": 'x\\"y', r"{'a': 'it\'s " + '"q"' + "'}": 'it\'s "q"', "{'a': '\"\"'}": '""'}
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    got = rows.select("t", F.try_variant_get(parse_payload(F.col("t")), "$.a", "string").alias("a")).collect()
    assert {r.t: r.a for r in got} == texts


def test_csv_keeps_outer_spaces(spark):
    path = f"{tempfile.mkdtemp(prefix='depotflow-test-')}/csv"
    values = {" a ", "b  ", "", None, "\tc", 'd "e", f\n '}
    sinks.write_partitions(spark.createDataFrame([(v, 1, 2) for v in values], "v string, w int, k int"), path, ["k"], fmt="csv")
    assert {r.v for r in sinks.read_csv(spark, path, "v string, w int, k int").collect()} == values


def test_reports_are_the_same_in_another_time_zone():
    code = """
import datetime as dt
from depotflow.session import build_session
from depotflow.plans import reports
from fixture import fixture_tables
spark = build_session("local[2]", shuffle_partitions=2)
rows = reports.activity_report(fixture_tables(spark), dt.datetime(2024, 1, 1, 6), dt.datetime(2024, 1, 1, 7, 1))
print("ROWS", rows.count())
"""
    here = os.path.dirname(os.path.abspath(__file__))
    env = os.environ | {"TZ": "Europe/Istanbul", "PYTHONPATH": f"{here}:{os.path.dirname(here)}"}
    done = subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, timeout=300)
    assert "ROWS 7" in done.stdout, done.stdout + done.stderr[-2000:]


def test_daily_load_deals_events_to_tasks_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(analytics, "EVENTS_PER_TASK", 2, raising=False)
    day = dt.datetime(2024, 1, 1, 6)
    # Two workers share line 7; others have no action, line, worker or known position.
    events = [(1, 7, "pick", 1), (1, 7, "pick", 2), (1, 7, None, 2), (1, None, "Pick", 1), (1, 8, "move", None), (9, 7, "pick", 1)] * 4
    logs = spark.createDataFrame([(pos, line, action, day, by) for pos, line, action, by in events],
                                 "curr_stk_id BIGINT, order_item_id BIGINT, action STRING, created_at TIMESTAMP_NTZ, created_by BIGINT")
    t = fixture_tables(spark)
    load = analytics.warehouse_daily_load(logs, t.current_stocks, t.boxes, t.locations, t.warehouses)
    assert sorted(map(tuple, load.collect()), key=str) == [(1, day.date(), 20, 2, 2, 8), (None, day.date(), 4, 1, 1, 4)]
    assert re.search(r"hashpartitioning\(warehouse_id#\d+L, day#\d+, order_item_id#\d+L, 12\)", load._jdf.queryExecution().toString())
