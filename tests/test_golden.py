"""Reports on the hand-made fixture, against values worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from depotflow.operators import analytics, enrich
from depotflow.operators import requests as rq
from depotflow.plans import jobs, reports
from depotflow.sources.schemas import TABLE_NAMES
from fixture import _rows, fixture_tables

LO, HI = dt.datetime(2024, 1, 1, 6, 0), dt.datetime(2024, 1, 1, 7, 1)


def test_order_lines_report_for_order_7(spark):
    t = fixture_tables(spark)
    rows = {r["OrderItemId"]: r for r in reports.order_lines_report(t, 7).collect()}
    assert sorted(rows) == [1, 2, 3, 4]
    got = {k: (r["ItemCode"], r["Barcode"], r["PickPlace_W"], r["PickPlace_L"], r["PickPlace_B"],
               r["CurrCustomerId"]) for k, r in rows.items()}
    assert got == {1: ("SKU-A", "007,007,Z9", "Main", "A-01", "Box-1", 20),
                   2: ("SKU-B", "K5", None, "B-02", "Box-2", 20),
                   3: ("SKU-A", None, None, None, None, None),
                   4: (None, None, None, None, None, None)}
    assert rows[1]["OrderItemOrderNumber"] == 1 and rows[1]["PutawayQty"] == 6


def test_activity_report_gaps_and_bands(spark):
    t = fixture_tables(spark)
    df = reports.activity_report(t, LO, HI)
    got = sorted((r["created_at"], r["id"], r["ElapsedSeconds"], r["ElapsedBand"], r["Created_by"])
                 for r in df.collect())
    assert [g[1:] for g in got] == [(2, 0, "green", "picker-1"), (3, 4, "green", "picker-2"),
                                    (5, 5, "orange", "picker-1"), (4, 9, "orange", "picker-1"),
                                    (6, 10, "red", None), (7, 0, "green", "picker-2"),
                                    (8, 3632, "red", "picker-1")]
    assert df.columns[26:29] == ["ElapsedSeconds", "Created_by", "ElapsedBand"]


def test_action_filter_runs_before_the_gap(spark):
    t = fixture_tables(spark)
    got = sorted((r["created_at"], r["id"], r["ElapsedSeconds"])
                 for r in reports.activity_report(t, LO, HI, "pick").collect())
    assert [(g[1], g[2]) for g in got] == [(2, 0), (3, 4), (4, 14), (6, 10), (8, 3632)]


def test_summaries(spark):
    t = fixture_tables(spark)
    both = {r["kind"]: r for r in reports.activity_summary(t, LO, HI).collect()}
    assert both["actual"]["duration"] == "1 saat 1 dakika 0 saniye"
    assert both["actual"]["mean_seconds"] == 522.857143
    assert both["filtered"]["duration"] == "0 saat 0 dakika 25 saniye"
    assert both["filtered"]["mean_seconds"] == 3.6
    picks = {r["kind"]: r for r in reports.activity_summary(t, LO, HI, "pick").collect()}
    assert picks["actual"]["mean_seconds"] == 732.0
    assert picks["filtered"]["duration"] == "0 saat 0 dakika 10 saniye"
    assert picks["filtered"]["mean_seconds"] == 2.0
    assert reports.activity_summary(t, HI, LO).count() == 0


def test_projected_time_floors_in_double_precision(spark):
    base = dt.datetime(2024, 1, 1)
    # made-up log: 11 rows whose gaps (0, then ten gaps under 10 s) sum to 15
    gaps = [0, 1, 1, 1, 1, 1, 1, 2, 2, 2, 3]
    times, t0 = [], base
    for g in gaps:
        t0 = t0 + dt.timedelta(seconds=g)
        times.append(t0)
    logs = _rows(spark, "orders_logs", [(i + 1, None, None, None, None, None, None, None, None, None,
                                         None, None, "pick", ts, 1) for i, ts in enumerate(times)])
    t = fixture_tables(spark).with_frames(orders_logs=logs)
    rows = {r["kind"]: r for r in reports.activity_summary(t, base, times[-1]).collect()}
    assert rows["filtered"]["duration"] == "0 saat 0 dakika 14 saniye"
    single = reports.activity_summary(t, base, base).collect()
    assert sorted((r["kind"], r["seconds"], r["mean_seconds"]) for r in single) == [
        ("actual", 0, 0.0), ("filtered", 0, 0.0)]


def test_request_intake_reasons(spark):
    t = fixture_tables(spark)
    got = {r["job_id"]: r for r in rq.request_intake(t.export_jobs).collect()}
    assert sorted(got) == list(range(3, 18))
    reasons = {k: r["reason"] for k, r in got.items()}
    assert reasons == {3: None, 4: None, 5: "missing_order_id", 6: None, 7: None, 8: None, 9: None,
                       10: None, 11: "missing_range", 12: "bad_time", 13: None, 14: "bad_payload",
                       15: "bad_payload", 16: None, 17: "bad_order_id"}
    assert got[4]["order_id"] == 8 and got[4]["local_host"] is True
    assert got[6]["local_host"] is True and got[16]["local_host"] is False
    assert got[7]["action"] is None and got[8]["action"] == "pick"
    assert (got[7]["range_lo"], got[7]["range_hi"]) == (LO, HI)
    assert got[14]["order_id"] is None and got[14]["local_host"] is None


def test_bulk_equals_one_request_at_a_time(spark):
    t = fixture_tables(spark)
    intake = rq.request_intake(t.export_jobs)
    bulk = reports.activity_for_requests(t, intake).where(F.col("job_id").isin(7, 8))
    for job, action in [(7, None), (8, "pick")]:
        one = reports.activity_report(t, LO, HI, action)
        a = sorted(tuple(r)[1:] for r in bulk.where(F.col("job_id") == job).collect())
        b = sorted(tuple(r) for r in one.collect())
        assert a == b
    lines = reports.order_lines_for_requests(t, intake)
    assert sorted(r["job_id"] for r in lines.collect()) == [3, 3, 3, 3, 4, 16, 16, 16, 16]


def test_pick_places_and_warehouse_load(spark):
    t = fixture_tables(spark)
    paths = enrich.pick_place_paths(t.current_stocks, t.stocks, t.boxes, t.locations, t.warehouses)
    assert {tuple(r) for r in paths.select("curr_stk_id", "ItemCode", "PickPlace_W", "PickPlace_L", "PickPlace_B").collect()} == {
        (1, "SKU-A", "Main", "A-01", "Box-1"), (2, "SKU-B", None, "B-02", "Box-2"), (3, "SKU-A", None, None, None)}
    load = analytics.warehouse_daily_load(t.orders_logs, t.current_stocks, t.boxes, t.locations, t.warehouses)
    # Warehouse 1 holds position 1 alone; the rest resolves to no warehouse.  No event names an order line.
    assert {tuple(r) for r in load.select("warehouse_id", "day", "events", "staff", "lines", "picks").collect()} == {
        (1, dt.date(2024, 1, 1), 5, 1, 0, 5), (None, dt.date(2024, 1, 1), 4, 3, 0, 2)}


def test_reports_are_empty_when_no_request_is_waiting(spark, tmp_path):
    t = fixture_tables(spark)
    for name in TABLE_NAMES[:-1]:
        rows = t.table(name)
        (rows.where("status = 'done'") if name == "export_jobs" else rows).write.parquet(f"{tmp_path}/{name}.parquet")
    for report, columns in ((jobs.activity_report, 29), (jobs.activity_summary, 5), (jobs.order_lines_report, 23)):
        found = report(spark, str(tmp_path))
        assert found.count() == 0 and len(found.columns) == columns


def test_parameters_keep_their_spelling(spark):
    payload = """{"a": 1.0, "b": {"z": 1, "b": [1, "x  y"]}, "c": "1", 'd': None, "e": 0, "a": 2.0}"""
    table = _rows(spark, "export_jobs", [(1, "orders", "done", 0, payload, None, None)])
    assert {r.param: (r.value_json, r.truthy) for r in rq.request_parameters(table).collect()} == {
        "a": ("2.0", True), "b": ('{"z":1,"b":[1,"x  y"]}', True), "c": ('"1"', True), "d": ("null", False), "e": ("0", False)}


def test_routes(spark):
    routes = rq.report_route(rq.request_intake(fixture_tables(spark).export_jobs))
    assert {tuple(r) for r in routes.where("job_id < 9").select("job_id", "target", "folder").collect()} == {
        (3, "default", "orderList"), (4, "local", "orderList"), (6, "local", "orderList"), (7, "default", "orderLog"), (8, "default", "orderLog")}
