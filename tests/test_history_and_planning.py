"""Request history, log cleaning and planning figures against plain loops over the same tables."""

import datetime as dt
import tempfile
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from depotflow.operators import history, planning
from depotflow.plans import jobs, loads
from depotflow.sources.tables import WarehouseTables
from fixture import _rows
from oracle import data_dir

SCALES = ["odd", "sf0.01"]
HOUR, DAY = dt.timedelta(hours=1), dt.timedelta(days=1)


def rows(df):
    return [r.asDict() for r in df.collect()]


def seconds(a, b):
    return None if a is None or b is None else int((b - a).total_seconds())


@pytest.mark.parametrize("scale", SCALES)
def test_runs_of_requests(spark, scale):
    t = WarehouseTables(spark, data_dir(scale))
    kinds = {r["id"]: r["table_name"] for r in rows(t.export_jobs)}
    once = {}
    for r in sorted(rows(t.export_job_changes), key=lambda r: r["id"]):
        if r["job_id"] is not None and r["changed_at"] is not None:
            once.setdefault((r["job_id"], r["status"], r["reason"], r["changed_at"]), r)
    of_job = defaultdict(list)
    for r in once.values():
        of_job[r["job_id"]].append(r)
    expected = []
    for job, changes in of_job.items():
        changes.sort(key=lambda r: (r["changed_at"], r["id"]))
        runs, open_run = [], None
        for r in changes:
            if r["status"] in ("done", "failed"):
                if open_run is None:
                    runs.append([None, None, None, None])
                runs[-1][1:] = r["changed_at"], r["status"], r["reason"]
            elif r["status"] == "processing":
                runs.append([r["changed_at"], None, "unfinished", None])
            open_run = True if r["status"] == "processing" else None
        failures = 0
        for n, (started, finished, outcome, reason) in enumerate(runs, 1):
            failures = 0 if outcome == "done" else failures + 1
            expected.append((job, n, kinds.get(job), started, finished, outcome, reason, failures))
    got = jobs.request_outcome_history(spark, data_dir(scale))
    assert Counter(map(tuple, got.collect())) == Counter(expected) and len(expected) > 50


@pytest.mark.parametrize("scale", SCALES)
def test_waiting_times_of_requests(spark, scale):
    t = WarehouseTables(spark, data_dir(scale))
    changes = defaultdict(list)
    for r in rows(t.export_job_changes):
        if r["changed_at"] is not None:
            changes[r["job_id"]].append((r["changed_at"], r["id"], r["status"]))
    expected = set()
    for r in rows(t.export_jobs):
        if r["table_name"] in ("orders", "orders_logs"):
            own = sorted(changes[r["id"]])
            worker = [c for c in own if c[2] in ("processing", "done", "failed")]
            served = [c for c in worker if c[2] != "processing"]
            created = own[0][0] if own and own[0] not in worker else None
            picked, (at, outcome) = worker[0][0] if worker else None, (served[0][0], served[0][2]) if served else (None, None)
            expected.add((r["id"], r["table_name"], created, picked, at, outcome, seconds(created, picked), seconds(created, at)))
    assert {tuple(r) for r in jobs.request_pickup_delay(spark, data_dir(scale)).collect()} == expected


def strip(text):
    return (text or "").strip(" \t\r\n") or None


@pytest.mark.parametrize("scale", SCALES)
def test_clean_log(spark, scale):
    t, out = WarehouseTables(spark, data_dir(scale)), f"{tempfile.mkdtemp(prefix='depotflow-test-')}/clean"
    # Made-up spellings that a Turkish machine would lower differently.
    logs = t.orders_logs.unionByName(_rows(spark, "orders_logs", [
        (i, None, 5, None, None, None, " 007\n", None, None, None, None, None, a, dt.datetime(2024, 5, 5), 9)
        for i, a in [(1, "\tPICK ITEM"), (2, "pick item"), (3, "Pick  item"), (4, " ")]]))
    first, expected = {}, []
    for r in sorted(rows(logs), key=lambda r: r["id"]):
        action = strip(r["action"]) and strip(r["action"]).lower()
        event = (r["created_at"], r["created_by"], r["order_item_id"], action)
        smallest = r["id"] if None in event else first.setdefault(event, r["id"])
        reason = "no_time" if r["created_at"] is None else "repeated" if smallest < r["id"] else None
        expected.append((*(r[c] for c in ("id", "order_id", "order_item_id", "curr_stk_id", "customer_id")), strip(r["used_barcode_num"]),
                         action, r["created_at"], r["created_by"], reason, smallest if reason == "repeated" else None))
    got = loads.clean_activity_log(t.with_frames(orders_logs=logs), out)
    assert Counter(map(tuple, got.collect())) == Counter(expected)
    clean = loads.read_clean_log(spark, out)
    assert clean.columns == logs.columns and clean.count() == sum(r[9] is None for r in expected) < len(expected)
    again = loads.clean_activity_log(t.with_frames(orders_logs=clean), f"{out}-again")
    assert again.where("reason is not null").count() == 0
    assert clean.exceptAll(loads.read_clean_log(spark, f"{out}-again")).isEmpty()


@pytest.mark.parametrize("scale", SCALES)
def test_peak_staff(spark, scale):
    logs = WarehouseTables(spark, data_dir(scale)).orders_logs
    late = dt.datetime(2024, 3, 3, 23, 50)  # made-up sessions over midnight, two of them touching at one instant
    night = [(1, late), (1, late + HOUR / 3), (2, late + HOUR / 3), (2, late + HOUR / 2), (3, dt.datetime(2024, 3, 5))]
    logs = logs.unionByName(_rows(spark, "orders_logs", [
        (i, *[None] * 11, "pick", at, -by) for i, (by, at) in enumerate(night)]))
    times = defaultdict(list)
    for r in rows(logs.where("created_by is not null and created_at is not null").select("created_by", "created_at")):
        times[r["created_by"]].append(r["created_at"])
    active = defaultdict(list)
    for worker, own in times.items():
        own.sort()
        starts = [own[0]] + [b for a, b in zip(own, own[1:]) if b - a >= HOUR / 2]
        ends = [a for a, b in zip(own, own[1:]) if b - a >= HOUR / 2] + [own[-1]]
        for a, b in zip(starts, ends):
            day = dt.datetime.combine(a, dt.time())
            while day <= b:
                active[day].append((max(a, day), b, worker))
                day += DAY
    expected = set()
    for day, sessions in active.items():
        most, at = min((-sum(a <= s <= b for a, b, _ in sessions), s) for s, _, _ in sessions)
        expected.add((day.date(), -most, at, len({w for *_, w in sessions})))
    assert {tuple(r) for r in planning.peak_staff_daily(logs).collect()} == expected


@pytest.mark.parametrize("scale", SCALES)
def test_hourly_throughput(spark, scale):
    logs = rows(WarehouseTables(spark, data_dir(scale)).orders_logs.where("created_at is not null"))
    found = defaultdict(list)
    for r in logs:
        local = r["created_at"] + 3 * HOUR
        found[r["created_by"], local.hour].append((local.date(), r["action"] == "pick"))
    expected = {(*key, len(v), sum(p for _, p in v), len({d for d, _ in v}), len(v) / len({d for d, _ in v})) for key, v in found.items()}
    assert {tuple(r) for r in jobs.worker_hourly_throughput(spark, data_dir(scale)).collect()} == expected


@pytest.mark.parametrize("scale", SCALES)
def test_idle_positions(spark, scale):
    t = WarehouseTables(spark, data_dir(scale))
    last, labels = {}, defaultdict(set)
    logs = [r for r in rows(t.orders_logs.select("curr_stk_id", "created_at")) if r["created_at"]]
    for r in logs:
        last[r["curr_stk_id"]] = max(r["created_at"], last.get(r["curr_stk_id"], r["created_at"]))
    for r in rows(t.barcodes):
        labels[r["curr_stk_id"]] |= {r["barcode"]} - {None, ""}
    now, expected = max(r["created_at"] for r in logs), set()
    for r in rows(t.current_stocks):
        at = last.get(r["id"])
        if at is None or now - at >= 30 * DAY:
            expected.add((r["id"], r["stock_id"], r["box_id"], at, None if at is None else (now - at) // DAY, len(labels[r["id"]])))
    assert {tuple(r) for r in jobs.idle_stock_positions(spark, data_dir(scale)).collect()} == expected
    unlogged = planning.idle_stock_positions(t.current_stocks, t.orders_logs.limit(0), t.barcodes)
    assert unlogged.count() == t.current_stocks.count() and unlogged.where("days_idle is not null").isEmpty()


@pytest.mark.parametrize("scale", SCALES)
def test_items_ordered_together(spark, scale):
    t = WarehouseTables(spark, data_dir(scale))
    some = t.current_stocks.where("stock_id is not null").first()["id"]
    common = (t.order_items.select("order_id").distinct()  # made up: one item on most orders
              .select(*[F.lit(None).cast(f.dataType).alias(f.name) if f.name not in ("order_id", "curr_stk_id") else
                        F.lit(some).alias("curr_stk_id") if f.name == "curr_stk_id" else F.col("order_id") for f in t.order_items.schema]))
    lines = t.order_items.unionByName(common)
    item = {r["id"]: r["stock_id"] for r in rows(t.current_stocks)}
    orders = defaultdict(set)
    for r in rows(lines):
        if r["order_id"] is not None and item.get(r["curr_stk_id"]) is not None:
            orders[r["order_id"]].add(item[r["curr_stk_id"]])
    single = Counter(i for held in orders.values() for i in held)
    both = Counter(p for held in orders.values() for p in combinations(sorted(held), 2))
    expected = {(a, b, n, single[a], single[b]) for (a, b), n in both.items() if n >= 2}
    assert {tuple(r) for r in planning.items_ordered_together(lines, t.current_stocks).collect()} == expected and expected


def test_history_of_nothing(spark):
    t = WarehouseTables(spark, data_dir("odd"))
    assert history.request_outcome_history(t.export_job_changes.limit(0), t.export_jobs).count() == 0
    assert planning.peak_staff_daily(t.orders_logs.limit(0)).count() == 0
