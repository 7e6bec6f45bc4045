"""Labels, stale reports, step sequences, fair pace and past places against plain loops over the same tables."""

import datetime as dt
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from depotflow.operators import planning
from depotflow.operators.requests import request_intake
from depotflow.plans import jobs, loads
from depotflow.sources.tables import WarehouseTables
from fixture import _rows, fixture_tables
from oracle import data_dir

SCALES = ["odd", "sf0.01"]


def rows(df):
    return [r.asDict() for r in df.collect()]


def strip(text):
    return (text or "").strip(" \t\r\n") or None


def clean_events(t, *needed):
    seen, out = set(), []
    for r in sorted(rows(t.orders_logs), key=lambda r: r["id"]):
        r["action"] = strip(r["action"]) and strip(r["action"]).lower()
        event = (r["created_at"], r["created_by"], r["order_item_id"], r["action"])
        if r["created_at"] is not None and (None in event or event not in seen) and all(r[c] is not None for c in needed):
            out.append(r)
        seen.add(event)
    return sorted(out, key=lambda r: (r["created_at"], r["id"]))


def ean13(code):
    return len(code) == 13 and code.isascii() and code.isdigit() and sum(int(d) * (1 + i % 2 * 2) for i, d in enumerate(code)) % 10 == 0


@pytest.mark.parametrize("scale", SCALES)
def test_labels(spark, scale):
    t, out = WarehouseTables(spark, data_dir(scale)), tempfile.mkdtemp(prefix="depotflow-test-")
    # Made-up labels: a lost digit with blanks around it, other scripts' digits, letters.
    t = t.with_frames(barcodes=t.barcodes.unionByName(_rows(spark, "barcodes", [
        (5, " 006381333931\n"), (5, "٠٠٦٣٨١٣٣٣٩٣١"), (5, "00638133393x"), (None, "4006381333931")])))
    positions, expected = {r["id"] for r in rows(t.current_stocks)}, set()
    for (position, stored), copies in Counter((r["curr_stk_id"], r["barcode"]) for r in rows(t.barcodes)).items():
        clean = strip(stored)
        if clean and len(clean) == 12 and clean.isascii() and clean.isdigit():
            clean = next(f"{d}{clean}" for d in range(10) if ean13(f"{d}{clean}"))
        reason = "empty" if clean is None else "no_position" if position not in positions else None
        expected.add((position, stored, copies, clean, bool(clean and ean13(clean)), reason))
    assert {tuple(r) for r in loads.clean_barcode_labels(t, out).collect()} == expected
    labels = spark.read.parquet(f"{out}/labels")
    assert {tuple(r) for r in labels.collect()} == {(p, c) for p, _, _, c, _, reason in expected if reason is None}
    again = loads.clean_barcode_labels(t.with_frames(barcodes=labels), f"{out}/again")
    assert again.where("barcode <> clean or reason is not null or copies > 1").isEmpty()


@pytest.mark.parametrize("scale", ["fixture", *SCALES])
def test_stale_reports(spark, scale):
    if scale == "fixture":
        # Made-up deliveries: before the last two events, at the time of the last one, and after all.
        t = fixture_tables(spark).with_frames(export_job_changes=_rows(spark, "export_job_changes", [
            (1, 7, "done", None, dt.datetime(2024, 1, 1, 6, 30)), (2, 8, "done", None, dt.datetime(2024, 1, 1, 7, 1)),
            (3, 9, "done", None, dt.datetime(2025, 1, 1))]))
    else:
        t = WarehouseTables(spark, data_dir(scale))
    delivered = {}
    for r in rows(t.export_job_changes):
        if r["status"] == "done" and r["changed_at"]:
            delivered[r["job_id"]] = max(r["changed_at"], delivered.get(r["job_id"], r["changed_at"]))
    logs = [(r["created_at"], r["id"], r["action"]) for r in rows(t.orders_logs) if r["created_at"]]
    expected = set()
    for r in rows(request_intake(t.export_jobs.where("table_name = 'orders_logs'").withColumn("status", F.lit("pending")))):
        if r["reason"] is None and r["job_id"] in delivered:
            later = min((i for at, i, _ in logs if at > delivered[r["job_id"]]), default=None)
            events = [(at, i) for at, i, action in logs if r["range_lo"] <= at <= r["range_hi"] and r["action"] in (None, action)]
            missing = [at for at, i in events if later is not None and i >= later]
            if missing:
                expected.add((r["job_id"], delivered[r["job_id"]], len(events), len(missing), min(missing)))
    from depotflow.operators.history import stale_activity_reports
    assert {tuple(r) for r in stale_activity_reports(t.export_jobs, t.export_job_changes, t.orders_logs).collect()} == expected
    assert expected or scale == "odd"


@pytest.mark.parametrize("scale", SCALES)
def test_step_sequences(spark, scale):
    lines = defaultdict(list)
    for r in clean_events(WarehouseTables(spark, data_dir(scale)), "order_item_id", "action"):
        lines[r["order_item_id"]].append(r)
    taken = defaultdict(list)
    for line, events in lines.items():
        steps = tuple(e["action"] for before, e in zip([{"action": None}, *events], events) if e["action"] != before["action"])
        taken[steps].append((line, int((events[-1]["created_at"] - events[0]["created_at"]).total_seconds())))
    got = {tuple(r.steps): r for r in jobs.line_step_sequences(spark, data_dir(scale)).collect()}
    assert {s: (r.lines, r.first_line) for s, r in got.items()} == {s: (len(v), min(v)[0]) for s, v in taken.items()}
    assert all(r.mean_seconds == pytest.approx(sum(n for _, n in taken[s]) / len(taken[s])) for s, r in got.items())


@pytest.mark.parametrize("scale", SCALES)
def test_fair_pace(spark, scale):
    t = WarehouseTables(spark, data_dir(scale))
    location = {r["id"]: r["location_id"] for r in rows(t.boxes)}
    place = {r["id"]: location.get(r["box_id"]) for r in rows(t.current_stocks)}
    before, gaps, kinds = {}, defaultdict(list), defaultdict(list)
    for r in clean_events(t, "created_by"):
        last, before[r["created_by"]] = before.get(r["created_by"]), r["created_at"]
        if last is not None and (gap := int((r["created_at"] - last).total_seconds())) < 1800:
            kind = r["action"], place.get(r["curr_stk_id"])
            gaps[r["created_by"]].append((gap, kind))
            kinds[kind].append(gap)
    got = {r.created_by: r for r in jobs.fair_worker_pace(spark, data_dir(scale)).collect()}
    assert set(got) == set(gaps)
    for worker, own in gaps.items():
        mean, usual = sum(g for g, _ in own) / len(own), sum(sum(kinds[k]) / len(kinds[k]) for _, k in own) / len(own)
        r = got[worker]
        assert (r.gaps, r.mean_seconds, r.expected_seconds) == (len(own), pytest.approx(mean), pytest.approx(usual))
        assert r.pace_index == (pytest.approx(mean / usual) if usual else None)


def test_past_places(spark):
    t = fixture_tables(spark)
    at = dt.datetime(2024, 1, 1, 6, 0, 18)
    # Made-up history: position 1 moved at the instant of event 4; position 2 is only known from later on.
    stays = spark.createDataFrame([(1, 101, None), (1, 100, at), (2, 100, dt.datetime(2024, 1, 1, 6, 0, 20)), (3, None, None)],
                                  "curr_stk_id long, box_id long, start_at timestamp_ntz")
    got = {r.id: tuple(r)[1:] for r in planning.activity_past_places(t.orders_logs, stays, t.boxes, t.locations, t.warehouses).collect()}
    old, new, unknown = (1, None, "B-02", "Box-2"), (0, "Main", "A-01", "Box-1"), (None, None, None, None)
    assert got == {1: old, 2: old, 3: unknown, 4: new, 5: (0, None, None, None), 6: unknown, 7: new, 8: new, 9: new, 10: unknown}
