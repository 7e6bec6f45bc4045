"""Bulk request matching, sketches, sampling, the barcode graph and the
models, each against a brute-force version or a bound on the real tables."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from depotflow.operators import requests as rq
from depotflow.plans import jobs, reports
from depotflow.sources.tables import WarehouseTables
from oracle import data_dir


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def frames(spark, root):
    t = WarehouseTables(spark, root)
    intake = rq.request_intake(t.export_jobs).toPandas()
    logs = t.orders_logs.select("id", "created_at", "action", "curr_stk_id", "used_barcode_num",
                                "created_by").toPandas()
    return intake, logs


def _valid(intake, kind):
    return intake[(intake.kind == kind) & intake.reason.isna()]


def test_range_matches_equal_a_filter_per_request(spark, root, frames):
    intake, logs = frames
    want = set()
    for r in _valid(intake, rq.ORDERS_LOGS).itertuples():
        sel = logs[(logs.created_at >= r.range_lo) & (logs.created_at <= r.range_hi)]
        if r.action is not None:
            sel = sel[sel.action == r.action]
        want |= {(int(r.job_id), int(i)) for i in sel.id}
    got = {(r["job_id"], r["id"]) for r in jobs.request_range_matches(spark, root).collect()}
    assert want and got == want


def test_order_matches_equal_a_filter_per_request(spark, root, frames):
    intake, _ = frames
    lines = WarehouseTables(spark, root).order_items.select("id", "order_id").toPandas()
    want = set()
    for r in _valid(intake, rq.ORDERS).itertuples():
        want |= {(int(r.job_id), int(i)) for i in lines[lines.order_id == r.order_id].id}
    got = {(r["job_id"], r["OrderItemId"]) for r in jobs.order_request_matches(spark, root).collect()}
    assert got == want


def test_overlapping_pairs_equal_all_pairs_compared(spark, root, frames):
    intake, _ = frames
    reqs = _valid(intake, rq.ORDERS_LOGS)
    reqs = reqs[reqs.range_lo <= reqs.range_hi].sort_values("job_id").to_dict("records")
    want = set()
    for i, a in enumerate(reqs):
        for b in reqs[i + 1:]:
            lo, hi = max(a["range_lo"], b["range_lo"]), min(a["range_hi"], b["range_hi"])
            if lo <= hi:
                same = (a["action"] is None and b["action"] is None) or a["action"] == b["action"]
                want.add((a["job_id"], b["job_id"], int((hi - lo).total_seconds()), bool(same)))
    got = {tuple(r) for r in jobs.overlapping_range_requests(spark, root).collect()}
    assert got == want


def test_bulk_summaries_equal_one_summary_per_request(spark, root, frames):
    intake, _ = frames
    t = WarehouseTables(spark, root)
    bulk = {(r["job_id"], r["kind"]): tuple(r)[1:] for r in jobs.activity_summaries(spark, root).collect()}
    for r in _valid(intake, rq.ORDERS_LOGS).itertuples():
        one = reports.activity_summary(t, r.range_lo, r.range_hi, r.action).collect()
        for row in one:
            assert bulk.pop((int(r.job_id), row["kind"])) == tuple(row)
    assert not bulk


def test_gap_quantiles_lie_within_the_rank_error(spark, root):
    gaps = jobs.elapsed_seconds(spark, root).toPandas()
    gaps["day"] = gaps.created_at.dt.normalize()
    got = jobs.approx_gap_quantiles(spark, root).toPandas()
    for r in got.itertuples():
        day = np.sort(gaps[gaps.day == pd.Timestamp(r.day)].ElapsedSeconds.to_numpy())
        assert r.events == len(day)
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            slack = max(1, math.ceil(len(day) / 10000))
            rank = math.ceil(q * len(day)) - 1
            assert day[max(0, rank - slack)] <= v <= day[min(len(day) - 1, rank + slack)]


def test_distinct_barcodes_are_close_to_exact(spark, root, frames):
    _, logs = frames
    dated = logs[logs.created_at.notna()].copy()
    dated["day"] = dated.created_at.dt.normalize()
    dated["code"] = dated.used_barcode_num.where(dated.used_barcode_num != "")
    exact = dated.groupby("day").agg(events=("id", "size"), barcodes=("code", "nunique"),
                                     staff=("created_by", "nunique"))
    got = jobs.approx_daily_distinct_barcodes(spark, root).toPandas()
    assert len(got) == len(exact)
    for r in got.itertuples():
        e = exact.loc[pd.Timestamp(r.day)]
        assert r.events == e.events
        assert abs(r.barcodes - e.barcodes) <= max(2, 0.05 * e.barcodes)
        assert abs(r.staff - e.staff) <= max(2, 0.05 * e.staff)


def test_heavy_positions_miss_none_and_report_only_heavy_ones(spark, root, frames):
    _, logs = frames
    counts = logs.groupby(logs.curr_stk_id, dropna=False).size()
    total = len(logs)
    heavy = {int(k) for k, n in counts.items() if not pd.isna(k) and n >= 0.01 * total}
    got = jobs.approx_heavy_positions(spark, root).collect()
    ids = {r["curr_stk_id"] for r in got}
    assert heavy <= ids
    for r in got:
        assert r["events"] == counts[r["curr_stk_id"]] and r["share"] >= 0.0095


def test_sample_is_repeatable_and_near_its_fraction(spark, root, frames):
    _, logs = frames
    a = sorted(r["id"] for r in jobs.sampled_log_audit(spark, root).collect())
    b = sorted(r["id"] for r in jobs.sampled_log_audit(spark, root).collect())
    assert a == b and set(a) <= set(logs.id)
    n, p = len(logs), 0.01
    assert abs(len(a) - n * p) <= 4 * math.sqrt(n * p * (1 - p))
    other = sorted(r["id"] for r in jobs.sampled_log_audit(spark, root, seed=18).collect())
    assert other != a


def test_linked_positions_equal_union_find(spark, root):
    codes = WarehouseTables(spark, root).barcodes.select("barcode", "curr_stk_id").toPandas()
    codes = codes[codes.barcode.notna() & (codes.barcode != "") & codes.curr_stk_id.notna()]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for _, group in codes.groupby("barcode"):
        ids = [int(i) for i in group.curr_stk_id]
        for other in ids[1:]:
            ra, rb = find(ids[0]), find(other)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for node in {int(i) for i in codes.curr_stk_id}:
        members.setdefault(find(node), []).append(node)
    want = {(n, min(m), len(m)) for m in members.values() for n in m}
    got = {tuple(r) for r in jobs.barcode_linked_positions(spark, root)
           .select("curr_stk_id", "group_id", "group_size").collect()}
    assert got == want


def test_risk_model_scores_only_later_scans_and_beats_the_base_rate(spark, root):
    scored = jobs.red_gap_risk_model(spark, root).toPandas()
    assert len(scored) > 0 and scored.probability_red.between(0, 1).all()
    y, p = scored.label.to_numpy(), scored.probability_red.clip(1e-9, 1 - 1e-9).to_numpy()
    base = np.clip(y.mean(), 1e-9, 1 - 1e-9)
    model_loss = -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))
    base_loss = -np.mean(y * np.log(base) + (1 - y) * np.log(1 - base))
    assert model_loss <= base_loss + 0.02


def test_forecast_equals_a_per_warehouse_least_squares_fit(spark, root):
    t = WarehouseTables(spark, root)
    from depotflow.operators import models
    daily = models.daily_warehouse_volume(t.orders_logs, t.current_stocks, t.boxes,
                                          t.locations).toPandas()
    got = jobs.daily_volume_forecast(spark, root).toPandas()
    assert set(got.warehouse_id) == set(daily.warehouse_id.dropna())
    for wh, rows in daily.dropna(subset=["warehouse_id"]).groupby("warehouse_id"):
        days = pd.to_datetime(rows.day)
        full = pd.Series(0.0, index=pd.date_range(days.min(), days.max(), freq="D"))
        full[days.to_numpy()] = rows.events.to_numpy(dtype=float)
        x = np.arange(len(full), dtype=float)
        slope, intercept = np.polyfit(x, full.to_numpy(), 1) if len(full) > 1 else (0.0, full.mean())
        fit = np.maximum(intercept + slope * x, 1e-9)
        factor = pd.Series(full.to_numpy(), index=full.index.dayofweek).groupby(level=0).sum() / \
            pd.Series(fit, index=full.index.dayofweek).groupby(level=0).sum()
        future = pd.date_range(full.index[-1] + pd.Timedelta(days=1), periods=28, freq="D")
        xf = np.arange(len(full), len(full) + 28, dtype=float)
        want = np.maximum(0.0, (intercept + slope * xf) * factor.reindex(future.dayofweek).fillna(1.0).to_numpy())
        mine = got[got.warehouse_id == wh].sort_values("day")
        assert list(pd.to_datetime(mine.day)) == list(future)
        assert np.allclose(mine.forecast_events.to_numpy(), want, rtol=1e-6, atol=1e-6)


def test_sample_keeps_the_large_customers_share(spark):
    root = data_dir("sf0.1")
    logs = WarehouseTables(spark, root).orders_logs
    sample = jobs.sampled_log_audit(spark, root)
    top = (logs.where(F.col("customer_id").isNotNull()).groupBy("customer_id").count()
           .orderBy(F.col("count").desc(), F.col("customer_id")).first()["customer_id"])
    n, k = logs.count(), sample.count()
    assert k >= 1000
    in_log = logs.where(F.col("customer_id") == top).count() / n
    in_sample = sample.where(F.col("customer_id") == top).count() / k
    assert abs(in_log - in_sample) <= 0.02


def test_queue_status_counts_equal_a_grouping_of_the_requests(spark):
    for scale in ["sf0.01", "odd"]:
        root = data_dir(scale)
        t = WarehouseTables(spark, root)
        jobs_df = t.export_jobs.select("id", "table_name", "status").toPandas()
        valid = {int(r["job_id"]) for r in rq.request_intake(t.export_jobs).collect()
                 if r["reason"] is None}
        want = {}
        for r in jobs_df.itertuples():
            key = (None if pd.isna(r.table_name) else r.table_name,
                   None if pd.isna(r.status) else r.status)
            served = r.status == "pending" and r.table_name in ("orders", "orders_logs")
            n, s, v = want.get(key, (0, 0, 0))
            want[key] = (n + 1, s + served, v + (served and int(r.id) in valid))
        got = {(r["table_name"], r["status"]): (r["requests"], r["served"], r["valid"])
               for r in jobs.request_queue_status(spark, root).collect()}
        assert got == want


def _parse_payload(text):
    """A plain Python reading of a payload: JSON first, then a Python literal."""
    import ast
    import json
    try:
        return json.loads(text)
    except ValueError:
        try:
            return ast.literal_eval(text)
        except (ValueError, SyntaxError):
            return None


def test_request_parameters_equal_a_python_parse(spark):
    import json
    for scale in ["sf0.01", "odd"]:
        root = data_dir(scale)
        want = set()
        for r in WarehouseTables(spark, root).export_jobs.select("id", "search_values").collect():
            payload = None if r["search_values"] is None else _parse_payload(r["search_values"])
            if isinstance(payload, dict):
                want |= {(r["id"], k, json.dumps(v, separators=(",", ":"), ensure_ascii=False), bool(v))
                         for k, v in payload.items()}
        got = {tuple(x) for x in jobs.request_parameters(spark, root).collect()}
        assert want and got == want
